"""Read CSV files as raw text records, and parse those records into fields.

Quoted fields can contain line breaks, and Spark reads a multiline CSV file in a single task.
That is fine for typical files. Files larger than ``LARGE_FILE_BYTES`` are instead read as
lines in parallel, with each task assembling the records of its own block. Only records that
cross a block boundary are materialized and shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fleetledger.functions.text import quote_name
from fleetledger.sources.csv_lines import assemble_records
from fleetledger.sources.scratch import materialize

LARGE_FILE_BYTES = 1 << 29
# A quote left open for more than this many bytes is treated as malformed input.
LONGEST_RECORD_BYTES = 1 << 29

# RFC 4180: quotes inside a quoted field are doubled, and backslashes are literal.
QUOTING = {"quote": '"', "escape": '"'}

# Corrupt record column, where Spark puts the raw text of records with too few or too many fields.
MISFIT = "_misfit"

# A quote is only special at the start of a field. Anywhere else, as in 15", it is literal.
_QUOTED = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'


def is_large_file() -> Column:
    """Return a predicate for CSV files large enough to split. Spark uses it for file pruning."""
    size = F.col("_metadata.file_size")
    name = F.col("_metadata.file_name")
    return (size > LARGE_FILE_BYTES) & name.endswith(".csv")


def has_large_files(spark: SparkSession, paths: str | list[str]) -> bool:
    """Return whether any of the files is large enough to split."""
    return not spark.read.text(paths).where(is_large_file()).isEmpty()


def read_records(
    spark: SparkSession, paths: str | list[str], *, header: bool = False
) -> DataFrame:
    """Read records as ``file_path`` and ``csv_text``. ``header`` skips each file's first record."""
    records = read_small_file_records(spark.read, paths, header=header)
    if has_large_files(spark, paths):
        records = records.unionByName(
            read_large_file_records(spark, paths, header=header)
        )
    return records


def read_small_file_records(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    *,
    header: bool = False,
) -> DataFrame:
    """Read the records of files small enough for a single task, in batch or streaming mode."""
    # Spark only exposes a record's raw text when it doesn't match the schema, so the schema
    # has a single data field. Records that really have one field are re-serialized as CSV.
    raw_df = (
        reader.schema("first_field string, csv_text string")
        .options(
            multiLine=True,
            lineSep="\n",
            columnNameOfCorruptRecord="csv_text",
            **QUOTING,
        )
        .csv(paths, header=header)
    )
    field = _strip_trailing_cr("first_field")
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    single_field_text = F.when(_is_not_blank(field), quoted)
    records = raw_df.where(~is_large_file()).select(
        "_metadata.file_path",
        F.coalesce("csv_text", single_field_text).alias("csv_text"),
    )
    return _drop_blank_records(records)


def read_large_file_records(
    spark: SparkSession, paths: str | list[str], *, header: bool = False
) -> DataFrame:
    """Read the records of large files, splitting each file into blocks read in parallel.

    Whether a line ends inside quotes can depend on whether it started inside them, so each line
    resets the quote state to a fixed value, toggles it or preserves it. The first pass combines
    these transitions to find each block's starting state. The second pass assembles the records.
    """
    text_df = spark.read.text(paths, lineSep="\n").where(is_large_file())
    scan_df = text_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start AS block", "value"
    )
    lines = _pin_scan_partitions(scan_df).withColumnRenamed("value", "line")
    block_states = _compute_block_quote_states(_add_quote_flags(lines))
    crosses_boundary = F.col("continues") | F.col("is_open")
    complete_records = _build_record_fragments(lines, block_states).where(
        ~crosses_boundary
    )
    records = complete_records.select("file_path", "is_first", "text")
    open_blocks = block_states.where("open_before OR open_after")
    if not open_blocks.isEmpty():
        fragments = materialize(
            _build_record_fragments(lines, open_blocks).where(crosses_boundary)
        )
        records = records.union(_merge_fragments(fragments))
    if header:
        records = records.where(~F.col("is_first"))
    return _drop_blank_records(
        records.select("file_path", _strip_trailing_cr("text").alias("csv_text"))
    )


def split_fields(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add a string column per field, plus ``MISFIT``. Short records are padded with nulls."""
    schema = ", ".join(f"{quote_name(name)} string" for name in (*field_names, MISFIT))
    fields = F.from_csv(
        "csv_text", schema, {"columnNameOfCorruptRecord": MISFIT, **QUOTING}
    )
    # Expand the struct with a generator to block predicate pushdown, which would make every
    # downstream filter parse the record again.
    return records.select("*", F.inline(F.array(fields)))


def has_extra_fields(expected_count: int) -> Column:
    """Return whether a parsed record exceeds ``expected_count`` fields, including empty ones."""
    unquoted = F.regexp_replace(MISFIT, r'"(?<![^,]")(?:[^"]++|"")*+"', "")
    return F.col(MISFIT).isNotNull() & (
        _count_occurrences(unquoted, ",") >= expected_count
    )


def _pin_scan_partitions(rows: DataFrame) -> DataFrame:
    """Pin the scan's partitions, since replanning could split the files at different offsets."""
    spark, scan = rows.sparkSession, rows._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan.rdd(), scan.schema()), spark
    )


def _add_quote_flags(lines: DataFrame) -> DataFrame:
    """Flag lines that end in quotes when starting outside (``opens``) or inside (``stays_open``)."""
    variants = {"opens": F.col("line"), "stays_open": F.concat(F.lit('"'), "line")}
    return lines.withColumns(
        {name: line.rlike(_ENDS_IN_QUOTES) for name, line in variants.items()}
    )


def _build_record_fragments(lines: DataFrame, block_states: DataFrame) -> DataFrame:
    """Return the complete records and boundary fragments of the blocks in ``block_states``."""
    # Safe to broadcast: one row per block is smaller than Spark's own task list for the scan.
    blocks = F.broadcast(block_states)
    fragments = assemble_records(
        _add_quote_flags(lines.join(blocks, ["file_path", "block"]))
    )
    return fragments.join(blocks, "block_no").selectExpr(
        "file_path",
        "block",
        "piece_no = 0 AND block = 0 AS is_first",
        "piece_no = 0 AND open_before AS continues",
        "is_open",
        "text",
    )


def _running_quote_state(window: WindowSpec, initial: Column) -> Column:
    """Return 1 if the window ends inside quotes, else 0, from the last reset and later toggles."""
    toggles = F.zeroifnull(F.sum("flips").over(window))
    base_state = F.last(F.col("settles") + toggles, ignorenulls=True).over(window)
    return (F.coalesce(base_state, initial) + toggles) % 2


def _compute_block_quote_states(lines: DataFrame) -> DataFrame:
    """Return each block's ``block_no`` and its ``open_before`` and ``open_after`` quote states."""
    lines = lines.withColumns(
        {
            "line_id": F.monotonically_increasing_id(),
            "settles": F.expr("CASE WHEN opens = stays_open THEN int(opens) END"),
        }
    )
    last_reset = F.max(
        F.when(F.col("settles").isNotNull(), F.struct("line_id", "settles"))
    )
    toggle_ids = F.collect_list(
        F.when(F.col("opens") & ~F.col("stays_open"), F.col("line_id"))
    )
    later_toggles = F.expr(
        "size(filter(flipping, id -> id > coalesce(settling.line_id, -1)))"
    )
    transitions = (
        lines.groupBy("file_path", "block")
        .agg(last_reset.alias("settling"), toggle_ids.alias("flipping"))
        .withColumns(
            {
                "settles": F.col("settling.settles") + later_toggles,
                "flips": later_toggles,
            }
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("block")
    has_transition = F.col("settles").isNotNull() | (F.col("flips") > 0)
    bytes_since_transition = F.col("block") - F.max(
        F.when(has_transition, F.col("block"))
    ).over(file_window)
    open_before = F.when(
        (F.col("ends_open") == 1) & (bytes_since_transition > LONGEST_RECORD_BYTES),
        F.raise_error(F.concat(F.lit("A quote is never closed in "), "file_path")),
    ).otherwise(F.lag("ends_open", 1, 0).over(file_window))
    end_states = transitions.withColumn(
        "ends_open", _running_quote_state(file_window, F.lit(0))
    )
    block_states = end_states.select(
        F.monotonically_increasing_id().alias("block_no"),
        "file_path",
        "block",
        (open_before == 1).alias("open_before"),
        (F.col("ends_open") == 1).alias("open_after"),
    )
    return materialize(block_states)


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble records that span blocks. At most one such record starts in each block."""
    preceding_blocks = (
        Window.partitionBy("file_path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_block = F.when(~F.col("continues"), F.col("block"))
    starts = fragments.groupBy("file_path", "block").agg(
        F.max(start_block).alias("start")
    )
    previous_starts = starts.select(
        "file_path", "block", F.max("start").over(preceding_blocks).alias("carried")
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("block", "text")))["text"]
    return (
        fragments.join(previous_starts, ["file_path", "block"])
        # Group by a single struct key so that Spark cannot reuse the per-file partitioning.
        .groupBy(
            F.struct("file_path", F.coalesce(start_block, "carried")).alias("record")
        )
        .agg(
            F.bool_or("is_first").alias("is_first"),
            F.array_join(sorted_texts, "\n").alias("text"),
        )
        .select("record.file_path", "is_first", "text")
    )


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def _strip_trailing_cr(name: str) -> Column:
    """Strip the trailing CR left by splitting CRLF-terminated lines on LF."""
    return F.regexp_replace(name, r"\r\z", "")


def _drop_blank_records(records: DataFrame) -> DataFrame:
    return records.where(_is_not_blank(F.col("csv_text")))


def _is_not_blank(text: Column) -> Column:
    return text.rlike(r"\S")
