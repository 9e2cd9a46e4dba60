"""Interleave sources at target weights with Pfair scheduling, using only DataFrame operations.

Each source is shuffled and split into blocks of documents, and :mod:`fleetledger.llm.pfair` assigns
every block a slot. After ``t`` slots, the number of blocks taken from a source of weight ``w``
differs from ``w * t`` by less than one. When a source is exhausted, its weight is redistributed
proportionally among the others and the same bound holds for the new weights, so the stream
continues until the last document.

A *lane* is the unit of scheduling: one source, or all unlisted sources of a :class:`Mixture`.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetledger.functions.text import column
from fleetledger.llm.documents import unique_column_name
from fleetledger.llm.pfair import assign_slots
from fleetledger.llm.workspace import store_result
from fleetledger.operators.copies import repeat_rows
from fleetledger.operators.ranking import number_rows
from fleetledger.operators.skew import find_skewed_keys
from fleetledger.session import get_shuffle_partitions

MAX_LISTED_SHARES = 20_000
SCHEDULE_COLUMNS = (
    "target_weight",
    "block_no",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)

_RANGES_PER_PARTITION = 4
_SHARE_BITS = 56


@dataclass(frozen=True)
class ShareTable:
    """Target weights as a DataFrame with one integer ``share`` per ``source``.

    Supports any number of sources. Null is treated as a regular source.
    """

    shares: DataFrame

    def lane_name(self) -> Column:
        """Return the name of the lane that a document belongs to."""
        return F.col("source").cast("string")

    def with_shares(self, lanes: DataFrame) -> DataFrame:
        """Add the ``share`` for each lane ``name``."""
        shares = self.shares.select(self.lane_name().alias("source"), "share")
        return lanes.join(shares, F.col("name").eqNullSafe(F.col("source"))).drop(
            "source"
        )


@dataclass(frozen=True)
class Mixture:
    """Target weights as integer shares by source, such as ``{"web": 5, "books": 2}``.

    Unlisted sources and documents with a null source together get ``rest`` shares.
    """

    shares: Mapping[str, int]
    rest: int = 0

    def __post_init__(self) -> None:
        shares = [*self.shares.values(), self.rest]
        if not all(isinstance(share, int) and share >= 0 for share in shares):
            raise ValueError("Shares must be whole numbers and not negative")
        if sum(shares) > MAX_LISTED_SHARES * max(math.gcd(*shares), 1):
            raise ValueError(
                f"Give shares that add up to over {MAX_LISTED_SHARES} as a ShareTable"
            )

    @staticmethod
    def tempered(docs: DataFrame, temperature: float = 2.0) -> ShareTable:
        """Give each source a share proportional to ``document_count ** (1 / temperature)``.

        This downweights large sources. Documents with a null source count as one more source.
        """
        source_counts = docs.groupBy(
            F.col("source").cast("string").alias("source")
        ).count()
        weight = F.pow("count", 1 / temperature)
        (max_weight,) = source_counts.agg(F.max(weight)).first()
        # Scale by a power of two to get integers that keep the full precision of the largest weight.
        scale = 2.0 ** (_SHARE_BITS - math.frexp(max_weight or 1)[1])
        return ShareTable(
            source_counts.select("source", F.ceil(weight * scale).alias("share"))
        )

    def lane_name(self) -> Column:
        """Return the name of the lane that a document belongs to, or null for unlisted sources."""
        source = F.col("source").cast("string")
        return F.when(source.isin(list(self.shares)), source)

    def with_shares(self, lanes: DataFrame) -> DataFrame:
        """Add the ``share`` for each lane ``name``."""
        names = F.lit(list(self.shares)).cast("array<string>")
        shares = F.map_from_arrays(
            names, F.lit(list(self.shares.values())).cast("array<long>")
        )
        return lanes.withColumn(
            "share", F.coalesce(shares[F.col("name")], F.lit(self.rest))
        )


def schedule_sources(
    docs: DataFrame, mixture: Mixture | ShareTable, block_rows: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each document a position in the mixed stream based on its ``source``.

    Adds ``target_weight`` (the weight before any source is exhausted), ``block_no`` within the
    source, that block's ``release``, ``deadline`` and ``slot``, the document's ``position`` in the
    stream, and ``selected``, which is true for every document with a share. The last block of a
    source may be partial.

    Sources without documents are excluded from the weights. Documents without a share get nulls
    and are not selected. Deadline ties go to the source whose name sorts first, along with all
    sources that have the same share and block count. Duplicate rows each get their own position.
    """
    if block_rows < 1:
        raise ValueError("A block must have at least one row")
    block_count = F.expr(f"(count(*) + {block_rows - 1}) div {block_rows} AS blocks")
    lane_sizes = docs.groupBy(mixture.lane_name().alias("name")).agg(block_count)
    weighted = mixture.with_shares(lane_sizes).where("share > 0")
    lanes = store_result(
        number_rows(weighted, ["share", "blocks", "name"], "lane").rows, "lanes"
    )
    slots = store_result(assign_slots(lanes), "slots")

    temp_cols = [
        unique_column_name(docs, name)
        for name in ("name", "lane", "number", "block", "turn")
    ]
    name_col, lane_col, row_number_col, block_col, schedule_col = temp_cols
    lane_lookup = lanes.select("name", "lane").toDF(name_col, lane_col)
    with_lanes = docs.join(
        lane_lookup, mixture.lane_name().eqNullSafe(F.col(name_col)), "left"
    )
    # Lane numbers start at 1, so 0 is free for documents without a share.
    with_lanes = with_lanes.drop(name_col, *SCHEDULE_COLUMNS).withColumn(
        lane_col, F.zeroifnull(lane_col)
    )
    numbered = _add_lane_row_numbers(with_lanes, lane_col, row_number_col, seed)
    with_blocks = numbered.withColumn(
        block_col, F.expr(f"{row_number_col} div {block_rows}")
    )
    block_schedule = slots.select("lane", "block_no", F.struct("*")).toDF(
        lane_col, block_col, schedule_col
    )
    slot = F.col(schedule_col)["slot"]
    schedule_exprs = (
        *(F.col(schedule_col)[field] for field in SCHEDULE_COLUMNS[:-2]),
        slot * block_rows + F.col(row_number_col) % block_rows,
        slot.isNotNull(),
    )
    scheduled = with_blocks.join(block_schedule, [lane_col, block_col], "left")
    return scheduled.withColumns(dict(zip(SCHEDULE_COLUMNS, schedule_exprs))).drop(
        *temp_cols
    )


def mix_sources(
    docs: DataFrame, mixture: Mixture | ShareTable, block_rows: int = 8, seed: int = 0
) -> DataFrame:
    """Return the documents selected by :func:`schedule_sources`, unchanged and in stream order."""
    wrapped = docs.select(
        "source", F.struct(*map(column, docs.columns)).alias("document")
    )
    scheduled = schedule_sources(wrapped, mixture, block_rows, seed)
    return scheduled.where("selected").orderBy("position").select("document.*")


def _add_lane_row_numbers(
    df: DataFrame, lane_col: str, row_number_col: str, seed: int
) -> DataFrame:
    """Add a zero-based row number within each lane, ordered by a hash of the row's content.

    Each lane is split into hash ranges, which are numbered in parallel and offset by the sizes of
    the preceding ranges, so no task sorts an entire source. Duplicates of a very frequent row
    would skew a single range, so they are collapsed into one row with a count and expanded again
    after numbering.
    """
    content_cols = [
        (
            F.to_json(column(field.name))
            if "map<" in field.simpleString()
            else column(field.name)
        )
        for field in df.schema
        if field.name != lane_col
    ]
    hashed = df.select(
        F.col(lane_col).alias("lane"),
        F.xxhash64(F.lit(seed), *content_cols).alias("draw"),
        F.struct(*content_cols).alias("content"),
        F.struct(*map(column, df.columns)).alias("row"),
        F.lit(1).alias("copies"),
    )
    skewed_keys = find_skewed_keys(hashed, "draw")
    if not skewed_keys:
        return _compute_row_offsets(hashed).select(
            "row.*", F.col("first").alias(row_number_col)
        )
    is_skewed = skewed_keys.holds(["draw"])
    collapsed = (
        hashed.where(is_skewed)
        .groupBy("lane", "draw", "content")
        .agg(F.any_value("row").alias("row"), F.count("*").alias("copies"))
    )
    numbered = repeat_rows(
        _compute_row_offsets(hashed.where(~is_skewed).union(collapsed)), "copies"
    )
    return numbered.select("row.*", F.expr("first + copy_no - 1").alias(row_number_col))


def _compute_row_offsets(hashed: DataFrame) -> DataFrame:
    """Return each ``row``, its ``copies``, and ``first``, the count of earlier copies in its lane."""
    range_bits = (
        _RANGES_PER_PARTITION * get_shuffle_partitions(hashed.sparkSession)
    ).bit_length()
    with_ranges = hashed.withColumn("part", F.shiftright("draw", 64 - range_bits))

    def count_preceding_copies(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("copies").over(running_window) - F.col("copies")

    range_sizes = with_ranges.groupBy("lane", "part").agg(
        F.sum("copies").alias("copies")
    )
    range_offset = count_preceding_copies(
        Window.partitionBy("lane").orderBy("part")
    ).alias("before")
    offset_in_range = count_preceding_copies(
        Window.partitionBy("lane", "part").orderBy("draw")
    )
    with_offsets = with_ranges.join(
        range_sizes.select("lane", "part", range_offset), ["lane", "part"]
    )
    return with_offsets.select(
        "row", "copies", (F.col("before") + offset_in_range).alias("first")
    )
