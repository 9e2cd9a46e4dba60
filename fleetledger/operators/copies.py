"""Conversion between duplicate rows and rows with a count column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.text import column
from fleetledger.session import get_shuffle_partitions

COPIES_PER_RUN = 20_000


def repeat_rows(
    rows: DataFrame, count_col: str, copy_no_col: str = "copy_no"
) -> DataFrame:
    """Replace each row with ``count_col`` copies, numbered from 1 in ``copy_no_col``.

    To avoid skew, rows with a very high count are split into chunks that different tasks explode.
    """
    n_copies = F.col(count_col)
    one = F.lit(1).cast("bigint")
    single_chunk = rows.where(n_copies.between(1, COPIES_PER_RUN)).withColumn(
        "_first", one
    )
    multi_chunk = (
        rows.where(n_copies > COPIES_PER_RUN)
        .withColumn(
            "_first", F.explode(F.sequence(one, n_copies, F.lit(COPIES_PER_RUN)))
        )
        .repartition(get_shuffle_partitions(rows.sparkSession))
    )
    chunk_end = F.least(n_copies, F.col("_first") + (COPIES_PER_RUN - 1))
    chunks = single_chunk.unionByName(multi_chunk)
    return chunks.withColumn(
        copy_no_col, F.explode(F.sequence("_first", chunk_end))
    ).drop("_first", count_col)


def number_duplicates(rows: DataFrame, copy_no_col: str = "copy_no") -> DataFrame:
    """Make every row unique by numbering duplicates from 1, independently of input order."""
    counts = rows.groupBy(*map(column, rows.columns)).agg(F.count("*").alias("_copies"))
    return repeat_rows(counts, "_copies", copy_no_col)
