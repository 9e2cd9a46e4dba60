"""Global row numbering and ranking without sorting the table in a single partition."""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.text import column
from fleetledger.operators.skew import row_salt
from fleetledger.sources.scratch import materialize

Order = Sequence[Column | str]


class NumberedRows(NamedTuple):
    """A DataFrame whose rows are numbered from 1 to ``size``."""

    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, order_by: Order, output_col: str = "rank_no"
) -> NumberedRows:
    """Number all rows from 1 in the given order, using the other columns to break ties.

    The table is range-partitioned, sorted and checkpointed to keep the partition boundaries
    stable. Each task numbers its own rows, and only one count per partition is collected to
    compute the global offsets.
    """
    total_order = [*order_by, *map(column, df.columns)]
    sorted_df = materialize(
        df.withColumn("_salt", row_salt())
        .repartitionByRange(*total_order, "_salt")
        .drop("_salt")
        .sortWithinPartitions(*total_order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    row_count = 0
    for partition_id, first_id, count in partition_stats:
        offsets[partition_id] = row_count + 1 - first_id
        row_count += count
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
    return NumberedRows(
        sorted_df.withColumn(output_col, F.col(output_col) + offset).drop("_range"),
        row_count,
    )


def rank_groups(groups_df: DataFrame, order_by: Order) -> DataFrame:
    """Add an ``int`` column ``rank_no`` to the rows of a report."""
    return number_rows(groups_df, order_by).rows.withColumn(
        "rank_no", F.col("rank_no").cast("int")
    )


def split_by_rank(df: DataFrame, order_by: Order, head_fraction: Fraction) -> DataFrame:
    """Rank the rows and label the first ``floor(head_fraction * n)`` as head, the rest as tail."""
    numbered_df, row_count = number_rows(df, order_by)
    in_head = F.col("rank_no") <= math.floor(head_fraction * row_count)
    return numbered_df.select(
        "rank_no",
        *map(column, df.columns),
        F.when(in_head, "head").otherwise("tail").alias("slice_name"),
    )


def zip_by_position(
    left: DataFrame, right: DataFrame, left_order: Order, right_order: Order
) -> DataFrame:
    """Join two sorted tables by row number, padding the shorter one with nulls."""
    return number_rows(left, left_order, "pair_no").rows.join(
        number_rows(right, right_order, "pair_no").rows, "pair_no", "full"
    )


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows in the given order, with ``rank_no`` as the first column.

    Each task keeps only its local top ``k``, and only the final ``k`` rows are numbered.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("rank_no"), "*")
