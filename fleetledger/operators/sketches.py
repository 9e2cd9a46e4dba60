"""Single-pass, fixed-memory estimates for tables where exact results require a full shuffle."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.numbers import is_finite
from fleetledger.functions.text import column
from fleetledger.operators.distribution import QUARTILES
from fleetledger.operators.profiling import aggregate_columns

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
# Partial sketches are first merged in this many groups, so no single task merges them all.
MERGE_GROUPS = 128


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    partial_df = (
        _with_merge_group(df)
        .groupBy("_group")
        .agg(
            *(
                F.struct(
                    F.count(value).alias("size"),
                    _distinct_sketch(value).alias("sketch"),
                )
                for value in map(column, df.columns)
            )
        )
    )
    stats_df = aggregate_columns(
        partial_df.drop("_group").toDF(*df.columns),
        non_null_count=lambda partial: F.zeroifnull(F.sum(partial["size"])),
        distinct_estimate=lambda partial: F.hll_sketch_estimate(
            F.hll_union_agg(partial["sketch"])
        ),
    )
    return stats_df.select("column_name", "non_null_count", "distinct_estimate")


def rolling_distinct(df: DataFrame, day: Column, value: Column, days: int) -> DataFrame:
    """Estimate daily (``on_day``) and rolling (``in_period``) distinct counts for each ``day``.

    Only days present in the data are returned. The rolling window covers ``days`` days, up to
    and including that day. Each row is sketched once, and each window is a union of daily sketches.
    """
    by_merge_group = _with_merge_group(df).groupBy(day.alias("seen"), "_group")
    by_day = by_merge_group.agg(_distinct_sketch(value).alias("sketch")).groupBy("seen")
    daily_df = by_day.agg(F.hll_union_agg("sketch").alias("sketch"))
    daily_estimate = F.when(
        F.col("seen") == F.col("day"), F.hll_sketch_estimate("sketch")
    )
    return (
        daily_df.withColumn(
            "day", F.explode(F.sequence("seen", F.date_add("seen", days - 1)))
        )
        .groupBy("day")
        .agg(
            F.max(daily_estimate).alias("on_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("in_period"),
        )
        .where(F.col("on_day").isNotNull())
        .withColumn("in_period", F.greatest("on_day", "in_period"))
    )


def frequent_values(
    df: DataFrame, col_names: list[str], min_support: float
) -> DataFrame:
    """Find values whose estimated fraction of a column's non-null rows is at least ``min_support``.

    The columns must have the same type. The count error is below ``min_support / 10`` of the
    rows, and the same tolerance applies to the threshold.
    """
    max_tracked = math.ceil(35 / min_support)
    top_k = math.ceil(2 / min_support)
    values_df = df.unpivot(
        [], list(map(column, col_names)), "column_name", "key_value"
    ).dropna()
    partial_df = (
        _with_merge_group(values_df)
        .groupBy("column_name", "_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(key_value, {max_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("size"),
        )
    )
    merged_df = partial_df.groupBy("column_name").agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("size").alias("size"),
    )
    top_values = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        merged_df.select(
            "column_name", "size", top_values.alias("key_value", "estimated_rows")
        )
        .where(F.col("estimated_rows") >= min_support * F.col("size"))
        .drop("size")
    )


def approx_quartiles(
    df: DataFrame, value_col: str, group_col: str, accuracy: int = 5_000
) -> DataFrame:
    """Estimate quartiles of the finite values, per group and overall.

    The relative rank error is at most ``3 / accuracy``. Each merge group is summarized by
    evenly spaced quantiles, which represent its rows in the later steps.
    """
    value = column(value_col)
    num_points = math.ceil(accuracy / 4)
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_points}D' for i in range(num_points))})"
    )
    summaries_df = (
        _with_merge_group(df.where(is_finite(value)))
        .groupBy(group_col, "_group")
        .agg(
            F.count("*").alias("_size"),
            F.percentile_approx(value, probabilities, accuracy).alias(value_col),
        )
        .withColumn(value_col, F.explode(value))
        .withColumn("is_total", F.explode(F.lit([False, True])))
        .withColumn(group_col, F.when(~F.col("is_total"), column(group_col)))
    )
    weighted_df = summaries_df.groupBy("is_total", group_col, value_col).agg(
        F.sum("_size").alias("_size")
    )
    group_window = Window.partitionBy("is_total", group_col)
    cdf = F.sum("_size").over(group_window.orderBy(value)) / F.sum("_size").over(
        group_window
    )
    quartiles = (
        F.min(F.when(F.col("_share") >= probability, value)).alias(label)
        for probability, label in zip(QUARTILES, ("q1", "median", "q3"))
    )
    value_count = F.expr(f"sum(_size) div {num_points}").alias("value_count")
    return (
        weighted_df.withColumn("_share", cdf)
        .groupBy("is_total", group_col)
        .agg(value_count, *quartiles)
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS)


def _distinct_sketch(value: Column) -> Column:
    # Hash first so the sketch accepts any type and counts empty strings, which it would skip.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SKETCH_BITS
    )
