"""Histogram, kernel density and box plot statistics for any numeric column.

Nulls and non-finite values are ignored. No sampling or approximation is used.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetledger.functions.numbers import is_finite
from fleetledger.functions.text import column
from fleetledger.operators.quantiles import exact_quantiles, finite_values
from fleetledger.sources.tables import create_empty_df

MIN_DENSITY = 1e-15
QUARTILES = (0.25, 0.5, 0.75)


def histogram(df: DataFrame, col_name: str, bins: int = 30) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    Each bin includes its lower edge, and the last bin also includes its upper edge. A constant
    column uses the range ``[value - 0.5, value + 0.5]``.
    """
    values = finite_values(df, col_name)
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None:
        schema = StructType.fromDDL("bin int, lo double, hi double, row_count bigint")
        return create_empty_df(df.sparkSession, schema)
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_index = (
        F.least(F.width_bucket("value", F.lit(low), F.lit(high), bins), F.lit(bins)) - 1
    )
    counts = _sum_on_grid(values.select(bin_index, F.lit(1)), bins)
    return counts.select(
        F.col("index").alias("bin"),
        _grid_value(F.col("index"), low, high, bins).alias("lo"),
        _grid_value(F.col("index") + 1, low, high, bins).alias("hi"),
        F.col("total").alias("row_count"),
    )


def kernel_density(
    df: DataFrame, col_name: str, n_points: int = 200, bins: int = 30
) -> DataFrame:
    """Compute a Gaussian KDE at evenly spaced points from the minimum to the maximum.

    The bandwidth follows Scott's rule. ``scaled_count`` is the density scaled to overlay a
    histogram with ``bins`` bins. The result is empty for fewer than two distinct values.
    """
    values = finite_values(df, col_name)
    n_values, low, high, stddev = values.agg(
        F.count("*"), F.min("value"), F.max("value"), F.stddev_samp("value")
    ).first()
    if low == high:
        schema = StructType.fromDDL(
            "point int, x double, density double, scaled_count double"
        )
        return create_empty_df(df.sparkSession, schema)
    bandwidth = stddev * n_values ** (-1 / 5)
    kernel_peak = 1 / (bandwidth * math.sqrt(2 * math.pi))
    step = (high - low) / (n_points - 1)
    # Beyond this distance, the sum of all kernels is below the rounding error of MIN_DENSITY.
    cutoff = bandwidth * math.sqrt(2 * max(math.log(kernel_peak / MIN_DENSITY**2), 1))

    value, grid_index = F.col("value"), F.col("index")
    first_index = F.greatest(F.floor((value - cutoff - low) / step), F.lit(0))
    last_index = F.least(F.ceil((value + cutoff - low) / step), F.lit(n_points - 1))
    x = _grid_value(grid_index, low, high, n_points - 1)
    distance = (x - value) / bandwidth
    kernels = (
        values.groupBy("value")
        .count()
        .withColumn("index", F.explode(F.sequence(first_index, last_index)))
        .select(grid_index, F.col("count") * F.exp(-0.5 * distance * distance))
    )
    estimate = F.col("total") * (kernel_peak / n_values)
    density = F.when(estimate >= MIN_DENSITY, estimate).otherwise(0.0)
    return _sum_on_grid(kernels, n_points).select(
        grid_index.alias("point"),
        x.alias("x"),
        density.alias("density"),
        (density * (n_values * (high - low) / bins)).alias("scaled_count"),
    )


def box_stats(df: DataFrame, col_name: str, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return one row with the quartiles and Tukey whiskers, all null if there are no values.

    Each whisker ends at the most extreme value within its fence, but never inside the box.
    """
    quartiles = exact_quantiles(df, col_name, QUARTILES)
    q1, median, q3 = (F.lit(value).cast("double") for value in quartiles or [None] * 3)
    value = F.col("value")
    margin = iqr_multiplier * (q3 - q1)
    return finite_values(df, col_name).agg(
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        F.least(F.min(F.when(value >= q1 - margin, value)), q1).alias("whisker_lo"),
        F.greatest(F.max(F.when(value <= q3 + margin, value)), q3).alias("whisker_hi"),
    )


def iqr_outliers(
    df: DataFrame, col_name: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return rows strictly outside the IQR fences, with ``side`` set to ``low`` or ``high``."""
    q1, q3 = exact_quantiles(df, col_name, (0.25, 0.75)) or (0.0, 0.0)
    value = column(col_name)
    margin = iqr_multiplier * (q3 - q1)
    outliers = df.where(
        is_finite(value) & ((value < q1 - margin) | (value > q3 + margin))
    )
    return outliers.withColumn("side", F.when(value < q1, "low").otherwise("high"))


def _grid_value(index: Column, low: float, high: float, n_steps: int) -> Column:
    return F.when(index == n_steps, high).otherwise(
        low + index * ((high - low) / n_steps)
    )


def _sum_on_grid(amounts: DataFrame, grid_size: int) -> DataFrame:
    """Sum (index, amount) rows by index, zero-filling missing indices below ``grid_size``."""
    zeros = amounts.sparkSession.range(grid_size, numPartitions=1).select(
        "id", F.lit(0)
    )
    return (
        amounts.toDF("index", "amount")
        .union(zeros)
        .groupBy(F.col("index").cast("int").alias("index"))
        .agg(F.sum("amount").alias("total"))
    )
