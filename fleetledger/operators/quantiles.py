"""Exact quantiles of a column of any size, without sorting or shuffling its values.

Spark's ``percentile`` collects every distinct value in one task. This module instead builds a
histogram over the range containing a target rank, then repeats on the bin containing that
rank until the bin has a single distinct value. All ranks share the same scans, and monetary
amounts need about three scans regardless of row count.
"""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.numbers import is_finite
from fleetledger.functions.text import column

BINS = 4_096


class _ValueRange(NamedTuple):
    """An inclusive range from ``low`` to ``high`` and the zero-based ranks of its values."""

    low: float
    high: float
    ranks: range


def finite_values(rows: DataFrame, name: str) -> DataFrame:
    """Select the finite, non-null numbers of a column as the single column ``value``."""
    value = column(name).cast("double")
    return rows.where(is_finite(value)).select(value.alias("value"))


def exact_quantiles(
    rows: DataFrame, name: str, probabilities: Sequence[float]
) -> list[float] | None:
    """Return linearly interpolated quantiles of the finite values, or None if there are none."""
    values = finite_values(rows, name)
    low, high, value_count = values.agg(
        F.min("value"), F.max("value"), F.count("*")
    ).first()
    if value_count == 0:
        return None
    positions = [probability * (value_count - 1) for probability in probabilities]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    range_by_rank = dict.fromkeys(ranks, _ValueRange(low, high, range(value_count)))
    while unresolved := {
        bounds for bounds in range_by_rank.values() if bounds.low < bounds.high
    }:
        for subrange in _refine_ranges(values, list(unresolved), ranks):
            range_by_rank |= {
                rank: subrange for rank in ranks if rank in subrange.ranks
            }

    def interpolate(position: float) -> float:
        lower = range_by_rank[math.floor(position)].low
        upper = range_by_rank[math.ceil(position)].low
        return lower + position % 1 * (upper - lower)

    return [interpolate(position) for position in positions]


def _refine_ranges(
    values: DataFrame, ranges: Sequence[_ValueRange], ranks: Iterable[int]
) -> list[_ValueRange]:
    """Split non-overlapping ranges into bins and return the bins that contain a target rank."""
    value = F.col("value")

    def assign_bin(bounds: _ValueRange):
        # Divide by the magnitude first to avoid overflow on very wide ranges.
        scale = max(abs(bounds.low), abs(bounds.high))
        normalized = (value / scale - bounds.low / scale) / (
            bounds.high / scale - bounds.low / scale
        )
        fields = F.lit(bounds.ranks.start).alias("offset"), F.floor(
            normalized * BINS
        ).alias("bin")
        return F.when(value.between(bounds.low, bounds.high), F.struct(*fields))

    range_window = Window.partitionBy("offset").orderBy("bin")
    start = F.col("stop") - F.col("size")
    stop = F.col("stop")
    target_bins_df = (
        values.select(value, F.coalesce(*map(assign_bin, ranges)).alias("place"))
        .dropna(subset="place")
        .groupBy("place.offset", "place.bin")
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count("*").alias("size"),
        )
        .withColumn("stop", F.col("offset") + F.sum("size").over(range_window))
        .where(
            F.exists(F.lit(sorted(ranks)), lambda rank: (start <= rank) & (rank < stop))
        )
        .select("low", "high", start, stop)
    )
    return [
        _ValueRange(low, high, range(*rank_bounds))
        for low, high, *rank_bounds in target_bins_df.collect()
    ]
