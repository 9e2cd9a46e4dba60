"""Random ordering, exact-size sampling and quota assignment for any table.

No unique key is required, and duplicate rows are sampled as separate records. The same seed
selects the same rows regardless of input order or partitioning.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions import draws
from fleetledger.operators.copies import number_duplicates
from fleetledger.operators.joins import join_using
from fleetledger.operators.ranking import NumberedRows, number_rows
from fleetledger.sources.scratch import materialize

# The candidate set exceeds the sample size by this many standard deviations.
SHORTLIST_MARGIN = 8
MAX_PROFILES = 1_000
# Histogram passes narrow down the cutoff until at most this many rows remain to be sorted.
BOUNDARY_ROWS = 10_000
CUT_OFF_BINS = 4_096
_FINEST_SCALE = 1 << 48


def sample_size(size: int, fraction: float) -> int:
    """Return ``fraction * size`` rounded half to even, without floating-point error."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A sample fraction must lie between 0 and 1, not {fraction}")
    return round(Fraction(str(fraction)) * size)


def shuffle_rows(
    rows: DataFrame, seed: int, name: str = "shuffle_no", *, key: str | None = None
) -> NumberedRows:
    """Number the rows from 1 to n in random order; a different ``name`` gives a different order.

    Passing a unique ``key`` skips the pass that numbers duplicate rows.
    """
    return _number_in_random_order(_with_random_values(rows, seed, name, key), name)


def sample_exact(
    rows: DataFrame, fraction: float, seed: int, *, key: str | None = None
) -> DataFrame:
    """Sample exactly ``sample_size(n, fraction)`` rows uniformly without replacement.

    The sample consists of the rows with the lowest random values. Only a candidate set that
    contains them with high probability is sorted (Meng, "Scalable Simple Random Sampling",
    2013). If that set is too small, the whole table is sorted instead. With a unique ``key``,
    only the candidates are shuffled.
    """
    row_count = rows.count()
    target_count = sample_size(row_count, fraction)
    randomized_df = _with_random_values(rows, seed, "sample", key)
    cutoff = (
        target_count + SHORTLIST_MARGIN * (math.sqrt(target_count) + SHORTLIST_MARGIN)
    ) / max(row_count, 1)
    candidates = _number_in_random_order(
        materialize(randomized_df.where(F.col("_draw") < cutoff)), "_position"
    )
    if candidates.size < target_count:
        candidates = _number_in_random_order(randomized_df, "_position")
    return candidates.rows.where(F.col("_position") <= target_count).drop("_position")


def exact_sample_condition(
    rows: DataFrame, size: int, target_count: int, seed: int, stream: str
) -> Column:
    """Build a predicate matching a uniform sample of exactly ``target_count`` of ``size`` rows.

    The rows must be distinct; see :func:`~fleetledger.operators.copies.number_duplicates`. With
    the same seed and random stream name, a smaller sample is a subset of a larger one.

    No rows are shuffled. Histograms of the random values locate the bin containing the cutoff,
    which takes two passes for a hundred billion rows, and only that bin is sorted.
    """
    if not 0 < target_count < size:
        return F.lit(target_count > 0)
    random_value, tiebreaker = (
        draws.uniform(seed, name, rows.columns) for name in (stream, f"{stream}_tie")
    )
    boundary_df = rows.select(random_value.alias("draw"), tiebreaker.alias("tie"))
    scale = 1
    while size > BOUNDARY_ROWS:
        if scale >= _FINEST_SCALE:
            raise ValueError("An exact choice needs distinct rows")
        scale *= CUT_OFF_BINS
        bin_expr = F.floor(F.col("draw") * scale)
        for bin_id, size in sorted(boundary_df.groupBy(bin_expr).count().collect()):
            if target_count <= size:
                boundary_df = boundary_df.where(bin_expr == bin_id)
                break
            target_count -= size
    lowest_df = boundary_df.orderBy("draw", "tie").limit(target_count)
    (cutoff,) = lowest_df.agg(F.max(F.struct("draw", "tie"))).first()
    return (random_value < cutoff.draw) | (
        (random_value == cutoff.draw) & (tiebreaker <= cutoff.tie)
    )


def compute_quotas(size: int, weights: Mapping[int, float]) -> dict[int, int]:
    """Allocate ``floor(size * weight)`` rows per profile.

    If the total would exceed ``size``, the quotas of the last profiles are reduced.
    """
    quotas, remaining = {}, size
    for profile_id, weight in sorted(weights.items()):
        quotas[profile_id] = min(remaining, max(0, math.floor(size * weight)))
        remaining -= quotas[profile_id]
    return quotas


def assign_quota(
    rows: DataFrame,
    profiles: DataFrame,
    seed: int,
    *,
    key: str | None = None,
    max_profiles: int = MAX_PROFILES,
) -> DataFrame:
    """Add the columns of one profile to each row, so that every profile meets its quota.

    ``profiles`` has a unique ``profile_id``, a ``weight`` and any additional columns. The rows
    are randomly ordered and fill the quotas in sequence. Each remaining row gets a random
    profile in proportion to the quotas, or to the weights if the table is so small that all
    quotas are 0. The profiles are broadcast, so exceeding ``max_profiles`` raises ``ValueError``.
    """
    weights = dict(profiles.select("profile_id", "weight").take(max_profiles + 1))
    if len(weights) > max_profiles:
        raise ValueError(f"A quota table can hold at most {max_profiles} profiles")
    shuffled_df, row_count = shuffle_rows(rows, seed, "_place", key=key)
    quotas = compute_quotas(row_count, weights)
    total_quota = sum(quotas.values())
    random_value = draws.uniform(seed, "leftover", ["_place"])
    if total_quota:
        position = F.when(
            F.col("_place") <= total_quota, F.col("_place") - 1
        ).otherwise(random_value * total_quota)
        profile_id = draws.value_by_cumulative_weight(position, quotas)
    else:
        profile_id = draws.weighted_choice(
            random_value, {key: max(0, weights[key]) for key in quotas}
        )
    assigned_df = shuffled_df.withColumn("profile_id", profile_id.cast("bigint")).drop(
        "_place"
    )
    return join_using(
        assigned_df, F.broadcast(profiles.drop("weight")), ["profile_id"], "left"
    )


def _with_random_values(
    rows: DataFrame, seed: int, stream: str, key: str | None = None
) -> DataFrame:
    if key is not None:
        return rows.withColumn("_draw", draws.uniform(seed, stream, [key]))
    numbered_df = number_duplicates(rows, "_copy")
    return numbered_df.withColumn(
        "_draw", draws.uniform(seed, stream, numbered_df.columns)
    ).drop("_copy")


def _number_in_random_order(randomized_df: DataFrame, name: str) -> NumberedRows:
    numbered_df, row_count = number_rows(randomized_df, ["_draw"], name)
    return NumberedRows(numbered_df.drop("_draw"), row_count)
