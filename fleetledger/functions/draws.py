"""Deterministic, hash-based random sampling.

Each random value is a hash of the seed, a salt and the row's values. Unlike ``rand(seed)``, it
is stable across row order, partitioning and task retries. Values generated with different
salts are independent of each other.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.functions.text import quote_name, quote_text

_MANTISSA_BITS = 53


def row_hash(salt: str, col_names: Iterable[str]) -> Column:
    """Return a salted 64-bit hash of the given columns."""
    # xxhash64 skips nulls, so without the null flags (x, null) and (null, x) would collide.
    args_sql = "".join(
        f", {name}, {name} IS NULL" for name in map(quote_name, sorted(col_names))
    )
    return F.expr(f"xxhash64({quote_text(salt)}{args_sql})")


def uniform(seed: int, salt: str, col_names: Iterable[str]) -> Column:
    """Return a uniform value in [0, 1) determined by the seed, salt and given columns."""
    hash_col = row_hash(f"{seed}:{salt}", col_names)
    return F.shiftrightunsigned(hash_col, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def between(rand_col: Column, low: float, high: float) -> Column:
    """Sample a number uniformly from ``low`` (inclusive) to ``high`` (exclusive)."""
    return F.least(low + rand_col * (high - low), F.lit(math.nextafter(high, low)))


def uniform_int(rand_col: Column, max_value: Column | int) -> Column:
    """Sample an integer uniformly from 1 to ``max_value``, inclusive."""
    return F.floor(rand_col * max_value) + 1


def choice(rand_col: Column, values: Sequence) -> Column:
    """Sample one of the values with equal probability."""
    return F.element_at(
        F.lit(list(values)), uniform_int(rand_col, len(values)).cast("int")
    )


def weighted_choice(rand_col: Column, weights: Mapping) -> Column:
    """Sample one of the keys with probability proportional to its weight."""
    return value_by_cumulative_weight(rand_col * sum(weights.values()), weights)


def value_by_cumulative_weight(position: Column, weights: Mapping) -> Column:
    """Return the key whose cumulative weight interval, starting from 0, contains ``position``."""
    positive_weights = {key: weight for key, weight in weights.items() if weight > 0}
    if not positive_weights:
        raise ValueError("At least one value needs a positive weight")
    *bounds, (last_key, _) = zip(
        positive_weights, accumulate(positive_weights.values())
    )
    return F.coalesce(
        *(F.when(position < upper, F.lit(key)) for key, upper in bounds),
        F.lit(last_key),
    )


def uniform_date(rand_col: Column, start_date: date, end_date: date) -> Column:
    """Sample a date uniformly from ``start_date`` to ``end_date``, inclusive."""
    return F.date_add(
        F.lit(start_date),
        F.floor(rand_col * ((end_date - start_date).days + 1)).cast("int"),
    )
