"""Assign foreign keys to any table and inject faults into an exact number of them.

A *key index* lists the valid keys with sequential numbers, so that a random key can be
selected by an equi-join on its number. It may be as large as the table itself.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions import draws
from fleetledger.operators.joins import lookup_join
from fleetledger.operators.ranking import NumberedRows, number_rows
from fleetledger.operators.sampling import exact_sample_condition, sample_size

SWAPPED = "swapped"
ORPHAN = "orphan"
SOUND = "none"


def build_key_index(df: DataFrame, key_col: str) -> NumberedRows:
    """Return the distinct non-null values of a column as ``_key``, numbered in ``_key_no``."""
    return number_rows(
        df.select(F.col(key_col).alias("_key")).dropna().distinct(), [], "_key_no"
    )


def assign_foreign_key(
    df: DataFrame,
    key_col: str,
    key_index: NumberedRows,
    random_value: Column,
    where: Column,
) -> DataFrame:
    """Add ``key_col`` with a uniformly sampled key for rows matching ``where``, otherwise null."""
    # Sample a key for every row and discard unneeded ones later; null join keys would cause skew.
    indexed_df = df.withColumn(
        "_key_no", draws.uniform_int(random_value, key_index.size)
    )
    joined_df = lookup_join(indexed_df, key_index.rows, "_key_no")
    return joined_df.withColumn(key_col, F.when(where, F.col("_key"))).drop(
        "_key", "_key_no"
    )


def assign_fault_types(
    df: DataFrame,
    row_count: int,
    fault_fraction: float,
    swap_fraction: Fraction,
    seed: int,
) -> Column:
    """Return an expression for the fault type of each of ``row_count`` distinct rows.

    Exactly ``fault_fraction`` of the rows get a fault. Of those, ``swap_fraction`` (rounded
    down) are marked as swapped and the rest as orphans.
    """
    fault_count = sample_size(row_count, fault_fraction)
    is_swapped = exact_sample_condition(
        df, row_count, math.floor(fault_count * swap_fraction), seed, "fault"
    )
    is_faulty = exact_sample_condition(df, row_count, fault_count, seed, "fault")
    return F.when(is_swapped, SWAPPED).when(is_faulty, ORPHAN).otherwise(SOUND)


def swap_keys(
    df: DataFrame,
    key_col: str,
    key_index: NumberedRows,
    random_value: Column,
    where: Column,
) -> DataFrame:
    """Replace the key of rows matching ``where`` with a different, uniformly sampled valid key.

    The key becomes null if the key index contains no other key.
    """
    current_no = F.col("_own_no")
    sampled_no = draws.uniform_int(
        random_value, key_index.size - current_no.isNotNull().cast("bigint")
    )
    selected_df = lookup_join(
        df.where(where), key_index.rows.toDF(key_col, "_own_no"), key_col
    ).withColumn(
        "_key_no",
        F.when(sampled_no >= current_no, sampled_no + 1).otherwise(sampled_no),
    )
    swapped_df = lookup_join(selected_df, key_index.rows, "_key_no").withColumn(
        key_col, F.col("_key")
    )
    return df.where(~where.eqNullSafe(True)).union(swapped_df.select(df.columns))


def inject_orphan_keys(
    df: DataFrame,
    key_col: str,
    key_index: NumberedRows,
    preferred_key: str,
    where: Column,
) -> DataFrame:
    """Replace the key of rows matching ``where`` with one that is not in the key index.

    Uses ``preferred_key``, padded to be longer than every valid key if it already exists.
    """
    key_exists, max_length = key_index.rows.agg(
        F.bool_or(F.col("_key") == preferred_key), F.max(F.length("_key"))
    ).first()
    orphan_key = (
        preferred_key.ljust(max_length + 1, preferred_key[-1])
        if key_exists
        else preferred_key
    )
    return df.withColumn(key_col, F.when(where, orphan_key).otherwise(F.col(key_col)))
