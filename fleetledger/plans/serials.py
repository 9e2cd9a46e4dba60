"""Fuzzy matching for serials that fail to join because of formatting differences or typos.

The audit reports such a device twice, once as missing and once as unknown.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.text import normalize_serial
from fleetledger.operators.fuzzy import find_single_edit_pairs
from fleetledger.operators.joins import skew_join
from fleetledger.operators.skew import HeavyKeys, find_skewed_keys_per_table
from fleetledger.sources.scratch import materialize

# Shorter serials are too often one edit apart by chance.
MIN_TYPO_LENGTH = 6


def find_format_matches(assets: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Pair unmatched asset and enrollment serials differing only in case, spacing or punctuation."""
    registered, enrolled = _find_unmatched_serials(assets, enrollment, min_length=1)
    matches = skew_join(
        registered.toDF("asset_serial", "normal_serial"),
        enrolled.toDF("enrolled_serial", "normal_serial"),
        "normal_serial",
    )
    return matches.select("asset_serial", "enrolled_serial", "normal_serial")


def find_typo_matches(assets: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Pair unmatched serials whose normalized values have an edit distance of one.

    ``edit_kind`` describes the edit in the register's serial, relative to the enrolled serial.
    """
    registered, enrolled = _find_unmatched_serials(assets, enrollment, MIN_TYPO_LENGTH)
    registered = registered.toDF("asset_serial", "asset_form")
    enrolled = enrolled.toDF("enrolled_serial", "enrolled_form")
    normalized_dfs = registered.select("asset_form"), enrolled.select("enrolled_form")
    edit_pairs = find_single_edit_pairs(*(df.distinct() for df in normalized_dfs))
    skewed_registered, skewed_enrolled = find_skewed_keys_per_table(*normalized_dfs)
    propagated_skew = skewed_registered.passed_on(
        edit_pairs, "asset_form", "enrolled_form"
    )
    asset_matches = skew_join(
        edit_pairs, registered, "asset_form", heavy=(HeavyKeys(), skewed_registered)
    )
    matches = skew_join(
        asset_matches,
        enrolled,
        "enrolled_form",
        heavy=(propagated_skew, skewed_enrolled),
    )
    length_diff = F.length("asset_form") - F.length("enrolled_form")
    edit_kind = (
        F.when(length_diff > 0, "inserted")
        .when(length_diff < 0, "deleted")
        .otherwise("substituted")
    )
    return matches.select(
        "asset_serial", "enrolled_serial", edit_kind.alias("edit_kind")
    )


def _find_unmatched_serials(
    assets: DataFrame, enrollment: DataFrame, min_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return the register-only and enrollment-only serials, each with its normalized value."""
    all_serials = assets.select("serial_number", F.lit(True).alias("registered")).union(
        enrollment.select("serial_number", F.lit(False))
    )
    unmatched = materialize(
        all_serials.groupBy("serial_number")
        .agg(F.min("registered").alias("registered"), F.max("registered").alias("ever"))
        .where(F.col("registered") == F.col("ever"))
        .select(
            "serial_number",
            normalize_serial(F.col("serial_number")).alias("form"),
            "registered",
        )
    ).where(F.length("form") >= min_length)
    is_registered = F.col("registered")
    return unmatched.where(is_registered).drop(is_registered), unmatched.where(
        ~is_registered
    ).drop(is_registered)
