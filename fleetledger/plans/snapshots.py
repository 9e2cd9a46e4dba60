"""Change detection between two full enrollment snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.profiling import union_with_label
from fleetledger.operators.skew import find_skewed_keys_per_table
from fleetledger.plans.audit import weighted_audit


def diff_enrollment_snapshots(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Return serials that were ``added``, ``removed``, or whose set of distinct rows ``changed``."""
    snapshots = {
        "in_prior": _drop_null_serials(prior),
        "in_current": _drop_null_serials(current),
    }
    presence_flags = (
        F.bool_or(F.col("extract") == name).alias(name) for name in snapshots
    )
    distinct_rows = (
        union_with_label(snapshots, "extract")
        .groupBy(current.columns)
        .agg(*presence_flags)
    )
    serial_stats = distinct_rows.groupBy("serial_number").agg(
        F.count_if("in_prior").alias("prior_rows"),
        F.count_if("in_current").alias("current_rows"),
        F.bool_or(F.col("in_prior") != F.col("in_current")).alias("differs"),
    )
    change_kind = (
        F.when(F.col("prior_rows") == 0, "added")
        .when(F.col("current_rows") == 0, "removed")
        .otherwise("changed")
    )
    return serial_stats.where("differs").select(
        "serial_number", change_kind.alias("change_kind"), "prior_rows", "current_rows"
    )


def count_audit_transitions(
    assets: DataFrame, prior: DataFrame, current: DataFrame
) -> DataFrame:
    """Count serials per (prior, current) audit status; null means absent from that audit."""
    assets = _drop_null_serials(assets)
    snapshots = {
        "prior_status": _drop_null_serials(prior),
        "current_status": _drop_null_serials(current),
    }
    skewed_asset_keys, *skewed_snapshot_keys = find_skewed_keys_per_table(
        *(df.select("serial_number") for df in (assets, *snapshots.values()))
    )
    audits = {
        name: weighted_audit(assets, enrollment, heavy=(skewed_asset_keys, skewed_keys))
        for (name, enrollment), skewed_keys in zip(
            snapshots.items(), skewed_snapshot_keys
        )
    }
    # There are only seven audit statuses, so the collected sets stay small for any serial.
    status_sets = (
        F.collect_set(F.when(F.col("audit") == name, F.col("audit_status"))).alias(name)
        for name in audits
    )
    transitions = (
        union_with_label(audits, "audit").groupBy("serial_number").agg(*status_sets)
    )
    for name in audits:
        transitions = transitions.withColumn(name, F.explode_outer(name))
    return transitions.groupBy(*audits).agg(F.count("*").alias("device_count"))


def _drop_null_serials(df: DataFrame) -> DataFrame:
    return df.where(F.col("serial_number").isNotNull())
