"""SCD Type 2 history of the asset register and a point-in-time audit of check-ins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.domain import is_checkin, is_inactive
from fleetledger.operators.skew import find_skewed_keys
from fleetledger.operators.timeline import Timeline

HISTORY_TABLE = "dim_asset_history"
TRACKED_COLUMNS = ("asset_status", "assigned_to_id", "campus")


def build_asset_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one row per version of an asset's status, owner and campus.

    Among an asset's changes with the same timestamp, only the highest ``change_id`` is kept.
    ``valid_to`` is exclusive and marks the start of the next version or the asset's deletion.
    """
    is_upsert = F.col("change_type") != "delete"
    state = F.struct(
        is_upsert.alias("exists"),
        F.when(is_upsert, F.struct(*TRACKED_COLUMNS)).alias("values"),
    )
    deduplicated = changes.groupBy("asset_id", "changed_at").agg(
        F.max_by(state, "change_id").alias("state")
    )
    versions = (
        Timeline.of(
            deduplicated,
            "asset_id",
            ["changed_at"],
            find_skewed_keys(changes, "asset_id"),
        )
        .with_previous("earlier", F.col("state"))
        .where(~F.col("state").eqNullSafe(F.col("earlier")))
        .with_next("valid_to", F.col("changed_at"))
        .where(F.col("state.exists"))
        .with_row_number("version_no")
    )
    return versions.rows().select(
        "asset_id",
        F.col("version_no").cast("int"),
        "state.values.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def build_point_in_time_audit(
    assets: DataFrame, changes: DataFrame, feed: DataFrame
) -> DataFrame:
    """Audit each check-in against the register record for its serial as of the event time.

    The effective record is the serial's latest non-delete change, falling back to its row in
    ``assets``. The as-of join unions records with check-ins and forward-fills the last record,
    which avoids joining each check-in to all of its serial's changes.
    """
    checkins = feed.where(is_checkin()).select(
        "serial_number",
        F.col("event_time").alias("at"),
        F.lit(True).alias("is_checkin"),
        F.col("event_id").alias("id"),
        "primary_user",
    )
    upserts = changes.where(
        F.col("serial_number").isNotNull() & (F.col("change_type") != "delete")
    )
    records = upserts.unionByName(
        _get_initial_records(assets), allowMissingColumns=True
    ).select(
        "serial_number",
        F.col("changed_at").alias("at"),
        F.lit(False).alias("is_checkin"),
        F.col("change_id").alias("id"),
        F.struct(
            "change_id", "asset_status", F.col("assigned_to_id").alias("asset_owner")
        ).alias("record"),
    )
    serials = checkins.select("serial_number").union(upserts.select("serial_number"))
    # Initial records have a null timestamp, so they sort first. A redelivered event sorts next
    # to its original, so the same pass also deduplicates check-ins.
    enriched_checkins = (
        Timeline.of(
            checkins.unionByName(records, allowMissingColumns=True),
            "serial_number",
            ["at", "is_checkin", "id"],
            find_skewed_keys(serials, "serial_number"),
        )
        .with_previous("in_force", F.col("record"))
        .with_previous("last_event", F.when(F.col("is_checkin"), F.col("id")))
        .where(F.col("is_checkin") & ~F.col("id").eqNullSafe(F.col("last_event")))
        .rows()
        .select("id", "serial_number", "primary_user", "in_force", "in_force.*")
    )
    verdict = (
        F.when(F.col("in_force").isNull(), "unknown")
        .when(is_inactive(), "ghost")
        .when(F.col("asset_owner").eqNullSafe(F.col("primary_user")), "ok")
        .otherwise("mismatch")
    )
    return enriched_checkins.select(
        F.col("id").alias("event_id"),
        "serial_number",
        "in_force.*",
        verdict.alias("verdict"),
    )


def _get_initial_records(assets: DataFrame) -> DataFrame:
    """Deduplicate assets by serial, keeping the first by asset ID, status and owner (nulls last)."""
    sort_columns = ("asset_id", "asset_status", "assigned_to_id")
    sort_key = F.struct(
        *(expr for name in sort_columns for expr in (F.isnull(name), F.col(name)))
    )
    by_serial = assets.dropna(subset="serial_number").groupBy("serial_number")
    return by_serial.agg(F.min(sort_key).alias("first")).select(
        "serial_number", "first.asset_status", "first.assigned_to_id"
    )
