"""Asset change log queries: upsert, SCD Type 2 history and point-in-time audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetledger import schemas
from fleetledger.plans import history
from fleetledger.plans.backfill import FINDING_STATUSES, AuditHistory
from fleetledger.plans.incremental import AssetRegisterTable
from fleetledger.queries.audit import audit_sql
from fleetledger.sources.scratch import new_scratch_path
from fleetledger.sources.tables import read_table, read_tables
from fleetledger.sources.warehouse import Warehouse

FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2025, 2, 28)

CHECKINS_SQL = """
SELECT DISTINCT * FROM enrollment_feed
WHERE event_type = 'checkin' AND serial_number IS NOT NULL AND event_time IS NOT NULL
"""


def asset_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the asset register table, merge all inserts, updates and deletes, and return it."""
    assets, changes = read_tables(spark, data_dir, "master_assets", "asset_changes")
    register = AssetRegisterTable(spark, new_scratch_path(spark, "register"))
    register.create(assets)
    register.merge(changes)
    return register.read()


ASSET_UPSERT_SQL = f"""
FROM master_assets ANTI JOIN asset_changes USING (asset_id)
UNION ALL
SELECT {", ".join(schemas.ASSETS.names)}
FROM (SELECT DISTINCT ON (asset_id) * FROM asset_changes ORDER BY changed_at DESC, change_id DESC)
WHERE change_type <> 'delete'
"""


def asset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each asset's status, owner and campus."""
    changes = read_table(spark, data_dir, "asset_changes")
    warehouse = Warehouse.in_scratch(spark)
    warehouse.replace(history.HISTORY_TABLE, history.build_asset_history(changes))
    return warehouse.read(history.HISTORY_TABLE)


ASSET_HISTORY_SQL = """
WITH instants AS (
    SELECT DISTINCT ON (asset_id, changed_at) *, change_type = 'delete' AS gone,
           [asset_status, assigned_to_id, campus] AS state
    FROM asset_changes ORDER BY change_id DESC
), turns AS (
    FROM instants WINDOW past AS (PARTITION BY asset_id ORDER BY changed_at)
    QUALIFY gone OR lag(gone, 1, true) OVER past OR state IS DISTINCT FROM lag(state) OVER past
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY asset_id ORDER BY changed_at) AS valid_to
    FROM turns
)
SELECT asset_id, row_number() OVER (PARTITION BY asset_id ORDER BY changed_at)::INT AS version_no,
       asset_status, assigned_to_id, campus, changed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM periods WHERE NOT gone
"""


def checkin_point_in_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each check-in against the device's asset record as of the event time."""
    return history.build_point_in_time_audit(
        *read_tables(
            spark, data_dir, "master_assets", "asset_changes", "enrollment_feed"
        )
    )


CHECKIN_POINT_IN_TIME_AUDIT_SQL = f"""
WITH records AS (
    SELECT serial_number, changed_at, change_id, asset_id, asset_status, assigned_to_id
    FROM asset_changes WHERE change_type <> 'delete'
    UNION ALL
    SELECT serial_number, NULL, NULL, asset_id, asset_status, assigned_to_id FROM master_assets
)
SELECT event_id, c.serial_number, change_id, asset_status, assigned_to_id AS asset_owner,
       CASE WHEN r.serial_number IS NULL THEN 'unknown'
            WHEN asset_status IN ('In_Storage', 'Retired', 'Lost') THEN 'ghost'
            WHEN assigned_to_id IS DISTINCT FROM primary_user THEN 'mismatch'
            ELSE 'ok' END AS verdict
FROM ({CHECKINS_SQL}) c
LEFT JOIN records r ON r.serial_number = c.serial_number AND (changed_at > event_time) IS NOT TRUE
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY changed_at DESC, change_id DESC, asset_id, asset_status, assigned_to_id
) = 1
"""


def _replay_audit_history(spark: SparkSession, data_dir: str) -> AuditHistory:
    table_names = (
        "master_assets",
        "master_enrollment",
        "asset_changes",
        "enrollment_feed",
    )
    return AuditHistory.replay(
        *read_tables(spark, data_dir, *table_names), FIRST_DAY, LAST_DAY
    )


def _daily_audit_sql(day: date) -> str:
    def snapshot_sql(
        table: str, changes: str, key: str, time_col: str, seq_col: str, keep_if: str
    ) -> str:
        changes_to_date = f"(FROM {changes} WHERE {time_col} < DATE '{day}' + 1)"
        return f"""(
            FROM {table} ANTI JOIN {changes_to_date} USING ({key})
            UNION ALL
            SELECT {", ".join(schemas.TABLES[table].names)} FROM {changes_to_date}
            QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {time_col} DESC, {seq_col} DESC) = 1
                AND {keep_if}
        )"""

    asset_args = (
        "master_assets",
        "asset_changes",
        "asset_id",
        "changed_at",
        "change_id",
    )
    events_sql = "(FROM enrollment_feed WHERE serial_number IS NOT NULL)"
    enrollment_args = (
        "master_enrollment",
        events_sql,
        "serial_number",
        "event_time",
        "event_id",
    )
    audit_query = audit_sql(
        snapshot_sql(*asset_args, "change_type <> 'delete'"),
        snapshot_sql(*enrollment_args, "event_type <> 'unenroll'"),
    )
    return f"SELECT DATE '{day}' AS audit_date, serial_number, audit_status FROM ({audit_query})"


DAILY_AUDITS_SQL = " UNION ALL ".join(
    _daily_audit_sql(date.fromordinal(ordinal))
    for ordinal in range(FIRST_DAY.toordinal(), LAST_DAY.toordinal() + 1)
)


def audit_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily audit status counts for January and February 2025."""
    return _replay_audit_history(spark, data_dir).store_counts(
        Warehouse.in_scratch(spark)
    )


AUDIT_BACKFILL_SQL = f"""
SELECT audit_date, audit_status, count(*) AS row_count FROM ({DAILY_AUDITS_SQL}) GROUP BY ALL
"""


def finding_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open and close dates of each device's findings in January and February 2025."""
    return _replay_audit_history(spark, data_dir).finding_lifetimes()


FINDING_LIFETIMES_SQL = f"""
SELECT serial_number, audit_status, min(audit_date) AS opened_on,
       nullif(max(audit_date), DATE '{LAST_DAY}') + 1 AS closed_on, count(*)::INT AS days_open
FROM (SELECT *, audit_date - (row_number() OVER (
                 PARTITION BY serial_number, audit_status ORDER BY audit_date))::INT AS run
      FROM (SELECT DISTINCT * FROM ({DAILY_AUDITS_SQL})
            WHERE serial_number IS NOT NULL AND audit_status IN {FINDING_STATUSES}))
GROUP BY serial_number, audit_status, run
"""
