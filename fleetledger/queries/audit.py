"""Queries for the cleaned views, the audit and the reports built on them."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger import domain, schemas
from fleetledger.plans import audit, refresh, snapshots, star_schema
from fleetledger.sources.tables import read_table, read_tables
from fleetledger.sources.warehouse import Warehouse

_STAGED_AS = {
    "master_assets": domain.STAGED_ASSETS,
    "master_employees": domain.STAGED_EMPLOYEES,
    "master_enrollment": domain.STAGED_ENROLLMENT,
    "prior_enrollment": domain.STAGED_ENROLLMENT,
}


def build_warehouse(spark: SparkSession, data_dir: str, *names: str) -> Warehouse:
    """Stage the named tables in a new warehouse and publish every view whose inputs exist."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.replace_all(
        {_STAGED_AS[name]: read_table(spark, data_dir, name) for name in names}
    )
    refresh.publish_views(warehouse)
    return warehouse


def parse_date_sql(text: str) -> str:
    """Build a DuckDB expression that parses a strict ``yyyy-MM-dd`` date, or is null if invalid."""
    format_check = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"(CASE WHEN {format_check} THEN try_cast({text} AS DATE) END)"


def audit_sql(
    assets: str = "master_assets", enrollment: str = "master_enrollment"
) -> str:
    """Build the audit SQL for two relations, exposing the source rows as structs ``a`` and ``e``."""
    return f"""
    SELECT coalesce(a.serial_number, e.serial_number) AS serial_number, a.asset_status,
           a.device_category, a.assigned_to_id AS asset_owner, e.primary_user AS enrolled_user,
           CASE WHEN a.serial_number IS NULL THEN 'Unknown Asset (Enrollment only)'
                WHEN e.present AND a.state = 'inactive' THEN 'Ghost Device'
                WHEN a.exempt THEN 'Out Of Enrollment Scope'
                WHEN e.present IS NULL AND a.state = 'active'
                    THEN 'Missing Enrollment (Active Device)'
                WHEN e.present IS NULL
                    OR (a.state <> 'active' AND coalesce(asset_owner, enrolled_user) IS NULL)
                    THEN 'Healthy (Asset in Storage)'
                WHEN asset_owner IS NOT DISTINCT FROM enrolled_user THEN 'Healthy'
                ELSE 'Mismatch User' END AS audit_status,
           a, e
    FROM (SELECT *,
                 CASE WHEN asset_status IN ('In_Use', 'Under_Maintenance') THEN 'active'
                      WHEN asset_status IN ('In_Storage', 'Retired', 'Lost') THEN 'inactive'
                      ELSE 'other' END AS state,
                 asset_status = 'Retired' OR device_category NOT IN ('Laptop', 'Desktop') AS exempt
          FROM {assets}) a
    FULL JOIN (SELECT *, true AS present FROM {enrollment}) e ON a.serial_number = e.serial_number
    """


def clean_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published asset register view, with its four date columns parsed."""
    return build_warehouse(spark, data_dir, "master_assets").read(domain.CLEAN_ASSETS)


CLEAN_ASSETS_SQL = f"""
SELECT * REPLACE ({", ".join(f"{parse_date_sql(name)} AS {name}" for name in schemas.ASSET_DATE_COLUMNS)})
FROM master_assets
"""


def clean_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published employee view, with strings trimmed and ``join_date`` parsed."""
    return build_warehouse(spark, data_dir, "master_employees").read(
        domain.CLEAN_EMPLOYEES
    )


CLEAN_EMPLOYEES_SQL = f"""
SELECT employee_id, trim(full_name, ' ') AS full_name, trim(department, ' ') AS department,
       trim("position", ' ') AS "position", {parse_date_sql("join_date")} AS join_date,
       trim(status, ' ') AS status
FROM master_employees
"""


def asset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published audit of assets against enrollment, with one of seven statuses per row."""
    return build_warehouse(spark, data_dir, "master_assets", "master_enrollment").read(
        domain.AUDIT_VIEW
    )


ASSET_AUDIT_SQL = f"SELECT * EXCLUDE (a, e) FROM ({audit_sql()})"


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many devices are in each audit state."""
    return audit.audit_summary(
        *read_tables(spark, data_dir, "master_assets", "master_enrollment")
    )


AUDIT_SUMMARY_SQL = (
    f"SELECT audit_status, count(*) AS row_count FROM ({audit_sql()}) GROUP BY 1"
)


def inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema, row count and null counts of published assets, enrollment and employees."""
    tables = ("master_assets", "master_employees", "master_enrollment")
    return refresh.build_inventory_report(build_warehouse(spark, data_dir, *tables))


INVENTORY_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{relation}' AS table_name, {position} AS ordinal_position, '{name}' AS column_name,
           replace(lower(typeof(any_value("{name}"))), 'varchar', 'string') AS data_type,
           true AS is_nullable, count(*) AS row_count, count(*) - count("{name}") AS null_count
    FROM ({source_sql})
    """
    for relation, source_sql, schema in (
        ("trf_assets", CLEAN_ASSETS_SQL, schemas.ASSETS),
        ("stg_enrollment", "FROM master_enrollment", schemas.ENROLLMENT),
        ("trf_employees", CLEAN_EMPLOYEES_SQL, schemas.EMPLOYEES),
    )
    for position, name in enumerate(schema.names, start=1)
)


def audit_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit as a star schema and count the stored facts by dimension attributes."""
    warehouse = Warehouse.in_scratch(spark)
    star_schema.write_star_schema(
        warehouse, *read_tables(spark, data_dir, "master_assets", "master_enrollment")
    )
    return star_schema.count_facts(
        warehouse, "device_category", "manufacturer", "campus", "audit_status"
    )


AUDIT_STAR_SCHEMA_SQL = f"""
SELECT device_category, a.manufacturer, a.campus, audit_status, count(*) AS row_count
FROM ({audit_sql()}) GROUP BY ALL
"""


def audit_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices by audit status transition between the prior and current snapshots."""
    return snapshots.count_audit_transitions(
        *read_tables(
            spark, data_dir, "master_assets", "prior_enrollment", "master_enrollment"
        )
    )


AUDIT_TRANSITIONS_SQL = f"""
SELECT earlier.audit_status AS prior_status, later.audit_status AS current_status,
       count(*) AS device_count
FROM (SELECT DISTINCT serial_number, audit_status
      FROM ({audit_sql(enrollment="prior_enrollment")})) earlier
FULL JOIN (SELECT DISTINCT serial_number, audit_status FROM ({audit_sql()})) later
    USING (serial_number)
WHERE serial_number IS NOT NULL
GROUP BY ALL
"""


def enrollment_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices added, removed or changed between the prior and current snapshots."""
    return snapshots.diff_enrollment_snapshots(
        *read_tables(spark, data_dir, "prior_enrollment", "master_enrollment")
    )


ENROLLMENT_SNAPSHOT_DIFF_SQL = f"""
WITH earlier AS (SELECT DISTINCT {", ".join(schemas.ENROLLMENT.names)} FROM prior_enrollment),
later AS (SELECT DISTINCT * FROM master_enrollment),
differing AS ((FROM earlier EXCEPT FROM later) UNION (FROM later EXCEPT FROM earlier)),
counted AS (
    SELECT DISTINCT serial_number,
           (SELECT count(*) FROM earlier WHERE serial_number = d.serial_number) AS prior_rows,
           (SELECT count(*) FROM later WHERE serial_number = d.serial_number) AS current_rows
    FROM differing d WHERE serial_number IS NOT NULL
)
SELECT serial_number,
       CASE 0 WHEN prior_rows THEN 'added' WHEN current_rows THEN 'removed' ELSE 'changed' END
           AS change_kind,
       prior_rows, current_rows
FROM counted
"""
