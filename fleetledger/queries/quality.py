"""Data quality queries: findings, summary report and spending by department."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.plans import quality_report as quality_job
from fleetledger.plans.cleaning import clean_assets, clean_employees
from fleetledger.plans.quality import QualityAnalysis
from fleetledger.queries.audit import (
    CLEAN_ASSETS_SQL,
    CLEAN_EMPLOYEES_SQL,
    audit_sql,
    build_warehouse,
)
from fleetledger.sources.tables import read_tables

_INPUTS = ("master_assets", "master_enrollment", "master_employees")


def _build_quality_analysis(spark: SparkSession, data_dir: str) -> QualityAnalysis:
    assets, enrollment, employees = read_tables(spark, data_dir, *_INPUTS)
    return QualityAnalysis(clean_assets(assets), enrollment, clean_employees(employees))


def reconcile_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join assets with enrollment, adding owner details and a merge indicator."""
    return _build_quality_analysis(spark, data_dir).wide()


RECONCILE_WIDE_SQL = f"""
SELECT a.* EXCLUDE (present) REPLACE (coalesce(a.serial_number, e.serial_number) AS serial_number),
       e.* EXCLUDE (present, serial_number), o.*,
       CASE WHEN a.present AND e.present THEN 'Both'
            WHEN a.present THEN 'Asset Only' ELSE 'Enrollment Only' END AS merge_type
FROM (SELECT *, true AS present FROM ({CLEAN_ASSETS_SQL})) a
FULL JOIN (SELECT *, true AS present FROM master_enrollment) e
    ON a.serial_number IS NOT DISTINCT FROM e.serial_number
LEFT JOIN ({CLEAN_EMPLOYEES_SQL}) o ON o.employee_id = a.assigned_to_id
"""


def missing_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active assets that are not enrolled in device management."""
    return _build_quality_analysis(spark, data_dir).missing_enrollment()


MISSING_ENROLLMENT_SQL = f"""
SELECT serial_number, asset_status, assigned_to_id FROM ({RECONCILE_WIDE_SQL})
WHERE merge_type = 'Asset Only' AND asset_status IN ('In_Use', 'Under_Maintenance')
"""


def ghost_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices recorded as in storage, retired or lost that are still enrolled."""
    return _build_quality_analysis(spark, data_dir).ghost_devices()


GHOST_DEVICES_SQL = f"""
SELECT serial_number, asset_status, primary_user FROM ({RECONCILE_WIDE_SQL})
WHERE merge_type = 'Both' AND asset_status IN ('In_Storage', 'Retired', 'Lost')
"""


def mismatch_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolled devices whose primary user does not match the recorded owner."""
    return _build_quality_analysis(spark, data_dir).mismatch_user()


MISMATCH_USER_SQL = f"""
SELECT serial_number, asset_status, assigned_to_id, primary_user FROM ({RECONCILE_WIDE_SQL})
WHERE merge_type = 'Both' AND (assigned_to_id = primary_user) IS NOT TRUE
"""


def virtual_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolled devices whose primary user is not in the employee table."""
    return _build_quality_analysis(spark, data_dir).virtual_employees()


VIRTUAL_EMPLOYEES_SQL = f"""
SELECT serial_number, asset_status, assigned_to_id, primary_user FROM ({RECONCILE_WIDE_SQL})
WHERE merge_type = 'Both'
  AND (primary_user IN (SELECT m.employee_id FROM master_employees m)) IS NOT TRUE
"""


def findings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five missing enrollments and first five ghost devices by serial number."""
    return _build_quality_analysis(spark, data_dir).findings_preview()


FINDINGS_PREVIEW_SQL = f"""
SELECT finding,
       row_number() OVER (PARTITION BY finding ORDER BY serial_number, asset_status, person_id)::INT
           AS rank_no,
       serial_number, asset_status, person_id
FROM (SELECT 'Missing Enrollment', * FROM ({MISSING_ENROLLMENT_SQL})
      UNION ALL SELECT 'Ghost Devices', * FROM ({GHOST_DEVICES_SQL})
     ) found(finding, serial_number, asset_status, person_id)
QUALIFY rank_no <= 5
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and counts per finding type from published tables, and log the text report."""
    return quality_job.build_quality_report(
        build_warehouse(spark, data_dir, *_INPUTS)
    ).summary


QUALITY_REPORT_SQL = f"""
SELECT metric, row_count,
       CASE WHEN metric IN ('Missing Enrollment', 'Ghost Devices')
            THEN 100 * row_count / nullif(asset_rows, 0) END AS pct_of_assets,
       printf('%.1f%%', pct_of_assets) AS pct_text
FROM (SELECT 'Total Assets Evaluated', count(*) FROM master_assets
      UNION ALL SELECT 'Total Enrollment Records', count(*) FROM master_enrollment
      UNION ALL SELECT 'Missing Enrollment', count(*) FROM ({MISSING_ENROLLMENT_SQL})
      UNION ALL SELECT 'Ghost Devices', count(*) FROM ({GHOST_DEVICES_SQL})
      UNION ALL SELECT 'Mismatch User', count(*) FROM ({MISMATCH_USER_SQL})
      UNION ALL SELECT 'Virtual Employee', count(*) FROM ({VIRTUAL_EMPLOYEES_SQL})
     ) counted(metric, row_count),
     (SELECT count(*) AS asset_rows FROM master_assets)
"""


def department_investment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset count and total purchase cost by the owner's department."""
    return _build_quality_analysis(spark, data_dir).department_investment()


DEPARTMENT_INVESTMENT_SQL = f"""
SELECT department, count(serial_number) AS asset_count,
       coalesce(sum(purchase_price_usd), 0) AS total_investment_usd,
       row_number() OVER (ORDER BY count(serial_number) DESC, department)::INT AS rank_no
FROM ({RECONCILE_WIDE_SQL}) WHERE department IS NOT NULL GROUP BY department
"""


def audit_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate audit status against the four quality checks to show where they disagree."""
    return _build_quality_analysis(spark, data_dir).audit_disagreement()


AUDIT_DISAGREEMENT_SQL = f"""
SELECT audit_status,
       (a.state = 'active' AND NOT paired) IS TRUE AS is_missing,
       paired AND a.state = 'inactive' AS is_ghost,
       paired AND (asset_owner = enrolled_user) IS NOT TRUE AS is_mismatch,
       paired AND known IS NOT TRUE AS is_virtual,
       count(*) AS row_count
FROM (SELECT *, a.state IS NOT NULL AND e.present IS NOT NULL AS paired,
             enrolled_user IN (SELECT employee_id FROM master_employees) AS known
      FROM ({audit_sql()}))
GROUP BY ALL
"""
