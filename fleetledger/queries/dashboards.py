"""Queries that build the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.plans import dashboards
from fleetledger.plans.cleaning import clean_assets, clean_employees
from fleetledger.queries.audit import CLEAN_ASSETS_SQL, CLEAN_EMPLOYEES_SQL, audit_sql
from fleetledger.sources.tables import read_table, read_tables

_AUDIT_INPUTS = ("master_assets", "master_enrollment")


def executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide KPIs: asset counts, cost totals and the share of healthy audit rows."""
    return dashboards.executive_overview(*read_tables(spark, data_dir, *_AUDIT_INPUTS))


EXECUTIVE_OVERVIEW_SQL = f"""
WITH audit AS ({audit_sql()})
SELECT count(*) AS asset_count,
       count(*) FILTER (asset_status IN ('In_Use', 'Under_Maintenance')) AS active_count,
       coalesce(sum(purchase_price_usd), 0) AS purchase_total,
       coalesce(sum(replacement_cost), 0) AS replacement_total,
       coalesce(sum(maintenance_cost), 0) AS maintenance_total,
       (SELECT count(*) FROM audit) AS audit_rows,
       (SELECT avg((audit_status LIKE 'Healthy%')::INT) FROM audit) AS healthy_share
FROM master_assets
"""


def audit_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each audit status within each device category."""
    return dashboards.audit_compliance(*read_tables(spark, data_dir, *_AUDIT_INPUTS))


AUDIT_COMPLIANCE_SQL = f"""
SELECT device_category, audit_status, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY device_category) AS share
FROM ({audit_sql()}) GROUP BY 1, 2
"""


def inventory_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assets by category, manufacturer and age as of 1 January 2025."""
    assets = read_table(spark, data_dir, "master_assets")
    return dashboards.inventory_lifecycle(clean_assets(assets))


INVENTORY_LIFECYCLE_SQL = f"""
SELECT device_category, manufacturer,
       CASE WHEN purchase_date <= DATE '2025-01-01'
            THEN year(age(DATE '2025-01-01', purchase_date))::INT END AS age_years,
       count(*) AS asset_count
FROM ({CLEAN_ASSETS_SQL}) GROUP BY ALL
"""


def enrollment_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolled devices and their discrepancies by Entra join type and operating system."""
    return dashboards.enrollment_compliance(
        *read_tables(spark, data_dir, *_AUDIT_INPUTS)
    )


ENROLLMENT_COMPLIANCE_SQL = f"""
SELECT e.entra_join_type, e.os, count(*) AS enrolled_rows,
       count(*) FILTER (audit_status = 'Ghost Device') AS ghost_rows,
       count(*) FILTER (audit_status = 'Mismatch User') AS mismatch_rows,
       count(*) FILTER (audit_status LIKE 'Unknown%') AS unknown_rows,
       count(*) FILTER (e.windows_device_autopilot) AS autopilot_rows
FROM ({audit_sql()}) WHERE e.present GROUP BY 1, 2
"""


def user_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return asset count and value by department and employee, including those with no assets."""
    assets, employees = read_tables(
        spark, data_dir, "master_assets", "master_employees"
    )
    return dashboards.user_assignment(assets, clean_employees(employees))


USER_ASSIGNMENT_SQL = f"""
SELECT department, employee_id, count(assigned_to_id) AS asset_count,
       coalesce(sum(purchase_price_usd), 0) AS asset_value
FROM (SELECT DISTINCT department, employee_id FROM ({CLEAN_EMPLOYEES_SQL}))
LEFT JOIN master_assets ON assigned_to_id = employee_id
GROUP BY ALL
"""
