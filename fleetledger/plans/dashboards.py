"""Reporting tables for the five dashboard pages."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.domain import DEFAULT_AS_OF, REPORT_INPUTS, is_active
from fleetledger.functions.dates import completed_years
from fleetledger.functions.numbers import total
from fleetledger.plans import audit
from fleetledger.plans.finance import build_cost_aggregates
from fleetledger.sources.warehouse import Warehouse


def write_dashboard_tables(
    warehouse: Warehouse, as_of: date = DEFAULT_AS_OF
) -> list[str]:
    """Write the five dashboard tables from the published views and return their names."""
    assets, enrollment, employees = map(warehouse.read, REPORT_INPUTS)
    tables = {
        "rpt_executive_overview": executive_overview(assets, enrollment),
        "rpt_audit_compliance": audit_compliance(assets, enrollment),
        "rpt_inventory_lifecycle": inventory_lifecycle(assets, as_of),
        "rpt_enrollment_compliance": enrollment_compliance(assets, enrollment),
        "rpt_user_assignment": user_assignment(assets, employees),
    }
    warehouse.replace_all(tables)
    return list(tables)


def executive_overview(assets: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Return a single row with fleet size, fleet cost and the share of healthy audit rows."""
    healthy_count = _count_rows_with_status(audit.HEALTHY, audit.IN_STORAGE)
    audit_metrics = audit.weighted_audit(assets, enrollment).agg(
        F.struct(
            total("row_count").alias("audit_rows"),
            F.try_divide(healthy_count, F.sum("row_count")).alias("healthy_share"),
        )
    )
    fleet_metrics = assets.agg(
        F.count("*").alias("asset_count"),
        F.count_if(is_active()).alias("active_count"),
        *build_cost_aggregates(),
    )
    return fleet_metrics.select("*", F.inline(F.array(audit_metrics.scalar())))


def audit_compliance(assets: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Return the count and share of each audit status within each device category."""
    weighted_df = audit.weighted_audit(assets, enrollment)
    counts = audit.sum_row_counts(weighted_df, "device_category", "audit_status")
    category_total = F.sum("row_count").over(Window.partitionBy("device_category"))
    return counts.withColumn("share", F.col("row_count") / category_total)


def inventory_lifecycle(
    clean_assets: DataFrame, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count assets by category, manufacturer and completed years since purchase."""
    age = completed_years(F.col("purchase_date"), as_of).alias("age_years")
    grouped = clean_assets.groupBy("device_category", "manufacturer", age)
    return grouped.agg(F.count("*").alias("asset_count"))


def enrollment_compliance(assets: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Count enrolled audit rows and their discrepancies by Entra join type and operating system."""
    enrollment_columns = ["entra_join_type", "os", "windows_device_autopilot"]
    weighted_df = audit.weighted_audit(
        assets, enrollment, enrollment_columns=enrollment_columns
    )
    return (
        weighted_df.where("has_enrollment")
        .groupBy("entra_join_type", "os")
        .agg(
            total("row_count").alias("enrolled_rows"),
            _count_rows_with_status(audit.GHOST).alias("ghost_rows"),
            _count_rows_with_status(audit.MISMATCH).alias("mismatch_rows"),
            _count_rows_with_status(audit.UNKNOWN).alias("unknown_rows"),
            _count_rows_where(F.col("windows_device_autopilot")).alias(
                "autopilot_rows"
            ),
        )
    )


def user_assignment(assets: DataFrame, clean_employees: DataFrame) -> DataFrame:
    """Return asset count and value per department and employee, including those with no assets."""
    owner_totals = assets.groupBy(F.col("assigned_to_id").alias("employee_id")).agg(
        F.count("*").alias("asset_count"),
        F.sum("purchase_price_usd").alias("asset_value"),
    )
    employee_departments = clean_employees.select(
        "department", "employee_id"
    ).distinct()
    return employee_departments.join(owner_totals, "employee_id", "left").select(
        "department",
        "employee_id",
        F.zeroifnull("asset_count").alias("asset_count"),
        F.zeroifnull("asset_value").alias("asset_value"),
    )


def _count_rows_where(condition: Column) -> Column:
    return total(F.when(condition, F.col("row_count")))


def _count_rows_with_status(*statuses: str) -> Column:
    return _count_rows_where(F.col("audit_status").isin(*statuses))
