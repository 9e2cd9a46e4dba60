"""Fleet hygiene queries that produce remediation lists for IT administrators."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetledger.plans import hygiene
from fleetledger.plans.cleaning import clean_assets, clean_employees
from fleetledger.queries.audit import CLEAN_ASSETS_SQL, CLEAN_EMPLOYEES_SQL
from fleetledger.sources.tables import read_tables

FEED_AS_OF = date(2025, 3, 1)


def disabled_employee_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices still owned or used by employees whose status is Disabled."""
    assets, enrollment, employees = read_tables(
        spark, data_dir, "master_assets", "master_enrollment", "master_employees"
    )
    return hygiene.find_disabled_employee_devices(
        assets, enrollment, clean_employees(employees)
    )


DISABLED_EMPLOYEE_DEVICES_SQL = f"""
WITH staff AS ({CLEAN_EMPLOYEES_SQL})
SELECT employee_id, serial_number, owns IS TRUE AS is_owner, uses IS TRUE AS is_user
FROM (SELECT DISTINCT assigned_to_id AS employee_id, serial_number, true AS owns FROM master_assets)
FULL JOIN (SELECT DISTINCT primary_user AS employee_id, serial_number, true AS uses
           FROM master_enrollment) USING (employee_id, serial_number)
WHERE serial_number IS NOT NULL AND employee_id IN (
    SELECT s.employee_id FROM staff s
    EXCEPT SELECT s.employee_id FROM staff s WHERE status IS DISTINCT FROM 'Disabled'
)
"""


def operating_system_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the operating system in the asset register with the one that devices report."""
    assets, enrollment = read_tables(
        spark, data_dir, "master_assets", "master_enrollment"
    )
    return hygiene.compute_os_drift(assets, enrollment)


OPERATING_SYSTEM_DRIFT_SQL = """
SELECT operating_system AS registered_os, os AS enrolled_os,
       count(DISTINCT serial_number) AS device_count, operating_system <> os AS differs
FROM master_assets JOIN master_enrollment USING (serial_number) GROUP BY 1, 2
"""


def unsupported_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active assets past end of support as of 1 January 2025, with an enrollment flag."""
    assets, enrollment = read_tables(
        spark, data_dir, "master_assets", "master_enrollment"
    )
    return hygiene.find_unsupported_devices(clean_assets(assets), enrollment)


UNSUPPORTED_DEVICES_SQL = f"""
SELECT asset_id, serial_number, device_category, assigned_to_id, eos_date,
       (DATE '2025-01-01' - eos_date)::INT AS days_unsupported,
       EXISTS (FROM master_enrollment e WHERE e.serial_number = a.serial_number) AS is_enrolled
FROM ({CLEAN_ASSETS_SQL}) a
WHERE asset_status IN ('In_Use', 'Under_Maintenance') AND eos_date < DATE '2025-01-01'
"""


def stale_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolled devices with no check-in during the 30 days before 1 March 2025."""
    enrollment, feed = read_tables(
        spark, data_dir, "master_enrollment", "enrollment_feed"
    )
    return hygiene.find_stale_devices(enrollment, feed, FEED_AS_OF)


STALE_DEVICES_SQL = """
SELECT serial_number, last_seen,
       (DATE '2025-03-01' - make_timestamp(epoch_us(last_seen))::DATE)::INT AS days_silent
FROM (SELECT e.serial_number, max(event_time) AS last_seen
      FROM (SELECT DISTINCT serial_number FROM master_enrollment) e
      LEFT JOIN enrollment_feed f ON f.serial_number = e.serial_number AND event_type = 'checkin'
          AND event_time < TIMESTAMPTZ '2025-03-01 00:00:00+00'
      GROUP BY 1)
WHERE serial_number IS NOT NULL AND (last_seen >= TIMESTAMPTZ '2025-01-30 00:00:00+00') IS NOT TRUE
"""


def owner_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new owners for active assets used mostly by one non-owner since 30 January 2025."""
    tables = read_tables(
        spark, data_dir, "master_assets", "enrollment_feed", "master_employees"
    )
    return hygiene.suggest_owner_corrections(
        *tables, since=FEED_AS_OF - timedelta(days=30)
    )


OWNER_CORRECTIONS_SQL = """
SELECT asset_id, serial_number, assigned_to_id, suggested_owner, user_checkins, all_checkins
FROM master_assets JOIN (
    SELECT serial_number, primary_user AS suggested_owner,
           count(DISTINCT event_id) AS user_checkins,
           sum(count(DISTINCT event_id)) OVER (PARTITION BY serial_number)::BIGINT AS all_checkins
    FROM enrollment_feed
    WHERE event_type = 'checkin' AND event_time >= TIMESTAMPTZ '2025-01-30 00:00:00+00'
    GROUP BY 1, 2
) USING (serial_number)
WHERE asset_status IN ('In_Use', 'Under_Maintenance')
  AND user_checkins >= 3 AND user_checkins > all_checkins / 2
  AND suggested_owner IN (SELECT employee_id FROM master_employees)
  AND suggested_owner IS DISTINCT FROM assigned_to_id
"""


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair spare laptops by row number with working employees who have no assigned asset."""
    assets, employees = read_tables(
        spark, data_dir, "master_assets", "master_employees"
    )
    return hygiene.assign_spare_laptops(assets, clean_employees(employees))


ZIP_BY_POSITION_SQL = f"""
WITH spares AS (
    SELECT DISTINCT serial_number FROM master_assets
    WHERE device_category = 'Laptop' AND asset_status = 'In_Storage' AND serial_number IS NOT NULL
), waiting AS (
    SELECT employee_id FROM ({CLEAN_EMPLOYEES_SQL}) WHERE status = 'Working'
    EXCEPT SELECT assigned_to_id FROM master_assets
)
FROM (SELECT row_number() OVER (ORDER BY serial_number) AS pair_no, * FROM spares)
FULL JOIN (SELECT row_number() OVER (ORDER BY employee_id) AS pair_no, * FROM waiting)
    USING (pair_no)
"""
