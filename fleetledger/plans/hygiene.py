"""Operational reports that list devices needing action from fleet administrators."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.domain import DEFAULT_AS_OF, is_active, is_checkin
from fleetledger.functions.dates import utc_date, utc_midnight
from fleetledger.operators.joins import skew_join, flag_members, lookup_join
from fleetledger.operators.ranking import zip_by_position
from fleetledger.operators.skew import find_skewed_keys_per_table, find_skewed_keys


def find_disabled_employee_devices(
    assets: DataFrame, enrollment: DataFrame, clean_employees: DataFrame
) -> DataFrame:
    """Return devices still owned or used by an employee whose records are all disabled."""
    disabled_employees = (
        clean_employees.groupBy("employee_id")
        .agg(F.bool_and(F.col("status").eqNullSafe("Disabled")).alias("is_disabled"))
        .where("is_disabled")
    )
    employee_devices = (
        assets.select("assigned_to_id", "serial_number", F.lit(True))
        .union(enrollment.select("primary_user", "serial_number", F.lit(False)))
        .toDF("employee_id", "serial_number", "owns")
        .dropna()
    )
    return (
        lookup_join(employee_devices, disabled_employees, "employee_id", "semi")
        .groupBy("employee_id", "serial_number")
        .agg(
            F.bool_or("owns").alias("is_owner"),
            F.bool_or(~F.col("owns")).alias("is_user"),
        )
    )


def compute_os_drift(assets: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Count devices by registered and enrolled operating system, flagging mismatches."""
    registered = assets.select(
        "serial_number", F.col("operating_system").alias("registered_os")
    )
    enrolled = enrollment.select("serial_number", F.col("os").alias("enrolled_os"))
    skewed_keys = find_skewed_keys_per_table(
        assets.select("serial_number"), enrollment.select("serial_number")
    )
    return (
        skew_join(
            registered.distinct(),
            enrolled.distinct(),
            "serial_number",
            heavy=skewed_keys,
        )
        .groupBy("registered_os", "enrolled_os")
        .agg(F.count("*").alias("device_count"))
        .withColumn("differs", F.col("registered_os") != F.col("enrolled_os"))
    )


def find_unsupported_devices(
    clean_assets: DataFrame, enrollment: DataFrame, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return active assets past their end-of-support date, with an ``is_enrolled`` flag."""
    unsupported = clean_assets.where(is_active() & (F.col("eos_date") < as_of)).select(
        "asset_id",
        "serial_number",
        "device_category",
        "assigned_to_id",
        "eos_date",
        F.datediff(F.lit(as_of), "eos_date").alias("days_unsupported"),
    )
    return flag_members(
        unsupported, enrollment.select("serial_number"), "serial_number", "is_enrolled"
    )


def find_stale_devices(
    enrollment: DataFrame, feed: DataFrame, as_of: date, stale_days: int = 30
) -> DataFrame:
    """Return enrolled devices with no check-in during the ``stale_days`` UTC days before ``as_of``."""
    last_seen = F.col("last_seen")
    latest_checkins = (
        feed.where(is_checkin() & (F.col("event_time") < utc_midnight(as_of)))
        .groupBy("serial_number")
        .agg(F.max("event_time").alias("last_seen"))
    )
    return (
        enrollment.select("serial_number")
        .dropna()
        .distinct()
        .join(latest_checkins, "serial_number", "left")
        .where(
            last_seen.isNull()
            | (last_seen < utc_midnight(as_of - timedelta(stale_days)))
        )
        .withColumn("days_silent", F.datediff(F.lit(as_of), utc_date(last_seen)))
    )


def suggest_owner_corrections(
    assets: DataFrame,
    feed: DataFrame,
    employees: DataFrame,
    since: date,
    min_checkins: int = 3,
) -> DataFrame:
    """Return active assets whose registered owner differs from their majority user.

    ``suggested_owner`` is the employee who made more than half of the device's check-ins on or
    after ``since``, and at least ``min_checkins``. This excludes borrowers and shared devices.
    """
    recent_checkins = feed.where(
        is_checkin() & (F.col("event_time") >= utc_midnight(since))
    )
    counts_per_user = (
        recent_checkins.select(
            "event_id", "serial_number", F.col("primary_user").alias("suggested_owner")
        )
        .distinct()
        .groupBy("serial_number", "suggested_owner")
        .count()
    )
    user_checkins = F.col("user_checkins")
    all_checkins = F.col("all_checkins")
    majority_users = (
        counts_per_user.groupBy("serial_number")
        .agg(
            F.max_by("suggested_owner", "count").alias("suggested_owner"),
            F.max("count").alias("user_checkins"),
            F.sum("count").alias("all_checkins"),
        )
        .where((user_checkins >= min_checkins) & (2 * user_checkins > all_checkins))
    )
    employee_ids = employees.select(
        F.col("employee_id").alias("suggested_owner")
    ).distinct()
    skewed_users = find_skewed_keys(recent_checkins, "primary_user")
    suggestions = lookup_join(
        majority_users, employee_ids, "suggested_owner", "semi", heavy=skewed_users
    )
    active_assets = assets.where(is_active()).select(
        "asset_id", "serial_number", "assigned_to_id"
    )
    return lookup_join(active_assets, suggestions, "serial_number", "inner").where(
        ~F.col("assigned_to_id").eqNullSafe(F.col("suggested_owner"))
    )


def assign_spare_laptops(assets: DataFrame, clean_employees: DataFrame) -> DataFrame:
    """Pair laptops in storage with working employees who own no asset, by serial and ID order."""
    is_spare = (F.col("device_category") == "Laptop") & (
        F.col("asset_status") == "In_Storage"
    )
    spares = assets.where(is_spare).select("serial_number").dropna().distinct()
    working_employees = (
        clean_employees.where(F.col("status") == "Working")
        .select("employee_id")
        .distinct()
    )
    owners = assets.select(F.col("assigned_to_id").alias("employee_id")).distinct()
    employees_without_assets = working_employees.join(owners, "employee_id", "anti")
    return zip_by_position(
        spares, employees_without_assets, ["serial_number"], ["employee_id"]
    )
