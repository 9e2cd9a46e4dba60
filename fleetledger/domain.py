"""Domain constants and predicates for the asset register and device management."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Asset statuses. A null or unlisted status is neither active nor inactive.
ACTIVE_STATUSES = ("In_Use", "Under_Maintenance")
INACTIVE_STATUSES = ("In_Storage", "Retired", "Lost")
RETIRED_STATUSES = ("Retired",)

# Device categories that must be enrolled in device management.
MANAGED_CATEGORIES = ("Laptop", "Desktop")

# Default value reported by firmware when no serial number is set; shared by many devices.
PLACEHOLDER_SERIAL = "0000000000"

# Staging tables and the views built on them.
STAGED_ASSETS = "stg_assets"
STAGED_EMPLOYEES = "dim_employees"
STAGED_ENROLLMENT = "stg_enrollment"
CLEAN_ASSETS = "trf_assets"
CLEAN_EMPLOYEES = "trf_employees"
AUDIT_VIEW = "fct_assets_audit"
REPORT_INPUTS = (CLEAN_ASSETS, STAGED_ENROLLMENT, CLEAN_EMPLOYEES)

DEFAULT_SEED = 42
DEFAULT_AS_OF = date(2025, 1, 1)


@dataclass(frozen=True)
class AuditPolicy:
    """Audit rules that classify asset statuses and list the categories requiring enrollment.

    An ``active`` asset must be enrolled and an ``inactive`` one must not be. ``retired`` is the
    subset of inactive statuses for which an unenrolled asset is out of scope for the audit.
    """

    active: tuple[str, ...] = ACTIVE_STATUSES
    inactive: tuple[str, ...] = INACTIVE_STATUSES
    retired: tuple[str, ...] = RETIRED_STATUSES
    managed_categories: tuple[str, ...] = MANAGED_CATEGORIES

    def __post_init__(self) -> None:
        for name, values in vars(self).items():
            if isinstance(values, str) or not values:
                raise ValueError(f"{name} must be a list of at least one value")
        if overlap := set(self.active) & set(self.inactive):
            raise ValueError(f"{min(overlap)} cannot be both active and inactive")
        if invalid_retired := set(self.retired) - set(self.inactive):
            raise ValueError(
                f"{min(invalid_retired)} is retired, so it must be inactive too"
            )


DEFAULT_POLICY = AuditPolicy()


def is_active(policy: AuditPolicy = DEFAULT_POLICY) -> Column:
    """Check whether the asset is in service; false for a null status."""
    return _is_in("asset_status", policy.active)


def is_inactive(policy: AuditPolicy = DEFAULT_POLICY) -> Column:
    """Check whether the asset is recorded as stored, retired or lost; false for a null status."""
    return _is_in("asset_status", policy.inactive)


def is_managed() -> Column:
    """Check whether the asset's category requires enrollment; false for a null category."""
    return _is_in("device_category", MANAGED_CATEGORIES)


def is_valid_event() -> Column:
    """Check whether a feed event has a non-null serial number and event time."""
    return F.col("serial_number").isNotNull() & F.col("event_time").isNotNull()


def is_checkin() -> Column:
    """Check whether a feed event is a valid check-in."""
    return (F.col("event_type") == "checkin") & is_valid_event()


def _is_in(col_name: str, values: tuple[str, ...]) -> Column:
    return F.col(col_name).isNotNull() & F.col(col_name).isin(*values)
