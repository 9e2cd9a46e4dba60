"""Generate enrollment data with injected faults from an asset register, to measure audit recall."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.domain import is_active, is_managed
from fleetledger.functions import draws
from fleetledger.operators import injection
from fleetledger.operators.copies import number_duplicates
from fleetledger.operators.ranking import NumberedRows
from fleetledger.operators.sampling import (
    assign_quota,
    exact_sample_condition,
    sample_size,
)
from fleetledger.operators.skew import HeavyKeys
from fleetledger.plans import audit
from fleetledger.sources.scratch import materialize

# User ID injected as an orphan foreign key, representing a user who is not an employee.
ORPHAN_USER_ID = "NV-999"

_DEVICE_COLUMNS = ("serial_number", "asset_status", "assigned_to_id")


@dataclass(frozen=True)
class FaultRates:
    """Fault injection rates. Each is a fraction of its own population, and sample sizes are exact."""

    enrolled_of_active: float = 0.97
    ghosts_of_inactive: float = 0.05
    wrong_users_of_enrolled: float = 0.12
    swapped_of_wrong_users: Fraction = Fraction(10, 12)


def inject_faults(
    assets: DataFrame, roster: NumberedRows, seed: int, rates: FaultRates = FaultRates()
) -> DataFrame:
    """Sample the laptops and desktops to enroll and assign their users, injecting faults.

    Unsampled active devices become missing enrollments, and sampled non-active devices become
    ghost devices. ``fault`` is ``swapped`` if the user is an employee other than the owner,
    ``orphan`` if the user is not an employee, and ``none`` otherwise. ``ticket`` is a random
    number that distinguishes duplicate rows in later random draws.
    """
    enrolled, enrolled_count = _sample_enrolled_devices(assets, seed, rates)
    fault_type = injection.assign_fault_types(
        enrolled,
        enrolled_count,
        rates.wrong_users_of_enrolled,
        rates.swapped_of_wrong_users,
        seed,
    )
    user_column = "primary_user"
    fault = F.col("fault")
    swap_draw = draws.uniform(seed, "swap", ["ticket"])
    df = enrolled.select(
        *_DEVICE_COLUMNS,
        draws.uniform(seed, "ticket", enrolled.columns).alias("ticket"),
        F.col("assigned_to_id").alias(user_column),
        fault_type.alias("fault"),
    )
    df = injection.inject_orphan_keys(
        df, user_column, roster, ORPHAN_USER_ID, fault == injection.ORPHAN
    )
    return injection.swap_keys(
        df, user_column, roster, swap_draw, fault == injection.SWAPPED
    )


def generate_enrollment(
    assets: DataFrame,
    roster: NumberedRows,
    profiles: DataFrame,
    seed: int,
    rates: FaultRates = FaultRates(),
) -> DataFrame:
    """Generate an enrollment extract with asset status, owner and injected fault columns appended."""
    with_profiles = assign_quota(
        inject_faults(assets, roster, seed, rates), profiles, seed, key="ticket"
    )
    return with_profiles.select(
        *schemas.ENROLLMENT.names, "asset_status", "assigned_to_id", "fault"
    )


def compute_fault_recall(
    assets: DataFrame, roster: NumberedRows, seed: int, rates: FaultRates = FaultRates()
) -> DataFrame:
    """Count injected faults, detected faults and false positives for each fault type.

    Only assets with a unique, non-null serial are evaluated, so each status traces to one injected
    fault. The audit sees only the enrollment's serials and users. An active asset with a null
    category is never enrolled but stays in audit scope, so it is a false positive for ``missing``.
    """
    attribute_columns = (*_DEVICE_COLUMNS[1:], "device_category")
    devices = materialize(
        assets.where(F.col("serial_number").isNotNull())
        .groupBy("serial_number")
        .agg(
            F.count("*").alias("rows"),
            *(F.any_value(name).alias(name) for name in attribute_columns),
        )
        .where(F.col("rows") == 1)
    )
    injected = materialize(inject_faults(devices, roster, seed, rates))
    audited = audit.asset_audit(
        devices,
        injected.select("serial_number", "primary_user"),
        heavy=(HeavyKeys(), HeavyKeys()),
    )
    fault = F.col("fault")
    fault_checks = {
        "missing": (fault.isNull() & is_active() & is_managed(), audit.MISSING),
        "ghost": (fault.isNotNull() & ~is_active(), audit.GHOST),
        "user": (fault.isNotNull() & (fault != injection.SOUND), audit.MISMATCH),
    }
    metrics = (
        F.struct(
            F.lit(fault_type).alias("fault"),
            F.count_if(is_injected).alias("planted"),
            F.count_if(is_injected & (F.col("audit_status") == expected_status)).alias(
                "found"
            ),
            F.count_if(~is_injected & (F.col("audit_status") == expected_status)).alias(
                "false_alarms"
            ),
        )
        for fault_type, (is_injected, expected_status) in fault_checks.items()
    )
    joined = audited.join(
        injected.select("serial_number", "fault"), "serial_number", "left"
    )
    return joined.agg(F.array(*metrics).alias("scores")).select(F.inline("scores"))


def _sample_enrolled_devices(
    assets: DataFrame, seed: int, rates: FaultRates
) -> tuple[DataFrame, int]:
    """Sample exact fractions of active and non-active devices; return the unique rows and their count."""
    devices = materialize(
        number_duplicates(
            assets.where(is_managed()).select(*_DEVICE_COLUMNS), "copy_no"
        )
    )
    active_count, non_active_count = devices.agg(
        F.count_if(is_active()), F.count_if(~is_active())
    ).first()
    active_sample_size = sample_size(active_count, rates.enrolled_of_active)
    ghost_sample_size = sample_size(non_active_count, rates.ghosts_of_inactive)
    is_enrolled = exact_sample_condition(
        devices.where(is_active()), active_count, active_sample_size, seed, "pick"
    )
    is_ghost = exact_sample_condition(
        devices.where(~is_active()), non_active_count, ghost_sample_size, seed, "pick"
    )
    return (
        devices.where(F.when(is_active(), is_enrolled).otherwise(is_ghost)),
        active_sample_size + ghost_sample_size,
    )
