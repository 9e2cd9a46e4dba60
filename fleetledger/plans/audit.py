"""Reconcile the asset register with device enrollment and assign each row an audit status.

Audit rows come from a full outer join of assets and enrollment on serial number. Null serials
never match, duplicate serials fan out, and strings are compared exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.domain import DEFAULT_POLICY, AuditPolicy
from fleetledger.functions.text import quote_text, sql_in_list
from fleetledger.operators.joins import skew_full_join_sql, skew_join
from fleetledger.operators.pair_counts import count_pairs
from fleetledger.operators.skew import HeavyKeys

# The seven audit statuses.
UNKNOWN = "Unknown Asset (Enrollment only)"
GHOST = "Ghost Device"
OUT_OF_SCOPE = "Out Of Enrollment Scope"
MISSING = "Missing Enrollment (Active Device)"
IN_STORAGE = "Healthy (Asset in Storage)"
MISMATCH = "Mismatch User"
HEALTHY = "Healthy"

AUDIT_COLUMNS = (
    "serial_number",
    "asset_status",
    "device_category",
    "asset_owner",
    "enrolled_user",
    "audit_status",
)

# Projections for each side of the join. A side's flags are null when it has no matching row.
_REGISTER_SIDE = (
    "serial_number",
    "asset_status",
    "device_category",
    "assigned_to_id AS asset_owner",
    "assigned_to_id IS NOT NULL AS has_owner",
    "TRUE AS has_asset",
)
_ENROLLMENT_SIDE = (
    "serial_number",
    "primary_user AS enrolled_user",
    "TRUE AS has_enrollment",
)

_SAME_USER = "asset_owner <=> enrolled_user"

ExtraColumns = Sequence[Column | str]


def asset_audit(
    assets: DataFrame,
    enrollment: DataFrame,
    *,
    asset_columns: Sequence[str] = (),
    heavy: Sequence[HeavyKeys] | None = None,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the audit rows, with any extra ``asset_columns`` from the register appended."""
    joined = skew_join(
        _select_asset_columns(assets, asset_columns),
        _select_enrollment_columns(enrollment, ()),
        "serial_number",
        "full",
        heavy=heavy,
    )
    audited = _with_audit_status(
        joined.withColumn("same_user", F.expr(_SAME_USER)), policy
    )
    return audited.select(*AUDIT_COLUMNS, *asset_columns)


def weighted_audit(
    assets: DataFrame,
    enrollment: DataFrame,
    *,
    asset_columns: ExtraColumns = (),
    enrollment_columns: ExtraColumns = (),
    null_safe: bool = False,
    heavy: Sequence[HeavyKeys] | None = None,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the audit for count-only reports, where each row represents ``row_count`` audit rows.

    Owner and user are reduced to ``has_owner`` and ``same_user``, so a serial that is
    duplicated on both sides can be counted without a many-to-many join. ``has_asset`` and
    ``has_enrollment`` indicate which sides are present.
    """
    pair_counts = count_pairs(
        _select_asset_columns(assets, asset_columns),
        _select_enrollment_columns(enrollment, enrollment_columns),
        "serial_number",
        compare=("asset_owner", "enrolled_user"),
        null_safe=null_safe,
        heavy=heavy,
    )
    audited = _with_audit_status(
        pair_counts.withColumnRenamed("agree", "same_user"), policy
    )
    return audited.fillna(False, ["has_asset", "has_enrollment", "has_owner"])


def sum_row_counts(weighted_df: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Sum the ``row_count`` of weighted rows per group."""
    return weighted_df.groupBy(*group_columns).agg(
        F.sum("row_count").alias("row_count")
    )


def audit_summary(
    assets: DataFrame,
    enrollment: DataFrame,
    *,
    heavy: Sequence[HeavyKeys] | None = None,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the audit rows for each status that occurs."""
    return sum_row_counts(
        weighted_audit(assets, enrollment, heavy=heavy, policy=policy), "audit_status"
    )


def audit_view_sql(
    assets: str,
    enrollment: str,
    heavy: Sequence[HeavyKeys],
    policy: AuditPolicy = DEFAULT_POLICY,
) -> str:
    """Build the view SQL equivalent to :func:`asset_audit` over two catalog relations."""
    join_sql = skew_full_join_sql(
        f"(SELECT {', '.join(_REGISTER_SIDE)} FROM {assets})",
        f"(SELECT {', '.join(_ENROLLMENT_SIDE)} FROM {enrollment})",
        "serial_number",
        heavy,
    )
    return f"""
        SELECT {", ".join(AUDIT_COLUMNS[:-1])}, {_label_sql(policy)} AS audit_status
        FROM (SELECT *, {_SAME_USER} AS same_user FROM ({join_sql}))
    """


def _select_asset_columns(assets: DataFrame, extra_columns: ExtraColumns) -> DataFrame:
    return assets.select(*map(F.expr, _REGISTER_SIDE), *extra_columns)


def _select_enrollment_columns(
    enrollment: DataFrame, extra_columns: ExtraColumns
) -> DataFrame:
    return enrollment.select(*map(F.expr, _ENROLLMENT_SIDE), *extra_columns)


def _with_audit_status(joined: DataFrame, policy: AuditPolicy) -> DataFrame:
    return joined.withColumn("audit_status", F.expr(_label_sql(policy)))


def _label_sql(policy: AuditPolicy) -> str:
    """Build the status CASE expression. The first matching rule applies; the default is healthy."""
    is_active = f"(asset_status IN {sql_in_list(policy.active)}) IS TRUE"
    # A null category is not known to be unmanaged, so it stays in scope.
    is_unmanaged = f"device_category NOT IN {sql_in_list(policy.managed_categories)}"
    rules = {
        UNKNOWN: "has_asset IS NULL OR serial_number IS NULL",
        GHOST: f"has_enrollment AND asset_status IN {sql_in_list(policy.inactive)}",
        OUT_OF_SCOPE: f"asset_status IN {sql_in_list(policy.retired)} OR {is_unmanaged}",
        MISSING: f"has_enrollment IS NULL AND {is_active}",
        IN_STORAGE: f"has_enrollment IS NULL OR (same_user AND NOT has_owner AND NOT ({is_active}))",
        MISMATCH: "NOT same_user",
    }
    when_clauses = " ".join(
        f"WHEN {rule} THEN {quote_text(status)}" for status, rule in rules.items()
    )
    return f"CASE {when_clauses} ELSE {quote_text(HEALTHY)} END"
