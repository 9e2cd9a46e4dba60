"""Backfill the audit as of the end of each past UTC day and compute how long findings stayed open.

To avoid a snapshot of the tables per day, each row becomes a validity interval. A serial's
intervals are split at all of their boundaries, and each resulting period is audited once. Days
are offsets from the start of the date range, and intervals are half-open: ``[start, stop)``.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.domain import is_valid_event
from fleetledger.functions.dates import utc_date
from fleetledger.operators.joins import lookup_join
from fleetledger.plans import audit
from fleetledger.sources.scratch import new_scratch_path, materialize_as_parquet
from fleetledger.sources.warehouse import Warehouse

TREND_TABLE = "fct_audit_by_day"
FINDING_STATUSES = (audit.GHOST, audit.MISSING, audit.MISMATCH, audit.UNKNOWN)

_SERIAL_COLUMN = "serial_number"
_ASSET_COLUMNS = (_SERIAL_COLUMN, "asset_status", "device_category", "assigned_to_id")
_ENROLLMENT_COLUMNS = (_SERIAL_COLUMN, "primary_user")


@dataclass(frozen=True)
class AuditHistory:
    """Audit row counts per serial, status and period, from ``first`` to ``last`` inclusive."""

    periods: DataFrame
    first: date
    last: date

    @classmethod
    def replay(
        cls,
        assets: DataFrame,
        enrollment: DataFrame,
        changes: DataFrame,
        feed: DataFrame,
        first: date,
        last: date,
    ) -> "AuditHistory":
        """Replay changes and events, including any before ``first``, over the initial snapshots."""
        if last < first:
            raise ValueError("The range of days must not be empty")
        num_days = (last - first).days + 1
        scratch_dir = new_scratch_path(assets.sparkSession, "backfill")

        def to_change_log(
            df: DataFrame, key: str, order_by: tuple[str, str], state: Column
        ) -> DataFrame:
            day_offset = F.greatest(
                F.date_diff(utc_date(F.col(order_by[0])), F.lit(first)), F.lit(0)
            )
            change_log = df.select(key, day_offset, F.struct(*order_by), state)
            return change_log.toDF("key", "start", "at", "state")

        asset_state = F.struct(*_ASSET_COLUMNS)
        enrollment_state = F.struct(*_ENROLLMENT_COLUMNS)
        change_state = F.when(F.col("change_type") != "delete", asset_state)
        event_state = F.when(F.col("event_type") != "unenroll", enrollment_state)
        asset_log = to_change_log(
            changes, "asset_id", ("changed_at", "change_id"), change_state
        )
        event_log = to_change_log(
            feed.where(is_valid_event()),
            _SERIAL_COLUMN,
            ("event_time", "event_id"),
            event_state,
        )
        asset_intervals = _build_validity_intervals(
            assets.select("asset_id", asset_state), asset_log, num_days
        )
        enrollment_intervals = _build_validity_intervals(
            enrollment.select(_SERIAL_COLUMN, enrollment_state), event_log, num_days
        )
        periods = _audit_periods(
            materialize_as_parquet(asset_intervals, f"{scratch_dir}/assets"),
            materialize_as_parquet(enrollment_intervals, f"{scratch_dir}/enrollment"),
            scratch_dir,
        )
        return cls(periods, first, last)

    def daily_counts(self) -> DataFrame:
        """Return ``row_count`` per ``audit_date`` and each ``audit_status`` present on that date."""
        stacked_deltas = F.stack(
            F.lit(2), "start", "row_count", "stop", -F.col("row_count")
        )
        deltas = self.periods.select(
            "audit_status", stacked_deltas.alias("day", "step")
        )
        status_window = Window.partitionBy("audit_status").orderBy("day")
        running_counts = (
            deltas.groupBy("audit_status", "day")
            .agg(F.sum("step").alias("step"))
            .withColumn("row_count", F.sum("step").over(status_window))
            .withColumn("stop", F.lead("day").over(status_window))
            .where("row_count > 0")
            .withColumn("day", F.explode(F.sequence("day", F.col("stop") - 1)))
        )
        return running_counts.select(
            self._date("day").alias("audit_date"), "audit_status", "row_count"
        )

    def store_counts(self, warehouse: Warehouse) -> DataFrame:
        """Overwrite only this date range in the trend table and return the rows in that range."""
        in_range = F.col("audit_date").between(self.first, self.last)
        counts = self.daily_counts()
        if warehouse.exists(TREND_TABLE):
            counts = counts.unionByName(warehouse.read(TREND_TABLE).where(~in_range))
        warehouse.replace(TREND_TABLE, counts)
        return warehouse.read(TREND_TABLE).where(in_range)

    def finding_lifetimes(self) -> DataFrame:
        """Return each run of consecutive days a serial had a finding; ``closed_on`` is null if open."""
        is_finding = F.col(_SERIAL_COLUMN).isNotNull() & F.col("audit_status").isin(
            *FINDING_STATUSES
        )
        periods = self.periods.where(is_finding).drop("row_count").distinct()
        finding_window = Window.partitionBy(_SERIAL_COLUMN, "audit_status").orderBy(
            "start"
        )
        # Gaps and islands: the cumulative number of days without the finding is constant within a run.
        gap_days = F.col("stop") - F.sum(F.col("stop") - F.col("start")).over(
            finding_window
        )
        runs = (
            periods.withColumn("absent", gap_days)
            .groupBy(_SERIAL_COLUMN, "audit_status", "absent")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        )
        return runs.select(
            _SERIAL_COLUMN,
            "audit_status",
            self._date("start").alias("opened_on"),
            F.when(self._date("stop") <= self.last, self._date("stop")).alias(
                "closed_on"
            ),
            (F.col("stop") - F.col("start")).alias("days_open"),
        )

    def _date(self, offset_column: str) -> Column:
        return F.date_add(F.lit(self.first), offset_column)


def _build_validity_intervals(
    snapshot: DataFrame, change_log: DataFrame, num_days: int
) -> DataFrame:
    """Return each key's states with their ``start`` and ``stop``. A null state marks a deletion.

    Only the last change of each day is kept, so no window partition exceeds ``num_days`` rows.
    """
    key_window = Window.partitionBy("key").orderBy("start")
    daily_changes = change_log.where(F.col("start") < num_days).groupBy("key", "start")
    versions = (
        daily_changes.agg(F.max_by(F.struct("state"), "at").alias("latest"))
        .withColumn(
            "is_new", ~F.col("latest").eqNullSafe(F.lag("latest").over(key_window))
        )
        .where("is_new")
        .withColumn("stop", F.lead("start", 1, num_days).over(key_window))
    )
    first_changes = change_log.groupBy("key").agg(F.min("start").alias("stop"))
    initial_intervals = lookup_join(
        snapshot.toDF("key", "state"), first_changes, "key"
    ).select(
        "state.*",
        F.lit(0).alias("start"),
        F.least("stop", F.lit(num_days)).alias("stop"),
    )
    change_intervals = versions.where("latest.state IS NOT NULL").select(
        "latest.state.*", "start", "stop"
    )
    return initial_intervals.where("stop > 0").union(change_intervals)


def _audit_periods(
    assets: DataFrame, enrollment: DataFrame, scratch_dir: str
) -> DataFrame:
    """Split both sides' intervals into aligned periods and audit on a (serial, period start) key."""
    intervals = assets.unionByName(enrollment, allowMissingColumns=True)
    endpoints = intervals.select(
        _SERIAL_COLUMN, F.explode(F.array("start", "stop")).alias("day")
    )
    boundaries = endpoints.groupBy(_SERIAL_COLUMN).agg(
        F.sort_array(F.collect_set("day")).alias("cuts")
    )
    boundaries = materialize_as_parquet(boundaries, f"{scratch_dir}/cuts")

    def split_into_periods(df: DataFrame, period_column: str) -> DataFrame:
        starts = F.expr("filter(cuts, day -> day >= start AND day < stop)").alias(
            "start"
        )
        stops = F.expr("filter(cuts, day -> day > start AND day <= stop)").alias("stop")
        join_key = F.when(
            F.col(_SERIAL_COLUMN).isNotNull(),
            F.struct(_SERIAL_COLUMN, f"{period_column}.start"),
        )
        periods = (
            lookup_join(df, boundaries, _SERIAL_COLUMN, "inner", null_safe=True)
            .withColumn(period_column, F.explode(F.arrays_zip(starts, stops)))
            .withColumn(_SERIAL_COLUMN, join_key)
        )
        return materialize_as_parquet(
            periods.drop("cuts", "start", "stop"), f"{scratch_dir}/{period_column}"
        )

    audited = audit.weighted_audit(
        split_into_periods(assets, "registered"),
        split_into_periods(enrollment, "enrolled"),
        asset_columns=["registered"],
        enrollment_columns=["enrolled"],
    )
    return audited.withColumn("period", F.coalesce("registered", "enrolled")).select(
        f"{_SERIAL_COLUMN}.{_SERIAL_COLUMN}", "audit_status", "period.*", "row_count"
    )
