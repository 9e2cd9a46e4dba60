"""Streaming jobs that process check-ins from the device event stream."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetledger import schemas
from fleetledger.domain import is_checkin, is_inactive
from fleetledger.functions.dates import to_micros
from fleetledger.operators.joins import lookup_join
from fleetledger.operators.profiling import union_with_label
from fleetledger.operators.skew import (
    HeavyKeys,
    skewed_keys_from_counts,
    find_skewed_keys,
)
from fleetledger.plans import activity
from fleetledger.session import run_concurrently
from fleetledger.sources.batch_tables import (
    NewEvents,
    AppendLog,
    CountedTable,
    EventLog,
    AggregateTable,
)
from fleetledger.sources.clustering import Near
from fleetledger.sources.scratch import (
    materialize,
    new_scratch_path,
    materialize_as_parquet,
)
from fleetledger.sources.sieve import Sieve
from fleetledger.streaming.job import StreamJob

_SERIAL_COLUMN = "serial_number"


def _open_checkin_log(spark: SparkSession, root: str, *details: str) -> EventLog:
    schema = schemas.select_fields(
        schemas.FEED, "event_id", _SERIAL_COLUMN, "event_time", "received_at", *details
    )
    return EventLog(
        spark, f"{root}/checkins", schema, "event_id", "event_time", [_SERIAL_COLUMN]
    )


def _summarize_new_checkins(new_checkins: NewEvents) -> DataFrame:
    """Return each device's count of new check-ins and their earliest event time (``since``)."""
    return new_checkins.rows.groupBy(_SERIAL_COLUMN).agg(
        F.count("*").alias("checkin_count"), F.min("event_time").alias("since")
    )


def _filter_to_devices(
    devices: DataFrame, rows: DataFrame, heavy: HeavyKeys | None = None
) -> DataFrame:
    """Filter ``rows`` to the devices from :func:`_summarize_new_checkins` and add ``since``."""
    return lookup_join(
        rows,
        devices.select(_SERIAL_COLUMN, "since"),
        _SERIAL_COLUMN,
        "inner",
        heavy=heavy,
    )


class CheckinJob(StreamJob):
    """Base job that processes each check-in exactly once, despite duplicate or late delivery."""

    def __init__(self, spark: SparkSession, root: str, *details: str) -> None:
        super().__init__(spark, root)
        self._log = _open_checkin_log(spark, root, *details)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.where(is_checkin()).select(self._log.schema.names)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_checkins = self._log.admit(batch, batch_id)
        if new_checkins is not None:
            self.update(new_checkins, batch_id)

    @abstractmethod
    def update(self, new_checkins: NewEvents, batch_id: int) -> None:
        """Update the output with previously unseen check-ins."""


class HourlyCheckins(CheckinJob):
    """Counts on-time and late check-ins by event-time hour and operating system."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, "os")
        schema = StructType.fromDDL(
            "hour_start timestamp, os string, on_time_count bigint, late_count bigint"
        )
        self._counts = AggregateTable(spark, f"{root}/counts", schema, self._add_up)

    def update(self, new_checkins: NewEvents, batch_id: int) -> None:
        self._counts.add(activity.hourly_counts(new_checkins.rows), batch_id)

    def result(self) -> DataFrame:
        """Return the counts for every hour so far, including the latest."""
        return self._counts.read()

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("on_time_count", "late_count"))
        return counts.groupBy("hour_start", "os").agg(*sums)


class GhostAlerts(CheckinJob):
    """Maintains one alert per device that checks in while recorded as stored, retired or lost."""

    def __init__(self, spark: SparkSession, root: str, assets: DataFrame) -> None:
        super().__init__(spark, root)
        self._inactive = materialize(
            assets.where(is_inactive()).select(_SERIAL_COLUMN).distinct()
        )
        schema = StructType.fromDDL(
            "serial_number string, first_seen timestamp, last_seen timestamp, checkin_count bigint"
        )
        self._alerts = AggregateTable(
            spark, f"{root}/alerts", schema, self._one_per_device
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(
            lookup_join(batch, self._inactive, _SERIAL_COLUMN, "semi"), batch_id
        )

    def update(self, new_checkins: NewEvents, batch_id: int) -> None:
        new_alerts = activity.to_single_event_sessions(new_checkins.rows).toDF(
            *self._alerts.schema.names
        )
        self._alerts.add(new_alerts, batch_id)

    def result(self) -> DataFrame:
        """Return the alerts, with each device's first and last check-in time and check-in count."""
        return self._alerts.read()

    @staticmethod
    def _one_per_device(alerts: DataFrame) -> DataFrame:
        return alerts.groupBy(_SERIAL_COLUMN).agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("checkin_count").alias("checkin_count"),
        )


class UserSwaps(CheckinJob):
    """Detects check-ins at which a device's primary user changes.

    A late check-in can create, alter or cancel later swaps, so each batch recomputes every
    affected device from its earliest new check-in onward. Earlier history is left unchanged.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, "primary_user")
        schema = StructType.fromDDL(
            "event_id bigint, serial_number string, event_time timestamp, "
            "previous_user string, new_user string"
        )
        self._changes = CountedTable(
            spark, f"{root}/user_changes", schema, _SERIAL_COLUMN
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return super().prepare(feed).where(F.col("primary_user").isNotNull())

    def update(self, new_checkins: NewEvents, batch_id: int) -> None:
        devices = materialize_as_parquet(
            _summarize_new_checkins(new_checkins),
            new_scratch_path(self.spark, "devices"),
        )
        near = Near.values_of(devices, _SERIAL_COLUMN)
        stored_changes = materialize(
            self._changes.read(batch_id, partial(_filter_to_devices, devices), near)
        )
        stored_checkins = self._log.read(new_checkins.since, batch_id, near)
        heavy = find_skewed_keys(stored_checkins, _SERIAL_COLUMN)
        needs_recompute = F.col("event_time") >= F.col("since")
        replayed = self._as_open(
            _filter_to_devices(devices, stored_checkins, heavy).where(needs_recompute)
        )
        # The last change before the recompute window gives the previous user, however old it is.
        user_change = F.struct(
            "event_time", "event_id", F.col("new_user").alias("primary_user")
        )
        baseline = (
            stored_changes.where(~needs_recompute)
            .groupBy(_SERIAL_COLUMN)
            .agg(F.max(user_change).alias("last"))
        )
        baseline = baseline.select(
            _SERIAL_COLUMN, "last.*", F.lit(False).alias("is_open")
        )
        history = materialize(replayed.unionByName(baseline))
        heavy |= skewed_keys_from_counts(devices, _SERIAL_COLUMN, "checkin_count")
        recomputed = self._user_changes(history, heavy, batch_id).where("is_open")
        self._changes.add(
            self._changes.difference(stored_changes.where(needs_recompute), recomputed),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the swaps, excluding each device's first user, which is also a stored change."""
        return (
            self._changes.read()
            .where(F.col("previous_user").isNotNull())
            .drop("row_count")
        )

    def _user_changes(
        self, history: DataFrame, heavy: HeavyKeys, batch_id: int
    ) -> DataFrame:
        """Detect user changes across ``history`` and the batch's new check-ins."""

        def read_timeline(near: Near | None = None) -> DataFrame:
            return self._as_open(self._log.added_by(batch_id, near)).unionByName(
                history
            )

        is_skewed = heavy.holds([_SERIAL_COLUMN])
        changes = activity.user_changes(read_timeline().where(~is_skewed), HeavyKeys())
        if not heavy:
            return changes
        # Range partitioning takes several passes, so prune the scan to the skewed keys' pages.
        skewed = read_timeline(
            Near.hashes_of(heavy.slices_by_hash, _SERIAL_COLUMN)
        ).where(is_skewed)
        return changes.unionByName(activity.user_changes(skewed, heavy))

    @staticmethod
    def _as_open(checkins: DataFrame) -> DataFrame:
        is_open = F.lit(True).alias("is_open")
        return checkins.select(
            "event_id", _SERIAL_COLUMN, "event_time", "primary_user", is_open
        )


class DeviceSessions(CheckinJob):
    """Sessionizes each device's check-ins into online periods.

    New check-ins are merged with the stored sessions that could fall within the session gap, so
    a late check-in can extend a session or merge two.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = StructType.fromDDL(
            "serial_number string, session_start timestamp, session_end timestamp, "
            "checkin_count bigint"
        )
        self._sessions = CountedTable(spark, f"{root}/sessions", schema, _SERIAL_COLUMN)

    def update(self, new_checkins: NewEvents, batch_id: int) -> None:
        def filter_merge_candidates(sessions: DataFrame) -> DataFrame:
            end = F.col("session_end")
            gap = activity.SESSION_GAP
            recent = sessions.where(
                end >= F.timestamp_micros(F.lit(new_checkins.since)) - gap
            )
            device_sessions = _filter_to_devices(
                _summarize_new_checkins(new_checkins), recent
            )
            return device_sessions.where(end >= F.col("since") - gap).drop("since")

        near = Near.values_of(new_checkins.rows, _SERIAL_COLUMN)
        candidates = materialize(
            self._sessions.read(batch_id, filter_merge_candidates, near)
        )
        unmerged = activity.to_single_event_sessions(new_checkins.rows).unionByName(
            candidates.drop("row_count")
        )
        delta = self._sessions.difference(candidates, activity.merge_sessions(unmerged))
        self._sessions.add(delta, batch_id)

    def result(self) -> DataFrame:
        """Return all sessions, including those that may still be active."""
        return self._sessions.read().drop("row_count")


class LostDeviceCheckins(StreamJob):
    """Stream-stream join that finds check-ins in the week after a device was recorded as lost.

    Start it with the asset register changes and the device events. A match is written by the
    first batch in which both sides are available, so either side may arrive first.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        report_schema = schemas.select_fields(
            schemas.CHANGES, "change_id", _SERIAL_COLUMN, "changed_at", "received_at"
        )
        match_schema = StructType.fromDDL(
            "change_id bigint, event_id bigint, serial_number string, changed_at timestamp, "
            "event_time timestamp, primary_user string"
        )
        self._reports = EventLog(
            spark, f"{root}/reports", report_schema, "change_id", "changed_at"
        )
        self._checkins = _open_checkin_log(spark, root, "primary_user")
        self._matches = AppendLog(spark, f"{root}/matches", match_schema)

    def prepare(self, changes: DataFrame, feed: DataFrame) -> DataFrame:
        is_loss = (F.col("asset_status") == "Lost") & (F.col("change_type") != "delete")
        reports = (
            changes.where(is_loss)
            .select(self._reports.schema.names)
            .dropna(subset=_SERIAL_COLUMN)
        )
        checkins = feed.where(is_checkin()).select(self._checkins.schema.names)
        return reports.unionByName(checkins, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_reports, new_checkins = self._admit(batch, batch_id)
        # Join stored check-ins to new reports, and new check-ins to all reports in the loss window.
        reports, checkins = {}, {}
        if new_reports is not None:
            reports["stored"] = new_reports.rows
            checkins["stored"] = self._checkins.read(new_reports.since, batch_id)
        if new_checkins is not None:
            lookback_start = new_checkins.since - to_micros(activity.LOSS_WINDOW)
            reports["new"] = self._reports.read(lookback_start, batch_id + 1)
            checkins["new"] = new_checkins.rows
        if reports:
            labeled_reports = union_with_label(reports, "checkin_age")
            lost_device_filter = Sieve.values_of(labeled_reports, _SERIAL_COLUMN)
            candidates = materialize(
                lost_device_filter(union_with_label(checkins, "checkin_age"))
            )
            matches = activity.checkins_after_loss(
                labeled_reports, candidates, also_on=["checkin_age"]
            )
            self._matches.add(matches, batch_id)

    def result(self) -> DataFrame:
        """Return one row per matching pair of loss report and check-in."""
        return self._matches.read()

    def _admit(self, batch: DataFrame, batch_id: int) -> list[NewEvents | None]:
        """Log and return new reports and check-ins. The report scan observes both time ranges."""
        is_report = F.col("change_id").isNotNull()
        is_event = F.col("event_id").isNotNull()
        observation = Observation()
        observed = batch.observe(
            observation,
            self._reports.extent(is_report).alias("reports"),
            self._checkins.extent(is_event).alias("checkins"),
        )
        reports = observed.where(is_report).select(self._reports.schema.names)
        reports = materialize_as_parquet(
            reports, new_scratch_path(self.spark, "reports")
        )
        time_ranges = observation.get
        return run_concurrently(
            self.spark,
            lambda: self._reports.admit(reports, batch_id, time_ranges["reports"]),
            lambda: self._checkins.admit(
                batch.where(is_event), batch_id, time_ranges["checkins"]
            ),
        )
