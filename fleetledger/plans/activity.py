"""Device activity transformations that work on any set of deduplicated check-ins.

The streaming jobs apply them to the subset of the history that a micro-batch can affect.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.dates import (
    to_micros,
    micros_between,
    period_index,
    truncate_to_utc_hour,
)
from fleetledger.operators.joins import skew_join
from fleetledger.operators.skew import HeavyKeys
from fleetledger.operators.timeline import Timeline

LATE_AFTER = timedelta(hours=24)
SESSION_GAP = timedelta(minutes=30)
LOSS_WINDOW = timedelta(hours=168)


def hourly_counts(checkins: DataFrame, late_after: timedelta = LATE_AFTER) -> DataFrame:
    """Count on-time and late check-ins per UTC hour of event time and operating system."""
    is_late = micros_between("event_time", "received_at") > to_micros(late_after)
    return checkins.groupBy(
        truncate_to_utc_hour(F.col("event_time")).alias("hour_start"), "os"
    ).agg(
        F.count_if(~is_late).alias("on_time_count"),
        F.count_if(is_late).alias("late_count"),
    )


def user_changes(checkins: DataFrame, heavy: HeavyKeys | None = None) -> DataFrame:
    """Return check-ins whose user differs from ``previous_user`` (null on a device's first row)."""
    timeline = Timeline.of(checkins, "serial_number", ["event_time", "event_id"], heavy)
    with_previous_user = timeline.with_previous(
        "previous_user", F.col("primary_user")
    ).rows()
    changes = with_previous_user.where(
        ~F.col("previous_user").eqNullSafe(F.col("primary_user"))
    )
    return changes.withColumnRenamed("primary_user", "new_user")


def to_single_event_sessions(checkins: DataFrame) -> DataFrame:
    """Convert each check-in to a single-event session for :func:`merge_sessions`."""
    return checkins.select(
        "serial_number",
        F.col("event_time").alias("session_start"),
        F.col("event_time").alias("session_end"),
        F.lit(1).cast("bigint").alias("checkin_count"),
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each device's sessions that overlap or are at most ``gap`` apart."""
    start = F.col("session_start")
    is_new_session = F.col("reach").isNull() | (
        micros_between("reach", start) > to_micros(gap)
    )
    sessionized = (
        Timeline.of(sessions, "serial_number", ["session_start"])
        .with_earlier_max("reach", F.col("session_end"))
        .with_max_so_far("opened", F.when(is_new_session, start))
        .rows()
    )
    return sessionized.groupBy(
        "serial_number", F.col("opened").alias("session_start")
    ).agg(
        F.max("session_end").alias("session_end"),
        F.sum("checkin_count").alias("checkin_count"),
    )


def checkins_after_loss(
    reports: DataFrame,
    checkins: DataFrame,
    window: timedelta = LOSS_WINDOW,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join each loss report to its serial's check-ins in the ``window`` that follows it.

    This is a binned range join: time bins of length ``window`` are part of the join key, so a
    report is compared only with check-ins in its own bin and the next. ``also_on`` adds join keys.
    """
    window_micros = to_micros(window)
    report_period = period_index(F.col("changed_at"), window_micros)
    candidates = skew_join(
        checkins.withColumn("period", period_index(F.col("event_time"), window_micros)),
        reports.withColumn(
            "period", F.explode(F.array(report_period, report_period + 1))
        ),
        ["serial_number", "period", *also_on],
    )
    return candidates.where(
        micros_between("changed_at", "event_time").between(1, window_micros)
    ).select(
        "change_id",
        "event_id",
        "serial_number",
        "changed_at",
        "event_time",
        "primary_user",
    )
