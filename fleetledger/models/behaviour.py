"""Anomaly detection on device check-ins, to flag possible theft or misuse."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.domain import PLACEHOLDER_SERIAL, is_checkin, is_inactive
from fleetledger.functions.dates import MICROS_PER_HOUR, period_index
from fleetledger.functions.numbers import total
from fleetledger.operators.ranking import number_rows
from fleetledger.sources.scratch import materialize

HOURS = range(24)
# Pseudo-count of owner check-ins added to each device, to limit the effect of a one-off event.
PRIOR_OBSERVATIONS = 5


def rank_anomalies(assets: DataFrame, feed: DataFrame) -> DataFrame:
    """Rank every device that checked in by anomaly score, highest first.

    Four signals are reported as z-scores relative to the fleet: ``odd_hours`` (active at hours
    when the fleet is not), ``frequency`` (many check-ins), ``many_users`` and ``strangers`` (used
    by someone other than a registered owner). ``anomaly_score`` is the L2 norm of the positive
    z-scores, and ``main_signal`` names the largest. The placeholder serial is excluded because
    it is shared by many devices.
    """
    devices = materialize(_build_device_profiles(assets, feed))
    signals = {
        "odd_hours": _hour_surprisal(devices),
        "frequency": F.log("checkin_count"),
        "many_users": F.log(F.greatest("user_count", F.lit(1))),
        "strangers": F.col("stranger_checkins")
        / (F.col("checkin_count") + PRIOR_OBSERVATIONS),
    }
    stats = devices.agg(
        *(F.array(F.avg(x), F.stddev_pop(x)) for x in signals.values())
    ).first()
    z_scores = devices.withColumns(
        {
            name: (
                F.round((x - mean) / stddev, 6) if (stddev or 0) > 1e-9 else F.lit(0.0)
            )
            for (name, x), (mean, stddev) in zip(signals.items(), stats)
        }
    )
    score = F.sqrt(sum(F.greatest(name, F.lit(0.0)) ** 2 for name in signals))
    top_signal = F.greatest(
        *(F.struct(F.col(n).alias("z"), F.lit(n).alias("name")) for n in signals)
    )
    scored = z_scores.drop("hours").withColumns(
        {"anomaly_score": score, "main_signal": F.when(score > 0, top_signal["name"])}
    )
    ranked = number_rows(scored, [F.desc("anomaly_score"), "serial_number"]).rows
    return ranked.select("rank_no", *scored.columns)


def _build_device_profiles(assets: DataFrame, feed: DataFrame) -> DataFrame:
    """Build one row per device, using only aggregations to avoid skew from high-volume devices."""
    serial = F.col("serial_number")
    person = F.col("person")
    checkins = F.col("checkins")
    hour_index = period_index(F.col("event_time"), MICROS_PER_HOUR).alias("slot")
    events = (
        feed.where(is_checkin() & (serial != PLACEHOLDER_SERIAL))
        .select("event_id", serial, F.col("primary_user").alias("person"), hour_index)
        .distinct()
    )
    # Multiple check-ins within the same hour count once in the device's hour-of-day histogram.
    hour_counts = F.array(*(F.count_if(F.pmod("slot", 24) == hour) for hour in HOURS))
    hour_histograms = (
        events.select(serial, "slot")
        .distinct()
        .groupBy(serial)
        .agg(hour_counts.alias("hours"))
    )
    owners = assets.select(
        serial, F.col("assigned_to_id").alias("person"), is_inactive().alias("inactive")
    )
    device_users = (
        events.unionByName(owners, allowMissingColumns=True)
        .groupBy(serial, person)
        .agg(
            F.count("event_id").alias("checkins"),
            F.bool_or("inactive").alias("inactive"),
        )
    )
    is_non_owner = person.isNotNull() & F.col("inactive").isNull()
    usage_stats = device_users.groupBy(serial).agg(
        F.coalesce(F.bool_or("inactive"), F.lit(False)).alias("is_recorded_inactive"),
        F.sum(checkins).alias("checkin_count"),
        F.count_if(person.isNotNull() & (checkins > 0)).alias("user_count"),
        total(F.when(is_non_owner, checkins)).alias("stranger_checkins"),
    )
    return usage_stats.join(hour_histograms, "serial_number")


def _hour_surprisal(devices: DataFrame) -> Column:
    """Return the excess surprisal of a device's hours over the fleet's, adjusted for sample size."""
    device_counts = [F.col("hours")[hour] for hour in HOURS]
    fleet_counts = [
        count + 1 for count in devices.agg(*map(total, device_counts)).first()
    ]
    surprisals = [math.log(sum(fleet_counts) / count) for count in fleet_counts]
    entropy = sum(
        count * value for count, value in zip(fleet_counts, surprisals)
    ) / sum(fleet_counts)
    excess = sum(
        count * (value - entropy) for count, value in zip(device_counts, surprisals)
    )
    return excess / F.sqrt(sum(device_counts))
