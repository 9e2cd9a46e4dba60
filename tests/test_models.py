import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.models import behaviour, categories, features, pricing, segments
from fleetledger.queries import models as queries
from fleetledger.sources.tables import read_table
from tests.awkward import START
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    data_dir,
    collect_dicts,
    table,
)

OUTCOMES_SQL = """
SELECT asset_id, serial_number,
       (SELECT bool_or(primary_user IS DISTINCT FROM assigned_to_id) FROM master_enrollment e
        WHERE e.serial_number = a.serial_number) AS is_mismatch
FROM master_assets a SEMI JOIN master_enrollment USING (serial_number)
WHERE device_category IN ('Laptop', 'Desktop') AND asset_status IN ('In_Use', 'Under_Maintenance')
"""


def held_out(predictions):
    """Return the train and test rows of a model's output, asserting a 15-25% test share."""
    rows = collect_dicts(predictions)
    train, test = (
        [row for row in rows if row["split_name"] == n] for n in ("train", "test")
    )
    assert 0.15 <= len(test) / len(train + test) <= 0.25
    return train, test


def test_price_estimates_beat_category_median_baseline(spark):
    train, test = held_out(queries.price_estimate(spark, data_dir("sf0.01")))
    prices = defaultdict(list)
    for row in train:
        prices[row["device_category"]].append(row["purchase_price_usd"])
    medians = {
        category: statistics.median(values) for category, values in prices.items()
    }

    def median_relative_error(predict):
        return statistics.median(
            abs(predict(row) / row["purchase_price_usd"] - 1) for row in test
        )

    baseline = median_relative_error(
        lambda row: medians.get(row["device_category"], 1_000)
    )
    assert median_relative_error(lambda row: row["estimated_price"]) <= 0.7 * baseline


def test_price_outliers_are_relative_to_device_model(spark):
    def make_asset(asset_id, model, price):
        return {
            "asset_id": str(asset_id),
            "model_name": model,
            "purchase_price_usd": price,
        }

    rows = [
        make_asset(n, *(("mouse", 20.0), ("server", 9_000.0))[n % 2])
        for n in range(200)
    ]
    rows += [make_asset("typo", "mouse", 200.0), make_asset("unpriced", "mouse", 0)]
    assets = table(spark, schemas.ASSETS, rows)
    outliers = pricing.find_price_outliers(pricing.estimate_prices(assets, seed=1))
    assert collect_multiset(outliers.select("asset_id")) == {("typo",): 1}


def test_category_imputation_beats_majority_class_baseline(spark):
    train, test = held_out(queries.category_imputation(spark, data_dir("sf0.01")))
    majority_class = statistics.mode(row["device_category"] for row in train)
    error_count = sum(
        row["predicted_category"] != row["device_category"] for row in test
    )
    assert (
        error_count <= sum(majority_class != row["device_category"] for row in test) / 3
    )


def test_held_out_rows_do_not_leak_into_training(spark):
    rows = [
        {"model_name": f"model {n}", "device_category": f"kind {n}"} for n in range(40)
    ]
    imputed = collect_dicts(
        categories.impute_categories(table(spark, schemas.ASSETS, rows), seed=1)
    )
    for row in imputed:
        is_correct = row["predicted_category"] == row["device_category"]
        assert is_correct == (row["split_name"] == "train")


def test_duplicate_rows_get_same_split_regardless_of_partitioning(spark, awkward_dir):
    assets = read_table(spark, awkward_dir, "master_assets")
    split = assets.union(assets.repartition(5)).withColumn(
        "split", features.split_name(seed=1)
    )
    assert split.distinct().count() == assets.distinct().count()


def test_mismatch_risk_meets_minimum_auc(spark):
    # Observing any query makes the session unserializable; scoring must still work.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    _, test = held_out(queries.mismatch_risk(spark, data_dir("sf0.1")))
    risks, is_mismatch = (
        np.array([row[name] for row in test]) for name in ("risk", "is_mismatch")
    )
    assert (risks[is_mismatch][:, None] > risks[~is_mismatch]).mean() >= 0.6


def test_every_asset_gets_price_and_category_predictions(spark, folder):
    assets = read_table(spark, folder, "master_assets")
    price_predictions = queries.price_estimate(spark, folder)
    category_predictions = queries.category_imputation(spark, folder)
    for result in (price_predictions, category_predictions):
        assert collect_multiset(result.select(result.columns[:-2])) == collect_multiset(
            assets.select(result.columns[:-2])
        )
    for row in collect_dicts(price_predictions):
        assert 0 < row["estimated_price"] < math.inf
        assert (row["split_name"] == "unpriced") == (
            (row["purchase_price_usd"] or 0) <= 0
        )
    rows = collect_dicts(category_predictions)
    train_labels = {
        row["device_category"] for row in rows if row["split_name"] == "train"
    }
    assert {row["predicted_category"] for row in rows} <= train_labels - {None}


def test_every_enrolled_device_gets_label_and_risk_score(spark, folder):
    scored = queries.mismatch_risk(spark, folder)
    assert_matches_sql(scored.drop("split_name", "risk"), folder, OUTCOMES_SQL)
    assert all(0 <= row["risk"] <= 1 for row in collect_dicts(scored))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_are_compact(spark, scale):
    pdf = queries.asset_segments(spark, data_dir(scale)).toPandas()
    unscaled = np.c_[
        np.log(pdf.purchase_price_usd), np.log(pdf.maintenance_cost), pdf.age_days
    ]
    points = (unscaled - unscaled.mean(axis=0)) / unscaled.std(axis=0)
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert squared_distances[pdf.index, pdf.segment].sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("copies", [0, 300])
@pytest.mark.parametrize("prices", [[], [5.0], [1, 1.001, 1.002, 1.003, 9_000]])
def test_up_to_k_distinct_points_get_separate_segments(spark, prices, copies):
    schema = (
        "purchase_price_usd double, maintenance_cost double, purchase_date date, "
        "asset_id string, serial_number string"
    )
    rows = [(price, 3.0, date(2024, 1, 1)) for price in prices + prices[:1] * copies]
    segmented = segments.segment_assets(
        table(spark, schema, [*rows, (None,), (-1.0,)]), seed=1
    )
    assignments = collect_multiset(segmented.select("purchase_price_usd", "segment"))
    assert assignments.total() == len(rows)
    assert (
        len(assignments) == len({segment for _, segment in assignments}) == len(prices)
    )


def test_injected_anomalies_rank_highest_with_expected_signal(spark):
    rng, events = random.Random(4), []

    def add_checkins(serial, count, hours=range(8, 18), users=("owner",)):
        for _ in range(count):
            timestamp = START + timedelta(
                days=rng.randrange(30), hours=rng.choice(hours)
            )
            events.append(
                (
                    len(events),
                    timestamp,
                    timestamp,
                    "checkin",
                    serial,
                    rng.choice(users),
                )
            )

    mostly_owner = ("owner",) * 40 + ("help", None)
    for i in range(300):
        add_checkins(f"normal {i}", rng.randint(10, 30), users=mostly_owner)
    add_checkins("night owl", 20, hours=range(0, 4))
    add_checkins("chatty", 2_000)
    add_checkins("passed on", 20, users=("thief",))
    add_checkins("0000000000", 500, users=tuple("abcdefgh"))
    serials = {event[4] for event in events}
    asset_rows = [
        {"serial_number": serial, "assigned_to_id": "owner"} for serial in serials
    ]
    ranked = behaviour.rank_anomalies(
        table(spark, schemas.ASSETS, asset_rows),
        table(spark, schemas.FEED, events + events[:1] * 900),
    )
    assert dict(
        ranked.where("rank_no <= 3").select("serial_number", "main_signal").collect()
    ) == {
        "night owl": "odd_hours",
        "chatty": "frequency",
        "passed on": "strangers",
    }


def test_every_device_with_checkins_is_ranked_once(spark, folder):
    events = {
        e["event_id"]: e
        for e in collect_dicts(read_table(spark, folder, "enrollment_feed"))
    }
    counts = Counter(
        event["serial_number"]
        for event in events.values()
        if event["event_type"] == "checkin" and event["event_time"]
        if event["serial_number"] not in (None, "0000000000")
    )
    rows = collect_dicts(
        queries.device_behaviour_anomalies(spark, folder).orderBy("rank_no")
    )
    scores = [row["anomaly_score"] for row in rows]
    assert {row["serial_number"]: row["checkin_count"] for row in rows} == counts
    assert [row["rank_no"] for row in rows] == list(range(1, len(counts) + 1))
    assert scores == sorted(scores, reverse=True)


def test_category_imputation_handles_high_cardinality_labels(spark):
    rows = [
        {
            "asset_id": str(n),
            "device_category": f"kind {n % 120}",
            "model_name": f"M{n % 120}",
        }
        for n in range(3_600)
    ]
    imputed = collect_dicts(
        categories.impute_categories(table(spark, schemas.ASSETS, rows), seed=1)
    )
    assert len(imputed) == len(rows)
    assert all(row["predicted_category"] == row["device_category"] for row in imputed)


def test_estimate_prices_raises_without_training_data(spark):
    with pytest.raises(ValueError, match="price to learn from"):
        pricing.estimate_prices(
            table(spark, schemas.ASSETS, [{"asset_id": "A"}]), seed=1
        )
