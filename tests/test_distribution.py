import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetledger.operators import distribution, sketches
from fleetledger.operators.quantiles import exact_quantiles
from fleetledger.queries import profiling as queries
from fleetledger.sources.tables import read_table
from tests.support import collect_multiset, collect_dicts, table

NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


def make_numeric_df(spark, values):
    return table(
        spark,
        "v double",
        [(value,) for value in [*values, *NULL_AND_NON_FINITE_VALUES]],
    )


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("tied", [0, 3_000])
def test_exact_quantiles_match_numpy(spark, at_any_size, tied):
    values = [*np.random.default_rng(1).lognormal(size=5_001), *[1.25] * tied]
    probabilities = [0, 0.25, 0.5, 0.9003, 1]
    actual = exact_quantiles(
        make_numeric_df(spark, values).repartition(4), "v", probabilities
    )
    assert actual == pytest.approx(np.quantile(values, probabilities), rel=1e-12)


def test_exact_quantiles_distinguish_adjacent_and_extreme_floats(spark):
    values = [
        -1.7e308,
        0.0,
        5e-324,
        1.0,
        math.nextafter(1.0, 2),
        3.0,
        3.0,
        1e200,
        1.7e308,
    ]
    assert (
        exact_quantiles(make_numeric_df(spark, values), "v", [n / 8 for n in range(9)])
        == values
    )


def test_box_plot_whiskers_are_clamped_to_quartiles(spark):
    df = make_numeric_df(spark, [1, 2, 4, 100])
    assert collect_multiset(distribution.box_stats(df, "v")) == Counter(
        [(1.75, 3, 28, 1, 28)]
    )
    assert collect_multiset(distribution.iqr_outliers(df, "v")) == Counter(
        [(100, "high")]
    )


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(spark):
    histogram_df = distribution.histogram(
        make_numeric_df(spark, [1, 2, 4, 100]), "v", bins=3
    )
    assert collect_multiset(histogram_df) == Counter(
        [(0, 1, 34, 3), (1, 34, 67, 0), (2, 67, 100, 1)]
    )


def test_constant_column_has_histogram_but_no_density(spark):
    df = make_numeric_df(spark, [7, 7])
    assert collect_multiset(distribution.histogram(df, "v", 2)) == Counter(
        [(0, 6.5, 7, 0), (1, 7, 7.5, 2)]
    )
    assert distribution.kernel_density(df, "v").isEmpty()


@pytest.mark.parametrize("unit", [1e-9, 1, 1e9])
def test_kernel_density_matches_brute_force_gaussian_kde(spark, unit):
    values = unit * np.array([*np.random.default_rng(2).normal(size=500), 0, 0, 80])
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    curve = collect_dicts(
        distribution.kernel_density(make_numeric_df(spark, values), "v").orderBy(
            "point"
        )
    )
    for row, x in zip(curve, np.linspace(values.min(), values.max(), 200), strict=True):
        kernels = np.exp(-(((x - values) / bandwidth) ** 2) / 2)
        density = kernels.mean() / (bandwidth * math.sqrt(2 * math.pi))
        assert row["density"] == pytest.approx(
            density if density >= 1e-15 else 0, rel=1e-9, abs=0
        )


def test_approx_quartiles_are_within_rank_error(spark, folder):
    prices_by_group = defaultdict(list)
    for asset in collect_dicts(read_table(spark, folder, "master_assets")):
        if asset["purchase_price_usd"] is not None:
            for group in ((True, None), (False, asset["device_category"])):
                prices_by_group[group].append(asset["purchase_price_usd"])
    estimates = collect_dicts(queries.approx_price_quartiles(spark, folder))
    assert len(estimates) == len(prices_by_group)
    for row in estimates:
        prices = np.array(prices_by_group[row["is_total"], row["device_category"]])
        assert row["price_count"] == len(prices)
        for name, probability in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert (prices < row[name]).mean() <= probability + 0.001
            assert (prices <= row[name]).mean() >= probability - 0.001


def test_approx_cardinalities_are_within_tolerance(spark, folder):
    estimates = collect_dicts(queries.approx_column_cardinality(spark, folder))
    table_names = {row["table_name"] for row in estimates}
    tables = {name: read_table(spark, folder, name).toArrow() for name in table_names}
    assert len(estimates) == 31
    for row in estimates:
        values = tables[row["table_name"]][row["column_name"]].drop_null()
        assert row["non_null_count"] == len(values)
        assert is_within_tolerance(row["distinct_estimate"], len(values.unique()))


def test_approx_active_devices_are_within_tolerance(spark, folder):
    devices_by_day = defaultdict(set)
    for event in collect_dicts(read_table(spark, folder, "enrollment_feed")):
        is_valid = event["event_time"] and event["serial_number"] is not None
        if is_valid and event["event_type"] == "checkin":
            devices_by_day[event["event_time"].date()].add(event["serial_number"])
    estimates = collect_dicts(queries.approx_active_devices(spark, folder))
    assert sorted(row["activity_date"] for row in estimates) == sorted(devices_by_day)
    for day, daily, weekly in (row.values() for row in estimates):
        assert is_within_tolerance(daily, len(devices_by_day[day]))
        assert is_within_tolerance(
            weekly,
            len(set().union(*(devices_by_day[day - timedelta(n)] for n in range(7)))),
        )


def test_approx_hot_keys_reports_heavy_hitters(spark, folder):
    events = collect_dicts(read_table(spark, folder, "enrollment_feed"))
    hot_keys = collect_multiset(queries.approx_hot_keys(spark, folder))
    for name in ("serial_number", "primary_user"):
        counts = Counter(event[name] for event in events if event[name] is not None)
        estimates = {
            key: estimated_count
            for column, key, estimated_count in hot_keys
            if column == name
        }
        assert {key for key, n in counts.items() if n >= 0.002 * counts.total()} <= set(
            estimates
        )
        for key, estimated_count in estimates.items():
            assert (
                counts[key]
                >= 0.001 * counts.total()
                >= abs(estimated_count - counts[key])
            )


def test_frequent_values_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    key = (
        F.when(F.col("id") % 50 == 0, -1)
        .when(F.col("id") % 250 == 1, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(400_000).select(key.alias("k"))
    (row,) = collect_dicts(sketches.frequent_values(df, ["k"], 0.01))
    assert row["key_value"] == -1
    assert row["estimated_rows"] == pytest.approx(8_000, abs=400)
