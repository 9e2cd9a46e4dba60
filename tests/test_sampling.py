import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetledger.functions import draws
from fleetledger.operators import sampling
from fleetledger.plans.profiles import build_default_profiles
from fleetledger.queries import sampling as queries
from fleetledger.sources.tables import read_table
from tests.support import collect_multiset, get_executed_plan, collect_dicts, table


@pytest.mark.parametrize(
    ("size", "fraction", "expected"),
    [
        (5, 0.5, 2),
        (7, 0.5, 4),
        (50, 0.97, 48),
        (150, 0.97, 146),
        (0, 0.3, 0),
        (9, 1, 9),
    ],
)
def test_sample_size_rounds_half_to_even(size, fraction, expected):
    assert sampling.sample_size(size, fraction) == expected


def test_sample_exact_returns_exact_size_subset_of_assets(spark, folder):
    assets = collect_multiset(read_table(spark, folder, "master_assets"))
    sampled = collect_multiset(queries.sample_exact(spark, folder))
    assert sampled.total() == round(assets.total() / 20)
    assert sampled <= assets


@pytest.mark.parametrize("boundary_rows", [3, 10_000])
def test_exact_sample_condition_selects_nested_samples_of_requested_size(
    spark, monkeypatch, boundary_rows
):
    monkeypatch.setattr(sampling, "BOUNDARY_ROWS", boundary_rows)
    monkeypatch.setattr(sampling, "CUT_OFF_BINS", 16)
    df = spark.range(500, numPartitions=3)
    ordered_ids = [
        row.id for row in df.orderBy(draws.uniform(5, "trial", ["id"])).collect()
    ]
    for sample_size in (0, 1, 137, 499, 500):
        sampled_df = df.where(
            sampling.exact_sample_condition(df, 500, sample_size, 5, "trial")
        )
        assert {row.id for row in sampled_df.collect()} == set(
            ordered_ids[:sample_size]
        )
        assert "Exchange" not in get_executed_plan(sampled_df)


def test_exact_sample_condition_rejects_too_many_duplicates(spark):
    duplicates_df = spark.range(20_000).select(F.lit(1).alias("id"))
    with pytest.raises(ValueError, match="distinct"):
        sampling.exact_sample_condition(duplicates_df, 20_000, 7, 5, "trial")


def test_sample_depends_on_seed_not_partitioning(spark, at_any_size):
    df = spark.range(400).select((F.col("id") % 150).alias("n"))
    baseline = collect_multiset(sampling.sample_exact(df, 0.25, seed=1))
    assert baseline == collect_multiset(
        sampling.sample_exact(df.repartition(7), 0.25, seed=1)
    )
    assert baseline != collect_multiset(sampling.sample_exact(df, 0.25, seed=2))


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(6_000).select(F.greatest(F.col("id") - 2_999, F.lit(0)))
    assert collect_multiset(sampling.sample_exact(df, 0.1, seed=1))[
        0,
    ] == pytest.approx(300, abs=60)


def test_sample_is_unchanged_when_prefilter_keeps_too_few_rows(spark, monkeypatch):
    df = spark.range(2_000)
    expected = collect_multiset(sampling.sample_exact(df, 0.2, seed=1))
    monkeypatch.setattr(sampling, "SHORTLIST_MARGIN", -10)
    assert collect_multiset(sampling.sample_exact(df, 0.2, seed=1)) == expected


def test_shuffle_rows_assigns_unique_consecutive_numbers(spark, folder):
    shuffled_df = queries.shuffle_rows(spark, folder)
    original = collect_multiset(read_table(spark, folder, "master_enrollment"))
    assert collect_multiset(shuffled_df.drop("shuffle_no")) == original
    assert sorted(row["shuffle_no"] for row in collect_dicts(shuffled_df)) == [
        *range(1, original.total() + 1)
    ]


def test_shuffle_rows_is_deterministic_and_uncorrelated_with_values(spark):
    df = spark.range(2_500)
    order = collect_multiset(sampling.shuffle_rows(df, seed=3).rows)
    assert abs(statistics.correlation(*zip(*order))) < 0.1
    assert order == collect_multiset(
        sampling.shuffle_rows(df.repartition(3), seed=3).rows
    )
    assert order != collect_multiset(sampling.shuffle_rows(df, seed=4).rows)


@pytest.mark.parametrize(
    ("size", "filled"), [(3, 0), (4, 1), (100, 99), (199, 176), (200, 200)]
)
def test_quota_totals_for_default_profiles(spark, size, filled):
    weights = dict(
        build_default_profiles(spark).select("profile_id", "weight").collect()
    )
    assert sum(weights.values()) == pytest.approx(1)
    assert sum(sampling.compute_quotas(size, weights).values()) == filled


def test_excess_quotas_are_trimmed_from_last_profile():
    assert sampling.compute_quotas(10, {3: 0.5, 1: 0.7, 2: 0.6, 0: -1.0}) == {
        0: 0,
        1: 7,
        2: 3,
        3: 0,
    }


def test_every_profile_meets_its_quota(spark, folder):
    assigned_df = queries.assign_profile_quota(spark, folder)
    devices_df = read_table(spark, folder, "master_enrollment").select(
        "serial_number", "primary_user"
    )
    profiles_df = read_table(spark, folder, "enrollment_profiles")
    assert collect_multiset(assigned_df.select(devices_df.columns)) == collect_multiset(
        devices_df
    )
    assert set(collect_multiset(assigned_df.drop(*devices_df.columns))) <= set(
        collect_multiset(profiles_df.drop("weight"))
    )
    counts = Counter(row["profile_id"] for row in collect_dicts(assigned_df))
    for profile in collect_dicts(profiles_df):
        quota = math.floor(counts.total() * profile["weight"])
        assert counts[profile["profile_id"]] >= quota
        assert quota or not counts[profile["profile_id"]]


def test_assign_quota_falls_back_to_weights_when_all_quotas_are_zero(spark):
    profiles_df = table(
        spark, "profile_id bigint, weight double", [(1, 0.0), (2, 0.3), (3, 0.0)]
    )
    assert collect_multiset(
        sampling.assign_quota(spark.range(2), profiles_df, 1)
    ) == Counter([(0, 2), (1, 2)])


def test_assign_quota_rejects_too_many_profiles(spark):
    profiles_df = spark.range(sampling.MAX_PROFILES + 1).selectExpr(
        "id AS profile_id", "1D AS weight"
    )
    with pytest.raises(ValueError, match="at most"):
        sampling.assign_quota(spark.range(2), profiles_df, 1)
