import math
import random
from bisect import bisect_left
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fleetledger.llm import pfair
from fleetledger.llm.mixing import Mixture, mix_sources, schedule_sources
from fleetledger.operators import copies, skew
from tests.llm.texts import make_documents_df, with_clashing_columns
from tests.support import (
    collect_multiset,
    measure_largest_task_share,
    collect_dicts,
    settings,
)


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_documents_df(
        spark, [(n, f"text {n}", None, source) for n, source in enumerate(sources)]
    )


def compute_ideal_allocation(weights, block_counts):
    """Yield the cumulative blocks allocated per source after each slot, assuming divisible slots."""
    allocation = dict.fromkeys(weights, Fraction(0))
    for _ in range(sum(block_counts.values())):
        remaining = Fraction(1)
        while remaining:
            active = {
                s: weight
                for s, weight in weights.items()
                if allocation[s] < block_counts[s]
            }
            total_weight = sum(active.values())
            step = min(
                remaining / total_weight,
                *((block_counts[s] - allocation[s]) / w for s, w in active.items()),
            )
            allocation = allocation | {
                s: allocation[s] + step * weight for s, weight in active.items()
            }
            remaining -= step * total_weight
        yield allocation


def earliest_deadline_first(weights, block_counts):
    """Return the source for each slot, scheduling sequentially until all sources are exhausted."""
    ideal = list(compute_ideal_allocation(weights, block_counts))
    served = Counter()
    schedule = []

    def priority_key(s):
        peers = [
            other
            for other in weights
            if (weights[other], block_counts[other]) == (weights[s], block_counts[s])
        ]
        return (
            bisect_left(ideal, served[s] + 1, key=lambda allocation: allocation[s]),
            min(peers),
            s,
        )

    for allocation in ideal:
        source = min(
            (s for s in weights if served[s] < allocation[s]), key=priority_key
        )
        served[source] += 1
        schedule.append(source)
    return schedule


@pytest.mark.parametrize(
    ("shares", "block_rows"),
    [
        ({"a": 10, "b": 6, "c": 4}, 4),
        ({"a": 13, "b": 1, "c": 1, "d": 1, "e": 1, "f": 2}, 1),
    ],
)
def test_every_prefix_is_within_one_block_of_target_weights(spark, shares, block_rows):
    sizes = dict(zip(shares, (700, 203, 150, 90, 60, 80)))
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    block_counts = {
        source: math.ceil(size / block_rows) for source, size in sizes.items()
    }

    rows = collect_dicts(
        schedule_sources(make_corpus(spark, sizes), Mixture(shares), block_rows)
    )

    assert len({row["position"] for row in rows}) == len(rows) == sum(sizes.values())
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    slots = sorted({(row["slot"], row["source"]) for row in rows if row["selected"]})
    assert slots == list(enumerate(earliest_deadline_first(weights, block_counts)))
    served = Counter()
    for (slot, source), allocation in zip(
        slots, compute_ideal_allocation(weights, block_counts), strict=True
    ):
        served[source] += 1
        assert all(abs(served[s] - allocation[s]) < 1 for s in weights)
        if all(weight * (slot + 1) <= block_counts[s] for s, weight in weights.items()):
            assert all(
                abs(served[s] - weight * (slot + 1)) < 1
                for s, weight in weights.items()
            )


@pytest.mark.parametrize("seed", range(3))
def test_short_spans_match_sequential_schedule(spark, monkeypatch, seed):
    monkeypatch.setattr(pfair, "MIN_SPAN_SLOTS", 1)
    rng = random.Random(seed)
    share_size_pairs = [
        (rng.choice([1, 2, 3, 7, 40]), rng.randint(1, 25)) for _ in range(7)
    ]
    source_specs = {"large": (150, 300)} | {
        f"s{n}": rng.choice(share_size_pairs) for n in range(20)
    }
    shares, sizes = ({s: spec[i] for s, spec in source_specs.items()} for i in range(2))

    schedule_df = schedule_sources(
        make_corpus(spark, sizes), Mixture(shares), block_rows=1
    )

    expected = enumerate(earliest_deadline_first(shares, sizes))
    assert collect_multiset(schedule_df.select("slot", "source")) == Counter(expected)


def test_tiny_source_does_not_truncate_output_or_get_overweighted(spark):
    docs = spark.range(40_001).selectExpr(
        "id AS doc_id", "if(id > 0, id % 100, NULL) AS source"
    )
    mixture = Mixture.tempered(docs)
    assert collect_multiset(mix_sources(docs, mixture)) == collect_multiset(docs)
    (tiny_source_row,) = collect_dicts(
        schedule_sources(docs, Mixture.tempered(docs, 1.0)).where("source IS NULL")
    )
    assert tiny_source_row["target_weight"] == pytest.approx(1 / 40_001)


def test_schedule_is_independent_of_partitioning(spark):
    docs = make_corpus(spark, {"a": 50, "b": 70})
    mixture = Mixture({"a": 1, "b": 2})
    baseline = collect_multiset(schedule_sources(docs, mixture))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert collect_multiset(schedule_sources(docs.coalesce(1), mixture)) == baseline


def test_handles_unlisted_absent_and_null_sources(spark):
    docs = make_corpus(spark, {"a": 2, "unlisted": 1, None: 1})
    listed_only_df = schedule_sources(
        docs, Mixture({"a": 1, "absent": 5}), block_rows=1
    )
    assert collect_multiset(
        listed_only_df.select("source", "target_weight", "slot", "selected")
    ) == Counter(
        [("a", 1.0, 0, True), ("a", 1.0, 1, True)]
        + [("unlisted", None, None, False), (None, None, None, False)]
    )
    pooled_df = schedule_sources(docs, Mixture({"a": 1}, rest=1), block_rows=1)
    assert collect_multiset(pooled_df.select("slot", "selected")) == Counter(
        (slot, True) for slot in range(4)
    )


def test_mix_sources_returns_unchanged_rows_in_schedule_order(spark):
    rows = [(None, None, None, "a")] * 9 + [
        (1, "long " * 50_000, None, "b"),
        (1, "", None, "b"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    mixed_df = mix_sources(docs, Mixture({"a": 2, "b": 1}), block_rows=1)
    assert mixed_df.dtypes == docs.dtypes
    assert [(row["source"], row["slot"]) for row in collect_dicts(mixed_df)] == [
        (source, "mine") for source in "aabaabaaaaa"
    ]
    assert (
        len(
            collect_dicts(
                schedule_sources(docs, Mixture({"a": 1})).select("lane", "tags")
            )
        )
        == 11
    )


def test_tempered_weights_are_proportional_to_sqrt_of_source_size(spark):
    docs = make_corpus(spark, {"a": 100, "b": 49, "c": 5, None: 4})
    sqrt_sizes = {"a": 10, "b": 7, "c": math.sqrt(5), None: 2}
    weights_df = schedule_sources(docs, Mixture.tempered(docs)).select(
        "source", "target_weight"
    )
    expected = {
        source: sqrt_size / sum(sqrt_sizes.values())
        for source, sqrt_size in sqrt_sizes.items()
    }
    assert dict(weights_df.collect()) == pytest.approx(expected, rel=1e-12)


def test_high_cardinality_sources_each_get_own_weight_and_slots(spark):
    docs = spark.range(16_000).selectExpr("id AS doc_id", "id % 1000 AS source")
    rows = collect_dicts(schedule_sources(docs, Mixture.tempered(docs)))
    assert sorted(row["position"] for row in rows if row["selected"]) == list(
        range(16_000)
    )
    assert all(math.isclose(row["target_weight"], 1 / 1_000) for row in rows)
    windows = Counter((row["source"], row["release"], row["deadline"]) for row in rows)
    assert windows == {
        (s, start, start + 1_000): 8 for s in range(1_000) for start in (0, 1_000)
    }
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)


def test_skewed_source_is_distributed_across_tasks(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 10 > 0, 'a', 'b') AS source"
    )
    assert (
        measure_largest_task_share(
            spark, lambda: schedule_sources(docs, Mixture({"a": 1}))
        )
        < 0.2
    )


def test_duplicate_rows_are_distributed_across_tasks_and_keep_positions(
    spark, monkeypatch
):
    monkeypatch.setattr(copies, "COPIES_PER_RUN", 500)
    df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, id, NULL) AS doc_id", "'a' AS source"
    )
    docs = with_clashing_columns(df).withColumn("copies", F.lit(7))
    mixture = Mixture({"a": 1})
    assert (
        measure_largest_task_share(spark, lambda: schedule_sources(docs, mixture)) < 0.2
    )

    with_skew_handling = collect_multiset(
        schedule_sources(docs, mixture).select("doc_id", "copies", "position")
    )
    assert sorted(position for *_, position in with_skew_handling.elements()) == list(
        range(20_000)
    )
    monkeypatch.setattr(skew, "HEAVY_KEY_ROWS", 10**9)
    assert (
        collect_multiset(
            schedule_sources(docs, mixture).select("doc_id", "copies", "position")
        )
        == with_skew_handling
    )


@pytest.mark.parametrize("shares", [{"a": -1}, {"a": 0.5}, {"a": 1, "b": 10**6}])
def test_rejects_invalid_shares(shares):
    with pytest.raises(ValueError, match="(?i)shares"):
        Mixture(shares)
