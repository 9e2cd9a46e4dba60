import random
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from fleetledger.operators.copies import number_duplicates, repeat_rows
from fleetledger.operators.ranking import (
    number_rows,
    split_by_rank,
    top_k,
    zip_by_position,
)
from fleetledger.operators.timeline import Timeline
from tests.support import (
    collect_multiset,
    get_executed_plan,
    measure_largest_task_share,
    collect_dicts,
    settings,
    table,
)


def test_rows_are_numbered_in_order_without_gaps(spark, at_any_size):
    choice = random.Random(1).choice
    rows = [(choice([None, 5, 5, 5, *range(9)]), choice("ab😀é")) for _ in range(200)]
    numbered = number_rows(
        table(spark, "n int, t string", rows).repartition(5), [F.desc("n")]
    )
    expected = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    assert numbered.size == len(rows)
    assert collect_multiset(numbered.rows) == Counter(
        (*row, n) for n, row in enumerate(expected, start=1)
    )


def test_identical_rows_are_numbered_across_multiple_partitions(spark):
    duplicates = spark.range(40_000, numPartitions=16).select(F.lit("x").alias("t"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = number_rows(duplicates, ["t"]).rows
    partition_sizes = [
        size for _, size in numbered.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= 10_000
    assert numbered.agg(F.count_distinct("rank_no"), F.max("rank_no")).first() == (
        40_000,
        40_000,
    )


def test_split_by_rank_rounds_head_size_down(spark):
    result = split_by_rank(spark.range(7), ["id"], Fraction(1, 2))
    assert collect_multiset(result) == Counter(
        (n + 1, n, "head" if n < 3 else "tail") for n in range(7)
    )


def test_zip_by_position_pads_shorter_side_with_nulls(spark):
    left = table(spark, "a int", [(2,), (1,)])
    right = table(spark, "b string", [("x",)])
    assert collect_multiset(zip_by_position(left, right, ["a"], ["b"])) == Counter(
        [(1, 1, "x"), (2, 2, None)]
    )


def test_top_k_avoids_global_sort(spark):
    top_rows = top_k(spark.range(1_000), [F.desc("id")], 2)
    assert collect_multiset(top_rows) == Counter([(1, 999), (2, 998)])
    assert "TakeOrderedAndProject" in get_executed_plan(top_rows)


def test_repeat_rows_emits_exact_number_of_copies(spark, at_any_size):
    counts = {"none": 0, "one": 1, "run": 4, "more": 5, None: 13}
    repeated = repeat_rows(table(spark, "t string, n bigint", counts.items()), "n")
    expected = Counter((text, i + 1) for text, n in counts.items() for i in range(n))
    assert collect_multiset(repeated) == expected
    assert collect_multiset(number_duplicates(repeated.select("t"))) == expected


def test_timeline_distributes_hot_key_across_tasks(spark):
    df = spark.range(30_000).select(F.lit("hot").alias("k"), "id")

    def build_query():
        return (
            Timeline.of(df, "k", ["id"])
            .with_previous("last", F.col("id"))
            .rows()
            .dropna()
        )

    assert measure_largest_task_share(spark, build_query) < 0.3


def test_timeline_window_functions_match_sequential_scan(spark, at_any_size):
    choice = random.Random(2).choice
    keys = ["heavy"] * 20 + [None] * 6 + list("abcdefghijklmnopqrstuvwxyz")
    rows = [
        (choice(keys), time, choice([None] * 12 + [1, 2, 3])) for time in range(150)
    ]
    value = F.col("v")
    timeline = (
        Timeline.of(table(spark, "k string, t int, v int", rows), "k", ["t"])
        .with_previous("previous", value)
        .with_next("next", value)
        .with_earlier_max("highest", value)
        .with_max_so_far("so_far", value)
        .with_row_number("number")
    )
    actual = collect_dicts(timeline.rows())
    assert len(actual) == len(rows)
    for row in actual:
        key_rows = [(t, v) for k, t, v in rows if k == row["k"]]
        preceding = [v for t, v in key_rows if t < row["t"] and v]
        following = [v for t, v in key_rows if t > row["t"] and v]
        assert row["previous"] == (preceding[-1] if preceding else None)
        assert row["next"] == (following[0] if following else None)
        assert row["highest"] == max(preceding, default=None)
        assert row["so_far"] == max(filter(None, [*preceding, row["v"]]), default=None)
        assert row["number"] == sum(t <= row["t"] for t, _ in key_rows)
