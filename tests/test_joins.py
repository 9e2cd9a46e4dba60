import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetledger.operators.joins import (
    skew_full_join_sql,
    skew_join,
    flag_members,
    lookup_join,
)
from fleetledger.operators.pair_counts import count_pairs
from fleetledger.operators.skew import HeavyKeys, find_skewed_keys
from tests.support import (
    collect_multiset,
    measure_largest_task_share,
    collect_dicts,
    table,
)

# Covers keys that are skewed on one side, on both sides, or on one and absent from the other.
LEFT_KEY_COUNTS = {
    "both": 9,
    "left": 12,
    "right": 1,
    "left only": 8,
    None: 7,
    "plain": 2,
    "l": 1,
}
RIGHT_KEY_COUNTS = {
    "both": 8,
    "left": 2,
    "right": 11,
    "right only": 9,
    None: 7,
    "plain": 2,
    "r": 1,
}


def make_keyed_rows(key_counts):
    choice = random.Random(len(key_counts)).choice
    return [
        (key, choice([None, 1, 2, 3]))
        for key, count in key_counts.items()
        for _ in range(count)
    ]


LEFT = make_keyed_rows(LEFT_KEY_COUNTS)
RIGHT = make_keyed_rows(RIGHT_KEY_COUNTS)


def nested_loop_join(left, right, null_safe):
    """Return the matched rows, the unmatched left rows and the unmatched right rows."""

    def keys_match(lhs, rhs):
        return lhs[0] == rhs[0] and (null_safe or lhs[0] is not None)

    return (
        [
            (lhs[0], lhs[1], rhs[1])
            for lhs in left
            for rhs in right
            if keys_match(lhs, rhs)
        ],
        [
            (*lhs, None)
            for lhs in left
            if not any(keys_match(lhs, rhs) for rhs in right)
        ],
        [
            (rhs[0], None, rhs[1])
            for rhs in right
            if not any(keys_match(lhs, rhs) for lhs in left)
        ],
    )


@pytest.fixture
def sides(spark):
    return table(spark, "k string, a int", LEFT), table(spark, "k string, b int", RIGHT)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize(("how", "parts"), [("inner", 1), ("left", 2), ("full", 3)])
def test_skew_join_matches_nested_loop_join(at_any_size, sides, how, parts, null_safe):
    expected = sum(nested_loop_join(LEFT, RIGHT, null_safe)[:parts], [])
    assert collect_multiset(
        skew_join(*sides, "k", how, null_safe=null_safe)
    ) == Counter(expected)


@pytest.mark.parametrize("stale", [False, True])
def test_skew_full_join_sql_matches_nested_loop_join(spark, at_any_size, sides, stale):
    skewed_keys = [
        find_skewed_keys(side, "k") for side in (sides[::-1] if stale else sides)
    ]
    joined = spark.sql(
        skew_full_join_sql("{a}", "{b}", "k", skewed_keys), a=sides[0], b=sides[1]
    )
    assert collect_multiset(joined) == Counter(
        sum(nested_loop_join(LEFT, RIGHT, False), [])
    )


def test_incorrect_skew_hints_do_not_change_result(as_if_large, sides):
    left, right = sides
    swapped = find_skewed_keys(right, "k"), find_skewed_keys(left, "k")
    expected = sum(nested_loop_join(LEFT, RIGHT, False), [])
    assert collect_multiset(
        skew_join(left, right, "k", "full", heavy=swapped)
    ) == Counter(expected)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_nested_loop_join(
    spark, at_any_size, sides, how, null_safe
):
    lookup_rows = list(RIGHT_KEY_COUNTS.items())
    matched, unmatched, _ = nested_loop_join(LEFT, lookup_rows, null_safe)
    expected = {
        "left": matched + unmatched,
        "inner": matched,
        "semi": [row[:2] for row in matched],
        "anti": [row[:2] for row in unmatched],
    }
    right = table(spark, "k string, b int", lookup_rows)
    joined = lookup_join(sides[0], right, "k", how, null_safe=null_safe)
    assert collect_multiset(joined) == Counter(expected[how])


def test_flag_members_is_false_for_null_keys_and_ignores_duplicates(at_any_size, sides):
    flagged = flag_members(sides[0], sides[1].select("k"), "k", "known")
    assert collect_multiset(flagged) == Counter(
        (k, a, k is not None and k in RIGHT_KEY_COUNTS) for k, a in LEFT
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_count_pairs_matches_nested_loop_join(at_any_size, sides, null_safe):
    matched, *unmatched = nested_loop_join(LEFT, RIGHT, null_safe)
    expected = Counter((k, a == b) for k, a, b in matched)
    expected.update((row[0], False) for side in unmatched for row in side)
    actual = Counter()
    for row in collect_dicts(count_pairs(*sides, "k", ("a", "b"), null_safe=null_safe)):
        actual[row["k"], row["agree"]] += row["row_count"]
    assert dict(actual) == dict(expected)


def test_counts_ten_billion_pairs_without_materializing_them(spark):
    df = spark.range(100_000).select(F.lit("same").alias("k"), "id")
    pair_counts = count_pairs(df.toDF("k", "a"), df.toDF("k", "b"), "k", ("a", "b"))
    assert collect_multiset(pair_counts) == Counter(
        [("same", True, 10**5), ("same", False, 10**10 - 10**5)]
    )


@pytest.mark.parametrize("hot", ["hot", None])
def test_hot_key_is_distributed_across_tasks(spark, hot):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot)).otherwise(F.col("id").cast("string"))
    left = spark.range(90_000, numPartitions=32).select(key.alias("k"))
    right = left.distinct().withColumn("b", F.lit(1))
    assert (
        measure_largest_task_share(spark, lambda: skew_join(left, right, "k", "full"))
        < 0.15
    )
    assert (
        measure_largest_task_share(spark, lambda: lookup_join(left, right, "k")) < 0.15
    )


def test_broadcast_lookup_skips_skew_detection(sides):
    fail_on_scan = HeavyKeys(
        lambda: pytest.fail("The table was scanned for heavy keys")
    )
    lookup_join(
        sides[0], sides[1].select("k").distinct(), "k", heavy=fail_on_scan
    ).collect()


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(table(spark, "k int", []), table(spark, "k bigint", []), "k")
