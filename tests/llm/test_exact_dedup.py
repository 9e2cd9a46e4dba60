import random
from collections import Counter, defaultdict

import pytest

from fleetledger.llm import exact_dedup
from fleetledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_multiset, measure_largest_task_share, collect_dicts


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower(text)].append(doc_id)
    expected = Counter()
    for ids in groups.values():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids
        )
    return expected


def collect_dedup_results(result_df):
    return collect_multiset(result_df.select("doc_id", "keep_id", "group_size", "kept"))


@pytest.mark.parametrize("buckets", [1, 1 << 22])
def test_content_ids_distinguish_texts_despite_hash_collisions(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(exact_dedup, "_BUCKETS", buckets)
    monkeypatch.setattr(exact_dedup, "FREQUENT_IN_SAMPLE", 2)
    monkeypatch.setattr(exact_dedup, "MAX_FREQUENT", 3)
    rng = random.Random(3)
    # Texts of every length over a tiny alphabet share blocks, prefixes and whole subtrees.
    similar_texts = [
        "".join(rng.choices(["aaaa", "AAAA", "aaab"], k=4))[: n % 17]
        for n in range(600)
    ]
    texts = [
        *similar_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "École",
        "école",
        "ÉCOLE",
        "a\0",
        "a ",
    ]
    rows = [
        *enumerate(texts),
        (0, "same id, other text"),
        (1, texts[1]),
        (None, "x"),
        (None, "y"),
    ]
    result_df = find_exact_duplicates(make_documents_df(spark, rows), block_bytes=4)
    assert collect_dedup_results(result_df) == brute_force_dedup(rows)
    assert result_df.select("identity").distinct().count() == len(
        {lower(text) for _, text in rows}
    )


def test_long_texts_differing_by_one_character_are_not_duplicates(spark):
    text = generate_text(random.Random(4), 60_000)
    middle = len(text) // 2
    texts = [
        text,
        text.upper(),
        text + "x",
        text[:-1],
        f"{text[:middle]}#{text[middle + 1 :]}",
    ]
    rows = list(enumerate(texts))
    assert collect_dedup_results(
        find_exact_duplicates(make_documents_df(spark, rows))
    ) == brute_force_dedup(rows)


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (2, "b"),
        (3, None),
        (4, ""),
        (None, "c"),
        (None, "c"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(
        (row["doc_id"], row["text"], row["key"]) for row in collect_dicts(deduped_df)
    ) == Counter(
        [(2, "A", "mine"), (2, "b", "mine"), (4, "", "mine"), (None, "c", "mine")]
    )


def test_skewed_block_is_distributed_across_tasks(spark):
    blocks_df = spark.range(8_000).selectExpr(
        "id AS key",
        "1 AS width",
        "1 AS copies",
        "0 AS position",
        "id % 2 * id AS content",
    )
    content_ids_df = exact_dedup._assign_content_ids(blocks_df, blocks_df, level=0)
    # Filter on the content ID (`name`) so the optimizer does not eliminate the sort.
    assert (
        measure_largest_task_share(spark, lambda: content_ids_df.where("name >= 0"))
        < 0.1
    )
