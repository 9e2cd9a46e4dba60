import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest

from fleetledger.llm import minmax_hashing, near_dedup
from fleetledger.llm.batches import pack_segments
from fleetledger.llm.minmax_hashing import ShingleSets, SimilarityConfig
from fleetledger.llm.near_dedup import (
    SliceSize,
    drop_near_duplicates,
    find_near_duplicates,
)
from fleetledger.llm.overlap_bounds import (
    count_shared_shingles,
    prune_comparison_groups,
)
from fleetledger.llm.queries import near_duplicates, read_corpus
from fleetledger.llm.workspace import workspace
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import collect_multiset, data_dir, collect_dicts, table

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def shingles(text, width):
    tokens = words(text)
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_near_dedup(rows, similarity):
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words) for doc_id, text in rows
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        ):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def apply_random_edits(rng, text, num_edits):
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def collect_dedup_results(result_df):
    return collect_multiset(
        result_df.select("doc_id", "n_shingles", "component_id", "kept")
    )


def test_components_match_brute_force_when_buckets_span_many_cells(spark):
    rng = random.Random(1)
    cluster = [generate_text(rng, 120)]
    chain = [generate_text(rng, 100)]
    for _ in range(250):
        parent = cluster[0] if rng.random() < 0.6 else rng.choice(cluster)
        cluster.append(apply_random_edits(rng, parent, rng.randint(0, 5)))
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    unique_words = [f"w{n}" for n in range(23)]
    long_text = generate_text(rng, 50_000)
    # A Jaccard similarity of 17/20 is exactly at the threshold; 17/21 is below it.
    at_threshold = [" ".join(unique_words[:n]) for n in (19, 22)]
    below_threshold = [" ".join(reversed(unique_words[:n])) for n in (19, 23)]
    texts = [
        *cluster,
        *chain,
        *at_threshold,
        *below_threshold,
        long_text,
        apply_random_edits(rng, long_text, 99),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    rows = list(enumerate([*texts, "two WORDS", "words two"]))
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), TRIGRAM_SIMILARITY, SliceSize(sets=8)
    )
    assert collect_dedup_results(result_df) == brute_force_near_dedup(
        rows, TRIGRAM_SIMILARITY
    )


def test_sample_corpus_matches_brute_force(spark):
    rows = read_corpus(spark, data_dir("sf0.01")).select("doc_id", "text").collect()
    assert collect_dedup_results(
        near_duplicates(spark, data_dir("sf0.01"))
    ) == brute_force_near_dedup(rows, TRIGRAM_SIMILARITY)


@pytest.fixture
def cell_sizes(monkeypatch):
    """Record the number of shingle sets in each comparison cell."""
    sizes, original_link = [], near_dedup._link

    def link_spy(cells_df, *args):
        sizes.extend(size for _, size in cells_df.groupBy("cell").count().collect())
        return original_link(cells_df, *args)

    monkeypatch.setattr(near_dedup, "_link", link_spy)
    return sizes


def test_many_near_duplicates_are_compared_in_small_cells_in_linear_time(
    spark, cell_sizes
):
    rng = random.Random(2)
    original = generate_text(rng, 300)
    docs = make_documents_df(
        spark,
        [(doc_id, apply_random_edits(rng, original, 1)) for doc_id in range(2_000)],
    )
    deduped_df = drop_near_duplicates(docs, slice_size=SliceSize(sets=50))
    assert [row["doc_id"] for row in collect_dicts(deduped_df)] == [0]
    assert max(cell_sizes) < 100 and sum(cell_sizes) < 2_100


def test_texts_sharing_only_a_template_are_not_compared_pairwise(spark, cell_sizes):
    rng = random.Random(3)
    template = " ".join(f"fixed{i}" for i in range(100))
    suffixes = (
        " ".join(f"own{n}x{k}" for k in range(rng.randint(10, 16)))
        for n in range(1_000)
    )
    texts = [f"{template} {suffix}" for suffix in suffixes]
    rows = list(
        enumerate([*texts, *(apply_random_edits(rng, text, 1) for text in texts[:20])])
    )
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), TRIGRAM_SIMILARITY, SliceSize(sets=16)
    )
    expected = brute_force_near_dedup(rows, TRIGRAM_SIMILARITY)
    assert collect_dedup_results(result_df) == expected and sum(
        kept for *_, kept in expected
    ) == len(texts)
    # An all-pairs comparison of slices would give a total cell size of about 130,000.
    assert sum(cell_sizes) < 5 * len(rows)


def test_large_clusters_with_similarity_just_below_threshold_resolve_in_linear_time(
    spark, cell_sizes
):
    rng = random.Random(4)
    common_prefix = " ".join(f"fixed{i}" for i in range(200))
    originals = [
        common_prefix + "".join(f" own{n}x{k}" for k in range(24)) for n in range(2)
    ]
    rows = [
        (doc_id, apply_random_edits(rng, originals[doc_id % 2], 1))
        for doc_id in range(1_200)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), TRIGRAM_SIMILARITY, SliceSize(sets=16)
    )
    expected = Counter((doc_id, doc_id % 2) for doc_id, _ in rows)
    assert collect_multiset(result_df.select("doc_id", "component_id")) == expected
    assert sum(cell_sizes) < 3 * len(rows)


def test_shared_shingles_are_counted_across_blocks(spark):
    texts = [generate_text(random.Random(seed), 60) for seed in range(30)]
    packed = pack_segments(*ShingleSets.of(pa.array(texts), 2)).to_pylist()
    rows = [(n % 2, n, n % 3 > 0, n % 3 < 2, packed[n]) for n in range(len(texts))]
    schema = "scope long, node long, hosts boolean, visits boolean, shingles binary"
    with workspace(spark, "shared-shingles") as store:
        actual = collect_multiset(
            count_shared_shingles(table(spark, schema, rows), store, block_bytes=2_000)
        )
    shingle_sets = [shingles(text, 2) for text in texts]

    def count_shared(scope, node, role_index):
        other_sets = [
            shingle_sets[row[1]]
            for row in rows
            if row[0] == scope and row[1] != node and row[role_index]
        ]
        return len(shingle_sets[node] & set().union(*other_sets))

    assert actual == Counter(
        (
            scope,
            node,
            len(shingle_sets[node]),
            count_shared(scope, node, 2),
            count_shared(scope, node, 3),
        )
        for scope, node, *_ in rows
    )


@pytest.mark.parametrize("pooled", [True, False])
def test_pruning_comparison_groups_keeps_all_pairs_meeting_threshold(spark, pooled):
    texts = [
        " ".join(
            [
                *(f"fixed{k}" for k in range(n)),
                *(f"own{n}x{num_unique}x{k}" for k in range(num_unique)),
            ]
        )
        for n in range(1, 41)
        for num_unique in range(7)
    ]
    packed = pack_segments(*ShingleSets.of(pa.array(texts), 1)).to_pylist()
    shingles_df = table(spark, "node long, shingles binary", enumerate(packed))
    all_members = [
        (node % 2, node, 1.0, side)
        for node in range(len(texts))
        for side in (False, True)
    ]
    sampled_members = random.Random(5).sample(all_members, len(all_members) * 3 // 4)
    groups_df = table(
        spark,
        "meeting long, node long, weight double, is_host boolean",
        sampled_members,
    )
    groups_by_member = defaultdict(set)
    shingle_sets = [shingles(text, 1) for text in texts]
    with workspace(spark, "meetings") as store:
        pruned_rows = collect_multiset(
            prune_comparison_groups(groups_df, shingles_df, 80, store, pooled=pooled)
        )
    for subgroup, node, _, is_host in pruned_rows:
        groups_by_member[node, is_host].add(subgroup)
    for (group_a, node_a, _, a_is_host), (
        group_b,
        node_b,
        _,
        b_is_host,
    ) in permutations(sampled_members, 2):
        a, b = shingle_sets[node_a], shingle_sets[node_b]
        if group_a == group_b and a_is_host and not b_is_host and node_a != node_b:
            is_match = 100 * len(a & b) >= 80 * len(a | b)
            assert (
                not is_match
                or groups_by_member[node_a, True] & groups_by_member[node_b, False]
            )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_component(spark):
    rows = [(None, "a b"), (3, "A  b"), (3, "A  b"), (4, "a b"), (4, "c"), (None, "d")]
    docs = with_clashing_columns(
        make_documents_df(spark, [*rows, (5, None), (6, None), (7, "")])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_multiset(deduped_df.select("doc_id", "text")) == Counter(
        [(3, "A  b"), (4, "c"), (None, "d"), (5, None), (6, None), (7, "")]
    )


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    # The two sets share one of three shingles (Jaccard similarity 1/3).
    signature_a, signature_b = ShingleSets.of(pa.array(["a b", "b c"]), 1).signatures(
        20_000, seed=0
    )
    matches = signature_a == signature_b
    assert matches.mean(axis=0) == pytest.approx([1 / 3, 1 / 3], abs=0.015)
    assert matches.mean(axis=1).var() < 0.75 * (1 / 3 * 2 / 3) / 2


def test_overlaps_are_exact_across_matrix_blocks(monkeypatch):
    monkeypatch.setattr(minmax_hashing, "_MATRIX_CELLS", 64)
    texts = [generate_text(random.Random(seed), 200) for seed in range(6)]
    shingle_sets = [shingles(text, 1) for text in texts]
    expected = [[len(a & b) for a in shingle_sets] for b in shingle_sets]
    assert np.array_equal(ShingleSets.of(pa.array(texts), 1).overlaps(), expected)
