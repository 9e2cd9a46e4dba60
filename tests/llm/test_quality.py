import random

import numpy as np
import pyarrow as pa
import pytest

from fleetledger.llm.examples import SampleSize
from fleetledger.llm.quality import (
    QualityClassifier,
    _Features,
    sample_training_examples,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_multiset, collect_dicts, table

LABEL_SCHEMA = "doc_id long, quality int"

# Corruptions applied to synthetic text to create low-quality examples.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "$$$ "),
    lambda text: " ".join(word for word in text.split()[:8] for _ in range(6)),
]


def generate_examples(seed, count):
    rng = random.Random(seed)
    for doc_id in range(count):
        text = generate_text(rng, rng.randint(20, 80))
        is_good = doc_id % 3 > 0
        yield doc_id, text if is_good else rng.choice(TEXT_CORRUPTIONS)(text), int(
            is_good
        )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = list(generate_examples(1, 600))
    docs = make_documents_df(
        spark,
        [*((doc_id, text) for doc_id, text, _ in rows), (700, None), (None, "no id")],
    )
    edge_case_labels = [
        (700, 0),
        (701, 1),
        (None, 1),
        (1, None),
        (1, 7),
        (2, 0),
        (4, 1),
    ]
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [*((doc_id, label) for doc_id, _, label in rows), *edge_case_labels],
    )
    sample_size = SampleSize(rows=250, text_bytes=1 << 20)
    return QualityClassifier.train(
        *map(with_clashing_columns, (docs, labels_df)), sample_size
    )


def test_held_out_accuracy(spark, classifier):
    rows = list(generate_examples(2, 300))
    scored_rows = collect_dicts(
        classifier.score(
            make_documents_df(spark, [(doc_id, text) for doc_id, text, _ in rows])
        )
    )
    assert (
        np.mean([row["predicted"] == rows[row["doc_id"]][2] for row in scored_rows])
        >= 0.98
    )


def test_scores_match_softmax_of_per_text_mean_embedding(spark, classifier):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(3), 200_000),
    ]
    scored_rows = collect_dicts(
        classifier.score(
            with_clashing_columns(make_documents_df(spark, enumerate(texts)))
        )
    )
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        buckets, frequencies = _Features.of(pa.array([row["text"] or ""])).shares()
        bad_logit, good_logit = (
            frequencies @ classifier.embeddings[buckets] @ classifier.weights
            + classifier.biases
        )
        assert row["score"] == pytest.approx(
            1 / (1 + np.exp(bad_logit - good_logit)), abs=1e-4
        )
        assert row["predicted"] == (row["score"] >= 0.5)


def test_scores_are_neutral_when_trained_without_labels(spark):
    docs = make_documents_df(spark, [(1, "some words"), (2, None)])
    scored_df = QualityClassifier.train(docs, table(spark, LABEL_SCHEMA, [])).score(
        docs
    )
    assert collect_multiset(scored_df.select("score", "predicted")) == {(0.5, 1): 2}


def test_sample_size_limit_holds_with_duplicate_doc_ids(spark):
    duplicate_id_rows = [(1, f"text number {i}") for i in range(3_000)]
    docs = make_documents_df(
        spark, [*duplicate_id_rows, (2, "junk"), (2, "junk"), (3, "more junk")]
    )
    labels_df = table(spark, "doc_id long, label int", [(1, 1), (2, 0), (3, 0)])
    examples_df = sample_training_examples(
        docs, labels_df, SampleSize(rows=50, text_bytes=1 << 20)
    )
    label_counts = dict(examples_df.groupBy("label").count().collect())
    assert label_counts[0] == 2 and 40 <= label_counts[1] <= 50
