import random

import pytest

from fleetledger.llm.examples import SampleSize
from fleetledger.llm.language_id import LanguageIdentifier
from tests.llm.texts import make_documents_df, generate_text, with_clashing_columns
from tests.support import collect_multiset, collect_dicts

# Synthetic languages. "east" is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("north", "sk or ung fj el dr yt hv"),
    ("south", "ca mi lo ta ne zi bu pa"),
    ("east", "wo xi qe gh wu qa xo gw"),
    ("east", "да ни ко жу ре бы ша лю"),
]


def generate_labelled_docs(seed, count):
    rng = random.Random(seed)
    return [
        (doc_id, generate_text(rng, rng.randint(3, 120), syllables), lang)
        for doc_id, (lang, syllables) in enumerate(LANGUAGE_SYLLABLES * count)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = generate_labelled_docs(1, 60)
    edge_case_rows = [
        (None, None, "north"),
        (1, "12 34", "digits"),
        (2, "ca mi", None),
        *[rows[0]] * 100,
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows + edge_case_rows))
    return LanguageIdentifier.train(
        docs, sample=SampleSize(rows=50, text_bytes=1 << 20)
    )


def test_held_out_texts_of_any_length_are_identified_and_accepted(spark, identifier):
    rows = [
        *generate_labelled_docs(2, 40),
        (
            None,
            generate_text(random.Random(0), 100_000, LANGUAGE_SYLLABLES[0][1]),
            "north",
        ),
    ]
    for row in collect_dicts(identifier.identify(make_documents_df(spark, rows))):
        assert (row["lang_pred"], row["rejected"]) == (row["lang"], False)
        assert 0 < row["score"] <= 1


def test_language_can_have_multiple_centroids(identifier):
    assert set(identifier.languages) == {"north", "south", "east"}
    assert list(identifier.languages).count("east") > 1


def test_texts_without_letters_are_undetermined(spark, identifier):
    docs = make_documents_df(spark, enumerate([None, "", " \n", "123 !?", "🙂"]))
    predictions_df = identifier.identify(docs).select("lang_pred", "score", "rejected")
    assert collect_multiset(predictions_df) == {("und", 0.0, True): 5}


def test_drop_rejected_removes_outliers_and_preserves_other_rows(spark, identifier):
    rng = random.Random(5)
    noise = generate_text(rng, 200, " ".join("abcdefghijklmnopqrstuvwxyz"))
    texts = [
        generate_text(rng, 50, LANGUAGE_SYLLABLES[1][1]),
        generate_text(rng, 50, "αβ γο δε λυ μη"),
        noise,
    ]
    docs = with_clashing_columns(make_documents_df(spark, enumerate(texts)))
    accepted_df = identifier.drop_rejected(docs)
    assert accepted_df.dtypes == docs.dtypes
    assert collect_multiset(accepted_df.select("doc_id", "score")) == {(0, "mine"): 1}


def test_rejects_all_texts_when_trained_without_labels(spark):
    docs = make_documents_df(spark, [(1, "some words")])
    predictions_df = LanguageIdentifier.train(docs).identify(docs)
    assert collect_multiset(predictions_df.select("lang_pred", "rejected")) == {
        ("und", True): 1
    }


def test_train_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        LanguageIdentifier.train(
            make_documents_df(spark, generate_labelled_docs(1, 1)), max_languages=2
        )
