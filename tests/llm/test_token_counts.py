import random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from fleetledger.llm.queries import WORD_PIECE_FILE, read_corpus, tokenizer_path
from fleetledger.llm.token_counts import (
    WordPieceCounter,
    count_tokens,
    read_word_pieces,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_multiset, data_dir, collect_dicts

VOCABULARIES = st.sets(st.text("abc", min_size=1, max_size=4), max_size=25)


def count_tokens_greedy(word, start_pieces, continuation_pieces):
    count, candidates = 0, start_pieces
    while word:
        length = max(
            (len(piece) for piece in candidates if word.startswith(piece)), default=0
        )
        if not length:
            return None
        word, count, candidates = word[length:], count + 1, continuation_pieces
    return count


@settings(max_examples=500, deadline=None, database=None)
@given(
    VOCABULARIES,
    VOCABULARIES,
    st.sets(st.sampled_from("abc")),
    st.text("abc", max_size=14),
)
def test_word_piece_counter_matches_greedy_reference(
    start_pieces, continuation_pieces, letters, word
):
    start_pieces, continuation_pieces = (
        start_pieces | letters,
        continuation_pieces | letters,
    )
    counter = WordPieceCounter(
        [*start_pieces, *(f"##{piece}" for piece in continuation_pieces)]
    )
    assert counter.count(word) == count_tokens_greedy(
        word, start_pieces, continuation_pieces
    )


def test_token_counts_match_tokenizers_library(spark):
    pieces = read_word_pieces(tokenizer_path(WORD_PIECE_FILE))
    vocabulary = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "un\U000e0041known ##x",
        "ab" * 300,
        generate_text(random.Random(0), 50_000),
    ]
    docs_df = read_corpus(spark, data_dir("sf0.001")).union(
        make_documents_df(spark, enumerate(edge_cases))
    )

    rows = collect_dicts(count_tokens(with_clashing_columns(docs_df), pieces))

    assert len(rows) == docs_df.count() and any(row["n_unknown"] for row in rows)
    for row in rows:
        encoded = tokenizer.encode(row["text"] or "")
        expected = len(set(encoded.word_ids)), len(encoded.ids), encoded.ids.count(0)
        assert (row["n_words"], row["n_tokens"], row["n_unknown"]) == expected


def test_count_tokens_handles_worst_case_backtracking_input(spark):
    pieces = ["a", "##a", "##" + "a" * 2_000 + "b"]
    counts_df = count_tokens(make_documents_df(spark, [(None, "a" * 500_000)]), pieces)
    assert collect_multiset(counts_df.select("n_words", "n_tokens", "n_unknown")) == {
        (1, 500_000, 0): 1
    }


def test_reads_vocabulary_from_text_and_tokenizer_json_files(tmp_path):
    (tmp_path / "vocab.txt").write_text("a\n##b\n")
    Tokenizer(models.WordPiece({"a": 0, "##b": 1})).save(str(tmp_path / "vocab.json"))
    for name in ("vocab.txt", "vocab.json"):
        assert read_word_pieces(str(tmp_path / name)) == ["a", "##b"]
