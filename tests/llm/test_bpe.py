import random
from itertools import pairwise
from struct import pack

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from fleetledger.llm.batches import lengths_to_offsets
from fleetledger.llm.bpe import BytePairCodec
from fleetledger.llm.pair_merges import MergeRules
from fleetledger.llm.queries import BPE_FILE, tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_dicts, table

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SYMBOLS = st.integers(0, 4)
RULES = st.dictionaries(st.tuples(SYMBOLS, SYMBOLS), SYMBOLS)


def reference_bpe_merge(symbols, rules):
    ranks = {pair: rank for rank, pair in enumerate(rules)}
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(symbols)) if pair in ranks
    ]:
        _, i = min(candidates)
        symbols = [*symbols[:i], rules[symbols[i], symbols[i + 1]], *symbols[i + 2 :]]
    return symbols


@pytest.mark.parametrize("copies", [1, 40], ids=["alone", "in_step"])
@settings(max_examples=300, deadline=None, database=None)
@given(
    words=st.lists(st.lists(SYMBOLS, max_size=40), min_size=1, max_size=4), rules=RULES
)
def test_merges_leftmost_lowest_rank_pair_first(copies, words, rules):
    offsets = lengths_to_offsets([len(word) for word in words * copies])
    symbols, offsets = MergeRules(rules).apply(
        np.array(sum(words * copies, [])), offsets
    )
    merged = [word.tolist() for word in np.split(symbols, offsets[1:-1])]
    assert merged == [reference_bpe_merge(word, rules) for word in words] * copies


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    alphabet = [chr(code_point) for code_point in range(0x3100)] + [*" '\n" * 900]
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> I'LL",
        "a" * 20_001,
        generate_text(rng, 5_000).replace(" ", ""),
        generate_text(rng, 50_000),
        *("".join(rng.choices(alphabet, k=80)) for _ in range(200)),
    ]
    return with_clashing_columns(
        make_documents_df(spark, [*enumerate(texts), (None, "x"), (None, "x")])
    )


@pytest.mark.parametrize("name", [BPE_FILE, BYTE_LEVEL_FILE])
def test_token_ids_and_decoded_text_match_tokenizers_library(docs, name):
    reference = Tokenizer.from_file(tokenizer_path(name))
    rows = collect_dicts(BytePairCodec(tokenizer_path(name)).round_trip(docs))
    assert len(rows) == docs.count()
    for row in rows:
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["n_tokens"], row["packed_ids"]) == (
            len(ids),
            pack(f"<{len(ids)}I", *ids),
        )
        assert row["decoded"] == reference.decode(ids, skip_special_tokens=False)


def test_byte_level_round_trip_is_lossless(docs):
    codec = BytePairCodec(tokenizer_path(BYTE_LEVEL_FILE))
    for row in collect_dicts(codec.decode(codec.encode(docs))):
        assert row["decoded"] == (row["text"] or "")


def test_decode_skips_null_and_unknown_ids(spark):
    token_ids_df = table(
        spark, "token_ids array<int>", [([64, None, -1, 10**6, 65],), (None,), ([],)]
    )
    decoded_df = BytePairCodec(tokenizer_path(BPE_FILE)).decode(token_ids_df)
    assert [row["decoded"] for row in collect_dicts(decoded_df)] == ["a b", "", ""]


def test_rejects_unsupported_tokenizer(tmp_path):
    path = str(tmp_path / "tokenizer.json")
    Tokenizer(models.BPE({"a": 0}, [], byte_fallback=True)).save(path)
    with pytest.raises(ValueError, match="byte_fallback"):
        BytePairCodec(path)
