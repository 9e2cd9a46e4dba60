"""Byte-pair encoding (BPE) and decoding based on a ``tokenizers`` JSON file.

The library's normalizer and pre-tokenizer are used as configured in the file. Merges are applied
with the segment trees in :mod:`~fleetledger.llm.pair_merges`, and decoding is implemented here.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetledger.llm.batches import (
    BatchMemoizer,
    Words,
    add_computed_columns,
    lengths_to_offsets,
    pack_segments,
    unpack_segments,
)
from fleetledger.llm.documents import sanitize_text
from fleetledger.llm.pair_merges import MergeRules

# Single-symbol placeholder word that is later replaced with the id of a special token.
_PLACEHOLDER_CHAR = "?"

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout continuing_subword_prefix fuse_unk byte_fallback ignore_merges".split()
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = "single_word lstrip rstrip normalized".split()


class BytePairCodec:
    """BPE encoder and decoder for a tokenizer file, which is read on the driver.

    Output matches ``tokenizers`` with ``add_special_tokens=False`` and no truncation or padding.
    Special tokens that appear literally in the text are encoded, and decoding preserves them.
    """

    def __init__(self, path: str) -> None:
        config_json = Path(path).read_text("utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        _check_supported(config)
        model = config["model"]
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._ids: dict[str, int] = model["vocab"]
        self._unknown = self._ids.get(model.get("unk_token"), -1)
        self._word_end = model.get("end_of_word_suffix") or ""
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        vocab = self._ids
        self._rules = MergeRules(
            {(vocab[left], vocab[right]): vocab[left + right] for left, right in merges}
        )
        self._drops_spaces = self._words(" a \t\n\v\f\r a ") == 2 * self._words("a")
        self._is_byte_level = config["decoder"] is not None
        self._spellings = _spellings(self._ids | self._special, self._is_byte_level)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add a ``token_ids`` column. Null or empty text yields an empty array."""
        encode = self._encoder()

        def encode_chunk(texts: pa.Array) -> list[pa.Array]:
            ids, offsets = encode(texts)
            return [pa.ListArray.from_arrays(offsets, ids.view(np.int32))]

        return add_computed_columns(
            docs, sanitize_text(), "token_ids array<int>", encode_chunk
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` column, skipping null and unknown ids."""

        def decode_chunk(id_lists: pa.Array) -> list[pa.Array]:
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            is_known = np.isin(
                ids, pc.indices_nonzero(self._spellings.is_valid()).cast("int64")
            )
            row_indices = pc.list_parent_indices(id_lists).to_numpy()[is_known]
            return [
                self._decode(
                    ids[is_known],
                    np.searchsorted(row_indices, np.arange(len(id_lists) + 1)),
                )
            ]

        token_ids = F.coalesce(F.col("token_ids").cast("array<long>"), F.array())
        return add_computed_columns(df, token_ids, "decoded string", decode_chunk)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass, adding ``n_tokens``, ``packed_ids`` and ``decoded``.

        Ids are packed as little-endian unsigned 32-bit integers, the format used in training files.
        """
        encode = self._encoder()

        def round_trip_chunk(texts: pa.Array) -> tuple:
            ids, offsets = encode(texts)
            return (
                np.diff(offsets),
                pack_segments(ids, offsets),
                self._decode(ids, offsets),
            )

        schema = "n_tokens long, packed_ids binary, decoded string"
        return add_computed_columns(docs, sanitize_text(), schema, round_trip_chunk)

    def _encoder(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Build a function that encodes texts into flattened token ids and per-text offsets."""
        cached_encode = BatchMemoizer(self._encode_texts)

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            if not self._drops_spaces:
                encoded = pa.array(
                    self._encode_texts(texts.to_pylist()), pa.large_binary()
                )
                return unpack_segments(encoded, "<u4")
            # Whitespace is only a delimiter here, so each task can encode a word once and cache it.
            words = Words.split(texts)
            encoded = pa.array(cached_encode(words.distinct()), pa.large_binary())
            ids, word_offsets = unpack_segments(encoded.take(words.codes), "<u4")
            return ids, word_offsets[words.offsets]

        return encode

    def _encode_texts(self, texts: Sequence[str]) -> list[bytes]:
        """Return the packed token ids of each text."""
        words, word_offsets, special_ids = [], [0], {}
        for text in texts:
            # The split alternates between plain text and special tokens.
            first, *rest = self._special_pattern.split(text)
            words += self._words(first)
            for special_token, plain_text in batched(rest, 2):
                special_ids[len(words)] = self._special[special_token]
                words += [_PLACEHOLDER_CHAR, *self._words(plain_text)]
            word_offsets.append(len(words))
        symbols, offsets = self._symbols(words)
        symbols[offsets[list(special_ids)]] = list(special_ids.values())
        is_known = symbols >= 0
        ids, offsets = self._rules.apply(
            symbols[is_known], lengths_to_offsets(is_known)[offsets]
        )
        return list(
            pack_segments(ids.astype("<u4"), offsets[word_offsets]).to_numpy(False)
        )

    def _words(self, text: str) -> list[str]:
        if self._normaliser is not None:
            text = self._normaliser.normalize_str(text)
        if self._splitter is None:
            return [text] if text else []
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token id of each character (-1 if it has none) and the word offsets."""
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        # The lowest bit flags the last character of a word.
        flagged_codes = (
            np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) << 1
        )
        flagged_codes[offsets[1:] - 1] |= 1
        id_lookup = np.bincount(flagged_codes)
        for code in np.flatnonzero(id_lookup).tolist():
            id_lookup[code] = self._ids.get(
                chr(code >> 1) + self._word_end * (code & 1), self._unknown
            )
        return id_lookup[flagged_codes], offsets

    def _decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        tokens = pa.ListArray.from_arrays(offsets, self._spellings.take(ids))
        if not self._is_byte_level:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    for token in config["added_tokens"]:
        unsupported += [
            name for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS if token[name]
        ]
    unsupported += [
        part["type"]
        for part in (model, decoder)
        if part["type"] not in ("BPE", "ByteLevel")
    ]
    if unsupported:
        raise ValueError(
            f"The tokenizer uses {', '.join(sorted(set(unsupported)))}: not supported"
        )


def _spellings(vocab: Mapping[str, int], is_byte_level: bool) -> pa.Array:
    """Build a lookup array from token id to token bytes."""
    # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 0x100))
    alphabet = {
        chr(code) for code in (*range(256), *byte_decoder) if code not in remapped_bytes
    }
    token_bytes = [None] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        if is_byte_level and alphabet.issuperset(token):
            token_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        else:
            token_bytes[token_id] = token.encode()
    return pa.array(token_bytes, pa.binary())
