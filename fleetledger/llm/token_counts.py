"""Linear-time WordPiece token counting (Song, Salcianu, Song, Dopson and Zhou, 2021).

Greedy longest-match tokenization normally backtracks whenever a longer piece fails to match. Here
each node of the vocabulary trie stores the number of tokens to emit on failure and a failure link
to where matching resumes, so no character is read twice and no token is ever materialized.
"""

import json
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from fleetledger.llm.batches import (
    BatchMemoizer,
    Words,
    add_computed_columns,
    segment_sums,
)
from fleetledger.llm.documents import sanitize_text

CONTINUATION_PREFIX = "##"

# Words are split on whitespace, and each punctuation mark or ASCII symbol is a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[^\p{{White_Space}}{_PUNCTUATION}]+|[{_PUNCTUATION}]")

_WORD_START, _INSIDE_WORD, _NO_NODE = 0, 1, -1


def read_word_pieces(path: str) -> list[str]:
    """Read the pieces of a vocabulary file, with continuation pieces prefixed by ``##``.

    The file may be plain text with one piece per line, a WordPiece ``.json`` file from the tokenizers
    library, or a SentencePiece ``.model``. For SentencePiece, pieces with the word boundary marker
    start a word, the others continue one, and single characters can do both.
    """
    if path.endswith(".json"):
        return list(json.loads(Path(path).read_bytes())["model"]["vocab"])
    if not path.endswith(".model"):
        return Path(path).read_text("utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    word_starts = {
        piece.removeprefix("▁")
        for piece in pieces
        if piece[0] == "▁" or len(piece) == 1
    }
    continuations = {CONTINUATION_PREFIX + piece for piece in pieces}
    return sorted(
        piece for piece in word_starts | continuations if piece and "▁" not in piece
    )


class WordPieceCounter:
    """A vocabulary trie with a failure link and a failure pop count at every node."""

    def __init__(self, vocab: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocab}
        self._failure = [_NO_NODE] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _INSIDE_WORD, 1
                    continue
                fallback = self._failure[parent]
                pop_count = self._popped[parent]
                while (
                    fallback != _NO_NODE and character not in self._children[fallback]
                ):
                    fallback, pop_count = (
                        self._failure[fallback],
                        pop_count + self._popped[fallback],
                    )
                if fallback != _NO_NODE:
                    self._failure[node] = self._children[fallback][character]
                    self._popped[node] = pop_count

    def count(self, word: str) -> int | None:
        """Return the word's greedy longest-match token count, or None if it cannot be tokenized."""
        children = self._children
        failure_links = self._failure
        pop_counts = self._popped
        node, num_tokens = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                node, num_tokens = failure_links[node], num_tokens + pop_counts[node]
                if node == _NO_NODE:
                    return None
            node = children[node][character]
        while node > _INSIDE_WORD:
            node, num_tokens = failure_links[node], num_tokens + pop_counts[node]
        return None if node == _NO_NODE else num_tokens

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _INSIDE_WORD if is_continuation else _WORD_START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            if character not in self._children[node]:
                self._children[node][character] = len(self._children)
                self._children.append({})
            node = self._children[node][character]
        return node


def count_tokens(docs_df: DataFrame, vocab: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row.

    Texts are split on whitespace and around punctuation, and case is preserved. There is no word
    length limit. A word that cannot be tokenized counts as one unknown token, which is included in
    ``n_tokens``. All three counts are zero for null or empty text.
    """
    counter = WordPieceCounter(vocab)

    def count_chunk(chunk: str) -> tuple[int, int, int]:
        token_counts = [counter.count(word) for word in _WORD_PATTERN.findall(chunk)]
        num_unknown = token_counts.count(None)
        return (
            len(token_counts),
            sum(filter(None, token_counts)) + num_unknown,
            num_unknown,
        )

    count_chunks_cached = BatchMemoizer(lambda chunks: map(count_chunk, chunks))

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        words = Words.split(texts)
        chunk_counts = np.array(
            count_chunks_cached(words.distinct()), np.int64
        ).reshape(-1, 3)
        return [
            segment_sums(column[words.codes], words.offsets)
            for column in chunk_counts.T
        ]

    return add_computed_columns(
        docs_df,
        sanitize_text(),
        "n_words long, n_tokens long, n_unknown long",
        count_batch,
    )
