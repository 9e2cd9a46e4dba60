"""Executor-side helpers for processing text in size-bounded Arrow chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import filterfalse
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetledger.llm.documents import unique_column_name

CHUNK_SIZE = 1 << 22
CHUNK_ROWS = 1 << 13


def add_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns that ``compute`` returns for each chunk of ``input_col``, without a shuffle.

    Only ``input_col`` is serialized to Python; all other columns stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in chunk_slices(batch, chunk_size):
                columns = zip(compute(batch[chunk_slice]), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark as nondeterministic so that filter pushdown on an added column can't run the UDF twice.
    compute_udf = F.arrow_udf(process_batches, output_schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    computed_df = df.withColumn(result_col, compute_udf(input_col))
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def chunk_slices(values: pa.Array, max_size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield slices of a string or list array covering at most ``max_size`` bytes or items each.

    A value larger than ``max_size`` gets its own slice.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def lengths(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def distinct(self) -> np.ndarray:
        """Return the vocabulary as Python strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False)


class BatchMemoizer:
    """Memoize a batch function so that it only computes results for uncached inputs.

    The cache is cleared when it reaches ``capacity``, to bound memory usage.
    """

    def __init__(
        self, batch_fn: Callable[[list], Iterable], capacity: int = 1 << 19
    ) -> None:
        self._function = batch_fn
        self._capacity = capacity
        self._known = {}

    def __call__(self, inputs: Sequence) -> list:
        if len(self._known) >= self._capacity:
            self._known.clear()
        cache_misses = list(filterfalse(self._known.__contains__, inputs))
        self._known.update(zip(cache_misses, self._function(cache_misses), strict=True))
        return list(map(self._known.__getitem__, inputs))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment; 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides; return all code points and their text indices."""
    joined = f" {'  '.join(texts)} " if len(texts) else ""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    text_indices = np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), text_indices


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each numeric segment into one binary value, which Spark treats as opaque bytes."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_segments(
    packed: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`pack_segments` into its values and offsets."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    packed = packed.cast(pa.large_binary())
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(
        memoryview(data or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
