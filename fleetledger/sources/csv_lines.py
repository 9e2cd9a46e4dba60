"""Assemble the lines of a CSV block into records within the task that reads them.

The lines of a block arrive in order. A window function could also track the quote state, but
would have to shuffle and sort all the text first.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FRAGMENT_SCHEMA = "block_no long, piece_no long, is_open boolean, text string"


def assemble_records(lines: DataFrame) -> DataFrame:
    """Return each record or fragment as ``text``, with ``block_no`` and a 0-based ``piece_no``.

    Each input ``line`` has flags for whether its block starts inside quotes (``open_before``),
    and whether the line ends inside quotes when starting outside (``opens``) or inside them
    (``stays_open``). ``is_open`` marks a block's last fragment if it continues in the next block.
    """
    input_df = lines.select("block_no", "open_before", "opens", "stays_open", "line")
    return input_df.mapInArrow(_assemble_blocks, _FRAGMENT_SCHEMA)


def _assemble_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = chain.from_iterable(map(_split_batch_by_block, batches))
    for block_no, block_chunks in groupby(
        chunks, key=lambda chunk: chunk["block_no"][0].as_py()
    ):
        offset = 0
        for texts, is_open in _assemble_block(block_chunks):
            yield pa.record_batch(
                {
                    "block_no": np.full(len(texts), block_no, np.int64),
                    "piece_no": offset + np.arange(len(texts), dtype=np.int64),
                    "is_open": np.full(len(texts), is_open),
                    "text": texts,
                }
            )
            offset += len(texts)


def _split_batch_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    boundaries = np.flatnonzero(
        np.diff(batch["block_no"].to_numpy(), prepend=-1, append=-1)
    )
    return (batch[start:stop] for start, stop in pairwise(boundaries.tolist()))


def _assemble_block(
    chunks: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, bool]]:
    """Yield the records completed by each chunk of lines, then any unterminated fragment."""
    pending: list[pa.Array] = []
    in_quotes = None
    for chunk in chunks:
        ends_in_quotes = _ends_inside_quotes(
            chunk, chunk["open_before"][0].as_py() if in_quotes is None else in_quotes
        )
        end_offsets = sum(map(len, pending)) + 1 + np.flatnonzero(~ends_in_quotes)
        in_quotes = ends_in_quotes[-1]
        pending.append(chunk["line"])
        if len(end_offsets):
            lines = pa.concat_arrays(pending)
            yield _concat_lines(lines, end_offsets), False
            pending = [lines[end_offsets[-1] :]]
    if in_quotes:
        lines = pa.concat_arrays(pending)
        yield _concat_lines(lines, np.array([len(lines)])), True


def _ends_inside_quotes(chunk: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes, from the last state reset and later toggles."""
    opens, stays_open = (np.asarray(chunk[name]) for name in ("opens", "stays_open"))
    toggles = np.cumsum(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(chunk)), -1)
    )
    base_state = np.where(
        last_reset >= 0, opens[last_reset] + toggles[last_reset], starts_in_quotes
    )
    return (base_state + toggles) % 2 == 1


def _concat_lines(lines: pa.Array, end_offsets: np.ndarray) -> pa.Array:
    records = pa.ListArray.from_arrays(
        np.append(0, end_offsets).astype(np.int32), lines
    )
    return pc.binary_join(records, pa.scalar("\n", lines.type))
