"""Byte-level helpers that treat a whole column of texts as one numpy array.

The operators that must look at every word run inside Arrow batches. These
helpers cut a batch into slices of bounded text size and find word boundaries
for all texts of a slice at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = _lower_table()


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that each slice holds about ``limit`` bytes of text, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offset at which each begins (one more at the end).

    A null text has no bytes.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def word_bounds(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of word bytes that do not cross texts: starts, ends, and the first run of each text (one more at the end)."""
    flags = np.zeros(len(is_word) + 1, bool)
    flags[1:-1] = is_word[1:] != is_word[:-1]
    inner = offsets[1:-1]
    if len(is_word):
        flags[0], flags[-1] = is_word[0], is_word[-1]
        # A text border inside a run of word bytes ends one word and begins another.
        inner = np.unique(inner[(inner > 0) & (inner < len(is_word))])
        inner = inner[is_word[inner] & is_word[inner - 1]]
        edges = np.sort(np.concatenate([np.flatnonzero(flags), inner, inner]))
    else:
        edges = np.zeros(0, np.int64)
    starts, ends = edges[0::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


def string_pieces(packed: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Cuts ``packed`` bytes into consecutive pieces of the given lengths, as a binary Arrow array."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return pa.Array.from_buffers(pa.large_binary(), len(lengths),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(packed))])


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's run ``first[i]:first[i + 1]``."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]
