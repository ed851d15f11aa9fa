"""Removal of benchmark passages from training text.

Each task cuts its documents into shards of a few megabytes and builds an
FM-index over the words of a shard. The benchmark's windows are found by
backward search in the wavelet ranks, located through sampled suffix positions,
and merged into spans to remove. Words that no benchmark item contains cannot
be part of a window, so each stretch of them enters the index as one separator.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.llm.fm_index import FMIndex
from devpulse.llm.storage import written
from devpulse.llm.text_arrays import LOWER, string_pieces, text_bytes, text_slices, word_bounds

#: ASCII letters and digits and every non-ASCII byte belong to words.
WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Text of the benchmark that is searched for in one pass over the documents.
PHRASE_BYTES = 16 << 20

SPAN = T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType())]))
FOUND = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
         T.StructField("items", T.ArrayType(T.StringType())), T.StructField("spans", SPAN)]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    raw, offsets = text_bytes(texts)
    lower = LOWER[raw]
    is_word = WORD_BYTE[lower]
    starts, ends, first = word_bounds(is_word, offsets)
    return string_pieces(lower[is_word], ends - starts), starts, ends, first, raw, offsets


def phrase_windows(items: list[tuple[str, str]], size: int) -> tuple[pa.Array, np.ndarray, list[list[str]]]:
    """Vocabulary, distinct windows (right-aligned word numbers from 1) and the items that hold each window."""
    words, _, _, first, _, _ = _words(pa.array([text for _, text in items], pa.string()))
    coded = words.dictionary_encode()
    numbers = coded.indices.to_numpy(zero_copy_only=False) + 1
    owners: dict[tuple, set[str]] = {}
    for (item, _), a, b in zip(items, first[:-1], first[1:], strict=True):
        for k in range(a, max(b - size, a) + 1 if b > a else a):
            owners.setdefault(tuple(numbers[k:min(k + size, b)]), set()).add(item)
    windows = np.zeros((len(owners), size), np.int64)
    for row, window in enumerate(owners):
        windows[row, size - len(window):] = window
    return coded.dictionary, windows, [sorted(x) for x in owners.values()]


def _occurrences(symbols: np.ndarray, first: np.ndarray, windows: np.ndarray, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and window number of every occurrence of a window in the texts of a shard."""
    lengths = (windows > 0).sum(axis=1)
    known = np.flatnonzero(symbols)
    if not len(known) or not len(windows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.searchsorted(first, known, side="right")
    new = np.ones(len(known), bool)
    new[1:] = (np.diff(known) > 1) | (text[1:] != text[:-1])
    run = np.cumsum(new) - 1
    long = np.bincount(run)[run] >= lengths.min()
    known, new = known[long], new[long]
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(len(known)) + np.cumsum(new) - 1
    sequence = np.zeros(at[-1] + 2, np.int64)
    sequence[at] = symbols[known]
    back = np.zeros(len(sequence), np.int64)
    back[at] = known
    index = FMIndex(sequence, n_symbols)
    low, high = index.search(windows)
    counts = np.maximum(high - low, 0)
    window = np.repeat(np.arange(len(windows)), counts)
    rows = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
    return back[index.locate(rows)], window


def _finder(items: list[tuple[str, str]], size: int, output: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The Arrow function that marks the windows of ``items``; ``output`` says what becomes of the text: kept, clean or dropped."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, windows, owners = phrase_windows(items, size)
        lengths = (windows > 0).sum(axis=1)
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, starts, ends, first, raw, offsets = _words(part["text"])
                symbols = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
                where, window = _occurrences(symbols, first, windows, len(vocabulary))
                text_of = np.searchsorted(first, where, side="right") - 1
                edge = np.zeros(len(starts) + 1, np.int64)
                np.add.at(edge, where, 1)
                np.add.at(edge, where + lengths[window], -1)
                hit = np.cumsum(edge[:-1]) > 0
                pairs = np.unique(np.stack([text_of, window]), axis=1) if len(where) else np.zeros((2, 0), np.int64)
                found: list[set[str]] = [set(x or ()) for x in part["items"].to_pylist()]
                for k, number in pairs.T:
                    found[k].update(owners[number])
                spans, n_hit, texts = [], [], []
                earlier = part["spans"].to_pylist()
                touched = set(text_of.tolist())
                for k in range(part.num_rows):
                    own = []
                    if k in touched or earlier[k]:
                        own = _merged(hit[first[k]:first[k + 1]], earlier[k] or [])
                    spans.append([{"first": a, "last": b} for a, b in own])
                    n_hit.append(sum(b - a + 1 for a, b in own))
                    if output == "clean":
                        texts.append(_without(raw[offsets[k]:offsets[k + 1]], starts[first[k]:first[k + 1]] - offsets[k],
                                              ends[first[k]:first[k + 1]] - offsets[k], own) if own else part["text"][k].as_py())
                text = {"clean": lambda: pa.array(texts, pa.string()), "kept": lambda: part["text"],
                        "dropped": lambda: pa.nulls(part.num_rows, pa.string())}[output]()
                yield pa.RecordBatch.from_arrays(
                    [part["row"], text, pa.array(np.diff(first), pa.int64()),
                     pa.array(n_hit, pa.int64()), pa.array([sorted(x) for x in found], pa.list_(pa.string())),
                     pa.array(spans, part["spans"].type)],
                    names=["row", "text", "n_words", "n_hit", "items", "spans"])

    return find


def _merged(hit: np.ndarray, earlier: list[dict]) -> list[tuple[int, int]]:
    """Runs of hit words, together with the spans of earlier passes."""
    marks = np.concatenate([[False], hit, [False]])
    for span in earlier:
        marks[span["first"] + 1:span["last"] + 2] = True
    edges = np.flatnonzero(marks[1:] != marks[:-1])
    return [(int(a), int(b) - 1) for a, b in zip(edges[0::2], edges[1::2], strict=True)]


def _without(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> str:
    keep = np.ones(len(raw), bool)
    for first, last in spans:
        keep[starts[first]:ends[last]] = False
    return raw[keep].tobytes().decode()


def _phrase_blocks(phrases: DataFrame, item_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in blocks of about ``block_bytes``, one at a time on the driver."""
    rows = phrases.where(F.col(text_col).isNotNull()).select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for k in range(blocks):
        yield [(r["item"], r["text"]) for r in rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()]


def find_passages(docs: DataFrame, phrases: DataFrame, window: int = 10, clean: bool = False, text_col: str = "text",
                  item_col: str = "item_id", phrase_col: str = "text", phrase_bytes: int = PHRASE_BYTES) -> DataFrame:
    """Marks every document word inside an occurrence of ``window`` consecutive words of a benchmark item.

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z in lower case. An item of fewer words is one window; an item without
    words never occurs. Returns one row per document: ``row`` (a struct of all
    columns of ``docs`` but the text, whatever their names), ``text`` (with
    ``clean``, the text without the marked spans; else null), n_words, n_hit,
    items (sorted ids of the items that occur) and spans (first and last word,
    from 0, merged). A null text has no words. Benchmarks above ``phrase_bytes``
    are searched in several passes, so no task holds all of a large one.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    marked = docs.select(F.struct(*others, F.lit(0).alias("_")).alias("row"), F.col(text_col).alias("text"),
                         F.array().cast(T.ArrayType(T.StringType())).alias("items"), F.array().cast(SPAN).alias("spans"))
    schema = T.StructType([*marked.select("row", "text").schema.fields, *FOUND])
    blocks = _phrase_blocks(phrases, item_col, phrase_col, phrase_bytes)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        marked = marked.select("row", "text", "items", "spans") \
            .mapInArrow(_finder(block, window, "kept" if following is not None else "clean" if clean else "dropped"), schema)
        if following is not None:
            marked = written(marked, "passages")
        block = following
    return marked
