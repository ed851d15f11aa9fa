"""Near-duplicates by SimHash fingerprints and pivot distance tables.

Every distinct fingerprint gets a table row of Hamming distances to a fixed set
of reference fingerprints (pivots). By the triangle inequality two fingerprints
that differ in ``max_bits`` bits have no pivot distance that differs by more,
so pairs are discarded by their largest coordinate difference and only the
survivors are compared bit by bit.

Which rows meet at all is decided by the pigeonhole principle: of
``max_bits + 2`` blocks of bits, at least two are equal between linked
fingerprints. Rows are grouped by each pair of blocks and sorted by their first
pivot distance, so a row only meets those within ``max_bits`` of it there. Each
group reports a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.storage import written
from devpulse.llm.text_arrays import LOWER, text_bytes, text_slices
from devpulse.operators.graph import connected_components

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def pivots(count: int, seed: int = 7) -> np.ndarray:
    """Reference fingerprints: pseudo-random, the same in every run."""
    return np.random.default_rng(seed).integers(0, 1 << 64, count, dtype=np.uint64)


def text_fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of lower-case ASCII text: a bit is 1 if set in over half of the hashes of its word shingles."""
    words = text.split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for k in range(0, len(ends), SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[k:k + SHINGLES_AT_ONCE], ends[k:k + SHINGLES_AT_ONCE])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed 64-bit number) per document; null and wordless texts give zero."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                raw, offsets = text_bytes(part["text"])
                lower = LOWER[raw].tobytes()
                prints = [text_fingerprint(lower[a:b], shingle) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(np.array(prints, np.uint64).view(np.int64))], names=["id", "fingerprint"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(compute, f"id {source.schema['id'].dataType.simpleString()}, fingerprint bigint")


def _forest(left: np.ndarray, right: np.ndarray, parent: np.ndarray) -> list[int]:
    """Joins the linked rows in ``parent``; returns which links were needed."""
    used = []
    for k, (a, b) in enumerate(zip(left.tolist(), right.tolist())):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        while parent[b] != b:
            parent[b] = parent[parent[b]]
            b = parent[b]
        if a != b:
            parent[max(a, b)] = min(a, b)
            used.append(k)
    return used


def _links(group: np.ndarray, prints: np.ndarray, distance: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links within each group, whose rows are sorted by their distance to the first pivot."""
    parent = np.arange(len(group))
    found_left, found_right = [], []
    left, step = np.arange(len(group)), 1
    while True:
        left = left[left + step < len(group)]
        right = left + step
        # Rows are sorted: once a later row is out of reach, so are all after it.
        near = (group[left] == group[right]) & (distance[right, 0] - distance[left, 0] <= max_bits)
        left, right = left[near], right[near]
        if not len(left):
            break
        open_ = parent[left] != parent[right]
        a, b = left[open_], right[open_]
        if len(a):
            close = np.abs(distance[a] - distance[b]).max(axis=1) <= max_bits
            a, b = a[close], b[close]
            linked = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
            a, b = a[linked], b[linked]
            used = _forest(a, b, parent)
            found_left.append(a[used])
            found_right.append(b[used])
            if used:
                while not np.array_equal(parent, parent[parent]):
                    parent = parent[parent]
        step += 1
    none = [np.zeros(0, np.int64)]
    return np.concatenate(found_left or none), np.concatenate(found_right or none)


def _linker(max_bits: int, n_pivots: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        references = pivots(n_pivots)
        kept_group, kept_print = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def edges(group: np.ndarray, signed: np.ndarray) -> pa.RecordBatch:
            prints = signed.view(np.uint64)
            distance = np.bitwise_count(prints[:, None] ^ references[None, :]).astype(np.int8)
            a, b = _links(group, prints, distance, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(signed[a]), pa.array(signed[b])], names=["src", "dst"])

        for batch in batches:
            group = np.concatenate([kept_group, batch["bucket"].to_numpy()])
            signed = np.concatenate([kept_print, batch["fingerprint"].to_numpy()])
            # The last group of a batch may go on in the next one.
            whole = np.searchsorted(group, group[-1]) if len(group) else 0
            if whole:
                yield edges(group[:whole], signed[:whole])
            kept_group, kept_print = group[whole:], signed[whole:]
        if len(kept_group):
            yield edges(kept_group, kept_print)

    return link


def _bucket_columns(max_bits: int) -> list:
    """A number for each pair of blocks: which pair it is and the bits in both blocks."""
    n_blocks = max_bits + 2
    borders = [64 * k // n_blocks for k in range(n_blocks + 1)]
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(borders[:-1], borders[1:], strict=True)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return [F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(signed[a] | signed[b])))
            for k, (a, b) in enumerate(combinations(range(n_blocks), 2))]


def fingerprint_links(prints: DataFrame, max_bits: int = 3, n_pivots: int = 16) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within ``max_bits`` bits of each other, directly or in steps."""
    first_pivot = int(pivots(1).view(np.int64)[0])
    buckets = prints.select("fingerprint", F.explode(F.array(*_bucket_columns(max_bits))).alias("bucket"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(first_pivot)))
    return buckets.repartition("bucket").sortWithinPartitions("bucket", near) \
        .mapInArrow(_linker(max_bits, n_pivots), "src bigint, dst bigint").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, n_pivots: int = 16, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row per input row: ``id_col``, fingerprint (16 lowercase hex
    digits) and component_id, the smallest id of the group. Texts without words
    (also null) have fingerprint zero and are linked like any other. Rows with a
    null id get the group of their fingerprint but never name one.
    """
    prints = written(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("smallest")), "distinct-fingerprints")
    labels = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits, n_pivots))
    roots = distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    groups = roots.join(roots.groupBy("component").agg(F.min("smallest").alias("component_id")), "component") \
        .select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
