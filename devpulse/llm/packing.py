"""Packing of tokenized documents into sequences of a fixed length, by exact complements and best fit.

What to combine depends only on how many pieces there are of each length, and a
piece is at most one sequence long, so the plan is made from that short
histogram: for a piece of length L, the gap it leaves is looked up in the index
of single lengths, of pair sums and of triple sums, and a combination that fills
it exactly is used as often as its lengths are available. What is left goes to
the tightest gap that holds it. The plan is then carried out by Spark: pieces
are numbered within their length and take the places that the plan has for it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.llm.storage import written
from devpulse.llm.text_arrays import text_slices
from devpulse.llm.tokenizing import piece_tokenizer

#: Pieces of one length are numbered in so many groups, so that a frequent length is no single task.
NUMBERING_GROUPS = 64


def token_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int, with_ids: bool = False, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokenizes documents, ends each with ``end_id`` and cuts only the longer ones, into pieces of ``capacity`` tokens."""
    fields = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(definition)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, offsets = tokenizer.encode(part["text"])
                rows, values = [], []
                for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(own), capacity):
                        piece = own[start:start + capacity]
                        rows.append((k, start // capacity, start, len(piece), zlib.crc32(piece.tobytes())))
                        if with_ids:
                            values.append(piece.astype(np.int32))
                table = np.array(rows, np.int64)
                columns = [part["id"].take(pa.array(table[:, 0])), *(pa.array(c) for c in table[:, 1:].T)]
                yield pa.RecordBatch.from_arrays(columns + ([pa.array(values, pa.list_(pa.int32()))] if with_ids else []), names=fields)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(cut, f"id {source.schema['id'].dataType.simpleString()}, piece bigint, start bigint, length bigint, "
                                  f"ids_crc32 bigint" + ", ids array<int>" * with_ids)


class _Available:
    """How many pieces there are of each length, with an index of the sums that two lengths reach."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.int64)
        lengths = np.flatnonzero(counts)
        self.reached = np.zeros(len(counts), bool)
        for a in lengths:
            sums = a + lengths
            self.reached[sums[sums < len(counts)]] = True

    def _pair(self, total: int) -> tuple[int, ...]:
        a = np.arange(1, total // 2 + 1)
        fits = np.flatnonzero((self.counts[a] > 0) & (self.counts[total - a] > (a * 2 == total)))
        return (int(a[fits[-1]]), total - int(a[fits[-1]])) if len(fits) else ()

    def filling(self, gap: int) -> tuple[int, ...]:
        """One, two or three available lengths that add up to ``gap``; none if there are no such."""
        if gap > 0 and self.counts[gap]:
            return (gap,)
        if self.reached[gap]:
            if pair := self._pair(gap):
                return pair
            self.reached[gap] = False  # lengths only run out, so it stays out of reach
        lengths = np.flatnonzero(self.counts[:gap])
        for a in lengths[self.reached[gap - lengths]][::-1].tolist():
            if not self._pair(gap - a):
                self.reached[gap - a] = False
                continue
            self.counts[a] -= 1
            pair = self._pair(gap - a)
            self.counts[a] += 1
            if pair:
                return (a, *pair)
        return ()


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many sequences do so.

    ``counts[n]`` is the number of pieces of length n; the last n is the
    capacity. Exact fillings can use up short pieces that other gaps need. Unless
    the plan is as short as any can be, it is therefore compared with plans that
    fill only the gaps beside longer pieces exactly, down to none, and the
    shortest is taken: it never needs more sequences than best fit alone.
    """
    capacity = len(counts) - 1
    least = -(-int((counts * np.arange(capacity + 1)).sum()) // capacity)
    best: list[tuple[tuple[int, ...], int]] = []
    for shortest in (1, capacity // 4, capacity // 2, capacity):
        plan = _plan(counts, shortest)
        if not best or sum(times for _, times in plan) < sum(times for _, times in best):
            best = plan
        if sum(times for _, times in best) == least:
            break
    return best


def _plan(counts: np.ndarray, shortest: int) -> list[tuple[tuple[int, ...], int]]:
    """The plan that looks for exact fillings beside pieces of at least ``shortest`` tokens.

    The steps grow with the number of lengths, not of pieces: each uses up a length or a kind of gap.
    """
    capacity, available, plan = len(counts) - 1, _Available(counts), []
    left = available.counts
    for length in range(capacity, max(shortest, 1) - 1, -1):
        while left[length]:
            left[length] -= 1
            filling = available.filling(capacity - length) if length < capacity else ()
            left[length] += 1
            if length < capacity and not filling:
                break
            use = Counter((length, *filling))
            times = min(int(left[n]) // k for n, k in use.items())
            for n, k in use.items():
                left[n] -= k * times
            plan.append(((length, *filling), times))
    # The rest by best fit, longest first; sequences filled alike are kept together.
    gaps: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity, 0, -1):
        while left[length]:
            gap = min((g for g in gaps if g >= length), default=0)
            held, times = gaps[gap].pop() if gap else ((), int(left[length]))
            if gap and not gaps[gap]:
                del gaps[gap]
            each = min((gap or capacity) // length, int(left[length]))
            used = min(times, int(left[length]) // each)
            left[length] -= used * each
            if gap and used < times:
                gaps.setdefault(gap, []).append((held, times - used))
            gaps.setdefault((gap or capacity) - each * length, []).append(((*held, *[length] * each), used))
    return plan + [group for groups in gaps.values() for group in groups]


def _places(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[int, np.ndarray]:
    """For each length, runs of places: number of the first piece, first sequence, pieces in each sequence, offset in it."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    taken, sequence = np.zeros(capacity + 1, np.int64), 0
    for lengths, times in plan:
        offset = 0
        for length, each in Counter(lengths).items():
            runs.setdefault(length, []).append((int(taken[length]), sequence, each, offset))
            taken[length] += each * times
            offset += length * each
        sequence += times
    return {length: np.array(found, np.int64) for length, found in runs.items()}


def _placer(places: dict[int, np.ndarray], columns: list[str]):

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for own in np.unique(length):
                rows = np.flatnonzero(length == own)
                run = places[own][np.searchsorted(places[own][:, 0], number[rows], side="right") - 1]
                since = number[rows] - run[:, 0]
                sequence[rows], offset[rows] = run[:, 1] + since // run[:, 2], run[:, 3] + since % run[:, 2] * own
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(sequence), pa.array(offset)],
                                             names=[*columns, "sequence_id", "offset"])

    return place


def pack_documents(docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` tokens.

    Every document is tokenized whole (null counts as empty) and closed with
    ``end_id``; only longer ones are cut, and only their last piece is shorter
    than a sequence. Returns one row per piece: ``id_col``, piece (from 0), start
    (the document's tokens before it), length, ids_crc32 (of its ids as unsigned
    little-endian 32-bit numbers), with ``with_ids`` also ids, then sequence_id
    and offset (its place in the sequence, without gaps from 0). Repeated rows
    are packed like any others; an empty table gives no rows.
    """
    pieces = written(token_pieces(docs, definition, capacity, end_id, with_ids, id_col, text_col), "token-pieces")
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(NUMBERING_GROUPS)))
    sizes = grouped.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("id", "piece")
    numbered = grouped.withColumn("row", F.row_number().over(within)).join(before, ["length", "part"]) \
        .withColumn("number", F.col("before") + F.col("row") - 1)
    columns = pieces.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    placed = numbered.select(*columns, "number") \
        .mapInArrow(_placer(_places(plan_sequences(counts), capacity), columns), f"{schema}, sequence_id bigint, offset bigint")
    return placed.withColumnRenamed("id", id_col)
