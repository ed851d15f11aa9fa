"""Phrases whose words keep company more often than chance, mined per language.

Counting every phrase of a corpus by its text would shuffle mostly phrases that
occur once. The miner therefore partitions the documents into a few shards and
first finds which phrases are frequent in at least one of them: a phrase with
``min_count`` occurrences in all has at least its proportional share of them in
some shard, so none is lost. This pass ships four-byte hashes only. The union of
the locally frequent hashes becomes a bit table of fixed size; a second pass
counts the phrases in that table by their exact words. Hashes that collide let
a rare phrase into the second count, never keep a frequent one out, so the
result is exact at any size of the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.storage import written
from devpulse.llm.text_arrays import LOWER, string_pieces, text_bytes, text_slices, word_bounds
from devpulse.operators.topk import top_k_per_group

#: Language of documents that name none.
NO_LANGUAGE = "und"
#: Bytes that end a piece of text; no phrase crosses them.
PIECE_END = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
WORD_BYTE = ~PIECE_END & ~np.isin(np.arange(256), list(b" \t"))
#: The bit table of locally frequent phrases has two to this power bits (32 MB).
TABLE_BITS = 28
#: Text whose phrases are sorted together in one group of hashes.
RANGE_BYTES = 64 << 20
#: Hashes that a task gathers before it counts and ships them.
HASHES_AT_ONCE = 1 << 22
#: Tasks that share the phrases of one language.
SPREAD = 64

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


def _word_hashes(packed: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: its bytes as digits of a number, mixed."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(int(lengths.max()), _ODD))
    ends = np.cumsum(lengths)
    place = np.arange(len(packed)) - np.repeat(ends - lengths, lengths)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((packed + np.uint64(1)) * powers[place])])
    return _mix(total[ends] - total[ends - lengths])


class _Words:
    """The words of a slice of documents, in order, with the places where phrases can begin."""

    def __init__(self, part: pa.RecordBatch):
        raw, offsets = text_bytes(part["text"])
        lower = LOWER[raw]
        is_word = WORD_BYTE[lower]
        starts, ends, first = word_bounds(is_word, offsets)
        self.packed, self.lengths = lower[is_word], ends - starts
        self.text = np.repeat(np.arange(part.num_rows), np.diff(first))
        stops = np.concatenate([np.zeros(1, np.int64), np.cumsum(PIECE_END[lower])])
        self.piece = stops[starts]

    def phrase_starts(self, size: int) -> np.ndarray:
        """Words that begin a phrase of ``size`` words within one piece of one text."""
        last = len(self.lengths) - size + 1
        if last <= 0:
            return np.zeros(0, np.int64)
        end = slice(size - 1, size - 1 + last)
        return np.flatnonzero((self.piece[:last] == self.piece[end]) & (self.text[:last] == self.text[end]))

    def phrase_hashes(self, languages: np.ndarray, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each phrase length: the first words of its phrases, and a hash of language and words of each."""
        words = _word_hashes(self.packed, self.lengths)
        for size in range(1, max_words + 1):
            starts = self.phrase_starts(size)
            hashed = _mix(languages[self.text[starts]] + np.uint64(size))
            for k in range(size):
                hashed = _mix(hashed * _ODD + words[starts + k])
            yield size, starts, hashed


def _language_hashes(part: pa.RecordBatch) -> np.ndarray:
    return part["lang_hash"].to_numpy(zero_copy_only=False).view(np.uint64)


def _locally_frequent(source: DataFrame, max_words: int, support: int, shards: int, range_bits: int) -> bytes:
    """The bit table of all phrases with ``support`` occurrences in at least one shard."""
    blob = pa.schema([("range", pa.int64()), ("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        waiting: list[np.ndarray] = []

        def ship() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(waiting) >> np.uint64(32 - range_bits), return_counts=True)
            waiting.clear()
            group = (hashes >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(group)) + 1
            keys, counts = hashes.astype("<u4"), np.minimum(counts, 255).astype(np.uint8)
            return pa.RecordBatch.from_arrays([
                pa.array(group[np.concatenate([[0], cuts])]), pa.array(np.full(len(cuts) + 1, shard, np.int32)),
                pa.array([x.tobytes() for x in np.split(keys, cuts)], pa.binary()),
                pa.array([x.tobytes() for x in np.split(counts, cuts)], pa.binary())], schema=blob)

        for batch in batches:
            for part in text_slices(batch, "text"):
                waiting += [h for _, _, h in _Words(part).phrase_hashes(_language_hashes(part), max_words) if len(h)]
                if sum(map(len, waiting)) >= HASHES_AT_ONCE:
                    yield ship()
        if waiting:
            yield ship()

    chunk_bits = TABLE_BITS - range_bits

    def keep(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << chunk_bits, bool)
        shard = table["shard"].to_numpy()
        for s in np.unique(shard):
            part = table.filter(pa.array(shard == s))
            keys = np.concatenate([np.frombuffer(x, "<u4") for x in part["keys"].to_pylist()])
            counts = np.concatenate([np.frombuffer(x, np.uint8) for x in part["counts"].to_pylist()])
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            frequent = keys[first[np.add.reduceat(counts.astype(np.int64), first) >= support]]
            bits[frequent >> np.uint32(32 - chunk_bits)] = True
        return pa.table({"range": table["range"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    hashes = source.mapInArrow(count, "range bigint, shard int, keys binary, counts binary")
    found = bytearray((1 << TABLE_BITS) // 8)
    size = (1 << chunk_bits) // 8
    for row in hashes.groupBy("range").applyInArrow(keep, "range bigint, bits binary").collect():
        found[row["range"] * size:(row["range"] + 1) * size] = row["bits"]
    return bytes(found)


def phrase_counts(docs: DataFrame, max_words: int = 3, min_count: int = 10, shards: int = 3,
                  text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Exact counts of all phrases of up to ``max_words`` words that occur ``min_count`` times in a language.

    Returns (lang, size, phrase, count). The row of size 0 of each language counts all its words. Shards are
    groups of input partitions; a local support above 255 is lowered to 255, which only widens the second count.
    """
    text = F.col(text_col)
    source = docs.select(text.alias("text"), F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang")) \
        .where(F.length("text") > 0).withColumn("lang_hash", F.xxhash64("lang"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = min(max(6, math.ceil(math.log2(total / RANGE_BYTES + 1))), TABLE_BITS - 8)
    support = min(-(-min_count // shards), 255)
    table = source.sparkSession.sparkContext.broadcast(_locally_frequent(source, max_words, support, shards, range_bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(table.value, np.uint8)
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield from _exact_counts(part, bits, max_words)

    counted = source.mapInArrow(count, "lang string, size int, phrase string, count bigint")
    totals = counted.groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count"))
    return totals.where((F.col("count") >= min_count) | (F.col("size") == 0))


def _exact_counts(part: pa.RecordBatch, bits: np.ndarray, max_words: int) -> Iterator[pa.RecordBatch]:
    """Counts the phrases of a slice that are in the bit table, telling them apart by language and words."""
    names = ["lang", "size", "phrase", "count"]
    words = _Words(part)
    lang = part["lang"].dictionary_encode()
    lang_of = lang.indices.to_numpy(zero_copy_only=False).astype(np.int64)[words.text]
    per_lang = np.bincount(lang_of, minlength=len(lang.dictionary))
    yield pa.RecordBatch.from_arrays([lang.dictionary, pa.array(np.zeros(len(per_lang), np.int32)),
                                      pa.array([""] * len(per_lang), pa.string()), pa.array(per_lang)], names=names)
    text = string_pieces(words.packed, words.lengths)
    coded = text.dictionary_encode()
    number = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    base = len(coded.dictionary) + 1
    for size, starts, hashed in words.phrase_hashes(_language_hashes(part), max_words):
        place = hashed >> np.uint64(64 - TABLE_BITS)
        starts = starts[(bits[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1]
        if not len(starts):
            continue
        same = lang_of[starts]
        for k in range(size):
            # Numbering the distinct beginnings keeps every key below 2^63, however many words there are.
            _, at, same, counts = np.unique(same * base + number[starts + k], return_index=True, return_inverse=True, return_counts=True)
        first = starts[at]
        columns = [coded.dictionary.take(pa.array(number[first + k])) for k in range(size)]
        phrase = columns[0] if size == 1 else pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary()))
        yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(lang_of[first])), pa.array(np.full(len(first), size, np.int32)),
                                          phrase.cast(pa.large_string()).cast(pa.string()), pa.array(counts)], names=names)


def mine_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50,
                      shards: int = 3, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """All collocations of each language with their counts and score.

    Text is split into pieces at punctuation and line ends and into words at spaces and tabs; A-Z are lower-cased.
    A phrase of 2 to ``max_words`` words is cut in two where its parts explain it best: ``score`` is a million times
    a * a / (l * r), rounded down, for the occurrences ``a`` of the phrase and ``l`` and ``r`` of its parts. A phrase that
    lies inside a longer one is dropped when the longer one accounts for ``covered_percent`` of its occurrences.

    Null and empty texts have no words, repeated rows count each time, documents without a language form ``und``,
    other columns are ignored, and an empty table gives no rows. ``n`` counts all words of the language.
    """
    counts = phrase_counts(docs, max_words, min_count, shards, text_col, lang_col)
    counts = written(counts, "phrase-counts")
    known = counts.where(F.col("size") > 0).select("lang", "phrase", "count")
    long = counts.where(F.col("size") > 1).select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))

    def joined(start, size):
        return F.array_join(F.slice("words", start, size), " ")

    cuts = long.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")) \
        .select("lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("left"),
                joined(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("right"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"]) \
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
    exact = {c: F.col(c).cast("decimal(14,0)") for c in "alr"}
    cuts = cuts.withColumn("top", F.lit(1000000).cast("decimal(7,0)") * (exact["a"] * exact["a"])) \
        .withColumn("bottom", exact["l"] * exact["r"]).withColumn("score", F.expr("top div bottom"))
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best")).select("lang", "phrase", "best.*")
    inner = long.where(F.size("words") > 2).select(
        "lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size")) \
        .select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("start")) \
        .groupBy("lang", joined(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = best.join(inner, ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent))
    # One language may have most phrases: they are dealt over several tasks, and its one number goes to each.
    words = counts.where(F.col("size") == 0).select("lang", F.col("count").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    dealt = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD)).cast("int"))
    return dealt.join(words, ["lang", "part"]).select("lang", "phrase", "a", "l", "r", "n", "score")


def top_collocations(found: DataFrame, k: int = 2000) -> DataFrame:
    """The first ``k`` collocations of each language: by score, then by count, then in byte order.

    Each of ``SPREAD`` parts of a language passes on its own first ``k``, so that no task ranks all its phrases.
    """
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    dealt = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD)))
    first = top_k_per_group(dealt, ["lang", "part"], order, k).drop("rank", "part")
    ranked = top_k_per_group(first, ["lang"], order, k)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
