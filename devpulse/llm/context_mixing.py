"""Language-model scores by online logistic mixing of hashed bit predictors.

A text is predicted bit by bit. Several predictors, one per context length, count in
a hashed table which bit came up after the last 1 to 6 bytes of running text, across
word borders. A mixer adds their logits with weights chosen by a gate, and a
refinement table corrects the mix by what happened at similar probabilities. Every
choice is a proper probability, so the score of a text is one too and gives its bits
per byte.

Learners read the texts once. Each predicts a stretch of text from what it has
counted so far, moves its weights and refinement by the outcome, and only then counts
the stretch. Their tables and weights are then summed part by part, and every task
scores its texts with the sum where they lie.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.storage import written
from devpulse.llm.text_arrays import LOWER, sums_by_text, text_slices

ORDERS = (1, 2, 3, 4, 6)
GATES = len(ORDERS) + 1
BINS = 24
#: The table is summed and stored in parts of this many slots.
PART = 1 << 16
#: Text whose windows are looked up at once.
SLICE = 1 << 20
#: Windows predicted before the mixer's weights move.
BLOCK = 1 << 16
#: Windows handled at once. Their arrays stay in the processor's cache, and in memory that the process has already.
PIECE = 1 << 14
#: A slot holds a logit in steps of this size; 0 is no evidence.
STEP = 1 / 16
_LOWER = bytes(LOWER)
_PRIOR = np.eye(len(ORDERS)) * 10
_ODD = np.uint64(0x9E3779B97F4A7C15)


def table_slots(text_bytes: int) -> int:
    """Slots of the hashed table for this much learned text.

    They grow with its fourth root, as every task holds the table at a byte a slot, and
    every learner at nine: 14 million slots for 0.2 GB of text, 67 million for 100 GB,
    380 million for 100 TB.
    """
    return PART * max(1, round(120_000 * text_bytes ** 0.25 / PART))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in lower-case ASCII, and the empty word that ends it."""
    return [*(text or "").encode().translate(_LOWER).split(), b""]


def word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def running(words: list[bytes]) -> bytes:
    """The words of a text as running text."""
    return b" ".join(words) + b" "


def byte_windows(streams: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The window of each byte of some ``running`` texts, and each text's first byte (one more at the end).

    A window is a byte, in the lowest place, with the six before it. Before a text come zeros.
    """
    lengths = np.array([len(t) for t in streams], np.int64)
    raw = bytes(7) + bytes(6).join(streams)
    windows = np.ndarray(len(raw) - 7, ">u8", raw, strides=(1,)).astype(np.uint64)
    windows &= np.uint64((1 << 56) - 1)
    kept = np.ones(len(windows), bool)
    ends = np.cumsum(lengths + 6)[:-1]
    kept[(ends[:, None] - np.arange(1, 7)).ravel()] = False
    return windows[kept], np.append(0, np.cumsum(lengths))


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct windows of some texts, the window of each byte, and each text's first byte (one more at the end)."""
    windows, first = byte_windows([running(words_of(t)) for t in texts.to_pylist()])
    return *np.unique(windows, return_inverse=True), first


class BitModel:
    """The hashed counts of bits, the mixer's weights by gate and bit, and the refinement table."""

    def __init__(self, slots: int):
        self.codes = np.zeros(slots, np.int8)
        self.weights = np.full((8, GATES, len(ORDERS)), 0.3)
        self.start = self.weights.copy()
        self.precision = np.tile(_PRIOR, (8, GATES, 1, 1))
        self.gain = np.zeros((8, GATES, len(ORDERS)))
        self.refined = np.zeros((2, 8, GATES, BINS))

    def slots_of(self, windows: np.ndarray, halves: tuple[int, ...] = (0, 1)) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each bit of these ``halves`` of the windows' bytes, highest first: the bit, and each predictor's slot for it."""
        upper, mixer = np.uint64(32), np.uint64(0xD6E8FEB86659FD93)
        reach = np.array([[(1 << 8 * k) - 1] for k in ORDERS], np.uint64)
        hashed = ((windows >> np.uint64(8) & reach) + np.array([[k + 1 << 56] for k in ORDERS], np.uint64)) * _ODD
        hashed ^= hashed >> np.uint64(29)
        hashed *= mixer
        byte = windows & np.uint64(255)
        for bit in (b for half in halves for b in range(4 * half, 4 * half + 4)):
            slots = hashed + (np.uint64(1 << bit) | byte >> np.uint64(8 - bit)) * _ODD * mixer
            slots >>= upper
            slots *= np.uint64(len(self.codes))
            slots >>= upper
            yield (byte >> np.uint64(7 - bit) & np.uint64(1)).view(np.int64), slots.view(np.int64)

    def _mix(self, bit: int, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Logits of the predictors in steps, gate, mixed probability of a one, and its cell in the refinement table."""
        codes = self.codes.take(slots)
        gate = (codes != 0).sum(axis=0, dtype=np.uint8).astype(np.int64)
        weights = (self.weights[bit].T * STEP).astype(np.float32)
        mixed = np.clip(sum(w.take(gate) * x for w, x in zip(weights, codes, strict=True)), -11.9, 11.9)
        return codes, gate, 1 / (1 + np.exp(-mixed.astype(float))), gate * BINS + ((mixed + 12) * (BINS / 24)).astype(np.int64)

    def learn(self, windows: np.ndarray, n: np.ndarray, counts: np.ndarray) -> None:
        """Predicts the windows, each seen ``n`` times, moves the weights by the outcome, and adds them to ``counts``.

        The counts take part in predictions only when all windows have been predicted.
        """
        touched = []
        for start in range(0, len(windows), BLOCK):
            block, seen = windows[start:start + BLOCK], n[start:start + BLOCK]
            # In ascending order, windows that differ only in the lower half of their byte are one until there.
            alike = block >> np.uint64(4)
            first = np.flatnonzero(np.append(True, alike[1:] != alike[:-1]))
            for half, part, times in ((0, block[first], np.add.reduceat(seen, first, dtype=np.int32)), (1, block, seen)):
                for at in range(0, len(part), PIECE):
                    for bit, (ones, slots) in enumerate(self.slots_of(part[at:at + PIECE], (half,)), 4 * half):
                        self._learn_bit(bit, ones, slots, times[at:at + PIECE])
                        for s in slots * 2 + ones:
                            np.add.at(counts, s, times[at:at + PIECE])
                        if len(windows) <= BLOCK:
                            touched.append(slots.ravel())
            self.weights += np.linalg.solve(self.precision, self.gain[..., None])[..., 0]
            self.gain[:] = 0
        if touched:
            for at in touched:
                self.codes[at] = codes_of(counts.reshape(-1, 2)[at])
        else:
            for start in range(0, len(self.codes), PART):
                self.codes[start:start + PART] = codes_of(counts[start * 2:(start + PART) * 2])

    def _learn_bit(self, bit: int, ones: np.ndarray, slots: np.ndarray, seen: np.ndarray) -> None:
        """Counts the outcomes of one bit, each ``seen`` so many times, for its refinement and the next move of its weights."""
        codes, gate, p, cell = self._mix(bit, slots)
        self.refined[:, bit] += np.bincount(ones * GATES * BINS + cell, seen, 2 * GATES * BINS).reshape(2, GATES, BINS)
        slope, error = seen * np.maximum(p * (1 - p), 1e-3), seen * (ones - p)
        for g in np.flatnonzero(np.bincount(gate)):
            own = np.flatnonzero(gate == g)
            x = codes.take(own, axis=1) * STEP
            self.precision[bit, g] += (x * slope.take(own)) @ x.T
            self.gain[bit, g] += x @ error.take(own)

    def learned(self) -> np.ndarray:
        """What the mixer has learned, as numbers whose sums over several learners ``merge`` takes."""
        gain = np.einsum("bgij,bgj->bgi", self.precision, self.weights) - self.start @ _PRIOR
        return np.concatenate([(self.precision - _PRIOR).ravel(), gain.ravel(), self.refined.ravel()])

    def merge(self, total: np.ndarray) -> None:
        """Takes the mean of all learners' weights, each by how precisely it knows them, and the sum of their refinements."""
        precision, gain, refined = np.split(total, np.cumsum([self.precision.size, self.weights.size]))
        known = precision.reshape(self.precision.shape) + _PRIOR
        self.weights = np.linalg.solve(known, (gain.reshape(self.weights.shape) + self.start @ _PRIOR)[..., None])[..., 0]
        self.refined = refined.reshape(self.refined.shape)

    def log10(self, windows: np.ndarray) -> np.ndarray:
        """The log10 probability of each window's byte after the bytes before it."""
        total = np.zeros(len(windows))
        seen = self.refined.sum(axis=0) + 20
        refined, kept = (self.refined[1] / seen).reshape(8, -1), (20 / seen).reshape(8, -1)
        for start in range(0, len(windows), PIECE):
            chance = np.ones(len(windows[start:start + PIECE]))
            for bit, (ones, slots) in enumerate(self.slots_of(windows[start:start + PIECE])):
                _, _, p, cell = self._mix(bit, slots)
                p = (p + refined[bit].take(cell) + kept[bit].take(cell) * p) / 2
                chance *= np.abs(1 - ones - p)
            total[start:start + PIECE] = np.log10(chance)
        return total


class RatedWindows:
    """Scores of the windows a process has met, so that few are rated twice.

    Each window has two places, by its hash, in tables of at least ``most`` places. A new
    one takes the first, and the one that was there moves to the second. The tables stay
    in the process: only the model is sent.
    """

    def __init__(self, model: BitModel, most: int = 2_000_000):
        self.model, self.most = model, most
        self.keys = np.full((2, 1 << most.bit_length()), np.iinfo(np.uint64).max)
        self.scores = np.zeros(self.keys.shape)

    def __reduce__(self) -> tuple:
        return RatedWindows, (self.model, self.most)

    def log10(self, windows: np.ndarray) -> np.ndarray:
        """The model's scores of ``windows``."""
        places = self._places(windows)
        scores = self.scores[0].take(places)
        new = np.flatnonzero(self.keys[0].take(places) != windows)
        scores[new] = self.scores[1].take(places[new])
        new = new[self.keys[1].take(places[new]) != windows[new]]
        missing, at = np.unique(windows[new], return_inverse=True)
        rated, places = self.model.log10(missing), self._places(missing)
        scores[new] = rated[at]
        for table, values in ((self.keys, missing), (self.scores, rated)):
            table[1, places] = table[0, places]
            table[0, places] = values
        return scores

    def _places(self, windows: np.ndarray) -> np.ndarray:
        return (windows * _ODD >> np.uint64(64 - self.most.bit_length())).view(np.int64)


def codes_of(counts: np.ndarray) -> np.ndarray:
    """The logit of each slot in steps, from its zeros and ones in turn."""
    no, yes = counts.reshape(-1, 2).T.astype(np.float32)
    return np.clip(np.rint(np.log((yes + 0.2) / (no + 0.2)) / STEP), -127, 127).astype(np.int8)


def stretches(batches: Iterator[pa.RecordBatch], most: int = 4_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct windows and their counts, for stretches of text three times as long as everything before.

    So little is predicted without evidence, and a window that comes again and again
    is learned from a few times only. Windows are merged when ``most`` are held, and the
    stretch ends where more than half of them differ. They are held in one array that is
    sorted where it lies: a window with up to 255 of its count in the lowest byte, and
    more of them for the rest.
    """
    read, ahead, held, numbers = 0, 1 << 16, 0, np.empty(most, np.uint64)

    def hold(windows: np.ndarray, n: np.ndarray) -> None:
        nonlocal held, numbers
        times = (n + 254) // 255
        first, held = held, held + int(times.sum())
        if held > len(numbers):
            numbers = np.append(numbers[:first], np.empty(held - first, np.uint64))
        new = numbers[first:held]
        new[:] = np.repeat(windows, times)
        new <<= np.uint64(8)
        new |= np.uint64(255)
        new[np.cumsum(times) - 1] -= (times * 255 - n).astype(np.uint64)

    def joined() -> tuple[np.ndarray, np.ndarray]:
        nonlocal held
        windows, held = numbers[:held], 0
        windows.sort()
        n = windows.astype(np.uint8)
        windows >>= np.uint64(8)
        starts = np.flatnonzero(np.append(True, windows[1:] != windows[:-1]))
        return windows[starts], np.add.reduceat(n, starts, dtype=np.int32)

    for batch in batches:
        while batch.num_rows:
            part = next(text_slices(batch, "text", min(ahead, 2 * SLICE)))
            batch = batch.slice(part.num_rows)
            for texts in text_slices(part, "text", SLICE):
                every, first = byte_windows([running(words_of(t)) for t in texts["text"].to_pylist()])
                windows, n = np.unique(every, return_counts=True)
                if held and held + len(windows) > most:
                    merged = joined()
                    if len(merged[0]) > most // 2:
                        yield merged
                        ahead = max(ahead, 4 * read)
                    else:
                        hold(*merged)
                    del merged
                hold(windows, n)
                read += int(first[-1])
            if read >= ahead:
                yield joined()
                ahead = 4 * read
    if held:
        yield joined()


def fit_model(docs: DataFrame, text_bytes: int, text_col: str = "text") -> BitModel:
    """A model of all texts of ``docs``, which hold about ``text_bytes`` bytes.

    A learner reads at least 16 bytes of text for each slot where there is that much,
    so that the tables to be summed stay small beside the texts.
    """
    slots = table_slots(text_bytes)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = BitModel(slots), np.zeros(slots * 2, np.int32)
        for windows, n in stretches(batches):
            pa.default_memory_pool().release_unused()
            model.learn(windows, n, counts)
        yield pa.RecordBatch.from_arrays([pa.array([-1]), pa.array([model.learned().tobytes()])], names=["part", "data"])
        for part, values in enumerate(counts.reshape(-1, PART * 2)):
            if values.any():
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([values.tobytes()])], names=["part", "data"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed(part: int, total: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([(total if part < 0 else codes_of(total)).tobytes()])], names=["part", "data"])

        part, total = None, np.zeros(0)
        for batch in batches:
            for key, data in zip(batch["part"].to_pylist(), batch["data"], strict=True):
                values = np.frombuffer(data.as_buffer(), float if key < 0 else np.int32)
                if key == part:
                    total += values
                    continue
                if part is not None:
                    yield summed(part, total)
                part, total = key, values.astype(float if key < 0 else np.int64)
        if part is not None:
            yield summed(part, total)

    learners = max(docs.sparkSession.sparkContext.defaultParallelism, text_bytes // (16 * slots))
    tables = docs.select(F.col(text_col).alias("text")).coalesce(learners).mapInArrow(learn, "part bigint, data binary")
    model = BitModel(slots)
    for row in written(tables.repartition("part").sortWithinPartitions("part").mapInArrow(add, "part bigint, data binary"), "bit-model").toLocalIterator():
        if row["part"] < 0:
            model.merge(np.frombuffer(row["data"], float))
        else:
            model.codes[row["part"] * PART:(row["part"] + 1) * PART] = np.frombuffer(row["data"], np.int8)
    return model


def count_words(docs: DataFrame, learns: Column, text_col: str) -> DataFrame:
    """(word, n, c): how often each word occurs in all texts and in those that are learned from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 16 << 20):
                total: tuple[Counter, Counter] = (Counter(), Counter())
                for text, learned in zip(part["text"].to_pylist(), part["learns"].to_pylist(), strict=True):
                    total[bool(learned)].update(words_of(text))
                for learned, found in enumerate(total):
                    n = pa.array(list(found.values()), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), n, pa.array([v * learned for v in found.values()], pa.int64())],
                                                     names=["word", "n", "c"])

    return docs.select(F.col(text_col).alias("text"), learns.alias("learns")).mapInArrow(count, "word binary, n bigint, c bigint") \
        .groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def score_texts(docs: DataFrame, learns: Column, frequent: int = 50_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every whole text by a model of the texts for which ``learns`` is true.

    The ``frequent`` commonest words are looked up inside the tasks; all others are
    joined, and none of them can be frequent enough to burden one task. A null text
    counts as empty: one end. Repeated rows and ids are scored one by one; an empty
    table has no scores. Returns one row per input row: ``id_col``, n_tokens (words
    and the end), n_known (of them in the learned texts), train_tokens, base_score
    (log10, smoothed word frequencies), score (log10 probability under the model),
    bits_per_byte.
    """
    spark = docs.sparkSession
    vocabulary = written(count_words(docs, learns, text_col), "word-counts")
    tokens, distinct, text_bytes = vocabulary.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0),
                                                  F.coalesce(F.sum(F.col("c") * (F.octet_length("word") + 1)), F.lit(0))).first()
    model = fit_model(docs.where(learns), text_bytes, text_col)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "word", 1 << 18):
                words, c = part["word"].to_pylist(), part["c"].to_numpy(zero_copy_only=False).astype(float)
                base = np.log10((c + 0.5) / (tokens + 0.5 * (distinct + 1)))
                yield pa.RecordBatch.from_arrays([pa.array([word_key(w) for w in words], pa.int64()), part["n"], pa.array((c > 0).astype(np.int64)),
                                                  pa.array(base)], names=["key", "n", "known", "base"])

    rated = written(vocabulary.mapInArrow(rate, "key bigint, n bigint, known bigint, base double"), "word-scores")
    common = {r["key"]: (r["known"], r["base"]) for r in rated.orderBy(F.desc("n"), "key").limit(frequent).collect()}
    lookup = spark.sparkContext.broadcast((common, RatedWindows(model)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (table, rated), keys = lookup.value, {}
        for batch in batches:
            for part in text_slices(batch, "text", SLICE):
                rows, streams = [], []
                for text in part["text"].to_pylist():
                    words, known, base, rest = words_of(text), 0, 0.0, []
                    streams.append(running(words))
                    for word, n in Counter(words).items():
                        key = keys.get(word)
                        if key is None:
                            key = word_key(word)
                            if key in table:
                                keys[word] = key
                        found = table.get(key)
                        if found is None:
                            rest.extend([key] * n)
                        else:
                            known, base = known + n * found[0], base + n * found[1]
                    rows.append((len(words), len((text or "").encode()), known, base, rest))
                columns = list(zip(*rows, strict=True))
                types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64())]
                every, first = byte_windows(streams)
                yield pa.RecordBatch.from_arrays([part["id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True)),
                                                  pa.array(sums_by_text(rated.log10(every), first))],
                                                 names=["id", "n_tokens", "n_bytes", "known", "base", "rest", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = source.mapInArrow(look_up, f"id {source.schema['id'].dataType.simpleString()}, n_tokens bigint, n_bytes bigint, known bigint, "
                                       "base double, rest array<bigint>, score double")
    texts = written(texts.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = texts.select("row", F.explode("rest").alias("key")).join(rated.drop("n"), "key").groupBy("row") \
        .agg(F.sum("known").alias("more_known"), F.sum("base").alias("more_base"))
    total = {c: F.col(c) + F.coalesce(F.col(f"more_{c}"), F.lit(0)) for c in ("known", "base")}
    return texts.drop("rest").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", total["known"].alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        total["base"].alias("base_score"), "score",
        (F.col("score") * float(-np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))
