import math
import os
import pickle
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from devpulse.llm import context_mixing


@pytest.mark.parametrize("frequent", [20, 50_000])
def test_counts_and_base_match_brute_force(make_docs, sample_texts, frequent):
    got = {r["doc_id"]: r for r in context_mixing.score_texts(make_docs(sample_texts), F.col("doc_id") % 5 != 1, frequent).collect()}
    counts = Counter(w for i, t in sample_texts if i % 5 != 1 for w in context_mixing.words_of(t))
    total, distinct = sum(counts.values()), len(counts)
    assert len(got) == len(sample_texts)
    for i, text in sample_texts:
        words, r = context_mixing.words_of(text), got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words))
        assert r["score"] < 0


def small_model(texts):
    model, counts = context_mixing.BitModel(context_mixing.PART), np.zeros(context_mixing.PART * 2, np.int32)
    for text in texts:
        windows, at, _ = context_mixing.windows_of(pa.array([text]))
        model.learn(windows, np.bincount(at).astype(np.int32), counts)
    return model


def test_bytes_after_a_context_share_one_probability():
    model = small_model(["abcdef abcdeg abcdeh " * 9] * 3)
    for context in (b"abcde", b"zzzzz"):
        windows = (int.from_bytes(context) << 8) + np.arange(256, dtype=np.uint64)
        assert (10 ** model.log10(windows)).sum() == pytest.approx(1)


def test_score_matches_a_plain_loop():
    # Made up for the test: learned texts, and some with unseen, repeated and non-ASCII parts.
    model = small_model(["the cat sat on the mat " * 5, "a dog ran to the cat " * 5])
    texts = ["The cat ran", None, "", "über\t\nthe the mat", "cat\0cat"]
    windows, at, first = context_mixing.windows_of(pa.array(texts))
    rated = context_mixing.RatedWindows(model, 10)
    rated.log10(windows[::2])
    scores = rated.log10(windows)[at]
    for k, text in enumerate(texts):
        stream, total = b" ".join(context_mixing.words_of(text)) + b" ", 0.0
        for i in range(len(stream)):
            window = np.array([int.from_bytes(stream[max(i - 6, 0):i + 1])], np.uint64)
            for bit, (one, slots) in enumerate(model.slots_of(window)):
                codes = [int(model.codes[s[0]]) for s in slots]
                gate = sum(c != 0 for c in codes)
                mixed = sum(w * c * context_mixing.STEP for w, c in zip(model.weights[bit, gate], codes))
                mixed = min(max(mixed, -11.9), 11.9)
                p = 1 / (1 + math.exp(-mixed))
                no, yes = model.refined[:, bit, gate, int((mixed + 12) * context_mixing.BINS / 24)]
                p = (p + (yes + 20 * p) / (no + yes + 20)) / 2
                total += math.log10(p if one[0] else 1 - p)
        assert scores[first[k]:first[k + 1]].sum() == pytest.approx(total, rel=1e-4)


def test_held_out_texts_are_likelier_than_by_word_frequencies(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    got = context_mixing.score_texts(docs, ~held_out).where(held_out).agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > got[1]


def test_words_are_likelier_in_their_usual_order(make_docs):
    # Made up for the test: the same words in both held-out texts, in the learned order and in another.
    texts = [(k, "red fox ran far " * 20) for k in range(20)] + [(100, "red fox ran far " * 5), (101, "fox red far ran " * 5)]
    got = {r["doc_id"]: r["score"] for r in context_mixing.score_texts(make_docs(texts), F.col("doc_id") < 100).collect()}
    assert got[100] > got[101] + 5


def test_empty_table_has_no_scores(make_docs):
    assert context_mixing.score_texts(make_docs([]), F.lit(True)).collect() == []


def test_stretches_count_every_window_once(monkeypatch):
    # Made up for the test: windows that come far more than 255 times, in several texts and slices.
    monkeypatch.setattr(context_mixing, "SLICE", 2000)
    texts = ["the cat sat on the mat " * 90, "a" * 3000, None, "the dog " * 400, "über " * 50]
    every, first = context_mixing.byte_windows([context_mixing.running(context_mixing.words_of(t)) for t in texts])
    batches = [pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])]
    (windows, n), = context_mixing.stretches(iter(batches))
    assert first[-1] == len(every)
    assert dict(zip(windows.tolist(), n.tolist(), strict=True)) == Counter(every.tolist())


def test_windows_met_before_are_not_rated_again():
    model = small_model(["the cat sat on the mat " * 5])
    rated, asked = context_mixing.RatedWindows(model), []
    model.log10 = lambda windows: asked.extend(windows.tolist()) or np.zeros(len(windows))
    for text in ("the cat sat", "the cat ran", "the cat sat"):
        rated.log10(context_mixing.windows_of(pa.array([text]))[0])
    assert len(asked) == len(set(asked))


def test_windows_alike_but_for_half_a_byte_are_learned_as_one(monkeypatch):
    # Made up for the test: in "abcdef1" and "abcdef2" the first four bits of the last byte are predicted once.
    learned = Counter()
    monkeypatch.setattr(context_mixing.BitModel, "_learn_bit", lambda self, bit, ones, slots, seen: learned.update({bit: len(seen)}))
    windows = np.array([int.from_bytes(w) for w in (b"abcdef1", b"abcdef2", b"abcdefz")], np.uint64)
    counts = np.zeros(context_mixing.PART * 2, np.int32)
    context_mixing.BitModel(context_mixing.PART).learn(windows, np.array([5, 6, 7], np.int32), counts)
    assert learned == {0: 2, 1: 2, 2: 2, 3: 2, 4: 3, 5: 3, 6: 3, 7: 3}
    assert counts.sum() == 18 * 8 * len(context_mixing.ORDERS)


def test_held_windows_take_little_memory(monkeypatch):
    # Made up for the test: texts of random letters, in which nearly every window is new.
    monkeypatch.setattr(context_mixing, "SLICE", 1 << 15)
    letters = np.random.default_rng(5).integers(97, 123, (400, 2000), np.uint8)
    batches = [pa.RecordBatch.from_arrays([pa.array([row.tobytes().decode() for row in letters])], names=["text"])]
    tracemalloc.start()
    try:
        learned = sum(int(n.sum()) for _, n in context_mixing.stretches(iter(batches), 400_000))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert learned == 400 * 2002
    assert peak < 400_000 * 50


def test_rated_windows_are_sent_without_their_tables():
    model = small_model(["the cat sat on the mat " * 5])
    rated, windows = context_mixing.RatedWindows(model), context_mixing.windows_of(pa.array(["the cat ran"]))[0]
    sent = pickle.dumps(rated)
    assert len(sent) < 2 * context_mixing.PART
    assert pickle.loads(sent).log10(windows).tolist() == rated.log10(windows).tolist()
