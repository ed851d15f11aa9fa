import random

import numpy as np

from devpulse.llm import toxicity


def test_label_model_recovers_accuracies_and_merges_repeats():
    rng = np.random.default_rng(0)
    truth = rng.random(20_000) < 0.2
    a, b = (np.where(truth, rng.random(20_000) < 0.7, rng.random(20_000) < 0.02) for _ in range(2))
    votes = np.stack([a, a, b, np.where(rng.random(20_000) < 0.2, np.where(truth, 1, 2), 0)], axis=1).astype(int)
    patterns, inverse, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    posterior, blocks = toxicity.fit_label_model(patterns, counts.astype(float))
    assert (0, 1) in blocks and ((posterior[inverse.ravel()] > 0.5) == truth).mean() > 0.9


def test_classifier_finds_listed_and_unlisted_words_on_held_out_texts(spark):
    rng, words = random.Random(5), [f"w{k}" for k in range(300)]

    def text(k):  # invented words; "zorgl..." is an insult that no list names
        extra = [["you", "idiot"], ["zorglix"], [], []][k % 4]
        return " ".join(rng.choices(words, k=40) + extra)

    rows = [(k, text(k), int(k % 4 < 2)) for k in range(1200)]
    docs = spark.createDataFrame([*rows, (5000, None, None), (5001, "", None)], "doc_id long, text string, toxic int").repartition(4)
    weights, intercept = toxicity.train(docs.where("doc_id < 900"), docs.select("doc_id", "toxic"))
    got = {r["doc_id"]: r for r in toxicity.score(docs, weights, intercept).collect()}
    assert len(got) == 1202 and got[5000]["score"] == got[5001]["score"] < 0.5
    assert sum(got[k]["predicted"] == y for k, _, y in rows if k >= 900) > 290


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert toxicity.score(docs, *toxicity.train(docs)).collect() == []
