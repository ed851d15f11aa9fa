import random
import re

import numpy as np
import pytest

from devpulse.llm import decontaminate
from devpulse.llm.fm_index import FMIndex


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, size=10):
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[k:k + size]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for k in range(len(w) - n + 1):
                if (owners := windows.get(tuple(w[k:k + n]))):
                    found |= owners
                    hit |= set(range(k, k + n))
        out[i] = (len(w), len(hit), sorted(found))
    return out


@pytest.fixture(scope="module")
def items(spark, sf_dir):
    rows = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{sf_dir}/benchmark.parquet").collect()]
    return rows + [(900, "short item"), (901, None), (902, "..."), (903, rows[0][1]), (904, "word word word")]


def planted(sample_texts, items):
    """Documents with whole and partial benchmark passages put inside, made up for the test."""
    rng, out = random.Random(2), []
    for k, (_, text) in enumerate(items[:20]):
        a, b = sample_texts[k][1].split(), text.split()
        cut = rng.randrange(len(a))
        out.append((30_000_000 + k, " ".join(a[:cut] + b[k % 5:] + a[cut:] + b)))
    return sample_texts + out + [(31_000_000, "Short, ITEM short item!"), (31_000_001, "short")]


@pytest.mark.parametrize("phrase_bytes", [1 << 24, 4000])
def test_matches_brute_force(spark, make_docs, sample_texts, items, phrase_bytes):
    docs = planted(sample_texts, items)
    phrases = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_passages(make_docs(docs), phrases, phrase_bytes=phrase_bytes)
    assert {r["row"]["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got.collect()} == brute_force(docs, items)


def test_cleaned_text_has_no_passage_left(spark, make_docs, sample_texts, items):
    docs = planted(sample_texts, items)
    got = decontaminate.find_passages(make_docs(docs), spark.createDataFrame(items, "item_id long, text string"), clean=True).collect()
    before, texts = brute_force(docs, items), dict(docs)
    for r in got:
        i = r["row"]["doc_id"]
        assert r["text"] == texts[i] if not before[i][1] else len(words(r["text"])) == before[i][0] - before[i][1]


def test_empty_tables(spark, make_docs):
    phrases = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_passages(make_docs([]), phrases).collect() == []
    assert [r["n_hit"] for r in decontaminate.find_passages(make_docs([(1, "a b")]), phrases).collect()] == [0]


def test_index_finds_and_locates_every_occurrence():
    rng = np.random.default_rng(3)
    sequence = rng.integers(0, 4, 3000)
    sequence[-1] = 0
    index = FMIndex(sequence, 3)
    for size in (1, 2, 5):
        phrase = rng.integers(1, 4, size)
        low, high = index.search(phrase[None, :])
        want = [k for k in range(len(sequence) - size + 1) if (sequence[k:k + size] == phrase).all()]
        assert sorted(index.locate(np.arange(low[0], high[0])).tolist()) == want
