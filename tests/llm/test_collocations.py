import re
from collections import Counter
from itertools import combinations

from pyspark.sql import types as T

from devpulse.llm import collocations

SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("text", "lang", "size", "phrase", "count")])


def brute_force(rows, max_words, min_count, k):
    """The same collocations from plain counters over all phrases."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for a, b in combinations(range(len(words) + 1), 2):
                if b - a <= max_words:
                    own[tuple(words[a:b])] += 1
    found = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        listed = []
        for p, a in frequent.items():
            longer = [f for q, f in frequent.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * f >= 50 * a for f in longer):
                continue
            score, _, left, right = min((1000000 * a * a // (own[p[:c]] * own[p[c:]]), c, own[p[:c]], own[p[c:]]) for c in range(1, len(p)))
            listed.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(listed)[:k], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def mined(spark, rows, partitions, **options):
    # Columns named like those of the result are made up to clash with them.
    docs = spark.createDataFrame([(t, g, "x", "y", "z") for t, g in rows], SCHEMA).repartition(partitions)
    return sorted(map(tuple, collocations.top_collocations(collocations.mine_collocations(docs, **options), 50).collect()))


def test_equals_brute_force_on_odd_texts(spark):
    # Texts made up for the test: nulls, repeats, overlaps, other white space, punctuation and a very long text.
    rows = [("New York is big, new york is OLD", "en"), ("a a a a a", "en"), (None, "en"), ("", None), ("É é\tÉ é. É é", None),
            ("new\x0byork new\x85york", "en"), ("the new york times\nthe new york times", "en"), ("x" * 9000 + " y", "fr"),
            ("one two three " * 3000, "fr"), ("  .. ;; ", "de"), ("new york", None)] * 3
    for partitions, shards in ((1, 3), (5, 2), (3, 1)):
        assert mined(spark, rows, partitions, min_count=5, shards=shards) == brute_force(rows, 3, 5, 50)
    assert mined(spark, rows, 2, min_count=5, max_words=4) == brute_force(rows, 4, 5, 50)


def test_equals_brute_force_on_documents(spark, sf_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("text", "lang").limit(150).collect()]
    assert mined(spark, rows, 7) == brute_force(rows, 3, 10, 50)


def test_empty_table_gives_no_rows(spark):
    assert mined(spark, [], 2) == []
