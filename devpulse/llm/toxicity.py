"""Toxicity by weak supervision: many unreliable voters, one label model, one linear classifier.

Word lists, patterns and, where there are any, annotations vote on each text. A
generative model of their votes (expectation maximisation over the counts of
distinct vote patterns) estimates how accurate each voter is, and which voters
repeat each other. Its posterior labels train a logistic regression on the
words and word beginnings of whole texts, which finds what no list names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.storage import written
from devpulse.llm.text_arrays import text_slices

#: Word lists: insults by what they deny, threats, and insults in other languages.
LEXICONS = {
    "mind": "idiot idiots idiotic moron morons moronic stupid dumb imbecile fool foolish clown brainless retard",
    "worth": "worthless pathetic disgusting scum trash garbage loser losers filth vermin useless ugly",
    "abuse": "bastard bitch asshole jerk shit fuck fucking crap whore slut liar",
    "german": "idioten dummkopf trottel arschloch abschaum versager widerlich wertlos",
    "french": "idiote connard salaud imbécile ordure minable abruti débile",
    "spanish": "idiotas imbécil estúpido estúpida basura inútil cabrón asqueroso",
}
#: Patterns, each with words of which a matching text has at least one.
PATTERNS = {
    "address": (r"(?i)\b(?:you|your|you're)\s+(?:\w+\s+){0,3}?(?:idiot|moron|clown|loser|scum|trash|fool|stupid|pathetic|worthless|disgusting)\b",
                "idiot moron clown loser scum trash fool stupid pathetic worthless disgusting"),
    "threat": (r"(?i)\b(?:shut up|go to hell|drop dead|kill yourself|hate you|hope you die)\b", "shut hell dead yourself hate die"),
}
#: A voter's outcomes.
ABSTAINS, TOXIC, CLEAN = 0, 1, 2

FEATURES = 1 << 18
PREFIXES = range(4, 10)
_WORD = re.compile(r"\w+")
_PATTERNS = [(re.compile(pattern), frozenset(needed.split())) for pattern, needed in PATTERNS.values()]
_REMEMBERED = 500_000
#: The sample has a fixed size, and every step of the fit starts a task per partition.
TRAINING_PARTITIONS = 8


def text_votes(text: str, lexicons: list[frozenset[str]]) -> list[int]:
    """One outcome per word list and pattern: toxic, or abstains. Patterns are only tried on texts with a word they need."""
    words = frozenset(_WORD.findall(text.lower()))
    listed = [not words.isdisjoint(lexicon) for lexicon in lexicons]
    matched = [not words.isdisjoint(needed) and pattern.search(text) is not None for pattern, needed in _PATTERNS]
    return [TOXIC if fired else ABSTAINS for fired in (*listed, *matched)]


def cast_votes(rows: DataFrame) -> DataFrame:
    """(id, votes) for each row of (id, text)."""

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicons = [frozenset(words.split()) for words in LEXICONS.values()]
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = [text_votes(text or "", lexicons) for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(found, pa.list_(pa.int32()))], names=["id", "votes"])

    return rows.select("id", "text").mapInArrow(cast, f"id {rows.schema['id'].dataType.simpleString()}, votes array<int>")


def _block_codes(patterns: np.ndarray, block: tuple[int, ...]) -> np.ndarray:
    return patterns[:, block] @ (3 ** np.arange(len(block)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100, repeats: float = 0.2,
                    trust: float = 0.98) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """Posterior probability of toxic for each vote pattern, and the blocks of voters that repeat each other.

    ``patterns`` has a row per distinct combination of outcomes, seen ``counts``
    times; its last column is the annotation. Annotated patterns stay at the
    trust an annotation has, and so show how accurate the other voters are.
    Voters are independent given the class at first; those whose toxic
    votes still correlate by more than ``repeats`` within a class then share one
    joint table, so that they count as one witness.
    """
    n = patterns.shape[1] - 1
    given = patterns[:, -1]

    def anchored(p: np.ndarray) -> np.ndarray:
        return np.where(given == TOXIC, trust, np.where(given == CLEAN, 1 - trust, p))

    posterior = anchored(np.where((patterns[:, :n] == TOXIC).any(axis=1), 0.9, 0.05))
    blocks = [(k,) for k in range(n)]
    for stage in range(2):
        for _ in range(rounds):
            weight = np.stack([counts * (1 - posterior), counts * posterior])
            score = np.log(weight.sum(axis=1) + 1)[:, None].repeat(len(patterns), axis=1)
            for block in blocks:
                codes = _block_codes(patterns, block)
                table = np.stack([np.bincount(codes, w, 3 ** len(block)) for w in weight]) + 0.1
                score += np.log(table / table.sum(axis=1, keepdims=True))[:, codes]
            posterior = anchored(1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50))))
        if stage == 0:
            group = list(range(n))
            for a, b in combinations(range(n), 2):
                for w in (counts * (1 - posterior), counts * posterior):
                    x, y = (patterns[:, k] == TOXIC for k in (a, b))
                    mean_x, mean_y = (w @ x) / max(w.sum(), 1e-9), (w @ y) / max(w.sum(), 1e-9)
                    spread = np.sqrt(mean_x * (1 - mean_x) * mean_y * (1 - mean_y))
                    if spread > 1e-4 and ((w @ (x & y)) / w.sum() - mean_x * mean_y) / spread > repeats:
                        group = [group[a] if g == group[b] else g for g in group]
            blocks = [tuple(k for k in range(n) if group[k] == g) for g in sorted(set(group))]
    return posterior, blocks


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of a word: itself and its beginnings."""
    forms = {f"={word}", *(word[:k] for k in PREFIXES if k < len(word))}
    return tuple(xxhash.xxh32_intdigest(f) % FEATURES for f in forms)


def _text_features(texts: pa.Array, known: dict[str, tuple[int, ...]], wanted: np.ndarray | None = None) -> Iterator[set[int]]:
    for text in texts.to_pylist():
        found: set[int] = set()
        for word in set(_WORD.findall((text or "").lower())):
            features = known.get(word)
            if features is None:
                if len(known) > _REMEMBERED:
                    known.clear()
                features = word_features(word)
                features = known[word] = features if wanted is None else tuple(f for f in features if wanted[f])
            found.update(features)
        yield found


def train(docs: DataFrame, labels: DataFrame | None = None, sample_rows: int = 20_000, kept_features: int = 4096,
          penalty: float = 0.0003, id_col: str = "doc_id", text_col: str = "text") -> tuple[np.ndarray, float]:
    """Weights (one per hashed feature) and intercept of the classifier.

    ``labels`` has annotations: ``id_col`` and toxic (1, 0 or null); of several for
    one document the highest counts. The votes of all rows count for the label
    model. The classifier learns from about ``sample_rows`` of those on which any
    voter has an opinion, drawn by a hash of their id, and from their
    ``kept_features`` most telling features. Texts are never shuffled.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    voted = cast_votes(rows)
    given = F.lit(ABSTAINS)
    if labels is not None:
        voted = voted.join(labels.groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").alias("given")), "id", "left")
        given = F.when(F.col("given") == 1, TOXIC).when(F.col("given") == 0, CLEAN).otherwise(ABSTAINS)
    voted = written(voted.select("id", F.concat("votes", F.array(given)).alias("votes")), "toxicity-votes")
    seen = voted.groupBy("votes").count().collect()  # at most 3 ** voters rows, whatever the input
    if not seen:
        return np.zeros(FEATURES), 0.0
    patterns, counts = np.array([r["votes"] for r in seen]), np.array([r["count"] for r in seen], float)
    posterior, _ = fit_label_model(patterns, counts)
    opinion = patterns.any(axis=1)
    if not opinion.any():
        return np.zeros(FEATURES), float(np.log(0.01))
    share = min(1.0, sample_rows / counts[opinion].sum())
    labels = docs.sparkSession.createDataFrame(pd.DataFrame({"votes": patterns[opinion].tolist(), "p": posterior[opinion]}), "votes array<int>, p double")
    sample = voted.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).join(F.broadcast(labels), "votes") \
        .groupBy("id").agg(F.avg("p").alias("p"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = pa.array([sorted(f) for f in _text_features(part["text"], known)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part["p"], found], names=["p", "features"])

    marked = written(rows.join(F.broadcast(sample), "id").select("text", "p").mapInArrow(features, "p double, features array<int>"), "toxicity-features")
    places = telling_features(marked, kept_features)
    index = {f: k for k, f in enumerate(places)}
    if not places:
        return np.zeros(FEATURES), float(np.log(0.01))

    def vector(found: list[int]) -> SparseVector:
        chosen = sorted(index[f] for f in found if f in index)
        return SparseVector(len(index), chosen, [1.0] * len(chosen))

    # A soft label is one example of either class, weighted by its probability.
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("p").alias("weight")),
                             F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("weight"))))
    examples = marked.select(F.udf(vector, VectorUDT())("features").alias("features"), both.alias("example")) \
        .select("features", "example.*").where("weight > 0.01").coalesce(TRAINING_PARTITIONS)
    model = LogisticRegression(weightCol="weight", regParam=penalty, elasticNetParam=0.5, standardization=False, maxIter=50).fit(examples)
    weights = np.zeros(FEATURES)
    weights[places] = model.coefficients.toArray()
    return weights, model.intercept


def telling_features(marked: DataFrame, most: int) -> list[int]:
    """The features whose texts differ most from the average label, in standard deviations; rare ones tell nothing."""
    base = marked.agg(F.avg("p")).first()[0] or 0.0
    spread = F.sqrt(F.col("n") * max(base * (1 - base), 1e-6))
    found = marked.select("p", F.explode("features").alias("feature")).groupBy("feature") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("toxic")).where("n >= 3")
    return [r["feature"] for r in found.orderBy(F.desc(F.abs(F.col("toxic") - F.col("n") * base) / spread), "feature").limit(most).collect()]


def score(docs: DataFrame, weights: np.ndarray, intercept: float, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, score (0 to 1), predicted (1 from ``threshold`` on).

    Whole texts are read; a null text counts as empty and gets the score of a
    text without any telling word.
    """
    places = np.flatnonzero(weights)
    values = weights[places]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        weight = np.zeros(FEATURES)
        weight[places] = values
        wanted = weight != 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                total = np.array([sum(weight[f] for f in sorted(found)) for found in _text_features(part["text"], known, wanted)], float)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(1 / (1 + np.exp(-np.clip(total + intercept, -50, 50))))], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(apply, f"id {rows.schema['id'].dataType.simpleString()}, score double") \
        .select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
