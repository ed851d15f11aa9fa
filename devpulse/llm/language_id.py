"""Language identification by Bayesian fusion of text, markup and address evidence.

The text's likelihood under each language comes from letter trigrams of labelled
documents. It is combined with how often pages of each language declare a given
markup language, and with a prior for the page's host that is smoothed towards
its address suffix and that towards all pages. The priors and the reliability
of declarations are grouped sums of the text-only posteriors over all rows, each
row's own share taken out again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.storage import written
from devpulse.llm.text_arrays import LOWER, sums_by_text, text_bytes, text_slices

BUCKETS = 1 << 16
UNDETERMINED = "und"
#: Neighbouring trigrams share letters, so their evidence counts by this part only.
TRIGRAM_WEIGHT = 0.3
MOST_LANGUAGES = 200
#: Tasks over which the rows of one host or declared language are spread.
SPREAD = 32

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_TAGS = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each letter byte with its neighbours, and the first one of each text (one more at the end)."""
    raw, offsets = text_bytes(texts)
    letter = _LETTER[raw]
    byte = np.where(letter, LOWER[raw], 32).astype(np.uint32)
    padded = np.concatenate([np.full(1, 32, np.uint32), byte, np.full(1, 32, np.uint32)])
    code = ((padded[:-2] * 65599 + padded[1:-1]) * 65599 + padded[2:]) * np.uint32(2654435761) >> np.uint32(16)
    return code[letter], np.append(0, np.cumsum(letter))[offsets]


def has_letters(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).rlike(r"[A-Za-z]|[^\x00-\x7F]")


def sample_by_language(rows: DataFrame, sample_rows: int) -> DataFrame:
    """About ``sample_rows`` to twice as many of the rows (id, text, language), with some of every language.

    A language gives the same share of its rows as all others, or more where that
    would leave it less than an equal part of the sample. Rows are drawn by a hash
    of their id, so the sample is the same in every run.
    """
    rows = rows.where(F.col("language").isNotNull() & has_letters(F.col("text"))).withColumn("draw", F.pmod(F.xxhash64("id"), F.lit(1 << 40)))
    sizes = rows.groupBy("language").agg(F.count(F.lit(1)).alias("n"), F.min("draw").alias("least")).limit(MOST_LANGUAGES + 1).collect()
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages among the labels")
    total = sum(r["n"] for r in sizes)
    # The row with the smallest hash is always in, so that chance cannot leave a language out.
    limits = [(r["language"], max(r["least"], int(min(1.0, sample_rows / min(total, r["n"] * len(sizes))) * (1 << 40)))) for r in sizes]
    drawn = rows.sparkSession.createDataFrame(limits, "language string, most bigint")
    return rows.join(F.broadcast(drawn), "language").where("draw <= most").select("text", "language")


def fit_trigrams(labelled: DataFrame, sample_rows: int = 20_000, text_col: str = "text", language_col: str = "lang",
                 id_col: str = "doc_id") -> tuple[list[str], np.ndarray]:
    """Log probability of each trigram bucket by language, learned from a sample of the labelled rows.

    Every language with a labelled text that has letters is among the result,
    however rare it is. The result is small whatever the input: one table of fixed
    size per language.
    """
    sample = sample_by_language(labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).alias("language")), sample_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                codes, first = _trigrams(part["text"])
                coded = part["language"].dictionary_encode()
                owner = np.repeat(coded.indices.to_numpy(), np.diff(first))
                found, n = np.unique(owner.astype(np.int64) * BUCKETS + codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(found // BUCKETS)), pa.array(found % BUCKETS), pa.array(n)],
                                                 names=["language", "bucket", "n"])

    counts = sample.mapInArrow(count, "language string, bucket bigint, n bigint").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    counts = written(counts, "trigram-counts")
    languages = sorted(r["language"] for r in counts.select("language").distinct().collect())
    table = np.full((len(languages), BUCKETS), 0.5)
    for r in counts.toLocalIterator():
        table[languages.index(r["language"]), r["bucket"]] += r["n"]
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def declared_language(html: Column) -> Column:
    """Primary part of the ``lang`` attribute of the html element, in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(html, F.lit("")), r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1))


def visible_text(html: Column) -> Column:
    return F.regexp_replace(html, _TAGS, " ")


def url_host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]*)", 1))


def text_evidence(rows: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """Replaces ``text`` by ``evidence``: log likelihood by language, then undetermined; null if it has no letters."""
    columns = [c for c in rows.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                codes, first = _trigrams(part["text"])
                own = [sums_by_text(t[codes].astype(np.float64), first) for t in table]
                own.append(np.diff(first) * -np.log(BUCKETS))
                evidence = pa.array((np.stack(own, axis=1) * TRIGRAM_WEIGHT).tolist(), pa.list_(pa.float64()))
                has_letters = pa.array(np.diff(first) > 0)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in columns), pc.if_else(has_letters, evidence, None)],
                                                 names=[*columns, "evidence"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(columns).schema.fields)
    return rows.select(*columns, "text").mapInArrow(score, f"{kept}, evidence array<double>")


def _softmax(scores: Column) -> Column:
    top = F.array_max(scores)
    exp = F.transform(scores, lambda s: F.exp(s - top))
    total = F.aggregate(exp, F.lit(0.0), lambda a, b: a + b)
    return F.transform(exp, lambda e: e / total)


def _fuser(classes: list[str], whole: np.ndarray, smoothing: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The Arrow function that weighs each row's evidence with the sums of its groups; ``whole`` has those of all rows."""
    n = len(classes)

    def fuse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(classes, object)
        for batch in batches:
            own, evidence, host, suffix, declared = (
                batch[c].flatten().to_numpy(zero_copy_only=False).reshape(-1, n)
                for c in ("own", "evidence", "host_sums", "suffix_sums", "declared_sums"))

            def smoothed(counts: np.ndarray, towards: np.ndarray) -> np.ndarray:
                others = np.maximum(counts - own, 0)  # the row's own share leaves the counts
                return (others + smoothing * towards) / (others.sum(axis=1, keepdims=True) + smoothing)

            prior = smoothed(host, smoothed(suffix, whole / whole.sum()))
            # How often a language's pages declare this value: its count, over all of that language.
            reliability = (np.maximum(declared - own, 0) + 0.5) / (whole + 0.5 * n)
            score = evidence + np.log(prior) + np.log(reliability)
            posterior = np.exp(score - score.max(axis=1, keepdims=True))
            posterior /= posterior.sum(axis=1, keepdims=True)
            letters = batch["has_letters"].to_numpy(zero_copy_only=False)
            language, text_language = (np.where(letters, names[x.argmax(axis=1)], UNDETERMINED) for x in (posterior, evidence))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(language, pa.string()), pa.array(np.where(letters, posterior.max(axis=1), 1.0)),
                 pa.array(text_language, pa.string()), batch["host"], batch["declared"]],
                names=["id", "language", "confidence", "text_language", "host", "declared"])

    return fuse


def identify(rows: DataFrame, languages: list[str], table: np.ndarray, id_col: str, text: Column, host: Column | None = None,
             declared: Column | None = None, smoothing: float = 5.0) -> DataFrame:
    """The language of each row by all its evidence.

    ``host`` and ``declared`` may be missing, null or empty: they then say
    nothing beyond what rows of that kind have in common. A text without letters
    has no language. Returns one row per input row: ``id_col``, language (``und``
    when the text fits none better than chance), confidence, text_language (by the
    text alone), host, declared.
    """
    classes = [*languages, UNDETERMINED]
    n = len(classes)
    source = rows.select(F.col(id_col).alias("id"), text.alias("text"),
                         F.coalesce(host if host is not None else F.lit(""), F.lit("")).alias("host"),
                         F.coalesce(declared if declared is not None else F.lit(""), F.lit("")).alias("declared"))
    scored = written(text_evidence(source, languages, table), "language-evidence") \
        .withColumn("own", F.coalesce(_softmax(F.col("evidence")), F.array(*[F.lit(0.0)] * n))) \
        .withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1))

    def sums(by: str, name: str) -> DataFrame:
        return scored.groupBy(by).agg(F.array(*[F.sum(F.col("own")[k]) for k in range(n)]).alias(name))

    everything = scored.agg(F.array(*[F.coalesce(F.sum(F.col("own")[k]), F.lit(0.0)) for k in range(n)]).alias("t")).first()["t"]
    whole = np.array(everything) + 1.0 / n
    groups = sums("host", "host_sums").withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1)) \
        .join(sums("suffix", "suffix_sums"), "suffix").drop("suffix")
    # A host may hold a third of all pages: its rows are dealt over several tasks, its one row of sums goes to each.
    spread = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    dealt = scored.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int"))
    joined = dealt.join(groups.withColumn("part", spread), ["host", "part"]) \
        .join(sums("declared", "declared_sums").withColumn("part", spread), ["declared", "part"]).select(
        "id", "host", "declared", F.col("evidence").isNotNull().alias("has_letters"), "own",
        F.coalesce("evidence", F.array(*[F.lit(0.0)] * n)).alias("evidence"), "host_sums", "suffix_sums", "declared_sums")
    return joined.mapInArrow(_fuser(classes, whole, smoothing), f"id {source.schema['id'].dataType.simpleString()}, language string, "
                             "confidence double, text_language string, host string, declared string").withColumnRenamed("id", id_col)
