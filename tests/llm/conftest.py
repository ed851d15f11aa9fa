import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                          T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                          T.StructField("n_chars", T.LongType())])


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from (doc_id, text) pairs."""
    def make(rows, partitions=3):
        full = [(i, t, "en", "made-up", len(t or "")) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(partitions)
    return make


@pytest.fixture(scope="session")
def sample_texts(spark, sf_dir):
    """The documents of the smallest larger folder, with the odd cases a corpus has, all made up for the test."""
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    first = rows[0][1]
    odd = [None, "", " ", "\t\n ", "one", "One two", "ÉTÉ été　x    y", "a<|endoftext|>b </s> [INST]", first, first.replace(" ", "  "),
           "x" * 5000, "😀 😀😀\r\n\x0b\x0cend", first.upper(), "don't 'S it's   ", "1234567 89", "word " * 3000]
    return rows + [(10_000_000 + k, t) for k, t in enumerate(odd)]
