from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_act_on_what_is_left(spark, make_docs, sample_texts, sf_dir):
    passage = spark.read.parquet(f"{sf_dir}/benchmark.parquet").first()["text"]
    clean = [(i, t) for i, t in sample_texts if i < 10_000_000]
    # Made up for the test: a copy, a near copy, a leak and a text without letters.
    long = max((t for _, t in clean), key=len)
    rows = clean + [(20_000_000, long.replace(" ", "  ")), (20_000_001, long + " end"), (20_000_002, f"{clean[0][1]} {passage} tail"), (20_000_003, "123")]
    docs = make_docs(rows)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = docs.persist()
        left[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    known, exact, near, cut = left.values()
    assert set(dict(rows)) - set(known) == {20_000_003}
    assert 20_000_000 in known and 20_000_000 not in exact
    assert 20_000_001 in exact and 20_000_001 not in near
    assert passage not in cut.get(20_000_002, "")
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert {r["doc_id"] for r in packed.collect()} == set(cut)


def test_columns_of_any_name_pass_through(spark, make_docs, sf_dir):
    docs = make_docs([(1, "green field " * 9), (2, "green  field " * 9)]).withColumn("row_key", F.lit("own")).withColumn("group", F.lit("x"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, sf_dir)
    assert [(r["doc_id"], r["row_key"], r["group"]) for r in docs.collect()] == [(1, "own", "x")]


def test_many_dropped_rows_leave_by_a_shuffle(spark, make_docs, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "MOST_SENT", 0)
    keyed = make_docs([(k, "text") for k in range(9)]).withColumn(corpus_pipeline.ROW, F.col("doc_id"))
    assert corpus_pipeline.without(keyed, keyed.where("doc_id < 7").select(corpus_pipeline.ROW)).count() == 2


def test_stages_take_empty_tables(spark, make_docs, sf_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_docs([]), sf_dir).collect() == []


def test_documents_stay_when_no_language_is_labelled(spark, make_docs, sf_dir):
    docs = make_docs([(1, "some words"), (2, "été"), (3, "123"), (4, None)]).withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, sf_dir).collect()} == {1, 2}


def test_rows_with_repeated_or_missing_ids_are_judged_one_by_one(spark, make_docs, sf_dir):
    # Made up for the test: a row delivered twice, copies without an id, and two texts that share an id.
    one, two, three = ("river stone " * 9, "green field " * 9, "cold winter " * 9)
    docs = make_docs([(1, one), (1, one), (None, one), (None, two), (None, two), (7, three), (7, "123"), (7, one)])
    known = corpus_pipeline.keep_known_languages(spark, docs, sf_dir)
    assert sorted(r["text"] for r in known.collect()) == sorted([one] * 4 + [two] * 2 + [three])
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert sorted((r["doc_id"] or 0, r["text"]) for r in stage(spark, known, sf_dir).collect()) == [(0, two), (1, one), (7, three)]
