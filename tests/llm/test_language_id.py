from pyspark.sql import functions as F

from devpulse.llm import language_id


def test_finds_the_language_of_documents_left_out_of_the_sample(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    trained = docs.where("doc_id % 2 = 0")
    languages, table = language_id.fit_trigrams(trained)
    assert languages == ["de", "en", "es", "fr"]
    got = language_id.identify(docs.where("doc_id % 2 = 1"), languages, table, "doc_id", F.col("text")).join(docs, "doc_id")
    right, total = got.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.count("*")).first()
    assert total == docs.where("doc_id % 2 = 1").count() and right > 0.99


def test_markup_and_host_decide_when_the_text_does_not(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    languages, table = language_id.fit_trigrams(docs)
    german = [r["text"] for r in docs.where("lang = 'de'").limit(12).collect()]
    # Pages made up for the test: a short text in no particular language on a German host.
    rows = [(k, f"http://www.beispiel.test/{k}", f'<html lang="de-AT"><body>{t}</body></html>') for k, t in enumerate(german)]
    rows += [(90, "http://www.beispiel.test/x", '<html LANG=de>a <script>the of and</script>'), (91, None, None), (92, "x", "<p>123</p>"), (93, "http://h.test", "жжж щщщ юююю ъъъъ эээээ ыыыы " * 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r for r in language_id.identify(
        pages, languages, table, "page_id", language_id.visible_text(F.col("html")), language_id.url_host(F.col("url")),
        language_id.declared_language(F.col("html"))).collect()}
    assert len(found) == len(rows)
    assert found[90]["language"] == "de" and found[90]["host"] == "www.beispiel.test"
    assert [found[k]["language"] for k in (91, 92, 93)] == ["und"] * 3


def test_rare_languages_stay_known_in_a_small_sample(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    # Made up for the test: one text in a language that no other row has.
    rare = spark.createDataFrame([(-1, "жжж щщщ юююю ъъъъ эээээ ыыыы " * 50, "xx")], docs.schema)
    languages, table = language_id.fit_trigrams(docs.union(rare), sample_rows=20)
    assert languages == ["de", "en", "es", "fr", "xx"]
    assert language_id.identify(rare, languages, table, "doc_id", F.col("text")).first()["language"] == "xx"


def test_empty_tables(spark, make_docs):
    languages, table = language_id.fit_trigrams(make_docs([]))
    assert languages == [] and language_id.identify(make_docs([]), languages, table, "doc_id", F.col("text")).collect() == []
    assert language_id.identify(make_docs([(1, "a")]), languages, table, "doc_id", F.col("text")).first()["language"] == "und"
