import hashlib
import re
import uuid
from collections import defaultdict

from devpulse.llm import exact_dedup


def fresh_index(spark, scratch_dir):
    name = f"digests_{uuid.uuid4().hex}"
    exact_dedup.open_index(spark, name, f"{scratch_dir}/{name}", buckets=4)
    return name


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


def test_matches_brute_force(spark, make_docs, sample_texts, scratch_dir):
    got = exact_dedup.deduplicate(make_docs(sample_texts), fresh_index(spark, scratch_dir), buckets=4)
    groups = defaultdict(list)
    for i, t in sample_texts:
        groups[digest(t)].append(i)
    want = {(i, min(g), len(g), i == min(g), d) for d, g in groups.items() for i in g}
    assert {tuple(r) for r in got.collect()} == want


def test_later_batches_meet_the_stored_digests(spark, make_docs, scratch_dir):
    index = fresh_index(spark, scratch_dir)
    exact_dedup.deduplicate(make_docs([(5, "a b"), (6, "c")]), index, buckets=4).collect()
    second = exact_dedup.deduplicate(make_docs([(1, "a  b"), (7, "new"), (8, "new")]), index, buckets=4)
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in second.collect()} == {(1, 5, False), (7, 7, True), (8, 7, False)}
    assert spark.table(index).count() == 3


def test_index_outlives_the_catalog(spark, make_docs, scratch_dir):
    index = fresh_index(spark, scratch_dir)
    exact_dedup.deduplicate(make_docs([(5, "a b")]), index, buckets=4).collect()
    again = f"{index}_again"
    exact_dedup.open_index(spark, again, f"{scratch_dir}/{index}", buckets=4)
    got = exact_dedup.deduplicate(make_docs([(9, "a b")]), again, buckets=4).first()
    assert (got["keep_id"], got["kept"]) == (5, False)


def test_the_index_side_of_the_anti_join_is_not_shuffled(spark, make_docs, scratch_dir):
    index = fresh_index(spark, scratch_dir)
    exact_dedup.deduplicate(make_docs([(5, "a b")]), index, buckets=4).collect()
    keyed = make_docs([(1, "x")]).selectExpr("doc_id as id", "text as text_sha256")
    plan = exact_dedup.unseen(keyed, index)._jdf.queryExecution().executedPlan().toString()
    join = plan[plan.index("SortMergeJoin"):]
    assert "Bucketed: true" in join and join.count("Exchange hashpartitioning") == 1


def test_empty_table(spark, make_docs, scratch_dir):
    assert exact_dedup.deduplicate(make_docs([]), fresh_index(spark, scratch_dir), buckets=4).collect() == []
