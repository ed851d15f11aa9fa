import bisect
import os
import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from devpulse.llm import packing, token_counts
from devpulse.llm.queries import tokenizer_definition
from devpulse.llm.tokenizing import PieceTokenizer


def library_ids(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


# Made up to stress the borders of pieces.
EDGES = ["a  b", "a　  b", "x  \n y", "é  ́e", "it's 's.'s", " lead", "trail  ", "a<|endoftext|> <|endoftext|>b", "<|startoftext|>.", "A.B,,C..", "中文 字 ，。 x",
         "\x1c \x1d a", "¿qué?  ¡sí!", "a|b |c", "\r\n\r\n", "<|ENDOFTEXT|>", "Σας ΟΔΟΣ İi", "a\x00 b"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_librarys_ids(sample_texts, name):
    texts = [t for _, t in sample_texts] + EDGES
    ids, offsets = PieceTokenizer(tokenizer_definition(name)).encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == library_ids(name, texts)


def test_counts_match_the_library_and_are_cached(spark, make_docs, sample_texts, scratch_dir):
    definition, cache = tokenizer_definition("byte_bpe_50k.json"), f"{scratch_dir}/cache"
    rows = sample_texts + [(i + 50_000_000, t) for i, t in sample_texts[:5]]
    half = token_counts.count_tokens(make_docs(rows[:100]), definition, cache).count()
    stored = spark.read.parquet(cache).count()
    assert half == 100 and stored == len({t or "" for _, t in rows[:100]})
    got = token_counts.count_tokens(make_docs(rows), definition, cache)
    want = {(i, len((t or "").encode()), len(ids), len(ids) > 512)
            for (i, t), ids in zip(rows, library_ids("byte_bpe_50k.json", [t for _, t in rows]))}
    assert {tuple(r) for r in got.collect()} == want
    assert spark.read.parquet(cache).count() == len({t or "" for _, t in rows})
    # A stored count is used as it is: nothing that is known is encoded again.
    known = spark.read.parquet(cache)
    known.withColumn("n_tokens", known["n_tokens"] * 0 - 1).write.partitionBy("tokenizer_sha256").parquet(f"{scratch_dir}/marked")
    again = token_counts.count_tokens(make_docs(rows[:3]), definition, f"{scratch_dir}/marked")
    assert {r["n_tokens"] for r in again.collect()} == {-1}


def test_empty_table_has_no_counts(make_docs, scratch_dir):
    assert token_counts.count_tokens(make_docs([]), tokenizer_definition("byte_bpe_50k.json"), f"{scratch_dir}/c").collect() == []


def best_fit(lengths, capacity):
    """Number of sequences when each piece, longest first, goes to the tightest gap that holds it."""
    gaps, opened = [], 0
    for length in sorted(lengths, reverse=True):
        k = bisect.bisect_left(gaps, length)
        opened += k == len(gaps)
        gap = gaps.pop(k) if k < len(gaps) else capacity
        bisect.insort(gaps, gap - length)
    return opened


def test_packing_loses_nothing(make_docs, sample_texts):
    capacity, rows = 256, sample_texts + sample_texts[:3]
    got = packing.pack_documents(make_docs(rows), tokenizer_definition("word_bpe_49k.json"), capacity, with_ids=True).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert r["length"] == len(r["ids"]) <= capacity and zlib.crc32(struct.pack(f"<{r['length']}I", *r["ids"])) == r["ids_crc32"]
        documents[r["doc_id"]].append((r["piece"], r["start"], tuple(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for (i, _), ids in zip(sample_texts, library_ids("word_bpe_49k.json", [t for _, t in sample_texts])):
        pieces = sorted(set(documents[i]))
        assert [x for p in pieces for x in p[2]] == [*ids, 1]
        assert [p[1] for p in pieces] == [k * capacity for k in range(len(pieces))]
    for places in sequences.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(sequences) <= best_fit([r["length"] for r in got], capacity)


def test_empty_table_has_no_pieces(make_docs):
    assert packing.pack_documents(make_docs([]), tokenizer_definition("word_bpe_49k.json")).collect() == []


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 90))
    lengths = rng.integers(1, capacity + 1, int(rng.integers(0, 500)))
    counts = np.bincount(lengths, minlength=capacity + 1)
    used = np.zeros_like(counts)
    for combination, times in packing.plan_sequences(counts):
        assert times > 0 and sum(combination) <= capacity
        np.add.at(used, list(combination), times)
    assert (used == counts).all()
    assert sum(times for _, times in packing.plan_sequences(counts)) <= best_fit(lengths.tolist(), capacity)


def test_exact_complements_are_found():
    counts = np.bincount([60, 40, 50, 30, 20, 70, 15, 10, 5], minlength=101)
    assert sorted(sum(c) for c, _ in packing.plan_sequences(counts)) == [100, 100, 100]
