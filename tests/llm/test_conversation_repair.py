import hashlib
import heapq
import random

import pytest

from devpulse.llm import conversation_repair as repair
from devpulse.llm.edit_trails import Trail

SCHEMA = "conv_id long, turn long, role string, text string, part long, audit string"


def plain_repair(rows):
    """The same result by listing faults in a loop and searching all audits in order of cost and letters."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        shown = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    counts = (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
              sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])))
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, k, last, out = heapq.heappop(waiting)
        if k == len(rows) and last in ("", "a"):
            return (*counts, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())
        if (k, last) in done:
            continue
        done.add((k, last))
        wanted = "assistant" if last == "u" else "user"
        heapq.heappush(waiting, (cost + 5, audit + "I", k, wanted[0], (*out, f"{wanted}:")))
        if k < len(rows):
            _, role, text = rows[k]
            heapq.heappush(waiting, (cost + 2, audit + "D", k + 1, last, out))
            if faults[k] not in ("blank", "duplicate"):
                more = cost + 5 * (faults[k] == "truncated")
                heapq.heappush(waiting, (more + 1, audit + "R", k + 1, wanted[0], (*out, f"{wanted}:{text}")))
                if role[:1] == wanted[0] or (role[:1] == "s" and last == ""):
                    heapq.heappush(waiting, (more, audit + "K", k + 1, role[:1], (*out, f"{role}:{text}")))


@pytest.mark.parametrize("block_turns", [2048, 3])
def test_equals_search_over_all_repairs(spark, monkeypatch, block_turns):
    # Conversations made up for the test, with every kind of damage and clashing column names.
    monkeypatch.setattr(repair, "BLOCK_TURNS", block_turns)
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Well", "", " \n", "Why?\t", None, "A long one. " * 2000, "é", "Fine."]
    talks = {c: [(rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                  rng.choice(texts) if rng.random() < 0.5 else f"Line {rng.random()}.") for _ in range(rng.randint(1, 14))] for c in range(60)}
    talks[None] = [(0, "user", "Hello."), (0, "user", "Hello."), (5, "assistant", "Hello.")]
    rows = [(c, *r, 7, "x") for c, own in talks.items() for r in own]
    rng.shuffle(rows)
    got = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert got == {c: plain_repair(own) for c, own in talks.items()}


def test_one_long_conversation_spreads_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(repair, "BLOCK_TURNS", 50)
    rows = [(1, k, ("user", "assistant")[(k // 3) % 2], f"Turn {k % 700}{'.' if k % 5 else ''}") for k in range(1500)]
    frame = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)
    assert [tuple(r)[1:] for r in repair.repair_conversations(frame).collect()] == [plain_repair([r[1:] for r in rows])]


def test_empty_table_gives_no_rows(spark):
    assert repair.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_trails_with_equal_digests_still_compare_by_text(monkeypatch):
    monkeypatch.setattr("devpulse.llm.edit_trails.MODULUS", 1)
    shared = Trail("K", Trail("K", Trail()))
    a, b = Trail("R", Trail("D", shared)), Trail("D", Trail("R", shared))
    assert a < b and not b < a and not a < a
