"""Cheapest repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation is an optional system turn, then user and assistant in turn, or nothing. Every turn is kept (K),
given the other role (R) or deleted (D), and empty turns can be inserted (I). The letters in order are the audit of a
repair; of the cheapest repairs the one with the least audit in byte order is taken.

Turns are dealt to tasks in order, so a long conversation spreads over many. Most conversations lie within one task,
which repairs them at once. The others are cut into blocks; each block is solved for every state it can begin in,
and a short second pass chains the blocks of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from devpulse.llm.edit_trails import Trail
from devpulse.llm.storage import written

WHITE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

#: States of a repaired conversation: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (EMPTY, ASSISTANT)
#: The role that may follow in each state by insertion or a new role, and the state it leads to.
NEXT = {EMPTY: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}

#: A block ends at this many turns or characters.
BLOCK_TURNS, BLOCK_CHARS = 2048, 1 << 22


def fault_of(conversation: str, role: Column, text: Column, turn: str) -> Column:
    """The first fault of a turn: no visible text, said before in the conversation, or no closing mark; NULL if none."""
    visible = F.rtrim(text, F.lit(WHITE))
    said = F.row_number().over(Window.partitionBy(conversation, role, text).orderBy(turn))
    return F.when(visible == "", BLANK).when(said > 1, DUPLICATE).when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), TRUNCATED)


def _edits(initial: str, fault: str | None, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn in a state: audit letters, cost and next state."""
    found = []
    for letters, cost, now in (("", 0, state), ("I", INSERT, NEXT[state][1])):
        found.append((letters + "D", cost + DELETE, now))
        if fault in (BLANK, DUPLICATE):
            continue
        cost += CUT_OFF if fault == TRUNCATED else 0
        role, then = NEXT[now]
        if initial == role[0]:
            found.append((letters + "K", cost, then))
        else:
            found.append((letters + "R", cost + REROLE, then))
        if initial == "s" and now == EMPTY:
            found.append((letters + "K", cost, SYSTEM))
    return found


def _better(found: dict[int, tuple[int, Trail]], state: int, cost: int, piece: str, before: int, parent: Trail) -> None:
    """Keeps the trail that goes on from ``parent`` in state ``before``, if it is the best to reach ``state``."""
    if state not in found or cost <= found[state][0]:
        trail = Trail(piece, parent, before)
        if state not in found or (cost, trail) < found[state]:
            found[state] = (cost, trail)


def best_edits(turns: list[tuple[str, str | None]], start: int) -> dict[int, tuple[int, Trail]]:
    """The cheapest audit from ``start`` to each state, over turns given as (initial of the role, fault)."""
    live = {start: (0, Trail())}
    for initial, fault in turns:
        after: dict[int, tuple[int, Trail]] = {}
        for state, (cost, trail) in live.items():
            for letters, extra, then in _edits(initial, fault, state):
                _better(after, then, cost + extra, letters, state, trail)
        live = after
    return live


def finished(live: dict[int, tuple[int, Trail]]) -> tuple[int, Trail]:
    """The best of all ways to end a conversation, a last insertion included."""
    last: dict[int, tuple[int, Trail]] = {}
    for state, (cost, trail) in live.items():
        if state in COMPLETE:
            _better(last, ASSISTANT, cost, "", state, trail)
        if NEXT[state][1] in COMPLETE:
            _better(last, ASSISTANT, cost + INSERT, "I", state, trail)
    return last[ASSISTANT]


def repaired_turns(turns: list[dict[str, Any]], audit: str, state: int) -> Iterator[tuple[str, str]]:
    """Role and text of every turn that the audit leaves or inserts, beginning in ``state``."""
    rest = iter(turns)
    for letter in audit:
        turn = {"role": "", "text": ""} if letter == "I" else next(rest)
        if letter == "D":
            continue
        role, then = NEXT[state]
        if letter == "K":
            role, then = turn["role"], SYSTEM if state == EMPTY and turn["role"].startswith("s") else then
        state = then
        yield role, turn["text"]


class _Digest:
    """SHA-256 of turns written as ``role:text``, joined by line feeds."""

    def __init__(self) -> None:
        self.sha, self.begun = hashlib.sha256(), False

    def add(self, turns: Iterator[tuple[str, str]]) -> None:
        for role, text in turns:
            self.sha.update(f"{chr(10) if self.begun else ''}{role}:{text}".encode())
            self.begun = True


COUNTS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal")
TURN = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
PATH = T.StructType([T.StructField("entry", T.IntegerType()), T.StructField("exit", T.IntegerType()),
                     T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())])
RESULT = [*[T.StructField(c, T.LongType()) for c in (*COUNTS, "cost")], T.StructField("audit", T.StringType()),
          T.StructField("repaired_sha256", T.StringType())]
#: What a block tells the chaining pass besides its counts: its place, its edges and its solutions.
BLOCK = [T.StructField("part", T.LongType()), T.StructField("place", T.LongType()), T.StructField("first", T.StringType()),
         T.StructField("last", T.StringType()), T.StructField("first_turn", T.LongType()), T.StructField("last_turn", T.LongType()),
         T.StructField("paths", T.ArrayType(PATH)), T.StructField("turns", T.ArrayType(TURN))]


def _initial(turn: dict[str, Any]) -> str:
    return turn["role"][:1]


def _gap(before: int | None, after: int | None) -> int:
    """Numbers missing between two turns that follow each other."""
    return 0 if before is None or after is None else max(after - before - 1, 0)


def _broken(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def _counted(turns: list[dict[str, Any]]) -> dict[str, Any]:
    pairs = list(zip(turns, turns[1:]))
    faults = [t["fault"] for t in turns]
    return {"gaps": sum(_gap(a["turn"], b["turn"]) for a, b in pairs), "illegal": sum(_broken(_initial(a), _initial(b)) for a, b in pairs),
            **{f: faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)}}


def _whole(turns: list[dict[str, Any]]) -> dict[str, Any]:
    cost, trail = finished(best_edits([(_initial(t), t["fault"]) for t in turns], EMPTY))
    audit, digest = trail.text(), _Digest()
    digest.add(repaired_turns(turns, audit, EMPTY))
    return {**_counted(turns), "cost": cost, "audit": audit, "repaired_sha256": digest.sha.hexdigest()}


def _block(turns: list[dict[str, Any]], part: int, place: int) -> dict[str, Any]:
    steps = [(_initial(t), t["fault"]) for t in turns]
    paths = [{"entry": entry, "exit": state, "cost": cost, "audit": trail.text()}
             for entry in NEXT for state, (cost, trail) in best_edits(steps, entry).items()]
    return {**_counted(turns), "part": part, "place": place, "first": _initial(turns[0]), "last": _initial(turns[-1]),
            "first_turn": turns[0]["turn"], "last_turn": turns[-1]["turn"], "paths": paths,
            "turns": [{"role": t["role"], "text": t["text"]} for t in turns]}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            yield from batch.slice(start, 1024).to_pylist()


def _chained(blocks: Iterator[list[dict[str, Any]]]) -> list[tuple[int, str]]:
    """The best repair of a conversation from the solutions of its blocks: the state in which each block begins and its
    audit, then those of the ending."""
    live = {EMPTY: (0, Trail())}
    for paths in blocks:
        after: dict[int, tuple[int, Trail]] = {}
        for path in paths:
            if path["entry"] in live:
                cost, trail = live[path["entry"]]
                _better(after, path["exit"], cost + path["cost"], path["audit"], path["entry"], trail)
        live = after
    return finished(live)[1].pieces()


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation.

    Returns the conversation, its numbers of missing turns (``gaps``), of blank, duplicate and truncated ones and of
    neighbours whose roles may not follow each other (``illegal``), the cost and audit of the repair, and a digest of the
    repaired turns. Turns are read by number, those without one first, and by role and text where numbers repeat.

    Null roles and texts count as empty, so such a turn is blank. A null conversation id is a conversation of its own,
    other columns are ignored, and an empty table gives no rows.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    source = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    source = source.withColumn("fault", fault_of("conv", F.col("role"), F.col("text"), "turn"))
    # Beginnings of texts order as the texts do, and keep the partition bounds short.
    ordered = source.repartitionByRange("conv", "turn", F.left("role", F.lit(20)), F.left("text", F.lit(20))) \
        .sortWithinPartitions("conv", "turn", "role", "text", F.col("fault") == DUPLICATE)
    key = T.StructField("conv", source.schema["conv"].dataType)
    schema = T.StructType([key, *RESULT, *BLOCK])
    arrow = to_arrow_schema(schema)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, out = TaskContext.get().partitionId(), 0, []
        conv, held, chars = None, [], 0
        # The first conversation of a task may have begun in the one before.
        begun_before = True

        def close(whole: bool) -> dict[str, Any]:
            return {"conv": conv, **(_whole(held) if whole else _block(held, part, place))}

        for row in _rows(batches):
            new = bool(held) and row["conv"] != conv
            if new or len(held) >= BLOCK_TURNS or chars >= BLOCK_CHARS:
                out.append(close(new and not begun_before))
                begun_before, place, held, chars = not new, place + 1, [], 0
            conv = row["conv"]
            held.append(row)
            chars += len(row["text"])
            if len(out) >= 256:
                yield pa.RecordBatch.from_pylist(out, schema=arrow)
                out = []
        if held:
            out.append(close(False))
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    solved = written(ordered.mapInArrow(solve, schema), "repaired-conversations")
    blocks = solved.where(F.col("audit").isNull())
    return solved.where(F.col("audit").isNotNull()).select(F.col("conv").alias(conv_col), *[f.name for f in RESULT]) \
        .unionByName(_joined(blocks, key).withColumnRenamed("conv", conv_col))


def _joined(blocks: DataFrame, key: T.StructField) -> DataFrame:
    """Results of the conversations that lie in several blocks, from the blocks in order."""
    chosen_schema = T.StructType([T.StructField("part", T.LongType()), T.StructField("place", T.LongType()),
                                  T.StructField("entry", T.IntegerType()), T.StructField("chosen", T.StringType()), T.StructField("ending", T.StringType())])
    schema = T.StructType([key, *RESULT])
    chosen_arrow, arrow = to_arrow_schema(chosen_schema), to_arrow_schema(schema)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(_rows(batches), key=lambda r: r["conv"]):
            places: list[tuple[int, int]] = []

            def solutions(blocks: Iterator[dict[str, Any]], places: list[tuple[int, int]] = places) -> Iterator[list[dict[str, Any]]]:
                for block in blocks:
                    places.append((block["part"], block["place"]))
                    yield block["paths"]

            *steps, (_, ending) = _chained(solutions(group))
            yield pa.RecordBatch.from_pylist([{"part": part, "place": place, "entry": entry, "chosen": audit, "ending": ending}
                                              for (part, place), (entry, audit) in zip(places, steps)], schema=chosen_arrow)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, group in groupby(_rows(batches), key=lambda r: r["conv"]):
            total, digest, audit, cost, before = dict.fromkeys(COUNTS, 0), _Digest(), [], 0, None
            for block in group:
                for c in COUNTS:
                    total[c] += block[c]
                if before:
                    total["gaps"] += _gap(before["last_turn"], block["first_turn"])
                    total["illegal"] += _broken(before["last"], block["first"])
                digest.add(repaired_turns(block["turns"], block["chosen"], block["entry"]))
                audit.append(block["chosen"])
                cost += next(p["cost"] for p in block["paths"] if p["entry"] == block["entry"] and p["audit"] == block["chosen"])
                before = block
            if before["ending"]:
                digest.add(iter([("assistant", "")]))
            yield pa.RecordBatch.from_pylist([{"conv": conv, **total, "cost": cost + INSERT * len(before["ending"]), "audit": "".join(audit) + before["ending"],
                                               "repaired_sha256": digest.sha.hexdigest()}], schema=arrow)

    def in_order(df: DataFrame) -> DataFrame:
        return df.repartition("conv").sortWithinPartitions("conv", "part", "place")

    chosen = in_order(blocks.select("conv", "part", "place", "paths")).mapInArrow(choose, chosen_schema)
    return in_order(blocks.join(chosen, ["part", "place"])).mapInArrow(finish, schema)
