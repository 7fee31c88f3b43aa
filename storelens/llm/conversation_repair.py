"""The cheapest repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is empty, or a user turn and an assistant turn in alternation,
with at most one system turn before them. Each row is kept (K, free), given the other
role (R, 3) or deleted (D, 4); turns without text can be inserted anywhere (I, 3). Blank
and repeated rows have to go, and a truncated row that stays costs 3 more.

The least cost of the rest of a conversation depends only on what was said last: the
start, the system, the user or the assistant. These four costs, less their minimum,
form one of a few vectors. A table gives the vector before every possible block of
``BLOCK`` rows for each vector after it, so that costs are found from the last block to
the first by one lookup a block (the method of the Four Russians). The edits are then
read off from the first block on; a block is expanded into its rows only for that. Of
several cheapest repairs, the one whose edit letters come first in ASCII order is taken.

Texts are never gathered. A conversation is gathered as one letter per row, no more than
its own list of edits. Its rows are sorted over as many tasks as their size needs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm import tables
from storelens.operators.ranking import global_row_number

#: Rows in a block of the table.
BLOCK = 4
#: Rows whose letters are gathered at once, before the parts of a conversation are joined.
PART = 1 << 16

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
_NEVER = 1 << 20

#: What was said last; a conversation may end at the start or after the assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: Role and next state of the only turn that can be made up in each state.
_NEXT = [("user", _USER), ("user", _USER), ("assistant", _ASSISTANT), ("user", _USER)]
#: State after keeping a row of a role (by its initial; ``o`` is any other), where that is allowed.
_KEEP = {
    "s": {_START: _SYSTEM},
    "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER},
    "a": {_USER: _ASSISTANT},
    "o": {},
}
_LEGAL = {"su", "ua", "au"}

_ROLES, _FAULTS = "suao", "ktbd"
#: One letter for each role and fault: none (k), truncated, blank or duplicate.
_LETTERS = {r + f: chr(65 + 4 * i + j) for i, r in enumerate(_ROLES) for j, f in enumerate(_FAULTS)}
_MEANING = {letter: pair for pair, letter in _LETTERS.items()}
#: Kinds of rows that matter for costs: one that has to go, and each role, whole or truncated.
_KINDS = ["x", *(r + f for r in _ROLES for f in "kt")]
_KIND_OF = {ord(letter): _KINDS.index("x" if p[1] in "bd" else p) for letter, p in _MEANING.items()}


class Repair(NamedTuple):
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Least costs by state, when turns may be inserted first."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[_NEXT[q][1]]) for q, c in enumerate(costs)]
    return tuple(costs)


def _before(kind: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs by state before a row, from those after it."""
    out = []
    for q in range(4):
        best = DELETE + after[q]
        if kind != "x":
            extra = TRUNCATED if kind[1] == "t" else 0
            best = min(best, extra + REROLE + after[_NEXT[q][1]])
            if q in _KEEP[kind[0]]:
                best = min(best, extra + after[_KEEP[kind[0]][q]])
        out.append(best)
    return _with_inserts(out)


class _Tables(NamedTuple):
    """Vectors by number, and for each the vector and the added cost before one row and before a block."""

    vectors: list[tuple[int, ...]]
    row_vector: list[list[int]]
    row_cost: list[list[int]]
    block_vector: list[list[int]]
    block_cost: list[list[int]]


@cache
def _tables() -> _Tables:
    vectors = [_with_inserts([0, _NEVER, _NEVER, 0])]
    row_vector, row_cost = [], []
    for v in vectors:  # grows while new vectors are found
        found = [_before(kind, v) for kind in _KINDS]
        least = [min(f) for f in found]
        plain = [tuple(c - m for c in f) for f, m in zip(found, least)]
        vectors += [p for p in dict.fromkeys(plain) if p not in vectors]
        row_vector.append([vectors.index(p) for p in plain])
        row_cost.append(least)
    one_vector, one_cost = np.array(row_vector), np.array(row_cost)
    to, cost = one_vector, one_cost
    for _ in range(BLOCK - 1):  # a row before each longer block
        cost = np.concatenate([cost + one_cost[to, k] for k in range(len(_KINDS))], axis=1)
        to = np.concatenate([one_vector[to, k] for k in range(len(_KINDS))], axis=1)
    return _Tables(vectors, row_vector, row_cost, to.tolist(), cost.tolist())


def repair(letters: str) -> Repair:
    """The faults of a conversation and its cheapest repair, from one letter per row."""
    pairs = [_MEANING[c] for c in letters]
    roles = "".join(p[0] for p in pairs)
    faults = "".join(p[1] for p in pairs)
    illegal = sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:]))
    kinds = [_KIND_OF[ord(c)] for c in letters]

    t, n, first = _tables(), len(kinds), len(kinds) % BLOCK
    vector, cost, after = 0, 0, []
    for at in range(n - BLOCK, first - 1, -BLOCK):
        after.append(vector)
        block = 0
        for kind in kinds[at : at + BLOCK]:
            block = block * len(_KINDS) + kind
        cost += t.block_cost[vector][block]
        vector = t.block_vector[vector][block]
    after.append(vector)
    for kind in reversed(kinds[:first]):
        cost += t.row_cost[vector][kind]
        vector = t.row_vector[vector][kind]
    cost += t.vectors[vector][_START]

    audit, state = [], _START
    for lo, hi in [(0, first), *((at, at + BLOCK) for at in range(first, n, BLOCK))]:
        rows = kinds[lo:hi]
        vector, more = after.pop(), 0
        costs = [t.vectors[vector]]
        for kind in reversed(rows):
            more += t.row_cost[vector][kind]
            vector = t.row_vector[vector][kind]
            costs.append(tuple(c + more for c in t.vectors[vector]))
        state = _trace(rows, costs[::-1], state, audit)
    while state not in (_START, _ASSISTANT):
        audit.append("I")
        state = _NEXT[state][1]
    return Repair(faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, "".join(audit))


def _trace(rows: list[int], costs: list[tuple[int, ...]], state: int, audit: list[str]) -> int:
    """Adds the edits of a block's rows to ``audit``, least letter first, and returns the state after them."""
    for i, number in enumerate(rows):
        kind = _KINDS[number]
        while True:
            here, after = costs[i][state], costs[i + 1]
            if here == DELETE + after[state]:
                audit.append("D")
                break
            made_up = _NEXT[state][1]
            if here == INSERT + costs[i][made_up]:
                audit.append("I")
                state = made_up
                continue
            kept = _KEEP[kind[0]].get(state) if kind != "x" else None
            extra = TRUNCATED if kind[-1] == "t" else 0
            if kept is not None and here == extra + after[kept]:
                audit.append("K")
                state = kept
            else:
                audit.append("R")
                state = made_up
            break
    return state


def in_order(rows: DataFrame) -> DataFrame:
    """The rows with their place ``seq`` in the order of conversation, turn (null first), role and text.

    Nulls in role and text count as empty. The result is stored, so that places never change.
    """
    plain = rows.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.xxhash64("text"), F.col("text")]
    return global_row_number(plain, order, "seq")


def find_repairs(ordered: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost and letters of its cheapest repair.

    ``ordered`` comes from ``in_order``. ``gaps`` counts the turn numbers missing between the
    least and the greatest. Each row counts for its first fault only: blank, duplicate (of an
    earlier row's role and text), truncated (no sentence end). ``illegal`` counts neighbours
    whose roles may not follow each other. Conversations without a row are not in the result.
    """
    space = "\t\n\x0b\x0c\r "
    body = F.rtrim("text", F.lit(space))
    facts = ordered.select(
        "conv_id", "turn", "seq", "role",
        F.substring("role", 1, 1).alias("initial"),
        F.when(body == "", "b").when(~F.substring(body, -1, 1).isin(".", "!", "?"), "t").otherwise("k").alias("fault"),
        F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"),
    )
    first = lambda name, *keys: facts.groupBy(*keys).agg(F.min("seq").alias("seq")).select("seq", F.lit(name).alias("first"))
    firsts = first("text", "conv_id", "role", "h1", "h2").unionByName(first("turn", "conv_id", "turn"))
    marks = firsts.groupBy("seq").agg(*[F.max(F.col("first") == n).alias(f"new_{n}") for n in ("text", "turn")])
    new_text = F.coalesce("new_text", F.lit(False))
    fault = F.when((F.col("fault") != "b") & ~new_text, "d").otherwise(F.col("fault"))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    code = 65 + 4 * (F.instr(F.lit(_ROLES), role) - 1) + F.instr(F.lit(_FAULTS), fault) - 1
    letters = facts.join(marks, "seq", "left").select(
        "conv_id", "turn", "seq", F.char(code).alias("letter"),
        (F.col("turn").isNotNull() & F.coalesce("new_turn", F.lit(False))).cast("long").alias("turns"),
    )
    together = lambda c: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", c))), lambda s: s[c]), "")
    summary = [F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("turns").alias("turns")]
    parts = letters.withColumns({"lo": F.col("turn"), "hi": F.col("turn")}).groupBy("conv_id", F.floor(F.col("seq") / PART).alias("seq"))
    whole = parts.agg(together("letter").alias("letters"), *summary).groupBy("conv_id").agg(together("letters").alias("letters"), *summary)

    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    def repairs(letters: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([repair(s) for s in letters], columns=Repair._fields)

    gaps = F.coalesce(F.col("hi") - F.col("lo") + 1 - F.col("turns"), F.lit(0)).alias("gaps")
    return whole.select("conv_id", gaps, repairs("letters").alias("r")).select("conv_id", "gaps", "r.*")


def repaired_turns(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The rows of the repaired conversations: conv_id, position, role, text.

    A task streams its conversations in order, each after its edits, and holds no more than
    one batch of rows and one list of edits. The rows of a conversation follow each other.
    """
    edits = repairs.select("conv_id", F.lit(0).cast("long").alias("seq"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = edits.unionByName(ordered.select("conv_id", "seq", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, edits, state, position, out = None, iter(""), _START, 0, []

        def add(role: str, text: str, next_state: int) -> None:
            nonlocal state, position
            state, position = next_state, position + 1
            out.append((conv_id, position, role, text))

        def next_edit() -> str | None:
            """The edit of the next row, after the turns made up before it; None at the end."""
            for edit in edits:
                if edit != "I":
                    return edit
                role, then = _NEXT[state]
                add(role, "", then)
            return None

        def taken() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 4
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        names, types = ["conv_id", "position", "role", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            for its_id, seq, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if seq == 0:
                    next_edit()  # turns made up at the end of the conversation before
                    conv_id, edits, state, position = its_id, iter(text), _START, 0
                    continue
                edit = next_edit()
                if edit == "K":
                    add(role, text, _KEEP[role[0]][state])
                elif edit == "R":
                    its_role, then = _NEXT[state]
                    add(its_role, text, then)
            yield taken()
        next_edit()
        yield taken()

    together = rows.repartition("conv_id").sortWithinPartitions("conv_id", "seq")
    return together.mapInArrow(run, "conv_id long, position long, role string, text string")


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines, joined by line feeds.

    ``turns`` comes from ``repaired_turns``, whose order it relies on. A digest has to read a
    conversation from start to end, so one task streams it, batch by batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, digest = None, None

        def result(done: list) -> pa.RecordBatch:
            ids, values = zip(*done) if done else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(values, pa.string())], ["conv_id", "repaired_sha256"])

        for batch in batches:
            done = []
            for its_id, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 1:
                    if digest is not None:
                        done.append((conv_id, digest.hexdigest()))
                    conv_id, digest = its_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield result(done)
        if digest is not None:
            yield result([(conv_id, digest.hexdigest())])

    return turns.mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of every conversation.

    ``rows`` has conv_id, turn, role and text; other columns are ignored. ``conversations``
    lists in ``conv_id`` those to report; one without rows has zeros, no edits and the digest
    of an empty text. Copies of a row and rows of one turn are separate rows.
    """
    ordered = in_order(rows)
    repairs = tables.stored(find_repairs(ordered), "conversation-repairs")
    hashes = digests(repaired_turns(ordered, repairs))
    wanted = conversations.select("conv_id").distinct()
    found = repairs.withColumnRenamed("conv_id", "its_id")
    hashed = hashes.withColumnRenamed("conv_id", "hash_id")
    joined = wanted.join(found, F.col("conv_id").eqNullSafe(F.col("its_id")), "left").join(
        hashed, F.col("conv_id").eqNullSafe(F.col("hash_id")), "left"
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    empty = hashlib.sha256().hexdigest()
    return joined.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256"))
