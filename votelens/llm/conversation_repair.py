"""Repair conversations so that their roles alternate and every turn says something, by the cheapest edits.

A training conversation has at most one system turn, at its start, and then pairs of a user and an
assistant turn.  Rows can be kept (K), get another role (R), be deleted (D), or turns without text can
be inserted (I).  The cheapest list of edits is found by a depth-first branch and bound: a node is a
row and the role before it, its children are the edits possible there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
ENDS = ".!?"
NAMES = {"u": "user", "a": "assistant"}
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}  # the role that may be inserted or given after another
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")


@dataclass(frozen=True)
class Row:
    initial: str  # of its role
    faulty: bool = False  # must be deleted
    truncated: bool = False


def edits(row: Row | None, last: str) -> list[tuple[int, str, int, str]]:
    """What can be done at a row, or at the end if there is none, after a turn of role ``last``.

    Each edit is its cost, its letter, the rows it uses up and the role that is then the last.
    """
    after = FOLLOWS[last]
    found = [(INSERT, "I", 0, after)]
    if row is None:
        return found
    found.append((DELETE, "D", 1, last))
    if not row.faulty:
        more = TRUNCATED * row.truncated
        if row.initial == after or (row.initial == "s" and last == ""):
            found.append((more, "K", 1, row.initial))
        found.append((REROLE + more, "R", 1, after))
    return found


def suffix_bounds(rows: Sequence[Row]) -> list[dict[str, int]]:
    """For each row and role before it, a lower bound of what the rest of the conversation costs."""
    later: dict[str, int] = {}
    bounds = []
    for row in [None, *reversed(rows)]:
        here = {last: min((cost + later[then] for cost, _, used, then in edits(row, last) if used), default=1 << 60)
                for last in FOLLOWS}
        if row is None:
            here.update({"": 0, "a": 0})  # a conversation may end there
        for _ in range(2):  # one or two turns inserted first
            here = {last: min(cost, INSERT + here[FOLLOWS[last]]) for last, cost in here.items()}
        bounds.append(here)
        later = here
    return bounds[::-1]


def cheapest_edits(rows: Sequence[Row]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones, those first in ASCII order.

    Children are opened in the order of their bounds, then letters.  A node that was reached before at
    no higher cost had letters that come first, so the later way to it is given up.
    """
    bounds = suffix_bounds(rows)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, str], int] = {}
    stack = [(0, 0, "", None)]  # cost, row, role before it, letters so far as a linked list
    while stack:
        cost, at, last, path = stack.pop()
        if (best and cost + bounds[at][last] > best[0]) or reached.get((at, last), cost + 1) <= cost:
            continue
        reached[at, last] = cost
        if at == len(rows) and last in ("", "a"):
            letters, link = [], path
            while link:
                letters.append(link[0])
                link = link[1]
            found = (cost, "".join(reversed(letters)))
            best = min(best or found, found)
            continue
        options = edits(rows[at] if at < len(rows) else None, last)
        options.sort(key=lambda e: (e[0] + bounds[at + e[2]][e[3]], e[1]), reverse=True)
        stack += [(cost + more, at + used, then, (letter, path)) for more, letter, used, then in options]
    return best


def repair(turns: Sequence[tuple[str, str]]) -> dict:
    """Faults, cheapest edits and repaired turns of a conversation, given as roles and texts in order."""
    seen, rows, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        said = text.rstrip(SPACES)
        fault = ("blank" if not said else "duplicate" if (role, text) in seen
                 else "truncated" if said[-1] not in ENDS else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        rows.append(Row(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit = cheapest_edits(rows)
    repaired, left, last = [], iter(turns), ""
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter != "D":
            last = role[0] if letter == "K" else FOLLOWS[last]
            repaired.append({"role": role if letter == "K" else NAMES[last], "text": text})
    illegal = sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return faults | {"illegal": illegal, "cost": cost, "audit": audit, "repaired": repaired}


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            found = [repair([(t["role"], t["text"]) for t in turns]) for turns in part.column("turns").to_pylist()]
            turn = pa.struct([("role", pa.string()), ("text", pa.string())])
            yield pa.RecordBatch.from_arrays(
                [part.column("conv_id"), part.column("gaps"),
                 *(pa.array([f[name] for f in found], pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")),
                 pa.array([f["audit"] for f in found], pa.string()), pa.array([f["repaired"] for f in found], pa.list_(turn))],
                ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Per ``conv_id``: its faults, the cheapest edits (``cost``, letters in ``audit``) and the ``repaired`` turns.

    Rows are taken by ``turn``, nulls first, and equal turns by role and text.  Each row counts for its
    first fault only: ``blank`` without text, ``duplicate`` of an earlier row, ``truncated`` without a
    closing sign.  ``gaps`` counts turn numbers that are missing between the first and the last, ``illegal``
    neighbours whose roles may not follow each other.  Null roles and texts are empty ones; rows with a
    null ``conv_id`` are one conversation.  Other columns are ignored, an empty table gives an empty table.
    A conversation is one row of the result, so it has to fit into a task's memory.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("row")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("row")).alias("rows"))
    numbers = F.filter(F.array_distinct("rows.turn"), lambda t: t.isNotNull())
    gaps = F.when(F.size(numbers) > 0, F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)).otherwise(0)
    spoken = F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))
    return whole.select("conv_id", gaps.cast("long").alias("gaps"), spoken.alias("turns")).mapInArrow(_repair_batches, RESULT)
