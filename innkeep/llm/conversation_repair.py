"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation has an optional system turn, then user and assistant in turn, and ends with the
assistant. The cheapest edits that lead there are found by a depth-first search with an explicit
stack. A lower bound for what the rest of the turns must cost, and the least cost at which each
point of the search was reached before, cut off what can't be better than the best repair so far.
Edits are tried in the order of their letters, so the first of the cheapest repairs is the one
whose letters come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.words import slices

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3  # what the edits cost, and keeping a text that is cut off
SPACE = " \t\n\x0b\x0c\r"
SOUND = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}  # the role before, empty at the start, and the next
ROLES = {"u": "user", "a": "assistant"}
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPAIRED = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


class Turn(NamedTuple):
    role: str  # its first letter
    fault: str | None


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text).

    Turns are taken by turn, null first, then by role and text. A null role or text counts as empty.
    Each turn has one fault at most, the first that fits: blank (only white space), duplicate (role and
    text were there before), truncated (the last sign is no full stop, question or exclamation mark).

    Columns: conv_id; gaps (turn numbers that are missing between the first and the last); blank,
    duplicate and truncated (turns with that fault); illegal (neighbours whose roles may not follow
    each other); cost and audit (the cheapest edits: K keep, R give another role, D delete, I insert);
    repaired (role and text of each turn after them). ``conversations`` may name further conv_ids:
    those without turns get zeros and no edits. One task repairs a conversation; it holds its texts.
    """
    rows = turns.select("conv_id", F.col("turn").cast("bigint"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    schema = f"conv_id bigint, {', '.join(f'{c} bigint' for c in COUNTS)}, audit string, repaired array<struct<role: string, text: string>>"
    found = rows.withColumn("conv_id", F.col("conv_id").cast("bigint")).mapInArrow(_repaired, schema)
    if conversations is None:
        return found
    rest = conversations.select(F.col("conv_id").cast("bigint")).distinct().join(turns.select("conv_id"), "conv_id", "left_anti")
    nothing = (*(F.lit(0).cast("bigint") for _ in COUNTS), F.lit(""), F.array().cast("array<struct<role: string, text: string>>"))
    return found.union(rest.select("conv_id", *nothing))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = ("conv_id", "turn", "role", "text")
    rows = chain.from_iterable(zip(*(batch[c].to_pylist() for c in columns)) for batch in slices(batches, "text"))
    done, size = [], 0
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        _, numbers, roles, texts = zip(*own)
        done.append((conv_id, *_repair(numbers, roles, texts)))
        size += sum(map(len, texts))
        if size > 2_000_000 or len(done) >= 10_000:
            yield _table(done)
            done, size = [], 0
    if done:
        yield _table(done)


def _table(done: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", *COUNTS, "audit", "repaired"]
    kinds = [pa.int64()] * (1 + len(COUNTS)) + [pa.string(), REPAIRED]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*done), kinds)], names)


def _repair(numbers: tuple, roles: tuple, texts: tuple) -> tuple:
    known = {n for n in numbers if n is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    turns = [Turn(role[:1], fault) for role, fault in zip(roles, _faults(roles, texts))]
    counts = [sum(turn.fault == fault for turn in turns) for fault in ("blank", "duplicate", "truncated")]
    illegal = sum((one.role, two.role) not in SOUND or not one.role for one, two in zip(turns, turns[1:]))
    cost, audit = cheapest_edits(turns)
    repaired, at, before = [], 0, ""
    for edit in audit:
        if edit in "RI":
            repaired.append({"role": ROLES[_wanted(before)], "text": "" if edit == "I" else texts[at]})
        elif edit == "K":
            repaired.append({"role": roles[at], "text": texts[at]})
        before = before if edit == "D" else repaired[-1]["role"][:1]
        at += edit != "I"
    return gaps, *counts, illegal, cost, audit, repaired


def _faults(roles: tuple, texts: tuple) -> Iterator[str | None]:
    seen = set()
    for turn in zip(roles, texts):
        shown = turn[1].rstrip(SPACE)
        yield "blank" if not shown else "duplicate" if turn in seen else None if shown[-1] in ".!?" else "truncated"
        seen.add(turn)


def _wanted(before: str) -> str:
    return "a" if before == "u" else "u"


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The least cost of a repair and its edits, the first in ASCII order if several cost the same."""
    rest = _least_costs(turns)
    most = _plain_repair(turns)  # a repair of this cost exists
    best, reached = None, {}
    stack = [(0, "", 0, None)]  # turns dealt with, role before, cost, and the edits as (last, those before)
    while stack:
        at, before, cost, edits = stack.pop()
        if cost + rest[at] > most or reached.get((at, before), most + 1) <= cost:
            continue
        reached[at, before] = cost
        if at == len(turns) and before in ("", "a"):
            best, most = (cost, edits), cost - 1  # equal ones that follow come later in ASCII order
            continue
        role = _wanted(before)
        inserted = (at, role, cost + INSERT, ("I", edits))
        if at == len(turns):
            stack.append(inserted)
            continue
        turn = turns[at]
        if turn.fault not in ("blank", "duplicate"):
            stays = cost + (CUT_OFF if turn.fault else 0)
            stack.append((at + 1, role, stays + REROLE, ("R", edits)))
            if (before, turn.role) in SOUND:
                stack.append((at + 1, turn.role, stays + KEEP, ("K", edits)))
        stack.append(inserted)
        stack.append((at + 1, before, cost + DELETE, ("D", edits)))
    cost, edits = best
    letters = []
    while edits:
        letters.append(edits[0])
        edits = edits[1]
    return cost, "".join(reversed(letters))


def _least_costs(turns: list[Turn]) -> list[int]:
    """For each place, a cost that no repair of the turns from there on can go below: what each turn
    costs at least by itself, and what neighbours cost on top that may not follow each other. No turn
    counts in two such pairs."""
    alone, pairs = [0], [0]
    after = None  # the next turn that can stay, and the cost of the pairs after it
    for turn in reversed(turns):
        must_go, cut_off, known = turn.fault in ("blank", "duplicate"), bool(turn.fault), turn.role in ("s", "u", "a")
        least = DELETE if must_go else min(DELETE, (CUT_OFF if cut_off else 0) + (KEEP if known else REROLE))
        alone.append(alone[-1] + least)
        best = pairs[-1]
        if not must_go:
            if after and known and after[0].role in ("s", "u", "a") and (turn.role, after[0].role) not in SOUND:
                best = max(best, after[1] + (DELETE - CUT_OFF if cut_off or after[0].fault else min(REROLE, INSERT)))
            after = turn, pairs[-1]
        pairs.append(best)
    return [a + p for a, p in zip(reversed(alone), reversed(pairs))]


def _plain_repair(turns: list[Turn]) -> int:
    """The cost of a repair in one pass: a turn of the wrong role gets the right one if the next turn
    then fits, or if nothing can be put in before it."""
    stay = [turn for turn in turns if turn.fault not in ("blank", "duplicate")]
    cost, before = DELETE * (len(turns) - len(stay)), ""
    for turn, after in zip(stay, [*stay[1:], Turn("", None)]):
        cost += CUT_OFF if turn.fault else 0
        role = _wanted(before)
        if (before, turn.role) in SOUND:
            before = turn.role
        elif turn.role in ROLES and after.role != _wanted(role):
            cost, before = cost + INSERT, turn.role
        else:
            cost, before = cost + REROLE, role
    return cost + {"": 0, "a": 0, "u": INSERT, "s": 2 * INSERT}[before]
