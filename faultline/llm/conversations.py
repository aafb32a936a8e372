"""Repairing the structure of damaged conversations with the fewest edits.

A sound conversation is an optional system turn and then pairs of a user and
an assistant turn.  Edits keep a turn (``K``), give it another role (``R``),
delete it (``D``) or insert an empty one (``I``); blank and repeated turns must
go, and keeping a turn that breaks off costs extra.

The cheapest edits are a shortest path.  Each step weighs one whole number:
its high digits are the cost, its low digits the edit's letter at the place
where the letter stands in the list of edits, with zeros after the last.
The least sum is thus the cheapest repair and, among equals, the one whose
letters sort first, so no tie is left to decide.

Turns of one conversation stream through a task in order.  Only a byte and a
few digits are held for each, never its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Letters of the edits in the order they sort, as digits from 1.
LETTERS = "DIKR"
DIGIT_BITS = 3
# A turn's code: its role's initial and its first fault.
INITIALS = "uas"  # any other initial comes after these
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
FAULTS = 4
# What the conversation has so far: nothing, a system, user or assistant turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
LEGAL_PAIRS = ("su", "ua", "au")
SPACE = r"\x20\x09-\x0D"


class Costs(NamedTuple):
    """Cost of each edit; ``truncated`` is added for a broken-off turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _steps(code: int, costs: Costs) -> list[tuple[int, int, str, int]]:
    """``from, to, letter, cost`` of all edits of one turn."""
    initial, fault = divmod(code, FAULTS)
    steps = [(s, s, "D", costs.delete) for s in NEXT]
    if fault in (BLANK, DUPLICATE):
        return steps
    extra = costs.truncated if fault == TRUNCATED else 0
    steps += [(s, to, "R", costs.rerole + extra) for s, to in NEXT.items()]
    kept = {0: USER, 1: ASSISTANT}.get(initial)
    steps += [(s, to, "K", extra) for s, to in NEXT.items() if to == kept]
    if INITIALS[initial:initial + 1] == "s":
        steps.append((START, SYSTEM, "K", extra))
    return steps


def _most_inserts(codes: bytes, costs: Costs) -> int:
    """The most inserted turns that any cheapest repair has."""
    unit = 2 * len(codes) + 3  # more than the inserts of any path
    steps = {c: _steps(c, costs) for c in set(codes)}
    best = {START: 0}
    for code in [None, *codes]:
        if code is not None:
            after: dict[int, int] = {}
            for s, to, _, cost in steps[code]:
                if s in best:
                    after[to] = min(after.get(to, best[s] + cost * unit), best[s] + cost * unit)
            best = after
        for _ in range(2):
            for s, to in NEXT.items():
                if s in best:
                    w = best[s] + costs.insert * unit - 1
                    best[to] = min(best.get(to, w), w)
    return -min(best[s] for s in (START, ASSISTANT) if s in best) % unit


def cheapest_edits(codes: bytes, costs: Costs = Costs()) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a conversation's turn codes."""
    inserts = _most_inserts(codes, costs)
    width = (len(codes) + inserts) * DIGIT_BITS

    def weight(cost: int, letter: str, place: int) -> int:
        digit = LETTERS.index(letter) + 1
        return (cost << width) + (digit << width - DIGIT_BITS * (place + 1))

    steps = {c: _steps(c, costs) for c in set(codes)}
    # Nodes are (turns inserted so far, state) between two turns.
    best = {(0, START): 0}
    for i in range(len(codes) + 1):
        if i:
            after: dict[tuple[int, int], int] = {}
            for (k, s), so_far in best.items():
                for frm, to, letter, cost in steps[codes[i - 1]]:
                    if frm == s:
                        w = so_far + weight(cost, letter, i - 1 + k)
                        if w < after.get((k, to), w + 1):
                            after[k, to] = w
            best = after
        for k in range(inserts):
            for s, to in NEXT.items():
                if (k, s) in best:
                    w = best[k, s] + weight(costs.insert, "I", i + k)
                    if w < best.get((k + 1, to), w + 1):
                        best[k + 1, to] = w
    least = min(w for (_, s), w in best.items() if s in (START, ASSISTANT))
    digits = [least >> at & (1 << DIGIT_BITS) - 1 for at in range(width - DIGIT_BITS, -1, -DIGIT_BITS)]
    return least >> width, "".join(LETTERS[d - 1] for d in digits if d)


# Short conversations repeat a few patterns of roles and faults.
_remembered = lru_cache(maxsize=50_000)(cheapest_edits)
REMEMBERED_TURNS = 32


# Stands for a NULL conversation id or turn number; sorts before all others.
MISSING = -2**63


def _ordered(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, digest`` without NULLs."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    number = [F.coalesce(F.col(c).cast("long"), F.lit(MISSING)).alias(c) for c in ("conv_id", "turn")]
    return turns.select(*number, role.alias("role"), text.alias("text"),
                        F.md5(F.concat(role, F.lit("\0"), text)).alias("digest"))


def _coded(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, digest, code``: initial and first fault of each turn, without its text."""
    narrow = _ordered(turns).select(
        "conv_id", "turn", "role", "digest",
        F.expr(f"if(role = '', 0, locate(left(role, 1), '{INITIALS}'))").alias("initial"),
        (~F.col("text").rlike(f"[^{SPACE}]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")).alias("truncated"))
    copies = Window.partitionBy("conv_id", "digest").orderBy("turn")
    fault = (F.when(F.col("blank"), BLANK).when(F.row_number().over(copies) > 1, DUPLICATE)
             .when(F.col("truncated"), TRUNCATED).otherwise(SOUND))
    other = len(INITIALS)
    initial = (F.col("initial") + other) % (other + 1)
    return narrow.select("conv_id", "turn", "role", "digest", (initial * FAULTS + fault).alias("code"))


class _Conversation:
    """What is known of a conversation while its turns come in."""

    def __init__(self, conv_id: int):
        self.conv_id, self.codes = conv_id, bytearray()
        self.numbers, self.first, self.last = 0, None, None

    def add(self, turn: np.ndarray, code: np.ndarray) -> None:
        self.codes += code.astype(np.uint8).tobytes()
        turn = turn[turn != MISSING]
        if len(turn):
            self.numbers += int((turn[1:] != turn[:-1]).sum()) + (turn[0] != self.last)
            self.first = turn[0] if self.first is None else self.first
            self.last = turn[-1]

    def repair(self, costs: Costs) -> tuple:
        codes = bytes(self.codes)
        initial, fault = np.divmod(np.frombuffer(codes, np.uint8), FAULTS)
        legal = [INITIALS.index(a) * FAULTS + INITIALS.index(b) for a, b in LEGAL_PAIRS]
        illegal = int((~np.isin(initial[:-1] * FAULTS + initial[1:], legal)).sum())
        gaps = 0 if self.first is None else int(self.last) - int(self.first) + 1 - self.numbers
        find = _remembered if len(codes) <= REMEMBERED_TURNS else cheapest_edits
        counts = np.bincount(fault, minlength=FAULTS)
        return (self.conv_id, gaps, *counts[[BLANK, DUPLICATE, TRUNCATED]].tolist(), illegal, *find(codes, costs))


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values."""
    cuts = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return zip([0, *cuts], [*cuts, len(values)]) if len(values) else iter(())


def repairs(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` per conversation.

    ``turns`` has ``conv_id, turn, role, text`` and any other columns.  Turns
    are taken by turn number, NULL first, then by role and by a digest of the
    text.  A turn is blank (also if NULL), or a duplicate of an earlier one of
    the same role and text, or truncated: it does not end in ``.``, ``!`` or
    ``?``; its first fault counts.  ``gaps`` are turn numbers left out,
    ``illegal`` neighbours whose roles may not follow each other, ``audit``
    the letters of the cheapest edits.  NULL conversation ids count as one
    conversation.  No turns give no rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        current = None
        for b in batches:
            conv, turn, code = (b[c].to_numpy() for c in ("conv_id", "turn", "code"))
            done = []
            for start, end in _runs(conv):
                if current is None or current.conv_id != conv[start]:
                    if current:
                        done.append(current.repair(costs))
                    current = _Conversation(conv[start])
                current.add(turn[start:end], code[start:end])
            yield pd.DataFrame(done, columns=names)
        if current:
            yield pd.DataFrame([current.repair(costs)], columns=names)

    inside = _coded(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
    found = inside.select("conv_id", "turn", "code").mapInPandas(
        run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    return found.withColumn("conv_id", F.nullif("conv_id", F.lit(MISSING)))


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the turns after the edits that ``repairs`` chose.

    ``place`` counts a conversation's turns from 0.  Each conversation lies in
    one partition, in order.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, at, place, before = "", 0, 0, ""
        for b in batches:
            out = []

            def put(role: str | None, text: str) -> None:
                nonlocal place, before
                role = role if role is not None else "assistant" if before == "u" else "user"
                out.append((conv, place, role, text))
                place, before = place + 1, role[:1]

            def insert() -> None:
                nonlocal at
                while letters[at:at + 1] == "I":
                    put(None, "")
                    at += 1

            for conv, audit, role, text in zip(b["conv_id"], b["audit"], b["role"], b["text"]):
                if audit is not None:  # a conversation's edits come before its turns
                    letters, at, place, before = audit, 0, 0, ""
                else:
                    if letters[at] != "D":
                        put(role if letters[at] == "K" else None, text)
                    at += 1
                insert()
            yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text"])

    rows = _ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = edits.select(F.coalesce(F.col("conv_id"), F.lit(MISSING)).alias("conv_id"), "audit")
    inside = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), "turn", "role", "digest")
    fixed = inside.select("conv_id", "audit", "role", "text").mapInPandas(
        run, "conv_id long, place long, role string, text string")
    return fixed.withColumn("conv_id", F.nullif("conv_id", F.lit(MISSING)))


def text_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines.

    Reads the rows in the order and partitions that ``repaired_turns`` gives
    them, one after another.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for b in batches:
            done = []
            for conv, place, role, text in zip(b["conv_id"], b["place"], b["role"], b["text"]):
                if place == 0:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if digest:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "sha256"])

    rows = repaired.withColumn("conv_id", F.coalesce("conv_id", F.lit(MISSING)))
    return rows.mapInPandas(run, "conv_id long, sha256 string").withColumn(
        "conv_id", F.nullif("conv_id", F.lit(MISSING)))
