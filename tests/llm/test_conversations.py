"""Conversation repair against trying every list of edits."""

import random
import re
from hashlib import sha256

import pytest

from faultline.llm.conversations import Costs, cheapest_edits, repaired_turns, repairs, text_digests

TURNS = "conv_id long, turn long, role string, text string, place int, audit string"


def every_repair(codes, costs):
    """The least (cost, letters) of all edits with at most three inserted turns."""
    best = None

    def go(i, roles, letters, cost, inserts):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, letters), (cost, letters))
        if inserts < 3:
            for role in "ua":
                go(i, roles + role, letters + "I", cost + costs.insert, inserts + 1)
        if i < len(codes):
            initial, fault = divmod(codes[i], 4)
            go(i + 1, roles, letters + "D", cost + costs.delete, inserts)
            if fault not in (1, 2):
                extra = costs.truncated * (fault == 3)
                go(i + 1, roles + "uas?"[initial], letters + "K", cost + extra, inserts)
                for role in "ua":
                    go(i + 1, roles + role, letters + "R", cost + costs.rerole + extra, inserts)

    go(0, "", "", 0, 0)
    return best


@pytest.mark.parametrize("costs", [Costs(), Costs(1, 4, 1, 1), Costs(3, 7, 2, 5)])
def test_search_finds_the_cheapest_edits(costs):
    rng = random.Random(3)
    for _ in range(60):
        codes = bytes(rng.choice([0, 0, 4, 4, 8, 12, 1, 2, 3, 7]) for _ in range(rng.randint(0, 4)))
        assert cheapest_edits(codes, costs) == every_repair(codes, costs)


def expected(turns):
    """Counts, edits and digest of one conversation, stated plainly."""
    seen, codes, numbers = set(), [], sorted({t for t, _, _ in turns if t is not None})
    for _, role, text in turns:
        role, text = role or "", text or ""
        last = re.sub(r"[ \t-\r]", "", text)[-1:]
        fault = 1 if not last else 2 if (role, text) in seen else 0 if last in ".!?" else 3
        seen.add((role, text))
        codes.append((("uas".find(role[0]) if role else -1) % 4) * 4 + fault)
    roles = [(r or "")[:1] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, letters = every_repair(codes, Costs())
    lines = []
    for letter, (_, role, text) in zip(letters, turns):
        if letter != "D":
            new = "assistant" if lines and lines[-1].startswith("u") else "user"
            lines.append(f"{role if letter == 'K' else new}:{text or ''}")
    faults = [sum(c % 4 == f for c in codes) for f in (1, 2, 3)]
    gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
    return gaps, *faults, illegal, cost, letters, sha256("\n".join(lines).encode()).hexdigest() if lines else None


# Made up for the test: sound, broken, repeated, blank, unnumbered and odd turns.
CONVERSATIONS = {
    1: [(0, "system", "Be brief."), (1, "user", "Why?"), (2, "assistant", "So.")],
    2: [(0, "user", "One"), (2, "user", "Two."), (2, "user", "Two."), (5, "assistant", "Three.\n")],
    3: [(None, "assistant", None), (None, "user", "Yes!"), (7, None, "No."), (9, "assistant", "é.")],
    4: [(3, "assistant", " \t")],
    None: [(0, "user", "Lost?"), (1, "tool", "Found.")],
    2**60 + 1: [(i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(9)],
    2**60 + 2: [(0, "", ""), (1, "user", "x" * 100_000 + "?"), (2, "assistant", "y.")],
}


def test_repairs_of_whole_tables(spark):
    rows = [(conv, t, r, x, 5, "mine") for conv, turns in CONVERSATIONS.items() for t, r, x in turns]
    random.Random(5).shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    edits = repairs(turns)
    digests = {r["conv_id"]: r["sha256"] for r in text_digests(repaired_turns(turns, edits)).collect()}
    found = {r["conv_id"]: (*r[1:], digests.get(r["conv_id"])) for r in edits.collect()}
    assert found == {conv: expected(turns) for conv, turns in CONVERSATIONS.items()}


def test_inserted_turns_are_empty(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "Hello.", 0, None)], TURNS)
    edits = repairs(turns, Costs(rerole=9, delete=9, insert=1))
    rows = repaired_turns(turns, edits).orderBy("place").collect()
    assert [(r["role"], r["text"]) for r in rows] == [("user", ""), ("assistant", "Hello.")]


def test_no_turns_give_no_rows(spark):
    turns = spark.createDataFrame([], TURNS)
    assert repairs(turns).count() == 0
    assert text_digests(repaired_turns(turns, repairs(turns))).count() == 0
