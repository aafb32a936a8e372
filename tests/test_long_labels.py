"""Near-duplicate labels of any length against comparing all pairs."""

import random

import pytest

from faultline.operators import catalog


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def changed(rng, text, times):
    for _ in range(times):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "z", "中"]) + text[at + rng.randint(0, 1):]
    return text


@pytest.mark.parametrize("k, long", [(1, 12), (2, 12), (2, 3), (3, 20)])
def test_pairs_equal_all_pairs(spark, monkeypatch, k, long):
    monkeypatch.setattr(catalog, "LONG_LABEL", long)
    rng = random.Random(k)
    labels = {"", "a", "ab"}
    for _ in range(12):
        base = "".join(rng.choice("abé ") for _ in range(rng.randint(1, 30)))
        labels |= {base} | {changed(rng, base, rng.randint(1, k + 1)) for _ in range(4)}
    df = spark.createDataFrame([("01", x) for x in labels], "sys_code string, label string")
    found = sorted(tuple(r)[1:] for r in catalog.near_pairs(df, k).collect())
    assert found == sorted((a, b, d) for a in labels for b in labels if a < b and (d := edits(a, b)) <= k)


def test_very_long_labels(spark):
    """Made-up labels of 2,000 characters; the deletion variants of one would be two million."""
    rng = random.Random(2)
    base = "".join(rng.choice("abcdefgh") for _ in range(2000))
    labels = [base, base[:700] + "x" + base[701:], base[1:-1], base[:50] + "yyy" + base[50:], base[::-1]]
    df = spark.createDataFrame([(i, "01", x) for i, x in enumerate(labels)], "id long, sys_code string, busi_desc string")
    found = {frozenset((labels.index(r["label_a"]), labels.index(r["label_b"]))): r["distance"]
             for r in catalog.near_duplicate_labels(df).collect()}
    assert found == {frozenset((0, 1)): 1, frozenset((0, 2)): 2}
