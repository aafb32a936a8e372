"""Removal of repeated word passages against a dictionary of all windows."""

import random
import re

import numpy as np
import pytest

from faultline.llm import passages

DOCS = "doc_id long, text string, doc int, tag string, open int"


def prose(seed, words, vocabulary=3000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def made_up_texts():
    """Copies, shared passages, periodic and poor texts, odd spaces, empty and missing ones."""
    line, long = prose(1, 26), prose(2, 700)
    texts = [long, long, prose(3, 50) + " " + line + " " + prose(4, 50), line, "a " * 90, "b a " * 40 + line,
             None, "", " \n\t ", "one", prose(5, 19), prose(5, 20), prose(5, 21) + " 　 end\x00 é\x1f",
             long[300:1500].replace(" ", "\n\t"), prose(6, 400, 2), prose(7, 400, 3)]
    for i in range(40):
        texts.append(prose(100 + i, i) + f" {line} " + prose(200 + i, 30))
    return texts


def expected(texts, length):
    seen, out = {}, []
    for doc, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            if seen.setdefault(tuple(words[i:i + length]), (doc, i)) != (doc, i):
                gone[i:i + length] = [True] * length
        out.append((doc, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return out


@pytest.mark.parametrize("length, held", [(20, 500_000), (20, 300), (7, 1000)])
def test_repeated_passages(spark, monkeypatch, length, held):
    monkeypatch.setattr(passages, "HELD", held)
    monkeypatch.setattr(passages, "PART", 1000)
    texts = list(enumerate(made_up_texts()))
    texts += [texts[2], (10**9, prose(2, 700)[:900])]
    rows = [(None if i == 10**9 else i, t, 1, "mine", 2) for i, t in texts]
    random.Random(1).shuffle(rows)
    found = passages.without_repeated_passages(spark.createDataFrame(rows, DOCS).repartition(5), length=length)
    rows = sorted((10**9 if r[0] is None else r[0], *r[1:]) for r in found.collect())
    assert rows == sorted(expected(sorted(texts, key=lambda t: t[0]), length))


def test_anchors_depend_on_the_window_alone():
    rng = np.random.default_rng(3)
    for words in (2, 4, 50, 10_000):
        window = rng.integers(words, size=20).astype(np.uint64)
        found = set()
        for _ in range(50):
            before, after = (rng.integers(words, size=rng.integers(0, 60)).astype(np.uint64) for _ in range(2))
            found.add(int(passages.anchors(np.concatenate([before, window, after]), 20)[len(before)]))
        assert len(found) == 1


def test_no_documents(spark):
    assert passages.without_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0
