"""Removing passages of words that repeat earlier text, by recompression.

Recompression shortens a text in rounds.  Each round first gives every run of
equal symbols one name, then every pair of a left and a right symbol; which of
the two a symbol is depends on its name alone.  Names are hashes of what they
stand for, so all Spark tasks give equal runs and pairs the same name without
asking each other, and a passage turns into the same symbols wherever it
stands, but for a few at its edges that depend on the text around it.

* Any window of ``length`` words keeps some symbols that its surroundings cannot
  change.  The least-hashed few in a row are its anchor; equal windows share it.
  Consecutive windows with one anchor form a phrase, one row in Spark.
* Phrases meet by anchor.  An anchor that stands in one phrase only reveals
  no repeat.  Of equal phrases all but the first go.
* Where an anchor stands in different phrases, their windows are verified one by
  one by a 128-bit name of all their words.

Repeats within the texts that a task holds together are settled there, so a
passage shared by a third of all documents reaches another task as a few rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import staged

# Rounds of recompression, and symbols in a row that make an anchor.
ROUNDS = 2
GRAM = 4
# Words handled together; longer texts are read in overlapping parts.
HELD = 500_000
# Bytes whose words are named together.
PART = 1 << 21

BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SEEDS = np.array([0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
SPACES = b" \t\n\v\f\r"

# What is known of a row: to be compared by anchor, window by window, removed, or a note on its anchor.
WHOLE, OPEN, GONE, MIXED = range(4)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _pair(left: np.ndarray, right: np.ndarray, seed: int = 0) -> np.ndarray:
    """The name of ``left`` followed by ``right``."""
    return _mixed(left * np.uint64(BASE) + right + _SEEDS[seed])


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    values = _mixed(np.arange(1, 257, dtype=np.uint64))
    values[list(SPACES)] = 0
    return values


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _parts(data: bytes) -> Iterator[bytes]:
    """Cuts between words, about ``PART`` bytes apart."""
    start = 0
    while start < len(data):
        end = start + PART
        while end < len(data) and data[end] not in SPACES:
            end += 1
        yield data[start:end]
        start = end


def word_names(data: bytes) -> np.ndarray:
    """One 64-bit name per word of some UTF-8 bytes; words end at ASCII white space."""
    found = [np.empty(0, np.uint64)]
    for part in _parts(data):
        codes = np.frombuffer(part, np.uint8)
        value = _byte_values()[codes]
        inside = value != 0
        start = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if len(start):
            bits = len(part).bit_length()
            sums = np.add.reduceat(value * _powers(BASE, bits)[:len(part)], start)
            # Dividing by the power at its start makes a word's name the same everywhere.
            found.append(_mixed(sums * _powers(pow(BASE, -1, 1 << 64), bits)[start]))
    return np.concatenate(found)


def window_names(names: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """The name of every ``length`` symbols in a row, made of pairs of pairs."""
    out, done, size = None, 0, 1
    while length:
        if length & 1:
            rest = names if out is None else _pair(out[:len(names) - done], names[done:], seed)
            out, done = rest, done + size
        length >>= 1
        if length:
            names, size = _pair(names[:-size], names[size:], seed), 2 * size
    return out


def _least_between(values: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The least of ``count`` values from each start on; counts are at least 1."""
    level = np.frexp(count)[1] - 1  # the power of two that fits
    table, out = values, np.empty(len(start), values.dtype)
    for k in range(int(level.max(initial=0)) + 1):
        if k:
            step = 1 << (k - 1)
            table = np.minimum(table[:-step], table[step:])
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(table[start[at]], table[start[at] + count[at] - (1 << k)])
    return out


def _name_runs(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequence with each run of equal symbols as one, and where each symbol went."""
    new = np.concatenate([[True], names[1:] != names[:-1]])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(names)))
    return np.where(size > 1, _pair(names[first], size.astype(np.uint64)), names[first]), np.cumsum(new) - 1


def _name_pairs(names: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequence with each left symbol joined to a right one behind it, and where each went."""
    second = np.concatenate([[False], ~right[:-1] & right[1:]])
    kept = np.flatnonzero(~second)
    paired = np.append(second, False)[kept + 1]
    joined = _pair(names[kept], names[np.minimum(kept + 1, len(names) - 1)])
    return np.where(paired, joined, names[kept]), np.cumsum(~second) - 1


def anchors(names: np.ndarray, length: int) -> np.ndarray:
    """The anchor of every window of ``length`` words; it depends on the window alone.

    Windows without enough settled symbols, such as one word over and over, are
    their own anchor.
    """
    out = window_names(names, length)
    # Symbols [low, high) of each window are the same in any surroundings.
    low = np.arange(len(out))
    high = low + length
    settled = np.ones(len(out), bool)

    def within(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        np.logical_and(settled, start < end, out=settled)
        return np.where(settled, start, 0), np.where(settled, end, 1)

    for _ in range(ROUNDS):
        # The runs at both edges may go on outside the window.
        names, place = _name_runs(names)
        low, high = within(place[low] + 1, place[high - 1])
        # So may a pair whose right symbol comes first, or whose left symbol comes last.
        right = _mixed(names ^ _SEEDS[1]) >> np.uint64(63) == 1
        low, high = within(low + right[low], high - ~right[high - 1])
        names, place = _name_pairs(names, right)
        low, high = place[low], place[high - 1] + 1
    count = high - low - GRAM + 1
    some = np.flatnonzero(settled & (count > 0))
    if len(some):
        out[some] = _least_between(_mixed(window_names(names, GRAM)), low[some], count[some])
    return out


class _Texts:
    """Words of some texts side by side, in the order of their places in the corpus."""

    def __init__(self, texts: list[tuple], length: int):
        texts = sorted(texts, key=lambda t: t[:3])
        # Equal rows are judged once; the verdict holds for all of them.
        texts = [t for i, t in enumerate(texts) if not i or t[:3] != texts[i - 1][:3]]
        self.names = np.concatenate([t[3] for t in texts])
        size = np.array([len(t[3]) for t in texts])
        self.open = np.concatenate([t[4] + first for t, first in zip(texts, np.cumsum(size) - size)])
        text = np.repeat(np.arange(len(texts)), size)
        self.doc, self.tag = (np.array([t[k] for t in texts], np.int64)[text] for k in (0, 1))
        self.at = np.arange(len(text)) + (np.array([t[2] for t in texts]) - np.cumsum(size) + size)[text]
        # Windows that lie inside one text.
        self.inside = np.flatnonzero(text[length - 1:] == text[:len(text) - length + 1])

    def rows(self, windows: np.ndarray, width: np.ndarray | int, state: int, **names: np.ndarray) -> pd.DataFrame:
        marks = {k: v.view(np.int64) for k, v in names.items()}
        return pd.DataFrame({**marks, "doc": self.doc[windows], "tag": self.tag[windows],
                             "at": self.at[windows], "width": width, "state": state})


def _runs(windows: np.ndarray, *same: np.ndarray, most: int = 1 << 30) -> tuple[np.ndarray, np.ndarray]:
    """Start and width of runs of consecutive windows, also alike in ``same``."""
    if not len(windows):
        return windows, windows
    new = np.concatenate([[True], windows[1:] != windows[:-1] + 1])
    for s in same:
        new[1:] |= s[1:] != s[:-1]
    first = np.flatnonzero(new)
    width = np.diff(np.append(first, len(windows)))
    parts = -(-width // most)
    inner = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * most
    return windows[np.repeat(first, parts) + inner], np.minimum(np.repeat(width, parts) - inner, most)


def _later(values: np.ndarray) -> np.ndarray:
    """Which values also stand further left."""
    order = np.argsort(values, kind="stable")
    out = np.zeros(len(values), bool)
    out[order[1:]] = values[order][1:] == values[order][:-1]
    return out


def _phrases(texts: list[tuple], length: int) -> pd.DataFrame:
    """``anchor, mark, doc, tag, at, width, state`` of the texts a task holds together."""
    t = _Texts(texts, length)
    if not len(t.inside):
        return pd.DataFrame()
    whole = window_names(t.names, length)
    later = _later(whole[t.inside])
    gone, left = t.inside[later], t.inside[~later]
    anchor = anchors(t.names, length)
    start, width = _runs(left, anchor[left], t.doc[left], t.tag[left], most=length)
    key = anchor[start]
    mark = _pair(_pair(whole[start], whole[start + width - 1]), width.astype(np.uint64))
    # Phrases left here differ; where they share an anchor, their windows must be compared.
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    shared = np.zeros(len(key), bool)
    shared[order[1:]] = same
    note = order[np.flatnonzero(~shared[order] & np.append(same, False))]
    shared[order[:-1]] |= same
    noted = t.rows(start[note], 0, MIXED, anchor=key[note], mark=mark[note])
    alone = t.rows(start[~shared], width[~shared], WHOLE, anchor=key[~shared], mark=mark[~shared])
    # These two need not meet others; their marks spread them over all tasks.
    opened = t.rows(start[shared], width[shared], OPEN, anchor=mark[shared], mark=mark[shared])
    gone, width = _runs(gone, t.doc[gone], t.tag[gone])
    spread = _pair(whole[gone], t.doc[gone].view(np.uint64) + t.at[gone].astype(np.uint64))
    return pd.concat([noted, alone, opened, t.rows(gone, width, GONE, anchor=spread, mark=spread)])


def _held(batches: Iterable[pd.DataFrame], length: int) -> Iterator[list[tuple]]:
    """Texts as ``(doc, tag, start, names, open windows)``, some words at a time; long ones in parts."""
    held: list[tuple] = []
    size = 0
    for b in batches:
        opened = zip(b["at"], b["width"]) if "at" in b else [((), ())] * len(b)
        for doc, tag, text, (at, width) in zip(b["doc"], b["tag"], b["text"], opened):
            names = word_names((text or "").encode("utf-8", "surrogatepass"))
            at, width = np.asarray(at, np.int64), np.asarray(width, np.int64)
            windows = np.arange(width.sum()) + np.repeat(at - np.cumsum(width) + width, width)
            for start in range(0, max(0, len(names) - length + 1), HELD):
                part = names[start:start + HELD + length - 1]
                here = windows[(windows >= start) & (windows < start + HELD)] - start
                held.append((doc, tag, start, part, here))
                size += len(part)
                if size > HELD:
                    yield held
                    held, size = [], 0
    if held:
        yield held


_PLACE = "doc long, tag long, at long, width long, state int"


def _repeated_phrases(texts: DataFrame, length: int) -> DataFrame:
    """``doc, tag, at, width, state`` of windows to remove (``GONE``) or to compare (``OPEN``)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for held in _held(batches, length):
            yield _phrases(held, length)

    rows = texts.mapInPandas(run, f"anchor long, mark long, {_PLACE}")
    family = Window.partitionBy("anchor")
    copies = Window.partitionBy("anchor", "mark", "state").orderBy("doc", "tag", "at")
    met = F.col("state") == WHOLE
    judged = rows.withColumn(
        "mixed", (F.min("mark").over(family) != F.max("mark").over(family)) | (F.max("state").over(family) == MIXED)
    ).withColumn("copy", F.rank().over(copies))
    state = F.when(met & (F.col("copy") > 1), GONE).when(met & F.col("mixed"), OPEN).otherwise(F.col("state"))
    return judged.where((F.col("state") != MIXED) & (~met | F.col("mixed") | (F.col("copy") > 1))).select(
        "doc", "tag", "at", "width", state.alias("state"))


def _repeated_windows(texts: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    """``doc, tag, at, width``: windows of open phrases that also start earlier."""
    wanted = phrases.groupBy("doc", "tag").agg(F.collect_list(F.struct("at", "width")).alias("open"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for held in _held(batches, length):
            t = _Texts(held, length)
            open_ = np.sort(t.open)
            names = [window_names(t.names, length, seed)[open_] for seed in (0, 1)]
            later = _later(names[0])
            gone, width = _runs(open_[later], t.doc[open_[later]], t.tag[open_[later]])
            alone = t.rows(open_[~later], 1, WHOLE, a=names[0][~later], b=names[1][~later])
            spread = t.at[gone].astype(np.uint64)
            yield pd.concat([alone, t.rows(gone, width, GONE, a=spread, b=spread)])

    found = texts.join(wanted, ["doc", "tag"]).select("doc", "tag", "text", "open.at", "open.width").mapInPandas(run, f"a long, b long, {_PLACE}")
    copies = Window.partitionBy("a", "b", "state").orderBy("doc", "tag", "at")
    return found.withColumn("copy", F.rank().over(copies)).where(
        (F.col("state") == GONE) | (F.col("copy") > 1)).select("doc", "tag", "at", "width")


def _cut(text: str | None, runs, length: int) -> tuple[int, int, str]:
    """Number of words, how many go, and the others joined by blanks."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if runs is None or not len(runs):
        return len(words), 0, b" ".join(words).decode("utf-8", "surrogatepass")
    edge = np.zeros(len(words) + 1, np.int64)
    at, width = (np.array([r[k] for r in runs], np.int64) for k in ("at", "width"))
    np.add.at(edge, at, 1)
    np.add.at(edge, at + width + length - 1, -1)
    kept = np.cumsum(edge[:-1]) == 0
    return len(words), int((~kept).sum()), b" ".join(compress(words, kept)).decode("utf-8", "surrogatepass")


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              length: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs``.

    A word (text between ASCII white space) goes if it lies in ``length``
    consecutive words of its document that also start earlier: in one with a
    smaller id, or further up in the same one.  Windows are judged on the
    input.  ``kept`` is the other words, joined by single blanks.

    NULL texts have no words; documents with a NULL id come after all others.
    Different texts under one id are taken in a fixed order, one after another;
    exact repeats of a row are treated alike.
    """
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("doc")
    texts = docs.select(doc, F.xxhash64(text_col).alias("tag"), F.col(text_col).alias("text"))
    judged = staged(_repeated_phrases(texts, length), "phrases")
    windows = _repeated_windows(texts, judged.where(F.col("state") == OPEN), length)
    removed = judged.where(F.col("state") == GONE).select("doc", "tag", "at", "width").unionByName(windows)
    runs = removed.groupBy("doc", "tag").agg(F.collect_set(F.struct("at", "width")).alias("runs"))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t, r, length) for t, r in zip(text, runs)], columns=["n_words", "n_removed", "kept"])

    done = texts.join(runs, ["doc", "tag"], "left").withColumn("cut", cut("text", "runs"))
    return done.select(F.when(F.col("doc") != 2**63 - 1, F.col("doc")).alias("doc_id"), "cut.*")
