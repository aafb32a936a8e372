"""Aligning the tokens of two tokenizers over the same texts.

Both cut a text's bytes into tokens.  Tokens that overlap, directly or through
others, form a group; a group ends where a token of each tokenizer ends.

Groups are found by pointer jumping.  Every token points to the token farthest
right that it overlaps, and the last token of a group to itself.  Replacing
each pointer by the pointer of its target doubles the way it reaches, so after
a few rounds all tokens of a group point to its last one, which labels it.
All texts of a batch are jumped through at once.

How often two ids overlap in the whole corpus tells which of them mean the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.encoding import CachedEncoder, byte_characters, join_ranges
from faultline.session import staged

BLANK = "▁"
# Characters aligned together, and overlaps counted together.
GROUP = 1_000_000
TALLY = 4_000_000
# Most id pairs whose corpus-wide counts are sent to every task: 12 bytes each.
KNOWN_PAIRS = 4_000_000


class Side:
    """One tokenizer: ids of texts, the bytes of each id and how ids are stored."""

    def __init__(self, spelled: list[bytes]):
        self.size = np.fromiter(map(len, spelled), np.int64, len(spelled))
        self.start = np.cumsum(self.size) - self.size
        self.pool = np.frombuffer(b"".join(spelled), np.uint8)
        self.dtype = np.dtype("<u2" if len(spelled) <= 1 << 16 else "<u4")

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        raise NotImplementedError

    def spell(self, ids: np.ndarray) -> bytes:
        return join_ranges(self.pool, self.start[ids], self.size[ids]).tobytes()


class ByteLevelSide(Side):
    """A byte-level ``tokenizers`` file, given each text behind one blank."""

    def __init__(self, path: str):
        self.encoder = CachedEncoder(path)
        # Special tokens written out in a text are ordinary text.
        self.encoder.tokenizer.encode_special_tokens = True
        self.encoder.special = []
        byte = {c: b for b, c in byte_characters().items()}
        tokens = map(self.encoder.tokenizer.id_to_token, range(self.encoder.tokenizer.get_vocab_size()))
        super().__init__([bytes(byte[c] for c in t) if t and all(c in byte for c in t) else (t or "").encode()
                          for t in tokens])

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        return self.encoder.encode_many(" " + t for t in texts)


class PieceSide(Side):
    """A ``sentencepiece`` model, which puts the blank before a text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        super().__init__([bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                          else model.id_to_piece(i).replace(BLANK, " ").encode()
                          for i in range(model.get_piece_size())])

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for t in texts:
            yield np.array(self.model.encode(t, num_threads=1), np.uint32)


@lru_cache(maxsize=4)
def side(path: str) -> Side:
    return PieceSide(path) if path.endswith(".model") else ByteLevelSide(path)


class Alignment(NamedTuple):
    """Tokens of some texts in a row: where they end, and their groups, from 0."""

    a_group: np.ndarray
    b_group: np.ndarray
    # Positions in a and b of all overlapping tokens, in order.
    a_link: np.ndarray
    b_link: np.ndarray


def links_between(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a and b of all overlapping tokens, from what each token of a overlaps."""
    count = last - first + 1
    a = np.repeat(np.arange(len(count)), count)
    return a, np.arange(len(a)) - (np.cumsum(count) - count - first)[a]


def overlaps(a_size: np.ndarray, b_size: np.ndarray) -> tuple[np.ndarray, ...]:
    """``first, last, ends``: tokens of b that each token of a overlaps; does the last end with it?

    Both sides cut the same bytes into tokens of at least one byte.
    """
    a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
    last = np.searchsorted(b_end, a_end)
    ends = b_end[last] == a_end
    first = np.concatenate([[0], (last + ends)[:-1]]) if len(last) else last
    return first, last, ends


def align(a_size: np.ndarray, b_size: np.ndarray) -> Alignment:
    """Groups and overlaps of tokens with these lengths in bytes."""
    first, last, ends = overlaps(a_size, b_size)
    n, m = len(a_size), len(b_size)
    target = np.empty(n + m, np.int64)
    target[:n] = np.where(ends, np.arange(n), n + last)
    # Of the tokens of a that a token of b overlaps, the farthest right starts last.
    reached = np.searchsorted(first, np.arange(m), "right") - 1
    target[n:] = reached
    while True:
        further = target[target]
        if np.array_equal(further, target):
            break
        target = further
    number = np.cumsum(ends) - 1
    return Alignment(number[target[:n]], number[target[n:]], *links_between(first, last))


class Shown:
    """Writes groups as ``a1,a2|b1;a3|b2``, ids in decimal."""

    def __init__(self, a_ids: int, b_ids: int):
        self.a = np.array([f"{i}{mark}" for mark in ",|" for i in range(a_ids)], object)
        self.b = np.array([f"{i}{mark}" for mark in ",;" for i in range(b_ids)], object)

    @staticmethod
    def _last(group: np.ndarray) -> np.ndarray:
        return np.append(group[1:] != group[:-1], True)

    def write(self, a: np.ndarray, b: np.ndarray, found: Alignment) -> np.ndarray:
        """One string per token, in reading order."""
        b_until = np.cumsum(np.bincount(found.b_group))
        a_until = np.cumsum(np.bincount(found.a_group))
        b_before = b_until - np.bincount(found.b_group)
        out = np.empty(len(a) + len(b), object)
        out[np.arange(len(a)) + b_before[found.a_group]] = self.a[a + self._last(found.a_group) * (len(self.a) // 2)]
        out[np.arange(len(b)) + a_until[found.b_group]] = self.b[b + self._last(found.b_group) * (len(self.b) // 2)]
        return out


@lru_cache(maxsize=1)
def _shown(a_ids: int, b_ids: int) -> Shown:
    return Shown(a_ids, b_ids)


def _groups_of_texts(texts: Iterable[str | None]) -> Iterator[list[str]]:
    held: list[str] = []
    size = 0
    for t in texts:
        held.append(t or "")
        size += len(held[-1])
        if size > GROUP:
            yield held
            held, size = [], 0
    if held:
        yield held


def _joined(ids: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *ids])


def _encoded(texts: list[str], a: Side, b: Side) -> list[list[np.ndarray]]:
    """Ids by both, none for texts whose bytes either does not give back."""
    data = [(" " + t).encode() if t else b"" for t in texts]
    whole = [True] * len(texts)
    both = []
    for s in (a, b):
        ids = [x.astype(np.int64) if t else np.empty(0, np.int64) for t, x in zip(texts, s.encode(texts))]
        if s.spell(_joined(ids)) != b"".join(data):
            whole = [ok and s.spell(x) == d for ok, x, d in zip(whole, ids, data)]
        both.append(ids)
    return [[x if ok else x[:0] for ok, x in zip(whole, ids)] for ids in both]


def aligned(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text",
            digest: bool = False) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, a_ids, b_ids, pair, times`` per row.

    ``groups`` lists the ids that belong together, as ``a1,a2|b1;a3|b2,b3``,
    or with ``digest`` is the SHA-256 of that.  ``n_links`` counts overlapping
    tokens.  Ids are stored as little-endian unsigned integers of 16 bits, or
    32 for larger vocabularies.  NULL and empty texts, and texts that either
    tokenizer does not give back byte for byte, have no tokens and empty
    groups.  Repeated rows are treated alike.

    Now and then a row also carries how often each pair of ids (``pair`` =
    a * size of b + b) overlapped in it and the rows before it: see ``pair_counts``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = side(a_path), side(b_path)
        shown = _shown(len(a.size), len(b.size))
        tally: list[np.ndarray] = []
        waiting = None
        for frame in batches:
            at = 0
            for texts in _groups_of_texts(frame["text"]):
                if waiting is not None:
                    yield waiting
                a_ids, b_ids = _encoded(texts, a, b)
                a_all, b_all = _joined(a_ids), _joined(b_ids)
                found = align(a.size[a_all], b.size[b_all])
                tally.append(a_all[found.a_link] * len(b.size) + b_all[found.b_link])
                n_a, n_b = (np.fromiter(map(len, x), np.int64, len(texts)) for x in (a_ids, b_ids))
                last = np.cumsum(n_a)
                groups = np.diff(np.append(0, found.a_group + 1)[last], prepend=0)
                words = shown.write(a_all, b_all, found)
                ends = np.cumsum(n_a + n_b)
                written = ["".join(words[e - n:e].tolist())[:-1] for e, n in zip(ends, n_a + n_b)]
                if digest:
                    written = [w and sha256(w.encode()).hexdigest() for w in written]
                waiting = pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[at:at + len(texts)].to_numpy(), "n_a": n_a, "n_b": n_b,
                    "n_groups": groups, "n_links": n_a + n_b - groups, "groups": written,
                    "a_ids": [x.astype(a.dtype).tobytes() for x in a_ids],
                    "b_ids": [x.astype(b.dtype).tobytes() for x in b_ids], "pair": None, "times": None})
                at += len(texts)
                if sum(map(len, tally)) > TALLY:
                    _carry(waiting, tally)
        if waiting is not None:
            if tally:  # else the last rows carry their counts already
                _carry(waiting, tally)
            yield waiting

    rows = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    found = rows.mapInPandas(run, "doc_id string, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                  "a_ids binary, b_ids binary, pair array<long>, times array<long>")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))


def _carry(rows: pd.DataFrame, tally: list[np.ndarray]) -> None:
    """Put the counts of all pairs so far into the last of ``rows``."""
    pair, times = np.unique(_joined(tally), return_counts=True)
    tally.clear()
    for name, values in (("pair", pair), ("times", times)):
        rows[name] = pd.Series([None] * (len(rows) - 1) + [values], index=rows.index, dtype=object)


def pair_counts(tokens: DataFrame, b_path: str) -> DataFrame:
    """``pair, links, best``: overlaps of each pair of ids in the corpus.

    ``best`` tells whether no other id of a overlaps this id of b more often.
    """
    pairs = tokens.where("pair is not null").select(F.explode(F.arrays_zip("pair", "times")).alias("x"))
    counts = staged(pairs.groupBy("x.pair").agg(F.sum("x.times").alias("links")), "pair-counts")
    b_id = F.col("pair") % len(side(b_path).size)
    most = counts.groupBy(b_id.alias("b_id")).agg(F.max("links").alias("most"))
    return counts.withColumn("b_id", b_id).join(most, "b_id").select(
        "pair", "links", (F.col("links") == F.col("most")).alias("best"))


def with_pair_counts(tokens: DataFrame, a_path: str, b_path: str, most: int = KNOWN_PAIRS) -> DataFrame:
    """The rows of ``aligned`` with ``n_best`` and ``count_sum`` instead of ids.

    ``count_sum`` adds up, over a row's links, how often their ids overlap in
    the corpus; ``n_best`` counts links whose id of a is the likeliest for
    their id of b.  ``tokens`` is read twice, so pass a stored table.

    At most ``most`` frequent pairs are sent to every task.  If there are more,
    the others, which have few links each, meet their counts in a join.
    """
    counts = staged(pair_counts(tokens, b_path), "judged-pairs")
    size = counts.agg(F.count(F.lit(1)).alias("pairs"), F.sum("links").alias("links")).first()
    least = size["links"] // most + 1 if size["pairs"] > most else 0
    frequent = counts.where(F.col("links") >= least).toPandas().sort_values("pair")
    widest = np.min_scalar_type(len(side(a_path).size) * len(side(b_path).size))
    signed = frequent["links"].to_numpy(np.int64) * np.where(frequent["best"], -1, 1)  # best ones below zero
    table = tokens.sparkSession.sparkContext.broadcast((frequent["pair"].to_numpy(widest), signed))
    shown = [c for c in tokens.columns if c not in ("a_ids", "b_ids", "pair", "times")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = side(a_path), side(b_path)
        pairs, links = table.value
        for frame in batches:
            for part in _parts(frame):
                a_ids, b_ids = (np.frombuffer(b"".join(part[c]), s.dtype) for c, s in (("a_ids", a), ("b_ids", b)))
                a_at, b_at = links_between(*overlaps(a.size[a_ids], b.size[b_ids])[:2])
                pair = a_ids[a_at].astype(pairs.dtype) * pairs.dtype.type(len(b.size)) + b_ids[b_at]
                at = np.searchsorted(pairs, pair)
                at[at == len(pairs)] = 0
                known = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
                value = np.zeros(len(pair), np.int64)
                value[known] = links[at[known]]
                ends = np.cumsum(part["n_links"].to_numpy())
                n_best, count_sum = (np.diff(np.append(0, np.cumsum(x))[np.append(0, ends)])
                                     for x in (value < 0, np.abs(value)))
                rare = [None] * len(part) if known.all() else [
                    p[~k].astype(np.int64) for p, k in zip(np.split(pair, ends[:-1]), np.split(known, ends[:-1]))]
                yield part[shown].assign(n_best=n_best, count_sum=count_sum, rare=rare)

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name in shown]
    # Ids pass through Python as text: a NULL among numbers would round them.
    text_id = F.col("doc_id").cast("string").alias("doc_id")
    found = tokens.select(text_id, *shown[1:], "a_ids", "b_ids").mapInPandas(
        run, ", ".join(["doc_id string", *kinds[1:], "n_best long, count_sum long, rare array<long>"])).withColumn(
        "doc_id", F.col("doc_id").cast(tokens.schema["doc_id"].dataType))
    if not least:
        return found.drop("rare")
    rows = staged(found.withColumn("row", F.monotonically_increasing_id()), "frequent-pairs")
    rare = rows.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(
        F.count(F.lit(1)).alias("n")).join(counts.where(F.col("links") < least), "pair")
    more = rare.groupBy("row").agg(F.sum(F.col("n") * F.col("best").cast("long")).alias("more_best"),
                                   F.sum(F.col("n") * F.col("links")).alias("more_links"))
    total = {"n_best": "more_best", "count_sum": "more_links"}
    return rows.join(more, "row", "left").select(
        *shown, *[(F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in total.items()])


def _parts(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows of a frame in parts of a bounded number of links or single rows."""
    part = np.cumsum(frame["n_links"].to_numpy()) // GROUP
    for _, rows in frame.groupby(part, sort=False):
        yield rows
