"""Removing passages that repeat earlier text, by prefix-free parsing.

A rolling hash over every text triggers at content-defined places and cuts the
text into phrases: all starts of ``length``-byte strings whose least hash is
the same belong to one phrase.  Equal strings therefore always fall into
phrases with an equal trigger, wherever they stand.

* The *parse* is one row per phrase: trigger, fingerprint of the phrase with
  the text that its strings run on into, and position.  Sorted by trigger and
  fingerprint it is the corpus order of phrases.  Every phrase equal to an
  earlier one is removed whole; in repetitive text that settles nearly all.
* The *dictionary* holds what is left to decide: the first copy of each phrase
  whose trigger also occurs in a different phrase.  A suffix array over these
  few texts puts equal strings side by side, and all but the earliest go.
* Triggers with too many strings for one suffix array, such as a common line
  in ever different text, are dealt out by the digest of each string instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import staged

# Bytes hashed at a time; longer texts are parsed in overlapping parts.
PART = 1 << 20
# Phrases compared before they leave a task.
HELD = 300_000
# Strings of one trigger, and about the strings in one suffix array.
CHUNK = 200_000
WIDTH_BITS = 8


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of joined strings from those of their halves."""
    return left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(29)))


def _powers(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Hashes of all strings of 1, 2, 4, ... bytes up to ``length``."""
    byte = np.arange(256, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(0xA0761D6478BD642F)
    out, n = [byte[data]], 1
    while 2 * n <= length:
        out.append(_join(out[-1][:-n], out[-1][n:]))
        n *= 2
    return out


def _hashes(powers: list[np.ndarray], length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes."""
    out, done = None, 0
    for i in reversed(range(len(powers))):
        if length >> i & 1:
            next_part = powers[i][done:]
            out = next_part if out is None else _join(out[:len(next_part)], next_part)
            done += 1 << i
    return out ^ (out >> np.uint64(32))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    n = 1
    while 2 * n <= width:
        values = np.minimum(values[:-n], values[n:])
        n *= 2
    rest = width - n
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def phrases(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``trigger, fingerprint, start, width, cyclic`` of the phrases of one byte string.

    A phrase stands for the ``width`` strings of ``length`` bytes that start
    at ``start`` and after it.  Only ``cyclic`` ones can hold two equal strings.
    """
    if len(data) < length:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2 + (np.empty(0, bool),)
    gram = max(1, length // 2)  # bytes that the trigger looks at
    most = length - gram + 1
    powers = _powers(data, length)
    whole = _hashes(powers, length)
    grams = _hashes(powers, gram)
    least = _sliding_least(grams, most)
    cut = np.flatnonzero(least[1:] != least[:-1]) + 1
    start = np.concatenate([[0], cut])
    width = np.diff(np.append(start, len(whole)))
    if width.max() > most:  # periodic text: keep a phrase's first and last string overlapping
        parts = -(-width // most)
        inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start, end = np.repeat(start, parts) + inner * most, np.repeat(start + width, parts)
        width = np.minimum(most, end - start)
    mark = _join(_join(whole[start], whole[start + width - 1]), width.astype(np.uint64))
    # Two equal strings in a phrase make the text from its last string on periodic.
    last = start + width - 1
    cyclic = np.zeros(len(start), bool)
    for step in range(1, length - gram + 1):
        cyclic |= grams[last] == grams[last + step]
    return least[start], mark, start, width, cyclic


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _parse(docs: DataFrame, length: int) -> DataFrame:
    """``trigger, mark, doc, tag, at``: the parse, ``at`` being start and width in one.

    Phrases repeated among those held together are settled at once and keep no
    trigger in common, so a group of copies reaches a later task as a few rows.
    """

    def settle(rows: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        trigger, mark, doc, tag, at, cyclic = map(np.concatenate, zip(*rows))
        order = np.lexsort((at, doc, mark, trigger))
        t, m, d, a = trigger[order], mark[order], doc[order], at[order]
        same = (t[1:] == t[:-1]) & (m[1:] == m[:-1])
        group = np.concatenate([[0], np.cumsum(~same)])
        first = np.flatnonzero(np.concatenate([[True], ~same]))[group]
        later = (d != d[first]) | (a != a[first])
        gone = np.zeros(len(order), bool)
        gone[order[later]] = True
        trigger[gone] = _join(mark[gone], doc[gone].astype(np.uint64) + at[gone].astype(np.uint64))
        return pd.DataFrame({"trigger": trigger.view(np.int64), "mark": mark.view(np.int64),
                             "doc": doc, "tag": tag, "at": at, "cyclic": cyclic, "gone": gone})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows: list[tuple[np.ndarray, ...]] = []
            held = 0
            for doc, tag, text in zip(b["doc"], b["tag"], b["text"]):
                data = np.frombuffer(_encoded(text), np.uint8)
                for part in range(0, max(1, len(data) - length + 1), PART):
                    trigger, mark, start, width, cyclic = phrases(
                        data[part:part + PART + length - 1], length)
                    if len(start):
                        n = len(start)
                        held += n
                        rows.append((trigger, mark, np.full(n, doc), np.full(n, tag),
                                     (start + part) << WIDTH_BITS | width, cyclic))
                    if held > HELD:
                        yield settle(rows)
                        rows, held = [], 0
            if rows:
                yield settle(rows)

    return docs.mapInPandas(run, "trigger long, mark long, doc long, tag long, at long, "
                                 "cyclic boolean, gone boolean")


def _judged(parse: DataFrame) -> DataFrame:
    """Phrases to remove (``gone``) and first copies left to compare."""
    copies = Window.partitionBy("trigger", "mark").orderBy("doc", "at")
    family = Window.partitionBy("trigger")
    ranked = parse.withColumn("copy", F.rank().over(copies)).withColumn(
        "mixed", F.min("mark").over(family) != F.max("mark").over(family))
    gone = F.col("gone") | (F.col("copy") > 1)
    return ranked.where(gone | F.col("mixed") | F.col("cyclic")).select("trigger", "doc", "tag", "at", gone.alias("gone"))


def _suffix_repeats(texts: list[bytes], doc: np.ndarray, at: np.ndarray, length: int):
    """Which strings of the dictionary have an earlier equal: (entry, offset) pairs."""
    start, width = at >> WIDTH_BITS, at & ((1 << WIDTH_BITS) - 1)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    entry = np.repeat(np.arange(len(texts)), width)
    offset = np.arange(len(entry)) - np.repeat(np.cumsum(width) - width, width)
    suffix = (np.cumsum(sizes) - sizes)[entry] + offset
    strings = np.ascontiguousarray(
        np.lib.stride_tricks.sliding_window_view(data, length)[suffix]).view(f"S{length}").ravel()
    place = np.lexsort((start[entry] + offset, doc[entry]))
    order = place[np.argsort(strings[place], kind="stable")]
    same = strings[order][1:] == strings[order][:-1]
    first = np.flatnonzero(np.concatenate([[True], ~same]))[np.concatenate([[0], np.cumsum(~same)])]
    position = start[entry] + offset
    a, b = order, order[first]
    later = a[(doc[entry[a]] != doc[entry[b]]) | (position[a] != position[b])]
    return entry[later], position[later]


def _dictionary(docs: DataFrame, open_phrases: DataFrame, length: int) -> DataFrame:
    """``trigger, doc, tag, at, phrase``: texts of the phrases left to compare."""
    wanted = open_phrases.groupBy("doc", "tag").agg(F.collect_list(F.struct("trigger", "at")).alias("open"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc, tag, text, found in zip(b["doc"], b["tag"], b["text"], b["open"]):
                data = _encoded(text)
                for x in found:
                    start, width = x["at"] >> WIDTH_BITS, x["at"] & ((1 << WIDTH_BITS) - 1)
                    rows.append((x["trigger"], doc, tag, x["at"], data[start:start + width + length - 1]))
            yield pd.DataFrame(rows, columns=["trigger", "doc", "tag", "at", "phrase"])

    return docs.join(wanted, ["doc", "tag"]).mapInPandas(
        cut, "trigger long, doc long, tag long, at long, phrase binary")


def _repeats_between(dictionary: DataFrame, length: int) -> DataFrame:
    """``doc, tag, at``: runs of strings that equal an earlier one in another phrase."""

    def flush(rows: pd.DataFrame) -> pd.DataFrame:
        doc, tag, at = (rows[c].to_numpy() for c in ("doc", "tag", "at"))
        entry, position = _suffix_repeats([bytes(p) for p in rows["phrase"]], doc, at, length)
        order = np.lexsort((position, entry))
        entry, position = entry[order], position[order]
        new = np.concatenate([[True], (entry[1:] != entry[:-1]) | (position[1:] != position[:-1] + 1)]) \
            if len(entry) else np.empty(0, bool)
        begin = np.flatnonzero(new)
        width = np.diff(np.append(begin, len(entry)))
        return pd.DataFrame({"doc": doc[entry[begin]], "tag": tag[entry[begin]],
                             "at": position[begin] << WIDTH_BITS | width})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for b in batches:
            held.append(b)
            size += int((b["at"] & ((1 << WIDTH_BITS) - 1)).sum())
            if size > CHUNK:  # all but the last trigger are complete
                rows = pd.concat(held, ignore_index=True)
                last = rows["trigger"].ne(rows["trigger"].iloc[-1])
                if last.any():
                    yield flush(rows[last])
                rest = rows[~last]
                held, size = [rest], 0
        if held and sum(map(len, held)):
            yield flush(pd.concat(held, ignore_index=True))

    return dictionary.repartition("trigger").sortWithinPartitions("trigger").mapInPandas(
        run, "doc long, tag long, at long")


def _crowded(open_phrases: DataFrame, most: int) -> DataFrame:
    """Triggers with more than ``most`` strings left to compare."""
    width = F.col("at").bitwiseAND((1 << WIDTH_BITS) - 1)
    return open_phrases.groupBy("trigger").agg(F.sum(width).alias("n")).where(F.col("n") > most).select("trigger")


def _repeats_by_digest(dictionary: DataFrame, length: int) -> DataFrame:
    """As ``_repeats_between``, but strings meet by their 128-bit digest, not by trigger."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for i in range(0, len(b), 1000):
                rows = b.iloc[i:i + 1000]
                at = rows["at"].to_numpy()
                width = at & ((1 << WIDTH_BITS) - 1)
                offset = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
                found = b"".join(blake2b(p[k:k + length], digest_size=16).digest()
                                 for p, n in zip(map(bytes, rows["phrase"]), width) for k in range(n))
                pair = np.frombuffer(found, np.int64).reshape(-1, 2)
                yield pd.DataFrame({"a": pair[:, 0], "b": pair[:, 1],
                                    "doc": np.repeat(rows["doc"].to_numpy(), width),
                                    "tag": np.repeat(rows["tag"].to_numpy(), width),
                                    "start": np.repeat(at >> WIDTH_BITS, width) + offset})

    strings = staged(dictionary.mapInPandas(digests, "a long, b long, doc long, tag long, start long"), "strings")
    place = F.struct("doc", "start")
    first = staged(strings.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where("first != last").drop("last"), "first-strings")
    return strings.join(first, ["a", "b"]).where(place != F.col("first")).select(
        "doc", "tag", F.shiftleft("start", WIDTH_BITS).bitwiseOR(F.lit(1)).alias("at"))


def _kept(data: bytes, runs, length: int) -> tuple[bytes, int, int]:
    """Bytes left after removing runs of strings; bytes removed; removed spans."""
    if runs is None or not len(runs):
        return data, 0, 0
    at = np.sort(np.asarray(runs, np.int64))
    start = at >> WIDTH_BITS
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + (at & ((1 << WIDTH_BITS) - 1)) + length - 1, -1)
    gone = np.cumsum(edge[:-1]) > 0
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), spans


def _order_key(doc_id: str) -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = 100, carry: tuple[str, ...] = (), as_text: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    A byte goes if it lies in a ``length``-byte string (UTF-8; at most 255
    bytes long) that also starts earlier: in a document with a smaller id, or
    further up in the same one.  Strings never cross documents and are judged
    on the input.  ``kept`` is what remains, as bytes, or with ``as_text`` as a
    string without the parts of characters that a cut left.  NULL texts count
    as empty; NULL ids come after all others.  Different texts under one id count
    as one document's; exact repeats of a row are treated alike.  Columns
    named in ``carry`` come along in a struct ``row``.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.lit(None).cast("void")
    keyed = docs.select(_order_key(id_col).alias("doc"), F.col(text_col).alias("text"), row.alias("row"))
    # Only where ids repeat do their texts need telling apart.
    repeated = keyed.groupBy("doc").agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(1).count()
    tag = F.xxhash64("text") if repeated else F.lit(0).cast("long")
    keyed = keyed.select("doc", tag.alias("tag"), "text", "row")
    texts = keyed.drop("row")
    judged = staged(_judged(_parse(texts, length)), "phrases")
    left = judged.where("not gone")
    crowded = staged(_crowded(left, CHUNK), "crowded-triggers")
    between = _repeats_between(
        _dictionary(texts, left.join(crowded, "trigger", "left_anti"), length), length)
    if crowded.limit(1).count():
        between = between.unionByName(_repeats_by_digest(
            _dictionary(texts, left.join(crowded, "trigger", "left_semi"), length), length))
    removed = judged.where("gone").select("doc", "tag", "at").unionByName(between).groupBy(
        "doc", "tag").agg(F.collect_list("at").alias("runs"))

    @F.pandas_udf(f"n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}")
    def cut(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
        data = [_encoded(t) for t in text]
        kept = [_kept(d, r, length) for d, r in zip(data, runs)]
        out = pd.DataFrame(kept, columns=["kept", "n_removed", "n_spans"])
        if as_text:
            out["kept"] = [k.decode("utf-8", "ignore") for k in out["kept"]]
        return out.assign(n_bytes=list(map(len, data)))[["n_bytes", "n_removed", "n_spans", "kept"]]

    done = keyed.join(removed, ["doc", "tag"], "left").withColumn("cut", cut("text", "runs"))
    return done.select(F.when(F.col("doc") != 2**63 - 1, F.col("doc")).alias("doc_id"), "cut.*",
                       *(["row"] if carry else []))
