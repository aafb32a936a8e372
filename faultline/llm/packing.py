"""Packing documents into training sequences over the length histogram.

Documents are cut into pieces no longer than a sequence.  The histogram of
piece lengths is then packed instead of the pieces: lengths are placed longest
first, each into the shortest packs it fits into, and equal packs are kept as
one pattern with a count.  Patterns are joined back to the pieces by their
rank among the pieces of their length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.encoding import encoder
from faultline.session import staged

# Pieces of one length are numbered in this many groups, so that a length
# shared by a large part of the corpus is not sorted in one task.
SPREAD = 64


def pack_lengths(histogram: dict[int, int], limit: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with their counts that use up the histogram.

    Shortest pack first: a length goes to the packs with the most room left.
    """
    done: list[tuple[tuple[int, ...], int]] = []
    open_packs: list[tuple[int, tuple[int, ...], int]] = []  # used length, pattern, count
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        filled = []
        while left and open_packs and open_packs[0][0] + length <= limit:
            used, pattern, count = heapq.heappop(open_packs)
            taken = min(left, count)
            left -= taken
            if taken < count:
                heapq.heappush(open_packs, (used, pattern, count - taken))
            # A pack with room for one more of this length stays available to it.
            target = open_packs if used + 2 * length <= limit else filled
            (heapq.heappush if target is open_packs else _append)(
                target, (used + length, (*pattern, length), taken))
        if left:
            fit = limit // length
            full, rest = divmod(left, fit)
            for n, count in ((fit, full), (rest, 1)):
                if n and count:
                    filled.append((n * length, (length,) * n, count))
        for pack in filled:
            if pack[0] == limit:
                done.append(pack[1:])
            else:
                heapq.heappush(open_packs, pack)
    return done + [p[1:] for p in open_packs]


def _append(packs: list, pack: tuple) -> None:
    packs.append(pack)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, limit: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ids, cut into pieces of at most ``limit``, as digests."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = encoder(tokenizer)
        for b in batches:
            rows = []
            for doc_id, ids in zip(b["doc_id"], coder.encode_many(b["text"])):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                rows += [(doc_id, at, len(ids[at:at + limit]), zlib.crc32(ids[at:at + limit].tobytes()),
                          len(ids)) for at in range(0, len(ids), limit)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0."""
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(SPREAD)).alias("g")
    grouped = pieces.select("*", group)
    before = Window.partitionBy("length").orderBy("g").rowsBetween(Window.unboundedPreceding, -1)
    counts = grouped.groupBy("length", "g").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select("length", "g", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own = F.row_number().over(Window.partitionBy("length", "g").orderBy("doc_id", "start"))
    return (grouped.withColumn("own", own)
            .join(F.broadcast(offsets), ["length", "g"])  # at most SPREAD rows a length
            .withColumn("rank", F.col("first") + F.col("own") - 1).drop("g", "own", "first"))


def pack(pieces: DataFrame, limit: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to staged pieces no longer than ``limit``."""
    spark = pieces.sparkSession
    # At most ``limit`` rows reach the driver, whatever the corpus.
    histogram = {r["length"]: r["n"] for r in
                 pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows, used, sequence = [], dict.fromkeys(histogram, 0), 0
    for pattern, count in pack_lengths(histogram, limit):
        offset = 0
        for length in pattern:
            rows.append((length, used[length], used[length] + count, sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    slots = spark.createDataFrame(
        rows, "length long, low long, high long, sequence long, offset long")
    at = (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    return _ranked(pieces).join(F.broadcast(slots), "length").where(at).withColumn(
        "sequence_id", F.col("sequence") + F.col("rank") - F.col("low")).drop(
        "rank", "low", "high", "sequence")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, limit: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: which ids of which document lie where in which sequence.

    A NULL or empty text is its end id alone.  Repeated rows are packed as
    often as they occur.  An empty table gives no pieces.
    """
    pieces = staged(token_pieces(docs, tokenizer, end_id, limit, id_col, text_col), "token-pieces")
    return pack(pieces, limit).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
