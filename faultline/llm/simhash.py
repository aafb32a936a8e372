"""Near duplicates by SimHash, compared exactly in tiles.

Every text becomes one 64-bit fingerprint.  Distinct fingerprints are grouped
into cells by the population counts of their four 16-bit quarters: two
fingerprints at most ``radius`` bits apart have counts that differ by at most
``radius`` in total, so all other pairs of cells are skipped.  A cell is cut
into tiles of bounded size, and each remaining pair of tiles is compared in
full with exclusive-or and bit counts.  A pair of tiles reports a spanning
forest of its links, never all pairs of a dense group.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.operators.components import connected_components
from faultline.session import staged

# Fingerprints in a tile; a pair of tiles is compared in one piece of memory.
TILE = 512
# Shingles hashed at a time, so that a very long text needs bounded memory.
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    Words are runs of anything but ASCII white space, A-Z lower-cased; a
    shingle is ``words`` of them joined by blanks (all of them if there are
    fewer), counted as often as it occurs.
    """
    import xxhash

    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    grams = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words \
        else iter([b" ".join(tokens)])
    hashes = map(xxhash.xxh64_intdigest, grams, itertools.repeat(42))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        h = np.fromiter(hashes, np.uint64, min(BLOCK, n - start))
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``doc_id, bits``: one row per row of ``docs``, the bits as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            bits = np.array([fingerprint(t, words) for t in b["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": b["doc_id"], "bits": bits})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits long")


def _quarter_counts(bits: Column) -> list[Column]:
    return [F.bit_count(F.shiftrightunsigned(bits, 16 * i).bitwiseAND(F.lit(0xFFFF)))
            for i in range(4)]


def _neighbour_cells(radius: int) -> list[list[int]]:
    """Differences of quarter counts to compare, one of each opposite pair."""
    steps = itertools.product(range(-radius, radius + 1), repeat=4)
    return [list(s) for s in steps if sum(map(abs, s)) <= radius and s >= (0, 0, 0, 0)]


def _forest(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between fingerprints of two tiles."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    near = np.bitwise_count(a[:, None] ^ b[None, :]) <= radius
    i, j = np.nonzero(near)
    i, j = left[i], right[j]
    keep = i != j
    i, j = i[keep], j[keep]
    root = np.arange(len(nodes))
    while True:  # every node takes the least label it can see, then jumps to that label's label
        before = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        root = root[root]
        if (root == before).all() and (root[i] == root[j]).all():
            break
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked], nodes[root[linked]]


def near_links(bits: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """``a, b``: links that join every two distinct fingerprints at most
    ``radius`` bits apart, directly or through others."""
    cell = F.array(*[c.cast("int") for c in _quarter_counts(F.col("bits"))])
    cells = bits.select("bits", cell.alias("cell"))
    # At most 17^4 cells, whatever the input.
    tiles = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles"))
    packed = (cells.join(F.broadcast(tiles), "cell")
              .groupBy("cell", F.pmod(F.xxhash64("bits"), F.col("tiles")).alias("tile"))
              .agg(F.collect_list("bits").alias("members")))
    steps = F.array(*[F.array(*map(F.lit, s)) for s in _neighbour_cells(radius)])
    left = packed.select(
        F.col("cell").alias("own"), F.col("tile").alias("own_tile"), F.col("members").alias("a"),
        F.explode(steps).alias("step")).select(
        "own", "own_tile", "a", F.zip_with("own", "step", lambda x, y: x + y).alias("cell"))
    pairs = left.join(packed, "cell").where(
        (F.col("own") != F.col("cell")) | (F.col("own_tile") <= F.col("tile"))).select(
        "a", F.col("members").alias("b"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_forest(np.asarray(a).view(np.uint64), np.asarray(b).view(np.uint64), radius)
                     for a, b in zip(batch["a"], batch["b"])]
            for x, y in found:
                if len(x):
                    yield pd.DataFrame({"a": x.view(np.int64), "b": y.view(np.int64)})

    return pairs.mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Texts whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the least id reachable over links.  NULL, empty and
    blank texts have fingerprint 0 and are linked like any other.  Rows with
    a NULL id take part, but never name a component unless all its ids are
    NULL (then ``component_id`` is NULL).  Repeated rows give repeated rows.
    """
    marked = staged(fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = staged(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("bits"), radius), "a", "b").select(
        F.col("node").alias("bits"), "component")
    named = distinct.join(groups, "bits", "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_bits = named.join(least, "component").select("bits", "component_id")
    return marked.join(by_bits, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
