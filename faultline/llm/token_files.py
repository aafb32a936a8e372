"""Token ids stored in ORC, in document order.

Documents are dealt to files by ranges of their id and sorted inside each
file, so the files in order hold the corpus in order.  Ids are a list of
integers (run-length encoded by ORC); every file has row indexes and a Bloom
filter on ``doc_id``, so readers take stripes in parallel and a look-up of a
few documents skips the stripes without them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm.encoding import encoder

# Rows encoded and handed on together: few, since each holds all ids of a text.
ROWS = 1000

ORC_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ``path``.

    Columns: ``doc_id``, ``part`` (files in corpus order), ``start`` (ids in
    the file before the document), ``n_tokens`` and ``ids``.  A NULL or empty
    text holds the end id alone; rows with a NULL id come first; rows that
    share an id stay neighbours, ordered by their text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, start = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32)
        for b in (b.slice(i, ROWS) for b in batches for i in range(0, len(b), ROWS)):
            ids = list(coder.encode_many(b["text"].to_pylist()))
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) + 1
            ends = np.cumsum(sizes)
            joined = np.concatenate([x for i in ids for x in (i, end)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": b["doc_id"], "part": np.full(len(b), part, np.int32),
                "start": start + ends - sizes, "n_tokens": sizes,
                "ids": pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), joined)})
            start += int(ends[-1])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, "doc_id long, part int, start long, n_tokens long, ids array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start`` counted over the whole corpus."""
    stored = spark.read.schema(
        "doc_id long, part int, start long, n_tokens long, ids array<int>").orc(path)
    # One row per file.
    sizes = stored.groupBy("part").agg(F.max(F.col("start") + F.col("n_tokens")).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    # Two numbers a file: the stored ids stay where they are read.
    return stored.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("start")).alias("start"), "n_tokens", "ids")


def find_documents(spark: SparkSession, path: str, doc_ids: Iterable[int]) -> DataFrame:
    """Stored rows of a few documents; indexes and Bloom filters skip the rest."""
    return spark.read.orc(path).where(F.col("doc_id").isin(list(doc_ids))).select(
        "doc_id", "n_tokens", "ids")


def checksums(stored: DataFrame) -> DataFrame:
    """``stored`` with the crc32 of the ids (little-endian, 32 bits each) in their place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data = memoryview(b["ids"].flatten().to_numpy().astype("<i4")).cast("B")
            ends = 4 * np.cumsum(pc.list_value_length(b["ids"]).to_numpy().astype(np.int64))
            crc = [zlib.crc32(data[i:j]) for i, j in zip([0, *ends.tolist()], ends.tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": b["doc_id"], "start": b["start"], "n_tokens": b["n_tokens"],
                "ids_crc32": np.array(crc, np.int64)})

    return stored.select("doc_id", "start", "n_tokens", "ids").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
