"""Keyed tables maintained from a stream, one idempotent version per batch.

Structured Streaming's file sink only appends.  A keyed table that a stream
upserts is kept here as a log: every micro-batch writes the rows it changes
to its own ``batch_id=<n>`` folder (overwriting that folder, so a batch
replayed after a restart rewrites the same files), and readers take, per
key, the row of the greatest batch.  No batch rewrites the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.times import as_utc_instant
from faultline.operators.filters import status_condition
from faultline.session import checkpoint_dir


class KeyedLog:
    def __init__(self, path: str, key: list[str], schema: T.StructType):
        self.path = path.rstrip("/")
        self.key = key
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={batch_id}")

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one batch wrote."""
        return spark.read.schema(self.schema).parquet(f"{self.path}/batch_id={batch_id}")

    def _log(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        try:
            return spark.read.schema(schema).parquet(self.path)
        except Exception as err:  # no batch written yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return spark.createDataFrame([], schema)
            raise

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Current rows: per key the row of the greatest batch (below ``before``)."""
        log = self._log(spark)
        if before is not None:
            log = log.where(F.col("batch_id") < before)
        rest = [c for c in self.schema.fieldNames() if c not in self.key]
        latest = log.groupBy(*self.key).agg(
            F.max_by(F.struct(*rest), "batch_id").alias("_r"))
        return latest.select(*self.key, *[F.col("_r")[c].alias(c) for c in rest])


STATUS_TABLE = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("process_status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("handler", T.StringType()),
    T.StructField("changes", T.LongType()),
])


def status_upserts(changes: DataFrame, dedupe_within: str | None = None) -> DataFrame:
    """Per row key, its newest change and number of distinct changes.

    Copies of an update id count once (deduplicated before the aggregate);
    the newest change is the greatest (updated_at, update_id), whatever the
    arrival order, so a late older change never replaces a newer one.  On a
    stream this runs in update mode: each batch emits the keys it changed.

    By default the set of seen update ids grows with the log.  On a stream,
    ``dedupe_within`` (e.g. ``"7 days"``) bounds it with a watermark on
    ``updated_at``; changes arriving later than that are then dropped.
    """
    if dedupe_within and changes.isStreaming:
        timed = changes.withColumn("_at", as_utc_instant(F.col("updated_at")))
        distinct = (timed.withWatermark("_at", dedupe_within)
                    .dropDuplicatesWithinWatermark(["update_id"]).drop("_at"))
    else:
        distinct = changes.dropDuplicates(["update_id"])
    best = F.max(F.struct("updated_at", "update_id", "process_status", "handler"))
    agg = distinct.groupBy("row_key").agg(best.alias("_c"), F.count(F.lit(1)).alias("changes"))
    return agg.select("row_key", F.col("_c.process_status").alias("process_status"),
                      F.col("_c.updated_at").alias("updated_at"),
                      F.col("_c.handler").alias("handler"), "changes")


BACKLOG_TABLE = T.StructType([
    T.StructField("sys_code", T.StringType()),
    T.StructField("backlog", T.LongType()),
])


class BacklogBySystem:
    """Per-system backlog kept current as status changes stream in.

    ``current`` is the static side: current messages in the report range
    (``row_key``, ``process_status``, ``write_ts``).  Each batch of changed
    keys moves the counts by the difference between the keys' new and
    previous effective status, so a batch touches only its own keys.
    """

    def __init__(self, current: DataFrame, path: str):
        # The static side is computed once and checkpointed to the shared
        # checkpoint folder, so batches join against stored rows instead of
        # re-deriving the current versions, and a lost executor loses nothing.
        checkpoint_dir(current.sparkSession)
        self.current = current.select("row_key", "process_status", "write_ts").checkpoint()
        self.changes = KeyedLog(f"{path.rstrip('/')}/changes", ["row_key"], STATUS_TABLE)
        self.counts = KeyedLog(f"{path.rstrip('/')}/counts", ["sys_code"], BACKLOG_TABLE)

    @staticmethod
    def _waiting(stored: DataFrame, change_prefix: str) -> F.Column:
        newer = F.col(f"{change_prefix}updated_at") > F.col("write_ts")
        status = F.when(F.coalesce(newer, F.lit(False)), F.col(f"{change_prefix}process_status")) \
            .otherwise(F.col("process_status"))
        return F.when(status.isNull() | (status == "0"), 1).otherwise(0)

    def base(self) -> DataFrame:
        """The backlog before any change; a system with nothing waiting has 0."""
        return self.current.groupBy(F.substring("row_key", 3, 2).alias("sys_code")).agg(
            F.count_if(status_condition()).alias("backlog"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_changes = self.changes.read(spark, before=batch_id)
        prev_counts = self.counts.read(spark, before=batch_id)
        if batch_id == 0 or prev_counts.limit(1).count() == 0:
            prev_counts = self.base()
        # Stored first and read back: every use of ``batch`` itself would run the
        # stream's deduplication and aggregate, with all their state, once more.
        self.changes.write(batch, batch_id)
        new = self.changes.batch(spark, batch_id).select("row_key", F.col("process_status").alias("n_process_status"),
                           F.col("updated_at").alias("n_updated_at"))
        old = prev_changes.select("row_key", F.col("process_status").alias("o_process_status"),
                                  F.col("updated_at").alias("o_updated_at"))
        touched = self.current.join(new, "row_key").join(old, "row_key", "left")
        delta = touched.select(
            F.substring("row_key", 3, 2).alias("sys_code"),
            (self._waiting(touched, "n_") - self._waiting(touched, "o_")).alias("d"))
        moved = delta.groupBy("sys_code").agg(F.sum("d").alias("d"))
        counts = prev_counts.join(moved, "sys_code", "full").select(
            "sys_code", (F.coalesce("backlog", F.lit(0)) + F.coalesce("d", F.lit(0)))
            .cast("bigint").alias("backlog"))
        changed = counts.join(prev_counts.select("sys_code", F.col("backlog").alias("_b")),
                              "sys_code", "left").where(
            F.col("_b").isNull() | (F.col("_b") != F.col("backlog"))).drop("_b")
        self.counts.write(changed if batch_id > 0 else counts, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        counts = self.counts.read(spark)
        return counts if counts.limit(1).count() else self.base()
