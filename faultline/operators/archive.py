"""Moving finished messages out of the store into an archive by day of the event."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.schema import STATUS_DONE
from faultline.sources.sinks import publish_snapshot

FOLDERS = ("year", "month", "day")


def finished_before(applied: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Messages done before ``cutoff``, with the event's day from their row key.

    ``applied`` are current messages with the change log applied.  A part of the
    day that is not all digits is NULL, and so is a day that does not exist.
    """
    def part(at: int, n: int):
        text = F.substring("row_key", at, n)
        return F.when(text.rlike(rf"\A[0-9]{{{n}}}\z"), text.cast("int"))

    done = applied.where((F.col("process_status") == STATUS_DONE)
                         & (F.col("status_time") < F.lit(cutoff).cast("timestamp_ntz")))
    dated = done.withColumns({"year": part(14, 4), "month": part(18, 2), "day": part(20, 2)})
    day = F.to_date(F.try_make_timestamp_ntz("year", "month", "day", F.lit(0), F.lit(0), F.lit(0)))
    return dated.withColumn("event_date", F.when(F.col("year") > 0, day))


def move_finished(messages: DataFrame, applied: DataFrame, cutoff: _dt.datetime,
                  archive: str, store: str, source: str) -> DataFrame:
    """Write finished messages to ``archive`` and publish the rest at ``store``; returns those moved.

    ``source`` names the version of the store that ``messages`` were read from.
    The archive is written first, the store switched last.  After a failure in
    between, the same source is moved again and replaces its own archived rows;
    a later run reads a new version, so its rows are added.  Read the store with
    :func:`faultline.sources.sinks.read_snapshot`.
    """
    moved = finished_before(applied, cutoff).withColumn("moved_from", F.lit(source))
    (moved.repartition(*FOLDERS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*FOLDERS, "moved_from").parquet(archive))
    archived = moved.sparkSession.read.schema(moved.schema).parquet(archive).where(
        F.col("moved_from") == source).select(*[c for c in moved.columns if c != "moved_from"])
    publish_snapshot(messages.join(archived.select("row_key"), "row_key", "left_anti"), store)
    return archived
