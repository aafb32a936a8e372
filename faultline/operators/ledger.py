"""A ledger of hourly counts: each nightly run adds only what changed.

A run sees the rows stored up to its midnight.  When a newer version of a
message moves it to another hour or code, or makes it unusable, the run books
minus one where the message stood and plus one where it stands now.  The
changes of an hour and code therefore always sum to a full recount, and longer
periods are sums of hours.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.functions.codes import is_error, is_warning
from faultline.functions.times import event_time
from faultline.operators.filters import filter_key_range
from faultline.operators.narrow_versions import current_with_fields
from faultline.operators.periods import period_start
from faultline.schema import REPORT_WIDTHS

# The day of a run, written before the row key: one version a key and run.
_DAY = len("2026-01-31")
COLUMNS = ("run", "period_start", "code", "warn_change", "error_change")


def run_day(stored_at: Column) -> Column:
    """The day of the first midnight at or after a time of storage."""
    day = F.to_date(stored_at)
    return F.when(stored_at > day.cast("timestamp_ntz"), F.date_add(day, 1)).otherwise(day)


def hourly_changes(messages: DataFrame, after: _dt.date | None = None,
                   until: _dt.date | None = None) -> DataFrame:
    """Changes of the hourly counts by all runs after ``after`` and up to ``until``.

    Rows stored at no known time are never seen.  With ``after``, only messages
    that have a row stored since that run are read with their payloads.
    """
    stored = filter_key_range(messages.select("row_key", "mes_value", "create_date", "process_status", "write_ts"))
    stored = stored.where(F.col("write_ts").isNotNull())
    if until is not None:
        stored = stored.where(F.col("write_ts") <= F.lit(until).cast("timestamp_ntz"))
    if after is not None:
        since = F.col("write_ts") > F.lit(after).cast("timestamp_ntz")
        stored = stored.join(stored.where(since).select("row_key").distinct(), "row_key", "left_semi")

    by_run = stored.withColumn("row_key", F.concat(run_day(F.col("write_ts")).cast("string"), "row_key"))
    versions = current_with_fields(by_run, ("errId",)).select(
        F.substring("row_key", 1, _DAY).cast("date").alias("day"),
        F.expr(f"substring(row_key, {_DAY + 1})").alias("row_key"),
        F.when(F.col("counted"), F.struct(
            period_start(event_time("create_date"), "hour").alias("period_start"),
            F.col("err_id").alias("id"))).alias("now"))
    before = F.lag("now").over(Window.partitionBy("row_key").orderBy("day"))
    moved = versions.withColumn("before", before).where(~F.col("now").eqNullSafe(F.col("before")))
    if after is not None:
        moved = moved.where(F.col("day") > F.lit(after))

    booked = moved.select("day", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("now").alias("at")),
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("at")))).alias("b"))
    rows = booked.where(F.col("b.at.period_start").isNotNull()).select(
        "day", "b.sign", "b.at.period_start", "b.at.id",
        F.explode(F.array(*map(F.lit, REPORT_WIDTHS))).alias("width"))
    code = F.substring(F.col("id"), F.lit(3), F.col("width")).alias("code")
    sums = rows.groupBy("day", "period_start", code).agg(*[
        F.sum(F.when(counts("id"), F.col("sign")).otherwise(0)).alias(name)
        for name, counts in (("warn_change", is_warning), ("error_change", is_error))])
    return sums.where("warn_change != 0 OR error_change != 0").select(
        F.col("day").cast("timestamp_ntz").alias("run"), *COLUMNS[1:])


def append_changes(changes: DataFrame, path: str) -> None:
    """Add the changes of some runs to the ledger at ``path``.

    Each run has a folder of its own, so repeating a run replaces its changes.
    """
    (changes.withColumn("run_day", F.to_date("run")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_day").parquet(path))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        "run timestamp_ntz, period_start timestamp_ntz, code string, warn_change long, error_change long, "
        "run_day date").parquet(path).select(*COLUMNS)


def ledger_totals(ledger: DataFrame, period: str = "hour", until: _dt.date | None = None) -> DataFrame:
    """Counts per period and code as of the run at ``until`` (the last one by default).

    Codes whose messages all moved away have no row.
    """
    if until is not None:
        ledger = ledger.where(F.col("run") <= F.lit(until).cast("timestamp_ntz"))
    sums = ledger.groupBy(period_start(F.col("period_start"), period).alias("period_start"), "code").agg(
        F.sum("warn_change").alias("warn_count"), F.sum("error_change").alias("error_count"))
    return sums.where("warn_count != 0 OR error_count != 0")
