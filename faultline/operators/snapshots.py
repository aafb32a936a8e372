"""Stored count snapshots: reruns, trends and reconciliation.

The count table is a time series of report runs.  Some runs were appended
twice (same values, new ids), and a run's clock can tick over a second
partway through, so a run is identified by kind and minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.schema import STATUS_UNPROCESSED

VALUE_COLUMNS = ["code", "warn_count", "error_count", "created_time", "process_status"]


def drop_reruns(snapshots: DataFrame) -> DataFrame:
    """Rows equal in everything but ``id`` count once."""
    return snapshots.select(*VALUE_COLUMNS).distinct()


def run_minute(created_time) -> F.Column:
    """Run time floored to the minute, as ``yyyy-MM-dd HH:mm:00`` text."""
    return F.concat(F.substring(created_time, 1, 17), F.lit("00"))


def run_kind():
    s = F.col("process_status")
    return F.when(s == STATUS_UNPROCESSED, "backlog").when(s.isNull(), "recent")


def snapshot_trend(snapshots: DataFrame) -> DataFrame:
    """Per run kind, minute and code: counts and those of the previous run."""
    runs = drop_reruns(snapshots).select(
        run_kind().alias("kind"), run_minute(F.col("created_time")).alias("run_minute"),
        "code", "warn_count", "error_count").where(F.col("kind").isNotNull())
    summed = runs.groupBy("kind", "run_minute", "code").agg(
        F.sum("warn_count").alias("warn_count"), F.sum("error_count").alias("error_count"))
    w = Window.partitionBy("kind", "code").orderBy("run_minute")
    return summed.select(
        "kind", "run_minute", "code", "warn_count", "error_count",
        F.lag("warn_count").over(w).alias("prev_warn"),
        F.lag("error_count").over(w).alias("prev_error"))


def rerun_duplicates(snapshots: DataFrame) -> DataFrame:
    """Runs (created_time, status) holding repeated (code, counts) rows."""
    per_row = snapshots.groupBy("created_time", "process_status", "code",
                                "warn_count", "error_count").agg(F.count(F.lit(1)).alias("_n"))
    runs = per_row.groupBy("created_time", "process_status").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return runs.where(F.col("rows") > F.col("distinct_rows")).select(
        "created_time", "process_status", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("extra_rows"))


def latest_backlog_snapshot(snapshots: DataFrame) -> DataFrame:
    """Per code, the summed counts of the latest backlog run minute."""
    backlog = drop_reruns(snapshots).where(F.col("process_status") == STATUS_UNPROCESSED)
    minute = run_minute(F.col("created_time"))
    latest = backlog.select(F.max(minute)).scalar()
    return backlog.where(minute == latest).groupBy("code").agg(
        F.sum("warn_count").alias("stored_warn"), F.sum("error_count").alias("stored_error"))


def reconcile(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Code-by-code comparison of stored and freshly computed counts."""
    f = fresh.select("code", F.col("warn_count").alias("fresh_warn"),
                     F.col("error_count").alias("fresh_error"))
    j = stored.join(f, "code", "full")
    same = ((F.col("stored_warn") == F.col("fresh_warn"))
            & (F.col("stored_error") == F.col("fresh_error")))
    return j.select("code", "stored_warn", "stored_error", "fresh_warn", "fresh_error",
                    (~F.coalesce(same, F.lit(False))).alias("differs"))


def roster_gaps(snapshots: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster systems without a row of their own in a stored backlog run.

    ``roster`` has one row per ``code``.  A run is a minute; each row also
    tells how many roster systems the run misses and how many it holds with
    zero counts.
    """
    listed = roster.select("code", F.lit(True).alias("listed"))
    every = roster.select(F.array_agg("code")).scalar()
    zero = (F.col("warn_count") == 0) & (F.col("error_count") == 0)
    runs = (snapshots.where(F.col("process_status") == STATUS_UNPROCESSED).join(listed, "code", "left")
            .groupBy(F.substring("created_time", 1, 16).alias("run_minute")).agg(
                F.collect_set(F.when(F.col("listed"), F.col("code"))).alias("present"),
                F.count_distinct(F.when(F.col("listed") & zero, F.col("code"))).alias("zero_systems")))
    gaps = runs.withColumn("missing", F.array_except(every, "present"))
    return gaps.select("run_minute", F.explode("missing").alias("sys_code"),
                       F.size("missing").cast("long").alias("missing_systems"), "zero_systems")
