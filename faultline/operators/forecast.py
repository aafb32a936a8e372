"""Next-day backlog forecast per system from the backlog's own daily changes.

The backlog is rebuilt from message versions and the change log at the time
of day of ``as_of``, for that day and the ``days`` before it.  The forecast
adds the mean daily change to the backlog of now, with an interval from the
spread of the changes; the latest stored backlog snapshot is shown beside it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.times import parse_report_time
from faultline.operators.history import backlog_history
from faultline.operators.snapshots import drop_reruns, run_minute
from faultline.schema import STATUS_UNPROCESSED


def backlog_forecast(messages: DataFrame, changes: DataFrame, snapshots: DataFrame,
                     as_of: str, days: int = 7, z: float = 1.96) -> DataFrame:
    now = parse_report_time(as_of)
    today = now.date()
    # Moved back by the time of day, every "midnight" of the history is as_of's clock time.
    clock = F.make_dt_interval(secs=F.lit((now - _dt.datetime.combine(today, _dt.time())).seconds))
    past = backlog_history(
        messages.select("row_key", "process_status", (F.col("write_ts") - clock).alias("write_ts")),
        changes.select("row_key", "process_status", "update_id", (F.col("updated_at") - clock).alias("updated_at")),
        today - _dt.timedelta(days=days), today)
    by_day = Window.partitionBy("sys_code").orderBy("midnight")
    first = F.lit(today - _dt.timedelta(days=days)).cast("timestamp_ntz")
    change = F.when(F.col("midnight") > first, F.col("backlog") - F.coalesce(F.lag("backlog").over(by_day), F.lit(0)))
    stats = past.withColumn("change", change).groupBy("sys_code").agg(
        F.max_by("backlog", "midnight").alias("as_of_backlog"),
        (F.coalesce(F.sum("change"), F.lit(0)) / days).alias("mean_change"),
        (F.coalesce(F.sum(F.col("change") * F.col("change")), F.lit(0)) / days).alias("_square"))

    runs = drop_reruns(snapshots).where(
        (F.col("process_status") == STATUS_UNPROCESSED) & (F.length("code") == 2)
        & (F.col("created_time") <= F.lit(as_of)))
    minute = run_minute(F.col("created_time"))
    latest = runs.select(F.max(minute)).scalar()
    stored = runs.where(minute == latest).groupBy(F.col("code").alias("sys_code")).agg(
        F.sum(F.col("warn_count") + F.col("error_count")).alias("last_snapshot_backlog"))

    mean = F.col("mean_change")
    point = F.greatest(F.col("as_of_backlog") + mean, F.lit(0.0))
    spread = z * F.sqrt(F.greatest(F.col("_square") - mean * mean, F.lit(0.0)))
    return stats.join(stored, "sys_code", "left").select(
        "sys_code", "as_of_backlog", "mean_change",
        F.lit(today + _dt.timedelta(days=1)).alias("forecast_day"),
        point.alias("forecast_backlog"),
        F.greatest(point - spread, F.lit(0.0)).alias("forecast_low"),
        (point + spread).alias("forecast_high"), "last_snapshot_backlog")
