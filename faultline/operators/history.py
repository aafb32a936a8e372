"""The message table over time: past backlogs and repaired creation times."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.times import event_time, existing_time
from faultline.operators.filters import key_range_condition
from faultline.schema import STATUS_IN_PROGRESS, STATUS_UNPROCESSED


def backlog_history(messages: DataFrame, changes: DataFrame,
                    first: _dt.date, last: _dt.date) -> DataFrame:
    """Messages, backlog and work in progress per system at every midnight.

    A key's state at a midnight is its latest stored version or change by
    then; a change counts only once the key itself is stored, and one made
    at the very time of a version loses to it.  Every row first counts at the
    midnight after it, so a key costs one row per day on which it changed;
    only sums per system and day are laid out over all midnights.
    """
    start = F.lit(first)

    def effective(name: str):
        day = F.to_date(name)
        late = F.col(name) > day.cast("timestamp_ntz")
        return F.greatest(F.when(late, F.date_add(day, 1)).otherwise(day), start).alias("day")

    def state(at: str, stored: int, order):
        return F.struct(F.col(at).alias("at"), F.lit(stored).alias("stored"),
                        order.cast("long").alias("order"), F.col("process_status").alias("status")).alias("state")

    versions = messages.where(key_range_condition()).select(
        "row_key", effective("write_ts"), state("write_ts", 1, F.lit(None)))
    moves = changes.where(key_range_condition()).select(
        "row_key", effective("updated_at"), state("updated_at", 0, F.col("update_id")))
    daily = (versions.unionByName(moves).where(F.col("day") <= F.lit(last))
             .groupBy("row_key", "day").agg(F.max("state").alias("state"), F.max("state.stored").alias("stored")))
    by_key = Window.partitionBy("row_key").orderBy("day")
    known = daily.select("row_key", "day", F.max("state").over(by_key)["status"].alias("status"),
                         (F.max("stored").over(by_key) == 1).alias("stored"))
    status = F.col("status")
    counted = {
        "messages": F.col("stored"),
        "backlog": F.col("stored") & (status.isNull() | (status == STATUS_UNPROCESSED)),
        "in_progress": F.col("stored") & F.coalesce(status == STATUS_IN_PROGRESS, F.lit(False)),
    }
    flags = known.select("row_key", "day", *[c.cast("long").alias(n) for n, c in counted.items()])
    steps = flags.select(
        F.substring("row_key", 3, 2).alias("sys_code"), "day",
        *[(F.col(n) - F.coalesce(F.lag(n).over(by_key), F.lit(0))).alias(n) for n in counted])
    sums = steps.groupBy("sys_code", "day").agg(*[F.sum(n).alias(n) for n in counted])
    days = sums.select("sys_code").distinct().select(
        "sys_code", F.explode(F.sequence(start, F.lit(last))).alias("day"))
    so_far = Window.partitionBy("sys_code").orderBy("day")
    return days.join(sums, ["sys_code", "day"], "left").select(
        F.col("day").cast("timestamp_ntz").alias("midnight"), "sys_code",
        *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in counted]).where("messages > 0")


def status_timeline(messages: DataFrame, changes: DataFrame) -> DataFrame:
    """Each status of a message with the span of time in which it held.

    A change made at the very time of a stored version loses to it, and changes
    up to the first version are never seen.  ``valid_to`` is NULL while a status
    lasts.
    """
    def event(stored: int, order):
        return F.struct(F.lit(stored).alias("stored"), order.cast("long").alias("order"),
                        F.col("process_status").alias("status")).alias("state")

    events = messages.select("row_key", F.col("write_ts").alias("at"), event(1, F.lit(None))).unionByName(
        changes.select("row_key", F.col("updated_at").alias("at"), event(0, F.col("update_id"))))
    by_key = Window.partitionBy("row_key").orderBy("at")
    states = events.where(F.col("at").isNotNull()).groupBy("row_key", "at").agg(F.max("state").alias("state"))
    seen = states.select("row_key", "at", F.col("state.status").alias("process_status"),
                         F.max("state.stored").over(by_key).alias("seen")).where("seen = 1")
    known = seen.withColumns({"first": F.row_number().over(by_key) == 1,
                              "before": F.lag("process_status").over(by_key)})
    begun = known.where(F.col("first") | ~F.col("process_status").eqNullSafe(F.col("before")))
    return begun.select("row_key", F.col("at").alias("valid_from"), F.lead("at").over(by_key).alias("valid_to"),
                        "process_status")


def repair_create_dates(current: DataFrame) -> DataFrame:
    """Creation times restored from the time at the end of the row key.

    ``date_source`` says where ``create_date`` comes from: ``cell`` (it was
    valid), ``key``, or ``none`` (then it is NULL).
    """
    key = F.col("row_key")

    def part(at: int, n: int):
        return F.substring(key, at, n).cast("int")

    in_key = F.when(key.rlike(r"(?s)^.{13}[0-9]{17}\z"), existing_time(
        part(14, 4), part(18, 2), part(20, 2), part(22, 2), part(24, 2), part(26, 2)))
    rows = current.select("row_key", "mes_value", "create_date", "process_status",
                          event_time("create_date").isNotNull().alias("_valid"), in_key.alias("_in_key"))
    return rows.select(
        "row_key", "mes_value",
        F.when(F.col("_valid"), F.col("create_date")).otherwise(
            F.date_format("_in_key", "yyyy-MM-dd HH:mm:ss")).alias("create_date"),
        "process_status",
        F.when(F.col("_valid"), "cell").when(F.col("_in_key").isNotNull(), "key").otherwise("none").alias("date_source"))
