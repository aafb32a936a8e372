"""The workflow change log: applying it and measuring the workflow.

Changes arrive late and some are delivered twice (same ``update_id``, same
row).  Taking the greatest or least change per key is idempotent, so those
steps need no deduplication pass; counts over changes deduplicate on
``update_id`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.times import floor_seconds_between
from faultline.operators.filters import status_condition
from faultline.operators.text import mask_text_columns
from faultline.schema import STATUS_DONE, STATUS_IN_PROGRESS, STATUS_UNPROCESSED


def dedupe_changes(updates: DataFrame) -> DataFrame:
    """One row per ``update_id`` (copies of an id are identical rows)."""
    return updates.dropDuplicates(["update_id"])


def latest_changes(updates: DataFrame) -> DataFrame:
    """Per row key, the change with the greatest ``updated_at``, ties to the greatest id."""
    best = F.max(F.struct("updated_at", "update_id", "process_status", "handler"))
    out = updates.groupBy("row_key").agg(best.alias("_c"))
    return out.select(
        "row_key",
        F.col("_c.process_status").alias("new_status"),
        F.col("_c.updated_at").alias("updated_at"),
        F.col("_c.update_id").alias("update_id"),
        F.col("_c.handler").alias("handler"),
    )


def apply_status_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest change of each key into the current messages.

    A change newer than the stored row replaces its status (a NULL new status
    sets NULL) and stamps ``status_time``; otherwise the stored status stays
    and ``status_time`` is the row's ``write_ts``.  Changes for unknown keys
    are not inserted.  Both sides are keyed on ``row_key``, so the join reuses
    their hash partitioning.

    ``current`` needs ``row_key``, ``process_status`` and ``write_ts``, or, to
    apply a log to an earlier result of this function, ``status_time`` in its
    place; the same log then changes nothing.  ``mes_value`` and
    ``create_date`` are carried along if present.
    """
    latest = latest_changes(updates)
    known_at = F.col("write_ts" if "write_ts" in current.columns else "status_time")
    carried = [c for c in ("mes_value", "create_date") if c in current.columns]
    joined = current.join(latest, "row_key", "left")
    newer = F.col("updated_at").isNotNull() & (F.col("updated_at") > known_at)
    return joined.select(
        "row_key", *carried,
        F.when(newer, F.col("new_status")).otherwise(F.col("process_status")).alias("process_status"),
        F.when(newer, F.col("updated_at")).otherwise(known_at).alias("status_time"),
    )


def status_funnel(applied: DataFrame) -> DataFrame:
    """Per system (key characters 3-4): messages by workflow state."""
    s = F.col("process_status")
    return (applied.groupBy(F.substring("row_key", 3, 2).alias("sys_code")).agg(
        F.count_if(s == STATUS_UNPROCESSED).alias("unprocessed"),
        F.count_if(s == STATUS_IN_PROGRESS).alias("in_progress"),
        F.count_if(s == STATUS_DONE).alias("done"),
        F.count_if(s.isNull()).alias("missing"),
        F.count_if(~s.isin(STATUS_UNPROCESSED, STATUS_IN_PROGRESS, STATUS_DONE)).alias("other"),
        F.count(F.lit(1)).alias("total"),
    ))


def first_done(updates: DataFrame) -> DataFrame:
    """Per row key, the earliest time it was set to done."""
    return (updates.where(F.col("process_status") == STATUS_DONE)
            .groupBy("row_key").agg(F.min("updated_at").alias("resolved_at")))


def resolution_seconds(messages_with_time: DataFrame, updates: DataFrame) -> DataFrame:
    """Seconds from event time to first done per message, with its system."""
    joined = messages_with_time.join(first_done(updates), "row_key")
    return joined.select(
        F.substring("row_key", 3, 2).alias("sys_code"),
        floor_seconds_between(F.col("event_time"), F.col("resolved_at")).alias("seconds"),
    )


def exact_quantiles(values: DataFrame, key: str, value: str, quantiles: dict[str, float],
                    span: int = 86_400) -> DataFrame:
    """Nearest-rank quantiles per key: the least ``v`` with ``count(<= v) >= q * n``.

    Values are first counted per (key, value), then ranked inside ranges of
    ``span`` values; only the ranges' sums are ordered per key, so no task
    holds all values of a key.
    """
    part = F.floor(F.col(value) / span)
    freq = values.where(F.col(value).isNotNull()).groupBy(key, value).agg(
        F.count(F.lit(1)).alias("_n")).withColumn("_part", part)
    by_key = Window.partitionBy("_key")
    sums = freq.groupBy(F.col(key).alias("_key"), F.col("_part").alias("_p")).agg(F.sum("_n").alias("_s"))
    before = sums.select(
        "_key", "_p", F.sum("_s").over(by_key).alias("_total"),
        (F.sum("_s").over(by_key.orderBy("_p")) - F.col("_s")).alias("_before"))
    inside = Window.partitionBy(key, "_part").orderBy(value)
    cum = freq.withColumn("_in", F.sum("_n").over(inside)).join(
        before, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_p"))).select(
        key, value, "_total", (F.col("_before") + F.col("_in")).alias("_cum"))
    aggs = [F.max("_total").alias("resolved")]
    for name, q in quantiles.items():
        # Compare in integers: cum >= q * n  <=>  cum * 10^6 >= round(q * 10^6) * n.
        scaled = int(round(q * 1_000_000))
        hit = F.col("_cum") * 1_000_000 >= F.lit(scaled) * F.col("_total")
        aggs.append(F.min(F.when(hit, F.col(value))).alias(name))
    return cum.groupBy(key).agg(*aggs)


def status_regressions(updates: DataFrame) -> DataFrame:
    """Keys set back to waiting or in progress after being done.

    Changes are ordered by (updated_at, update_id); NULL statuses are
    skipped.  ``done_at`` is the first change to done; the reopening is the
    first later change to '0' or '1'.
    """
    ordered = F.struct("updated_at", "update_id")
    done = (updates.where(F.col("process_status") == STATUS_DONE)
            .groupBy("row_key").agg(F.min(ordered).alias("_done")))
    back = updates.where(F.col("process_status").isin(STATUS_UNPROCESSED, STATUS_IN_PROGRESS))
    later = back.join(done, "row_key").where(
        F.struct("updated_at", "update_id") > F.col("_done"))
    first = later.groupBy("row_key", "_done").agg(
        F.min(F.struct("updated_at", "update_id", "process_status")).alias("_r"))
    return first.select(
        "row_key",
        F.col("_done.updated_at").alias("done_at"),
        F.col("_r.updated_at").alias("reopened_at"),
        F.col("_r.process_status").alias("reopen_status"),
    )


def handler_resolution_times(updates: DataFrame) -> DataFrame:
    """Per handler: messages taken up, those done since, and p50/p90 seconds to done.

    A message belongs to whoever first set it to in progress; it is done at
    the first later change to done.  Changes are ordered by
    (updated_at, update_id).
    """
    change = F.struct("updated_at", "update_id", "handler")
    start = (updates.where(F.col("process_status") == STATUS_IN_PROGRESS)
             .groupBy("row_key").agg(F.min(change).alias("start")))
    ended = updates.where(F.col("process_status") == STATUS_DONE).groupBy(
        "row_key", "updated_at", "update_id").agg(F.lit(1).alias("_one"))
    later = F.struct("updated_at", "update_id") > F.struct("start.updated_at", "start.update_id")
    done = ended.join(start, "row_key").where(later).groupBy("row_key").agg(F.min("updated_at").alias("done_at"))
    times = start.join(done, "row_key", "left").select(
        F.col("start.handler").alias("handler"),
        floor_seconds_between(F.col("start.updated_at"), F.col("done_at")).alias("seconds"))
    started = times.groupBy("handler").agg(F.count(F.lit(1)).alias("started"))
    q = exact_quantiles(times, "handler", "seconds", {"p50_seconds": 0.5, "p90_seconds": 0.9})
    return started.alias("s").join(q.alias("q"), F.col("s.handler").eqNullSafe(F.col("q.handler")), "left").select(
        "s.handler", "started", F.coalesce("resolved", F.lit(0)).alias("resolved"), "p50_seconds", "p90_seconds")


def handler_workload(updates: DataFrame) -> DataFrame:
    """Changes per handler and day, distinct messages touched, closes."""
    changes = dedupe_changes(updates).withColumn("day", F.to_date("updated_at"))
    return changes.groupBy("handler", "day").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("row_key").alias("messages"),
        F.count_if(F.col("process_status") == STATUS_DONE).alias("done_changes"),
    )


def orphan_changes(updates: DataFrame, messages: DataFrame) -> DataFrame:
    """Changes naming a row key that no stored message has."""
    # Distinct keys: partial aggregation folds a heavily replayed key before
    # the shuffle, so no join partition inherits its copies.
    keys = messages.select("row_key").distinct()
    return dedupe_changes(updates).join(keys, "row_key", "left_anti").select(
        "update_id", "row_key", "process_status", "updated_at", "handler")


def backlog_routing(applied: DataFrame, updates: DataFrame) -> DataFrame:
    """Per error type with waiting messages, the handler who closed most messages of it.

    A handler closed a message who ever set it to done; repeats count once.
    Handlers that tie go to the least name.
    """
    def code():
        return F.substring("row_key", 3, 8).alias("code")

    waiting = applied.where(status_condition()).groupBy(code()).agg(F.count(F.lit(1)).alias("waiting"))
    closed = updates.where((F.col("process_status") == STATUS_DONE) & F.col("handler").isNotNull()).select(
        "row_key", "handler").distinct().groupBy(code(), "handler").agg(F.count(F.lit(1)).alias("closed"))
    best = closed.groupBy("code").agg(F.min(F.struct(-F.col("closed"), "handler", "closed")).alias("b"))
    return waiting.join(best, "code", "left").select(
        "code", "waiting", "b.handler", F.coalesce("b.closed", F.lit(0)).alias("closed"))


def audit_trail(updates: DataFrame) -> DataFrame:
    """Every status change with its place among the changes of its message, handlers masked.

    Copies of an update share its row key, so one shuffle by row key serves both
    the deduplication and the order.
    """
    changes = updates.repartition("row_key").dropDuplicates(["row_key", "update_id"])
    order = Window.partitionBy("row_key").orderBy("updated_at", "update_id")
    steps = changes.select(
        "update_id", "row_key", F.row_number().over(order).alias("step"),
        F.lag("process_status").over(order).alias("previous_status"), "process_status", "updated_at",
        F.col("handler").alias("handler_masked"))
    return mask_text_columns(steps, ["handler_masked"], 1)
