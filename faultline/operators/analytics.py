"""Operational analytics over decoded messages.

Inputs are decoded rows (``err_id``, ``row_key``, cells, and when needed an
``event_time`` parsed strictly from ``create_date``).  Every operator is an
aggregate with partial aggregation before its shuffle; ordered passes run
over already-aggregated rows (codes, hours, distinct seconds), never over a
raw hot group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.codes import is_error, is_warning
from faultline.functions.times import floor_seconds_between
from faultline.operators.periods import period_start
from faultline.session import staged
from faultline.schema import STATUS_UNPROCESSED


def level_flag_matrix(rows: DataFrame) -> DataFrame:
    """Messages per system, level and flag, with those inside the report range."""
    i = F.col("err_id")
    prefix = F.substring("row_key", 1, 2)
    return rows.groupBy(
        F.substring(i, 3, 2).alias("sys_code"),
        F.substring(i, 1, 1).alias("level"),
        F.substring(i, 2, 1).alias("flag"),
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(prefix.isin("10", "11", "20")).alias("in_report_range"),
    )


def duplicate_message_report(messages: DataFrame) -> DataFrame:
    """Stored rows, distinct rows and distinct keys per system.

    Three aggregates, each partial before its shuffle: distinct stored rows
    (all five columns, NULLs equal), then per key, then per system.  The
    payload enters the first grouping as its length and 64-bit hash, so the
    shuffle moves fixed-width values instead of payloads of up to several
    kilobytes; two different payloads of one key with equal length, hash
    and other columns would count once (odds about 2^-64 per pair).
    """
    m = F.col("mes_value")
    cols = ["row_key", "create_date", "process_status", "write_ts",
            F.when(m.isNotNull(), F.xxhash64(m)).alias("_h"), F.length(m).alias("_len")]
    distinct_rows = messages.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy("row_key").agg(
        F.sum("_n").alias("_stored"), F.count(F.lit(1)).alias("_distinct"))
    out = per_key.groupBy(F.substring("row_key", 3, 2).alias("sys_code")).agg(
        F.sum("_stored").alias("stored_rows"),
        F.sum("_distinct").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )
    return out.select(
        "sys_code", "stored_rows", "distinct_rows", "distinct_keys",
        (F.col("stored_rows") - F.col("distinct_rows")).alias("replays"),
        (F.col("distinct_rows") - F.col("distinct_keys")).alias("extra_versions"),
    )


def key_payload_mismatches(rows: DataFrame) -> DataFrame:
    """Rows whose id, system or business disagrees with the row key."""
    k = F.col("row_key")

    def differs(a: Column, b: Column) -> Column:
        return F.coalesce(a != b, F.lit(True))

    flags = rows.select(
        "row_key", "err_id",
        differs(F.col("err_id"), k).alias("id_differs"),
        differs(F.col("sys_code"), F.substring(k, 3, 2)).alias("sys_differs"),
        differs(F.col("busi_code"), F.substring(k, 5, 3)).alias("busi_differs"),
    )
    return flags.where(F.col("id_differs") | F.col("sys_differs") | F.col("busi_differs"))


def system_daily_summary(rows: DataFrame) -> DataFrame:
    """Per system and event day: messages, warnings, errors, invalid, waiting."""
    i = F.col("err_id")
    s = F.col("process_status")
    return rows.groupBy(F.substring(i, 3, 2).alias("sys_code"),
                        F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(is_warning(i)).alias("warnings"),
        F.count_if(is_error(i)).alias("errors"),
        F.count_if(F.substring(i, 2, 1) == "1").alias("invalid"),
        F.count_if(s.isNull() | (s == STATUS_UNPROCESSED)).alias("unprocessed"),
    )


def business_share(rows: DataFrame) -> DataFrame:
    """Each business's share of its system's messages."""
    per_busi = rows.groupBy(F.substring("err_id", 3, 5).alias("busi_path")).agg(
        F.count(F.lit(1)).alias("messages"))
    sys_code = F.substring("busi_path", 1, 2)
    with_sys = per_busi.withColumn("sys_code", sys_code)
    total = F.sum("messages").over(Window.partitionBy("sys_code"))
    return with_sys.select("sys_code", "busi_path", "messages",
                           (F.col("messages") / total).alias("share"))


def top_codes(rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent error codes per system (ties by code)."""
    per_code = rows.groupBy(F.substring("err_id", 3, 2).alias("sys_code"),
                            F.substring("err_id", 3, 8).alias("code")).agg(
        F.count(F.lit(1)).alias("total"))
    w = Window.partitionBy("sys_code").orderBy(F.col("total").desc(), F.col("code").asc())
    ranked = per_code.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("sys_code", "rank", "code", "total")


def heavy_hitters(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Error codes holding at least ``share`` of all counted rows, in one pass of bounded memory.

    Each task keeps a frequent-items sketch of fixed size and sketches merge, so
    neither memory nor shuffle grows with the number of codes.  Estimates exceed
    true counts by at most a tenth of ``share`` of all rows: no code with
    ``share`` is missed, and none below 0.9 of it is reported.  Up to the number
    of tracked codes, counts are exact.
    """
    # The error is at most 3.5 rows in as many as the sketch has places, of which it fills 3/4.
    tracked = max(1000, math.ceil(40 / share))
    found = rows.select(F.substring("err_id", 3, 8).alias("code")).agg(
        F.count("code").alias("total"),
        F.expr(f"approx_top_k(code, {math.ceil(1.2 / share)}, {tracked})").alias("top"))
    return found.select("total", F.inline("top")).where(
        F.col("count") >= F.lit(share) * F.col("total")).select(F.col("item").alias("code"), F.col("count").alias("est_rows"))


def new_codes(rows: DataFrame, lo: str, hi: str) -> DataFrame:
    """Error codes whose first creation time falls inside ``[lo, hi]``."""
    cd = F.col("create_date")
    in_window = (cd >= F.lit(lo)) & (cd <= F.lit(hi))
    per_code = rows.where(cd.isNotNull()).groupBy(
        F.substring("err_id", 3, 8).alias("code")).agg(
        F.min(cd).alias("first_seen"),
        F.count_if(in_window).alias("rows_in_window"))
    return per_code.where((F.col("first_seen") >= lo) & (F.col("first_seen") <= hi))


def late_arrivals(first_rows: DataFrame) -> DataFrame:
    """Per system: keys, keys stored over 10 minutes / 1 day late, worst lateness."""
    late = floor_seconds_between(F.col("event_time"), F.col("write_ts"))
    rows = first_rows.where(F.col("event_time").isNotNull()).select(
        F.substring("row_key", 3, 2).alias("sys_code"), late.alias("lateness"))
    return rows.groupBy("sys_code").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lateness") > 600).alias("late_10m"),
        F.count_if(F.col("lateness") > 86400).alias("late_1d"),
        F.max("lateness").alias("max_lateness_seconds"),
    )


def approx_distinct_daily(rows: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct row keys per system and day, from HLL sketches.

    The DataSketches HLL sketch keeps exact coupons while a group is small
    and switches to registers (relative standard error about 0.8% at
    ``lg_config_k=14``) as it grows, so small days are counted exactly and
    large ones within a few tenths of a percent.  Sketches merge in partial
    aggregation; no row keys are shuffled.
    """
    sketch = F.hll_sketch_agg("row_key", lg_config_k)
    return rows.groupBy(F.substring("row_key", 3, 2).alias("sys_code"),
                        F.to_date("event_time").alias("day")).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("distinct_messages"))


def _joined_runs(runs: DataFrame, by: list[str], gap_seconds: int) -> DataFrame:
    """Runs (``start``, ``last``, ``errors``) of a group joined over short gaps."""
    w = Window.partitionBy(*by).orderBy("start")
    gap = floor_seconds_between(F.lag("last").over(w), F.col("start"))
    numbered = runs.withColumn("_new", F.coalesce(gap > gap_seconds, F.lit(True)).cast("int")).withColumn(
        "_run", F.sum("_new").over(w))
    return numbered.groupBy(*by, "_run").agg(
        F.min("start").alias("start"), F.max("last").alias("last"), F.sum("errors").alias("errors"))


def error_sessions(errors: DataFrame, gap_seconds: int = 300, min_errors: int = 20) -> DataFrame:
    """Runs of errors per system whose consecutive gaps are at most ``gap_seconds``.

    Errors are counted per second and joined into runs day by day; only the
    runs of a system, a few hundred a day at most, are then ordered together.
    """
    per_second = errors.groupBy("sys_code", "event_time").agg(F.count(F.lit(1)).alias("errors")).select(
        "sys_code", F.to_date("event_time").alias("_day"), F.col("event_time").alias("start"),
        F.col("event_time").alias("last"), "errors")
    daily = _joined_runs(per_second, ["sys_code", "_day"], gap_seconds).select("sys_code", "start", "last", "errors")
    return _joined_runs(daily, ["sys_code"], gap_seconds).where(F.col("errors") >= min_errors).select(
        "sys_code", F.col("start").alias("session_start"),
        (F.col("last") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        "errors")


def co_failing_businesses(errors: DataFrame, minutes: int = 10) -> DataFrame:
    """Pairs of businesses whose errors share windows, against chance.

    ``errors`` carry ``business`` and ``event_time``.  Each business counts
    once a window, so a window joins at most the number of businesses.
    """
    t = F.col("event_time")
    window = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                  (F.minute(t) - F.minute(t) % minutes), F.lit(0))
    fails = staged(errors.select("business", window.alias("at")).distinct(), "failing-windows")
    per_business = fails.groupBy("business").agg(F.count(F.lit(1)).alias("windows"))
    windows = fails.select(F.count_distinct("at")).scalar()
    a = fails.select("at", F.col("business").alias("business_a"))
    b = fails.select("at", F.col("business").alias("business_b"))
    together = a.join(b, "at").where("business_a < business_b").groupBy("business_a", "business_b").agg(
        F.count(F.lit(1)).alias("together"))
    for side in ("a", "b"):
        together = together.join(per_business.select(
            F.col("business").alias(f"business_{side}"), F.col("windows").alias(f"windows_{side}")), f"business_{side}")
    chance = F.col("windows_a").cast("double") * F.col("windows_b")
    return together.select("business_a", "business_b", "windows_a", "windows_b", "together",
                           (F.col("together") * windows / chance).alias("lift"))


def hourly_anomalies(errors: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Hours with more errors than mean + ``sigmas`` standard deviations.

    Mean and population deviation are over every hour from a system's first
    to its last error hour, empty hours counting 0.  Empty hours add nothing
    to the sums, so only the number of hours in the span is needed.
    """
    hourly = errors.groupBy("sys_code", period_start(F.col("event_time"), "hour").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("errors"))
    w = Window.partitionBy("sys_code")
    span = F.floor(floor_seconds_between(F.min("hour_start").over(w), F.max("hour_start").over(w)) / 3600) + 1
    s1 = F.sum("errors").over(w).cast("double")
    s2 = F.sum(F.col("errors") * F.col("errors")).over(w).cast("double")
    stats = hourly.select("sys_code", "hour_start", "errors",
                          (s1 / span).alias("mean"), (s2 / span).alias("_m2"))
    stats = stats.withColumn(
        "std", F.sqrt(F.greatest(F.col("_m2") - F.col("mean") * F.col("mean"), F.lit(0.0))))
    return stats.where(F.col("errors") > F.col("mean") + sigmas * F.col("std")).select(
        "sys_code", "hour_start", "errors", "mean", "std")
