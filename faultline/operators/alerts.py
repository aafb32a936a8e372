"""What staff on call are told: short texts on recent errors, and feeds that fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.codes import is_error
from faultline.functions.times import as_utc_instant, parse_report_time
from faultline.operators.payload import keep_rows


def alert_texts(rows: DataFrame, length: int = 70) -> DataFrame:
    """One text per system: its errors, the most frequent type and that type's latest detail.

    ``rows`` are decoded recent messages with ``throwable_desc``.  Types that
    tie go to the least code; the text is cut after ``length`` characters.
    """
    shown = rows.withColumn("detail", F.substring_index("throwable_desc", "\n", 1))
    errors = keep_rows(shown, F.col("counted") & is_error("err_id"), ["err_id", "create_date", "row_key", "detail"])
    per_code = errors.groupBy(F.substring("err_id", 3, 8).alias("code")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("create_date", "row_key", "detail"))["detail"].alias("detail"))
    per_system = per_code.groupBy(F.substring("code", 1, 2).alias("sys_code")).agg(
        F.sum("n").alias("errors"), F.min(F.struct(-F.col("n"), "code", "n", "detail")).alias("top"))
    text = F.concat_ws(" ", "sys_code", F.col("errors").cast("string"), "top.code",
                       F.col("top.n").cast("string"), "top.detail")
    return per_system.select("sys_code", "errors", "top.code", F.col("top.n").alias("code_errors"),
                             F.substring(text, 1, length).alias("alert_text"))


def feed_silence(messages: DataFrame, roster: DataFrame, as_of: str) -> DataFrame:
    """Per system, the time since its last message beside its earlier pauses.

    A message arrives when its key is first stored.  Arrivals are ordered
    within each hour of a system, and hours are joined by their ends, so a busy
    system is spread over many tasks.  ``roster`` holds distinct ``sys_code``.
    """
    now = F.unix_micros(as_utc_instant(F.lit(parse_report_time(as_of)).cast("timestamp_ntz")))
    at = F.unix_micros(as_utc_instant(F.col("write_ts")))
    arrivals = messages.groupBy("row_key").agg(F.min("write_ts").alias("write_ts")).select(
        F.substring("row_key", 3, 2).alias("sys_code"), at.alias("at")).where(F.col("at") <= now).withColumn(
        "hour", F.floor(F.col("at") / F.lit(3_600_000_000)))
    hours = arrivals.groupBy("sys_code", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    systems = hours.groupBy("sys_code").agg((F.sum("n") - 1).alias("pauses"), F.max("last").alias("last"))

    inside = arrivals.select("sys_code", (F.col("at") - F.lag("at").over(
        Window.partitionBy("sys_code", "hour").orderBy("at"))).alias("pause"))
    between = hours.select("sys_code", (F.col("first") - F.lag("last").over(
        Window.partitionBy("sys_code").orderBy("hour"))).alias("pause"))
    silence = now - F.col("last")
    found = inside.unionByName(between).where(F.col("pause").isNotNull()).join(systems, "sys_code").groupBy(
        "sys_code").agg(F.count_if(F.col("pause") >= silence).alias("longer"), F.max("pause").alias("longest"))

    def seconds(micros):
        return F.floor(micros / F.lit(1_000_000)).cast("bigint")

    known = systems.join(found, "sys_code", "left")
    return known.join(roster, "sys_code", "full").select(
        "sys_code", F.timestamp_micros("last").alias("last_arrival"), seconds(silence).alias("silence_seconds"),
        F.coalesce("pauses", F.lit(0)).alias("pauses"), F.coalesce("longer", F.lit(0)).alias("longer_pauses"),
        seconds(F.col("longest")).alias("longest_pause_seconds"))
