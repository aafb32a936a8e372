"""The reports over the ingested message table instead of the raw export.

The ingest pipeline leaves one current row per key with the id already
decoded and the table partitioned by event date.  Reports read from it skip
the version aggregate and the JSON parse, and a recent window reads only the
partitions of its days (plus the undated partition, since rows without a
valid creation time still pass the window test on their text).  Results are
those of the raw-table reports as of the ingest run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.text import is_blank
from faultline.functions.times import event_time, parse_report_time, window_bounds
from faultline.operators import analytics, periods
from faultline.operators.counts import count_hierarchy, fill_roster, stamp_report
from faultline.operators.filters import key_range_condition, status_condition, window_condition
from faultline.schema import STATUS_UNPROCESSED


def _counted(table: DataFrame, condition):
    return table.where(condition & key_range_condition() & ~is_blank("err_id"))


def recent_report(table: DataFrame, as_of: str, minutes: int, closed: str = "both") -> DataFrame:
    """The recent report from the ingested table, reading only the window's days."""
    lo, hi = window_bounds(as_of, minutes)
    lo_day = parse_report_time(lo).date()
    hi_day = parse_report_time(hi).date()
    days = F.col("event_date").isNull() | F.col("event_date").between(
        F.lit(lo_day), F.lit(hi_day))
    rows = _counted(table, days & window_condition(lo, hi, closed))
    return stamp_report(count_hierarchy(rows), as_of, None)


def backlog_report(table: DataFrame, as_of: str, roster: DataFrame) -> DataFrame:
    """The backlog report from the ingested table."""
    rows = _counted(table, status_condition())
    return stamp_report(fill_roster(count_hierarchy(rows), roster), as_of, STATUS_UNPROCESSED)



def count_hierarchy_all(table: DataFrame) -> DataFrame:
    """All-time counts per code from the ingested table."""
    return count_hierarchy(_counted(table, F.lit(True)))


def period_report(table: DataFrame, period: str) -> DataFrame:
    """Counts per calendar period and code from the ingested table."""
    rows = _counted(table, F.col("event_date").isNotNull()).withColumn(
        "event_time", event_time("create_date"))
    return periods.period_report(rows, period)


def system_daily_summary(table: DataFrame) -> DataFrame:
    """Daily dashboard row per system from the ingested table (all keys)."""
    rows = table.where(~is_blank("err_id") & F.col("event_date").isNotNull()).withColumn(
        "event_time", event_time("create_date"))
    return analytics.system_daily_summary(rows)
