"""Row selections of the reports: key range, workflow status, time window.

All predicates compare plain columns with literals, so they reach the Parquet
scan as pushed filters.  Time comparisons are on the stored text, the way the
message store filters its cells.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.text import regex_literal
from faultline.functions.times import (
    format_report_time,
    parse_report_time,
    window_bounds,
)
from faultline.schema import FLAG_VALID, KEY_RANGE_HIGH, KEY_RANGE_LOW, STATUS_UNPROCESSED


def key_range_condition(valid_only: bool = False, key: str = "row_key"):
    k = F.col(key)
    cond = (k >= F.lit(KEY_RANGE_LOW)) & (k < F.lit(KEY_RANGE_HIGH))
    if valid_only:
        cond = cond & (F.substring(k, 2, 1) == F.lit(FLAG_VALID))
    return cond


def filter_key_range(df: DataFrame, valid_only: bool = False, key: str = "row_key") -> DataFrame:
    """Keep keys in the report range; ``valid_only`` also requires flag ``0``.

    The plain range lets invalid warnings (prefix ``11``) through but not
    invalid errors (``21``); ``valid_only`` corrects that.
    """
    return df.where(key_range_condition(valid_only, key))


def status_condition(status: str = STATUS_UNPROCESSED, keep_missing: bool = True,
                     column: str = "process_status"):
    c = F.col(column)
    cond = c == F.lit(status)
    return (c.isNull() | cond) if keep_missing else cond


def filter_status(df: DataFrame, status: str = STATUS_UNPROCESSED, keep_missing: bool = True,
                  column: str = "process_status") -> DataFrame:
    """Keep rows whose status cell is exactly ``status`` (or missing)."""
    return df.where(status_condition(status, keep_missing, column))


def window_condition(lo: str, hi: str, closed: str = "both", keep_missing: bool = True,
                     column: str = "create_date"):
    c = F.col(column)
    upper = (c <= F.lit(hi)) if closed == "both" else (c < F.lit(hi))
    cond = (c >= F.lit(lo)) & upper
    return (c.isNull() | cond) if keep_missing else cond


def filter_recent(df: DataFrame, as_of: str, minutes: int, closed: str = "both",
                  keep_missing: bool = True, column: str = "create_date") -> DataFrame:
    """Keep rows created in the last ``minutes`` before ``as_of``.

    Bounds are ``as_of - minutes`` and ``as_of``, both floored to the minute.
    ``closed='both'`` keeps both ends (back-to-back runs then share the
    boundary second); ``closed='left'`` makes the window half-open.
    """
    if closed not in ("both", "left"):
        raise ValueError("closed must be 'both' or 'left'")
    lo, hi = window_bounds(as_of, minutes)
    return df.where(window_condition(lo, hi, closed, keep_missing, column))


def system_history_bounds(sys_code: str, as_of: str, days: int = 10):
    end = parse_report_time(as_of)
    start = end - _dt.timedelta(days=days)
    start_text = format_report_time(start)[:17] + "00"
    end_text = format_report_time(end)[:17] + "59"
    low_key = "10" + sys_code + "0" * 9 + start.strftime("%Y%m%d") + "0" * 9
    high_key = "21" + sys_code + "9" * 9 + end.strftime("%Y%m%d") + "9" * 9
    return start_text, end_text, low_key, high_key


def filter_system_history(df: DataFrame, sys_code: str, as_of: str, days: int = 10) -> DataFrame:
    """One system's messages, valid and invalid, over the last ``days`` days.

    The key must carry the system code after two characters and lie between
    ``'10' + code + 9 zeros + start day + 9 zeros`` and
    ``'21' + code + 9 nines + end day + 9 nines``; the creation time, if
    present, must lie from the start minute ``:00`` to the end minute ``:59``.
    """
    start_text, end_text, low_key, high_key = system_history_bounds(sys_code, as_of, days)
    k = F.col("row_key")
    cd = F.col("create_date")
    return df.where(
        (k >= F.lit(low_key)) & (k <= F.lit(high_key))
        & k.rlike("(?s)^.{2}" + regex_literal(sys_code))
        & (cd.isNull() | cd.between(F.lit(start_text), F.lit(end_text)))
    )
