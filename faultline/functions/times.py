"""Time parsing and window-bound arithmetic on report time text.

Report times are wall-clock text ``yyyy-MM-dd HH:mm:ss`` and are compared as
text, the way the message store filters its cells.  Parsing is strict and
does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.functions.text import col_of

_STRICT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_PY_FORMAT = "%Y-%m-%d %H:%M:%S"


def parse_report_time(text: str) -> _dt.datetime:
    return _dt.datetime.strptime(text, _PY_FORMAT)


def format_report_time(t: _dt.datetime) -> str:
    return t.strftime(_PY_FORMAT)


def floor_minute(t: _dt.datetime) -> _dt.datetime:
    return t.replace(second=0, microsecond=0)


def window_bounds(as_of: str, minutes: int) -> tuple[str, str]:
    """``(lo, hi)``: ``as_of - minutes`` and ``as_of``, both floored to the minute."""
    hi = parse_report_time(as_of)
    lo = hi - _dt.timedelta(minutes=minutes)
    return format_report_time(floor_minute(lo)), format_report_time(floor_minute(hi))


def event_time(c: str | Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ.

    NULL, other layouts and impossible times (30 February, hour 24, second 60)
    give NULL.
    """
    c = col_of(c)

    def part(pos: int, n: int) -> Column:
        return F.substring(c, pos, n).cast("int")

    made = existing_time(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(c.rlike(_STRICT), made)


def existing_time(year: Column, month: Column, day: Column, hour: Column, minute: Column,
                  second: Column) -> Column:
    """The TIMESTAMP_NTZ with these fields, or NULL if no such time exists.

    Spark alone would read second 60 as the next minute.
    """
    return F.when(second < 60, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def as_utc_instant(ntz: Column) -> Column:
    """A TIMESTAMP_NTZ read as UTC wall-clock time, as a zone-aware TIMESTAMP.

    Watermarks need the zone-aware type.  The instant is built from the
    clock's fields, so it does not depend on the session zone, not even in an
    hour that a zone with summer time skips.
    """
    return F.make_timestamp(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz),
                            F.extract(F.lit("SECOND"), ntz), F.lit("UTC"))


def event_instant(c: str | Column) -> Column:
    """The strict event-time parse read as UTC, as a zone-aware TIMESTAMP."""
    return as_utc_instant(event_time(c))


def floor_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, floored (negative if end is earlier)."""
    micros = F.unix_micros(as_utc_instant(end)) - F.unix_micros(as_utc_instant(start))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
