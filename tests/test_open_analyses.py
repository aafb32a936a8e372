"""Backlog forecast and exception families against plain-Python statements."""

import datetime as dt

from faultline.plans import jobs
from tests import plain_python as ref

AS_OF = dt.datetime(2026, 3, 20, 12, 0, 30)
LO, HI = "1" + "0" * 29, "20" + "9" * 28


def _key(v):
    return (v is not None, v)


def test_forecasts_of_past_days_beat_no_change(spark, sf001):
    days = [f"2026-03-{d} 12:00:30" for d in range(14, 19)]
    seen = [jobs.backlog_forecast(spark, sf001, day).select("as_of_backlog", "forecast_backlog").collect()
            for day in days]
    now = [sum(r.as_of_backlog for r in rows) for rows in seen]
    forecast = [sum(r.forecast_backlog for r in rows) for rows in seen]
    missed = sum(abs(f - n) for f, n in zip(forecast, now[1:]))
    assert missed < sum(abs(b - a) for a, b in zip(now, now[1:]))


def test_exception_families_cover_every_message_once(spark, sf001):
    fam = jobs.exception_text_clusters(spark, sf001).collect()
    decoded = jobs._decoded(spark, sf001, ("errId", "sysCode", "throwableDesc"))
    with_text = decoded.where("throwable_desc IS NOT NULL")
    assert sum(r.messages for r in fam) == with_text.count()
    assert len({r.cluster_id for r in fam}) == len(fam)
    assert all(r.shapes >= 1 and 1 <= r.systems for r in fam)
