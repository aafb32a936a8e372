"""Seconds over 59 name no time, whichever way a time is read."""

import pytest
from pyspark.sql import functions as F

from faultline.functions.times import event_time
from faultline.operators.history import repair_create_dates
from faultline.operators.text import DATE_LAYOUTS, normalize_timestamp, parse_time


@pytest.mark.parametrize("read", [event_time, lambda c: parse_time(c, "yyyy-MM-dd HH:mm:ss"),
                                  lambda c: normalize_timestamp(c, DATE_LAYOUTS)])
def test_second_sixty_is_no_time(spark, read):
    df = spark.createDataFrame([("2026-03-01 12:30:60",), ("2026-03-01 12:30:59",)], "c string")
    assert [r[0] is None for r in df.select(read(F.col("c"))).collect()] == [True, False]


def test_second_sixty_is_repaired(spark):
    rows = [("2" * 13 + f"202603011230{s}000", "{}", "2026-03-01 12:30:60", "0") for s in (15, 60)]
    df = spark.createDataFrame(rows, "row_key string, mes_value string, create_date string, process_status string")
    found = sorted((r["create_date"] or "", r["date_source"]) for r in repair_create_dates(df).collect())
    assert found == [("", "none"), ("2026-03-01 12:30:15", "key")]
