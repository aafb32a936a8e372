"""Past backlogs, repeatable merges, time layouts, profiles and stack traces on small rows made up here."""

import datetime as dt

from faultline.functions.times import as_utc_instant, event_time, floor_seconds_between
from faultline.operators.analytics import co_failing_businesses, error_sessions
from faultline.operators.catalog import merge_catalog
from faultline.operators.counts import count_by_business, count_by_error, count_by_system
from faultline.operators.history import backlog_history, repair_create_dates
from faultline.operators.text import profile_text_columns, shareable_texts, stack_frame_hotspots, time_patterns
from faultline.operators.workflow import apply_status_updates
from pyspark.sql import functions as F

KEY = "2004001001001"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merging_the_catalog_twice_changes_nothing(spark):
    stored = spark.createDataFrame(
        [(1, "04", "001", "old"), (2, "04", "001", "newer"), (3, "04", "002", None), (4, None, "003", "none")],
        "id long, sys_code string, busi_code string, busi_desc string")
    recent = spark.createDataFrame([("04", "002", "fresh"), ("05", "001", None)],
                                   "sys_code string, busi_code string, busi_desc string")
    once = merge_catalog(recent, stored)
    assert _rows(once) == sorted([("04", "001", "newer", "existing"), ("04", "002", "fresh", "recent"),
                                  ("05", "001", None, "existing"), (None, "003", "none", "existing")], key=repr)
    assert _rows(merge_catalog(recent, once)) == _rows(once)


def test_applying_a_change_log_twice_changes_nothing(spark):
    t = dt.datetime(2026, 3, 5, 10)
    current = spark.createDataFrame([("a", "0", t), ("b", "0", t)],
                                    "row_key string, process_status string, write_ts timestamp_ntz")
    log = spark.createDataFrame([(1, "a", "2", t + dt.timedelta(hours=1), "h"), (2, "b", "2", t, "h")],
                                "update_id long, row_key string, process_status string, "
                                "updated_at timestamp_ntz, handler string")
    once = apply_status_updates(current, log)
    assert _rows(once) == [("a", "2", t + dt.timedelta(hours=1)), ("b", "0", t)]
    assert _rows(apply_status_updates(once, log)) == _rows(once)


def test_times_do_not_depend_on_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = event_time("t")
        df = spark.createDataFrame([("2026-03-08 02:30:00", "2026-03-08 03:30:00")], "t string, u string")
        got = df.select(F.unix_seconds(as_utc_instant(t)), floor_seconds_between(t, event_time("u"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.timezone.utc).timestamp()
    assert tuple(got) == (want, 3600)


def test_history_follows_versions_and_changes(spark):
    key = KEY + "20260301100000000"
    messages = spark.createDataFrame(
        [(key, "0", dt.datetime(2026, 3, 2, 10)), (key, "0", dt.datetime(2026, 3, 2, 10))],
        "row_key string, process_status string, write_ts timestamp_ntz")
    changes = spark.createDataFrame(
        [(1, key, "1", dt.datetime(2026, 3, 1)), (2, key, "1", dt.datetime(2026, 3, 4)),
         (3, key, "2", dt.datetime(2026, 3, 4, 0, 0, 1))],
        "update_id long, row_key string, process_status string, updated_at timestamp_ntz")
    got = backlog_history(messages, changes, dt.date(2026, 3, 2), dt.date(2026, 3, 5)).orderBy("midnight").collect()
    assert [(r.midnight.day, r.messages, r.backlog, r.in_progress) for r in got] == [
        (3, 1, 1, 0), (4, 1, 0, 1), (5, 1, 0, 0)]


def test_creation_times_are_restored_from_the_key(spark):
    rows = [(KEY + "20260305101112999", "bad"), (KEY + "20260230101112999", None),
            (KEY + "20260305101112998", "2026-03-01 00:00:00"), ("short", "2026-03-01 00:00:00\n")]
    df = spark.createDataFrame([(k, None, c, "0") for k, c in rows],
                               "row_key string, mes_value string, create_date string, process_status string")
    once = repair_create_dates(df)
    got = {r.row_key: (r.create_date, r.date_source) for r in once.collect()}
    assert [got[k] for k, _ in rows] == [("2026-03-05 10:11:12", "key"), (None, "none"),
                                         ("2026-03-01 00:00:00", "cell"), (None, "none")]
    again = {r.row_key: r.create_date for r in repair_create_dates(once).collect()}
    assert again == {k: v for k, (v, _) in got.items()}


def test_time_layouts_in_the_order_given(spark):
    texts = ["2026/03/05", "2026/03/03", "2026/13/05", "0930", "9:5", "2026-02-30", None]
    df = spark.createDataFrame([("04", t) for t in texts], "sys_code string, payload_create_date string")
    got = {r.pattern: (r.messages, r.ambiguous)
           for r in time_patterns(df, ["yyyy/MM/dd", "yyyy/dd/MM", "HHmm", "H:m"]).collect()}
    assert got == {"yyyy/MM/dd": (2, 1), "yyyy/dd/MM": (1, 0), "HHmm": (1, 0), "H:m": (1, 0), None: (2, 0)}


def test_profiles_keep_null_groups_and_tell_group_columns_apart(spark):
    df = spark.createDataFrame([("a|b", "c", "x-1"), ("a", "b|c", "AB"), (None, "c", "ab c")],
                               "g string, h string, t string")
    got = {(r.g, r.h): (r.rows, r.all_upper, r.letters_space, r.has_forbidden)
           for r in profile_text_columns(df, ["t"], by=("g", "h"), forbidden="-").collect()}
    assert got == {("a|b", "c"): (1, 0, 0, 1), ("a", "b|c"): (1, 1, 1, 0), (None, "c"): (1, 0, 1, 0)}


def test_long_numbers_are_masked_but_for_two_digits(spark):
    texts = ["user [1234567]", "12-3456", "123", "1234\n٣٤٥٦", "", None]
    df = spark.createDataFrame([(str(i), t, t, t, t) for i, t in enumerate(texts)],
                               "row_key string, busi_desc string, err_desc string, sys_err_desc string, "
                               "throwable_desc string")
    once = shareable_texts(df)
    got = [r.throwable_desc for r in once.orderBy("row_key").collect()]
    assert got == ["user [*****67]", "12-**56", "123", "**34\n٣٤٥٦", "", None]
    assert _rows(shareable_texts(once)) == _rows(once)


def test_frames_count_messages_occurrences_and_throwers(spark):
    a = "Boom: at x(1)\n\tat p.A.run(A.java:1)\n at p.B.go(B.java:2)\nCaused by: y\n\tat p.A.run(A.java:9)"
    df = spark.createDataFrame([("1", "04", a), ("2", None, "\tat p.B.go(B.java:7)"), ("3", "05", "none")],
                               "row_key string, sys_code string, throwable_desc string")
    assert _rows(stack_frame_hotspots(df)) == [("p.A.run", 1, 2, 1, 1), ("p.B.go", 2, 2, 1, 1)]


def test_bursts_cross_midnight(spark):
    start = dt.datetime(2026, 3, 5, 23, 50)
    df = spark.createDataFrame([("04", start + dt.timedelta(minutes=4 * i)) for i in range(6)]
                               + [("04", start + dt.timedelta(hours=3))], "sys_code string, event_time timestamp_ntz")
    got = _rows(error_sessions(df, 300, 2))
    assert got == [("04", start, start + dt.timedelta(minutes=25), 6)]


def test_businesses_failing_together(spark):
    t = dt.datetime(2026, 3, 5, 10)
    at = [("a", 0), ("a", 1), ("b", 9), ("a", 10), ("c", 20)]
    df = spark.createDataFrame([(b, t + dt.timedelta(minutes=m)) for b, m in at],
                               "business string, event_time timestamp_ntz")
    assert _rows(co_failing_businesses(df)) == [("a", "b", 2, 1, 1, 1.5)]


def test_counts_at_one_level(spark):
    ids = ["10" + "0400100200320260301000000000", "20" + "0400100200320260301000000000",
           "20" + "0400200200320260301000000000"]
    df = spark.createDataFrame([(i,) for i in ids], "err_id string")
    assert _rows(count_by_system(df)) == [("04", 1, 2)]
    assert _rows(count_by_business(df)) == [("04001", 1, 1), ("04002", 0, 1)]
    assert _rows(count_by_error(df)) == [("04001002", 1, 1), ("04002002", 0, 1)]
