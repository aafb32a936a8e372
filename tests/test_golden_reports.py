"""Eleven hand-made messages that pin the report semantics.

All rows below are made up for the test.  Window: 10:00:00 to 10:10:00 on
2024-01-15, both ends inclusive (as_of 10:10:30, 10 minutes).
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from faultline.operators.counts import roster_codes
from faultline.plans import reports as R
from faultline.schema import MESSAGES

AS_OF = "2024-01-15 10:10:30"

# prefix, create time, status, label, errId override
ROWS = [
    ("1004001001001", "10:00:00", "0", "order", None),
    ("2004001001001", "10:10:00", "0", "order-new", None),
    ("1004001002001", "10:05:00", "2", "order", None),
    ("1104002001001", "10:05:00", "0", "refund", None),
    ("2104002001001", "10:05:00", "0", "refund-x", None),
    ("2005001001001", "10:10:01", "0", "pay", None),
    ("1005001001001", "09:59:59", "1", "pay", None),
    ("2009001001001", None, None, "stock", None),
    ("1006001001001", "10:05:00", "0", "ship", " "),
    ("1007001001001", "10:05:00", "0", "member", "3008001001001"),
    ("2004001002001", "10:01:00", "1", "order-old", None),
]


def _messages(spark, rows=ROWS):
    out = []
    for i, (prefix, time, status, label, err_id) in enumerate(rows, 1):
        key = f"{prefix}20240115100000{i:03d}"
        payload = {"errId": err_id if err_id is not None else key, "sysCode": prefix[2:4],
                   "busiCode": prefix[4:7], "busiDesc": label}
        out.append((key, json.dumps(payload), None if time is None else f"2024-01-15 {time}",
                    status, dt.datetime(2024, 1, 15, 10, 20)))
    return spark.createDataFrame(out, MESSAGES)


def _counts(df):
    return {r.code: (r.warn_count, r.error_count) for r in df.collect()}


def test_recent_counts(spark):
    got = _counts(R.recent_report(_messages(spark), AS_OF, 10))
    assert got == {
        "04": (3, 2), "04001": (2, 2), "04001001": (1, 1), "04001002": (1, 1),
        "04002": (1, 0), "04002001": (1, 0),
        "08": (0, 0), "08001": (0, 0), "08001001": (0, 0),
        "09": (0, 1), "09001": (0, 1), "09001001": (0, 1),
    }


def test_backlog_counts_with_roster(spark):
    report = R.backlog_report(_messages(spark), AS_OF, roster_codes(None, spark))
    got = _counts(report)
    expected = {
        "04": (2, 1), "04001": (1, 1), "04001001": (1, 1), "04002": (1, 0), "04002001": (1, 0),
        "05": (0, 1), "05001": (0, 1), "05001001": (0, 1),
        "08": (0, 0), "08001": (0, 0), "08001001": (0, 0),
        "09": (0, 1), "09001": (0, 1), "09001001": (0, 1),
    }
    for code in "06 07 10 11 12 13 14 15 16 17 18 20 21 22 30 90 93".split():
        expected[code] = (0, 0)
    assert got == expected
    stamps = report.select("created_time", "process_status").distinct().collect()
    assert [tuple(r) for r in stamps] == [(AS_OF, "0")]


def test_empty_input_gives_roster_rows(spark):
    empty = spark.createDataFrame([], MESSAGES)
    assert R.recent_report(empty, AS_OF, 10).count() == 0
    report = R.backlog_report(empty, AS_OF, roster_codes(None, spark))
    assert report.count() == 20
    assert report.where((F.col("warn_count") != 0) | (F.col("error_count") != 0)).count() == 0


def test_recent_catalog(spark):
    got = sorted(tuple(r) for r in R.recent_catalog(_messages(spark), AS_OF, 10).collect())
    assert got == [("001", "member", "07"), ("001", "order-old", "04"),
                   ("001", "stock", "09"), ("002", "refund", "04")]


def test_half_open_window_drops_the_upper_second(spark):
    got = _counts(R.recent_report(_messages(spark), AS_OF, 10, closed="left"))
    assert got["04"] == (3, 1)


def test_malformed_payloads_are_quarantined_or_fail(spark):
    # Made-up malformed payloads.
    bad = [("k1", None), ("k2", ""), ("k3", "null"), ("k4", "{bad"), ("k5", "[1,2]"),
           ("k6", '{"errId":"100400"}'), ("k7", '{"errId":"1004001001001"}'), ("k8", "{}"),
           ("k9", '{"errId":null}'), ("k10", '{"errId":"\\t "}'),
           ("k11", '{"errId":"1004001001001","extra":1}'), ("k12", '{"errId":"\\u3000"}'),
           ("k13", '{"errId":"\\u00a0"}')]
    rows = [(k, v, None, "0", dt.datetime(2024, 1, 15)) for k, v in bad]
    msgs = spark.createDataFrame(rows, MESSAGES)
    got = {r.row_key: r.reason for r in R.quarantine(msgs).collect()}
    assert got == {"k1": "missing_payload", "k2": "not_json", "k3": "not_object",
                   "k4": "not_json", "k5": "not_object", "k6": "short_id", "k13": "short_id"}
    from faultline.operators.payload import with_payload
    with pytest.raises(Exception, match="malformed payload"):
        with_payload(msgs, ("errId",), on_error="fail").select("err_id").collect()


def test_current_version_wins_before_filters(spark):
    key = "1004001001001" + "20240115100000" + "001"
    payload = json.dumps({"errId": key})
    rows = [(key, payload, "2024-01-15 10:00:00", "0", dt.datetime(2024, 1, 15, 10, 0)),
            (key, payload, "2024-01-15 10:00:00", "2", dt.datetime(2024, 1, 15, 11, 0)),
            (key, payload, "2024-01-15 10:00:00", "0", dt.datetime(2024, 1, 15, 10, 0))]
    msgs = spark.createDataFrame(rows, MESSAGES)
    report = R.backlog_report(msgs, AS_OF, roster_codes("04", spark))
    assert _counts(report) == {"04": (0, 0)}
