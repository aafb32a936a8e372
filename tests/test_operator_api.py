"""The building-block operators on small made-up rows, odd values included."""

import datetime as dt
import json

import pytest

from faultline.operators.filters import filter_key_range, filter_recent, filter_status
from faultline.operators.payload import add_code_paths, decode_payloads, drop_blank_ids
from faultline.operators.text import (
    match_keyword_rules,
    normalize_timestamps,
    profile_text_columns,
    rewrite_text_columns,
)
from faultline.operators.versions import latest_per_key
from faultline.schema import MESSAGES
from faultline.sources.records import read_count_records
from faultline.sources.tables import read_messages


def test_filters_boundaries(spark):
    keys = ["0" + "9" * 29, "1" + "0" * 29, "11" + "0" * 28, "2" + "0" * 29, "20" + "9" * 28,
            "21" + "0" * 28]
    df = spark.createDataFrame([(k, None, None, None, None) for k in keys], MESSAGES)
    assert sorted(r.row_key for r in filter_key_range(df).collect()) == keys[1:4]
    assert sorted(r.row_key for r in filter_key_range(df, valid_only=True).collect()) == [keys[1], keys[3]]
    st = spark.createDataFrame([("a", "0"), ("b", None), ("c", "0 "), ("d", "1")], "k string, process_status string")
    assert sorted(r.k for r in filter_status(st).collect()) == ["a", "b"]
    assert sorted(r.k for r in filter_status(st, keep_missing=False).collect()) == ["a"]
    times = spark.createDataFrame([("a", "2024-01-15 10:00:00"), ("b", "2024-01-15 10:10:00"),
                                   ("c", "2024-01-15 10:10:01"), ("d", None), ("e", "2024-01-15 09:59:59")],
                                  "k string, create_date string")
    assert sorted(r.k for r in filter_recent(times, "2024-01-15 10:10:30", 10).collect()) == ["a", "b", "d"]
    assert sorted(r.k for r in filter_recent(times, "2024-01-15 10:10:30", 10, closed="left",
                                             keep_missing=False).collect()) == ["a"]


def test_decode_helpers(spark):
    rows = [("k1", json.dumps({"errId": "1004001002003" + "2024"})), ("k2", json.dumps({"errId": "\t"}))]
    df = spark.createDataFrame(rows, "row_key string, mes_value string")
    dec = add_code_paths(drop_blank_ids(decode_payloads(df)))
    assert [(r.row_key, r.sys_path, r.busi_path, r.err_path) for r in dec.collect()] == [
        ("k1", "04", "04001", "04001002")]


def test_latest_per_key_breaks_ties_on_values(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 2, "z"), ("b", 1, None)],
                               "row_key string, v int, s string")
    got = sorted(tuple(r) for r in latest_per_key(df, "v").collect())
    assert got == [("a", 2, "z"), ("b", 1, None)]


def test_read_messages_decodes_binary_cells(spark, scratch_dir):
    path = f"{scratch_dir}/bin"
    spark.createDataFrame([(bytearray(b"1004"), bytearray(b'{"errId":"x"}'), None, bytearray(b"0"),
                            dt.datetime(2024, 1, 1))],
                          "row_key binary, mes_value binary, create_date binary, process_status binary, "
                          "write_ts timestamp_ntz").write.parquet(path)
    got = read_messages(spark, path, binary=True).collect()
    assert tuple(got[0])[:4] == ("1004", '{"errId":"x"}', None, "0")


def test_read_count_records_whole_line_json(spark, scratch_dir):
    path = f"{scratch_dir}/json"
    spark.createDataFrame([('{"code":"04","warnCount":1,"errorCount":2,"createdTime":"t","processStatus":null}',)],
                          "value string").write.text(path)
    assert [tuple(r) for r in read_count_records(spark, path, keyed=False).collect()] == [("04", 1, 2, "t", None)]


def test_generic_text_operators(spark):
    df = spark.createDataFrame([("04", "Timeout talking to db timeout", "sku=1"), ("05", None, "ok")],
                               "sys_code string, a string, b string")
    rules = spark.createDataFrame([(1, "contains", "timeout", True, "t"), (2, "equals", "ok", False, "o")],
                                  "rule_id bigint, match_kind string, pattern string, ignore_case boolean, category string")
    hits = sorted(tuple(r) for r in match_keyword_rules(df, "a", rules).collect())
    assert hits == [(1, "04", "t", 1, 2)]
    scrub = spark.createDataFrame([(1, "replace", "sku=", "sku=#", False, 1)],
                                  "rule_id bigint, kind string, search string, replacement string, "
                                  "ignore_case boolean, priority int")
    out = rewrite_text_columns(df, ["a", "b"], scrub).orderBy("sys_code").collect()
    assert [r.b for r in out] == ["sku=#1", "ok"]
    prof = profile_text_columns(df, ["a"]).orderBy("sys_code").collect()
    assert [(r.sys_code, r.rows, r.nulls) for r in prof] == [("04", 1, 0), ("05", 1, 1)]


@pytest.mark.parametrize("text,expected", [
    ("2026-03-01 02:14:16", "2026-03-01 02:14:16"), ("20260301021416", "2026-03-01 02:14:16"),
    ("2026-03-01 2:4", "2026-03-01 02:04:00"), ("2026/03/01", "2026-03-01 00:00:00"),
    ("2026-03-01", "2026-03-01 00:00:00"), ("20260301", "2026-03-01 00:00:00"),
    ("2026-02-30", None), ("1772331256000", None), ("", None), (None, None), (" 2026-03-01", None)])
def test_normalize_timestamps_layouts(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    r = normalize_timestamps(df, "d").first()
    assert r.d_text == expected and r.d_valid == (expected is not None)


def test_command_line_lists_and_runs(spark, sf0001, capsys):
    from faultline.__main__ import job_names, main
    assert "backlog_report" in job_names() and "_messages" not in job_names()
    assert main(["--list"]) == 0
    assert "backlog_report" in capsys.readouterr().out


def test_profile_counts_forbidden_characters(spark):
    df = spark.createDataFrame([("04", "a-b"), ("04", "ab"), ("04", None), ("05", "x]")],
                               "sys_code string, t string")
    got = {r.sys_code: r.has_forbidden
           for r in profile_text_columns(df, ["t"], forbidden="-]").collect()}
    assert got == {"04": 1, "05": 1}
