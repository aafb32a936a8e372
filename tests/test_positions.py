"""Cuts, masks and times by position, over a small made-up table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultline.operators.labels import count_extracted_fields, extract_field
from faultline.operators.text import mask_text_columns, overlay_range, times_from_columns


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([("01", "abcdef"), ("01", "é中"), ("02", ""), ("02", None)], "sys_code string, t string")


@pytest.mark.parametrize("spec, expected", [
    (("left", 2), ["ab", "é中", "", None]), (("left", -1), ["", "", "", None]), (("right", 3), ["def", "é中", "", None]),
    (("right", 0), ["", "", "", None]), (("middle", 1, 3), ["bcd", "中", "", None]),
    (("middle", -2, 2), ["ab", "é中", "", None]), (("middle", 9, 2), ["", "", "", None])])
def test_cuts(rows, spec, expected):
    assert [r[0] for r in rows.select(extract_field("t", *spec)).collect()] == expected


def test_cut_values_are_counted(rows):
    found = count_extracted_fields(rows, "t", {"head": ("left", 1), "rest": ("middle", 1, 9)})
    assert sorted(map(tuple, found.collect())) == [
        ("01", "head", "a", 1), ("01", "head", "é", 1), ("01", "rest", "bcdef", 1), ("01", "rest", "中", 1),
        ("02", "head", "", 1), ("02", "rest", "", 1)]


@pytest.mark.parametrize("start, end, expected", [
    (2, 4, "abzzef"), (4, 2, "abzzef"), (-1, 4, "zzef"), (2, 8, "abzz"), (-2, -3, "zzabcdef"), (8, 10, "abcdefzz")])
def test_overlays(rows, start, end, expected):
    assert rows.limit(1).select(overlay_range(F.col("t"), "zz", start, end)).first()[0] == expected


@pytest.mark.parametrize("start, end, expected", [
    (1, 4, ["a***ef", "é*", "", None]), (2, None, ["ab****", "é中", "", None]), (0, -2, ["****ef", "é中", "", None]),
    (-1, None, ["abcde*", "é*", "", None])])
def test_masks(rows, start, end, expected):
    assert [r["t"] for r in mask_text_columns(rows, ["t"], start, end).collect()] == expected


def test_times_from_columns(spark):
    df = spark.createDataFrame([(2026, "3", "01", 7), (2026, "2", "30", 0), (None, "1", "1", 0), (2026, "x", "1", 0)],
                               "y int, m string, d string, h long")
    found = times_from_columns(df, "made", "y", "m", "d", "h").collect()
    assert [r["made_ts"] for r in found] == [dt.datetime(2026, 3, 1, 7), None, None, None]
    assert found[0]["made_text"] == "2026-03-01 07:00:00" and [r["made_valid"] for r in found] == [True] + [False] * 3
