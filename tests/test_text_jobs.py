"""Text and catalog jobs against plain-Python statements of their results."""

import pytest

from faultline.plans import jobs
from tests import plain_python as ref
from tests.helpers import assert_same_rows


def _labels(folder, cleaned):
    groups = {}
    for r in ref.table(folder, "busi_catalog"):
        label = ref.clean(r["busi_desc"]) if cleaned else r["busi_desc"]
        if label is not None:
            groups.setdefault(r["sys_code"], set()).add(label)
    return groups


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_near_duplicate_labels_match_all_pairs(spark, scale, request):
    folder = request.getfixturevalue(scale)
    got = [tuple(r) for r in jobs.near_duplicate_labels(spark, folder).collect()]
    assert_same_rows(got, ref.near_pairs(_labels(folder, False), 2), "near_duplicate_labels")


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_label_clusters_match_union_find(spark, scale, request):
    folder = request.getfixturevalue(scale)
    got = [tuple(r) for r in jobs.label_clusters(spark, folder).collect()]
    assert_same_rows(got, ref.clusters(_labels(folder, True), 2), "label_clusters")


def test_label_clusters_chain_transitively(spark):
    from faultline.operators.catalog import label_clusters
    # Made-up labels: a chain a-b-c where a and c are four edits apart.
    rows = [(1, "01", "001", "order pay"), (2, "01", "002", "order pax"),
            (3, "01", "003", "ordex pax"), (4, "01", "004", "ordxx pxx"),
            (5, "02", "001", None), (6, "02", "002", "  Refund   Now ")]
    cat = spark.createDataFrame(rows, "id bigint, sys_code string, busi_code string, busi_desc string")
    got = sorted(tuple(r) for r in label_clusters(cat).collect())
    assert got == [
        ("01", "order pax", "order pax", 4),
        ("01", "order pay", "order pax", 4),
        ("01", "ordex pax", "order pax", 4),
        ("01", "ordxx pxx", "order pax", 4),
        ("02", "refund now", "refund now", 1),
    ]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_scrub_matches_rule_by_rule_rewrite(spark, scale, request):
    folder = request.getfixturevalue(scale)
    rules = ref.table(folder, "scrub_rules")
    got = {r.row_key: r.scrubbed for r in jobs.scrub_message_text(spark, folder).collect()}
    decoded = {r.row_key: r.throwable_desc
               for r in jobs._decoded(spark, folder, ("errId", "throwableDesc")).collect()}
    assert set(got) == set(decoded)
    bad = [k for k, t in decoded.items() if got[k] != ref.scrub(t, rules)]
    assert not bad, bad[:3]


def test_scrub_one_pass_leftmost_then_lowest_id(spark):
    from faultline.operators.text import scrub_text
    rules = spark.createDataFrame(
        [(1, "replace", "ab", "X", False, 1), (2, "replace", "abc", "Y", False, 1),
         (3, "replace", "B", "Z", True, 1), (4, "replace", "", "E", False, 1),
         (5, "remove_start", "X", None, False, 2), (6, "chars", "cd", "C", False, 3)],
        "rule_id bigint, kind string, search string, replacement string, ignore_case boolean, priority int")
    texts = spark.createDataFrame([("k1", "abcab"), ("k2", "xbB"), ("k3", None), ("k4", "")],
                                  "row_key string, throwable_desc string")
    got = dict((r.row_key, r.scrubbed) for r in scrub_text(texts, rules).collect())
    # "abcab": ab -> X at 0, then "c", then ab -> X; remove_start drops the first X; c -> C.
    assert got == {"k1": "CX", "k2": "xZZ", "k3": None, "k4": ""}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_text_quality_profile_brute_force(spark, scale, request):
    folder = request.getfixturevalue(scale)
    got = {(r.sys_code, r.field): tuple(r)[2:] for r in jobs.text_quality_profile(spark, folder).collect()}
    rows = jobs._decoded(spark, folder, ("errId", "sysCode", "busiDesc", "errDesc", "throwableDesc")).collect()
    expect = {}
    for field, col in (("busiDesc", "busi_desc"), ("errDesc", "err_desc"), ("throwableDesc", "throwable_desc")):
        groups = {}
        for r in rows:
            groups.setdefault(r.sys_code, []).append(getattr(r, col))
        for sys_code, vals in groups.items():
            nn = [v for v in vals if v is not None]
            ws = ref.WHITESPACE
            prefix = ""
            if len(nn) == len(vals) and nn:
                lo, hi = min(nn, key=lambda s: s.encode()), max(nn, key=lambda s: s.encode())
                n = 0
                while n < min(len(lo), len(hi)) and lo[n] == hi[n]:
                    n += 1
                prefix = lo[:n]
            expect[(sys_code, field)] = (
                len(vals), len(vals) - len(nn), sum(v is None or v == "" for v in vals),
                sum(v is None or all(c in ws for c in v) for v in vals),
                sum(any(c in ws for c in v) for v in nn),
                sum(v != "" and all(c.isalpha() for c in v) for v in nn),
                sum(v != "" and all(c.isdecimal() for c in v) for v in nn),
                min((len(v) for v in nn), default=None), max((len(v) for v in nn), default=None),
                prefix)
    assert got == expect


def test_char_mapping_is_simultaneous(spark):
    from faultline.operators.text import map_chars
    df = spark.createDataFrame([("abcab",), (None,), ("x\t　y",)], "s string")
    got = [tuple(r) for r in df.select(map_chars(df.s, "ab", "ba").alias("swap"),
                                       map_chars(df.s, "\t　c", " ").alias("drop")).collect()]
    assert got == [("bacba", "abab"), (None, None), ("x\t　y", "x y")]


def test_more_rewrite_kinds(spark):
    from faultline.operators.text import scrub_text
    rules = spark.createDataFrame(
        [(1, "remove", "ab", None, False, 1), (2, "replace_once", "X", "Y", True, 2),
         (3, "chomp", "", None, False, 3)],
        "rule_id bigint, kind string, search string, replacement string, ignore_case boolean, priority int")
    texts = spark.createDataFrame([("k1", "abxabx\n\n"), ("k2", "AB\r\n"), ("k3", None)],
                                  "row_key string, throwable_desc string")
    got = {r.row_key: r.scrubbed for r in scrub_text(texts, rules).collect()}
    assert got == {"k1": "Yx\n", "k2": "AB", "k3": None}
