"""Invariants of the reports and the shape of their physical plans."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultline.functions.text import clean_label
from faultline.plans import jobs


def _codes(df):
    return {r.code: (r.warn_count, r.error_count) for r in df.collect()}


def test_children_sum_to_parent(spark, sf001):
    counts = _codes(jobs.count_hierarchy_all(spark, sf001))
    for parent_len, child_len in ((2, 5), (5, 8)):
        sums = {}
        for code, (w, e) in counts.items():
            if len(code) == child_len:
                s = sums.setdefault(code[:parent_len], [0, 0])
                s[0] += w
                s[1] += e
        for parent, (w, e) in sums.items():
            assert counts[parent] == (w, e)


@pytest.mark.parametrize("name", ["backlog_report", "recent_report", "count_hierarchy_all",
                                  "business_catalog_all", "current_messages"])
def test_keys_are_unique(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    key = ["sys_code", "busi_code"] if name == "business_catalog_all" else \
        (["row_key"] if name == "current_messages" else ["code"])
    assert df.groupBy(*key).count().where("count > 1").count() == 0


def test_every_roster_code_in_backlog(spark, odd):
    codes = set(_codes(jobs.backlog_report(spark, odd)))
    roster = {r.sys_code for r in jobs.read_table(spark, odd, "sys_roster").collect()}
    assert roster - {""} <= codes


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from faultline.plans import reports as R
    msgs = jobs._messages(spark, sf001)
    roster = jobs._roster(spark, sf001)
    a = _codes(R.backlog_report(msgs, jobs.AS_OF, roster))
    shuffled = msgs.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    b = _codes(R.backlog_report(shuffled, jobs.AS_OF, roster))
    assert a == b


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["backlog_report", "recent_report", "recent_catalog"])
def test_plan_reads_payloads_once_with_pushed_range_and_no_python(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = _plan(df)
    schemas = re.findall(r"ReadSchema: struct<(row_key[^>]*)>", plan)
    assert sum("mes_value" in s for s in schemas) == 1
    # A recent window first looks up its keys, reading no payload.
    assert len(schemas) == (1 if name == "backlog_report" else 2)
    assert "GreaterThanOrEqual(row_key,100000000000000000000000000000)" in plan
    assert "Python" not in plan
    assert plan.count("from_json") == 1


def test_report_scans_only_needed_columns(spark, sf001):
    plan = _plan(jobs.backlog_report(spark, sf001))
    scan = [line for line in plan.splitlines() if "err_messages" in line][0]
    assert "write_ts" in scan and "mes_value" in scan and "create_date" not in scan


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aAbBéÉ 中\t　 \n")), max_size=12),
                min_size=1, max_size=50))
def test_clean_label_laws(spark, labels):
    df = spark.createDataFrame([(s,) for s in labels], "s string")
    out = df.select(
        clean_label("s").alias("c"),
        clean_label(clean_label("s")).alias("cc"),
        clean_label(F.upper(F.concat(F.lit(" \t"), F.col("s"), F.lit("　")))).alias("cu"),
    ).collect()
    for r in out:
        assert r.c == r.cc
        assert r.c == r.cu or (r.c is not None and r.cu == r.c.upper().lower())
        if r.c is not None:
            assert r.c == r.c.strip(" \t\n　") and "  " not in r.c


@pytest.mark.parametrize("name", ["decode_messages", "payload_quarantine", "ingest_messages",
                                  "keyword_rule_hits", "count_hierarchy_all", "business_catalog_all",
                                  "period_report_daily", "window_over_window", "text_quality_profile"])
def test_payload_parsed_once(spark, sf001, name):
    """In the plan that ran: branches for rare rows may drop out once it is known that there are none."""
    df = getattr(jobs, name)(spark, sf001)
    df.collect()
    plan = _plan(df).split("== Initial Plan ==")[0]
    assert plan.count("from_json") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["status_funnel", "stuck_in_progress", "backlog_history", "backlog_forecast"])
def test_status_jobs_read_no_payload(spark, sf001, name):
    assert "mes_value" not in _plan(getattr(jobs, name)(spark, sf001))
