"""Reports over the ingested table equal the reports over the raw export."""

import os

import pytest

from faultline.plans import from_ingested, jobs, pipelines
from tests.helpers import normalize


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_reports_from_ingested_table(spark, scale, request, scratch_dir):
    folder = request.getfixturevalue(scale)
    out, bad = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "bad")
    pipelines.run_ingest(spark, os.path.join(folder, "err_messages.parquet"), out, bad)
    table = spark.read.parquet(out)
    recent = from_ingested.recent_report(table, jobs.AS_OF, jobs.MINUTES)
    assert normalize(map(tuple, recent.collect())) == \
        normalize(map(tuple, jobs.recent_report(spark, folder).collect()))
    backlog = from_ingested.backlog_report(table, jobs.AS_OF, jobs._roster(spark, folder))
    assert normalize(map(tuple, backlog.collect())) == \
        normalize(map(tuple, jobs.backlog_report(spark, folder).collect()))


def test_recent_report_prunes_partitions(spark, sf001, scratch_dir):
    out, bad = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "bad")
    pipelines.run_ingest(spark, os.path.join(sf001, "err_messages.parquet"), out, bad)
    df = from_ingested.recent_report(spark.read.parquet(out), jobs.AS_OF, jobs.MINUTES)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan
    assert "from_json" not in plan


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_analytics_from_ingested_table(spark, scale, request, scratch_dir):
    folder = request.getfixturevalue(scale)
    out, bad = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "bad")
    pipelines.run_ingest(spark, os.path.join(folder, "err_messages.parquet"), out, bad)
    table = spark.read.parquet(out)
    pairs = [
        (from_ingested.count_hierarchy_all(table), jobs.count_hierarchy_all(spark, folder)),
        (from_ingested.period_report(table, "day"), jobs.period_report_daily(spark, folder)),
        (from_ingested.system_daily_summary(table), jobs.system_daily_summary(spark, folder)),
    ]
    for a, b in pairs:
        assert normalize(map(tuple, a.collect())) == normalize(map(tuple, b.collect()))
