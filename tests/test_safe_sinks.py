"""Appends that can be retried and snapshots that readers never see half written."""

import uuid

import pytest
from pyspark.sql import functions as F

from faultline.plans.pipelines import run_replace
from faultline.sources.sinks import Target, append_counts, publish_snapshot, read_count_history, read_snapshot

COUNTS = "code string, warn_count long, error_count long, created_time string, process_status string"


def counts(spark, *codes):
    return spark.createDataFrame([(c, 1, 2, "2026-03-20 12:00:30", None) for c in codes], COUNTS)


def stored(spark, target):
    return sorted(r["code"] for r in read_count_history(spark, target).collect())


@pytest.fixture(params=["path", "table"])
def target(request, scratch_dir):
    if request.param == "path":
        return Target(path=f"{scratch_dir}/counts")
    return Target(table=f"counts_{uuid.uuid4().hex}")


def test_retried_run_leaves_each_row_once(spark, target):
    append_counts(counts(spark, "01", "02"), target, run_id="monday")
    append_counts(counts(spark, "03"), target, run_id="tuesday")
    broken = counts(spark, "04", "05").repartition(2).withColumn(
        "code", F.when(F.col("code") == "05", F.raise_error(F.lit("lost"))).otherwise(F.col("code")))
    with pytest.raises(Exception, match="lost"):
        append_counts(broken, target, run_id="wednesday")
    assert stored(spark, target) == ["01", "02", "03"]
    for _ in range(2):
        append_counts(counts(spark, "04", "05"), target, run_id="wednesday")
    assert stored(spark, target) == ["01", "02", "03", "04", "05"]


def test_jdbc_tables_take_no_run_id(spark):
    with pytest.raises(ValueError, match="JDBC"):
        append_counts(counts(spark, "01"), Target(jdbc_url="jdbc:none", table="counts"), run_id="monday")


def test_readers_see_one_whole_version(spark, scratch_dir):
    path = f"{scratch_dir}/catalog"
    publish_snapshot(counts(spark, "01", "02"), path)
    before = read_snapshot(spark, path)
    broken = counts(spark, "03").select(F.raise_error(F.lit("lost")).cast("string").alias("code"))
    with pytest.raises(Exception, match="lost"):
        publish_snapshot(broken, path)
    assert sorted(r["code"] for r in read_snapshot(spark, path).collect()) == ["01", "02"]
    run_replace(before.unionByName(counts(spark, "04")), path)  # merged from the version it replaces
    assert before.count() == 2
    assert sorted(r["code"] for r in read_snapshot(spark, path).collect()) == ["01", "02", "04"]
