"""Round trips through the record folders and table sinks."""

import os

from pyspark.sql import functions as F

from faultline.plans import jobs, pipelines
from faultline.sources import records as rec
from faultline.sources.sinks import Target, append_counts, read_count_history, replace_snapshot
from tests.helpers import normalize


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


def test_tagged_records_round_trip_across_files(spark, sf001, scratch_dir):
    report = jobs.recent_report(spark, sf001)
    catalog = jobs.recent_catalog(spark, sf001)
    path = os.path.join(scratch_dir, "tagged")
    lines = rec.tagged_lines(rec.tagged_union(report, catalog)).repartition(5)
    rec.write_lines(lines, path)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) > 1
    assert _rows(rec.read_tagged_records(spark, path)) == _rows(report)
    assert _rows(rec.read_tagged_records(spark, path, "busiInfo")) == _rows(catalog)


def test_tagged_line_layout_keeps_nulls(spark):
    counts = spark.createDataFrame([("04", 3, 2, "2024-01-15 10:10:30", None)],
                                   "code string, warn_count bigint, error_count bigint, "
                                   "created_time string, process_status string")
    cat = spark.createDataFrame([("001", None, "04")], "busi_code string, busi_desc string, sys_code string")
    got = sorted(r.value for r in rec.tagged_lines(rec.tagged_union(counts, cat)).collect())
    assert got == [
        '0\tbusiInfo\t{"id":null,"busiCode":"001","busiDesc":null,"sysId":null,"sysDesc":null,"sysCode":"04"}',
        '0\tmesAllProcessReq\t{"id":null,"code":"04","warnCount":3,"errorCount":2,'
        '"createdTime":"2024-01-15 10:10:30","processStatus":null}',
    ]


def test_reader_trims_tag_and_skips_other_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines")
    lines = spark.createDataFrame(
        [('0\t mesAllProcessReq \t{"id":null,"code":"05","warnCount":1,"errorCount":0,'
          '"createdTime":"t","processStatus":"0"}',),
         ('0\tbusiInfo\t{"busiCode":"001"}',), ("garbage",)], "value string")
    rec.write_lines(lines, path)
    assert _rows(rec.read_tagged_records(spark, path)) == [("05", 1, 0, "t", "0")]


def test_backlog_pipeline_rerun_replaces_folder_and_appends_table(spark, sf001, scratch_dir):
    msgs = jobs._messages(spark, sf001)
    roster = jobs._roster(spark, sf001)
    folder = os.path.join(scratch_dir, "backlog")
    target = Target(path=os.path.join(scratch_dir, "counts"))
    first = _rows(pipelines.run_backlog(msgs, roster, jobs.AS_OF, folder, target))
    second = _rows(pipelines.run_backlog(msgs, roster, jobs.AS_OF, folder, target))
    assert first == second == _rows(jobs.backlog_report(spark, sf001))
    stored = read_count_history(spark, target)
    assert stored.count() == 2 * len(first)


def test_recent_pipeline_loads_counts_and_catalog(spark, sf001, scratch_dir):
    counts_t = Target(path=os.path.join(scratch_dir, "c"))
    cat_t = Target(path=os.path.join(scratch_dir, "k"))
    c, k = pipelines.run_recent(jobs._messages(spark, sf001), jobs.AS_OF, jobs.MINUTES,
                                os.path.join(scratch_dir, "r"), counts_t, cat_t)
    assert _rows(c) == _rows(jobs.recent_report(spark, sf001))
    assert _rows(cat_t.read(spark)) == _rows(jobs.recent_catalog(spark, sf001))


def test_ingest_partitions_by_event_date_and_rerun_replaces(spark, odd, scratch_dir):
    out, bad = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "bad")
    src = os.path.join(odd, "err_messages.parquet")
    pipelines.run_ingest(spark, src, out, bad)
    pipelines.run_ingest(spark, src, out, bad)
    clean = spark.read.parquet(out)
    assert clean.count() == jobs.ingest_messages(spark, odd).count()
    assert clean.groupBy("row_key").count().where("count > 1").count() == 0
    assert any(p.startswith("event_date=__HIVE_DEFAULT_PARTITION__") for p in os.listdir(out))
    assert _rows(spark.read.parquet(bad)) == _rows(jobs.payload_quarantine(spark, odd))


def test_replace_snapshot_is_idempotent(spark, scratch_dir):
    df = spark.range(10).withColumn("k", F.col("id") % 3)
    path = os.path.join(scratch_dir, "snap")
    replace_snapshot(df, path)
    replace_snapshot(df, path)
    assert spark.read.parquet(path).count() == 10


def test_count_history_keeps_duplicates(spark, scratch_dir):
    rows = [("04", 1, 0, "t", None)] * 2
    df = spark.createDataFrame(rows, "code string, warn_count bigint, error_count bigint, "
                                     "created_time string, process_status string")
    t = Target(path=os.path.join(scratch_dir, "hist"))
    append_counts(df, t)
    assert read_count_history(spark, t).count() == 2


def test_extract_files_follow_key_order(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "extract")
    pipelines.run_recent_extract(jobs._messages(spark, sf001), jobs.AS_OF, jobs.MINUTES, path)
    parts = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    keys = []
    for part in parts:
        keys.extend(r.row_key for r in spark.read.parquet(os.path.join(path, part)).collect())
    assert keys == sorted(keys)
    assert keys == [r.row_key for r in jobs.recent_extract(spark, sf001).collect()]


def test_decode_and_quarantine_outputs(spark, odd, scratch_dir):
    out, bad = os.path.join(scratch_dir, "dec"), os.path.join(scratch_dir, "q")
    pipelines.run_decode(jobs._messages(spark, odd), out, bad)
    assert spark.read.parquet(out).count() == jobs.decode_messages(spark, odd).count()
    assert _rows(spark.read.parquet(bad)) == _rows(jobs.payload_quarantine(spark, odd))


def test_backlog_run_writes_quarantine(spark, odd, scratch_dir):
    q = os.path.join(scratch_dir, "bq")
    pipelines.run_backlog(jobs._messages(spark, odd), jobs._roster(spark, odd), jobs.AS_OF,
                          os.path.join(scratch_dir, "br"), quarantine_path=q)
    reasons = {r.reason for r in spark.read.parquet(q).collect()}
    assert reasons and reasons <= {"missing_payload", "not_json", "not_object", "short_id"}
