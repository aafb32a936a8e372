"""Streaming operators end with the batch answer, across a restart.

All messages here are made up for the test.
"""

import datetime as dt
import json
import os

from faultline.schema import MESSAGES


def _msg(key_prefix, n, created, written, err_id=None):
    key = f"{key_prefix}20240115100000{n:03d}"
    return (key, json.dumps({"errId": err_id or key}), created, "0", written)


def _write(spark, rows, path):
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("overwrite").parquet(path)


T0 = dt.datetime(2024, 1, 15, 10, 0)
HEARTBEAT = ("19" + "9" * 28, None, "2099-01-01 00:00:00", None, dt.datetime(2099, 1, 1))
# A second heartbeat closes the first one's first-copy session.
HEARTBEAT2 = ("18" + "9" * 28, None, "2099-01-11 00:00:00", None, dt.datetime(2099, 1, 11))


def test_live_backlog_replayed_batch_changes_nothing(spark, scratch_dir):
    from faultline.streaming.keyed import BacklogBySystem
    schema = "row_key string, process_status string, write_ts timestamp_ntz"
    k1, k2, k3 = ("1004" + "0" * 26, "1005" + "0" * 26, "2004" + "1" * 26)
    current = spark.createDataFrame([(k1, "0", T0), (k2, "0", T0), (k3, "2", T0)], schema)
    live = BacklogBySystem(current, os.path.join(scratch_dir, "live"))
    ups = "row_key string, process_status string, updated_at timestamp_ntz, handler string, changes bigint"
    b0 = spark.createDataFrame([(k1, "2", T0 + dt.timedelta(hours=1), "h", 1)], ups)
    b1 = spark.createDataFrame([(k3, "0", T0 + dt.timedelta(hours=2), "h", 1),
                                ("9999", "0", T0 + dt.timedelta(hours=2), "h", 1)], ups)
    live.apply(b0, 0)
    live.apply(b1, 1)
    first = sorted(tuple(r) for r in live.read(spark).collect())
    live.apply(b1, 1)  # the same batch delivered again after a restart
    assert sorted(tuple(r) for r in live.read(spark).collect()) == first == [("04", 1), ("05", 1)]


def test_live_backlog_computes_each_batch_once(spark, scratch_dir):
    from pyspark.sql import functions as F

    from faultline.streaming.keyed import BacklogBySystem
    key = "1004" + "0" * 26
    current = spark.createDataFrame([(key, "0", T0)], "row_key string, process_status string, write_ts timestamp_ntz")
    live = BacklogBySystem(current, os.path.join(scratch_dir, "live"))
    seen = spark.sparkContext.accumulator(0)

    def count(status):
        seen.add(1)
        return status

    batch = spark.createDataFrame(
        [(key, "2", T0 + dt.timedelta(hours=1), "h", 1)],
        "row_key string, process_status string, updated_at timestamp_ntz, handler string, changes bigint")
    live.apply(batch.withColumn("process_status", F.udf(count).asNondeterministic()("process_status")), 0)
    assert seen.value == 1
    assert [tuple(r) for r in live.read(spark).collect()] == [("04", 0)]
