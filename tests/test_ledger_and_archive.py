"""The hourly ledger run by run, the archive's moves, and the frequent-code sketch."""

import datetime as dt
import os

from pyspark.sql import functions as F

from faultline.operators import ledger
from faultline.operators.analytics import heavy_hitters
from faultline.operators.archive import move_finished
from faultline.operators.versions import current_rows
from faultline.operators.workflow import apply_status_updates
from faultline.plans import jobs
from faultline.sources.sinks import read_snapshot
from faultline.sources.tables import read_table


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ledger_sums_to_a_recount(spark, sf0001):
    book = jobs.hourly_count_ledger(spark, sf0001)
    for period, report in (("hour", jobs.period_report_hourly), ("week", jobs.period_report_weekly)):
        counted = report(spark, sf0001).where("warn_count + error_count > 0")
        assert rows_of(ledger.ledger_totals(book, period)) == rows_of(counted.drop("period_end"))


def test_nightly_runs_and_repeats_give_the_same_ledger(spark, sf0001, scratch_dir):
    messages = read_table(spark, sf0001, "err_messages")
    at_once = ledger.hourly_changes(messages)
    path = os.path.join(scratch_dir, "ledger")
    middle = [dt.date(2026, 3, 12), dt.date(2026, 3, 13)]
    ledger.append_changes(ledger.hourly_changes(messages, until=middle[0]), path)
    for _ in range(2):  # the second run is repeated, as after a failure
        ledger.append_changes(ledger.hourly_changes(messages, after=middle[0], until=middle[1]), path)
    ledger.append_changes(ledger.hourly_changes(messages, after=middle[1]), path)
    assert rows_of(ledger.read_ledger(spark, path)) == rows_of(at_once)


def test_late_message_changes_its_own_hour_only(spark, sf0001):
    messages = read_table(spark, sf0001, "err_messages")
    last = messages.agg(F.max("write_ts")).first()[0]
    moved = messages.where("mes_value LIKE '{%' AND row_key LIKE '10%'").orderBy("row_key").limit(1).withColumns({
        "write_ts": F.lit(last + dt.timedelta(days=2)).cast("timestamp_ntz"),
        "create_date": F.lit("2026-01-05 07:30:00")})
    changes = ledger.hourly_changes(messages.unionByName(moved), after=last.date() + dt.timedelta(days=1)).collect()
    assert {r.period_start for r in changes if r.warn_change > 0} == {dt.datetime(2026, 1, 5, 7)}
    assert sum(r.warn_change for r in changes) in (0, 3)


def test_archive_and_store_share_out_all_messages(spark, sf0001, scratch_dir):
    messages = read_table(spark, sf0001, "err_messages")
    updates = read_table(spark, sf0001, "status_updates")
    archive, store = (os.path.join(scratch_dir, n) for n in ("archive", "store"))
    cutoff = dt.datetime(2026, 3, 22)

    def move(rows, source):
        return move_finished(rows, apply_status_updates(current_rows(rows), updates), cutoff, archive, store,
                             source).select("row_key").collect()

    first = move(messages, "export")
    assert first and len(move(messages, "export")) == len(first)  # as after a failure before the switch
    assert move(read_snapshot(spark, store), "second") == []
    kept = {r[0] for r in read_snapshot(spark, store).select("row_key").distinct().collect()}
    gone = [r[0] for r in spark.read.parquet(archive).select("row_key").collect()]
    assert len(gone) == len(set(gone)) == len(first)
    assert not kept & set(gone)
    assert kept | set(gone) == {r[0] for r in messages.select("row_key").distinct().collect()}


def test_frequent_codes_within_bounds_among_a_million(spark):
    # Every third row has one of 40 common codes, every other row a code of its own.
    n = 1_500_000
    common = F.floor(F.pow(F.rand(3), 3) * 40).cast("int")
    code = F.when(F.col("id") % 3 == 0, F.format_string("c%07d", common)).otherwise(F.format_string("%08d", "id"))
    rows = spark.range(0, n, 1, 8).select(F.concat(F.lit("20"), code).alias("err_id"))
    true = dict(rows.groupBy(F.substring("err_id", 3, 8)).count().where(f"count > {n // 1000}").collect())
    found = dict(heavy_hitters(rows, 0.01).collect())
    assert {c for c, k in true.items() if k >= 0.01 * n} <= set(found)
    assert all(true[c] >= 0.009 * n and abs(k - true[c]) <= 0.001 * n for c, k in found.items())


def test_sketch_of_no_rows(spark):
    assert heavy_hitters(spark.createDataFrame([], "err_id string")).collect() == []
