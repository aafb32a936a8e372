"""Scheduled pipelines: reports with their sinks, as a data team runs them.

Each pipeline is one function that reads the message table, computes its
report(s) as lazy plans and writes them out:

* the backlog pipeline writes untagged record lines to a folder (replacing
  the previous run's) and appends the count rows to the count table;
* the recent pipeline writes tagged record lines (counts and catalog) to one
  folder and appends counts and catalog rows to their tables, reading the
  shared window selection once (persisted for both reports);
* the ingest pipeline loads raw exports into a clean table partitioned by
  event date, with malformed payloads set aside with their reason;
* the merge pipelines replace their keyed tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.text import is_blank
from faultline.functions.times import event_time
from faultline.operators.counts import business_catalog, count_hierarchy, stamp_report
from faultline.operators.payload import keep_rows, with_payload
from faultline.operators.versions import current_rows
from faultline.plans import reports as R
from faultline.schema import TAG_CATALOG, TAG_COUNTS
from faultline.sources import records as rec
from faultline.sources.sinks import Target, append_catalog, append_counts, publish_snapshot, replace_snapshot


def _write_quarantine(rows: DataFrame, path: str | None) -> None:
    if path is not None:
        bad = keep_rows(rows, F.col("reason").isNotNull(), ["row_key", "mes_value", "reason"])
        replace_snapshot(bad, path)


def run_backlog(messages: DataFrame, roster: DataFrame, as_of: str, records_path: str,
                counts_target: Target | None = None,
                quarantine_path: str | None = None, run_id: str | None = None) -> DataFrame:
    """Backlog report -> record folder -> count table.  Returns the loaded rows.

    With ``quarantine_path`` the run's malformed payloads are written there
    with their reason (replacing the previous run's).  A retry with the same
    ``run_id`` replaces the rows that the failed attempt appended.
    """
    report = R.backlog_report(messages, as_of, roster)
    rec.write_records(report, records_path, tagged=False)
    _write_quarantine(R.backlog_rows(messages), quarantine_path)
    loaded = rec.read_count_records(messages.sparkSession, records_path, keyed=True)
    if counts_target is not None:
        append_counts(loaded, counts_target, run_id)
    return loaded


def run_recent(messages: DataFrame, as_of: str, minutes: int, records_path: str,
               counts_target: Target | None = None,
               catalog_target: Target | None = None,
               quarantine_path: str | None = None,
               run_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Recent counts and catalog -> tagged record folder -> count and catalog tables.

    A retry with the same ``run_id`` replaces the rows that the failed attempt
    appended to either table.
    """
    rows = R.recent_rows(messages, as_of, minutes, fields=R.CATALOG_FIELDS)
    _write_quarantine(rows, quarantine_path)
    rows = keep_rows(rows, F.col("counted"),
                     ["row_key", "err_id", "sys_code", "busi_code", "busi_desc"])
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = stamp_report(count_hierarchy(rows), as_of, None)
        catalog = business_catalog(rows)
        rec.write_records(counts, records_path, tagged=True, catalog=catalog)
    finally:
        rows.unpersist()
    spark = messages.sparkSession
    loaded_counts = rec.read_tagged_records(spark, records_path, TAG_COUNTS)
    loaded_catalog = rec.read_tagged_records(spark, records_path, TAG_CATALOG)
    if counts_target is not None:
        append_counts(loaded_counts, counts_target, run_id)
    if catalog_target is not None:
        append_catalog(loaded_catalog, catalog_target, run_id)
    return loaded_counts, loaded_catalog


INGEST_FIELDS = ("errId", "sysCode", "busiCode")


def ingested(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of a raw export, one current row per key."""
    rows = with_payload(current_rows(messages.select(*R.MESSAGE_COLUMNS)), INGEST_FIELDS)
    err_id = F.when(~is_blank("err_id"), F.col("err_id"))
    clean = keep_rows(rows, F.col("reason").isNull(), [
        "row_key", err_id.alias("err_id"), "sys_code", "busi_code",
        F.substring(err_id, 1, 1).alias("level"), "create_date", "process_status",
        F.to_date(event_time("create_date")).alias("event_date")])
    bad = keep_rows(rows, F.col("reason").isNotNull(), ["row_key", "mes_value", "reason"])
    return clean, bad


def run_ingest(spark: SparkSession, source: str, table_path: str, quarantine_path: str,
               format: str = "parquet") -> None:
    """Load a raw export into the clean table and the quarantine table.

    The export is read with the explicit message schema.  Both outputs are
    replaced as a whole, so rerunning after a stop never duplicates rows; the
    clean table is partitioned by event date, undated rows in their own
    partition.
    """
    from faultline.sources.tables import read_messages

    clean, bad = ingested(read_messages(spark, source, format))
    # Rebalancing gives each date a few files of even size, however many tasks ran.
    replace_snapshot(clean.hint("rebalance", "event_date"), table_path, partition_by=["event_date"])
    replace_snapshot(bad, quarantine_path)


def run_replace(df: DataFrame, path: str) -> None:
    """Replace a keyed table (merged catalog, merged message table) with ``df``.

    Read it with :func:`faultline.sources.sinks.read_snapshot`; ``df`` may be
    merged from the version it replaces.
    """
    publish_snapshot(df, path)


def run_recent_extract(messages: DataFrame, as_of: str, minutes: int, path: str) -> None:
    """Write the window's raw (key, payload) pairs to ``path`` in row-key order.

    A range-partitioned sort: each file holds one contiguous key range and
    the files' part numbers follow the key order.
    """
    rows = R.current_in_window(messages, as_of, minutes)
    replace_snapshot(rows.select("row_key", "mes_value").orderBy("row_key"), path)


def run_decode(messages: DataFrame, path: str, quarantine_path: str) -> None:
    """Write the decoded message table and, separately, the quarantined rows."""
    replace_snapshot(R.decode_messages(messages), path)
    replace_snapshot(R.quarantine(messages), quarantine_path)
