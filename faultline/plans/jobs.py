"""Named jobs: each reads the tables of one folder and returns its result.

Every job is a function ``(spark, folder, **params) -> DataFrame`` over the
tables stored as ``<folder>/<table>.parquet``.  Parameters default to the
values a scheduled run uses; pass others to rerun for another time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.codes import is_error, is_warning
from faultline.functions.times import event_time as event_time_of
from faultline.functions.times import as_utc_instant, floor_seconds_between, parse_report_time, window_bounds
from faultline.operators import alerts
from faultline.operators import analytics as A
from faultline.operators.archive import move_finished
from faultline.operators.clusters import exception_text_clusters as clusters
from faultline.operators.forecast import backlog_forecast as forecast
from faultline.operators import catalog as K
from faultline.operators import counts as C
from faultline.operators import history as H
from faultline.operators import ledger as L
from faultline.operators import periods as P
from faultline.operators import snapshots as S
from faultline.operators import text as X
from faultline.operators import workflow as W
from faultline.operators.filters import (
    filter_key_range,
    filter_status,
    filter_system_history,
    system_history_bounds,
)
from faultline.operators.payload import keep_rows, with_payload
from faultline.operators.versions import current_rows, earliest_rows
from faultline.plans import pipelines as PL
from faultline.plans import reports as R
from faultline.schema import PAYLOAD_FIELDS
from faultline.session import scratch_path, staged
from faultline.sources import records as rec
from faultline.sources.sinks import read_count_history as _read_count_history
from faultline.sources.sinks import replace_snapshot
from faultline.sources.tables import read_table

AS_OF = "2026-03-20 12:00:30"
MINUTES = 1440


def _as_utc(df: DataFrame, *cols: str) -> DataFrame:
    """Expose stored wall-clock times (no zone) as UTC instants (TIMESTAMP).

    Work inside the jobs stays on TIMESTAMP_NTZ, so no arithmetic depends on
    the session zone; only the published columns change type.
    """
    return df.withColumns({c: as_utc_instant(F.col(c)) for c in cols})


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "err_messages")


def _roster(spark: SparkSession, folder: str) -> DataFrame:
    return C.roster_codes(read_table(spark, folder, "sys_roster"))


# -- reports ----------------------------------------------------------------

def backlog_report(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Unprocessed counts per code, zero-filled for roster systems."""
    return R.backlog_report(_messages(spark, folder), as_of, _roster(spark, folder))


def valid_backlog_report(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """The backlog report over valid messages only (key flag '0')."""
    return R.backlog_report(_messages(spark, folder), as_of, _roster(spark, folder),
                            valid_only=True)


def recent_report(spark: SparkSession, folder: str, as_of: str = AS_OF,
                  minutes: int = MINUTES) -> DataFrame:
    """Counts of the last ``minutes`` per code, both window ends inclusive."""
    return R.recent_report(_messages(spark, folder), as_of, minutes)


def recent_report_half_open(spark: SparkSession, folder: str, as_of: str = AS_OF,
                            minutes: int = MINUTES) -> DataFrame:
    """The recent report over ``[lo, hi)`` so consecutive runs never overlap."""
    return R.recent_report(_messages(spark, folder), as_of, minutes, closed="left")


def recent_catalog(spark: SparkSession, folder: str, as_of: str = AS_OF,
                   minutes: int = MINUTES) -> DataFrame:
    """Business pairs of the recent window with their latest label."""
    return R.recent_catalog(_messages(spark, folder), as_of, minutes)


def count_hierarchy_all(spark: SparkSession, folder: str) -> DataFrame:
    """All-time counts per system, business and error code."""
    return R.count_hierarchy_all(_messages(spark, folder)).select(
        "code", "warn_count", "error_count")


def business_catalog_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every business pair ever seen, with its latest label and message count."""
    return R.business_catalog_all(_messages(spark, folder))


def silent_systems(spark: SparkSession, folder: str) -> DataFrame:
    """Roster systems with no unprocessed message."""
    roster = read_table(spark, folder, "sys_roster")
    roster = roster.where(F.col("sys_code") != "").groupBy("sys_code").agg(
        F.first("sys_desc", ignorenulls=True).alias("sys_desc"))
    counts = R.backlog_counts(_messages(spark, folder)).where(F.length("code") == 2)
    return C.silent_systems(counts, roster)


def backlog_with_system_names(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """System-level backlog rows labelled with roster names, off-roster ones flagged."""
    roster_tbl = read_table(spark, folder, "sys_roster")
    named = (roster_tbl.where(F.col("sys_code") != "")
             .groupBy(F.col("sys_code").alias("code"))
             .agg(F.first("sys_desc", ignorenulls=True).alias("sys_desc"))
             .withColumn("on_roster", F.lit(True)))
    report = R.backlog_report(_messages(spark, folder), as_of, named.select("code"))
    systems = report.where(F.length("code") == 2)
    return systems.join(named, "code", "left").select(
        "code", "sys_desc", F.coalesce("on_roster", F.lit(False)).alias("on_roster"),
        "warn_count", "error_count")


def drill_down_sys_err(spark: SparkSession, folder: str, parent: str = "12001") -> DataFrame:
    """System-error level counts beneath one business code."""
    return R.drill_down_report(_messages(spark, folder), parent, 11)


# -- message selections -----------------------------------------------------

def current_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One current version per row key, with the number of stored versions."""
    rows = current_rows(_messages(spark, folder), versions=True).select(
        "row_key", "mes_value", "create_date", "process_status", "write_ts", "versions")
    return _as_utc(rows, "write_ts")


def key_range_messages(spark: SparkSession, folder: str, valid_only: bool = False) -> DataFrame:
    """Current messages whose key lies in the report range."""
    return _as_utc(R.current_in_range(_messages(spark, folder), valid_only), "write_ts")


def unprocessed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Current in-range messages still waiting for processing."""
    rows = filter_status(R.current_in_range(_messages(spark, folder)))
    return rows.select("row_key", "mes_value", "create_date", "process_status")


def recent_window_messages(spark: SparkSession, folder: str, as_of: str = AS_OF,
                           minutes: int = MINUTES) -> DataFrame:
    """Current in-range messages created in the recent window."""
    rows = R.current_in_window(_messages(spark, folder), as_of, minutes)
    return rows.select("row_key", "mes_value", "create_date", "process_status")


def recent_extract(spark: SparkSession, folder: str, as_of: str = AS_OF,
                   minutes: int = MINUTES) -> DataFrame:
    """Raw key and payload of the recent window, in row-key order."""
    rows = R.current_in_window(_messages(spark, folder), as_of, minutes)
    return rows.select("row_key", "mes_value").orderBy("row_key")


def system_history_extract(spark: SparkSession, folder: str, sys_code: str = "12",
                           as_of: str = AS_OF, days: int = 10) -> DataFrame:
    """Ten days of one system's messages, valid and invalid."""
    msgs = _messages(spark, folder).select("row_key", "mes_value", "create_date",
                                           "process_status", "write_ts")
    # The key bounds depend only on the key, so they apply before the version
    # choice; the creation-time test needs the current row.
    _, _, low_key, high_key = system_history_bounds(sys_code, as_of, days)
    k = F.col("row_key")
    keyed = msgs.where((k >= F.lit(low_key)) & (k <= F.lit(high_key)))
    rows = filter_system_history(current_rows(keyed), sys_code, as_of, days)
    return rows.select("row_key", "mes_value", "create_date", "process_status")


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Current messages with usable payloads as typed columns."""
    return R.decode_messages(_messages(spark, folder))


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Current messages whose payload is unusable, with the reason."""
    return R.quarantine(_messages(spark, folder))


def read_count_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored count snapshots without the row id."""
    return _read_count_history(spark, read_table(spark, folder, "count_snapshots"))



# -- shared inputs ------------------------------------------------------------

def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "status_updates")


def _keep(df: DataFrame, condition, columns) -> DataFrame:
    return keep_rows(df, condition, columns)


def _counted_in_range(spark: SparkSession, folder: str, columns=("row_key", "err_id"),
                      event_time: bool = False) -> DataFrame:
    """Current in-range rows that feed the counts (usable payload, non-blank id)."""
    rows = R.all_rows(_messages(spark, folder))
    if event_time:
        rows = rows.withColumn("event_time", event_time_of("create_date"))
    return _keep(rows, F.col("counted"), columns)


def _counted_whole_table(spark: SparkSession, folder: str, columns,
                         fields=("errId",)) -> DataFrame:
    """Current rows of the whole table (no key range) that feed the counts."""
    rows = with_payload(current_rows(_messages(spark, folder)), fields)
    rows = rows.withColumn("event_time", event_time_of("create_date"))
    return _keep(rows, F.col("counted"), columns)


# -- workflow -------------------------------------------------------------------

# Enough to choose a key's current status: the status ranks before the payload
# among versions stored at the same time, so no payload is read or shuffled.
STATUS_COLUMNS = ["row_key", "process_status", "write_ts"]


def apply_status_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Current messages carrying the latest status from the change log."""
    applied = W.apply_status_updates(current_rows(_messages(spark, folder)), _updates(spark, folder))
    return _as_utc(applied, "status_time")


def status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per system: in-range messages by workflow state after applying changes."""
    current = R.current_in_range(_messages(spark, folder), columns=STATUS_COLUMNS)
    return W.status_funnel(W.apply_status_updates(current, _updates(spark, folder)))


def _resolution(spark: SparkSession, folder: str) -> DataFrame:
    msgs = R.current_in_range(_messages(spark, folder), columns=["row_key", "create_date",
                                                                  "process_status", "mes_value",
                                                                  "write_ts"])
    timed = msgs.select("row_key", event_time_of("create_date").alias("event_time")).where(
        F.col("event_time").isNotNull())
    return W.resolution_seconds(timed, _updates(spark, folder))


def resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per system: resolved messages and exact nearest-rank p50/p90 seconds."""
    q = W.exact_quantiles(_resolution(spark, folder), "sys_code", "seconds",
                          {"p50_seconds": 0.5, "p90_seconds": 0.9})
    return q.select("sys_code", "resolved", "p50_seconds", "p90_seconds")


def approx_resolution_quantiles(spark: SparkSession, folder: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Per system: resolved count and sketch-based p50/p90/p99 seconds."""
    q = _resolution(spark, folder).groupBy("sys_code").agg(
        F.count(F.lit(1)).alias("resolved"),
        F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("sys_code", "resolved",
                    F.col("_q")[0].alias("p50_seconds"),
                    F.col("_q")[1].alias("p90_seconds"),
                    F.col("_q")[2].alias("p99_seconds"))


def status_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Messages reopened after being marked done."""
    return _as_utc(W.status_regressions(_updates(spark, folder)), "done_at", "reopened_at")


def handler_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Changes per handler and day, messages touched and closes."""
    return W.handler_workload(_updates(spark, folder))


def orphan_status_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Changes naming no stored message."""
    return _as_utc(W.orphan_changes(_updates(spark, folder), _messages(spark, folder)), "updated_at")


def stuck_in_progress(spark: SparkSession, folder: str, as_of: str = AS_OF,
                      hours: int = 24) -> DataFrame:
    """Messages in progress for at least ``hours`` as of ``as_of``."""
    now = F.lit(parse_report_time(as_of)).cast("timestamp_ntz")
    msgs = _messages(spark, folder).where(F.col("write_ts") <= now).select(*STATUS_COLUMNS)
    ups = _updates(spark, folder).where(F.col("updated_at") <= now)
    applied = W.apply_status_updates(current_rows(msgs), ups)
    limit = now - F.make_dt_interval(hours=F.lit(hours))
    stuck = applied.where((F.col("process_status") == "1") & (F.col("status_time") <= limit))
    waited = F.floor(floor_seconds_between(F.col("status_time"), now) / 3600)
    return _as_utc(stuck.select("row_key", "status_time", waited.cast("bigint").alias("hours_waiting")),
                   "status_time")


# -- message analytics ------------------------------------------------------------

def level_flag_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per system, level and flag, across the whole table."""
    return A.level_flag_matrix(_counted_whole_table(spark, folder, ["row_key", "err_id"]))


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Replays and extra versions per system."""
    return A.duplicate_message_report(_messages(spark, folder))


def key_payload_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose row key disagrees with their payload."""
    rows = with_payload(current_rows(_messages(spark, folder)), ("errId", "sysCode", "busiCode"))
    is_object = F.col("reason").isNull() | (F.col("reason") == "short_id")
    kept = _keep(rows, is_object, ["row_key", "err_id", "sys_code", "busi_code"])
    return A.key_payload_mismatches(kept)


def system_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily dashboard row per system."""
    rows = _counted_whole_table(spark, folder, ["err_id", "process_status", "event_time"])
    return A.system_daily_summary(rows.where(F.col("event_time").isNotNull()))


def business_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each business's share of its system's messages."""
    return A.business_share(_counted_in_range(spark, folder))


def top_error_codes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five most frequent error codes per system."""
    return A.top_codes(_counted_in_range(spark, folder), k)


def heavy_hitter_errors(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Error codes with at least one percent of all counted messages."""
    return A.heavy_hitters(_counted_in_range(spark, folder), share)


def new_error_codes(spark: SparkSession, folder: str, as_of: str = AS_OF,
                    minutes: int = MINUTES) -> DataFrame:
    """Error codes first seen inside the recent window."""
    lo, hi = window_bounds(as_of, minutes)
    rows = _counted_in_range(spark, folder, ("err_id", "create_date"))
    return A.new_codes(rows, lo, hi)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """How late messages reach the store, per system."""
    first = earliest_rows(_messages(spark, folder).select("row_key", "write_ts", "create_date"))
    return A.late_arrivals(first.withColumn("event_time", event_time_of("create_date")))


def approx_distinct_messages_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct messages per system and event day."""
    rows = filter_key_range(_messages(spark, folder).select("row_key", "create_date"))
    rows = rows.select("row_key", event_time_of("create_date").alias("event_time")).where(
        F.col("event_time").isNotNull())
    return A.approx_distinct_daily(rows)


def window_over_window(spark: SparkSession, folder: str, as_of: str = AS_OF,
                       minutes: int = MINUTES) -> DataFrame:
    """System counts of the recent window next to those of the window before."""
    lo, hi = window_bounds(as_of, minutes)
    prev_lo, _ = window_bounds(lo, minutes)
    rows = with_payload(R.current_in_window(_messages(spark, folder), as_of, 2 * minutes), ("errId",))
    cd = F.col("create_date")
    in_cur = cd.isNull() | cd.between(lo, hi)
    in_prev = cd.isNull() | cd.between(prev_lo, lo)
    kept = _keep(rows, F.col("counted") & (in_cur | in_prev),
                 [F.col("err_id"), in_cur.alias("in_cur"), in_prev.alias("in_prev")])
    i = F.col("err_id")
    return kept.groupBy(F.substring(i, 3, 2).alias("code")).agg(
        F.count_if(F.col("in_cur") & is_warning(i)).alias("warn_count"),
        F.count_if(F.col("in_cur") & is_error(i)).alias("error_count"),
        F.count_if(F.col("in_prev") & is_warning(i)).alias("prev_warn_count"),
        F.count_if(F.col("in_prev") & is_error(i)).alias("prev_error_count"))


def _errors_with_time(spark: SparkSession, folder: str) -> DataFrame:
    rows = _counted_in_range(spark, folder, ("err_id", "event_time"), event_time=True)
    return rows.where(is_error("err_id") & F.col("event_time").isNotNull()).select(
        F.substring("err_id", 3, 2).alias("sys_code"), "event_time")


def error_burst_sessions(spark: SparkSession, folder: str, gap_seconds: int = 300,
                         min_errors: int = 20) -> DataFrame:
    """Bursts of errors per system, gaps of at most five minutes (times in UTC)."""
    sessions = A.error_sessions(_errors_with_time(spark, folder), gap_seconds, min_errors)
    return _as_utc(sessions, "session_start", "session_end")


def hourly_error_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Clock hours with errors above mean + 3 standard deviations of the system."""
    return A.hourly_anomalies(_errors_with_time(spark, folder))


def backlog_aging(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Backlog per system by age bucket, with the oldest age in days."""
    rows = R.backlog_rows(_messages(spark, folder), columns=R.MESSAGE_COLUMNS)
    rows = rows.withColumn("event_time", event_time_of("create_date"))
    return P.backlog_aging(_keep(rows, F.col("counted"), ["err_id", "event_time"]), as_of)


def _period(spark: SparkSession, folder: str, period: str) -> DataFrame:
    rows = _counted_in_range(spark, folder, ("err_id", "event_time"), event_time=True)
    return P.period_report(rows, period)


def period_report_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per clock hour of creation and code."""
    return _period(spark, folder, "hour")


def period_report_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per calendar day of creation and code."""
    return _period(spark, folder, "day")


def period_report_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per Monday-based week of creation and code."""
    return _period(spark, folder, "week")


def period_report_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per calendar month of creation and code."""
    return _period(spark, folder, "month")


def period_report(spark: SparkSession, folder: str, period: str = "day") -> DataFrame:
    """Counts per period (hour ... year, or all) of creation and code."""
    return _period(spark, folder, period)


# -- count snapshots ----------------------------------------------------------------

def snapshot_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Run-over-run change of each code's stored counts."""
    return S.snapshot_trend(read_table(spark, folder, "count_snapshots"))


def snapshot_rerun_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report runs appended to the count table more than once."""
    return S.rerun_duplicates(read_table(spark, folder, "count_snapshots"))


def count_reconciliation(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Latest stored backlog snapshot against a fresh backlog report."""
    stored = S.latest_backlog_snapshot(read_table(spark, folder, "count_snapshots"))
    return S.reconcile(stored, backlog_report(spark, folder, as_of))


# -- text and catalog ---------------------------------------------------------------

TEXT_FIELD_NAMES = ("errId", "sysCode", "busiDesc", "errDesc", "throwableDesc", "sysErrDesc")


def _decoded(spark: SparkSession, folder: str, fields=TEXT_FIELD_NAMES) -> DataFrame:
    """Current rows with a usable payload and the named fields."""
    rows = with_payload(current_rows(_messages(spark, folder).select(*R.MESSAGE_COLUMNS)), fields)
    cols = ["row_key"] + [c for c in rows.columns
                          if c not in R.MESSAGE_COLUMNS and c not in ("reason", "counted")]
    return _keep(rows, F.col("reason").isNull(), cols)


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "busi_catalog")


def text_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, blanks, character classes and lengths of the free-text fields per system."""
    return X.text_quality_profile(_decoded(spark, folder, ("errId", "sysCode", "busiDesc",
                                                           "errDesc", "throwableDesc")))


def keyword_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and occurrences per keyword rule and system."""
    rules = read_table(spark, folder, "keyword_rules")
    known = [name for name, _ in PAYLOAD_FIELDS]
    # At most one row per payload field.
    named = {r["field"] for r in rules.where(F.col("field").isin(known)).select("field").distinct().collect()}
    fields = ("errId", "sysCode", *sorted(named - {"errId", "sysCode"}))
    return X.keyword_rule_hits(_decoded(spark, folder, fields), rules)


def exception_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per system and exception class."""
    return X.exception_class_counts(_decoded(spark, folder, ("errId", "sysCode", "throwableDesc")))


def throwable_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct failure shapes (first line, digits masked) per system."""
    return X.throwable_signatures(_decoded(spark, folder, ("errId", "sysCode", "throwableDesc")))


def scrub_message_text(spark: SparkSession, folder: str) -> DataFrame:
    """Detail texts rewritten with the scrub rules."""
    return X.scrub_text(_decoded(spark, folder, ("errId", "throwableDesc")),
                        read_table(spark, folder, "scrub_rules"))


def normalize_create_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Payload creation times in one timestamp, canonical text and validity flag."""
    return X.normalize_create_dates(_decoded(spark, folder, ("errId", "createDate")))


def clean_business_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows with standardized labels."""
    return K.clean_business_labels(_catalog(spark, folder))


def catalog_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog pairs stored with more than one spelling of their label."""
    return K.label_conflicts(_catalog(spark, folder))


def merge_business_catalog(spark: SparkSession, folder: str, as_of: str = AS_OF,
                           minutes: int = MINUTES) -> DataFrame:
    """The recent window's catalog upserted into the stored catalog."""
    return K.merge_catalog(recent_catalog(spark, folder, as_of, minutes), _catalog(spark, folder))


def near_duplicate_labels(spark: SparkSession, folder: str, max_edits: int = 2) -> DataFrame:
    """Label pairs of one system within ``max_edits`` edits."""
    return K.near_duplicate_labels(_catalog(spark, folder), max_edits)


def label_clusters(spark: SparkSession, folder: str, max_edits: int = 2) -> DataFrame:
    """Clusters of cleaned labels per system joined through small edits."""
    return K.label_clusters(_catalog(spark, folder), max_edits)


# -- record interchange and ingestion -----------------------------------------------

def recent_tagged_records(spark: SparkSession, folder: str, as_of: str = AS_OF,
                          minutes: int = MINUTES) -> DataFrame:
    """Recent counts and catalog rows as tagged JSON records."""
    rows = R.recent_rows(_messages(spark, folder), as_of, minutes, fields=R.CATALOG_FIELDS)
    shared = staged(_keep(rows, F.col("counted"), ["row_key", "err_id", "sys_code", "busi_code", "busi_desc"]),
                    "recent-rows")
    return rec.tagged_union(C.stamp_report(C.count_hierarchy(shared), as_of, None), C.business_catalog(shared))


def load_tagged_records(spark: SparkSession, folder: str, as_of: str = AS_OF,
                        minutes: int = MINUTES, records_path: str | None = None) -> DataFrame:
    """Run the recent pipeline's record stage and read its count records back."""
    path = records_path or scratch_path(spark, "recent-records")
    counts, _ = PL.run_recent(_messages(spark, folder), as_of, minutes, path)
    return counts


def load_backlog_records(spark: SparkSession, folder: str, as_of: str = AS_OF,
                         records_path: str | None = None) -> DataFrame:
    """Run the backlog pipeline's record stage and read its records back."""
    path = records_path or scratch_path(spark, "backlog-records")
    return PL.run_backlog(_messages(spark, folder), _roster(spark, folder), as_of, path)


def ingest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, deduplicated message rows with their event date."""
    clean, _ = PL.ingested(_messages(spark, folder))
    return clean


# -- open-ended analyses ------------------------------------------------------------

def backlog_forecast(spark: SparkSession, folder: str, as_of: str = AS_OF,
                     days: int = 7) -> DataFrame:
    """Next-day backlog per system: exact backlog now plus its recent mean daily change."""
    return forecast(_messages(spark, folder), _updates(spark, folder),
                    read_table(spark, folder, "count_snapshots"), as_of, days)


def exception_text_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Families of similar exception texts across systems."""
    return clusters(_decoded(spark, folder, ("errId", "sysCode", "throwableDesc")))


# -- history, stack traces and exports ------------------------------------------------

def backlog_history(spark: SparkSession, folder: str, first: str = "2026-03-02",
                    last: str = "2026-04-01") -> DataFrame:
    """Backlog of each system at every midnight from ``first`` to ``last``."""
    return H.backlog_history(_messages(spark, folder), _updates(spark, folder),
                             dt.date.fromisoformat(first), dt.date.fromisoformat(last))


def repair_create_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Current messages with missing or invalid creation times restored, as a stored table."""
    return staged(H.repair_create_dates(current_rows(_messages(spark, folder))), "repaired-messages")


def daily_trend_lookback(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 14) -> DataFrame:
    """Counts per code on each whole day of the last two weeks, quiet days as zero."""
    return P.daily_trend(_counted_in_range(spark, folder, ("err_id", "event_time"), event_time=True), as_of, days)


def handler_resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per handler: time from a message's first change to in progress until it is done."""
    return W.handler_resolution_times(_updates(spark, folder))


def co_failing_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """How often errors of two businesses share ten minutes, compared with chance."""
    rows = _counted_in_range(spark, folder, ("err_id", "event_time"), event_time=True)
    return A.co_failing_businesses(rows.where(is_error("err_id") & F.col("event_time").isNotNull()).select(
        F.substring("err_id", 3, 5).alias("business"), "event_time"))


def roster_gaps_in_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Roster systems missing from stored backlog runs, archived runs included."""
    stored = read_table(spark, folder, "count_snapshots").unionByName(read_table(spark, folder, "count_archive"))
    roster = read_table(spark, folder, "sys_roster").where(F.col("sys_code") != "").select(
        F.col("sys_code").alias("code")).distinct()
    return S.roster_gaps(stored, roster)


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """What kind of text each payload field holds, per system."""
    return X.payload_field_profile(_decoded(spark, folder, None))


TIME_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "yyyyMMddHHmmss", "yyyy-MM-dd H:m", "yyyy/MM/dd", "yyyy-MM-dd",
                 "yyyy/dd/MM", "yyyy-dd-MM", "yyyyMMdd", "HHmm", "HH:mm")


def payload_time_patterns(spark: SparkSession, folder: str, patterns=TIME_PATTERNS) -> DataFrame:
    """Which time layouts each system's payloads use, tried in the order given."""
    return X.time_patterns(_decoded(spark, folder, ("errId", "sysCode", "createDate")), patterns)


def stack_frame_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Code locations found in the stack traces of most messages, and those that throw."""
    return X.stack_frame_hotspots(_decoded(spark, folder, ("errId", "sysCode", "throwableDesc")))


def shareable_message_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Message texts with long numbers masked, written to ``path`` in place of the last export."""
    texts = X.shareable_texts(_decoded(spark, folder, ("errId", "busiDesc", "errDesc", "sysErrDesc", "throwableDesc")))
    path = path or scratch_path(spark, "shareable-messages")
    replace_snapshot(texts, path)
    return spark.read.schema(texts.schema).parquet(path)


# -- alerts, routing and upkeep -------------------------------------------------------

def hourly_count_ledger(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """What each nightly run changed in the hourly counts, appended to the ledger at ``path``."""
    path = path or scratch_path(spark, "hourly-ledger")
    L.append_changes(L.hourly_changes(_messages(spark, folder)), path)
    return L.read_ledger(spark, path)


def alert_texts(spark: SparkSession, folder: str, as_of: str = AS_OF, minutes: int = MINUTES,
                length: int = 70) -> DataFrame:
    """One short alert per system with recent errors."""
    rows = R.recent_rows(_messages(spark, folder), as_of, minutes, fields=("errId", "throwableDesc"))
    return alerts.alert_texts(rows, length)


def feed_silence(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """How long each system has sent nothing, beside its earlier pauses."""
    roster = read_table(spark, folder, "sys_roster").where(F.col("sys_code") != "").select("sys_code").distinct()
    return alerts.feed_silence(_messages(spark, folder).select("row_key", "write_ts"), roster, as_of)


def backlog_routing(spark: SparkSession, folder: str) -> DataFrame:
    """For each error type in the backlog, the handler who closed most messages of it."""
    current = R.current_in_range(_messages(spark, folder), columns=STATUS_COLUMNS)
    updates = _updates(spark, folder)
    return W.backlog_routing(W.apply_status_updates(current, updates), updates)


def status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every status each message has had, from when to when."""
    return _as_utc(H.status_timeline(_messages(spark, folder), _updates(spark, folder)), "valid_from", "valid_to")


def shareable_audit_trail(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The workflow log with masked handlers, written to ``path`` in place of the last export."""
    trail = _as_utc(W.audit_trail(_updates(spark, folder)), "updated_at")
    path = path or scratch_path(spark, "audit-trail")
    replace_snapshot(trail, path)
    return spark.read.schema(trail.schema).parquet(path)


def archive_done_messages(spark: SparkSession, folder: str, cutoff: str = "2026-03-22 00:00:00",
                          archive: str | None = None, store: str | None = None) -> DataFrame:
    """Messages done before ``cutoff``, moved from the store to an archive by day."""
    messages = _messages(spark, folder)
    applied = W.apply_status_updates(current_rows(messages), _updates(spark, folder))
    moved = move_finished(messages, applied, parse_report_time(cutoff), archive or scratch_path(spark, "archive"),
                          store or scratch_path(spark, "store"), source="export")
    return _as_utc(moved, "status_time")
