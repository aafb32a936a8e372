"""The reports: each one lazy plan from the message table to a result.

Shape of every counting plan: scan (key range pushed into Parquet) ->
current version per key -> status or time filter -> one JSON parse ->
explode to the three code levels -> partial aggregate -> shuffle on code ->
final aggregate.  Only the payload fields a report needs are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.codes import code_path
from faultline.operators.counts import (
    business_catalog,
    count_hierarchy,
    count_level,
    fill_roster,
    stamp_report,
)
from faultline.operators.filters import (
    filter_key_range,
    filter_recent,
    filter_status,
)
from faultline.operators.narrow_versions import current_with_fields
from faultline.operators.payload import decode_ids, keep_rows, with_payload
from faultline.operators.versions import current_rows
from faultline.schema import STATUS_UNPROCESSED

MESSAGE_COLUMNS = ["row_key", "mes_value", "create_date", "process_status", "write_ts"]


def current_in_range(messages: DataFrame, valid_only: bool = False,
                     columns=MESSAGE_COLUMNS) -> DataFrame:
    """Current rows of the keys in the report range.

    The range is a predicate on the grouping key, so it is applied before the
    version aggregate and reaches the scan.
    """
    return current_rows(filter_key_range(messages.select(*columns), valid_only))


def current_in_window(messages: DataFrame, as_of: str, minutes: int,
                      closed: str = "both") -> DataFrame:
    """Current in-range rows created in the window, or without a creation time.

    A key's current row can lie in the window only if one of its stored rows
    does, so versions are chosen among the rows of those keys alone and the
    rest of the history is not aggregated.
    """
    stored = filter_key_range(messages.select(*MESSAGE_COLUMNS))
    keys = filter_recent(stored, as_of, minutes, closed).select("row_key").distinct()
    return filter_recent(current_rows(stored.join(keys, "row_key", "left_semi")), as_of, minutes, closed)


BACKLOG_COLUMNS = ["row_key", "mes_value", "process_status", "write_ts"]


def backlog_rows(messages: DataFrame, valid_only: bool = False, fields=("errId",),
                 columns=BACKLOG_COLUMNS) -> DataFrame:
    """Current in-range rows still waiting (status NULL or exactly '0'), decoded.

    The creation time plays no part in the backlog, so by default it is not
    read or shuffled.
    """
    rows = filter_status(current_in_range(messages, valid_only, columns), STATUS_UNPROCESSED)
    return with_payload(rows, fields)


def recent_rows(messages: DataFrame, as_of: str, minutes: int, closed: str = "both",
                fields=("errId",)) -> DataFrame:
    """Current in-range rows created in the window, any status, decoded."""
    return with_payload(current_in_window(messages, as_of, minutes, closed), fields)


def all_rows(messages: DataFrame, fields=("errId",)) -> DataFrame:
    """Current in-range rows with no status or time filter, decoded, without their payloads.

    All of them are parsed anyway, so they are parsed before the version choice
    and only the fields are shuffled.
    """
    return current_with_fields(filter_key_range(messages.select(*MESSAGE_COLUMNS)), fields)


def backlog_counts(messages: DataFrame, valid_only: bool = False) -> DataFrame:
    """Backlog counts at the three levels before the roster zero fill."""
    return count_hierarchy(backlog_rows(messages, valid_only), condition=F.col("counted"))


def backlog_report(messages: DataFrame, as_of: str, roster: DataFrame,
                   valid_only: bool = False) -> DataFrame:
    """Unprocessed warnings/errors per system, business and error type.

    Roster systems without any count row get a 0/0 row; systems outside the
    roster stay.  Stamped with ``as_of`` and status ``'0'``.
    """
    counts = fill_roster(backlog_counts(messages, valid_only), roster)
    return stamp_report(counts, as_of, STATUS_UNPROCESSED)


def recent_counts(messages: DataFrame, as_of: str, minutes: int, closed: str = "both") -> DataFrame:
    return count_hierarchy(recent_rows(messages, as_of, minutes, closed), condition=F.col("counted"))


def recent_report(messages: DataFrame, as_of: str, minutes: int, closed: str = "both") -> DataFrame:
    """Warnings/errors of the last ``minutes`` per code, whatever the status.

    No zero fill; stamped with ``as_of`` and a NULL status.
    """
    return stamp_report(recent_counts(messages, as_of, minutes, closed), as_of, None)


CATALOG_FIELDS = ("errId", "sysCode", "busiCode", "busiDesc")


def recent_catalog(messages: DataFrame, as_of: str, minutes: int) -> DataFrame:
    """Distinct payload (system, business) pairs of the recent window."""
    rows = recent_rows(messages, as_of, minutes, fields=CATALOG_FIELDS)
    return business_catalog(rows, condition=F.col("counted"))


def count_hierarchy_all(messages: DataFrame) -> DataFrame:
    """All-time counts per code over every current message in the range."""
    return count_hierarchy(all_rows(messages), condition=F.col("counted"))


def business_catalog_all(messages: DataFrame) -> DataFrame:
    """Every payload (system, business) pair ever seen, with message counts."""
    rows = all_rows(messages, fields=CATALOG_FIELDS)
    return business_catalog(rows, condition=F.col("counted"), with_messages=True)


def drill_down_report(messages: DataFrame, parent: str, width: int = 11) -> DataFrame:
    """Counts at ``width`` (11 = system error) beneath ``parent``."""
    rows = all_rows(messages)
    under = F.col("counted") & (code_path("err_id", len(parent)) == F.lit(parent))
    return count_level(rows, width, condition=under)


def quarantine(messages: DataFrame) -> DataFrame:
    """Current rows whose payload no report can use, with the reason."""
    rows = with_payload(current_rows(messages.select(*MESSAGE_COLUMNS)), ("errId",))
    return keep_rows(rows, F.col("reason").isNotNull(), ["row_key", "mes_value", "reason"])


DECODED_COLUMNS = [
    "row_key", "err_id", "sys_code", "busi_code", "busi_desc", "err_code", "err_desc",
    "sys_err_code", "sys_err_desc", "throwable_desc", "payload_create_date", "err_level",
    "flag", "payload_process_status", "create_date", "process_status", "level", "id_flag",
    "id_sys", "id_busi", "id_err", "id_sys_err", "id_stamp", "sys_path", "busi_path", "err_path",
]


def decode_messages(messages: DataFrame, fields=None) -> DataFrame:
    """Current rows with a usable payload as typed columns.

    The thirteen payload fields (text), the cells kept apart from their
    payload namesakes, the id's seven parts and the three group codes.
    ``fields`` limits the payload fields parsed (for jobs that need a few).
    """
    rows = with_payload(current_rows(messages.select(*MESSAGE_COLUMNS)), fields)
    keep = [c for c in rows.columns if c not in ("reason", "counted", "mes_value", "write_ts")]
    decoded = decode_ids(keep_rows(rows, F.col("reason").isNull(), keep))
    if fields is None:
        return decoded.select(*DECODED_COLUMNS)
    return decoded
