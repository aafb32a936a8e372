"""Choosing one version per message key.

The message export holds exact replays and later versions of a row key.
Reports work on the *current* row of each key; stream-style consumers want
the *earliest*.  Both are one aggregate on ``row_key`` over a struct whose
field order is the tie-break order.  Partial aggregation runs before the
shuffle, so a key replayed millions of times still reaches its reducer as one
row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tie-break order for the current row: greatest write_ts, then the greatest
# process_status, mes_value and create_date, NULL lowest, binary order.
CURRENT_ORDER = ("write_ts", "process_status", "mes_value", "create_date")

# Tie-break order for the earliest row: least write_ts, then the least
# mes_value, process_status and create_date, NULL lowest.
EARLIEST_ORDER = ("write_ts", "mes_value", "process_status", "create_date")


def _pick(df: DataFrame, key: str, order: tuple[str, ...], pick, versions: bool) -> DataFrame:
    rest = [c for c in df.columns if c != key]
    ordered = [c for c in order if c in rest] + [c for c in rest if c not in order]
    aggs = [pick(F.struct(*ordered)).alias("_row")]
    if versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    out = df.groupBy(key).agg(*aggs)
    cols = [key] + [F.col("_row")[c].alias(c) for c in rest]
    if versions:
        cols.append("versions")
    return out.select(*cols)


def current_rows(messages: DataFrame, versions: bool = False) -> DataFrame:
    """One row per ``row_key``: its current version.

    Carries whichever columns ``messages`` has; select only those a report
    needs before calling, so the shuffle moves no unused column.  With
    ``versions`` the number of stored rows of the key is added.
    """
    return _pick(messages, "row_key", CURRENT_ORDER, F.max, versions)


def earliest_rows(messages: DataFrame) -> DataFrame:
    """One row per ``row_key``: its first stored version."""
    return _pick(messages, "row_key", EARLIEST_ORDER, F.min, False)


def latest_per_key(df: DataFrame, version_col: str, key: str = "row_key") -> DataFrame:
    """One row per key from a change log: the greatest ``version_col`` wins.

    Ties on the version break on the row's other values (greatest first), so
    the choice does not depend on input order.  Run it before status or time
    filters, or an older version can come back once the newer is filtered.
    """
    rest = [c for c in df.columns if c not in (key, version_col)]
    best = df.groupBy(key).agg(F.max(F.struct(version_col, *rest)).alias("_row"))
    return best.select(key, *[F.col("_row")[c].alias(c) for c in [version_col] + rest])
