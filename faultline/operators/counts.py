"""Warning/error counts per code level, the business catalog and roster joins.

Counting explodes each counted id into its group codes (one row per level)
and aggregates on the code with ``count_if``; Spark aggregates partially
before the shuffle, so a hot system costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.codes import code_path, is_error, is_warning
from faultline.operators.payload import keep_rows
from faultline.schema import DEFAULT_ROSTER, REPORT_WIDTHS


def _level_counts(df: DataFrame, code: Column, id_col: str, condition: Column | None) -> DataFrame:
    row = F.struct(code.alias("code"), F.col(id_col).alias("_id"))
    if condition is None:
        exploded = df.select(F.inline(F.array(row)))
    else:
        exploded = df.select(F.inline(F.when(condition, F.array(row))))
    return exploded.groupBy("code").agg(
        F.count_if(is_warning("_id")).alias("warn_count"),
        F.count_if(is_error("_id")).alias("error_count"),
    )


def count_hierarchy(df: DataFrame, id_col: str = "err_id", widths=REPORT_WIDTHS,
                    condition: Column | None = None, extra_keys=()) -> DataFrame:
    """Stacked counts at each code level, with no grand total.

    ``df`` holds one row per counted message with its id in ``id_col``;
    ``condition`` (if given) selects the counted rows without a separate
    filter.  Each row counts once per width in ``widths`` toward
    ``substring(id, 3, width)``: as a warning if the id starts with ``1``,
    an error if ``2``; any other level still creates its codes with 0/0.
    ``extra_keys`` are further grouping columns (a period, a window).
    """
    keys = [F.col(k) for k in extra_keys]
    rows = F.transform(
        F.array(*[F.lit(w) for w in widths]),
        lambda w: F.struct(*keys, F.substring(F.col(id_col), 3, w).alias("code"),
                           F.col(id_col).alias("_id")),
    )
    if condition is not None:
        rows = F.when(condition, rows)
    exploded = df.select(F.inline(rows))
    return exploded.groupBy(*extra_keys, "code").agg(
        F.count_if(is_warning("_id")).alias("warn_count"),
        F.count_if(is_error("_id")).alias("error_count"),
    )


def count_level(df: DataFrame, width: int, id_col: str = "err_id",
                condition: Column | None = None) -> DataFrame:
    """Counts at one level: 2 system, 5 business, 8 error, 11 system error."""
    return _level_counts(df, code_path(id_col, width), id_col, condition)


def count_by_system(df: DataFrame, id_col: str = "err_id") -> DataFrame:
    return count_level(df, 2, id_col)


def count_by_business(df: DataFrame, id_col: str = "err_id") -> DataFrame:
    return count_level(df, 5, id_col)


def count_by_error(df: DataFrame, id_col: str = "err_id") -> DataFrame:
    return count_level(df, 8, id_col)


def drill_down(df: DataFrame, width: int, parent: str | None = None, id_col: str = "err_id",
               condition: Column | None = None) -> DataFrame:
    """Counts at ``width`` under a parent code (a prefix of the group code)."""
    cond = condition
    if parent is not None:
        under = F.substring(F.col(id_col), 3, len(parent)) == F.lit(parent)
        cond = under if cond is None else (cond & under)
    return count_level(df, width, id_col, cond)


def stamp_report(counts: DataFrame, as_of: str, status: str | None = None) -> DataFrame:
    """Add the run time text and the status marker (NULL for recent runs)."""
    return counts.select(
        "code", "warn_count", "error_count",
        F.lit(as_of).alias("created_time"),
        F.lit(status).cast("string").alias("process_status"),
    )


def roster_codes(roster: DataFrame | str | None, spark=None, column: str = "sys_code") -> DataFrame:
    """Distinct roster codes as a one-column ``code`` DataFrame.

    Accepts a roster table, or a comma list (blank entries skipped, others
    kept untrimmed).  The empty code is skipped in both forms.
    """
    if roster is None or isinstance(roster, str):
        text = DEFAULT_ROSTER if roster is None else roster
        codes = [c for c in text.split(",") if c.strip() != ""]
        return spark.createDataFrame([(c,) for c in codes], "code string").distinct()
    return (roster.select(F.col(column).alias("code"))
            .where(F.col("code").isNotNull() & (F.col("code") != ""))
            .distinct())


def fill_roster(counts: DataFrame, roster: DataFrame) -> DataFrame:
    """Add a 0/0 row for each roster code without a count row.

    One full outer join of the (small, aggregated) counts with the roster
    codes; codes outside the roster stay.
    """
    joined = counts.join(roster.select("code"), "code", "full")
    return joined.select(
        "code",
        F.coalesce("warn_count", F.lit(0).cast("bigint")).alias("warn_count"),
        F.coalesce("error_count", F.lit(0).cast("bigint")).alias("error_count"),
    )


def silent_systems(system_counts: DataFrame, roster: DataFrame, key: str = "sys_code") -> DataFrame:
    """Roster rows whose code has no system-level count row (anti join)."""
    present = system_counts.select(F.col("code").alias(key))
    return roster.join(present, key, "left_anti")


def business_catalog(df: DataFrame, condition: Column | None = None,
                     with_messages: bool = False) -> DataFrame:
    """Distinct payload (sys_code, busi_code) pairs with the greatest key's label.

    Pairs compare exactly (NULL is a value of its own); the label comes from
    the pair's row with the greatest ``row_key``, even when NULL.
    """
    cols = ["row_key", "sys_code", "busi_code", "busi_desc"]
    rows = df.select(*cols) if condition is None else keep_rows(df, condition, cols)
    aggs = [F.max_by(F.struct("busi_desc"), "row_key")["busi_desc"].alias("busi_desc")]
    if with_messages:
        aggs.append(F.count(F.lit(1)).alias("messages"))
    out = rows.groupBy("sys_code", "busi_code").agg(*aggs)
    names = ["busi_code", "busi_desc", "sys_code"] + (["messages"] if with_messages else [])
    return out.select(*names)
