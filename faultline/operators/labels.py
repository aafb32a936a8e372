"""Column standardization and field extraction for message and catalog text.

``clean_text_columns`` applies named cleaning steps to columns before they
are grouped; ``extract_field`` / ``count_extracted_fields`` pull a field
(such as the exception class) out of free text and count its values.
Everything is a native Spark expression except accent removal, which needs
Unicode decomposition and runs as a vectorized pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.text import JAVA_WS, char_class, col_of, is_blank


@F.pandas_udf(T.StringType())
def strip_accents(s: pd.Series) -> pd.Series:
    """Remove combining marks after canonical decomposition (NFD)."""
    def one(v):
        if v is None:
            return None
        return "".join(ch for ch in unicodedata.normalize("NFD", v) if not unicodedata.combining(ch))
    return s.map(one)


def _java_trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def _strip(c: Column, chars: str | None) -> Column:
    if chars is None:
        return F.regexp_replace(c, rf"^{JAVA_WS}+|{JAVA_WS}+\z", "")
    cls = char_class(chars)
    return F.regexp_replace(c, rf"^{cls}+|{cls}+\z", "")


def _capitalize(c: Column, upper: bool) -> Column:
    head = F.substring(c, 1, 1)
    return F.concat(F.upper(head) if upper else F.lower(head), F.substring(c, 2, 2_147_483_647))


# Cleaning steps: name -> function of (column, argument).
STEPS = {
    "trim": lambda c, a: _java_trim(c),
    "trim_to_null": lambda c, a: F.nullif(_java_trim(c), F.lit("")),
    "trim_to_empty": lambda c, a: F.coalesce(_java_trim(c), F.lit("")),
    "strip": lambda c, a: _strip(c, a),
    "strip_to_null": lambda c, a: F.nullif(_strip(c, a), F.lit("")),
    "strip_to_empty": lambda c, a: F.coalesce(_strip(c, a), F.lit("")),
    "strip_start": lambda c, a: F.regexp_replace(c, rf"^{JAVA_WS}+", "") if a is None else
    F.regexp_replace(c, "^" + char_class(a) + "+", ""),
    "strip_end": lambda c, a: F.regexp_replace(c, rf"{JAVA_WS}+\z", "") if a is None else
    F.regexp_replace(c, char_class(a) + r"+\z", ""),
    "strip_accents": lambda c, a: strip_accents(c),
    "delete_whitespace": lambda c, a: F.regexp_replace(c, rf"{JAVA_WS}+", ""),
    "normalize_space": lambda c, a: F.regexp_replace(
        F.regexp_replace(c, rf"^{JAVA_WS}+|{JAVA_WS}+\z", ""), rf"{JAVA_WS}+", " "),
    "upper": lambda c, a: F.upper(c),
    "lower": lambda c, a: F.lower(c),
    "capitalize": lambda c, a: _capitalize(c, True),
    "uncapitalize": lambda c, a: _capitalize(c, False),
    "default": lambda c, a: F.coalesce(c, F.lit(a)),
    "default_if_empty": lambda c, a: F.when(c.isNull() | (c == ""), F.lit(a)).otherwise(c),
    "default_if_blank": lambda c, a: F.when(is_blank(c), F.lit(a)).otherwise(c),
}


def clean_text_columns(df: DataFrame, rules: dict) -> DataFrame:
    """Apply cleaning steps per column: ``{column: [step or (step, arg), ...]}``.

    NULL stays NULL unless a ``default*`` step asks otherwise.  Steps apply
    in the order given; each column's steps become one expression.
    """
    exprs = {}
    for column, steps in rules.items():
        c = F.col(column)
        for step in steps:
            name, arg = (step, None) if isinstance(step, str) else step
            c = STEPS[name](c, arg)
        exprs[column] = c
    return df.withColumns(exprs)


def extract_field(text: str | Column, kind: str, start: str | int | None = None,
                  end: str | int | None = None) -> Column:
    """A field cut out of text around literal delimiters or by position.

    ``before`` / ``before_last``: text before the first / last ``start``
    (the whole text when absent); ``after`` / ``after_last``: text after it
    (``''`` when absent); ``between``: text between ``start`` and the next
    ``end`` (NULL when either is absent).

    ``left`` / ``right``: the first / last ``start`` characters; ``middle``:
    ``end`` characters from position ``start`` on, counted from 0.  Positions
    outside the text are moved to its edges; a negative number of characters
    gives ``''``.
    """
    t = col_of(text)
    if kind in ("left", "right", "middle"):
        at, size = (0, start) if kind != "middle" else (max(start, 0), end)
        size = max(size, 0)
        return F.right(t, F.lit(size)) if kind == "right" else F.substring(t, at + 1, size)
    if kind == "between":
        pos = F.instr(t, F.lit(start))
        rest = F.substring(t, pos + len(start), 2_147_483_647)
        stop = F.instr(rest, F.lit(end))
        return F.when((pos > 0) & (stop > 0), F.substring(rest, 1, stop - 1))
    found = F.instr(t, F.lit(start)) > 0
    after_last = F.substring_index(t, start, -1)
    if kind == "before":
        return F.when(found, F.substring_index(t, start, 1)).otherwise(t)
    if kind == "before_last":
        keep = F.length(t) - F.length(after_last) - len(start)
        return F.when(found, F.substring(t, 1, keep)).otherwise(t)
    if kind == "after":
        pos = F.instr(t, F.lit(start))
        out = F.when(found, F.substring(t, pos + len(start), 2_147_483_647)).otherwise(F.lit(""))
        return F.when(t.isNotNull(), out)
    if kind == "after_last":
        return F.when(t.isNotNull(), F.when(found, after_last).otherwise(F.lit("")))
    raise ValueError(f"unknown extraction {kind!r}")


def count_extracted_fields(df: DataFrame, column: str, specs: dict, by=("sys_code",)) -> DataFrame:
    """Values of each extracted field counted per group.

    ``specs`` maps a field name to ``(kind, start, end)``; the result has
    one row per group, field and value with ``messages``.
    """
    stacked = F.array(*[F.struct(F.lit(name).alias("field"),
                                 extract_field(column, *spec).alias("value"))
                        for name, spec in specs.items()])
    rows = df.where(F.col(column).isNotNull()).select(*by, F.inline(stacked))
    return rows.groupBy(*by, "field", "value").agg(F.count(F.lit(1)).alias("messages"))

