"""Text predicates and normalizations as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's notion of whitespace (Character.isWhitespace): what decides whether
# an id is blank.  It covers space, tab, newline and U+3000 but not U+00A0.
JAVA_WS = r"\p{javaWhitespace}"

# Unicode White_Space without U+00A0: what label cleaning and text profiling
# treat as whitespace.
UNICODE_WS = r"[\p{IsWhite_Space}&&[^\u00A0]]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL, empty or only Java whitespace."""
    c = col_of(c)
    return c.isNull() | ~c.rlike(r"\P{javaWhitespace}")


def is_ws_blank(c: str | Column) -> Column:
    """NULL, empty or only Unicode whitespace (U+00A0 is not whitespace)."""
    c = col_of(c)
    return c.isNull() | ~c.rlike(r"[^\p{IsWhite_Space}]|\u00A0")


def has_whitespace(c: str | Column) -> Column:
    return F.coalesce(col_of(c).rlike(UNICODE_WS), F.lit(False))


def clean_label(c: str | Column) -> Column:
    """Trim, collapse inner whitespace runs to one space and lower-case.

    Whitespace is Unicode White_Space except U+00A0.  NULL, or a label that
    is empty after cleaning, gives NULL.  Cleaning is idempotent.
    """
    c = col_of(c)
    trimmed = F.regexp_replace(c, rf"^{UNICODE_WS}+|{UNICODE_WS}+\z", "")
    collapsed = F.regexp_replace(trimmed, rf"{UNICODE_WS}+", " ")
    lowered = F.lower(collapsed)
    return F.when(lowered != "", lowered)


def first_line(c: str | Column) -> Column:
    """Text up to (not including) its first newline."""
    return F.substring_index(col_of(c), "\n", 1)


def mask_digit_runs(c: str | Column, mask: str = "#") -> Column:
    """Replace every maximal run of ASCII digits with ``mask``."""
    return F.regexp_replace(col_of(c), "[0-9]+", mask)


def char_class(chars: str) -> str:
    """A Java regex character class matching any one of ``chars`` literally."""
    return "[" + "".join("\\" + ch if ch in "\\^]-[" else ch for ch in chars) + "]"


def regex_literal(text: str) -> str:
    r"""Quote ``text`` for a Java regex, keeping a literal ``\E`` intact."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def count_occurrences(text: Column, pattern: Column) -> Column:
    """Non-overlapping occurrences of a literal, counted from the left.

    ``replace`` removes exactly the leftmost non-overlapping occurrences, so
    the length lost divided by the pattern length is their number.
    """
    removed = F.length(text) - F.length(F.replace(text, pattern, F.lit("")))
    return F.when(F.length(pattern) > 0, removed / F.length(pattern)).cast("bigint")


def code_points(c: Column) -> Column:
    """Array of the code points of a string, each as a one-character string."""
    return F.regexp_extract_all(c, F.lit("(?s)."), 0)


def common_prefix(a: Column, b: Column) -> Column:
    """Longest common prefix of two strings, in code points (linear time)."""
    same = F.zip_with(code_points(a), code_points(b),
                      lambda x, y: F.coalesce(x == y, F.lit(False)))
    first_diff = F.array_position(same, False)
    n = F.when(first_diff == 0, F.size(same)).otherwise(first_diff - 1)
    return F.substring(a, 1, n.cast("int"))
