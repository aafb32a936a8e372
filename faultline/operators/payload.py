"""Decoding the JSON payload and setting malformed messages aside.

The payload is parsed once with ``from_json`` against an explicit schema that
names only the fields a job needs (unknown fields are ignored).  Spark's
parser stops after the first value, so the payload is parsed as the only
element of an array: text after it, a second object or an unfinished one then
fail.  Only the rare failures are looked at again with ``try_parse_json`` to
tell "not JSON at all" from "JSON but not an object".

Rules, first match wins:

* ``missing_payload``: the payload cell is NULL;
* ``not_json``: empty, whitespace or invalid JSON;
* ``not_object``: valid JSON that is not an object (``null``, array, number);
* ``short_id``: ``errId`` is not blank but shorter than 13 characters.

A payload whose ``errId`` is NULL, absent or blank is *usable* but not
counted: reports drop it silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.codes import ID_PARTS, code_path, id_part
from faultline.functions.text import is_blank
from faultline.schema import MIN_ID_LENGTH, PAYLOAD_FIELDS

# JSON as the standard has it: no single quotes, no NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_TO_COLUMN = dict(PAYLOAD_FIELDS)
ALL_FIELDS = [j for j, _ in PAYLOAD_FIELDS]


def payload_schema(fields=None) -> T.StructType:
    names = ALL_FIELDS if fields is None else list(fields)
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def _in_array(mes_value: Column) -> Column:
    return F.concat(F.lit("["), mes_value, F.lit("]"))


def with_parsed(df: DataFrame, name: str, source: str = "mes_value", fields=None) -> DataFrame:
    """Add the payload as a struct of string fields; NULL unless it is one JSON object.

    Parsed in a projection of its own, so that it is parsed once.
    """
    value = F.col(source)
    # Trimming walks the whole text, so only texts that need it are trimmed.
    whole = value.endswith("}") | F.rtrim(value, F.lit(" \t\r\n")).endswith("}")
    found = F.from_json(F.when(whole, _in_array(value)), T.ArrayType(payload_schema(fields)), _STRICT)
    objects = df.select("*", found.alias(name))
    return objects.withColumn(name, F.when(F.size(name) == 1, F.get(name, F.lit(0))))


def payload_reason(mes_value: Column, parsed: Column) -> Column:
    """Why a payload is unusable, or NULL if it is usable."""
    err_id = parsed["errId"]
    wrapped = _in_array(mes_value)
    other_value = (F.try_parse_json(wrapped).isNotNull() & (F.json_array_length(wrapped) == 1)
                   & ~mes_value.rlike(r"\A\s*\{"))
    return (
        F.when(mes_value.isNull(), F.lit("missing_payload"))
        .when(parsed.isNull(), F.when(other_value, F.lit("not_object")).otherwise(F.lit("not_json")))
        .when(~is_blank(err_id) & (F.length(err_id) < MIN_ID_LENGTH), F.lit("short_id"))
    )


def with_payload(df: DataFrame, fields=None, source: str = "mes_value",
                 on_error: str = "quarantine") -> DataFrame:
    """Add the requested payload fields (snake_case), ``reason`` and ``counted``.

    ``reason`` is NULL for a usable payload; ``counted`` is true when the
    payload is usable and its id is not blank, i.e. the row feeds the counts.
    The parse happens in one projection; filter on ``reason``/``counted``
    afterwards (or use :func:`keep_counted`).

    ``on_error='fail'`` makes a malformed payload fail the job instead.  The
    check sits inside the ``err_id`` expression, which every count reads, so
    column pruning cannot drop it.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    names = ALL_FIELDS if fields is None else list(fields)
    if "errId" not in names:
        names = ["errId"] + names
    parsed = with_parsed(df, "_payload", source, names)
    p = F.col("_payload")
    reason = payload_reason(F.col(source), p)
    cols = [p[n].alias(_JSON_TO_COLUMN[n]) for n in names]
    if on_error == "fail":
        guard = F.raise_error(F.concat(F.lit("malformed payload ("), reason, F.lit(") at row key "),
                                       F.coalesce(F.col("row_key"), F.lit("?"))))
        cols[0] = F.when(reason.isNotNull(), guard).otherwise(p["errId"]).alias("err_id")
    out = parsed.select(*df.columns, *cols, reason.alias("reason"))
    return out.withColumn("counted", F.col("reason").isNull() & ~is_blank("err_id"))


def keep_rows(df: DataFrame, condition: Column, columns) -> DataFrame:
    """Keep the rows meeting ``condition`` with only ``columns``.

    Written as an ``inline`` of a conditional one-element array rather than
    a ``where``: Catalyst pushes a ``Filter`` beneath the projection that
    parses the payload and would then parse it twice.  The generator sits on
    top of that projection and reads its output once.
    """
    names = list(columns)
    return df.select(F.inline(F.when(condition, F.array(F.struct(*names)))))


def keep_counted(df: DataFrame, columns) -> DataFrame:
    """Rows that feed the counts (usable payload, non-blank id)."""
    return keep_rows(df, F.col("counted"), columns)


def decode_ids(df: DataFrame, id_col: str = "err_id") -> DataFrame:
    """Add the seven id parts and the three group codes (NULL for a blank id)."""
    blank = is_blank(id_col)
    parts = {name: F.when(~blank, id_part(id_col, pos, n)) for name, pos, n in ID_PARTS}
    paths = {name: F.when(~blank, code_path(id_col, w))
             for name, w in (("sys_path", 2), ("busi_path", 5), ("err_path", 8))}
    return df.withColumns({**parts, **paths})


def decode_payloads(df: DataFrame, on_error: str = "fail", fields=None) -> DataFrame:
    """The raw table as the thirteen message columns (or ``fields``).

    ``on_error='fail'`` stops on a malformed payload; ``'quarantine'`` keeps
    the row with its ``reason`` so callers can split good from bad.
    """
    return with_payload(df, fields, on_error=on_error)


def drop_blank_ids(df: DataFrame, id_col: str = "err_id") -> DataFrame:
    """Drop rows whose payload id is NULL, empty or only whitespace."""
    return df.where(~is_blank(id_col))


def add_code_paths(df: DataFrame, id_col: str = "err_id") -> DataFrame:
    """Add the 2-, 5- and 8-character group codes cut from the id."""
    return df.withColumns({name: code_path(id_col, w)
                           for name, w in (("sys_path", 2), ("busi_path", 5), ("err_path", 8))})
