"""Interchange records: tab-separated JSON lines between report stages.

A report run writes its rows as text lines that a second stage loads into
the database.  Tagged lines carry a record type so counts and catalog rows
can share one folder::

    0<TAB>mesAllProcessReq<TAB>{"id":null,"code":"04",...}
    0<TAB>busiInfo<TAB>{"id":null,"busiCode":"001",...}

Untagged lines (``0<TAB>{json}``) hold count rows only.  NULL fields are
written as JSON ``null``; readers keep every line of every file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.schema import TAG_CATALOG, TAG_COUNTS



def _null_str() -> Column:
    return F.lit(None).cast("string")

_JSON_OPTS = {"ignoreNullFields": "false"}

COUNT_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("warnCount", T.LongType()),
    T.StructField("errorCount", T.LongType()),
    T.StructField("createdTime", T.StringType()),
    T.StructField("processStatus", T.StringType()),
])

CATALOG_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("busiCode", T.StringType()),
    T.StructField("busiDesc", T.StringType()),
    T.StructField("sysId", T.StringType()),
    T.StructField("sysDesc", T.StringType()),
    T.StructField("sysCode", T.StringType()),
])


def count_record(df: DataFrame) -> Column:
    """JSON text of a count row (``id`` is always null)."""
    return F.to_json(F.struct(
        F.lit(None).cast("bigint").alias("id"),
        F.col("code").alias("code"),
        F.col("warn_count").alias("warnCount"),
        F.col("error_count").alias("errorCount"),
        F.col("created_time").alias("createdTime"),
        F.col("process_status").alias("processStatus"),
    ), _JSON_OPTS)


def catalog_record(df: DataFrame) -> Column:
    """JSON text of a catalog row; only the three codes/label are filled."""
    return F.to_json(F.struct(
        F.lit(None).cast("bigint").alias("id"),
        F.col("busi_code").alias("busiCode"),
        F.col("busi_desc").alias("busiDesc"),
        _null_str().alias("sysId"),
        _null_str().alias("sysDesc"),
        F.col("sys_code").alias("sysCode"),
    ), _JSON_OPTS)


def tagged_union(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Counts and catalog rows stacked as ``(tag, record)``."""
    a = counts.select(F.lit(TAG_COUNTS).alias("tag"), count_record(counts).alias("record"))
    b = catalog.select(F.lit(TAG_CATALOG).alias("tag"), catalog_record(catalog).alias("record"))
    return a.unionByName(b)


def tagged_lines(tagged: DataFrame) -> DataFrame:
    return tagged.select(F.concat_ws("\t", F.lit("0"), "tag", "record").alias("value"))


def untagged_lines(counts: DataFrame) -> DataFrame:
    return counts.select(F.concat_ws("\t", F.lit("0"), count_record(counts)).alias("value"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write text lines to ``path``, replacing the previous run's folder.

    Spark commits the files only when the job succeeds, and a rerun replaces
    the folder again, so a rerun after a failure leaves the same content.
    """
    lines.write.mode("overwrite").text(path)


def write_records(df: DataFrame, path: str, tagged: bool, catalog: DataFrame | None = None) -> None:
    """Write count rows (and, when tagged, catalog rows) as record lines."""
    if tagged:
        empty = df.sparkSession.createDataFrame(
            [], "busi_code string, busi_desc string, sys_code string")
        write_lines(tagged_lines(tagged_union(df, catalog if catalog is not None else empty)), path)
    else:
        write_lines(untagged_lines(df), path)


def _java_trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def _count_columns(parsed: Column) -> list[Column]:
    return [
        parsed["code"].alias("code"),
        parsed["warnCount"].alias("warn_count"),
        parsed["errorCount"].alias("error_count"),
        parsed["createdTime"].alias("created_time"),
        parsed["processStatus"].alias("process_status"),
    ]


def read_tagged_records(spark: SparkSession, path: str, tag: str = TAG_COUNTS) -> DataFrame:
    """Rows of one record type from a tagged record folder.

    Splits each line on tabs, keeps lines whose second field, trimmed the
    way Java trims, equals ``tag``, and parses the third.  Count tags give
    count rows; the catalog tag gives catalog rows.
    """
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 3)
    kept = lines.select(parts.alias("p")).where(_java_trim(F.get(F.col("p"), 1)) == F.lit(tag))
    if tag == TAG_CATALOG:
        parsed = F.from_json(F.get(F.col("p"), 2), CATALOG_RECORD)
        return kept.select(parsed["busiCode"].alias("busi_code"),
                           parsed["busiDesc"].alias("busi_desc"),
                           parsed["sysCode"].alias("sys_code"))
    parsed = F.from_json(F.get(F.col("p"), 2), COUNT_RECORD)
    return kept.select(*_count_columns(parsed))


def read_count_records(spark: SparkSession, path: str, keyed: bool = True) -> DataFrame:
    """Count rows from untagged record lines.

    ``keyed`` lines are ``0<TAB>json``; otherwise each whole line is JSON.
    """
    if keyed:
        lines = spark.read.text(path)
        text = F.get(F.split(F.col("value"), "\t", 2), 1)
        return lines.select(*_count_columns(F.from_json(text, COUNT_RECORD)))
    df = spark.read.schema(COUNT_RECORD).json(path)
    return df.select(F.col("code"), F.col("warnCount").alias("warn_count"),
                     F.col("errorCount").alias("error_count"),
                     F.col("createdTime").alias("created_time"),
                     F.col("processStatus").alias("process_status"))
