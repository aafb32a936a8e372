"""Reading the message tables with explicit schemas.

Tables are read by name from a folder (``<folder>/<name>.parquet``) or from
any path and format Spark can read.  The schema is always applied, never
inferred, so a missing column fails fast and codes stay text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.schema import MESSAGES, TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_messages(spark: SparkSession, source: str, format: str = "parquet",
                  options: dict | None = None, binary: bool = False) -> DataFrame:
    """Scan the message table: row key, payload and the two filter cells.

    ``source`` is a path (or a table name with ``format='table'``).  Any
    connector that yields the five message columns works through
    ``format``/``options``.  With ``binary`` the key and cells arrive as
    bytes and are decoded as UTF-8.
    """
    if format == "table":
        df = spark.table(source)
    else:
        reader = spark.read.format(format).options(**(options or {}))
        if not binary:
            reader = reader.schema(MESSAGES)
        df = reader.load(source)
    if binary:
        df = df.select(*[F.decode(F.col(c), "UTF-8").alias(c) if c != "write_ts" else F.col(c)
                         for c in df.columns])
    return df.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGES.fields])
