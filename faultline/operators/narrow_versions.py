"""Current versions of messages without moving their payloads.

A report reads a few fields of a payload of up to many kilobytes.  Parsing
before the version choice lets only those fields reach the shuffle.

The choice breaks ties on the payload itself, so a digest stands in for it.
Where rows tie on all that comes before the payload but differ in it, the
digest cannot tell which is greater; those keys, if there are any, are read
again with their payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.payload import with_payload
from faultline.operators.versions import current_rows

# Keys to read again are announced to all tasks as hash buckets, at most this many.
BUCKETS = 1 << 16


def current_with_fields(messages: DataFrame, fields) -> DataFrame:
    """``with_payload(current_rows(messages), fields)`` without ``mes_value``."""
    cells = [c for c in messages.columns if c not in ("row_key", "mes_value")]
    before = [c for c in ("write_ts", "process_status") if c in cells]
    parsed = with_payload(messages.withColumn("_digest", F.xxhash64("mes_value")), fields).drop("mes_value")
    after = [c for c in parsed.columns if c not in ("row_key", "_digest", *before)]
    after.sort(key=lambda c: c != "create_date")
    chosen = parsed.groupBy("row_key").agg(
        F.max(F.struct(*before, "_digest", *after)).alias("_row"),
        F.max(F.struct(*before, F.bitwise_not("_digest").alias("_digest"))).alias("_least"))
    same = F.col("_row._digest") == F.bitwise_not(F.col("_least._digest"))
    wanted = [c for c in parsed.columns if c != "_digest"]
    clear = chosen.where(same).select("row_key", *[F.col("_row")[c].alias(c) for c in wanted if c != "row_key"])
    return clear.select(*wanted).unionByName(_reread(messages, chosen.where(~same).select("row_key"), fields))


def _reread(messages: DataFrame, keys: DataFrame, fields) -> DataFrame:
    """The same for some keys only, choosing by the payloads themselves.

    Without keys the join has an empty side, and adaptive execution drops this
    branch before it reads anything.
    """
    def bucket():
        return F.pmod(F.xxhash64("row_key"), F.lit(BUCKETS)).cast("int")

    buckets = keys.agg(F.collect_set(bucket()).alias("_buckets")).where(F.size("_buckets") > 0)
    rows = messages.join(F.broadcast(buckets), F.array_contains("_buckets", bucket())).drop("_buckets")
    # An inner join on unique keys: a semi join would move below the aggregate and shuffle all payloads.
    return with_payload(current_rows(rows).join(keys, "row_key"), fields).drop("mes_value")
