"""Payloads and times that only look right, and long chains of links."""

import pytest
from pyspark.sql import functions as F

from faultline.__main__ import job_params
from faultline.functions.times import event_time
from faultline.operators.components import connected_components
from faultline.operators.payload import with_payload

ID = "1204001001001" + "0" * 17


# Made-up payloads.
@pytest.mark.parametrize("payload, reason", [
    ('{"errId": "%s"}' % ID, None), ('{"errId": "%s"} ' % ID, None), ("{'errId': '%s'}" % ID, "not_json"),
    ('{"errId": "%s"} junk' % ID, "not_json"), ('{"errId": "%s"}{"errId": "b"}' % ID, "not_json"),
    ('{"errId": "%s"},{"errId": "b"}' % ID, "not_json"), ('{"errId": NaN}', "not_json"), ("", "not_json"),
    ("null", "not_object"), ("[1]", "not_object"), ('{"errId": "short"}', "short_id"), (None, "missing_payload"),
])
def test_payload_is_exactly_one_object(spark, payload, reason):
    df = spark.createDataFrame([("k", payload)], "row_key string, mes_value string")
    assert with_payload(df, ["errId"]).first()["reason"] == reason


def test_time_text_must_match_whole(spark):
    df = spark.createDataFrame([("2026-03-01 10:00:00",), ("2026-03-01 10:00:00\n",)], "t string")
    assert [r[0] is None for r in df.select(event_time("t")).collect()] == [False, True]


def test_long_chain_is_one_component(spark):
    chain = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    extra = spark.createDataFrame([(900, 901), (901, 900), (902, 902), (None, 5)], "a long, b long")
    rows = {r["node"]: r["component"] for r in connected_components(chain.union(extra), "a", "b").collect()}
    assert rows == {**dict.fromkeys(range(501), 0), 900: 900, 901: 900}


def test_codes_keep_their_zeros():
    assert job_params("system_history_extract", ["sys_code=04"]) == {"sys_code": "04"}
