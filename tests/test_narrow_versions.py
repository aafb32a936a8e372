"""Version choice on parsed fields against the choice on whole payloads."""

import datetime as dt
import json
import re

from faultline.operators.narrow_versions import current_with_fields
from faultline.operators.payload import with_payload
from faultline.operators.versions import current_rows
from faultline.plans.reports import count_hierarchy_all
from faultline.schema import MESSAGES
from faultline.sources.tables import read_table


def made_up_versions():
    """Replays, later versions, and rows that tie on all but their payload."""
    early, late = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    payload = [json.dumps({"errId": f"{i}" * 30, "sysCode": "01"}) for i in range(3)]
    cells = [("a", payload[0], early, "0"), ("a", payload[1], late, "0"), ("a", payload[1], late, "0"),
             ("b", payload[2], late, "1"), ("b", payload[0], late, "1"), ("b", payload[1], late, "1"),
             ("c", None, late, None), ("c", "[1]", late, None), ("d", None, early, "2"), ("e", "", late, "0"),
             ("f", payload[1], late, "0"), ("f", payload[2], late, "1")]
    return [(key, text, f"2026-03-0{i % 3 + 1} 00:00:00", status, at) for i, (key, text, at, status) in enumerate(cells)]


def test_fields_are_those_of_the_current_version(spark):
    rows = [dict(zip(("row_key", "mes_value", "create_date", "process_status", "write_ts"), r)) for r in made_up_versions()]
    messages = spark.createDataFrame([tuple(r[f.name] for f in MESSAGES) for r in rows], MESSAGES).repartition(4)
    expected = with_payload(current_rows(messages), ("errId", "sysCode")).drop("mes_value")
    found = current_with_fields(messages, ("errId", "sysCode")).select(*expected.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert current_with_fields(messages.limit(0), ("errId",)).count() == 0


def test_payloads_are_neither_shuffled_nor_read_twice(spark, sf001):
    """Without ties on the payload, the branch that rereads payloads disappears."""
    report = count_hierarchy_all(read_table(spark, sf001, "err_messages"))
    report.collect()
    plan = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1
    first_aggregate = re.findall(r"partial_max\(struct.*", plan)[0]
    assert "err_id" in first_aggregate and "mes_value" not in first_aggregate
