"""Sketch-based jobs stay within their stated error against exact answers."""

import math

import pytest

from faultline.plans import jobs
from tests.helpers import duck

EXACT_DISTINCT = r"""
SELECT substr(row_key, 3, 2) AS sys_code,
       CAST(try_strptime(create_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
       count(DISTINCT row_key) AS n
FROM err_messages
WHERE row_key >= '10' || repeat('0', 28) AND row_key < '20' || repeat('9', 28)
  AND regexp_full_match(create_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(create_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1, 2
"""


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, scale, request):
    folder = request.getfixturevalue(scale)
    _, exact = duck(folder, EXACT_DISTINCT)
    exact = {(s, d): n for s, d, n in exact}
    got = {(r.sys_code, r.day): r.distinct_messages
           for r in jobs.approx_distinct_messages_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_approx_quantiles_within_rank_tolerance(spark, scale, request):
    folder = request.getfixturevalue(scale)
    values = {}
    for r in jobs._resolution(spark, folder).collect():
        values.setdefault(r.sys_code, []).append(r.seconds)
    got = {r.sys_code: r for r in jobs.approx_resolution_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for sys_code, vals in values.items():
        vals.sort()
        n = len(vals)
        r = got[sys_code]
        assert r.resolved == n
        assert r.p50_seconds <= r.p90_seconds <= r.p99_seconds
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            assert v in vals
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            # Some rank of v among the sorted values lies within (q +- 0.01) n.
            assert lo <= math.ceil((q + 0.01) * n) and hi >= math.floor((q - 0.01) * n)
