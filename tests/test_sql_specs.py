"""Every job that has a SQL statement of its result matches it."""

import pytest

from faultline.plans import jobs
from faultline.plans import sql as specs
from tests.helpers import assert_same_rows, duck

NAMES = [n for n in specs.available() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_sql(spark, name, scale, request):
    folder = request.getfixturevalue(scale)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duck(folder, specs.load(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows([tuple(r) for r in df.collect()], expected, name)
