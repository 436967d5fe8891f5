"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, datasets, duck
from starmart.plans import jobs
from starmart.plans.reference_sql import REFERENCE_SQL
from starmart.streaming import arrivals as streaming

# Jobs that need a prior stored state are checked in test_warehouse.py.
NEEDS_STATE = {"resume_warehouse_build", "refresh_arrival_months"}

JOBS = {
    name: getattr(jobs, name, None) or getattr(streaming, name)
    for name in REFERENCE_SQL
    if name not in NEEDS_STATE
}


@pytest.mark.parametrize("sf_dir", datasets(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, sf_dir):
    result = JOBS[name](spark, sf_dir)
    expected = duck(sf_dir).execute(REFERENCE_SQL[name]).fetchall()
    assert_same_rows(result.collect(), expected, name)
