"""Compare every plan that has reference SQL with DuckDB on typical, edge-case and empty data."""

import re

import pytest

from tallyhouse.plans.catalog import PLANS
from tests.compare import assert_same_rows, physical_plan, run_sql, get_reference_sql


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in PLANS if get_reference_sql(name)])
def test_plan_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result = PLANS[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result)
    )
    assert_same_rows(result, run_sql(get_reference_sql(name), data_dir))
