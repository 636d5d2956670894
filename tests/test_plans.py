"""Physical plans: pushdown, pruning, top-k without full sorts, no Python UDF or cartesian product."""

from __future__ import annotations

import pytest

from arealens.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_central_table_prunes_columns_and_uses_no_python(spark, sf001):
    plan = plan_of(jobs.area_incarceration_rates(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    area_scan = [line for line in plan.splitlines() if "area_records" in line][0]
    assert "ReadSchema: struct<STATE:string,COUNTY:string,FIPS:string,E_TOTPOP:bigint>" in area_scan
    assert "PushedFilters: [IsNotNull(E_TOTPOP), Not(EqualTo(E_TOTPOP,0))" in area_scan


def test_global_top_n_does_not_sort_the_table(spark, sf001):
    plan = jobs.top_rate_areas(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_region_top_n_limits_before_the_shuffle(spark, sf001):
    plan = jobs.region_most_vulnerable(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_latest_record_is_an_aggregate_not_a_window(spark, sf001):
    plan = plan_of(jobs.current_area_records(spark, sf001))
    assert "Window" not in plan


@pytest.mark.parametrize("job", [jobs.index_percentile_ranks, jobs.rate_percentile_within_region])
def test_exact_ranks_have_no_whole_table_window(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    for line in plan.splitlines():
        if "Window [" in line:
            assert "[_ind" in line or "[STATE" in line or "[_g" in line, line
