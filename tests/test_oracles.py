"""Every job with a SQL statement of its result matches DuckDB over the same tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from arealens.operators import (
    current,
    facilities,
    history,
    index,
    links,
    quality,
    rate_history,
    rates,
    reports,
    stats,
)
from arealens.plans import jobs

TIED = ["STATE", "position", "FIPS"]


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.area_incarceration_rates, rates.AREA_INCARCERATION_RATES_SQL),
        (jobs.current_area_rates, current.CURRENT_AREA_RATES_SQL),
        (jobs.composite_index, index.COMPOSITE_INDEX_SQL),
        (jobs.rate_percentile_within_region, stats.RATE_PERCENTILE_WITHIN_REGION_SQL),
        (jobs.areas_without_facilities, quality.AREAS_WITHOUT_FACILITIES_SQL),
        (jobs.named_area_comparison, reports.NAMED_AREA_COMPARISON_SQL),
        (jobs.rate_change_between_deliveries, current.RATE_CHANGE_BETWEEN_DELIVERIES_SQL),
        (jobs.monthly_facility_population, history.MONTHLY_FACILITY_POPULATION_SQL),
        (jobs.area_rate_history, rate_history.AREA_RATE_HISTORY_SQL),
        (jobs.facility_area_links, links.FACILITY_AREA_LINKS_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_matches_duckdb_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd.sql(sql).df(), digits=7)


def test_rate_reports_matches_duckdb(spark, sf001, duck001):
    got = jobs.rate_reports(spark, sf001)
    assert_same_rows(
        got, duck001.sql(reports.RATE_REPORTS_SQL).df(), digits=7,
        on=["report", "position", "FIPS", "incarceration_rate"],
    )
