"""Approximate quantiles and distinct counts against exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from arealens.functions.names import facility_county_key
from arealens.operators.facilities import facility_rows
from arealens.plans import jobs
from arealens.sources.tables import read_table


def _within_rank(values_sorted, value, q):
    m = len(values_sorted)
    exact = max(1, math.ceil(q * m))
    positions = [i + 1 for i, v in enumerate(values_sorted) if v == value]
    assert positions, "value not present"
    return min(abs(p - exact) for p in positions) <= 0.01 * m


def test_rate_quantiles_are_present_values_near_their_rank(spark, sf001):
    rates = sorted(r[0] for r in jobs.area_incarceration_rates(spark, sf001).select("incarceration_rate").collect())
    for r in jobs.approx_rate_quantiles(spark, sf001).collect():
        assert _within_rank(rates, r["rate"], r["quantile"])


def test_region_medians_are_present_values_near_their_rank(spark, sf001):
    by_region = {}
    for r in jobs.area_incarceration_rates(spark, sf001).select("STATE", "incarceration_rate").collect():
        by_region.setdefault(r[0], []).append(r[1])
    got = jobs.approx_region_rate_medians(spark, sf001).collect()
    assert {r["STATE"] for r in got} == set(by_region)
    for r in got:
        vals = sorted(by_region[r["STATE"]])
        assert r["rows"] == len(vals) and _within_rank(vals, r["median_rate"], 0.5)


def test_distinct_counties_within_five_percent(spark, sf001):
    rows = facility_rows(read_table(spark, sf001, "facility_records")).filter(F.col("COUNTY").isNotNull())
    exact = {
        r["region"]: (r["d"], r["n"])
        for r in rows.groupBy("region").agg(
            F.countDistinct(facility_county_key("COUNTY")).alias("d"), F.count("*").alias("n")
        ).collect()
    }
    got = jobs.approx_distinct_counties(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        d, n = exact[r["region"]]
        assert r["exact_rows"] == n
        assert abs(r["distinct_counties"] - d) <= round(0.05 * d)
