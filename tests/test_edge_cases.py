"""The central table and name keys on small hand-built rows with every odd case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arealens.functions.names import facility_county_key, named_county_key, state_key
from arealens.operators import rates, reports

T0 = dt.datetime(2024, 1, 1)

AREAS = [
    ("NORTH", "Kent", "01001", 1000), ("SOUTH", "Kent", "02001", 2000),
    ("NORTH", "Lake", "01003", 500), ("NORTH", "Zero", "01005", 0),
    ("NORTH", "Blank", "01007", None), ("NORTH", "Empty", "01009", 800),
    ("NORTH", "Gone", "01011", 900), ("SOUTH", " Pad", "02003", 100),
    ("SOUTH", "Hill County", "02005", 400), ("SOUTH", "Minus", "02007", 100),
]

FACILITIES = [
    ("North", "KENT", 30), ("North", "KENT", 20), ("North", "KENT", -999),
    ("North", "KENT", None), ("South", "KENT", 100),
    ("North", "LAKE", 10), ("North", " lake ", 5),
    ("North", "ZERO", 7), ("North", "BLANK", 7),
    ("North", "GONE", -999), ("North", "GONE", 0),
    ("South", "PAD", 9), ("South", "HILL COUNTY", 40), ("South", "MINUS", -5),
    ("South", None, 3), ("South", "NOWHERE", 3), ("South", "KENT\t", 11),
]


@pytest.fixture(scope="module")
def areas(spark):
    return spark.createDataFrame(AREAS, "STATE string, COUNTY string, FIPS string, E_TOTPOP bigint")


@pytest.fixture(scope="module")
def facilities(spark):
    rows = [
        (i, f"prison_boundaries_geo.{region}.raw_data.json", county, pop, T0)
        for i, (region, county, pop) in enumerate(FACILITIES)
    ]
    return spark.createDataFrame(
        rows,
        "id bigint, file_name string, properties_COUNTY string, "
        "properties_POPULATION bigint, file_time timestamp",
    ).withColumn("properties_FID", F.col("id")).withColumn("properties_STATUS", F.lit("OPEN"))


def test_central_table_keeps_the_defined_rows(areas, facilities):
    got = reports.top_rows(
        rates.area_rates(areas, facilities), 100,
        [F.col("incarceration_rate").desc(), F.col("FIPS").asc(), F.col("TOTAL_PRISON_POP").desc()],
    ).select("FIPS", "facility_county", "TOTAL_PRISON_POP", "incarceration_rate").collect()
    assert [tuple(r) for r in got] == [
        ("02005", "HILL COUNTY", 40, 0.1),
        ("01001", "KENT", 50, 0.05),
        ("02001", "KENT", 100, 0.05),
        ("01003", "LAKE", 10, 0.02),
        ("01003", " lake ", 5, 0.01),
        ("02007", "MINUS", -5, -0.05),
    ]


def test_merged_variant_sums_spellings(areas, facilities):
    got = {
        r["FIPS"]: (r["TOTAL_PRISON_POP"], r["incarceration_rate"])
        for r in rates.area_rates_merged(areas, facilities).collect()
    }
    assert got["01003"] == (15, 0.03)
    assert got["01001"] == (50, 0.05)
    assert len(got) == 5


def test_bottom_report_puts_negative_rates_first(areas, facilities):
    rows = reports.bottom_rate_areas(rates.area_rates(areas, facilities), 2).collect()
    assert [r["FIPS"] for r in rows] == ["02007", "01003"]
    assert [r["position"] for r in rows] == [1, 2]


def test_keys_trim_only_ascii_spaces(spark):
    df = spark.createDataFrame([(" lake ",), ("KENT\t",), ("x county",)], "c string")
    got = [r[0] for r in df.select(facility_county_key("c")).collect()]
    assert got == ["LAKE", "KENT\t", "X COUNTY"]


def test_named_keys_strip_only_upper_case_suffix(spark):
    df = spark.createDataFrame(
        [("Kessing County",), ("HILL COUNTY",), (" Marrowgate ",), ("Larkspur county",)], "c string"
    )
    got = [r[0] for r in df.select(named_county_key("c")).collect()]
    assert got == ["KESSING COUNTY", "HILL", "MARROWGATE", "LARKSPUR COUNTY"]
    s = spark.createDataFrame([(" greater marrow ",)], "s string").select(state_key("s")).first()[0]
    assert s == "GREATER MARROW"


def test_named_comparison_keeps_each_row_once(spark, areas, facilities):
    # Requests made up for the test: a repeated one, a suffixed one and one for a missing region.
    named = spark.createDataFrame(
        [(1, "north", "Kent"), (2, " NORTH ", "KENT"), (3, "SOUTH", "Hill COUNTY"),
         (4, "South", "HILL COUNTY"), (5, "Nowhere", "Kent")],
        "request_id bigint, STATE string, COUNTY string",
    )
    rows = reports.named_area_comparison(rates.area_rates(areas, facilities), named).collect()
    assert [(r["position"], r["FIPS"]) for r in rows] == [(1, "01001")]


def test_named_key_can_ignore_suffix_case(spark):
    df = spark.createDataFrame([("Kessing County",), ("Hill county",)], "c string")
    got = [r[0] for r in df.select(named_county_key("c", ignore_case=True)).collect()]
    assert got == ["KESSING", "HILL"]


def test_union_regions_keeps_duplicates_and_widens(spark):
    from arealens.sources.tables import union_regions

    a = spark.createDataFrame([("N", 1)], "STATE string, E_TOTPOP int")
    b = spark.createDataFrame([(2, "S"), (2, "S")], "E_TOTPOP bigint, STATE string")
    out = union_regions([a, b])
    assert dict(out.dtypes)["E_TOTPOP"] == "bigint" and out.count() == 3


def test_a_county_holding_a_third_of_all_rows_is_summed_exactly(spark):
    # Made-up skewed delivery: one county carries a third of the facility rows.
    hot = [(i, "prison_boundaries_geo.North.raw_data.json", "KENT", 2, T0) for i in range(3000)]
    rest = [(3000 + i, "prison_boundaries_geo.North.raw_data.json", f"C{i % 500}", 1, T0) for i in range(6000)]
    facs = spark.createDataFrame(
        hot + rest,
        "id bigint, file_name string, properties_COUNTY string, properties_POPULATION bigint, file_time timestamp",
    ).withColumn("properties_FID", F.col("id")).withColumn("properties_STATUS", F.lit("OPEN")).repartition(16)
    areas = spark.createDataFrame(
        [("NORTH", "Kent", "01001", 1000)] + [("NORTH", f"c{i}", f"1{i:04d}", 100) for i in range(500)],
        "STATE string, COUNTY string, FIPS string, E_TOTPOP bigint",
    )
    got = {r["FIPS"]: r["TOTAL_PRISON_POP"] for r in rates.area_rates(areas, facs).collect()}
    assert got["01001"] == 6000 and len(got) == 501 and got["10000"] == 12


def test_positions_over_copies_match_a_plain_numbering(spark):
    # Made-up report rows for the test: one row copied many times, ties on rate, a null FIPS.
    rows = (
        [("A", "01", 0.5)] * 23
        + [("B", "02", 0.5), ("C", "03", 0.9), ("D", None, 0.5), ("E", "04", 0.1)] * 2
        + [("F", "05", 0.7)]
    )
    df = spark.createDataFrame(rows, "COUNTY string, FIPS string, incarceration_rate double")
    order = [F.col("incarceration_rate").desc(), F.col("FIPS").asc()]
    positioned = reports.with_positions_over_copies(df, order, chunk=4)
    assert "SinglePartition" not in positioned._jdf.queryExecution().toString()
    got = positioned.collect()
    assert sorted(r["position"] for r in got) == list(range(1, len(rows) + 1))
    by_position = [(r["incarceration_rate"], r["FIPS"], r["COUNTY"]) for r in sorted(got, key=lambda r: r["position"])]
    expected = sorted(
        ((rate, fips, county) for county, fips, rate in rows),
        key=lambda t: (-t[0], t[1] is not None, t[1] or "", t[2]),
    )
    assert by_position == expected
