"""Data-quality reports over the delivered tables.

Every report is one aggregation (partial, map-side) and, where it compares two
tables, a join of two already-aggregated sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.columns import INDICATOR_PREFIXES, MISSING
from arealens.functions.names import area_county_key, facility_county_key, facility_region
from arealens.operators.facilities import FACILITY_ROWS_SQL, county_facility_totals
from arealens.operators.rates import RATES_SQL
from arealens.sources.schemas import AREA_RECORD_SCHEMA

# Rows delivered per region in each table, with regions listed in the region table.
REGION_ROW_COUNTS_SQL = "WITH" + FACILITY_ROWS_SQL + """,
a AS (SELECT STATE AS region, count(*) AS area_rows FROM area_records GROUP BY 1),
f AS (SELECT region, count(*) AS facility_rows FROM fac GROUP BY 1),
k AS (SELECT DISTINCT STATE AS region FROM regions),
allr AS (SELECT region FROM k UNION SELECT region FROM a UNION SELECT region FROM f)
SELECT allr.region, k.region IS NOT NULL AS known,
       coalesce(a.area_rows, 0) AS area_rows, coalesce(f.facility_rows, 0) AS facility_rows
FROM allr LEFT JOIN k USING (region) LEFT JOIN a USING (region) LEFT JOIN f USING (region)"""

# Areas delivered more than once.
REPEATED_AREA_RECORDS_SQL = """
SELECT FIPS, count(*) AS rows, count(DISTINCT _id) AS distinct_ids,
       min(file_time) AS first_file_time, max(file_time) AS last_file_time
FROM area_records GROUP BY FIPS HAVING count(*) > 1"""

# Facilities delivered more than once.
REPEATED_FACILITY_RECORDS_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT file_time) AS versions,
       count(*) - count(DISTINCT file_time) AS reloads
FROM facility_records GROUP BY id HAVING count(*) > 1"""

# Facility county spellings whose population reaches no area.
UNMATCHED_FACILITY_COUNTIES_SQL = "WITH" + FACILITY_ROWS_SQL + r"""
SELECT t.region, t.COUNTY, t.TOTAL_PRISON_POP, t.facility_rows FROM totals t
WHERE NOT EXISTS (SELECT 1 FROM area_records a
                  WHERE a.STATE = t.region AND upper(a.COUNTY) = upper(trim(t.COUNTY, ' ')))"""

# Areas that drop out of the central table, and why.
AREAS_WITHOUT_FACILITIES_SQL = "WITH" + RATES_SQL + """,
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY FIPS ORDER BY file_time DESC, _id DESC) AS _rn
    FROM area_records) WHERE _rn = 1
), pop AS (
  SELECT FIPS, bool_or(E_TOTPOP IS NOT NULL AND E_TOTPOP <> 0) AS has_pop
  FROM area_records GROUP BY FIPS
)
SELECT c.FIPS, c.STATE, c.COUNTY, c.E_TOTPOP,
       CASE WHEN p.has_pop THEN 'no_facility' ELSE 'no_population' END AS reason
FROM cur c JOIN pop p USING (FIPS)
WHERE c.FIPS NOT IN (SELECT FIPS FROM rates)"""


def region_row_counts(areas: DataFrame, facilities: DataFrame, regions: DataFrame) -> DataFrame:
    """Unfiltered area and facility rows per region; ``known`` marks listed regions."""
    area_counts = areas.groupBy(F.col("STATE").alias("region")).agg(
        F.count(F.lit(1)).alias("area_rows")
    )
    facility_counts = facilities.groupBy(facility_region("file_name").alias("region")).agg(
        F.count(F.lit(1)).alias("facility_rows")
    )
    known = regions.select(F.col("STATE").alias("region")).distinct().withColumn(
        "known", F.lit(True)
    )
    return known.join(area_counts, "region", "full").join(facility_counts, "region", "full").select(
        "region",
        F.coalesce("known", F.lit(False)).alias("known"),
        F.coalesce("area_rows", F.lit(0)).cast("long").alias("area_rows"),
        F.coalesce("facility_rows", F.lit(0)).cast("long").alias("facility_rows"),
    )


def indicator_columns(areas: DataFrame) -> list[str]:
    return [c for c in areas.columns if c.startswith(INDICATOR_PREFIXES)]


def indicator_missing_counts(areas: DataFrame, missing: int = MISSING) -> DataFrame:
    """Per indicator column: all rows, null rows and rows holding the missing code.

    One aggregation pass computes every count; the single result row is then
    turned into one row per column.
    """
    cols = indicator_columns(areas)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null_{i}"))
        aggs.append(F.count_if(F.col(c) == F.lit(missing)).alias(f"_sent_{i}"))
    wide = areas.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("rows"),
            F.col(f"_null_{i}").alias("null_rows"),
            F.col(f"_sent_{i}").alias("sentinel_rows"),
        )
        for i, c in enumerate(cols)
    ])
    return wide.select(F.inline(entries))


def repeated_area_records(areas: DataFrame) -> DataFrame:
    """Areas with more than one delivered row: rows, distinct ids, first and last delivery."""
    return (
        areas.groupBy("FIPS")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("_id").alias("distinct_ids"),
            F.min("file_time").alias("first_file_time"),
            F.max("file_time").alias("last_file_time"),
        )
        .filter(F.col("rows") > 1)
    )


def repeated_facility_records(facilities: DataFrame) -> DataFrame:
    """Facilities with more than one delivered row: rows, versions and exact reloads."""
    return (
        facilities.groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("file_time").alias("versions"))
        .filter(F.col("rows") > 1)
        .withColumn("reloads", F.col("rows") - F.col("versions"))
    )


def unmatched_facility_counties(areas: DataFrame, facilities: DataFrame) -> DataFrame:
    """County totals whose spelling matches no area row of the region (null county included)."""
    area_keys = areas.select(
        F.col("STATE").alias("region"), area_county_key("COUNTY").alias("_key")
    ).distinct()
    totals = county_facility_totals(facilities).withColumn("_key", facility_county_key("COUNTY"))
    return totals.join(area_keys, ["region", "_key"], "left_anti").select(
        "region", "COUNTY", "TOTAL_PRISON_POP", "facility_rows"
    )


def areas_without_facilities(areas: DataFrame, rates: DataFrame) -> DataFrame:
    """Areas with no central-table row, from their current record, with the reason.

    'no_population' when no row of the area has a resident count, else 'no_facility'.
    """
    per_area = areas.groupBy("FIPS").agg(
        F.max(F.struct("file_time", "_id", "STATE", "COUNTY", "E_TOTPOP")).alias("_cur"),
        F.max(
            (F.col("E_TOTPOP").isNotNull() & (F.col("E_TOTPOP") != 0)).cast("int")
        ).alias("_has_pop"),
    )
    matched = rates.select("FIPS").distinct()
    return per_area.join(matched, "FIPS", "left_anti").select(
        "FIPS",
        F.col("_cur.STATE").alias("STATE"),
        F.col("_cur.COUNTY").alias("COUNTY"),
        F.col("_cur.E_TOTPOP").alias("E_TOTPOP"),
        F.when(F.col("_has_pop") == 1, F.lit("no_facility"))
        .otherwise(F.lit("no_population"))
        .alias("reason"),
    )


def estimate_percent_columns(areas: DataFrame) -> DataFrame:
    """FIPS and every estimate (E_) and percentage (EP_) column, values unchanged."""
    estimates = [c for c in areas.columns if c.startswith("E_")]
    percents = [c for c in areas.columns if c.startswith("EP_")]
    return areas.select("FIPS", *estimates, *percents)


def estimate_percent_columns_sql(columns: list[str]) -> str:
    """The same projection in the DuckDB dialect, for the given area columns."""
    estimates = [c for c in columns if c.startswith("E_")]
    percents = [c for c in columns if c.startswith("EP_")]
    return "SELECT FIPS, " + ", ".join(estimates + percents) + " FROM area_records"


def _declared_area_columns() -> list[str]:
    return [f.name for f in AREA_RECORD_SCHEMA.fields]


def _missing_counts_sql(columns: list[str]) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
        f"count(*) FILTER (WHERE {c} = {MISSING}) AS sentinel_rows FROM area_records"
        for c in columns
        if c.startswith(INDICATOR_PREFIXES)
    ]
    return "\nUNION ALL\n".join(parts)


# Null and missing-code counts per indicator column of the declared area records.
INDICATOR_MISSING_COUNTS_SQL = _missing_counts_sql(_declared_area_columns())

# Estimate and percentage columns of the declared area records.
ESTIMATE_PERCENT_COLUMNS_SQL = estimate_percent_columns_sql(_declared_area_columns())
