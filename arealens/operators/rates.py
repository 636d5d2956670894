"""The central table: facility population per resident of each area.

Facility totals are grouped per region and delivered county spelling *before*
names are normalised, then joined to area rows on (region, normalised name):
the area side is upper-cased, the facility side trimmed of ASCII spaces and
upper-cased.  Two spellings of one county therefore give two rows with partial
totals, repeated area rows repeat, and unmatched areas drop out.  Areas with no
resident count (null or 0) are left out rather than dividing by zero.

Plan: the facility side is reduced to one row per spelling by a partial
aggregation before any shuffle, so the join sees a small, skew-free build side;
adaptive execution picks broadcast or sort-merge from its measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.columns import RATE_COLUMNS
from arealens.functions.names import area_county_key, facility_county_key
from arealens.functions.numeric import ratio
from arealens.operators.facilities import (
    FACILITY_ROWS_SQL,
    county_facility_totals,
    merged_county_totals,
)

# Central table with every area column, in the DuckDB dialect.
RATES_SQL = FACILITY_ROWS_SQL + r""", rates AS (
  SELECT a.*, t.COUNTY AS facility_county, t.TOTAL_PRISON_POP,
         CAST(t.TOTAL_PRISON_POP AS DOUBLE) / CAST(a.E_TOTPOP AS DOUBLE) AS incarceration_rate
  FROM area_records a JOIN totals t
    ON a.STATE = t.region AND upper(a.COUNTY) = upper(trim(t.COUNTY, ' '))
  WHERE a.E_TOTPOP IS NOT NULL AND a.E_TOTPOP <> 0
)"""

# The central rate table.
AREA_INCARCERATION_RATES_SQL = "WITH" + RATES_SQL + """
SELECT STATE, COUNTY, FIPS, E_TOTPOP, facility_county, TOTAL_PRISON_POP, incarceration_rate
FROM rates"""

# One rate per area row, all spellings of a county summed first.
AREA_INCARCERATION_RATES_MERGED_SQL = "WITH" + FACILITY_ROWS_SQL + r""", mtotals AS (
  SELECT region, upper(trim(COUNTY, ' ')) AS county_key,
         CAST(sum(POPULATION) AS BIGINT) AS TOTAL_PRISON_POP
  FROM usable WHERE COUNTY IS NOT NULL GROUP BY 1, 2
)
SELECT a.STATE, a.COUNTY, a.FIPS, a.E_TOTPOP, t.county_key, t.TOTAL_PRISON_POP,
       CAST(t.TOTAL_PRISON_POP AS DOUBLE) / CAST(a.E_TOTPOP AS DOUBLE) AS incarceration_rate
FROM area_records a JOIN mtotals t ON a.STATE = t.region AND upper(a.COUNTY) = t.county_key
WHERE a.E_TOTPOP IS NOT NULL AND a.E_TOTPOP <> 0"""

# Distinct area names per region and the area-side join key.
AREA_JOIN_KEYS_SQL = """
SELECT DISTINCT STATE, COUNTY, upper(COUNTY) AS county_key FROM area_records"""


def _with_resident_count(areas: DataFrame, columns: Sequence[str]) -> DataFrame:
    return areas.select(*columns).filter(
        F.col("E_TOTPOP").isNotNull() & (F.col("E_TOTPOP") != 0)
    )


def _area_columns(extra: Sequence[str]) -> list[str]:
    base = ["STATE", "COUNTY", "FIPS", "E_TOTPOP"]
    return base + [c for c in extra if c not in base]


def area_rates(
    areas: DataFrame, facilities: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Central table: one row per matching (area row, delivered county spelling).

    Columns: STATE, COUNTY, FIPS, E_TOTPOP, facility_county, TOTAL_PRISON_POP,
    incarceration_rate, then ``extra_columns`` of the matched area row.
    """
    cols = _area_columns(extra_columns)
    totals = (
        county_facility_totals(facilities)
        .filter(F.col("COUNTY").isNotNull())
        .select(
            F.col("region").alias("STATE"),
            facility_county_key("COUNTY").alias("_county_key"),
            F.col("COUNTY").alias("facility_county"),
            "TOTAL_PRISON_POP",
        )
    )
    matched = _with_resident_count(areas, cols).withColumn(
        "_county_key", area_county_key("COUNTY")
    ).join(totals, ["STATE", "_county_key"], "inner")
    return matched.select(
        *[F.col(c) for c in RATE_COLUMNS[:-1]],
        ratio("TOTAL_PRISON_POP", "E_TOTPOP").alias("incarceration_rate"),
        *[F.col(c) for c in cols[4:]],
    )


def area_rates_merged(
    areas: DataFrame, facilities: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Central table with all spellings of one county summed before the join."""
    cols = _area_columns(extra_columns)
    totals = merged_county_totals(facilities).withColumnRenamed("region", "STATE")
    matched = _with_resident_count(areas, cols).withColumn(
        "county_key", area_county_key("COUNTY")
    ).join(totals, ["STATE", "county_key"], "inner")
    return matched.select(
        "STATE", "COUNTY", "FIPS", "E_TOTPOP", "county_key", "TOTAL_PRISON_POP",
        ratio("TOTAL_PRISON_POP", "E_TOTPOP").alias("incarceration_rate"),
        *cols[4:],
    )


def area_join_keys(areas: DataFrame) -> DataFrame:
    """Distinct (STATE, COUNTY) of the area rows with county_key = upper(COUNTY)."""
    return (
        areas.select("STATE", "COUNTY")
        .distinct()
        .withColumn("county_key", area_county_key("COUNTY"))
    )
