"""Facility records: lift the needed properties, keep usable rows, total per county.

A facility's region comes only from its file name.  Its population is usable
unless it is null, the -999 "unknown" code or 0; other negative values are
delivered data and are kept.  Totals are grouped on the county exactly as
delivered, so two spellings of one county stay two groups.

Sums are computed with partial (map-side) aggregation, so a county holding a
large share of all facility rows costs one small partial row per task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.columns import MISSING
from arealens.functions.names import facility_county_key, facility_region

# Facility rows of every job below, in the DuckDB dialect, over the facility table.
FACILITY_ROWS_SQL = r"""
fac AS (
  SELECT id, properties_FID AS FID,
         upper(regexp_extract(file_name, '^prison_boundaries_geo\.(.*)\.raw_data\.json$', 1)) AS region,
         properties_COUNTY AS COUNTY, properties_POPULATION AS POPULATION,
         properties_STATUS AS STATUS, file_name, file_time
  FROM facility_records
), usable AS (
  SELECT * FROM fac
  WHERE POPULATION IS NOT NULL AND POPULATION <> -999 AND POPULATION <> 0
), totals AS (
  SELECT region, COUNTY, CAST(sum(POPULATION) AS BIGINT) AS TOTAL_PRISON_POP,
         count(*) AS facility_rows
  FROM usable GROUP BY region, COUNTY
)"""

# Usable facility rows with their county and population lifted to columns.
USABLE_FACILITY_ROWS_SQL = (
    "WITH" + FACILITY_ROWS_SQL + "\nSELECT id, region, COUNTY, POPULATION, file_time FROM usable"
)

# Total usable population per region and delivered county spelling.
COUNTY_FACILITY_TOTALS_SQL = (
    "WITH" + FACILITY_ROWS_SQL
    + "\nSELECT region, COUNTY, TOTAL_PRISON_POP, facility_rows FROM totals"
)

# Distinct delivered county spellings of usable rows and their join key.
FACILITY_JOIN_KEYS_SQL = (
    "WITH" + FACILITY_ROWS_SQL
    + "\nSELECT DISTINCT region, COUNTY, upper(trim(COUNTY, ' ')) AS county_key"
    + "\nFROM usable WHERE COUNTY IS NOT NULL"
)


def prop(df: DataFrame, name: str) -> Column:
    """A facility property, whether nested in ``properties`` or lifted as ``properties_<name>``."""
    if "properties" in df.columns:
        return F.col("properties").getField(name)
    return F.col(f"properties_{name}")


def facility_rows(facilities: DataFrame) -> DataFrame:
    """id, region, FID, COUNTY, POPULATION, STATUS, file_name, file_time of every facility row."""
    return facilities.select(
        F.col("id"),
        facility_region("file_name").alias("region"),
        prop(facilities, "FID").alias("FID"),
        prop(facilities, "COUNTY").alias("COUNTY"),
        prop(facilities, "POPULATION").alias("POPULATION"),
        prop(facilities, "STATUS").alias("STATUS"),
        F.col("file_name"),
        F.col("file_time"),
    )


def usable_population(population="POPULATION", missing: int = MISSING) -> Column:
    p = F.col(population) if isinstance(population, str) else population
    return p.isNotNull() & (p != F.lit(missing)) & (p != F.lit(0))


def usable_facility_rows(facilities: DataFrame) -> DataFrame:
    """Rows of known, non-zero population: id, region, COUNTY, POPULATION, file_time."""
    return (
        facility_rows(facilities)
        .filter(usable_population())
        .select("id", "region", "COUNTY", "POPULATION", "file_time")
    )


def county_facility_totals(facilities: DataFrame) -> DataFrame:
    """TOTAL_PRISON_POP and facility_rows per (region, delivered COUNTY) over usable rows.

    A null county forms its own group.
    """
    return (
        usable_facility_rows(facilities)
        .groupBy("region", "COUNTY")
        .agg(
            F.sum("POPULATION").cast("long").alias("TOTAL_PRISON_POP"),
            F.count(F.lit(1)).alias("facility_rows"),
        )
    )


def merged_county_totals(facilities: DataFrame) -> DataFrame:
    """TOTAL_PRISON_POP per (region, county_key): all spellings of one key summed."""
    return (
        usable_facility_rows(facilities)
        .filter(F.col("COUNTY").isNotNull())
        .groupBy("region", facility_county_key("COUNTY").alias("county_key"))
        .agg(F.sum("POPULATION").cast("long").alias("TOTAL_PRISON_POP"))
    )


def facility_join_keys(facilities: DataFrame) -> DataFrame:
    """Distinct (region, COUNTY) of usable rows with a county, and its join key."""
    return (
        usable_facility_rows(facilities)
        .filter(F.col("COUNTY").isNotNull())
        .select("region", "COUNTY")
        .distinct()
        .withColumn("county_key", facility_county_key("COUNTY"))
    )


def facility_type_totals(facilities: DataFrame) -> DataFrame:
    """Usable facility population per region and facility type (STATE, COUNTY, LOCAL, ...).

    Separates state prisons from local jails and federal facilities behind the
    county totals; a null type forms its own group.
    """
    rows = facilities.select(
        facility_region("file_name").alias("region"),
        prop(facilities, "TYPE").alias("facility_type"),
        prop(facilities, "POPULATION").alias("POPULATION"),
    ).filter(usable_population())
    return rows.groupBy("region", "facility_type").agg(
        F.sum("POPULATION").cast("long").alias("TOTAL_PRISON_POP"),
        F.count(F.lit(1)).alias("facility_rows"),
    )


# Usable population per region and facility type.
FACILITY_TYPE_TOTALS_SQL = r"""
SELECT upper(regexp_extract(file_name, '^prison_boundaries_geo\.(.*)\.raw_data\.json$', 1)) AS region,
       properties_TYPE AS facility_type,
       CAST(sum(properties_POPULATION) AS BIGINT) AS TOTAL_PRISON_POP, count(*) AS facility_rows
FROM facility_records
WHERE properties_POPULATION IS NOT NULL AND properties_POPULATION <> -999 AND properties_POPULATION <> 0
GROUP BY 1, 2"""
