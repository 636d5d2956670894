"""Link facilities to areas beyond equal spellings: by code, by cleaned name, and despite typing errors.

Typing errors are found through an index of letter groups.  Each area name is cut into
three parts.  At most two changed letters leave one part untouched, shifted by two places
at most, so a mistyped name is looked up by few pieces of itself and compared with few
names, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.functions.names import clean_county_name, facility_region
from arealens.operators.current import CURRENT_AREA_SQL, current_area_frame, current_facility_frame
from arealens.operators.facilities import usable_population

#: Letters to insert, delete or replace at most.
MAX_DISTANCE = 2


def facility_area_links(areas: DataFrame, facilities: DataFrame) -> DataFrame:
    """Each current facility with its area's FIPS, found by county code or else by cleaned name.

    ``method`` is code, name, ambiguous (several areas have the name) or none.
    """
    known = current_area_frame(areas, ["STATE", "COUNTY"]).withColumn("name", clean_county_name())
    columns = ["properties_COUNTY", "properties_POPULATION", "properties_COUNTYFIPS"]
    current = current_facility_frame(facilities, columns).withColumn("name", clean_county_name("properties_COUNTY"))
    # facilities without a code or name get one of their own, so that they don't all meet in one task
    own = F.concat(F.lit("?"), F.col("id").cast("string"))
    keyed = current.withColumn("code", F.coalesce("properties_COUNTYFIPS", own)).withColumn("name", F.coalesce("name", own))
    by_code = known.select(F.col("FIPS").alias("code"), F.col("FIPS").alias("code_fips"))
    by_name = known.where("name is not null").groupBy(F.col("STATE").alias("region"), "name").agg(
        F.count("*").alias("areas"), F.min("FIPS").alias("name_fips")
    )
    linked = keyed.join(by_code, "code", "left").join(by_name, ["region", "name"], "left")
    method = (
        F.when(F.col("code_fips").isNotNull(), "code")
        .when(F.col("areas") == 1, "name")
        .when(F.col("areas") > 1, "ambiguous")
        .otherwise("none")
    )
    return linked.select(
        "id", "region", F.col("properties_COUNTY").alias("COUNTY"), F.col("properties_POPULATION").alias("POPULATION"),
        method.alias("method"), F.coalesce("code_fips", F.when(F.col("areas") == 1, F.col("name_fips"))).alias("area_fips"),
    )


def _clean_sql(column: str) -> str:
    space = r"[\s\x{A0}]"
    upper = f"regexp_replace(upper(nfc_normalize({column})), '^{space}+|{space}+$', '', 'g')"
    return f"nullif(regexp_replace({upper}, '(^|{space}+)COUNTY$', ''), '')"


# Every current facility with its area.
FACILITY_AREA_LINKS_SQL = "WITH" + CURRENT_AREA_SQL + f""",
f AS (
  SELECT *, upper(regexp_extract(file_name, '^prison_boundaries_geo\\.(.*)\\.raw_data\\.json$', 1)) AS region,
         {_clean_sql("properties_COUNTY")} AS name
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_time DESC) AS rn FROM facility_records)
  WHERE rn = 1
), names AS (
  SELECT STATE, {_clean_sql("COUNTY")} AS name, count(*) AS areas, min(FIPS) AS fips FROM cur GROUP BY ALL
)
SELECT f.id, f.region, f.properties_COUNTY AS COUNTY, f.properties_POPULATION AS POPULATION,
       CASE WHEN c.FIPS IS NOT NULL THEN 'code' WHEN n.areas = 1 THEN 'name'
            WHEN n.areas > 1 THEN 'ambiguous' ELSE 'none' END AS method,
       coalesce(c.FIPS, CASE WHEN n.areas = 1 THEN n.fips END) AS area_fips
FROM f LEFT JOIN cur c ON f.properties_COUNTYFIPS = c.FIPS
       LEFT JOIN names n ON f.region = n.STATE AND f.name = n.name"""


def feed_names(feed: DataFrame) -> DataFrame:
    """Region and cleaned county name of the feed's rows, with number of rows and usable population."""
    population = F.when(usable_population("properties_POPULATION"), F.col("properties_POPULATION"))
    spelled = feed.groupBy(facility_region().alias("region"), "properties_COUNTY").agg(
        F.count("*").alias("feed_rows"), F.sum(population).alias("population")
    )
    cleaned = spelled.withColumn("name", clean_county_name("properties_COUNTY")).where("name is not null")
    return cleaned.groupBy("region", "name").agg(
        F.sum("feed_rows").alias("feed_rows"), F.coalesce(F.sum("population"), F.lit(0)).cast("bigint").alias("TOTAL_PRISON_POP")
    )


def _part(length, k, shift=0):
    """Place (from 1) and length of part ``k`` of three of a name of so many letters."""
    start = F.floor(length * k / 3)
    return (start + 1 + shift).cast("int"), (F.floor(length * (k + 1) / 3) - start).cast("int")


def close_names(names: DataFrame, area_names: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs of a name and an area name of its region, at most ``max_distance`` (up to 2) letters apart."""
    parts = F.explode(F.array(*(F.lit(k) for k in range(3)))).alias("part")
    own = area_names.select("region", "area_name", F.length("area_name").alias("letters"), parts)
    own = own.withColumn("piece", F.substring("area_name", *_part(F.col("letters"), F.col("part"))))
    reach = range(-max_distance, max_distance + 1)
    ways = F.explode(F.array(*(
        F.struct(F.lit(more).alias("more"), F.lit(k).alias("part"), F.lit(by).alias("by"))
        for more in reach for k in range(3) for by in reach
    ))).alias("way")
    sought = names.select("region", "name", ways).withColumn("letters", F.length("name") + F.col("way.more"))
    start, length = _part(F.col("letters"), F.col("way.part"), F.col("way.by"))
    inside = (F.col("letters") > 0) & (start >= 1) & (start + length - 1 <= F.length("name"))
    sought = sought.where(inside).select(
        "region", "name", "letters", F.col("way.part").alias("part"), F.substring("name", start, length).alias("piece")
    )
    found = sought.distinct().join(own, ["region", "letters", "part", "piece"])
    distance = F.levenshtein("name", "area_name", max_distance).cast("bigint")
    return found.select("region", "name", "area_name", distance.alias("distance")).where("distance >= 0").distinct()


def fuzzy_county_links(feed: DataFrame, areas: DataFrame) -> DataFrame:
    """Each county name of a hand-typed feed with the nearest area name of its region."""
    area_names = areas.select(F.col("STATE").alias("region"), "COUNTY").distinct()
    area_names = area_names.select("region", clean_county_name().alias("area_name")).where("area_name is not null").distinct()
    names = feed_names(feed)
    right = area_names.withColumn("name", F.col("area_name"))
    typed = names.select("region", "name").join(right, ["region", "name"], "left")
    exact = typed.where("area_name is not null").withColumn("distance", F.lit(0).cast("bigint"))
    close = close_names(typed.where("area_name is null").select("region", "name"), area_names)
    at_distance = exact.select("region", "name", "area_name", "distance").union(close).groupBy("region", "name", "distance")
    counted = at_distance.agg(F.count("*").alias("candidates"), F.min("area_name").alias("area_name"))
    nearest = counted.groupBy("region", "name").agg(F.min(F.struct("distance", "candidates", "area_name")).alias("best"))
    return names.join(nearest, ["region", "name"], "left").select(
        "region", "name", "best.distance", F.coalesce("best.candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.area_name")).alias("area_name"), "feed_rows", "TOTAL_PRISON_POP",
    )

