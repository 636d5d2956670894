"""Each area's incarceration rate over time, in runs of days.

Deliveries change a rate in two ways: a new area record brings other residents or another
name, and a new facility version moves population into or out of a county.  Both become runs
of days first: area records per FIPS, and county totals as running sums of what each version
adds on its first day and takes away when the next one replaces it.  Days that change nothing
start no run, so only true changes meet in the join, never a row for each area and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.functions.names import area_county_key, facility_county_key
from arealens.functions.numeric import ratio
from arealens.operators.current import latest_per_key
from arealens.operators.facilities import FACILITY_ROWS_SQL, facility_rows, usable_population


def utc_day(time: str) -> Column:
    """A timestamp's day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(time)) / F.lit(86_400_000_000)).cast("int"))


def _runs(days: DataFrame, keys: Sequence[str], values: Sequence[str], latest: Column) -> DataFrame:
    """Runs of days with equal values, from one row per key and day on which values were set."""
    by_day = Window.partitionBy(*keys).orderBy("day")
    state = F.struct(*values)
    changed = days.withColumn("before", F.lag(state).over(by_day)).where(~F.col("before").eqNullSafe(state))
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), latest)
    return changed.select(*keys, *values, F.col("day").alias("first_day"), until.alias("last_day"))


def area_runs(areas: DataFrame, latest: Column) -> DataFrame:
    """Runs of days on which an area's latest record had one state, county and resident count."""
    rows = areas.select(
        "FIPS", utc_day("file_time").alias("day"), "file_time", "_id", "STATE",
        area_county_key("COUNTY").alias("county_key"), "E_TOTPOP",
    )
    values = ["STATE", "county_key", "E_TOTPOP"]
    return _runs(latest_per_key(rows, ["FIPS", "day"], ["file_time", "_id"], values), ["FIPS"], values, latest)


def county_runs(facilities: DataFrame, latest: Column) -> DataFrame:
    """Runs of days on which a county's facilities in force held one total population."""
    rows = facility_rows(facilities).withColumn("day", utc_day("file_time"))
    versions = latest_per_key(rows, ["id", "day"], ["file_time"], ["region", "COUNTY", "POPULATION"])
    replaced = F.lead("day").over(Window.partitionBy("id").orderBy("day"))
    held = versions.withColumn("replaced", replaced).where(usable_population() & F.col("COUNTY").isNotNull())

    def change(day: str, sign: int) -> Column:
        amounts = F.lit(sign).alias("n"), (F.col("POPULATION") * sign).cast("bigint").alias("population")
        return F.struct(F.col(day).alias("day"), *amounts)

    changes = held.select(
        F.col("region").alias("STATE"), facility_county_key("COUNTY").alias("county_key"),
        F.inline(F.array(change("day", 1), change("replaced", -1))),
    ).where("day is not null")
    keys = ["STATE", "county_key"]
    sums = changes.groupBy(*keys, "day").agg(F.sum("n").alias("n"), F.sum("population").alias("population"))
    so_far = Window.partitionBy(*keys).orderBy("day")
    totals = sums.select(
        *keys, "day",
        (F.sum("n").over(so_far) > 0).alias("held"),
        F.sum("population").over(so_far).alias("TOTAL_PRISON_POP"),
    )
    return _runs(totals, keys, ["held", "TOTAL_PRISON_POP"], latest).where("held").drop("held")


def area_rate_history(areas: DataFrame, facilities: DataFrame) -> DataFrame:
    """A row per area and longest run of days with unchanged residents and facility population.

    Each day counts the latest record of every area and facility delivered by its end (UTC).
    Days without a usable facility or residents have no row and end a run.
    """
    times = areas.select("file_time").unionByName(facilities.select("file_time"))
    latest = F.lit(times.agg(F.max(utc_day("file_time"))).first()[0]).cast("date")
    rated = area_runs(areas, latest).where("E_TOTPOP <> 0")
    a, t = rated.alias("a"), county_runs(facilities, latest).alias("t")
    same = (F.col("a.STATE") == F.col("t.STATE")) & (F.col("a.county_key") == F.col("t.county_key"))
    overlap = (F.col("a.first_day") <= F.col("t.last_day")) & (F.col("t.first_day") <= F.col("a.last_day"))
    both = a.join(t, same & overlap).select(
        "FIPS", "E_TOTPOP", "TOTAL_PRISON_POP",
        F.greatest("a.first_day", "t.first_day").alias("first_day"),
        F.least("a.last_day", "t.last_day").alias("last_day"),
    )
    # an area that moves between counties of equal population goes on with its run
    by_day = Window.partitionBy("FIPS").orderBy("first_day")
    here = F.struct("E_TOTPOP", "TOTAL_PRISON_POP", "first_day")
    before = F.lag(F.struct("E_TOTPOP", "TOTAL_PRISON_POP", F.date_add("last_day", 1).alias("first_day"))).over(by_day)
    begins = F.when(before.eqNullSafe(here), 0).otherwise(1)
    runs = both.withColumn("begins", begins).withColumn("run", F.sum("begins").over(by_day))
    return runs.groupBy("FIPS", "run", "E_TOTPOP", "TOTAL_PRISON_POP").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    ).select(
        "FIPS", "first_day", "last_day", F.col("E_TOTPOP").cast("bigint"), "TOTAL_PRISON_POP",
        ratio("TOTAL_PRISON_POP", "E_TOTPOP").alias("incarceration_rate"),
    )


# Runs of unchanged rates, from a row for every area and day.
AREA_RATE_HISTORY_SQL = "WITH" + FACILITY_ROWS_SQL + """,
times AS (
  SELECT CAST(file_time AT TIME ZONE 'UTC' AS DATE) AS day FROM area_records
  UNION ALL SELECT CAST(file_time AT TIME ZONE 'UTC' AS DATE) FROM facility_records
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM times
), area_days AS (
  SELECT d.day, a.FIPS, a.STATE, upper(a.COUNTY) AS county_key, a.E_TOTPOP
  FROM days d JOIN area_records a ON CAST(a.file_time AT TIME ZONE 'UTC' AS DATE) <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, a.FIPS ORDER BY a.file_time DESC, a._id DESC) = 1
), facility_days AS (
  SELECT d.day, f.region, f.COUNTY, f.POPULATION
  FROM days d JOIN fac f ON CAST(f.file_time AT TIME ZONE 'UTC' AS DATE) <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, f.id ORDER BY f.file_time DESC) = 1
), day_totals AS (
  SELECT day, region, upper(trim(COUNTY, ' ')) AS county_key, CAST(sum(POPULATION) AS BIGINT) AS total
  FROM facility_days WHERE POPULATION <> -999 AND POPULATION <> 0 AND COUNTY IS NOT NULL GROUP BY ALL
), day_rates AS (
  SELECT a.FIPS, a.day, CAST(a.E_TOTPOP AS BIGINT) AS E_TOTPOP, t.total AS TOTAL_PRISON_POP,
         a.day - CAST(row_number() OVER (PARTITION BY a.FIPS, a.E_TOTPOP, t.total ORDER BY a.day) AS INTEGER) AS run
  FROM area_days a JOIN day_totals t ON a.day = t.day AND a.STATE = t.region AND a.county_key = t.county_key
  WHERE a.E_TOTPOP <> 0
)
SELECT FIPS, min(day) AS first_day, max(day) AS last_day, E_TOTPOP, TOTAL_PRISON_POP,
       CAST(TOTAL_PRISON_POP AS DOUBLE) / CAST(E_TOTPOP AS DOUBLE) AS incarceration_rate
FROM day_rates GROUP BY FIPS, run, E_TOTPOP, TOTAL_PRISON_POP"""
