"""Facility population over time, from the versions in force at the end of each month.

A version holds from the month of its delivery until the month of the next one.  So it adds
its population to its region in the first and takes it away in the second; running sums of
these changes give every month, without a row for every facility and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.operators.facilities import FACILITY_ROWS_SQL, facility_rows, usable_population


def utc_month(time: str) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_micros(F.col(time)) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "MM").cast("date")


def monthly_facility_population(facilities: DataFrame) -> DataFrame:
    """Per region and month: facilities, those with a usable population, and its sum, at the month's end."""
    rows = facility_rows(facilities).withColumn("month", utc_month("file_time"))
    last = F.max(F.struct("file_time", "region", "POPULATION")).alias("v")
    in_force = rows.groupBy("id", "month").agg(last).select("id", "month", "v.region", "v.POPULATION")
    following = F.lead("month").over(Window.partitionBy("id").orderBy("month"))
    counted = F.when(usable_population(), F.lit(1)).otherwise(0)
    amounts = [F.lit(1), counted, counted * F.coalesce("POPULATION", F.lit(0))]

    def change(month: Column, sign: int) -> Column:
        return F.struct(month.alias("month"), *((a * sign).cast("bigint").alias(f"c{k}") for k, a in enumerate(amounts)))

    both = F.array(change(F.col("month"), 1), change(F.col("following"), -1))
    changes = in_force.withColumn("following", following).select("region", F.inline(both)).where("month is not null")
    sums = changes.groupBy("region", "month").agg(*(F.sum(f"c{k}").alias(f"c{k}") for k in range(3)))
    latest = rows.agg(F.max("month")).first()[0]
    so_far = Window.partitionBy("region").orderBy("month")
    names = ["facilities", "facilities_counted", "TOTAL_PRISON_POP"]
    running = sums.select(
        "region", "month", F.lead("month").over(so_far).alias("next"),
        *(F.sum(f"c{k}").over(so_far).cast("bigint").alias(name) for k, name in enumerate(names)),
    )
    until = F.coalesce(F.add_months("next", -1), F.lit(latest))
    months = F.explode(F.sequence("month", until, F.expr("interval 1 month")))
    return running.where("facilities > 0").select("region", months.alias("month"), *names)


# Population per region and month, with a row for every facility and month.
MONTHLY_FACILITY_POPULATION_SQL = "WITH" + FACILITY_ROWS_SQL + """,
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(file_time AT TIME ZONE 'UTC')),
                                date_trunc('month', max(file_time AT TIME ZONE 'UTC')), INTERVAL 1 MONTH)) AS month
  FROM fac
), held AS (
  SELECT m.month, f.region, f.POPULATION,
         row_number() OVER (PARTITION BY m.month, f.id ORDER BY f.file_time DESC) AS rn
  FROM months m JOIN fac f ON f.file_time AT TIME ZONE 'UTC' < m.month + INTERVAL 1 MONTH
)
SELECT region, CAST(month AS DATE) AS month, count(*) AS facilities,
       count(*) FILTER (WHERE POPULATION <> -999 AND POPULATION <> 0) AS facilities_counted,
       CAST(coalesce(sum(POPULATION) FILTER (WHERE POPULATION <> -999 AND POPULATION <> 0), 0) AS BIGINT)
         AS TOTAL_PRISON_POP
FROM held WHERE rn = 1 GROUP BY ALL"""
