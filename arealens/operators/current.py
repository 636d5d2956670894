"""Merge repeated deliveries into current tables: the latest record of each key.

The latest record is chosen with ``max(struct(order..., values...))``, an
aggregate Spark combines map-side, so a key delivered many times (or a file
loaded many times) costs one partial row per task instead of sending all its
copies to one task as a window would.  Version counts use a distinct
aggregation, which is likewise pre-aggregated on (key, version).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.functions.names import area_county_key, facility_region
from arealens.functions.numeric import ratio
from arealens.operators.facilities import FACILITY_ROWS_SQL, facility_rows, merged_county_totals

#: Columns of facility records that rates are computed from.
FACILITY_COLUMNS = (
    "properties_FID", "properties_COUNTY", "properties_POPULATION", "properties_STATUS", "file_name",
)

# The current record per FIPS in the DuckDB dialect: latest file_time, then greatest _id.
CURRENT_AREA_SQL = """
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY FIPS ORDER BY file_time DESC, _id DESC) AS _rn
    FROM area_records) WHERE _rn = 1
), cur_versions AS (
  SELECT FIPS, count(DISTINCT _id) AS versions FROM area_records GROUP BY FIPS
)"""

# The current area table.
CURRENT_AREA_RECORDS_SQL = "WITH" + CURRENT_AREA_SQL + """
SELECT c.FIPS, c._id AS oid, c.STATE, c.COUNTY, c.E_TOTPOP, c.file_time, v.versions
FROM cur c JOIN cur_versions v USING (FIPS)"""

# The current facility version per id in the DuckDB dialect.
CURRENT_FACILITY_SQL = """
fcur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_time DESC) AS _rn
    FROM fac) WHERE _rn = 1
), fcur_versions AS (
  SELECT id, count(DISTINCT file_time) AS versions FROM fac GROUP BY id
)"""


def _dedupe(names: Sequence[str]) -> list[str]:
    seen, out = set(), []
    for n in names:
        if n not in seen:
            seen.add(n)
            out.append(n)
    return out


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per key: the values of the row greatest in ``order`` (ties: greatest values)."""
    fields = _dedupe([*order, *[v for v in values if v not in keys]])
    latest = F.max(F.struct(*[F.col(c) for c in fields])).alias("_latest")
    grouped = df.groupBy(*keys).agg(latest, *extra_aggs)
    extra_names = [c for c in grouped.columns if c not in (*keys, "_latest")]
    return grouped.select(
        *keys, *[F.col("_latest").getField(c).alias(c) for c in fields], *extra_names
    )


def current_area_frame(areas: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """The latest delivered record of each FIPS (latest file_time, then greatest _id).

    Returns FIPS, _id, file_time, the requested ``columns`` and ``versions`` (distinct _id).
    When ``columns`` is empty every record column is kept.
    """
    if not columns:
        columns = [c for c in areas.columns if c not in ("FIPS", "_id", "file_time")]
    return latest_per_key(
        areas,
        ["FIPS"],
        ["file_time", "_id"],
        list(columns),
        [F.countDistinct("_id").alias("versions")],
    )


def current_area_records(areas: DataFrame) -> DataFrame:
    """FIPS, oid, STATE, COUNTY, E_TOTPOP, file_time, versions of each area's latest record."""
    cur = current_area_frame(areas, ["STATE", "COUNTY", "E_TOTPOP"])
    return cur.select(
        "FIPS", F.col("_id").alias("oid"), "STATE", "COUNTY", "E_TOTPOP", "file_time", "versions"
    )


def current_facility_frame(facilities: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """The latest delivered version of each facility id, with its version count.

    ``columns`` are columns of the raw facility table to keep (all when empty);
    the lifted region is always kept.
    """
    if not columns:
        columns = [c for c in facilities.columns if c not in ("id", "file_time")]
    lifted = facilities.withColumn("region", facility_region("file_name"))
    return latest_per_key(
        lifted,
        ["id"],
        ["file_time"],
        ["region", *columns],
        [F.countDistinct("file_time").alias("versions")],
    )


def current_facility_records(facilities: DataFrame) -> DataFrame:
    """id, FID, region, COUNTY, POPULATION, STATUS, file_time, versions per facility id."""
    rows = facility_rows(facilities)
    cur = latest_per_key(
        rows,
        ["id"],
        ["file_time"],
        ["FID", "region", "COUNTY", "POPULATION", "STATUS"],
        [F.countDistinct("file_time").alias("versions")],
    )
    return cur.select("id", "FID", "region", "COUNTY", "POPULATION", "STATUS", "file_time", "versions")


def upsert_latest(
    current: DataFrame | None,
    ledger: DataFrame | None,
    delivery: DataFrame,
    key: str,
    order: Sequence[str],
    version: str,
) -> tuple[DataFrame, DataFrame]:
    """Apply one delivery to a current table and its (key, version) ledger.

    ``current`` holds the latest full record per key (without ``versions``);
    ``ledger`` holds the distinct (key, version) pairs seen so far.  Returns
    the new current table with ``versions`` and the new ledger.  Applying the
    same delivery twice gives the same tables, and a delivery older than the
    current record never replaces it.
    """
    cols = list(delivery.columns)
    merged = delivery if current is None else current.select(*cols).unionByName(delivery)
    seen = delivery.select(key, version)
    new_ledger = (seen if ledger is None else ledger.unionByName(seen)).distinct()
    latest = latest_per_key(merged, [key], list(order), [c for c in cols if c != key])
    versions = new_ledger.groupBy(F.col(key).alias("_key")).agg(F.count(version).alias("versions"))
    return latest.join(versions, F.col(key).eqNullSafe(F.col("_key"))).drop("_key"), new_ledger


def upsert_current_areas(
    current: DataFrame | None, ledger: DataFrame | None, delivery: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply an area delivery: latest record per FIPS, versions = distinct _id."""
    return upsert_latest(current, ledger, delivery, "FIPS", ["file_time", "_id"], "_id")


def upsert_current_facilities(
    current: DataFrame | None, ledger: DataFrame | None, delivery: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply a facility delivery: latest version per id, versions = distinct file_time."""
    return upsert_latest(current, ledger, delivery, "id", ["file_time"], "file_time")


# The current facility table.
CURRENT_FACILITY_RECORDS_SQL = "WITH" + FACILITY_ROWS_SQL + "," + CURRENT_FACILITY_SQL + """
SELECT c.id, c.FID, c.region, c.COUNTY, c.POPULATION, c.STATUS, c.file_time, v.versions
FROM fcur c JOIN fcur_versions v USING (id)"""

# The central table over current records only.
CURRENT_AREA_RATES_SQL = (
    "WITH" + FACILITY_ROWS_SQL + "," + CURRENT_AREA_SQL + "," + CURRENT_FACILITY_SQL + r""",
ctot AS (
  SELECT region, COUNTY, CAST(sum(POPULATION) AS BIGINT) AS TOTAL_PRISON_POP FROM fcur
  WHERE POPULATION IS NOT NULL AND POPULATION <> -999 AND POPULATION <> 0 AND COUNTY IS NOT NULL
  GROUP BY region, COUNTY
)
SELECT a.STATE, a.COUNTY, a.FIPS, a.E_TOTPOP, t.COUNTY AS facility_county, t.TOTAL_PRISON_POP,
       CAST(t.TOTAL_PRISON_POP AS DOUBLE) / CAST(a.E_TOTPOP AS DOUBLE) AS incarceration_rate
FROM cur a JOIN ctot t ON a.STATE = t.region AND upper(a.COUNTY) = upper(trim(t.COUNTY, ' '))
WHERE a.E_TOTPOP IS NOT NULL AND a.E_TOTPOP <> 0"""
)


def facility_occupancy_by_region(facilities: DataFrame, missing: int = -999) -> DataFrame:
    """Current facility population against capacity per region.

    Uses each facility's latest version only, so reloads and superseded
    versions are not counted; facilities count when both population and
    capacity are known and positive.
    """
    cur = current_facility_frame(
        facilities, ["properties_POPULATION", "properties_CAPACITY", "file_name"]
    )
    pop, cap = F.col("properties_POPULATION"), F.col("properties_CAPACITY")
    known = pop.isNotNull() & (pop > 0) & cap.isNotNull() & (cap > 0) & (cap != F.lit(missing))
    return (
        cur.filter(known)
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("facilities"),
            F.sum(pop).cast("long").alias("population"),
            F.sum(cap).cast("long").alias("capacity"),
        )
        .withColumn("occupancy", F.try_divide(F.col("population").cast("double"), F.col("capacity").cast("double")))
    )


# Current population against capacity per region.
FACILITY_OCCUPANCY_BY_REGION_SQL = "WITH" + FACILITY_ROWS_SQL + r""",
fc AS (
  SELECT * FROM (
    SELECT id, region, properties_POPULATION AS pop, properties_CAPACITY AS cap,
           row_number() OVER (PARTITION BY id ORDER BY file_time DESC) AS _rn
    FROM (SELECT *, upper(regexp_extract(file_name, '^prison_boundaries_geo\.(.*)\.raw_data\.json$', 1))
                    AS region FROM facility_records)) WHERE _rn = 1
)
SELECT region, count(*) AS facilities, CAST(sum(pop) AS BIGINT) AS population,
       CAST(sum(cap) AS BIGINT) AS capacity, sum(pop)::DOUBLE / sum(cap)::DOUBLE AS occupancy
FROM fc WHERE pop > 0 AND cap > 0 GROUP BY region"""


def rate_change_between_deliveries(areas: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per area delivered at least twice, its rate in the latest and the previous delivery.

    A delivery is one distinct ``_id`` of an area (reloads count once); its
    rate is the population of all facility spellings matching its county,
    summed, over its resident count (null without a match or resident count).
    Both deliveries use the same facility totals, so a change comes from the
    re-delivered resident count or name.  The two latest deliveries per area
    are picked with a row-number limit, which Spark applies before the shuffle.
    """
    deliveries = latest_per_key(
        areas, ["FIPS", "_id"], ["file_time"], ["STATE", "COUNTY", "E_TOTPOP"]
    )
    order = Window.partitionBy("FIPS").orderBy(F.col("file_time").desc(), F.col("_id").desc())
    last_two = deliveries.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") <= 2)
    totals = merged_county_totals(facilities).withColumnRenamed("region", "STATE")
    rated = last_two.withColumn("county_key", area_county_key("COUNTY")).join(
        totals, ["STATE", "county_key"], "left"
    ).withColumn(
        "_rate",
        F.when(
            F.col("E_TOTPOP").isNotNull() & (F.col("E_TOTPOP") != 0),
            ratio("TOTAL_PRISON_POP", "E_TOTPOP"),
        ),
    )

    def pick(rn: int, col: str):
        return F.max(F.when(F.col("_rn") == rn, F.struct(F.col(col).alias("v")))).getField("v")

    paired = rated.groupBy("FIPS").agg(
        pick(1, "STATE").alias("STATE"),
        pick(1, "COUNTY").alias("COUNTY"),
        pick(1, "_id").alias("latest_oid"),
        pick(2, "_id").alias("previous_oid"),
        pick(1, "E_TOTPOP").alias("latest_E_TOTPOP"),
        pick(2, "E_TOTPOP").alias("previous_E_TOTPOP"),
        pick(1, "_rate").alias("latest_rate"),
        pick(2, "_rate").alias("previous_rate"),
    )
    return paired.filter(F.col("previous_oid").isNotNull()).withColumn(
        "rate_change", F.col("latest_rate") - F.col("previous_rate")
    )


# Latest against previous delivery of each re-delivered area.
RATE_CHANGE_BETWEEN_DELIVERIES_SQL = "WITH" + FACILITY_ROWS_SQL + r""",
mt AS (
  SELECT region, upper(trim(COUNTY, ' ')) AS k, CAST(sum(POPULATION) AS BIGINT) AS tot
  FROM usable WHERE COUNTY IS NOT NULL GROUP BY 1, 2
), d AS (
  SELECT * FROM (
    SELECT FIPS, _id, file_time, STATE, COUNTY, E_TOTPOP,
           row_number() OVER (PARTITION BY FIPS, _id ORDER BY file_time DESC) AS rn0
    FROM area_records) WHERE rn0 = 1
), r AS (
  SELECT d.*, row_number() OVER (PARTITION BY FIPS ORDER BY file_time DESC, _id DESC) AS rn,
         CASE WHEN E_TOTPOP IS NULL OR E_TOTPOP = 0 THEN NULL
              ELSE CAST(mt.tot AS DOUBLE) / CAST(E_TOTPOP AS DOUBLE) END AS rate
  FROM d LEFT JOIN mt ON d.STATE = mt.region AND upper(d.COUNTY) = mt.k
)
SELECT a.FIPS, a.STATE, a.COUNTY, a._id AS latest_oid, b._id AS previous_oid,
       a.E_TOTPOP AS latest_E_TOTPOP, b.E_TOTPOP AS previous_E_TOTPOP,
       a.rate AS latest_rate, b.rate AS previous_rate, a.rate - b.rate AS rate_change
FROM r a JOIN r b ON a.FIPS = b.FIPS AND a.rn = 1 AND b.rn = 2"""
