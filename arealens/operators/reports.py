"""Ranked reports over the central table and the delivered index.

Global top-n uses ``orderBy(...).limit(n)``, which Spark plans as
TakeOrderedAndProject: each task keeps its own n best rows and only those meet
in the final merge, so no full sort or single-task shuffle of the table.
Per-region top-n uses ``row_number() <= n`` over a region window; Spark plans a
partial WindowGroupLimit before the shuffle, so even a region holding a large
share of all rows sends at most n rows per task.
The named-area report, which has no n, numbers distinct rows and expands
copies in parallel (``with_positions_over_copies``).
Ties are broken on FIPS so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.columns import MODEL_FEATURES, REPORT_COLUMNS
from arealens.functions.names import named_county_key, state_key
from arealens.operators.rates import RATES_SQL
from arealens.session import stage_table

_REPORT = ", ".join(REPORT_COLUMNS)

# Highest rates across all regions, n = 10.
TOP_RATE_AREAS_SQL = "WITH" + RATES_SQL + f"""
SELECT row_number() OVER (ORDER BY incarceration_rate DESC, FIPS) AS position, {_REPORT}
FROM rates ORDER BY position LIMIT 10"""

# Lowest rates among matched areas, n = 10.
BOTTOM_RATE_AREAS_SQL = "WITH" + RATES_SQL + f"""
SELECT row_number() OVER (ORDER BY incarceration_rate ASC, FIPS) AS position, {_REPORT}
FROM rates ORDER BY position LIMIT 10"""

# Highest rates within each region, n = 10.
REGION_TOP_RATE_AREAS_SQL = "WITH" + RATES_SQL + f"""
SELECT * FROM (
  SELECT row_number() OVER (PARTITION BY STATE ORDER BY incarceration_rate DESC, FIPS) AS position,
         {_REPORT}
  FROM rates) WHERE position <= 10"""

_NAMED_KEYS = r"""named_keys AS (
  SELECT DISTINCT upper(trim(STATE, ' ')) AS sk,
         upper(regexp_replace(trim(COUNTY, ' '), ' COUNTY$', '')) AS ck
  FROM named_areas
), named AS (
  SELECT r.* FROM rates r
  WHERE EXISTS (SELECT 1 FROM named_keys k
                WHERE k.sk = upper(trim(r.STATE, ' '))
                  AND k.ck = upper(regexp_replace(trim(r.COUNTY, ' '), ' COUNTY$', '')))
)"""

# Rates of the hand-typed areas, by rate descending.
NAMED_AREA_COMPARISON_SQL = "WITH" + RATES_SQL + ", " + _NAMED_KEYS + f"""
SELECT row_number() OVER (ORDER BY incarceration_rate DESC, FIPS) AS position, {_REPORT}
FROM named"""

# The three rate reports in one table.
RATE_REPORTS_SQL = "WITH" + RATES_SQL + ", " + _NAMED_KEYS + f"""
SELECT * FROM (
  SELECT 'top' AS report,
         row_number() OVER (ORDER BY incarceration_rate DESC, FIPS) AS position, {_REPORT}
  FROM rates ORDER BY position LIMIT 10)
UNION ALL
SELECT * FROM (
  SELECT 'bottom' AS report,
         row_number() OVER (ORDER BY incarceration_rate ASC, FIPS) AS position, {_REPORT}
  FROM rates ORDER BY position LIMIT 10)
UNION ALL
SELECT 'named' AS report,
       row_number() OVER (ORDER BY incarceration_rate DESC, FIPS) AS position, {_REPORT}
FROM named"""

_FEATURES = ", ".join(MODEL_FEATURES)

# Label and indicators of the ten highest-rate rows.
TOP_RATE_FEATURE_PROFILES_SQL = "WITH" + RATES_SQL + f"""
SELECT row_number() OVER (ORDER BY incarceration_rate DESC, FIPS) AS position,
       FIPS, incarceration_rate, {_FEATURES}
FROM rates ORDER BY position LIMIT 10"""


def region_top_sql(value_col: str, descending: bool = True, n: int = 10) -> str:
    """Per-region top-n of a delivered area column, in the DuckDB dialect."""
    direction = "DESC" if descending else "ASC"
    return f"""
SELECT * FROM (
  SELECT STATE,
         row_number() OVER (PARTITION BY STATE ORDER BY {value_col} {direction}, FIPS) AS position,
         FIPS, COUNTY, E_TOTPOP, {value_col}
  FROM area_records WHERE {value_col} IS NOT NULL AND {value_col} >= 0)
WHERE position <= {n}"""


def _order(value_col: str, descending: bool) -> list[Column]:
    v = F.col(value_col)
    return [v.desc() if descending else v.asc(), F.col("FIPS").asc()]


def with_position(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a 1-based ``position`` in ``order`` over the whole (already small) frame."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first n rows in ``order`` with their 1-based position (top-k, no full sort)."""
    return with_position(df.orderBy(*order).limit(n), order)


def top_rows_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """The first n rows of each group in ``order``, with their position in the group."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return (
        df.withColumn("position", F.row_number().over(w).cast("long"))
        .filter(F.col("position") <= n)
    )


def top_rate_areas(rates: DataFrame, n: int = 10) -> DataFrame:
    """The n highest rates across all regions, ties by FIPS."""
    return top_rows(rates, n, _order("incarceration_rate", True)).select(
        "position", *REPORT_COLUMNS
    )


def bottom_rate_areas(rates: DataFrame, n: int = 10) -> DataFrame:
    """The n lowest rates among areas with a matched facility (negative rates first)."""
    return top_rows(rates, n, _order("incarceration_rate", False)).select(
        "position", *REPORT_COLUMNS
    )


def region_top_rate_areas(rates: DataFrame, n: int = 10) -> DataFrame:
    """The n highest rates within each region."""
    return top_rows_per_group(
        rates.select(*REPORT_COLUMNS), ["STATE"], _order("incarceration_rate", True), n
    ).select("position", *REPORT_COLUMNS)


def named_rate_rows(rates: DataFrame, named: DataFrame) -> DataFrame:
    """Rates rows whose (region key, county key) equals that of any typed request.

    Each rates row is kept once however many requests match it (a semi join on
    the distinct request keys, which the planner broadcasts when the list is small).
    """
    keys = named.select(
        state_key("STATE").alias("_sk"), named_county_key("COUNTY").alias("_ck")
    ).distinct()
    keyed = rates.withColumn("_sk", state_key("STATE")).withColumn(
        "_ck", named_county_key("COUNTY")
    )
    return keyed.join(keys, ["_sk", "_ck"], "left_semi").drop("_sk", "_ck")


# Most positions one task hands out when a row has many identical copies.
POSITIONS_PER_CHUNK = 1_000_000


def with_positions_over_copies(
    df: DataFrame, order: Sequence[Column], chunk: int = POSITIONS_PER_CHUNK
) -> DataFrame:
    """Add a 1-based ``position`` in ``order`` to every row, copies included.

    Identical rows are interchangeable, so they are first counted as one row
    (a partial aggregation before the shuffle).  The distinct rows are sorted
    into ranges, one per shuffle partition, and written, since a second
    evaluation may draw the ranges differently.  Each range is numbered on its
    own, after the totals of the ranges before it.  Each row is then expanded
    back into its copies in chunks of at most ``chunk`` positions, which are
    spread over the shuffle partitions.
    """
    columns = df.columns
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    full_order = [*order, *[F.col(c).asc() for c in columns]]
    ranged = stage_table(
        spark,
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .repartitionByRange(partitions, *full_order)
        .withColumn("_range", F.spark_partition_id()),
        "report_ranges",
    )
    # One total per shuffle partition, however many rows there are.
    totals = dict(ranged.groupBy("_range").agg(F.sum("_copies")).collect())
    before = [0, *accumulate(totals.get(k, 0) for k in range(partitions))]
    earlier = Window.partitionBy("_range").orderBy(*full_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = F.coalesce(F.sum("_copies").over(earlier), F.lit(0))
    offset = F.get(F.array(*[F.lit(n).cast("long") for n in before]), F.col("_range"))
    first = ranged.withColumn("_first", offset + within + 1).drop("_range")
    chunks = first.withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / chunk))),
    )
    lo = F.col("_first") + F.col("_chunk") * chunk
    hi = F.least(F.col("_first") + F.col("_copies") - 1, lo + (chunk - 1))
    return (
        chunks.repartition(partitions, "_first", "_chunk")
        .select(*columns, F.explode(F.sequence(lo, hi)).alias("position"))
        .select("position", *columns)
    )


def named_area_comparison(rates: DataFrame, named: DataFrame) -> DataFrame:
    """Rates of the typed areas sorted by rate descending, with positions.

    Positions are given over distinct matched rows and expanded back into
    copies in parallel, so no task numbers all copies of a requested area.
    """
    kept = named_rate_rows(rates.select(*REPORT_COLUMNS), named)
    return with_positions_over_copies(kept, _order("incarceration_rate", True)).select(
        "position", *REPORT_COLUMNS
    )


def rate_reports(rates: DataFrame, named: DataFrame, n: int = 10) -> DataFrame:
    """Top, bottom and named reports over the same rates, in one table."""
    parts = [
        top_rate_areas(rates, n).withColumn("report", F.lit("top")),
        bottom_rate_areas(rates, n).withColumn("report", F.lit("bottom")),
        named_area_comparison(rates, named).withColumn("report", F.lit("named")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("report", "position", *REPORT_COLUMNS)


def region_top_areas(
    areas: DataFrame, value_col: str, n: int = 10, descending: bool = True
) -> DataFrame:
    """Per region, the n area rows with the highest (or lowest) delivered ``value_col``.

    Rows whose value is null or negative (-999 is the missing code) are left out.
    """
    v = F.col(value_col)
    valid = areas.select("STATE", "FIPS", "COUNTY", "E_TOTPOP", value_col).filter(
        v.isNotNull() & (v >= 0)
    )
    return top_rows_per_group(valid, ["STATE"], _order(value_col, descending), n).select(
        "STATE", "position", "FIPS", "COUNTY", "E_TOTPOP", value_col
    )


def top_rate_feature_profiles(features: DataFrame, n: int = 10) -> DataFrame:
    """Label and the thirteen indicators of the n highest-rate feature rows."""
    return top_rows(
        features.select("FIPS", "incarceration_rate", *MODEL_FEATURES),
        n,
        _order("incarceration_rate", True),
    ).select("position", "FIPS", "incarceration_rate", *MODEL_FEATURES)


# Per-region reports of delivered index values, n = 10.
REGION_MOST_VULNERABLE_SQL = region_top_sql("RPL_THEMES", True)
REGION_LEAST_VULNERABLE_SQL = region_top_sql("RPL_THEMES", False)
REGION_TOP_GROUP_QUARTERS_SQL = region_top_sql("EP_GROUPQ", True)
REGION_TOP_SOCIOECONOMIC_SQL = region_top_sql("RPL_THEME1", True)
REGION_TOP_MINORITY_SQL = region_top_sql("RPL_THEME3", True)
