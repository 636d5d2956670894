"""Statistics over the central table: correlations, deciles, spreads, approximations.

Each statistic is a single aggregation with partial (map-side) aggregation, so
a region or a value holding a large share of the rows costs one partial state
per task.  Correlations use Spark's numerically stable co-moment aggregates;
a constant side or fewer than two rows gives null rather than an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.columns import LABEL, MISSING, MODEL_FEATURES
from arealens.functions.names import facility_county_key
from arealens.functions.numeric import ratio
from arealens.operators.facilities import FACILITY_ROWS_SQL, facility_rows
from arealens.operators.ranking import count_lower
from arealens.operators.rates import RATES_SQL

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _corr_aggs(features: Sequence[str], label: str, missing: int) -> list[Column]:
    aggs = []
    y = F.col(label)
    for i, f in enumerate(features):
        x = F.col(f)
        ok = x.isNotNull() & (x != F.lit(missing)) & y.isNotNull()
        xv, yv = F.when(ok, x), F.when(ok, y)
        aggs += [
            F.count_if(ok).alias(f"_n{i}"),
            F.covar_samp(xv, yv).alias(f"_c{i}"),
            F.stddev_samp(xv).alias(f"_sx{i}"),
            F.stddev_samp(yv).alias(f"_sy{i}"),
        ]
    return aggs


def _corr_rows(features: Sequence[str]) -> Column:
    return F.inline(F.array(*[
        F.struct(
            F.lit(i + 1).cast("long").alias("position"),
            F.lit(f).alias("feature"),
            F.col(f"_n{i}").cast("long").alias("n"),
            F.when(
                (F.col(f"_sx{i}") > 0) & (F.col(f"_sy{i}") > 0),
                F.try_divide(F.col(f"_c{i}"), F.col(f"_sx{i}") * F.col(f"_sy{i}")),
            ).alias("r"),
        )
        for i, f in enumerate(features)
    ]))


def rate_correlations(
    table: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    label: str = LABEL,
    missing: int = MISSING,
) -> DataFrame:
    """Pearson r of each indicator with the label over rows where the indicator is present."""
    wide = table.agg(*_corr_aggs(features, label, missing))
    return wide.select(_corr_rows(features))


def rate_correlations_by_region(
    table: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    label: str = LABEL,
    missing: int = MISSING,
) -> DataFrame:
    """Pearson r of each indicator with the label within each region (STATE)."""
    wide = table.groupBy("STATE").agg(*_corr_aggs(features, label, missing))
    return wide.select("STATE", _corr_rows(features))


def rate_by_vulnerability_decile(rates: DataFrame) -> DataFrame:
    """Rates rows grouped by decile of their area's delivered overall rank (RPL_THEMES)."""
    r = F.col("RPL_THEMES")
    valid = rates.filter(r.isNotNull() & (r >= 0))
    return (
        valid.groupBy(F.least(F.floor(r * 10), F.lit(9)).cast("long").alias("decile"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("TOTAL_PRISON_POP").cast("long").alias("prison_pop"),
            F.sum("E_TOTPOP").cast("long").alias("residents"),
            F.avg("incarceration_rate").alias("mean_rate"),
        )
        .select(
            "decile", "rows", "prison_pop", "residents",
            ratio("prison_pop", "residents").alias("pooled_rate"), "mean_rate",
        )
    )


def rate_percentile_within_region(rates: DataFrame) -> DataFrame:
    """Each rates row's share of its region's rows with a strictly lower rate, over (m - 1)."""
    lower = count_lower(rates, ["STATE"], "incarceration_rate")
    joined = rates.join(lower, ["STATE", "incarceration_rate"], "left")
    pct = F.when(
        F.col("_n") > 1, F.col("_lower").cast("double") / (F.col("_n") - 1).cast("double")
    ).otherwise(F.lit(0.0))
    return joined.select(
        "STATE", "FIPS", "facility_county", "incarceration_rate", pct.alias("rate_percentile")
    )


def region_rate_summary(rates: DataFrame) -> DataFrame:
    """Per region: rate rows, distinct areas, facility population and rate spread."""
    return rates.groupBy("STATE").agg(
        F.count(F.lit(1)).alias("rate_rows"),
        F.countDistinct("FIPS").alias("distinct_areas"),
        F.sum("TOTAL_PRISON_POP").cast("long").alias("prison_pop"),
        F.min("incarceration_rate").alias("min_rate"),
        F.max("incarceration_rate").alias("max_rate"),
        F.avg("incarceration_rate").alias("mean_rate"),
    )


def approx_rate_quantiles(
    rates: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of the rate from one mergeable sketch (rank error <= m/accuracy)."""
    qs = list(quantiles)
    sketch = rates.agg(
        F.percentile_approx("incarceration_rate", qs, accuracy).alias("_q")
    )
    return sketch.select(F.posexplode("_q").alias("_i", "rate")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("quantile"),
        "rate",
    )


def approx_region_rate_medians(rates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per region: rows and an approximate median rate."""
    return rates.groupBy("STATE").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("incarceration_rate", 0.5, accuracy).alias("median_rate"),
    )


def approx_distinct_counties(facilities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per region: approximate distinct normalised county names (HyperLogLog++) and row count."""
    rows = facility_rows(facilities).filter(F.col("COUNTY").isNotNull())
    return rows.groupBy("region").agg(
        F.approx_count_distinct(facility_county_key("COUNTY"), rsd).alias("distinct_counties"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def _corr_sql(group: str | None) -> str:
    parts = []
    for i, f in enumerate(MODEL_FEATURES):
        ok = f"{f} IS NOT NULL AND {f} <> {MISSING}"
        g = f"{group}, " if group else ""
        parts.append(
            f"SELECT {g}{i + 1}::BIGINT AS position, '{f}' AS feature, "
            f"count(*) FILTER (WHERE {ok}) AS n, "
            f"CASE WHEN stddev_samp({f}) FILTER (WHERE {ok}) > 0 "
            f"AND stddev_samp(incarceration_rate) FILTER (WHERE {ok}) > 0 "
            f"THEN corr({f}, incarceration_rate) FILTER (WHERE {ok}) END AS r "
            f"FROM rates" + (f" GROUP BY {group}" if group else "")
        )
    return "WITH" + RATES_SQL + "\n" + "\nUNION ALL\n".join(parts)


# Pearson r of each model indicator with the rate.
RATE_CORRELATIONS_SQL = _corr_sql(None)
# The same within each region.
RATE_CORRELATIONS_BY_REGION_SQL = _corr_sql("STATE")

# Rates grouped by decile of the delivered overall rank.
RATE_BY_VULNERABILITY_DECILE_SQL = "WITH" + RATES_SQL + """
SELECT least(floor(RPL_THEMES * 10), 9)::BIGINT AS decile, count(*) AS rows,
       sum(TOTAL_PRISON_POP)::BIGINT AS prison_pop, sum(E_TOTPOP)::BIGINT AS residents,
       sum(TOTAL_PRISON_POP)::DOUBLE / sum(E_TOTPOP)::DOUBLE AS pooled_rate,
       avg(incarceration_rate) AS mean_rate
FROM rates WHERE RPL_THEMES IS NOT NULL AND RPL_THEMES >= 0 GROUP BY 1"""

# Rate percentile of each rates row within its region.
RATE_PERCENTILE_WITHIN_REGION_SQL = "WITH" + RATES_SQL + """
SELECT STATE, FIPS, facility_county, incarceration_rate,
       CASE WHEN count(*) OVER (PARTITION BY STATE) > 1
            THEN (rank() OVER (PARTITION BY STATE ORDER BY incarceration_rate) - 1)::DOUBLE
                 / (count(*) OVER (PARTITION BY STATE) - 1)::DOUBLE
            ELSE 0.0 END AS rate_percentile
FROM rates"""

# Per-region summary of the central table.
REGION_RATE_SUMMARY_SQL = "WITH" + RATES_SQL + """
SELECT STATE, count(*) AS rate_rows, count(DISTINCT FIPS) AS distinct_areas,
       sum(TOTAL_PRISON_POP)::BIGINT AS prison_pop, min(incarceration_rate) AS min_rate,
       max(incarceration_rate) AS max_rate, avg(incarceration_rate) AS mean_rate
FROM rates GROUP BY STATE"""

# Exact row counts behind the approximate distinct county names.
APPROX_DISTINCT_COUNTIES_EXACT_SQL = "WITH" + FACILITY_ROWS_SQL + """
SELECT region, count(DISTINCT upper(trim(COUNTY, ' '))) AS distinct_counties, count(*) AS exact_rows
FROM fac WHERE COUNTY IS NOT NULL GROUP BY region"""
