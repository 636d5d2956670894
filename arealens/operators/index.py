"""The vulnerability index recomputed over this table's areas.

Frame: the current record of each area (latest delivery, see ``current``).

* Percentages derive from estimated counts: ``100 * E_x / denominator`` to one
  decimal, rounded half away from zero from the exact quotient.
* Each indicator percentage is ranked over all areas: rows strictly below over
  (N - 1), to four decimals rounded half up; income is ranked in reverse.
  Missing values (null or negative, -999 being the code) get no rank and are
  not counted in N.
* Theme sums add the four-decimal ranks exactly; theme ranks and the overall
  rank rank those sums the same way; flags mark ranks >= 0.9.

Ranks and sums are carried as integer counts of 1/10000 so that sums are exact
and ties after addition stay ties.  Ranking uses ``ranking.percentile_rank_units``,
which never routes a whole column through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.columns import (
    DERIVED_PERCENTAGES,
    FLAG_THRESHOLD,
    INDEX_INDICATORS,
    INDEX_THEMES,
    REVERSED_INDICATORS,
)
from arealens.functions.numeric import half_up_units
from arealens.operators.current import CURRENT_AREA_SQL, current_area_frame
from arealens.operators.ranking import BUCKETS, approx_rank_fractions, percentile_rank_units
from arealens.session import stage_table

UNITS = 10000
THEMES = tuple(INDEX_THEMES)
SUM_NAMES = tuple(f"SPL_{t}" for t in THEMES) + ("SPL_THEMES",)
RANK_NAMES = tuple(f"RPL_{t}" for t in THEMES) + ("RPL_THEMES",)
EPL_NAMES = tuple(f"EPL_{x}" for x in INDEX_INDICATORS)


def index_frame(areas: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Current record per FIPS with the columns the index reads (plus ``extra``)."""
    cols = ["STATE", "E_TOTPOP", "E_HU", "E_HH"]
    cols += [f"E_{x}" for x, _ in DERIVED_PERCENTAGES]
    cols += [f"EP_{x}" for x in INDEX_INDICATORS]
    cols += [c for c in extra if c not in cols]
    return current_area_frame(areas, cols)


def index_percentages(frame: DataFrame) -> DataFrame:
    """FIPS and the nine percentages the index derives from counts."""
    out = []
    for x, denominator in DERIVED_PERCENTAGES:
        e, d = F.col(f"E_{x}"), F.col(denominator)
        valid = e.isNotNull() & (e >= 0) & d.isNotNull() & (d > 0)
        out.append(F.when(valid, half_up_units(e, d, 1000) / F.lit(10.0)).alias(f"EP_{x}"))
    return frame.select("FIPS", *out)


def _indicator_value(x: str) -> Column:
    v = F.col(f"EP_{x}")
    valid = v.isNotNull() & (v >= 0)
    return F.when(valid, F.lit(0.0) - v if x in REVERSED_INDICATORS else v)


def indicator_rank_units(frame: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """FIPS and EPL_x for the fifteen indicators, in 1/10000 units."""
    values = {f"EPL_{x}": _indicator_value(x) for x in INDEX_INDICATORS}
    return percentile_rank_units(frame, "FIPS", values, UNITS, buckets)


def stored_rank_units(frame: DataFrame) -> DataFrame:
    """The indicator ranks, written once for the several steps that read them."""
    return stage_table(frame.sparkSession, indicator_rank_units(frame), "indicator_ranks")


def theme_sum_columns() -> dict[str, Column]:
    """SPL_THEME1..4 and SPL_THEMES in units from EPL_ unit columns: exact sums, null if any is."""
    sums = {}
    for theme, members in INDEX_THEMES.items():
        total = F.col(f"EPL_{members[0]}")
        for x in members[1:]:
            total = total + F.col(f"EPL_{x}")
        sums[f"SPL_{theme}"] = total
    overall = sums["SPL_THEME1"]
    for t in THEMES[1:]:
        overall = overall + sums[f"SPL_{t}"]
    sums["SPL_THEMES"] = overall
    return sums


def theme_sum_units(epl_units: DataFrame) -> DataFrame:
    """FIPS, SPL_THEME1..4 and SPL_THEMES in units."""
    return epl_units.select("FIPS", *[c.alias(n) for n, c in theme_sum_columns().items()])


def sum_rank_units(sum_units: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """FIPS, RPL_THEME1..4 and RPL_THEMES in units: ranks of the exact sums."""
    values = {r: F.col(s) for s, r in zip(SUM_NAMES, RANK_NAMES)}
    return percentile_rank_units(sum_units, "FIPS", values, UNITS, buckets)


def flag_columns() -> dict[str, Column]:
    """F_x per indicator (null without a rank), F_THEMEi and F_TOTAL from EPL_ unit columns."""
    threshold = int(round(FLAG_THRESHOLD * UNITS))
    zero = F.lit(0).cast("long")
    flag = {
        f"F_{x}": F.when(
            F.col(f"EPL_{x}").isNotNull(), (F.col(f"EPL_{x}") >= threshold).cast("long")
        )
        for x in INDEX_INDICATORS
    }
    themes = {}
    for theme, members in INDEX_THEMES.items():
        total = zero
        for x in members:
            total = total + F.coalesce(flag[f"F_{x}"], zero)
        themes[f"F_{theme}"] = total
    overall = zero
    for t in themes.values():
        overall = overall + t
    return {**flag, **themes, "F_TOTAL": overall}


def flags(epl_units: DataFrame) -> DataFrame:
    """FIPS, F_x per indicator, F_THEMEi and F_TOTAL."""
    return epl_units.select("FIPS", *[c.alias(n) for n, c in flag_columns().items()])


def _as_values(df: DataFrame, names) -> list[Column]:
    return [(F.col(n) / F.lit(float(UNITS))).alias(n) for n in names]


def index_percentile_ranks(frame: DataFrame) -> DataFrame:
    units = indicator_rank_units(frame)
    return units.select("FIPS", *_as_values(units, EPL_NAMES))


def index_units(frame: DataFrame) -> DataFrame:
    """FIPS with EPL, SPL and RPL columns in units: every recomputed index value.

    Sums are expressions over the rank frame; only the ranks of the sums need a
    second ranking pass, joined back once on FIPS.
    """
    epl = stored_rank_units(frame)
    with_sums = epl.select("FIPS", *EPL_NAMES, *[c.alias(n) for n, c in theme_sum_columns().items()])
    rpl = sum_rank_units(with_sums)
    return with_sums.join(rpl, "FIPS")


def index_theme_sums(frame: DataFrame) -> DataFrame:
    spl = theme_sum_units(indicator_rank_units(frame))
    return spl.select("FIPS", *_as_values(spl, SUM_NAMES[:4]))


def index_theme_ranks(frame: DataFrame) -> DataFrame:
    rpl = sum_rank_units(theme_sum_units(stored_rank_units(frame)))
    return rpl.select("FIPS", *_as_values(rpl, RANK_NAMES[:4]))


def index_overall_sum(frame: DataFrame) -> DataFrame:
    spl = theme_sum_units(indicator_rank_units(frame))
    return spl.select("FIPS", *_as_values(spl, ["SPL_THEMES"]))


def index_overall_rank(frame: DataFrame) -> DataFrame:
    spl = theme_sum_units(stored_rank_units(frame))
    rpl = percentile_rank_units(spl, "FIPS", {"RPL_THEMES": F.col("SPL_THEMES")}, UNITS)
    return rpl.select("FIPS", *_as_values(rpl, ["RPL_THEMES"]))


def index_flags(frame: DataFrame) -> DataFrame:
    return flags(indicator_rank_units(frame))


def composite_index(frame: DataFrame) -> DataFrame:
    """FIPS, STATE, theme sums and ranks, overall sum and rank, flag total."""
    units = index_units(frame)
    return (
        frame.select("FIPS", "STATE")
        .join(units, "FIPS")
        .select(
            "FIPS", "STATE",
            *_as_values(units, SUM_NAMES[:4]),
            *_as_values(units, RANK_NAMES[:4]),
            *_as_values(units, ["SPL_THEMES"]),
            *_as_values(units, ["RPL_THEMES"]),
            flag_columns()["F_TOTAL"].alias("F_TOTAL"),
        )
    )


DELIVERED_CHECK_COLUMNS = EPL_NAMES + SUM_NAMES + RANK_NAMES


def delivered_index_check(frame: DataFrame, tolerance: float = 0.00005) -> DataFrame:
    """Per index column: areas compared, areas differing by more than ``tolerance``, and
    areas where exactly one of the recomputed and delivered values is missing.

    ``frame`` must carry the delivered columns (``index_frame(areas, DELIVERED_CHECK_COLUMNS)``).
    """
    units = index_units(frame)
    recomputed = units.select(
        "FIPS", *[(F.col(c) / F.lit(float(UNITS))).alias(f"_r_{c}") for c in DELIVERED_CHECK_COLUMNS]
    )
    both = frame.select("FIPS", *DELIVERED_CHECK_COLUMNS).join(recomputed, "FIPS")
    aggs = []
    for i, c in enumerate(DELIVERED_CHECK_COLUMNS):
        d, r = F.col(c), F.col(f"_r_{c}")
        d_ok = d.isNotNull() & (d >= 0)
        r_ok = r.isNotNull()
        aggs += [
            F.count_if(d_ok & r_ok).alias(f"_c{i}"),
            F.count_if(d_ok & r_ok & (F.abs(d - r) > tolerance)).alias(f"_d{i}"),
            F.count_if(d_ok != r_ok).alias(f"_m{i}"),
        ]
    wide = both.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_c{i}").alias("compared"),
            F.col(f"_d{i}").alias("differing"),
            F.col(f"_m{i}").alias("missing_mismatch"),
        )
        for i, c in enumerate(DELIVERED_CHECK_COLUMNS)
    ])))


def approx_index_ranks(frame: DataFrame) -> DataFrame:
    """Approximate EPL_x (within 0.001 of the exact ranks) from one sketch pass."""
    values = {f"EPL_{x}": _indicator_value(x) for x in INDEX_INDICATORS}
    return approx_rank_fractions(frame, "FIPS", values)


# ---------------------------------------------------------------------------
# The same index in the DuckDB dialect, ranked with window functions.


def _rank_sql(value: str, out: str) -> str:
    n = f"count({value}) OVER ()"
    return (
        f"CASE WHEN {value} IS NULL THEN NULL WHEN {n} = 1 THEN 0 "
        f"ELSE ((rank() OVER (ORDER BY {value}) - 1) * {2 * UNITS} + {n} - 1) // (2 * ({n} - 1)) "
        f"END AS {out}"
    )


def _index_sql_ctes() -> str:
    vals = []
    for x in INDEX_INDICATORS:
        v = f"-EP_{x}" if x in REVERSED_INDICATORS else f"EP_{x}"
        vals.append(f"CASE WHEN EP_{x} >= 0 THEN {v} END AS v_{x}")
    epl = [_rank_sql(f"v_{x}", f"EPL_{x}") for x in INDEX_INDICATORS]
    sums = []
    for theme, members in INDEX_THEMES.items():
        sums.append(" + ".join(f"EPL_{x}" for x in members) + f" AS SPL_{theme}")
    overall = " + ".join(f"SPL_{t}" for t in THEMES) + " AS SPL_THEMES"
    rpl = [_rank_sql(s, r) for s, r in zip(SUM_NAMES, RANK_NAMES)]
    flag_cols = [
        f"CASE WHEN EPL_{x} IS NULL THEN NULL WHEN EPL_{x} >= {int(FLAG_THRESHOLD * UNITS)} "
        f"THEN 1 ELSE 0 END AS F_{x}"
        for x in INDEX_INDICATORS
    ]
    return (
        "WITH" + CURRENT_AREA_SQL + ",\n"
        f"iv AS (SELECT FIPS, STATE, {', '.join(vals)} FROM cur),\n"
        f"iepl AS (SELECT FIPS, STATE, {', '.join(epl)} FROM iv),\n"
        f"ispl0 AS (SELECT *, {', '.join(sums)} FROM iepl),\n"
        f"ispl AS (SELECT *, {overall} FROM ispl0),\n"
        f"irpl AS (SELECT *, {', '.join(rpl)} FROM ispl),\n"
        f"iflag AS (SELECT *, {', '.join(flag_cols)} FROM irpl)"
    )


def _values_sql(names) -> str:
    return ", ".join(f"{n} / {float(UNITS)} AS {n}" for n in names)


_INDEX_CTES = _index_sql_ctes()

# Recomputed indicator ranks.
INDEX_PERCENTILE_RANKS_SQL = _INDEX_CTES + f"\nSELECT FIPS, {_values_sql(EPL_NAMES)} FROM iflag"
# Recomputed theme sums.
INDEX_THEME_SUMS_SQL = _INDEX_CTES + f"\nSELECT FIPS, {_values_sql(SUM_NAMES[:4])} FROM iflag"
# Ranks of the theme sums.
INDEX_THEME_RANKS_SQL = _INDEX_CTES + f"\nSELECT FIPS, {_values_sql(RANK_NAMES[:4])} FROM iflag"
# Overall sum.
INDEX_OVERALL_SUM_SQL = _INDEX_CTES + f"\nSELECT FIPS, {_values_sql(['SPL_THEMES'])} FROM iflag"
# Overall rank.
INDEX_OVERALL_RANK_SQL = _INDEX_CTES + f"\nSELECT FIPS, {_values_sql(['RPL_THEMES'])} FROM iflag"


def _flags_sql() -> str:
    flag_names = [f"F_{x}" for x in INDEX_INDICATORS]
    themes = []
    for theme, members in INDEX_THEMES.items():
        themes.append(" + ".join(f"coalesce(F_{x}, 0)" for x in members) + f" AS F_{theme}")
    total = " + ".join(f"coalesce(F_{x}, 0)" for x in INDEX_INDICATORS) + " AS F_TOTAL"
    return (
        _INDEX_CTES
        + f"\nSELECT FIPS, {', '.join(flag_names)}, {', '.join(themes)}, {total} FROM iflag"
    )


# Top-decile flags and their counts.
INDEX_FLAGS_SQL = _flags_sql()

# The whole recomputed index.
COMPOSITE_INDEX_SQL = (
    _INDEX_CTES
    + f"\nSELECT FIPS, STATE, {_values_sql(SUM_NAMES[:4])}, {_values_sql(RANK_NAMES[:4])}, "
    + f"{_values_sql(['SPL_THEMES'])}, {_values_sql(['RPL_THEMES'])}, "
    + " + ".join(f"coalesce(F_{x}, 0)" for x in INDEX_INDICATORS)
    + " AS F_TOTAL FROM iflag"
)


def _percentages_sql() -> str:
    cols = []
    for x, d in DERIVED_PERCENTAGES:
        cols.append(
            f"CASE WHEN E_{x} >= 0 AND {d} > 0 "
            f"THEN ((E_{x} * 2000 + {d}) // (2 * {d})) / 10.0 END AS EP_{x}"
        )
    return "WITH" + CURRENT_AREA_SQL + f"\nSELECT FIPS, {', '.join(cols)} FROM cur"


# Percentages derived from counts.
INDEX_PERCENTAGES_SQL = _percentages_sql()


def _delivered_check_sql() -> str:
    parts = []
    for c in DELIVERED_CHECK_COLUMNS:
        d = f"cur.{c}"
        r = f"(i.{c} / {float(UNITS)})"
        d_ok = f"({d} IS NOT NULL AND {d} >= 0)"
        r_ok = f"({r} IS NOT NULL)"
        parts.append(
            f"SELECT '{c}' AS column_name, "
            f"count(*) FILTER (WHERE {d_ok} AND {r_ok}) AS compared, "
            f"count(*) FILTER (WHERE {d_ok} AND {r_ok} AND abs({d} - {r}) > 0.00005) AS differing, "
            f"count(*) FILTER (WHERE {d_ok} <> {r_ok}) AS missing_mismatch "
            f"FROM cur JOIN iflag i USING (FIPS)"
        )
    return _INDEX_CTES + "\n" + "\nUNION ALL\n".join(parts)


# Disagreements between recomputed and delivered index columns.
DELIVERED_INDEX_CHECK_SQL = _delivered_check_sql()
