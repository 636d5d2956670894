"""Model inputs: the feature table, indicator groups and a stable train/test split."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.columns import LABEL, MISSING, MODEL_FEATURES, MODEL_GROUPS
from arealens.functions.numeric import md5_bucket
from arealens.operators.current import FACILITY_COLUMNS, current_area_frame, current_facility_frame
from arealens.operators.rates import RATES_SQL, area_rates, area_rates_merged


def model_feature_table(
    areas: DataFrame, facilities: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """FIPS, STATE, COUNTY, the label and the indicators of every central-table row, uncleaned."""
    rates = area_rates(areas, facilities, list(features))
    return rates.select("FIPS", "STATE", "COUNTY", LABEL, *features)


def current_observations(
    areas: DataFrame, facilities: DataFrame, features: Sequence[str] = MODEL_FEATURES, further: Sequence[str] = ()
) -> DataFrame:
    """FIPS, the rate, ``further`` rate columns and the indicators of each area as it is now, one row per area.

    Rates come from current area and facility records, all spellings of a county summed.
    Areas that lack an indicator (null or the missing code) are left out.
    """
    current_areas = current_area_frame(areas, ["STATE", "COUNTY", "E_TOTPOP", *features])
    rates = area_rates_merged(current_areas, current_facility_frame(facilities, FACILITY_COLUMNS), features)
    known = [F.col(f).isNotNull() & (F.col(f) != MISSING) for f in features]
    return rates.where(reduce(Column.__and__, known)).select("FIPS", LABEL, *further, *(F.col(f).cast("double") for f in features))


def feature_group_table(table: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """The label and one group of features, in the group's order."""
    return table.select(label, *features)


def indicator_groups(groups: DataFrame, kind: str) -> dict[str, list[str]]:
    """Groups of one kind from an indicator-group table: name -> columns in position order.

    Each group arrives as one row with its columns, which name columns of the table to fit.
    """
    columns = F.sort_array(F.collect_set(F.struct("position", "column_name")))
    rows = (
        groups.filter(F.col("group_kind") == kind)
        .groupBy("group_name")
        .agg(columns.alias("columns"))
        .toLocalIterator()
    )
    ordered = {r["group_name"]: [c["column_name"] for c in r["columns"]] for r in rows}
    # Keep the conventional group order where the names are the usual ones.
    known = [g for g in MODEL_GROUPS if g in ordered]
    return {g: ordered[g] for g in known + sorted(set(ordered) - set(known))}


def with_split(
    df: DataFrame, key: str = "FIPS", seed: int = 42, train_share: int = 70
) -> DataFrame:
    """Add ``bucket`` (md5 of '<seed>:' || key, mod 100) and ``split`` ('train' below the share).

    The split depends only on the key, so it is stable under repartitioning and
    repeated rows of one area always fall on the same side.
    """
    bucket = md5_bucket(key, seed)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < train_share, F.lit("train")).otherwise(F.lit("test"))
    )


def train_test_assignment(features: DataFrame, key: str = "FIPS") -> DataFrame:
    """One row per distinct key with its bucket and split."""
    return with_split(features.select(key).distinct(), key)


# Train/test assignment of the areas of the feature table.
TRAIN_TEST_ASSIGNMENT_SQL = "WITH" + RATES_SQL + """
SELECT FIPS, bucket, CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS split FROM (
  SELECT DISTINCT FIPS,
         CAST(CAST(concat('0x', substr(md5(concat('42:', FIPS)), 1, 8)) AS BIGINT) % 100 AS BIGINT)
           AS bucket
  FROM rates)"""

_FEATURE_LIST = ", ".join(MODEL_FEATURES)

# The model feature table.
MODEL_FEATURE_TABLE_SQL = "WITH" + RATES_SQL + f"""
SELECT FIPS, STATE, COUNTY, incarceration_rate, {_FEATURE_LIST} FROM rates"""
