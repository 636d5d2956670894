"""Readers for the analysis tables stored as Parquet under one folder.

Parquet scans take the declared projection and filters from Catalyst, so each
job reads only the columns it uses.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

AREA_RECORDS = "area_records"
FACILITY_RECORDS = "facility_records"
REGIONS = "regions"
NAMED_AREAS = "named_areas"
INDICATOR_GROUPS = "indicator_groups"
FACILITY_FEED = "facility_feed"
SITE_REGISTER = "site_register"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """The analysis tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def areas(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, AREA_RECORDS)

    def facilities(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, FACILITY_RECORDS)

    def regions(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, REGIONS)

    def named_areas(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, NAMED_AREAS)

    def indicator_groups(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, INDICATOR_GROUPS)

    def facility_feed(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, FACILITY_FEED)

    def site_register(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, SITE_REGISTER)


def union_regions(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL of per-region frames by column name (duplicates kept, numeric types widened).

    Only for callers holding separate frames; reading all regions in one scan
    gives a single table without unions.
    """
    return reduce(DataFrame.unionByName, list(frames))
