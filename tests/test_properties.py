"""Results do not depend on row order or partitioning, and regions are independent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.functions.names import facility_region
from arealens.operators import features, index, rates, stats
from arealens.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _shuffled(df, parts: int, seed: int):
    return df.withColumn("_r", F.rand(seed)).repartition(parts).sortWithinPartitions("_r").drop("_r")


def test_central_table_ignores_order_and_partitioning(spark, sf001):
    areas = read_table(spark, sf001, "area_records")
    facs = read_table(spark, sf001, "facility_records")
    base = _rows(rates.area_rates(areas, facs))
    assert base == _rows(rates.area_rates(_shuffled(areas, 7, 1), _shuffled(facs, 13, 2)))


def test_one_table_equals_union_of_regions(spark, sf001):
    areas = read_table(spark, sf001, "area_records")
    facs = read_table(spark, sf001, "facility_records")
    regions = [r[0] for r in areas.select("STATE").distinct().collect()]
    per_region = [
        rates.area_rates(
            areas.filter(F.col("STATE") == s), facs.filter(facility_region("file_name") == s)
        )
        for s in regions
    ]
    union: DataFrame = reduce(DataFrame.unionByName, per_region)
    assert _rows(union) == _rows(rates.area_rates(areas, facs))


def test_split_is_stable_under_repartitioning(spark, sf001):
    table = features.model_feature_table(
        read_table(spark, sf001, "area_records"), read_table(spark, sf001, "facility_records")
    )
    base = _rows(features.train_test_assignment(table))
    assert base == _rows(features.train_test_assignment(_shuffled(table, 11, 3)))
    train = sum(1 for r in base if r[2] == "train") / len(base)
    assert 0.55 < train < 0.85


def test_index_and_within_region_ranks_ignore_partitioning(spark, sf001):
    areas = read_table(spark, sf001, "area_records")
    base = _rows(index.index_percentile_ranks(index.index_frame(areas)))
    assert base == _rows(index.index_percentile_ranks(index.index_frame(_shuffled(areas, 9, 4))))
    central = rates.area_rates(areas, read_table(spark, sf001, "facility_records"))
    first = _rows(stats.rate_percentile_within_region(central))
    assert first == _rows(stats.rate_percentile_within_region(_shuffled(central, 5, 5)))
