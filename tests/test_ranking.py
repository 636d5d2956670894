"""Distributed exact ranks against a brute-force count, and approximate ranks against exact ones."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from arealens.operators.index import index_frame, index_percentile_ranks
from arealens.operators.ranking import approx_rank_fractions, count_lower, percentile_rank_units
from arealens.sources.tables import read_table


def brute_lower(rows):
    out = {}
    for g, v in rows:
        if v is None:
            continue
        same = [w for h, w in rows if h == g and w is not None]
        out[(g, v)] = (sum(1 for w in same if w < v), len(same))
    return out


@pytest.mark.parametrize("buckets", [1, 2, 7, 64])
def test_count_lower_is_exact_for_any_bucketing(spark, buckets):
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), rnd.choice([None, 0.0, 1.5, 2.0, 2.0, 3.25, -1.0, 7.0]))
            for _ in range(300)]
    rows += [("d", 5.0)]  # a group with one value
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {(r["g"], r["v"]): (r["_lower"], r["_n"]) for r in count_lower(df, ["g"], "v", buckets).collect()}
    assert got == brute_lower(rows)


def test_count_lower_without_groups(spark):
    rows = [(float(v),) for v in [3, 1, 2, 2, 5, 1]]
    df = spark.createDataFrame(rows, "v double")
    got = {r["v"]: (r["_lower"], r["_n"]) for r in count_lower(df, [], "v", 3).collect()}
    assert got == {1.0: (0, 6), 2.0: (2, 6), 3.0: (4, 6), 5.0: (5, 6)}


def test_rank_units_round_half_up_and_single_value(spark):
    # Five values: ranks 0, 1/4, 2/4, 2/4, 4/4; a column with one valid value ranks 0.
    df = spark.createDataFrame(
        [("a", 1.0, 9.0), ("b", 2.0, None), ("c", 3.0, None), ("d", 3.0, None), ("e", 4.0, None)],
        "id string, x double, y double",
    )
    got = {
        r["id"]: (r["x"], r["y"])
        for r in percentile_rank_units(df, "id", {"x": F.col("x"), "y": F.col("y")}).collect()
    }
    assert got == {"a": (0, 0), "b": (2500, None), "c": (5000, None), "d": (5000, None), "e": (10000, None)}


def test_rank_rounds_thirds_half_up(spark):
    df = spark.createDataFrame([(str(i), float(i)) for i in range(4)], "id string, x double")
    got = sorted(r["x"] for r in percentile_rank_units(df, "id", {"x": F.col("x")}).collect())
    assert got == [0, 3333, 6667, 10000]


def test_approx_ranks_stay_within_a_thousandth(spark, sf001):
    frame = index_frame(read_table(spark, sf001, "area_records"))
    exact = {r["FIPS"]: r for r in index_percentile_ranks(frame).collect()}
    values = {f"EPL_{x}": F.when(F.col(f"EP_{x}") >= 0, F.col(f"EP_{x}")) for x in ("POV", "GROUPQ")}
    values["EPL_PCI"] = F.when(F.col("EP_PCI") >= 0, F.lit(0.0) - F.col("EP_PCI"))
    approx = approx_rank_fractions(frame, "FIPS", values).collect()
    assert len(approx) == len(exact)
    for r in approx:
        for c in values:
            e, a = exact[r["FIPS"]][c], r[c]
            assert (e is None) == (a is None)
            if e is not None:
                assert abs(e - a) <= 0.001 and 0.0 <= a <= 1.0


def test_approx_index_job_obeys_the_error_and_order_laws(spark, odd_dir):
    from arealens.plans import jobs

    exact = {r["FIPS"]: r for r in jobs.index_percentile_ranks(spark, odd_dir).collect()}
    approx = {r["FIPS"]: r for r in jobs.approx_index_ranks(spark, odd_dir).collect()}
    frame = {
        r["FIPS"]: r
        for r in index_frame(read_table(spark, odd_dir, "area_records")).collect()
    }
    assert set(approx) == set(exact)
    for col in [c for c in next(iter(exact.values())).asDict() if c != "FIPS"]:
        pairs = []
        for fips, r in approx.items():
            e, a = exact[fips][col], r[col]
            assert (e is None) == (a is None), (col, fips)
            if e is not None:
                assert abs(e - a) <= 0.001 and 0.0 <= a <= 1.0, (col, fips, e, a)
                value = frame[fips]["EP_" + col[4:]]
                pairs.append((-value if col == "EPL_PCI" else value, a))
        pairs.sort()
        assert all(x[1] <= y[1] for x, y in zip(pairs, pairs[1:])), col


def test_all_missing_column_gets_no_ranks(spark):
    df = spark.createDataFrame([("a", None, 1.0), ("b", None, 2.0)], "id string, x double, y double")
    got = {r["id"]: (r["x"], r["y"]) for r in percentile_rank_units(df, "id", {"x": F.col("x"), "y": F.col("y")}).collect()}
    assert got == {"a": (None, 0), "b": (None, 10000)}
    approx = {r["id"]: (r["x"], r["y"]) for r in approx_rank_fractions(df, "id", {"x": F.col("x"), "y": F.col("y")}).collect()}
    assert approx == {"a": (None, 0.0), "b": (None, 1.0)}


def test_many_buckets_give_the_same_index_ranks(spark, sf001):
    from arealens.operators.index import indicator_rank_units

    frame = index_frame(read_table(spark, sf001, "area_records"))
    one = sorted(tuple(r) for r in indicator_rank_units(frame, buckets=1).collect())
    many = sorted(tuple(r) for r in indicator_rank_units(frame, buckets=16).collect())
    assert one == many
