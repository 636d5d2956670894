"""Laws of the boosted-tree and principal-component jobs, and their numeric oracles."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from arealens.columns import MODEL_FEATURES
from arealens.functions.numeric import largest_remainder_round
from arealens.operators import components, regression
from arealens.operators.features import with_split
from arealens.plans import jobs


def test_largest_remainder_round_sums_to_one():
    vals = [1 / 13] * 13
    out = largest_remainder_round(vals, 6)
    assert abs(sum(out) - 1.0) < 1e-12
    assert all(abs(a - b) <= 1e-6 for a, b in zip(out, vals))
    assert largest_remainder_round([0.0, 0.0]) == [0.0, 0.0]


def test_planted_signal_ranks_first(spark):
    rows = [(float(i % 17), float((i * 7) % 5), float(i % 17) * 2.0) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, incarceration_rate double")
    model = regression.fit_gbt(df, ["a", "b"])
    imp = regression.importance_rows(model, ["a", "b"])
    assert imp[0][2] > 0.9 and abs(sum(r[2] for r in imp) - 1) < 1e-9


def test_constant_label_gives_zero_importances(spark):
    rows = [(float(i), 1.0) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, incarceration_rate double")
    imp = regression.importance_rows(regression.fit_gbt(df, ["a"]), ["a"])
    assert [r[2] for r in imp] == [0.0]


@pytest.fixture(scope="module")
def importances(spark, sf001):
    return jobs.gbt_importances_all(spark, sf001).collect()


def test_importances_laws(importances):
    assert [r["position"] for r in importances] == list(range(1, 14))
    assert [r["feature"] for r in importances] == list(MODEL_FEATURES)
    assert all(r["importance"] >= 0 for r in importances)
    assert abs(sum(r["importance"] for r in importances) - 1) < 1e-6


def test_tree_summary_laws(spark, sf001):
    rows = jobs.gbt_tree_summary(spark, sf001).collect()
    assert [r["tree"] for r in rows] == list(range(1, 21))
    assert rows[0]["weight"] == 1.0 and all(r["weight"] == 0.1 for r in rows[1:])
    for r in rows:
        assert 0 <= r["depth"] <= 5 and r["nodes"] % 2 == 1
        assert r["nodes"] <= 2 ** (r["depth"] + 1) - 1


def test_test_metrics_laws(spark, sf001):
    r = jobs.regression_test_metrics(spark, sf001).first()
    assert r["n_test"] > 0 and r["rmse"] >= r["mae"] >= 0 and r["r2"] <= 1


def test_predictions_cover_the_test_areas_and_beat_their_mean(spark, sf001):
    rows = jobs.gbt_test_predictions(spark, sf001).collect()
    table = regression.complete_rows(jobs._features(spark, sf001), MODEL_FEATURES)
    test = with_split(table).filter("split = 'test'").select("FIPS").collect()
    assert sorted(r["FIPS"] for r in rows) == sorted(r["FIPS"] for r in test)
    y = np.array([r["incarceration_rate"] for r in rows])
    p = np.array([r["prediction"] for r in rows])
    assert np.sum((y - p) ** 2) < np.sum((y - y.mean()) ** 2)


def test_metrics_match_a_direct_computation(spark):
    rows = [(1.0, 1.5), (2.0, 1.0), (3.0, 3.5), (4.0, 4.0)]
    df = spark.createDataFrame(rows, "incarceration_rate double, prediction double")
    r = regression.regression_metrics(df).first()
    y = np.array([a for a, _ in rows]); p = np.array([b for _, b in rows])
    assert math.isclose(r["rmse"], float(np.sqrt(np.mean((y - p) ** 2))))
    assert math.isclose(r["mae"], float(np.mean(np.abs(y - p))))
    assert math.isclose(r["r2"], float(1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2)))


def test_theme_importances_follow_group_table(spark, sf001):
    rows = jobs.theme_feature_importances(spark, sf001).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["group"], []).append(r)
    assert sorted(groups) == ["all", "theme1", "theme2", "theme4"]
    assert [len(groups[g]) for g in ("all", "theme1", "theme2", "theme4")] == [13, 5, 3, 4]
    for g in groups.values():
        assert abs(sum(r["importance"] for r in g) - 1) < 1e-6


def _numpy_pca(spark, sf001, feats, k):
    table = jobs._features(spark, sf001).select(*feats).dropna().toPandas().to_numpy()
    corr = np.corrcoef(table, rowvar=False)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    return components.orient_components(vecs[:, :k].T), vals[:k] / vals.sum()


def test_pca_matches_numpy(spark, sf001):
    loadings, shares = _numpy_pca(spark, sf001, list(MODEL_FEATURES), 3)
    got = jobs.pca_loadings(spark, sf001).orderBy("component", "position").collect()
    got_l = np.array([r["loading"] for r in got]).reshape(3, 13)
    assert np.allclose(got_l, loadings, atol=1e-6)
    got_s = [r["share"] for r in jobs.pca_explained_variance(spark, sf001).orderBy("component").collect()]
    assert np.allclose(got_s, shares, atol=1e-9)
    assert got_s == sorted(got_s, reverse=True) and sum(got_s) <= 1 + 1e-12


def test_component_scores_are_dot_products(spark):
    z = spark.createDataFrame([("a", 1.0, -2.0), ("b", 0.5, 0.25)], "id string, z_x double, z_y double")
    w = np.array([[0.6, 0.8], [0.8, -0.6]])
    got = {r["id"]: (r["pc1"], r["pc2"]) for r in components.component_scores(z, ["x", "y"], w, ["id"]).collect()}
    assert np.allclose(got["a"], w @ np.array([1.0, -2.0]))
    assert np.allclose(got["b"], w @ np.array([0.5, 0.25]))


def test_area_scores_cover_every_standardized_row(spark, sf001):
    scores = jobs.pca_area_scores(spark, sf001)
    assert scores.count() == jobs.standardized_features(spark, sf001).count()
    m = scores.agg(F.avg("pc1"), F.avg("pc2"), F.avg("pc3")).first()
    assert all(abs(v) < 1e-9 for v in m)


def test_two_component_run_breaks_sign_ties_by_position(spark, sf001):
    rows = jobs.pca_poverty_unemployment(spark, sf001).orderBy("component", "position").collect()
    assert rows[0]["loading"] > 0 and rows[2]["loading"] > 0
    assert abs(rows[0]["share"] + rows[2]["share"] - 1) < 1e-9


def test_standardized_features_have_unit_spread(spark, sf001):
    z = jobs.standardized_features(spark, sf001)
    stats = z.agg(F.avg("z_EP_POV").alias("m"), F.stddev_samp("z_EP_POV").alias("s")).first()
    assert abs(stats["m"]) < 1e-9 and abs(stats["s"] - 1) < 1e-9


def test_constant_feature_standardizes_to_zero(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "a double, b double")
    rows = components.standardize(df, ["a", "b"]).collect()
    assert len(rows) == 2 and all(r["z_a"] == 0.0 for r in rows)


def test_sentinel_rows_can_be_left_out(spark):
    rows = [(float(i % 7), float(i % 7)) for i in range(60)] + [(-999.0, 5.0)] * 5
    df = spark.createDataFrame(rows, "a double, incarceration_rate double")
    kept = regression.without_sentinels(df, ["a"], -999)
    assert regression.complete_rows(kept, ["a"]).count() == 60
    table, feats = regression.training_table(df.withColumn("FIPS", F.lit("x")), ids=["FIPS"])
    assert feats == ["a"] and table.count() == 65
