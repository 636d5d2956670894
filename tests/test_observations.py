"""Regression, bootstrap, peers and shuffled indicators on observations with planted properties."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from arealens.columns import LABEL, MODEL_FEATURES
from arealens.operators import bootstrap, least_squares, peers, permutation
from arealens.plans import jobs
from arealens.streaming.current_rates import current_area_rates_state, merge_batch

SCALES = [10.0**k for k in (1, 0, 4, 1, 1, 1, 0, 0, 2, 1, 1, 0, 1)]


def observations(spark, values, rates):
    rows = [(f"{k:011d}", float(y), *map(float, x)) for k, (x, y) in enumerate(zip(values, rates))]
    columns = ", ".join(f"{f} double" for f in MODEL_FEATURES)
    return spark.createDataFrame(rows, f"FIPS string, {LABEL} double, {columns}")


def indicators(rng, n):
    mixed = rng.normal(size=(n, 13)) @ (np.eye(13) + 0.3 * rng.normal(size=(13, 13)))
    return (mixed + 5) * SCALES


def test_regression_equals_numpy(spark):
    rng = np.random.default_rng(1)
    x = indicators(rng, 300)
    y = 0.1 + x[:, 0] * 0.02 - x[:, 2] * 1e-5 + rng.normal(0, 0.1, 300)
    rows = sorted(least_squares.rate_regression(observations(spark, x, y)).collect())
    design = np.column_stack([np.ones(300), x])
    beta, sse, *_ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * sse[0] / 286)
    assert [r.term for r in rows] == ["intercept", *MODEL_FEATURES] and {r.n for r in rows} == {300}
    assert [r.coefficient for r in rows] == pytest.approx(beta, rel=1e-6)
    assert [r.std_error for r in rows] == pytest.approx(errors, rel=1e-6)
    assert [r.t_value for r in rows] == pytest.approx(beta / errors, rel=1e-6)
    assert rows[0].r2 == pytest.approx(1 - sse[0] / ((y - y.mean()) ** 2).sum(), rel=1e-6)


@pytest.mark.parametrize("case", ["few", "constant rate", "constant indicator", "dependent", "none"])
def test_regression_without_a_single_answer_is_null(spark, case):
    rng = np.random.default_rng(2)
    x, y = indicators(rng, {"few": 14, "none": 0}.get(case, 60)), rng.normal(size=60)
    if case == "constant rate":
        y[:] = 0.3
    elif case == "constant indicator":
        x[:, 4] = 7.7
    elif case == "dependent":
        x[:, 4] = 3 * x[:, 1] - x[:, 2] + 2
    rows = least_squares.rate_regression(observations(spark, x, y)).collect()
    assert len(rows) == 14 and {r.n for r in rows} == {len(x)}
    assert all(v is None for r in rows for v in (r.coefficient, r.std_error, r.t_value, r.r2))


def test_intervals_come_near_those_of_plain_resampling(spark):
    rng = np.random.default_rng(3)
    n = 150
    x = indicators(rng, n)
    x[:, 5] = 1.5
    y = x[:, 0] / SCALES[0] + rng.normal(size=n) + rng.exponential(2, size=n)
    frame = observations(spark, x, y)
    rows = sorted(bootstrap.correlation_intervals(frame).collect())
    again = sorted(bootstrap.correlation_intervals(frame.repartition(5, "EP_POV")).collect())
    assert rows == again
    takes = rng.integers(n, size=(6000, n))
    for k, r in enumerate(rows):
        if k == 5:
            assert (r.n, r.r, r.low, r.high) == (n, None, None, None)
            continue
        a, b = x[:, k][takes], y[takes]
        a, b = a - a.mean(axis=1, keepdims=True), b - b.mean(axis=1, keepdims=True)
        low, high = np.quantile((a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1)), [0.025, 0.975])
        assert r.r == pytest.approx(np.corrcoef(x[:, k], y)[0, 1])
        assert abs(r.low - low) < (high - low) / 10 and abs(r.high - high) < (high - low) / 10


def test_few_observations_keep_to_the_limits(spark):
    rng = np.random.default_rng(4)
    for n in (0, 2, 3, 5):
        rows = bootstrap.correlation_intervals(observations(spark, indicators(rng, n), rng.normal(size=n))).collect()
        assert len(rows) == 13 and all(r.low is None if n < 3 else -1 <= r.low <= r.high <= 1 for r in rows)


def all_pairs(x, count):
    sd = x.std(axis=0, ddof=1)
    z = (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1)
    distances = np.sqrt(((z[:, None] - z[None]) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    return distances, np.argsort(distances, axis=1, kind="stable")[:, :count]


def test_nearly_all_peers_are_among_the_true_ones(spark):
    rng = np.random.default_rng(5)
    x = indicators(rng, 3000)
    x[1000:2000] = x[7]  # a third of all areas have equal indicators
    rates = rng.normal(size=3000)
    distances, nearest = all_pairs(x, 10)
    rows = peers.peer_area_rates(observations(spark, x, rates), leaf_areas=150).collect()
    assert len(rows) == 30_000 and len({(r.FIPS, r.peer_fips) for r in rows}) == 30_000
    hits = 0
    for r in rows:
        a, b = int(r.FIPS), int(r.peer_fips)
        hits += b in nearest[a]
        assert a != b and r.distance == pytest.approx(distances[a, b], abs=1e-9) and r.peer_rate == rates[b]
    assert hits >= 0.9 * len(rows)
    lists = {}
    for r in sorted(rows, key=lambda r: (r.FIPS, r.rank)):
        lists.setdefault(r.FIPS, []).append((r.distance, r.peer_fips))
    assert all(own == sorted(own) for own in lists.values())


def test_few_areas_are_all_peers(spark):
    rng = np.random.default_rng(6)
    for n in (0, 1, 4):
        rows = peers.peer_area_rates(observations(spark, indicators(rng, n), rng.normal(size=n))).collect()
        assert len(rows) == n * max(n - 1, 0)


def test_a_planted_signal_ranks_first_and_noise_near_zero(spark):
    rng = np.random.default_rng(7)
    x = indicators(rng, 1500)
    x[:, 6] = 2.0
    frame = observations(spark, x, x[:, 8] / SCALES[8])
    rows = sorted(permutation.permutation_importances(frame).collect())
    by_name = {r.feature: r.importance for r in rows}
    assert max(by_name, key=by_name.get) == "EP_MINRTY" and by_name["EP_MINRTY"] > 5 * rows[0].rmse
    assert abs(by_name["EP_SNGPNT"]) < 1e-9
    assert all(abs(v) < 0.1 * by_name["EP_MINRTY"] for f, v in by_name.items() if f != "EP_MINRTY")
    again = sorted(permutation.permutation_importances(frame.orderBy("EP_POV")).collect())
    assert [r.importance for r in again] == pytest.approx([r.importance for r in rows], abs=1e-9)


def test_shuffling_uses_every_value_as_often_as_before(spark):
    rows = spark.createDataFrame([(k % 7, k // 40, 1) for k in range(500)] + [(1, 1, 1)] * 300, "a int, b int, c int")
    mixed = permutation.shuffled_rows(rows, ["a", "b"], 2, 3)
    before = rows.groupBy("a").count().collect()
    assert sorted(before) == sorted((r.a, r["count"] // 2) for r in mixed.where("position = 1").groupBy("a").count().collect())
    assert mixed.where("position = 2").groupBy("a", "c").count().count() == 7
    assert mixed.count() == 4 * 800 and mixed.where("position = 1").groupBy("a", "b").count().count() > 60


def test_without_test_or_train_areas_importances_are_null(spark):
    rng = np.random.default_rng(8)
    rows = permutation.permutation_importances(observations(spark, indicators(rng, 1), [1.0])).collect()
    assert len(rows) == 13 and all(r.rmse is None and r.importance is None for r in rows)


def test_test_areas_take_no_part_in_the_fit(spark, tmp_path):
    from arealens.operators.features import with_split

    codes = with_split(spark.createDataFrame([(f"{k:011d}",) for k in range(400)], "FIPS string")).collect()
    # made up: test areas have a poverty share and a rate of their own, which a model could only know from them
    rows = [(r.FIPS, f"C{k}", 90.0 if r.split == "test" else 10.0, 9 if r.split == "test" else 1) for k, r in enumerate(codes)]
    others = [f"cast(1 as double) {f}" for f in MODEL_FEATURES if f != "EP_POV"]
    table = spark.createDataFrame(rows, "FIPS string, COUNTY string, EP_POV double, people bigint")
    areas = table.selectExpr("*", "'N' STATE", "cast(1 as bigint) E_TOTPOP", *others)
    areas.write.parquet(str(tmp_path / "area_records.parquet"))
    table.selectExpr(
        "xxhash64(FIPS) id", "COUNTY properties_COUNTY", "people properties_POPULATION", "'x' properties_STATUS",
        "1 properties_FID", "'prison_boundaries_geo.N.raw_data.json' file_name", "timestamp'2024-01-01' file_time",
    ).write.parquet(str(tmp_path / "facility_records.parquet"))
    metrics = jobs.regression_test_metrics(spark, str(tmp_path)).first()
    assert metrics.n_test == sum(r.split == "test" for r in codes) and metrics.rmse == pytest.approx(8.0)


DAY = [dt.datetime(2024, 1, d) for d in range(1, 9)]


def delivery(spark, areas=(), facilities=()):
    """Made-up records: areas (FIPS, day, region, county, residents) and facilities (id, day, region, county, people)."""
    area = "struct<FIPS: string, _id: string, file_time: timestamp, STATE: string, COUNTY: string, E_TOTPOP: bigint>"
    facility = (
        "struct<id: bigint, file_time: timestamp, properties_FID: bigint, properties_COUNTY: string, "
        "properties_POPULATION: bigint, properties_STATUS: string, file_name: string>"
    )
    rows = [((f, f"{f}{d}", DAY[d], *rest), None) for f, d, *rest in areas]
    rows += [(None, (k, DAY[d], k, c, p, "", f"prison_boundaries_geo.{s}.raw_data.json")) for k, d, s, c, p in facilities]
    return spark.createDataFrame(rows, f"area {area}, facility {facility}")


def test_rates_follow_every_correction_of_areas_and_facilities(spark, tmp_path):
    state = str(tmp_path / "state")

    def after(epoch, **records):
        merge_batch(delivery(spark, **records), epoch, state)
        return sorted((r.FIPS, r.TOTAL_PRISON_POP, r.incarceration_rate) for r in current_area_rates_state(spark, state).collect())

    assert current_area_rates_state(spark, state).count() == 0
    assert after(0, facilities=[(1, 2, "N", "KENT", 10), (2, 2, "N", "KENT", 30)]) == []
    assert after(1, areas=[("01", 1, "N", "Kent", 100), ("02", 1, "N", "Lake", 50)]) == [("01", 40, 0.4)]
    assert after(2, areas=[("01", 3, "N", "Kent", 400)]) == [("01", 40, 0.1)]
    assert after(3, facilities=[(1, 4, "N", "LAKE", 10), (2, 1, "N", "KENT", 999)]) == [("01", 30, 0.075), ("02", 10, 0.2)]
    moved = after(4, areas=[("01", 5, "S", "Kent", 400)], facilities=[(1, 4, "N", "LAKE", 10)])
    assert moved == [("02", 10, 0.2)]
    assert after(4, areas=[("01", 5, "S", "Kent", 400)], facilities=[(1, 4, "N", "LAKE", 10)]) == moved
    assert after(5, facilities=[(1, 6, "N", "LAKE", 0)]) == []
