"""Links between facilities and areas, typing errors and overlapping outlines, against plain versions."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pytest

from arealens.functions.names import clean_name
from arealens.operators import links, outlines
from arealens.plans import jobs


def letters_apart(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(name, areas):
    distances = {a: letters_apart(name, a) for a in areas if abs(len(a) - len(name)) <= 2}
    least = min(distances.values(), default=9)
    found = [a for a, d in distances.items() if d == least and least <= 2]
    return (least if found else None, len(found), found[0] if len(found) == 1 else None)


def test_clean_names_fold_case_space_suffix_and_accents():
    names = ["Pérez County", " PÉREZ\t", "pérez  county ", "PÉREZ"]
    assert {clean_name(n) for n in names} == {"PÉREZ"}
    assert clean_name("McCounty") == "MCCOUNTY" and clean_name("County County") == "COUNTY"
    assert clean_name(" \t") is None and clean_name("county") is None


def test_typed_names_find_the_nearest_area_as_a_full_comparison_does(spark, odd_dir):
    rows = jobs.fuzzy_county_links(spark, odd_dir).collect()
    table = duckdb.sql(f"SELECT DISTINCT STATE, COUNTY FROM '{odd_dir}/area_records.parquet'").fetchall()
    areas: dict[str, set] = {}
    for state, county in table:
        areas.setdefault(state, set()).add(clean_name(county))
    assert sum(r.distance in (1, 2) for r in rows) > 50
    for r in rows:
        assert (r.distance, r.candidates, r.area_name) == nearest(r.name, areas.get(r.region, set()) - {None})
    usable = duckdb.sql(
        f"SELECT count(*) FROM '{odd_dir}/facility_feed.parquet' WHERE trim(properties_COUNTY, ' \t') <> ''"
    ).fetchall()[0][0]
    assert sum(r.feed_rows for r in rows) == usable


def test_short_and_long_names_are_found_at_every_place_of_an_error(spark):
    long = "NEW " + "VERY LONG NAME " * 40 + "END"
    areas = ["A", "AB", "ABC", "XYZ", "ÄÖÜ", "HOLLOWAY", long]
    typed = {"", "B", "AC", "QQQQ", "ÄÜ", "QÄÖÜQ", long[:300] + long[302:], long + "S"}
    for k in range(9):
        typed |= {"HOLLOWAY"[:k] + "Q" + "HOLLOWAY"[k:], "HOLLOWAY"[:k] + "HOLLOWAY"[k + 2 :], "Q" + "HOLLOWAY"[:k] + "HOLLOWAY"[k + 1 :]}
    typed -= {"", *areas}
    names = spark.createDataFrame([("N", n) for n in typed], "region string, name string")
    area_names = spark.createDataFrame([("N", a) for a in areas] + [("S", "QQQQ")], "region string, area_name string")
    found = {(r.name, r.area_name): r.distance for r in links.close_names(names, area_names).collect()}
    every = {(n, a): letters_apart(n, a) for n in typed for a in areas if abs(len(a) - len(n)) <= 2}
    assert found == {pair: d for pair, d in every.items() if d <= 2}


def star(rng, centre, size, points):
    """A ring around a centre; its corners lie at random distances, so it isn't convex."""
    angles = np.sort(rng.uniform(0, 2 * math.pi, points))
    reach = size * rng.uniform(0.3, 1, points)
    return np.stack([centre[0] + reach * np.cos(angles), centre[1] + reach * np.sin(angles)], axis=1)


def inside(ring, x, y):
    """Whether points lie inside, by the number of edges to their right."""
    odd = np.zeros(len(x), dtype=bool)
    for (x0, y0), (x1, y1) in zip(ring, np.roll(ring, -1, axis=0)):
        with np.errstate(divide="ignore", invalid="ignore"):
            odd ^= ((y0 > y) != (y1 > y)) & (x < (x1 - x0) * (y - y0) / (y1 - y0) + x0)
    return odd


def shared_area(*rings):
    return outlines.area_inside_all(*(outlines.ring_edges(np.asarray(r, dtype=float).ravel(), np.zeros(2)) for r in rings))


def test_areas_of_known_shapes():
    square = [(0, 0), (2, 0), (2, 2), (0, 2)]
    bow_tie = [(0, 0), (2, 2), (2, 0), (0, 2)]
    twice = square + square  # every point inside is surrounded twice
    assert shared_area(square) == pytest.approx(4) and shared_area(square[::-1], square) == pytest.approx(4)
    assert shared_area(bow_tie) == pytest.approx(2) and shared_area(bow_tie, square) == pytest.approx(2)
    assert shared_area(twice) == pytest.approx(0)
    assert shared_area(square, [(1, 1), (3, 1), (3, 1), (3, 3), (1, 3)]) == pytest.approx(1)
    assert shared_area(square, [(5, 5), (6, 5), (6, 6)]) == 0


def test_areas_agree_with_counted_points():
    rng = np.random.default_rng(4)
    x, y = (v.ravel() for v in np.meshgrid((np.arange(700) + 0.5) / 175 - 2, (np.arange(700) + 0.5) / 175 - 2))
    for _ in range(12):
        a, b = star(rng, (0, 0), 1.5, 9), star(rng, rng.uniform(-1, 1, 2), 0.9, 14)
        rng.shuffle(b[:5])  # edges now cross
        for rings in ((a,), (b,), (a, b)):
            counted = np.logical_and.reduce([inside(r, x, y) for r in rings]).mean() * 16
            assert shared_area(*rings) == pytest.approx(counted, abs=0.02)


def test_overlaps_equal_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(8)
    places = rng.uniform(-3, 3, (25, 2))
    sizes = (0.003, 0.02, 0.3, 4.0)

    def register(count, odd):
        rings = {k: star(rng, places[rng.integers(25)] + rng.normal(0, 0.01, 2), sizes[rng.integers(4)], 8) for k in range(count)}
        rows = [(k, r.ravel().tolist()) for k, r in rings.items()]
        return rings, spark.createDataFrame(rows + odd, "id bigint, outline array<double>")

    bad = [(-1, None), (-2, []), (-3, [0.0, 0.0, 1.0]), (-4, [0.0, 0.0, 1.0, 1.0, 2.0, 2.0]), (-5, [0.0, math.nan] * 4), (-6, [0.0, None] * 4)]
    left, left_frame = register(120, bad)
    right, right_frame = register(90, bad)
    found = {(r.a, r.b): r.overlap_share for r in outlines.outline_overlaps(left_frame, right_frame).collect()}
    expected = {}
    for a, x in left.items():
        for b, y in right.items():
            share = shared_area(x, y) / min(shared_area(x), shared_area(y))
            if share >= outlines.MIN_SHARE:
                expected[a, b] = share
    assert found == pytest.approx(expected, abs=1e-6) and len(expected) > 100


def test_empty_registers_have_no_overlaps(spark):
    none = spark.createDataFrame([], "id bigint, outline array<double>")
    assert outlines.outline_overlaps(none, none).count() == 0


def test_facilities_listed_twice_are_found_in_any_row_order(spark, odd_dir):
    rows = {(r.id, r.site_id): r.overlap_share for r in jobs.facility_boundary_overlaps(spark, odd_dir).collect()}
    assert len(rows) > 50 and all(0.001 <= share <= 1 for share in rows.values())
    facilities = spark.read.parquet(os.path.join(odd_dir, "facility_records.parquet"))
    sites = spark.read.parquet(os.path.join(odd_dir, "site_register.parquet"))
    again = outlines.facility_boundary_overlaps(facilities.union(facilities).orderBy("file_time"), sites.orderBy("site_id"))
    assert {(r.id, r.site_id): r.overlap_share for r in again.collect()} == pytest.approx(rows)
