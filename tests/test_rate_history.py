"""Rates over time on a few deliveries whose history can be worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from arealens.operators.rate_history import area_rate_history

AREA = "FIPS string, _id string, STATE string, COUNTY string, E_TOTPOP bigint, file_time timestamp"
FACILITY = (
    "id string, file_name string, properties_FID bigint, properties_COUNTY string, "
    "properties_POPULATION bigint, properties_STATUS string, file_time timestamp"
)


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2020, 1, day, hour, tzinfo=dt.timezone.utc)


def history(spark, areas, facilities):
    file = "prison_boundaries_geo.ohio.raw_data.json"
    rows = [(i, file, 1, county, population, "OPEN", time) for i, county, population, time in facilities]
    found = area_rate_history(spark.createDataFrame(areas, AREA), spark.createDataFrame(rows, FACILITY))
    return [(r.FIPS, r.first_day.day, r.last_day.day, r.E_TOTPOP, r.TOTAL_PRISON_POP) for r in sorted(found.collect())]


AREAS = [
    ("1", "a", "OHIO", "Adams", 1000, at(2)),
    ("1", "b", "OHIO", "Adams", 1000, at(5)),  # a reload changes nothing
    ("1", "c", "OHIO", "Adams", 0, at(9)),  # residents unknown for a day
    ("1", "d", "OHIO", "Adams", 2000, at(10)),
    ("2", "e", "OHIO", "Brown", 500, at(1)),
]
FACILITIES = [
    ("x", "ADAMS ", 10, at(1)),
    ("x", "ADAMS", 99, at(4, 1)),  # replaced on the same day
    ("x", "ADAMS", 30, at(4, 23)),
    ("y", "Adams", 5, at(1)),
    ("x", "BROWN", 30, at(7)),  # moves to the other county
    ("x", "BROWN", -999, at(12)),  # population unknown from here on
]
EXPECTED = [
    ("1", 2, 3, 1000, 15), ("1", 4, 6, 1000, 35), ("1", 7, 8, 1000, 5), ("1", 10, 12, 2000, 5),
    ("2", 7, 11, 500, 30),
]


@pytest.mark.parametrize("copies", [1, 3])
def test_history_worked_out_by_hand(spark, copies):
    """Neither the order of rows nor repeated rows matter."""
    assert history(spark, AREAS * copies, FACILITIES * copies) == EXPECTED
    assert history(spark, AREAS[::-1], FACILITIES[::-1]) == EXPECTED


def test_a_move_between_counties_of_equal_population_does_not_end_a_run(spark):
    areas = [("1", "a", "OHIO", "Adams", 100, at(1)), ("1", "b", "OHIO", "Brown", 100, at(3))]
    assert history(spark, areas, [("x", "ADAMS", 7, at(1)), ("y", "BROWN", 7, at(2))]) == [("1", 1, 3, 100, 7)]


def test_no_deliveries_have_no_history(spark):
    assert history(spark, [], []) == []
