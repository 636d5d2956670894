"""JSON readers, schema checks, ingest reruns and current-table upserts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from arealens.operators import current
from arealens.plans import analysis
from arealens.sources import json_arrays, json_files
from arealens.sources.json_files import read_area_json, read_facility_json
from arealens.sources.tables import read_table


def _write(folder: str, name: str, records) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        json.dump(records, fh, indent=2)
    return path


def test_facility_json_lifts_properties_and_reads_empty_files(spark):
    folder = tempfile.mkdtemp(prefix="arealens-json-")
    # Made-up facility features for the test.
    feats = [
        {"id": 1, "type": "Feature", "properties": {"COUNTY": "KENT", "POPULATION": 30},
         "geometry": {"type": "Polygon", "coordinates": [1.0, 2.0]}},
        {"id": 2, "type": "Feature", "properties": {"COUNTY": "KENT", "POPULATION": -999},
         "geometry": None},
    ]
    a = _write(folder, "prison_boundaries_geo.North.raw_data.json", feats)
    b = _write(folder, "prison_boundaries_geo.South.raw_data.json", [])
    rows = read_facility_json(spark, [a, b]).collect()
    assert sorted(r["properties_POPULATION"] for r in rows) == [-999, 30]
    assert read_facility_json(spark, b).count() == 0


def test_facility_json_reads_flat_and_nested_coordinates(spark):
    folder = tempfile.mkdtemp(prefix="arealens-json-")
    # Made-up boundaries for the test: the same points flat and as a polygon's ring; then text.
    shapes = [[1.5, -2.0, 3e-05, 4], [[[1.5, -2.0], [3e-05, 4]]], None, []]
    feats = [{"id": k, "geometry": {"coordinates": c}} for k, c in enumerate(shapes)]
    path = _write(folder, "prison_boundaries_geo.North.raw_data.json", feats)
    got = {r["id"]: r["geometry_coordinates"] for r in read_facility_json(spark, path).collect()}
    assert got == {0: [1.5, -2.0, 3e-05, 4.0], 1: [1.5, -2.0, 3e-05, 4.0], 2: None, 3: []}
    path = _write(folder, "prison_boundaries_geo.South.raw_data.json", [{"geometry": {"coordinates": "here"}}])
    with pytest.raises(Exception, match="not numbers"):
        read_facility_json(spark, path).collect()


def test_json_reader_fails_on_wrong_type(spark):
    folder = tempfile.mkdtemp(prefix="arealens-json-")
    # A made-up record whose population is text, to check the reader refuses it.
    bad = [{"id": 1, "type": "Feature", "properties": {"COUNTY": "KENT", "POPULATION": "many"}}]
    path = _write(folder, "prison_boundaries_geo.North.raw_data.json", bad)
    with pytest.raises(Exception):
        read_facility_json(spark, path).collect()


def test_missing_file_is_an_error(spark):
    with pytest.raises(Exception):
        read_area_json(spark, "/nonexistent/svi_county_GISJOIN.Nowhere.raw_data.json").collect()


def test_upsert_is_idempotent_and_ignores_late_old_versions(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    schema = "FIPS string, _id string, file_time timestamp, STATE string, E_TOTPOP bigint"
    new = spark.createDataFrame([("01", "b", t2, "N", 20)], schema)
    old = spark.createDataFrame([("01", "a", t1, "N", 10), ("02", "c", t1, "N", 5)], schema)
    cur, ledger = current.upsert_current_areas(None, None, new)
    cur, ledger = current.upsert_current_areas(cur.drop("versions"), ledger, old)
    once = sorted(tuple(r) for r in cur.select("FIPS", "_id", "E_TOTPOP", "versions").collect())
    cur2, _ = current.upsert_current_areas(cur.drop("versions"), ledger, old)
    twice = sorted(tuple(r) for r in cur2.select("FIPS", "_id", "E_TOTPOP", "versions").collect())
    assert once == twice == [("01", "b", 20, 2), ("02", "c", 5, 1)]


def test_facility_upsert_keeps_latest_version(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    schema = "id bigint, file_time timestamp, properties_POPULATION bigint"
    newer = spark.createDataFrame([(7, t2, 40)], schema)
    older = spark.createDataFrame([(7, t1, 10), (7, t1, 10)], schema)
    cur, ledger = current.upsert_current_facilities(None, None, newer)
    cur, ledger = current.upsert_current_facilities(cur.drop("versions"), ledger, older)
    assert [tuple(r) for r in cur.select("id", "properties_POPULATION", "versions").collect()] == [(7, 40, 2)]


def test_stored_current_areas_ignore_replays_and_late_records(spark, sf0001):
    out = tempfile.mkdtemp(prefix="arealens-current-")
    areas = read_table(spark, sf0001, "area_records").select("_id", "FIPS", "COUNTY", "file_time")
    # Made-up deliveries for the test: a record without FIPS, and older, renamed copies that come late.
    areas = areas.union(areas.limit(1).withColumn("FIPS", F.lit(None).cast("string")))
    late = areas.withColumns({
        "_id": F.concat(F.lit("late"), "_id"),
        "COUNTY": F.lit("Old"),
        "file_time": F.col("file_time") - F.expr("interval 9 years"),
    })
    previous = None
    for number, delivery in enumerate([areas, late, areas, late]):
        analysis.publish_current_areas(delivery, f"{out}/{number}", previous)
        previous = f"{out}/{number}"
    columns = ["FIPS", "_id", "COUNTY", "file_time", "versions"]
    got = spark.read.parquet(f"{out}/3/current_areas").select(columns)
    want = current.current_area_frame(areas.union(late)).select(columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert got.where("COUNTY = 'Old'").count() == 0


@pytest.mark.parametrize("indent", [None, 2])
def test_large_json_arrays_are_read_by_many_tasks(spark, monkeypatch, indent):
    """Made-up facilities, with braces and quotes in strings and records longer than a chunk."""
    monkeypatch.setattr(json_files, "WHOLE_BYTES", 1000)
    monkeypatch.setattr(json_arrays, "CHUNK_BYTES", 300)
    odd = ['}, {"id": 7}', "\\", '\\"}', "{", "[", "é}", "x" * 2000, '"},{"', ""]
    feats = [{"id": k, "type": odd[k % len(odd)], "other": [{"a": {}}, {"b": "}"}]} for k in range(3000)]
    folder = tempfile.mkdtemp(prefix="arealens-json-")
    path = os.path.join(folder, "prison_boundaries_geo.New North.raw_data.json")
    with open(path, "w", encoding="utf-8") as out:
        json.dump(feats, out, indent=indent, ensure_ascii=False)
    small = _write(folder, "prison_boundaries_geo.South.raw_data.json", [{"id": -1}])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "70001")
    try:
        rows = read_facility_json(spark, [path, small]).select("id", "type", "file_name").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    large = "prison_boundaries_geo.New North.raw_data.json"
    assert sorted(map(tuple, rows)) == [
        (-1, None, "prison_boundaries_geo.South.raw_data.json"), *((f["id"], f["type"], large) for f in feats)
    ]


@pytest.mark.parametrize("damage", [lambda t: t[:-1], lambda t: t[:-2], lambda t: t[:-9], lambda t: t[1:], lambda t: t.replace("}, {", "} {", 1)])
def test_damaged_large_json_arrays_stop_the_read(spark, monkeypatch, damage):
    monkeypatch.setattr(json_files, "WHOLE_BYTES", 1000)
    folder = tempfile.mkdtemp(prefix="arealens-json-")
    path = os.path.join(folder, "prison_boundaries_geo.North.raw_data.json")
    with open(path, "w", encoding="utf-8") as out:
        out.write(damage(json.dumps([{"id": k, "type": "made up"} for k in range(200)])))
    with pytest.raises(Exception):
        read_facility_json(spark, path).collect()
