"""Readers for delivered per-region JSON files.

Each delivered file is one multi-line JSON array of records; the region of a
record is known only from its file's name, so the readers keep the file name
and modification time from Spark's hidden ``_metadata`` column.  Schemas are
declared and the readers run in FAILFAST mode: a value of the wrong type stops
the read instead of turning into a null.

A file of up to ``WHOLE_BYTES`` is read by one task; larger ones are shared out among
many (see ``sources.json_arrays``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.columns import AREA_FILE_PREFIX, FACILITY_FILE_PREFIX, FILE_SUFFIX
from arealens.sources.json_arrays import read_record_texts
from arealens.sources.schemas import (
    AREA_JSON_SCHEMA,
    AREA_RECORD_FIELDS,
    FACILITY_JSON_SCHEMA,
    FACILITY_PROPERTY_FIELDS,
)

#: Larger files are read by several tasks.
WHOLE_BYTES = 32 << 20

_NUMBER = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"


def _read_json(spark: SparkSession, schema, paths: str | Iterable[str]) -> DataFrame:
    paths = [paths] if isinstance(paths, str) else list(paths)
    whole = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(paths)
    )
    files = [
        F.url_decode(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"),
    ]
    sizes = spark.read.format("binaryFile").load(paths).select("length")
    if sizes.where(F.col("length") > WHOLE_BYTES).isEmpty():
        return whole.select("*", *files)
    texts = read_record_texts(spark, paths, WHOLE_BYTES)
    record = F.from_json("record", schema, {"mode": "FAILFAST"}).alias("record")
    large = texts.select(record, "file_name", "file_time").select("record.*", "file_name", "file_time")
    return whole.where(F.col("_metadata.file_size") <= WHOLE_BYTES).select("*", *files).union(large)


def read_area_json(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Area records of the given files, flattened to the table layout."""
    raw = _read_json(spark, AREA_JSON_SCHEMA, paths)
    return raw.select(
        F.col("_id").getField("$oid").alias("_id"),
        *[F.col(name) for name, _ in AREA_RECORD_FIELDS[1:]],
        "file_name",
        "file_time",
    )


def flat_coordinates(text: Column) -> Column:
    """All numbers of a JSON list of coordinates, nested or not, in their order."""
    numbers = F.regexp_extract_all(text, F.lit(_NUMBER), F.lit(0)).cast("array<double>")
    only_numbers = text.rlike(r"^\[[\[\],\s0-9.eE+-]*\]$")
    return F.when(text.isNull() | only_numbers, numbers).otherwise(
        F.raise_error(F.concat(F.lit("coordinates are not numbers: "), F.left(text, F.lit(80))))
    )


def read_facility_json(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Facility features of the given files with their properties lifted to columns."""
    raw = _read_json(spark, FACILITY_JSON_SCHEMA, paths)
    return raw.select(
        "id",
        "type",
        *[F.col("properties").getField(n).alias(f"properties_{n}") for n, _ in FACILITY_PROPERTY_FIELDS],
        F.col("geometry").getField("type").alias("geometry_type"),
        flat_coordinates(F.col("geometry").getField("coordinates")).alias("geometry_coordinates"),
        "file_name",
        "file_time",
    )


def region_file_paths(folder: str, prefix: str, region_names: Iterable[str]) -> list[str]:
    """Paths of the delivered files of the listed regions inside ``folder``."""
    base = folder.rstrip("/")
    return [f"{base}/{prefix}{name}{FILE_SUFFIX}" for name in region_names]


def read_regions(
    spark: SparkSession, area_folder: str, facility_folder: str, region_names: Iterable[str]
) -> tuple[DataFrame, DataFrame]:
    """Area and facility records of the listed regions, each read in one scan."""
    names = list(region_names)
    areas = read_area_json(spark, region_file_paths(area_folder, AREA_FILE_PREFIX, names))
    facilities = read_facility_json(
        spark, region_file_paths(facility_folder, FACILITY_FILE_PREFIX, names)
    )
    return areas, facilities
