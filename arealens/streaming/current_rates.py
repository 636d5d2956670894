"""Keep the current rate table right while area and facility deliveries both stream in.

One stream reads both landing folders.  Each batch is merged into two stored tables, the
latest record of each area and of each facility, and the rate table is written anew from
them.  So a new resident count corrects a county without new facility rows, and a facility
that moved leaves no population behind.

Every attempt at a batch writes a folder of its own, and a one-row log entry per batch names
the folder that holds its result.  A batch replayed after a failure starts from the result
of the batch before, so it changes nothing; readers see whole tables only.  The stored
tables hold few columns and one row per area or facility, however much has been delivered.
Folders of earlier batches may be expired at any time but for the last one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.operators.current import FACILITY_COLUMNS, latest_per_key
from arealens.operators.rates import area_rates
from arealens.sources.schemas import AREA_RECORD_SCHEMA, FACILITY_RECORD_SCHEMA
from arealens.streaming.changelog import read_changelog, write_epoch
from arealens.streaming.facility_stream import read_record_stream, run_available

AREA_COLUMNS = ("FIPS", "_id", "file_time", "STATE", "COUNTY", "E_TOTPOP")
STATE_FACILITY_COLUMNS = ("id", "file_time", *FACILITY_COLUMNS)
RESULTS_SCHEMA = "folder string, epoch bigint"
RATES_SCHEMA = (
    "STATE string, COUNTY string, FIPS string, E_TOTPOP bigint, facility_county string, "
    "TOTAL_PRISON_POP bigint, incarceration_rate double"
)


def _result_before(spark: SparkSession, state_dir: str, epoch: int | None = None) -> str | None:
    """The folder with the result of the last batch, or of the last one before ``epoch``."""
    log = read_changelog(spark, f"{state_dir}/results", RESULTS_SCHEMA)
    earlier = log if epoch is None else log.where(F.col("epoch") < epoch)
    return earlier.agg(F.max_by("folder", "epoch")).first()[0]


def merge_batch(batch: DataFrame, epoch: int, state_dir: str) -> None:
    """Merge one batch of area and facility records into the stored tables and write the rates."""
    spark = batch.sparkSession
    before, folder = _result_before(spark, state_dir, epoch), f"{state_dir}/tables/{uuid.uuid4().hex}"
    tables = []
    kinds = (("area", "FIPS", ["file_time", "_id"], AREA_COLUMNS), ("facility", "id", ["file_time"], STATE_FACILITY_COLUMNS))
    for kind, key, order, columns in kinds:
        rows = batch.where(F.col(kind).isNotNull()).select(f"{kind}.*")
        if before:
            rows = rows.unionByName(spark.read.parquet(f"{before}/{kind}"))
        latest = latest_per_key(rows, [key], order, [c for c in columns if c != key])
        latest.write.parquet(f"{folder}/{kind}")
        tables.append(spark.read.schema(latest.schema).parquet(f"{folder}/{kind}"))
    area_rates(*tables).write.parquet(f"{folder}/rates")
    write_epoch(spark.range(1).select(F.lit(folder).alias("folder")), epoch, f"{state_dir}/results")


def current_area_rates_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The rate table over everything that has arrived so far."""
    folder = _result_before(spark, state_dir.rstrip("/"))
    if folder is None:
        return spark.createDataFrame([], RATES_SCHEMA)
    return spark.read.schema(RATES_SCHEMA).parquet(f"{folder}/rates")


def run_current_area_rates(
    spark: SparkSession, area_source: str, facility_source: str, state_dir: str, files_per_batch: int = 64
) -> DataFrame:
    """Process what has landed in both folders and return the current rate table."""
    state_dir = state_dir.rstrip("/")
    areas = read_record_stream(spark, area_source, AREA_RECORD_SCHEMA, files_per_batch)
    facilities = read_record_stream(spark, facility_source, FACILITY_RECORD_SCHEMA, files_per_batch)
    both = areas.select(F.struct(*AREA_COLUMNS).alias("area")).unionByName(
        facilities.select(F.struct(*STATE_FACILITY_COLUMNS).alias("facility")), allowMissingColumns=True
    )
    writer = both.writeStream.foreachBatch(lambda batch, epoch: merge_batch(batch, epoch, state_dir))
    run_available(spark, writer, f"{state_dir}/checkpoint")
    return current_area_rates_state(spark, state_dir)
