"""The whole analysis as one run, and the jobs that publish tables.

``run_rate_reports`` is the entry point a data team schedules: it builds the
central table once, writes it, and derives every report and the per-group model
importances from that written table, so the join runs once and later steps
start from a short lineage.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.columns import MODEL_FEATURES
from arealens.functions.names import facility_region
from arealens.operators import current, features, index, quality, rates, regression, reports
from arealens.sources.json_files import read_regions


def run_rate_reports(
    spark: SparkSession,
    area_path: str,
    facility_path: str,
    named_path: str,
    groups_path: str,
    out_dir: str,
    n: int = 10,
) -> DataFrame:
    """Build the central table once; write top, bottom and named reports and model importances.

    Output folders under ``out_dir``: ``area_rates`` (central table with the
    model indicators), ``top``, ``bottom``, ``named`` and
    ``theme_feature_importances``.  Returns the three reports in one table
    with a ``report`` column.
    """
    out = out_dir.rstrip("/")
    areas = spark.read.parquet(area_path)
    facilities = spark.read.parquet(facility_path)
    named = spark.read.parquet(named_path)
    groups = features.indicator_groups(spark.read.parquet(groups_path), "model")

    rates.area_rates(areas, facilities, MODEL_FEATURES).write.parquet(f"{out}/area_rates")
    central = spark.read.parquet(f"{out}/area_rates")

    table = central.select("FIPS", "STATE", "COUNTY", "incarceration_rate", *MODEL_FEATURES)
    writes = [
        lambda: reports.top_rate_areas(central, n).write.parquet(f"{out}/top"),
        lambda: reports.bottom_rate_areas(central, n).write.parquet(f"{out}/bottom"),
        lambda: reports.named_area_comparison(central, named).write.parquet(f"{out}/named"),
        lambda: regression.gbt_importances_by_group(spark, table, groups, stage=False)
        .write.parquet(f"{out}/theme_feature_importances"),
    ]
    # The reports and the model fits are independent jobs over the written table.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()

    parts = [
        spark.read.parquet(f"{out}/{name}").withColumn("report", F.lit(name))
        for name in ("top", "bottom", "named")
    ]
    combined = parts[0].unionByName(parts[1]).unionByName(parts[2])
    others = [c for c in parts[0].columns if c not in ("report", "position")]
    return combined.select("report", "position", *others)


def analyse_region_files(
    spark: SparkSession,
    in_dir: str,
    region_names: Iterable[str],
    named_path: str,
    groups_path: str,
    out_dir: str,
) -> DataFrame:
    """From two delivered JSON files per region to all reports; returns the central table.

    A listed region whose file is missing stops the run.  The records are written
    once as Parquet (``areas``, ``facilities``), so that JSON is parsed only once;
    ``region_row_counts`` tells how many each region delivered, and the rest is
    written by ``run_rate_reports``.
    """
    out = out_dir.rstrip("/")
    names = list(region_names)
    areas, facilities = read_regions(spark, in_dir, in_dir, names)
    areas.write.parquet(f"{out}/areas")
    facilities.write.parquet(f"{out}/facilities")
    regions = spark.createDataFrame([(name.upper(),) for name in names], "STATE string")
    quality.region_row_counts(
        spark.read.parquet(f"{out}/areas"), spark.read.parquet(f"{out}/facilities"), regions
    ).write.parquet(f"{out}/region_row_counts")
    run_rate_reports(spark, f"{out}/areas", f"{out}/facilities", named_path, groups_path, out)
    return spark.read.parquet(f"{out}/area_rates").drop(*MODEL_FEATURES)


def _publish_upsert(upsert, delivery: DataFrame, name: str, out_dir: str, previous_dir: str | None) -> None:
    tables = (name, f"{name}_seen")
    before = (None, None)
    if previous_dir is not None:
        spark = delivery.sparkSession
        before = tuple(spark.read.parquet(f"{previous_dir.rstrip('/')}/{t}") for t in tables)
    for table, rows in zip(tables, upsert(*before, delivery)):
        rows.write.parquet(f"{out_dir.rstrip('/')}/{table}")


def publish_current_areas(areas: DataFrame, out_dir: str, previous_dir: str | None = None) -> None:
    """Apply an area delivery to the current area table and write the table's next version.

    ``previous_dir`` holds the version before, which is only read; a first delivery has none.
    Every column of each area's latest record is kept, with the number of its versions;
    ``current_areas_seen`` lists those, so that a delivery applied again changes nothing.
    """
    _publish_upsert(current.upsert_current_areas, areas, "current_areas", out_dir, previous_dir)


def publish_current_facilities(
    facilities: DataFrame, out_dir: str, previous_dir: str | None = None
) -> None:
    """The same for facilities: every field of each facility's latest version, and its region."""
    lifted = facilities.withColumn("region", facility_region("file_name"))
    _publish_upsert(
        current.upsert_current_facilities, lifted, "current_facilities", out_dir, previous_dir
    )


def publish_composite_index(areas: DataFrame, out_dir: str) -> str:
    """Write the recomputed index, one row per area; returns its folder.

    The current record of each area is written first (``index_frame``) and
    every ranking pass reads it, so the merge of repeated deliveries runs once.
    """
    out = out_dir.rstrip("/")
    index.index_frame(areas).write.parquet(f"{out}/index_frame")
    frame = areas.sparkSession.read.parquet(f"{out}/index_frame")
    index.composite_index(frame).write.parquet(f"{out}/composite_index")
    return f"{out}/composite_index"
