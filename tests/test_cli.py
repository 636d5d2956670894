"""The command line runs a job or the whole analysis and writes the result."""

from __future__ import annotations

import os
import tempfile

from arealens.__main__ import main


def test_job_command_writes_its_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="arealens-cli-"), "top")
    assert main(["job", "top_rate_areas", "--tables", sf0001, "--out", out]) == 0
    rows = spark.read.parquet(out).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1)) and rows


def test_rate_reports_command_writes_every_report(spark, sf0001):
    out = tempfile.mkdtemp(prefix="arealens-cli-")
    args = ["rate-reports", "--out", out, "--n", "5"]
    for flag, table in (("--areas", "area_records"), ("--facilities", "facility_records"),
                        ("--named", "named_areas"), ("--groups", "indicator_groups")):
        args += [flag, os.path.join(sf0001, f"{table}.parquet")]
    assert main(args) == 0
    for name in ("area_rates", "top", "bottom", "named", "theme_feature_importances"):
        assert os.path.isdir(os.path.join(out, name))
    assert spark.read.parquet(os.path.join(out, "top")).count() == 5
