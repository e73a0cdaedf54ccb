"""The command line lists the jobs and runs one over a folder of tables."""

from __future__ import annotations

from geosnap.__main__ import main


def test_run_one_job(spark, sf001, scratch):
    assert main(["readings_snapshots", sf001, "--out", f"{scratch}/cli"]) == 0
    written = spark.read.parquet(f"{scratch}/cli/result")
    assert written.columns == ["window_start", "window_end", "geojson"] and written.count() > 0
