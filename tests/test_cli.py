"""The command-line runner."""

from __future__ import annotations

from stridelake import __main__ as cli


def test_runs_a_job_with_parameters(spark, sf001, tmp_path):
    out = str(tmp_path / "daily")
    assert cli.main(["daily_stress", sf001, "--out", out, "--param", "lo=2025-09-01",
                     "--param", "hi=2025-09-30"]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["athlete_id", "activity_date", "activities_scored", "daily_stress_score"]
    assert written.agg({"activity_date": "min"}).first()[0].isoformat() >= "2025-09-01"


def test_lists_every_job():
    names = set(cli.available_jobs())
    assert {"daily_stress", "incremental_ingest", "lap_splits", "recovery_model"} <= names
    assert not any(n.startswith("_") for n in names)
