"""The command-line runner."""

from __future__ import annotations

from starmart.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "build_warehouse" in listed and "stream_fact_ingest" in listed
    assert set(listed) == set(available_jobs())
    assert "fact" not in listed and "arrivals" not in listed


def test_runs_a_job_into_a_new_folder(spark, sf_small, workdir):
    out = f"{workdir}/out"
    assert main(["age_bands_by_gender", sf_small, "--output", out]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["gender", "age_band", "arrivals"] and stored.count() > 0
