"""The command-line runner lists every job and runs one."""

from __future__ import annotations

from encore.__main__ import job_names, main

from .conftest import sf_dir


def test_list_names_every_job(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    for name in ("fact_songplays", "run_etl_quarantine", "stream_dedup_events", "upgrade_funnel_monthly"):
        assert name in out
    assert len(job_names()) >= 76


def test_runs_a_job(spark, capsys):
    main(["plays_by_hour", sf_dir("sf0.001"), "--show", "3"])
    out = capsys.readouterr().out
    assert "hour" in out and "plays" in out


def test_runs_a_writing_job_with_a_conf(spark, capsys, tmp_path):
    ckpt = str(tmp_path / "shared")
    main(["validate_json_paths", sf_dir("sf0.001"), "--conf", f"spark.checkpoint.dir={ckpt}"])
    assert "events_v1" in capsys.readouterr().out
