"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os

from reelpulse import __main__ as cli


def test_jobs_are_discovered():
    jobs = cli.jobs()
    for name in ("mentions_vs_success", "box_office_weekly", "refresh_daily_series",
                 "classify_messages", "reply_thread_roots"):
        assert name in jobs


def test_list_prints_every_job(capsys):
    cli.main(["--list"])
    out = capsys.readouterr().out
    assert "top_titles_daily: The five most-mentioned titles of each day." in out


def test_run_writes_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "out")
    cli.jobs()["classify_messages"](spark, data_dir).write.parquet(out)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert spark.read.parquet(out).count() == spark.read.parquet(
        os.path.join(data_dir, "stream_messages.parquet")).count()
