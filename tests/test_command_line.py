"""Settings of jobs given on the command line."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.__main__ import available_jobs, job_settings


def test_daily_job_runs_for_another_day(spark, sf001, scratch):
    job = available_jobs()["daily_snapshot_accumulate"]
    settings = job_settings(job, ["day=2024-01-08", f"out_base={scratch}"])
    assert settings == {"day": dt.date(2024, 1, 8), "out_base": scratch}
    assert job(spark, sf001, **settings).count() > 0


def test_numbers_are_converted():
    jobs = available_jobs()
    assert job_settings(jobs["login_age_monitor"], ["period_s=600"]) == {"period_s": 600}
    assert job_settings(jobs["tap_stream"], ["echo=true", "max_files_per_trigger=1"]) == {
        "echo": True, "max_files_per_trigger": 1}


@pytest.mark.parametrize("setting", ["perod_s=600", "spark=x"])
def test_unknown_setting_is_refused(setting):
    with pytest.raises(ValueError, match="no setting"):
        job_settings(available_jobs()["login_age_monitor"], [setting])
