"""Jobs that write: repeated runs, side outputs, and texts that only look right.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.payload import parse_object
from ledgerline.operators import  ingest, snapshots
from ledgerline.plans import accounts, messages
from ledgerline.plans import snapshots as snapshot_jobs
from ledgerline.sources.tables import read_table


def rows(frame):
    return Counter(map(tuple, frame.collect()))


def test_consumed_signups_are_deleted_from_the_store(spark, sf001, scratch):
    out = f"{scratch}/run"
    accounts.signup_login_matcher(spark, sf001, out)
    deleted = {r.row_key for r in spark.read.parquet(f"{out}/pending_deletes").collect()}
    left = {r.row_key for r in spark.read.parquet(f"{out}/pending_cells").collect()}
    before = {str(r.account_id) for r in accounts._pending(spark, sf001).collect()}
    assert deleted and not deleted & left and before <= deleted | left


@pytest.mark.parametrize("tail", ["}", ' {"b":2}', ',{"b":2}', "] {}", ',"r":{}', " junk", "]"])
def test_text_behind_an_object_is_refused(spark, tail):
    frame = spark.createDataFrame([('{"a":1}' + tail,), (' {"a":1}\n',), ('[{"a":1}]',)], "t string")
    assert [r[0] for r in frame.select(parse_object(F.col("t")).isNotNull()).collect()] == [False, True, False]


def test_a_snapshot_of_one_date_is_read_by_its_folder(spark, sf001):
    lines = read_table(spark, sf001, "snapshot_lines")
    day = snapshots.snapshot_on(lines, "daily", dt.date(2024, 1, 8))
    assert "StringContains(file_path,/daily/2024-01-08/)" in day._jdf.queryExecution().executedPlan().toString()
    assert rows(day) == rows(snapshots.read_snapshot(lines).where("layer = 'daily' and snapshot_date = '2024-01-08'").select("id", "value"))


def test_the_backfill_starts_before_the_first_daily_date(spark):
    lines = spark.createDataFrame([(f"/s/{x}/00/part", "acc,1") for x in ("snowball/2023-12-25", "snowball/2024-01-01", "daily/2024-01-01")],
                                  "file_path string, line string")
    assert snapshot_jobs.start_date(spark, lines) == dt.date(2023, 12, 25)
    assert snapshots.backfill(snapshots.read_snapshot(lines), "snowball", None).count() == 1


def test_daily_runs_continue_from_each_other(spark, sf001, scratch):
    backfill = snapshot_jobs.snapshot_backfill(spark, sf001)
    first, second = [r[0] for r in backfill.select("snapshot_date").distinct().orderBy("snapshot_date").limit(2).collect()]
    snapshot_jobs.daily_snapshot_accumulate(spark, sf001, first, f"{scratch}/1")
    found = snapshot_jobs.daily_snapshot_accumulate(spark, sf001, second, f"{scratch}/2",
                                                    previous=snapshots.folder_for(f"{scratch}/1/snowball", first))
    assert rows(found) == rows(backfill.where(F.col("snapshot_date") == second).select("id", "value"))


def halves(spark, folder, scratch):
    """The tables of ``folder`` with the raw messages published before and after the middle of the week."""
    raw = read_table(spark, folder, "raw_messages")
    events = ingest.with_event_time(ingest.parse_envelopes(raw)).where("published_s is not null")
    middle = dt.datetime(2024, 3, 7, 12, tzinfo=dt.timezone.utc).timestamp()
    for name, part in (("first", F.col("published_s") < middle), ("second", F.col("published_s") >= middle)):
        keys = events.where(part).select("cluster", "topic", "kafka_partition", "kafka_offset").distinct()
        raw.join(keys, keys.columns, "left_semi").select(raw.columns).write.parquet(f"{scratch}/{name}/raw_messages.parquet")
        read_table(spark, folder, "store_cells").write.parquet(f"{scratch}/{name}/store_cells.parquet")
    return f"{scratch}/first", f"{scratch}/second"


def test_runs_continue_from_the_run_before(spark, sf001, scratch):
    first, second = halves(spark, sf001, scratch)
    for job in (messages.login_age_monitor, accounts.signup_login_matcher):
        name = job.__name__
        early = rows(job(spark, first, out_dir=f"{scratch}/{name}-1"))
        late = rows(job(spark, second, out_dir=f"{scratch}/{name}-2", previous=f"{scratch}/{name}-1"))
        assert early + late == rows(job(spark, sf001)) and early and late
    cells = [spark.read.parquet(f"{scratch}/login_age_monitor-{i}/store_cells").count() for i in (1, 2)]
    assert cells[1] > cells[0]


def test_ingest_finishes_after_a_stop(spark, sf001, scratch):
    once = rows(messages.ingest_typed_events(spark, sf001, f"{scratch}/out"))
    os.remove(f"{scratch}/out/events/_SUCCESS")  # as a stop before the end would leave it
    assert rows(messages.ingest_typed_events(spark, sf001, f"{scratch}/out")) == once
    assert rows(messages.ingest_typed_events(spark, sf001, f"{scratch}/out")) == once
