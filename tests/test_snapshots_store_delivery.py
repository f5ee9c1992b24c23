"""Snapshot merge and audits, keyed-store jobs, delivery log and word count on hand-made rows."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import audits, counts, delivery as dl, snapshots as sn, store as st
from ledgerline.plans import snapshots as plan_snapshots
from ledgerline.sources.snapshots import read_lines, write_lines
from ledgerline.sources.tables import PROBE_MESSAGES, STORE_CELLS, STORE_MUTATIONS


def pairs(spark, rows):
    return spark.createDataFrame(rows, "id string, value string")


def test_merge_and_audits(spark):
    old = pairs(spark, [("a", "1"), ("b", "2")])
    cur = pairs(spark, [("b", "9"), ("c", "3")])
    assert sorted(tuple(r) for r in sn.accumulate(old, cur, "old").collect()) == [("a", "1"), ("b", "2"), ("c", "3")]
    assert sorted(tuple(r) for r in sn.accumulate(old, cur, "new").collect()) == [("a", "1"), ("b", "9"), ("c", "3")]
    cases = {
        "old": ([0, 0, 0, 0, 1, 0, 0], sn.accumulate(old, cur, "old")),
        "new": ([0, 0, 0, 0, 2, 0, 1], sn.accumulate(old, cur, "new")),
        "corrupted": ([1, 1, 1, 1, 2, 2, 1], pairs(spark, [("b", "7"), ("z", "0")])),
    }
    for name, (want, new) in cases.items():
        row = audits.audit_counts(old, cur, new).first()
        assert [row[c] for c in audits.ALL_COUNTS] == want, name
    d = audits.diff_keys(old, cur).first()
    assert (d.left_only, d.right_only) == (1, 1)


def test_merge_multiplies_duplicates(spark):
    old = pairs(spark, [("a", "1"), ("a", "2")])
    cur = pairs(spark, [("a", "9"), ("a", "8"), ("a", "7")])
    got = sorted(tuple(r) for r in sn.accumulate(old, cur).collect())
    assert got == sorted([("a", "1")] * 3 + [("a", "2")] * 3)


def test_audit_of_ids_that_repeat_on_every_date(spark, tmp_path):
    days = [f"daily/2024-01-{d:02d}" for d in range(1, 13)]
    rows = [(f"/w/{layer}/00/part-0.gz", f"{i},{v}") for layer in ["snowball/2023-12-25", *days]
            for i, v in [("twin", k) for k in range(50)] + [(layer, 1)]]
    spark.createDataFrame(rows, "file_path string, line string").write.parquet(f"{tmp_path}/snapshot_lines.parquet")
    found = plan_snapshots.audit_all_dates(spark, str(tmp_path)).orderBy("snapshot_date").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 0, 0, 0, 1, 0, 0)] * 12  # the twins alone have 50^13 rows in the end


def test_rows_are_repeated_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(sn, "COPIES_AT_A_TIME", 3)
    counted = spark.createDataFrame([("a", 7.0), ("b", 1.0), ("c", 3.0)], "id string, copies double")
    assert sorted(r.id for r in sn.repeat_rows(counted).collect()) == list("aaaaaaabccc")


def test_line_parsing_and_rejects(spark):
    lines = spark.createDataFrame(
        [("/w/acct_attr/daily/2024-01-01/00/part-0.gz", x) for x in ["a,b,c", "a,,c", ",v", "a", "a,", "", " s,t"]],
        "file_path string, line string")
    good = sorted((r.id, r.value) for r in sn.read_snapshot(lines).collect())
    assert good == [("", "v"), (" s", "t"), ("a", ""), ("a", "b")]
    assert sorted(r.line for r in sn.snapshot_line_rejects(lines).collect()) == ["", "a", "a,"]
    with pytest.raises(Exception):
        sn.read_snapshot(lines, strict=True).collect()


def test_as_of_is_strictly_before(spark):
    dates = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 8, 15, 29)], "snapshot_date date")
    targets = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 2, 8, 9, 20, 31)], "target_date date")
    got = {r.target_date.day: (r.as_of_date.day if r.as_of_date else None)
           for r in sn.snapshot_as_of(dates, targets).collect()}
    assert got == {1: None, 2: 1, 8: 1, 9: 8, 20: 15, 31: 29}


def test_backfill_equals_repeated_merge(spark, data_root):
    base = f"{data_root}/odd"
    lines = plan_snapshots._lines(spark, base)
    snap = sn.read_snapshot(lines)
    start = plan_snapshots.start_date(spark, lines)
    got = sorted((r.snapshot_date, r.id, r.value) for r in sn.backfill(snap, "snowball", start).collect())
    dates = sorted(r.snapshot_date for r in sn.snapshot_dates(lines, "daily").collect())
    cumulative = sn.snapshot_on(lines, "snowball", start)
    want = []
    for d in dates:
        cumulative = sn.accumulate(cumulative, sn.snapshot_on(lines, "daily", d), "old")
        rows = cumulative.collect()
        want += [(d, r.id, r.value) for r in rows]
        cumulative = spark.createDataFrame(rows, "id string, value string")
    assert got == sorted(want)


def test_rows_repeat_as_often_as_told_without_holding_their_copies(spark):
    counted = spark.createDataFrame([("none", 0.0), ("once", 1.0), ("often", 200_001.0)], "id string, copies double")
    assert {r.id: r["count"] for r in sn.repeat_rows(counted).groupBy("id").count().collect()} == {"once": 1, "often": 200_001}
    endless = spark.createDataFrame([("endless", 4e16)], "id string, copies double")
    assert [r.id for r in sn.repeat_rows(endless).limit(100_000).collect()] == ["endless"] * 100_000


def test_write_snapshot_gzip_and_refuse_existing(spark, scratch):
    rows = pairs(spark, [("acc_2", "x"), ("acc_10", "y")])
    folder = sn.folder_for(scratch, dt.date(2024, 1, 1))
    write_lines(spark, sn.lines_of(sn.sort_snapshot(rows)), folder)
    files = [f for f in os.listdir(folder) if f.endswith(".gz")]
    text = b"".join(gzip.open(os.path.join(folder, f)).read() for f in sorted(files)).decode()
    assert text.split() == ["acc_10,y", "acc_2,x"]
    assert sorted(r.line for r in read_lines(spark, folder).collect()) == ["acc_10,y", "acc_2,x"]
    with pytest.raises(FileExistsError):
        write_lines(spark, sn.lines_of(rows), folder)


def test_store_jobs(spark):
    cells = spark.createDataFrame(
        [("a", "counter", "total", 1, "5"), ("a", "counter", "total", 2, "5"), ("c", "counter", "total", 1, "n/a"),
         ("r1", "f", "q1", 1, "old"), ("r1", "f", "q1", 3, "new"), ("r1", "f", "q2", 1, "")], STORE_CELLS)
    ts = dt.datetime(2024, 3, 4)
    muts = spark.createDataFrame(
        [(1, "a", "counter", "total", "increment", "2", ts), (2, "a", "counter", "total", " INCREMENT", "-1", ts),
         (3, "b", "counter", "total", "increment", "3", ts), (4, "b", "counter", "total", "increment", "x", ts),
         (5, "r1", "f", "q1", "put", "p1", ts), (6, "r1", "f", "q1", "put", None, ts),
         (7, "r1", "f", "q2", "delete", None, ts), (8, "r1", "f", "q2", "increment", "4", ts),
         (9, "c", "counter", "total", "increment", "1", ts), (10, "r1", "f", "q3", "truncate", "z", ts)],
        STORE_MUTATIONS)
    assert {r.key: r.total for r in st.increment_counters(cells, muts).collect()} == {"a": 6, "b": 3, "c": 1}
    applied = {(r.row_key, r.qualifier): r.value for r in st.apply_store_mutations(cells, muts).collect()}
    assert applied == {("a", "total"): "6", ("b", "total"): "3", ("c", "total"): "1",
                       ("r1", "q1"): "p1", ("r1", "q2"): "4"}
    upserted = {(r.row_key, r.qualifier): r.value for r in st.upsert_rows(cells, muts).collect()}
    assert upserted[("r1", "q1")] == "p1" and upserted[("r1", "q2")] == ""
    left = st.delete_by_keys(cells, muts)
    assert left.where(F.col("qualifier") == "q2").count() == 0 and left.count() == 5
    rows = {(r.row_key, r.family): r.cells for r in st.cells_to_rows(cells).collect()}
    assert rows[("r1", "f")] == {"q1": "new", "q2": ""}
    typed = {(r.row_key, r.version): r.value_long for r in st.rows_to_cells(cells).collect()}
    assert typed[("a", 1)] == 5 and typed[("c", 1)] == 0 and typed[("r1", 1)] is None
    assert st.rows_to_cells(cells).count() == 6


def test_delivery_fixture(spark):
    t0 = dt.datetime(2024, 3, 4, 0, 0, 0)
    probe = spark.createDataFrame(
        [(None, "7:1", "delivery_probe", 0, 0, t0), (None, "7:1", "delivery_probe", 0, 1, t0),
         (None, "8:1:x", "delivery_probe", 0, 2, t0), (None, "7:1", "delivery_probe", 0, 3, t0 + dt.timedelta(seconds=2)),
         (None, "9", "delivery_probe", 0, 4, t0 + dt.timedelta(seconds=3)),
         (None, "5::", "delivery_probe", 0, 5, t0 + dt.timedelta(seconds=3))], PROBE_MESSAGES)
    batched = dl.with_batch(probe, 2)
    b0 = 1709510400 // 2
    got = sorted((r.row_key, r.value, r.batch_id - b0) for r in dl.delivery_rows(batched).collect())
    assert got == [(f"1:7:{b0}", "batch :1", 0), (f"1:7:{b0 + 1}", "batch :1", 1), (f"1:8:{b0}", "batch :1", 0)]
    assert sorted(r.msg_value for r in dl.delivery_rejects(batched).collect()) == ["5::", "9"]
    assert {r.batch_id - b0: r.n for r in dl.batch_message_count(batched).collect()} == {0: 3, 1: 3}


def test_word_count_rules(spark):
    docs = spark.createDataFrame([("a a a b",), ("c d e d",), ("   ",), ("",), (None,), (" x  y ",), ("t\tu\nv",)],
                                 "text string")
    got = {r.word: r.n for r in counts.word_count(docs).collect()}
    assert got == {"a": 3, "b": 1, "c": 1, "d": 2, "e": 1, "": 3, "x": 1, "y": 1, "t\tu\nv": 1}


def test_minus_is_anti_join_keeping_left_duplicates(spark):
    left = pairs(spark, [("a", "1"), ("a", "2"), ("b", "1"), ("b", "2"), ("c", "1")])
    right = pairs(spark, [("b", "9")])
    row = audits.diff_keys(left, right).first()
    assert (row.left_only, row.right_only) == (3, 0)


def test_folder_pattern(spark):
    assert sn.folder_for("/base", dt.date(2024, 1, 5)) == "/base/2024-01-05/00"
    assert sn.folder_for("/base", "2024-01-05", "%Y/%m/%d") == "/base/2024/01/05/00"


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 16])
def test_apply_mutations_block_sizes_agree(spark, block):
    ts = dt.datetime(2024, 3, 4)
    rows = []
    for seq in range(1, 40):
        op = "put" if seq in (7, 23) else ("delete" if seq == 31 else "increment")
        rows.append((seq, "hot", "counter", "total", op, str(seq) if op != "delete" else None, ts))
    muts = spark.createDataFrame(rows, STORE_MUTATIONS)
    cells = spark.createDataFrame([("hot", "counter", "total", 1, "100")], STORE_CELLS)
    got = {(r.row_key, r.qualifier): r.value for r in st.apply_store_mutations(cells, muts, block).collect()}
    assert got == {("hot", "total"): str(sum(range(32, 40)))}


def test_written_lines_round_trip_with_empty_values(spark, scratch):
    rows = pairs(spark, [("a", ""), ("b", "x"), ("", "v"), ("c", "p|q")])
    folder = sn.folder_for(scratch, dt.date(2024, 1, 1))
    write_lines(spark, sn.lines_of(rows), folder)
    assert sorted(tuple(r) for r in sn.rows_of(read_lines(spark, folder)).collect()) == sorted(tuple(r) for r in rows.collect())
