"""Outputs of many micro-batches: few folders to read, nothing lost or repeated."""

from __future__ import annotations

import os

from ledgerline.streaming.runner import current_folders, newest_per_key, read_epochs, write_epoch


def micro_batch(spark, i):
    return spark.createDataFrame([(i % 7, i), (100 + i, i)], "k long, v long").coalesce(1)


def test_folders_stay_few(spark, scratch):
    most = 0
    for i in range(111):
        write_epoch(micro_batch(spark, i), f"{scratch}/all", i)
        most = max(most, len(current_folders(spark, f"{scratch}/all")))
    assert most <= 19
    assert current_folders(spark, f"{scratch}/all") == [(0, 99), (100, 109), (110, 110)]
    rows = read_epochs(spark, f"{scratch}/all", "k long, v long").collect()
    assert sorted(map(tuple, rows)) == sorted((k, i, i) for i in range(111) for k in (i % 7, 100 + i))


def test_keyed_outputs_keep_the_newest_row(spark, scratch):
    for i in [*range(21), 20]:  # the last micro-batch is replayed
        write_epoch(micro_batch(spark, i), scratch, i, ["k"])
    rows = read_epochs(spark, scratch, "k long, v long")
    assert rows.count() == 2 * (7 + 10) + 2
    want = {i % 7: i for i in range(21)} | {100 + i: i for i in range(21)}
    assert {r.k: r.v for r in newest_per_key(rows, ["k"], ["v"]).collect()} == want


def test_a_stop_while_merging_loses_nothing(spark, scratch):
    for i in range(12):
        write_epoch(micro_batch(spark, i), scratch, i)
    os.remove(f"{scratch}/0-9/_SUCCESS")  # as a stop before the end would leave it
    assert len(current_folders(spark, scratch)) == 12
    assert read_epochs(spark, scratch, "k long, v long").count() == 24
    write_epoch(micro_batch(spark, 10), scratch, 10)  # the micro-batch runs again and merges anew
    assert current_folders(spark, scratch) == [(0, 9), (10, 10), (11, 11)]
    assert read_epochs(spark, scratch, "k long, v long").count() == 24
