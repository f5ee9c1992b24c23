"""The sorted store: runs touch only the files of their keys, and logs are applied once.  All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import store as st
from ledgerline.plans import store as jobs
from ledgerline.sources import sorted_store as ss
from ledgerline.sources.tables import STORE_CELLS, STORE_MUTATIONS


def cells_of(frame):
    return {(r.row_key, r.family, r.qualifier): r.value for r in frame.collect()}


def log_of(spark, rows):
    return spark.createDataFrame([(seq, key, "f", "q", op, value, None) for seq, key, op, value in rows], STORE_MUTATIONS)


@pytest.fixture()
def store(spark, scratch):
    """A store of 1,000 rows in ten files."""
    cells = spark.range(1000).select(F.format_string("%04d", "id").alias("row_key"), F.lit("f").alias("family"),
                                     F.lit("q").alias("qualifier"), F.lit(1).cast("bigint").alias("version"), F.lit("0").alias("value"))
    ss.create_store(cells, log_of(spark, []), f"{scratch}/s0", st.upsert_rows, files=10)
    return f"{scratch}/s0"


def test_an_update_rewrites_only_the_files_of_its_keys(spark, store, scratch):
    before = {r.file for r in ss.catalog(spark, store).collect()}
    log = log_of(spark, [(1, "0005", "put", "a"), (2, "0005", "put", "b"), (3, "0006x", "put", "new")])
    ss.update_store(store, log, f"{scratch}/s1", st.upsert_rows)
    after = {r.file for r in ss.catalog(spark, f"{scratch}/s1").collect()}
    assert len(before) == 10 and len(before - after) == 1
    want = cells_of(ss.read_store(spark, store)) | {("0005", "f", "q"): "b", ("0006x", "f", "q"): "new"}
    assert cells_of(ss.read_store(spark, f"{scratch}/s1")) == want and len(want) == 1001
    # keys before the first and behind the last file, and the same log once more
    more = log.unionByName(log_of(spark, [(4, "", "put", "first"), (5, "\U0001F600", "put", "last"), (6, "é", "put", "late")]))
    ss.update_store(f"{scratch}/s1", more, f"{scratch}/s2", st.upsert_rows)
    want |= {("", "f", "q"): "first", ("\U0001F600", "f", "q"): "last", ("é", "f", "q"): "late"}
    assert cells_of(ss.read_store(spark, f"{scratch}/s2")) == want
    ss.update_store(f"{scratch}/s2", more, f"{scratch}/s3", st.upsert_rows)
    assert cells_of(ss.read_store(spark, f"{scratch}/s3")) == want
    assert ss.catalog(spark, f"{scratch}/s3").agg(F.sum("n")).first()[0] == len(want)


def test_new_files_do_not_reach_over_untouched_ones(spark, store, scratch):
    want = cells_of(ss.read_store(spark, store))
    for run, keys in enumerate([["0001", "0999"], ["0998", "0500", "0002"], ["0997", "0997a"]], 1):
        log = log_of(spark, [(run * 10 + i, key, "put", f"{run}") for i, key in enumerate(keys)])
        ss.update_store(f"{scratch}/s{run - 1}", log, f"{scratch}/s{run}", st.upsert_rows, files=1)
        want |= {(key, "f", "q"): f"{run}" for key in keys}
        store = ss.read_store(spark, f"{scratch}/s{run}")
        assert cells_of(store) == want and store.count() == len(want)
        spans = sorted((r["first"].row_key, r.last_key) for r in ss.catalog(spark, f"{scratch}/s{run}").collect())
        assert all(last < first for (_, last), (first, _) in zip(spans, spans[1:]))


def test_a_narrow_range_opens_few_files(spark, store):
    part = ss.read_store(spark, store, "0100", "0120")
    assert len(part.inputFiles()) <= 2
    assert sorted(r.row_key for r in part.collect()) == [f"{i:04d}" for i in range(100, 120)]
    assert ss.read_store(spark, store, "2", "3").count() == 0
    assert ss.read_store(spark, store).count() == ss.read_store(spark, store, "", None).count() == 1000


def test_a_row_of_many_columns_may_lie_in_several_files(spark, scratch):
    cells = spark.range(400).select(F.lit("k").alias("row_key"), F.lit("f").alias("family"), F.format_string("%03d", "id").alias("qualifier"),
                                    F.lit(1).cast("bigint").alias("version"), F.lit("0").alias("value"))
    ss.create_store(cells, log_of(spark, []), f"{scratch}/wide", st.upsert_rows, files=4)
    assert ss.catalog(spark, f"{scratch}/wide").count() == 4
    assert ss.read_store(spark, f"{scratch}/wide", "k", "l").count() == 400
    log = spark.createDataFrame([(1, "k", "f", "399", "put", "x", None)], STORE_MUTATIONS)
    ss.update_store(f"{scratch}/wide", log, f"{scratch}/wide1", st.upsert_rows)
    assert cells_of(ss.read_store(spark, f"{scratch}/wide1"))["k", "f", "399"] == "x"
    assert ss.read_store(spark, f"{scratch}/wide1").count() == 400


def tables(spark, folder, cells, log):
    spark.createDataFrame(cells, STORE_CELLS).write.parquet(f"{folder}/store_cells.parquet")
    spark.createDataFrame(log, STORE_MUTATIONS).write.parquet(f"{folder}/store_mutations.parquet")


def test_increments_count_once_over_several_runs(spark, scratch):
    stored = [("a", "counter", "total", 1, "5"), ("c", "counter", "total", 1, "n/a"), ("a", "other", "total", 1, "9")]
    log = [(1, "a", "counter", "total", "increment", "2", None), (2, "b", "counter", "total", " INCREMENT", "3", None),
           (3, "a", "counter", "total", "put", "100", None), (4, "a", "counter", "total", "increment", "x", None)]
    tables(spark, f"{scratch}/day1", stored, log)
    tables(spark, f"{scratch}/day2", stored, log + [(5, "a", "counter", "total", "increment", "-1", None)])
    run = lambda day, out, previous=None: {tuple(r) for r in jobs.increment_counters(spark, f"{scratch}/{day}", f"{scratch}/{out}", previous and f"{scratch}/{previous}").collect()}
    assert run("day1", "r1") == {("a", 7), ("b", 3), ("c", 0)}
    assert run("day1", "r2", "r1") == {("a", 7), ("b", 3), ("c", 0)}
    assert run("day2", "r3", "r2") == {("a", 6), ("b", 3), ("c", 0)} == run("day2", "all")


def test_an_empty_store_takes_its_first_rows(spark, scratch):
    tables(spark, f"{scratch}/t", [], [])
    tables(spark, f"{scratch}/u", [], [(1, "a", "f", "q", "put", "1", None)])
    assert jobs.upsert_rows(spark, f"{scratch}/t", f"{scratch}/e0").count() == 0
    assert cells_of(jobs.upsert_rows(spark, f"{scratch}/u", f"{scratch}/e1", f"{scratch}/e0")) == {("a", "f", "q"): "1"}


def test_the_scan_of_a_sorted_store_equals_that_of_the_table(spark, sf001, scratch):
    ss.create_store(spark.read.parquet(f"{sf001}/store_cells.parquet"), log_of(spark, []), f"{scratch}/s", st.upsert_rows, files=20)
    want = {tuple(r) for r in jobs.scan_key_range(spark, sf001).collect()}
    assert {tuple(r) for r in jobs.scan_key_range(spark, sf001, store=f"{scratch}/s").collect()} == want and want
