"""Streaming jobs stopped and restarted from their checkpoints equal their batch twins."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerline.plans import accounts as A
from ledgerline.plans import messages as M
from ledgerline.sources.tables import read_table
from ledgerline.streaming import jobs as J
from ledgerline.streaming.matching import SETTLED_DDL, settle_buckets
from ledgerline.streaming.runner import read_epochs

STATIC = ["store_cells", "store_mutations", "probe_messages", "raw_messages"]


def split_folder(src: str, table: str, order: str, parts: int) -> tuple[str, list[str]]:
    """A new folder with the static tables copied and ``table`` split into ``parts`` files
    in ``order``; returns the folder and the split files (not yet placed)."""
    folder = tempfile.mkdtemp(prefix="stream-input-")
    for name in STATIC:
        if name != table:
            shutil.copyfile(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")
    t = pq.read_table(f"{src}/{table}.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[(order, "ascending")]))
    staging = tempfile.mkdtemp(prefix="stream-staging-")
    files = []
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        path = f"{staging}/{table}-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), path)
        files.append(path)
    return folder, files


def place(folder: str, files: list[str]) -> None:
    for f in files:
        shutil.copyfile(f, os.path.join(folder, os.path.basename(f)))


def same_rows(a, b):
    a = a.select(*b.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_pending_equals_batch(spark, sf001):
    folder, files = split_folder(sf001, "raw_messages", "arrival_ts", 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    place(folder, files[:2])
    J.stream_signup_login(spark, folder, out_dir=out, max_files_per_trigger=1)
    place(folder, files[2:])
    J.stream_signup_login(spark, folder, out_dir=out, max_files_per_trigger=1)
    same_rows(J.stream_pending_signups(spark, out), A.pending_signups_after(spark, sf001))


def test_stream_stores_settled_matches(spark, sf001):
    """Matches older than the lateness allowance are stored by the stream, not found when it is read."""
    folder, files = split_folder(sf001, "raw_messages", "arrival_ts", 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    place(folder, files)
    J.stream_signup_login(spark, folder, out_dir=out, max_files_per_trigger=1)
    stored = read_epochs(spark, f"{out}/settled", SETTLED_DDL).where("what = 'match'")
    want = A.signup_login_matches(spark, sf001)
    old = f"bucket_s < {want.agg({'bucket_s': 'min'}).first()[0] + 2 * 86_400}"  # of a week
    assert stored.where(old).count() > 0
    same_rows(stored.where(old).select(want.columns), want.where(old))


def test_buckets_settle_in_time_order():
    signup, login = [(b, "signup", b, "") for b in (10, 26)], [(b, "login", b, "") for b in (14, 24)]
    assert settle_buckets([login[1], *login[:1], signup[0]], None) == ([(14, 10, 14)], None)
    assert settle_buckets([signup[1], login[1]], (3, None)) == ([(24, 3, 24)], (26, 26))
    assert settle_buckets([(8, "login", 9, ""), (8, "signup", 8, "")], (3, 2)) == ([(8, 8, 9)], (3, 2))


def test_two_clusters_give_one_stream(spark, sf001):
    """Each cluster's folder gets files at its own pace; a restart goes on with both."""
    raw = read_table(spark, sf001, "raw_messages")
    inputs = {c: tempfile.mkdtemp(prefix="stream-input-") for c in ("a", "b")}
    out = tempfile.mkdtemp(prefix="stream-out-")
    early = "kafka_offset % 3 = 0"
    raw.where(f"cluster = 'a' and {early}").write.mode("append").parquet(inputs["a"])
    assert J.stream_union_sources(spark, "", out, inputs).where("source = 'b'").count() == 0
    raw.where(f"cluster = 'a' and not {early}").write.mode("append").parquet(inputs["a"])
    raw.where("cluster = 'b'").write.mode("append").parquet(inputs["b"])
    same_rows(J.stream_union_sources(spark, "", out, inputs), M.union_sources(spark, sf001))


@pytest.mark.parametrize("stream_job,batch_job", [(J.read_messages, None), (J.stream_signup_login, A.signup_login_matches)],
                         ids=["read_messages", "stream_signup_login"])
def test_table_in_a_folder_of_part_files(spark, sf001, stream_job, batch_job):
    folder = tempfile.mkdtemp(prefix="stream-input-")
    shutil.copyfile(f"{sf001}/store_cells.parquet", f"{folder}/store_cells.parquet")
    read_table(spark, sf001, "raw_messages").repartition(3).write.parquet(f"{folder}/raw_messages.parquet")
    expected = batch_job(spark, sf001) if batch_job else read_table(spark, sf001, "raw_messages")
    assert expected.count() > 0
    same_rows(stream_job(spark, folder), expected)
