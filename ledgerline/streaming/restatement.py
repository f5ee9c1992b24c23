"""Login-age means restated after an outage: what was published, and what it is with the held-back messages."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest
from ..operators import login_age as la
from ..session import list_names, new_run_dir
from ..sources.tables import read_table, stream_table
from .jobs import REJECTS_DDL, TOTALS_DDL
from .runner import read_epochs, run_until_caught_up, write_epoch, written_once


def totals_writer(stream: DataFrame, out: str, interval_s: int, strict: bool):
    """Login-age totals of each micro-batch; bad envelopes of logins go to ``rejects``, or fail a strict run."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rejects = ingest.envelope_rejects(ingest.filter_events(batch))
            bad = rejects.first() if strict else None
            if bad:
                raise ValueError(f"bad envelope ({bad.reason}) at {bad.cluster}/{bad.topic}/{bad.kafka_partition}/{bad.kafka_offset}")
            write_epoch(rejects, f"{out}/rejects", batch_id)
            write_epoch(la.login_age_totals(batch, interval_s), f"{out}/totals", batch_id)
        finally:
            batch.unpersist()
    return stream.writeStream.foreachBatch(sink)


def rejected(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined logins of both inputs."""
    return (read_epochs(spark, f"{out}/raw_messages/rejects", REJECTS_DDL)
            .unionByName(read_epochs(spark, f"{out}/backlog_messages/rejects", REJECTS_DDL)).drop("epoch"))


def restate_login_age(spark: SparkSession, base_dir: str, out_dir: str | None = None, interval_s: int = 2,
                      period_s: int = 120, strict: bool = False) -> DataFrame:
    """Buckets whose trailing mean changes once the backlog counts, with the old and the new values.

    Topic and backlog are read as two streams, each with its own progress in ``out_dir``, so a later run
    there reads only what is new in either and counts nothing twice.  Both go on from the totals in the
    store.  Each run writes its rows and the corrected store cells to a new folder under ``restated``.
    """
    out = out_dir or new_run_dir(spark, "restate_login_age")
    for name in ("raw_messages", "backlog_messages"):
        writer = totals_writer(stream_table(spark, base_dir, name), f"{out}/{name}", interval_s, strict)
        run_until_caught_up(writer, f"{out}/{name}/checkpoint")
    topic, backlog = (read_epochs(spark, f"{out}/{name}/totals", TOTALS_DDL) for name in ("raw_messages", "backlog_messages"))
    stored = written_once(la.stored_totals(read_table(spark, base_dir, "store_cells")), f"{out}/stored")
    run = f"{out}/restated/{1 + max(map(int, list_names(spark, f'{out}/restated')), default=0)}"
    la.restated_means(topic, backlog, stored, period_s).write.mode("errorifexists").parquet(f"{run}/means")
    means = spark.read.parquet(f"{run}/means")
    la.monitor_cells(means, int(time.time() * 1000)).write.mode("errorifexists").parquet(f"{run}/store_cells")
    return means.select("bucket_s", "old_num", "old_avg", "trailing_time", "trailing_num", "avg_time")
