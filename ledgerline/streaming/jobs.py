"""Structured Streaming jobs over the topic streams.

Each job has three parts:

* ``<name>_writer(stream, out)`` - the streaming plan and sink, ready to ``start()`` with
  any trigger and a checkpoint location (long-running deployment);
* ``<job>(spark, base_dir)``    - a finite run: stream the table's folder to the end with
  an ``availableNow`` trigger from a checkpoint, then return the result.  Running it again
  with the same ``out_dir`` after new files arrive resumes from the checkpoint.

Stateless jobs append per micro-batch; aggregating jobs keep their state in Spark's
checkpointed state store and emit updated rows (``update`` mode), which the sink stores
per micro-batch and the result reads as "newest epoch per key".  Watermarks bound that
state with a lateness allowance longer than any lateness in the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts as ac
from ..operators import delivery as dl
from ..operators import ingest
from ..operators import login_age as la
from ..operators import store as st
from ..session import new_run_dir
from ..sources.messages import stream_source, union_sources
from ..sources.tables import read_table, stream_table
from . import matching
from .runner import newest_per_key, read_epochs, run_until_caught_up, state_store, write_epoch, written_once

LATENESS = "24 hours"


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or new_run_dir(spark, job)


# ---------------------------------------------------------------- read_messages / tap_stream

RAW_DDL = ("msg_key string, msg_value string, topic string, kafka_partition int, kafka_offset bigint, "
           "arrival_ts timestamp, cluster string")


def read_messages(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Copy the topic stream, unchanged, into a Parquet table with exactly-once file commits."""
    out = _out(spark, "read_messages", out_dir)
    stream = stream_table(spark, base_dir, "raw_messages", max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("path", f"{out}/data").outputMode("append")
    run_until_caught_up(writer, f"{out}/checkpoint")
    return spark.read.schema(RAW_DDL).parquet(f"{out}/data")


UNITED_DDL = "source string, " + RAW_DDL.removesuffix(", cluster string")


def unite_streams(sources: dict[str, DataFrame], out: str) -> DataFrame:
    """Copy the same topic of several clusters into one table, each record tagged with its source.

    Each source keeps its own offsets in the checkpoint, so after a stop each goes on where it was.
    """
    spark = next(iter(sources.values())).sparkSession
    writer = union_sources(sources).writeStream.format("parquet").option("path", f"{out}/data").outputMode("append")
    run_until_caught_up(writer, f"{out}/checkpoint")
    return spark.read.schema(UNITED_DDL).parquet(f"{out}/data")


def stream_union_sources(spark: SparkSession, base_dir: str, out_dir: str | None = None, addresses: dict[str, str] | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The event topic of all source clusters as one table, kept up to date.

    ``addresses`` tells where each cluster's topic is (see :func:`~ledgerline.sources.messages.stream_source`);
    without it, the topics of clusters a and b are read from the table raw_messages.
    """
    out = _out(spark, "stream_union_sources", out_dir)
    if addresses:
        return unite_streams({c: stream_source(spark, place, c) for c, place in addresses.items()}, out)
    return unite_streams({c: stream_table(spark, base_dir, "raw_messages", max_files_per_trigger).where(F.col("cluster") == c)
                          for c in ("a", "b")}, out)


def tap_writer(stream: DataFrame, out: str, echo: bool = False):
    """Every record of every micro-batch: printed to the executors' logs (``echo``) and kept per micro-batch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        records = batch.select("msg_key", "msg_value")
        if echo:
            records.foreach(print)
        write_epoch(records, f"{out}/tap", batch_id)
    return stream.writeStream.foreachBatch(sink)


def tap_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, echo: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Echo every record of the topic stream; returns the records as kept by the sink."""
    out = _out(spark, "tap_stream", out_dir)
    stream = stream_table(spark, base_dir, "raw_messages", max_files_per_trigger)
    run_until_caught_up(tap_writer(stream, out, echo), f"{out}/checkpoint")
    return read_epochs(spark, f"{out}/tap", "msg_key string, msg_value string").drop("epoch")


# ---------------------------------------------------------------- typed-event ingest

EVENTS_DDL = ("kind string, message_id string, message_name string, published_s bigint, payload_json string, "
              "payload_text string, account_id decimal(20,0), cluster string, topic string, "
              "kafka_partition int, kafka_offset bigint, arrival_ts timestamp")
REJECTS_DDL = ("cluster string, topic string, kafka_partition int, kafka_offset bigint, msg_value string, "
               "reason string, n_fields int")


def event_ingest_writer(stream: DataFrame, out: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        events, rejects = ingest.ingest_typed_events(batch)
        write_epoch(events, f"{out}/events", batch_id)
        write_epoch(rejects, f"{out}/rejects", batch_id)
        batch.unpersist()
    return stream.writeStream.foreachBatch(sink)


def stream_event_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed events of all kinds, ingested continuously; rejects go to their own folder."""
    out = _out(spark, "stream_event_ingest", out_dir)
    stream = stream_table(spark, base_dir, "raw_messages", max_files_per_trigger)
    run_until_caught_up(event_ingest_writer(stream, out), f"{out}/checkpoint")
    return read_epochs(spark, f"{out}/events", EVENTS_DDL).drop("epoch")


def stream_event_rejects(spark: SparkSession, out: str) -> DataFrame:
    return read_epochs(spark, f"{out}/rejects", REJECTS_DDL).drop("epoch")


# ---------------------------------------------------------------- windowed counts

def _window_bucket(interval_s: int):
    return F.window("published_ts", f"{interval_s} seconds")


def message_name_counts_writer(stream: DataFrame, out: str, interval_s: int = 2):
    env = ingest.with_event_time(ingest.parse_envelopes(stream))
    counts = (env.where(F.col("published_ts").isNotNull())
              .withWatermark("published_ts", LATENESS)
              .groupBy(_window_bucket(interval_s).alias("w"), "message_name")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.unix_seconds(F.col("w.start")).alias("bucket_s"), "message_name", "n"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_epoch(batch, f"{out}/counts", batch_id, ["bucket_s", "message_name"])
    return counts.writeStream.outputMode("update").foreachBatch(sink)


def stream_message_name_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages per name and 2 s bucket, kept up to date as the stream advances."""
    out = _out(spark, "stream_message_name_counts", out_dir)
    stream = stream_table(spark, base_dir, "raw_messages", max_files_per_trigger)
    run_until_caught_up(message_name_counts_writer(stream, out), f"{out}/checkpoint")
    rows = read_epochs(spark, f"{out}/counts", "bucket_s bigint, message_name string, n bigint")
    return newest_per_key(rows, ["bucket_s", "message_name"], ["n"])


def _login_totals_stream(stream: DataFrame, interval_s: int) -> DataFrame:
    ages = la.login_age_full(stream, interval_s)
    return (ages.where(F.col("published_ts").isNotNull())
            .withWatermark("published_ts", LATENESS)
            .groupBy(_window_bucket(interval_s).alias("w"))
            .agg(F.coalesce(F.sum("age_s"), F.lit(0)).cast("bigint").alias("all_time"),
                 F.count("age_s").alias("all_num")))


def tumbling_totals_writer(stream: DataFrame, out: str, interval_s: int = 2):
    totals = _login_totals_stream(stream, interval_s).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "all_time", "all_num")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_epoch(batch, f"{out}/totals", batch_id, ["window_start"])
    return totals.writeStream.outputMode("update").foreachBatch(sink)


def stream_tumbling_totals(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Login-age sum and count per 2 s tumbling window of publish time."""
    out = _out(spark, "stream_tumbling_totals", out_dir)
    stream = stream_table(spark, base_dir, "raw_messages", max_files_per_trigger)
    run_until_caught_up(tumbling_totals_writer(stream, out), f"{out}/checkpoint")
    rows = read_epochs(spark, f"{out}/totals",
                       "window_start timestamp, window_end timestamp, all_time bigint, all_num bigint")
    return newest_per_key(rows, ["window_start"], ["window_end", "all_time", "all_num"])


# ---------------------------------------------------------------- trailing login age

TOTALS_DDL = "bucket_s bigint, all_time bigint, all_num bigint"
MEANS_DDL = ("bucket_s bigint, all_time bigint, all_num bigint, trailing_time bigint, trailing_num bigint, "
             "avg_time double")


def trailing_login_age_writer(stream: DataFrame, stored: DataFrame, out: str, interval_s: int = 2,
                              period_s: int = 120):
    """Bucket totals kept in the state store; each micro-batch stores the updated totals and
    recomputes the means of the buckets they can affect.

    Time is cut into stretches of ``period_s``: an updated bucket affects its own stretch and the next one,
    and their means need one more stretch before.  Each micro-batch reads back only the stored totals of
    the time around its own updates, which file statistics find, so its work follows these updates, not
    the stream's history.
    """
    totals = _login_totals_stream(stream, interval_s).select(
        F.unix_seconds(F.col("w.start")).alias("bucket_s"), "all_time", "all_num")
    spark = stream.sparkSession
    stretch = F.floor(F.col("bucket_s") / period_s).cast("bigint")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _store_and_recompute(batch, batch_id)
        finally:
            batch.unpersist()

    def _store_and_recompute(batch: DataFrame, batch_id: int) -> None:
        write_epoch(batch, f"{out}/totals", batch_id, ["bucket_s"])
        updated = batch.select(stretch.alias("s")).distinct()
        affected = updated.select(F.explode(F.array("s", F.col("s") + 1)).alias("s")).distinct()
        needed = updated.select(F.explode(F.array(F.col("s") - 1, "s", F.col("s") + 1)).alias("s")).distinct()
        first, last = batch.agg(F.min("bucket_s"), F.max("bucket_s")).first()
        if first is None:
            return
        around = F.col("bucket_s").between(first - 2 * period_s, last + 2 * period_s)

        def within(rows: DataFrame, stretches: DataFrame) -> DataFrame:
            return rows.withColumn("s", stretch).join(stretches, "s", "left_semi").drop("s")

        rows = read_epochs(spark, f"{out}/totals", TOTALS_DDL).where(around)
        fresh = newest_per_key(within(rows, needed), ["bucket_s"], ["all_time", "all_num"])
        means = la.monitor_from_totals(fresh, within(stored.where(around), needed), period_s)
        write_epoch(within(means, affected), f"{out}/means", batch_id, ["bucket_s"])
    return totals.writeStream.outputMode("update").foreachBatch(sink)


def stream_trailing_login_age(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None, interval_s: int = 2,
                              period_s: int = 120) -> DataFrame:
    """Bucket totals and trailing means kept up to date per micro-batch, from stored history."""
    out = _out(spark, "stream_trailing_login_age", out_dir)
    stream = stream_table(spark, base_dir, "raw_messages", max_files_per_trigger)
    stored = written_once(la.stored_totals(read_table(spark, base_dir, "store_cells")), f"{out}/stored")
    run_until_caught_up(trailing_login_age_writer(stream, stored, out, interval_s, period_s),
                        f"{out}/checkpoint")
    rows = read_epochs(spark, f"{out}/means", MEANS_DDL)
    return newest_per_key(rows, ["bucket_s"],
                          ["all_time", "all_num", "trailing_time", "trailing_num", "avg_time"])


# ---------------------------------------------------------------- counters

def counters_writer(stream: DataFrame, out: str, family: str = "counter", qualifier: str = "total"):
    incs = (st.integer_increments(stream.where((F.col("family") == family) & (F.col("qualifier") == qualifier)))
            .groupBy(F.col("row_key").alias("key"))
            .agg(F.sum(F.col("value").try_cast("bigint").cast("decimal(38,0)")).alias("d")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_epoch(batch, f"{out}/sums", batch_id, ["key"])
    return incs.writeStream.outputMode("update").foreachBatch(sink)


def stream_increment_counters(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Counter totals: stored totals plus the running sums of the increment stream."""
    out = _out(spark, "stream_increment_counters", out_dir)
    stream = stream_table(spark, base_dir, "store_mutations", max_files_per_trigger)
    run_until_caught_up(counters_writer(stream, out), f"{out}/checkpoint")
    sums = newest_per_key(read_epochs(spark, f"{out}/sums", "key string, d decimal(38,0)"), ["key"], ["d"])
    stored = st.stored_counters(read_table(spark, base_dir, "store_cells"))
    return (stored.select("key", F.col("total").cast("decimal(38,0)").alias("d")).unionByName(sums)
            .groupBy("key").agg(F.sum("d").cast("bigint").alias("total")))


# ---------------------------------------------------------------- delivery log

def delivery_writer(stream: DataFrame, out: str, interval_s: int = 2, channel: str = "direct"):
    batched = dl.with_batch(stream, interval_s)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_epoch(dl.delivery_rows(batch, channel), f"{out}/delivery", batch_id)
        write_epoch(dl.batch_message_count(batch), f"{out}/counts", batch_id)
        write_epoch(dl.delivery_rejects(batch), f"{out}/rejects", batch_id)
        batch.unpersist()
    return batched.writeStream.foreachBatch(sink)


def stream_delivery_log(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivery log as a checkpointed stream; returns the delivery table."""
    out = _out(spark, "stream_delivery_log", out_dir)
    stream = stream_table(spark, base_dir, "probe_messages", max_files_per_trigger)
    run_until_caught_up(delivery_writer(stream, out), f"{out}/checkpoint")
    rows = read_epochs(spark, f"{out}/delivery", dl.DELIVERY_DDL)
    return rows.drop("epoch").distinct()


def stream_delivery_counts(spark: SparkSession, out: str) -> DataFrame:
    rows = read_epochs(spark, f"{out}/counts", "batch_id bigint, n bigint")
    return rows.groupBy("batch_id").agg(F.sum("n").alias("n"))


# ---------------------------------------------------------------- signup-login matching

def signup_login_writer(stream: DataFrame, pending: DataFrame, out: str, interval_s: int = 2, lateness: str = LATENESS):
    """Matches and pending signups of each account, stored as soon as no earlier message can arrive.

    ``pending`` (account_id, created_s) is where the first run starts from; later runs go on from the
    checkpointed state.  The session needs the RocksDB state store (:data:`matching.STATE_STORE`).
    """
    settled = matching.settled_accounts(ac.account_events(stream), pending, lateness, interval_s)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_epoch(batch, f"{out}/settled", batch_id)
    return settled.writeStream.outputMode("append").foreachBatch(sink)


def signup_login_matches(spark: SparkSession, out: str, expire_s: int | None = None) -> DataFrame:
    """Matches over all that the stream has read.  With ``expire_s``, a signup that is older than that at
    the login's bucket no longer matches."""
    settled = read_epochs(spark, f"{out}/settled", matching.SETTLED_DDL)
    matches = matching.all_matches(settled, *matching.open_state(spark, f"{out}/checkpoint"))
    return matches if expire_s is None else matches.where(F.col("bucket_s") - F.col("created_s") <= expire_s)


def stream_signup_login(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None, expire_s: int | None = None) -> DataFrame:
    """Signup-login matches across micro-batches, from the pending signups that the store held at first."""
    out = _out(spark, "stream_signup_login", out_dir)
    stream = stream_table(spark, base_dir, "raw_messages", max_files_per_trigger)
    pending = ac.stored_pending(read_table(spark, base_dir, "store_cells"))
    with state_store(spark, matching.STATE_STORE):
        run_until_caught_up(signup_login_writer(stream, pending, out), f"{out}/checkpoint")
    return signup_login_matches(spark, out, expire_s)


def stream_pending_signups(spark: SparkSession, out: str) -> DataFrame:
    """Signups still pending after all that the stream has read."""
    return ac.pending_signups_after(*matching.open_state(spark, f"{out}/checkpoint"))
