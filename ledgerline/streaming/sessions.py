"""Sessions of account activity, kept right when events arrive late.

Time is cut into slots as long as the gap that ends a session, so all events of an account in one slot
belong together.  The stream adds up new events per account and slot, and sessions are joined from slots.
However busy an account is, its sessions come from at most one row per slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.payload import v_account_number
from ..operators import ingest
from ..operators.journeys import REJECTIONS, SUCCESS
from ..session import list_names, new_run_dir
from ..sources.tables import stream_table
from .jobs import LATENESS
from .matching import STATE_STORE
from .runner import read_epochs, run_until_caught_up, state_store, write_epoch

GAP_S = 1_800
SLOTS_DDL = "account_id decimal(20,0), slot bigint, start_s bigint, end_s bigint, n_events bigint, n_logins bigint, n_rejected bigint"
COUNTS = ("n_events", "n_logins", "n_rejected")


def new_events(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each account event once, however often it is delivered: account_id, published_s, message_name.

    Copies carry the same publish time, so what the stream remembers of an event can go once no copy can
    arrive within ``lateness`` any more.
    """
    events = ingest.with_event_time(ingest.with_payload(ingest.parse_envelopes(stream, keep=("msg_value",))))
    return (events.select(v_account_number(F.col("payload_v")).alias("account_id"), "published_s", "published_ts", "message_name",
                          F.sha2(F.encode("msg_value", "UTF-8"), 256).alias("digest"))
            .where(F.col("account_id").isNotNull() & F.col("published_s").isNotNull())
            .withWatermark("published_ts", lateness).dropDuplicates(["digest", "published_ts"]))


def slots_of(events: DataFrame, gap_s: int) -> DataFrame:
    """First and last second and the counts of each account's events per slot."""
    return (events.groupBy("account_id", F.floor(F.col("published_s") / gap_s).cast("bigint").alias("slot"))
            .agg(F.min("published_s").alias("start_s"), F.max("published_s").alias("end_s"), F.count("*").alias("n_events"),
                 F.count_if(F.col("message_name") == SUCCESS).alias("n_logins"),
                 F.count_if(F.col("message_name").isin(*REJECTIONS)).alias("n_rejected")))


def sessions_of(slots: DataFrame, gap_s: int) -> DataFrame:
    """Sessions from slots; a slot may have several rows, from different micro-batches."""
    whole = slots.groupBy("account_id", "slot").agg(F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s"),
                                                    *[F.sum(c).alias(c) for c in COUNTS])
    in_time = Window.partitionBy("account_id").orderBy("slot")
    first = F.coalesce(F.col("start_s") - F.lag("end_s").over(in_time) > gap_s, F.lit(True))
    numbered = whole.withColumn("first", first.cast("int")).withColumn("session", F.sum("first").over(in_time))
    return (numbered.groupBy("account_id", "session")
            .agg(F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s"), *[F.sum(c).alias(c) for c in COUNTS]).drop("session"))


def account_sessions_writer(stream: DataFrame, out: str, gap_s: int = GAP_S, lateness: str = LATENESS):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_epoch(slots_of(batch, gap_s), f"{out}/slots", batch_id)
    return new_events(stream, lateness).writeStream.outputMode("append").foreachBatch(sink)


def account_sessions(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
                     gap_s: int = GAP_S) -> DataFrame:
    """What each account did in one visit: an event at most ``gap_s`` seconds after the one before joins its session.

    A later run with the same ``out_dir`` and ``gap_s`` reads only new messages; a late one can lengthen a
    session or join two.  Each run writes the whole session table to a new folder under ``sessions``.
    """
    out = out_dir or new_run_dir(spark, "account_sessions")
    stream = stream_table(spark, base_dir, "raw_messages", max_files_per_trigger)
    with state_store(spark, STATE_STORE):
        run_until_caught_up(account_sessions_writer(stream, out, gap_s), f"{out}/checkpoint")
    table = f"{out}/sessions/{1 + max(map(int, list_names(spark, f'{out}/sessions')), default=0)}"
    sessions_of(read_epochs(spark, f"{out}/slots", SLOTS_DDL), gap_s).write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table)
