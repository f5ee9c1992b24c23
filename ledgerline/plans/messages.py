"""Jobs over the account-event topic: ingest, login-age metrics, message mix.

Each job takes ``(spark, base_dir)``, reads the tables it needs from ``base_dir`` with
their declared schemas, and returns a DataFrame.  Jobs with outputs beyond the returned
rows (events tables, quarantines, store cells) write them into a new run folder under
the session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest, login_age as la
from ..operators.store import latest_cells
from ..session import new_run_dir
from ..sources import messages as topics
from ..sources.tables import STORE_CELLS, read_table
from ..streaming.runner import written_once


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_messages")


def filter_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records of the login kind, selected by the raw queue-name prefix."""
    raw = _raw(spark, base_dir)
    return ingest.filter_events(raw).select("kind", "msg_value", "msg_key", "cluster", "topic",
                                            "kafka_partition", "kafka_offset", "arrival_ts")


def parse_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """All raw records with a valid 12-field envelope, fields named."""
    return ingest.parse_envelopes(_raw(spark, base_dir))


def envelope_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records whose envelope is invalid, with the reason."""
    return ingest.envelope_rejects(_raw(spark, base_dir))


def decode_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded payload (JSON text) or fallback text for every valid envelope."""
    return ingest.decode_payloads(ingest.parse_envelopes(_raw(spark, base_dir)))


def assign_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish time of every valid envelope as epoch seconds and an instant (UTC)."""
    return ingest.assign_event_time(ingest.parse_envelopes(_raw(spark, base_dir)))


def ingest_typed_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed events of all six kinds; writes the events table and the quarantine.

    Returns the events table as written.  After a stop, a run into the same folder writes what is missing.
    """
    out = out_dir or new_run_dir(spark, "ingest_typed_events")
    events, rejects = ingest.ingest_typed_events(_raw(spark, base_dir))
    written_once(rejects, f"{out}/rejects")
    return written_once(events, f"{out}/events")


def login_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age in seconds of the account at each successful login, with its 2 s bucket."""
    return la.login_age(_raw(spark, base_dir))


def login_age_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum and count of usable login ages per 2 s bucket."""
    return la.login_age_totals(_raw(spark, base_dir))


def trailing_login_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 120 s mean login age per 2 s bucket."""
    return la.trailing_login_age(_raw(spark, base_dir))


def login_age_monitor_result(spark: SparkSession, base_dir: str, interval_s: int = 2,
                             period_s: int = 120, previous: str | None = None) -> DataFrame:
    """The monitor's rows without side effects: fresh totals continued from stored ones."""
    cells = read_table(spark, base_dir, "store_cells")
    if previous:
        cells = cells.unionByName(_monitor_store(spark, previous))
    return la.login_age_monitor(_raw(spark, base_dir), cells, interval_s, period_s)


def _monitor_store(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(STORE_CELLS).parquet(f"{out_dir}/store_cells")


def login_age_monitor(spark: SparkSession, base_dir: str, out_dir: str | None = None, interval_s: int = 2,
                      period_s: int = 120, previous: str | None = None) -> DataFrame:
    """Flagship job: trailing mean login age continued from the store's totals.

    Writes the result and the store cells it produces (bucket totals and rounded mean
    keyed by bucket start in milliseconds) into a new folder, and returns the result.
    ``previous`` is the folder of the run before: this run goes on from its cells, and hands them on with
    its own.
    """
    out = out_dir or new_run_dir(spark, "login_age_monitor")
    (login_age_monitor_result(spark, base_dir, interval_s, period_s, previous)
     .write.mode("errorifexists").parquet(f"{out}/result"))
    result = spark.read.parquet(f"{out}/result")
    cells = la.monitor_cells(result, int(time.time() * 1000))
    if previous:
        cells = latest_cells(cells.unionByName(_monitor_store(spark, previous)))
    cells.write.mode("errorifexists").parquet(f"{out}/store_cells")
    return result


def login_age_arrival_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing mean login age with logins bucketed by arrival second."""
    return la.login_age_arrival_buckets(_raw(spark, base_dir))


def login_age_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate hourly p50/p90/p99 of login age."""
    return la.login_age_quantiles(_raw(spark, base_dir))


def approx_active_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly logins and approximate distinct accounts logging in."""
    return la.approx_active_accounts(_raw(spark, base_dir))


def message_name_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per name and 2 s publish-time bucket."""
    return la.message_name_counts(_raw(spark, base_dir))


def union_sources(spark: SparkSession, base_dir: str, clusters: tuple[str, ...] = ("a", "b")) -> DataFrame:
    """Bag union of the topic as read from each source cluster, tagged by source."""
    raw = _raw(spark, base_dir)
    return topics.union_sources({c: raw.where(F.col("cluster") == c) for c in clusters})
