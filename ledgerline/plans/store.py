"""Jobs over the keyed store and its mutation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import store as st
from ..session import new_run_dir
from ..sources import sorted_store
from ..sources.tables import read_table

# Default half-open row-key range of the totals scan (epoch milliseconds as text).
SCAN_START = "1709500000000"
SCAN_END = "1709510400000"


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "store_cells")


def _mutations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "store_mutations")


def cells_to_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per row key and family, the newest value of each column as a map."""
    return st.cells_to_rows(_cells(spark, base_dir))


def rows_to_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per distinct cell version, value as text and as a typed long."""
    return st.rows_to_cells(_cells(spark, base_dir))


def upsert_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None, previous: str | None = None) -> DataFrame:
    """Store cells after applying the puts of the mutation log (newest put wins).

    The new store is written to ``out_dir`` in sorted files.  With ``previous``, the folder of the run
    before, only puts issued since then are applied, and only the files that hold their keys are rewritten.
    """
    out = out_dir or new_run_dir(spark, "upsert_rows")
    puts = st.puts(_mutations(spark, base_dir))
    if previous:
        sorted_store.update_store(previous, puts, out, st.upsert_rows)
    else:
        sorted_store.create_store(_cells(spark, base_dir), puts, out, st.upsert_rows)
    return sorted_store.read_store(spark, out).drop("version")


def scan_key_range(spark: SparkSession, base_dir: str, start: str = SCAN_START, end: str = SCAN_END,
                   store: str | None = None) -> DataFrame:
    """Totals rows with row keys in ``[start, end)`` holding all_time or all_num.

    ``store`` is the folder of a sorted store, as upsert_rows writes it: the scan then opens only the
    files that can hold the range.
    """
    if store:
        return st.scan_key_range(sorted_store.read_store(spark, store, start, end), start, end)
    return st.scan_key_range(_cells(spark, base_dir), start, end)


def delete_by_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store rows left after the delete requests of the mutation log."""
    return st.delete_by_keys(_cells(spark, base_dir), _mutations(spark, base_dir))


def purge_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store rows left after removing the six job columns."""
    return st.purge_columns(_cells(spark, base_dir))


def purge_delivery_channel(spark: SparkSession, base_dir: str, channel: str = "direct") -> DataFrame:
    """Store rows left after removing one delivery channel's family."""
    return st.purge_delivery_channel(_cells(spark, base_dir), channel)


def increment_counters(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       previous: str | None = None) -> DataFrame:
    """Counter totals: stored totals plus every integer increment.

    The totals are written to ``out_dir`` with the last sequence number they contain.  With ``previous``,
    the folder of the run before, only later increments are read, so a second run over a log adds nothing.
    """
    out = out_dir or new_run_dir(spark, "increment_counters")
    log = st.counter_increments(_mutations(spark, base_dir))
    if previous:
        sorted_store.update_store(previous, log, out, st.counter_cells)
    else:
        sorted_store.create_store(_cells(spark, base_dir), log, out, st.counter_cells)
    return sorted_store.read_store(spark, out).select(F.col("row_key").alias("key"), F.col("value").cast("bigint").alias("total"))


def apply_store_mutations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the mutation log in seq order; write the new state to a new folder and return it."""
    out = out_dir or new_run_dir(spark, "apply_store_mutations")
    st.apply_store_mutations(_cells(spark, base_dir), _mutations(spark, base_dir)) \
        .write.mode("errorifexists").parquet(f"{out}/store")
    return spark.read.parquet(f"{out}/store")
