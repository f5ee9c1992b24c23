"""Account-risk jobs: takeover scoring of logins and sybil signup groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import risk
from ..session import checkpoint_base
from ..sources.tables import read_table


def account_takeover_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Takeover risk of every successful login, with the signals behind it."""
    checkpoint_base(spark)
    return risk.account_takeover_scoring(read_table(spark, base_dir, "raw_messages"),
                                         read_table(spark, base_dir, "store_cells"))


def sybil_signup_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of signups that share an address, a network in the same hour or a device."""
    checkpoint_base(spark)
    return risk.sybil_signup_clusters(read_table(spark, base_dir, "raw_messages"))
