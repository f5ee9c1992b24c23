"""What an account did before each login, for models that judge the login by it.

Nothing of the login's own second or later counts, so a model trained on these features sees what it would
have seen at the time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ingest import POSITION_COLUMNS
from .journeys import DAY_S, HOUR_S, REJECTIONS, SUCCESS
from .sequences import previous_row

CHANGES = ("EmailChanged", "PhoneChanged", "AddressChanged")

# Feature, the message names it counts, and for how many seconds each of them counts.
COUNTED = [("logins_hour", (SUCCESS,), HOUR_S), ("logins_day", (SUCCESS,), DAY_S),
           ("rejected_hour", REJECTIONS, HOUR_S), ("rejected_day", REJECTIONS, DAY_S), ("changes_day", CHANGES, DAY_S)]
SUMS = [name for name, _, _ in COUNTED] + ["ips_day"]


def _step(at: Column, login_s: Column | None = None, **amounts: Column) -> Column:
    """A change of some features' values from second ``at`` on."""
    zero = F.lit(0).cast("bigint")
    return F.struct(at.alias("at"), *[amounts.get(name, zero).cast("bigint").alias(name) for name in SUMS],
                    (F.lit(None) if login_s is None else login_s).cast("bigint").alias("last_login_s"))


def _steps(events: DataFrame) -> DataFrame:
    """Each counted event raises its features a second later and lowers them when it is too old.

    An IP address counts once, so it is lowered as soon as a later event of the same address takes over.
    """
    second = F.col("published_s")
    one = {name: F.col("message_name").isin(*names).cast("bigint") for name, names, _ in COUNTED}
    is_login = F.when(F.col("message_name") == SUCCESS, second)
    gone = [_step(second + length + 1, **{name: -one[name] for name, _, kept in COUNTED if kept == length}) for length in (HOUR_S, DAY_S)]
    counted = (events.where(F.col("message_name").isin(SUCCESS, *REJECTIONS, *CHANGES))
               .select("account_id", F.inline(F.array(_step(second + 1, is_login, **one), *gone))))
    seen = events.where(F.col("ip").isNotNull()).select("account_id", "ip", "published_s").distinct().withColumn("back", -second)
    following = previous_row(seen, ["account_id", "ip"], "back", ["published_s"], DAY_S, prefix="next_")
    until = F.least(F.col("next_published_s"), second + DAY_S) + 1
    addresses = following.select("account_id", F.inline(F.array(_step(second + 1, ips_day=F.lit(1)), _step(until, ips_day=F.lit(-1)))))
    return counted.unionByName(addresses)


def login_behaviour(events: DataFrame, chunk_s: int = DAY_S) -> DataFrame:
    """One row per successful login with the account's activity in the hour and day before it.

    ``events`` has each event once: message_name, account_id and published_s (both without nulls), ip, city
    and the position.  The features are running sums of their changes.  These are added up per account and
    second first and then summed per account and ``chunk_s`` seconds, so a busy account is spread over tasks.
    """
    logins = events.where(F.col("message_name") == SUCCESS)
    asked = logins.select("account_id", F.inline(F.array(_step(F.col("published_s")))))
    adding = lambda window=None: [(F.sum(c) if window is None else F.sum(c).over(window)).alias(c) for c in SUMS]
    seconds = (_steps(events).unionByName(asked).groupBy("account_id", "at").agg(*adding(), F.max("last_login_s").alias("last_login_s"))
               .withColumn("chunk", F.floor(F.col("at") / chunk_s).cast("bigint")))
    inside = Window.partitionBy("account_id", "chunk").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("account_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = seconds.groupBy("account_id", "chunk").agg(*adding(), F.max("last_login_s").alias("last_login_s"))
    carried = chunks.select("account_id", "chunk", F.struct(*adding(before), F.max("last_login_s").over(before).alias("last_login_s")).alias("carried"))
    running = seconds.select("account_id", "chunk", "at", *adding(inside), F.max("last_login_s").over(inside).alias("last_login_s"))
    known = running.join(carried, ["account_id", "chunk"]).select(
        "account_id", F.col("at").alias("published_s"), *[(F.col(c) + F.coalesce(F.col("carried")[c], F.lit(0))).alias(c) for c in SUMS],
        F.coalesce("last_login_s", F.col("carried.last_login_s")).alias("last_login_s"))
    cities = events.where(F.col("city").isNotNull()).groupBy("account_id", "city").agg(F.min("published_s").alias("first_s"))
    return (logins.join(known, ["account_id", "published_s"]).join(cities, ["account_id", "city"], "left")
            .select(*POSITION_COLUMNS, "account_id", "published_s", *SUMS, (F.col("first_s") < F.col("published_s")).alias("known_city"),
                    (F.col("published_s") - F.col("last_login_s")).alias("since_login_s")))
