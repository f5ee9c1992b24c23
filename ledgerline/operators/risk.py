"""Account-risk analytics over the event stream: takeover scoring and sybil signup groups.

Both are built from aggregations keyed by account, address or time bucket and joined
back to the events; nothing collects an account's history into one task, and the sybil
grouping never emits pairs of signups - it propagates labels over a bipartite graph of
signups and the fingerprints they carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payload import v_account_number, v_number, v_text
from ..functions.timefmt import bucket_start
from .ingest import kind_of, parse_envelopes, typed_events_full, with_event_time, with_payload

HOUR_S = 3600
DAY_S = 86_400

# Message name of a failed login attempt.
REJECTED_LOGIN = "User_LoginRejected"

# Kinds that change how the account is reached (the classic step after a takeover).
CREDENTIAL_CHANGES = ("email_changed", "phone_changed", "address_changed")

# Weight of each takeover signal in the score (the score is capped at 1).
TAKEOVER_WEIGHTS = {
    "new_ip": 0.30,
    "recent_failures": 0.20,
    "credential_change": 0.20,
    "automation_agent": 0.10,
    "dormant_account": 0.10,
    "young_account": 0.05,
    "upstream_risk": 0.15,
}

# User-agent prefixes of scripted clients.
AUTOMATION_AGENTS = ("curl/", "python-requests/", "Go-http-client/", "okhttp/")


def _seconds(epoch):
    """Epoch seconds of a time that some producers write in milliseconds."""
    return F.when(epoch > 10**11, F.floor(epoch / 1000)).otherwise(epoch)


def _account_fields(events: DataFrame) -> DataFrame:
    v = F.col("payload_v")
    return events.where(F.col("account_id").isNotNull() & F.col("published_s").isNotNull()).select(
        "kind", "message_name", "message_id", "account_id", "published_s",
        v_text(v, "event_info.ip").alias("ip"), v_text(v, "event_info.ua").alias("ua"),
        v_text(v, "event_info.city").alias("city"), v_text(v, "account.country").alias("country"),
        v_text(v, "signup.flow").alias("flow"),
        _seconds(F.try_variant_get(v, "$.account.time_created", "bigint")).alias("created_s"),
        _seconds(F.try_variant_get(v, "$.account.last_time_opened", "bigint")).alias("last_opened_s"),
        v_number(v, "riskResult.score").alias("upstream_score"))


def login_history(raw: DataFrame) -> DataFrame:
    """Logins, failed logins and credential changes, parsed once and kept at a checkpoint."""
    kind = kind_of(F.col("msg_value"), ("login", *CREDENTIAL_CHANGES))
    env = (parse_envelopes(raw.withColumn("kind", kind))
           .where(F.col("kind").isNotNull() | (F.col("message_name") == REJECTED_LOGIN)))
    env = with_event_time(with_payload(env)).withColumn("account_id", v_account_number(F.col("payload_v")))
    return _account_fields(env).checkpoint()


def account_takeover_scoring(raw: DataFrame, cells: DataFrame) -> DataFrame:
    """Score every successful login for takeover risk, with the signals that fired.

    Signals: first login of the account from this address while it has logged in from
    others before; failed logins of the account in the login's hour or the hour before;
    a change of e-mail, phone or address in the login's hour or the next; a scripted
    user agent; an account dormant for 90 days or created less than a day ago; and the
    upstream risk score.  ``activity`` is the account's stored event counter, if any.
    """
    history = login_history(raw).withColumn("hour_s", bucket_start(F.col("published_s"), HOUR_S))
    logins = history.where(F.col("kind") == "login")
    # address novelty from two small aggregates: first use of each (account, ip) and of each account
    first_ip = logins.groupBy("account_id", "ip").agg(F.min("published_s").alias("ip_first_s"))
    first_any = logins.groupBy("account_id").agg(F.min("published_s").alias("acct_first_s"))
    novelty = first_ip.join(first_any, "account_id")
    fails = (history.where(F.col("message_name") == REJECTED_LOGIN)
             .groupBy("account_id", "hour_s").agg(F.count(F.lit(1)).alias("n_fail")))
    fails_near = (fails.select("account_id", "hour_s", "n_fail")
                  .unionByName(fails.select("account_id", (F.col("hour_s") + HOUR_S).alias("hour_s"), "n_fail"))
                  .groupBy("account_id", "hour_s").agg(F.sum("n_fail").alias("recent_failures")))
    changes = history.where(F.col("kind").isin(*CREDENTIAL_CHANGES)).select("account_id", "hour_s")
    changes_near = (changes.unionByName(changes.select("account_id", (F.col("hour_s") - HOUR_S).alias("hour_s")))
                    .groupBy("account_id", "hour_s").agg(F.count(F.lit(1)).alias("n_changes")))
    activity = (cells.where((F.col("family") == "counter") & F.col("row_key").startswith("cnt:acct:"))
                .groupBy("row_key").agg(F.max_by("value", "version").alias("v"))
                .select(F.substring("row_key", 10, 64).try_cast("decimal(20,0)").alias("account_id"),
                        F.col("v").try_cast("bigint").alias("activity")))

    j = (logins.join(novelty, ["account_id", "ip"], "left")
         .join(fails_near, ["account_id", "hour_s"], "left")
         .join(changes_near, ["account_id", "hour_s"], "left")
         .join(activity, "account_id", "left"))
    signals = {
        "new_ip": (F.col("published_s") == F.col("ip_first_s")) & (F.col("ip_first_s") > F.col("acct_first_s")),
        "recent_failures": F.coalesce(F.col("recent_failures"), F.lit(0)) > 0,
        "credential_change": F.coalesce(F.col("n_changes"), F.lit(0)) > 0,
        "automation_agent": F.coalesce(F.greatest(*[F.col("ua").startswith(p) for p in AUTOMATION_AGENTS]),
                                       F.lit(False)),
        "dormant_account": F.coalesce(F.col("published_s") - F.col("last_opened_s") > 90 * DAY_S, F.lit(False)),
        "young_account": F.coalesce(F.col("published_s") - F.col("created_s") < DAY_S, F.lit(False)),
    }
    parts = [F.when(F.coalesce(cond, F.lit(False)), F.lit(TAKEOVER_WEIGHTS[name])).otherwise(F.lit(0.0))
             for name, cond in signals.items()]
    fail_weight = F.least(F.coalesce(F.col("recent_failures"), F.lit(0)), F.lit(5)) / 5.0
    parts[1] = fail_weight * TAKEOVER_WEIGHTS["recent_failures"]
    upstream = F.coalesce(F.col("upstream_score"), F.lit(0.0)) * TAKEOVER_WEIGHTS["upstream_risk"]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in signals.items()]))
    return j.select("message_id", "account_id", "published_s", "ip",
                    F.coalesce(F.col("recent_failures"), F.lit(0)).cast("bigint").alias("recent_failures"),
                    "activity",
                    F.round(F.least(total + upstream, F.lit(1.0)), 4).alias("risk_score"),
                    reasons.alias("reasons"))


def _ip_prefix(ip):
    return F.regexp_extract(ip, r"^(\d+\.\d+\.\d+)\.\d+$", 1)


# Window within which signups from one network or one device count as one actor's burst.
BURST_S = 600


def signup_fingerprints(signups: DataFrame, burst_s: int = BURST_S) -> DataFrame:
    """``(account_id, fp)``: the fingerprints a signup carries.

    The exact address; the /24 network within the same ``burst_s`` window; and, when
    the client sends one, the user agent with the city and signup flow within the same
    window.
    """
    window = bucket_start(F.col("published_s"), burst_s).cast("string")
    prefix = _ip_prefix(F.col("ip"))
    fps = F.array_compact(F.array(
        F.when(F.col("ip").isNotNull() & (F.col("ip") != ""), F.concat(F.lit("ip:"), F.col("ip"))),
        F.when(prefix != "", F.concat_ws("|", F.lit("net"), prefix, window)),
        F.when(F.col("ua").isNotNull() & (F.col("ua") != ""),
               F.concat_ws("|", F.lit("ua"), F.col("ua"), F.col("city"), F.col("flow"), window))))
    return signups.select("account_id", F.explode(fps).alias("fp")).distinct()


def connected_groups(edges: DataFrame) -> DataFrame:
    """Connected components of a bipartite graph ``(account_id, fp)`` as ``(account_id, group_id)``.

    Each round, every fingerprint takes the smallest label of its accounts and every
    account the smallest label of its fingerprints (two aggregations, combined map-side,
    so a fingerprint shared by millions of accounts costs one partial minimum per task);
    then every account jumps to its label's own label, which halves distances so a long
    chain settles in a logarithmic number of rounds.  Rounds stop when no label changes;
    labels are checkpointed each round so the plan does not grow.  ``group_id`` is the
    smallest account id of the component.
    """
    labels = edges.select("account_id").distinct().withColumn("label", F.col("account_id"))
    while True:
        fp_label = edges.join(labels, "account_id").groupBy("fp").agg(F.min("label").alias("fl"))
        hooked = (edges.join(fp_label, "fp").groupBy("account_id").agg(F.min("fl").alias("nl"))
                  .join(labels, "account_id")
                  .select("account_id", F.col("label").alias("old"), F.least("label", "nl").alias("label")))
        parent = hooked.select(F.col("account_id").alias("label"), F.col("label").alias("pl"))
        new = (hooked.join(parent, "label", "left")
               .select("account_id", "old", F.least("label", F.coalesce("pl", "label")).alias("label"))
               .checkpoint())
        changed = new.where(F.col("label") < F.col("old")).limit(1).count()
        labels = new.select("account_id", "label")
        if changed == 0:
            return labels.withColumnRenamed("label", "group_id")


def sybil_signup_clusters(raw: DataFrame, min_size: int = 2) -> DataFrame:
    """Groups of at least ``min_size`` accounts whose signups share fingerprints.

    One row per account in such a group: group_id, account_id, the group's size, its
    first and last signup time, and the fingerprints the account shares with the group.
    """
    signups = _account_fields(typed_events_full(raw, ("signup",)))
    edges = signup_fingerprints(signups).checkpoint()
    groups = connected_groups(edges)
    per_fp = edges.groupBy("fp").agg(F.count(F.lit(1)).alias("fp_accounts"))
    shared = (edges.join(per_fp.where(F.col("fp_accounts") > 1), "fp")
              .groupBy("account_id").agg(F.array_sort(F.collect_set("fp")).alias("shared")))
    times = signups.groupBy("account_id").agg(F.min("published_s").alias("first_s"), F.max("published_s").alias("last_s"))
    members = groups.join(times, "account_id")
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_accounts"),
                                            F.min("first_s").alias("group_first_s"),
                                            F.max("last_s").alias("group_last_s"))
    return (members.join(sizes.where(F.col("n_accounts") >= min_size), "group_id")
            .join(shared, "account_id", "left")
            .select("group_id", "account_id", "n_accounts", "group_first_s", "group_last_s",
                    F.coalesce(F.col("shared"), F.array().cast("array<string>")).alias("shared")))


__all__ = ["account_takeover_scoring", "sybil_signup_clusters", "connected_groups",
           "signup_fingerprints"]
