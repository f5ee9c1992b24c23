"""Ingest: raw topic records to typed events.

The stages run as one projection pipeline over the raw records, in this order:

1. :func:`filter_events`      - keep the interesting kinds by a prefix of the raw text,
                                before anything is parsed (the cheap test runs first).
2. :func:`split_envelopes`    - split the 12 envelope fields and check validity; invalid
                                rows are routed to a rejects output with a reason.
3. :func:`decode_payloads`    - known marker plus a JSON object body becomes a VARIANT,
                                anything else keeps its text without the marker.
4. :func:`assign_event_time`  - publish-time text to an instant, in a given zone.

All of it is column expressions: no Python runs on the executors, each stage fuses into
the same whole-stage-codegen span, and a stream reuses the same functions unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.payload import (ENVELOPE_DELIMITER, ENVELOPE_FIELDS, decoded_payload, envelope_field,
                                 field_count, payload_body, payload_marker, v_account_number)
from ..functions.once import with_columns_once
from ..functions.timefmt import epoch_seconds, parse_leading_datetime

# Message kinds and the queue-name prefix that announces each, tested on the raw value.
KIND_PREFIXES = {
    "login": "topic://default.User_LoginSucceeded",
    "signup": "topic://default.User_NewAccountCreated",
    "card_added": "topic://default.idicreditcardcreate2eventservice",
    "email_changed": "topic://User.EmailChanged",
    "phone_changed": "topic://User.PhoneChanged",
    "address_changed": "topic://User.AddressChanged",
}

ALL_KINDS = tuple(KIND_PREFIXES)

POSITION_COLUMNS = ["cluster", "topic", "kafka_partition", "kafka_offset"]

REJECT_COLUMNS = POSITION_COLUMNS + ["msg_value", "reason", "n_fields"]


def kind_of(msg_value: Column, kinds: Iterable[str] = ("login",),
            prefixes: Mapping[str, str] | None = None) -> Column:
    """The first enabled kind whose prefix starts the raw value (case-sensitive, untrimmed)."""
    prefixes = dict(prefixes or KIND_PREFIXES)
    expr = None
    for kind in kinds:
        cond = msg_value.startswith(prefixes[kind])
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr if expr is not None else F.lit(None).cast("string")


def filter_events(raw: DataFrame, kinds: Iterable[str] = ("login",),
                  prefixes: Mapping[str, str] | None = None) -> DataFrame:
    """Raw records of the enabled kinds, with the matched ``kind`` in front."""
    kind = kind_of(F.col("msg_value"), tuple(kinds), prefixes)
    return (raw.withColumn("kind", kind)
            .where(F.col("kind").isNotNull())
            .select("kind", *[c for c in raw.columns]))


def split_envelopes(raw: DataFrame) -> DataFrame:
    """Add ``n_fields`` and ``reject_reason`` (null for a valid envelope).

    Trailing U+0010 characters do not count, so an empty payload counts as a missing
    12th field.  A valid envelope has exactly 12 fields and a payload of at least 6
    characters (the marker).
    """
    n = field_count(F.col("msg_value"))
    payload = envelope_field(F.col("msg_value"), len(ENVELOPE_FIELDS) - 1)
    reason = (F.when(n != len(ENVELOPE_FIELDS), F.lit("field_count"))
              .when(F.length(payload) < 6, F.lit("short_payload")))
    return (raw.withColumn("n_fields", n.cast("int"))
            .withColumn("reject_reason", reason))


# Fields that filters test or most jobs read alone are read with prefix scans; the rest come from one split.
_SCANNED_FIELDS = {"message_name", "message_id", "time_published", "payload_raw"}


def envelope_columns() -> list[Column]:
    parts = F.split(F.col("msg_value"), ENVELOPE_DELIMITER, -1)
    cols = []
    for i, name in enumerate(ENVELOPE_FIELDS):
        value = envelope_field(F.col("msg_value"), i) if name in _SCANNED_FIELDS else F.get(parts, i)
        cols.append(value.alias(name))
    return cols


def parse_envelopes(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Valid envelopes as 12 named string columns plus position columns and arrival time.

    The columns ``keep`` of the raw records, and their ``kind`` if they have one, come first.
    """
    keep = [c for c in ("kind",) if c in raw.columns] + list(keep)
    return (split_envelopes(raw)
            .where(F.col("reject_reason").isNull())
            .select(*keep, *envelope_columns(), *POSITION_COLUMNS, "arrival_ts"))


def envelope_rejects(raw: DataFrame) -> DataFrame:
    """Records whose envelope cannot be parsed, with the reason and the field count."""
    return (split_envelopes(raw)
            .where(F.col("reject_reason").isNotNull())
            .select(*POSITION_COLUMNS, "msg_value", F.col("reject_reason").alias("reason"),
                    "n_fields"))


def with_payload(env: DataFrame) -> DataFrame:
    """Add ``marker``, ``payload_v`` (VARIANT or null), ``payload_json`` and ``payload_text``.

    Exactly one of ``payload_json`` and ``payload_text`` is non-null.
    """
    marker = payload_marker(F.col("payload_raw"))
    body = payload_body(F.col("payload_raw"))
    env = env.withColumn("marker", marker).withColumn("_body", body)
    return (with_columns_once(env, {"payload_v": decoded_payload(F.col("marker"), F.col("_body"))})
            .withColumn("payload_json", F.when(F.col("payload_v").isNotNull(), F.col("_body")))
            .withColumn("payload_text", F.when(F.col("payload_v").isNull(), F.col("_body")))
            .drop("_body"))


def decode_payloads(env: DataFrame) -> DataFrame:
    """Decoded payloads of parsed envelopes, one row per envelope."""
    return with_payload(env).select("message_id", "message_name", "marker", "payload_json",
                                    "payload_text", *POSITION_COLUMNS)


def with_event_time(env: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``published_ts`` (the instant) and ``published_s`` (its epoch seconds)."""
    ts = parse_leading_datetime(F.col("time_published"), zone)
    return (with_columns_once(env, {"published_ts": ts})
            .withColumn("published_s", epoch_seconds(F.col("published_ts"))))


def assign_event_time(env: DataFrame, zone: str = "UTC") -> DataFrame:
    return with_event_time(env, zone).select("message_id", "time_published", "published_s",
                                             "published_ts", *POSITION_COLUMNS)


def typed_events_full(raw: DataFrame, kinds: Iterable[str] = ALL_KINDS, zone: str = "UTC",
                      prefixes: Mapping[str, str] | None = None) -> DataFrame:
    """Selected, valid records with every derived column (internal, wide form)."""
    env = parse_envelopes(filter_events(raw, kinds, prefixes))
    env = with_event_time(with_payload(env), zone)
    return env.withColumn("account_id", v_account_number(F.col("payload_v")))


TYPED_EVENT_COLUMNS = ["kind", "message_id", "message_name", "published_s", "payload_json",
                       "payload_text", "account_id", "cluster", "topic", "kafka_partition",
                       "kafka_offset", "arrival_ts"]


def ingest_typed_events(raw: DataFrame, kinds: Iterable[str] = ALL_KINDS, zone: str = "UTC",
                        prefixes: Mapping[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(events, rejects)`` for the selected kinds: selected rows = events + rejects."""
    events = typed_events_full(raw, kinds, zone, prefixes).select(*TYPED_EVENT_COLUMNS)
    rejects = envelope_rejects(filter_events(raw, kinds, prefixes))
    return events, rejects
