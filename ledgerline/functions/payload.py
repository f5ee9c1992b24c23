"""Envelope and payload expressions.

A raw message value holds 12 fields joined by U+0010.  The 12th field, the payload,
starts with a 6-character marker; behind a known marker sits a JSON object.  Payloads
are parsed once into a ``VARIANT`` column and every field is then read from that binary
form, so no job parses the JSON text twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import INTEGER_PATTERN

# Field separator of the envelope.
ENVELOPE_DELIMITER = "\u0010"

# Envelope field names, in the order they appear in a message value.
ENVELOPE_FIELDS = [
    "jms_queue_name", "jms_message_name", "message_name", "message_id", "message_type",
    "service_name", "time_published", "time_consumed", "current_page", "total_pages",
    "app_metadata", "payload_raw",
]

# Payload markers that announce a JSON body.
JSON_MARKERS = ["U30300", "U80000"]

MARKER_LENGTH = 6


def _without_trailing_delimiters(msg_value: Column) -> Column:
    """``msg_value`` up to its last field; ``rtrim`` notes the place of every character, so it only gets
    the few values that end in a delimiter."""
    d = F.lit(ENVELOPE_DELIMITER)
    return F.when(F.endswith(msg_value, d), F.rtrim(msg_value, d)).otherwise(msg_value)


def field_count(msg_value: Column) -> Column:
    """Number of fields once trailing delimiters are removed.

    The delimiter is one byte in UTF-8, so the number of non-trailing delimiters is the
    byte length of the right-trimmed value minus that of the value with every delimiter
    removed; no regular expression walks the (possibly multi-kilobyte) value.
    """
    d = F.lit(ENVELOPE_DELIMITER)
    return F.octet_length(_without_trailing_delimiters(msg_value)) - F.octet_length(F.replace(msg_value, d, F.lit(""))) + 1


def envelope_field(msg_value: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a message value, scanning only up to that field.

    Filters on a field are pushed below the projections and inlined wherever the field is
    referenced; a prefix scan keeps that cheap where a split (or a trim) of a
    multi-kilobyte value would copy it every time.  Trailing delimiters only follow the
    last field, so earlier fields need no trim.
    """
    if index == len(ENVELOPE_FIELDS) - 1:
        return F.substring_index(_without_trailing_delimiters(msg_value), ENVELOPE_DELIMITER, -1)
    return F.substring_index(F.substring_index(msg_value, ENVELOPE_DELIMITER, index + 1), ENVELOPE_DELIMITER, -1)


def payload_marker(payload_raw: Column) -> Column:
    return F.substring(payload_raw, 1, MARKER_LENGTH)


def payload_body(payload_raw: Column) -> Column:
    return F.substring(payload_raw, MARKER_LENGTH + 1, 1 << 30)


def parse_object(body: Column) -> Column:
    """The body as a VARIANT when it is exactly one JSON object, else null.

    ``try_parse_json`` stops after the first value and so misses text behind it.  Such a tail
    breaks the body's enclosing list, its enclosing object, or makes the list longer.
    """
    looks_like_object = F.startswith(F.ltrim(body, F.lit(" \t\r\n")), F.lit("{"))
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    parsed = F.try_parse_json(F.concat(F.lit('{"r":'), body, F.lit("}")))
    return F.when(looks_like_object & alone, F.try_variant_get(parsed, "$.r", "variant"))


def decoded_payload(marker: Column, body: Column) -> Column:
    return F.when(marker.isin(*JSON_MARKERS), parse_object(body))


def _path(path: str) -> str:
    return path if path.startswith("$") else "$." + path


def v_text(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    p = _path(path)
    inner = F.try_variant_get(v, p, "variant")
    return F.when(F.schema_of_variant(inner) == "STRING", F.try_variant_get(v, p, "string"))


def v_int_loose(v: Column, path: str) -> Column:
    """An integer or a quoted integer at ``path`` as bigint; null otherwise."""
    s = F.try_variant_get(v, _path(path), "string")
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def v_account_number(v: Column, path: str = "account.account_number") -> Column:
    """An integer (or quoted integer) account number as ``decimal(20,0)``."""
    s = F.try_variant_get(v, _path(path), "string")
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("decimal(20,0)"))


def v_int_strict(v: Column, path: str) -> Column:
    """A JSON integer number at ``path`` as bigint; strings and fractions give null."""
    p = _path(path)
    kind = F.schema_of_variant(F.try_variant_get(v, p, "variant"))
    return F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$"),
                  F.try_variant_get(v, p, "bigint"))


def v_number(v: Column, path: str) -> Column:
    """A JSON number at ``path`` as double; other types give null."""
    p = _path(path)
    kind = F.schema_of_variant(F.try_variant_get(v, p, "variant"))
    numeric = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, p, "double"))


def v_text_list(v: Column, path: str) -> Column:
    """A JSON list at ``path`` as an array of texts (scalars rendered as text)."""
    p = _path(path)
    kind = F.schema_of_variant(F.try_variant_get(v, p, "variant"))
    return F.when(kind.startswith("ARRAY"), F.try_variant_get(v, p, "array<string>"))


def top_level_keys(payload_json: Column) -> Column:
    """Top-level keys of a JSON object text, in order of appearance."""
    return F.json_object_keys(payload_json)


# Nesting levels that one query plan takes apart.
LEVELS_A_PLAN = 12


def values_held(v: Column, field: Callable[[Column, Column], Column], item: Callable[[Column, Column], Column]) -> Column:
    """``field(key, value)`` of an object's fields or ``item(place, value)`` of a list's elements; null for a scalar."""
    fields = F.transform(F.map_entries(F.try_variant_get(v, "$", "map<string,variant>")), lambda e: field(e["key"], e["value"]))
    return F.coalesce(fields, F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda x, i: item(i, x)))


def leaves(value: Column, field_path: Callable[[Column, Column], Column], item_path: Callable[[Column, Column], Column],
           levels: int = LEVELS_A_PLAN) -> Column:
    """The scalars inside ``value`` (path, v), and what lies ``levels`` levels down, each as (path, v).

    ``field_path`` and ``item_path`` give paths from the outer path and the key or the place.  A scalar gives itself.
    """
    if levels == 0:
        return F.array(value)
    path = value["path"]
    inside = values_held(value["v"], lambda key, v: F.struct(field_path(path, key).alias("path"), v.alias("v")),
                         lambda i, v: F.struct(item_path(path, i).alias("path"), v.alias("v")))
    return F.coalesce(F.flatten(F.transform(inside, lambda x: leaves(x, field_path, item_path, levels - 1))), F.array(value))


def top_fields(v: Column) -> Column:
    """The fields of an object as a list of (path, v), the key being the path."""
    return F.transform(F.map_entries(F.try_variant_get(v, "$", "map<string,variant>")),
                       lambda e: F.struct(e["key"].alias("path"), e["value"].alias("v")))


def deepest_nesting(payloads: DataFrame) -> int:
    """``LEVELS_A_PLAN``, or the nesting depth of the deepest payload if that is more.

    Texts with few brackets can't be deeper and are passed over before they are parsed.
    """
    text = "payload_raw" if "payload_raw" in payloads.columns else "payload_json"
    many_brackets = F.col(text).rlike(r"\A(?:[^\[{]*+[\[{]){%d}" % (LEVELS_A_PLAN + 1))
    found = payloads.where(many_brackets).agg(F.max(nesting_depth(F.col("payload_json")))).first()[0]
    return max(found or 0, LEVELS_A_PLAN)


def nesting_depth(json: Column) -> Column:
    """How deep objects and lists are nested in a valid JSON text (0 for a scalar)."""
    # without escaped characters, a text runs from quote to quote
    brackets = F.regexp_replace(F.regexp_replace(json, r"\\.", ""), r'"[^"]*"|[^\[\]{}"]+', "")
    step = lambda at, sign: F.when(sign.isin("{", "["), at["now"] + 1).otherwise(at["now"] - 1)
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("top"))
    return F.when(brackets == "", 0).otherwise(F.aggregate(
        F.split(brackets, ""), start,
        lambda at, sign: F.struct(step(at, sign).alias("now"), F.greatest(at["top"], step(at, sign)).alias("top")),
        lambda at: at["top"]))
