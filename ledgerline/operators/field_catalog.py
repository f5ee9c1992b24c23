"""A data dictionary of event payloads: which fields each message type carries, and of which types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.payload import LEVELS_A_PLAN, deepest_nesting, leaves, top_fields


def _field_path(path: Column, key: Column) -> Column:
    return F.concat(path, F.lit("."), key)


def _item_path(path: Column, i: Column) -> Column:
    return F.concat(path, F.lit("[]"))


def _opened(path: Column, v: Column) -> Column:
    """A value with its path and with what it holds: ``fields`` of an object, ``items`` of a list."""
    return F.struct(path.alias("path"), v.alias("v"), F.try_variant_get(v, "$", "map<string,variant>").alias("fields"),
                    F.try_variant_get(v, "$", "array<variant>").alias("items"))


def json_type(value: Column) -> Column:
    """object, array, string, number, boolean or null: the type of an opened value."""
    kind = F.schema_of_variant(value["v"])
    return (F.when(value["fields"].isNotNull(), "object").when(value["items"].isNotNull(), "array")
            .when(F.is_variant_null(value["v"]), "null").when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean").otherwise("number"))


def _names(value: Column, levels: int) -> Column:
    """Type and path, as one text, of an opened value and of all it holds, ``levels`` levels in all."""
    itself = F.array(F.concat(json_type(value), F.lit(" "), value["path"]))
    if levels == 1:
        return itself
    inside = F.coalesce(
        F.transform(F.map_entries(value["fields"]), lambda e: _opened(_field_path(value["path"], e["key"]), e["value"])),
        F.transform(value["items"], lambda v, i: _opened(_item_path(value["path"], i), v)))
    # nothing inside a scalar: the list of names is its own alone
    return F.coalesce(F.flatten(F.array(itself, F.flatten(F.transform(inside, lambda x: _names(x, levels - 1))))), itself)


def payload_field_catalog(payloads: DataFrame) -> DataFrame:
    """One row per message name, path and type that occur together.

    ``payloads`` has message_name, published_s, payload_json and payload_v of decoded payloads.  Each is
    taken apart within its own row and gives every path and type once, so a long list costs no more rows
    than a short one, and only counts are shuffled.
    """
    depth = deepest_nesting(payloads)
    # an empty name, for the payload itself, stands for the number of payloads of its message name
    rows = payloads.select("message_name", "published_s", F.array(F.lit("")).alias("found"), top_fields(F.col("payload_v")).alias("level"))
    names = F.flatten(F.transform(F.transform("level", lambda x: _opened(x["path"], x["v"])), lambda x: _names(x, LEVELS_A_PLAN)))
    found = F.array_union("found", names)
    for _ in range(LEVELS_A_PLAN, depth, LEVELS_A_PLAN):
        deeper = F.flatten(F.transform("level", lambda x: leaves(x, _field_path, _item_path)))
        rows = rows.select("message_name", "published_s", found.alias("found"), deeper.alias("level")).checkpoint()
    # exploded where it is computed: a filter on a column of its own would walk every payload twice
    counts = (rows.select("message_name", "published_s", F.explode(found).alias("name")).groupBy("message_name", "name")
              .agg(F.count("*").alias("n_messages"), F.min("published_s").alias("first_s"), F.max("published_s").alias("last_s")))
    of_name = F.max(F.when(F.col("name") == "", F.col("n_messages"))).over(Window.partitionBy("message_name"))
    kind = F.substring_index("name", " ", 1)
    return (counts.withColumn("n_of_name", of_name).where(F.col("name") != "")
            .select("message_name", F.substring(F.col("name"), F.length(kind) + 2, F.length("name")).alias("path"), kind.alias("json_type"),
                    "n_messages", "n_of_name", "first_s", "last_s"))
