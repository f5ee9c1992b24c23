"""Helpers shared by the corpus operators: reading tables, mapping over texts, sampling labels."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts handed to Python code at a time, so that long texts do not pile up in a worker.
TEXTS_AT_A_TIME = 500


def read_corpus(spark: SparkSession, base_dir: str, name: str = "documents") -> DataFrame:
    """The Parquet table ``name`` of the folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def fold_of(doc_id, folds: int):
    """A document's fold: the CRC-32 of its id as text, modulo ``folds`` (a null id is in fold 0)."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")), F.lit(0)) % folds


def slices(batches: Iterator[pa.RecordBatch], rows: int = TEXTS_AT_A_TIME) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(docs: DataFrame, compute: Callable[..., list], columns: str, keep: list[str] | None = None,
              using: tuple[str, ...] = ("text",)) -> DataFrame:
    """``docs`` with columns computed in Python in one pass over the rows.

    ``compute`` takes a list of values (None for null) per column of ``using`` and returns one
    sequence of values per column of the schema text ``columns``.  ``keep`` lists the input columns
    that stay (default: all); a kept column with the name of a computed one is replaced.
    """
    added = T._parse_datatype_string(columns)
    names = [c for c in (docs.columns if keep is None else keep) if c not in added.fieldNames()]
    source = docs.select(*[docs[c] for c in names], *[docs[c].alias(f"__{c}") for c in using])
    schema = T.StructType([source.schema[c] for c in names] + added.fields)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds = to_arrow_schema(added).types
        for batch in slices(batches):
            values = compute(*[c.to_pylist() for c in batch.columns[len(names):]])
            arrays = [pa.array(v, type=kind) for v, kind in zip(values, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(batch.columns[:len(names)] + arrays, names + added.fieldNames())

    return source.mapInArrow(run, schema)


def word_codes(text: str, buckets: int, byte_map: bytes | None = None) -> np.ndarray:
    """CRC-32 of each blank-separated word, modulo ``buckets``; ``byte_map`` replaces bytes first."""
    data = text.encode("utf-8", "replace")
    words = (data.translate(byte_map) if byte_map else data).split()
    return np.fromiter(map(crc32, words), np.uint32, len(words)) % np.uint32(buckets)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, value: int, rows: int) -> DataFrame:
    """At most ``rows`` documents whose ``label`` is ``value``: columns doc_id, text.

    The choice is by a hash of the id, so it is the same in each run.  A document with
    several label rows counts by the lowest one.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.min(label).alias("label")).where(F.col("label") == value)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(rows)


def sigmoid(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -50, 50)))
