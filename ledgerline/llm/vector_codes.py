"""Compression of vectors to short codes: each part of a vector becomes the number of a codebook entry.

Codebooks are trained by two steps over all vectors in turn: assign every part to its nearest entry,
then move each entry to the mean of its parts.  The nearest entry is found by Orchard's search: every
entry has a list of the others by distance; the walk along the current entry's list jumps to the list
of each better entry and stops beyond twice the current distance, where none can be better.

Components are turned into whole numbers first, so all sums and distances are exact and the result
does not depend on how Spark divides the rows.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Larger whole numbers are taken as this one, so that squared distances stay within 64 bits.
LARGEST = 2**25


def whole_numbers(column: pa.Array, scale: int) -> tuple[np.ndarray, list[bytes]]:
    """Rows of a list column without null or non-finite components, and these as 32-bit whole numbers."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    good = column.is_valid().to_numpy(zero_copy_only=False).copy()
    good[np.repeat(np.arange(len(sizes)), sizes)[~np.isfinite(values)]] = False
    values = np.clip(np.floor(np.nan_to_num(values) * scale), -LARGEST, LARGEST).astype("<i4")
    ends = np.cumsum(sizes)
    rows = np.flatnonzero(good)
    return rows, [values[a:b].tobytes() for a, b in zip((ends - sizes)[rows].tolist(), ends[rows].tolist())]


def usable_vectors(table: DataFrame, vector: str, scale: int = SCALE) -> DataFrame:
    """vec_id, label, vector (packed 32-bit whole numbers) of the rows with a usable vector."""
    source = table.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col(vector).cast("array<double>").alias("vector"))

    def convert(batches):
        for batch in batches:
            rows, packed = whole_numbers(batch.column(2), scale)
            chosen = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([chosen.column(0), chosen.column(1), pa.array(packed, pa.binary())], ["vec_id", "label", "vector"])

    schema = source.drop("vector").withColumn("vector", F.lit(b"")).schema
    return stored(source.mapInArrow(convert, schema), "whole-number-vectors")


def parts_of(vectors: list[bytes], width: int) -> np.ndarray:
    """The parts of packed vectors, one row each; short vectors are filled with zeros."""
    data = b"".join([v.ljust(4 * PARTS * width, b"\0") for v in vectors])
    return np.frombuffer(data, "<i4").astype(np.int64).reshape(-1, width)


def squared(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def neighbour_lists(books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry of each codebook, all entries by rising distance, and these squared distances."""
    gaps = squared(books[:, :, None] - books[:, None])
    order = np.argsort(gaps, axis=2, kind="stable")
    return order, np.take_along_axis(gaps, order, 2)


def nearest_entries(parts: np.ndarray, books: np.ndarray, lists: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (of equal ones the first) and squared distance of each part by Orchard's search.

    ``parts`` holds the parts of each vector in turn.  All parts walk their lists side by side.
    """
    near, gaps = lists
    book = np.arange(len(parts)) % len(books)
    current = np.zeros(len(parts), np.int64)
    distance = squared(parts - books[book, 0])
    seen = np.zeros((len(parts), books.shape[1]), bool)
    seen[:, 0] = True
    place = np.zeros(len(parts), np.int64)
    walking = np.arange(len(parts))
    while len(walking):
        b, c, k = book[walking], current[walking], place[walking]
        # beyond twice the distance (four times, squared) no entry of the list can be better
        walking, entry = (a[gaps[b, c, k] <= 4 * distance[walking]] for a in (walking, near[b, c, k]))
        place[walking] += 1
        new = ~seen[walking, entry]
        at, entry = walking[new], entry[new]
        seen[at, entry] = True
        found = squared(parts[at] - books[book[at], entry])
        better = (found < distance[at]) | ((found == distance[at]) & (entry < current[at]))
        at = at[better]
        current[at], distance[at], place[at] = entry[better], found[better], 0
        walking = walking[place[walking] < books.shape[1]]
    return current, distance


def moved_entries(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the rounded-down mean of the parts nearest to it; unused ones stay."""
    lists, (_, entries, width) = neighbour_lists(books), books.shape

    def add_up(batches):
        total, n = np.zeros((PARTS * entries, width), np.int64), np.zeros(PARTS * entries, np.int64)
        for batch in batches:
            parts = parts_of(batch.column(0).to_pylist(), width)
            slot = nearest_entries(parts, books, lists)[0] + np.arange(len(parts)) % PARTS * entries
            n += np.bincount(slot, minlength=len(n))
            np.add.at(total, slot, parts)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"slot": np.repeat(used, width), "i": np.tile(np.arange(width), len(used)),
                                          "n": np.repeat(n[used], width), "total": total[used].ravel()})

    sums = vectors.select("vector").mapInArrow(add_up, "slot long, i long, n long, total long")
    moved = books.copy()
    for r in sums.groupBy("slot", "i").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        moved[r.slot // entries, r.slot % entries, r.i] = int(r.total) // r.n
    return moved


def fit_codebooks(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks [part, entry, component], starting from the vectors with the smallest ids.

    The driver holds only codebooks and their sums, whose size does not grow with the table.
    """
    longest = (vectors.agg(F.max(F.octet_length("vector"))).first()[0] or 0) // 4
    width = max(1, -(-longest // PARTS))
    first = (vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
             .orderBy(F.col("vec_id").asc_nulls_last()).limit(entries).collect())
    books = parts_of([bytes(r.vector) for r in first], width).reshape(-1, PARTS, width).swapaxes(0, 1)
    for _ in range(rounds if len(first) else 0):
        books = moved_entries(vectors, books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code (one byte per part), error (squared distance to the coded vector)."""
    lists, width = neighbour_lists(books), books.shape[2]

    def encode(batches):
        for batch in batches:
            entry, distance = nearest_entries(parts_of(batch.column(2).to_pylist(), width), books, lists)
            codes = [c.tobytes() for c in entry.astype(np.uint8).reshape(-1, PARTS)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes, pa.binary()),
                                              pa.array(distance.reshape(-1, PARTS).sum(1))], ["vec_id", "label", "code", "error"])

    schema = vectors.withColumnRenamed("vector", "code").withColumn("error", F.lit(0).cast("long")).schema
    return vectors.mapInArrow(encode, schema)


def compress_vectors(table: DataFrame, vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors (vec_id, label, code, error, label_error), and the codebooks.

    ``label_error`` is the error summed over all rows with that label; null labels count as one label.
    Rows whose vector is null or holds a null or non-finite component are dropped.  An empty table
    gives no rows and no entries.  Vectors shorter than the longest, or than a multiple of 8, count as
    if zeros followed; components beyond +-8192 count as that value.  Repeated rows are coded each; of
    rows that share an id, one vector at most starts a codebook.
    """
    vectors = usable_vectors(table, vector)
    books = fit_codebooks(vectors)
    if not books.shape[1]:
        return vectors.select("vec_id", "label", F.col("vector").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error")), books
    coded = stored(encode_vectors(vectors, books), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).drop("of"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, as decimal text joined by commas."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
