"""Removal of repeated passages by super-k-mer partitioning.

A window is a run of ``WINDOW`` words.  The least hash among the short word runs inside a window is
its minimiser.  Neighbouring windows mostly share one, so they travel to its bucket as a single
packed text, a super-k-mer, instead of one text each.  Where several documents have the minimiser,
the bucket's windows are counted exactly: equal super-k-mers are reduced to one row first, and the
windows of the distinct ones are sorted out by their words.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import stored
from .text import map_texts

WINDOW = 50
# Words of a run that may be a minimiser.  Longer runs make more super-k-mers, but fewer of them meet
# others that share a common line only.
RUN = 16


def run_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words, the same on every machine."""
    total, length = np.fromiter(map(crc32, words), np.uint64, len(words)), 1
    while length < size:  # a run is made of two shorter ones, which may overlap
        step = min(length, size - length)
        total = (total[:-step] * np.uint64(0x9E3779B97F4A7C15)) ^ (total[step:] * np.uint64(0xC2B2AE3D27D4EB4F))
        total ^= total >> np.uint64(31)
        length += step
    return total


def super_kmers(words: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first word and number of windows of each super-k-mer of a text."""
    if len(words) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = run_hashes(words, RUN)
    size, span = 1, window - RUN + 1  # least over 1, 2, 4 ... runs, then over all runs of a window
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < span:
        least = np.minimum(least[:len(least) - (span - size)], least[span - size:])
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    return least[starts], starts, np.diff(np.append(starts, len(least)))


def packed_words(words: list[bytes], start: int, n: int, window: int) -> bytes:
    """The words of the super-k-mer of ``n`` windows that begins at word ``start``."""
    return b" ".join(words[start:start + n + window - 1])


def window_keys(packed: str, window: int) -> list[int]:
    """A 64-bit hash of the words of each window of a super-k-mer, which tells it from the others that
    share its 64-bit minimiser."""
    from xxhash import xxh3_64_intdigest

    data = packed.encode("utf-8")
    ends = np.cumsum([len(w) + 1 for w in data.split(b" ")])
    starts = [0, *ends[:-1].tolist()]
    return [xxh3_64_intdigest(data[a:b]) - 2**63 for a, b in zip(starts, (ends[window - 1:] - 1).tolist())]


def shared_super_kmers(source: DataFrame, window: int) -> DataFrame:
    """The super-k-mers whose minimiser occurs in several documents: key, text_hash, m (minimiser), h
    (hash of the words), start, n (windows), varied (whether others with this minimiser differ)."""
    from xxhash import xxh3_64_intdigest

    def find(texts):
        columns = [[], [], [], []]
        for text in texts:
            words = text.encode("utf-8", "replace").split()
            m, starts, n = super_kmers(words, window)
            hashes = [xxh3_64_intdigest(packed_words(words, a, k, window)) - 2**63 for a, k in zip(starts.tolist(), n.tolist())]
            for column, values in zip(columns, (m.view(np.int64), hashes, starts.astype(np.int32), n.astype(np.int32))):
                column.append(values)
        return columns

    runs = map_texts(source.where("doc_id is not null"), find, "m array<long>, h array<long>, start array<int>, n array<int>",
                     ["key", "text_hash"])
    runs = stored(runs.select("key", "text_hash", F.inline(F.arrays_zip("m", "h", "start", "n"))), "super-kmers")
    shared = (runs.groupBy("m").agg(F.min("key").alias("lo"), F.max("key").alias("hi"), (F.min("h") < F.max("h")).alias("varied"))
              .where("lo < hi").select("m", "varied"))
    return stored(runs.join(shared, "m"), "shared-super-kmers")


def windows_of(source: DataFrame, kmers: DataFrame, least: DataFrame, window: int) -> DataFrame:
    """Windows of the distinct super-k-mers that vary within their bucket: m, h, key (their first
    document), i (the window's number), w (its hash)."""
    needed = (kmers.where("varied").join(least, ["m", "h"]).where("key = least").groupBy("key", "text_hash")
              .agg(F.collect_list(F.struct("m", "h", "start", "n")).alias("runs")))

    def pack(texts, runs):
        out = []
        for text, found in zip(texts, runs):
            words = text.encode("utf-8", "replace").split()
            out.append([{"m": r["m"], "h": r["h"], "packed": packed_words(words, r["start"], r["n"], window).decode("utf-8")} for r in found])
        return [out]

    packed = map_texts(source.join(needed, ["key", "text_hash"]).select("doc_id", "key", "text", "runs"), pack,
                       "packed array<struct<m: long, h: long, packed: string>>", ["key"], ("text", "runs"))
    buckets = packed.select("key", F.inline("packed")).repartition("m")
    keyed = map_texts(buckets, lambda texts: [[window_keys(t, window) for t in texts]], "w array<long>", ["m", "h", "key"], ("packed",))
    return keyed.select("m", "h", "key", F.posexplode("w").alias("i", "w"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_text (its remaining words, joined by blanks).

    Removed is each word in a window whose words also start in a document with a smaller doc_id (a
    number); windows are judged on the input.  Words are parted by ASCII blanks and compared as they
    are.  Null texts have no words.  Rows with a null doc_id neither lose words nor cause others to.
    Repeated rows get the same result; rows that share an id but not the text are judged each.
    """
    # without nulls in text and keys, both joins to the texts can share one shuffle of them
    source = (docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
              .select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("key"), "text", F.xxhash64("text").alias("text_hash")))
    kmers = shared_super_kmers(source, window)
    least = kmers.groupBy("m", "h").agg(F.min("key").alias("least"))
    windows = windows_of(source, kmers, least, window)
    first = windows.groupBy("m", "w").agg(F.min("key").alias("lo"), F.max("key").alias("hi")).where("lo < hi").select("m", "w", "lo")
    earlier = (windows.join(first, ["m", "w"]).where("lo < key").groupBy("m", "h")
               .agg(F.collect_set(F.struct("i", "lo")).alias("earlier")))
    # a super-k-mer that an earlier document has is removed whole, else window by window
    spans = F.when(F.col("least") < F.col("key"), F.array(F.struct("start", "n"))).otherwise(
        F.transform(F.filter("earlier", lambda e: e["lo"] < F.col("key")),
                    lambda e: F.struct((F.col("start") + e["i"]).alias("start"), F.lit(1).alias("n"))))
    covered = (kmers.join(least.join(earlier, ["m", "h"], "left"), ["m", "h"])
               .select("key", "text_hash", F.explode(spans).alias("span"))
               .groupBy("key", "text_hash").agg(F.collect_set("span").alias("spans")))

    def cut_out(texts, spans):
        return list(zip(*[without(t, s, window) for t, s in zip(texts, spans)])) or [[], [], []]

    joined = source.join(covered, ["key", "text_hash"], "left").select(
        "doc_id", "text", F.when(F.col("doc_id").isNotNull(), F.col("spans")).alias("spans"))
    return map_texts(joined, cut_out, "n_words long, n_removed long, kept_text string", ["doc_id"], ("text", "spans"))


def without(text: str | None, spans: list[dict] | None, window: int) -> tuple[int, int, str]:
    """Number of words, of removed words, and the rest of a text without the spans of windows."""
    words = (text or "").encode("utf-8", "replace").split()
    if not spans:
        return len(words), 0, b" ".join(words).decode("utf-8")
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, [s["start"] for s in spans], 1)
    np.add.at(edge, [s["start"] + s["n"] + window - 1 for s in spans], -1)
    kept = np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode("utf-8")
