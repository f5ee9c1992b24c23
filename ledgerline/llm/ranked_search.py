"""Ranked search of all documents for each item of a query set, with equal documents scored once.

What an item's score depends on is small: how often the document holds the items' terms, and its
length.  Each text is reduced to that bag.  Documents with equal bags form a class (found by hash,
verified on the bag itself); a class is scored once, and its documents follow each other by id.  Of a
class, as of all documents, only the best ``top`` per item matter, so the members kept per class are
as many at most, and a group of copies never meets in one task.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import stored
from .text import map_texts

TOP = 20
# Items are searched in blocks of about this many characters, so that the terms of a block fit in each
# worker.  Every block is searched in all documents.
BLOCK_CHARS = 2_000_000
CELLS = 2_000_000  # scores held at a time
# Letters, digits and all non-ASCII bytes form terms; other ASCII characters part them.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms of the text), bag (numbers and counts of its terms in ``vocabulary``, packed)."""
    size = len(vocabulary)

    def pack(texts):
        split = [terms_of(t) for t in texts]
        n = np.array([len(words) for words in split], np.int64)
        term = np.fromiter(map(vocabulary.get, chain.from_iterable(split), repeat(size)), np.int64, n.sum())
        key, count = np.unique(np.repeat(np.arange(len(n)), n)[term < size] * size + term[term < size], return_counts=True)
        pairs = np.stack([key % size, count], 1).astype("<u4")
        edges = np.searchsorted(key, np.arange(len(n) + 1) * size).tolist()
        return n, [pairs[a:b].tobytes() for a, b in zip(edges, edges[1:])]

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return stored(map_texts(texts, pack, "n long, bag binary", ["doc_id"]), "term-bags")


def unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of each pair of a column of bags."""
    found = column.to_pylist()
    pairs = np.frombuffer(b"".join(found), "<u4").astype(np.int64).reshape(-1, 2)
    return np.repeat(np.arange(len(found)), [len(b) // 8 for b in found]), pairs[:, 0], pairs[:, 1]


def corpus_counts(table: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents per vocabulary term."""
    def count(batches):
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            n = batch.column(0).to_numpy()
            total += np.bincount(unpacked(batch.column(1))[1], minlength=size + 2)
            total[size:] += np.count_nonzero(n), n.sum()
        yield pa.RecordBatch.from_pydict({"i": np.flatnonzero(total), "n": total[total > 0]})

    total = np.zeros(size + 2, np.int64)
    for r in table.select("n", "bag").mapInArrow(count, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).collect():
        total[r.i] = r.n
    return int(total[size]), int(total[size + 1]), total[:size]


def bag_classes(table: DataFrame, documents: int, terms: int, top: int) -> DataFrame:
    """Classes of documents with equal bag and length measure m: m, bag, members (the first ``top`` ids)."""
    of_class = ["class", "m", "bag"]
    keyed = (table.where("octet_length(bag) > 0 and doc_id is not null")
             .withColumn("m", F.expr(f"75 + (25 * n * {documents}L) div {terms}L"))
             .withColumn("class", F.xxhash64("m", "bag")))
    place = F.row_number().over(Window.partitionBy(*of_class).orderBy("doc_id"))
    return (keyed.withColumn("place", place).where(F.col("place") <= top)
            .groupBy(*of_class).agg(F.sort_array(F.collect_list("doc_id")).alias("members")).drop("class"))


def best_classes(classes: DataFrame, item_terms: list[dict[int, int]], weights: np.ndarray, top: int) -> DataFrame:
    """item (its number), score, members of the ``top`` best classes per item and partition."""
    holders = sorted((t, i, q) for i, counts in enumerate(item_terms) for t, q in counts.items())
    term, item, times = np.array(holders, np.int64).reshape(-1, 3).T
    first = np.searchsorted(term, np.arange(len(weights) + 1))
    items, rows_at_a_time = len(item_terms), max(1, CELLS // len(item_terms))

    def scores_of(m, bag):
        row, t, tf = unpacked(bag)
        gain = weights[t] * (1_000_000_000 * tf // (1000 * tf + 12 * m[row]))
        spread = first[t + 1] - first[t]  # each term adds to all items that hold it
        at = np.arange(spread.sum()) + np.repeat(first[t] - np.cumsum(spread) + spread, spread)
        scores = np.zeros(len(m) * items, np.int64)
        np.add.at(scores, np.repeat(row, spread) * items + item[at], np.repeat(gain, spread) * times[at])
        return scores.reshape(-1, items)

    def search(batches):
        found = [np.zeros(0, np.int64)] * 3  # item, score, smallest id of the class
        members, least_score = np.zeros(0, object), np.ones(items, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_a_time):
                part = batch.slice(start, rows_at_a_time)
                scores = scores_of(part.column(0).to_numpy(), part.column(1))
                row, i = np.nonzero(scores >= least_score)
                ids = np.fromiter(part.column(2).to_pylist(), object, part.num_rows)
                smallest = np.array([m[0] for m in ids], np.int64)
                found = [np.concatenate(c) for c in zip(found, (i, scores[row, i], smallest[row]))]
                order = np.lexsort((found[2], -found[1], found[0]))
                place = np.arange(len(order)) - np.searchsorted(found[0][order], found[0][order])
                order, last = order[place < top], order[place == top - 1]
                least_score[found[0][last]] = found[1][last]
                found, members = [c[order] for c in found], np.concatenate([members, ids[row]])[order]
        yield pa.RecordBatch.from_pydict({"item": pa.array(found[0], pa.int32()), "score": found[1],
                                          "members": pa.array(members.tolist(), pa.list_(pa.int64()))})

    return classes.select("m", "bag", "members").mapInArrow(search, "item int, score long, members array<long>")


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def search_block(docs: DataFrame, block: list, top: int) -> DataFrame:
    """item_id, rank, doc_id, score for a few items (rows of item_id and text)."""
    spark, texts = docs.sparkSession, {}
    for r in block:
        texts.setdefault(r.item_id, []).extend(terms_of(r.text.encode()))
    vocabulary = {t: i for i, t in enumerate(sorted(set(chain.from_iterable(texts.values()))))}
    item_terms = [{vocabulary[t]: n for t, n in Counter(terms).items()} for terms in texts.values()]
    table = bags(docs, vocabulary)
    documents, terms, holding = corpus_counts(table, len(vocabulary))
    weights = np.array([term_weight(documents, h) for h in holding.tolist()], np.int64)
    best = best_classes(bag_classes(table, documents, max(terms, 1), top), item_terms, weights, top)
    names = spark.createDataFrame(list(enumerate(texts)), "item int, item_id long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (best.select("item", "score", F.explode("members").alias("doc_id"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each item: item_id, rank, doc_id, score.

    ``items`` has item_id and text; ranks start at 1, equal scores go by the smaller doc_id.  Each term
    of an item adds its weight times a part that rises with the term's count in the document and falls
    with the document's length; all sums are whole numbers.  Null texts have no terms, and items or
    documents without terms, as empty tables, give no rows.  Whole texts count, however long.  Rows of
    ``items`` that share an id are one item, equal rows once.  Repeated documents are ranked each; those
    with a null doc_id count in the statistics only.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)
    block = F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1)))
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for i in range(blocks):
        rows = [r for r in items.where(block == i).collect() if terms_of(r.text.encode())]
        if rows:
            found = found.unionByName(search_block(docs, rows, top))
    return found
