"""Vector codes and ranked search against plain Python over small tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from ledgerline.llm import queries, ranked_search, vector_codes
from ledgerline.llm.text import read_corpus

from .rows import SCHEMA, odd_rows, prose

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows):
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = len(kept[0][1]) // 8
    cut = {n: [v[p * size:(p + 1) * size] for p in range(8)] for n, (_, v, _) in enumerate(kept)}
    books = [[cut[n][p] for n in sorted(cut, key=lambda n: kept[n][0])[:16]] for p in range(8)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for parts in cut.values():
                groups[nearest(parts[p], book)[1]].append(parts[p])
            books[p] = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else e for k, e in enumerate(book)]
    found = [[nearest(part, book) for part, book in zip(cut[n], books)] for n in cut]
    per_label = Counter()
    for (_, _, label), f in zip(kept, found):
        per_label[label] += sum(d for d, _ in f)
    return Counter((i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f), per_label[label]) for (i, _, label), f in zip(kept, found)), books


def test_vector_codes(spark):
    r = random.Random(1)
    centres = [[r.uniform(-1, 1) for _ in range(24)] for _ in range(9)]
    rows = [(i, [float(np.float32(x + r.gauss(0, .1))) for x in r.choice(centres)], r.choice([None, 1, 2]), "x") for i in range(400)]
    rows += [(500 + i, rows[7][1], 1, "x") for i in range(200)]  # ties and repeated vectors
    rows += [(601, None, 1, None), (602, [1.0] * 23 + [None], 1, None), (603, [float("nan")] * 24, 2, None), (-5, [float("inf")] * 24, 2, None)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS))
    want, want_books = plain_codes([r[:3] for r in rows])
    assert Counter((r.vec_id, r.code.hex(), r.error, r.label_error) for r in coded.collect()) == want
    assert books.tolist() == want_books


def test_odd_vectors(spark):
    assert vector_codes.compress_vectors(spark.createDataFrame([], VECTORS))[0].count() == 0
    assert vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1, "")], VECTORS))[0].count() == 0
    rows = [(None, [1.0], None, ""), (1, [], None, ""), (1, [3e38, -3e38] * 9, 1, ""), (1, [3e38, -3e38] * 9, 1, "")]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS))
    assert [r.vec_id for r in coded.orderBy("vec_id").collect()] == [None, 1, 1, 1] and books.shape == (8, 2, 3)


def test_nearest_entry_is_found():
    r = np.random.default_rng(5)
    books = r.integers(-50, 50, (8, 16, 3))
    books[:, 9] = books[:, 4]
    parts = r.integers(-60, 60, (8000, 3))
    entry, distance = vector_codes.nearest_entries(parts, books, vector_codes.neighbour_lists(books))
    every = ((parts[:, None] - books[np.arange(8000) % 8]) ** 2).sum(2)
    assert (entry == every.argmin(1)).all() and (distance == every.min(1)).all()


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranks(docs, items):
    def terms(text):
        return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    bags = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, total = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    for item, text in items:
        scored = []
        for d, b in bags:
            m = 75 + 25 * b.total() * n_docs // total
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * b[t] // (1000 * b[t] + 12 * m)) for t in terms(text))
            if s > 0 and d is not None:
                scored.append((-s, d))
        yield from ((item, k, d, -s) for k, (s, d) in enumerate(sorted(scored)[:20], 1))


def test_ranked_search(spark, odd):
    copies = [(100 + i, prose(9, 50) + " " * i, None, None, None) for i in range(60)]
    others = [(200 + i, prose(i % 40, 30 + i), None, None, None) for i in range(80)]
    rows = odd_rows() + copies + others
    items = [(1, prose(9, 20)), (2, None), (3, ""), (4, "É the THE of-the 12"), (5, prose(3, 30)), (6, "nowhere_found"), (7, prose(1, 4000))]
    found = ranked_search.rank_documents(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items + items[:1], "item_id long, text string"), block_chars=20_000)
    got = Counter(map(tuple, found.collect()))
    assert got == Counter(plain_ranks([r[:2] for r in rows], items))
    table = [(r.doc_id, r.text) for r in read_corpus(spark, odd).collect()]
    asked = [(r.item_id, r.text) for r in read_corpus(spark, odd, "benchmark").collect()]
    assert Counter(map(tuple, queries.documents_for_benchmark_items(spark, odd).collect())) == Counter(plain_ranks(table, asked))


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert ranked_search.rank_documents(docs, items).count() == 0
    assert ranked_search.rank_documents(spark.createDataFrame(odd_rows(), SCHEMA), items.limit(0)).count() == 0
