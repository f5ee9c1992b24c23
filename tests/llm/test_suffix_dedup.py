"""Removal of repeated byte strings, and suffix arrays, against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import queries, suffix_dedup
from ledgerline.llm.suffix_array import common_prefixes, suffix_array
from ledgerline.llm.text import read_corpus

from .rows import SCHEMA, odd_rows, prose


@pytest.mark.parametrize("data", [b"", b"a", b"abracadabra" * 30, b"\0\0a\0" * 40, b"a" * 700, prose(4, 300).encode()])
def test_suffix_array(data):
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text) if data else []
    padded = data + bytes(len(data))
    assert [padded[i:i + len(data)] for i in order] == sorted(padded[i:i + len(data)] for i in range(len(data)))
    if len(data) > 1:
        shared = common_prefixes(text, order, 50)[1:].tolist()
        for a, b, n in zip(order, order[1:], shared):
            a, b = (data[i:i + 50].ljust(50, b"\0") for i in (a, b))
            assert a[:n] == b[:n] and (n == 50 or a[n] != b[n])


def plain_removal(texts, size=50):
    least, data = {}, [(d, (t or "").encode()) for d, t in texts]
    for d, b in data:
        for i in range(len(b) - size + 1 if d is not None else 0):
            least[b[i:i + size]] = min(d, least.get(b[i:i + size], d))
    for d, b in data:
        gone = bytearray(len(b) + 1)
        for i in range(len(b) - size + 1 if d is not None else 0):
            if least[b[i:i + size]] < d:
                gone[i:i + size] = b"\1" * size
        yield d, len(b), sum(gone), (b"\0" + gone).count(b"\0\1"), bytes(x for x, g in zip(b, gone) if not g)


def planted_rows():
    r, shared = random.Random(3), prose(50, 400)
    rows = [(100 + i, prose(100 + i, 30) + shared[i * 7:i * 7 + 45 + i] + prose(200 + i, 30), None, None, None) for i in range(40)]
    for i in range(60):  # near-copies
        words = prose(51, 200).split(" ")
        for _ in range(i % 7):
            words[r.randrange(len(words))] = "changed"
        rows.append((r.randrange(-500, 500), " ".join(words), None, None, None))
    return rows


@pytest.mark.parametrize("sizes", [{}, {"SHARD_BYTES": 3000, "SEGMENT_BYTES": 2500, "SPLIT_BYTES": 9000, "BUCKET_BYTES": 60_000}], ids=["usual", "many shards"])
def test_repeated_strings(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    rows = odd_rows() + planted_rows()
    found = suffix_dedup.remove_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((*r[:4], bytes(r.kept)) for r in found) == Counter(plain_removal([r[:2] for r in rows]))


def test_query_over_table(spark, odd):
    texts = [(r.doc_id, r.text) for r in read_corpus(spark, odd).collect()]
    want = Counter((*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in plain_removal(texts))
    assert Counter(map(tuple, queries.texts_without_repeated_strings(spark, odd).collect())) == want


def test_no_documents(spark):
    assert suffix_dedup.remove_repeated_strings(spark.createDataFrame([], SCHEMA)).count() == 0
