"""Packing tokens into training sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two, the longest first, and
each piece is a sequence of its own.  Sequences of equal length form a bucket, from which batches
are drawn, so that no sequence mixes documents and none is padded (Pouransari et al., 2024).
"""

from __future__ import annotations

import os
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import slices

END_OF_DOCUMENT = 2
KNOWN_WORDS = 800_000  # words whose ids a task keeps in memory at most


class WordEncoder:
    """Token ids of whole texts, packed as little-endian unsigned 32-bit numbers, for a tokenizer that
    treats blank-separated words on their own.

    This holds for byte-pair tokenizers that mark word ends with ``</w>`` and drop white space.
    Ids of words are kept, as most words come again; plain new words are encoded together without
    the tokenizer's pattern rules, which they pass unchanged, and all others by the full tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the machine's cores already
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.full = Tokenizer.from_file(path)
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.full.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        known, plain, variants = self.known, {}, []
        for word in words:
            text = word.decode("utf-8")
            core = text.rstrip(".,")
            if core.isalpha() and "Σ" not in core and "İ" not in core and (core.isascii() or unicodedata.is_normalized("NFC", core)):
                key = (lower := core.lower()).encode("utf-8")
                if key not in known:
                    plain[key] = lower
                if key != word:
                    variants.append((word, key, text[len(core):]))
            else:
                known[word] = self.encode_fully(text)
        keys, cores = list(plain), list(plain.values())
        blocks = [" ".join(cores[i:i + 200]) for i in range(0, len(cores), 200)]
        encoded = self.plain.encode_batch_fast(blocks, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), np.int64)
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        data, start = ids.astype("<u4").tobytes(), 0
        for key, end in zip(keys, ends, strict=True):
            known[key] = data[start:end]
            start = end
        for word, key, rest in variants:
            known[word] = known[key] + self.mark(rest) if rest else known[key]

    def encode_fully(self, text: str) -> bytes:
        return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def mark(self, text: str) -> bytes:
        key = text.encode()
        if key not in self.known:
            self.known[key] = self.encode_fully(text)
        return self.known[key]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [(t or "").encode("utf-8", "replace").split() for t in texts]
        new = set(chain.from_iterable(split)).difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {}
            new = set(chain.from_iterable(split))
        self.learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def cut(tokens: int, longest: int) -> list[int]:
    """Lengths of the pieces: as many of ``longest`` as fit, then the rest's binary digits."""
    lengths = [longest] * (tokens // longest)
    rest = tokens % longest
    return lengths + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer: str, longest: int = 4096) -> DataFrame:
    """One row per piece: doc_id, start (the document's tokens before it), length, ids (packed
    little-endian unsigned 32-bit), doc_tokens, sequence_id, offset (always 0).

    ``tokenizer`` is the path of a tokenizers file on the executors, see :class:`WordEncoder`;
    ``longest`` is a power of two.  Each document ends with the id 2, so a null or empty text is one
    piece of one token.  Repeated rows are packed each.  ``length`` is the bucket: write the result
    with ``partitionBy("length")`` to draw batches of equal sequences.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")
    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    names = ["doc_id", "start", "length", "ids", "doc_tokens"]
    schema = T.StructType([source.schema["doc_id"]] + T._parse_datatype_string(
        "start long, length long, ids binary, doc_tokens long").fields)

    def run(batches):
        encoder = WordEncoder(tokenizer)
        for batch in slices(batches):
            row, starts, lengths, ids, totals = [], [], [], [], []
            for k, data in enumerate(encoder.encode(batch.column(1).to_pylist())):
                data, at = data + END_OF_DOCUMENT.to_bytes(4, "little"), 0
                for length in cut(len(data) // 4, longest):
                    row.append(k)
                    starts.append(at)
                    lengths.append(length)
                    ids.append(data[4 * at:4 * (at + length)])
                    totals.append(len(data) // 4)
                    at += length
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int32())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(totals, pa.int64())], names)

    return (source.mapInArrow(run, schema)
            .withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))
