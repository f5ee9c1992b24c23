"""Benchmark items in a corpus, found by latent semantic retrieval.

An item leaks into a document when few edits of single words turn some passage of the document into the
whole item.  Item parts and document passages are TF-IDF vectors over the benchmark's words, and a singular
value decomposition of all item parts gives the latent space in which they are compared.  The space keeps
every dimension of the parts, so a passage that leaks always scores at least what is left of the part when
its heaviest words are edited away.  What reaches that score is then verified by counting the edits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import stored
from .text import map_texts, slices

WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
WORDS_AN_EDIT = 5  # an item leaks with at most one edit per so many words
PASSAGE = 128  # words of a document passage; the next one starts half a passage later
STEP = PASSAGE // 2
PART = STEP * WORDS_AN_EDIT // (WORDS_AN_EDIT + 1)  # words of an item part: with its edits it fits in a passage wherever it starts
BLOCK_CHARACTERS = 300_000  # benchmark text that is searched for at a time, about 1,000 parts
# Bounds of what is in memory at a time: documents, passages compared, and table rows added up.
DOCUMENTS_AT_A_TIME, PASSAGES_AT_A_TIME, ROWS_AT_A_TIME = 64, 2048, 512


@cache
def separates(character: str) -> bool:
    """Whether a character is no letter, mark or number."""
    return category(character)[0] not in "LMN"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of letters, marks and numbers."""
    text = (text or "").lower()
    if not text.isascii():
        for character in set(text):
            if character > "\x7f" and separates(character):
                text = text.replace(character, " ")
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


@dataclass
class Benchmark:
    """Benchmark items as word numbers, and their parts: item (its index), first word and words."""

    ids: list
    items: list[np.ndarray]
    parts: list[tuple[int, int, np.ndarray]]
    vocabulary: dict[bytes, int]


def read_benchmark(rows: list, least_words: int) -> Benchmark:
    """Number the words of (item_id, text) rows and cut each item into parts of at most ``PART`` words."""
    found = Benchmark([], [], [], {})
    for item, text in rows:
        words = words_of(text)
        if len(words) < max(least_words, 1):
            continue
        codes = np.array([found.vocabulary.setdefault(w, len(found.vocabulary)) for w in words], np.int64)
        start = 0
        for part in np.array_split(codes, -(-len(codes) // PART)):
            found.parts.append((len(found.items), start, part))
            start += len(part)
        found.ids.append(item)
        found.items.append(codes)
    return found


def code_words(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Places and numbers of the benchmark's words in each document: doc_id, at, word."""
    def code(texts):
        at, word = [], []
        for text in texts:
            words = words_of(text)
            found = np.fromiter(map(vocabulary.get, words, [-1] * len(words)), np.int32, len(words))
            at.append(np.flatnonzero(found >= 0).astype(np.int32))
            word.append(found[found >= 0])
        return [at, word]

    return map_texts(docs.where("text is not null"), code, "at array<int>, word array<int>", ["doc_id"])


def lists(column: pa.Array) -> list[np.ndarray]:
    values, ends = column.flatten().to_numpy(), np.cumsum(np.diff(column.offsets.to_numpy()))
    return np.split(values, ends[:-1]) if len(column) else []


def word_weights(coded: DataFrame, documents: int, size: int) -> np.ndarray:
    """Inverse document frequency of each word over all documents; a word that all have keeps some weight."""
    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for words in lists(batch.column(0)):
                total[np.unique(words)] += 1
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], ["word", "n"])

    rows = (coded.select("word").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n"))).toArrow()
    frequency = np.zeros(size)
    frequency[rows["word"].to_numpy()] = rows["n"].to_numpy()
    return np.log(1.2 + documents / (frequency + 1))


def passage_places(at: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where the passages of each document start in a list of all, with its end, and the passage that
    starts in the half of each word."""
    places, counts = at.flatten().to_numpy(), np.diff(at.offsets.to_numpy())
    halves = np.zeros(len(counts), np.int64)
    halves[counts > 0] = places[np.cumsum(counts)[counts > 0] - 1] // STEP + 1
    first = np.concatenate([[0], np.cumsum(halves)])
    return first, np.repeat(first[:-1], counts) + places // STEP


def row_sums(keys: np.ndarray, values: np.ndarray, table: np.ndarray, size: int) -> np.ndarray:
    """For each key below ``size`` the sum of the ``table`` rows of its ``values``; keys are sorted."""
    total = np.zeros((size, table.shape[1]), np.float32)
    for part in range(0, len(keys), ROWS_AT_A_TIME):
        cut = slice(part, part + ROWS_AT_A_TIME)
        found, starts = np.unique(keys[cut], return_index=True)
        total[found] += np.add.reduceat(table[values[cut]], starts, axis=0)
    return total


def passage_sums(first: np.ndarray, half: np.ndarray, word: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each passage the sum of its words' ``table`` rows; repeats of a word within a half count once."""
    half, word = np.divmod(np.unique(half * len(table) + word), len(table))
    sums = row_sums(half, word, table, first[-1])
    following = np.concatenate([sums[1:], np.zeros_like(sums[:1])])
    following[first[1:][np.diff(first) > 0] - 1] = 0
    return sums + following


def latent_space(benchmark: Benchmark, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' rows in the latent space, the item parts' columns, and the least score of a part that leaks.

    If an item leaks, one of its parts has no more than its share of the edits.  Each edit takes away one
    word of the part at most, so the score is least when the heaviest ones go.
    """
    vectors, least = np.zeros((len(benchmark.parts), len(weights))), np.zeros(len(benchmark.parts))
    for k, (item, _, words) in enumerate(benchmark.parts):
        np.add.at(vectors[k], words, weights[words])
        edits = len(benchmark.items[item]) // WORDS_AN_EDIT * len(words) // len(benchmark.items[item])
        least[k] = np.sort(weights[words] ** 2)[:len(words) - edits].sum()
    _, size, basis = np.linalg.svd(vectors, full_matrices=False)
    basis = basis[size > 1e-9 * size[0]]
    return (basis.T * weights[:, None]).astype(np.float32), (basis @ vectors.T).astype(np.float32), least * (1 - 1e-3)


def word_masks(item: np.ndarray) -> dict[int, int]:
    """For each word of an item the bits of its places."""
    masks: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << k
    return masks


def fewest_edits(masks: dict[int, int], size: int, text: list[int], from_start: bool = False) -> tuple[int, int]:
    """The least number of words to insert, remove or replace that turns a passage of ``text`` into the
    item of ``size`` words, and where the first such passage ends.

    The passage may start anywhere, or only at the start of the text.  A column of the table of edit
    distances is held as the bits of two integers (Myers, 1999).
    """
    every, last = (1 << size) - 1, 1 << size - 1
    more, less, edits, best, end = every, 0, size, size, 0
    for place, word in enumerate(text, 1):
        same = masks.get(word, 0)
        across = (((same & more) + more) ^ more) | same
        up, down = less | ~(across | more) & every, more & across
        edits += bool(up & last) - bool(down & last)
        if edits < best:
            best, end = edits, place
        up, same = up << 1 | from_start, same | less
        more, less = (down << 1 | ~(same | up)) & every, up & same & every
    return best, end


def stretches(*columns: np.ndarray):
    """Rows of document, item, begin and end, with those that overlap united."""
    now = None
    for row in sorted(zip(*(c.tolist() for c in columns))):
        if now and row[:2] == now[:2] and row[2] <= now[3]:
            now = (*now[:3], max(now[3], row[3]))
        else:
            if now:
                yield now
            now = row
    if now:
        yield now


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 8) -> DataFrame:
    """Pairs of a document and a benchmark item that leaks into it: doc_id, item_id, edits, first_word.

    ``edits`` is the least number of single words to insert, remove or replace that turns a passage of the
    document into the whole item, at most a fifth of the item's words; the passage starts at ``first_word``.
    All passages of all documents are compared with all items.  Items with fewer than ``least_words`` words
    turn up by chance, so they are never reported.  Null and empty texts match nothing, and empty tables
    give no rows.  Repeated rows give one pair.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    count, size = docs.count(), items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, found = max(1, -(-size // BLOCK_CHARACTERS)), None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        part = leaks_of(docs, read_benchmark(rows, least_words), benchmark.schema["item_id"], count)
        found = part if found is None else found.unionByName(part)
    return (found.groupBy("doc_id", "item_id").agg(F.min(F.struct("edits", "first_word")).alias("best"))
            .select("doc_id", "item_id", "best.edits", "best.first_word"))


def leaks_of(docs: DataFrame, benchmark: Benchmark, item_field: T.StructField, count: int) -> DataFrame:
    """The leaks of one block of items, see :func:`find_leaks`; a document may have several rows for an item."""
    schema = T.StructType([docs.schema["doc_id"]] + T._parse_datatype_string("item int, edits long, first_word long").fields)
    names = docs.sparkSession.createDataFrame(list(enumerate(benchmark.ids)), T.StructType(
        [T.StructField("item", T.IntegerType()), item_field]))
    coded = stored(code_words(docs, benchmark.vocabulary), "benchmark-words")
    if benchmark.parts:
        space, targets, least = latent_space(benchmark, word_weights(coded, count, len(benchmark.vocabulary)))
        size = np.array([len(words) for words in benchmark.items])
        item, start, length = np.array([(k, s, len(words)) for k, s, words in benchmark.parts]).T
        before, behind = start + size[item] // WORDS_AN_EDIT, size[item] - start - length + size[item] // WORDS_AN_EDIT
        masks = [(word_masks(words), word_masks(words[::-1])) for words in benchmark.items]

    def near_passages(first, half, words):
        """Document, item, begin and end of the stretches around passages that score enough."""
        sums = passage_sums(first, half, words, space)
        for top in range(0, len(sums), PASSAGES_AT_A_TIME):
            passage, part = np.nonzero(sums[top:top + PASSAGES_AT_A_TIME] @ targets >= least)
            doc = np.searchsorted(first, passage + top, side="right") - 1
            begin = (passage + top - first[doc]) * STEP
            yield doc, item[part], np.maximum(begin - before[part], 0), begin + PASSAGE + behind[part]

    def search(batches):
        for batch in slices(batches, DOCUMENTS_AT_A_TIME):
            out = [[], [], [], []]
            first, half = passage_places(batch.column(1))
            if first[-1] and benchmark.parts:
                at, word = lists(batch.column(1)), lists(batch.column(2))
                near = near_passages(first, half, batch.column(2).flatten().to_numpy())
                for k, t, begin, end in stretches(*map(np.concatenate, zip(*near))):
                    here = slice(*np.searchsorted(at[k], [begin, end]))
                    text = np.full(min(end, int(at[k][-1]) + 1) - begin, -1)
                    text[at[k][here] - begin] = word[k][here]
                    text = text.tolist()
                    edits, stop = fewest_edits(masks[t][0], int(size[t]), text)
                    if edits * WORDS_AN_EDIT <= size[t]:
                        length = fewest_edits(masks[t][1], int(size[t]), text[:stop][::-1], from_start=True)[1]
                        for column, value in zip(out, (k, t, edits, begin + stop - length)):
                            column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(out[0], pa.int32())),
                 *(pa.array(v, t) for v, t in zip(out[1:], (pa.int32(), pa.int64(), pa.int64())))], schema.fieldNames())

    return coded.mapInArrow(search, schema).join(F.broadcast(names), "item").drop("item")


def without_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """``docs`` without those that ``leaks`` names; rows with a null doc_id stay."""
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those into which a benchmark item leaks."""
    return without_leaks(docs, find_leaks(docs, benchmark))
