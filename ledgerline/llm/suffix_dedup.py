"""Removal of repeated byte strings with suffix arrays.

Every string of ``WINDOW`` bytes that also starts in a document with a smaller id is removed.  The
documents are dealt into shards of a few megabytes, texts with a common line preferably together:

1. Each window has an anchor, the least hash among the short byte runs inside.  Equal windows have
   equal anchors, so only windows whose anchor occurs in several documents can be repeated.  Shards
   learn which of their anchors others have by merging sorted lists.
2. Neighbouring windows with one anchor form a block.  A block that another shard has as it is, in a
   smaller document, is settled by its hash: most of a copied text.
3. Each shard sorts the suffixes of the text in question.  Neighbours in this suffix array with a long
   enough common prefix hold equal windows.  This settles repeats within the shard.
4. Where other shards have an anchor in other surroundings, single windows are merged across shards:
   sorted lists again, looked up by binary search, which yields each window's smallest document.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .components import stored
from .suffix_array import common_prefixes, suffix_array, words_at

WINDOW = 50
RUN = 24  # bytes of a run that may be an anchor
SHARD_BYTES = 2 * 2**20
SEGMENT_BYTES = 8 * 2**20  # text sorted at a time; longer documents are cut with an overlap
BUCKET_BYTES = 32 * 2**20  # text of the shards that one task takes after another
SPLIT_BYTES = 32 * 2**20  # texts with one common line beyond this size go to several shards
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(words: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash over several numbers per place."""
    total = words[0] * MIX
    for w in words[1:]:
        total ^= total >> np.uint64(29)
        total += w
        total *= MIX
    return total ^ (total >> np.uint64(32))


def window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """The anchor of the window at each place of ``data``."""
    words, n = words_at(data), len(data)
    least = mixed([words[k:n - RUN + k + 1] for k in range(0, RUN, 8)])
    size, span = 1, window - RUN + 1
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    return np.minimum(least[:len(least) - (span - size)], least[span - size:]) if size < span else least


class Segment:
    """A stretch of a shard's text: anchors of the windows that lie within one document."""

    def __init__(self, data: np.ndarray, row: np.ndarray, ids: np.ndarray, known: np.ndarray, window: int):
        self.data, self.row, self.ids = data, row, ids
        n = max(0, len(data) - window + 1)
        if n:
            anchors = window_anchors(data, window)
            change = np.flatnonzero((anchors[1:] != anchors[:-1]) | (row[1:n] != row[:n - 1])) + 1
            self.start = np.concatenate([[0], change])
            # of each run of windows with one anchor, those that end in the next document don't count
            ends = np.append(change, n)
            self.n = np.minimum(ends, np.searchsorted(row, row[self.start], "right") - window + 1) - self.start
            self.anchor = anchors[self.start]
            use = (self.n > 0) & known[row[self.start]]
            self.start, self.n, self.anchor = self.start[use], self.n[use], self.anchor[use]
            # a block has fewer windows than a window has bytes, so its ends tell all of it
            cuts = -(-self.n // window)
            part = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            self.start, self.anchor = np.repeat(self.start, cuts) + part * window, np.repeat(self.anchor, cuts)
            self.n = np.minimum(np.repeat(self.n, cuts) - part * window, window)
        else:
            self.start, self.n, self.anchor = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        self.doc = ids[row[self.start]]

    def window_keys(self, place: np.ndarray, window: int) -> np.ndarray:
        words = words_at(self.data)
        return mixed([words[place + k] for k in [*range(0, window - 8, 8), window - 8]])

    def block_keys(self, use: np.ndarray, window: int) -> np.ndarray:
        start, n = self.start[use], self.n[use]
        return mixed([self.window_keys(start, window), self.window_keys(start + n - 1, window), n.astype(np.uint64)])


def segments_of(shard: pa.Table, window: int):
    """Number, first byte and :class:`Segment` of each stretch of a shard (columns doc_id, text)."""
    data, row, ids, known = shard_bytes(shard)
    for k, start in enumerate(range(0, max(1, len(data) - window + 1), SEGMENT_BYTES)):
        end = start + SEGMENT_BYTES + window - 1
        yield k, start, Segment(data[start:end], row[start:end], ids, known, window)


def shard_bytes(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts of a shard on end, the row of each byte, and each row's id and whether it has one."""
    texts = shard.column("text").to_pylist()
    ids = shard.column("doc_id")
    row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    return (np.frombuffer(b"".join(texts), np.uint8), row, ids.fill_null(0).to_numpy(),
            ids.is_valid().to_numpy())


def short_codes(anchors: np.ndarray, ranges: int) -> np.ndarray:
    """Anchors cut to 32 bits beside those that tell the range (their number is a power of two).

    Different anchors with one code are rare at any size, and only cost a comparison more.
    """
    return anchors >> np.uint64(33 - ranges.bit_length())


def cut_at(sorted_range: np.ndarray) -> list[tuple[int, int, int]]:
    """Range, first and last place of each range in a sorted list of range numbers."""
    first = np.flatnonzero(np.concatenate([[True], sorted_range[1:] != sorted_range[:-1]])) if len(sorted_range) else np.zeros(0, np.int64)
    edges = np.append(first, len(sorted_range)).tolist()
    return list(zip(sorted_range[first].tolist(), edges, edges[1:]))


def anchor_lists(shard: pa.Table, window: int, ranges: int) -> pa.Table:
    """The distinct anchors of a shard, sorted and cut into ranges."""
    rows = []
    for k, _, segment in segments_of(shard, window):
        codes = np.unique(short_codes(segment.anchor, ranges))
        rows += [(shard.column("shard")[0].as_py(), k, r, packed(codes[a:b], "<u4")) for r, a, b in cut_at(codes >> np.uint64(32))]
    return table_of(rows, "shard segment range codes", [pa.int64(), pa.int32(), pa.int32(), pa.binary()])


def table_of(rows: list[tuple], names: str, kinds: list[pa.DataType]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names.split())


def packed(values: np.ndarray, kind: str) -> bytes:
    """Numbers as bytes, those of equal rank side by side: sorted or small ones then compress well."""
    return values.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def numbers(column, kind: str) -> list[np.ndarray]:
    return [unpacked(b, kind) for b in column.to_pylist()]


def found_in(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` are in ``sorted_keys``, by binary search."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys


def common_anchors(lists: pa.Table) -> pa.Table:
    """Per list of one range, its anchors that another list has too."""
    runs = numbers(lists.column("codes"), "<u4")
    merged = np.sort(np.concatenate(runs))
    common = merged[1:][merged[1:] == merged[:-1]]
    kept = [packed(run[found_in(common, run)], "<u4") for run in runs]
    return lists.select(["shard", "segment", "range"]).append_column("codes", pa.array(kept, pa.binary()))


def by_segment(notes: pa.Table) -> dict[int, list[dict]]:
    found = {}
    for note in notes.to_pylist():
        found.setdefault(note["segment"], []).append(note)
    return found


def block_lists(shard: pa.Table, notes: pa.Table, window: int, ranges: int) -> pa.Table:
    """The distinct blocks whose anchor other shards have: code of the anchor, key, smallest document."""
    rows, common = [], by_segment(notes)
    for k, _, segment in segments_of(shard, window):
        found = [unpacked(n["codes"], "<u4").astype(np.uint64) + (np.uint64(n["range"]) << np.uint64(32)) for n in common.get(k, [])]
        codes = short_codes(segment.anchor, ranges)
        use = np.flatnonzero(found_in(np.sort(np.concatenate([np.zeros(0, np.uint64), *found])), codes))
        keys, codes, docs = segment.block_keys(use, window), codes[use], segment.doc[use]
        order = np.lexsort((docs, keys, codes))
        keys, codes, docs = keys[order], codes[order], docs[order]
        first = np.ones(len(keys), bool)
        first[1:] = (keys[1:] != keys[:-1]) | (codes[1:] != codes[:-1])
        keys, codes, docs = keys[first], codes[first], docs[first]
        rows += [(shard.column("shard")[0].as_py(), k, r, packed(codes[a:b], "<u4"), packed(keys[a:b], "<u8"), packed(docs[a:b], "<i8"))
                 for r, a, b in cut_at(codes >> np.uint64(32))]
    return table_of(rows, "shard segment range codes keys docs", [pa.int64(), pa.int32(), pa.int32(), *[pa.binary()] * 3])


def common_blocks(lists: pa.Table) -> pa.Table:
    """Per list of one range: keys of the blocks that stand in a smaller document outside, and its id; and
    keys of the other blocks whose anchor also has other blocks."""
    codes, keys, docs = (numbers(lists.column(c), kind) for c, kind in (("codes", "<u4"), ("keys", "<u8"), ("docs", "<i8")))
    ends = np.cumsum([len(k) for k in keys])
    code, key, doc = np.concatenate(codes), np.concatenate(keys), np.concatenate(docs)
    order = np.lexsort((key, code))
    new_code = np.flatnonzero(np.concatenate([[True], np.diff(code[order]) != 0]))
    change = np.concatenate([[True], (key[order][1:] != key[order][:-1]) | (code[order][1:] != code[order][:-1])])
    new_block = np.flatnonzero(change)
    least, varied = np.empty_like(doc), np.empty(len(doc), bool)
    least[order] = np.repeat(np.minimum.reduceat(doc[order], new_block), np.diff(np.append(new_block, len(doc))))
    varied[order] = np.repeat(np.add.reduceat(change.astype(np.int64), new_code) > 1, np.diff(np.append(new_code, len(doc))))
    rows = []
    for a, b in zip([0, *ends], ends):
        settled = least[a:b] < doc[a:b]
        rows.append((packed(key[a:b][settled], "<u8"), packed(least[a:b][settled], "<i8"), packed(key[a:b][varied[a:b] & ~settled], "<u8")))
    settled, least, varied = zip(*rows)
    out = lists.select(["shard", "segment"])
    for name, column in (("settled", settled), ("docs", least), ("varied", varied)):
        out = out.append_column(name, pa.array(column, pa.binary()))
    return out


def joined(notes: list[dict], name: str, kind: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *[unpacked(n[name], kind) for n in notes if n[name]]])


def repeated_windows(segment: Segment, notes: list[dict], window: int, ranges: int) -> list[tuple]:
    """Equal windows of a segment: one row per range of their keys, and one about their places.

    The first holds keys (hash of each distinct window that others may have), docs (its smallest id here)
    and windows (its number).  The other, of range -1, holds starts and ends of stretches of windows that
    are known to stand in a smaller document, and for the windows that others may have, places and their
    numbers in order of the text, as steps.
    """
    known, outside, varied = joined(notes, "settled", "<u8"), joined(notes, "docs", "<i8"), np.sort(joined(notes, "varied", "<u8"))
    order = np.argsort(known)
    known, outside = known[order], outside[order]
    keys = segment.block_keys(np.arange(len(segment.start)), window) if len(known) + len(varied) else np.zeros(len(segment.start), np.uint64)
    settled = found_in(known, keys)
    settled[settled] = outside[np.searchsorted(known, keys[settled])] < segment.doc[settled]
    asking = found_in(varied, keys) | (found_in(known, keys) & ~settled)
    anchor, number = np.unique(segment.anchor, return_inverse=True)
    low, high = np.full(len(anchor), 2**63 - 1), np.full(len(anchor), -(2**63))
    np.minimum.at(low, number, segment.doc)
    np.maximum.at(high, number, segment.doc)
    length = len(segment.data) + 1
    done = np.flatnonzero(spread(segment.start[settled], segment.start[settled] + segment.n[settled], length))
    use = (asking | (low < high)[number]) & ~settled
    if not use.any():
        return [place_row(done)]
    start, end = segment.start[use], segment.start[use] + segment.n[use]
    at = np.flatnonzero(spread(start, end + window - 1, length))  # text reaches on to the windows' ends
    wanted = (spread(start, end, length) > 0)[at]
    shared = (spread(segment.start[asking], segment.start[asking] + segment.n[asking], length) > 0)[at]
    text = segment.data[at]
    order = suffix_array(text)
    group = np.cumsum(common_prefixes(text, order, window) < window)
    order, group = order[wanted[order]], group[wanted[order]]
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.append(first, len(order)))
    place = at[order]
    docs = segment.ids[segment.row[place]]
    least = np.minimum.reduceat(docs, first)
    done = np.concatenate([done, place[docs > np.repeat(least, sizes)]])
    ask = np.logical_or.reduceat(shared[order], first)
    # number these windows by their first place, so that text in a row has numbers in a row
    earliest = np.minimum.reduceat(place, first)
    number = np.empty(len(first), np.int64)
    by_place = np.flatnonzero(ask)[np.argsort(earliest[ask])]
    number[by_place] = np.arange(len(by_place))
    member = np.repeat(ask, sizes)
    asked, numbered = place[member], np.repeat(number, sizes)[member]
    in_text = np.argsort(asked)
    keys = segment.window_keys(earliest[by_place], window)
    by_key = np.argsort(keys)
    keys, docs = keys[by_key], least[by_place][by_key]
    return [place_row(done, asked[in_text], numbered[in_text])] + [
        (r, packed(keys[a:b], "<u8"), packed(docs[a:b], "<i8"), packed(by_key[a:b], "<i4"), None, None, None)
        for r, a, b in cut_at(short_codes(keys, ranges) >> np.uint64(32))]


def place_row(done: np.ndarray, asked=np.zeros(0, np.int64), numbered=np.zeros(0, np.int64)) -> tuple:
    done = np.unique(done)
    first = np.flatnonzero(np.diff(done, prepend=-2) > 1)
    last = np.append(first[1:], len(done))[:len(first)] - 1
    return (-1, None, None, None, packed(np.stack([done[first], done[last] + 1]), "<i4"),
            packed(np.diff(asked, prepend=0), "<i4"), packed(np.diff(numbered, prepend=0), "<i4"))


def spread(start: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """How many of the stretches cover each place."""
    edge = np.bincount(start, minlength=length) - np.bincount(end, minlength=length)
    return np.cumsum(edge[:-1])


def smallest_documents(lists: pa.Table) -> pa.Table:
    """Per list of one range, the windows (by number) that a smaller document outside has, and its id."""
    runs, docs = numbers(lists.column("keys"), "<u8"), numbers(lists.column("docs"), "<i8")
    keys, ids = np.concatenate(runs), np.concatenate(docs)
    order = np.argsort(keys)
    merged = keys[order]
    first = np.flatnonzero(np.concatenate([[True], merged[1:] != merged[:-1]]))
    merged, least = merged[first], np.minimum.reduceat(ids[order], first)
    smaller, outside = [], []
    for run, own, window in zip(runs, docs, numbers(lists.column("windows"), "<i4")):
        found = least[np.searchsorted(merged, run)]
        smaller.append(packed(window[found < own], "<i4"))
        outside.append(packed(found[found < own], "<i8"))
    return (lists.select(["shard", "segment"]).append_column("windows", pa.array(smaller, pa.binary()))
            .append_column("docs", pa.array(outside, pa.binary())))


def covered_bytes(data: np.ndarray, row: np.ndarray, ids: np.ndarray, notes: pa.Table, window: int) -> np.ndarray:
    """Which bytes of a shard lie in a window that a smaller document has."""
    starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k, found in by_segment(notes).items():
        known = joined(found, "known", "<i4").reshape(2, -1) + k * SEGMENT_BYTES
        place, number = (np.cumsum(joined(found, name, "<i4").astype(np.int64)) for name in ("places", "numbers"))
        place += k * SEGMENT_BYTES
        least = np.full(number.max(initial=-1) + 1, 2**63 - 1)
        least[joined(found, "windows", "<i4")] = joined(found, "docs", "<i8")
        place = place[ids[row[place]] > least[number]]
        starts += [known[0], place]
        ends += [known[1], place + 1]
    return spread(np.concatenate(starts), np.concatenate(ends) + window - 1, len(data) + 1) > 0


def cut_texts(shard: pa.Table, notes: pa.Table, window: int) -> pa.Table:
    data, row, ids, _ = shard_bytes(shard)
    gone = covered_bytes(data, row, ids, notes, window)
    n = np.bincount(row, minlength=len(ids))
    removed = np.bincount(row[gone], minlength=len(ids))
    new = gone.copy()
    new[1:] &= ~gone[:-1] | (row[1:] != row[:-1])
    kept, ends = data[~gone].tobytes(), np.cumsum(n - removed).tolist()
    return pa.table({"doc_id": shard.column("doc_id"), "n_bytes": n, "n_removed": removed, "n_spans": np.bincount(row[new], minlength=len(ids)),
                     "kept": pa.array([kept[a:b] for a, b in zip([0, *ends], ends)], pa.binary())})


def in_shards(docs: DataFrame) -> tuple[DataFrame, int]:
    """Columns shard, doc_id and text (bytes; none for null), stored by shard, and the number of buckets.

    Texts go by the least hash of their lines and sentences, so that copies mostly share a shard.  Where
    one such line stands in more text than a task should take, its documents are spread by id; at most
    one such line per ``SPLIT_BYTES`` of text exists, so their list stays small.
    """
    spark = docs.sparkSession
    line = F.array_min(F.transform(F.split("text", "[\n.!?]+"), lambda x: F.xxhash64(x)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sizes = stored(texts.select(line.alias("line"), F.octet_length("text").cast("long").alias("n"))
                   .groupBy("line").agg(F.sum("n").alias("n")), "text-sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    large = sizes.where(F.col("n") > SPLIT_BYTES).select("line", F.ceil(F.col("n") / SPLIT_BYTES).alias("parts"))
    buckets = 1 << (max(spark.sparkContext.defaultParallelism, total // BUCKET_BYTES) - 1).bit_length()
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    shard = F.pmod(F.xxhash64("line", part), F.lit(max(1, total // SHARD_BYTES)))
    dealt = (texts.withColumn("line", line).join(F.broadcast(large), "line", "left")
             .select(shard.alias("shard"), "doc_id", F.col("text").cast("binary").alias("text")))
    name = f"text_shards_{uuid.uuid4().hex}"
    (dealt.repartition(buckets, "shard").write.bucketBy(buckets, "shard").sortBy("shard")
     .option("compression", "zstd").option("path", new_run_dir(spark, "text-shards")).saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # leaves the catalog only; the files are read from here on
    return table, buckets


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (maximal removed stretches), kept (bytes).

    Removed is each UTF-8 byte within a string of ``window`` bytes that also starts in a document with
    a smaller doc_id (a number).  Strings never reach across documents and are judged on the input;
    they may begin or end within a letter.  Null texts are empty.  Rows with a null doc_id neither lose
    bytes nor cause others to.  Rows that share an id are judged each and don't affect each other.  An
    empty table gives no rows.  Other columns are left out.
    """
    texts, ranges = in_shards(docs)
    shards, of = texts.groupBy("shard"), "shard long, segment int, "
    anchors = shards.applyInArrow(lambda t: anchor_lists(t, window, ranges), of + "range int, codes binary")
    common = anchors.groupBy("range").applyInArrow(common_anchors, of + "range int, codes binary")
    blocks = shards.cogroup(common.groupBy("shard")).applyInArrow(
        lambda t, n: block_lists(t, n, window, ranges), of + "range int, codes binary, keys binary, docs binary")
    known = blocks.groupBy("range").applyInArrow(common_blocks, of + "settled binary, docs binary, varied binary")
    names, kinds = "shard segment range keys docs windows known places numbers", [pa.int64(), pa.int32(), pa.int32(), *[pa.binary()] * 6]

    def compare(shard, notes):
        notes = by_segment(notes)
        return table_of([(shard.column("shard")[0].as_py(), k, *r) for k, _, s in segments_of(shard, window)
                         for r in repeated_windows(s, notes.get(k, []), window, ranges)], names, kinds)

    found = stored(shards.cogroup(known.groupBy("shard")).applyInArrow(
        compare, of + "range int, keys binary, docs binary, windows binary, known binary, places binary, numbers binary"), "repeated-windows")
    outside = (found.where("range >= 0").select("shard", "segment", "range", "keys", "docs", "windows").groupBy("range")
               .applyInArrow(smallest_documents, of + "windows binary, docs binary"))
    notes = (found.where("range < 0").select("shard", "segment", "known", "places", "numbers")
             .unionByName(outside, allowMissingColumns=True))
    return shards.cogroup(notes.groupBy("shard")).applyInArrow(
        lambda t, n: cut_texts(t, n, window), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
