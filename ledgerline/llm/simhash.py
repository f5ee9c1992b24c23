"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set where most word shingles' hashes have it.  Documents whose fingerprints
differ in few bits are linked; linked documents form groups.

The links come from a binary trie joined with itself: pairs of nodes are walked down together,
the bits in which they differ are added up, and a pair beyond the bit budget is dropped with all
that is below it.  To spread the walk, the bits are cut into blocks.  As many blocks as the budget
can touch, and two more, leave two blocks equal in every link, so each fingerprint goes to the
subtries of all pairs of blocks, and a link is searched where its first two equal blocks lead.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components, cut_lineage
from .text import map_texts

BITS = 64
PAIRS_AT_A_TIME = 1 << 18


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of the XXH64 hashes of all word shingles, as a signed 64-bit number.

    A-Z are lower-cased, blanks part words.  A text with fewer words is one shingle; a text without
    words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle_words, len(words))
    shingles = [joined[a:b] for a, b in zip(starts[:len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist())]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(shingles))
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 4096):
        block = hashes[part:part + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def block_edges(distance: int) -> list[int]:
    """Bit positions, from the highest bit, at which the blocks start and end."""
    blocks = distance + 2
    return [round(BITS * i / blocks) for i in range(blocks + 1)]


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the groups of the rows ``a`` with those of ``b``; labels are the least row of a group."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return label
        np.minimum.at(label, high, low)
        while (label != (upper := label[label])).any():
            label = upper


def walk_trie(prints: np.ndarray, groups: np.ndarray, pairs: np.ndarray, distance: int) -> np.ndarray:
    """Label rows that links of at most ``distance`` bits connect within their subtrie.

    ``prints`` (uint64) are distinct and sorted within each subtrie; ``groups`` gives where the
    subtries start, and the end; ``pairs`` the two equal blocks (first, second) of each subtrie.
    Node pairs whose rows are all connected already are dropped, so a dense group of near-copies
    doesn't cost all its pairs.
    """
    label = np.arange(len(prints))
    edges = block_edges(distance)
    ones = [None] * BITS
    roots = np.flatnonzero(np.diff(groups) > 1)
    lo, hi = groups[roots].astype(np.int64), groups[roots + 1].astype(np.int64)
    zero = np.zeros(len(roots), np.int8)
    # a node pair: rows of either node, differing bits so far and up to the current block, equal blocks
    stack = [(0, np.stack([lo, hi, lo, hi]), zero, zero, pairs[roots])]
    run = np.arange(1, len(prints) + 1)
    while stack:
        level, nodes, errors, before, equal = stack.pop()
        if nodes.shape[1] > PAIRS_AT_A_TIME:
            for part in range(0, nodes.shape[1], PAIRS_AT_A_TIME):
                cut = slice(part, part + PAIRS_AT_A_TIME)
                stack.append((level, nodes[:, cut], errors[cut], before[cut], equal[cut]))
            continue
        if level in edges and level:
            block = edges.index(level) - 1
            free = (block < equal[:, 1]) & (block != equal[:, 0])
            stay = ~free | (errors > before)  # else an earlier pair of blocks has this link
            nodes, errors, equal = nodes[:, stay], errors[stay], equal[stay]
            before = errors
        joined = (label[nodes[0]] == label[nodes[2]]) & (run[nodes[0]] >= nodes[1]) & (run[nodes[2]] >= nodes[3])
        alone = (nodes[0] == nodes[2]) & (nodes[1] - nodes[0] == 1)
        nodes, errors, before, equal = nodes[:, ~(joined | alone)], *(x[~(joined | alone)] for x in (errors, before, equal))
        if not nodes.shape[1]:
            continue
        if level == BITS:
            label = merge(label, nodes[0], nodes[2])
            change = np.append(np.flatnonzero(label[1:] != label[:-1]) + 1, len(label))
            run = change[np.searchsorted(change, np.arange(len(label)), side="right")]
            continue
        if ones[level] is None:
            bit = (prints >> np.uint64(BITS - 1 - level)) & np.uint64(1)
            ones[level] = np.concatenate([[0], np.cumsum(bit, dtype=np.int64)]).astype(np.int32)
        count = ones[level]
        a0, a2, b0, b2 = nodes
        a1, b1 = a2 - (count[a2] - count[a0]), b2 - (count[b2] - count[b0])
        same = a0 == b0
        children = [(a0, a1, b0, b1, 0, None), (a1, a2, b1, b2, 0, None), (a0, a1, b1, b2, 1, None), (a1, a2, b0, b1, 1, ~same)]
        parts = []
        for c0, c1, d0, d1, more, only in children:
            stay = (c1 > c0) & (d1 > d0) & (errors + more <= distance)
            stay = stay if only is None else stay & only
            parts.append((np.stack([c0[stay], c1[stay], d0[stay], d1[stay]]), errors[stay] + np.int8(more), before[stay], equal[stay]))
        stack.append((level + 1, np.concatenate([p[0] for p in parts], axis=1),
                      *(np.concatenate([p[i] for p in parts]) for i in (1, 2, 3))))
    return label


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect the distinct ``prints`` (column fp) as all pairs within ``distance``
    bits would: each subtrie gives a star for each connected group, not all its pairs."""
    edges = block_edges(distance)
    value = [F.shiftrightunsigned(F.shiftleft("fp", a), BITS - (b - a)) for a, b in zip(edges, edges[1:])]
    choices = list(combinations(range(len(value)), 2))
    keys = F.array(*[F.struct(F.lit(i).cast("byte").alias("i"), F.lit(j).cast("byte").alias("j"), value[i].alias("x"), value[j].alias("y"))
                     for i, j in choices])
    spread = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.*")

    def connect(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        fp = table["fp"].to_numpy().view(np.uint64)
        i, j, x, y = (table[c].to_numpy().astype(np.int64) for c in "ijxy")
        order = np.lexsort([fp, y, x, j, i])
        fp, i, j, x, y = (v[order] for v in (fp, i, j, x, y))
        new = np.flatnonzero(np.concatenate([[True], (np.diff(i) != 0) | (np.diff(j) != 0) | (np.diff(x) != 0) | (np.diff(y) != 0)]))
        label = walk_trie(fp, np.append(new, len(fp)), np.stack([i[new], j[new]], axis=1), distance)
        linked = np.flatnonzero(label != np.arange(len(label)))
        signed = fp.view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[label[linked]])], ["a", "b"])

    return spread.repartition("i", "j", "x", "y").mapInArrow(connect, "a long, b long")


def group_near_copies(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Per document: doc_id, text_hash, fp (fingerprint, signed), root (a fingerprint that names the
    group) and component_id, the least doc_id among the documents reachable over links of at most
    ``distance`` differing bits.

    Null and empty texts have fingerprint 0 and are linked like others.  Copies share a fingerprint
    and enter the search once.  Repeated rows stay; a group of null ids only has a null component_id.
    """
    def prints(texts):
        return [[fingerprint(t, shingle_words) for t in texts]]

    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = cut_lineage(map_texts(hashed, prints, "fp long", ["doc_id", "text_hash"]))
    distinct = found.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = components(fingerprint_links(distinct.select("fp"), distance))
    rooted = (distinct.join(roots, distinct.fp == roots.node, "left")
              .select("fp", "least", F.coalesce("root", "fp").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return (found.join(rooted.join(least, "root").select("fp", "root", "component_id"), "fp")
            .select("doc_id", "text_hash", "fp", "root", "component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near-copies, the one with the least doc_id.

    Of rows that repeat that id one stays, and of a group without any id one text; all columns stay
    as they are.
    """
    groups = cut_lineage(group_near_copies(docs, shingle_words, distance))
    chosen = groups.where("doc_id = component_id").select("doc_id").distinct()
    nameless = (groups.where("component_id is null").groupBy("root").agg(F.min("text_hash").alias("__text_hash"))
                .select("__text_hash"))
    others = (docs.where("doc_id is null").withColumn("__text_hash", F.xxhash64("text"))
              .join(nameless, "__text_hash", "left_semi").dropDuplicates(["__text_hash"]))
    return (docs.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
            .unionByName(others.select(docs.columns)))
