"""Quality rules judged by an isolation forest.

Each document is reduced to counts that quality rules use (words, signs, repeated lines and
phrases, capitals).  Two fixed rules reject very short and very repetitive texts.  Of the rest,
an isolation forest finds the anomalous ones: random splits isolate them after fewer steps than
ordinary documents (Liu, Ting and Zhou, 2008).  How short a path is too short is calibrated on
labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import labelled_sample, map_texts

BLANKS = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STOPS = b"!?"
PHRASE = 5
DEPTH = 9
TREES, TREE_ROWS = 100, 256
MARGIN = 0.25
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_stops"]
COUNTS_DDL = ", ".join(f"{c} long" for c in COUNTS)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a phrase of five words which occurs at least twice, first places included."""
    if len(words) <= PHRASE:
        return 0
    code = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - PHRASE + 1
    phrase = np.zeros(n, np.uint64)
    for i in range(PHRASE):
        phrase = (phrase ^ code[i:n + i]) * np.uint64(0x9E3779B97F4A7C15)
        phrase ^= phrase >> np.uint64(29)
    ordered = np.sort(phrase)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(phrase, again))
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + PHRASE, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


def count_rules(text: str | None) -> tuple[int, ...]:
    """The counts of ``COUNTS`` for one text; a null text is an empty one."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    without = lambda signs: len(data) - len(data.translate(None, signs))
    return (len(words), len(text or "") - without(BLANKS), without(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), without(CAPITALS), without(STOPS))


def features(counts: np.ndarray) -> np.ndarray:
    """Rates from counts (one row per document), on scales where random splits are meaningful."""
    words, chars, symbols, dup, repeated, lines, capitals, stops = np.maximum(counts.T, 0).astype(float)
    word, char, line = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.stack([np.log(char / word), np.sqrt(symbols / char), dup / line, repeated / word,
                     np.sqrt(capitals / char), np.sqrt(stops / word)], axis=1)


def expected_path(n):
    """Mean path length of an unsuccessful search in a binary tree of ``n`` rows."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1),
                    np.where(n == 2, 1.0, 0.0))


@dataclass
class IsolationForest:
    """Trees as arrays: node i of a tree has the children 2i+1 and 2i+2; a leaf has feature -1."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    rows: int
    threshold: float = 1.0

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score of each row, 0 to 1: higher for shorter mean paths."""
        total, every = np.zeros(len(x)), np.arange(len(x))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.zeros(len(x), np.int64)
            while (inner := feature[node] >= 0).any():
                f = feature[node]
                node = np.where(inner, 2 * node + 1 + (x[every, f] >= split[node]), node)
            total += path[node]
        return 2.0 ** (-total / len(self.feature) / max(float(expected_path(self.rows)), 1.0))


def grow(x: np.ndarray, trees: int = TREES, rows: int = TREE_ROWS, seed: int = 11) -> IsolationForest:
    """A forest over the rows ``x``; each tree splits a sample of ``rows`` at random values.

    Splits may fall up to ``MARGIN`` outside a node's values: ordinary documents often have no
    sign or capital at all, and a value they never take must part a document from them at once.
    """
    random = np.random.default_rng(seed)
    rows = min(rows, len(x))
    shape = (trees, 2 ** (DEPTH + 1) - 1)
    forest = IsolationForest(np.full(shape, -1), np.zeros(shape), np.zeros(shape), rows)
    for t in range(trees):
        stack = [(0, 0, x[random.choice(len(x), rows, replace=False)])]
        while stack:
            node, level, part = stack.pop()
            if level == DEPTH or len(part) <= 1:
                forest.path[t, node] = level + expected_path(len(part))
                continue
            f = random.integers(x.shape[1])
            at = random.uniform(part[:, f].min() - MARGIN, part[:, f].max() + MARGIN)
            forest.feature[t, node], forest.split[t, node] = f, at
            high = part[:, f] >= at
            stack += [(2 * node + 1, level + 1, part[~high]), (2 * node + 2, level + 1, part[high])]
    return forest


def calibrate(good: tuple[np.ndarray, np.ndarray], bad: tuple[np.ndarray, np.ndarray], loss: float) -> float:
    """The score from which documents are rejected: the one that parts good from bad best, while at
    most the share ``loss`` of the good ones is rejected.

    ``good`` and ``bad`` are ascending scores and how many documents have each.
    """
    scores, ends = good[0], np.cumsum(good[1])
    if not len(scores):
        return 1.01
    place = (1 - loss) * (ends[-1] - 1)
    low, high = scores[np.searchsorted(ends, [np.floor(place), np.ceil(place)], side="right")]
    floor = float(low + (place % 1) * (high - low)) + 1e-9
    if not len(bad[0]):
        return floor
    steps = np.unique(np.concatenate([[floor], bad[0][bad[0] > floor]]))
    below = lambda side: np.concatenate([[0], np.cumsum(side[1])])[np.searchsorted(side[0], steps)] / side[1].sum()
    best = steps[int(np.argmax(below(good) - below(bad)))]
    under = scores[scores < best]
    return float((best + max(under.max(initial=0.0), floor - 1e-9)) / 2) if len(under) else float(best)


def base_failed(counts: np.ndarray) -> np.ndarray:
    """The fixed rules: fewer than 10 words, or over a fifth of the words in repeated phrases."""
    return (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])


def fit_rules(docs: DataFrame, labels: DataFrame, loss: float = 0.002) -> IsolationForest:
    """Grow the forest on documents labelled good, and calibrate it on all labelled documents.

    Each tree of such a forest takes ``TREE_ROWS`` random documents, so no more are fetched than all trees
    take together.  The threshold comes from the scores of all labelled documents, counted in steps of
    0.00001 (rounded up, so that no more good ones are lost than counted).  ``labels`` has doc_id and quality (0 or 1).  Without labelled good documents the forest
    rejects nothing and only the fixed rules hold.
    """
    part = labelled_sample(docs, labels, "quality", 1, TREES * TREE_ROWS)
    rows = map_texts(part, count_columns, COUNTS_DDL, ["doc_id"]).toArrow().sort_by("doc_id")
    counts = np.array([rows[c].to_numpy() for c in COUNTS], np.int64).reshape(len(COUNTS), -1).T
    good = features(counts[~base_failed(counts)])
    forest = grow(good if len(good) else np.zeros((1, 6)))

    quality = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    found = (judge_quality(docs, forest).where("not base_failed").select("doc_id", (F.ceil(F.col("anomaly") * 100_000) / 100_000).alias("score"))
             .join(quality, "doc_id").groupBy("quality", "score").agg(F.count("*").alias("n"))).toArrow().sort_by("score")
    label, score, n = (found[c].to_numpy() for c in ("quality", "score", "n"))
    forest.threshold = calibrate(*((score[label == value], n[label == value]) for value in (1, 0)), loss)
    return forest


def count_columns(texts: list[str | None]) -> list:
    return list(zip(*map(count_rules, texts))) or [[] for _ in COUNTS]


def judge_quality(docs: DataFrame, forest: IsolationForest, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: doc_id) with each document's rule counts, anomaly (the forest's
    score), base_failed and kept.

    Counts cover whole texts; a null or empty text has no word and fails.  Repeated rows are judged
    each; an empty table gives an empty result.  An input column named like a result is replaced.
    """
    def judge(texts):
        columns = count_columns(texts)
        counts = np.array(columns, np.int64).reshape(len(COUNTS), -1).T
        anomaly, failed = forest.score(features(counts)), base_failed(counts)
        return [*columns, anomaly, failed, ~failed & (anomaly < forest.threshold)]

    return map_texts(docs, judge, f"{COUNTS_DDL}, anomaly double, base_failed boolean, kept boolean",
                     keep or ["doc_id"])


def drop_poor_documents(docs: DataFrame, forest: IsolationForest) -> DataFrame:
    """``docs`` without the documents that the rules reject; all columns stay as they are."""
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"])
    return judge_quality(row, forest, ["row"]).where("kept").select("row.*")
