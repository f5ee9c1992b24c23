"""Language identification by cross-parsing entropy.

Labelled text of each language is held in a suffix automaton, which accepts exactly the
substrings of that text.  A document is parsed greedily into the longest phrases that occur in
the labelled text; the fewer phrases a language needs, normalised by the size of its labelled
text, the closer the document is to it (Ziv and Merhav, 1993).

The automata are laid out as dense transition tables in which a missing transition restarts the
parse, so that numpy advances thousands of text blocks by one character at a time.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import map_texts

UNDETERMINED = "und"
BLOCK = 128  # characters that are parsed in one go; a phrase ends where its block ends
PAD, UNKNOWN, BLANK = 0, 1, 2  # character classes; letters follow


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``symbols``; state 0 starts."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            found = moves[at][symbol]
            if length[found] == length[at] + 1:
                link[state] = found
            else:
                clone = len(moves)
                moves.append(dict(moves[found]))
                length.append(length[at] + 1)
                link.append(link[found])
                while at >= 0 and moves[at].get(symbol) == found:
                    moves[at][symbol] = clone
                    at = link[at]
                link[found] = link[state] = clone
        last = state
    return moves


def parse_table(symbols: np.ndarray, classes: int) -> np.ndarray:
    """The greedy parse as a table: entry [state * classes + symbol] is twice the next state's
    offset, plus 1 where a new phrase starts."""
    moves = suffix_automaton(symbols.tolist())
    first = np.zeros(classes, np.int32)
    for symbol, state in moves[0].items():
        first[symbol] = state
    table = np.tile(first * classes * 2 + 1, (len(moves), 1))
    for state, row in enumerate(moves):
        table[state, list(row)] = np.fromiter(row.values(), np.int32, len(row)) * classes * 2
    table[:, PAD] = np.arange(len(moves)) * classes * 2
    return table.reshape(-1).astype(np.int32)


@dataclass
class LanguageModel:
    languages: list[str]
    tables: list[np.ndarray]
    bits: list[float]  # of a phrase: log2 of the labelled text's length
    class_of: np.ndarray  # by code point
    classes: int

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The best language of each text and its score: the runner-up's share of the bits needed
        by the two best, twice less one half or more; 0 for an undetermined text."""
        codes = [self.class_of[code_points(t or "")] for t in texts]
        lettered = [bool((c > BLANK).any()) or any(map(str.isalpha, t or "")) for c, t in zip(codes, texts)]
        blocks = np.array([max(1, -(-len(c) // BLOCK)) for c in codes])
        starts = np.concatenate([[0], np.cumsum(blocks)])
        flat = np.zeros(starts[-1] * BLOCK, np.uint8)
        for c, start in zip(codes, starts):
            flat[start * BLOCK:start * BLOCK + len(c)] = c
        steps = np.ascontiguousarray(flat.reshape(-1, BLOCK).T)
        needed = np.empty((len(self.languages), len(texts)))
        for k, (table, bits) in enumerate(zip(self.tables, self.bits)):
            offset, phrases = np.zeros(starts[-1], np.int32), np.ones(starts[-1], np.int32)
            for symbols in steps:
                entry = table.take(offset + symbols)
                phrases += entry & 1
                offset = entry >> 1
            needed[k] = np.add.reduceat(phrases, starts[:-1]) * bits
        order = np.argsort(needed, axis=0, kind="stable")
        best = order[0]
        at = np.arange(len(texts))
        low, next_low = needed[best, at], needed[order[min(1, len(order) - 1)], at]
        return ([self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)],
                np.where(lettered, next_low / (low + next_low), 0.0).tolist())


def build_model(samples: dict[str, list[str]]) -> LanguageModel:
    """Automata over the sample texts of each language."""
    points = {lang: np.concatenate([code_points(t + "\n") for t in texts]) for lang, texts in samples.items()}
    letters, counts = np.unique(np.concatenate([[32], *points.values()]).astype(np.uint32), return_counts=True)
    is_letter = np.array([chr(c).isalpha() for c in letters])
    letters = np.sort(letters[is_letter][np.argsort(-counts[is_letter], kind="stable")][:250])
    class_of = np.full(0x110000, UNKNOWN, np.uint8)
    class_of[:128] = BLANK
    class_of[letters] = BLANK + 1 + np.arange(len(letters))
    classes = BLANK + 1 + len(letters)
    languages = sorted(samples)
    return LanguageModel(languages, [parse_table(class_of[points[lang]], classes) for lang in languages],
                         [float(np.log2(len(points[lang]) + 1)) for lang in languages], class_of, classes)


def sample_texts(docs: DataFrame, documents: int, longest: int) -> DataFrame:
    """At most ``documents`` different texts of each language in ``docs``: lang, place, text.

    Each text falls into one of ``documents`` slots of its language by its hash, and the text with the
    least place in the slot is taken.  Least places are combined on the executors, so what leaves a task
    grows with the number of languages only.  A text of over ``longest`` characters is taken only if it
    is the shortest of a language that has no shorter ones.
    """
    beyond = 1 << 62
    size = F.length("text")
    placed = docs.where("text is not null and lang is not null and text <> ''").select(
        "lang", "text", F.pmod(F.crc32(F.encode("text", "UTF-8")), F.lit(documents)).alias("slot"),
        F.when(size > longest, size + F.lit(beyond)).otherwise(F.shiftrightunsigned(F.xxhash64("text"), 2)).alias("place"))
    least = placed.groupBy("lang", "slot").agg(F.min("place").alias("place"))
    first = F.min("place").over(Window.partitionBy("lang"))
    chosen = least.withColumn("first", first).where((F.col("place") < beyond) | (F.col("place") == F.col("first"))).drop("first")
    return (placed.join(F.broadcast(chosen), ["lang", "slot", "place"])
            .groupBy("lang", "slot", "place").agg(F.min("text").alias("text")).drop("slot"))


def fit_languages(docs: DataFrame, documents_per_language: int = 60, characters: int = 20_000) -> LanguageModel:
    """Build the automata from ``docs`` (text, lang); rows without text or lang are skipped.

    Each language gives whole documents, at most ``documents_per_language`` and up to about
    ``characters`` in all, see :func:`sample_texts`; copies of a text count once.
    """
    samples: dict[str, list[str]] = {}
    sizes: Counter[str] = Counter()
    for row in sorted(sample_texts(docs, documents_per_language, characters // 4).collect()):
        if row.lang not in samples or sizes[row.lang] + len(row.text) <= characters:
            samples.setdefault(row.lang, []).append(row.text)
            sizes[row.lang] += len(row.text)
    return build_model(samples)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, lang_pred (a learned language, or "und" for a text that is null or
    has no letter), score (0 to 1; 0.5 says that two languages fit equally well).

    Whole texts are parsed, other columns are ignored, and repeated rows are judged each.  A model
    learned from an empty table knows no language and finds every text undetermined.
    """
    def predict(texts):
        return model.predict(texts) if model.languages else ([UNDETERMINED] * len(texts), [0.0] * len(texts))

    return map_texts(docs, predict, "lang_pred string, score double", ["doc_id"])
