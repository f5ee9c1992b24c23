"""Text quality from supervised subword embeddings.

Each word and each character n-gram is hashed to a learned vector; a document is the mean of
its vectors, and a softmax layer on it gives the class probabilities.  The vectors and the
layer are trained together by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import labelled_sample, map_texts, sigmoid, word_codes

BUCKETS = 1 << 17
GRAM_SIZES = (2, 4)
SAME_AGAIN = 0  # bucket of the pair "a word and the same word again", whatever the word


def subwords(text: str | None) -> np.ndarray:
    """Hash buckets of a text's words and character n-grams, repeats included."""
    text = text or ""
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    words = word_codes(text, BUCKETS)
    parts = [words, np.full(int((words[1:] == words[:-1]).sum()), SAME_AGAIN, np.uint32)]
    for n in GRAM_SIZES:
        if len(chars) >= n:
            code = np.full(len(chars) - n + 1, n, np.uint32)
            for i in range(n):
                code = (code ^ chars[i:len(chars) - n + 1 + i]) * np.uint32(0x9E3779B1)
            parts.append((code >> np.uint32(15)) % np.uint32(BUCKETS))
    return np.concatenate(parts)


@dataclass
class QualityModel:
    """A trained model, folded for scoring: as the document vector is a mean and the output is
    linear, one number per hash bucket holds all that the class probability needs."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of label 1.  A text without any subword gets the bias alone."""
        found = subwords(text)
        return float(sigmoid((self.weights[found].mean() if len(found) else 0.0) + self.bias))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], dim: int = 8, epochs: int = 6,
          rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Fit embeddings and softmax layer on (buckets, their counts, label 0 or 1) of each document.

    Without examples the model gives 0.5 for every text.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    output, bias = np.zeros((dim, 2), np.float32), np.zeros(2, np.float32)
    steps = max(1, epochs * len(examples))
    for step in range(epochs * len(examples)):
        if step % len(examples) == 0:
            order = random.permutation(len(examples))
        buckets, counts, label = examples[order[step % len(examples)]]
        if not len(buckets):
            continue
        share = (counts / counts.sum()).astype(np.float32)
        mean = share @ vectors[buckets]
        logits = mean @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[label] -= 1
        lr = rate * (1 - step / steps)
        back = output @ error
        output -= lr * np.outer(mean, error)
        bias -= lr * 0.1 * error
        # rare subwords of long texts get useful steps too: the step follows the root of the share
        vectors[buckets] -= lr * np.outer(np.sqrt(share), back)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32) if examples
                        else np.zeros(BUCKETS, np.float32), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 4000) -> QualityModel:
    """Train on at most ``max_documents`` labelled documents, half of them of either label.

    ``labels`` has doc_id and quality (0 or 1; nulls are skipped).  Subwords are counted on the
    executors; the driver receives the counts of the bounded sample.
    """
    def count(texts):
        pairs = [np.unique(subwords(t), return_counts=True) for t in texts]
        return [[p[0].astype(np.int32) for p in pairs], [p[1].astype(np.int32) for p in pairs]]

    both = None
    for value in (0, 1):
        part = labelled_sample(docs, labels, "quality", value, max_documents // 2)
        part = map_texts(part, count, "buckets array<int>, counts array<int>", ["doc_id"])
        part = part.withColumn("label", F.lit(value))
        both = part if both is None else both.unionByName(part)
    rows = both.toArrow()
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    buckets, counts, label = rows["buckets"].combine_chunks(), rows["counts"].combine_chunks(), rows["label"]
    return train([(buckets[i].values.to_numpy(), counts[i].values.to_numpy(), label[i].as_py())
                  for i in map(int, order)])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per document: doc_id, score (0 to 1, higher for better texts), predicted (1 from 0.5 on).

    Whole texts are scored; null and empty texts get the model's bias.  Repeated rows are scored
    each, other columns are ignored, and an empty table gives an empty result.
    """
    scored = map_texts(docs, lambda texts: [[model.score(t) for t in texts]], "score double", ["doc_id"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
