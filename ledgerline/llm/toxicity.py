"""Toxicity by non-negative positive-unlabelled learning.

Only some toxic documents are confirmed; all other text is unlabelled and holds further toxic
documents.  A linear model on the words present in a document is trained with the class-prior
corrected risk  prior * P(loss as toxic) + max(0, U(loss as clean) - prior * P(loss as clean)),
where P and U are means over the confirmed and the unlabelled sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import labelled_sample, map_texts, sigmoid, word_codes

BUCKETS = 1 << 20
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def present_words(text: str | None) -> np.ndarray:
    """Hash buckets of the distinct lower-cased words of a text; digits and ASCII signs part words."""
    return np.unique(word_codes((text or "").lower(), BUCKETS, LETTERS_ONLY))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; a text without words gets the bias alone."""
        return float(sigmoid(self.weights[present_words(text)].sum() + self.bias))


def telling_words(positive: list[np.ndarray], unlabelled: list[np.ndarray], least_z: float) -> np.ndarray:
    """Words in at least two confirmed documents, and in more of them, by ``least_z`` standard
    deviations, than their share of the unlabelled documents lets expect."""
    in_p = np.bincount(np.concatenate(positive), minlength=BUCKETS)
    in_u = np.bincount(np.concatenate(unlabelled), minlength=BUCKETS)
    share = (in_u + 1) / (len(unlabelled) + 2)
    z = (in_p - len(positive) * share) / np.sqrt(len(positive) * share * (1 - share))
    return np.flatnonzero((in_p >= 2) & (z >= least_z))


def train(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300,
          rate: float = 0.05, decay: float = 1e-4, least_z: float = 6.0) -> ToxicityModel:
    """Fit the weights of the telling words by full-batch gradient steps on the non-negative risk.

    Copies in a sample count once.  Without confirmed examples every text scores near 0.
    """
    positive, unlabelled = [list({d.tobytes(): d for d in part}.values()) for part in (positive, unlabelled)]
    weights = np.zeros(BUCKETS, np.float32)
    if not positive or not unlabelled:
        return ToxicityModel(weights, -5.0)
    vocabulary = telling_words(positive, unlabelled, least_z)
    docs = [np.searchsorted(vocabulary, d[np.isin(d, vocabulary)]) for d in positive + unlabelled]
    column = np.concatenate(docs)
    row = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    w, bias = np.zeros(len(vocabulary)), float(np.log(prior / (1 - prior)))
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    n_p, n_u = len(positive), len(unlabelled)
    for step in range(1, steps + 1):
        p = np.minimum(sigmoid(np.bincount(row, w[column], len(docs)) + bias), 1 - 1e-9)
        # logistic loss: its slope is p - 1 where toxic is right and p where clean is right
        clean_risk = np.mean(-np.log1p(-p[n_p:])) - prior * np.mean(-np.log1p(-p[:n_p]))
        grad = np.zeros(len(docs))
        if clean_risk >= 0:
            grad[:n_p] = -prior / n_p
            grad[n_p:] = p[n_p:] / n_u
        else:  # the clean part is overfitted: step back on it
            grad[:n_p] = prior * p[:n_p] / n_p
            grad[n_p:] = -p[n_p:] / n_u
        g = np.append(np.bincount(column, grad[row], len(w)) + decay * w / len(w), grad.sum())
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        w, bias = w - move[:-1], bias - move[-1]
    weights[vocabulary] = w
    return ToxicityModel(weights, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_positive: int = 3000, max_unlabelled: int = 6000,
                 prior: float | None = None) -> ToxicityModel:
    """Train on at most ``max_positive`` confirmed toxic documents and ``max_unlabelled`` others.

    ``labels`` has doc_id and toxic.  The class prior is the toxic share of the label rows, if it
    is not given.  The unlabelled sample is drawn from all of ``docs`` by a hash of the id.
    """
    def words(sample: DataFrame) -> list[np.ndarray]:
        """Distinct words of each sampled document, counted on the executors, in order of doc_id."""
        found = map_texts(sample, lambda texts: [[present_words(t).astype(np.int32) for t in texts]],
                          "words array<int>", ["doc_id"]).toArrow().sort_by("doc_id")
        return [w.values.to_numpy() for w in found["words"]]

    if prior is None:
        prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    modulus = max(1, docs.count() // max_unlabelled)
    others = docs.where(F.pmod(F.xxhash64(F.lit("unlabelled"), "doc_id"), F.lit(modulus)) == 0)
    return train(words(labelled_sample(docs, labels, "toxic", 1, max_positive)),
                 words(others.select("doc_id", "text").limit(2 * max_unlabelled)),
                 float(min(max(prior, 0.001), 0.9)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: doc_id, score (0 to 1, higher for toxic texts), predicted (1 from 0.5 on).

    Whole texts are scored; null and empty texts get the model's bias.  Repeated rows are scored
    each, other columns are ignored, and an empty table gives an empty result.
    """
    scored = map_texts(docs, lambda texts: [[model.score(t) for t in texts]], "score double", ["doc_id"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

