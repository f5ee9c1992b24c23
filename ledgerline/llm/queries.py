"""One function of (spark, base_dir) per corpus operator, with production parameters.

Each reads whole tables from ``base_dir`` (documents, labels, benchmark) and returns one row per
document, piece or pair, as its docstring says.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from . import decontamination, language, licenses, packing, quality_model, quality_rules, ranked_search, simhash, substring_dedup, suffix_dedup, toxicity, vector_codes
from .components import stored
from .text import fold_of, read_corpus


def held_out(column, folds: int, fold: int):
    return fold_of(column, folds) == fold


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, held_out, score, predicted: quality of every text, learned outside the held-out third."""
    docs, labels = read_corpus(spark, base_dir), read_corpus(spark, base_dir, "labels")
    model = quality_model.fit_quality(docs, labels.where(~held_out(F.col("doc_id"), 3, 1)))
    return (quality_model.score_quality(docs, model)
            .select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", "predicted"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score: language of every text, learned outside the held-out third."""
    docs = read_corpus(spark, base_dir)
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"), 3, 1)))
    return (language.identify_language(docs, model)
            .select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "lang_pred", "score"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, n_words and further rule counts, anomaly, base_failed, kept for every document."""
    docs = read_corpus(spark, base_dir)
    return quality_rules.judge_quality(docs, quality_rules.fit_rules(docs, read_corpus(spark, base_dir, "labels")))


def leaked_benchmark_items(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """doc_id, item_id, edits of every document that holds a benchmark item, reworded at most lightly.

    The documents without any are written to the folder ``out`` (default: a new run folder).
    """
    docs = read_corpus(spark, base_dir)
    leaks = stored(decontamination.find_leaks(docs, read_corpus(spark, base_dir, "benchmark")), "benchmark-leaks")
    decontamination.without_leaks(docs, leaks).write.parquet(out or new_run_dir(spark, "documents-without-leaks"))
    return leaks.select("doc_id", "item_id", "edits")


def texts_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256: what is left of each text without repeated passages."""
    found = substring_dedup.remove_repeats(read_corpus(spark, base_dir))
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, held_out, score, predicted: toxicity of every text, learned outside the held-out fifth."""
    docs, labels = read_corpus(spark, base_dir), read_corpus(spark, base_dir, "labels")
    model = toxicity.fit_toxicity(docs.where(~held_out(F.col("doc_id"), 5, 0)),
                                  labels.where(~held_out(F.col("doc_id"), 5, 0)))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", "predicted"))


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id of every document."""
    found = simhash.group_near_copies(read_corpus(spark, base_dir), shingle_words=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset of every piece.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (packing.pack(read_corpus(spark, base_dir), tokenizer)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score of every document."""
    return licenses.label_licenses(read_corpus(spark, base_dir))


def vector_codes_with_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """vec_id, code (16 hex digits), error, label_error, codebooks_sha256 of every usable vector."""
    coded, books = vector_codes.compress_vectors(read_corpus(spark, base_dir, "embeddings"))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                        F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def documents_for_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """item_id, rank, doc_id, score: the 20 best documents for each benchmark item."""
    return ranked_search.rank_documents(read_corpus(spark, base_dir), read_corpus(spark, base_dir, "benchmark"))


def texts_without_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256: every text without repeated strings of 50 bytes."""
    found = suffix_dedup.remove_repeated_strings(read_corpus(spark, base_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
