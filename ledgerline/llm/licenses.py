"""License notices found by diagonal voting, with DataFrame functions only.

Every run of ``GRAM`` words of a text is joined to the places of the same run in the license
templates.  A match votes for its diagonal, the text position minus the template position: a copied
notice puts many votes on one diagonal, and on neighbouring ones where words were added or left out.
Neighbouring diagonals are merged, and a span counts if its votes cover enough of the template.  Its
words are then compared with the template's: one word more or less can make another license.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that name a license by themselves; they count only word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening words of public license notices, and usual sentences that grant a license.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
    "with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "this work is licensed under the gnu general public license": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
    "public license as published by the free software foundation": "lgpl",
    "this work is licensed under the gnu lesser general public license": "lgpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general "
    "public license as published by the free software foundation": "agpl",
    "this work is licensed under the gnu affero general public license": "agpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this work is licensed under a creative commons attribution noderivatives 4 0 international license": "cc-by-nd",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license": "cc-by-nc-sa",
    "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license": "cc-by-nc-nd",
}

# Words that make another license of a notice, wherever they are added or left out.
DECIDING = ["affero", "commercial", "lesser", "noderivatives", "noderivs", "noncommercial", "sharealike"]


def words_of(text):
    """Lower-cased (A-Z) words of a text column; a null text has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD), "")


def gram_at(words, i):
    return [F.get(words, i + k) for k in range(GRAM)]


def template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """A row per word run of each template: gram (hash), run (its words), template, label, exact, at, grams, deciding (its words
    of ``DECIDING``)."""
    rows = [(n, label, exact, at, len(words) - GRAM + 1, " ".join(words[at:at + GRAM]), words[at:at + GRAM],
             sorted(set(words).intersection(DECIDING)))
            for n, (text, label, exact) in enumerate([(t, x, True) for t, x in phrases.items()] +
                                                     [(t, x, False) for t, x in notices.items()])
            for words in [text.split()] for at in range(len(words) - GRAM + 1)]
    frame = spark.createDataFrame(rows, "template int, label string, exact boolean, at int, grams int, run string, w array<string>, deciding array<string>")
    return frame.withColumn("gram", F.xxhash64(*gram_at(F.col("w"), F.lit(0)))).drop("w")


def find_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  slack: int = 3, coverage: float = 0.7) -> DataFrame:
    """Per license span: doc_id, text_hash, template, label, exact, first_word, last_word, score.

    Phrases must stand word for word; of a notice at least the share ``coverage`` of the word runs
    must match, on diagonals at most ``slack`` words apart, and the span must have the same words of
    ``DECIDING`` as the notice.  Templates have three words or more.
    """
    grams = template_grams(docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    runs = (words.where(F.size("words") >= GRAM)
            .select("doc_id", "text_hash", "words", F.explode(F.sequence(F.lit(0), F.size("words") - GRAM)).alias("i"))
            .select("doc_id", "text_hash", "words", "i", F.xxhash64(*gram_at(F.col("words"), F.col("i"))).alias("gram"),
                    F.concat_ws(" ", *gram_at(F.col("words"), F.col("i"))).alias("found")))
    # the words that decide, where the notice would stand on this diagonal
    begin, length = F.greatest(F.col("i") - F.col("at"), F.lit(0)), F.col("grams") + GRAM - 1
    there = F.array_intersect(F.slice("words", begin + 1, length), F.array(*map(F.lit, DECIDING)))
    votes = (runs.join(F.broadcast(grams), "gram").where("found = run").withColumn("there", F.when(~F.col("exact"), there))
             .groupBy("doc_id", "text_hash", "template", "label", "exact", "grams", "deciding", (F.col("i") - F.col("at")).alias("diagonal"))
             .agg(F.count_distinct("at").alias("votes"), F.min("i").alias("low"), F.max("i").alias("high"), F.max("there").alias("there")))
    by_template = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_template) > slack, F.lit(True))
    return (votes.withColumn("span", F.sum(apart.cast("int")).over(by_template))
            .groupBy("doc_id", "text_hash", "template", "label", "exact", "deciding", "span")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("there")))).alias("there"),
                 F.min("low").alias("first_word"), (F.max("high") + GRAM - 1).alias("last_word"),
                 F.least(F.lit(1.0), F.sum("votes") / F.first("grams")).alias("score"))
            .where(F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(coverage))
            .where(F.col("exact") | (F.col("there") == F.col("deciding"))).drop("span", "there", "deciding"))


def label_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """Per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places of the fixed phrases, first_word and last_word are the smallest and the
    largest word number (from 0) at which one starts, else null.  ``labels`` adds those of the
    notices; both lists are distinct, sorted and comma-joined, and empty if nothing is found.  score
    is the share of the best matching template, 0 without a match.  Null and empty texts have no word.
    """
    found = (find_licenses(docs, phrases, notices).groupBy("doc_id", "text_hash")
             .agg(F.count_if("exact").alias("n_base"), F.min(F.when(F.col("exact"), F.col("first_word"))).alias("first_word"),
                  F.max(F.when(F.col("exact"), F.col("first_word"))).alias("last_word"),
                  F.collect_set(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
                  F.collect_set("label").alias("labels"), F.max("score").alias("score")))
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    same = counted.doc_id.eqNullSafe(found.doc_id) & (counted.text_hash == found.text_hash)
    joined = lambda c: F.coalesce(F.array_join(F.array_sort(c), ","), F.lit("")).alias(c)
    return counted.join(found, same, "left").select(
        counted.doc_id, "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        joined("base_labels"), joined("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
