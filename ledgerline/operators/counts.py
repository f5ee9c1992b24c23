"""Word counts over free text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import split_trimmed


def words(text):
    """Words of a text cut at every U+0020 space.

    Trailing empty pieces are dropped, leading and inner ones are the empty word; a
    non-empty text of only spaces has no words, an empty text is one empty word.
    """
    only_spaces = (text != "") & (F.rtrim(text) == "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(split_trimmed(text, " "))


def word_count(docs: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of each distinct word, case-sensitive, no normalization.

    Counting is combined map-side, so a very common word shuffles one partial count
    per task.
    """
    return (docs.where(F.col(column).isNotNull())
            .select(F.explode(words(F.col(column))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
