"""Evaluate expensive derived columns exactly once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` so that each is computed once per row, even when later filters test it.

    Catalyst pushes a filter below the projection that defines the column it tests and
    substitutes the definition, so a filter on a parsed field would parse every row a
    second time.  Producing the columns from a one-element ``inline`` generator keeps
    filters on them above the generator, where they read the computed value.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))
