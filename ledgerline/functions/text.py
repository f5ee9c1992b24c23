"""Text helpers: splitting with trailing empty fields removed, strict integer reading."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer as stored in text: optional minus sign and digits, nothing else.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def split_trimmed(col: Column, delimiter: str) -> Column:
    """Split on a literal delimiter after removing trailing delimiters.

    This is the field rule of Java's ``String.split``: trailing empty fields vanish,
    leading and inner empty fields stay.  An empty text gives one empty field.
    """
    if len(delimiter) == 1:
        # one character: a plain right-trim, no regular expression over the whole text
        trimmed = F.rtrim(col, F.lit(delimiter))
    else:
        trimmed = F.regexp_replace(col, f"(?:{re.escape(delimiter)})+$", "")
    return F.split(trimmed, re.escape(delimiter), -1)


def as_long(col: Column) -> Column:
    """Read text as a 64-bit integer; null when it is not one (or out of range)."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))


def as_account_id(col: Column) -> Column:
    """Read integer text as an account number, ``decimal(20,0)``."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("decimal(20,0)"))


def all_digits(col: Column) -> Column:
    return col.rlike(r"^[0-9]+\z")
