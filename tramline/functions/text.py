"""Text helpers for message bytes and display strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(c: Column | str) -> Column:
    """Message bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c.cast("string"))


def is_utf8(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.is_valid_utf8(c.cast("string"))


def squeeze_spaces(c: Column | str) -> Column:
    """Trim white space at both ends and make inner runs one space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(c, r"\s+", " "))
