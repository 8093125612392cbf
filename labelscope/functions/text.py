"""Text measures of post bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units (characters outside the BMP count twice)."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def _count_of(c: Column, char_class: str) -> Column:
    """How many characters of ``c`` match ``char_class``, without building a new string."""
    return F.regexp_count(c, F.lit(char_class))


def raw_csv_length(c: Column | str) -> Column:
    """Length of a text field as it stands in a quoted CSV export.

    UTF-16 units without CR and LF, plus one per double quote (quotes are
    doubled on export), plus 2 for the enclosing quotes when the text holds a
    comma, quote, CR or LF. One UTF-16 encoding and two counting scans keep
    it to a few linear passes over the text, with no rewritten copies.
    """
    c = F.col(c) if isinstance(c, str) else c
    breaks = _count_of(c, "[\r\n]")
    quotes = _count_of(c, '"')
    needs_quotes = (breaks > 0) | (quotes > 0) | (F.instr(c, ",") > 0)
    enclosing = F.when(needs_quotes, 2).otherwise(0)
    return (utf16_length(c) - breaks + quotes + enclosing).cast("int")


def code_point_length(c: Column | str) -> Column:
    """Number of Unicode code points."""
    c = F.col(c) if isinstance(c, str) else c
    return F.length(c).cast("int")
