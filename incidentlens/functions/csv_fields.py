"""Splitting one delivered CSV line into fields, with Spark built-ins only.

A comma separates fields only outside double quotes. The line is cut at its quotes, commas in
every other piece are masked, and then the line is split at the commas that are left. Each step
takes time linear in the line, so junk lines of many thousand characters or fields are cheap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE = '"'
# A masked comma, and the mask's own first character where a line already holds it.
MASK, MASKED_COMMA, MASKED_MASK = "\x01", "\x01c", "\x01m"


def drop_one_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return, if it has one."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(QUOTE), F.lit("")))


def split_fields(text: Column) -> Column:
    """Field values of a line, split at commas outside double quotes and unquoted.

    Lines without a quote, the common case, take a plain ``split``; only lines holding a quote
    go through masking and unquoting, which Spark evaluates without code generation.
    """
    pieces = F.split(F.replace(text, F.lit(MASK), F.lit(MASKED_MASK)), QUOTE, -1)
    masked = F.transform(pieces, lambda x, i: F.when(i % 2 == 1, F.replace(x, F.lit(","), F.lit(MASKED_COMMA))).otherwise(x))

    def restored(field: Column) -> Column:
        return unquote(F.replace(F.replace(field, F.lit(MASKED_COMMA), F.lit(",")), F.lit(MASKED_MASK), F.lit(MASK)))

    quoted = F.transform(F.split(F.array_join(masked, QUOTE), ",", -1), restored)
    return F.when(F.instr(text, QUOTE) == 0, F.split(text, ",", -1)).otherwise(quoted)


def has_unclosed_quote(text: Column) -> Column:
    """True when a quote is still open at the end of the line (an odd number of quotes)."""
    return (quote_count(text) % 2) == 1


def unquote(field: Column) -> Column:
    """A field wrapped in double quotes loses them, and doubled quotes inside become one."""
    quoted = (F.length(field) >= 2) & field.startswith(QUOTE) & field.endswith(QUOTE)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit(QUOTE * 2), F.lit(QUOTE))).otherwise(field)


def field_value(values: Column, position: Column) -> Column:
    """The value at a 1-based position of :func:`split_fields`; null if absent or empty."""
    return F.nullif(F.when(position > 0, F.try_element_at(values, position)), F.lit(""))


def is_int32_text(text: Column) -> Column:
    """Null, or an optionally signed decimal integer within the 32-bit range."""
    return text.isNull() | (text.rlike(r"\A[+-]?[0-9]+\z") & text.try_cast("int").isNotNull())
