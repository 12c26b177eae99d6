"""Parsing of the exports' locale-formatted text into typed values.

Each parser has two forms. The lenient form (``parse_*``) yields NULL for a
value that does not parse, so validation jobs can count failures. The strict
form (``strict_*``) raises at run time, which is how a load must behave when a
value is bad: the whole job fails instead of storing a silent NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trilha.functions.text import _col, blank_to_null, trim_spaces
from trilha.schemas import AMOUNT, DATE, REQUIRED, TEXT, UNSIGNED

# Day and month of one or two digits, four-digit year: '1/3/2025', '01/03/2025'.
DATE_TEXT_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_FORMAT = "d/M/yyyy"
# A leg sequence is decimal digits only; leading zeros allowed.
UNSIGNED_TEXT_PATTERN = r"\A[0-9]+\z"


def decimal_text(c: Column | str) -> Column:
    """Brazilian amount text to a plain decimal literal: every '.' removed, ',' becomes '.'."""
    return F.translate(_col(c), ",.", ".")


def parse_amount(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """'1.272,97' -> 1272.97; '1272.97' -> 127297.00; NULL when blank, malformed or too wide.

    A third decimal rounds half away from zero, as Spark's decimal cast does.
    """
    return decimal_text(blank_to_null(c)).try_cast(f"decimal({precision},{scale})")


def parse_date(c: Column | str) -> Column:
    """Day/month/four-digit year to a date; NULL when blank or not a real date."""
    t = blank_to_null(c)
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.try_to_date(t, DATE_FORMAT))


def parse_unsigned(c: Column | str) -> Column:
    """Digits only, fitting a 32-bit signed int; NULL otherwise (signs and fractions included)."""
    t = blank_to_null(c)
    return F.when(t.rlike(UNSIGNED_TEXT_PATTERN), t.try_cast("int"))


def _strict(parsed: Column, source: Column | str, what: str) -> Column:
    t = blank_to_null(source)
    return F.when(t.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid {what}: '"), t, F.lit("'")))
    )


def strict_amount(c: Column | str) -> Column:
    return _strict(parse_amount(c), c, "amount")


def strict_date(c: Column | str) -> Column:
    return _strict(parse_date(c), c, "date")


def strict_unsigned(c: Column | str) -> Column:
    return _strict(parse_unsigned(c), c, "sequence")


def clean_column(name: str, kind: str, strict: bool = True) -> Column:
    """The Silver value of a raw text column of the given kind, named like the column."""
    if kind == REQUIRED:
        return trim_spaces(name).alias(name)
    if kind == TEXT:
        return blank_to_null(name).alias(name)
    if kind == DATE:
        return (strict_date(name) if strict else parse_date(name)).alias(name)
    if kind == AMOUNT:
        return (strict_amount(name) if strict else parse_amount(name)).alias(name)
    if kind == UNSIGNED:
        return (strict_unsigned(name) if strict else parse_unsigned(name)).alias(name)
    raise ValueError(f"unknown column kind {kind!r}")
