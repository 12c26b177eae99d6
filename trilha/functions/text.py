"""Text column functions: trimming, blank handling, labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Lower-case accented Latin letters and their base letters, derived from Unicode.

    A letter is included when its canonical decomposition is one base letter
    followed only by combining marks (so 'ã' -> 'a', 'ç' -> 'c'); the Latin
    blocks U+00C0-U+024F and U+1E00-U+1EFF are covered.
    """
    accented, plain = [], []
    for cp in [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        ch = chr(cp)
        if ch.lower() != ch:
            continue
        parts = unicodedata.normalize("NFD", ch)
        base = "".join(p for p in parts if not unicodedata.combining(p))
        if len(parts) > 1 and len(base) == 1 and base.isascii():
            accented.append(ch)
            plain.append(base)
    return "".join(accented), "".join(plain)


ACCENTED, UNACCENTED = _accent_table()
# Accents stored as marks of their own have no counterpart in the second text, so translate removes them.
ACCENTED += "".join(map(chr, range(0x300, 0x370)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trim, then turn a blank value into NULL."""
    t = trim_spaces(c)
    return F.when(t != F.lit(""), t)


def group_key(c: Column | str) -> Column:
    """Grouping key ignoring case and accents: lower case, accented letters replaced by their base.

    'São Lucas', 'SAO LUCAS' and 'sao lucas' all give 'sao lucas'. The key is
    a plain binary string, so grouping and joining on it hash-partition.
    """
    return F.translate(F.lower(_col(c)), ACCENTED, UNACCENTED)


def group_key_sql(expr: str) -> str:
    """``group_key`` as Spark SQL text, for views."""
    return f"translate(lower({expr}), '{ACCENTED}', '{UNACCENTED}')"


def city_state_label(city: Column | str, state: Column | str) -> Column:
    """'city/state'; NULL when either part is NULL (concat, not concat_ws)."""
    return F.concat(_col(city), F.lit("/"), _col(state))


def short_trip_label(trip_id: Column | str, agency: Column | str,
                     id_tail: int = 6, agency_head: int = 28) -> Column:
    """Chart label: last characters of the trip id plus the head of the agency name."""
    return F.concat(F.right(_col(trip_id), F.lit(id_tail)), F.lit(" ("),
                    F.left(_col(agency), F.lit(agency_head)), F.lit(")"))
