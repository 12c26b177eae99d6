"""Report formatting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trilha.functions.text import _col


def format_brl(c: Column | str) -> Column:
    """Brazilian currency text: 1234.5 -> 'R$ 1.234,50', -1234.5 -> 'R$ -1.234,50'.

    ``format_number`` rounds half to even and writes ',' between thousands and
    '.' before decimals; swapping the two gives the Brazilian form. NULL stays NULL.
    """
    us = F.format_number(_col(c), 2)
    return F.concat(F.lit("R$ "), F.translate(us, ",.", ".,"))
