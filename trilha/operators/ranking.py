"""Ranking, top-k and share calculations over aggregated rows.

These run after aggregation, on one row per group. Top-k uses ORDER BY ...
LIMIT, which Spark plans as a per-partition top-k merged at the end, never a
global sort of detail rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; give ``order`` a total order so ties are stable."""
    return df.orderBy(*order).limit(k)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "posicao") -> DataFrame:
    """Add a 1-based position in ``order``.

    Meant for aggregated results (one row per group): the window has no
    partition key, so all rows meet in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def share_pct(part: Column, whole: Column, decimals: int = 1) -> Column:
    """part / whole * 100, rounded half to even; NULL when ``whole`` is 0."""
    ratio = F.try_divide(part.cast("double"), F.nullif(whole.cast("double"), F.lit(0.0)))
    return F.bround(ratio * F.lit(100.0), decimals)
