"""Grouping where spellings that differ only in case or accents are one group.

Every job groups on ``group_key(text)``: the text lower-cased with its
accents removed. It is a plain binary string, so all of the grouping runs as
hash aggregation with map-side partial results, which absorbs a dominant key
(one agency holding a third of the rows costs no more than any other).

The label of a group is its smallest spelling by binary comparison. Labels
are computed on the set of distinct spellings, which is as small as the
vocabulary, and joined to the aggregated result (one row per group), never to
detail rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trilha.functions.text import group_key
from trilha.operators.joins import checked_broadcast


def group_columns(keys: Sequence[str]) -> list[Column]:
    """The binary group key of each text key, named ``__group0``, ``__group1``..."""
    return [group_key(F.col(k)).alias(f"__group{i}") for i, k in enumerate(keys)]


def group_names(keys: Sequence[str]) -> list[str]:
    return [f"__group{i}" for i in range(len(keys))]


def merge_spellings(pre: DataFrame, keys: Sequence[str], label_names: Sequence[str], aggs: Sequence,
                    exact: Sequence[str] = ()) -> DataFrame:
    """Merge rows of ``pre`` (one per exact spelling) into groups, labelled by the smallest spelling.

    ``pre`` must already be aggregated by the exact spelling, so the string
    minimum runs over as many rows as there are distinct spellings. ``aggs``
    re-aggregate the partial measures.
    """
    merged = pre.groupBy(*exact, *group_columns(keys)).agg(
        *[F.min(k).alias(n) for k, n in zip(keys, label_names)], *aggs)
    return merged.drop(*group_names(keys))


def with_group_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with the binary group key of each text key added."""
    return df.select("*", *group_columns(keys))


def label_groups(result: DataFrame, spellings: DataFrame, keys: Sequence[str],
                 label_names: Sequence[str], exact: Sequence[str] = ()) -> DataFrame:
    """Join group labels to an aggregated ``result`` keyed by the ``__group`` columns.

    ``result`` has many rows per group; where it has one, aggregate the smallest
    spelling along with the measures instead. ``spellings`` carries the key columns
    and their ``__group`` columns (for instance the pre-aggregated rows the
    result came from); it is reduced to distinct spellings before the string
    minimum, and the label table has one row per group.

    The label table is broadcast when its measured size is under the bound of
    ``checked_broadcast``, so the large side is not shuffled for the join.
    """
    gs = group_names(keys)
    # Counting every other column keeps an upstream aggregate whole, so this
    # branch can reuse its shuffle output instead of reading detail rows again.
    others = [c for c in spellings.columns if c not in (*exact, *gs, *keys)]
    distinct = spellings.groupBy(*exact, *gs, *keys).agg(
        *[F.count(c).alias(f"__n{i}") for i, c in enumerate(others)] or [F.count(F.lit(1)).alias("__n")])
    # The minimum is a window over the distinct spellings: an aggregate here
    # would let the optimizer drop the distinct step (a minimum ignores
    # duplicates) and sort the detail rows instead.
    w = Window.partitionBy(*exact, *gs)
    labels = distinct.select(*exact, *gs, *[F.min(k).over(w).alias(n) for k, n in zip(keys, label_names)]).distinct()
    labels = labels.toDF(*[f"__label_key{i}" for i in range(len(exact) + len(gs))], *label_names)
    labels = checked_broadcast(labels)
    cond = None
    for i, c in enumerate([*exact, *gs]):
        term = F.col(c).eqNullSafe(F.col(f"__label_key{i}"))
        cond = term if cond is None else cond & term
    joined = result.join(labels, cond, "inner")
    return joined.drop(*gs, *[f"__label_key{i}" for i in range(len(exact) + len(gs))])
