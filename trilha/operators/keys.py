"""Generated row ids for tables without a natural key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row_id(df: DataFrame, name: str) -> DataFrame:
    """Prepend a unique positive 64-bit id column.

    Apply it directly on a file scan, before any shuffle: the id encodes the
    scan partition and the row's position in it, which are fixed for the same
    files and split settings. Task retries and reruns therefore give every row
    the same id, without a global sort or a single-partition numbering step.
    """
    return df.select((F.monotonically_increasing_id() + F.lit(1)).alias(name), "*")


def key_report(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: rows, distinct ids and whether every id is positive."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("distinct_ids"),
        F.coalesce(F.min(F.col(key) > 0), F.lit(True)).alias("all_positive"),
    )
