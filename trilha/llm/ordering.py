"""Seeded row order and running totals that no single task has to gather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BUCKET = 500


def seeded_hash(seed: int, *columns: str) -> Column:
    """A repeatable pseudo-random 64-bit number for each row."""
    return F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in columns])


def plain_key(column: str) -> Column:
    """A text column as a join key in which null is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(f"`{column}`").cast("string")), F.lit(""))


def whole_row(columns: list[str]) -> Column:
    """All given columns as one, `_doc`, so that no working column can clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_doc")


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the session's checkpoint folder so that later steps do not repeat the work."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(rows.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    return rows.checkpoint()


def buckets_for(rows: int) -> int:
    """How many ranges to cut an order into, so that each holds a small share of the rows."""
    return max(1, -(-rows // ROWS_PER_BUCKET))


def hash_bucket(hashed: str, buckets: int) -> Column:
    """The range that a 64-bit hash falls into; ranges follow the order of the hashes."""
    return F.least(F.floor((F.col(hashed) / 2.0**64 + 0.5) * buckets), F.lit(buckets - 1))


def with_total_before(rows: DataFrame, name: str, value: Column, bucket: str, order: list[str], group: list[str]) -> DataFrame:
    """Add the sum of `value` over the rows of the same group that come earlier in the order.

    `bucket` must not decrease along the order. Totals of whole buckets are summed first, and only the
    rows of one bucket are ordered together, so a group of any size spreads over many tasks.
    """
    keys = [*group, bucket]
    whole = rows.groupBy(*keys).agg(F.sum(value).alias("_own"))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = whole.select(*keys, F.coalesce(F.sum("_own").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(offsets, keys)
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_offset")
    )
