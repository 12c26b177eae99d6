"""Sharding by proportional stratified interleaving: every shard holds each source's share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.llm.ordering import buckets_for, hash_bucket, plain_key, seeded_hash, whole_row, with_total_before


def interleave(docs: DataFrame, shards: int, source: str = "source", seed: int = 7) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (gapless from 0 in each shard) to all rows.

    The rows of each source are put in a seeded random order; a row's rank divided by its source's
    row count places it in the overall order, which is cut into equal pieces. Row counts of shards
    differ by one at most, and every shard holds each source in its overall proportion. A null
    source is a source of its own. Repeated rows are placed one by one. Existing columns called shard or slot
    are replaced.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    total = docs.count()
    buckets = buckets_for(total)
    rows = docs.select(whole_row(columns), plain_key(source).alias("_source"), seeded_hash(seed, *columns).alias("_hash"))
    rows = rows.withColumn("_bucket", hash_bucket("_hash", buckets))
    ranked = with_total_before(rows, "_rank", F.lit(1), "_bucket", ["_hash"], ["_source"])
    counts = rows.groupBy("_source").agg(F.count(F.lit(1)).alias("_rows"))
    placed = (
        ranked.join(counts, "_source")
        .withColumn("_at", (F.col("_rank") + 0.5) / F.col("_rows"))
        .withColumn("_bucket", F.floor(F.col("_at") * buckets))
    )
    placed = with_total_before(placed, "_place", F.lit(1), "_bucket", ["_at", "_source"], [])
    shard = F.expr(f"_place * {shards} div {max(total, 1)}")
    first_place = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        "_doc.*", F.col("shard").cast("int"), (F.col("_place") - first_place).alias("slot")
    )
