"""Mixing sources to target weights by capped water-filling and seeded repetition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trilha.llm.ordering import WORD, buckets_for, hash_bucket, plain_key, seeded_hash, stored, whole_row, with_total_before


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add `target` to rows of (source_size, weight): weighted parts of `share` times all sizes.

    No target exceeds max_epochs times its source's size; what a capped source cannot take goes to
    the others by weight. The sources fill in the order in which they reach their caps, so the common
    level is the highest one found along that order.
    """
    cap = F.col("source_size") * float(max_epochs)
    order = Window.orderBy(cap / F.col("weight"), "_source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    levels = sources.withColumn("_level", left / F.sum("weight").over(onward))
    return levels.withColumn("target", F.least(cap, F.col("weight") * F.max("_level").over(everything))).drop("_level")


def rotating_weights(weights: tuple[float, ...]):
    """Weights given to the sources in turn, in code point order with null last."""
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))


def plan_mixture(docs: DataFrame, weight, share: float = 1.5, max_epochs: int = 2, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Decide how often each document is taken: (one row per document, one row per source).

    `weight` is a column expression over the distinct `source` values. The size of a document is its
    number of words. A source is taken floor(target / size) times as a whole; the rest comes from
    documents in a seeded random order until their sizes reach it. Null and empty texts have size 0
    and are repeated like their source; a null source is one of its own; equal rows are taken alike.
    Documents carry doc_id, size, source_size, target, copies and taken (size times copies).
    """
    rows = stored(docs.select(
        "doc_id", "source", *_keys(seed), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = rows.groupBy("_source").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    sources = fill_targets(sources.withColumn("weight", weight), share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(1)
    sources = sources.withColumn("_whole", whole).withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))

    ordered = rows.where("size > 0").withColumn("_bucket", hash_bucket("_hash", buckets_for(rows.count())))
    ordered = with_total_before(ordered, "_before", F.col("size"), "_bucket", ["_hash"], ["_source"])
    reached = (
        ordered.join(sources.select("_source", "_rest"), "_source")
        .where(F.col("_before") + F.col("size") / 2 < F.col("_rest"))
        .groupBy("_source").agg(F.max("_hash").alias("_last"))
    )
    sources = stored(sources.join(reached, "_source", "left"))
    documents = (
        _with_copies(rows.drop("source_size"), sources)
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "taken")
    )
    return documents, sources


def mix_documents(docs: DataFrame, weight, share: float = 1.5, max_epochs: int = 2, seed: int = 11) -> DataFrame:
    """The mixture itself: the rows of `docs`, each as often as `plan_mixture` takes it."""
    _, sources = plan_mixture(docs, weight, share, max_epochs, seed)
    rows = docs.select(whole_row(docs.columns), *_keys(seed))
    repeated = _with_copies(rows, sources).withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("copies"))))
    return repeated.where("_copy > 0").select("_doc.*")


def _keys(seed: int) -> tuple[Column, Column]:
    return plain_key("source").alias("_source"), seeded_hash(seed, "doc_id", "text").alias("_hash")


def _with_copies(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join rows to their source's plan; the hash decides who is taken once more."""
    once_more = F.coalesce((F.col("_hash") <= F.col("_last")).cast("int"), F.lit(0))
    plan = sources.select("_source", "source_size", "target", "_whole", "_last")
    return rows.join(plan, "_source").withColumn("copies", (F.col("_whole") + once_more).cast("int"))
