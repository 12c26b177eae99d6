"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trilha.llm.decontaminate import drop_contaminated
from trilha.llm.mixing import mix_documents, rotating_weights
from trilha.llm.near_duplicates import drop_near_duplicates
from trilha.llm.quality_rules import drop_low_quality, fit_quality
from trilha.llm.sharding import interleave

SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = 24


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break the quality rules; the classifier learns from the labelled ones."""
    return drop_low_quality(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out sources towards their weights, at the size of the input and two epochs at most."""
    return mix_documents(docs, rotating_weights(SOURCE_WEIGHTS), share=1.0)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every row of the mixture a shard and a slot in it."""
    return interleave(docs, SHARDS)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is a Parquet table in the warehouse."""
    target = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
