"""Ready-to-run jobs over a folder of corpus tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.llm import alignment, decontaminate, language_model, languages, mixing, near_duplicates, ordinal_quality, quality_rules, repeated_passages, secrets, sharding, toxicity
from trilha.llm.ordering import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the secrets of every document."""
    found = secrets.scan_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]],
        F.sha2(secrets.span_text("secrets", True).cast("binary"), 256).alias("base_sha256"),
        secrets.span_text("secrets", False).alias("spans"),
        count(secrets.KINDS[3]).alias("n_random"),
    )


def quality_rules_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and keep verdict of every document, learning from the quality labels."""
    docs = _table(spark, folder, "documents")
    return quality_rules.apply_quality_rules(docs, quality_rules.fit_quality(docs, _table(spark, folder, "labels")))


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return decontaminate.find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_in_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Assign every document to a shard and a slot in it; every shard matches the sources' proportions."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleave(stored(docs), shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def documents_in_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mixture of one and a half times the corpus takes."""
    documents, _ = mixing.plan_mixture(_table(spark, folder, "documents"), mixing.rotating_weights((3, 1, 2)))
    return documents.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-identical documents that each document belongs to, by four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of every fourth document or so are held out from learning."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(~_fold(4))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), carry=("doc_id", "lang"))
    return scored.select("doc_id", _fold(4).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "flagged")


def _fold(folds: int, held_out: int = 2) -> F.Column:
    """Whether a document belongs to the held-out fold of its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out, F.lit(False))


def graded_quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document: 0 for junk, 1 for sound but toxic text, 2 for sound and civil text."""
    docs = _table(spark, folder, "documents")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    model = ordinal_quality.fit_grades(docs, _table(spark, folder, "labels").select("doc_id", grade.alias("grade")), grades=3)
    return ordinal_quality.grade_documents(docs, model, at_least=1)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to passages that already occur earlier, and a digest of the rest."""
    kept = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under the documents outside the held-out fold."""
    docs = _table(spark, folder, "documents")
    scores = language_model.score_texts(docs, docs.where(~_fold(7)))
    return scores.select("doc_id", _fold(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers belong together in every document; their files are in `tokenizers` or TOKENIZER_DIR."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    found = alignment.align_tokens(_table(spark, folder, "documents"), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model", digest=True)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language that each document is written in; every fifth document or so is held out from learning."""
    docs = _table(spark, folder, "documents")
    found = languages.identify_languages(docs, languages.fit_languages(docs.where(~_fold(5, 0))))
    return found.select("doc_id", _fold(5, 0).alias("held_out"), "lang_pred", "score")
