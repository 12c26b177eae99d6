"""Reading Raw-layer tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trilha.schemas import RAW_COLUMNS


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Raw table, ``<folder>/<table>.parquet``, with its columns in export order."""
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet")).select(*RAW_COLUMNS[table])


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four Raw tables of a folder, keyed by table name."""
    return {t: read_raw(spark, folder, t) for t in RAW_COLUMNS}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The export archives table, ``<folder>/raw_files.parquet`` (file_id, file_name, content)."""
    return spark.read.parquet(os.path.join(folder, "raw_files.parquet")).select(
        "file_id", "file_name", "content"
    )


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly deliveries, ``<folder>/raw_deliveries.parquet`` (delivery_id, reference_month, content)."""
    return spark.read.parquet(os.path.join(folder, "raw_deliveries.parquet")).select(
        "delivery_id", "reference_month", "content"
    )
