"""Streaming ingest of export archives.

New archive files dropped into a folder are picked up by a file-source stream.
Each micro-batch parses its archives exactly as the batch extract does and
writes the records into the Raw tables partitioned by the archive's
``file_id``, replacing those partitions. The stream's checkpoint records which
files were processed; a batch that is replayed after a failure rewrites the
same partitions, so every archive lands exactly once. The Raw tables are views
of that storage with exactly the Raw columns.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.operators.quality import union_all
from trilha.plans.jobs import checked_member_table
from trilha.schemas import ARCHIVE_MEMBERS, RAW_COLUMNS, raw_schema
from trilha.sources.catalog import Layers

SOURCE_PARTITION = "file_id"


def stored_name(table: str) -> str:
    """The table behind a Raw view, which also holds the archive of each row."""
    return f"{table}_por_arquivo"


def write_archive_batch(layers: Layers, archives: DataFrame) -> None:
    """Parse one batch of archives and replace their partitions in the Raw tables."""
    for member, table in ARCHIVE_MEMBERS.items():
        rows = checked_member_table(archives.select("file_id", "content"), member, keep_file_id=True)
        layers.append(stored_name(table), rows, [SOURCE_PARTITION])


def _is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def start_stream(spark: SparkSession, source: str, columns: list[str], write: Callable[[DataFrame], None],
                 checkpoint: str, trigger_once: bool = True):
    """Hand the new rows of ``source`` (a Parquet file or folder) to ``write``, batch by batch."""
    schema = spark.read.parquet(source).select(*columns).schema
    # A table that Spark wrote is a folder of part files, whatever its name ends with.
    folder, pattern = (os.path.dirname(source), os.path.basename(source)) \
        if source.endswith(".parquet") and not _is_folder(spark, source) else (source, "*.parquet")
    stream = (spark.readStream.schema(schema).option("pathGlobFilter", pattern)
              .option("maxFilesPerTrigger", 1).parquet(folder))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _batch_id: write(batch)))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_archive_stream(layers: Layers, source: str, checkpoint: str, trigger_once: bool = True):
    """Start the stream over the archive files matching ``source``."""
    return start_stream(layers.spark, source, ["file_id", "file_name", "content"],
                        lambda batch: write_archive_batch(layers, batch), checkpoint, trigger_once)


def ingest_archive_stream(layers: Layers, folder: str) -> DataFrame:
    """Stream every archive of ``<folder>/raw_files.parquet`` into the Raw tables; rows per table.

    The checkpoint lies in the lake, one per source folder, so a restart in any
    session resumes where the previous run stopped and archives already written
    are not read again, while a stream into another lake starts from the
    beginning. Progress without its stored tables is an error, not an empty result.
    """
    source = os.path.join(folder, "raw_files.parquet")
    source_key = hashlib.sha1(source.encode()).hexdigest()[:12]
    query = start_archive_stream(layers, source, layers.checkpoint_dir(f"archive_stream_{source_key}"))
    query.awaitTermination()
    frames = []
    for table, columns in RAW_COLUMNS.items():
        if layers.attach(stored_name(table), [SOURCE_PARTITION]):
            rows = layers.create_view(table, f"SELECT {', '.join(columns)} FROM {layers.name(stored_name(table))}")
        elif layers.spark.read.parquet(source).isEmpty():
            rows = layers.spark.createDataFrame([], raw_schema(table))
        else:
            raise FileNotFoundError(f"the stream has read {source}, but {layers.appended_path(stored_name(table))} is gone")
        frames.append(rows.agg(F.lit(table).alias("raw_table"), F.count(F.lit(1)).alias("rows")))
    return union_all(frames)
