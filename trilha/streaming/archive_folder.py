"""The extract job for a storage folder of plain zip files, in one go or as the files arrive.

Records are stored by archive (``raw_*_por_arquivo``), and the Raw tables are views of that storage with exactly
the Raw columns, so both ways leave the same tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.operators.quality import union_all
from trilha.plans.jobs import checked_records
from trilha.schemas import ANY_YEAR, RAW_COLUMNS, export_members
from trilha.sources.archive_folder import archive_names, read_folder, stream_folder
from trilha.sources.archives import chunk_records
from trilha.sources.catalog import Layers
from trilha.streaming.archive_stream import stored_name

BY_ARCHIVE = ["arquivo"]


def _records(chunks: DataFrame, member: str) -> DataFrame:
    return checked_records(chunk_records(chunks), member, keep_file_id=True).withColumnRenamed("file_id", "arquivo")


def _report(layers: Layers, folder: str) -> DataFrame:
    """Publish the Raw views and count the stored records of every archive in the folder and Raw table."""
    counts = []
    for table, columns in RAW_COLUMNS.items():
        stored = layers.table(stored_name(table))
        layers.create_view(table, f"SELECT {', '.join(columns)} FROM {layers.name(stored_name(table))}")
        counts.append(stored.groupBy("arquivo").agg(F.lit(table).alias("raw_table"), F.count(F.lit(1)).alias("rows")))
    archives = layers.spark.createDataFrame([(name, [*RAW_COLUMNS]) for name in archive_names(folder)], "arquivo string, raw_table array<string>")
    return (archives.withColumn("raw_table", F.explode("raw_table")).join(union_all(counts), ["arquivo", "raw_table"], "left")
            .select("arquivo", "raw_table", F.coalesce("rows", F.lit(0)).alias("rows")))


def ingest_zip_folder(layers: Layers, folder: str) -> DataFrame:
    """Parse every zip file of the folder, of any export year, and replace the four Raw tables; records per archive and table.

    A missing member or a record of the wrong width fails the job, and the tables stay as they were.
    """
    members = {stored_name(table): member for member, table in export_members(ANY_YEAR).items()}
    layers.publish({name: _records(read_folder(layers.spark, folder, member), member) for name, member in members.items()},
                   {name: BY_ARCHIVE for name in members})
    return _report(layers, folder)


def stream_zip_folder(layers: Layers, folder: str) -> DataFrame:
    """Load the zip files that earlier runs have not loaded; returns the same report as the batch job.

    Every Raw table has a stream of its own. A batch that is repeated after a failure replaces the partitions of its archives.
    """
    key = hashlib.sha1(folder.encode()).hexdigest()[:12]
    running = []
    for member, table in export_members(ANY_YEAR).items():
        def store(batch: DataFrame, _batch_id: int, member: str = member, table: str = table) -> None:
            layers.append(stored_name(table), _records(batch, member), BY_ARCHIVE)

        writer = stream_folder(layers.spark, folder, member).writeStream.foreachBatch(store)
        running.append(writer.option("checkpointLocation", layers.checkpoint_dir(f"zip_{key}_{table}")).trigger(availableNow=True).start())
    for query in running:
        query.awaitTermination()
    for table in RAW_COLUMNS:
        layers.attach(stored_name(table), BY_ARCHIVE)
    return _report(layers, folder)
