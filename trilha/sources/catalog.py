"""The Raw, Silver and Gold layers as tables of the session catalog.

Each table is a Parquet table with an explicit location under the lake root.
Every refresh writes into new folders named after its run, and only after every
table of the refresh has been written are the tables pointed there. A failure
while writing therefore leaves the published tables untouched, and a result built
before a refresh still reads the files it was built on. Folders of earlier runs
stay until the storage's own retention removes them.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def lake_root(spark: SparkSession, database: str) -> str:
    """Default storage root: ``trilha.lake.dir`` if set, else a folder in the warehouse."""
    configured = spark.conf.get("trilha.lake.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{database}.lake"


class Layers:
    """Catalog tables of one database with all-or-nothing publishing."""

    def __init__(self, spark: SparkSession, database: str = "viagens", root: str | None = None):
        self.spark = spark
        self.database = database
        self.root = (root or lake_root(spark, database)).rstrip("/")

    # -- names and locations
    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def appended_path(self, table: str) -> str:
        """Where a table that only grows by partitions keeps them."""
        return f"{self.root}/{table}/appended"

    def silver_buckets(self) -> int:
        """Buckets of the stored Silver tables: ``trilha.silver.buckets``, else the shuffle partitions."""
        configured = self.spark.conf.get("trilha.silver.buckets", None)
        return int(configured) if configured else int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def checkpoint_dir(self, purpose: str) -> str:
        """Folder of a stream's progress; it lies in the lake, so any session finds it again."""
        return f"{self.root}/_checkpoints/{purpose}"

    # -- catalog
    def create(self) -> None:
        """Create the database if it is missing."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def _details(self, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        return {r["col_name"]: r["data_type"] for r in rows}

    def location(self, table: str) -> str:
        """The folder that a stored table points at."""
        return self._details(table)["Location"].rstrip("/")

    def _point(self, table: str, path: str, schema: StructType, partition_by: list[str] | None = None,
               buckets: tuple[list[str], int] | None = None) -> None:
        """Make ``table`` read ``path``; a table of the same shape is moved in place and never missing."""
        name = self.name(table)
        if self.exists(table):
            same_columns = [(f.name, f.dataType) for f in self.table(table).schema] == [(f.name, f.dataType) for f in schema]
            stored_buckets = int(self._details(table).get("Num Buckets", 0))
            if same_columns and not partition_by and stored_buckets == (buckets[1] if buckets else 0):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)
                return
            self.spark.sql(f"DROP TABLE {name}")
        layout = ""
        if buckets:
            names = ", ".join(buckets[0])
            layout = f"CLUSTERED BY ({names}) SORTED BY ({names}) INTO {buckets[1]} BUCKETS"
        elif partition_by:
            layout = f"PARTITIONED BY ({', '.join(partition_by)})"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {layout} LOCATION '{path}'")
        if partition_by and self.path_exists(path):
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def path_exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))

    def attach(self, table: str, partition_by: list[str]) -> bool:
        """Register an appended table that an earlier session wrote; False when it has no data yet."""
        if self.exists(table):
            return True
        path = self.appended_path(table)
        if not self.path_exists(path):
            return False
        self.create()
        self._point(table, path, self.spark.read.parquet(path).schema, partition_by)
        return True

    # -- writes
    def publish(self, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None,
                bucket_by: dict[str, tuple[list[str], int]] | None = None, look_up_by: str | None = None) -> None:
        """Write every table into a new folder, then point all of them there.

        Nothing becomes visible until all writes succeeded. ``bucket_by`` maps a
        table to (columns, buckets): its rows are hash-partitioned on those
        columns into that many files, sorted within each, and the table is
        declared bucketed, so later joins and aggregations on the columns need
        no shuffle. ``look_up_by`` names a column that rows are later looked up by: files
        hold ranges of it in order, with a Bloom filter for each row group.
        """
        self.create()
        partition_by = partition_by or {}
        bucket_by = bucket_by or {}
        run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        targets = {table: f"{self.root}/{table}/{run}" for table in tables}
        # The tables of one refresh are written as concurrent jobs; repointing waits for all of them.
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = [pool.submit(self._write_files, table, df, targets[table], partition_by.get(table),
                                   bucket_by.get(table), look_up_by) for table, df in tables.items()]
            for future in futures:
                future.result()
        for table, df in tables.items():
            self._point(table, targets[table], df.schema, partition_by.get(table), bucket_by.get(table))

    def _write_files(self, table: str, df: DataFrame, path: str, partition_by: list[str] | None,
                    buckets: tuple[list[str], int] | None, look_up_by: str | None = None) -> None:
        if buckets:
            cols, n = buckets
            staging = self.name(f"__{table}_{uuid.uuid4().hex}")
            (df.repartition(n, *cols).write.bucketBy(n, *cols).sortBy(*cols).option("path", path)
             .format("parquet").saveAsTable(staging))
            # Dropping the staging entry of an external table keeps its files.
            self.spark.sql(f"DROP TABLE {staging}")
        else:
            if look_up_by:
                df = df.repartitionByRange(look_up_by).sortWithinPartitions(look_up_by)
            writer = df.write.format("parquet")
            if look_up_by:
                writer = writer.option(f"parquet.bloom.filter.enabled#{look_up_by}", "true").option(
                    "parquet.bloom.filter.adaptive.enabled", "true").option("parquet.block.size", 16 << 20)
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.save(path)

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Publish one table and return it read back from storage."""
        self.publish({table: df}, {table: partition_by} if partition_by else None)
        return self.table(table)

    def append(self, table: str, df: DataFrame, partition_by: list[str]) -> None:
        """Add rows to a partitioned table, replacing only the partitions ``df`` holds.

        Replaying the same partitions gives the same table, so a retried append
        never duplicates rows.
        """
        self.create()
        path = self.appended_path(table)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).format("parquet").save(path))
        if not self.exists(table):
            self._point(table, path, df.schema, partition_by)
        else:
            self.spark.catalog.recoverPartitions(self.name(table))
            self.spark.catalog.refreshTable(self.name(table))

    def growing(self, table: str, schema: StructType, partition_by: list[str] | None = None) -> DataFrame:
        """A table that only grows, found again by any session; it may hold no rows yet."""
        if not self.exists(table):
            self.create()
            self._point(table, self.appended_path(table), schema, partition_by)
        return self.table(table)

    def add_rows(self, table: str, df: DataFrame) -> None:
        """Add a few rows to a growing table as one file, so readers see all of them or none."""
        df.coalesce(1).write.mode("append").parquet(self.appended_path(table))
        self.spark.catalog.refreshTable(self.name(table))

    def create_view(self, view: str, select_sql: str) -> DataFrame:
        """Create or replace a permanent view over stored tables; returns its rows."""
        self.create()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {select_sql}")
        return self.spark.table(self.name(view))
