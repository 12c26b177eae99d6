"""Spending per agency, kept current while deliveries stream in.

Every batch of deliveries is stored as in the incremental load. The Gold view reads the newest
state of trips and payments, so a correction takes back whatever it replaces. A replayed batch
finds its deliveries already applied.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from trilha.plans.deliveries import load_deliveries, open_silver
from trilha.plans.jobs import gold_view
from trilha.sources.catalog import Layers
from trilha.streaming.archive_stream import start_stream


def live_agency_spend(layers: Layers, folder: str) -> DataFrame:
    """Stream every delivery of ``<folder>/raw_deliveries.parquet``; returns the Gold view."""
    query = start_stream(layers.spark, os.path.join(folder, "raw_deliveries.parquet"),
                         ["delivery_id", "reference_month", "content"],
                         lambda batch: load_deliveries(layers, batch), layers.checkpoint_dir("delivery_stream"))
    query.awaitTermination()
    open_silver(layers)
    return gold_view(layers)
