"""Why published spending changed: what each delivery added to agencies and took from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trilha.functions.parse import strict_amount
from trilha.functions.text import group_key, trim_spaces
from trilha.plans.deliveries import delivery_rows


def restated_totals(deliveries: DataFrame) -> DataFrame:
    """Per delivery and agency whose payments it altered: number and amount paid before and after.

    A payment counts for the agency that its trip has in the newest version up to then, and leaves that agency when
    a later delivery brings the trip again. So every delivery of a trip is one change at most for two agencies, and
    running totals over these changes replace a comparison of the whole state after each delivery.
    """
    rows = delivery_rows(deliveries)
    trip = trim_spaces("id_viagem").alias("trip")
    versions = rows["raw_viagem"].select("delivery_id", trip, trim_spaces("nome_orgao_superior").alias("agency"))
    payments = rows["raw_pagamento"].select("delivery_id", trip, F.coalesce(strict_amount("valor"), F.lit(0)).alias("paid"))
    arrived = versions.withColumn("payments", F.lit(0)).withColumn("paid", F.lit(0)).unionByName(
        payments.withColumn("payments", F.lit(1)), allowMissingColumns=True,
    ).groupBy("trip", "delivery_id").agg(F.max("agency").alias("agency"), F.sum("payments").alias("payments"), F.sum("paid").alias("paid"))

    in_order = Window.partitionBy("trip").orderBy("delivery_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    version = F.when(F.col("agency").isNotNull(), F.col("delivery_id"))
    counted = arrived.select(
        "delivery_id", F.last("agency", ignorenulls=True).over(so_far).alias("agency"), F.min(version).over(later).alias("until"), "payments", "paid",
    ).filter(F.col("agency").isNotNull() & (F.col("payments") > 0))
    added = F.struct("delivery_id", "payments", "paid")
    removed = F.struct(F.col("until").alias("delivery_id"), (-F.col("payments")).alias("payments"), (-F.col("paid")).alias("paid"))
    changes = counted.select(group_key("agency").alias("key"), F.inline(F.array(added, removed))).dropna(subset=["delivery_id"])
    changes = changes.groupBy("key", "delivery_id").agg(F.sum("payments").alias("payments"), F.sum("paid").alias("paid"))
    changes = changes.filter((F.col("payments") != 0) | (F.col("paid") != 0))

    of_agency = Window.partitionBy("key").orderBy("delivery_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = {name: F.sum(name).over(of_agency) for name in ("payments", "paid")}
    labels = versions.groupBy("agency").agg(F.lit(1).alias("seen")).groupBy(group_key("agency").alias("key")).agg(F.min("agency").alias("orgao"))
    return changes.select("*", after["payments"].alias("payments_after"), after["paid"].alias("paid_after")).join(labels, "key").select(
        "delivery_id", "orgao", (F.col("payments_after") - F.col("payments")).alias("pagamentos_antes"), F.col("payments_after").alias("pagamentos_depois"),
        (F.col("paid_after") - F.col("paid")).cast("decimal(20,2)").alias("pago_antes"), F.col("paid_after").cast("decimal(20,2)").alias("pago_depois"))
