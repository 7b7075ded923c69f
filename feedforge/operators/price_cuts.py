"""Reduced prices and the lowest price before each reduction, which EU shops must show beside the reduced one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["shop_id", "variant_id"]
#: The period before a reduction that counts, in hours (30 days), so that clock changes don't matter.
HOURS_BEFORE = 30 * 24


def price_cuts(snapshot: DataFrame, parsed: DataFrame, hours: int = HOURS_BEFORE) -> DataFrame:
    """One row per variant whose last price is lower than the one before, with the lowest price in effect in the ``hours`` before.

    ``snapshot`` (shop_id, variant_id, price) holds until the first update. ``parsed`` has the updates as ``parse_updates`` gives them.
    Supplied prices that are no decimal numbers are ignored, as are variants outside the snapshot.
    """
    number = lambda c: F.col(c).try_cast("decimal(20,4)")
    updates = parsed.select(*KEY, "changed_at", "update_id", F.when(F.col("price_sup"), number("price_val")).alias("price")).where("price is not null")
    steps = updates.groupBy(*KEY, "changed_at").agg(F.max_by("price", "update_id").alias("price"))
    steps = steps.join(snapshot.select(*KEY, number("price").alias("_first")), KEY)

    # Each step ends the price before it, so the prices of a period are those that end in it or later.
    in_order = Window.partitionBy(*KEY).orderBy("changed_at")
    steps = steps.withColumn("_before", F.coalesce(F.lag("price").over(in_order), F.col("_first")))
    steps = steps.where(~F.col("price").eqNullSafe(F.col("_before")))
    steps = steps.withColumn("reduced_at", F.max("changed_at").over(Window.partitionBy(*KEY)))
    in_period = F.col("changed_at") > F.col("reduced_at") - F.make_dt_interval(hours=F.lit(hours))
    last = steps.groupBy(*KEY).agg(F.max_by("price", "changed_at").alias("price"), F.max_by("_before", "changed_at").alias("previous_price"),
                                   F.max("reduced_at").alias("reduced_at"), F.min(F.when(in_period, F.col("_before"))).alias("lowest_price"))
    return last.where("price < previous_price")
