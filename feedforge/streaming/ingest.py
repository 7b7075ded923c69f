"""Streaming ingestion of landed product-export files into the variant entity table.

A product and its children always land in one file, so every micro-batch of
whole files can be routed and validated on its own. The variant table keeps
the earliest record per id across batches (first-wins by file, then line), and
rejected lines go to a quarantine table written per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedforge.sources import entities as E
from feedforge.sources.exports import EXPORT_RULES, ExportRecords, first_wins
from feedforge.streaming.versioned import merge_batch, read_latest

LINE_SCHEMA = "shop_id bigint, file string, line_no bigint, line string"
VARIANT_COLUMNS = ["shop_id", "variant_id", "product_id", "price", "compare_at_price", "sku",
                   "inventory_item_id", "file", "line_no"]
VARIANT_SCHEMA = ("shop_id bigint, variant_id bigint, product_id bigint, price string, compare_at_price string, "
                  "sku string, inventory_item_id bigint, file string, line_no bigint")


def _process(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    records = ExportRecords(batch, EXPORT_RULES["product_export"])
    rejects = records.resolved.filter(F.col("reason").isNotNull()).select(
        F.lit("product_export").alias("export"), "shop_id", "file", "line_no", "reason")
    rejects.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", f"batch={batch_id}"))
    new = E.variants(records).select(*VARIANT_COLUMNS)

    def merge(previous: DataFrame, _batch: DataFrame) -> DataFrame:
        return first_wins(previous.unionByName(new), ["shop_id", "variant_id"]).select(*VARIANT_COLUMNS)

    merge_batch(batch, batch_id, os.path.join(out_dir, "variants"), VARIANT_SCHEMA, merge)


def start_export_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Stream landed product-export line files into the variant table and the quarantine."""
    stream = (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, bid: _process(df, bid, out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_variants(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, os.path.join(out_dir, "variants"), VARIANT_SCHEMA)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "quarantine"))
