"""Streaming job: the latest supplied price and compare-at per variant as price batches land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedforge.operators.upsert import parse_updates
from feedforge.streaming.versioned import merge_batch, read_latest

UPDATE_SCHEMA = ("update_id bigint, shop_id bigint, variant_id bigint, batch_id bigint, "
                 "changed_at timestamp, received_at timestamp, payload string")
# Per key: the latest (change time, update id, value) of each column, and the latest change time.
STATE_SCHEMA = ("shop_id bigint, variant_id bigint, "
                "p struct<changed_at:timestamp,update_id:bigint,v:string>, "
                "c struct<changed_at:timestamp,update_id:bigint,v:string>, last_changed_at timestamp")


def _partial(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("shop_id", "variant_id").agg(
        F.max(F.when(F.col("price_sup"), F.struct("changed_at", "update_id", F.col("price_val").alias("v"))))
        .alias("p"),
        F.max(F.when(F.col("compare_at_price_sup"),
                     F.struct("changed_at", "update_id", F.col("compare_at_price_val").alias("v")))).alias("c"),
        F.max("changed_at").alias("last_changed_at"))


def _merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
    # max is associative, commutative and idempotent: order, repeats and replays cannot change the result.
    both = previous.unionByName(_partial(parse_updates(batch)))
    return both.groupBy("shop_id", "variant_id").agg(
        F.max("p").alias("p"), F.max("c").alias("c"), F.max("last_changed_at").alias("last_changed_at"))


def start_price_stream(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                       available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Read landed price-update files as a stream and keep the latest supplied values per variant."""
    stream = (spark.readStream.schema(UPDATE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, bid: merge_batch(df, bid, state_dir, STATE_SCHEMA, _merge)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_prices(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current result: one row per (shop, variant) with at least one update."""
    s = read_latest(spark, state_dir, STATE_SCHEMA)
    return s.select("shop_id", "variant_id", F.col("p.v").alias("price"), F.col("p").isNotNull().alias("price_supplied"),
                    F.col("c.v").alias("compare_at_price"), F.col("c").isNotNull().alias("compare_supplied"),
                    "last_changed_at")
