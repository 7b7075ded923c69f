"""Streaming admission of feed requests, with the same decisions as the batch validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedforge.plans.requests import admit
from feedforge.sources.exports import first_wins
from feedforge.streaming.versioned import merge_batch, read_latest

REQUEST_SCHEMA = "request_id bigint, shop_id bigint, received_at timestamp, options string"
ADMITTED_SCHEMA = ("request_id bigint, shop_id bigint, status string, reason string, modules array<string>, "
                   "received_at timestamp")


def start_request_admission(spark: SparkSession, landing_dir: str, shops: DataFrame, state_dir: str,
                            checkpoint_dir: str, available_now: bool = True,
                            files_per_batch: int = 1) -> StreamingQuery:
    """Admit requests as their files land; a request id seen twice is admitted once (its earliest copy)."""

    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        decided = admit(batch, shops)
        both = previous.unionByName(decided)
        ordered = both.withColumn("file", F.lit("")).withColumn("line_no", F.unix_micros("received_at"))
        return first_wins(ordered, ["request_id"]).drop("file", "line_no").select(
            "request_id", "shop_id", "status", "reason", "modules", "received_at")

    stream = (spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, bid: merge_batch(df, bid, state_dir, ADMITTED_SCHEMA, merge)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def admitted_requests(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_latest(spark, state_dir, ADMITTED_SCHEMA).drop("received_at")
