"""Token counts with a cache that is keyed by content, so that each distinct text is encoded once."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.encoders import TokenizerFile, encoder, read_tokenizer
from feedforge.session import ensure_checkpoint_dir, read_table

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"


def _encode(misses: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count(batches):
        ids = encoder(tokenizer)
        for batch in batches:
            counts = [len(ids(text)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([tokenizer.digest] * len(counts), pa.string()), batch.column("content"),
                 pa.array(counts, pa.int64())], ["tokenizer", "content", "n_tokens"])

    return misses.select("content", "text").mapInArrow(count, CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str, limit: int = 1024) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``cache_dir`` holds one row for each text and tokenizer version seen so far, both named by
    their SHA-256 digests. Texts without a row are encoded, once for each distinct text, and
    appended; everything else is a join. Texts count as stored, except that null is the empty text:
    any other normalising could change their tokens.

    Every input row gives one output row, so repeated rows stay repeated. Other columns are ignored.
    Two runs that append the same text at the same time leave two equal rows, which are read as one.
    """
    spark, tokenizer = docs.sparkSession, read_tokenizer(tokenizer_path)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.unhex(F.sha2("text", 256)))

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    known = _stored(spark, cache_dir, tokenizer)
    misses = texts.join(known, "content", "left_anti").groupBy("content").agg(F.any_value("text").alias("text"))
    _encode(misses, tokenizer).write.mode("append").parquet(cache_dir)

    counted = texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
    return (counted.join(_stored(spark, cache_dir, tokenizer), "content", "left")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def _stored(spark: SparkSession, cache_dir: str, tokenizer: TokenizerFile) -> DataFrame:
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == tokenizer.digest)
    return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, starting from an empty cache in the shared folder."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cache = os.path.join(ensure_checkpoint_dir(spark), f"token-cache-{uuid.uuid4().hex}")
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer, cache)
