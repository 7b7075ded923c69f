"""From raw documents to packed training sequences, in five stages.

Each stage reads what its predecessor kept, as a table in the shared folder. All stages but the
last return the columns of ``documents``, so that they can be left out or reordered.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.decontamination import contamination
from feedforge.llm.kneser_ney import fit, judge
from feedforge.llm.line_dedup import drop_repeated_lines
from feedforge.llm.ngram_join import similarity_classes
from feedforge.llm.packing import pack
from feedforge.session import read_table, stage


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text the language model of trusted documents finds too strange."""
    return judge(docs, fit(docs, read_table(spark, sf_dir, "labels"))).where("kept").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of long repeated line runs, and documents of which nothing is left."""
    cleaned = drop_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")
    changed = cleaned.where(~emptied | F.col("text").isNull())
    if "n_chars" in docs.columns:
        chars = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        changed = changed.withColumn("n_chars", chars.cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of similar documents: that with the smallest id, null counting as the largest."""
    rows = _numbered(docs)
    classes = similarity_classes(_by_row(rows)).withColumnRenamed("doc_id", "_row").join(rows.select("_row", "doc_id").hint("merge"), "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    firsts = classes.groupBy("class_id").agg(F.min_by("_row", order).alias("_row")).select("_row")
    return rows.join(firsts.hint("merge"), "_row", "left_semi").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more words in a row of a benchmark item."""
    rows = _numbered(docs)
    found = contamination(_by_row(rows), read_table(spark, sf_dir, "benchmark")).where("contaminated").select(F.col("doc_id").alias("_row"))
    return rows.join(found.hint("merge"), "_row", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens that mix the sources evenly."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row (``_row``), since ids can repeat or be null. It is written, so that it stays the same."""
    return stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def _by_row(rows: DataFrame) -> DataFrame:
    """Numbered rows for operators that tell documents apart by ``doc_id``."""
    return rows.select(F.col("_row").alias("doc_id"), "text")


STAGES = [
    ("quality", good_quality),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
