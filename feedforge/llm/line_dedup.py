"""Removal of line runs that repeat across documents, by a suffix array over line ids.

Every line has an id (a hash of its text). Prefix doubling ranks the suffixes of all documents by
their first 1, 2, 4, ... lines. Suffixes that agree in their first n lines form an interval of the suffix
array with a common prefix of that length; its first member is the original, the others are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.session import read_table, stage

#: Repeated runs of fewer words stay: headings, licence lines and other short lines repeat for good reason.
MIN_WORDS = 40
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _doc_key(text: Column) -> Column:
    """With doc_id, tells documents apart, so that repeated or missing ids do no harm."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that has words: doc_id, doc_key, at (its number in the text), line and n_words."""
    lines = docs.select("doc_id", _doc_key(F.col("text")).alias("doc_key"), F.posexplode(F.split("text", "\n", -1)).alias("at", "text"))
    words = F.size(F.split(F.trim(F.regexp_replace("text", SEPARATORS, " ")), " "))
    lines = lines.where(F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"))
    return lines.select("doc_id", "doc_key", "at", F.xxhash64("text", F.reverse("text")).alias("line"), words.alias("n_words"))


def _repeated_stretches(lines: DataFrame) -> DataFrame:
    """Lines that occur more than once, numbered without gaps (``pos``) within unbroken stretches of such lines.

    No repeated run can leave its stretch. Rows that are equal in id and text count as one document.
    """
    repeated = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line")
    in_doc = Window.partitionBy("doc_id", "doc_key").orderBy("at")
    # Lines without words are no part of the sequence, so places are counted over lines with words.
    placed = lines.dropDuplicates(["doc_id", "doc_key", "at"]).withColumn("pos", F.row_number().over(in_doc))
    found = placed.join(repeated, "line")
    stretch = F.col("pos") - F.row_number().over(Window.partitionBy("doc_id", "doc_key").orderBy("pos"))
    return found.withColumn("stretch", stretch)


def _windows(stretches: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of at least ``min_words`` words from each line on and up to each line.

    Every maximal repeated run of enough words is the union of such runs. Adds forward and
    backward, their lengths in lines (null where the stretch has too few words).
    """
    w = Window.partitionBy("doc_id", "doc_key", "stretch").orderBy("pos")
    summed = stretches.withColumn("upto", F.sum("n_words").over(w))
    ahead = F.collect_list("upto").over(w.rowsBetween(0, min_words - 1))
    behind = F.collect_list(F.col("upto") - F.col("n_words")).over(w.rowsBetween(1 - min_words, 0))
    long = lambda gained: gained >= min_words
    forward = F.size(F.filter("ahead", lambda u: ~long(u - F.col("upto") + F.col("n_words")))) + 1
    backward = F.size(F.filter("behind", lambda u: ~long(F.col("upto") - u))) + 1
    summed = summed.withColumns({"ahead": ahead, "behind": behind})
    return summed.withColumn("forward", F.when(forward <= F.size("ahead"), forward)).withColumn(
        "backward", F.when(backward <= F.size("behind"), backward)).drop("ahead", "behind", "upto")


def _doubled(ranked: DataFrame, half: int) -> DataFrame:
    """Rank suffixes by twice as many lines: by the rank of their first half, then by that of the half behind it.

    A rank is the place of the first equal suffix in the suffix array, counted within the suffixes that begin with
    the same line. Suffixes that end too early lose their rank.
    """
    in_stretch = Window.partitionBy("doc_id", "doc_key", "stretch").orderBy("pos")
    paired = ranked.withColumn("next_line", F.lead("line", half).over(in_stretch)).withColumn("next_rank", F.lead("rank", half).over(in_stretch))
    pairs = paired.where("rank is not null and next_rank is not null").groupBy("line", "rank", "next_line", "next_rank").count()
    smaller = Window.partitionBy("line").orderBy("rank", "next_line", "next_rank").rowsBetween(Window.unboundedPreceding, -1)
    ranks = pairs.withColumn("new_rank", F.coalesce(F.sum("count").over(smaller), F.lit(0))).drop("count")
    return (paired.join(ranks, ["line", "rank", "next_line", "next_rank"], "left")
            .drop("rank", "next_line", "next_rank").withColumnRenamed("new_rank", "rank"))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines of (doc_id, text) that belong to a later copy of a run of at least ``min_words`` words.

    Returns distinct (doc_id, doc_key, at). The first copy, by doc_id and then by place, is never listed.
    """
    stretches = stage(_windows(_repeated_stretches(stage(_lines(docs), "lines")), min_words), "line-stretches")
    runs = F.array(F.struct(F.col("pos").alias("start"), F.col("forward").alias("length")),
                   F.struct((F.col("pos") - F.col("backward") + 1).alias("start"), F.col("backward").alias("length")))
    wanted = stretches.select("doc_id", "doc_key", "stretch", F.explode(runs).alias("run")).where("run.length is not null").select(
        "doc_id", "doc_key", "stretch", "run.start", "run.length").distinct()
    wanted = stage(wanted, "line-runs")

    # A run of n lines is known by the ranks of its first and its last 2^k lines, 2^k <= n < 2^(k + 1).
    ranked, half, copies = stretches.select("doc_id", "doc_key", "stretch", "pos", "line", F.lit(0).cast("long").alias("rank")), 1, []
    place = ["doc_id", "doc_key", "stretch"]
    longest = wanted.agg(F.max("length")).first()[0] or 0
    while half <= longest:
        own = wanted.where((F.col("length") >= half) & (F.col("length") < 2 * half))
        ranks = ranked.where("rank is not null").select(*[F.coalesce(c, F.lit(-1)).alias(c) for c in place], "pos", "line", "rank")
        at = lambda name, pos: ranks.select(*place, F.col("pos").alias(pos), F.struct("line", "rank").alias(name))
        runs = own.select(*[F.coalesce(c, F.lit(-1)).alias(c) for c in place], "start", "length",
                          (F.col("start") + F.col("length") - half).alias("last"))
        copies.append(runs.join(at("head", "start"), [*place, "start"]).join(at("tail", "last"), [*place, "last"])
                      .select(*place, "start", "length", "head", "tail"))
        half *= 2
        if half <= longest:
            ranked = stage(_doubled(ranked, half // 2), "suffix-ranks")
    if not copies:
        return stretches.select("doc_id", "doc_key", "at").limit(0)

    intervals = copies[0]
    for more in copies[1:]:
        intervals = intervals.union(more)
    intervals = stage(intervals, "suffix-intervals")
    originals = intervals.groupBy("length", "head", "tail").agg(F.min(F.struct(*place, "start")).alias("original"))
    later = intervals.join(originals, ["length", "head", "tail"]).where(F.struct(*place, "start") != F.col("original"))
    lines = later.select(*place, F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("pos")).distinct()
    known = stretches.select("doc_id", "doc_key", "at", "stretch", "pos")
    same = (F.coalesce(known["doc_id"], F.lit(-1)) == lines["doc_id"]) & (known["doc_key"] == lines["doc_key"]) & (known["pos"] == lines["pos"])
    return known.join(lines, same, "left_semi").select("doc_id", "doc_key", "at")


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete later copies of repeated line runs from ``text``; adds n_lines and n_removed.

    A run repeats if the same lines follow each other elsewhere, in this or another document, and hold at least
    ``min_words`` words together. The copy in the document with the smallest doc_id stays. Lines are
    compared as they are; those without words neither join nor part a run, and stay. Every other
    column is kept. A null text stays null and has no lines. Rows equal in id and text count as one
    document and are treated alike.
    """
    removed = repeated_lines(docs, min_words).groupBy("doc_id", "doc_key").agg(F.collect_set("at").alias("_removed"))
    removed = stage(removed, "removed-lines").select(F.col("doc_id").alias("_id"), F.col("doc_key").alias("_key"), "_removed")
    docs = docs.drop("n_lines", "n_removed")
    # Repeated lines grow with the corpus, so the join is planned for large tables from the start.
    joined = docs.join(removed.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")) & (_doc_key(F.col("text")) == F.col("_key")), "left")
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda line, at: ~F.array_contains("_removed", at))
    return joined.withColumns({
        "n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.size("_removed"), F.lit(0)).cast("long"),
        "text": F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
    }).drop("_id", "_key", "_removed")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of long repeated line runs."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
