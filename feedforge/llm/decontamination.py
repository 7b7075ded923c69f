"""Benchmark texts inside training documents, found through a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.operators.sizing import broadcast_if_small
from feedforge.session import read_table, stage

PHRASE_WORDS = 10
#: What separates words: all of ASCII but digits and letters. Other characters belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lowered(word: Column) -> Column:
    """Only A to Z in lower case; the general function is faster and does the same for pure ASCII."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def _words(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), SEPARATORS, -1)


def _phrase_terms(phrases: DataFrame, pairs: bool = True) -> DataFrame:
    """One row per term of each phrase: item, item_id, at (from 0), term, reach (its words) and n_words of the phrase.

    Terms are pairs of neighbouring words, since most single words occur in every document. A phrase of
    one word, or every phrase without ``pairs``, has single words as terms.
    """
    split = F.filter(_words(F.col("text")), lambda w: w != "")
    items = phrases.select(F.xxhash64("item_id", "text").alias("item"), F.col("item_id").cast("string").alias("item_id"),
                           split.alias("words")).distinct()
    words = items.select("item", "item_id", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word"))
    words = words.withColumn("word", _lowered(F.col("word")))
    if not pairs:
        return stage(words.withColumnRenamed("word", "term").withColumn("reach", F.lit(1)), "phrase-terms")
    words = words.withColumn("next", F.lead("word").over(Window.partitionBy("item").orderBy("at")))
    words = words.where("next is not null or n_words = 1")
    return stage(words.select("item", "item_id", "n_words", "at", F.concat_ws(" ", "word", "next").alias("term"),
                              F.least("n_words", F.lit(2)).alias("reach")), "phrase-terms")


def index_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The postings of ``terms`` in all documents: one row (doc, doc_id, at, term) per occurrence.

    ``doc`` numbers the rows of ``docs``, so null and repeated ids do no harm. Each document also has one
    row with a null term, whose ``n_words`` is its length. Terms are the words and word pairs of the phrases to
    be found; their tables are broadcast if they are small and joined by shuffle otherwise.
    """
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("doc"), _words(F.col("text")).alias("words"))
    # Text that begins or ends with a separator has an empty first or last part, which is no word.
    length = F.size("words") - (F.element_at("words", 1) == "").cast("int") - (
        (F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("int")
    last = F.col("at") == F.size("words") - 1
    occurrences = words.select("doc_id", "doc", "words", F.posexplode("words").alias("at", "word")).select(
        "doc_id", "doc", "at", _lowered(F.col("word")).alias("single"),
        F.when(~last, F.concat(_lowered(F.col("word")), F.lit(" "), _lowered(F.get("words", F.col("at") + 1)))).alias("pair"),
        F.when(last, length.cast("long")).alias("n_words"))
    for kind, reach in (("single", 1), ("pair", 2)):
        known = broadcast_if_small(terms.where(F.col("reach") == reach).select(F.col("term").alias(kind), F.col("term").alias(f"known_{kind}")).distinct())
        occurrences = occurrences.join(known, kind, "left")
    found = occurrences.where("known_single is not null or known_pair is not null or n_words is not null")
    rows = F.explode(F.array_compact(F.array(
        F.when(F.col("n_words").isNotNull(), F.struct(F.lit(None).cast("string").alias("term"), F.col("n_words"))),
        *[F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("term"), F.lit(None).cast("long").alias("n_words")))
          for c in ("known_single", "known_pair")])))
    return stage(found.select("doc", "doc_id", "at", rows.alias("row")).select("doc", "doc_id", "at", "row.term", "row.n_words"), "postings")


def _anchors(postings: DataFrame, terms: DataFrame, phrase_words: int) -> DataFrame:
    """For each window of a phrase its rarest term in the documents, once however many windows share it."""
    frequency = postings.where("term is not null").groupBy("term").count()
    n_terms = F.least(F.lit(phrase_words), F.col("n_words")) - F.col("reach") + 1
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, phrase_words - 1)
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "at", "term")
    counted = terms.join(frequency, "term", "left").withColumn("ahead", F.collect_list(rarity).over(ahead))
    rarest = counted.where(F.size("ahead") >= n_terms).select("item", F.array_min(F.slice("ahead", F.lit(1), n_terms)).alias("rarest"))
    return rarest.where("rarest.count > 0").select("item", F.col("rarest.at").alias("item_at"),
                                                   F.col("rarest.term").alias("term")).distinct()


def phrase_words_found(postings: DataFrame, terms: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """Every document word inside an exact occurrence of ``phrase_words`` consecutive words of a phrase.

    Returns (doc, at, item, item_id). A phrase of fewer words must occur whole. The postings of each
    window's rarest term say where the phrase could lie in a document; there the postings of all its
    terms are intersected, each moved back by its place in the phrase.
    """
    anchors = stage(_anchors(postings, terms, phrase_words), "anchors")
    places = postings.where("term is not null").join(broadcast_if_small(anchors), "term").select(
        "doc", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    places = stage(places, "phrase-places")

    expected = places.join(broadcast_if_small(terms), "item").select(
        "doc", "item", "item_id", "shift", "n_words", "reach", F.col("at").alias("item_at"), (F.col("shift") + F.col("at")).alias("at"), "term")
    near = postings.where("term is not null").select("doc", "at", "term").join(
        broadcast_if_small(places.select("doc").distinct()), "doc", "left_semi")
    matched = expected.join(near, ["doc", "at", "term"])

    of_place = Window.partitionBy("doc", "item", "shift")
    runs = matched.withColumn("run", F.col("item_at") - F.row_number().over(of_place.orderBy("item_at")))
    length = F.count(F.lit(1)).over(Window.partitionBy("doc", "item", "shift", "run"))
    whole = F.least(F.lit(phrase_words), F.col("n_words")) - F.col("reach") + 1
    return runs.withColumn("length", length).where(F.col("length") >= whole).select(
        "doc", F.explode(F.sequence("at", F.col("at") + F.col("reach") - 1)).alias("at"), "item", "item_id").distinct()


def phrases_nearby(docs: DataFrame, phrases: DataFrame, within: int = 30) -> DataFrame:
    """Documents that hold all words of a phrase, in any order, at most ``within`` words from its rarest one.

    Returns distinct (doc_id, item_id): the looser, proximity form of the search.
    """
    terms = _phrase_terms(phrases, pairs=False)
    postings = index_terms(docs, terms)
    found = postings.where("term is not null")
    rarity = F.struct("count", "term")
    rarest = terms.join(found.groupBy("term").count(), "term").groupBy("item").agg(F.min(rarity)["term"].alias("term"))
    centres = found.join(broadcast_if_small(rarest), "term").select("doc", "doc_id", "item", F.col("at").alias("centre"))
    wanted = terms.select("item", "item_id", "term").distinct()
    wanted = wanted.withColumn("n_terms", F.count(F.lit(1)).over(Window.partitionBy("item")))
    # Blocks of the search width turn the range condition into an equality on three neighbouring blocks.
    block = F.floor(F.col("centre") / within)
    around = centres.withColumn("block", F.explode(F.array(block - 1, block, block + 1))).join(broadcast_if_small(wanted), "item")
    near = found.select("doc", "at", "term", F.floor(F.col("at") / within).alias("block"))
    together = around.join(near, ["doc", "block", "term"]).where(F.abs(F.col("at") - F.col("centre")) <= within)
    return (together.groupBy("doc", "doc_id", "item_id", "item", "centre", "n_terms").agg(F.count_distinct("term").alias("found"))
            .where("found = n_terms").select("doc_id", "item_id").distinct())


def contamination(docs: DataFrame, phrases: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """How much of each document (doc_id, text) repeats ``phrases`` (item_id, text) word for word.

    Returns per row of ``docs``: doc_id, n_words, n_hit (words inside a run of ``phrase_words`` words
    that a phrase has too; a shorter phrase counts only whole), n_items (phrases with such runs),
    items_sha256 (digest of their ids as sorted text, comma-joined) and contaminated (n_hit > 0).

    Words are runs of digits, letters and all characters beyond ASCII, with A to Z in lower case.
    A null text has no words. Repeated rows and null ids are handled row by row. A phrase without an
    id marks words but is in no list. Without any phrases, every document is clean.
    """
    terms = _phrase_terms(phrases)
    postings = index_terms(docs, terms)
    hits = phrase_words_found(postings, terms, phrase_words).groupBy("doc").agg(
        F.count_distinct("at").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    lengths = postings.where("n_words is not null").select("doc", "doc_id", "n_words")
    return lengths.join(hits, "doc", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents held against all benchmark items."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
