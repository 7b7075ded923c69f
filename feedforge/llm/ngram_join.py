"""Texts that share most of their five-word shingles, joined by MinHash with Bayesian pruning."""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.llm.text_hashes import shingle_hashes, word_hashes
from feedforge.operators.sizing import broadcast_if_small
from feedforge.session import read_table, stage

SIMILARITY = 0.8
#: Texts are candidates if all values of one band agree: a pair at the threshold is missed once in 14,000 times.
BANDS, BAND_VALUES = 24, 5
#: Further values, compared only to judge candidates.
VALUES = BANDS * BAND_VALUES + 8
#: Candidates are dropped once the chance that they reach the threshold is smaller.
TOLERANCE = 1e-4
#: Values compared before each look at the odds.
STEP = 16
#: Members of a bucket that are sorted together.
BUCKET_PART = 4096

#: A task compares two parts of a group, each of about so many texts and bytes of shingles.
PART_TEXTS, PART_BYTES = 512, 1 << 24
#: Different shingles that are counted at once.
SHINGLE_COLUMNS = 4096

_SEEDS = np.random.default_rng(5).integers(0, 1 << 32, (VALUES, 2), np.uint64)
_ADD, _MULTIPLY = _SEEDS[:, 0].astype(np.uint32), _SEEDS[:, 1].astype(np.uint32) | np.uint32(1)


def _signed(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, a 128-bit key of its words in order, and its MinHash values (null without words)."""
    def sign(batches):
        for batch in batches:
            keys, values = [], []
            for _, words in word_hashes(batch.column("text")):
                shingles = shingle_hashes(words)
                some = np.flatnonzero(np.diff(shingles.bounds))
                minima = np.empty((VALUES, len(some)), np.uint32)
                x = (shingles.hashes >> np.uint64(32)).astype(np.uint32)
                if len(some):
                    for i in range(VALUES):
                        minima[i] = np.minimum.reduceat((x ^ _ADD[i]) * _MULTIPLY[i], shingles.bounds[some])
                signature = dict(zip(some.tolist(), np.ascontiguousarray(minima.T)))
                for i, key in enumerate(_keys(words)):
                    keys.append(key if i in signature else None)
                    values.append(signature[i].tobytes() if i in signature else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(values, pa.binary())],
                                             ["doc_id", "text_key", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, text_key binary, signature binary")


def _keys(words) -> list[bytes]:
    import hashlib

    hashes = words.hashes.tobytes()
    return [hashlib.blake2b(hashes[8 * a:8 * b], digest_size=16).digest() for a, b in zip(words.bounds[:-1], words.bounds[1:])]


def fewest_agreeing(similarity: float, tolerance: float, compared: int) -> int:
    """Agreements among so many MinHash values that leave a chance of ``tolerance`` to reach ``similarity``.

    With every similarity equally likely beforehand, the chance after m agreements among n values is
    that of at most m successes in n + 1 trials at the threshold.
    """
    chance, trials = 0.0, compared + 1
    for m in range(trials):
        chance += comb(trials, m) * similarity**m * (1 - similarity) ** (trials - m)
        if chance >= tolerance:
            return m
    return trials


def _likely(values: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float, tolerance: float) -> np.ndarray:
    """Which pairs of rows (a, b) of MinHash ``values`` are left when each goes as soon as the threshold is too unlikely."""
    alive, agreed = np.arange(len(a)), np.zeros(len(a), np.int64)
    for n in range(STEP, VALUES + 1, STEP):
        agreed[alive] += (values[a[alive], n - STEP:n] == values[b[alive], n - STEP:n]).sum(1)
        alive = alive[agreed[alive] >= fewest_agreeing(similarity, tolerance, n)]
    return alive


def _values(signatures) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint32).reshape(-1, VALUES)


def _pruned(pairs: DataFrame, similarity: float, tolerance: float) -> DataFrame:
    """The pairs (a, b, signature_a, signature_b) that may well reach the threshold."""
    def prune(batches):
        for batch in batches:
            values = _values(batch.column("signature_a").to_pylist() + batch.column("signature_b").to_pylist())
            rows = np.arange(len(batch))
            left = pa.array(_likely(values, rows, rows + len(batch), similarity, tolerance))
            yield pa.RecordBatch.from_arrays([batch.column("a").take(left), batch.column("b").take(left)], ["a", "b"])

    return pairs.mapInArrow(prune, "a binary, b binary")


def _shingled(docs: DataFrame) -> DataFrame:
    """The key and the distinct shingles of each text, as sorted 64-bit hashes."""
    def shingle(batches):
        for batch in batches:
            keys, sets = [], []
            for _, words in word_hashes(batch.column("text")):
                shingles = shingle_hashes(words)
                keys += _keys(words)
                sets += [np.unique(shingles.hashes[a:b]).tobytes() for a, b in zip(shingles.bounds[:-1], shingles.bounds[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(sets, pa.binary())], ["text_key", "shingles"])

    return docs.select("text").mapInArrow(shingle, "text_key binary, shingles binary")


def _bucket_members(texts: DataFrame) -> DataFrame:
    """(text_key, bucket) of each text, one bucket for each band of its MinHash values."""
    width = 4 * BAND_VALUES
    banded = texts.select("text_key", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"), "signature")
    return banded.select("text_key", F.xxhash64("band", F.substring("signature", F.col("band") * width + 1, F.lit(width))).alias("bucket"))


def _candidates(texts: DataFrame) -> DataFrame:
    """Pairs of texts that share a bucket: each member with the bucket's first one, and with the member before it.

    So the number of pairs grows with the members of a bucket, not with their square. These pairs put
    nearly all similar texts into one group; ``_across_groups`` finds what they leave apart.
    """
    members = _bucket_members(texts)
    buckets = members.groupBy("bucket").agg(F.min("text_key").alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = members.join(buckets, "bucket").withColumn("part", F.pmod(F.xxhash64("text_key"), F.ceil(F.col("size") / BUCKET_PART)))
    shared = shared.withColumn("before", F.lag("text_key").over(Window.partitionBy("bucket", "part").orderBy("text_key")))
    pairs = shared.select("text_key", F.explode(F.array_distinct(F.array("first", "before"))).alias("other"))
    return pairs.where("other < text_key").select(F.col("other").alias("a"), F.col("text_key").alias("b")).distinct()


def _in_parts(members: DataFrame, group: str, parts) -> DataFrame:
    """Cut groups into ``parts`` parts, and repeat each member for every pair (i, j) of parts that its own belongs to.

    Rows are dealt by all three columns. Left to itself, Spark would keep them dealt by ``group`` after a
    join on it, and one task would compare all parts of a large group.
    """
    cut = members.withColumn("part", F.pmod(F.xxhash64("text_key"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return cut.withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other")).drop("other").repartition(group, "i", "j")


def _compared_here(frame) -> np.ndarray:
    """Pairs of rows that the task of this pair of parts compares: all in one part, or those across two."""
    part = frame["part"].to_numpy()
    pairs = np.ones((len(part), len(part)), bool) if frame["i"].iat[0] == frame["j"].iat[0] else part[:, None] != part
    return np.triu(pairs, 1)


def _across_groups(texts: DataFrame, groups: DataFrame, similarity: float, tolerance: float) -> DataFrame:
    """Pairs (a, b) of ``groups`` (node, group) with likely pairs of texts that share a bucket; a text without a group is its own.

    In buckets of up to three texts all pairs are candidates from the start.
    """
    grouped = _bucket_members(texts).join(groups.withColumnRenamed("node", "text_key"), "text_key", "left").withColumn(
        "group", F.coalesce("group", "text_key"))
    mixed = grouped.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("group").alias("least"), F.max("group").alias("most"))
    mixed = mixed.where("size > 3 and least != most").select("bucket", "size")
    members = grouped.join(mixed, "bucket").join(texts.select("text_key", "signature"), "text_key")

    def compare(frame):
        names, group = np.unique(frame["group"].to_numpy(), return_inverse=True)
        a, b = np.nonzero(_compared_here(frame) & (group[:, None] != group))
        left = _likely(_values(frame["signature"]), a, b, similarity, tolerance)
        joined = np.unique(np.sort(np.stack([group[a[left]], group[b[left]]], 1), 1), axis=0)
        return pd.DataFrame({"a": names[joined[:, 0]], "b": names[joined[:, 1]]})

    parts = F.ceil(F.col("size") / PART_TEXTS)
    return _in_parts(members, "bucket", parts).groupBy("bucket", "i", "j").applyInPandas(compare, "a binary, b binary").distinct()


def _similar(sets: list[np.ndarray], compared: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the ``compared`` pairs of sets (upper triangle) reach the threshold, as a symmetric matrix."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, SHINGLE_COLUMNS):
        a, b = np.searchsorted(column, [first, first + SHINGLE_COLUMNS])
        holds = np.zeros((len(sets), min(SHINGLE_COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        shared += holds @ holds.T
    similar = compared & (shared >= similarity * (sizes[:, None] + sizes - shared.astype(np.float64)))
    return similar | similar.T


def _first_linked(similar: np.ndarray) -> np.ndarray:
    """The first row that each row is linked to, directly or through others."""
    first = np.arange(len(similar))
    while True:
        nearer = np.minimum(first, np.where(similar, first, len(first)).min(1))
        nearer = nearer[nearer]
        if (nearer == first).all():
            return first
        first = nearer


def _compared(shingles: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Compare all texts of a group exactly: (text_key, n, first), for each pair of parts that a text is in.

    ``n`` is the number of similar texts there and ``first`` one that they connect it to. So pairs never become rows.
    """
    members = shingles.join(groups.withColumnRenamed("node", "text_key"), "text_key")
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.sum(F.length("shingles")).alias("bytes"))
    parts = F.greatest(F.ceil(F.col("size") / PART_TEXTS), F.ceil(F.col("bytes") / PART_BYTES))

    def count(frame):
        sets = [np.frombuffer(x, np.uint64) for x in frame["shingles"]]
        similar = _similar(sets, _compared_here(frame), similarity)
        keys = frame["text_key"].to_numpy()
        return pd.DataFrame({"text_key": keys, "n": similar.sum(0), "first": keys[_first_linked(similar)]})

    sized = members.join(sizes, "group").withColumn("parts", parts).select("group", "parts", "text_key", "shingles")
    return _in_parts(sized, "group", F.col("parts")).groupBy("group", "i", "j").applyInPandas(count, "text_key binary, n long, first binary")


def connected(links: DataFrame) -> DataFrame:
    """The smallest key of each group that ``links`` (a, b) connect: (node, group).

    Every round a node takes the smallest group known to its neighbours or to the head of its own
    group, so that long chains shorten by half and more each time. ``links`` is read in each round.
    """
    neighbours = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(links.select("b", "a"))
    groups = stage(neighbours.groupBy("node").agg(F.least(F.col("node"), F.min("near")).alias("group")), "groups")
    while True:
        heads = groups.select("node", F.col("group").alias("near"), F.col("group").alias("old"))
        known = groups.select(F.col("node").alias("near"), F.col("group").alias("found"))
        asked = neighbours.withColumn("old", F.lit(None).cast("binary")).union(heads)
        after = stage(asked.join(known, "near").groupBy("node").agg(F.min("found").alias("group"), F.max("old").alias("old")), "groups")
        groups = after.select("node", "group")
        if after.where("group != old").isEmpty():
            return groups


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, group) after joining those that ``links`` (a, b) connect; a group unknown so far is a single node."""
    merged = connected(links).select(F.col("node").alias("group"), F.col("group").alias("into"))
    known = groups.union(merged.select("group", "group")).distinct()
    return known.join(merged, "group", "left").select("node", F.coalesce("into", "group").alias("group"))


def _shingles_of(docs: DataFrame, texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(text_key, shingles) of the ``wanted`` texts, each read from one document that holds it."""
    owners = stage(texts.join(wanted, "text_key", "left_semi").select("text_key", F.col("doc_id").alias("owner")), "text-owners")
    owned = docs.select("doc_id", "text").join(broadcast_if_small(owners.select("owner").distinct()), F.col("doc_id").eqNullSafe(F.col("owner")), "left_semi")
    found = _shingled(owned).join(owners, "text_key", "left_semi").groupBy("text_key").agg(F.any_value("shingles").alias("shingles"))
    return stage(found, "shingles")


def similarity_classes(docs: DataFrame, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> DataFrame:
    """Class of each document (doc_id, text): those linked by Jaccard similarities of ``similarity`` and more.

    Returns per row: doc_id, class_id (the smallest doc_id of its class), n_copies (documents with
    the same words, itself included) and n_links (other texts that its text was found similar to).

    Shingles are runs of five words, words as in ``text_hashes``; a text of fewer words is one
    shingle. Texts with the same words count as one from the start. Candidates agree in a band of MinHash
    values; their values are compared step by step, and a pair goes once its chance to reach the
    threshold falls below ``tolerance``. Large buckets are not expanded into all pairs: a few
    per text form groups, then only texts of different groups are tried. Within the groups all texts are
    compared exactly, part by part.

    A document without words is a class of its own, with no links. Repeated rows are copies. Documents
    without an id get a class too; a class of only such documents has a null class_id.
    """
    signed = stage(_signed(docs), "signed-texts")
    texts = signed.where("signature is not null").groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n_copies"), F.any_value("signature").alias("signature"))
    texts = stage(texts, "distinct-texts")

    pairs = stage(_candidates(texts), "candidate-pairs")
    signatures = lambda side: texts.select(F.col("text_key").alias(side), F.col("signature").alias(f"signature_{side}"))
    likely = stage(_pruned(pairs.join(signatures("a"), "a").join(signatures("b"), "b").select("a", "b", "signature_a", "signature_b"),
                           similarity, tolerance), "likely-pairs")

    near = connected(likely)
    apart = stage(_across_groups(texts, near, similarity, tolerance), "groups-to-join")
    if not apart.isEmpty():
        near = stage(_merged(near, apart), "groups")

    shingles = _shingles_of(docs, texts, near.select(F.col("node").alias("text_key")))
    compared = stage(_compared(shingles, near, similarity), "compared-texts")
    groups = connected(compared.select(F.col("text_key").alias("a"), F.col("first").alias("b")))
    degrees = compared.groupBy("text_key").agg(F.sum("n").alias("n_links"))
    classed = texts.select("text_key", "doc_id", "n_copies").join(groups.withColumnRenamed("node", "text_key"), "text_key", "left").join(
        degrees, "text_key", "left").withColumn("group", F.coalesce("group", "text_key"))
    firsts = classed.groupBy("group").agg(F.min("doc_id").alias("class_id"))
    classes = classed.join(firsts, "group").select("text_key", "class_id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return signed.select("doc_id", "text_key").join(classes, "text_key", "left").select(
        "doc_id", F.when(F.col("text_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the class of similar texts that they belong to."""
    return similarity_classes(read_table(spark, data_dir, "documents"))
