"""Merkle manifest of a dataset: one digest stands for all rows, and a short proof ties each row to it.

The rows of each part of the dataset (here: of each language) are the leaves of a binary hash tree, and
the roots of the parts are the leaves of the tree above them. The manifest stores the trees as
content-addressed records, from the digest of a node to the digests ``BITS`` levels below it. A proof is read
by descending these records from the root, along the digits of the leaf's number.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from feedforge.session import stage

#: Levels of a tree that one record spans; a record has up to 2**BITS children.
BITS = 6
#: Columns of a document that its leaf covers.
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

@dataclass(frozen=True)
class Forest:
    """Stored hash trees.

    ``leaves``: tree, key, copy (number among leaves of one key), place, size (leaves of the tree), digest.
    ``roots``: tree, height (in records), digest. ``records``: digest, children, levels.
    """

    leaves: DataFrame
    roots: DataFrame
    records: DataFrame


@dataclass(frozen=True)
class Manifest:
    """The trees of a dataset's parts, and the one tree over their roots."""

    rows: Forest
    parts: Forest

    def save(self, path: str) -> None:
        """Write the manifest as Parquet tables below ``path``, which must not hold one yet."""
        for forest in ("rows", "parts"):
            for table in TABLES:
                getattr(getattr(self, forest), table).write.parquet(os.path.join(path, forest, table))


TABLES = ("leaves", "roots", "records")


def load_manifest(spark: SparkSession, path: str) -> Manifest:
    """The manifest that ``Manifest.save`` wrote to ``path``."""
    return Manifest(*[Forest(*[spark.read.parquet(os.path.join(path, forest, table)) for table in TABLES]) for forest in ("rows", "parts")])


def row_digest(columns: tuple[str, ...]) -> Column:
    """SHA-256 of a row: each column as ``-`` if null, else as its length in bytes, a colon and its text."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def _joined(digests: list[bytes]) -> bytes:
    return sha256(b"".join(d.hex().encode() for d in digests)).digest()


def _grown(digests: list[bytes], levels: int) -> list[list[bytes]]:
    """The digests, then level by level those of their parents; a last one without a partner is hashed alone."""
    grown = [digests]
    for _ in range(levels):
        last = grown[-1]
        grown.append([_joined(last[i:i + 2]) for i in range(0, len(last), 2)])
    return grown


@F.pandas_udf(BinaryType())
def _record_digest(children: pd.Series, levels: pd.Series) -> pd.Series:
    return pd.Series([_grown(list(c), n)[-1][0] for c, n in zip(children, levels)])


#: Where a node's sibling stands. A step of a proof is this byte and the sibling's digest, of zeros if there is none.
NONE, LEFT, RIGHT = b"\0", b"\1", b"\2"
STEP_BYTES = 33


@F.pandas_udf(ArrayType(BinaryType()))
def _siblings(children: pd.Series, levels: pd.Series) -> pd.Series:
    """For each child of a record, its proof steps up to the record's digest."""
    def steps(digests, n):
        grown = _grown(list(digests), n)[:-1]
        out = []
        for i in range(len(digests)):
            path = b""
            for row in grown:
                beside = i ^ 1
                path += (LEFT if i & 1 else RIGHT) + row[beside] if beside < len(row) else NONE + bytes(32)
                i >>= 1
            out.append(path)
        return out

    return pd.Series([steps(c, n) for c, n in zip(children, levels)])


@F.pandas_udf(StructType().add("proof", BinaryType()).add("root", BinaryType()))
def _folded(digest: pd.Series, segments: pd.Series) -> pd.DataFrame:
    """The digest of a proof's siblings, and the root that the proof leads to from a row's digest."""
    proofs, roots = [], []
    for own, parts in zip(digest, segments):
        if own is None or parts is None:
            proofs.append(None), roots.append(None)
            continue
        siblings = []
        for part in parts:
            for i in range(0, len(part), STEP_BYTES):
                side, beside = part[i:i + 1], part[i + 1:i + STEP_BYTES]
                siblings += [] if side == NONE else [beside]
                own = _joined([own] if side == NONE else [beside, own] if side == LEFT else [own, beside])
        proofs.append(_joined(siblings)), roots.append(own)
    return pd.DataFrame({"proof": proofs, "root": roots})


def _placed(leaves: DataFrame) -> DataFrame:
    """Number the leaves (tree, key, digest) of each tree from 0 by key, then digest: adds copy, place and size.

    Leaves are dealt out in ranges of this order, so a large tree spans several tasks. A leaf's place follows from
    its place in its range and the sizes of the ranges before.
    """
    order = ["tree", "key", "digest"]
    dealt = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
    dealt = stage(dealt.withColumn("_range", F.shiftright("_row", 33)), "manifest-leaves")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        "tree", "_range", F.sum("_n").over(tree).alias("size"), (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    placed = dealt.join(ranges, ["tree", "_range"]).withColumn("place", F.col("_row") + F.col("_shift"))
    copy = F.row_number().over(Window.partitionBy("tree", "key").orderBy("place"))
    return stage(placed.select("tree", "key", copy.alias("copy"), "place", "size", "digest"), "manifest-places")


def _grown_forest(leaves: DataFrame) -> Forest:
    """The trees over leaves (tree, key, digest); each round hashes ``BITS`` levels of all of them."""
    placed = _placed(leaves)
    nodes, height = placed.select("tree", "place", "size", "digest"), 0
    roots = [nodes.where("size = 1").select("tree", F.lit(0).alias("height"), "digest")]
    records = [leaves.sparkSession.createDataFrame([], "digest binary, children array<binary>, levels int")]
    while not (nodes := nodes.where("size > 1")).isEmpty():
        height += 1
        children = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"])
        made = nodes.groupBy("tree", F.shiftright("place", BITS).alias("above"), "size").agg(children.alias("children"))
        made = made.withColumn("levels", F.least(F.lit(BITS), F.length(F.bin(F.col("size") - 1))))
        made = stage(made.withColumn("digest", _record_digest("children", "levels")), "manifest-records")
        records.append(made.select("digest", "children", "levels"))
        nodes = made.select("tree", F.col("above").alias("place"), F.shiftright(F.col("size") + (1 << BITS) - 1, BITS).alias("size"), "digest")
        roots.append(nodes.where("size = 1").select("tree", F.lit(height).alias("height"), "digest"))
    known = reduce(DataFrame.unionByName, records).dropDuplicates(["digest"])  # equal digests have equal children
    return Forest(placed, stage(reduce(DataFrame.unionByName, roots), "manifest-roots"), stage(known, "manifest-records"))


def _tree_name(part: Column) -> Column:
    """A name that is never null and sorts a part named null first."""
    return F.coalesce(F.concat(F.lit("="), part), F.lit(""))


def build_manifest(rows: DataFrame) -> Manifest:
    """The manifest of rows (part, key, digest): keys order the rows of a part, names order the parts, null first.

    Rows of one key are ordered by digest. Of no rows, the manifest has no roots.
    """
    own = _grown_forest(rows.select(_tree_name(F.col("part")).alias("tree"), "key", "digest"))
    return Manifest(own, _grown_forest(own.roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")))


def _descended(forest: Forest, starts: DataFrame, asked: DataFrame) -> DataFrame:
    """Proofs of the ``asked`` leaves (tree, place): tree, place and ``segments``, from the root down.

    ``starts`` (tree, segments) holds the steps above each tree. All trees are descended together, and each record is
    opened once for all leaves below it.
    """
    roots = forest.roots.join(starts, "tree").withColumn("place", F.lit(0).cast("long"))
    top = forest.roots.agg(F.max("height")).first()[0] or 0
    node = ["tree", "place", "digest", "segments"]
    here = roots.where(F.col("height") == top).select(*node)
    for height in range(top - 1, -1, -1):
        opened = here.join(forest.records, "digest").withColumn("steps", _siblings("children", "levels"))
        below = opened.select("tree", "place", "segments", F.posexplode(F.arrays_zip("children", "steps")).alias("digit", "child"))
        below = below.select("tree", (F.shiftleft("place", BITS) + F.col("digit")).alias("place"), F.col("child.children").alias("digest"),
                             F.concat("segments", F.array("child.steps")).alias("segments"))
        wanted = asked.select("tree", F.shiftright("place", BITS * height).alias("place")).distinct()
        here = below.join(wanted, ["tree", "place"], "left_semi").unionByName(roots.where(F.col("height") == height).select(*node))
    return here.select("tree", "place", "segments")


def verify_rows(manifest: Manifest, rows: DataFrame) -> DataFrame:
    """Check delivered rows (part, key, digest) against the manifest.

    Returns part, key, and from the manifest leaf, subroot, root and proof (the digest of the siblings on the
    way to the root), then folded_root (where the proof leads from the delivered digest) and verified, all digests as
    lower-case hex. Rows that share a part and a key are matched in order of digest. A row that the manifest doesn't
    have is not verified, and the other columns are null.
    """
    copy = F.row_number().over(Window.partitionBy("tree", "key").orderBy("digest"))
    delivered = rows.select("part", _tree_name(F.col("part")).alias("tree"), "key", "digest").withColumn("copy", copy)
    leaves = manifest.rows.leaves.select("tree", "place", F.col("tree").alias("_tree"), F.col("key").alias("_key"), F.col("copy").alias("_copy"),
                                         F.col("digest").alias("leaf"))
    same = (F.col("_tree") == delivered.tree) & F.col("_key").eqNullSafe(F.col("key")) & (F.col("_copy") == F.col("copy"))
    found = stage(delivered.join(leaves.drop("tree"), same, "left").select("part", "tree", "key", "digest", "place", "leaf"), "delivered-rows")

    root = manifest.parts.roots.select("tree", F.col("digest").alias("root"))
    parts = manifest.parts.leaves.select(F.lit("").alias("tree"), "place", F.col("key").alias("part_tree"), F.col("digest").alias("subroot"))
    nothing_above = manifest.parts.roots.select("tree", F.array().cast("array<binary>").alias("segments"))
    above = _descended(manifest.parts, nothing_above, parts).join(parts, ["tree", "place"]).join(root, "tree")
    above = stage(above.select(F.col("part_tree").alias("tree"), "subroot", "root", "segments"), "part-proofs")
    proofs = _descended(manifest.rows, above.select("tree", "segments"), found.where("place is not null").select("tree", "place"))
    checked = found.join(proofs, ["tree", "place"], "left").join(above.drop("segments"), "tree", "left")
    # Segments were gathered from the root down; a proof goes from the leaf up.
    checked = checked.withColumn("_way", _folded("digest", F.reverse("segments")))
    text = lambda c, name: F.lower(F.hex(F.when(F.col("leaf").isNotNull(), F.col(c)))).alias(name)
    return checked.select("part", "key", text("leaf", "leaf"), text("subroot", "subroot"), text("root", "root"), text("_way.proof", "proof"),
                          text("_way.root", "folded_root"), F.coalesce(F.col("_way.root") == F.col("root"), F.lit(False)).alias("verified"))


def document_digests(docs: DataFrame) -> DataFrame:
    """Rows of documents for a manifest: their language is the part, doc_id the key, and all five columns are covered."""
    return docs.select(F.col("lang").alias("part"), F.col("doc_id").cast("long").alias("key"), row_digest(DOCUMENT_COLUMNS).alias("digest"))


def verify_documents(docs: DataFrame, delivered: DataFrame) -> DataFrame:
    """Build the manifest of ``docs`` and check the rows of ``delivered``, a copy of them, against it.

    Returns doc_id, leaf, subroot, root, proof_sha256, folded_root and verified; see ``verify_rows``. Nulls in any column are covered by the digests.
    """
    checked = verify_rows(build_manifest(document_digests(docs)), document_digests(delivered))
    return checked.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root", "verified")
