"""Manifests against a plain version that keeps all digests in lists."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from feedforge.llm.merkle_manifest import build_manifest, document_digests, load_manifest, verify_documents, verify_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string"


def hashed(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    values = [None if v is None else str(v) for v in (row[0], row[3], row[2], row[4], row[1])]
    return hashed(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def climb(nodes, place):
    """(root, siblings) of a node."""
    siblings = []
    while len(nodes) > 1:
        siblings += nodes[place ^ 1:(place ^ 1) + 1]
        nodes, place = [hashed(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], place // 2
    return nodes[0], siblings


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: [leaf(r) for r in sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))] for lang in langs}
    subroots = [climb(trees[lang], 0)[0] for lang in langs]
    out = set()
    for i, lang in enumerate(langs):
        for place, own in enumerate(trees[lang]):
            subroot, below = climb(trees[lang], place)
            root, above = climb(subroots, i)
            out.add((own, subroot, root, hashed(*below, *above)))
    return out


def made(sizes):
    """Rows of several languages; every extra column is meant to be ignored."""
    return [(100 * i + n, f"text {n} ü", lang, None if n % 5 == 0 else "web", None if n % 3 == 0 else n, "x")
            for i, (lang, size) in enumerate(sizes.items()) for n in range(size)]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, "de": 1}, {None: 3, "": 64, "fr": 65, "ünï": 7}, {"en": 4100, "de": 129}])
def test_proofs_equal_the_plain_version(spark, sizes):
    rows = made(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = verify_documents(docs, docs).collect()
    assert {(r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == expected(rows)
    assert len(got) == len(rows) and all(r.verified and r.folded_root == r.root for r in got)


def test_changed_missing_and_new_rows(spark):
    docs = spark.createDataFrame(made({"en": 70, "de": 3}), SCHEMA)
    changed = docs.where("doc_id != 5").withColumn("text", F.when(F.col("doc_id") == 7, F.lit("changed")).otherwise(F.col("text")))
    delivered = changed.unionByName(docs.where("doc_id = 5").withColumn("doc_id", F.lit(999).cast("long")))
    got = {r.doc_id: r for r in verify_documents(docs, delivered).collect()}
    assert {i for i, r in got.items() if not r.verified} == {7, 999}
    assert got[999].leaf is None and got[7].leaf is not None and got[7].folded_root != got[7].root


def test_repeated_rows_missing_ids_and_no_rows(spark, tmp_path):
    rows = [(1, "a", "en", None, 1, None), (1, "a", "en", None, 1, None), (1, "b", "en", None, 1, None), (None, None, None, None, None, None),
            (None, "", "en", "web", 0, None), (None, "", "en", "web", 0, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = verify_documents(docs, docs).collect()
    assert len(got) == 6 and all(r.verified for r in got) and {(r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == expected(rows)
    assert verify_documents(docs.limit(0), docs.limit(0)).count() == 0
    assert not any(r.verified for r in verify_documents(docs.limit(0), docs).collect())

    build_manifest(document_digests(docs)).save(str(tmp_path / "manifest"))
    stored = load_manifest(spark, str(tmp_path / "manifest"))
    assert verify_rows(stored, document_digests(docs)).where("verified").count() == 6
