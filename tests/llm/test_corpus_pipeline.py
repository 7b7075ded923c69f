import os

import corpus_pipeline


def test_every_stage_takes_effect(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    columns, kept = docs.columns, docs.count()
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(apply(spark, docs, data_dir), f"test-{name}")
        assert docs.columns == columns and 0 < docs.count() <= kept
        kept = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert pieces.select("doc_id").distinct().count() == kept


def test_repeated_rows_and_missing_ids(spark, documents, data_root):
    """One row of each group stays, and rows are dropped for their own text, whatever their ids."""
    data_dir = os.path.join(data_root, "sf0.001")
    twice, other = " ".join(f"word{i}" for i in range(60)), " ".join(f"term{i}" for i in range(60))
    without_id = lambda text: documents([text]).selectExpr("cast(null as long) as doc_id", "text", "lang", "source", "n_chars")
    docs = documents([twice, twice], first=7).union(documents([twice], first=7)).union(without_id(twice)).union(without_id(other)).union(without_id(other))
    kept = corpus_pipeline.one_of_each_group(spark, docs, data_dir)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, other), (7, twice)]

    leaked = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")).where("size(split(text, ' ')) >= 12").first().text
    docs = documents([leaked], first=3).union(documents([other], first=3)).union(without_id(leaked)).union(without_id(twice))
    clean = corpus_pipeline.without_benchmarks(spark, docs, data_dir)
    assert sorted((r.doc_id or 0, r.text) for r in clean.collect()) == [(0, twice), (3, other)]
