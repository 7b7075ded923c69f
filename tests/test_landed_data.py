"""Invariants of the jobs on the smallest landed data set."""

import os

from pyspark.sql import functions as F

from feedforge.operators.feed import DEFAULT_COLUMNS
from feedforge.plans import feeds, tables


def _dir(root):
    return os.path.join(root, "sf0.001")


def test_default_feed_shape_and_row_count(spark, data_root):
    d = _dir(data_root)
    feed = feeds.default_feed(spark, d)
    assert feed.columns == ["shop_id", *DEFAULT_COLUMNS]
    products = tables.products_table(spark, d).filter(F.col("published_at").isNotNull())
    variants = tables.variants_table(spark, d)
    per = products.join(variants.groupBy("shop_id", "product_id").count(), ["shop_id", "product_id"], "left")
    expected = per.select(F.sum(F.greatest(F.coalesce("count", F.lit(0)), F.lit(1)))).first()[0]
    assert feed.count() == expected
    assert feed.select("shop_id", "id", "item_group_id").distinct().count() == expected


def test_enrichment_never_changes_rows(spark, data_root):
    d = _dir(data_root)
    base = feeds.default_feed(spark, d).select("shop_id", "id", "item_group_id")
    enriched = feeds.all_modules_feed(spark, d).select("shop_id", "id", "item_group_id")
    assert base.exceptAll(enriched).count() == 0 and enriched.exceptAll(base).count() == 0


def test_feed_files_parse_back(spark, data_root):
    import csv
    import io
    d = _dir(data_root)
    lines = feeds.feed_files(spark, d).filter("shop_id = 1001").orderBy("line_no").collect()
    parsed = list(csv.reader(io.StringIO("\n".join(r.text for r in lines))))
    assert parsed[0] == DEFAULT_COLUMNS
    feed = {(r.id, r.item_group_id): [r[c] for c in DEFAULT_COLUMNS]
            for r in feeds.default_feed(spark, d).filter("shop_id = 1001").collect()}
    assert len(parsed) - 1 == len(feed)
    for p in parsed[1:]:
        assert feed[(p[0], p[1])] == p
