"""Rejection reasons, parent resolution and block-size invariance (lines made up for the test)."""

from pyspark.sql import functions as F

from feedforge.sources.exports import export_records, nearest_earlier
from tests.conftest import LINE_SCHEMA, lines

DIRTY = [
    '{"id":"gid://store/Product/1","title":"A"}',                                                   # 1 ok
    '{"id":"gid://store/ProductVariant/10","price":"1.00","__parentId":"gid://store/Product/1"}',    # 2 ok
    '{"price":{"amount":"2","currencyCode":"EUR"},"compareAtPrice":null}',                          # 3 price, positional
    '{"id":"gid://store/Product/abc"}',                                                             # 4 bad_id
    '{"id":"gid://store/ProductVariant/11","price":"1.00"',                                         # 5 malformed (cut)
    '{"id":"gid://store/ProductVariant/12","price":"1.00","__parentId":"gid://store/Product/999"}', # 6 orphan
    '{"price":{"amount":"3","currencyCode":"EUR"},"__parentId":"gid://store/ProductVariant/12"}',  # 7 orphan (parent orphan)
    '{"id":5}',                                                                                     # 8 bad_type
    '{"id":"gid://store/ProductVariant/13","price":7,"__parentId":"gid://store/Product/1"}',        # 9 bad_type
    '{"id":"gid://store/Product/2"}',                                                               # 10 ok
    '{"isPublished":true,"publication":{"id":"gid://store/Publication/1","name":"Web"}}',           # 11 publication
    '{"foo":1}',                                                                                    # 12 missing_id
    '{"id":"gid://store/Product/99999999999999999999999"}',                                         # 13 bad_id (overflow)
    '{"id":"gid://store/MediaImage/7?x=1","preview":{"image":{"url":"u"}}}',                        # 14 orphan: line 13 rejected
]


def _records(spark, landed):
    d = landed({"product_export": (LINE_SCHEMA, lines(1, "f.jsonl", DIRTY))})
    return {r.line_no: r for r in export_records(spark, d, "product_export").resolved.collect()}


def test_reasons_and_kinds(spark, landed):
    r = _records(spark, landed)
    assert {n: r[n].reason for n in r if r[n].reason} == {
        4: "bad_id", 5: "malformed", 6: "orphan", 7: "orphan", 8: "bad_type", 9: "bad_type",
        12: "missing_id", 13: "bad_id", 14: "orphan"}
    assert (r[3].kind, r[3].parent_id) == ("Price", 10)
    assert (r[11].kind, r[11].parent_id) == ("Publication", 2)
    assert (r[14].kind, r[14].record_id) == ("MediaImage", 7)


def test_too_long_line_and_its_children(spark, landed):
    big = '{"id":"gid://store/Product/5","title":"' + "x" * 1_310_700 + '"}'
    kid = '{"id":"gid://store/ProductVariant/50","price":"1","__parentId":"gid://store/Product/5"}'
    d = landed({"product_export": (LINE_SCHEMA, lines(1, "f.jsonl", [big, kid]))})
    r = {x.line_no: x.reason for x in export_records(spark, d, "product_export").resolved.collect()}
    assert r == {1: "too_long", 2: "orphan"}


def test_nearest_earlier_does_not_depend_on_block_size(spark):
    rows = [(1, "f", i, "product" if i % 7 == 1 else "child") for i in range(1, 60)]
    df = spark.createDataFrame(rows, "shop_id bigint, file string, line_no bigint, k string")
    cand = {"p": F.when(F.col("k") == "product", F.struct(F.col("line_no").alias("o"), F.col("line_no").alias("i")))}
    small = {r.line_no: r.near_p for r in nearest_earlier(df, ["shop_id", "file"], "line_no", cand, 4).collect()}
    large = {r.line_no: r.near_p for r in nearest_earlier(df, ["shop_id", "file"], "line_no", cand, 1000).collect()}
    assert small == large
    assert small[9].i == 8 and small[8].i == 1 and small[1] is None
