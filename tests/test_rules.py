"""Column rules: link hosts, delimited cells, tax rates and price-batch merges (inputs made up for the test)."""

import datetime

from pyspark.sql import functions as F
from feedforge.operators.sinks import render_line
from feedforge.operators.taxes import requested_codes, tax_rates_json
from feedforge.sources.shops import link_host
from feedforge.spec import Dialect, FeedSpec


def test_link_host(spark):
    df = spark.createDataFrame([(d,) for d in ["example.com", "www.example.co.uk", "shop.example.org",
                                               "WWW.a.example", "", "bad host", "a/b.com"]], "d string")
    got = [r.h for r in df.select(link_host(F.col("d")).alias("h")).collect()]
    assert got == ["www.example.com", "example.co.uk", "shop.example.org", "WWW.a.example", "", "", ""]


def test_render_line_default_and_backslash_dialects(spark):
    df = spark.createDataFrame([("a", "", 'x"y', "0")], "a string, b string, c string, d string")
    cells = [F.col(c) for c in "abcd"]
    assert df.select(render_line(cells, Dialect()).alias("t")).first().t == '"a",,"x""y","0"'
    bs = Dialect(escape="\\")
    assert df.select(render_line(cells, bs).alias("t")).first().t == '"a",,"x\\"y","0"'


def test_tax_rates(spark):
    rows = [(1, "us", "United States", 0.07, [(0.01, "P1", None)]), (1, "CA", "Canada", 0.05, []),
            (1, None, "Nowhere", 0.1, []), (2, "FR", "France", 0.2, [])]
    df = spark.createDataFrame(rows, "shop_id bigint, code string, name string, tax double, "
                                     "provinces array<struct<tax:double,name:string,tax_name:string>>")
    assert requested_codes("us, ca,US") == ["US", "CA"]
    got = {r.shop_id: r.tax_rates for r in tax_rates_json(df, "us,ca").collect()}
    assert got[2] == "[]"
    assert got[1].startswith('{"US":{"name":"United States"') and '"CA":{"name":"Canada"' in got[1]


def test_spec_modules_imply_parents():
    spec = FeedSpec(data_types=("meta", "inventory_level", "collections_meta", "meta"))
    assert spec.modules() == ["meta", "inventory_item", "inventory_level", "collections", "collections_meta"]
    assert spec.spine() == "inventory_item"
