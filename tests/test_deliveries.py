"""What writers leave behind when they are stopped, meet a conflict or deliver again. All rows are made up for the tests."""

import csv
import datetime

import pytest

from feedforge.operators.sinks import delivered_files
from feedforge.plans import tables
from feedforge.plans.feeds import write_feed
from tests.conftest import  lines

G = "gid://store/"
PRICES = "update_id long, shop_id long, variant_id long, batch_id long, changed_at timestamp, received_at timestamp, payload string"


def test_files_of_a_delivery(spark, tmp_path):
    out = str(tmp_path / "out")
    feed = lambda rows: spark.createDataFrame(rows, "shop_id long, country string, id string, item_group_id string, price string")
    keys = ("shop_id", "country")
    write_feed(feed([(1, "DE", "10", "2", "a"), (1, "DE", "9", "2", "b"), (2, "FR", "1", "1", "c")]), out, "monday", keys)
    assert [r.value for r in spark.read.text(f"{out}/shop_id=1/country=DE").collect()] == ['"id","item_group_id","price"', '"9","2","b"', '"10","2","a"']
    assert write_feed(feed([(1, "DE", "9", "2", "b")]), out, "monday", keys) == 0
    write_feed(feed([(1, "DE", "9", "2", "new")]), out, "tuesday", keys)
    assert {(r.shop_id, r.country, r.lines) for r in delivered_files(spark, out, "tuesday").collect()} == {(1, "DE", 2)}
    assert {(r.shop_id, r.country, r.lines) for r in delivered_files(spark, out, "monday").collect()} == {(1, "DE", 3), (2, "FR", 2)}


def test_contextual_prices_as_csv(spark, landed, tmp_path):
    rows = [(1, "US", "b", 1, f'{{"id":"{G}ProductVariant/3","contextualPricing":null}}'), (1, "US", "a", 2, '{"id":"x,y","contextualPricing":{"price":null}}'), (1, "US", "a", 1, "{cut")]
    d = landed({"contextual_price_export": ("shop_id long, country string, file string, line_no long, line string", rows)})
    assert tables.write_contextual_prices(spark, d, str(tmp_path / "csv"), "run").count() == 2
    assert [r.value for r in spark.read.text(str(tmp_path / "csv/shop_id=1/country=US")).collect()] == ["id,contextual_price", '"x,y","{""price"":null}"', "3,null"]
