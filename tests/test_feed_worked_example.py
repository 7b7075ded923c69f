"""The default feed on a small hand-worked product export (all values made up for the test)."""

import datetime
import json

from feedforge.plans import feeds
from tests.conftest import LINE_SCHEMA, SHOP_SCHEMA, lines

EXPORT = [
    '{"id":"gid://store/Product/1","title":"Tee","handle":"tee","vendor":"Acme","tags":["a","b"],"publishedAt":"2024-01-01T00:00:00Z"}',
    '{"id":"gid://store/MediaImage/5","preview":{"image":{"url":"r.jpg","altText":"Dark RED"}},"__parentId":"gid://store/Product/1"}',
    '{"id":"gid://store/MediaImage/6","preview":{"image":{"url":"b.jpg","altText":"blue"}},"__parentId":"gid://store/Product/1"}',
    '{"id":"gid://store/ProductVariant/11","price":"8.00","compareAtPrice":"10.00","availableForSale":true,"inventoryQuantity":0,"inventoryPolicy":"DENY","selectedOptions":[{"name":"Color","value":"Red"}],"inventoryItem":{"id":"gid://store/InventoryItem/91","tracked":true,"measurement":{"weight":{"unit":"POUNDS","value":2}}},"__parentId":"gid://store/Product/1"}',
    '{"price":{"amount":"7.5","currencyCode":"EUR"},"compareAtPrice":null,"__parentId":"gid://store/ProductVariant/11"}',
    '{"id":"gid://store/ProductVariant/12","price":"9.00","compareAtPrice":null,"availableForSale":true,"inventoryQuantity":0,"inventoryPolicy":"CONTINUE","selectedOptions":[],"inventoryItem":{"id":"gid://store/InventoryItem/92","tracked":true,"measurement":{"weight":{"unit":"KILOGRAMS","value":0.25}}},"__parentId":"gid://store/Product/1"}',
    '{"id":"gid://store/Product/2","title":"Card","handle":"card","tags":[],"publishedAt":"2024-01-02T00:00:00Z"}',
    '{"id":"gid://store/Product/3","title":"Hidden","handle":"hidden","publishedAt":null}',
]
SHOP_DOC = json.dumps({"data": {"shop": {"primaryDomain": {"host": "example.com"}, "createdAt": "2020-01-01T00:00:00Z",
                                         "billingAddress": {"countryCodeV2": "US"}}}})


def test_default_feed_matches_hand_worked_rows(spark, landed):
    d = landed({"product_export": (LINE_SCHEMA, lines(7, "p.jsonl", EXPORT)),
                "shops": (SHOP_SCHEMA, [(7, datetime.datetime(2024, 1, 1), SHOP_DOC)])})
    rows = {(r.id, r.item_group_id): r.asDict() for r in feeds.default_feed(spark, d).collect()}
    assert set(rows) == {("11", "1"), ("12", "1"), ("", "2")}
    r1, r2, r3 = rows[("11", "1")], rows[("12", "1")], rows[("", "2")]
    assert (r1["tags"], r2["tags"], r3["tags"]) == ("a, b", "a, b", "")
    assert (r1["price"], r1["sale_price"]) == ("10.00", "8.00")
    assert (r2["price"], r2["sale_price"]) == ("9.00", "")
    assert (r1["availability"], r2["availability"], r3["availability"]) == ("out of stock", "in stock", "")
    assert (r1["shipping_weight"], r2["shipping_weight"]) == ("2.0 lb", "0.25 kg")
    assert r1["taxable"] == "false"
    assert r1["link"] == "https://www.example.com/products/tee?variant=11"
    assert r3["link"] == ""
    assert (r1["image_link"], r2["image_link"], r3["image_link"]) == ("", "", "")
    assert r1["additional_image_link"] == "r.jpg,b.jpg"
    assert r1["additional_variant_image_link"] == "r.jpg"
    assert r2["additional_variant_image_link"] == "r.jpg,b.jpg"
    assert json.loads(r1["variant_names"]) == {"Color": "Red"}
    assert r2["variant_names"] == "{}"
    assert json.loads(r1["presentment_prices"]) == [
        {"price": {"amount": "7.50", "currency_code": "EUR"}, "compare_at_price": None}]
    assert r2["presentment_prices"] == "[]"
    assert r3["presentment_prices"] == ""
    assert all(r["shop_id"] == 7 for r in rows.values())


def test_override_off_keeps_selling_price(spark, landed):
    d = landed({"product_export": (LINE_SCHEMA, lines(7, "p.jsonl", EXPORT)),
                "shops": (SHOP_SCHEMA, [(7, datetime.datetime(2024, 1, 1), SHOP_DOC)])})
    rows = {r.id: r for r in feeds.price_override_off_feed(spark, d).collect()}
    assert (rows["11"].price, rows["11"].sale_price) == ("8.00", "8.00")
    assert (rows["12"].price, rows["12"].sale_price) == ("9.00", "")
