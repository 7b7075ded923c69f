"""Rules of the export scan and of rendered values, with lines made up for the tests and results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from feedforge.functions.jsonfmt import money2
from feedforge.functions.text import plain_number
from feedforge.operators.taxes import tax_rates_json
from feedforge.plans import feeds
from feedforge.sources.catalog import Catalog
from feedforge.sources.exports import export_records
from tests.conftest import LINE_SCHEMA, SHOP_SCHEMA, lines

G = "gid://store/"


def test_only_one_whole_object_is_a_valid_line(spark, landed):
    texts = [f'{{"id":"{G}Product/1"}}', f'{{"id":"{G}Product/2"}} junk', f'{{"id":"{G}Product/3"}}{{"b":2}}',
             f'{{"id":"{G}Product/4"}},{{"b":2}}', f'{{"id":"{G}Product/5"}}]', "[1]", "", f' {{"id":"{G}Product/6"}} ']
    d = landed({"product_export": (LINE_SCHEMA, lines(1, "f", texts))})
    found = {r.line_no: r.reason for r in export_records(spark, d, "product_export").resolved.collect()}
    assert found == {1: None, 2: "malformed", 3: "malformed", 4: "malformed", 5: "malformed", 6: "malformed", 7: "malformed", 8: None}


def test_first_record_of_an_id_wins_and_positional_children_find_it(spark, landed):
    texts = [f'{{"id":"{G}Product/1","title":"first"}}', f'{{"id":"{G}ProductVariant/9","price":"1.00"}}',
             '{"price":{"amount":"2","currencyCode":"EUR"}}', f'{{"id":"{G}Product/1","title":"later"}}',
             f'{{"id":"{G}ProductVariant/9","price":"5.00","__parentId":"{G}Product/1"}}']
    d = landed({"product_export": (LINE_SCHEMA, lines(1, "f", texts))})
    cat = Catalog(spark, d)
    assert [r.title for r in cat.products.collect()] == ["first"]
    assert [(r.variant_id, r.product_id, r.price) for r in cat.variants.collect()] == [(9, 1, "1.00")]
    assert [(r.variant_id, r.amount) for r in cat.prices.collect()] == [(9, "2")]


def test_lines_are_parsed_once_for_all_tables(spark, landed):
    """With kept payload, tables give the same rows and no longer read the landed lines."""
    texts = [f'{{"id":"{G}Product/1","title":"first"}}', f'{{"id":"{G}ProductVariant/9","price":"1.00"}}', '{"price":{"amount":"2","currencyCode":"EUR"}}',
             f'{{"id":"{G}Product/1","title":"later"}}', f'{{"id":"{G}MediaImage/3","preview":{{"image":{{"url":"u"}}}}}}',
             f'{{"id":"{G}ProductVariant/7","__parentId":"{G}Product/5"}}', f'{{"publication":{{"id":"{G}Publication/4"}}}}', "{"]
    d = landed({"product_export": (LINE_SCHEMA, lines(1, "f", texts))})
    plain, kept = Catalog(spark, d), Catalog(spark, d, keep_payload=True)
    for table in ("products", "variants", "media", "publications", "prices"):
        rows = getattr(kept, table)
        assert rows.collect() == getattr(plain, table).collect() != []
        assert not any("product_export.parquet" in f for f in rows.inputFiles())


def test_keys_need_no_payload(spark, landed):
    """Keys are those of the records, for repeated ids, orphans and children by position too, and don't come from the landed lines."""
    texts = [f'{{"id":"{G}Product/1"}}', f'{{"id":"{G}ProductVariant/9"}}', f'{{"id":"{G}Product/1"}}', f'{{"id":"{G}ProductVariant/9","__parentId":"{G}Product/1"}}',
             f'{{"id":"{G}ProductVariant/7","__parentId":"{G}Product/5"}}', f'{{"id":"{G}Product/2"}}', "{"]
    d = landed({"metafield_export": (LINE_SCHEMA, lines(1, "f", texts))})
    records, kinds = export_records(spark, d, "metafield_export"), ("product", "productvariant")
    keys = records.keys_of_kind(*kinds)
    assert sorted(keys.collect()) == sorted(records.of_kind(*kinds).select(*keys.columns).collect())
    assert sorted((r.line_no, r.record_id) for r in keys.collect()) == [(1, 1), (2, 9), (6, 2)]
    assert not any("metafield_export.parquet" in f for f in Catalog(spark, d).metafield_owners.inputFiles())


def test_collection_metafields_are_not_repeated(spark, landed):
    field = f'{{"id":"{G}Metafield/5","key":"k","value":"v","__parentId":"{G}Collection/1"}}'
    d = landed({"collection_export": (LINE_SCHEMA, lines(1, "f", [f'{{"id":"{G}Collection/1"}}', field, field]))})
    assert Catalog(spark, d).collection_metafields.count() == 1


@pytest.mark.parametrize("number,text", [(1e-13, "0.0000000000001"), (1.25e-5, "0.0000125"), (2.0, "2.0"), (1e7, "10000000.0"),
                                         (-1.2345678912e8, "-123456789.12"), (1.5e20, "150000000000000000000.0")])
def test_numbers_lose_no_digits(spark, number, text):
    assert spark.range(1).select(plain_number(F.lit(number)).alias("x")).first().x == text


def test_money_is_rounded_once(spark):
    amounts = {"1.00499999999999": "1.00", "1.005": "1.01", "2": "2.00", "-0.125": "-0.13", "x": None}
    rows = spark.createDataFrame([(a,) for a in amounts], "a string").select("a", money2(F.col("a")).alias("m")).collect()
    assert {r.a: r.m for r in rows} == amounts


def test_tax_country_without_a_name(spark):
    rows = spark.createDataFrame([(1, "us", None, 0.1, None)], "shop_id long, code string, name string, tax double, "
                                 "provinces array<struct<tax:double,name:string,tax_name:string>>")
    assert tax_rates_json(rows, "us").first().tax_rates == '{"US":{"name":null,"tax":0.1,"provinces":[]}}'


def test_extra_field_with_the_name_of_a_default_column(spark, landed):
    product = [f'{{"id":"{G}Product/1","publishedAt":"2024-01-01T00:00:00Z","vendor":"V"}}', f'{{"id":"{G}ProductVariant/2","sku":"S","position":3,"__parentId":"{G}Product/1"}}']
    d = landed({"product_export": (LINE_SCHEMA, lines(1, "f", product)), "shops": (SHOP_SCHEMA, [(1, None, "{}")])})
    row = feeds.extra_fields_feed(spark, d, ("vendor",), ("sku", "position", "sku")).first()
    assert row.asDict() == {"shop_id": 1, "id": "2", "item_group_id": "1", "vendor": "V", "sku": "S", "position": "3"}


def test_files_resume_after_a_stop_and_follow_new_exports(spark, tmp_path):
    rows = [(shop, str(i), str(i % 3), f"cell {i}") for shop in (1, 2, 3, 4) for i in range(1, 8)]
    feed, out = spark.createDataFrame(rows, "shop_id long, id string, item_group_id string, text string"), str(tmp_path / "out")
    assert feeds.write_feed(feed, out, "monday") == 16
    first = next((tmp_path / "out" / "shop_id=1").glob("part-*")).read_text().splitlines()
    assert first[:3] == ['"id","item_group_id","text"', '"3","0","cell 3"', '"6","0","cell 6"'] and len(first) == 8

    done = sorted((tmp_path / "out" / "_done" / "monday").glob("[0-9]*"))
    done[0].unlink()  # as if the job had stopped before this group was finished
    assert feeds.write_feed(feed, out, "monday") == 1
    assert feeds.write_feed(feed.where("id = '1'"), out, "tuesday") == 16
    assert len(next((tmp_path / "out" / "shop_id=4").glob("part-*")).read_text().splitlines()) == 2


def test_changes_between_two_feeds(spark):
    schema = "shop_id long, id string, item_group_id string, price string, publications string, variant_names string, presentment_prices string"
    old = spark.createDataFrame([(1, "1", "1", "5", "", '{"a":1,"b":2}', "[]"), (1, "2", "1", "5", "", "{}", "[]"), (1, "3", "1", "5", "", "{}", "[]")], schema)
    new = spark.createDataFrame([(1, "1", "1", "5", "", '{"b":2,"a":1}', "[]"), (1, "2", "1", "6", "", "{}", "[]"), (1, "4", "1", "7", "", "{}", "[]")], schema)
    found = {r.id: (r.change, r.changed_columns, r.price) for r in feeds.feed_changes(old, new).collect()}
    assert found == {"2": ("changed", ["price"], "6"), "3": ("removed", [], ""), "4": ("added", [], "7")}
