"""Feeds of any options against the jobs for one set of options, and request files against lines worked out by hand."""

import datetime
import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.operators.feed import DEFAULT_COLUMNS
from feedforge.operators.requested import requested_feeds, spec_options
from feedforge.operators.sinks import write_lines
from feedforge.plans import feeds, request_feeds
from feedforge.sources.catalog import Catalog
from feedforge.spec import FeedSpec
from tests.conftest import LINE_SCHEMA, SHOP_SCHEMA, lines

SPECS = {
    "default": FeedSpec(),
    "override_off": FeedSpec(compare_price_override=False, presentment_currencies=("EUR", "GBP")),
    "filtered": FeedSpec(published_status="any", vendor="Halvard"),
    "modules": FeedSpec(data_types=("products", "meta", "collections_meta")),
    "wide": FeedSpec(data_types=("products", "meta", "translations"), metafields_split_columns=True, variant_names_split_columns=True),
    "stock": FeedSpec(data_types=("inventory_level",), inventory_level_explode=True),
    "meta": FeedSpec(data_types=("meta",), meta_namespace="custom"),
    "locale": FeedSpec(data_types=("translations",), translations_locale="es"),
    "collections": FeedSpec(data_types=("collections",)),
    "extra": FeedSpec(extra_parent_fields=("status",), extra_variant_fields=("displayName",), use_gmc_transition_id=True, tax_rates="us,ca"),
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def built(spark, data_dir):
    """The feeds of all specs: per name a list of (shop, {column: cell})."""
    cat = Catalog(spark, data_dir)
    wanted = [cat.table("shops").select((F.col("shop_id") + 1_000_000 * i).alias("request_id"), "shop_id", *[c.alias(n) for n, c in spec_options(spec).items()])
              for i, spec in enumerate(SPECS.values())]
    made = requested_feeds(cat, reduce(DataFrame.unionByName, wanted))
    headers = {r.request_id: r.columns for r in made.headers.select("request_id", F.col("columns").alias("columns")).collect()}
    out = {name: [] for name in SPECS}
    for r in made.rows.collect():
        assert len(r.cells) == len(headers[r.request_id])
        out[[*SPECS][r.request_id // 1_000_000]].append((r.request_id % 1_000_000, dict(zip(headers[r.request_id], r.cells))))
    return out


def same(rows, job, names):
    """Whether rows of a feed have the cells of a job's DataFrame."""
    got = sorted((shop, *[cells[c] for c in names]) for shop, cells in rows)
    assert got and got == sorted(tuple("" if v is None and i else v for i, v in enumerate(r)) for r in job.select("shop_id", *names).collect())


def test_default_feed(spark, data_dir, built):
    same(built["default"], feeds.default_feed(spark, data_dir), DEFAULT_COLUMNS)
    assert list(built["default"][0][1]) == DEFAULT_COLUMNS


def test_price_options(spark, data_dir, built):
    same(built["override_off"], feeds.price_override_off_feed(spark, data_dir), ["id", "item_group_id", "price", "sale_price"])
    prices = {(r.shop_id, str(r.variant_id)): r.presentment_prices for r in feeds.currency_prices(spark, data_dir).collect()}
    assert all(cells["presentment_prices"] == (prices[shop, cells["id"]] if cells["id"] else "") for shop, cells in built["override_off"])


def test_filters(spark, data_dir, built):
    same(built["filtered"], feeds.filtered_feed(spark, data_dir, vendor="Halvard", product_type=None), ["id", "item_group_id", "brand", "link"])


def test_blobs_and_collections(spark, data_dir, built):
    names = ["id", "item_group_id", "product_meta", "variant_meta", "smart_collections_id", "custom_collections_meta", "smart_collections_meta"]
    same(built["modules"], feeds.all_modules_feed(spark, data_dir), names)


def test_other_spines(spark, data_dir, built):
    same(built["stock"], feeds.inventory_exploded_feed(spark, data_dir), ["id", "item_group_id", "inventory_item", "fulfillment_service", "inventory_management", "inventory_level"])
    same(built["meta"], feeds.namespace_meta_feed(spark, data_dir), ["id", "item_group_id", "product_meta", "variant_meta"])
    same(built["collections"], feeds.collections_spine_feed(spark, data_dir), ["id", "item_group_id", "custom_collections_title", "smart_collections_handle"])
    long = {(shop, cells["item_group_id"], c, v) for shop, cells in built["locale"] for c, v in cells.items() if v and c not in ("id", "item_group_id")}
    assert long == {(r.shop_id, r.item_group_id, r.column, r.value) for r in feeds.locale_translations(spark, data_dir, "es").collect() if r.value}


def test_extra_columns(spark, data_dir, built):
    fields = feeds.extra_fields_feed(spark, data_dir, ("status",), ("displayName",))
    same(built["extra"], fields, ["id", "item_group_id", "status", "displayName"])
    gmc = {(r.shop_id, r.id, r.item_group_id): r.gmc_transition_id for r in feeds.gmc_feed(spark, data_dir).collect()}
    assert all(cells["gmc_transition_id"] == gmc[key] for shop, cells in built["extra"] if (key := (shop, cells["id"], cells["item_group_id"])) in gmc)
    assert list(built["extra"][0][1])[-5:] == ["status", "displayName", "gmc_transition_id", "tax_rates", "presentment_prices"]


G = "gid://store/"
#: A catalog and requests made up for the test.
PRODUCTS = [f'{{"id":"{G}Product/{i}","title":"T{i}","vendor":"{v}","publishedAt":{p}}}' for i, v, p in ((1, "A", '"2026"'), (2, "B", '"2026"'), (3, "A", "null"))]
COLLECTIONS = [f'{{"id":"{G}Collection/5","title":"say \\"hi\\"; you","handle":"h"}}', f'{{"id":"{G}Product/3","__parentId":"{G}Collection/5"}}']
REQUESTS = [
    (1, '{"file_info":{"request_type":"get"},"data_types":["collections"],"delimiter":";"}'),
    (2, '{"file_info":{"request_type":"get","output_compressed":true},"data_types":["collections"],"enclosure":"\'","escape":"^"}'),
    (3, '{"file_info":{"request_type":"get"},"data_types":["products"],"product_filters":{"ids":[99]}}'),
    (4, '{"file_info":{"request_type":"get"},"data_types":["weather"]}'),
    (5, '{"file_info":{"request_type":"get"},"use_gmc_transition_id":true}')]


@pytest.fixture
def shop(landed):
    now = datetime.datetime(2026, 1, 1)
    return landed({
        "product_export": (LINE_SCHEMA, lines(7, "p", PRODUCTS)), "collection_export": (LINE_SCHEMA, lines(7, "c", [*COLLECTIONS, "{cut"])),
        "shops": (SHOP_SCHEMA, [(7, now, '{"data":{"shop":{"primaryDomain":{"host":"x.example"}}}}')]),
        "feed_requests": ("request_id long, shop_id long, received_at timestamp, options string", [(i, 7, now, o) for i, o in REQUESTS])})


def test_each_request_gives_one_file_even_after_a_stop(spark, shop, tmp_path, monkeypatch):
    out = str(tmp_path / "feeds")
    writes = []

    def stops(*args, **kwargs):
        writes.append(args)
        if len(writes) == 2:
            raise RuntimeError("stopped")
        return write_lines(*args, **kwargs)

    monkeypatch.setattr(request_feeds, "write_lines", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        request_feeds.run_requests(spark, shop, out, "today")
    monkeypatch.undo()
    got = {r.request_id: (r.status, r.reason, r.columns, r.lines) for r in request_feeds.run_requests(spark, shop, out, "today").collect()}
    assert got == {1: ("accepted", "", None, None), 2: ("accepted", "", 8, 2), 3: ("accepted", "", None, None), 4: ("rejected", "unknown_module", None, None),
                   5: ("rejected", "no_country", None, None)}
    text = {i: [r.value for r in spark.read.text(f"{out}/request_id={i}").collect()] for i in (1, 2, 3)}
    assert text[1][1:] == [';"3";"h";"say ""hi""; you";"5";;;']
    assert text[2][1:] == [",'3','h','say \"hi\"; you','5',,,"]
    assert len(text[3]) == 1 and text[3][0].startswith('"id","item_group_id","parent_title"')
    assert any(f.endswith(".gz") for f in os.listdir(f"{out}/request_id=2")) and not os.path.exists(f"{out}/request_id=4")
