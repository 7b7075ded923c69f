"""Feed jobs: the default feed, its option variants and the module feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.text import blank
from feedforge.operators import modules as M
from feedforge.operators.columns import price_cells
from feedforge.operators.enrich import enrich, extra_field_values
from feedforge.operators.feed import DEFAULT_COLUMNS, FEED_KEY, default_columns, products_spine
from feedforge.operators.filters import published_predicate
from feedforge.operators.rollups import presentment_prices_json
from feedforge.operators.sinks import numbered_lines, write_lines
from feedforge.operators.sizing import broadcast_if_small
from feedforge.session import new_folder, stage
from feedforge.sources.catalog import Catalog
from feedforge.spec import FeedSpec


def default_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shop's published catalog as the default 35-column feed, one row per variant."""
    return default_columns(products_spine(Catalog(spark, data_dir), FeedSpec()))


def price_override_off_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default feed with the compare-price override off: price stays the selling price."""
    rows = products_spine(Catalog(spark, data_dir), FeedSpec(compare_price_override=False))
    return default_columns(rows).select(*FEED_KEY, "price", "sale_price")


def filtered_feed(spark: SparkSession, data_dir: str, vendor: str = "Kite Studio",
                  product_type: str = "Mugs", published_status: str = "any") -> DataFrame:
    """Default feed restricted by product filters (all ANDed)."""
    spec = FeedSpec(published_status=published_status, vendor=vendor, product_type=product_type)
    rows = default_columns(products_spine(Catalog(spark, data_dir), spec))
    return rows.select(*FEED_KEY, "parent_title", "brand", "product_type", "published_status", "price",
                       "availability", "link")


def collection_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default feed for the members of one collection per shop: the shop's first collection."""
    cat = Catalog(spark, data_dir)
    first = broadcast_if_small(cat.collections.groupBy("shop_id").agg(
        F.min_by("collection_id", F.struct("file", "line_no")).alias("collection_id")))
    members = cat.memberships.join(first, ["shop_id", "collection_id"], "inner") \
        .select("shop_id", "product_id", "collection_id").distinct()
    rows = default_columns(products_spine(cat, FeedSpec(), restrict=members))
    rows = rows.join(first, "shop_id", "inner")
    return rows.select("shop_id", "collection_id", "id", "item_group_id", "price", "availability", "link")


def created_window_feed(spark: SparkSession, data_dir: str, start: str = "2023-01-01T00:00:00Z",
                        end: str = "2023-12-31T23:59:59Z") -> DataFrame:
    """Default feed for products created within an inclusive time window."""
    rows = products_spine(Catalog(spark, data_dir), FeedSpec(created_at_min=start, created_at_max=end))
    return default_columns(rows, ["parent_created_at"]).select(*FEED_KEY, "parent_created_at", "price", "link")


def gmc_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default feed plus the merchant-center transition id, for shops with a country."""
    rows = products_spine(Catalog(spark, data_dir), FeedSpec(use_gmc_transition_id=True))
    rows = rows.filter(F.coalesce(F.col("country_code"), F.lit("")) != "")
    gmc = F.when(F.col("has_variant"), F.concat_ws("_", F.lit("store"), F.col("country_code"),
                                                   F.col("product_number").cast("string"),
                                                   F.col("variant_id").cast("string"))).otherwise(F.lit(""))
    return rows.select(*FEED_KEY, gmc.alias("gmc_transition_id"))


def gmc_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shops whose document has no country: they cannot get transition ids."""
    from feedforge.sources.shops import shop_table
    shops = shop_table(Catalog(spark, data_dir).table("shops"))
    return shops.filter(F.col("country_code") == "").select(
        "shop_id", F.lit("shop has no country code").alias("error"))


def extra_fields_feed(spark: SparkSession, data_dir: str,
                      parent_fields: tuple = ("status", "handle", "updatedAt"),
                      variant_fields: tuple = ("displayName", "position", "selectedOptions", "noSuchField")
                      ) -> DataFrame:
    """Default feed plus caller-chosen extra fields, looked up on the variant record, then the product's."""
    cat = Catalog(spark, data_dir)
    names = [n for n in dict.fromkeys((*parent_fields, *variant_fields)) if n not in FEED_KEY]
    # A name that the feed already has keeps the feed's own cell.
    added = [n for n in names if n not in DEFAULT_COLUMNS]
    rows = products_spine(cat, FeedSpec(extra_parent_fields=tuple(parent_fields),
                                        extra_variant_fields=tuple(variant_fields)))
    rows = extra_field_values(cat, rows, added)
    return default_columns(rows, added).select(*FEED_KEY, *names)


def enrich_feed(spark: SparkSession, data_dir: str, country: str = "CA") -> DataFrame:
    """Default feed plus a caller's variant-level table (here: the first contextual price per variant)."""
    cat = Catalog(spark, data_dir)
    prices = cat.records("contextual_price_export").of_kind("productvariant").filter(F.col("country") == country)
    table = prices.select("shop_id", F.col("record_id").alias("variant_id"), F.col("cp_amount").alias(f"{country.lower()}_price"))
    rows = enrich(products_spine(cat, FeedSpec()), table, "variant", [f"{country.lower()}_price"])
    return default_columns(rows, [f"{country.lower()}_price"]).select(*FEED_KEY, f"{country.lower()}_price")


ALL_MODULE_COLUMNS = ["inventory_item", "inventory_level", "product_meta", "variant_meta",
                      *M.COLLECTION_COLUMNS, "custom_collections_meta", "smart_collections_meta"]


def all_modules_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default feed enriched by inventory (items and levels), metafield blobs and collections with metafields."""
    cat = Catalog(spark, data_dir)
    rows = products_spine(cat, FeedSpec(data_types=("products", "inventory_item", "inventory_level", "meta",
                                                    "collections", "collections_meta")))
    rows = rows.drop("inventory_management", "fulfillment_service")
    inv = M.inventory_rollup(cat).select("shop_id", "variant_id", "inventory_item", "inventory_level",
                                         "fulfillment_service", "inventory_management")
    rows = enrich(rows, inv, "variant", ["inventory_item", "inventory_level", "fulfillment_service",
                                         "inventory_management"])
    pb, vb = M.owner_blobs(cat)
    rows = enrich(rows, pb, "product", ["product_meta"])
    rows = enrich(rows, vb.drop("product_id"), "variant", ["variant_meta"])
    pc = M.product_collections(cat, with_meta=True)
    cols = [*M.COLLECTION_COLUMNS, "custom_collections_meta", "smart_collections_meta"]
    rows = enrich(rows, pc, "product", cols)
    return default_columns(rows, ALL_MODULE_COLUMNS)


def _published_products(cat: Catalog, status: str = "published") -> DataFrame:
    pred = published_predicate(F.col("published_at"), status)
    p = cat.products if pred is None else cat.products.filter(pred)
    return p.select("shop_id", "product_id")


def inventory_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory-only feed: one row per inventory variant of a published product."""
    cat = Catalog(spark, data_dir)
    inv = M.inventory_rollup(cat).join(_published_products(cat), ["shop_id", "product_id"], "left_semi")
    return inv.select("shop_id", F.col("variant_id").cast("string").alias("id"),
                      blank(F.col("product_id")).alias("item_group_id"), "inventory_item",
                      "fulfillment_service", "inventory_management", "inventory_level")


def inventory_exploded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-location feed: one row per inventory variant and level (reverse record order)."""
    cat = Catalog(spark, data_dir)
    inv = M.inventory_rollup(cat).join(_published_products(cat), ["shop_id", "product_id"], "left_semi")
    ex = inv.select("*", F.posexplode_outer("level_list").alias("_p", "_level"))
    return ex.select("shop_id", F.col("variant_id").cast("string").alias("id"),
                     blank(F.col("product_id")).alias("item_group_id"), "inventory_item", "fulfillment_service",
                     "inventory_management", F.coalesce(F.col("_level"), F.lit("[]")).alias("inventory_level"),
                     (F.coalesce(F.col("_p"), F.lit(0)) + 1).cast("int").alias("level_rank"))


def _meta_spine(cat: Catalog, namespace: str | None = None) -> DataFrame:
    """Rows of the metafield spine: one per variant owner, one blank-id row per product without variants."""
    pb, vb = M.owner_blobs(cat, namespace)
    kept = _published_products(cat)
    pb = pb.join(kept, ["shop_id", "product_id"], "left_semi")
    var_rows = vb.join(pb, ["shop_id", "product_id"], "inner").select(
        "shop_id", F.col("variant_id").cast("string").alias("id"), "product_id", "product_meta", "variant_meta")
    bare = pb.join(vb.select("shop_id", "product_id"), ["shop_id", "product_id"], "left_anti").select(
        "shop_id", F.lit("").alias("id"), "product_id", "product_meta", F.lit("").alias("variant_meta"))
    return var_rows.unionByName(bare).withColumn("item_group_id", F.col("product_id").cast("string"))


def meta_spine_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metafield-only feed: product and variant metafield blobs for every owner of the metafield export."""
    rows = _meta_spine(Catalog(spark, data_dir))
    return rows.select("shop_id", "id", "item_group_id", "product_meta", "variant_meta")


def namespace_meta_feed(spark: SparkSession, data_dir: str, namespace: str = "custom") -> DataFrame:
    """Metafield blobs (product, variant and collection metafields) restricted to one namespace."""
    cat = Catalog(spark, data_dir)
    rows = _meta_spine(cat, namespace)
    pc = M.product_collections(cat, namespace=namespace, with_meta=True).select(
        "shop_id", "product_id", "custom_collections_meta", "smart_collections_meta")
    rows = rows.join(pc, ["shop_id", "product_id"], "left")
    return rows.select("shop_id", "id", "item_group_id", "product_meta", "variant_meta",
                       blank(F.col("custom_collections_meta")).alias("custom_collections_meta"),
                       blank(F.col("smart_collections_meta")).alias("smart_collections_meta"))


def translations_long_feed(spark: SparkSession, data_dir: str, locale: str | None = None) -> DataFrame:
    """Translation feed in long form: product, sanitised column name, winning value and header rank."""
    cat = Catalog(spark, data_dir)
    cells = M.translation_cells(cat, locale).join(_published_products(cat), ["shop_id", "product_id"],
                                                  "left_semi")
    ranks = M.first_seen_rank(cells)
    out = cells.join(ranks, ["shop_id", "column"], "inner")
    return out.select("shop_id", F.col("product_id").cast("string").alias("item_group_id"), "column", "value",
                      "first_seen")


def locale_translations(spark: SparkSession, data_dir: str, locale: str = "pt-BR") -> DataFrame:
    """Translation columns of one locale only, in long form."""
    return translations_long_feed(spark, data_dir, locale)


def collections_spine_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection feed: one row per product in at least one collection, six pipe-joined columns."""
    pc = M.product_collections(Catalog(spark, data_dir))
    return pc.select("shop_id", F.lit("").alias("id"), F.col("product_id").cast("string").alias("item_group_id"),
                     *M.COLLECTION_COLUMNS)


def currency_prices(spark: SparkSession, data_dir: str, currencies: tuple = ("EUR", "GBP")) -> DataFrame:
    """Presentment prices per variant restricted to a list of currencies, as the feed's JSON column."""
    cat = Catalog(spark, data_dir)
    pp = presentment_prices_json(cat.prices, currencies)
    v = cat.variants.select("shop_id", "variant_id").join(pp, ["shop_id", "variant_id"], "left")
    return v.select("shop_id", "variant_id", F.coalesce("presentment_prices", F.lit("[]")).alias("presentment_prices"))


def tax_rates_feed(spark: SparkSession, data_dir: str, tax_rates: str = "us,ca") -> DataFrame:
    """Per shop, the tax-rates JSON object for the requested countries, with provinces."""
    from feedforge.operators.taxes import tax_rates_json
    return tax_rates_json(Catalog(spark, data_dir).table("shop_countries"), tax_rates)


def _default_lines(cat: Catalog, spec: FeedSpec) -> DataFrame:
    rows = products_spine(cat, spec)
    feed = rows.select("shop_id", "product_number", "variant_id", *[blank(F.col(c)).alias(c) for c in DEFAULT_COLUMNS])
    return numbered_lines(feed, DEFAULT_COLUMNS, ["product_number", "variant_id"], spec.dialect)


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default feed as delimited text lines per shop: header first, then rows by product, variant."""
    return _default_lines(Catalog(spark, data_dir), FeedSpec())


def write_feed(feed: DataFrame, out_dir: str, run_id: str, keys: tuple = ("shop_id",), spec: FeedSpec = FeedSpec()) -> int:
    """Write any feed with ``id`` and ``item_group_id`` as one delimited file per key, header first.

    Rows come by product number, then variant number. See ``write_lines`` for ``run_id`` and resuming.
    """
    columns = [c for c in feed.columns if c not in keys]
    numbers = {"_product": F.col("item_group_id").try_cast("bigint"), "_variant": F.col("id").try_cast("bigint")}
    lines = numbered_lines(feed.withColumns(numbers), columns, list(numbers), spec.dialect, keys)
    return write_lines(lines, out_dir, run_id, keys, spec.output_compressed)


def country_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default feed for each country a shop sells to, with that country's prices and currency.

    A variant appears in a country if its first contextual price record there has an amount.
    """
    cat = Catalog(spark, data_dir)
    amount = lambda path: F.expr(f"get_json_object(pricing_json, '$.{path}')")
    local = cat.records("contextual_price_export").of_kind("productvariant").select(
        F.col("shop_id").alias("_shop"), "country", F.col("record_id").alias("_variant"), F.col("cp_amount").alias("_amount"),
        amount("compareAtPrice.amount").alias("_compare"), blank(amount("price.currencyCode")).alias("currency"))
    local = local.where(F.coalesce("_amount", F.lit("")) != "")
    rows = products_spine(cat, FeedSpec()).drop("price", "sale_price")
    rows = rows.join(local, (F.col("shop_id") == F.col("_shop")) & (F.col("variant_id") == F.col("_variant")))
    price, sale = price_cells(F.col("_amount"), F.col("_compare"))
    feed = default_columns(rows.withColumns({"price": price, "sale_price": sale}), ["country", "currency"])
    return feed.select("shop_id", "country", *DEFAULT_COLUMNS, "currency")


#: Translation keys and the feed columns whose text they replace.
TRANSLATED = {"title": "parent_title", "body_html": "description", "product_type": "product_type"}


def localized_rows(cat: Catalog) -> DataFrame:
    """The default feed once for each locale that a product is translated into, with the translated texts.

    Of several entries with one locale and key the last counts; a null value is no translation. Texts without a translation stay as they are.
    """
    last = lambda key: F.max(F.when(F.col("key") == key, F.struct("position", "value")))["value"].alias(f"_{key}")
    texts = cat.translations.where(F.col("locale").isNotNull() & F.col("key").isin(*TRANSLATED))
    texts = texts.groupBy(F.col("shop_id").alias("_shop"), F.col("product_id").alias("_product"), "locale").agg(*[last(key) for key in TRANSLATED])
    texts = texts.where(F.coalesce(*[F.col(f"_{key}") for key in TRANSLATED]).isNotNull())
    rows = products_spine(cat, FeedSpec())
    rows = rows.join(texts, (F.col("shop_id") == F.col("_shop")) & (F.col("product_number") == F.col("_product")))
    rows = rows.withColumns({column: F.coalesce(f"_{key}", column) for key, column in TRANSLATED.items()})
    return default_columns(rows, ["locale"]).select("shop_id", "locale", *DEFAULT_COLUMNS)


def write_localized_feed(spark: SparkSession, data_dir: str, out_dir: str, run_id: str) -> DataFrame:
    """Write the localized feed as one delimited file per shop and locale, header first, and return it.

    See ``write_lines`` for ``run_id`` and what happens after a stop.
    """
    feed = stage(localized_rows(Catalog(spark, data_dir)), "localized-feed")
    write_feed(feed, out_dir, run_id, ("shop_id", "locale"))
    return feed


def localized_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The localized feed, written as files into a new folder beside the staged tables."""
    return write_localized_feed(spark, data_dir, new_folder(spark, "localized-feed-files"), "run")


def field_list_feed(spark: SparkSession, data_dir: str,
                    fields: tuple = ("brand", "parent_title", "sku", "price", "link", "sku", "noSuchField"),
                    prepend: tuple = ("promotion_id",), append: tuple = ("custom_label",),
                    relabel: tuple = (("parent_title", "title"), ("link", "product_url")),
                    remove: tuple = ("presentment_prices",)) -> DataFrame:
    """Feed with the caller's fields instead of the default columns, and a header changed for the receiving channel.

    id and item_group_id come first and presentment_prices last. Then the header is changed: columns are
    prepended, appended, relabelled and removed. Fields that the feed doesn't know are blank.
    """
    rows = default_columns(products_spine(Catalog(spark, data_dir), FeedSpec()))
    names = [*prepend, *dict.fromkeys(("id", "item_group_id", *fields, "presentment_prices")), *append]
    labels = dict(relabel)
    return rows.select("shop_id", *[(F.col(n) if n in DEFAULT_COLUMNS else F.lit("")).alias(labels.get(n, n)) for n in names if n not in remove])


def feed_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows that differ between two deliveries of one feed: added, changed or removed, with the later cells."""
    json_columns = ("publications", "variant_names", "presentment_prices")
    cells = [c for c in later.columns if c not in FEED_KEY]
    side = lambda df, name: df.select(*FEED_KEY, F.struct(*cells).alias(name))
    both = side(earlier, "_old").join(side(later, "_new"), FEED_KEY, "full_outer")

    def differs(c: str):
        old, new = F.col(f"_old.{c}"), F.col(f"_new.{c}")
        if c not in json_columns:
            return old != new
        # JSON cells count once parsed, so the order of an object's members is no difference.
        return (old != new) & ~F.coalesce(F.to_json(F.try_parse_json(old)) == F.to_json(F.try_parse_json(new)), F.lit(False))

    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in cells]))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(F.size(changed) > 0, "changed")
    return both.select(*FEED_KEY, change.alias("change"),
                       F.when(change == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
                       *[blank(F.col(f"_new.{c}")).alias(c) for c in cells]).where("change is not null")


def write_default_feed(spark: SparkSession, data_dir: str, out_dir: str, run_id: str, compressed: bool = False) -> int:
    """Write the default feed as one delimited file per shop under ``out_dir``; see ``write_lines`` for resuming."""
    return write_lines(_default_lines(Catalog(spark, data_dir), FeedSpec()), out_dir, run_id, compressed=compressed)
