"""Normalised entity tables and export checks, one job per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.functions.gid import last_segment
from feedforge.functions.jsonfmt import json_object
from feedforge.operators.sinks import with_header, write_lines
from feedforge.session import new_folder, stage
from feedforge.sources import entities as E
from feedforge.sources.catalog import Catalog
from feedforge.sources.exports import EXPORT_RULES, export_records
from feedforge.sources.quarantine import check_exports
from feedforge.sources.shops import shop_table as _shop_table

ALL_EXPORTS = ("product_export", "inventory_export", "metafield_export", "collection_export",
               "translation_export", "contextual_price_export", "category_export")
FEED_EXPORTS = ALL_EXPORTS[:5]


def products_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product entity table from the product export."""
    p = Catalog(spark, data_dir).products
    return p.select("shop_id", "product_id", "title", "description_html", "vendor", "product_type", "handle",
                    "status", "tags", "published_at", "created_at", "updated_at", "file", "line_no")


def variants_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant entity table with flattened inventory item, weight and image fields."""
    return Catalog(spark, data_dir).variants.select(*E.VARIANT_TABLE_COLUMNS)


def media_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered product images."""
    return Catalog(spark, data_dir).media.select(
        "shop_id", "image_id", "product_id", "url", "alt_text", "width", "height", "position")


def publications_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales channels per product."""
    return Catalog(spark, data_dir).publications.select(
        "shop_id", "product_id", "position", "publication_gid", "name", "catalog_title")


def presentment_prices_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-variant prices in other currencies."""
    return Catalog(spark, data_dir).prices.select(
        "shop_id", "variant_id", "position", "amount", "currency", "compare_amount", "compare_currency")


def inventory_items_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One inventory item per variant."""
    return Catalog(spark, data_dir).inventory_items.select(
        "shop_id", "variant_id", "product_id", "inventory_item_id", "sku", "cost", "currency", "tracked")


def inventory_levels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock levels per variant and location."""
    return Catalog(spark, data_dir).inventory_levels.select(
        "shop_id", "level_id", "variant_id", "inventory_item_id", "location_id", "location_name", "available",
        "service_handle", "service_type", "permits_sku_sharing", "position")


def metafields_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long metafield table of products and variants."""
    return Catalog(spark, data_dir).metafields.select(
        "shop_id", "metafield_id", "owner_kind", "owner_id", "namespace", "key", "value", "description",
        "position")


def metafield_owners_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners of the metafield export with their metafield counts (owners without metafields kept)."""
    cat = Catalog(spark, data_dir)
    counts = (cat.metafields.groupBy("shop_id", "owner_kind", "owner_id")
              .agg(F.count(F.lit(1)).alias("metafield_count")))
    owners = cat.metafield_owners.withColumn(
        "owner_kind", F.when(F.col("variant_id").isNull(), F.lit("product")).otherwise(F.lit("variant"))) \
        .withColumn("owner_id", F.coalesce("variant_id", "product_id"))
    out = owners.join(counts, ["shop_id", "owner_kind", "owner_id"], "left")
    return out.select("shop_id", "product_id", "variant_id",
                      F.coalesce("metafield_count", F.lit(0)).cast("bigint").alias("metafield_count"))


def collections_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collections with kind and metafield count."""
    cat = Catalog(spark, data_dir)
    counts = (cat.collection_metafields.groupBy("shop_id", "collection_id")
              .agg(F.count(F.lit(1)).alias("metafield_count")))
    out = cat.collections.join(counts, ["shop_id", "collection_id"], "left")
    return out.select("shop_id", "collection_id", "handle", "title", "is_smart",
                      F.coalesce("metafield_count", F.lit(0)).cast("bigint").alias("metafield_count"))


def memberships_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct memberships ranked per product in record order."""
    cat = Catalog(spark, data_dir)
    m = cat.memberships.join(cat.collections.select("shop_id", "collection_id", "is_smart"),
                             ["shop_id", "collection_id"], "inner")
    w = F.row_number().over(
        Window.partitionBy("shop_id", "product_id")
        .orderBy("file", "line_no"))
    return m.select("shop_id", "product_id", "collection_id", w.cast("int").alias("rank"), "is_smart")


def translations_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per translation entry."""
    return Catalog(spark, data_dir).translations.select(
        "shop_id", "product_id", "position", "locale", "key", "value")


def shop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop documents projected to domain, country, creation date and link host."""
    return _shop_table(Catalog(spark, data_dir).table("shops"))


def _all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for name in ALL_EXPORTS:
        r = export_records(spark, data_dir, name).resolved
        parts.append(r.select(F.lit(name).alias("export"), "shop_id", "file", "line_no", "kind", "record_id",
                              "parent_kind", "parent_id", "reason"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_validation(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None, on_error: str = "quarantine") -> DataFrame:
    """Every rejected export line with the first reason that applies, written to a quarantine table first.

    Without ``quarantine_dir`` the table gets a new folder beside the staged tables. ``on_error='fail'`` fails the job if any line is rejected.
    """
    return check_exports(Catalog(spark, data_dir), list(ALL_EXPORTS), quarantine_dir or new_folder(spark, "quarantine"), on_error)


def record_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind, number and resolved parent of every valid export line."""
    r = _all_records(spark, data_dir).filter(F.col("reason").isNull())
    return r.select("export", "shop_id", "file", "line_no", "kind", "record_id", "parent_kind",
                           "parent_id")


def export_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop and export: lines, files, distinct products and variants, warnings, errors, duplicates."""
    parts = []
    for name in FEED_EXPORTS:
        r = export_records(spark, data_dir, name).resolved
        ok, used = F.col("reason").isNull(), sorted(EXPORT_RULES[name].used_kinds)
        lines = r.groupBy("shop_id").agg(
            F.count(F.lit(1)).alias("lines"), F.count_distinct("file").alias("files"),
            F.count_if(ok & ~F.coalesce(F.col("kind_lc").isin(*used), F.lit(False))).alias("warnings"),
            F.count_if(~ok).alias("errors"))
        # Lines without an id can't repeat one, so the many price and publication lines stay out of this.
        ids = r.filter(ok & F.col("record_id").isNotNull()).groupBy("shop_id", "kind_lc", "record_id").agg(F.count(F.lit(1)).alias("n"))
        ids = ids.groupBy("shop_id").agg(
            F.count_if(F.col("kind_lc") == "product").alias("products"),
            F.count_if(F.col("kind_lc") == "productvariant").alias("variants"), F.sum(F.col("n") - 1).alias("duplicates"))
        parts.append(lines.join(ids, "shop_id", "left").withColumn("export", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("shop_id", "export", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                             ("lines", "files", "products", "variants", "warnings", "errors",
                                              "duplicates")])


def variant_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product taxonomy node per variant as JSON (the text ``null`` when absent)."""
    v = export_records(spark, data_dir, "category_export").of_kind("productvariant").select(
        "shop_id", F.col("record_id").alias("variant_id"), "taxonomy_node")
    node = F.col("taxonomy_node")
    return v.select("shop_id", "variant_id",
                    F.when(node.isNull(), F.lit("null"))
                    .otherwise(F.to_json(node, {"ignoreNullFields": "false"})).alias("taxonomy"))


def contextual_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-column contextual price feed (id, contextual_price) for every JSON-object line."""
    lines = Catalog(spark, data_dir).table("contextual_price_export")
    ok = lines.select("shop_id", "country", "file", "line_no", json_object(F.col("line")).alias("_v")).filter(F.col("_v").isNotNull())
    id_text = F.expr("try_variant_get(_v, '$.id', 'string')")
    pricing = F.expr("try_variant_get(_v, '$.contextualPricing', 'string')")
    return ok.select("shop_id", "country", "file", "line_no",
                     F.coalesce(last_segment(id_text), F.lit("")).alias("id"),
                     F.coalesce(pricing, F.lit("null")).alias("contextual_price"))


def write_contextual_prices(spark: SparkSession, data_dir: str, out_dir: str, run_id: str) -> DataFrame:
    """Write the contextual price feed as one CSV per shop and country, with a header and quotes only where they are needed.

    Returns the feed. See ``write_lines`` for ``run_id`` and what happens after a stop.
    """
    feed = stage(contextual_price_feed(spark, data_dir), "contextual-prices")
    cell = lambda c: F.when(F.col(c).rlike('[,"\\r\\n]'), F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(F.col(c))
    keys = ("shop_id", "country")
    rows = feed.select(*keys, "file", F.col("line_no").alias("line"), F.concat_ws(",", cell("id"), cell("contextual_price")).alias("text"))
    write_lines(with_header(rows, "id,contextual_price", ["file", "line"], keys), out_dir, run_id, keys)
    return feed


def contextual_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contextual price feed, written as CSV files into a new folder beside the staged tables."""
    return write_contextual_prices(spark, data_dir, new_folder(spark, "contextual-price-files"), "run")


# Reference SQL (DuckDB, tables registered as views) for shop_table.
SHOP_TABLE_SQL = """
WITH s AS (
  SELECT shop_id,
         coalesce(json_extract_string(shop_doc, '$.data.shop.primaryDomain.host'), '') AS domain,
         coalesce(json_extract_string(shop_doc, '$.data.shop.billingAddress.countryCodeV2'), '') AS country_code,
         coalesce(json_extract_string(shop_doc, '$.data.shop.createdAt'), '') AS created_at
  FROM shops)
SELECT shop_id, domain, country_code, created_at,
       CASE WHEN domain = '' OR NOT regexp_full_match(domain, '[A-Za-z0-9._-]+') THEN ''
            WHEN length(replace(domain, 'www.', '')) - length(replace(replace(domain, 'www.', ''), '.', '')) < 2
              THEN 'www.' || replace(domain, 'www.', '')
            ELSE replace(domain, 'www.', '') END AS link_host
FROM s
"""
