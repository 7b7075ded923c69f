"""Normalised entity tables built from validated export records.

Each function takes the records of one export (see
:class:`feedforge.sources.exports.ExportRecords`) and returns one entity
table keyed by ``shop_id`` plus the entity number. List positions follow
record order (file, then line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.functions.gid import gid_number
from feedforge.functions.text import ascii_lower
from feedforge.sources.exports import ExportRecords


def _rank(partition: list[str]) -> F.Column:
    """1-based rank in record order within ``partition``."""
    w = Window.partitionBy(*partition).orderBy("file", "line_no")
    return F.row_number().over(w).cast("int")


def products(records: ExportRecords) -> DataFrame:
    """One row per shop and product number from valid Product lines."""
    p = records.of_kind("product").select(
        "shop_id", F.col("record_id").alias("product_id"), "title", "description", "description_html",
        "body_html", "vendor", "product_type", "handle", "status",
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"), "options",
        "published_at", "created_at", "updated_at", "file", "line_no")
    return p


def variants(records: ExportRecords) -> DataFrame:
    """One row per shop and variant number from valid ProductVariant lines of the product export."""
    v = records.of_kind("productvariant").select(
        "shop_id", F.col("record_id").alias("variant_id"), F.col("parent_id").alias("product_id"),
        "title", "sku", "barcode", F.col("price_text").alias("price"),
        F.col("compare_text").alias("compare_at_price"), "available_for_sale", "taxable",
        F.col("item_requires_shipping").alias("requires_shipping"), F.col("item_tracked").alias("tracked"),
        gid_number(F.col("item_gid")).alias("inventory_item_id"), "inventory_quantity",
        "inventory_policy", F.col("weight_value").alias("weight"), "weight_unit",
        gid_number(F.col("var_image_gid")).alias("image_id"), F.col("var_image_url").alias("image_url"),
        "selected_options", "created_at", F.col("item_json").isNotNull().alias("has_item"),
        "display_name", "position", "file", "line_no")
    return v


VARIANT_TABLE_COLUMNS = [
    "shop_id", "variant_id", "product_id", "title", "sku", "barcode", "price", "compare_at_price",
    "available_for_sale", "taxable", "requires_shipping", "tracked", "inventory_item_id",
    "inventory_quantity", "inventory_policy", "weight", "weight_unit", "image_id", "image_url",
    "selected_options", "created_at"]


def media(records: ExportRecords) -> DataFrame:
    """Kept product images: MediaImage lines with a non-empty URL, ranked per product."""
    m = (records.of_kind("mediaimage")
         .filter(F.col("img_url").isNotNull() & (F.col("img_url") != ""))
         .select("shop_id", F.col("record_id").alias("image_id"), F.col("parent_id").alias("product_id"),
                 F.col("img_url").alias("url"), F.col("img_alt").alias("alt_text"),
                 F.col("img_width").alias("width"), F.col("img_height").alias("height"), "file", "line_no"))
    return m.withColumn("position", _rank(["shop_id", "product_id"]))


def publications(records: ExportRecords) -> DataFrame:
    """Sales channels per product from id-less publication lines (repeats kept)."""
    p = (records.of_kind("publication")
         .select("shop_id", F.col("parent_id").alias("product_id"), F.col("pub_gid").alias("publication_gid"),
                 F.col("pub_name").alias("name"), F.col("pub_catalog_title").alias("catalog_title"),
                 "file", "line_no"))
    return p.withColumn("position", _rank(["shop_id", "product_id"]))


def presentment_prices(records: ExportRecords) -> DataFrame:
    """Prices in other currencies per variant from id-less price lines."""
    p = (records.of_kind("price")
         .select("shop_id", F.col("parent_id").alias("variant_id"), F.col("price_amount").alias("amount"),
                 F.col("price_currency").alias("currency"), F.col("cmp_amount").alias("compare_amount"),
                 F.col("cmp_currency").alias("compare_currency"), "file", "line_no"))
    return p.withColumn("position", _rank(["shop_id", "variant_id"]))


def inventory_items(records: ExportRecords) -> DataFrame:
    """One inventory item per variant from the inventory export."""
    i = records.of_kind("productvariant").select(
        "shop_id", F.col("record_id").alias("variant_id"), gid_number(F.col("product_gid")).alias("product_id"),
        gid_number(F.col("item_gid")).alias("inventory_item_id"), F.col("item_sku").alias("sku"),
        F.col("item_cost").alias("cost"), F.col("item_currency").alias("currency"),
        F.col("item_tracked").alias("tracked"), "file", "line_no")
    return i


def _item_owners(items: DataFrame) -> DataFrame:
    """The first variant (``_variant``) of each inventory item, which levels name as ``parent_id``."""
    return (items.filter(F.col("inventory_item_id").isNotNull())
            .groupBy("shop_id", F.col("inventory_item_id").alias("parent_id"))
            .agg(F.min_by("variant_id", F.struct("file", "line_no")).alias("_variant")))


def levels_per_variant(records: ExportRecords) -> DataFrame:
    """Variants of the inventory export with the number of rows that ``inventory_levels`` has for each (``levels``).

    Only keys are needed for that, so no payload is read.
    """
    items = records.keys_of_kind("productvariant").select(
        "shop_id", F.col("record_id").alias("variant_id"), F.col("item_id").alias("inventory_item_id"), "file", "line_no")
    named = records.keys_of_kind("inventorylevel").groupBy("shop_id", "parent_kind_lc", "parent_id").agg(F.count(F.lit(1)).alias("levels"))
    by_variant = named.where("parent_kind_lc = 'productvariant'").select("shop_id", F.col("parent_id").alias("variant_id"), "levels")
    by_item = (named.where("parent_kind_lc = 'inventoryitem'").join(_item_owners(items), ["shop_id", "parent_id"])
               .select("shop_id", F.col("_variant").alias("variant_id"), "levels"))
    levels = by_variant.unionByName(by_item).groupBy("shop_id", "variant_id").agg(F.sum("levels").alias("levels"))
    return items.select("shop_id", "variant_id").join(levels, ["shop_id", "variant_id"], "left").fillna(0, "levels")


def inventory_levels(records: ExportRecords, items: DataFrame | None = None) -> DataFrame:
    """Stock levels per variant and location.

    A level names a variant or an inventory item as parent; an item is mapped
    to its variant through the item lines.
    """
    if items is None:
        items = inventory_items(records)
    lv = records.of_kind("inventorylevel")
    lv = lv.select(
        "shop_id", F.col("record_id").alias("level_id"), "parent_kind_lc", "parent_id",
        F.coalesce(gid_number(F.col("location_gid")), F.lit(0).cast("bigint")).alias("location_id"),
        "location_name",
        F.when(F.size(F.filter("quantities", lambda q: ascii_lower(q["name"]) == "available")) > 0,
               F.coalesce(F.filter("quantities", lambda q: ascii_lower(q["name"]) == "available")
                          .getItem(0)["quantity"], F.lit(0).cast("bigint"))).alias("available"),
        "service", "file", "line_no")
    by_variant = items.select("shop_id", F.col("variant_id").alias("parent_id"),
                              F.col("inventory_item_id").alias("_item"))
    item_owner = _item_owners(items)
    via_variant = (lv.filter(F.col("parent_kind_lc") == "productvariant")
                   .join(by_variant, ["shop_id", "parent_id"], "left")
                   .select("*", F.col("parent_id").alias("variant_id"), F.col("_item").alias("inventory_item_id")))
    via_item = (lv.filter(F.col("parent_kind_lc") == "inventoryitem")
                .join(item_owner, ["shop_id", "parent_id"], "inner")
                .select("*", F.col("_variant").alias("variant_id"), F.col("parent_id").alias("inventory_item_id")))
    cols = ["shop_id", "level_id", "variant_id", "inventory_item_id", "location_id", "location_name",
            "available", F.col("service.handle").alias("service_handle"),
            F.col("service.type").alias("service_type"),
            F.col("service.permitsSkuSharing").alias("permits_sku_sharing"), "service", "file", "line_no"]
    out = via_variant.select(*cols).unionByName(via_item.select(*cols))
    return out.withColumn("position", _rank(["shop_id", "variant_id"]))


def metafields(records: ExportRecords) -> DataFrame:
    """Long metafield table owned by products or variants (metafield export)."""
    m = records.of_kind("metafield").select(
        "shop_id", F.col("record_id").alias("metafield_id"),
        F.when(F.col("parent_kind_lc") == "product", F.lit("product")).otherwise(F.lit("variant")).alias("owner_kind"),
        F.col("parent_id").alias("owner_id"), F.col("mf_namespace").alias("namespace"),
        F.col("mf_key").alias("key"), F.col("mf_value").alias("value"),
        F.col("mf_description").alias("description"), "file", "line_no")
    return m.withColumn("position", _rank(["shop_id", "owner_kind", "owner_id"]))


def metafield_owners(records: ExportRecords) -> DataFrame:
    """Product and variant spine of the metafield export (owners without metafields included)."""
    o = (records.keys_of_kind("product", "productvariant")
         .select("shop_id", "kind_lc", "record_id", "parent_id", "file", "line_no"))
    return o.select(
        "shop_id",
        F.when(F.col("kind_lc") == "product", F.col("record_id")).otherwise(F.col("parent_id")).alias("product_id"),
        F.when(F.col("kind_lc") == "productvariant", F.col("record_id")).alias("variant_id"),
        "file", "line_no")


def collections(records: ExportRecords) -> DataFrame:
    """Collections with their kind (custom or smart)."""
    c = records.of_kind("collection").select(
        "shop_id", F.col("record_id").alias("collection_id"), "handle", "title",
        F.col("rule_set_json").isNotNull().alias("is_smart"), "file", "line_no")
    return c


def collection_metafields(records: ExportRecords) -> DataFrame:
    """Metafields owned by collections, ranked per collection in record order."""
    m = records.of_kind("metafield").select(
        "shop_id", F.col("record_id").alias("metafield_id"), F.col("parent_id").alias("collection_id"),
        F.col("mf_namespace").alias("namespace"), F.col("mf_key").alias("key"), F.col("mf_value").alias("value"),
        F.col("mf_description").alias("description"), "file", "line_no")
    return m.withColumn("position", _rank(["shop_id", "collection_id"]))


def memberships(records: ExportRecords) -> DataFrame:
    """Distinct collection-product pairs with the first membership line's order."""
    m = (records.keys_of_kind("product")
         .groupBy("shop_id", F.col("record_id").alias("product_id"), F.col("parent_id").alias("collection_id"))
         .agg(F.min(F.struct("file", "line_no")).alias("_first")))
    return m.select("shop_id", "product_id", "collection_id", F.col("_first.file").alias("file"),
                    F.col("_first.line_no").alias("line_no"))


def translations(records: ExportRecords) -> DataFrame:
    """One row per translation entry of each product (first record per product wins)."""
    t = records.of_kind("product").select("shop_id", F.col("record_id").alias("product_id"),
                                            "translations", "file", "line_no")
    e = t.select("shop_id", "product_id", "file", "line_no", F.posexplode("translations").alias("_p", "_e"))
    return e.select("shop_id", "product_id", (F.col("_p") + 1).cast("int").alias("position"),
                    F.col("_e.locale").alias("locale"), F.col("_e.key").alias("key"),
                    F.col("_e.value").alias("value"), "file", "line_no")


def translated_products(records: ExportRecords) -> DataFrame:
    """First-wins translation-export products with their entry count."""
    t = records.of_kind("product").select("shop_id", F.col("record_id").alias("product_id"),
                                            "translations", "file", "line_no")
    return t.select("shop_id", "product_id", F.coalesce(F.size("translations"), F.lit(0)).alias("entries"),
                    "file", "line_no")
