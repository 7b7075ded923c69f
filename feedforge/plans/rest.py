"""Jobs over landed REST product pages: the product table, image lookups, legacy fields and layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.text import ascii_lower, blank, bool_text, plain_number
from feedforge.operators import columns as C
from feedforge.operators.sizing import broadcast_if_small
from feedforge.sources.catalog import Catalog
from feedforge.sources.rest_pages import rest_products, rest_variants
from feedforge.sources.shops import shop_table


def _variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return rest_variants(rest_products(Catalog(spark, data_dir).table("rest_product_pages")))


def rest_products_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """REST pages as product and variant rows (variant-less products kept with a null variant)."""
    v = _variants(spark, data_dir)
    return v.select("shop_id", "product_id", F.col("v.id").alias("variant_id"), "title", "vendor", "product_type",
                    "handle", "tags", "published_at", F.col("v.sku").alias("sku"), F.col("v.price").alias("price"),
                    F.col("v.compare_at_price").alias("compare_at_price"), F.col("v.position").alias("position"),
                    F.coalesce(F.size("images"), F.lit(0)).cast("int").alias("image_count"))


def image_by_variant(images: Column, variant_id: Column) -> Column:
    """First non-empty image src whose variant_ids lists the variant; '' if none."""
    hit = F.filter(images, lambda i: ~(i["src"].isNull() | (i["src"] == ""))
                   & F.coalesce(F.array_contains(i["variant_ids"], variant_id), F.lit(False)))
    return F.coalesce(F.try_element_at(hit, F.lit(1)).getField("src"), F.lit(""))


def image_by_variant_or_id(images: Column, variant_id: Column, image_id: Column) -> Column:
    """As :func:`image_by_variant`, also matching the variant's image id."""
    hit = F.filter(images, lambda i: ~(i["src"].isNull() | (i["src"] == ""))
                   & (F.coalesce(i["id"] == image_id, F.lit(False))
                      | F.coalesce(F.array_contains(i["variant_ids"], variant_id), F.lit(False))))
    return F.coalesce(F.try_element_at(hit, F.lit(1)).getField("src"), F.lit(""))


def rest_variant_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image link per REST variant under both legacy lookups."""
    v = _variants(spark, data_dir).filter(F.col("v").isNotNull())
    return v.select("shop_id", "product_id", F.col("v.id").alias("variant_id"),
                    image_by_variant(F.col("images"), F.col("v.id")).alias("by_variant"),
                    image_by_variant_or_id(F.col("images"), F.col("v.id"), F.col("v.image_id"))
                    .alias("by_variant_or_image"))


def legacy_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised inventory management and the product's option definitions per REST variant."""
    v = _variants(spark, data_dir).filter(F.col("v").isNotNull())
    mgmt = ascii_lower(F.col("v.inventory_management"))
    opts = F.coalesce(F.col("options"), F.array().cast("array<struct<name:string,position:int,values:array<string>>>"))
    first_pos = F.try_element_at(F.filter(opts, lambda o: o["position"] == 1), F.lit(1))
    color = F.try_element_at(F.filter(opts, lambda o: ascii_lower(o["name"]) == "color"), F.lit(1))
    return v.select("shop_id", F.col("v.id").alias("variant_id"),
                    F.when(mgmt.isNull() | (mgmt == "not_managed"), F.lit("")).otherwise(mgmt)
                    .alias("inventory_management"),
                    F.coalesce(first_pos.getField("name"), F.lit("")).alias("option1_name"),
                    color.getField("position").cast("int").alias("color_position"))


def _all_images(images: Column) -> Column:
    return F.array_join(F.transform(F.filter(images, lambda i: ~(i["src"].isNull() | (i["src"] == ""))),
                                    lambda i: i["src"]), "@@@")


LEGACY_V2_COLUMNS = [
    "item_group_id", "parent_title", "description", "brand", "product_type", "handle", "published_scope", "tags",
    "id", "product_id", "child_title", "price", "sku", "position", "grams", "inventory_policy",
    "compare_at_price", "fulfillment_service", "inventory_management", "option1", "option2", "option3",
    "requires_shipping", "taxable", "gtin", "inventory_quantity", "old_inventory_quantity", "weight",
    "weight_unit", "image_link", "additional_image_link"]


def legacy_v2_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy 31-field layout from REST pages: renamed fields, image by variant, images joined with @@@."""
    v = _variants(spark, data_dir)
    x = F.col("v")
    cells = {
        "item_group_id": F.col("product_id"), "parent_title": F.col("title"), "description": F.col("body_html"),
        "brand": F.col("vendor"), "product_type": F.col("product_type"), "handle": F.col("handle"),
        "published_scope": F.col("published_scope"), "tags": F.col("tags"), "id": x["id"],
        "product_id": x["product_id"], "child_title": x["title"], "price": x["price"], "sku": x["sku"],
        "position": x["position"], "grams": x["grams"], "inventory_policy": x["inventory_policy"],
        "compare_at_price": x["compare_at_price"], "fulfillment_service": x["fulfillment_service"],
        "inventory_management": x["inventory_management"], "option1": x["option1"], "option2": x["option2"],
        "option3": x["option3"], "requires_shipping": F.when(x.isNotNull(), bool_text(x["requires_shipping"])),
        "taxable": F.when(x.isNotNull(), bool_text(x["taxable"])), "gtin": x["barcode"], "inventory_quantity": x["inventory_quantity"],
        "old_inventory_quantity": x["old_inventory_quantity"], "weight": x["weight"],
        "weight_unit": x["weight_unit"],
        "image_link": F.when(x.isNotNull(), image_by_variant(F.col("images"), x["id"])),
        "additional_image_link": _all_images(F.col("images")),
    }
    return v.select("shop_id", *[blank(cells[c]).alias(c) for c in LEGACY_V2_COLUMNS])


LEGACY_V4_COLUMNS = [
    "item_group_id", "parent_title", "description", "brand", "product_type", "link", "tags", "id", "product_id",
    "child_title", "price", "sale_price", "sku", "fulfillment_service", "requires_shipping", "taxable", "gtin",
    "inventory_quantity", "inventory_management", "inventory_policy", "availability", "shipping_weight",
    "image_link", "additional_image_link", "published_status", "color", "size", "material"]


def _option_value(options: Column, variant: Column, name: str) -> Column:
    """Value of the variant's option whose product option is named ``name`` (ASCII case ignored)."""
    hit = F.try_element_at(F.filter(options, lambda o: ascii_lower(o["name"]) == name), F.lit(1))
    pos = hit.getField("position")
    return (F.when(pos == 1, variant["option1"]).when(pos == 2, variant["option2"])
            .when(pos == 3, variant["option3"]))


def legacy_v4_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy 28-field layout from REST pages; image by variant or image id; written with a backslash escape."""
    cat = Catalog(spark, data_dir)
    v = _variants(spark, data_dir)
    shops = broadcast_if_small(shop_table(cat.table("shops")).select("shop_id", "link_host"))
    v = v.join(shops, "shop_id", "left")
    x = F.col("v")
    price, sale = C.price_cells(x["price"], x["compare_at_price"], True)
    tracked = x["inventory_management"].isNotNull() & (ascii_lower(x["inventory_management"]) != "not_managed")
    avail = C.availability(F.lit(None).cast("boolean"), tracked, x["inventory_quantity"], x["inventory_policy"])
    weight = F.when(x["weight"].isNull(), F.lit("")).otherwise(
        F.regexp_replace(plain_number(x["weight"].cast("double")), r"\.0$", ""))
    opts = F.coalesce(F.col("options"), F.array().cast("array<struct<name:string,position:int,values:array<string>>>"))
    has_v = x.isNotNull()
    cells = {
        "item_group_id": F.col("product_id"), "parent_title": F.col("title"), "description": F.col("body_html"),
        "brand": F.col("vendor"), "product_type": F.col("product_type"),
        "link": F.when(has_v, C.link(F.col("link_host"), F.col("handle"), x["id"])), "tags": F.col("tags"),
        "id": x["id"], "product_id": x["product_id"], "child_title": x["title"],
        "price": F.when(has_v, price), "sale_price": F.when(has_v, sale), "sku": x["sku"],
        "fulfillment_service": x["fulfillment_service"],
        "requires_shipping": F.when(has_v, bool_text(x["requires_shipping"])),
        "taxable": F.when(has_v, bool_text(x["taxable"])), "gtin": x["barcode"],
        "inventory_quantity": x["inventory_quantity"], "inventory_management": x["inventory_management"],
        "inventory_policy": x["inventory_policy"], "availability": F.when(has_v, avail),
        "shipping_weight": F.when(has_v, F.trim(F.concat_ws(" ", weight, F.coalesce(x["weight_unit"], F.lit(""))))),
        "image_link": F.when(has_v, image_by_variant_or_id(F.col("images"), x["id"], x["image_id"])),
        "additional_image_link": _all_images(F.col("images")),
        "published_status": C.published_status(F.col("published_at")),
        "color": F.when(has_v, _option_value(opts, x, "color")),
        "size": F.when(has_v, _option_value(opts, x, "size")),
        "material": F.when(has_v, _option_value(opts, x, "material")),
    }
    return v.select("shop_id", *[blank(cells[c]).alias(c) for c in LEGACY_V4_COLUMNS])
