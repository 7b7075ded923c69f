"""Feed assembly: product and variant sides, the products spine and the default columns.

Product-level columns are derived once per product and variant-level columns
once per variant, each side after its child tables were rolled up to it, so
the only joins that may add rows are products to variants (one row per
variant, or one blank-id row for a product without variants).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions.text import ascii_lower, bool_text
from feedforge.operators import columns as C
from feedforge.operators.filters import filter_products
from feedforge.operators.rollups import presentment_prices_json, product_images, publications_json
from feedforge.operators.sizing import broadcast_if_small
from feedforge.sources.catalog import Catalog
from feedforge.sources.shops import shop_table
from feedforge.spec import FeedSpec

# The default feed's columns after shop_id, in output order.
DEFAULT_COLUMNS = [
    "id", "item_group_id", "parent_title", "description", "brand", "product_type", "tags",
    "published_status", "additional_image_link", "publications", "product_id", "child_title", "gtin",
    "requires_shipping", "taxable", "weight", "weight_unit", "price", "inventory_item_id",
    "inventory_quantity", "inventory_management", "inventory_policy", "fulfillment_service", "sku", "link",
    "sale_price", "availability", "shipping_weight", "image_link", "color", "size", "material",
    "additional_variant_image_link", "variant_names", "presentment_prices"]

FEED_KEY = ["shop_id", "id", "item_group_id"]


def product_side(cat: Catalog, spec: FeedSpec, restrict: DataFrame | None = None) -> DataFrame:
    """Filtered products with their product-level feed columns and image list.

    ``restrict`` optionally names the (shop_id, product_id) pairs to keep.
    """
    products = filter_products(cat, cat.products, spec)
    if restrict is not None:
        products = products.join(restrict.select("shop_id", "product_id"), ["shop_id", "product_id"], "left_semi")
    images = product_images(cat.media)
    pubs = publications_json(cat.publications)
    p = (products.join(images, ["shop_id", "product_id"], "left")
         .join(pubs, ["shop_id", "product_id"], "left"))
    empty_images = F.array().cast("array<struct<url:string,alt_text:string>>")
    imgs = F.coalesce(F.col("images"), empty_images)
    return p.select(
        "shop_id", "product_id", "handle", "created_at", "published_at", "file", "line_no",
        F.col("product_id").cast("string").alias("item_group_id"),
        F.col("title").alias("parent_title"),
        F.col("description_html").alias("description"),
        F.col("vendor").alias("brand"),
        F.col("product_type"),
        F.array_join("tags", ", ").alias("tags"),
        C.published_status(F.col("published_at")).alias("published_status"),
        F.array_join(F.transform(imgs, lambda i: i["url"]), ",").alias("additional_image_link"),
        F.coalesce(F.col("publications"), F.lit("")).alias("publications"),
        F.col("product_id").cast("string").alias("product_id_text"),
        F.coalesce(F.try_element_at(imgs, F.lit(1)).getField("url"), F.lit("")).alias("product_image_link"),
        imgs.alias("images"))


def variant_side(cat: Catalog, spec: FeedSpec) -> DataFrame:
    """Variants with their variant-level feed columns (except those that need the product)."""
    v = cat.variants
    if spec.include_presentment_prices:
        v = v.join(presentment_prices_json(cat.prices, spec.presentment_currencies),
                   ["shop_id", "variant_id"], "left")
    else:
        v = v.withColumn("presentment_prices", F.lit(None).cast("string"))
    price, sale = C.price_cells(F.col("price"), F.col("compare_at_price"), spec.compare_price_override)
    w = C.weight_text(F.col("weight"), F.col("has_item"))
    u = C.weight_unit_text(F.col("weight_unit"), F.col("has_item"))
    opts = F.coalesce(F.col("selected_options"), F.array().cast("array<struct<name:string,value:string>>"))
    return v.select(
        F.col("shop_id").alias("_v_shop_id"), F.col("product_id").alias("_v_product_id"), "variant_id",
        "selected_options",
        F.col("variant_id").cast("string").alias("id"),
        F.col("title").alias("child_title"),
        F.col("barcode").alias("gtin"),
        bool_text(F.col("requires_shipping")).alias("requires_shipping"),
        bool_text(F.col("taxable")).alias("taxable"),
        w.alias("weight"), u.alias("weight_unit"),
        price.alias("price"),
        F.col("inventory_item_id").cast("string").alias("inventory_item_id"),
        F.col("inventory_quantity").cast("string").alias("inventory_quantity"),
        ascii_lower(F.coalesce(F.col("inventory_policy"), F.lit(""))).alias("inventory_policy"),
        F.col("sku"),
        sale.alias("sale_price"),
        C.availability(F.col("available_for_sale"), F.col("tracked"), F.col("inventory_quantity"),
                       F.col("inventory_policy")).alias("availability"),
        C.shipping_weight(w, u).alias("shipping_weight"),
        F.coalesce(F.col("image_url"), F.lit("")).alias("variant_image_link"),
        F.col("image_url").alias("_image_url"),
        C.option_value(opts, "color").alias("color"),
        C.option_value(opts, "size").alias("size"),
        C.option_value(opts, "material").alias("material"),
        C.variant_names_json(opts).alias("variant_names"),
        F.coalesce(F.col("presentment_prices"), F.lit("[]")).alias("presentment_prices"),
        "display_name", "position", F.col("file").alias("_v_file"), F.col("line_no").alias("_v_line"),
        F.col("price").alias("_price_text"), F.col("compare_at_price").alias("_compare_text"))


def shops_side(cat: Catalog) -> DataFrame:
    """Shop link hosts and countries, broadcast when the shop table is small."""
    return broadcast_if_small(shop_table(cat.table("shops")).select("shop_id", "link_host", "country_code"))


def products_spine(cat: Catalog, spec: FeedSpec, restrict: DataFrame | None = None) -> DataFrame:
    """One row per variant of a kept product, or one blank-id row for a product without variants.

    The result holds the default feed columns plus helper columns (``has_variant``,
    ``variant_id``, ``product_number``, ``country_code``, record positions) used by
    other modules and by ordering; :func:`default_columns` projects the feed.
    """
    p = product_side(cat, spec, restrict)
    v = variant_side(cat, spec)
    rows = p.join(v, (p.shop_id == v._v_shop_id) & (p.product_id == v._v_product_id), "left")
    return feed_cells(rows.join(shops_side(cat), "shop_id", "left"))


def feed_cells(rows: DataFrame, kept: tuple = ()) -> DataFrame:
    """The feed columns and helper columns of rows that join a product side, a variant side and a shop side.

    Columns named in ``kept`` are passed on.
    """
    has_v = F.col("variant_id").isNotNull()

    def vcol(name: str) -> Column:
        return F.when(has_v, F.col(name)).otherwise(F.lit(""))

    color = F.when(has_v, F.col("color")).otherwise(F.lit(""))
    return rows.select(
        *kept, "shop_id",
        F.coalesce(F.col("id"), F.lit("")).alias("id"),
        "item_group_id", "parent_title", "description", "brand", "product_type", "tags", "published_status",
        "additional_image_link", "publications", F.col("product_id_text").alias("product_id"),
        vcol("child_title").alias("child_title"), vcol("gtin").alias("gtin"),
        vcol("requires_shipping").alias("requires_shipping"), vcol("taxable").alias("taxable"),
        vcol("weight").alias("weight"), vcol("weight_unit").alias("weight_unit"),
        vcol("price").alias("price"), vcol("inventory_item_id").alias("inventory_item_id"),
        vcol("inventory_quantity").alias("inventory_quantity"),
        F.lit("").alias("inventory_management"),
        vcol("inventory_policy").alias("inventory_policy"),
        F.lit("").alias("fulfillment_service"),
        vcol("sku").alias("sku"),
        F.when(has_v, C.link(F.col("link_host"), F.col("handle"), F.col("variant_id"))).otherwise(F.lit(""))
        .alias("link"),
        vcol("sale_price").alias("sale_price"), vcol("availability").alias("availability"),
        vcol("shipping_weight").alias("shipping_weight"),
        F.when(has_v, F.col("variant_image_link")).otherwise(F.col("product_image_link")).alias("image_link"),
        color.alias("color"), vcol("size").alias("size"), vcol("material").alias("material"),
        F.when(has_v, C.variant_image_links(F.col("_image_url"), F.col("color"), F.col("images")))
        .otherwise(F.lit("")).alias("additional_variant_image_link"),
        vcol("variant_names").alias("variant_names"),
        vcol("presentment_prices").alias("presentment_prices"),
        # helpers
        has_v.alias("has_variant"), "variant_id", F.col("product_id").alias("product_number"),
        "country_code", F.col("created_at").alias("parent_created_at"), "handle",
        "selected_options", "display_name", "position",
        F.col("file").alias("product_file"), F.col("line_no").alias("product_line"),
        F.col("_v_file").alias("variant_file"), F.col("_v_line").alias("variant_line"),
    )


def default_columns(rows: DataFrame, extra: list | None = None) -> DataFrame:
    """Project the default feed: shop_id then the 35 feed columns (then any extras)."""
    cols = ["shop_id", *DEFAULT_COLUMNS, *(extra or [])]
    return rows.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) if c != "shop_id" else F.col(c)
                         for c in cols])


def default_feed(cat: Catalog, spec: FeedSpec | None = None) -> DataFrame:
    """The default 35-column feed of the products spine."""
    return default_columns(products_spine(cat, spec or FeedSpec()))
