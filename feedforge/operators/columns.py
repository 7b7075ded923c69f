"""Derived feed columns: each function returns a Column built from built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedforge.functions.text import ascii_lower, bool_text, is_blank, plain_number

# Weight unit enum -> feed unit.
WEIGHT_UNITS = {"GRAMS": "g", "OUNCES": "oz", "POUNDS": "lb", "KILOGRAMS": "kg"}


def price_cells(price: Column, compare: Column, override: bool = True) -> tuple[Column, Column]:
    """(price, sale_price). When both amounts are non-empty the sale price is the
    price and, with the override on, price is the compare-at amount. The amounts
    are never compared."""
    both = ~is_blank(price) & ~is_blank(compare)
    p = F.coalesce(price, F.lit(""))
    out_price = F.when(both, compare).otherwise(p) if override else p
    sale = F.when(both, price).otherwise(F.lit(""))
    return out_price, sale


def availability(available_for_sale: Column, tracked: Column, quantity: Column, policy: Column) -> Column:
    """``out of stock`` when tracked with quantity below 1 (null counts) and policy deny,
    or when available_for_sale is exactly false; otherwise ``in stock``."""
    low = quantity.isNull() | (quantity < 1)
    deny = ascii_lower(F.coalesce(policy, F.lit(""))) == "deny"
    out = (F.coalesce(tracked, F.lit(False)) & low & deny) | F.coalesce(available_for_sale == F.lit(False), F.lit(False))
    return F.when(out, F.lit("out of stock")).otherwise(F.lit("in stock"))


def weight_text(weight: Column, has_item: Column) -> Column:
    """Weight in plain form with ``.0`` added when it has no point; '' without a weight."""
    w = plain_number(weight)
    w = F.when(w.isNull(), F.lit("")).when(w.contains("."), w).otherwise(F.concat(w, F.lit(".0")))
    return F.when(has_item, w).otherwise(F.lit(""))


def weight_unit_text(unit: Column, has_item: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in WEIGHT_UNITS.items() for x in kv])
    return F.when(has_item, F.coalesce(F.try_element_at(mapping, unit), F.lit(""))).otherwise(F.lit(""))


def shipping_weight(weight_txt: Column, unit_txt: Column) -> Column:
    return F.trim(F.concat(weight_txt, F.lit(" "), unit_txt))


def link(host: Column, handle: Column, variant_id: Column) -> Column:
    """``https://<host>/products/<handle>?variant=<id>``; '' when the host is blank."""
    url = F.concat(F.lit("https://"), host, F.lit("/products/"), F.coalesce(handle, F.lit("")),
                   F.lit("?variant="), F.coalesce(variant_id.cast("string"), F.lit("")))
    return F.when(F.coalesce(host, F.lit("")) == "", F.lit("")).otherwise(url)


def option_value(options: Column, name_lc: str) -> Column:
    """Value of the last option whose name equals ``name_lc`` ignoring (ASCII) case; '' if none."""
    hits = F.filter(options, lambda o: ascii_lower(o["name"]) == F.lit(name_lc))
    return F.coalesce(F.try_element_at(hits, F.lit(-1)).getField("value"), F.lit(""))


def variant_names_json(options: Column) -> Column:
    """Options as a JSON object in original case and order; a repeated name keeps its
    first position and its last value; ``{}`` when there are none."""
    opts = F.coalesce(options, F.array().cast("array<struct<name:string,value:string>>"))
    names = F.array_distinct(F.transform(opts, lambda o: F.coalesce(o["name"], F.lit(""))))
    values = F.transform(names, lambda n: F.element_at(
        F.filter(opts, lambda o: F.coalesce(o["name"], F.lit("")) == n), -1).getField("value"))
    return F.to_json(F.map_from_arrays(names, values), {"ignoreNullFields": "false"})


def variant_image_links(image_url: Column, color: Column, images: Column) -> Column:
    """The variant's image, then product images whose alt text contains the trimmed
    colour ignoring case (an empty colour matches every image); de-duplicated, joined by ','."""
    tag = ascii_lower(F.trim(color))
    matched = F.transform(
        F.filter(images, lambda i: ascii_lower(F.coalesce(i["alt_text"], F.lit(""))).contains(tag)),
        lambda i: i["url"])
    own = F.when(~is_blank(image_url), F.array(image_url)).otherwise(F.array().cast("array<string>"))
    return F.array_join(F.array_distinct(F.concat(own, matched)), ",")


def published_status(published_at: Column) -> Column:
    return F.when(published_at.isNull(), F.lit("unpublished")).otherwise(F.lit("published"))


def flag(c: Column) -> Column:
    return bool_text(c)
