"""Ordered list aggregations of child tables to their owner.

Each rollup groups a child table by its owner key and collects an ordered
list (by file, then line) before any join, so enrichment never fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions.jsonfmt import KEEP_NULLS, money2


def ordered(item: Column, desc: bool = False) -> Column:
    """``collect_list`` of ``item`` sorted by record order (the grouped rows carry file, line_no)."""
    coll = F.array_sort(F.collect_list(F.struct(F.col("file").alias("_f"), F.col("line_no").alias("_l"),
                                                item.alias("_x"))))
    if desc:
        coll = F.reverse(coll)
    return F.transform(coll, lambda s: s["_x"])


def product_images(media: DataFrame) -> DataFrame:
    """Per product: the ordered image list (url, alt text)."""
    return media.groupBy("shop_id", "product_id").agg(
        ordered(F.struct(F.col("url"), F.col("alt_text"))).alias("images"))


def publications_json(pubs: DataFrame) -> DataFrame:
    """Per product: JSON array of ``{catalog:{title}, id, name}`` in record order."""
    item = F.struct(F.struct(F.col("catalog_title").alias("title")).alias("catalog"),
                    F.col("publication_gid").alias("id"), F.col("name"))
    return pubs.groupBy("shop_id", "product_id").agg(
        F.to_json(ordered(item), KEEP_NULLS).alias("publications"))


def presentment_prices_json(prices: DataFrame, currencies: tuple | None = None, by: tuple = ()) -> DataFrame:
    """Per variant (and the columns ``by``): JSON array of ``{price:{amount, currency_code}, compare_at_price}``,
    amounts with two decimals; optionally only the listed price currencies."""
    if currencies is not None:
        prices = prices.filter(F.col("currency").isin(*currencies))
    compare = F.when(F.col("compare_amount").isNull() & F.col("compare_currency").isNull(), F.lit(None)) \
        .otherwise(F.struct(money2(F.col("compare_amount")).alias("amount"),
                            F.col("compare_currency").alias("currency_code")))
    item = F.struct(F.struct(money2(F.col("amount")).alias("amount"), F.col("currency").alias("currency_code"))
                    .alias("price"), compare.alias("compare_at_price"))
    return prices.groupBy("shop_id", "variant_id", *by).agg(
        F.to_json(ordered(item), KEEP_NULLS).alias("presentment_prices"))


def metafield_blob(item_key: Column, item_value: Column, ns: Column, desc: Column) -> Column:
    return F.struct(item_key.alias("key"), item_value.alias("value"), ns.alias("namespace"),
                    F.coalesce(desc, F.lit("")).alias("description"))


def metafield_blobs(metafields: DataFrame, namespace: str | None = None) -> DataFrame:
    """Per owner: JSON array of ``{key, value, namespace, description}`` in reverse record order."""
    if namespace is not None:
        metafields = metafields.filter(F.col("namespace") == F.lit(namespace))
    item = metafield_blob(F.col("key"), F.col("value"), F.col("namespace"), F.col("description"))
    return metafields.groupBy("shop_id", "owner_kind", "owner_id").agg(
        F.to_json(ordered(item, desc=True), KEEP_NULLS).alias("blob"))


def level_json(inventory_item_id: Column, location_id: Column, available: Column, location_name: Column,
               service: Column) -> Column:
    """One level as a JSON object; its fulfillment service is an object or ``""``."""
    base = F.to_json(F.struct(inventory_item_id.alias("inventory_item_id"), location_id.alias("location_id"),
                              available.alias("available"),
                              F.coalesce(location_name, F.lit("")).alias("location_name")), KEEP_NULLS)
    svc = F.when(service.isNull(), F.lit('""')).otherwise(F.to_json(service, KEEP_NULLS))
    # The object minus its closing brace, then the service member.
    return F.concat(F.regexp_replace(base, r"\}$", ""), F.lit(',"fulfillment_service":'), svc, F.lit("}"))
