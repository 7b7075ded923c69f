"""Landed REST product pages: nested products with variants, options and images."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_VARIANT = ("struct<id:bigint,product_id:bigint,title:string,price:string,compare_at_price:string,sku:string,"
            "position:int,inventory_policy:string,inventory_management:string,fulfillment_service:string,"
            "inventory_quantity:bigint,old_inventory_quantity:bigint,taxable:boolean,requires_shipping:boolean,"
            "grams:bigint,weight:double,weight_unit:string,image_id:bigint,option1:string,option2:string,"
            "option3:string,barcode:string,inventory_item_id:bigint,created_at:string>")
_IMAGE = ("struct<id:bigint,product_id:bigint,position:int,src:string,alt:string,width:int,height:int,"
          "variant_ids:array<bigint>>")
_OPTION = "struct<name:string,position:int,values:array<string>>"
PAGE_SCHEMA = (f"struct<products:array<struct<id:bigint,title:string,body_html:string,vendor:string,"
               f"product_type:string,handle:string,created_at:string,updated_at:string,published_at:string,"
               f"published_scope:string,status:string,tags:string,options:array<{_OPTION}>,"
               f"images:array<{_IMAGE}>,variants:array<{_VARIANT}>>>>")


def rest_products(pages: DataFrame) -> DataFrame:
    """One row per shop and product from the pages; a product on several pages keeps the larger page_id."""
    p = pages.select("shop_id", "page_id",
                     F.explode(F.from_json("body", PAGE_SCHEMA).getField("products")).alias("p"))
    p = p.filter(F.col("p.id").isNotNull())
    latest = p.groupBy("shop_id", F.col("p.id").alias("product_id")).agg(F.max_by("p", "page_id").alias("p"))
    return latest.select("shop_id", "product_id", "p.*").drop("id")


def rest_variants(products: DataFrame) -> DataFrame:
    """One row per variant; a product whose variants array is empty or absent gives one row with null variant."""
    return products.select("*", F.posexplode_outer("variants").alias("_vpos", "v")).drop("variants")
