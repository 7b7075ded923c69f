"""Shop documents and tax countries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHOP_DOC_SCHEMA = ("struct<data:struct<shop:struct<primaryDomain:struct<host:string>,createdAt:string,"
                   "billingAddress:struct<countryCodeV2:string>>>>")

# A host name usable in product links: letters, digits, dots, hyphens and underscores only.
HOST_PATTERN = r"^[A-Za-z0-9._-]+$"


def link_host(domain: Column) -> Column:
    """Host used in product links.

    Blank when the domain is blank or not a host name; otherwise every lower-case
    ``www.`` is removed and ``www.`` is prefixed when fewer than two dots remain.
    """
    stripped = F.replace(domain, F.lit("www."), F.lit(""))
    dots = F.length(stripped) - F.length(F.replace(stripped, F.lit("."), F.lit("")))
    host = F.when(dots < 2, F.concat(F.lit("www."), stripped)).otherwise(stripped)
    return F.when((domain == "") | ~domain.rlike(HOST_PATTERN), F.lit("")).otherwise(host)


def shop_table(shops: DataFrame) -> DataFrame:
    """One row per shop: domain, country code, creation date (missing values as '') and link host."""
    doc = F.from_json(F.col("shop_doc"), SHOP_DOC_SCHEMA).getField("data").getField("shop")
    out = shops.select(
        "shop_id",
        F.coalesce(doc.getField("primaryDomain").getField("host"), F.lit("")).alias("domain"),
        F.coalesce(doc.getField("billingAddress").getField("countryCodeV2"), F.lit("")).alias("country_code"),
        F.coalesce(doc.getField("createdAt"), F.lit("")).alias("created_at"))
    return out.withColumn("link_host", link_host(F.col("domain")))
