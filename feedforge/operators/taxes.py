"""Tax-rate column of a shop for requested countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.functions.jsonfmt import KEEP_NULLS
from feedforge.functions.text import ascii_upper


def requested_codes(tax_rates: str) -> list[str]:
    """``'us, ca'`` -> ``['US', 'CA']``: split on commas, trimmed, upper-cased, repeats dropped."""
    out: list[str] = []
    for part in (tax_rates or "").split(","):
        code = part.strip().upper()
        if code and code not in out:
            out.append(code)
    return out


def tax_rates_json(countries: DataFrame, tax_rates: str) -> DataFrame:
    """Per shop in ``countries``: a JSON object keyed by requested code (request order), each
    ``{name, tax, provinces:[{tax, name, tax_name}]}``; ``[]`` when no country is usable.
    Rows with a null code or null tax are skipped."""
    codes = requested_codes(tax_rates)
    shops = countries.select("shop_id").distinct()
    order = F.create_map(*[x for i, c in enumerate(codes) for x in (F.lit(c), F.lit(i))]) if codes else None
    usable = countries.filter(F.col("code").isNotNull() & F.col("tax").isNotNull()) \
        .withColumn("_code", ascii_upper(F.col("code")))
    if not codes:
        return shops.select("shop_id", F.lit("[]").alias("tax_rates"))
    usable = usable.filter(F.col("_code").isin(*codes)).withColumn("_ord", F.element_at(order, F.col("_code")))
    value = F.struct(F.col("name"), F.col("tax"), F.coalesce(
        F.col("provinces"), F.array().cast("array<struct<tax:double,name:string,tax_name:string>>"))
        .alias("provinces"))
    one = usable.groupBy("shop_id", "_code", "_ord").agg(F.min_by(value, F.struct(F.col("name").isNull(), "name", "tax")).alias("_val"))
    per_shop = one.groupBy("shop_id").agg(
        F.array_sort(F.collect_list(F.struct("_ord", "_code", "_val"))).alias("_e"))
    obj = F.to_json(F.map_from_entries(F.transform("_e", lambda e: F.struct(e["_code"], e["_val"]))), KEEP_NULLS)
    out = shops.join(per_shop, "shop_id", "left")
    return out.select("shop_id", F.when(F.col("_e").isNull(), F.lit("[]")).otherwise(obj).alias("tax_rates"))
