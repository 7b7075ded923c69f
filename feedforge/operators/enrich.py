"""Adding caller tables and raw record fields to a feed without changing its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.sources.catalog import Catalog


def enrich(rows: DataFrame, table: DataFrame, level: str, columns: list[str]) -> DataFrame:
    """Add ``columns`` of a caller's product-level or variant-level ``table`` to feed ``rows``.

    ``table`` is keyed by ``(shop_id, variant_id)`` or ``(shop_id, product_id)``;
    a repeated key keeps one row, so the feed's row count never changes. Rows
    without a match, and variant lookups on rows without a variant, get ''.
    """
    if level == "variant":
        key, row_key = "variant_id", "variant_id"
    elif level == "product":
        key, row_key = "product_id", "product_number"
    else:
        raise ValueError(f"level must be 'product' or 'variant', not {level!r}")
    side = table.select(F.col("shop_id").alias("_es"), F.col(key).alias("_ek"), *columns) \
        .dropDuplicates(["_es", "_ek"])
    side = side.select("_es", "_ek", *[F.col(c).alias(f"_e_{c}") for c in columns])
    out = rows.join(side, (F.col("shop_id") == F.col("_es")) & (F.col(row_key) == F.col("_ek")), "left")
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(f"_e_{c}").cast("string"), F.lit("")))
    return out.drop("_es", "_ek", *[f"_e_{c}" for c in columns])


def _json_path(name: str) -> str:
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _render(v_sql: str, name: str) -> F.Column:
    """A top-level JSON field as feed text: strings copied, numbers plain, booleans true/false,
    arrays and objects as JSON; null when absent or null."""
    path = _json_path(name)
    node = f"variant_get({v_sql}, \"{path}\", 'variant')"
    t = F.expr(f"schema_of_variant({node})")
    as_text = F.expr(f"try_variant_get({v_sql}, \"{path}\", 'string')")
    as_json = F.expr(f"to_json({node})")
    return (F.when(t.isNull() | (t == "VOID"), F.lit(None).cast("string"))
            .when(t.startswith("OBJECT") | t.startswith("ARRAY"), as_json)
            .otherwise(as_text))


def extra_field_values(cat: Catalog, rows: DataFrame, names: list[str]) -> DataFrame:
    """Add one column per name: the variant record's field of that name when present and
    non-null, else the product record's, else ''. Fields are read from the winning records'
    raw lines, projected to the requested names before any shuffle."""
    raw = cat.table("product_export").select("shop_id", "file", "line_no",
                                              F.expr("try_parse_json(line)").alias("_v"))
    vals = raw.select("shop_id", "file", "line_no", *[_render("_v", n).alias(f"_x{i}") for i, n in enumerate(names)])
    p = vals.select(F.col("shop_id").alias("_ps"), F.col("file").alias("_pf"), F.col("line_no").alias("_pl"),
                    *[F.col(f"_x{i}").alias(f"_p{i}") for i in range(len(names))])
    v = vals.select(F.col("shop_id").alias("_vs"), F.col("file").alias("_vf"), F.col("line_no").alias("_vl"),
                    *[F.col(f"_x{i}").alias(f"_w{i}") for i in range(len(names))])
    out = rows.join(p, (F.col("shop_id") == F.col("_ps")) & (F.col("product_file") == F.col("_pf"))
                    & (F.col("product_line") == F.col("_pl")), "left")
    out = out.join(v, (F.col("shop_id") == F.col("_vs")) & (F.col("variant_file") == F.col("_vf"))
                   & (F.col("variant_line") == F.col("_vl")), "left")
    for i, n in enumerate(names):
        out = out.withColumn(n, F.coalesce(F.col(f"_w{i}"), F.col(f"_p{i}"), F.lit("")))
    return out.drop("_ps", "_pf", "_pl", "_vs", "_vf", "_vl", *[f"_p{i}" for i in range(len(names))],
                    *[f"_w{i}" for i in range(len(names))])
