"""Running feed requests: every accepted request gives one file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.jsonfmt import json_object
from feedforge.operators.requested import Feeds, json_options, requested_feeds
from feedforge.operators.sinks import group_of, numbered_rows, pending_groups, render_row, write_lines
from feedforge.plans.requests import admit
from feedforge.session import new_folder, stage
from feedforge.sources.catalog import Catalog
from feedforge.sources.quarantine import check_exports
from feedforge.sources.shops import shop_table

#: Files are finished in so many groups; after a stop, only groups that were not finished are built again.
GROUPS = 4
#: The export that each module reads, besides the products.
EXPORTS = {"inventory_item": "inventory_export", "meta": "metafield_export", "translations": "translation_export", "collections": "collection_export"}


def accepted_requests(cat: Catalog) -> DataFrame:
    """All requests with their verdict (status, reason) and option columns.

    A request for merchant-center ids is rejected with ``no_country`` if its shop has no country.
    """
    requests = cat.table("feed_requests")
    parsed = requests.select("request_id", json_object(F.col("options")).alias("_v"))
    countries = shop_table(cat.table("shops")).select("shop_id", "country_code")
    rows = admit(requests, cat.table("shops")).drop("received_at").withColumnRenamed("modules", "_modules").join(parsed, "request_id").join(countries, "shop_id", "left")
    rows = rows.select("request_id", "shop_id", "status", "reason", "country_code", *[c.alias(name) for name, c in json_options("_v", F.col("_modules")).items()])
    nowhere = (F.col("status") == "accepted") & F.col("use_gmc_transition_id") & (F.coalesce("country_code", F.lit("")) == "")
    return rows.withColumn("reason", F.when(nowhere, F.lit("no_country")).otherwise(F.col("reason"))).withColumn(
        "status", F.when(nowhere, F.lit("rejected")).otherwise(F.col("status"))).drop("country_code")


def feed_lines(feeds: Feeds) -> DataFrame:
    """request_id, line_no and text: the header, then rows by product and variant, or for feeds of inventory by variant and level."""
    dialect = [F.col(c) for c in ("delimiter", "enclosure", "escape", "replace")]
    by_variant = F.col("spine") == "inventory_item"
    rows = feeds.rows.join(feeds.headers.select("request_id", "delimiter", "enclosure", "escape", "replace"), "request_id")
    text = rows.select("request_id", F.when(by_variant, F.col("row_variant")).otherwise(F.col("row_product")).alias("first"), F.col("row_variant").alias("second"),
                       F.coalesce("place", F.lit(0)).alias("third"), render_row(F.col("cells"), *dialect).alias("text"))
    header = feeds.headers.select("request_id", F.lit(1).cast("bigint").alias("line_no"), render_row(F.col("columns"), *dialect).alias("text"))
    return header.unionByName(numbered_rows(text, ["request_id"], ["first", "second", "third"]))


def run_requests(spark: SparkSession, data_dir: str, out_dir: str, run_id: str, on_error: str = "quarantine") -> DataFrame:
    """Run all requests of ``data_dir`` and write ``<out_dir>/request_id=<n>/part-*``, one delimited file for each accepted request.

    Returns per request: request_id, shop_id, status, reason, spine (the module that supplies the rows), columns and lines
    (of the file, with the header; null if it was written before). ``run_id`` names the run: after a stop, the same call goes on with
    the files that are missing. Rejected export lines go to a quarantine table in the checkpoint folder; with ``on_error='fail'``
    they stop the run before it writes anything.
    """
    cat = Catalog(spark, data_dir, keep_payload=True)
    requests = stage(accepted_requests(cat), "all-requests")
    accepted = requests.where("status = 'accepted'").drop("status", "reason")
    runs = {compressed: f"{run_id}-{'gzip' if compressed else 'plain'}" for compressed in (False, True)}
    pending = {compressed: pending_groups(spark, out_dir, name, GROUPS) for compressed, name in runs.items()}
    group = group_of(("request_id",), GROUPS)
    missing = accepted.where((F.col("compressed") & group.isin(pending[True])) | (~F.col("compressed") & group.isin(pending[False])))
    done = requests.select("request_id", "shop_id", "status", "reason")
    if missing.isEmpty():
        return done.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("spine", "string"), ("columns", "int"), ("lines", "bigint"))])

    modules = missing.select(F.explode("modules")).distinct().collect()  # at most the seven known ones
    used = ["product_export", *sorted({EXPORTS[m] for m, in modules if m in EXPORTS})]
    check_exports(cat, used, new_folder(spark, "quarantine"), on_error)
    feeds = requested_feeds(cat, missing)
    lines = stage(feed_lines(feeds), "request-lines").join(missing.select("request_id", "compressed"), "request_id")
    for compressed, name in runs.items():
        write_lines(lines.where(F.col("compressed") == compressed), out_dir, name, ("request_id",), compressed, GROUPS)
    written = lines.groupBy("request_id").agg(F.count(F.lit(1)).alias("lines"))
    shapes = feeds.headers.select("request_id", "spine", F.size("columns").alias("columns"))
    return done.join(shapes, "request_id", "left").join(written, "request_id", "left").select(*done.columns, "spine", "columns", "lines")


def request_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every valid request once, into a new folder beside the staged tables."""
    return run_requests(spark, data_dir, os.path.join(new_folder(spark, "request-feeds")), "run")
