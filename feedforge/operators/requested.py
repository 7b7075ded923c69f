"""Feeds for any mix of modules and options, built together for many requests.

Options are data: each request is a row, and filters, column lists and dialects are columns of it. So one set of joins serves all
requests, and requests with equal options share what is rolled up for them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions.jsonfmt import KEEP_NULLS
from feedforge.functions.text import ascii_lower, sanitize_name
from feedforge.operators import modules as M
from feedforge.operators.columns import price_cells
from feedforge.operators.enrich import extra_field_values
from feedforge.operators.feed import DEFAULT_COLUMNS, feed_cells, product_side, shops_side, variant_side
from feedforge.operators.rollups import metafield_blob, ordered, presentment_prices_json
from feedforge.operators.sizing import broadcast_if_small
from feedforge.operators.taxes import tax_rates_json
from feedforge.session import stage
from feedforge.sources.catalog import Catalog
from feedforge.spec import SPINE_ORDER, FeedSpec

COLLECTION_META = ["custom_collections_meta", "smart_collections_meta"]
INVENTORY_COLUMNS = ["inventory_item", "fulfillment_service", "inventory_management", "inventory_level"]
#: Columns with a fixed name, besides extra fields.
FIXED = [*DEFAULT_COLUMNS, "gmc_transition_id", "tax_rates", "inventory_item", "inventory_level", "product_meta", "variant_meta",
         *M.COLLECTION_COLUMNS, *COLLECTION_META]
#: What a row of any spine is known by, with the columns that only the inventory gives.
ROW = ["request_id", "row_shop", "row_product", "row_variant", "place", "own_item", "own_service", "own_management", "own_level"]


def _texts(values: tuple | None, typ: str) -> Column:
    return F.lit(None).cast(f"array<{typ}>") if values is None else F.array(*[F.lit(v) for v in values]).cast(f"array<{typ}>")


def spec_options(spec: FeedSpec) -> dict[str, Column]:
    """The option columns of a request for ``spec``."""
    text = lambda v: F.lit(v).cast("string")
    return {
        "modules": _texts(tuple(spec.modules()), "string"), "published_status": text(spec.published_status), "ids": _texts(spec.ids, "bigint"),
        "handles": _texts(spec.handle, "string"), **{f"want_{c}": text(getattr(spec, c)) for c in ("status", "title", "vendor", "product_type")},
        "collection_id": F.lit(spec.collection_id).cast("bigint"), "since_id": F.lit(None).cast("bigint"),
        "created_at_min": text(spec.created_at_min), "created_at_max": text(spec.created_at_max), "currencies": _texts(spec.presentment_currencies, "string"),
        "namespace": F.coalesce(text(spec.meta_namespace), F.lit("")), "locale": text(spec.translations_locale), "tax_rates": text(spec.tax_rates),
        "extra_fields": _texts((*spec.extra_parent_fields, *spec.extra_variant_fields), "string"),
        **{c: F.lit(getattr(spec, c)) for c in FLAGS}, "delimiter": text(spec.dialect.delimiter), "enclosure": text(spec.dialect.enclosure),
        "escape": text(spec.dialect.escape), "replace": text("".join(spec.dialect.replace)), "compressed": F.lit(spec.output_compressed)}


#: Yes-or-no options with their defaults.
FLAGS = {"metafields_split_columns": False, "variant_names_split_columns": False, "inventory_level_explode": False, "include_presentment_prices": True,
         "compare_price_override": True, "use_gmc_transition_id": False, "use_metafield_namespaces": False}


def json_options(v: str, modules: Column) -> dict[str, Column]:
    """The option columns of a request whose options are the variant column ``v``; ``modules`` is its checked list of modules."""
    get = lambda path, typ="string": F.expr(f"try_variant_get({v}, '$.{path}', '{typ}')")
    listed = lambda path, typ="string": F.coalesce(get(path, f"array<{typ}>"), F.when(get(path, typ).isNotNull(), F.array(get(path, typ))))
    or_text = lambda path, default: F.coalesce(get(path), F.lit(default))
    none = F.array().cast("array<string>")
    return {
        "modules": modules, "published_status": or_text("product_filters.published_status", "published"), "ids": listed("product_filters.ids", "bigint"),
        "handles": listed("product_filters.handle"), **{f"want_{c}": get(f"product_filters.{c}") for c in ("status", "title", "vendor", "product_type")},
        "collection_id": get("product_filters.collection_id", "bigint"), "since_id": get("product_filters.since_id", "bigint"),
        "created_at_min": get("product_filters.created_at_min"), "created_at_max": get("product_filters.created_at_max"),
        "currencies": listed("product_filters.presentment_currencies"), "namespace": or_text("meta_filters.namespace", ""),
        "locale": or_text("translations_locale", ""), "tax_rates": or_text("tax_rates", ""),
        "extra_fields": F.concat(F.coalesce(listed("extra_parent_fields"), none), F.coalesce(listed("extra_variant_fields"), none)),
        **{name: F.coalesce(get(name, "boolean"), F.lit(default)) for name, default in FLAGS.items()},
        "delimiter": or_text("delimiter", ","), "enclosure": or_text("enclosure", '"'), "escape": or_text("escape", '"'), "replace": or_text("replace", ""),
        "compressed": F.coalesce(get("file_info.output_compressed", "boolean"), F.lit(False))}


def with_spine(wanted: DataFrame) -> DataFrame:
    """Add ``spine``, the requested module that supplies the rows."""
    return wanted.withColumn("spine", F.coalesce(*[F.when(F.array_contains("modules", m), F.lit(m)) for m in SPINE_ORDER], F.lit("products")))


@dataclass(frozen=True)
class Feeds:
    """Rows of requested feeds. ``headers``: the requests with their ``columns``; ``rows``: ROW and, in the same order, ``cells``."""

    headers: DataFrame
    rows: DataFrame


class _Builder:
    """Builds the feeds of ``wanted`` requests (request_id, shop_id and option columns, a row for each)."""

    def __init__(self, cat: Catalog, wanted: DataFrame):
        self.cat = cat
        self.wanted = broadcast_if_small(stage(with_spine(wanted), "feed-requests"))
        # What the requests use at all; the rest is never read. This is one row, as long as the lists of option values.
        uses = [F.collect_set("spine").alias("spines"), F.array_distinct(F.flatten(F.collect_set("modules"))).alias("modules"), F.collect_set("tax_rates").alias("tax"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("extra_fields")))).alias("extra"), *[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in FLAGS],
                F.coalesce(F.bool_or(~F.col("metafields_split_columns")), F.lit(False)).alias("blobs"), F.count("currencies").alias("currencies"),
                F.count("collection_id").alias("collections")]
        self.uses = self.wanted.agg(*uses).first()
        self.extra = [n for n in self.uses.extra if n not in FIXED]

    def options(self, where: str, *columns: Column) -> DataFrame:
        """Distinct (shop_id, option...) of the requests that fit."""
        return broadcast_if_small(self.wanted.where(where).select("shop_id", *columns).distinct())

    def kept_products(self) -> DataFrame:
        """(request_id, shop_id, product_id, spine) of the products that pass all filters of a request."""
        fields = ("handle", "status", "title", "vendor", "product_type", "published_at", "created_at")
        rows = self.cat.products.select("shop_id", "product_id", *[F.col(c).alias(f"_{c}") for c in fields]).join(self.wanted, "shop_id")
        passes = lambda option, test: F.col(option).isNull() | F.coalesce(test, F.lit(False))
        status, created = F.lower("published_status"), F.col("_created_at").try_cast("timestamp")
        tests = [F.when(status == "any", F.lit(True)).when(status == "unpublished", F.col("_published_at").isNull()).otherwise(F.col("_published_at").isNotNull()),
                 passes("ids", F.array_contains("ids", F.col("product_id"))), passes("handles", F.array_contains("handles", F.col("_handle"))),
                 passes("want_status", ascii_lower(F.col("_status")) == ascii_lower(F.col("want_status"))),
                 *[passes(f"want_{c}", F.col(f"_{c}") == F.col(f"want_{c}")) for c in ("title", "vendor", "product_type")],
                 passes("created_at_min", created >= F.col("created_at_min").try_cast("timestamp")),
                 passes("created_at_max", created <= F.col("created_at_max").try_cast("timestamp")), passes("since_id", F.col("product_id") > F.col("since_id"))]
        rows = rows.where(reduce(Column.__and__, tests))
        if self.uses.collections:
            members = self.cat.memberships.select("shop_id", "product_id", "collection_id", F.lit(True).alias("_member")).distinct()
            rows = rows.join(members, ["shop_id", "product_id", "collection_id"], "left").where("collection_id is null or _member")
        return stage(rows.select("request_id", "shop_id", "product_id", "spine"), "requested-products")

    def spine_rows(self) -> DataFrame:
        """The rows of all requests, with the feed cells of those that ask for products."""
        kept = self.kept_products()
        of = lambda spine: kept.where(F.col("spine") == spine).drop("spine")
        types = dict.fromkeys(ROW[3:], "string") | {"row_variant": "bigint", "place": "int"}
        shape = lambda df, **own: df.select("request_id", F.col("shop_id").alias("row_shop"), F.col("product_id").alias("row_product"),
                                            *[own.get(c, F.lit(None)).cast(t).alias(c) for c, t in types.items()])
        variants = variant_side(self.cat, FeedSpec())
        asked = self.wanted.where(F.array_contains("modules", "products")).select("request_id")
        parts, with_cells = [], []
        if "inventory_item" in self.uses.spines:
            explode = self.wanted.select("request_id", "inventory_level_explode")
            inventory = M.inventory_rollup(self.cat).join(of("inventory_item"), ["shop_id", "product_id"]).join(explode, "request_id")
            single = F.when(F.size("level_list") == 0, F.array(F.lit("[]"))).otherwise(F.col("level_list"))
            inventory = inventory.select("*", F.posexplode(F.when(F.col("inventory_level_explode"), single).otherwise(F.array("inventory_level"))).alias("_place", "_level"))
            inventory = stage(shape(inventory, row_variant=F.col("variant_id"), place=F.col("_place"), own_item=F.col("inventory_item"), own_service=F.col("fulfillment_service"),
                                    own_management=F.col("inventory_management"), own_level=F.col("_level")), "inventory-rows")
            parts.append(inventory.join(asked, "request_id", "left_anti"))
            if "products" in self.uses.modules:
                with_cells.append(inventory.join(asked, "request_id", "left_semi").join(
                    variants, (F.col("row_shop") == F.col("_v_shop_id")) & (F.col("row_variant") == F.col("variant_id")), "left"))
        if "products" in self.uses.spines:
            rows = shape(of("products")).join(variants, (F.col("row_shop") == F.col("_v_shop_id")) & (F.col("row_product") == F.col("_v_product_id")), "left")
            with_cells.append(rows.withColumn("row_variant", F.col("variant_id")))
        if "meta" in self.uses.spines:
            owners = self.cat.metafield_owners.groupBy("shop_id", "product_id").agg(F.collect_set("variant_id").alias("_variants"))
            owned = owners.join(of("meta"), ["shop_id", "product_id"]).select("*", F.explode_outer("_variants").alias("_variant"))
            parts.append(shape(owned, row_variant=F.col("_variant")))
        if "translations" in self.uses.spines:
            parts.append(shape(self.cat.translated_products.where("entries > 0").join(of("translations"), ["shop_id", "product_id"])))
        if "collections" in self.uses.spines:  # a feed of collections has all their products, whatever the filters
            members = self.cat.memberships.join(self.cat.collections, ["shop_id", "collection_id"], "left_semi").select("shop_id", "product_id").distinct()
            parts.append(shape(members.join(self.wanted.where("spine = 'collections'").select("request_id", "shop_id"), "shop_id")))
        if with_cells:
            products = product_side(self.cat, FeedSpec(published_status="any"))
            rows = reduce(DataFrame.unionByName, with_cells)
            rows = rows.join(products, (F.col("row_shop") == products.shop_id) & (F.col("row_product") == products.product_id)).join(shops_side(self.cat), "shop_id", "left")
            parts.insert(0, self.option_cells(feed_cells(rows, (*ROW, "_price_text", "_compare_text"))))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def option_cells(self, rows: DataFrame) -> DataFrame:
        """Change and add the product cells that depend on a request's options."""
        rows = rows.drop("shop_id").join(self.wanted.select("request_id", "compare_price_override", "currencies", F.col("tax_rates").alias("_tax")), "request_id")
        plain, _ = price_cells(F.col("_price_text"), F.col("_compare_text"), override=False)
        rows = rows.withColumn("price", F.when(F.col("compare_price_override") | ~F.col("has_variant"), F.col("price")).otherwise(plain))
        if self.uses.currencies:
            lists = self.options("currencies is not null", "currencies")
            prices = self.cat.prices.join(lists, "shop_id").where("array_contains(currencies, currency)")
            prices = presentment_prices_json(prices, by=("currencies",)).select(F.col("shop_id").alias("row_shop"), F.col("variant_id").alias("row_variant"), "currencies", F.col("presentment_prices").alias("_chosen"))
            rows = rows.join(prices, ["row_shop", "row_variant", "currencies"], "left")
            chosen = F.when(F.col("currencies").isNull() | ~F.col("has_variant"), F.col("presentment_prices")).otherwise(F.coalesce("_chosen", F.lit("[]")))
            rows = rows.withColumn("presentment_prices", chosen).drop("_chosen")
        gmc = F.concat_ws("_", F.lit("store"), "country_code", F.col("product_number").cast("string"), F.col("variant_id").cast("string"))
        rows = rows.withColumn("gmc_transition_id", F.when(F.col("has_variant"), gmc))
        codes = [codes for codes in self.uses.tax if codes]
        if codes:
            rates = reduce(DataFrame.unionByName, [tax_rates_json(self.cat.table("shop_countries"), c).withColumn("_tax", F.lit(c)) for c in codes])
            rows = rows.join(broadcast_if_small(rates.withColumnRenamed("shop_id", "row_shop")), ["row_shop", "_tax"], "left")
            rows = rows.withColumn("tax_rates", F.when(F.col("has_variant"), F.coalesce("tax_rates", F.lit("[]"))))
        if self.extra:
            rows = extra_field_values(self.cat, rows.withColumn("shop_id", F.col("row_shop")), self.extra).drop("shop_id")
        return rows.drop("currencies", "_tax", "compare_price_override", "_price_text", "_compare_text")

    def build(self) -> Feeds:
        rows = self.spine_rows().join(self.wanted.select("request_id", "spine", "namespace", "locale", "use_metafield_namespaces"), "request_id")
        headers, maps = self.wanted, []
        own = lambda owner: "row_product" if owner == "product" else "row_variant"

        def add(table: DataFrame, owner: str, options: dict[str, str] | None = None) -> None:
            """Join a table (shop_id, owner_id, options...) to the rows of these owners."""
            nonlocal rows
            keys = {"shop_id": "row_shop", "owner_id": own(owner), **(options or {})}
            renamed = table.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in table.columns if c not in keys])
            rows = rows.join(renamed, reduce(Column.__and__, [F.col(f"_k_{k}") == F.col(v) for k, v in keys.items()]), "left").drop(*[f"_k_{k}" for k in keys])

        def add_names(cells: DataFrame, name: str, options: dict[str, str] | None = None) -> None:
            """Add the dynamic column names of each shop to the headers, in order of their first place."""
            nonlocal headers
            keys = {"shop_id": "shop_id", **(options or {})}
            first = cells.groupBy(*keys, "column").agg(F.min("first_pos").alias("_first")).groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_first", "column"))).alias("_names"))
            first = first.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.transform("_names", lambda c: c["column"]).alias(name))
            headers = headers.join(first, reduce(Column.__and__, [F.col(f"_k_{k}") == F.col(v) for k, v in keys.items()]), "left").drop(*[f"_k_{k}" for k in keys])

        def as_map(cells: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
            maps.append(name)
            return cells.groupBy("shop_id", "owner_id", *keys).agg(F.map_from_entries(F.collect_list(F.struct("column", F.coalesce(value, F.lit("")).alias("v")))).alias(name))

        if "products" in self.uses.modules and self.uses.variant_names_split_columns:
            options = M.option_cells(self.cat).join(self.options("variant_names_split_columns and array_contains(modules, 'products')"), "shop_id", "left_semi")
            add_names(options, "option_names")
            add(as_map(options.withColumnRenamed("variant_id", "owner_id"), [], "value", "_options"), "variant")
        if "meta" in self.uses.modules:
            if self.uses.blobs:
                self.add_blobs(add)
            if self.uses.metafields_split_columns:
                wanted = self.options("metafields_split_columns and array_contains(modules, 'meta')", F.col("namespace").alias("option"), F.col("use_metafield_namespaces").alias("full"))
                fields = M.for_options(self.cat.metafields, F.col("namespace"), wanted).join(wanted, ["shop_id", "option"])
                column = lambda full: M.metafield_column_name(F.col("owner_kind"), F.col("namespace"), F.col("key"), full)
                fields = fields.withColumn("column", F.when(F.col("full"), column(True)).otherwise(column(False)))
                cells = stage(fields.groupBy("shop_id", "option", "full", "owner_kind", "owner_id", "column").agg(
                    F.min_by(F.to_json(F.struct("value", "namespace", "description"), KEEP_NULLS), F.struct("file", "line_no")).alias("value"),
                    F.min(F.struct("file", "line_no")).alias("first_pos")), "requested-metafields")
                options = {"option": "namespace", "full": "use_metafield_namespaces"}
                add_names(cells, "meta_names", options)
                for owner in ("product", "variant"):
                    add(as_map(cells.where(F.col("owner_kind") == owner), list(options), "value", f"_{owner}_fields"), owner, options)
        if "translations" in self.uses.modules:
            wanted = self.options("array_contains(modules, 'translations')", F.col("locale").alias("option"))
            entries = M.for_options(self.cat.translations, F.col("locale"), wanted)
            entries = entries.withColumn("column", sanitize_name(F.concat(F.coalesce("locale", F.lit("")), F.lit("_"), F.coalesce("key", F.lit("")))))
            place = F.struct("file", "line_no", "position")
            cells = stage(entries.groupBy("shop_id", "option", F.col("product_id").alias("owner_id"), "column").agg(
                F.max_by("value", place).alias("value"), F.min(place).alias("first_pos")), "requested-translations")
            add_names(cells, "translation_names", {"option": "locale"})
            add(as_map(cells, ["option"], "value", "_translations"), "product", {"option": "locale"})
        if "collections" in self.uses.modules:
            wanted = self.options("array_contains(modules, 'collections')", F.col("namespace").alias("option"))
            collections = M.product_collections(self.cat, with_meta=True, options=wanted)
            add(collections.withColumnRenamed("product_id", "owner_id"), "product", {"option": "namespace"})
        return self.finished(rows, headers, maps)

    def add_blobs(self, add) -> None:
        """product_meta and variant_meta: ``[]`` for owners of the metafield export without a metafield that counts."""
        wanted = self.options("not metafields_split_columns and array_contains(modules, 'meta')", F.col("namespace").alias("option"))
        item = metafield_blob(F.col("key"), F.col("value"), F.col("namespace"), F.col("description"))
        blobs = M.for_options(self.cat.metafields, F.col("namespace"), wanted).groupBy("shop_id", "option", "owner_kind", "owner_id").agg(
            F.to_json(ordered(item, desc=True), KEEP_NULLS).alias("blob"))
        owners = self.cat.metafield_owners.select("shop_id", F.explode(F.array(
            F.struct(F.lit("product").alias("owner_kind"), F.col("product_id").alias("owner_id")),
            F.struct(F.lit("variant").alias("owner_kind"), F.col("variant_id").alias("owner_id")))).alias("_o")).select("shop_id", "_o.*").where("owner_id is not null").distinct()
        blobs = stage(owners.join(wanted, "shop_id").join(blobs, ["shop_id", "option", "owner_kind", "owner_id"], "left").withColumn("blob", F.coalesce("blob", F.lit("[]"))), "requested-blobs")
        for owner in ("product", "variant"):
            add(blobs.where(F.col("owner_kind") == owner).select("shop_id", "option", "owner_id", F.col("blob").alias(f"{owner}_meta")), owner, {"option": "namespace"})

    def finished(self, rows: DataFrame, headers: DataFrame, maps: list[str]) -> Feeds:
        """Order the columns as requested, and look up each row's cells."""
        none = F.array().cast("array<string>")
        names = lambda c: F.coalesce(F.col(c), none) if c in headers.columns else none
        when = lambda flag, columns: F.when(F.col(flag), columns).otherwise(none)
        listed = lambda columns: F.array(*[F.lit(c) for c in columns])
        main = [c for c in DEFAULT_COLUMNS if c not in ("variant_names", "presentment_prices")]
        of_module = {
            "products": F.concat(listed(main), F.when(F.col("variant_names_split_columns"), none).otherwise(listed(["variant_names"])), "extra_fields",
                                 when("use_gmc_transition_id", listed(["gmc_transition_id"])), F.when(F.col("tax_rates") != "", listed(["tax_rates"])).otherwise(none),
                                 when("include_presentment_prices", listed(["presentment_prices"])), when("variant_names_split_columns", names("option_names"))),
            "inventory_item": F.when(F.array_contains("modules", "inventory_level"), listed(INVENTORY_COLUMNS)).otherwise(listed(["inventory_item"])),
            "meta": F.when(F.col("metafields_split_columns"), names("meta_names")).otherwise(listed(["product_meta", "variant_meta"])),
            "translations": names("translation_names"),
            "collections": F.concat(listed(M.COLLECTION_COLUMNS), F.when(F.array_contains("modules", "collections_meta"), listed(COLLECTION_META)).otherwise(none))}

        def columns_of(module: Column) -> Column:
            return reduce(lambda found, m: F.when(module == m, of_module[m]).otherwise(found), of_module, none)

        columns = F.array_distinct(F.concat(listed(["id", "item_group_id"]), F.flatten(F.transform("modules", columns_of))))
        headers = stage(headers.withColumn("columns", columns), "feed-headers")

        fixed = [*FIXED, *self.extra]
        inventory = F.col("spine") == "inventory_item"
        cell = {"id": F.col("row_variant"), "item_group_id": F.col("row_product"), "inventory_item": F.col("own_item"), "inventory_level": F.col("own_level"),
                "fulfillment_service": F.when(inventory, F.col("own_service")), "inventory_management": F.when(inventory, F.col("own_management"))}
        values = F.array(*[F.coalesce((cell[c] if c in cell else F.col(c) if c in rows.columns else F.lit(None)).cast("string"), F.lit("")) for c in fixed])
        places = F.transform("columns", lambda c: F.struct(c.alias("name"), F.array_position(listed(fixed), c).cast("int").alias("at")))
        looked_up = lambda c: F.when(c["at"] > 0, F.get(F.col("_values"), c["at"] - 1)).otherwise(F.coalesce(*[F.try_element_at(F.col(m), c["name"]) for m in maps], F.lit("")))
        rows = rows.withColumn("_values", values).join(broadcast_if_small(headers.select("request_id", places.alias("_places"))), "request_id")
        return Feeds(headers, rows.select("request_id", "spine", *ROW[1:5], F.transform("_places", looked_up).alias("cells")))


def requested_feeds(cat: Catalog, wanted: DataFrame) -> Feeds:
    """The feeds of ``wanted``: a row per request with request_id, shop_id and the columns of ``json_options`` or ``spec_options``."""
    return _Builder(cat, wanted).build()


def build_feed(cat: Catalog, spec: FeedSpec) -> Feeds:
    """The feed that ``spec`` describes, for every shop; a shop's number is its request_id."""
    options = [c.alias(name) for name, c in spec_options(spec).items()]
    return requested_feeds(cat, cat.table("shops").select(F.col("shop_id").alias("request_id"), "shop_id", *options))
