"""Scan, route and validate landed JSONL export lines.

Every export table holds one raw JSON line per row with its shop, file and line number. Three steps
turn such a table into valid records:

1. *Facts*: what a line shows by itself, its kind and number, the parent it names and most reasons to
   reject it. These rows are narrow; payload stays behind.
2. *Exceptions*: the few lines whose fate other lines decide: children that take their parent from
   their position, orphans, and later copies of an id.
3. *Records*: another scan of the raw lines that reads only the fields a job selects, corrected by the
   exceptions. Jobs that need many record kinds of an export keep the fields of this scan as a table, so
   that its JSON is parsed once for all of them. Payload is never shuffled for validation.

Rules:

* A line is rejected with the first reason that applies: ``too_long``, ``malformed``, ``bad_id``,
  ``missing_id``, ``bad_type``, ``orphan``.
* A child's parent is named by ``__parentId``; without it, the parent is the nearest earlier line of the
  same file of the kind the child attaches to.
* A child is an orphan when its parent is absent from the shop's export or is itself rejected
  (transitively), or when it has no possible parent.
* Of an id that repeats within a shop's export, the first record counts.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.functions.gid import gid_kind, gid_number
from feedforge.functions.text import ascii_lower
from feedforge.session import read_table, stage

# Lines per block for the nearest-earlier-parent window.
DEFAULT_BLOCK_LINES = 1 << 16


@dataclass(frozen=True)
class ExportRule:
    """How the lines of one export relate to each other."""

    name: str
    limit: int                                   # longest valid line, in bytes
    top_kinds: frozenset                         # lower-case kinds with no parent
    child_rules: dict = field(default_factory=dict)  # lower-case kind -> parent rule
    default_rule: str | None = None              # rule for kinds not listed
    used_kinds: frozenset = frozenset()          # kinds the export is read for
    idless_children: bool = False                # id-less publications and prices
    payload: dict = field(default_factory=dict)  # column -> (json path, type)
    extra_cols: tuple = ()                       # landed columns kept besides shop/file/line_no


# Parent rules: "p" nearest Product line; "pv" nearest Product or variant line;
# "v" nearest Product or variant line, which must be a variant; "c" nearest
# Collection line.

_ITEM_FIELDS = {
    "item_gid": ("$.inventoryItem.id", "string"),
    "item_sku": ("$.inventoryItem.sku", "string"),
    "item_tracked": ("$.inventoryItem.tracked", "boolean"),
    "item_requires_shipping": ("$.inventoryItem.requiresShipping", "boolean"),
    "item_cost": ("$.inventoryItem.unitCost.amount", "string"),
    "item_currency": ("$.inventoryItem.unitCost.currencyCode", "string"),
    "item_json": ("$.inventoryItem", "string"),
    "weight_unit": ("$.inventoryItem.measurement.weight.unit", "string"),
    "weight_value": ("$.inventoryItem.measurement.weight.value", "double"),
}

_METAFIELD_FIELDS = {
    "mf_key": ("$.key", "string"),
    "mf_value": ("$.value", "string"),
    "mf_namespace": ("$.namespace", "string"),
    "mf_description": ("$.description", "string"),
}

PRODUCT_PAYLOAD = {
    # Product lines
    "title": ("$.title", "string"),
    "description": ("$.description", "string"),
    "description_html": ("$.descriptionHtml", "string"),
    "body_html": ("$.bodyHtml", "string"),
    "vendor": ("$.vendor", "string"),
    "product_type": ("$.productType", "string"),
    "handle": ("$.handle", "string"),
    "status": ("$.status", "string"),
    "tags": ("$.tags", "array<string>"),
    "options": ("$.options", "array<struct<name:string,position:int,values:array<string>>>"),
    "published_at": ("$.publishedAt", "string"),
    "created_at": ("$.createdAt", "string"),
    "updated_at": ("$.updatedAt", "string"),
    # MediaImage lines
    "media_content_type": ("$.mediaContentType", "string"),
    "img_url": ("$.preview.image.url", "string"),
    "img_alt": ("$.preview.image.altText", "string"),
    "img_width": ("$.preview.image.width", "int"),
    "img_height": ("$.preview.image.height", "int"),
    # Publication lines
    "pub_gid": ("$.publication.id", "string"),
    "pub_name": ("$.publication.name", "string"),
    "pub_catalog_title": ("$.publication.catalog.title", "string"),
    # ProductVariant lines
    "sku": ("$.sku", "string"),
    "barcode": ("$.barcode", "string"),
    "display_name": ("$.displayName", "string"),
    "price_text": ("$.price", "string"),
    "compare_text": ("$.compareAtPrice", "string"),
    "inventory_policy": ("$.inventoryPolicy", "string"),
    "position": ("$.position", "int"),
    "inventory_quantity": ("$.inventoryQuantity", "bigint"),
    "available_for_sale": ("$.availableForSale", "boolean"),
    "taxable": ("$.taxable", "boolean"),
    "var_image_gid": ("$.image.id", "string"),
    "var_image_url": ("$.image.url", "string"),
    "selected_options": ("$.selectedOptions", "array<struct<name:string,value:string>>"),
    **_ITEM_FIELDS,
    # Price lines
    "price_amount": ("$.price.amount", "string"),
    "price_currency": ("$.price.currencyCode", "string"),
    "cmp_amount": ("$.compareAtPrice.amount", "string"),
    "cmp_currency": ("$.compareAtPrice.currencyCode", "string"),
}

INVENTORY_PAYLOAD = {
    "product_gid": ("$.product.id", "string"),
    **_ITEM_FIELDS,
    "quantities": ("$.quantities", "array<struct<name:string,quantity:bigint>>"),
    "location_gid": ("$.location.id", "string"),
    "location_name": ("$.location.name", "string"),
    "service": ("$.location.fulfillmentService",
                "struct<handle:string,inventoryManagement:boolean,permitsSkuSharing:boolean,"
                "serviceName:string,type:string>"),
}

COLLECTION_PAYLOAD = {
    "handle": ("$.handle", "string"),
    "title": ("$.title", "string"),
    "rule_set_json": ("$.ruleSet", "string"),
    **_METAFIELD_FIELDS,
}

EXPORT_RULES = {
    "product_export": ExportRule(
        name="product_export", limit=1_310_700, top_kinds=frozenset({"product"}),
        child_rules={"productvariant": "p", "publication": "p", "price": "v"}, default_rule="p",
        used_kinds=frozenset({"product", "productvariant", "mediaimage", "publication", "price"}),
        idless_children=True, payload=PRODUCT_PAYLOAD),
    "inventory_export": ExportRule(
        name="inventory_export", limit=250_000, top_kinds=frozenset({"productvariant"}),
        child_rules={"inventorylevel": "v"},
        used_kinds=frozenset({"productvariant", "inventorylevel"}), payload=INVENTORY_PAYLOAD),
    "metafield_export": ExportRule(
        name="metafield_export", limit=5_250_000, top_kinds=frozenset({"product"}),
        child_rules={"productvariant": "p", "metafield": "pv"},
        used_kinds=frozenset({"product", "productvariant", "metafield"}), payload=_METAFIELD_FIELDS),
    "collection_export": ExportRule(
        name="collection_export", limit=1_310_700, top_kinds=frozenset({"collection"}),
        child_rules={"metafield": "c", "product": "c"},
        used_kinds=frozenset({"collection", "metafield", "product"}), payload=COLLECTION_PAYLOAD),
    "translation_export": ExportRule(
        name="translation_export", limit=1_310_700, top_kinds=frozenset({"product"}),
        used_kinds=frozenset({"product"}),
        payload={"translations": ("$.translations", "array<struct<key:string,locale:string,value:string>>")}),
    "contextual_price_export": ExportRule(
        name="contextual_price_export", limit=1_310_700, top_kinds=frozenset({"productvariant"}),
        used_kinds=frozenset({"productvariant"}), extra_cols=("country",),
        payload={"pricing_json": ("$.contextualPricing", "string"),
                 "cp_amount": ("$.contextualPricing.price.amount", "string")}),
    "category_export": ExportRule(
        name="category_export", limit=1_310_700, top_kinds=frozenset({"productvariant"}),
        used_kinds=frozenset({"productvariant"}),
        payload={"taxonomy_node": ("$.product.productCategory.productTaxonomyNode",
                                   "struct<id:string,fullName:string>")}),
}

# Kinds that are children themselves and parents of other lines, per export.
_MIDDLE_KINDS = {"product_export": ("productvariant",), "metafield_export": ("productvariant",)}

REASONS = ("too_long", "malformed", "bad_id", "missing_id", "bad_type", "orphan")

_TEXT_OR_NULL = ("STRING", "VOID")

# Always true. Filters aren't moved below columns that depend on a row's number; otherwise each filter
# would carry its own copies of the expression and parse the line again for every one of them.
_ONCE = "monotonically_increasing_id() >= 0"


def _get(path: str, typ: str) -> Column:
    return F.expr(f"try_variant_get(_v, '$[0]{path[1:]}', '{typ}')")


def _type(path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '$[0]{path[1:]}', 'variant'))")


def _odd_type(path: str) -> Column:
    """True when the field is present and neither text nor null."""
    return F.coalesce(~_type(path).isin(*_TEXT_OR_NULL), F.lit(False))


def _parsed(lines: DataFrame, rule: ExportRule) -> DataFrame:
    """The lines' keys, length and JSON (``_v``), null unless the whole line is one object.

    A JSON parser stops at the end of the first value, so the line is parsed as the only element of an
    array: text behind the object then breaks the array or adds an element.
    """
    v = F.when(F.expr(_ONCE), F.expr("try_parse_json(concat('[', line, ']'))"))
    parsed = lines.select("shop_id", *rule.extra_cols, "file", "line_no", F.octet_length("line").alias("_bytes"),
                          F.col("line").rlike(r"(?s)^\s*\{.*\}\s*$").alias("_braces"), v.alias("_v"))
    single = F.col("_braces") & F.expr("variant_get(_v, '$[1]', 'variant')").isNull()
    return parsed.withColumn("_v", F.when(F.expr(_ONCE) & single, F.col("_v")))


def _own_facts(rule: ExportRule) -> dict[str, Column]:
    """Columns that a parsed line gives by itself; ``kind`` is null where the line's position decides on it."""
    id_text = F.when(~_odd_type("$.id"), _get("$.id", "string"))
    parent_text = F.when(~_odd_type("$.__parentId"), _get("$.__parentId", "string"))
    facts = {
        "id_text": id_text, "parent_text": parent_text,
        "has_id": F.coalesce(_type("$.id") != "VOID", F.lit(False)),
        "odd_type": _odd_type("$.id") | _odd_type("$.__parentId"),
        "odd_price": _odd_type("$.price") | _odd_type("$.compareAtPrice"),
    }
    if rule.idless_children:
        facts["is_publication"] = _get("$.publication.id", "string").isNotNull()
    return facts


def _judged(own: DataFrame, rule: ExportRule, others: list[str]) -> DataFrame:
    """Kind, number, named parent and own reason of each line, from the columns of ``_own_facts``."""
    declared = F.col("parent_text").isNotNull()
    df = own.withColumns({"id_kind": gid_kind(F.col("id_text")), "record_id": gid_number(F.col("id_text")),
                          "parent_kind": gid_kind(F.col("parent_text")), "parent_id": gid_number(F.col("parent_text"))})
    kind = F.when(F.col("has_id"), F.col("id_kind"))
    idless_ok = F.lit(False)
    if rule.idless_children:
        of_variant = ascii_lower(F.col("parent_kind")) == "productvariant"
        idless = (F.when(F.col("is_publication"), F.lit("Publication"))
                  .when(declared, F.when(F.coalesce(of_variant, F.lit(False)), F.lit("Price")).otherwise(F.lit("Unknown"))))
        kind = F.when(F.col("has_id"), F.col("id_kind")).otherwise(idless)
        idless_ok = F.coalesce(kind != "Unknown", F.lit(True))
    df = df.withColumn("kind", kind).withColumn("kind_lc", ascii_lower(F.col("kind")))
    bad_id = ((F.col("id_text").isNotNull() & F.col("record_id").isNull()) | (declared & F.col("parent_id").isNull()))
    bad_type = F.col("odd_type") | (F.coalesce(F.col("kind_lc") == "productvariant", F.lit(False)) & F.col("odd_price"))
    reason = (F.when(F.col("_bytes") > rule.limit, F.lit("too_long")).when(F.col("_v_ok").isNull(), F.lit("malformed"))
              .when(bad_id, F.lit("bad_id")).when(~F.col("has_id") & ~idless_ok, F.lit("missing_id"))
              .when(bad_type, F.lit("bad_type")))
    by_position = reason.isNull() & ~declared & (_parent_rule(rule, F.col("kind_lc")).isNotNull() | F.col("kind").isNull())
    return df.select("shop_id", *rule.extra_cols, "file", "line_no", "kind", "kind_lc", "record_id", "parent_kind",
                     ascii_lower(F.col("parent_kind")).alias("parent_kind_lc"), "parent_id", reason.alias("reason"),
                     F.coalesce(by_position, F.lit(False)).alias("by_position"), "id_kind", *others)


def line_facts(lines: DataFrame, rule: ExportRule, fields: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """What each line shows by itself, plus payload ``fields`` (column -> (JSON path, type))."""
    fields = fields or {}
    own = _parsed(lines, rule).select(
        "shop_id", *rule.extra_cols, "file", "line_no", "_bytes", F.when(F.expr(_ONCE) & F.col("_v").isNotNull(), F.lit(True)).alias("_v_ok"),
        *[c.alias(name) for name, c in _own_facts(rule).items()], *[_get(path, typ).alias(name) for name, (path, typ) in fields.items()])
    return _judged(own, rule, list(fields))


def nearest_earlier(df: DataFrame, part_cols: list[str], order_col: str,
                    candidates: dict[str, Column], block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Add ``near_<name>``: the value of the nearest earlier row (strictly before,
    by ``order_col`` within ``part_cols``) whose candidate column is not null.

    Each candidate column must be a struct whose first field is ``order_col``,
    so that ``max`` picks the latest candidate. The work is split into blocks
    of ``block_lines`` rows: an in-block running window plus a carry table of
    each block's last candidate, so no single file becomes a single task.
    """
    base = df.withColumn("_blk", F.floor((F.col(order_col) - 1) / block_lines))
    base = base.withColumns({f"_cand_{name}": c for name, c in candidates.items()})
    # Last candidate per block, then the last one among all earlier blocks.
    summary = base.groupBy(*part_cols, "_blk").agg(*[F.max(f"_cand_{n}").alias(f"_last_{n}") for n in candidates])
    earlier = Window.partitionBy(*part_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part_cols, "_blk", *[F.last(f"_last_{n}", ignorenulls=True).over(earlier).alias(f"_carry_{n}")
                                                 for n in candidates])
    inside = Window.partitionBy(*part_cols, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    base = base.withColumns({f"_in_{n}": F.last(f"_cand_{n}", ignorenulls=True).over(inside) for n in candidates})
    out = base.join(carry, on=[*part_cols, "_blk"], how="left")
    out = out.withColumns({f"near_{n}": F.coalesce(f"_in_{n}", f"_carry_{n}") for n in candidates})
    return out.drop("_blk", *[f"_{p}_{n}" for n in candidates for p in ("cand", "in", "carry")])


def _parent_rule(rule: ExportRule, kind_lc: Column) -> Column:
    """Where lines of a kind find their parent by position; null for kinds without a parent."""
    found = F.lit(rule.default_rule).cast("string")
    for kind, r in rule.child_rules.items():
        found = F.when(kind_lc == kind, F.lit(r)).otherwise(found)
    return F.when(~F.coalesce(kind_lc.isin(*rule.top_kinds), F.lit(False)), found)


def _placed(facts: DataFrame, rule: ExportRule, block_lines: int) -> DataFrame:
    """Lines without a named parent, with kind and parent by position. Only files with such lines are sorted."""
    file = ["shop_id", *rule.extra_cols, "file"]
    wanted = facts.where("by_position").select(*file).distinct()
    id_kind = ascii_lower(F.col("id_kind"))
    parent = F.struct(F.col("line_no").alias("o"), F.col("id_kind").alias("k"), F.col("record_id").alias("i"))
    candidates = {"p": F.when(id_kind == "product", parent), "pv": F.when(id_kind.isin("product", "productvariant"), parent),
                  "c": F.when(id_kind == "collection", parent)}
    near = nearest_earlier(facts.join(wanted, file, "left_semi"), file, "line_no", candidates, block_lines).where("by_position")

    near = near.withColumn("_of_variant", F.coalesce(ascii_lower(F.col("near_pv.k")) == "productvariant", F.lit(False)))
    kind = F.coalesce("kind", F.when(F.col("_of_variant"), F.lit("Price")).otherwise(F.lit("Unknown")))
    near = near.withColumn("kind", kind).withColumn("kind_lc", ascii_lower(F.col("kind")))
    how = _parent_rule(rule, F.col("kind_lc"))
    found = (F.when(how == "p", F.col("near_p")).when(how == "pv", F.col("near_pv")).when(how == "c", F.col("near_c"))
             .when((how == "v") & F.col("_of_variant"), F.col("near_pv")))
    near = near.withColumn("_found", found).withColumns({
        "parent_kind": F.col("_found.k"), "parent_kind_lc": ascii_lower(F.col("_found.k")), "parent_id": F.col("_found.i"),
        "reason": F.when(F.col("kind") == "Unknown", F.lit("missing_id"))})
    return near.select(*facts.columns)


def _possible(facts: DataFrame, kinds) -> DataFrame:
    """Lines that may be valid records of these kinds."""
    return facts.where(F.col("reason").isNull() & (F.col("kind_lc").isin(*kinds) | F.col("kind").isNull()))


class ExportRecords:
    """The records of one export's landed ``lines``. Facts and exceptions are computed once and shared.

    With ``keep_payload`` the payload is too; otherwise each call of ``of_kind`` reads the lines again.
    """

    def __init__(self, lines: DataFrame, rule: ExportRule, block_lines: int = DEFAULT_BLOCK_LINES, keep_payload: bool = False):
        self.lines, self.rule, self.block_lines, self.keep_payload = lines, rule, block_lines, keep_payload
        self.key = ["shop_id", *rule.extra_cols, "file", "line_no"]
        # Inventory levels may name an inventory item, so its number is kept beside that of its variant.
        self._item = ["item_id"] if rule.name == "inventory_export" else []

    @cached_property
    def _facts(self) -> DataFrame:
        facts = line_facts(self.lines, self.rule, {"item_gid": self.rule.payload["item_gid"]} if self._item else {})
        if self._item:
            facts = facts.withColumn("item_id", gid_number(F.col("item_gid"))).drop("item_gid")
        return stage(facts, f"{self.rule.name}-facts")

    @cached_property
    def resolved(self) -> DataFrame:
        """Every line with kind, record_id, parent and final ``reason`` (null for a valid line); no payload.

        Variants of the inventory export have the number of their inventory item too (``item_id``).
        """
        # Lines are placed once, since they are read as children and as parents.
        placed = stage(_placed(self._facts, self.rule, self.block_lines), f"{self.rule.name}-placed")
        facts = self._facts.where("not by_position").unionByName(placed)
        child = F.col("reason").isNull() & (F.col("parent_kind").isNotNull() | _parent_rule(self.rule, F.col("kind_lc")).isNotNull())
        facts = facts.withColumn("_child", child)
        shop = ["shop_id", *self.rule.extra_cols]
        as_key = [*shop, F.col("kind_lc").alias("parent_kind_lc"), F.col("record_id").alias("parent_id")]

        top = facts.where("reason is null and not _child")
        keys = top.select(*as_key)
        if self._item:
            keys = keys.unionByName(top.select(*shop, F.lit("inventoryitem").alias("parent_kind_lc"), F.col("item_id").alias("parent_id")))
        keys = keys.where("parent_id is not null")
        middle = _MIDDLE_KINDS.get(self.rule.name)
        if middle:
            between = facts.where(F.col("_child") & F.col("kind_lc").isin(*middle))
            keys = keys.unionByName(between.join(keys, [*shop, "parent_kind_lc", "parent_id"], "left_semi").select(*as_key))
        known = keys.distinct().withColumn("_known", F.lit(True))
        out = facts.join(known, [*shop, "parent_kind_lc", "parent_id"], "left")
        reason = F.when(F.col("_child") & F.col("_known").isNull(), F.lit("orphan")).otherwise(F.col("reason"))
        return stage(out.withColumn("reason", reason).select(
            *self.key, "kind", "kind_lc", "record_id", "parent_kind", "parent_kind_lc", "parent_id", "reason", "by_position", *self._item),
            f"{self.rule.name}-resolved")

    @cached_property
    def _exceptions(self) -> DataFrame:
        """Lines that the record scan can't judge alone, with the verdict on them; later copies of an id are dropped."""
        same_id = ["shop_id", *self.rule.extra_cols, "kind_lc", "record_id"]
        valid_ids = self.resolved.where("reason is null and record_id is not null")
        if self.rule.name == "collection_export":  # a product is listed once for each of its collections
            valid_ids = valid_ids.where("kind_lc != 'product'")
        place = F.struct("file", "line_no")
        repeated = valid_ids.groupBy(*same_id).agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
        marked = self.resolved.join(repeated.drop("_n"), same_id, "left").withColumn(
            "dropped", F.col("reason").isNotNull() | F.coalesce(place != F.col("_first"), F.lit(False)))
        odd = marked.where("by_position or reason = 'orphan' or (reason is null and dropped)")
        return stage(odd.select(*self.key, *[F.col(c).alias(f"_x_{c}") for c in ("kind", "kind_lc", "parent_kind_lc", "parent_id", "dropped")]),
                     f"{self.rule.name}-exceptions")

    def validate(self) -> None:
        """Compute now what all reads of the records share."""
        self._exceptions

    @cached_property
    def _with_payload(self) -> DataFrame:
        """Facts and payload of the lines; if they are kept, only of those that may be records."""
        facts = line_facts(self.lines, self.rule, self.rule.payload)
        return stage(_possible(facts, self.rule.used_kinds), f"{self.rule.name}-payload") if self.keep_payload else facts

    def of_kind(self, *kinds: str) -> DataFrame:
        """Valid first records of these kinds (lower case) with their payload columns.

        Only selected fields are read from the lines, and only lines that may be of the kind take part in the join.
        """
        joined = _possible(self._with_payload, kinds).join(self._exceptions, self.key, "left")
        for c in ("kind", "kind_lc", "parent_kind_lc", "parent_id"):
            joined = joined.withColumn(c, F.when(F.col("_x_dropped").isNull(), F.col(c)).otherwise(F.col(f"_x_{c}")))
        kept = joined.where(~F.coalesce("_x_dropped", F.lit(False)) & F.col("kind_lc").isin(*kinds))
        return kept.select(*self.key, "kind", "kind_lc", "record_id", "parent_kind_lc", "parent_id", *self.rule.payload)

    def keys_of_kind(self, *kinds: str) -> DataFrame:
        """The rows of ``of_kind`` without payload, but with ``item_id`` in the inventory export.

        They come from the validated lines, so the JSON is not read again.
        """
        valid = self.resolved.where(F.col("reason").isNull() & F.col("kind_lc").isin(*kinds))
        kept = valid.join(self._exceptions.where("_x_dropped").select(*self.key), self.key, "left_anti")
        return kept.select(*self.key, "kind", "kind_lc", "record_id", "parent_kind_lc", "parent_id", *self._item)


def export_records(spark: SparkSession, data_dir: str, export: str, block_lines: int = DEFAULT_BLOCK_LINES, keep_payload: bool = False) -> ExportRecords:
    """The records of one export table of ``data_dir``."""
    return ExportRecords(read_table(spark, data_dir, export), EXPORT_RULES[export], block_lines, keep_payload)


def first_wins(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep the earliest row (by file, then line number) per key, for small rows that may repeat."""
    others = [c for c in df.columns if c not in key_cols]
    packed = df.groupBy(*key_cols).agg(
        F.min_by(F.struct(*others), F.struct("file", "line_no")).alias("_w"))
    return packed.select(*key_cols, "_w.*")
