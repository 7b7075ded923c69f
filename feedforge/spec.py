"""The feed option set, as one frozen value."""

from __future__ import annotations

from dataclasses import dataclass, field

MODULES = ("products", "inventory_item", "meta", "translations", "collections")
MODIFIERS = ("inventory_level", "collections_meta")
# Spine rank: the first requested module in this order supplies the rows.
SPINE_ORDER = ("inventory_item", "products", "meta", "translations", "collections")
FILTER_NAMES = ("published_status", "ids", "handle", "status", "title", "vendor", "product_type",
                "collection_id", "created_at_min", "created_at_max", "presentment_currencies",
                "since_id", "limit")


@dataclass(frozen=True)
class Dialect:
    """Delimited-text dialect of a rendered feed."""

    delimiter: str = ","
    enclosure: str = '"'
    escape: str = '"'
    replace: tuple = ()          # characters removed from every cell


@dataclass(frozen=True)
class FeedSpec:
    """What a feed request asks for.

    ``data_types`` lists modules in request order; ``inventory_level`` and
    ``collections_meta`` always bring their parent module along.
    """

    data_types: tuple = ("products",)
    published_status: str = "published"          # published, unpublished or any
    ids: tuple | None = None
    handle: tuple | None = None
    status: str | None = None
    title: str | None = None
    vendor: str | None = None
    product_type: str | None = None
    collection_id: int | None = None
    created_at_min: str | None = None
    created_at_max: str | None = None
    presentment_currencies: tuple | None = None
    meta_namespace: str | None = None
    metafields_split_columns: bool = False
    variant_names_split_columns: bool = False
    inventory_level_explode: bool = False
    include_presentment_prices: bool = True
    compare_price_override: bool = True
    use_gmc_transition_id: bool = False
    use_metafield_namespaces: bool = False
    translations_locale: str = ""
    tax_rates: str = ""
    extra_parent_fields: tuple = ()
    extra_variant_fields: tuple = ()
    dialect: Dialect = field(default_factory=Dialect)
    output_compressed: bool = False

    def modules(self) -> list[str]:
        """Requested modules in request order, parents implied, repeats dropped."""
        out: list[str] = []
        for name in self.data_types:
            if name == "inventory_level" and "inventory_item" not in out:
                out.append("inventory_item")
            if name == "collections_meta" and "collections" not in out:
                out.append("collections")
            if name not in out:
                out.append(name)
        return out or ["products"]

    def spine(self) -> str:
        mods = self.modules()
        for name in SPINE_ORDER:
            if name in mods:
                return name
        return "products"
