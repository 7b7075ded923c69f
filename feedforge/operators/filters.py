"""Product, metafield, price and translation filters of a feed request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions.text import ascii_lower


def published_predicate(published_at: Column, status: str) -> Column | None:
    """``published`` keeps a non-null publish time, ``unpublished`` a null one, ``any`` keeps all."""
    s = (status or "published").lower()
    if s == "any":
        return None
    if s == "unpublished":
        return published_at.isNull()
    if s == "published":
        return published_at.isNotNull()
    raise ValueError(f"unknown published status: {status!r}")


def created_between(created_at: Column, start: str | None, end: str | None) -> Column | None:
    """Creation time (as a UTC instant) within inclusive bounds; unparsable times never match."""
    ts = created_at.try_cast("timestamp")
    cond = None
    if start is not None:
        cond = ts >= F.lit(start).cast("timestamp")
    if end is not None:
        c = ts <= F.lit(end).cast("timestamp")
        cond = c if cond is None else cond & c
    if cond is not None:
        cond = ts.isNotNull() & cond
    return cond


def filter_products(cat, products: DataFrame, spec) -> DataFrame:
    """Apply every set product filter of ``spec``, ANDed.

    List filters (ids, handle) test membership; title, vendor and product type
    test exact equality; the product status is compared ignoring case. A null
    field never matches a set filter. ``collection_id`` keeps members of that
    collection (a semi join, so repeated memberships add no rows).
    """
    conds = []
    pub = published_predicate(F.col("published_at"), spec.published_status)
    if pub is not None:
        conds.append(pub)
    if spec.ids is not None:
        conds.append(F.col("product_id").isin(*[int(x) for x in spec.ids]))
    if spec.handle is not None:
        conds.append(F.col("handle").isin(*spec.handle))
    if spec.status is not None:
        conds.append(ascii_lower(F.col("status")) == ascii_lower(F.lit(spec.status)))
    for name in ("title", "vendor", "product_type"):
        value = getattr(spec, name)
        if value is not None:
            conds.append(F.col(name) == F.lit(value))
    created = created_between(F.col("created_at"), spec.created_at_min, spec.created_at_max)
    if created is not None:
        conds.append(created)
    out = products
    for c in conds:
        out = out.filter(F.coalesce(c, F.lit(False)))
    if spec.collection_id is not None:
        members = cat.memberships.filter(F.col("collection_id") == F.lit(int(spec.collection_id)))
        out = out.join(members.select("shop_id", "product_id"), ["shop_id", "product_id"], "left_semi")
    return out
