"""Joins to a table with one row per key, when some keys hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is heavy if it has more than one in so many of all rows; so there are never more heavy keys than this.
HEAVY_SHARE = 10_000


def join_per_key(rows: DataFrame, table: DataFrame, key: str, n_rows: str, heavy_share: int = HEAVY_SHARE) -> DataFrame:
    """Left join ``rows`` to ``table``, which has one row per ``key`` and the number of its rows as ``n_rows``.

    Heavy keys are broadcast, so their rows stay where they are; the rest is shuffled, where each key has a small share of
    the rows. Null keys match nothing.
    """
    total = table.agg(F.sum(n_rows)).first()[0] or 0
    is_heavy = F.col(n_rows) * heavy_share > total
    columns = [c for c in table.columns if c not in (key, n_rows)]
    heavy = table.where(is_heavy).select(key, F.struct(*columns).alias("_heavy"))
    light = table.where(~is_heavy).select(F.col(key).alias("_light_key"), F.struct(*columns).alias("_light"))
    marked = rows.join(F.broadcast(heavy), key, "left")
    wanted = F.when(F.col("_heavy").isNull(), F.col(key))
    joined = marked.withColumn("_wanted", wanted)
    found = joined.where("_wanted is not null").join(light, F.col("_wanted") == F.col("_light_key"), "left").drop("_light_key")
    rest = joined.where("_wanted is null").withColumn("_light", F.lit(None).cast(light.schema["_light"].dataType))
    both = found.unionByName(rest)
    return both.select(*rows.columns, *[F.coalesce(F.col("_heavy")[c], F.col("_light")[c]).alias(c) for c in columns])
