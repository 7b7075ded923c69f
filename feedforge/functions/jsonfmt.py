"""JSON rendering helpers built on ``to_json``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}


def json_keep_nulls(c: Column) -> Column:
    """``to_json`` that writes null fields instead of dropping them."""
    return F.to_json(c, KEEP_NULLS)


def money2(amount: Column) -> Column:
    """A money amount as text with exactly two decimals, rounded half up."""
    # Rounding half up depends on the third decimal alone, so the rest of a plain number is cut off unrounded.
    exact = F.regexp_replace(amount, r"^(\s*[-+]?\d*\.\d{3})\d+\s*$", "$1").try_cast("decimal(38,18)")
    return F.round(exact, 2).cast("decimal(38,2)").cast("string")


def json_object(text: Column) -> Column:
    """``text`` as a variant if the whole of it is one JSON object, else null.

    A JSON parser stops at the end of the first value, so the text is parsed as the only element of an array:
    anything behind the object then breaks the array or adds an element.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = text.rlike(r"(?s)^\s*\{.*\}\s*$") & F.variant_get(parsed, "$[1]", "variant").isNull()
    return F.when(alone, F.variant_get(parsed, "$[0]", "variant"))
