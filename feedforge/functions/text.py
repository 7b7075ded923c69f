"""Text rules of the feed: ASCII-only case folding, column-name sanitising,
plain number rendering and the delimited-cell encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Characters kept in a dynamic column name: 0-9, comma, a-z, A-Z, $, _ and
# the code points U+0080 to U+FFFF. Everything else is deleted.
NAME_DELETE_PATTERN = "[^0-9,a-zA-Z$_\\u0080-\\uFFFF]"


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only; other letters keep their case."""
    return F.translate(c, _UPPER, _LOWER)


def ascii_upper(c: Column) -> Column:
    return F.translate(c, _LOWER, _UPPER)


def sanitize_name(c: Column) -> Column:
    """Delete every character outside the allowed column-name set.

    Code points above U+FFFF are removed as well: Java regexes match them as
    single code points, which fall outside the kept range.
    """
    return F.regexp_replace(c, NAME_DELETE_PATTERN, "")


def blank(c: Column) -> Column:
    """Render null as the empty string."""
    return F.coalesce(c.cast("string"), F.lit(""))


def bool_text(c: Column) -> Column:
    """``true`` / ``false`` text for a boolean; null as ``false``."""
    return F.when(F.coalesce(c, F.lit(False)), F.lit("true")).otherwise(F.lit("false"))


def plain_number(c: Column) -> Column:
    """Render a double without exponent and without loss: 2 -> ``2.0``, 1e7 -> ``10000000.0``, 1e-13 -> ``0.0000000000001``."""
    s = c.cast("string")
    parts = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign, power = F.regexp_extract(s, parts, 1), F.regexp_extract(s, parts, 4).try_cast("int")
    digits = F.concat(F.regexp_extract(s, parts, 2), F.regexp_replace(F.regexp_extract(s, parts, 3), "0+$", ""))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole, rest = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, "0"), F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    return F.when(s.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(s)


def is_blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))
