"""Global-id expressions.

Export ids look like ``gid://store/<Type>/<digits>``, sometimes with a
``?query`` suffix. These helpers split such text into its type and number
with built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A global id once any "?..." suffix is dropped: scheme, store, type, digits.
GID_PATTERN = r"^gid://store/([A-Za-z0-9_]+)/([0-9]+)$"


def gid_base(text: Column) -> Column:
    """The id text without a ``?query`` suffix."""
    return F.substring_index(text, "?", 1)


def gid_kind(text: Column) -> Column:
    """The ``<Type>`` of a well-formed global id, else null."""
    base = gid_base(text)
    return F.when(base.rlike(GID_PATTERN), F.regexp_extract(base, GID_PATTERN, 1))


def gid_number(text: Column) -> Column:
    """The id number of a well-formed global id that fits a signed 64-bit integer, else null."""
    base = gid_base(text)
    digits = F.when(base.rlike(GID_PATTERN), F.regexp_extract(base, GID_PATTERN, 2))
    return digits.try_cast("bigint")


def last_segment(text: Column) -> Column:
    """Text after the last ``/`` (the whole text when there is none)."""
    return F.substring_index(text, "/", -1)
