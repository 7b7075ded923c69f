"""Text counts as a JSON object only as a whole, and jobs act on rejected lines as told. All rows are made up for the tests."""

import datetime
import os

import pytest

from feedforge.functions.jsonfmt import json_object
from tests.conftest import LINE_SCHEMA, lines

NOW = datetime.datetime(2026, 1, 1)
TEXTS = {'{"price":"5"}': True, ' {"price":"5"}\n': True, '{"price":"5"} junk': False, '{"price":"5"}{}': False, '{"price":"5"},{}': False,
         '["price"]': False, "": False, "5": False, None: False}


def test_whole_objects_only(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    assert {r.text: r.ok for r in df.select("text", json_object(df.text).isNotNull().alias("ok")).collect()} == TEXTS


EMPTY_EXPORTS = {name: (LINE_SCHEMA, []) for name in ("inventory_export", "metafield_export", "collection_export", "translation_export", "category_export")}
