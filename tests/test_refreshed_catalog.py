"""Prior prices, localized feeds and the refreshed catalog against values worked out by hand. All rows are made up for the tests."""

import datetime
import json
import os

from feedforge.operators.feed import DEFAULT_COLUMNS
from feedforge.plans import feeds
from tests.conftest import LINE_SCHEMA, SHOP_SCHEMA, lines

G = "gid://store/"
PRICES = "update_id long, shop_id long, variant_id long, batch_id long, changed_at timestamp, received_at timestamp, payload string"
PAGES = "page_id long, shop_id long, fetched_at timestamp, body string"


def day(n, hour=0):
    return datetime.datetime(2026, 1, 1, hour) + datetime.timedelta(days=n)


def test_localized_feed(spark, landed, tmp_path):
    published = '"publishedAt":"2026-01-01T00:00:00Z"'
    export = [f'{{"id":"{G}Product/1","title":"Cup","productType":"Mugs",{published}}}', f'{{"id":"{G}ProductVariant/10","price":"1"}}',
              f'{{"id":"{G}ProductVariant/11","price":"2"}}', f'{{"id":"{G}Product/2","title":"Hat",{published}}}', f'{{"id":"{G}Product/3","title":"Pen"}}']
    entry = lambda locale, key, value: {"locale": locale, "key": key, "value": value}
    texts = {1: [entry("de", "title", "Becher"), entry("de", "title", "Tasse"), entry("fr", "title", "Tasse"), entry("fr", "title", None), entry("nl", "product_type", ""),
                 entry(None, "title", "x"), entry("es", "handle", "taza"), entry("DE", "Title", "x")],
             2: [entry("de", "body_html", "<b>Hut</b>")], 3: [entry("de", "title", "Stift")]}
    translations = [json.dumps({"id": f"{G}Product/{p}", "translations": t}) for p, t in texts.items()]
    d = landed({"product_export": (LINE_SCHEMA, lines(1, "p", export)), "translation_export": (LINE_SCHEMA, lines(1, "t", translations)), "shops": (SHOP_SCHEMA, [])})
    feed = feeds.write_localized_feed(spark, d, str(tmp_path / "out"), "run")
    assert feed.columns == ["shop_id", "locale", *DEFAULT_COLUMNS]
    cells = {(r.locale, r.item_group_id, r.id): (r.parent_title, r.description, r.product_type) for r in feed.collect()}
    assert cells == {("de", "1", "10"): ("Tasse", "", "Mugs"), ("de", "1", "11"): ("Tasse", "", "Mugs"), ("nl", "1", "10"): ("Cup", "", ""),
                     ("nl", "1", "11"): ("Cup", "", ""), ("de", "2", ""): ("Hat", "<b>Hut</b>", "")}
    assert [r.value[:9] for r in spark.read.text(str(tmp_path / "out/shop_id=1/locale=de")).collect()] == ['"id","ite', '"10","1",', '"11","1",', ',"2","Hat']
