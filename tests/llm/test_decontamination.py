import hashlib
import re

from feedforge.llm.decontamination import contamination, phrases_nearby

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {i: i + 32 for i in range(65, 91)}
ITEM = "The quick brown fox jumps over the lazy dog while Éva counts 12 sheep."
ITEMS = [(1, ITEM), (2, "short item"), (10, "a b a b a b a b a b a b"), (3, None), (4, "..."), (None, "one two three")]
TEXTS = [
    f"Before it. {ITEM} After it.", ITEM.upper(), "the quick brown fox jumps over the lazy dog while", "the quick brown fox jumps over the lazy cat while",
    "a short   item, twice: SHORT-ITEM", "a b " * 30, "", None, "!!!", "one two three", f"{ITEM} {ITEM}", "quick the fox brown",
]


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def by_brute_force(text):
    own, hit, items = words(text), set(), set()
    for item_id, item in ITEMS:
        phrase = words(item)
        n = min(10, len(phrase))
        windows = {tuple(phrase[i:i + n]) for i in range(len(phrase) - n + 1)} if n else set()
        for i in range(len(own) - n + 1 if n else 0):
            if tuple(own[i:i + n]) in windows:
                hit.update(range(i, i + n))
                items |= {str(item_id)} if item_id is not None else set()
    return len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)


def test_equals_brute_force(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(TEXTS).union(documents(TEXTS[:1]))  # with a repeated row
    rows = contamination(docs, items).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert tuple(r)[1:] == by_brute_force(TEXTS[r.doc_id]), TEXTS[r.doc_id]


def test_nothing_to_find(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert contamination(documents([]), items).count() == 0
    assert not contamination(documents(TEXTS), items.limit(0)).where("contaminated or n_hit > 0").count()


def test_proximity(spark, documents):
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    texts = ["blue then red then green", "red " + "x " * 50 + "green blue", "red green", "green blue " + "x " * 9 + "red"]
    assert sorted(r.doc_id for r in phrases_nearby(documents(texts), items, within=12).collect()) == [0, 3]
