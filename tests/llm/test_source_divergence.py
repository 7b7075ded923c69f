"""Divergences against a plain version in whole numbers without bounds."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from feedforge.llm.source_divergence import block_divergences, shares, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def price(n, total):
    return 1 + 10**9 * (n + 2) // total


def plain_divergence(p, q):
    return (p - q) ** 2 // (p + q)


def expected(rows, least, top):
    docs = [("".join(c.lower() if c.isascii() else c for c in text or ""), lang or "", source or "") for _, text, lang, source in rows]
    out = set()
    for lang in {d[1] for d in docs}:
        held, counts = Counter(), {}
        for text, of, source in docs:
            if of == lang:
                words = TERM.findall(text)
                held.update(set(words))
                counts.setdefault(source, Counter()).update(words)
        kept = [w for w in held if held[w] >= least]
        total = lambda c: sum(c[w] for w in kept) + 2 * len(kept)
        every = sum(counts.values(), Counter())
        for source, own in counts.items():
            pairs = [(-sum(plain_divergence(price(own[w], total(own)), price(c[w], total(c))) for w in kept), other.encode(), other)
                     for other, c in counts.items() if other != source]
            terms = [(-plain_divergence(p, q), w.encode(), w) for w in kept
                     if own[w] and (p := price(own[w], total(own))) > (q := price(every[w], total(every)))]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("sources, words", [(3, 60), (75, 40), (2, 2500)])
def test_equals_the_plain_version(spark, sources, words):
    rng = random.Random(sources)
    rows = []
    for i in range(400):
        source = rng.randrange(sources)
        of_source = [f"{chr(97 + w % 26)}{chr(0x3B1 + w // 26)}" for w in range(source % 7, words, 1 + source % 5)]
        rows.append((i, " ".join(rng.choices(of_source, k=rng.choice([0, 1, 30, 90]))) + ", The END. 7x", "en", f"s{source}"))
    rows += [(0, None, None, None), (0, "", "fr", "a"), (1, "le chat", "fr", None), (1, "le chat", "fr", None), (2, "word", "fr", "é"), (3, "1 2", "en", "no words")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, source string, value int").repartition(4)
    got = source_divergence(docs, least_documents=2, top=4).collect()
    assert {tuple(r) for r in got} == expected(rows, 2, 4) and len(got) == len(expected(rows, 2, 4))


def test_blocks_with_empty_quadrants():
    rng = np.random.default_rng(2)
    for n, width, density in ((1, 5, 0.5), (5, 33, 0.05), (40, 100, 0.3), (3, 0, 0)):
        matrix = np.where(rng.random((n, width)) < density, rng.integers(1, 50, (n, width)), 0)
        totals = matrix.sum(1) + 2 * max(width, 1)
        p = shares(matrix, totals[:, None])
        plain = np.array([[(((p[i] - p[j]) ** 2) // (p[i] + p[j])).sum() if i < j else 0 for j in range(n)] for i in range(n)])
        assert (block_divergences(matrix, totals) == plain).all()


def test_shares_of_huge_counts():
    n, total = 8 * 10**14, 9 * 10**14
    assert shares(np.array([n]), np.array([total]))[0] == price(n, total)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert source_divergence(empty).count() == 0
