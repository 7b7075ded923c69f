"""Fingerprints and components against plain versions that look at every pair."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from feedforge.llm.simhash import allotted, fingerprint, grouped_bits, near_links, simhash_components


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return label


TEXTS = ["", None, " \t\n", "one", "One", "a b c", "a b c d", "A b  c\td e", "x " * 500, "äÖ 你好 w x   y z", "same same same same same"]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint(text):
    assert fingerprint(text) == plain_fingerprint(text)


def test_near_links_connect_a_bucket():
    rng = random.Random(3)
    prints = [rng.getrandbits(64)]
    for _ in range(300):
        near = rng.choice(prints)
        for b in rng.sample(range(64), rng.choice([1, 3, 4, 5, 9])):
            near ^= 1 << b
        prints.append(near)
    prints = list(dict.fromkeys(prints))
    a, b = near_links(np.array(prints, np.uint64).view(np.int64), np.ones(len(prints), bool))
    at = {p: i for i, p in enumerate(prints)}
    label = list(range(len(prints)))
    for x, y in zip(a.view(np.uint64).tolist(), b.view(np.uint64).tolist()):
        old, new = label[at[x]], label[at[y]]
        label = [new if z == old else z for z in label]
    expected = components(prints, 4)
    assert len(set(zip(label, expected))) == len(set(label)) == len(set(expected))
    assert len(a) < len(prints)


def test_thresholds_leave_no_near_pair_out():
    n, ones = 1000, np.full((64, 64), 250.0) + np.diag(np.full(64, 250.0))
    groups = grouped_bits(n, ones, 3)
    assert sorted(b for g in groups for b in g) == list(range(64))
    _, thresholds = allotted(n, ones, groups)
    assert sum(t + 1 for t in thresholds) == 5


@pytest.mark.parametrize("bucket_part", [1 << 16, 7])
def test_components_equal_all_pairs(spark, bucket_part):
    rng = random.Random(5)
    texts = list(TEXTS)
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([5, 40, 200]))]
        for _ in range(rng.choice([1, 3, 20])):
            base[rng.randrange(len(base))] = f"w{rng.randrange(500)}"
            texts.append(" ".join(base))
    texts += texts[20:30] + ["hot copy"] * 50
    rows = [(1000 - i, t, 1) for i, t in enumerate(texts)] + [(None, texts[30], 1), (None, "alone " * 9, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int").repartition(3)
    got = simhash_components(docs, bucket_part=bucket_part).collect()
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    label = components(prints, 4)
    first = {}
    for (i, *_), lab in zip(rows, label):
        if i is not None:
            first[lab] = min(i, first.get(lab, i))
    expected = sorted(((i or 0, f"{p:016x}", first.get(lab) or 0) for (i, *_), p, lab in zip(rows, prints, label)))
    assert sorted((r.doc_id or 0, r.fingerprint, r.component_id or 0) for r in got) == expected
    assert len(set(label)) < len(set(prints)) - 10  # chains of different fingerprints, not only copies


def test_no_documents(spark):
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
