import random
import re

import numpy as np
import pyarrow as pa

from feedforge.llm import ngram_join
from feedforge.llm.ngram_join import connected, fewest_agreeing, similarity_classes
from feedforge.llm.text_hashes import shingle_hashes, word_hashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles(text):
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def corpus():
    """Made-up documents: copies with ever more words exchanged, short ones, and odd ones."""
    rng, texts = random.Random(3), []
    for _ in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(60, 400))]
        for changes in (0, 0, 1, 2, 4, 30):
            copy = list(words)
            for i in rng.sample(range(len(copy)), changes):
                copy[i] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    return [*texts, "", None, "!?", "one two", "One, two!", "one two three", "a b c d e f"]


def similar(x, y):
    return bool(x and y) and len(x & y) >= 0.8 * len(x | y)


def brute_force_links(texts):
    """For each text, how many texts with other words are similar to it."""
    words = [tuple(WORD.findall((t or "").lower())) for t in texts]
    sets = {w: shingles(t) for w, t in zip(words, texts)}
    return [sum(other != own and similar(sets[own], sets[other]) for other in sets) for own in words]


def test_large_groups_are_counted_in_parts(documents, monkeypatch):
    """Made-up variants of one text, not all similar to each other, in parts of a few texts."""
    monkeypatch.setattr(ngram_join, "PART_TEXTS", 7)
    rng = random.Random(11)
    base, texts = [f"w{i}" for i in range(200)], []
    for _ in range(60):
        copy = list(base)
        for i in rng.sample(range(len(copy)), rng.randrange(1, 9)):
            copy[i] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    rows = {r.doc_id: r for r in similarity_classes(documents(texts)).collect()}
    assert [rows[i].n_links for i in range(60)] == brute_force_links(texts)


def test_pairs_across_groups(documents):
    """Five similar texts in three groups: each two groups are found to be near."""
    texts = [" ".join(f"w{i}" for i in range(100)) + f" end{k}" for k in range(5)]
    signed = ngram_join._signed(documents(texts)).dropDuplicates(["text_key"])
    keys = sorted(bytes(r.text_key) for r in signed.collect())
    groups = documents([""]).sparkSession.createDataFrame([(keys[i], keys[i // 2 * 2]) for i in range(4)], "node binary, group binary")
    found = {frozenset((keys.index(r.a) // 2, keys.index(r.b) // 2)) for r in ngram_join._across_groups(signed, groups, 0.8, 1e-4).collect()}
    assert found == {frozenset((0, 1)), frozenset((0, 2)), frozenset((1, 2))}


def test_classes_equal_brute_force(documents):
    texts = corpus()
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if similar(sets[i], sets[j]):
                group = [group[j] if g == group[i] else g for g in group] if group[j] < group[i] else [group[i] if g == group[j] else g for g in group]
    rows = {r.doc_id: r for r in similarity_classes(documents(texts)).collect()}
    assert [rows[i].class_id for i in range(len(texts))] == group
    assert rows[0].n_copies == 2 and [rows[i].n_links for i in range(len(texts))] == brute_force_links(texts)
    assert similarity_classes(documents([])).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = spark.createDataFrame([(None, text), (7, text), (7, text), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or -1, r.class_id or -1, r.n_copies) for r in similarity_classes(rows).collect()) == [
        (-1, -1, 1), (-1, 7, 3), (7, 7, 3), (7, 7, 3)]


def test_chains_are_connected(spark):
    nodes = [i.to_bytes(4, "big") for i in range(40)]
    links = spark.createDataFrame(list(zip(nodes[:-1], nodes[1:])), "a binary, b binary")
    assert {bytes(r.group) for r in connected(links).collect()} == {nodes[0]}


def test_shingles_match_a_plain_count():
    texts = [*corpus(), "é ü 你好 x y z"]
    for first, words in word_hashes(pa.array(texts)):
        found = shingle_hashes(words)
        for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
            assert len(np.unique(found.hashes[a:b])) == len(shingles(texts[first + i]))


def test_pruning_bound_grows_with_the_values_compared():
    least = [fewest_agreeing(0.8, 1e-4, n) for n in (16, 64, 128)]
    assert least == sorted(least) and 0 < least[0] < 16 and least[2] < 0.8 * 128
