import random

from pyspark.sql import functions as F

from feedforge.llm.line_dedup import drop_repeated_lines


def line(n, seed):
    return " ".join(f"s{seed}w{i}" for i in range(n))


def kept_by_brute_force(texts, min_words):
    """Delete every line inside a later copy of a run of enough words, trying all pairs of runs."""
    seqs = [[(i, t) for i, t in enumerate((text or "").split("\n")) if t.strip(" .")] for text in texts]
    drop = [set() for _ in texts]
    for b, later in enumerate(seqs):
        for a, earlier in enumerate(seqs[:b + 1]):
            for i in range(len(earlier)):
                for j in range(len(later)):
                    if a == b and i >= j:
                        continue
                    n = 0
                    while i + n < len(earlier) and j + n < len(later) and earlier[i + n][1] == later[j + n][1]:
                        n += 1
                    if sum(len(t.split()) for _, t in later[j:j + n]) >= min_words:
                        drop[b] |= {at for at, _ in later[j:j + n]}
    return [None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in d) for t, d in zip(texts, drop)]


def test_equals_brute_force(documents):
    rng = random.Random(4)
    pool = [line(rng.choice((2, 5, 9, 25)), i) for i in range(12)]
    texts = ["\n".join(rng.choices([*pool, "", "...", line(7, rng.random())], k=rng.randrange(1, 14))) for _ in range(60)]
    texts += [None, "", "\n\n", line(60, 99), line(60, 99), f"x\n{line(60, 99)}\ny"]
    out = {r.doc_id: r for r in drop_repeated_lines(documents(texts), min_words=20).collect()}
    assert [out[i].text for i in range(len(texts))] == kept_by_brute_force(texts, 20)
    assert out[len(texts) - 1].n_removed == 1 and out[len(texts) - 1].n_lines == 3


def test_repeated_rows_are_one_document(documents):
    text = f"{line(30, 1)}\n{line(30, 2)}"
    docs = documents([text]).union(documents([text])).union(documents([text], first=5)).withColumn("n_removed", F.lit("old"))
    assert sorted((r.doc_id, r.n_removed) for r in drop_repeated_lines(docs).collect()) == [(0, 0), (0, 0), (5, 2)]
    assert drop_repeated_lines(documents([])).count() == 0
