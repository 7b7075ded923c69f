import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from feedforge.llm.kneser_ney import (BOTH, NGRAMS, ORDER, STEPS_PER_BIT, SYMBOLS, _costs, _shard, count_labelled, fit, judge,
                                      train, with_costs)

WORDS = "the of and to in is that it was for on are with as his they at be this from have or by one had not but what all were".split()


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n)) + "."


def costs_per_byte(docs, models):
    """The mean cost per byte of each text by the model of all trusted ones."""
    finish = lambda rows, sizes, bits: pa.table([rows.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])
    return {r.doc_id: r.bits for r in with_costs(docs, models, BOTH, finish, "doc_id long, bits double").collect()}


def test_probabilities_sum_to_one(spark, documents):
    docs = documents(["to be or not to be, that is the question", None, ""]).selectExpr("text", "1 as half", "true as trusted", "false as toxic")
    counts = count_labelled(docs)
    seen = counts.where(f"kind = {NGRAMS[1]}").toPandas()
    assert seen["n"].sum() == len("to be or not to be, that is the question")
    models = train(counts)
    shards = {key: rows for key, rows in models.counts.toPandas().groupby("shard")}
    for gram in seen["key"]:
        following = gram // SYMBOLS * SYMBOLS + np.arange(SYMBOLS)
        rows = shards[int(_shard(gram))]
        costs = _costs(pa.Table.from_pandas(rows), BOTH, models.pairs[BOTH], models.discounts[BOTH])(following)
        assert abs(np.exp2(-costs.astype(float) / STEPS_PER_BIT).sum() - 1) < 0.06  # costs are rounded to a sixteenth of a bit


def test_same_costs_as_one_table(spark, documents):
    """Shards and parts give what the formula gives when all counts are in one dictionary."""
    rng = random.Random(3)
    trusted = [prose(rng, 40) + " Größe 12 ΑΒΓ" for _ in range(30)]
    models = train(count_labelled(documents(trusted).selectExpr("text", "cast(doc_id % 2 as int) as half", "true as trusted", "false as toxic")))
    padded = [b" " * (ORDER - 1) + text.encode() for text in trusted]
    counts = {ORDER: Counter(t[i:i + ORDER] for t in padded for i in range(len(t) - ORDER + 1))}
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def discounts(order):
        n1, n2, n3, n4 = (sum(n == i for n in counts[order].values()) for i in (1, 2, 3, 4))
        if not n1 * n2 * n3 * n4:
            return [0, 0.5, 0.75, 0.9]
        y = n1 / (n1 + 2 * n2)
        return [0] + [min(max(i - (i + 1) * y * more / n, 0), i) for i, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]

    off = {order: discounts(order) for order in counts}

    def probability(gram):
        if not gram:
            return 1 / SYMBOLS
        same = [n for other, n in counts[len(gram)].items() if other[:-1] == gram[:-1]]
        lower, d, n = probability(gram[1:]), off[len(gram)], counts[len(gram)][gram]
        return (n - d[min(n, 3)] + sum(d[min(m, 3)] for m in same) * lower) / sum(same) if same else lower

    texts = [trusted[0], "that had been ΑΓΒ", "Ωmega 99", ""]
    costs = costs_per_byte(documents(texts), models)
    for i, text in enumerate(texts):
        padded = b" " * (ORDER - 1) + text.encode()
        bits = [-math.log2(max(probability(padded[j:j + ORDER]), 1e-9)) for j in range(len(padded) - ORDER + 1)]
        assert abs(costs[i] - sum(min(b, 255 / 16) for b in bits) / max(1, len(bits))) < 1 / 32


def test_scrambled_letters_beyond_ascii(spark, documents):
    """Letters of every script count for themselves, so words in another order of letters are strange."""
    rng = random.Random(4)
    words = "και την του της που στο για ότι δεν από θα με είναι μια στην αλλά όπως".split()
    good = [" ".join(rng.choices(words, k=80)) for _ in range(60)]
    scrambled = ["".join(rng.sample(word, len(word))) for word in good[0].split()]
    models = train(count_labelled(documents(good).selectExpr("text", "0 as half", "true as trusted", "false as toxic")))
    costs = costs_per_byte(documents([" ".join(rng.choices(words, k=80)), " ".join(scrambled)]), models)
    assert costs[1] > 1.5 * costs[0]


def test_held_out_documents(spark, documents):
    """Trusted prose trains the model; unseen prose stays and made-up junk goes."""
    rng = random.Random(6)
    good = [prose(rng, rng.randrange(30, 200)) for _ in range(460)]
    junk = ["".join(rng.choices("XQZ#%!|9 ", k=300)) for _ in range(20)]
    docs = documents(good + junk + ["", None]).union(documents(["the and of it"], first=500, lang=None))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(400)] + [(465, 0, 0), (None, None, None)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in judge(docs, fit(docs, labels)).collect()}
    assert sum(rows[i].kept for i in range(400, 460)) >= 55
    assert not any(rows[i].kept for i in range(460, 480))
    assert rows[480].kept and rows[481].kept and rows[481].perplexity is None and rows[500].excess is not None


def test_fluent_toxic_documents(spark, documents):
    """One made-up insult in otherwise good prose rejects unseen documents; a word of few toxic texts does not."""
    rng = random.Random(8)
    good = [prose(rng, rng.randrange(30, 200)) for _ in range(400)]
    toxic = [prose(rng, 60) + " You Grumblewort! " + prose(rng, 60) + (" lamp" if i < 3 else "") for i in range(60)]
    docs = documents(good + toxic + ["", "the lamp is on this and that"])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(350)] + [(i, 1, 1) for i in range(400, 440)] + [(400, 1, 0)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in judge(docs, fit(docs, labels)).collect()}
    assert not any(rows[i].kept for i in range(400, 460))
    assert sum(rows[i].kept for i in range(350, 400)) >= 46
    assert rows[460].kept and rows[460].toxicity is None and rows[461].toxicity == 0


def test_nothing_trusted_or_no_documents(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = documents(["some text"])
    model = fit(docs, labels)
    assert judge(docs, model).first().kept
    assert judge(documents([]), model).count() == 0 and fit(documents([]), labels).limits == model.limits
