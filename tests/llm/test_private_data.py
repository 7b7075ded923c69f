"""All persons' data here are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from feedforge.llm.private_data import feistel, pseudonymise


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_the_network_permutes(spark):
    for high, low in ((10, 10), (150, 487), (10, 100)):
        numbers = spark.range(high * low).select(feistel(F.col("id"), F.lit(high).cast("long"), F.lit(low).cast("long"), "k", "t").alias("x"))
        assert sorted(r.x for r in numbers.collect()) == list(range(high * low))


def test_formats_stay_and_equal_values_stay_linked(documents):
    text = ("Mail jo.doe+x@mail7.example.com, card 4111 1111 1111 1111 or 4111111111111112, call +1 (569) 555-6633, "
            "host 10.200.3.44 not 10.300.3.44, born 29.02.2000 or 2000-02-29, due 31/12/1999, never 31.02.2000.")
    docs = documents([text, text + " again", None, "", "plain words 12 and 34567", text])
    rows = {r.doc_id: r for r in pseudonymise(docs, "key").orderBy("doc_id").collect()}
    new = rows[0].text
    assert rows[0].private_kinds == ["email", "card", "phone", "ip", "date", "date", "date"] and rows[0].n_private == 7
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4}) or 4111111111111112", new)[1]
    assert luhn(card) and card != "4111 1111 1111 1111"
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}, ", new) and "555-6633" not in new
    assert "10.300.3.44" in new and "10.200.3.44" not in new and "31.02.2000" in new and "jo.doe" not in new
    day, iso = re.search(r"born (\d\d)\.(\d\d)\.(\d{4})", new).groups(), re.search(r"or (\d{4})-(\d\d)-(\d\d), due", new).groups()
    assert iso == day[::-1]
    assert rows[1].text == new + " again" and rows[5].text == new
    assert rows[2].text is None and rows[2].n_private == 0 and rows[3].text == "" and rows[4].text == "plain words 12 and 34567"
    assert pseudonymise(docs, "other").where("doc_id = 0").first().text != new


def test_cards_beside_other_numbers(documents):
    card, spaced = "4111111111111111", "4111 1111 1111 1111"
    texts = [f"{spaced} 12/27", f"{card} 123", f"12 {card}", f"123456 {spaced}", f"{spaced} {card}", f"{spaced} 2027-12-01", "4111 1111 1111 1112 123"]
    new = [r for r in pseudonymise(documents(texts), "key").orderBy("doc_id").collect()]
    assert [r.private_kinds for r in new] == [["card"]] * 4 + [["card", "card"], ["card", "date"], []]
    other = new[1].text.removesuffix(" 123")
    assert luhn(other) and other != card
    other_spaced = " ".join(other[i:i + 4] for i in range(0, 16, 4))
    assert [r.text for r in new[:5]] == [f"{other_spaced} 12/27", f"{other} 123", f"12 {other}", f"123456 {other_spaced}", f"{other_spaced} {other}"]
    assert new[5].text.startswith(other_spaced) and "2027-12-01" not in new[5].text and new[6].text == texts[6]


def test_no_part_of_a_card_stays_among_random_numbers(documents):
    rng, texts, places = random.Random(5), [], []
    for i in range(240):
        body = "4" + "".join(rng.choices("0123456789", k=14))
        card = next(body + d for d in "0123456789" if luhn(body + d))
        grouped = card if i % 3 == 0 else " -"[i % 2].join(card[j:j + 4] for j in range(0, 16, 4))
        around = [" ".join(str(rng.randrange(10 ** (size - 1), 10**size)) for size in rng.choices((2, 3, 4), k=rng.randrange(4))) for _ in range(2)]
        texts.append(f"{around[0]} {grouped} {around[1]}".strip())
        places.append((texts[-1].index(grouped), grouped))
    rows = pseudonymise(documents(texts), "key").orderBy("doc_id").collect()
    for row, (start, card) in zip(rows, places):
        new = row.text[start:start + len(card)]
        same = [a == b for a, b in zip(re.sub(r"\D", "", card), re.sub(r"\D", "", new))]
        assert "card" in row.private_kinds and sum(same) <= 8, (row.text, card)  # chance alone leaves one or two digits of sixteen
        assert not any(all(same[i:i + 4]) for i in range(0, 16, 4)), (row.text, card)


def test_other_columns_and_empty_table(documents):
    docs = documents(["call +1 (569) 555-6633"]).withColumn("n_private", F.lit("old"))
    out = pseudonymise(docs, "key")
    assert out.first().n_private == 1 and set(docs.columns) < set(out.columns)
    assert pseudonymise(documents([]), "key").count() == 0
