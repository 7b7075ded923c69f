import os

import pytest
from tokenizers import Tokenizer

from feedforge.llm.encoders import encoder, read_tokenizer
from feedforge.llm.token_counts import count_tokens

TEXTS = ["Hello there, general.", "", None, "Hello there, general.", "<|endoftext|> inside", "ünï çødé 你好 \U0001f600", "a" * 3000, " \n\t "]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizers_library(tokenizer_dir, name):
    path = os.path.join(tokenizer_dir, name)
    expected, ids = Tokenizer.from_file(path), encoder(read_tokenizer(path))
    for text in TEXTS:
        assert ids(text or "").tolist() == expected.encode(text or "", add_special_tokens=False).ids


def test_counts_and_cache(spark, documents, tokenizer_dir, tmp_path):
    path, cache = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), str(tmp_path / "cache")
    tokenizer = Tokenizer.from_file(path)
    counted = {r.doc_id: r for r in count_tokens(documents(TEXTS), path, cache, limit=4).collect()}
    for i, text in enumerate(TEXTS):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (counted[i].n_bytes, counted[i].n_tokens, counted[i].over_limit) == (len((text or "").encode()), n, n > 4)
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})

    again = count_tokens(documents([*TEXTS, "new"]), path, cache)
    assert again.count() == len(TEXTS) + 1 and spark.read.parquet(cache).count() == len({t or "" for t in TEXTS}) + 1
    other = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    assert count_tokens(documents(["Hello"]), other, cache).first().n_tokens > 0
    assert count_tokens(documents([]), path, cache).count() == 0
