import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedforge.llm import packing
from feedforge.llm.packing import pack


@pytest.fixture
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def mixed_docs(documents):
    return documents([f"alpha beta {i} " * (i % 40) for i in range(120)], source="a").union(
        documents(["one two three " * 200, None, "", "x"], first=1000, source="b")).union(documents(["odd"], first=2000, source=None))


def test_every_token_lies_in_one_piece(documents, path):
    docs = mixed_docs(documents)
    pieces = defaultdict(list)
    for r in pack(docs, path, sequence_tokens=64, window_tokens=500).collect():
        pieces[r.doc_id].append(r)
    tokenizer, ends = Tokenizer.from_file(path), {}
    for row in docs.collect():
        ids = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for r in sorted(pieces[row.doc_id], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.offset + r.length <= 64
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            ends.setdefault(r.sequence_id, []).append((r.offset, r.offset + r.length))
            at += r.length
        assert at == len(ids)
    for sequence, spans in ends.items():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert spans[-1][1] == 64 or sequence == max(ends)


def test_windows_keep_the_target_shares(documents, path):
    docs = documents(["word " * 500] * 8, source="a").union(documents(["word " * 500] * 8, first=100, source="b"))
    pieces = pack(docs, path, targets={"a": 0.75, "b": 0.25}, sequence_tokens=100, window_tokens=400)
    first = pieces.where("sequence_id < 40").groupBy((F.col("doc_id") < 100).alias("a")).agg(F.sum("length").alias("n"))
    assert {r.a: r.n for r in first.collect()} == {True: 3000, False: 1000}


def test_sequences_mix_sources_by_default(documents, path):
    docs = documents(["word " * 500] * 12, source="a").union(documents(["word " * 250] * 12, first=100, source="b"))
    pieces = pack(docs, path).withColumn("source", F.when(F.col("doc_id") < 100, "a").otherwise("b"))
    rows = pieces.groupBy("sequence_id").pivot("source", ["a", "b"]).sum("length").orderBy("sequence_id").collect()
    assert len(rows) == 9 and all(0.6 < r.a / (r.a + r.b) < 0.73 for r in rows[:-1])


def test_small_sources_with_a_target_have_their_own_queue(documents, path, monkeypatch):
    monkeypatch.setattr(packing, "OWN_QUEUES", 1)
    docs = documents(["word " * 500] * 12, source="a").union(documents(["word " * 500] * 4, first=100, source="b")).union(documents(["word " * 500] * 3, first=200, source="c"))
    first = pack(docs, path, targets={"c": 0.5, "a": 0.25, "b": 0.25}, sequence_tokens=100, window_tokens=400).where("sequence_id < 20")
    assert {r.source: r.n for r in first.groupBy(F.floor(F.col("doc_id") / 100).alias("source")).agg(F.sum("length").alias("n")).collect()} == {0: 500, 1: 500, 2: 1000}


def test_empty_table_and_bad_target(documents, path):
    assert pack(documents([]), path).count() == 0
    with pytest.raises(ValueError):
        pack(documents(["x"]), path, targets={"web": 0})
