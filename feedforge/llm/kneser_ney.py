"""Text quality by a language model: interpolated modified Kneser-Ney over the n-grams of UTF-8 bytes.

The model is trained on trusted text. A document is rejected if its perplexity is further above the usual one
of its language than that of nearly all trusted documents, with more leeway for short texts. Words that mark toxic
documents reject fluent ones too (see ``toxic_words``).

The model grows with the trusted text, so it stays a table of n-gram counts, dealt into shards. Documents travel in
parts: each part asks the shards for the costs of its distinct n-grams, and the answers are joined to its texts. An
n-gram's shard follows from the two bytes before its last one. So all counts that orders of three and more need meet in
one shard; the two lowest orders have 256^2 probabilities at most and are given to every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedforge.llm.toxic_words import BUCKETS, ERRORS, count_documents, text_evidence, word_evidence
from feedforge.session import read_table, stage

SYMBOLS, ORDER = 256, 5
SHARDS = 128
#: Costs are kept as multiples of 1/16 bit, up to 15.9 bits.
STEPS_PER_BIT = 16
#: Share of the trusted documents of a language that its threshold lets pass.
QUANTILE = 0.995
#: Chance moves the perplexity of short texts. It evens out with length, up to about so many bytes; beyond
#: them, documents differ for reasons of their own.
EVEN_BYTES = 4000
#: N-grams are made for blocks of about so many bytes of text.
BLOCK_BYTES = 1 << 20
#: Texts that ask for costs together. The more there are, the fewer n-grams they ask for in all.
PART_BYTES = 1 << 24
COMPRESSION_LEVEL = 5
#: Bits of the table that rules out most documents without a label before their texts are joined.
LABEL_BITS = 1 << 26


def _blocks(texts: pa.Array):
    """N-grams of many texts: for each block, the number of its first text, n-grams and bounds.

    Each text is preceded by white space, so that its first characters have a context too.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    first = 0
    while first < len(texts):
        ends = np.cumsum(sizes[first:])
        n = max(1, int(np.searchsorted(ends, BLOCK_BYTES, "right")))
        block = b"".join(b" " * (ORDER - 1) + text.encode() for text in texts[first:first + n].to_pylist())
        symbols = np.frombuffer(block, np.uint8).astype(np.int64)
        grams = np.zeros(len(symbols), np.int64)
        for back in range(ORDER):
            grams[back:] |= symbols[:len(symbols) - back] << (8 * back)
        bounds = np.concatenate([[0], np.cumsum(sizes[first:first + n] + ORDER - 1)])
        inside = np.ones(len(symbols), bool)
        for back in range(ORDER - 1):
            inside[bounds[:-1] + back] = False
        yield first, grams[inside], np.concatenate([[0], np.cumsum(sizes[first:first + n])])
        first += n


class _NgramCounts:
    """Sorted n-grams of the texts added so far, and how often each occurs."""

    def __init__(self):
        self.grams, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, texts: pa.Array) -> None:
        for _, found, _ in _blocks(texts):
            new, n = np.unique(found, return_counts=True)
            self.grams, place = np.unique(np.concatenate([self.grams, new]), return_inverse=True)
            self.counts = np.bincount(place, np.concatenate([self.counts, n]), len(self.grams)).astype(np.int64)


#: What a count is of: character n-grams of either half of the trusted texts, words of texts that are not toxic, words of toxic texts.
NGRAMS, OTHER_WORDS, TOXIC_WORDS = (0, 1), 2, 3


def count_labelled(docs: DataFrame) -> DataFrame:
    """(kind, key, n) from documents (text, half, trusted, toxic), added up in each task before the shuffle."""
    def count(batches):
        ngrams, words = [_NgramCounts() for _ in NGRAMS], np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            for half in NGRAMS:
                ngrams[half].add(batch.column("text").filter(pc.and_(batch.column("trusted"), pc.equal(batch.column("half"), half))))
            count_documents(words, batch.column("text"), batch.column("toxic").to_numpy(zero_copy_only=False))
        found = [(half, ngrams[half].grams, ngrams[half].counts) for half in NGRAMS]
        found += [(kind, np.flatnonzero(n), n[n > 0]) for kind, n in zip((OTHER_WORDS, TOXIC_WORDS), words)]
        for kind, keys, n in found:
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.astype(np.int64)), pa.array(n)],
                                             ["kind", "key", "n"])

    return docs.select("text", "half", "trusted", "toxic").mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2, and 3 and more, if so many n-grams have counts of 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


def _number_of(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return [int((counts == i).sum()) for i in (1, 2, 3, 4)]


def _shard(grams):
    """The shard of n-grams, given as an array or a column."""
    middle = grams.bitwiseAND(F.lit(0xFFFF00)) if isinstance(grams, Column) else grams & 0xFFFF00
    return middle * 2654435761 % 4294967291 % SHARDS


#: The texts that a model has seen: either half of the trusted ones, or both.
HALVES, BOTH = (0, 1), 2
MODELS = (*HALVES, BOTH)


class NgramModels(NamedTuple):
    """Counts of n-grams in either half (shard, key, n0, n1); for each model the probabilities of pairs of bytes, and the discounts of orders from three on."""

    counts: DataFrame
    pairs: list[np.ndarray]
    discounts: list[dict[int, np.ndarray]]


def _orders(shard: pa.Table, model: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Sorted n-grams and counts by order, from three on.

    The highest order has the counts of the texts, lower ones the number of different bytes seen before the n-gram.
    """
    keys, *halves = [shard.column(c).to_numpy() for c in ("key", "n0", "n1")]
    n = sum(halves) if model == BOTH else halves[model]
    order = np.argsort(keys)
    order = order[n[order] > 0]
    found = {ORDER: (keys[order], n[order])}
    for order in range(ORDER - 1, 2, -1):
        found[order] = np.unique(found[order + 1][0] & (SYMBOLS**order - 1), return_counts=True)
    return found


def _pairs(n: np.ndarray) -> np.ndarray:
    """P(second byte | first byte) from the number of different bytes seen before each pair."""
    n, lower = n.reshape(SYMBOLS, SYMBOLS), np.full(SYMBOLS, 1 / SYMBOLS)
    for counts in ((n > 0).sum(0, keepdims=True), n):
        off = _discounts(*_number_of(counts))[np.minimum(counts, 3)]
        total = counts.sum(1, keepdims=True)
        lower = np.where(total > 0, (counts - off + off.sum(1, keepdims=True) * lower) / np.maximum(total, 1), lower)
    return lower.ravel()


def train(counts: DataFrame) -> NgramModels:
    """Models of either half of the trusted texts and of both, from what ``count_labelled`` returns."""
    halves = [F.sum(F.when(F.col("kind") == half, F.col("n")).otherwise(0)).alias(f"n{half}") for half in HALVES]
    grams = counts.where(F.col("kind").isin(*NGRAMS)).groupBy("key").agg(*halves)
    grams = stage(grams.select(_shard(F.col("key")).cast("int").alias("shard"), "key", "n0", "n1"), "ngram-counts")

    def summarise(shard: pa.Table) -> pa.Table:
        rows = []
        for model in MODELS:
            orders = _orders(shard, model)
            rows += [(model, order, i, n) for order, (_, counts) in orders.items() for i, n in enumerate(_number_of(counts), 1)]
            rows += [(model, 2, int(pair), int(n)) for pair, n in zip(*np.unique(orders[3][0] & (SYMBOLS**2 - 1), return_counts=True))]
        return pa.table([pa.array(column, pa.int64()) for column in zip(*rows)], ["model", "order", "key", "n"])

    found = grams.groupBy("shard").applyInArrow(summarise, "model long, order long, key long, n long")
    found = found.groupBy("model", "order", "key").agg(F.sum("n").alias("n")).toPandas()
    table = {key: np.bincount(rows["key"], rows["n"], SYMBOLS**2).astype(np.int64) for key, rows in found.groupby(["model", "order"])}
    numbers = lambda model, order: table.get((model, order), np.zeros(SYMBOLS**2, np.int64))
    return NgramModels(grams, [_pairs(numbers(model, 2)) for model in MODELS],
                       [{order: _discounts(*numbers(model, order)[1:5]) for order in range(3, ORDER + 1)} for model in MODELS])


def _costs(shard: pa.Table, model: int, pairs: np.ndarray, discounts: dict[int, np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives -log2 P(last byte | the bytes before it) of n-grams of a shard, in steps of 1/16 bit.

    Each order is interpolated with the one below.
    """
    levels = []
    for order, (grams, n) in sorted(_orders(shard, model).items()):
        if len(grams):
            contexts, first = np.unique(grams >> 8, return_index=True)
            off = discounts[order][np.minimum(n, 3)]
            total = np.add.reduceat(n, first)
            levels.append((SYMBOLS**order - 1, grams, (n - off) / np.repeat(total, np.diff([*first, len(n)])), contexts, np.add.reduceat(off, first) / total))

    def found(keys, values, wanted, missing):
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[place] == wanted, values[place], missing)

    def costs(wanted: np.ndarray) -> np.ndarray:
        p = pairs[wanted & (SYMBOLS**2 - 1)]
        for mask, grams, own, contexts, left in levels:
            p = found(grams, own, wanted & mask, 0) + found(contexts, left, (wanted & mask) >> 8, 1) * p
        return np.minimum(np.rint(-STEPS_PER_BIT * np.log2(np.maximum(p, 1e-9))), 255).astype(np.uint8)

    return costs


def _parts(batches):
    """Rows of about ``PART_BYTES`` of text at a time."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            after = min(len(batch), int(np.searchsorted(ends, before + PART_BYTES - size)) + 1)
            held.append(batch.slice(first, after - first))
            size += int(ends[after - 1] - before)
            first = after
            if size >= PART_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def _by_shard(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of some n-grams by shard, and the bounds of the shards."""
    grams = np.unique(np.concatenate([np.empty(0, np.int64), *grams]))
    shards = _shard(grams)
    order = np.argsort(shards, kind="stable")
    return grams[order], np.searchsorted(shards[order], np.arange(SHARDS + 1))


def _unpacked(rows: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(rows.as_buffer()).read_all()


def with_costs(docs: DataFrame, models: NgramModels, model: int, finish: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table], schema) -> DataFrame:
    """What ``finish`` makes of documents, the length of each text in bytes and its mean cost per byte in bits (0 for an empty text).

    Texts are sent compressed, in parts of many documents.
    """
    _, pairs, discounts = models

    def pack(batches):
        for held in _parts(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=COMPRESSION_LEVEL))) as out:
                out.write_table(pa.Table.from_batches(held).combine_chunks())
            rows = sink.getvalue()
            part = int.from_bytes(hashlib.blake2b(rows, digest_size=8).digest(), "little", signed=True)
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([rows.to_pybytes()])], ["part", "rows"])

    def ask(batches):
        for batch in batches:
            for part, rows in zip(batch.column("part"), batch.column("rows")):
                grams, bounds = _by_shard([pd.unique(found) for _, found, _ in _blocks(_unpacked(rows).column("text").combine_chunks())])
                shards = np.flatnonzero(np.diff(bounds))
                steps = [np.diff(grams[bounds[i]:bounds[i + 1]], prepend=0) for i in shards]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(shards), pa.int64()), pa.array(shards.astype(np.int32)), pa.array([len(s) for s in steps], pa.int32()),
                     pa.array([pa.compress(s.tobytes(), "zstd", asbytes=True) for s in steps], pa.binary())], ["part", "shard", "n", "steps"])

    def answer(asked: pa.Table, counts: pa.Table) -> pa.Table:
        found = []
        if len(asked):
            costs = _costs(counts, model, pairs[model], discounts[model])
            for n, steps in zip(asked.column("n").to_pylist(), asked.column("steps")):
                found.append(costs(np.cumsum(np.frombuffer(pa.decompress(steps.as_buffer(), 8 * n, "zstd"), np.int64))).tobytes())
        return pa.table([asked.column("part"), asked.column("shard"), pa.array(found, pa.binary())], ["part", "shard", "costs"])

    def assemble(parts: pa.Table, answers: pa.Table) -> pa.Table:
        # Equal parts have asked alike, so any of their answers will do.
        costs = dict(zip(answers.column("shard").to_pylist(), answers.column("costs").to_pylist()))
        table = np.frombuffer(b"".join(costs[shard] for shard in sorted(costs)), np.uint8)
        done = []
        for rows in parts.column("rows"):
            batch = _unpacked(rows)
            blocks = []
            for _, grams, bounds in _blocks(batch.column("text").combine_chunks()):
                codes, distinct = pd.factorize(grams)
                blocks.append((codes.astype(np.int32), distinct, bounds))
            asked = _by_shard([distinct for _, distinct, _ in blocks])[0]
            order = np.argsort(asked)
            sizes, bits = [np.empty(0, np.int64)], [np.empty(0)]
            for codes, distinct, bounds in blocks:
                own = table[order[np.searchsorted(asked, distinct, sorter=order)]]
                total = np.concatenate([[0], np.cumsum(own[codes], dtype=np.int64)])[bounds]
                sizes.append(np.diff(bounds))
                bits.append(np.diff(total) / STEPS_PER_BIT / np.maximum(1, sizes[-1]))
            del blocks
            done.append(finish(batch, np.concatenate(sizes), np.concatenate(bits)))
        return pa.concat_tables(done)

    packed = docs.mapInArrow(pack, "part long, rows binary").repartition("part")
    asked = packed.mapInArrow(ask, "part long, shard int, n int, steps binary")
    answers = asked.groupBy("shard").cogroup(models.counts.groupBy("shard")).applyInArrow(answer, "part long, shard int, costs binary")
    return packed.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(assemble, schema)


def _leeway(n_bytes):
    """Weight of a text's excess: the root of its length, which levels off for long texts."""
    return (n_bytes / (1 + n_bytes / EVEN_BYTES)) ** 0.5


class QualityModel(NamedTuple):
    """The n-gram models, the evidence of words, and the limits of each language.

    Limits are the usual cost per byte, the largest excess and the largest evidence of toxic words that are
    kept. ``None`` stands for languages without trusted documents.
    """

    ngrams: NgramModels
    words: np.ndarray
    limits: dict[str | None, tuple[float, float, float]]


def _likely_labelled(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``docs`` without most of those that have no label, so that few texts are shuffled in vain."""
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(LABEL_BITS)).cast("int")
    taken = marks.where("doc_id is not null").groupBy(F.shiftright(slot, 5).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(31)))).alias("bits")).toArrow()
    bits = np.zeros(LABEL_BITS // 32, np.uint32)
    bits[taken.column("word").to_numpy()] = taken.column("bits").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def keep(batches):
        for batch in batches:
            slots = pc.fill_null(batch.column("_slot"), 0).to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array((shared.value[slots >> 5] >> (slots & 31).astype(np.uint32) & 1).astype(bool)))

    marked = docs.withColumn("_slot", slot)
    return marked.mapInArrow(keep, marked.schema).drop("_slot")


def fit(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> QualityModel:
    """Train on the documents that ``labels`` (doc_id, quality, toxic) trust: quality 1 and toxic 0.

    Words are compared between toxic documents and all others with a label. A document with several labels is toxic if
    one of them says so. Limits come from trusted documents as if they were new: each is scored by a model of
    the half of them that it isn't in.
    """
    toxic = F.coalesce(F.col("toxic") > 0, F.lit(False))
    marks = labels.groupBy("doc_id").agg(F.max(toxic).alias("toxic"), F.max(F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))).alias("trusted"))
    marks = marks.select("doc_id", "toxic", (F.col("trusted") & ~F.col("toxic")).alias("trusted"))
    # Labels grow with the corpus, so the join is planned for large tables from the start.
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half")
    labelled = _likely_labelled(docs.select("doc_id", "lang", "text"), marks).join(marks.hint("merge"), "doc_id")
    labelled = stage(labelled.select("lang", "text", half, "toxic", "trusted"), "labelled", compression="zstd")
    counts = stage(count_labelled(labelled), "label-counts")
    ngrams = train(counts)

    # Rarer words than these have no evidence, see ``word_evidence``; the last row has the numbers of texts.
    n = [F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(name) for kind, name in ((OTHER_WORDS, "other"), (TOXIC_WORDS, "toxic"))]
    words = counts.where(F.col("kind").isin(OTHER_WORDS, TOXIC_WORDS)).groupBy("key").agg(*n)
    words = words.where((F.col("toxic") > ERRORS**2) | (F.col("key") == BUCKETS)).toPandas().set_index("key")
    own_evidence, evidence = (word_evidence(words["other"], words["toxic"], own) for own in (1, 0))

    def score(rows: pa.Table, sizes: np.ndarray, bits: np.ndarray) -> pa.Table:
        return pa.table([rows.column("lang"), pa.array(sizes), pa.array(bits), pa.array(text_evidence(shared.value, rows.column("text").combine_chunks()))],
                        ["lang", "n_bytes", "bits", "toxicity"])

    shared = docs.sparkSession.sparkContext.broadcast(own_evidence)
    scores = [with_costs(labelled.where(F.col("trusted") & (F.col("half") == own)).select("lang", "text"), ngrams, other, score,
                         "lang string, n_bytes long, bits double, toxicity double") for own, other in zip(HALVES, reversed(HALVES))]
    scores = stage(scores[0].unionByName(scores[1]).where("n_bytes > 0"), "trusted-scores")
    shared.destroy()  # the scores are written, so no task needs it again
    usual = _by_language(scores, F.col("bits"), 0.5)
    if not usual:
        return QualityModel(ngrams, evidence, {None: (0.0, float("inf"), float("inf"))})
    middle = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for lang, bits in usual.items() if lang is not None for x in (lang, bits)])
                                         if len(usual) > 1 else F.lit(None).cast("map<string,double>"), F.col("lang")), F.lit(usual[None]))
    largest = _by_language(scores, (F.col("bits") - middle) * _leeway(F.col("n_bytes")), quantile)
    telling = _by_language(scores, F.col("toxicity"), quantile)
    return QualityModel(ngrams, evidence, {lang: (usual[lang], largest[lang], telling[lang]) for lang in usual})


def _by_language(scores: DataFrame, value: Column, quantile: float) -> dict[str | None, float]:
    """The quantile in each language, and under ``None`` that of all rows together."""
    rows = scores.rollup("lang").agg(F.grouping("lang").alias("all"), F.percentile_approx(value, quantile, 10000).alias("q")).collect()
    return {None if r["all"] else r["lang"]: r["q"] for r in rows if r["q"] is not None and (r["all"] or r["lang"] is not None)}


def judge(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with perplexity, excess, toxicity and kept.

    ``excess`` is how far a document's cost per byte lies above the usual one of its language (``lang``), with
    more leeway for short texts. ``toxicity`` is the evidence of its most telling word. Documents are kept up to the
    largest excess and toxicity of nearly all trusted ones.

    A language without trusted documents, or null, is held to the limits of all trusted documents together.
    Documents without text have no perplexity and are kept, as are all documents when nothing is trusted. Each row
    is judged by itself, so repeated rows get equal verdicts. Other columns are kept; those with the new names are replaced.
    """
    docs = docs.drop("perplexity", "excess", "toxicity", "kept")
    ngrams, words, limits = model
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def score(rows: pa.Table, sizes: np.ndarray, bits: np.ndarray) -> pa.Table:
        own = [limits.get(lang, limits[None]) for lang in rows.column("lang").to_pylist()]
        usual, largest, telling = np.array(own, float).reshape(-1, 3).T
        excess = (bits - usual) * _leeway(sizes)
        toxicity = text_evidence(shared.value, rows.column("text").combine_chunks())
        empty = sizes == 0
        kept = empty | ((excess <= largest) & (toxicity <= telling))
        return pa.table([*rows.columns, pa.array(np.exp2(bits), mask=empty), pa.array(excess, mask=empty), pa.array(toxicity, mask=empty), pa.array(kept)],
                        [*rows.column_names, "perplexity", "excess", "toxicity", "kept"])

    schema = StructType([*docs.schema.fields]).add("perplexity", "double").add("excess", "double").add("toxicity", "double").add("kept", "boolean")
    return with_costs(docs, ngrams, BOTH, score, schema)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents judged by a model of the trusted ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return judge(docs, fit(docs, read_table(spark, data_dir, "labels"))).drop("text")
