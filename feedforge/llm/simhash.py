"""Near duplicates by SimHash: fingerprints that differ in few bits, found with uneven thresholds on groups of bits."""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedforge.llm.ngram_join import connected
from feedforge.operators.heavy_keys import join_per_key
from feedforge.session import read_table, stage

SHINGLE_WORDS = 4
SEED = 42
#: Fingerprints are linked if they differ in at most so many bits.
DISTANCE = 4
BITS = 64
#: Numbers of bit groups to choose from. Fewer groups need more probes, but give fewer false candidates.
GROUPS = (2, 3)
#: Estimated cost of sending one probe, and of comparing one pair of fingerprints.
PROBE_COST, PAIR_COST = 1.0, 0.02
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16
#: Fingerprints of one bucket that a task compares with others.
BUCKET_PART = 1 << 16


def fingerprint(text: str | None, n: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is 1 if more than half of its shingles have it in their XXH64.

    Words are separated by ASCII white space and A-Z count as a-z. Repeated shingles count each time; a text of fewer
    than ``n`` words is one shingle, and one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:max(1, len(words) - n + 1)]
    ends = (ends - 1)[min(n, len(words)) - 1:]
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(starts), BLOCK):
        spans = zip(starts[first:first + BLOCK].tolist(), ends[first:first + BLOCK].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and the fingerprint of each document, as a signed 64-bit number."""
    def of(batches):
        for batch in batches:
            prints = [_signed(fingerprint(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of, "doc_id long, print long")


def _bits(prints: np.ndarray) -> np.ndarray:
    """One row of 64 bits per fingerprint, the lowest bit first."""
    return np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def shared_ones(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits how many have both set. Every task sends one table of 64 by 64 counts."""
    def count(batches):
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = _bits(batch.column("print").to_numpy(zero_copy_only=False)).astype(np.float32)
            total, n = total + bits.T @ bits, n + len(bits)
        rows = np.arange(BITS)
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(total.astype(np.int64).tolist()), pa.array([n] * BITS)], ["bit", "ones", "n"])

    counted = prints.select("print").mapInArrow(count, "bit int, ones array<long>, n long")
    summed = counted.groupBy("bit").agg(F.sum("n").alias("n"), *[F.sum(F.col("ones")[i]).alias(f"b{i}") for i in range(BITS)]).orderBy("bit").collect()
    return (summed[0]["n"], np.array([[r[f"b{i}"] for i in range(BITS)] for r in summed], float)) if summed else (0, np.zeros((BITS, BITS)))


def grouped_bits(n: int, ones: np.ndarray, groups: int) -> list[list[int]]:
    """Deal the bits into groups of about equal size, each with bits that correlate with one another."""
    share = np.diag(ones) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(ones / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, dealt = set(range(BITS)), []
    for left in range(groups, 0, -1):
        own = [min(free, key=lambda b: (-sum(correlation[b][c] for c in free), b))]
        free -= set(own)
        while len(own) < (len(free) + len(own)) / left:
            own.append(min(free, key=lambda b: (-sum(correlation[b][c] for c in own), b)))
            free.remove(own[-1])
        dealt.append(sorted(own))
    return dealt


def allotted(n: int, ones: np.ndarray, groups: list[list[int]], distance: int = DISTANCE) -> tuple[float, list[int]]:
    """The cheapest thresholds for groups of bits, and their estimated cost for each fingerprint.

    If thresholds t (-1: not probed) have a sum of t + 1 of ``distance + 1``, any two fingerprints within ``distance`` are within the
    threshold in some group. Dynamic programming over the groups picks them by the probes that each needs and the candidates to
    expect, from the share of fingerprints that have each bit.
    """
    best = {0: (0.0, [])}
    for bits in groups:
        odds = np.array([1.0])  # chance that two fingerprints differ in 0, 1, ... bits of the group
        for b in bits:
            share = ones[b][b] / max(n, 1)
            differ = 2 * share * (1 - share)
            odds = np.convolve(odds, [1 - differ, differ])
        cost = [0.0] + [PROBE_COST * sum(comb(len(bits), k) for k in range(t + 1)) + PAIR_COST * n * odds[:t + 1].sum() for t in range(distance + 1)]
        best = {used: min((best[used - here][0] + cost[here], best[used - here][1] + [here - 1]) for here in range(used + 1) if used - here in best)
                for used in range(distance + 2)}
    return best[distance + 1]


def probing_plan(prints: DataFrame, distance: int = DISTANCE) -> list[tuple[int, list[int]]]:
    """(mask of the bits, masks to flip) of each group that is probed."""
    n, ones = shared_ones(prints)
    dealt = [grouped_bits(n, ones, groups) for groups in GROUPS]
    _, thresholds, groups = min((*allotted(n, ones, g, distance), g) for g in dealt)
    return [(sum(1 << b for b in bits), [sum(1 << b for b in flipped) for k in range(t + 1) for flipped in combinations(bits, k)])
            for bits, t in zip(groups, thresholds) if t >= 0]


def _crowds(prints: DataFrame, plan: list[tuple[int, list[int]]], bucket_part: int) -> DataFrame:
    """(part, bucket, parts) of the buckets that get so many fingerprints that several tasks must share them."""
    own = F.explode(F.array(*[F.struct(F.lit(part).alias("part"), F.col("print").bitwiseAND(F.lit(_signed(mask))).alias("bucket"))
                              for part, (mask, _) in enumerate(plan)])).alias("_own")
    crowded = prints.select(own).groupBy("_own.part", "_own.bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > bucket_part)
    flips = F.lit(None).cast("array<long>")
    for part, (_, masks) in enumerate(plan):
        flips = F.when(F.col("part") == part, F.array(*[F.lit(_signed(m)) for m in masks])).otherwise(flips)
    reached = crowded.select("part", "bucket", "n", F.explode(flips).alias("flip")).select("part", F.col("bucket").bitwiseXOR(F.col("flip")).alias("bucket"), "n")
    return stage(reached.groupBy("part", "bucket").agg(F.ceil(F.sum("n") / bucket_part).alias("parts")), "crowded-buckets")


def _probes(prints: DataFrame, plan: list[tuple[int, list[int]]]) -> DataFrame:
    """Rows (part, bucket, print, own): a fingerprint's own bucket in each group of bits, and those near it that it probes.

    Of two near fingerprints only the one with the lower bucket probes that of the other.
    """
    def probe(batches):
        for batch in batches:
            prints = batch.column("print").to_numpy(zero_copy_only=False)
            for part, (mask, flips) in enumerate(plan):
                here = prints & np.int64(_signed(mask))
                for first in range(0, len(flips), 64):
                    buckets = here[:, None] ^ np.array([_signed(f) for f in flips[first:first + 64]], np.int64)
                    up = buckets.view(np.uint64) >= here.view(np.uint64)[:, None]
                    row, found = np.nonzero(up)[0], buckets[up]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(row), part, np.int32)), pa.array(found), pa.array(prints[row]),
                                                      pa.array(found == here[row])], ["part", "bucket", "print", "own"])

    return prints.select("print").mapInArrow(probe, "part int, bucket long, print long, own boolean")


def near_links(prints: np.ndarray, own: np.ndarray, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect all fingerprints of a bucket which chains of near ones connect.

    Fingerprints that are reached leave the search, so a crowd around one point costs a few passes, not all its pairs. Chains may
    run through fingerprints that only probe the bucket; links between two of those are true, too.
    """
    left, a, b = np.arange(len(prints)), [], []
    for seed in np.flatnonzero(own):
        if not len(left):
            break
        at = np.searchsorted(left, seed)
        if at == len(left) or left[at] != seed:
            continue
        left, queue = np.delete(left, at), [seed]
        while queue and len(left):
            here = queue.pop()
            near = np.bitwise_count((prints[left] ^ prints[here]).view(np.uint64)) <= distance
            reached = left[near]
            a.append(np.full(len(reached), prints[seed])), b.append(prints[reached])
            queue.extend(reached.tolist())
            left = left[~near]
    none = np.empty(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _links(prints: DataFrame, distance: int, bucket_part: int) -> DataFrame:
    """Links (a, b) that connect near fingerprints, as 8 bytes each.

    Rows of a bucket come one after another. A crowded bucket is cut into parts, and each two parts meet in a task of their own.
    """
    plan = probing_plan(prints, distance)
    probes = _probes(prints, plan).join(_crowds(prints, plan, bucket_part), ["part", "bucket"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    probes = probes.withColumn("here", F.pmod(F.xxhash64("print"), F.col("parts"))).withColumn("there", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    # Buckets whose cells happen to be equal are compared as one, which adds no false link.
    cell = F.xxhash64("part", "bucket", F.least("here", "there"), F.greatest("here", "there"))
    dealt = probes.select(cell.alias("cell"), "print", "own").repartition("cell").sortWithinPartitions("cell")

    def linked(cell, prints, own):
        bounds = np.concatenate([[0], np.flatnonzero(cell[1:] != cell[:-1]) + 1, [len(cell)]])
        several = np.flatnonzero(np.diff(bounds) > 1)
        owned = np.add.reduceat(own.astype(np.int64), bounds[:-1]) if len(cell) else np.empty(0)
        found = [near_links(prints[bounds[i]:bounds[i + 1]], own[bounds[i]:bounds[i + 1]], distance) for i in several[owned[several] > 0]]
        ends = [np.concatenate([np.empty(0, np.int64), *side]).astype(">i8") for side in zip(*found)] or [np.empty(0, ">i8")] * 2
        as_bytes = lambda x: pa.Array.from_buffers(pa.binary(8), len(x), [None, pa.py_buffer(x.tobytes())]).cast(pa.binary())
        return pa.RecordBatch.from_arrays([as_bytes(x) for x in ends], ["a", "b"])

    def link(batches):
        rest = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)]
        for batch in batches:
            rows = [np.concatenate([r, batch.column(c).to_numpy(zero_copy_only=False)]) for r, c in zip(rest, ("cell", "print", "own"))]
            last = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0  # the last bucket may go on in the next batch
            if last:
                yield linked(*[r[:last] for r in rows])
            rest = [r[last:] for r in rows]
        yield linked(*rest)

    return dealt.mapInArrow(link, "a binary, b binary")


def simhash_components(docs: DataFrame, distance: int = DISTANCE, bucket_part: int = BUCKET_PART) -> DataFrame:
    """Components of documents (doc_id, text) whose fingerprints are linked, directly or through others.

    Returns per row: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of its component. Documents without
    words have fingerprint zero and are linked like any other. Repeated rows are copies; ids that are missing are passed over when
    the smallest is taken.
    """
    signed = stage(fingerprints(docs), "fingerprints")
    prints = stage(signed.groupBy("print").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n_docs")), "distinct-fingerprints")
    groups = connected(stage(_links(prints, distance, bucket_part), "fingerprint-links"))
    as_text = F.lower(F.lpad(F.hex("print"), 16, "0"))
    named = prints.select(as_text.alias("fingerprint"), "doc_id", "n_docs")
    grouped = stage(named.join(groups.select(F.lower(F.hex("node")).alias("fingerprint"), F.hex("group").alias("group")), "fingerprint", "left"), "grouped-fingerprints")
    firsts = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("members"))
    components = join_per_key(grouped, firsts, "group", "members").select("fingerprint", "n_docs", F.coalesce("first", "doc_id").alias("component_id"))
    return join_per_key(signed.select("doc_id", as_text.alias("fingerprint")), components, "fingerprint", "n_docs")


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the component of near fingerprints that they belong to."""
    return simhash_components(read_table(spark, data_dir, "documents"))
