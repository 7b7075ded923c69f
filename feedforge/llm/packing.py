"""Packing of tokenised documents into training sequences with a controlled mixture of sources.

Each source is a queue of tokens. Deficit round-robin serves the queues: in every window a queue
earns its quantum, sends the whole tokens it has earned, and carries the fraction left over into
the next window. What a queue has sent after r windows is therefore floor(r * quantum), whatever
the other queues did, so any task can work out where its documents go from the queues' totals
alone: deficits carry across windows and partitions without a pass over the data in order.
"""

from __future__ import annotations

import functools
import os
import zlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.llm.encoders import TokenizerFile, encoder, read_tokenizer
from feedforge.session import read_table, stage

SEQUENCE_TOKENS = 1024
#: A source gets about so many tokens in a row on average, so that a sequence holds several sources.
STRETCH_TOKENS = 512
#: So many sources have a queue of their own, besides those with a target; smaller ones share as many further queues.
OWN_QUEUES = 1000

ENCODED = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("part", pa.int32()),
                     ("part_start", pa.int64()), ("n", pa.int64()), ("ids", pa.binary())])
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Rounds:
    """Where the tokens of each queue go. ``queues``: (tokens, quantum for a window) in serving order."""

    def __init__(self, queues: list[tuple[int, Fraction]]):
        self.queues = queues
        self.layout = functools.lru_cache(maxsize=256)(self._layout)

    def sent(self, queue: int, windows: int) -> int:
        """Tokens that a queue has sent after so many windows."""
        tokens, quantum = self.queues[queue]
        return min(tokens, windows * quantum.numerator // quantum.denominator)

    def _layout(self, window: int) -> list[tuple[int, int, int]]:
        """For each queue: its first token in the window, the first one after it, and their place overall."""
        at, spans = sum(self.sent(q, window) for q in range(len(self.queues))), []
        for q in range(len(self.queues)):
            first, after = self.sent(q, window), self.sent(q, window + 1)
            spans.append((first, after, at))
            at += after - first
        return spans

    def place(self, queue: int, token: int) -> tuple[int, int]:
        """A token's place in the packed order, and how many tokens of its queue follow it there without a gap."""
        quantum = self.queues[queue][1]
        window = -(-(token + 1) * quantum.denominator // quantum.numerator) - 1
        first, after, at = self.layout(window)[queue]
        return at + token - first, after - token


def _encode(docs: DataFrame, tokenizer: TokenizerFile, separator: int) -> DataFrame:
    """Token ids of each document, and how many tokens of its source come before it in its partition."""
    def encode(batches):
        ids_of, part, seen = encoder(tokenizer), TaskContext.get().partitionId(), {}
        for batch in batches:
            rows = []
            for doc_id, source, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "source", "text"))):
                ids = np.append(ids_of(text), np.uint32(separator)).astype("<u4")
                rows.append((doc_id, source, part, seen.get(source, 0), len(ids), _narrow(ids)))
                seen[source] = seen.get(source, 0) + len(ids)
            if not rows:
                continue
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows), ENCODED)], schema=ENCODED)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                       F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        encode, "doc_id long, source string, part int, part_start long, n long, ids binary")


def _narrow(ids: np.ndarray) -> bytes:
    """Two bytes for each id where they suffice; the first byte says how many are used."""
    return b"\x02" + ids.astype("<u2").tobytes() if ids.max() < 1 << 16 else b"\x04" + ids.tobytes()


def _wide(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, f"<u{stored[0]}", offset=1).astype("<u4")


def pack(docs: DataFrame, tokenizer_path: str, targets: dict[str, float] | None = None,
         sequence_tokens: int = SEQUENCE_TOKENS, window_tokens: int | None = None, separator: int = 0) -> DataFrame:
    """Pack all documents (doc_id, source, text) into sequences of ``sequence_tokens`` tokens.

    ``targets`` maps sources to the shares of a window that they should fill. By default, and for
    sources it doesn't name, that is the source's share of all tokens, so that every window looks
    like the corpus. A source that runs dry leaves the rest of its share to the others. By default, a window is as many whole
    sequences as give each queue ``STRETCH_TOKENS`` on average, so the mixture holds within a few neighbouring sequences.

    A document is its token ids and then ``separator``. It is cut where a window or a sequence
    ends. Returns one row per piece: doc_id, start and length within the document, ids_crc32 (of
    the ids as little-endian 32-bit integers), doc_tokens, sequence_id and offset in the sequence.
    Only the very last sequence can be short.

    A null or empty text is packed as its separator alone; a null source is the source ``''``.
    Repeated rows are packed as often as they occur. An empty table gives no rows.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    encoded = stage(_encode(docs, tokenizer, separator), "encoded")
    totals = stage(encoded.groupBy("source", "part").agg(F.sum("n").alias("n")), "queue-parts")

    largest = totals.groupBy("source").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "source").limit(OWN_QUEUES).collect()
    own = sorted({r["source"] for r in largest} | set(targets or {}))
    shared = F.concat(F.lit("\x00"), F.pmod(F.xxhash64("source"), F.lit(OWN_QUEUES)).cast("string"))
    queue = F.when(F.col("source").isin(own), F.col("source")).otherwise(shared)
    parts = totals.withColumn("queue", queue)
    before = Window.partitionBy("queue").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    parts = stage(parts.withColumn("queue_start", F.coalesce(F.sum("n").over(before), F.lit(0))), "queue-starts")

    sizes = {r["queue"]: r["n"] for r in parts.groupBy("queue").agg(F.sum("n").alias("n")).orderBy("queue").collect()}
    window_tokens = window_tokens or sequence_tokens * max(1, -(-STRETCH_TOKENS * len(sizes) // sequence_tokens))
    queues, number = _quanta(sizes, targets or {}, window_tokens), {name: i for i, name in enumerate(sizes)}

    def cut(batches):
        rounds = Rounds(queues)
        for batch in batches:
            rows = []
            columns = (batch.column(c).to_pylist() for c in ("doc_id", "queue", "queue_start", "part_start", "n", "ids"))
            for doc_id, name, queue_start, part_start, n, stored in zip(*columns):
                ids, start = _wide(stored), 0
                while start < n:
                    at, together = rounds.place(number[name], queue_start + part_start + start)
                    length = min(n - start, together, sequence_tokens - at % sequence_tokens)
                    rows.append((doc_id, start, length, zlib.crc32(ids[start:start + length]), n,
                                 at // sequence_tokens, at % sequence_tokens))
                    start += length
            if not rows:
                continue
            names = [field.split(" ")[0] for field in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    starts = parts.select("source", "part", "queue", "queue_start")
    return encoded.join(starts, ["source", "part"]).select(
        "doc_id", "queue", "queue_start", "part_start", "n", "ids").mapInArrow(cut, PIECES)


def _quanta(sizes: dict[str, int], targets: dict[str, float], window_tokens: int) -> list[tuple[int, Fraction]]:
    """For each queue, its tokens and what it earns in a window."""
    if any(not share > 0 for share in targets.values()):
        raise ValueError("a target share must be above 0, since every document is packed")
    total = sum(sizes.values())
    windows = max(1, -(-total // window_tokens))
    return [(n, Fraction(targets[name]).limit_denominator(10**9) * window_tokens if name in targets
             else Fraction(n, windows)) for name, n in sizes.items()]


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, each window mixed like the whole corpus."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, data_dir, "documents"), tokenizer)
