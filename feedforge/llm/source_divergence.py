"""How far the sources of each language differ in the words they use, and which words mark a source.

A quadtree over the matrix of sources and words holds where counts are. Quadrants without any count have one price for each
pair of sources, so only the words that a source has are looked at one by one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.session import read_table, stage

#: A word counts for a language if so many of its documents have it.
LEAST_DOCUMENTS = 10
#: Shares are whole billionths.
SCALE = 1_000_000_000
#: Words listed for each source.
TOP_WORDS = 10
#: Sources and words of one block of the matrix.
BLOCK_SOURCES, BLOCK_WORDS = 32, 2048
#: Texts are counted in blocks of about so many bytes.
BLOCK_BYTES = 1 << 25

#: Lower-cases A-Z and turns all other ASCII characters but letters into spaces.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Text and word of each occurrence, as numbers, and the different words of some texts."""
    _, offsets, data = texts.buffers()
    first, last = np.frombuffer(offsets, np.int64)[[texts.offset, texts.offset + len(texts)]] if len(texts) else (0, 0)
    data = np.frombuffer(data, np.uint8)[:last] if last else np.empty(0, np.uint8)
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(_LETTERS[data])], offset=texts.offset)
    split = pc.ascii_split_whitespace(plain)
    words = pc.dictionary_encode(split.flatten())
    text, word = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy())), words.indices.to_numpy()
    blank = pc.index(words.dictionary, pa.scalar("", words.dictionary.type)).as_py()
    return text[word != blank], word[word != blank], words.dictionary


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, word, n, n_docs): occurrences of each word, and documents that have it. A null word stands for the source itself."""
    def count(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.large_string())
            first, ends = 0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            while first < len(texts):
                size = max(1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + BLOCK_BYTES, "right")) - first)
                yield counted(batch.slice(first, size), texts.slice(first, size))
                first += size

    def counted(batch, texts):
        groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
        group, names = pd.factorize(pd.MultiIndex.from_arrays([groups.field(0).to_pandas(), groups.field(1).to_pandas()]))
        text, word, words = _words(texts)
        pairs, n = np.unique(word.astype(np.int64) * len(texts) + text, return_counts=True)
        word, group_of = pairs // max(len(texts), 1), group[pairs % max(len(texts), 1)]
        kinds, at, n_docs = np.unique(word * len(names) + group_of, return_inverse=True, return_counts=True)
        sums = np.bincount(at, n, len(kinds)).astype(np.int64)
        group_of = np.concatenate([kinds % len(names), np.arange(len(names))])
        nothing, zeros = pa.nulls(len(names), pa.large_string()), np.zeros(len(names), np.int64)
        lang, source = [pa.array(names.get_level_values(i), pa.string()).take(pa.array(group_of)) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([
            lang, source, pa.concat_arrays([words.take(pa.array(kinds // len(names))), nothing]).cast(pa.string()),
            pa.array(np.concatenate([sums, zeros])), pa.array(np.concatenate([n_docs, zeros]))], ["lang", "source", "word", "n", "n_docs"])

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    # Blocks are summed up already, so their counts are shuffled once, by the keys that later steps group by as well.
    found = docs.select(*text).mapInArrow(count, "lang string, source string, word string, n long, n_docs long").repartition("lang", "word")
    return found.groupBy("lang", "source", "word").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(n: Column, total: Column, words: Column) -> Column:
    """1 + the smoothed share of a word with ``n`` occurrences, in whole billionths; exact for counts of up to 18 digits."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.lit(1) + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * wide(n + 2), wide(total + 2 * words))


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``share`` for arrays, ``total`` with the smoothing already in it: long division by thousands, so nothing overflows."""
    quotient, rest = np.divmod(n + 2, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + digits
    return quotient + 1


def divergence(p, q):
    """(p - q)^2 / (p + q), rounded down."""
    return (p - q) ** 2 // (p + q)


def occupied_quadrants(counts: np.ndarray) -> list[np.ndarray]:
    """The quadtree of a block: for each level, from single cells up to one quadrant, whether its quadrants hold any count."""
    levels = [counts > 0]
    while levels[-1].size > 1:
        last = np.pad(levels[-1], [(0, n % 2) for n in levels[-1].shape])
        levels.append(last[::2, ::2] | last[1::2, ::2] | last[::2, 1::2] | last[1::2, 1::2])
    return levels


def block_divergences(counts: np.ndarray, totals: np.ndarray, across: int | None = None) -> np.ndarray:
    """Sums over the columns (words) of a block of ``divergence`` between each two rows (sources), as an upper triangle.

    ``totals`` are the smoothed totals of the rows. Quadrants of two rows over the same columns go down the tree together. Where both
    are empty, all pairs in them have a single price per column and are done; only quadrants with counts are split.
    With ``across``, rows before that one are paired with the others, and the rest of the result means nothing.
    """
    n, n_columns = counts.shape
    if not n_columns:
        return np.zeros((n, n), np.int64)
    p, none = shares(counts, totals[:, None]), shares(np.zeros(n, np.int64), totals)
    tree = occupied_quadrants(counts)
    out, empty = np.zeros((n, n), np.int64), np.zeros((n, n), np.int64)
    a = b = column = np.zeros(1, np.int64)
    for level in range(len(tree) - 1, -1, -1):
        some = tree[level][a, column] | tree[level][b, column]
        width = np.minimum(n_columns - (column << level), 1 << level)
        quadrants = np.zeros((-(-n // (1 << level)),) * 2, np.int64)
        np.add.at(quadrants, (a[~some], b[~some]), width[~some])
        empty += np.repeat(np.repeat(quadrants, 1 << level, 0), 1 << level, 1)[:n, :n]
        a, b, column = a[some], b[some], column[some]
        if level:
            size = 1 << (level - 1)
            a, b, column = [np.concatenate([2 * x + (i >> k & 1) for i in range(8)]) for k, x in enumerate((a, b, column))]
            inside = (a <= b) & (b * size < n) & (column * size < n_columns)
            if across is not None:
                inside &= (a * size < across) & ((b + 1) * size > across)
            a, b, column = a[inside], b[inside], column[inside]
    np.add.at(out, (a, b), divergence(p[a, column], p[b, column]))
    return np.triu(out + empty * divergence(none[:, None], none[None, :]), 1)


def _block(frame: pd.DataFrame) -> pd.DataFrame:
    """Divergences of the sources in one block of words; rows without a word name the sources."""
    named = frame["word"].isna().to_numpy()
    sources = frame[named].sort_values("number")
    numbers, cells = sources["number"].to_numpy(), frame[~named]
    counts = np.zeros((len(numbers), frame["n_columns"].iat[0]), np.int64)
    counts[np.searchsorted(numbers, cells["number"].to_numpy()), pd.factorize(cells["word"])[0]] = cells["n"].to_numpy()
    # Words that the same sources have lie side by side, so that empty quadrants are large.
    counts = counts[:, np.lexsort(counts > 0)]
    i, j = frame["i"].iat[0], frame["j"].iat[0]
    across = None if i == j else int((numbers // BLOCK_SOURCES == i).sum())
    sums = block_divergences(counts, sources["total"].to_numpy(), across)
    a, b = np.triu_indices(len(numbers), 1)
    if across is not None:
        a, b = a[both := (a < across) & (b >= across)], b[both]
    names = sources["source"].to_numpy()
    return pd.DataFrame({"lang": frame["lang"].iat[0], "source": names[a], "item": names[b], "value": sums[a, b]})


def _pairs(cells: DataFrame, words: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value) of each two sources of a language, once."""
    blocks = words.groupBy("lang", "block").agg(F.count("word").alias("n_columns"))
    tile = F.floor(F.col("number") / BLOCK_SOURCES)
    tiles = sources.groupBy("lang").agg((F.max(tile) + 1).alias("tiles"))
    whole = sources.join(blocks, "lang").select("lang", "source", "number", "total", "block", F.lit(None).cast("string").alias("word"), F.lit(0).cast("long").alias("n"))
    rows = whole.unionByName(cells.select(*whole.columns)).join(blocks, ["lang", "block"]).join(tiles, "lang")
    met = rows.withColumn("_own", tile).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    met = met.withColumn("i", F.least("_own", "_other")).withColumn("j", F.greatest("_own", "_other")).drop("_own", "_other", "tiles")
    priced = met.groupBy("lang", "block", "i", "j").applyInPandas(_block, "lang string, source string, item string, value long")
    return priced.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_WORDS) -> DataFrame:
    """Compare the words of each two sources of a language, and of each source with its language.

    Returns lang, source, part, item, value and rank. Part ``pair`` has every other source of the language as item, and the sum
    of ``divergence`` over all words as value. Part ``term`` has the ``top`` words that are more frequent in the source than in its
    language. Ranks go by value, then by item.

    Words are runs of letters, all characters beyond ASCII included, with A-Z as a-z. Those found in fewer than
    ``least_documents`` documents of the language are left out; shares are smoothed, and whole billionths. Missing values in lang, source and text
    count as empty. Repeated rows are documents of their own. A source without words diverges from others by the smoothing alone.
    """
    by_word = word_counts(docs).groupBy("lang", "word").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("_docs"), F.collect_list(F.struct("source", "n")).alias("_sources"))
    by_word = by_word.where((F.col("_docs") >= least_documents) | F.col("word").isNull())
    counts = stage(by_word.select("lang", "word", "lang_n", F.posexplode("_sources").alias("_place", "_source")).select(
        "lang", "_source.source", "word", "_source.n", "lang_n", (F.col("_place") == 0).alias("first")), "word-counts")
    cells = counts.where("word is not null")
    words = cells.where("first").select("lang", "word", "lang_n")

    langs = words.groupBy("lang").agg(F.count(F.lit(1)).alias("n_words"), F.sum("lang_n").alias("lang_total"))
    none = F.lit(0).cast("long")
    sources = counts.where("word is null").select("lang", "source").join(cells.groupBy("lang", "source").agg(F.sum("n").alias("n_source")), ["lang", "source"], "left")
    sources = sources.join(langs, "lang", "left").select("lang", "source", F.coalesce("n_source", none).alias("n_source"), F.coalesce("n_words", none).alias("n_words"), "lang_total")
    number = (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long")
    sources = stage(sources.withColumn("number", number).withColumn("total", F.col("n_source") + 2 * F.col("n_words")), "sources")

    known = cells.join(sources, ["lang", "source"])
    block = F.pmod(F.xxhash64("word"), F.ceil(F.col("n_words") / BLOCK_WORDS))
    no_words = sources.where("n_words = 0").select("lang", none.alias("block"), F.lit(None).cast("string").alias("word")).distinct()
    blocks = words.join(langs, "lang").select("lang", block.alias("block"), "word").unionByName(no_words)
    pairs = _pairs(known.withColumn("block", block), blocks, sources)
    both_ways = F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = pairs.select("lang", "value", both_ways)

    p, q = share(F.col("n"), F.col("n_source"), F.col("n_words")), share(F.col("lang_n"), F.col("lang_total"), F.col("n_words"))
    marked = known.select("lang", "source", F.col("word").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    marked = marked.select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("int")
    as_part = lambda df, part: df.withColumn("rank", rank).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return as_part(pairs, "pair").unionByName(as_part(marked, "term").where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of all documents differ in their words."""
    return source_divergence(read_table(spark, data_dir, "documents"))
