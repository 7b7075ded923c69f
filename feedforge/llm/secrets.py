"""Secrets in texts: known patterns, and tokens that a battery of tests takes for random strings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.session import read_table, stage

#: Kinds in the order in which spans with one start are listed: pattern, group and least length that count.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: A string without spaces that could be an encoded key.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

#: Encodings from narrow to wide: what their strings look like, and their symbols in order.
ENCODINGS = [
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"^[0-9A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
]
#: Share of truly random strings that may be taken for ordinary text, in each class of lengths.
FALSE_DISMISSALS = 0.01
#: p-values are counted in bins of a tenth of a power of ten; the last bin holds all below 1e-30.
BINS_PER_DECADE, LAST_BIN = 10, 300

SPAN = "struct<kind:string,start:int,end:int>"


def located(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (text, start, end); code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    none = F.lit(None).cast("array<struct<text:string,start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<text:string,start:int,end:int>>").alias("spans"))

    def step(acc: Column, pair: Column) -> Column:
        first = acc["at"] + F.char_length(pair["before"])
        after = first + F.char_length(pair["match"])
        span = F.struct(pair["match"].alias("text"), first.alias("start"), after.alias("end"))
        return F.struct(after.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)),
                       lambda match, before: F.struct(match.alias("match"), before.alias("before")))
    spans = F.aggregate(pairs, start, step, lambda acc: acc["spans"])
    return F.coalesce(F.when(F.size(found) > 0, spans).otherwise(none), F.array().cast("array<struct<text:string,start:int,end:int>>"))


def _known(text: Column, kind: str) -> Column:
    pattern, group, least = PATTERNS[kind]
    long_enough = lambda s: F.char_length(F.regexp_extract(s["text"], pattern, group)) >= least
    return F.transform(F.filter(located(text, pattern), long_enough),
                       lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _two_sided(z: Column) -> Column:
    """p-value of a standard normal deviate, by the logistic approximation (error below 0.0002)."""
    z = F.abs(z)
    return 2 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070566 * z * z * z)))


def randomness(token: Column) -> Column:
    """Probability that a random string of the token's encoding looks as orderly as the token does.

    Three tests look at the symbols: how evenly the alphabet is used (chi-squared), how often
    neighbours change between its lower and upper half (runs), and whether a symbol depends on the
    one before it (serial correlation). The result is the smallest p-value times three.
    """
    body = F.rtrim(token, F.lit("="))
    alphabet = reduce(lambda rest, e: F.when(body.rlike(e[0]), F.lit(e[1])).otherwise(rest), reversed(ENCODINGS[:-1]),
                      F.lit(ENCODINGS[-1][1]))
    facts = F.struct(body.alias("body"), alphabet.alias("alphabet"), F.char_length(body).cast("double").alias("n"))

    def battery(t: Column) -> Column:
        symbols, size = F.split(t["body"], ""), F.char_length(t["alphabet"]).cast("double")
        squares = F.aggregate(F.array_distinct(symbols), F.lit(0.0), lambda s, c: s + F.pow(
            t["n"] - F.char_length(F.replace(t["body"], c, F.lit(""))), F.lit(2.0)))
        uneven = (squares * size / t["n"] - t["n"] - (size - 1)) / F.sqrt(2 * (size - 1) * (t["n"] - 1) / t["n"])
        codes = F.transform(symbols, lambda c: F.instr(t["alphabet"], c).cast("double"))
        return F.struct(uneven.alias("uneven"), codes.alias("codes"), size.alias("size"), t["n"].alias("n"))

    def tests(b: Column) -> Column:
        n, codes = b["n"], b["codes"]
        mean = F.aggregate(codes, F.lit(0.0), lambda s, x: s + x) / n
        upper = F.aggregate(codes, F.lit(0.0), lambda s, x: s + (x > b["size"] / 2).cast("double"))
        pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                           lambda x, y: F.struct(x.alias("x"), y.alias("y")))
        changes = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (
            (p["x"] > b["size"] / 2) != (p["y"] > b["size"] / 2)).cast("double"))
        expected = 2 * upper * (n - upper) / n + 1
        spread = (expected - 1) * (expected - 2) / (n - 1)
        runs = F.when(spread > 0, (changes + 1 - expected) / F.sqrt(spread)).otherwise(F.lit(40.0))
        return F.struct(b["uneven"].alias("uneven"), runs.alias("runs"), n.alias("n"), pairs.alias("pairs"),
                        codes.alias("codes"), mean.alias("mean"))

    def combined(r: Column) -> Column:
        around = lambda x: x - r["mean"]
        power = F.aggregate(r["codes"], F.lit(0.0), lambda s, x: s + around(x) * around(x))
        joint = F.aggregate(r["pairs"], F.lit(0.0), lambda s, p: s + around(p["x"]) * around(p["y"]))
        serial = F.when(power > 0, (joint / power + 1 / r["n"]) * F.sqrt(r["n"])).otherwise(F.lit(40.0))
        uneven = F.when(r["uneven"] > 0, _two_sided(r["uneven"]) / 2).otherwise(F.lit(1.0))
        return F.least(F.lit(1.0), 3 * F.least(uneven, _two_sided(r["runs"]), _two_sided(serial)))

    once = lambda value, then: F.element_at(F.transform(F.array(value), then), 1)
    return once(once(once(facts, battery), tests), combined)


def _candidates(text: Column, known: Column) -> Column:
    """Strings outside the known spans that mix letters and digits, each with its length class and p-value bin."""
    mixed = lambda s: s["text"].rlike("[0-9]") & s["text"].rlike("[A-Za-z]")
    apart = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    found = F.filter(located(text, CANDIDATE), lambda s: mixed(s) & apart(s))
    tested = lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.least(F.lit(10), F.floor(F.log2((s["end"] - s["start"]).cast("double"))).cast("int")).alias("size"),
        F.least(F.lit(LAST_BIN), F.floor(-F.log10(F.greatest(F.lit(1e-300), randomness(s["text"]))) * BINS_PER_DECADE)
                .cast("int")).alias("bin"))
    return F.transform(found, tested)


def _dismissed(scanned: DataFrame, rate: float) -> dict[int, int]:
    """For each length class, the bin from which on strings are too orderly to be random (Benjamini-Hochberg)."""
    bins = scanned.select(F.explode("candidates").alias("c")).groupBy("c.size", "c.bin").count()
    of_class = Window.partitionBy("size")
    ranked = bins.select("size", "bin", F.sum("count").over(of_class.orderBy(F.desc("bin"))).alias("rank"),
                         F.sum("count").over(of_class).alias("tests"))
    passed = F.pow(F.lit(10.0), -F.col("bin") / BINS_PER_DECADE) <= rate * F.col("rank") / F.col("tests")
    return {r["size"]: r["bin"] for r in ranked.where(passed).groupBy("size").agg(F.min("bin").alias("bin")).collect()}


def find_secrets(docs: DataFrame, rate: float = FALSE_DISMISSALS) -> DataFrame:
    """Per document: doc_id, n_assign, n_access, n_hex, base_sha256 and spans.

    ``spans`` lists kind:start:end of every secret by start. Known patterns always stay. To them
    come ``random`` spans: strings of 20 and more characters that mix letters and digits, and that
    the tests of ``randomness`` don't tell from a random string. The tests of all documents count
    together: within each class of lengths (short strings show less order than long ones), the share of
    random strings wrongly dismissed is held to ``rate``. ``base_sha256`` is the digest of the
    known spans alone.

    A null text is empty; it and every text without secrets give counts of 0 and an empty list.
    Each input row gives one row. An empty table gives none.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*[F.col(kind) for kind in PATTERNS])
    scanned = stage(
        docs.select("doc_id", text.alias("text")).select("doc_id", "text", *[_known(F.col("text"), k).alias(k) for k in PATTERNS])
        .select("doc_id", *PATTERNS, _candidates(F.col("text"), known).alias("candidates")), "secret-spans")

    limits = _dismissed(scanned, rate)
    limit = reduce(lambda rest, item: lambda size: F.when(size == item[0], F.lit(item[1])).otherwise(rest(size)),
                   limits.items(), lambda size: F.lit(LAST_BIN + 1))
    random = F.transform(F.filter("candidates", lambda c: c["bin"] < limit(c["size"])), lambda c: F.struct(
        F.lit("random").alias("kind"), c["start"].alias("start"), c["end"].alias("end")))

    order = {kind: i for i, kind in enumerate([*PATTERNS, "random"])}
    place = lambda kind: reduce(lambda rest, k: F.when(kind == k, F.lit(order[k])).otherwise(rest), order, F.lit(len(order)))
    listed = lambda spans: F.array_join(F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), place(s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return scanned.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.concat(known, random)).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the whole texts of all documents."""
    return find_secrets(read_table(spark, data_dir, "documents"))
