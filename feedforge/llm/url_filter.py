"""Verdicts on URLs: rules first, and a logistic regression on hashed character n-grams for the rest."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.session import read_table, stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NGRAM_SIZES, FEATURES = (2, 3, 4), 1 << 14
#: The model is fitted on so many labelled URLs at most, chosen by hash.
TRAINING_ROWS = 20_000


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and for all paths with the same beginning."""

    verdict: str
    pattern: str

    @property
    def host(self) -> str:
        return self.pattern.split("/", 1)[0]

    @property
    def path(self) -> str:
        return "/" + self.pattern.split("/", 1)[1]


RULES = [Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"),
         Rule("allow", "com/fr/"), Rule("block", "com/de/")]


def with_parts(urls: DataFrame) -> DataFrame:
    """Add host (A to Z in lower case) and path of ``url``; both are empty without a ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), "^[^/?#]*", 0)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), "^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.translate(host, UPPER, LOWER), "path": path})


def with_rule(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add the longest rule that fits host and path, and its verdict; both are null without one."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.pattern)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, F.lit(r.pattern)).otherwise(rule), F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    return urls.withColumns({"rule": rule, "verdict": verdict})


def _ngrams(text: Column, mark: str) -> Column:
    """Character n-grams of a text with its ends marked, so that they differ from those of other parts."""
    text = F.concat(F.lit("^"), text, F.lit("$"))
    every = lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(text) - n + 1)),
                                  lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))
    return F.concat(*[every(n) for n in NGRAM_SIZES])


def _features(urls: DataFrame) -> DataFrame:
    terms = urls.withColumn("_terms", F.array_distinct(F.concat(_ngrams(F.col("host"), "h"), _ngrams(F.col("path"), "p"))))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_terms", outputCol="_features").transform(terms).drop("_terms")


def judge_urls(urls: DataFrame, labelled: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Add host, path, rule, verdict (allow or block) and blocked_odds to ``urls``.

    The longest rule that fits decides. Other URLs are judged by a logistic regression that is trained on
    ``labelled`` (url, verdict), at most 20,000 rows of it; blocked_odds is its probability of ``block``. If the
    labels know a single verdict, that one holds for all; without labels, URLs are allowed. A null url has
    an empty host and path and is judged as such. Rows are judged one by one; other columns are kept.
    """
    known = with_parts(labelled.where("verdict in ('allow', 'block')").select("url", "verdict")).select(
        "host", "path", (F.col("verdict") == "block").cast("double").alias("label"))
    known = stage(known.orderBy(F.xxhash64("host", "path"), "label").limit(TRAINING_ROWS), "labelled-urls")
    classes = [r["label"] for r in known.select("label").distinct().collect()]

    judged = with_rule(with_parts(urls.drop("host", "path", "rule", "verdict", "blocked_odds")), rules)
    if len(classes) < 2:
        judged = judged.withColumn("blocked_odds", F.lit(classes[0] if classes else 0.0))
    else:
        model = LogisticRegression(featuresCol="_features", probabilityCol="_odds", rawPredictionCol="_raw", predictionCol="_class",
                                   maxIter=50, regParam=0.001).fit(_features(known))
        judged = model.transform(_features(judged)).withColumn("blocked_odds", vector_to_array("_odds")[1]).drop(
            "_features", "_odds", "_raw", "_class")
    return judged.withColumn("verdict", F.coalesce("verdict", F.when(F.col("blocked_odds") >= 0.5, "block").otherwise("allow")))


#: Words in the host names of sites that a corpus should leave out, and of sites like those it wants.
BLOCKED_WORDS = """adserver ads track tracker popup banner clickbait casino poker slots jackpot roulette betting bets win free-spins lottery
pills viagra pharma cheap-meds diet-pills steroids adult porn xxx sex escort cams nude dating-now spam link-farm seo-links backlinks
payday-loans quick-cash crypto-profit warez cracks keygen torrent malware phishing fake-shop replica-watches""".split()
WANTED_WORDS = """news daily times herald tribune library archive museum gallery theatre orchestra university college school institute
research science physics chemistry biology history heritage geography weather climate garden nature forest river mountain ocean travel
transport railway city village council parliament court law health hospital clinic kitchen recipes bakery coffee sports football tennis
chess music guitar books reader writer poetry story letters language dictionary translation software developer linux python docs manual
forum community family children parents animals birds horse cats photo design architecture furniture house energy solar water harbour
thread other northern another there this that then other weather together rather the and with from which ending meeting reading""".split()


def example_urls(spark: SparkSession) -> DataFrame:
    """A small labelled table (url, verdict): each word as the host name of sites that differ in nothing else."""
    shapes = ["https://www.{}.example.com/en/1234", "http://{}.example.net/de/77.html", "https://m.{}.example.org/fr/", "https://blog.{}.example.com/es/905"]
    rows = [(shape.format(word), verdict) for words, verdict in ((BLOCKED_WORDS, "block"), (WANTED_WORDS, "allow"))
            for word in words for shape in shapes]
    return spark.createDataFrame(rows, "url string, verdict string")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages judged by their URL, by the rules above and a model of the example URLs."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), example_urls(spark))
