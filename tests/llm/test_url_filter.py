"""All URLs here are made up for the tests."""

from feedforge.llm.url_filter import Rule, example_urls, judge_urls, with_parts

RULES = [Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("allow", "example.org/es/good")]
URLS = {
    "https://A.Example.ORG/es/1?q=/x": ("a.example.org", "/es/1", "example.org/es/", "block"),
    "http://example.org/es/good-one#top": ("example.org", "/es/good-one", "example.org/es/good", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://x.org": ("x.org", "", None, None),
    "http://x.org?a=/b://c": ("x.org", "", None, None),
    "x.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
    "ftp://É.org/É": ("É.org", "/É", "org/", "allow"),
}


def test_parts_and_rules(spark):
    urls = spark.createDataFrame([(u, "old") for u in URLS], "url string, host string")
    for r in judge_urls(urls, example_urls(spark), RULES).collect():
        host, path, rule, verdict = URLS[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict)


def test_held_out_accuracy(spark):
    examples = with_parts(example_urls(spark))
    held_out = "pmod(xxhash64(split(host, '[.]example')[0]), 5) = 0"
    judged = judge_urls(examples.where(held_out).select("url", examples["verdict"].alias("label")), examples.where(f"not {held_out}"), [])
    assert judged.where("verdict = label").count() > 0.75 * judged.count()


def test_few_labels(spark):
    urls = spark.createDataFrame([("http://a.b/c",)], "url string")
    labels = spark.createDataFrame([("http://a.b/c", "block")], "url string, verdict string")
    assert judge_urls(urls, labels, []).first().verdict == "block"
    assert judge_urls(urls, labels.limit(0), []).first().verdict == "allow"
    assert judge_urls(urls.limit(0), labels).count() == 0
