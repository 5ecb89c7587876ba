from fleetlake.llm.url_filter import judge_urls

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "com/de/"))
CASES = [  # url, host, path, rule, verdict
    (None, "", "", None, "allow"),
    ("no-scheme/porn", "", "", None, "block"),
    ("http://A.Example.ORG/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("http://example.org/porn", "example.org", "/porn", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://org?x", "org", "", None, "allow"),
    ("https://x.com/de/a://b", "x.com", "/de/a://b", "com/de/", "block"),
    ("https://x.net/free-casino-bonus", "x.net", "/free-casino-bonus", None, "block"),
    ("https://x.net/casino-casino-casino", "x.net", "/casino-casino-casino", None, "allow"),
    ("https://sussex.net/adults/freedom/bets", "sussex.net", "/adults/freedom/bets", None, "allow"),
    ("", "", "", None, "allow"),
]


def test_rules_and_terms(spark):
    rows = [(i, c[0], "own", "own") for i, c in enumerate(CASES)]
    pages = spark.createDataFrame(rows, "page_id long, url string, fit string, host string")
    found = judge_urls(pages, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [c[1:] for c in CASES]
    assert judge_urls(pages.limit(0), RULES).count() == 0
