"""URL rules and host reputation on made-up addresses."""

from llm.url_reputation import host_reputation, judge_urls

BLOCK, ALLOW = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]


def test_rules_and_reputation(spark):
    urls = [None, "", "no scheme", "://", "http://A.Example.NET/en/1?x#y", "http://example.net/fr/", "http://net", "http://net/", "http://badnet/",
            "https://m.example.com/de/1", "https://example.com/DE/1", "http://x.org/fr/a", "http://xorg/fr/", "http://É.org?q=/fr/",
            "http://spam.bad.com/1", "http://new.bad.com/", "http://fine.com/#a", "http://a.b\n/c://d"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    outcomes = [("spam.bad.com", False)] * 40 + [("worse.bad.com", False)] * 30 + [("fine.com", True)] * 60 + [(f"h{i}.com", True) for i in range(40)]
    outcomes = spark.createDataFrame([*outcomes, (None, True), ("fine.com", None)], "host string, good boolean")
    got = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, outcomes, BLOCK, ALLOW).orderBy("page_id").collect()]
    assert got == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/fr/", "net/", "block"), ("net", "", None, "allow"),
        ("net", "/", "net/", "block"), ("badnet", "/", None, "allow"), ("m.example.com", "/de/1", "example.com/de/", "block"),
        ("example.com", "/DE/1", None, "allow"), ("x.org", "/fr/a", "org/fr/", "allow"), ("xorg", "/fr/", None, "allow"),
        ("É.org", "", None, "allow"), ("spam.bad.com", "/1", None, "block"), ("new.bad.com", "/", None, "allow"),
        ("fine.com", "/", None, "allow"), ("a.b\n", "/c://d", None, "allow")]


def test_few_outcomes_lean_on_the_domain(spark):
    rows = [("a.bad.com", False)] * 50 + [("b.bad.com", True)] + [("a.good.com", True)] * 50 + [("b.good.com", True)]
    rows = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert rows["a.bad.com"].reputation < rows["b.bad.com"].reputation < rows["b.good.com"].reputation
    assert all(0 <= r.reputation <= r.upper for r in rows.values())


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, good boolean")
    assert [r.verdict for r in judge_urls(pages, none, [], []).collect()] == ["allow"]
    assert judge_urls(pages.limit(0), none, BLOCK, ALLOW).collect() == []
