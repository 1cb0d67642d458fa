import random
import re

from fieldhouse.llm import url_filter
from fieldhouse.llm.url_filter import judge_urls, page_verdicts

PAGES = "page_id long, url string, rule string, host int"  # the last two clash with result columns
RULES = "verdict string, rule string"


def brute_force(url, rules):
    """(host, path, rule, verdict) by trying every rule."""
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), found[1]) if found else ""
    path = found[2] if found else ""
    best = None
    for verdict, rule in rules:
        place, start = rule.split("/", 1)
        if ("." + host).endswith("." + place) and path.startswith("/" + start):
            best = max(best or (0,), (len(rule), place.count("."), verdict == "block", rule, verdict))
    return (host, path, *best[-2:]) if best else (host, path, None, "allow")


def judged(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "clash", 1) for i, u in enumerate(urls)], PAGES)
    found = judge_urls(pages, spark.createDataFrame(rules, RULES)).orderBy("page_id").collect()
    return [tuple(r)[1:] for r in found]


def test_odd_urls(spark, tmp_path):
    urls = [None, "", "no address", "http://", "http://ORG/", "https://Example.Org", "x://a.example.org/es/1?q=/#", "ftp://example.org/es",
            "https://badexample.org/es/", "https://example.org/en/12", "https://a.b.com/de/#top", "https://com/de/x", "http://com/fr/://org/",
            "HTTP://É.COM/DE/", "http://a.com?x=/de/", "http://a.com#/de/", "file:///de/", "\nhttp://x.org\n/a\nb", "https://" + "a." * 5000 + "com/de/"]
    rows = [(i, u, "") for i, u in enumerate(urls)] + [(0, None, "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = [tuple(r) for r in page_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()]
    assert got == sorted([(i, *brute_force(u, url_filter.RULES)) for i, u, _ in rows], key=lambda r: r[0])


def test_long_lists_equal_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    hosts = [".".join(draw.choices("abcdefgh", k=draw.randint(1, 4))) for _ in range(600)]
    urls = [f"http://{draw.choice(hosts)}/{''.join(draw.choices('xyz/', k=draw.randint(0, 5)))}" for _ in range(3000)]
    rules = [(draw.choice(["allow", "block"]), f"{draw.choice(hosts)}/{''.join(draw.choices('xyz/', k=draw.randint(0, 3)))}") for _ in range(500)]
    levels = []
    add_level = url_filter.add_level

    def add_weak_level(cascade, keys, count, rate):
        add_level(cascade, keys, count, 0.5)  # many keys are mistaken, so that many levels are needed
        levels.append(len(cascade.levels))

    want = [brute_force(u, rules) for u in urls]
    assert judged(spark, urls, rules) == want
    monkeypatch.setattr(url_filter, "add_level", add_weak_level)
    assert judged(spark, urls, rules) == want
    assert max(levels) > 4


def test_no_rules_and_no_pages(spark):
    assert judged(spark, ["http://a.org/x"], []) == [("a.org", "/x", None, "allow")]
    assert judged(spark, [], [("block", "org/")]) == []
