"""Rules and path templates on invented addresses."""

from pyspark.sql import functions as F

from postlens.llm import url_filter

SCHEMA = "page_id long, url string, good boolean, host string"


def test_longest_rule_wins(spark):
    urls = {
        "http://A.Example.com/en/1": ("example.com/en/", "block"),
        "https://www.example.com/en/1?x=/": ("www.example.com/en/", "allow"),
        "https://x.com": (None, "allow"),
        "http://notexample.com/en/": ("com/", "allow"),
        "http://b.net/fr/#a": ("net/fr/", "block"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None, "clash") for i, u in enumerate(urls)], SCHEMA)
    found = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.RULES).collect()}
    assert [(found[i].rule, found[i].verdict) for i in range(len(urls))] == list(urls.values())
    assert (found[0].host, found[0].path) == ("a.example.com", "/en/1")
    assert (found[6].host, found[6].path) == ("", "")


def test_templates_of_bad_pages_are_blocked(spark):
    rows = [(i, f"http://h.org/good/{i}", i % 2 == 0 or None, "") for i in range(60)]
    rows += [(100 + i, f"http://h.org/bad/{i}", False if i % 2 else None, "") for i in range(60)]
    pages = spark.createDataFrame(rows, SCHEMA)
    found = url_filter.judge_urls(pages, []).groupBy("template", "verdict").agg(F.count("*")).collect()
    assert {tuple(r) for r in found} == {("/good/*", "allow", 60), ("/bad/*", "block", 60)}
    empty = spark.createDataFrame([], SCHEMA)
    assert url_filter.judge_urls(empty, url_filter.RULES).count() == 0


def test_deep_paths_have_wildcards_too(spark):
    rows = [(i, f"http://h.org/a/b/c/d/e/f/{i}/g", None, "") for i in range(60)]
    rows += [(100 + i, f"http://h.org/a/b/only/{i}/x/y", None, "") for i in range(3)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, SCHEMA), []).groupBy("template").count().collect()
    assert {tuple(r) for r in found} == {("/a/b/c/d/e/f/*/g", 60), ("/a/b/*/*/*/*", 3)}


def test_branches_with_like_shares_are_merged(spark):
    labels = {"a": (10, 0), "b": (12, 1), "c": (40, 38), "d": (30, 30), "e": (0, 0), "f": (50, 25)}  # labelled, good
    rows = [("h", f"/x/{t}", i < good) for t, (n, good) in labels.items() for i in range(n)]
    rows += [("h", "/x/e", None)] * 20
    pages = spark.createDataFrame(rows, "host string, template string, good boolean")
    found = {r.template[3:]: r.purity for r in url_filter.template_purity(pages, strength=10.0).collect()}
    all_n, all_good = 142, 94
    host = (all_good + 10 * all_good / all_n) / (all_n + 10)
    expected = {
        **dict.fromkeys("ab", (1 + 10 * host) / (22 + 10)),
        **dict.fromkeys("cd", (68 + 10 * host) / (70 + 10)),
        "e": (all_good + 10 * host) / (all_n + 10),
        "f": (25 + 10 * host) / (50 + 10),
    }
    assert {t: round(p, 9) for t, p in found.items()} == {t: round(p, 9) for t, p in expected.items()}
