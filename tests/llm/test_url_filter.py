import re

import pytest

from soundledger.llm.url_filter import RULES, judged_urls, terms_in, url_verdicts_job, vocabulary


@pytest.mark.parametrize("url, want", [
    ("http://a.example.net/en/1?x=1", ("a.example.net", "/en/1", "example.net/en/", "allow")),
    ("http://casino.example.NET/en/", ("casino.example.net", "/en/", "example.net/en/", "allow")),
    ("http://a.example.net/de/1#top", ("a.example.net", "/de/1", "net/", "block")),
    ("https://example.com/de/", ("example.com", "/de/", "example.com/de/", "block")),
    ("https://myexample.com/de/", ("myexample.com", "/de/", None, "allow")),
    ("https://casino-win.org/fr/1", ("casino-win.org", "/fr/1", "org/fr/", "allow")),
    ("https://casino-win.org/en/1", ("casino-win.org", "/en/1", None, "block")),
    ("https://cheap-pills.org/", ("cheap-pills.org", "/", None, "block")),
    ("https://cheap-books.org/cheap", ("cheap-books.org", "/cheap", None, "allow")),
    ("https://winfreedom.org/essex", ("winfreedom.org", "/essex", None, "allow")),
    ("https://a.org?u=http://porn.org/", ("a.org", "", None, "allow")),
    ("http://example.net", ("example.net", "", None, "allow")),
    ("no address", ("", "", None, "allow")),
    ("", ("", "", None, "allow")),
    (None, ("", "", None, "allow")),
])
def test_verdicts(spark, url, want):
    row = judged_urls(spark.createDataFrame([(url, 1)], "url string, host int")).first()
    assert (row.judged.host, row.judged.path, row.judged.rule, row.judged.verdict) == want


def test_terms_need_boundaries():
    assert terms_in("free-bets.com/freebets/xxx1", ("free", "bets", "xxx")) == {"free", "bets"}
    assert terms_in("free.com", ()) == set()


def test_weights_add_up_over_different_terms(spark):
    urls = spark.createDataFrame([("http://a.org/red/red",), ("http://a.org/red/blue",), ("http://a.org/black",)], "url string")
    rows = judged_urls(urls, weights={"red": 0.4, "blue": 0.6, "black": 1.0}).select("judged.*").collect()
    assert [(r.verdict, r.strict, r.soft) for r in rows] == [
        ("allow", [], ["red"]), ("block", [], ["blue", "red"]), ("block", ["black"], [])]


def test_odd_rows(spark):
    long = "http://a.org/" + "word/" * 100_000
    urls = spark.createDataFrame([(long + "casino",), (long,), (long,)], "url string").selectExpr("*", "1 as judged", "2 as rule")
    out = judged_urls(urls)
    assert out.columns == ["url", "judged", "rule"]
    assert sorted(r.judged.verdict for r in out.collect()) == ["allow", "allow", "block"]
    assert judged_urls(urls.limit(0)).collect() == []


def plain_verdict(url, weights):
    """Host, path, rule and verdict of one address, one term after the other."""
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = []
    for verdict, rule in RULES:
        domain, start = rule.split("/", 1)
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            fitting.append((len(rule), rule, verdict))
    if fitting:
        return (host, path, *max(fitting)[1:])
    weight = sum(w for term, w in weights.items() if re.search(rf"(?<![^\W_]){re.escape(term)}(?![^\W_])", (host + path).lower()))
    return host, path, None, "block" if weight >= 1 else "allow"


def test_every_page_is_judged_as_term_by_term(spark, data_root):
    folder = "sf0.1"
    pages = spark.read.parquet(f"{data_root}/{folder}/pages.parquet").select("page_id", "url").collect()
    weights = vocabulary()
    want = sorted(((r.page_id, *plain_verdict(r.url, weights)) for r in pages), key=repr)
    got = url_verdicts_job(spark, f"{data_root}/{folder}").select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, got), key=repr) == want
    assert {r[4] for r in want} == {"allow", "block"}
