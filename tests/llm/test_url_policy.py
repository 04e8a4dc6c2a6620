from ratinglab.llm.jobs import URL_RULES
from ratinglab.llm.url_policy import judge_urls

SCHEMA = "page_id long, url string, html string, host string"


def judged(spark, pages, redirects=None):
    df = spark.createDataFrame([(i, u, h, "clash") for i, (u, h) in enumerate(pages)], SCHEMA)
    if redirects is not None:
        redirects = spark.createDataFrame(redirects, "source string, target string")
    return [tuple(r)[1:] for r in sorted(judge_urls(df, URL_RULES, redirects).collect())]


def test_hosts_paths_and_longest_rules(spark):
    pages = [("https://Shop.Example.COM/en/1?x=/es/", None), ("http://www.example.com/en/", ""),
             ("http://a.www.example.com/en/2#top", None), ("http://badexample.com/en/1", None),
             ("https://x.net/es/1", None), ("https://x.net/ES/1", None), ("ftp://net/fr/", None),
             ("https://example.com?q=1", None), ("example.com/en/", None), (None, None), ("", None),
             ("x://y.org#a/b", None), ("http://a.com/x://b.net/es/", None)]
    assert judged(spark, pages) == [
        ("shop.example.com", "/en/1", "example.com/en/", "block", "rule"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow", "rule"),
        ("a.www.example.com", "/en/2", "www.example.com/en/", "allow", "rule"),
        ("badexample.com", "/en/1", "com/", "allow", "rule"),
        ("x.net", "/es/1", "net/es/", "block", "rule"),
        ("x.net", "/ES/1", None, "allow", "default"),
        ("net", "/fr/", "net/fr/", "block", "rule"),
        ("example.com", "", None, "allow", "default"),
        ("", "", None, "allow", "default"), ("", "", None, "allow", "default"), ("", "", None, "allow", "default"),
        ("y.org", "", None, "allow", "default"),
        ("a.com", "/x://b.net/es/", "com/", "allow", "rule")]


def test_blocks_follow_links_and_an_explicit_allow_wins(spark):
    # Invented markup.
    pages = [("http://a.org/1", '<link rel="canonical" href="https://b.net/es/9">'),
             ("https://a.org/2#x", "<META HTTP-EQUIV=refresh CONTENT='0; URL=/1'>"),
             ("http://c.org/1", '<link href="//b.net/fr/1" rel=canonical>'),
             ("http://c.org/2", None), ("http://d.org/", '<a href="https://b.net/es/9">canonical</a>')]
    redirects = [("http://c.org/1", "http://c.org/2"), ("http://c.org/2", "http://www.example.com/en/"), (None, "http://d.org/")]
    got = judged(spark, pages, redirects)
    assert [r[3:] for r in got] == [("block", "alias"), ("block", "alias"), ("allow", "alias"), ("allow", "alias"), ("allow", "default")]


def test_no_pages(spark):
    assert judged(spark, []) == []
