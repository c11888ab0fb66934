"""Address rules and the blocks that aliases inherit."""

from minutebars.llm.urls import alias_links, judge

RULES = [("org", "/", "allow"), ("bad.org", "/", "block"), ("bad.org", "/ok", "allow"), ("com", "/x/", "block")]


def verdicts(spark, urls, links=(), html=()):
    pages = spark.createDataFrame([(i, u, dict(html).get(i), "z") for i, u in enumerate(urls)],
                                  "page_id long, url string, html string, host string")
    edges = spark.createDataFrame(list(links), "url string, target string") if links else alias_links(pages)
    found = judge(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"), edges)
    return [tuple(r)[1:] for r in sorted(found.collect())]


def test_longest_rule_wins_on_all_subdomains(spark):
    urls = ["http://A.Bad.ORG/no?x", "http://bad.org/ok/1#a", "https://notbad.org/", "http://org", "http://b.com/x/y",
            "http://b.com/x", None, "no address", "", "x://", "http://b.com?u=http://bad.org/"]
    assert verdicts(spark, urls) == [
        ("a.bad.org", "/no", "bad.org/", "block"), ("bad.org", "/ok/1", "bad.org/ok", "allow"),
        ("notbad.org", "/", "org/", "allow"), ("org", "", None, "allow"), ("b.com", "/x/y", "com/x/", "block"),
        ("b.com", "/x", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("b.com", "", None, "allow")]


def test_aliases_inherit_blocks_unless_one_is_allowed(spark):
    urls = ["http://a.net/1?s=1#top", "http://b.net/", "http://bad.org/q", "http://c.net/", "http://d.net/", "http://e.net/"]
    links = [("http://a.net/1?s=1", "https://b.net/"), ("http://b.net/", "http://bad.org/q"), (None, "http://b.net/"),
             ("http://c.net/", "http://bad.org/z"), ("http://c.net/", "http://good.org/"), ("http://d.net/", "http://d.net/")]
    assert [v[-1] for v in verdicts(spark, urls, links)] == ["block", "block", "block", "allow", "allow", "allow"]


def test_pages_that_differ_in_their_query_are_no_aliases(spark):
    urls = ["http://a.net/i?id=1", "https://A.net/i?id=1#x", "http://a.net/i?id=2", "http://a.net/i", "http://a.net/i?n=1&m=2"]
    html = {0: "<link rel=canonical href=http://bad.org/q>", 2: "<link rel=canonical href='?id=3'>",
            3: "<link rel=canonical href='?n=1&amp;m=2'>"}
    assert [v[-1] for v in verdicts(spark, urls, html=html.items())] == ["block", "block", "allow", "allow", "allow"]
    html[4] = html[0]
    assert [v[-1] for v in verdicts(spark, urls, html=html.items())] == ["block", "block", "allow", "block", "block"]


def test_links_come_from_the_pages(spark):
    html = {0: "<LINK href='/q' rel='canonical'>", 1: '<meta http-equiv="refresh" content="0; URL=http://bad.org/q">',
            2: '<link rel=canonical href="next">', 3: "<link rel=stylesheet href=//bad.org/q>"}
    urls = ["http://a.net/1", "http://a.net/q", "http://a.net/f/g", "http://b.net/", "http://a.net/f/next"]
    assert [v[-1] for v in verdicts(spark, urls, html=html.items())] == ["block", "block", "allow", "allow", "allow"]
