from tillroll.llm import components, url_blocks


def test_rules_fit_subdomains_and_the_longest_wins(spark):
    urls = {
        1: ("http://A.example.com/en/1?x=/y", "a.example.com", "/en/1", "example.com/en/", "block"), 2: ("https://www.example.com/en/2#t", "www.example.com", "/en/2", "www.example.com/en/", "allow"),
        3: ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"), 4: ("x://a.net/es/", "a.net", "/es/", "net/es/", "block"), 5: ("http://a.net/ess", "a.net", "/ess", None, "allow"),
        6: (None, "", "", None, "allow"), 7: ("a.net/es/", "", "", None, "allow"), 8: ("http://net?/es/", "net", "", None, "allow"), 9: ("http://É.NET/fr/a://b/", "É.net", "/fr/a://b/", "net/fr/", "block"),
    }
    pages = spark.createDataFrame([(i, u[0], None) for i, u in urls.items()], "page_id long, url string, html string")
    assert {r.page_id: tuple(r)[1:] for r in url_blocks.page_verdicts(pages).collect()} == {i: u[1:] for i, u in urls.items()}


def test_blocks_spread_to_aliases_unless_one_is_allowed(spark):
    link = '<link href="{}" rel=canonical>'.format
    pages = spark.createDataFrame([
        (1, "http://a.org/1", link("http://b.org/1")), (2, "http://b.org/1#top", '<META content="0; URL=http://x.net/es/9" HTTP-EQUIV="refresh">'),
        (3, "http://a.org/2", link("http://www.example.com/en/2")), (4, "http://b.org/2", link("http://a.org/2")), (5, "http://b.org/2", link("http://x.net/fr/2")),
        (6, "http://a.org/d/3", link("4?a=1&amp;b=2")), (7, "http://a.org/d/4?a=1&b=2", None), (8, "http://c.org", link("/k")), (9, "http://c.org/k", "")], "page_id long, url string, html string")
    redirects = spark.createDataFrame([("http://a.org/d/4?a=1&b=2", "http://q.net/es/")], "a string, b string")
    got = {r.page_id: r.verdict for r in url_blocks.page_verdicts(pages, redirects).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block", 7: "block", 8: "allow", 9: "allow"}


def test_components_match_a_plain_search(spark):
    import random

    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1040)] + [(5000, i) for i in range(4000, 4100)]
    root = {x: x for e in edges for x in e}

    def top(x):
        return x if root[x] == x else top(root[x])

    for a, b in edges:
        root[max(top(a), top(b))] = min(top(a), top(b))
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: top(x) for a, b in edges for x in (a, b) if a != b}
