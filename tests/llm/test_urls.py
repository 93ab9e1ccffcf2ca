"""Test URL parsing, rule matching and templates. All hosts and URLs are synthetic."""

from pyspark.sql import functions as F

from tests.llm.corpus import table, values, with_conflicting_columns
from weirline.llm.queries import URL_RULES
from weirline.llm.urls import TemplateTree, longest_matching_rule, url_host, url_path

PAGES_SCHEMA = "url string, spam boolean, page_id long"


def classify_urls(spark, rows, tree=TemplateTree()):
    pages_df = with_conflicting_columns(table(spark, rows, PAGES_SCHEMA))
    result = tree.judge(pages_df, F.col("spam"))
    assert result.columns == [*pages_df.columns, "template", "purity", "rejected"]
    result = result.collect()
    assert len(result) == len(rows)
    return {row.url: (row.template, row.rejected) for row in result}


def test_extracts_host_path_and_longest_matching_rule(spark):
    expected = {
        None: ("", "", None),
        "example.net/en/": ("", "", None),
        "http://A.Example.NET/en/1?x=/de/#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net?u=http://a.org/fr/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "://É.org/fr/a\nb": ("É.org", "/fr/a\nb", "org/fr/"),
        "http://internet/": ("internet", "/", None),
    }

    def parse_and_match(url):
        host, path = url_host(url), url_path(url)
        return F.struct(
            host, path, longest_matching_rule(host, path, URL_RULES)["rule"]
        )

    assert (
        dict(zip(expected, values(spark, list(expected), parse_and_match), strict=True))
        == expected
    )


def test_templates_generalise_merge_and_reject(spark):
    slugs = [a + b for a in "ghijk" for b in "uvwxyz"]
    rows = [
        (f"http://a.test/ads/{n}.html", True if n < 10 else None) for n in range(30)
    ]
    rows += [
        (f"http://a.test/{prefix}/{n}", False)
        for prefix in ("news", "blog")
        for n in range(200)
    ]
    rows += [
        (f"http://b.test/tag/{slug}", True if slug < "i" else None) for slug in slugs
    ]
    rows += [("http://b.test/about", False)] * 12
    rows += [
        (f"http://c.test/{prefix}/{n}", True)
        for prefix in ("en", "de", "fr")
        for n in range(3)
    ]
    rows += [(f"http://c.test/es/{n}", None) for n in range(3)]
    rows += [
        ("http://d.test/ads/1.html", True),
        ("http://d.test/0123456789abcdef00", None),
    ]
    actual = classify_urls(spark, rows)
    assert actual["http://a.test/ads/29.html"] == ("/ads/{n}.html", True)
    assert not actual["http://a.test/news/1"][1]
    assert actual["http://b.test/tag/kz"] == ("/tag/*", True)
    assert actual["http://b.test/about"] == ("/about", False)
    assert actual["http://c.test/de/1"] == ("/*/{n}", True)
    assert actual["http://c.test/es/1"] == ("/es/{n}", False)
    assert actual["http://d.test/ads/1.html"] == ("/ads/{n}.html", False)
    assert actual["http://d.test/0123456789abcdef00"] == ("/{id}", False)


def test_handles_edge_case_urls_and_empty_input(spark):
    deep_url = "http://a.test" + "/x" * 20_000
    rows = [
        (None, None),
        (None, None),
        ("", False),
        ("http://a.test//", None),
        *[(deep_url, True)] * 9,
    ]
    actual = classify_urls(spark, rows, TemplateTree(max_depth=2))
    assert actual == {
        None: ("/", False),
        "": ("/", False),
        "http://a.test//": ("/", False),
    } | {deep_url: ("/x" * 20_000, True)}
    assert classify_urls(spark, []) == {}
