"""Tests for URL rules and the template tree. All URLs are synthetic."""

from billweave.llm.url_templates import fit_template_tree, classify_urls
from billweave.llm.urls import ALLOW, BLOCK, UrlRule
from tests.llm.corpus import sort_rows, table, with_conflicting_columns

LABELLED_URL_SCHEMA = "url string, bad boolean"


def create_urls_df(spark, urls):
    return with_conflicting_columns(
        table(spark, "url string, host int", [(url, 0) for url in urls])
    )


def test_templates_generalise_merge_and_reject_by_purity(spark):
    shop_url = "https://shop.test"
    examples = [
        ("https://tiny.test/a", True),
        ("https://tiny.test/a", None),
        (None, False),
    ]
    for i in range(30):
        examples += [
            (f"{shop_url}/{section}/{i}.html", i % 15 == 0)
            for section in ("news", "blog")
        ]
        word = "x" * (i + 1)
        examples += [
            (f"{shop_url}/{section}/{word}/page/{i}", i > 0)
            for section in ("tag", "search")
        ]
        examples += [
            (f"https://spam.test/{'y' * (i + 1)}/0123456789abcdef{i:04x}", True)
        ]
    expected = [
        (f"{shop_url}/tag/unseen/page/999", "/{search+1}/*/page/{n}", BLOCK),
        (f"{shop_url}/search/x/page/1?q=2", "/{search+1}/*/page/{n}", BLOCK),
        (f"{shop_url}/news/999.html", "/{blog+1}/{n}.html", ALLOW),
        (f"{shop_url}/about", "/*", ALLOW),
        (
            "https://spam.test/new/123e4567-e89b-12d3-a456-426614174000",
            "/*/{id}",
            BLOCK,
        ),
        ("https://spam.test/", "/", BLOCK),
        ("https://tiny.test/a", "/*", ALLOW),
        ("https://unknown.test/tag", "/*", ALLOW),
    ]
    tree = fit_template_tree(table(spark, LABELLED_URL_SCHEMA, examples))
    classified_df = classify_urls(
        create_urls_df(spark, [url for url, *_ in expected]), tree, reject_purity=0.85
    )
    assert sort_rows(
        classified_df.select("url", "template", "verdict").collect()
    ) == sort_rows(expected)


def test_longest_matching_rule_takes_precedence_and_invalid_urls_have_empty_components(
    spark,
):
    rules = [UrlRule(BLOCK, "net"), UrlRule(ALLOW, "example.net", "/en/")]
    deep_path = "/d" * 50_000
    expected = [
        (
            "HTTP://A.Example.NET/en/1?x=/y#z",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", BLOCK),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?to=http://b.net/", "example.net", "", None, ALLOW),
        ("http://Émagnet/a\nb", "Émagnet", "/a\nb", None, ALLOW),
        (f"http://deep.test{deep_path}", "deep.test", deep_path, None, ALLOW),
        ("example.net/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    tree = fit_template_tree(table(spark, LABELLED_URL_SCHEMA, []))
    classified_df = classify_urls(
        create_urls_df(spark, [url for url, *_ in expected]), tree, rules
    )
    assert sort_rows(
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == sort_rows(expected)
    assert classify_urls(create_urls_df(spark, []), tree).count() == 0
