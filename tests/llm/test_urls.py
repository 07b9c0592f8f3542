"""Tests for URL rules and their propagation to aliases. All URLs and pages are synthetic."""

import re
from collections import Counter

import pytest

from skysieve.llm import queries
from skysieve.llm.tables import SCHEMAS
from skysieve.llm.urls import UrlRule, extract_alias_links, filter_urls
from tests.llm.corpus import (
    add_conflicting_columns,
    runs_python,
    read_sample_rows,
    table,
    collect_row_counts,
)

PAGES_SCHEMA = SCHEMAS["pages"]
RULES = [UrlRule("block", "bad.test"), UrlRule("allow", "good.test")]


def make_canonical_link_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def compute_expected_url_verdict(page_id, url):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


@pytest.mark.parametrize("as_table", [False, True])
def test_filter_urls_handles_edge_cases(spark, as_table):
    urls = """
        example.org/es/ http://EXAMPLE.org/es/1 http://example.org/ES/ http://example.org/en/12
        http://notexample.org/es/ http://org/ http://org http://a.org?x=/ http://a.com#/de/
        http://a.com:80/de/ x://É.com/de/?u=http://b.org/ :// ://com/de/ http://a.com./de/
    """.split()
    urls += [None, "", "http://a.com/de/\nx", "http://a.com/fr/" + "x/" * 100_000]
    rows = [*enumerate(urls), (1, urls[1]), (None, urls[2])]
    pages_df = table(spark, [(*row, None) for row in rows], PAGES_SCHEMA)
    rules = queries.URL_RULES
    if as_table:
        invalid_rules = [
            ("block", "", ""),
            ("block", "org", None),
            ("deny", "example.org", "/"),
        ]
        rules = table(
            spark, rules * 2 + invalid_rules, "verdict string, host string, path string"
        )
    verdicts_df = filter_urls(
        add_conflicting_columns(pages_df, "host path rule own address source"), rules
    )
    assert collect_row_counts(verdicts_df.drop("alias_rule")) == Counter(
        compute_expected_url_verdict(*row) for row in rows
    )
    assert not runs_python(verdicts_df) and not runs_python(
        extract_alias_links(pages_df)
    )


def test_extracts_and_resolves_alias_links(spark):
    cases = {
        "<LINK href='//b.test/x#top' REL=canonical>": "https://b.test/x",
        '<meta http-equiv="Refresh" content="0; URL=\'/y?a=1&amp;b\'">': "https://a.test/y?a=1&b",
        make_canonical_link_html("z"): "https://a.test/p/q/z",
        make_canonical_link_html(".././z/..?k=../v"): "https://a.test/p/?k=../v",
        make_canonical_link_html("?page=1"): "https://a.test/p/q/r?page=1",
        f"<!-- {make_canonical_link_html('/no')} --><script>{make_canonical_link_html('/no')}</script>": None,
        '<link rel="stylesheet" href="/no"><a rel="canonical" href="/no">': None,
        "<link " * 50_000 + "<!--" * 50_000: None,
    }
    pages = [
        (n, f"https://a.test/p/q/r?n={n}#part", html) for n, html in enumerate(cases)
    ]
    pages += [
        (0, "http://a.test/?utm_source=x&k=1&gclid=2", None),
        (0, None, make_canonical_link_html("/no")),
    ]
    expected = [
        (f"https://a.test/p/q/r?n={n}", target)
        for n, target in enumerate(cases.values())
        if target
    ]
    expected.append((pages[-2][1], "http://a.test/?k=1"))
    assert collect_row_counts(
        extract_alias_links(table(spark, pages, PAGES_SCHEMA))
    ) == Counter(expected)


def test_block_verdict_propagates_to_aliases_unless_one_is_allowlisted(spark):
    cases = [
        (
            "http://mirror.test/1",
            make_canonical_link_html("https://WWW.bad.test/1"),
            "block",
            "bad.test/",
        ),
        (
            "http://bad.test/2",
            make_canonical_link_html("http://landing.test/"),
            "block",
            None,
        ),
        ("https://landing.test/?utm_medium=mail#top", "", "block", "bad.test/"),
        ("http://hop.test/0", None, "block", "bad.test/"),
        (
            "http://good.test/3",
            make_canonical_link_html("http://bad.test/3"),
            "allow",
            None,
        ),
        ("http://bad.test/3", "", "block", None),
        (
            "http://mirror.test/3",
            make_canonical_link_html("http://bad.test/3"),
            "allow",
            "good.test/",
        ),
        ("http://mirror.test/4", make_canonical_link_html("/5"), "allow", None),
        ("http://landing.test/?other", "", "allow", None),
    ]
    redirects = [
        (f"http://hop.test/{n}", f"http://hop.test/{n + 1}") for n in range(30)
    ]
    redirects += [
        ("http://hop.test/30", "http://bad.test/end"),
        (None, "http://bad.test/"),
        ("x", "y"),
    ]
    pages_df = table(
        spark, [(n, url, html) for n, (url, html, *_) in enumerate(cases)], PAGES_SCHEMA
    )
    verdicts_df = filter_urls(
        pages_df, RULES, table(spark, redirects, "source string, target string")
    )
    expected = Counter((n, *case[2:]) for n, case in enumerate(cases))
    assert (
        collect_row_counts(verdicts_df, "page_id", "verdict", "alias_rule") == expected
    )


def test_filter_urls_with_tied_rules_empty_inputs_and_invalid_verdict(spark):
    pages_df = table(spark, [(1, "http://bad.test/", "")], PAGES_SCHEMA)
    for rules in ([*RULES, UrlRule("allow", "bad.test")], []):
        assert collect_row_counts(filter_urls(pages_df, rules), "verdict") == {
            ("allow",): 1
        }
    assert filter_urls(pages_df.limit(0), RULES).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        filter_urls(pages_df, [UrlRule("deny", "bad.test")])


def test_url_verdicts_query_on_sample_pages(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages")
    expected = Counter(
        compute_expected_url_verdict(page["page_id"], page["url"]) for page in pages
    )
    assert (
        collect_row_counts(queries.url_verdicts(spark, sample_dir).drop("alias_rule"))
        == expected
    )
