import re
from urllib.parse import unquote

from metricmill.llm.queries import SITE_RULES, url_verdicts
from metricmill.llm.url_filter import SiteRule, Vocabulary, classify_urls
from tests.llm.support import collect_by_key, read_sample_rows
from tests.support import get_executed_plan, collect_sorted_rows


def collect_url_results(frame, urls, *classifier_args):
    return collect_by_key(
        classify_urls(frame([(url,) for url in urls], "url string"), *classifier_args),
        "url",
    )


def test_longest_matching_rule_takes_precedence(frame):
    expected = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "HTTP://WWW.Example.NET/en/casino?a#b": (
            "www.example.net",
            "/en/casino",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
        "http://example.net?to=http://a.org/fr/": ("example.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://É.org/fr/a\nb": ("É.org", "/fr/a\nb", "org/fr/", "allow"),
        "example.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    results = collect_url_results(frame, expected, SITE_RULES)
    assert {
        url: (r.host, r.path, r.rule, r.verdict) for url, r in results.items()
    } == expected


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(frame):
    expected = {
        "http://CASINO777.com/": "block",
        "http://a.com/%63asino": "block",
        "http://a.com/" + "x/" * 100_000 + "xxx": "block",
        "http://cheap-pills.com/": "block",
        "http://essex.com/adults-and-pillsbury": "allow",
        "http://pills.com/pills/pills": "allow",
        "http://free.com/cheap": "allow",
    }
    assert {
        url: row.verdict for url, row in collect_url_results(frame, expected).items()
    } == expected


def test_block_rule_wins_ties_and_empty_vocabulary_is_allowed(frame):
    rules = [SiteRule("allow", "a.com"), SiteRule("block", "a.com")]
    results = collect_url_results(
        frame, ["http://a.com/", "http://casino.com/"], rules, Vocabulary((), {})
    )
    assert [row.verdict for _, row in sorted(results.items())] == ["block", "allow"]


def test_handles_large_blocklist(frame):
    rules = [SiteRule("block", f"site{i}.com") for i in range(200_000)]
    rules.append(SiteRule("allow", "docs.site7.com", "/open/"))
    expected = {
        "http://site199999.com/": "site199999.com/",
        "http://site200000.com/": None,
        "http://docs.site7.com/closed/": "site7.com/",
        f"http://{'a.' * 100_000}docs.site7.com/open/1": "docs.site7.com/open/",
    }
    assert {
        url: row.rule
        for url, row in collect_url_results(frame, expected, rules).items()
    } == expected


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(frame):
    pages = frame(
        [("http://xxx.com/", 1, 2, 3)] * 2, "url string, host int, rule int, `a.b` int"
    )
    actual = collect_sorted_rows(
        classify_urls(pages), "host", "rule", "verdict", "`a.b`"
    )
    assert actual == [("xxx.com", None, "block", 3)] * 2
    assert classify_urls(pages.limit(0)).count() == 0


def test_query_scores_match_brute_force_term_search(spark, sample_dir):
    classified = url_verdicts(spark, sample_dir)
    vocabulary = Vocabulary()
    results = collect_by_key(classified, "page_id")
    for page in read_sample_rows(sample_dir, "pages"):
        tokens = re.findall("[a-z]+", unquote(page["url"]).lower())
        row = results[page["page_id"]]
        assert row.strict_hits == sum(token in vocabulary.strict for token in tokens)
        assert row.soft_weight == sum(
            vocabulary.soft.get(token, 0) for token in set(tokens)
        )
    assert any(row.verdict == "block" and row.rule is None for row in results.values())
    assert "Exchange" not in get_executed_plan(classified)
