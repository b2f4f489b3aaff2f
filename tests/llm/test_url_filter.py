"""Test URL filtering against brute-force rule matching. All URLs are synthetic."""

from random import Random

import pytest

from airtally.llm import queries, queries_sql
from airtally.llm.url_filter import classify_urls
from tests.llm.corpus import create_df, run_sql, with_conflicting_columns
from tests.support import assert_same_rows, rows


def run_url_filter(spark, pages, rules, **options):
    pages_df = with_conflicting_columns(
        create_df(spark, pages, "page_id bigint, url string")
    )
    rules_df = with_conflicting_columns(
        create_df(spark, rules, "host string, path string, verdict string")
    )
    return rows(classify_urls(pages_df, rules_df, **options))


def test_host_path_and_precedence_edge_cases(spark):
    cases = {
        "https://A.Example.NET/en/x?y=/z#w": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://net.example/": ("net.example", "/", None, "allow"),
        "://net/a\nb://org/fr/": ("net", "/a\nb://org/fr/", "net/", "block"),
        "x://É..ORG/fr/é": ("É..org", "/fr/é", "org/fr/", "allow"),
        f"x://{'a.' * 50_000}net{'/b' * 50_000}": (
            f"{'a.' * 50_000}net",
            "/b" * 50_000,
            "net/",
            "block",
        ),
        "file:///net/": ("", "/net/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [*enumerate(cases), *enumerate(cases), (None, "x://net/")]
    actual = [row[1:] for row in run_url_filter(spark, pages, queries.URL_RULES)]
    assert actual == [*cases.values(), ("net", "/", "net/", "block")]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_full_digest_resolves_hash_prefix_collisions(spark, broadcast_bytes):
    rng = Random(0)

    def generate_host_and_path(max_length):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_length)))
        return host, "".join(
            ["/", *rng.choices("xy/", k=max_length)][: rng.randint(0, max_length)]
        )

    rules = [
        (*generate_host_and_path(4), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = [generate_host_and_path(6) for _ in range(500)] + [("c", "/")]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))

    pages = [
        (page_id, f"http://{host}{path}") for page_id, (host, path) in enumerate(urls)
    ]
    options = {
        "default": "block",
        "prefix_bytes": 1,
        "broadcast_bytes": broadcast_bytes,
    }
    assert run_url_filter(spark, pages, rules, **options) == expected


def test_invalid_rules_never_match_and_null_path_matches_any_path(spark):
    rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("a", "/", None),
        ("a", "b/", "block"),
    ]
    pages = [(0, "x:///"), (1, "x://a/"), (2, "x://ab/"), (3, "x://c")]
    assert [row[-1] for row in run_url_filter(spark, pages, rules)] == ["allow"] * 4
    assert run_url_filter(spark, pages[3:], [("C", None, "block")]) == [
        (3, "c", "", "c", "block")
    ]
    assert run_url_filter(spark, [], queries.URL_RULES) == []


def test_query_matches_reference_sql(spark, samples):
    expected = run_sql(samples / "sf0.1", "pages", queries_sql.URL_VERDICTS)
    assert_same_rows(queries.url_verdicts(spark, str(samples / "sf0.1")), expected)
