"""Tests for URL classification, compared with brute-force rule matching. All URLs are synthetic."""

import re
from itertools import product

import pytest

from tallydesk.llm import shuffles
from tallydesk.llm.queries import url_verdicts
from tallydesk.llm.sql import URL_VERDICTS
from tallydesk.llm.urls import RULE_SCHEMA, classify_urls
from tallydesk.session import create_literal_df, session_settings
from tests.compare import assert_same_rows, create_duckdb_connection
from tests.llm.corpus_data import add_conflicting_columns

HOSTS = [
    "net",
    "a.net",
    "B.A.net",
    "xa.net",
    "a.net.",
    "a.net:80",
    "u@a.net",
    "..net",
    "É.org",
    "",
    "c.b.a.net",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/x",
    "/english/a/b",
    "//en/",
    "?q=/en/",
    "/en/a/b/c#d",
    "/a\nb",
]
URLS = [
    *[f"http://{host}{path}" for host, path in product(HOSTS, PATHS)],
    *[
        None,
        "",
        "a.net/en/",
        "://",
        "x?y://a.net/en/://org/",
        "http://" + "s." * 20_000 + "a.net" + "/en" * 20_000,
    ],
]
RULES = [
    *[
        ("net", "/", "block"),
        ("A.net", "/en/", "allow"),
        ("a.net", "/en", "block"),
        ("b.a.net", "/e", "block"),
    ],
    *[
        ("org", None, "block"),
        ("org", "", "allow"),
        ("net", "/en/a/b/", "allow"),
        ("net", "/", "block"),
    ],
    *[
        (None, "/", "block"),
        ("a.net", "/english", None),
        ("c.b.a.net", "/en/a/b/c", "maybe"),
    ],
    *[(f"unused{i}.net", "/", "allow") for i in range(600)],
]


def brute_force_url_verdict(url: str | None) -> tuple:
    host, path = (
        url_match.groups()
        if (url_match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    valid_rules = [rule for rule in RULES if rule[0] and rule[2] in ("allow", "block")]
    normalized_rules = [
        (domain.lower(), path_prefix or "", verdict)
        for domain, path_prefix, verdict in valid_rules
    ]
    matching_rules = [
        (len(domain + path_prefix), verdict, len(domain), domain + path_prefix)
        for domain, path_prefix, verdict in normalized_rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
    return host, path, rule, verdict, url


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, url string")
    )


@pytest.mark.parametrize(("prefix_bytes", "broadcast"), [(4, "10m"), (1, "-1")])
def test_verdicts_do_not_depend_on_prefix_collisions_or_broadcasts(
    spark, monkeypatch, prefix_bytes, broadcast
):
    if broadcast == "-1":
        monkeypatch.setattr(shuffles, "BROADCAST_KEYS", 0)
    rows = [*enumerate(URLS), *[(1, URLS[1]), (1, URLS[13]), (None, URLS[13])] * 2]
    rules_df = add_conflicting_columns(create_literal_df(spark, RULES, RULE_SCHEMA))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        result_df = classify_urls(
            make_pages_df(spark, rows), rules_df, prefix_bytes=prefix_bytes
        )
        assert_same_rows(
            result_df,
            [(page_id, *brute_force_url_verdict(url)) for page_id, url in rows],
        )


def test_classify_urls_handles_empty_pages_or_rules(spark):
    assert classify_urls(
        make_pages_df(spark, []), create_literal_df(spark, RULES, RULE_SCHEMA)
    ).isEmpty()
    unmatched_df = classify_urls(
        make_pages_df(spark, [(1, "ftp://a/b")]),
        create_literal_df(spark, [], RULE_SCHEMA),
        default="block",
    )
    assert_same_rows(unmatched_df, [(1, "a", "/b", None, "block", "ftp://a/b")])


def test_url_verdicts_match_reference_sql_on_sample_data(spark, sample_data):
    with create_duckdb_connection(sample_data) as connection:
        assert_same_rows(
            url_verdicts(spark, sample_data), connection.sql(URL_VERDICTS).fetchall()
        )
