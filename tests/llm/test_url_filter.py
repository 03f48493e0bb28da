"""Test URL verdicts against brute-force rule matching, and the filter cascade against exact set membership."""

import random
import re

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import make_documents_df, with_conflicting_columns
from wavetally.llm import jobs
from wavetally.llm.cascade import build_cascade, cascade_contains
from wavetally.llm.url_filter import RULE_SCHEMA, apply_url_rules

PAGES_SCHEMA = "page_id bigint, url string"


def reference_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        (host, path, best_rule[0] + best_rule[1], best_rule[2])
        if best_rule
        else (host, path, None, "allow")
    )


def test_cascade_is_compact_and_exact_over_its_universe(spark):
    keys = np.array([f"key {i}" for i in range(60_000)], object)
    members_df = make_documents_df(
        spark, [(key,) for key in keys[::10]] + [("outside",)], "key string"
    )
    universe_df = make_documents_df(
        spark, [([key, "key 1"],) for key in keys], "keys array<string>"
    )
    levels = build_cascade(members_df, universe_df, len(keys))
    assert len(levels) >= 3 and levels[0].passes(keys).sum() > 6000
    assert np.flatnonzero(cascade_contains(levels, keys)).tolist() == list(
        range(0, len(keys), 10)
    )
    assert sum(level.words.nbytes for level in levels) < 2 * 6000


def test_verdicts_match_known_values(spark):
    expected = {
        "https://A.Example.NET/en/x?next=/de/#top": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://example.net?/en/": ("example.net", "", None, "allow"),
        "https://internet/": ("internet", "/", None, "allow"),
        "https://É..org/fr/\n://net/": ("É..org", "/fr/\n://net/", "org/fr/", "allow"),
        "://example.com/de/"
        + "x"
        * 100_000: ("example.com", "/de/" + "x" * 100_000, "example.com/de/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        make_documents_df(spark, [(None, url) for url in expected] * 2, PAGES_SCHEMA)
    )
    rules = [
        *jobs.SITE_RULES,
        *jobs.SITE_RULES,
        (None, "", "block"),
        ("internet", "/", None),
    ]
    verdicts_df = apply_url_rules(
        pages_df, make_documents_df(spark, rules, RULE_SCHEMA)
    )
    assert_same_rows(
        verdicts_df, [(None, *verdict) for verdict in expected.values()] * 2
    )


@pytest.mark.parametrize("cascade_bytes", [1 << 20, 500])
def test_large_rule_set_matches_reference_without_join_or_shuffle(
    spark, capsys, cascade_bytes
):
    rng = random.Random(7)

    def generate_host_and_path(label_count_range, path_length_range):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c", "d"], k=rng.randint(*label_count_range))
        )
        return host, "/" + "".join(
            rng.choices("xy/", k=rng.randint(*path_length_range))
        )

    rules = [
        (*generate_host_and_path((2, 3), (0, 3)), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    pages = [
        (page_id, "http://" + "".join(generate_host_and_path((1, 4), (0, 5))))
        for page_id in range(1500)
    ]
    verdicts_df = apply_url_rules(
        make_documents_df(spark, pages, PAGES_SCHEMA),
        make_documents_df(spark, rules, RULE_SCHEMA),
        "allow",
        cascade_bytes,
    )
    assert_same_rows(
        verdicts_df,
        [(page_id, *reference_verdict(url, rules)) for page_id, url in pages],
    )
    verdicts_df.explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)


def test_empty_tables(spark):
    pages_df = make_documents_df(spark, [(1, "http://a.net")], PAGES_SCHEMA)
    rules_df = make_documents_df(spark, [("NET", None, "allow")], RULE_SCHEMA)
    assert apply_url_rules(pages_df, rules_df, "block").collect() == [
        (1, "a.net", "", "net", "allow")
    ]
    assert apply_url_rules(pages_df, rules_df.limit(0), "block").collect() == [
        (1, "a.net", "", None, "block")
    ]
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()


def test_report(spark, typical_dir, stated):
    assert_same_rows(
        jobs.url_verdicts(spark, typical_dir), stated(jobs.URL_VERDICTS_SQL)
    )
