"""Tests for applying effective-dated URL filter rules to crawl captures. All URLs are synthetic."""

import random
from datetime import date, datetime, timedelta

from keepline.llm.url_filters import ACTIONS, apply_url_rules, build_validity_intervals

FILTER_RULE_SCHEMA = "pattern string, action string, category string, effective_on date"
CAPTURE_SCHEMA = "day int, url string, fetched_at timestamp_ntz"


def date_on_day(day_offset):
    return date(2023, 12, 30) + timedelta(day_offset)


def noon_on_day(day_offset):
    return datetime(2023, 12, 30, 12) + timedelta(day_offset)


def test_builds_validity_intervals_from_rule_changelog(spark):
    rules = [
        ("a.test", "block", "spam", date_on_day(0)),
        ("HTTP://A.test./", " Block", "spam", date_on_day(1)),
        ("a.test", "remove", None, date_on_day(3)),
        ("*.a.test", "allow", None, date_on_day(5)),
        ("a.test", "block", "ads", date_on_day(5)),
        ("a.test", "block", "ads", date_on_day(5)),
        *[
            (None, "block", "x", date_on_day(0)),
            ("/path", "block", "x", date_on_day(0)),
            ("b.test", None, "x", date_on_day(0)),
        ],
        *[
            ("b.test", "watch", "x", date_on_day(0)),
            ("b.test", "block", "x", None),
            ("b.test", "remove", "x", date_on_day(0)),
        ],
    ]
    intervals = (
        build_validity_intervals(spark.createDataFrame(rules, FILTER_RULE_SCHEMA))
        .orderBy("valid_from")
        .collect()
    )
    assert intervals == [
        ("a.test", "block", "spam", date_on_day(0), date_on_day(3)),
        ("a.test", "block", "ads", date_on_day(5), None),
    ]


def test_rules_match_by_host_path_and_validity_interval(spark):
    rules = [
        (pattern, "block", None, date_on_day(1))
        for pattern in ("a.test", "b.test/ads", "10.0.0.1", "0.2", "[::1]")
    ]
    rules += [
        ("ok.a.test", "allow", None, date_on_day(1)),
        ("a.test", "remove", None, date_on_day(9)),
    ]
    cases = [
        ("https://user:x@M.A.test.:8080/p?q#f", noon_on_day(1), True),
        ("a.test", datetime(2023, 12, 31), True),
        ("a.test", datetime(2023, 12, 30, 23, 59, 59), False),
        ("a.test", noon_on_day(9), False),
        ("http://x.ok.a.test", noon_on_day(2), False),
        ("http://nota.test/a.test?u=http://x@a.test", noon_on_day(2), False),
        ("http://b.test/ads/1", noon_on_day(5000), True),
        ("http://b.test/adsense", noon_on_day(2), False),
        ("http://10.0.0.1/", noon_on_day(2), True),
        ("http://10.0.0.2/", noon_on_day(2), False),
        ("http://[::1]:80/", noon_on_day(2), True),
        ("http://" + "x." * 20_000 + "a.test" + "/y" * 20_000, noon_on_day(2), True),
        *[
            (None, noon_on_day(2), False),
            ("", noon_on_day(2), False),
            ("a.test", None, False),
        ],
    ]
    rows = [(i, url, fetched_at) for i, (url, fetched_at, _) in enumerate(cases)] * 2
    captures_df = spark.createDataFrame(rows, CAPTURE_SCHEMA).selectExpr(
        "*", "1 AS pattern", "2 AS blocked", "3 AS row"
    )
    result_df = apply_url_rules(
        captures_df, spark.createDataFrame(rules, FILTER_RULE_SCHEMA)
    )
    assert result_df.columns == [
        "day",
        "url",
        "fetched_at",
        "pattern",
        "row",
        "host",
        "blocked",
        "rule",
    ]
    assert [row.blocked for row in result_df.orderBy("day").collect()] == [
        case[2] for case in cases for _ in range(2)
    ]


def test_frequent_rule_changes_and_skewed_hosts_match_changelog_replay(
    spark, as_if_large
):
    rng = random.Random(7)
    hosts = ["test", *["a.test"] * 4, "b.a.test", "c.b.a.test", "d.test"]
    paths = ["", "", "/x", "/x/y", "/z"]
    rule_changes = [
        tuple(map(rng.choice, (hosts, paths, ACTIONS, range(0, 800, 20))))
        for _ in range(300)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(-20, 1200, 10))
        for _ in range(500)
    ]

    def resolve_expected_rule(host, path, fetch_day):
        latest_actions = {}
        for domain, prefix, action, effective_day in sorted(
            rule_changes, key=lambda change: (change[3], ACTIONS.index(change[2]))
        ):
            if (
                effective_day <= fetch_day
                and f".{host}".endswith(f".{domain}")
                and f"{path}/".startswith(f"{prefix}/")
            ):
                latest_actions[len(domain), len(prefix), domain + prefix] = action
        most_specific_key = max(
            (key for key, action in latest_actions.items() if action != "remove"),
            default=None,
        )
        return most_specific_key and (
            most_specific_key[2],
            latest_actions[most_specific_key] == "block",
        )

    rule_rows = [
        (domain + prefix, action, None, date_on_day(effective_day))
        for domain, prefix, action, effective_day in rule_changes
    ]
    capture_rows = [
        (i, f"http://{host}{path}", noon_on_day(fetch_day))
        for i, (host, path, fetch_day) in enumerate(captures)
    ]
    result_df = apply_url_rules(
        spark.createDataFrame(capture_rows, CAPTURE_SCHEMA),
        spark.createDataFrame(rule_rows, FILTER_RULE_SCHEMA),
    ).orderBy("day")
    actual = [
        row.rule and (row.rule.pattern, row.blocked) for row in result_df.collect()
    ]
    assert actual == [resolve_expected_rule(*capture) for capture in captures]


def test_empty_rules_block_nothing_and_empty_captures_return_no_rows(spark):
    captures_df = spark.createDataFrame(
        [(1, "a.test/x", noon_on_day(0))], CAPTURE_SCHEMA
    )
    rules_df = spark.createDataFrame(
        [("a.test", "block", None, date_on_day(0))], FILTER_RULE_SCHEMA
    )
    assert [
        row.blocked for row in apply_url_rules(captures_df, rules_df.limit(0)).collect()
    ] == [False]
    assert apply_url_rules(captures_df.limit(0), rules_df).isEmpty()
