"""Tests for URL rule matching against a brute-force reference implementation."""

import random

from scoregap.llm.url_rules import apply_url_rules
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import table, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_matches_nested_rules_across_partitions_with_skewed_host(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "a-b", "é", ""], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    host_paths = [
        (
            generate_host_and_path()
            if page_id % 3
            else ("b.a", generate_host_and_path()[1])
        )
        for page_id in range(3000)
    ]

    def find_expected_match(host: str, path: str) -> tuple:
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
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "review")
        )

    pages_df = table(
        spark,
        [
            (page_id, f"http://{host}{path}?q#f")
            for page_id, (host, path) in enumerate(host_paths)
        ],
        PAGES_SCHEMA,
    )
    result_df = apply_url_rules(
        add_conflicting_columns(pages_df, "host", "key", "verdict"),
        table(spark, rules * 2, RULES_SCHEMA),
        default="review",
    )
    assert collect_sorted_rows(result_df) == [
        (page_id, *host_path, *find_expected_match(*host_path))
        for page_id, host_path in enumerate(host_paths)
    ]
    assert (
        result_df.filter("host = 'b.a'")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/" + "x" * 200_000
    urls = [
        None,
        "",
        "site.org/",
        "x://WWW.Site.ORG/A?b=://c",
        "://site.org",
        "x://notsite.org/",
        f"x://É.org{long_path}",
    ]
    rules = [
        ("SITE.org", None, "block"),
        ("org", "/", "allow"),
        (None, "/", "block"),
        ("org", "/x", "perhaps"),
    ]
    result_df = apply_url_rules(
        table(spark, [*enumerate(urls), (None, None), (None, None)], PAGES_SCHEMA),
        table(spark, rules, RULES_SCHEMA),
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [
        *[("", "", None, "allow")] * 3,
        ("www.site.org", "/A", "site.org", "block"),
        ("site.org", "", "site.org", "block"),
        ("notsite.org", "/", "org/", "allow"),
        ("É.org", long_path, "org/", "allow"),
        *[("", "", None, "allow")] * 2,
    ]


def test_handles_empty_pages_or_rules(spark):
    assert (
        collect_sorted_rows(
            apply_url_rules(
                table(spark, [], PAGES_SCHEMA),
                table(spark, [("a", "/", "block")], RULES_SCHEMA),
            )
        )
        == []
    )
    unmatched_df = apply_url_rules(
        table(spark, [(1, "x://a/")], PAGES_SCHEMA), table(spark, [], RULES_SCHEMA)
    )
    assert collect_sorted_rows(unmatched_df) == [(1, "a", "/", None, "allow")]
