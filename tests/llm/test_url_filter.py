"""Tests for the prefix range join and URL rules, checked against brute-force matching."""

import random
from collections import Counter

from pyspark.sql.functions import col, lit, size, spark_partition_id

from feedstrata.llm.jobs import url_verdicts
from feedstrata.llm.prefix_join import join_matching_prefixes
from feedstrata.llm.url_filter import apply_url_rules
from tests.comparing import collect_sorted_rows, table
from tests.llm.corpora import with_conflicting_columns, write_tables

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_finds_all_matching_prefixes_across_range_partitions(spark):
    rng = random.Random(1)

    def make_key(max_length: int) -> str:
        return "".join(rng.choices("a\x00é\U0010ffff", k=rng.randint(0, max_length)))

    prefixes = [make_key(5) for _ in range(300)]
    keys_df = table(spark, "n int, key string", [(n, make_key(7)) for n in range(2000)])
    joined_df = join_matching_prefixes(
        keys_df, col("key"), table(spark, "prefix string", zip(prefixes))
    )
    rows = joined_df.collect()
    assert len(rows) == 2000
    assert all(
        row.stack == sorted(filter(row.key.startswith, set(prefixes))) for row in rows
    )


def test_hot_key_is_spread_across_partitions(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "24"}
    )
    keys_df = spark.range(5000).withColumn("key", lit("hot"))
    joined_df = join_matching_prefixes(
        keys_df, col("key"), table(spark, "prefix string", [("h",)])
    )
    partition_ids = (
        joined_df.filter(size("stack") == 1).select(spark_partition_id()).collect()
    )
    assert len(partition_ids) == 5000 and max(Counter(partition_ids).values()) < 1500


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(2)

    def make_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    def match_brute_force(host: str, path: str) -> tuple:
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        return rule, verdict

    rules = [
        (*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    url_parts = [make_host_and_path() for _ in range(1000)] + [
        make_host_and_path()
    ] * 500
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://{h}{p}?q") for n, (h, p) in enumerate(url_parts)],
    )
    verdicts_df = apply_url_rules(
        with_conflicting_columns(pages_df),
        table(spark, RULES_SCHEMA, rules),
        default="block",
    )
    expected = [
        (n, *match_brute_force(*parts), "extra") for n, parts in enumerate(url_parts)
    ]
    assert (
        collect_sorted_rows(verdicts_df, "page_id", "rule", "verdict", "page")
        == expected
    )


def test_crawl_policy_handles_edge_case_urls(spark, tmp_path):
    long_path = "/fr/" + "x" * 100_000
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://WWW.Example.com/en/#x": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://m.example.com/en/1?a=://b": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "https://example.com?/en/": ("example.com", "", None, "allow"),
        "https://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "://É..net/es/\n": ("É..net", "/es/\n", "net/es/", "block"),
        f"ftp://net{long_path}": ("net", long_path, "net/fr/", "block"),
    }
    pages_df = table(spark, PAGES_SCHEMA, [(None, url) for url in expected] * 2)
    verdicts_df = url_verdicts(spark, write_tables(tmp_path, pages=pages_df.toArrow()))
    assert Counter(collect_sorted_rows(verdicts_df)) == Counter(
        [(None, *row) for row in expected.values()] * 2
    )


def test_handles_empty_inputs_and_incomplete_rules(spark):
    pages_df = table(spark, PAGES_SCHEMA, [(1, "http://a.org")])
    rules = [(None, "/", "block"), ("a.org", None, None), ("ORG", None, "block")]
    assert (
        apply_url_rules(pages_df.limit(0), table(spark, RULES_SCHEMA, rules)).collect()
        == []
    )
    assert collect_sorted_rows(
        apply_url_rules(pages_df, table(spark, RULES_SCHEMA, [])), "verdict"
    ) == [("allow",)]
    assert collect_sorted_rows(
        apply_url_rules(pages_df, table(spark, RULES_SCHEMA, rules)), "rule"
    ) == [("org",)]
