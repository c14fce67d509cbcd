"""Test generic operators against handwritten cases and brute-force reference implementations."""

import itertools
import math
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, when

from feedstrata.operators import graph
from feedstrata.operators.cleaning import trim_string_columns, cast_columns
from feedstrata.operators.frequent import find_frequent_items
from feedstrata.operators.graph import compute_shortest_distances
from feedstrata.operators.lookups import Lookup, with_labels
from feedstrata.operators.ranking import top_n_per_group
from feedstrata.operators.rules import (
    enforce_rules,
    filter_valid_rows,
    rejected,
    compute_rule_metrics,
)
from feedstrata.operators.versions import get_latest_records, get_change_history
from feedstrata.sources.delimited import read_columns
from tests.comparing import collect_sorted_rows, table

RULES = {"has_id": "id IS NOT NULL", "positive": "amount > 0"}


@pytest.fixture
def payments(spark):
    rows = [(1, 5), (None, 5), (3, -1), (None, None), (5, 1)]
    return table(spark, "id int, amount int", rows)


def test_trim_strips_only_spaces_and_handles_special_column_names(spark):
    df = table(
        spark, "`a.b ``c``` string, n int, kept string", [(" \tx\xa0 ", 1, " y ")]
    )
    trimmed_df = trim_string_columns(df, untouched=["kept"])
    assert trimmed_df.columns == df.columns
    assert collect_sorted_rows(trimmed_df) == [("\tx\xa0", 1, " y ")]


def test_cast_columns_rejects_unsupported_type(payments):
    with pytest.raises(ValueError, match="date"):
        cast_columns(payments, {"id": "date"})


def test_rules_split_valid_and_rejected_rows_and_treat_null_as_failure(payments):
    assert collect_sorted_rows(filter_valid_rows(payments, RULES)) == [(1, 5), (5, 1)]
    assert collect_sorted_rows(rejected(payments, RULES)) == [
        (None, None, "has_id,positive"),
        (None, 5, "has_id"),
        (3, -1, "positive"),
    ]


def test_rule_metrics_count_a_row_under_each_rule_it_fails(payments):
    assert collect_sorted_rows(compute_rule_metrics(payments, RULES)) == [
        ("has_id", 5, 2, 3),
        ("positive", 5, 2, 3),
    ]


def test_enforce_rules_filters_and_counts_failures_in_one_pass(payments):
    metrics = Observation()
    assert enforce_rules(payments, RULES, metrics).count() == 2
    assert metrics.get == {
        "total_rows": 5,
        "dropped_rows": 3,
        "failures": dict.fromkeys(RULES, 2),
    }


def test_get_latest_records_returns_entire_latest_row_per_key(spark):
    rows = [
        ("a", 9, 7, "old"),
        ("a", 10, 1, None),
        ("a", 10, None, "x"),
        (None, 1, 1, "no key"),
    ]
    versions_df = table(
        spark, "key string, release int, line int, text string", rows * 2
    )
    assert collect_sorted_rows(
        get_latest_records(versions_df, ["key"], ["release", "line"])
    ) == [rows[3], rows[1]]


def test_top_n_keeps_ties_and_ranks_nan_highest_and_null_lowest(spark):
    scores = {
        "tie": [5.0, 5.0, 1.0],
        "nan": [9.0, math.nan],
        "mix": [None, -1.0],
        "none": [None, None],
    }
    rows = [
        (group, i, score) for group in scores for i, score in enumerate(scores[group])
    ]
    top_df = top_n_per_group(
        table(spark, "key string, at int, score double", rows), ["key"], "score"
    )
    expected = [
        ("mix", 1),
        ("nan", 1),
        ("none", 0),
        ("none", 1),
        ("tie", 0),
        ("tie", 1),
    ]
    assert collect_sorted_rows(top_df, "key", "at") == expected


def test_with_labels_keeps_unmatched_rows_and_fans_out_on_duplicate_codes(spark):
    df = table(spark, "kind string", [("a",), ("b",), ("unlisted",), (None,)])
    lookup_df = table(
        spark, "code string, label string", [("a", "A"), ("a", "AA"), ("b", None)]
    )
    labelled_df = with_labels(
        df, [Lookup("kinds", "kind", "name", "?")], {"kinds": lookup_df}.get
    )
    expected = [(None, "?"), ("a", "A"), ("a", "AA"), ("b", "?"), ("unlisted", "?")]
    assert collect_sorted_rows(labelled_df) == expected


def test_delimited_columns_are_resolved_by_name(spark):
    files = [
        ("swapped", "\n \r\n b \ta\r\n1\t 2\r\n\t\r\n3\n\t4\tsurplus"),
        ("lacking", 'a\n"5\n'),
        ("repeating", "a\tb\ta \n6\t7\t8\n"),
        ("empty", ""),
    ]
    parsed_df = read_columns(
        table(spark, "path string, content string", files), ["a", "b"]
    )
    assert collect_sorted_rows(parsed_df) == [
        ("lacking", '"5', None),
        ("swapped", None, "3"),
        ("swapped", " 2", "1"),
        ("swapped", "4", None),
    ]


@pytest.mark.parametrize("stretch_length", [1, 7, 1000])
def test_change_history_numbering_is_independent_of_bucket_size(spark, stretch_length):
    rng = random.Random(1)
    rows = sorted((rng.choice("aaab"), i, rng.choice("xxxxy")) for i in range(400))
    expected = []
    for _, history in itertools.groupby(rows, key=lambda row: row[0]):
        runs = itertools.groupby(history, key=lambda row: row[2])
        expected += [
            (*next(run), version) for version, (_, run) in enumerate(runs, start=1)
        ]

    events_df = table(spark, "key string, at int, state string", rows)
    bucket = floor(col("at") / stretch_length)
    assert (
        collect_sorted_rows(
            get_change_history(events_df, "key", ["at"], "state", bucket)
        )
        == expected
    )


def test_shortest_distances_match_bellman_ford(spark):
    rng = random.Random(2)
    edges = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(110)]
    roots = ["n1", "n2", "n2", "alone"]
    shortest = {root: (0, root) for root in roots}
    for _ in edges:
        for node, target in edges:
            if node in shortest:
                candidate = (shortest[node][0] + 1, shortest[node][1])
                shortest[target] = min(shortest.get(target, candidate), candidate)

    distances_df = compute_shortest_distances(
        table(spark, "node string", zip(roots)),
        table(spark, "node string, target string", edges),
    )
    assert collect_sorted_rows(distances_df, "node", "depth", "root") == sorted(
        (n, *shortest[n]) for n in shortest
    )


def test_long_chain_traversal_limits_materializations_and_prunes_edges(
    spark, monkeypatch
):
    edge_counts = []
    original_materialize = graph.materialize

    def materialize_and_count(df, purpose):
        materialized_df = original_materialize(df, purpose)
        edge_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(graph, "materialize", materialize_and_count)
    edges = [(str(n), str(target)) for n in range(39) for target in (n + 1, 0)]
    distances_df = compute_shortest_distances(
        table(spark, "node string", [("0",)]),
        table(spark, "node string, target string", edges),
    )
    assert collect_sorted_rows(distances_df, "depth", "node") == [
        (n, str(n)) for n in range(40)
    ]
    assert edge_counts == [39, 33, 27, 21, 15, 9, 3]


def test_frequent_items_are_found_when_cardinality_exceeds_sketch_size(spark):
    row_count = 400_000
    frequencies = {"": 0.3, "at the limit": 0.01, "too rare": 0.0079, None: 0.2}
    upper_bounds = itertools.accumulate(
        round(row_count * freq) for freq in frequencies.values()
    )
    permuted_id = pmod(col("id") * 7919, lit(row_count))
    item_expr = when(lit(False), "")
    for item, upper_bound in zip(frequencies, upper_bounds, strict=True):
        item_expr = item_expr.when(permuted_id < upper_bound, item)
    df = spark.range(row_count, numPartitions=20).select(
        item_expr.otherwise(F.hex("id")).alias("a.b")
    )

    estimates = {
        row.item: row.row_estimate for row in find_frequent_items(df, 0.01).collect()
    }
    assert estimates == pytest.approx(
        {"": 120_000, "at the limit": 4_000}, abs=0.001 * row_count
    )
