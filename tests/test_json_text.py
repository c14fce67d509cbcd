"""Test strict JSON parsing against handwritten documents and the standard library."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, transform

from feedstrata.functions import json_text
from feedstrata.model.population import get_valid_landed_records
from tests.awkward_feed import EDGE_CASE_DOCUMENTS
from tests.comparing import evaluate_expression, collect_sorted_rows, table


def test_is_json_accepts_only_a_single_complete_value(spark):
    valid = ["{}", " [1]\n", "null", '"text"', "0", '{"a": 1, "a": 2}']
    # Intentionally malformed.
    invalid = [None, "", " ", "{} x", "{}{}", "1,2", "1]"]
    invalid += ["[1,]", "{'a': 1}", "NaN", "01", '"a\tb"']
    assert evaluate_expression(spark, json_text.is_json, valid) == [True] * len(valid)
    assert evaluate_expression(spark, json_text.is_json, invalid) == [False] * len(
        invalid
    )


def test_normalization_ignores_only_whitespace_and_escaping(spark):
    equivalent = [
        '{"b":"é/😀","a":[1,2]}',
        '{ "b" : "\\u00e9\\/\\ud83d\\ude00",\n"a": [1, 2] }',
    ]
    distinct = [
        '{"a":1,"b":1}',
        '{"b":1,"a":1}',
        '{"a":1.0,"b":1}',
        '{"A":1,"b":1}',
        '"1"',
        "1",
    ]
    assert len(set(evaluate_expression(spark, json_text.normal_form, equivalent))) == 1
    assert evaluate_expression(spark, json_text.normal_form, distinct) == distinct


def test_normalization_preserves_numeric_literals(spark):
    numbers = [
        "0.12345678901234567891",
        "1e400",
        "9007199254740993.0",
        "-0",
        "1E+2",
        "1.50",
    ]
    documents = [
        *numbers,
        f'{{"#1":[{",".join(numbers)}],"@":"#2 \\"3\\" -4 $1","e":false}}',
    ]
    assert evaluate_expression(spark, json_text.normal_form, documents) == documents


def test_types_are_inferred_from_literal_syntax(spark):
    record = '{"a": "1", "b": 1, "c": 1.0, "d": 1e3, "e": null, "f": [], "g": "{}", "a": true}'

    def get_field_types(json_col):
        entries = json_text.object_entries(json_text.mark_strings(json_col))
        return transform(
            entries,
            lambda entry: concat(entry["key"], json_text.json_type(entry["value"])),
        )

    expected = [
        "binteger",
        "cdecimal",
        "ddecimal",
        "enull",
        "farray",
        "gstring",
        "aboolean",
    ]
    assert evaluate_expression(spark, get_field_types, [record]) == [expected]


def test_invalid_field_drops_only_affected_record(spark):
    files = [
        (f"{n}/population.json", text) for n, text in enumerate(EDGE_CASE_DOCUMENTS)
    ]
    records_df = get_valid_landed_records(
        table(spark, "path string, content string", files)
    ).drop("path")
    assert collect_sorted_rows(records_df) == [
        (None, 2018, None, 12),
        (" N2 ", 2014, "Loné", 9),
        ("44", 2017, None, 0),
        ("N3", 1990, None, 9007199254740993),
        ("N3", 2015, '@ "quoted" \\', -3),
        ("N3", 2017, None, 2500),
    ]


def test_large_document_is_fully_parsed(spark):
    records = [
        {"Nation": '"\\' * 20, "Year": n, "Population": n} for n in range(30_000)
    ]
    document = json.dumps({"note": '\\"' * 500_000, "data": records})
    files_df = table(
        spark, "path string, content string", [("population.json", document)]
    )
    assert get_valid_landed_records(files_df).agg(
        count("*"), F.max("year")
    ).first() == (30_000, 29_999)


texts = st.text(alphabet='a@"\\/ \né😀[]{},:', max_size=6)
scalars = st.none() | st.booleans() | st.integers() | st.floats(-1e300, 1e300) | texts
values = st.recursive(
    scalars,
    lambda children: st.lists(children) | st.dictionaries(texts, children),
    max_leaves=6,
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(values, min_size=20, max_size=20), st.booleans())
def test_values_round_trip_through_string_marking(spark, json_values, ensure_ascii):
    documents = [
        json.dumps({"data": value}, ensure_ascii=ensure_ascii, indent=1)
        for value in json_values
    ]
    actual = evaluate_expression(
        spark,
        lambda doc: json_text.as_json(json_text.get_field(doc, "data")),
        documents,
    )
    assert [json.dumps(json.loads(text or "null")) for text in actual] == [
        *map(json.dumps, json_values)
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(values, min_size=20, max_size=20))
def test_values_round_trip_through_normalization(spark, json_values):
    actual = evaluate_expression(
        spark,
        json_text.normal_form,
        [json.dumps(value, indent=1) for value in json_values],
    )
    assert [json.dumps(json.loads(text)) for text in actual] == [
        *map(json.dumps, json_values)
    ]


def test_truncated_documents_are_invalid(spark):
    document = '{"data": [{"a": "x\\"]}", "b": [1.5, null]}], "more": {"c": "\\u00e9"}}'
    truncated = [document[:length] for length in range(len(document))]
    assert not any(evaluate_expression(spark, json_text.is_json, truncated))
    assert not any(
        evaluate_expression(
            spark, lambda text: json_text.get_field(text, "data"), truncated
        )
    )
