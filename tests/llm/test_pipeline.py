"""Tests that each corpus pipeline stage removes exactly the expected documents."""

import re

import pytest

import corpus_pipeline
from tests.comparing import collect_sorted_rows, table
from tests.llm.corpora import documents, prose, with_conflicting_columns, write_tables

LABELS_SCHEMA = "doc_id long, toxic int"

# The toxic term and the low-quality text are synthetic.
CLEAN_DOCS = [(n, prose(n)) for n in range(100)] + [
    (100, prose(100, 30_000)),
    (None, prose(101)),
]
TOXIC_DOCS = [(n, f"{prose(n)} zorblax") for n in range(200, 230)]
LOW_QUALITY_DOCS = [(n, prose(n).upper().replace(" ", "!! ")) for n in range(300, 320)]
LOW_QUALITY_DOCS += [(320, None), (321, "")]
DUPLICATE_DOCS = [(400, prose(7)), (401, f"{prose(100, 30_000)} More."), (8, prose(8))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_df = with_conflicting_columns(
        documents(spark, CLEAN_DOCS + TOXIC_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS)
    )
    labels = [(n, 0) for n in range(80)] + [(n, 1) for n in range(200, 220)]
    tables = {
        "documents": corpus_df.toArrow(),
        "labels": table(spark, LABELS_SCHEMA, labels).toArrow(),
    }
    return write_tables(tmp_path_factory.mktemp("corpus"), **tables)


def test_each_filter_removes_expected_documents_and_remainder_is_packed(
    spark, folder, tmp_path
):
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    expected_outputs = [
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS,
        CLEAN_DOCS + DUPLICATE_DOCS,
        CLEAN_DOCS,
    ]
    for (name, stage), expected in zip(filter_stages, expected_outputs, strict=True):
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.schema == input_df.schema
        assert collect_sorted_rows(docs_df) == collect_sorted_rows(
            with_conflicting_columns(documents(spark, expected))
        )
    first_pieces_df = pack_stage(spark, docs_df, folder).filter("start = 0")
    assert collect_sorted_rows(first_pieces_df, "doc_id") == collect_sorted_rows(
        docs_df, "doc_id"
    )


def test_near_duplicate_removal_does_not_broadcast_signatures_or_texts(
    spark, folder, tmp_path, written_plans
):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.remove_near_duplicates(spark, docs_df, folder).write.parquet(
        f"{tmp_path}/kept"
    )
    plans = "\n".join(written_plans)
    assert set(re.findall(r"(\w+Join) \[meeting#", plans)) == {"SortMergeJoin"}
    assert not re.findall(r"BroadcastHashJoin \[key#.*BuildLeft", plans)


def test_pipeline_handles_empty_corpus(spark, no_documents, tmp_path):
    labels = table(spark, LABELS_SCHEMA, []).toArrow()
    data_dir = write_tables(tmp_path, documents=no_documents.toArrow(), labels=labels)
    assert corpus_pipeline.run_pipeline(spark, data_dir).collect() == []
