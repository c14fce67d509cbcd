"""Shared fixtures for the corpus tests: edge-case documents, tokenizer files and plan capture."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import get_physical_plan
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the final adaptive (AQE) plan of each DataFrame the test writes to Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        writer._df.collect()
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
