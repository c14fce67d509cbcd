"""Small synthetic corpora with edge-case rows."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"

_SYLLABLES = [
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ha",
    "ke",
    "li",
    "mo",
    "nu",
    "ré",
    "ßa",
    "ti",
    "vo",
]
_FUNCTION_WORDS = ["the", "of", "and", "to", "a", "in", "is", "it"]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "block cell copy count fingerprint first hashes height host ids keep key licences n_words "
    "page path position prefix range rank rejected root row rule score stack step threshold "
    "toxic verdict words _slice"
).split()


def prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    sentence_lengths = [
        min(12, num_words - offset) for offset in range(0, num_words, 12)
    ]
    return " ".join(
        " ".join(generate_word() for _ in range(n)).capitalize() + "."
        for n in sentence_lengths
    )


# Synthetic test inputs: blank, whitespace-free, multi-script and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Two  Words ",
    "ÉCOLE İstanbul ΟΔΟΣ straße é  no  break  　wide\x1c\x85 end",
    "😀 👩‍👩‍👧 𝔘𝔫𝔦 \x00 nul �",
    "漢字だけの文章には空白がありません。" * 5,
    "it's they'll I'M 'quoted' 3.14, 1,000 ... a.b,c\n\n\nx  \n y\t\tz  ",
    "before <|endoftext|> after<|endoftext|><|startoftext|>  <|endoftext|> <|ENDOFTEXT|>",
    "a" * 30_001,
    "ab " * 5_000,
    prose(0, 40_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of English documents from (id, text) tuples."""
    return table(spark, DOCUMENTS_SCHEMA, [(*row, "en") for row in rows]).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts with IDs, plus a null ID, a duplicate row and a duplicate ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS, 1000))
    return [*rows, (None, prose(1)), (-7, prose(2)), (-7, prose(2)), (-7, prose(3))]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's intermediate or output columns."""
    extra_columns = {
        name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
    }
    return df.withColumns(extra_columns)


def write_tables(folder: Path, **tables: pa.Table) -> str:
    """Write each table to ``folder`` as Parquet and return the directory path."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)
