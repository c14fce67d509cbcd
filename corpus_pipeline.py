"""Build training sequences from raw documents: filter toxicity and quality, deduplicate, pack.

Each stage takes the session, the previous stage's output, and the data folder. The three filters
return retained rows unchanged, including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from feedstrata.llm import jobs
from feedstrata.llm.corpus import read_corpus_table
from feedstrata.llm.quality import fit_quality, score_quality
from feedstrata.llm.simhash import drop_near_duplicates
from feedstrata.llm.toxicity import flag_toxic
from feedstrata.storage.tables import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Keep null and empty texts."""
    input_df = docs.select("text", "lang", struct("*").alias("document"))
    flagged_df = flag_toxic(input_df, jobs.train_toxicity_model(spark, sf_dir))
    return flagged_df.filter(~col("rejected")).select("document.*")


def remove_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank and low-quality documents, using a classifier trained on the input."""
    input_df = docs.select("text", struct("*").alias("document"))
    return (
        score_quality(input_df, fit_quality(docs)).filter("keep").select("document.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all token ids into sequences without truncation and return the packing manifest."""
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_junk),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents, writing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
