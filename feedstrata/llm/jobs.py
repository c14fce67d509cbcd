"""Jobs that run each corpus operator on a data directory with production settings."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from feedstrata.llm import ragged
from feedstrata.llm.bpe import CorpusEncoder
from feedstrata.llm.byte_codec import ByteCodec
from feedstrata.llm.corpus import filter_by_doc_ids, read_corpus_table
from feedstrata.llm.cross_entropy import cross_entropy_difference
from feedstrata.llm.licence_templates import FAMILY_PHRASES
from feedstrata.llm.licences import scan_licences
from feedstrata.llm.neighbours import nearest_neighbours
from feedstrata.llm.packing import pack_documents
from feedstrata.llm.quality import fit_quality, score_quality
from feedstrata.llm.simhash import cluster_near_duplicates
from feedstrata.llm.token_ids import ID_TYPE
from feedstrata.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    flag_toxic,
)
from feedstrata.llm.url_filter import apply_url_rules
from feedstrata.llm.winnowing import fingerprint_documents

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4

# Crawl policy rules as (host, path, verdict) tuples.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Vectors whose ID is divisible by this value are used as nearest-neighbour queries.
QUERY_STRIDE = 50


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference; lower is closer to the high-quality set."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    target_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    return cross_entropy_difference(documents, filter_by_doc_ids(documents, target_ids))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute winnowing fingerprints (positions and hashes) for detecting shared passages."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return fingerprint_documents(documents).select("doc_id", "fingerprint")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 512, 1024 and 2048 tokens and return the manifest."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's sequence assignment, with a CRC32 in place of its token IDs."""
    tokenizer_path = _tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(documents, tokenizer_path, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
        "worker",
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report licence family match positions and all matched licences for each document."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    family_matches = F.filter(
        "licences", lambda match: match["template"] < len(FAMILY_PHRASES)
    )
    return scan_licences(documents).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["start"]).cast("long").alias("first_word"),
        array_max(family_matches["start"]).cast("long").alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(col("licences")).alias("labels"),
        coalesce(array_max("licences.score"), lit(0.0)).alias("score"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on labelled documents, excluding the 25% evaluation holdout."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and apply both the default and per-language thresholds."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return flag_toxic(documents, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum ID in its near-duplicate cluster."""
    documents = read_corpus_table(spark, data_dir, "documents")
    clusters = cluster_near_duplicates(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked according to the crawl policy."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    policy = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    rules = spark.tvf.inline(policy).toDF("host", "path", "verdict")
    return apply_url_rules(pages, rules).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the unlabelled corpus and flag which documents to keep."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(documents, fit_quality(documents)).drop("text")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    codec = ByteCodec.from_file(_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))

    @arrow_udf("n_tokens long, ids_sha256 string, decoded string")
    def decode(encoded: pa.Array) -> pa.Array:
        ids, offsets = ragged.from_lists(encoded)
        spans = zip(offsets[:-1], offsets[1:], strict=True)
        digests = [
            hashlib.sha256(ids[lo:hi].astype(ID_TYPE)).hexdigest() for lo, hi in spans
        ]
        fields = [
            offsets[1:] - offsets[:-1],
            pa.array(digests, pa.string()),
            codec.decode(encoded),
        ]
        return pa.StructArray.from_arrays(fields, ["n_tokens", "ids_sha256", "decoded"])

    token_ids = CorpusEncoder.compile(documents, codec).ids(col("text"))
    round_trip_df = documents.select("doc_id", decode(token_ids).alias("trip"))
    decoded_sha256 = sha2("trip.decoded", 256).alias("decoded_sha256")
    return round_trip_df.select(
        "doc_id", "trip.n_tokens", "trip.ids_sha256", decoded_sha256
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose ID is divisible by QUERY_STRIDE."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors
    )


_JOBS = (
    target_likeness,
    document_fingerprints,
    packed_sequences,
    licence_report,
    toxicity_scores,
    near_duplicates,
    url_verdicts,
    quality_scores,
    token_round_trip,
    similar_embeddings,
)

JOBS = {job.__name__: job for job in _JOBS}


def _is_holdout() -> Column:
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return fold.eqNullSafe(2)


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
