"""Byte-pair encoding and decoding of a corpus, using a compiled lexicon of frequent words.

Spark counts word frequencies across all documents. Frequent words are encoded once and compiled
into a transducer, which every worker memory-maps. All other words fall back to the merge rules, so
the ids match the ``tokenizers`` library regardless of the lexicon's contents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from posixpath import basename

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length

from feedstrata.llm import ragged
from feedstrata.llm.byte_codec import ByteCodec
from feedstrata.llm.chunks import (
    SLICE_BYTES,
    MAX_CACHED_CHUNKS,
    ChunkEncoder,
    split_chunks,
)
from feedstrata.llm.corpus import limit_arrow_batch_size, text_or_empty
from feedstrata.llm.lexicon import Lexicon
from feedstrata.storage.folders import new_temp_path, write_bytes
from feedstrata.storage.tables import materialize

# Longer chunks are left to the merge rules, which bounds the depth of the automaton.
MAX_LEXICON_WORD_BYTES = 48


@dataclass(frozen=True)
class CorpusEncoder:
    """A codec and the file name of its compiled lexicon, as distributed to the executors."""

    codec: ByteCodec
    lexicon_name: str

    @classmethod
    def compile(
        cls, documents: DataFrame, codec: ByteCodec, min_share: float = 2e-6
    ) -> "CorpusEncoder":
        """Compile a lexicon of words in ``text`` with a relative frequency of at least ``min_share``.

        At most ``1 / min_share`` words can qualify, which bounds the lexicon size.
        """
        spark = documents.sparkSession
        limit_arrow_batch_size(spark)
        words = pc.unique(
            codec.split(_collect_frequent_chunks(documents, min_share))[0]
        )
        entries = dict(
            zip(words.to_pylist(), codec.merge(words).to_pylist(), strict=True)
        )
        entries |= {token: [token_id] for token, token_id in codec.special_ids.items()}
        lexicon = Lexicon.compile({word.encode(): ids for word, ids in entries.items()})
        path = write_bytes(
            spark, f"{new_temp_path(spark, 'lexicon')}.fst", lexicon.to_bytes()
        )
        spark.sparkContext.addFile(path)
        return cls(codec, basename(path))

    def ids(self, text: Column) -> Column:
        """Encode a text column as arrays of token ids. Null text yields an empty array."""
        codec = self.codec
        lexicon_name = self.lexicon_name

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lexicon = Lexicon.memory_map(SparkFiles.get(lexicon_name))
            encoder = ChunkEncoder(lambda chunks: codec.encode_chunks(chunks, lexicon))
            yield from map(encoder.encode, batches)

        return encode(coalesce(text, lit("")))


def encode_documents(
    documents: DataFrame, codec: ByteCodec, min_share: float = 2e-6
) -> DataFrame:
    """Add an ``ids`` column with the token ids of ``text``, without truncation or padding.

    Special tokens found in the text are encoded as their ids, but none are added. Null or empty
    text yields an empty array. Duplicate rows are preserved, and documents are not shuffled.
    """
    encoder = CorpusEncoder.compile(documents, codec, min_share)
    return documents.withColumn("ids", encoder.ids(col("text")))


def decode_documents(encoded_df: DataFrame, codec: ByteCodec) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    A null array yields an empty string, and null or unknown ids are skipped. Incomplete UTF-8
    sequences decode to U+FFFD.
    """

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return encoded_df.withColumn("decoded", decode("ids"))


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate chunk counts across batches, flushing when the cache limit is exceeded."""
    counts = empty_table = pa.schema(
        {"chunk": pa.string(), "uses": pa.int64()}
    ).empty_table()
    for batch in batches:
        for texts in ragged.slice_texts(batch["text"], SLICE_BYTES):
            slice_counts = pa.table(
                split_chunks(texts)[0].value_counts().flatten(),
                schema=empty_table.schema,
            )
            grouped = pa.concat_tables([counts, slice_counts]).group_by(
                "chunk", use_threads=False
            )
            counts = grouped.aggregate([("uses", "sum")]).rename_columns(
                {"uses_sum": "uses"}
            )
            if len(counts) > MAX_CACHED_CHUNKS:
                yield from counts.to_batches()
                counts = empty_table
    yield from counts.to_batches()


def _collect_frequent_chunks(documents: DataFrame, min_share: float) -> pa.StringArray:
    texts = documents.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(_count_chunks, "chunk string, uses long")
    short_chunks = partial_counts.filter(
        octet_length("chunk") <= MAX_LEXICON_WORD_BYTES
    )
    counts = materialize(
        short_chunks.groupBy("chunk").agg(F.sum("uses").alias("uses")), "word-counts"
    )
    total = counts.agg(F.sum("uses")).first()[0] or 0
    frequent_chunks = counts.filter(col("uses") >= max(min_share * total, 2))
    return (
        frequent_chunks.select("chunk")
        .toArrow()["chunk"]
        .combine_chunks()
        .cast(pa.string())
    )
