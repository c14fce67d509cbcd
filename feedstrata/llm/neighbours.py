"""Approximate nearest neighbour search by cosine similarity, using a kd-tree of random projections.

The top levels of the tree partition the vectors into cells, which Spark processes separately. Each
task builds the subtree for its own cell. A query first searches its primary cell, the one that
contains it. A chi-square test on its k-th best similarity there determines which other cells could
contain a closer vector, and the query is routed only to those secondary cells.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from feedstrata.llm.kdtree import KdTree
from feedstrata.llm.projected_search import Projection, search_cell
from feedstrata.storage.tables import materialize

# Target number of queries that one task runs against one cell.
QUERY_BLOCK_SIZE = 2048

_SAMPLES_PER_CELL = 32

# Key columns that identify a query in the results and in the query table, respectively.
_QUERY = ("query_id", "query_key")
_ASKER = ("vec_id", "query_key")


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    projected_dim: int = 12,
    confidence: float = 0.98,
    cell_rows: int = 4096,
    max_sample_size: int = 1 << 20,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate k nearest neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine similarity ``score``.
    Both inputs must have ``vec_id`` and ``embedding``, and a query never matches its own id. Every
    vector is indexed; only the top levels of the tree are fitted on a sample, of at most
    ``max_sample_size`` projected points. Each true neighbour is found with probability at least
    ``confidence``. The less clustered the vectors are, the more candidates must be verified.

    Ties are broken by the smaller id. If there are fewer than k candidates, all are returned. Rows
    are dropped if the id is null or the vector is null, empty, all zeros or has a null or
    non-finite component. Duplicate rows count once, different vectors with the same id are treated
    separately, and shorter vectors are zero-padded.
    """
    if k < 1 or projected_dim < 1 or not 0.5 <= confidence < 1:
        raise ValueError(
            "k and the dimensions must be positive, and the confidence in [0.5, 1)."
        )
    queries = _filter_valid_vectors(queries).withColumn(
        "query_key", xxhash64("embedding")
    )
    queries = materialize(queries, "neighbour-queries")
    vectors = materialize(
        _limit_duplicate_vectors(_filter_valid_vectors(vectors), k + 1),
        "neighbour-vectors",
    )
    lengths = vectors.select(size("embedding")).union(queries.select(size("embedding")))
    input_dim = lengths.groupBy().max().first()[0] or 1
    projection = Projection.draw(input_dim, projected_dim, confidence, seed)
    tree = _build_partition_tree(vectors, projection, cell_rows, max_sample_size)

    @arrow_udf("long")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(projection.points(embeddings)))

    index = materialize(
        vectors.withColumn("cell", assign_cell("embedding")), "neighbour-index"
    )
    primary_probes = queries.withColumns(
        {"cell": assign_cell("embedding"), "floor": lit(-np.inf)}
    )
    primary_probes = materialize(primary_probes, "neighbour-homes")
    primary_matches = materialize(
        _search_cells(primary_probes, index, projection, k, cell_rows),
        "neighbours-at-home",
    )

    kth_scores = primary_matches.filter(col("rank") == k).select(*_QUERY, "score")
    bounded_probes = primary_probes.join(
        kth_scores.toDF(*_ASKER, "score"), list(_ASKER), "left"
    )
    bounded_probes = bounded_probes.withColumn(
        "floor", coalesce("score", "floor")
    ).drop("score")

    def route_to_secondary_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            primary_cells = batch["cell"].to_numpy()
            sq_radii = projection.reach(batch["floor"].to_numpy())
            for cell, rows in tree.leaves_within(
                projection.points(batch["embedding"]), sq_radii
            ):
                probes = batch.take(rows[primary_cells[rows] != cell])
                cells = pa.array(np.full(len(probes), cell))
                yield probes.set_column(
                    batch.schema.get_field_index("cell"), "cell", cells
                )

    secondary_probes = bounded_probes.mapInArrow(
        route_to_secondary_cells, bounded_probes.schema.toNullable()
    )
    matches = primary_matches.unionByName(
        _search_cells(secondary_probes, index, projection, k, cell_rows)
    )
    return _top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < np.inf, lit(False)))
    typed = df.select(col("vec_id").cast("long"), vector.cast("array<double>"))
    return (
        typed.dropna().filter(is_finite & exists(vector, lambda x: x != 0)).distinct()
    )


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per embedding. The rest would lose every tie-break."""
    row_num = row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("copy", row_num)
        .filter(col("copy") <= max_copies)
        .drop("copy")
    )


def _build_partition_tree(
    vectors: DataFrame, projection: Projection, cell_rows: int, max_sample_size: int
) -> KdTree:
    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return pa.array(list(projection.points(embeddings)), pa.list_(pa.float64()))

    num_rows = max(vectors.count(), 1)
    depth = ((num_rows - 1) // cell_rows).bit_length()
    sample_modulus = num_rows // min(_SAMPLES_PER_CELL << depth, max_sample_size) + 1
    row_hash = xxhash64("vec_id", "embedding")
    sampled_rows = vectors.filter(pmod(row_hash, lit(sample_modulus)) == 0)
    sample = sampled_rows.select(
        row_hash.alias("draw"), project("embedding").alias("point")
    ).limit(max_sample_size)
    points = (
        sample.toArrow().sort_by("draw")["point"].combine_chunks().flatten().to_numpy()
    )
    points = points.reshape(-1, projection.matrix.shape[1])
    return KdTree.build(points, min(depth, max(len(points), 1).bit_length() - 1))[0]


def _search_cells(
    probes: DataFrame, index: DataFrame, projection: Projection, k: int, cell_rows: int
) -> DataFrame:
    """Return each query's top k matches across the cells it probes.

    To handle skew, a hot cell's queries are salted into blocks and an oversized cell's vectors are
    salted into parts. Each side is replicated across the other's salt values.
    """
    blocks = probes.groupBy("cell").agg(
        ceil(count("*") / QUERY_BLOCK_SIZE).alias("blocks")
    )
    parts = index.groupBy("cell").agg(ceil(count("*") / (2 * cell_rows)).alias("parts"))
    salt_counts = materialize(blocks.join(parts, "cell"), "neighbour-grid")

    def salt_and_replicate(
        df: DataFrame, salt_col: str, replica_col: str, *columns: str
    ) -> DataFrame:
        salt = pmod(xxhash64("vec_id", "embedding", "cell"), col(f"{salt_col}s"))
        replica = explode(sequence(lit(0).cast("long"), col(f"{replica_col}s") - 1))
        return df.join(salt_counts, "cell").select(
            col("cell").alias("cell"),
            salt.alias(salt_col),
            replica.alias(replica_col),
            *columns,
        )

    def search(queries: pa.Table, cell: pa.Table) -> pa.Table:
        matches = search_cell(queries, cell, projection, k)
        query_rows = queries.take(matches["query"])
        columns = [
            query_rows["vec_id"],
            query_rows["query_key"],
            matches["vec_id"],
            matches["score"],
        ]
        return pa.table(columns, [*_QUERY, "vec_id", "score"])

    group_keys = ["cell", "block", "part"]
    salted_probes = salt_and_replicate(
        probes, "block", "part", *_ASKER, "embedding", "floor"
    )
    salted_index = salt_and_replicate(index, "part", "block", "vec_id", "embedding")
    schema = "query_id long, query_key long, vec_id long, score double"
    cogrouped = salted_probes.groupBy(*group_keys).cogroup(
        salted_index.groupBy(*group_keys)
    )
    return _top_k(cogrouped.applyInArrow(search, schema), k)


def _top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_QUERY).orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k)
