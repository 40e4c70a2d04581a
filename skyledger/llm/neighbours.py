"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard.

Vectors (``vec_id``, ``embedding``) are hash-partitioned by id, so duplicate or clustered vectors do not cause skew.
A row is excluded, both as a query and as a candidate, if its id is null or its vector is null, empty, all zeros or
contains a null or non-finite value. Queries are only compared with vectors of the same dimension. Duplicate ids
among those vectors, or among the queries, resolve to the lexicographically smallest vector. Other columns are
ignored, and empty input returns an empty result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    numbers,
    lengths_to_offsets,
    chunk_by_cost,
    expand_ranges,
    to_batch,
)
from skyledger.llm.frames import ddl_to_arrow_schema, stored
from skyledger.llm.pruned_graph import (
    GraphParams,
    build_graph,
    search_graph,
    scale_to_float32,
)
from skyledger.operators.joins import Lookup
from skyledger.session import materialize_and_measure

_NODE_SCHEMA = "dimensions int, shard long, node int, vec_ids array<long>, embedding {}, edges array<int>"
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_MAX_BATCH_ELEMENTS = 2**21


def build_index(
    vectors: DataFrame,
    folder: str | None = None,
    rows_per_shard: int = 8192,
    params: GraphParams = GraphParams(),
) -> DataFrame:
    """Index all valid vectors into a new Parquet folder and return the index, with one row per graph node.

    Identical vectors in a shard share a node that lists their ``vec_ids``. A task holds about ``rows_per_shard``
    vectors. Vectors are shuffled once, and single-precision input stays single precision in the shuffle and on disk.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    shard_counts = valid_vectors.groupBy("dimensions").agg(
        F.expr(f"ceil(count(*) / {rows_per_shard}) AS shards")
    )
    shard_counts = Lookup(shard_counts, "dimensions")
    num_partitions = shard_counts.table.agg(F.max("shards")).first()[0] or 1
    hashed_vectors = shard_counts.attach(valid_vectors, "vec_id").withColumn(
        "draw", F.xxhash64("vec_id")
    )
    schema_ddl = _NODE_SCHEMA.format(dict(valid_vectors.dtypes)["embedding"])
    schema = ddl_to_arrow_schema(schema_ddl)

    def build_shard_graph(key: tuple, shard: pa.Table) -> pa.Table:
        shard = _deduplicate_by_id(shard)
        embeddings = _get_embedding_matrix(shard)
        _, first_idx, inverse_idx = np.unique(
            embeddings, axis=0, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(numbers(shard["draw"])[first_idx])
        unique_embeddings = embeddings[first_idx[hash_order]]
        node_ids = np.argsort(hash_order)[inverse_idx]
        vec_ids = numbers(shard["vec_id"])[np.argsort(node_ids, kind="stable")]
        columns = {
            "dimensions": key[0].as_py(),
            "shard": key[1].as_py(),
            "node": np.arange(len(unique_embeddings)),
            "vec_ids": pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(node_ids)), vec_ids
            ),
            "embedding": _matrix_to_lists(unique_embeddings),
            "edges": _matrix_to_lists(
                build_graph(scale_to_float32(unique_embeddings), params)
            ),
        }
        return pa.table(to_batch(columns, schema))

    # Shards are small but CPU-heavy. Hash partitioning or size-based coalescing would put several in one task.
    shards = hashed_vectors.withColumn(
        "shard", F.expr("int(pmod(draw, shards))")
    ).repartitionById(num_partitions, "shard")
    return stored(
        shards.groupBy("dimensions", "shard").applyInArrow(
            build_shard_graph, schema_ddl
        ),
        folder,
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 128,
    rows_per_block: int = 4096,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The query's own id is excluded. Each block of about ``rows_per_block`` queries is searched against every shard.
    ``score`` is the exact double-precision inner product of the original vectors, and ties go to the lower id.
    A larger ``beam_width`` improves recall but takes longer; a shard no larger than the beam is searched exactly.
    """
    distinct_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    query_vectors, num_queries = materialize_and_measure(
        distinct_queries.withColumn("dimensions", F.size("embedding")), "count(*)"
    )
    num_blocks = max(-(-num_queries // rows_per_block), 1)
    shard_lookup = Lookup(
        index.groupBy("dimensions").agg(F.max("shard").alias("last_shard")),
        "dimensions",
    )
    replicated_queries = shard_lookup.attach(
        query_vectors, "vec_id", "inner"
    ).selectExpr(
        *query_vectors.columns,
        "explode(sequence(0L, last_shard)) AS shard",
        f"pmod(hash(vec_id), {num_blocks}) AS block",
    )
    replicated_index = index.selectExpr(
        "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
    )
    schema = ddl_to_arrow_schema(_RESULT_SCHEMA)

    def search_block(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(query_block):
            return schema.empty_table()
        results = _search_shard(
            nodes.sort_by("node"), query_block, k, max(beam_width, k + 1)
        )
        return pa.Table.from_batches([to_batch(columns, schema) for columns in results])

    group_keys = ["dimensions", "shard", "block"]
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        replicated_index.groupBy(*group_keys)
        .cogroup(replicated_queries.groupBy(*group_keys))
        .applyInArrow(search_block, _RESULT_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(nearest_first).alias("rank"),
            "vec_id",
            "score",
        )
        .where(f"rank <= {k}")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    precision = (
        "float"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    return (
        vectors.selectExpr("bigint(vec_id)", f"CAST(embedding AS array<{precision}>)")
        .where(f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)")
        .withColumn("dimensions", F.size("embedding"))
    )


def _deduplicate_by_id(shard: pa.Table) -> pa.Table:
    """Keep the smallest vector per id, sorted by id. Rows with the same id share a shard, so no shuffle is needed."""
    vector_order = np.lexsort(_lists_to_matrix(shard["embedding"]).T[::-1])
    return shard.take(
        vector_order[
            np.unique(numbers(shard["vec_id"])[vector_order], return_index=True)[1]
        ]
    )


def _search_shard(
    nodes: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> list[dict]:
    """Rerank each query's beam by exact score and return the top ``k``. Only a node's ``k + 1`` lowest ids qualify."""
    embeddings = _get_embedding_matrix(nodes)
    queries = _get_embedding_matrix(query_block)
    query_ids = numbers(query_block["vec_id"])
    members = nodes["vec_ids"].combine_chunks()
    member_ids = numbers(members.flatten())
    member_counts = numbers(members.value_lengths())
    beams = search_graph(
        scale_to_float32(embeddings),
        _lists_to_matrix(nodes["edges"]),
        scale_to_float32(queries),
        beam_width,
    )
    results = []
    for chunk in chunk_by_cost(
        np.full(len(queries), beam_width * queries.shape[1]), _MAX_BATCH_ELEMENTS
    ):
        query_idx, beam_idx = np.nonzero(beams[chunk] < len(embeddings))
        query_idx, node_idx = query_idx + chunk.start, beams[chunk][query_idx, beam_idx]
        # cumsum has a fixed summation order, so identical vectors get exactly the same score in every shard.
        scores = np.cumsum(queries[query_idx] * embeddings[node_idx], axis=1)[:, -1]
        pair_idx, member_idx = expand_ranges(
            lengths_to_offsets(member_counts)[node_idx],
            np.minimum(member_counts[node_idx], k + 1),
        )
        is_not_self = member_ids[member_idx] != query_ids[query_idx[pair_idx]]
        query_idx = query_idx[pair_idx[is_not_self]]
        vec_ids = member_ids[member_idx[is_not_self]]
        scores = scores[pair_idx[is_not_self]]
        top_k = np.lexsort([vec_ids, -scores, query_idx])[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append(
            {
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": vec_ids[top_k],
                "score": scores[top_k],
            }
        )
    return results


def _get_embedding_matrix(table: pa.Table) -> np.ndarray:
    return _lists_to_matrix(table["embedding"]).astype(np.float64, copy=False)


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return numbers(lists.combine_chunks().flatten()).reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
