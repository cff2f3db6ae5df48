"""Approximate nearest neighbor search by Euclidean distance over learned partitions.

Each vector is assigned to the partition that a classifier ranks highest. A query probes its top-ranked partitions,
and the candidates in them are ranked by exact distance. The number of probes needed depends on the data, so the
index calibrates it against a brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    xxhash64,
)

from millrace.llm.learned_partitions import Router, fit_router
from millrace.llm.rows import stage
from millrace.session import get_shuffle_partitions

_SAMPLED_PER_PARTITION = 32
_QUERY_BATCH_SIZE = 256
_NEIGHBOR_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "partition": pa.int32(),
    }
)
_NEIGHBOR_SCHEMA = "query_id long, vec_id long, score double, partition int"


@dataclass(frozen=True)
class NeighborIndex:
    """Indexed ``vectors`` with their partitions, the number of ``probes`` per query, and the measured ``recall``."""

    vectors: DataFrame
    router: Router
    probes: int
    recall: float


def build_index(
    embeddings: DataFrame,
    k: int = 10,
    target_recall: float = 0.98,
    sample_rows: int = 8192,
    trial_queries: int = 256,
) -> NeighborIndex:
    """Build a nearest neighbor index over ``embedding``, keyed by ``vec_id``.

    Partitions are learned from a hash-based sample of at most ``sample_rows`` distinct vectors. A brute-force search
    for ``trial_queries`` vectors then determines how many probes are needed to reach ``target_recall`` at ``k``.

    Rows with null ids are excluded, as are vectors that are null, zero or empty, contain a null or non-finite value,
    or do not have the most common dimension. Duplicate rows are dropped. Searching an empty index returns no rows.
    """
    valid_df, row_count = stage(_filter_valid_vectors(embeddings).distinct())
    dim_counts = valid_df.groupBy(size("vector").alias("length")).count()
    dim, row_count = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
    valid_df = valid_df.filter(size("vector") == dim)
    sample = (
        np.unique(
            _to_matrix(_sample_by_hash(valid_df, sample_rows, row_count, seed=0)),
            axis=0,
        )
        if row_count
        else np.zeros((1, dim))
    )
    max_partitions = max(
        1, min(math.isqrt(row_count), len(sample) // _SAMPLED_PER_PARTITION)
    )
    router = fit_router(sample, halvings=max_partitions.bit_length() - 1)
    vectors, _ = stage(valid_df.withColumn("partition", _top_partitions(router, 1)[0]))
    if row_count < 2:
        return NeighborIndex(vectors, router, 1, 1.0)
    required_probes = _compute_required_probes(
        vectors, router, _sample_by_hash(valid_df, trial_queries, row_count, seed=1), k
    )
    probes = int(np.quantile(required_probes, target_recall, method="higher"))
    return NeighborIndex(
        vectors, router, probes, float(np.mean(required_probes <= probes))
    )


def nearest_neighbors(
    index: NeighborIndex, queries: DataFrame, k: int = 10, tile_rows: int = 4096
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (distance).

    ``queries`` has the same columns as the indexed table and is filtered by the same rules. A query never matches its
    own id. Ties go to the smaller id, and an id with multiple vectors is scored by its nearest one. A query probes
    extra partitions if it has too few candidates, so it returns fewer than ``k`` neighbors only if no more exist.

    Each partition is searched in tiles of about ``tile_rows`` vectors by ``tile_rows`` queries, which spreads skewed
    partitions across tasks. Each tile emits only its local top ``k`` per query.
    """
    partition_sizes = dict(index.vectors.groupBy("partition").count().collect())
    valid_queries = (
        _filter_valid_vectors(queries)
        .filter(size("vector") == len(index.router.center))
        .distinct()
    )
    routed, _ = stage(
        valid_queries.withColumn(
            "visits",
            _top_partitions(index.router, index.probes, partition_sizes, k + 1),
        )
    )
    query_probes = routed.select(
        "vec_id", "vector", explode("visits").alias("partition")
    )
    tile_grids = [
        {
            "partition": partition,
            "rows": math.ceil(partition_sizes[partition] / tile_rows),
            "columns": math.ceil(query_count / tile_rows),
        }
        for partition, query_count in query_probes.groupBy("partition")
        .count()
        .collect()
        if partition in partition_sizes
    ]
    tile_grids = pa.Table.from_pylist(
        tile_grids,
        pa.schema(dict.fromkeys(["partition", "rows", "columns"], pa.int32())),
    )
    tile_grids = broadcast(queries.sparkSession.createDataFrame(tile_grids))

    def assign_tiles(
        df: DataFrame, hash_axis: str, replicate_axis: str, is_query: bool
    ) -> DataFrame:
        bucketed = df.join(tile_grids, "partition").withColumn(
            hash_axis, pmod(F.hash("vec_id"), col(hash_axis))
        )
        return bucketed.withColumns(
            {
                replicate_axis: explode(sequence(lit(0), col(replicate_axis) - 1)),
                "is_query": lit(is_query),
            }
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].to_numpy()
        return _exact_knn(tile.filter(is_query), tile.filter(~is_query), k)

    tile_keys = ["partition", "rows", "columns"]
    combined = assign_tiles(index.vectors, "rows", "columns", False).unionByName(
        assign_tiles(query_probes, "columns", "rows", True)
    )
    tiles = combined.repartition(
        get_shuffle_partitions(queries.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return _rank_top_k(tiles.applyInArrow(search_tile, _NEIGHBOR_SCHEMA), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _sample_by_hash(
    vectors: DataFrame, sample_size: int, row_count: int, seed: int
) -> pa.Table:
    """Return up to ``sample_size`` rows with the smallest hashes, pre-filtering to keep the sort small."""
    hash_fraction = (
        shiftrightunsigned(xxhash64(lit(seed), "vec_id", "vector"), 1) / 2.0**63
    )
    return (
        vectors.filter(hash_fraction * row_count <= 2 * sample_size + 64)
        .orderBy(hash_fraction)
        .limit(sample_size)
        .toArrow()
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _top_partitions(
    router: Router,
    probes: int,
    sizes: dict[int, int] | None = None,
    min_vectors: int = 0,
) -> Column:
    """Return the top ``probes`` partitions for each ``vector``, or more if needed to cover ``min_vectors`` vectors."""
    vector_counts = np.array(
        [(sizes or {}).get(partition, 0) for partition in range(router.output.shape[1])]
    )

    @arrow_udf("array<int>")
    def route(column: pa.Array) -> pa.Array:
        ranking = router.ranking(_to_matrix(pa.table({"vector": column})))
        probe_counts = np.maximum(
            (vector_counts[ranking].cumsum(axis=1) < min_vectors).sum(axis=1) + 1,
            probes,
        )
        return pa.array(
            [
                order[:count]
                for order, count in zip(ranking.astype(np.int32), probe_counts)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer cannot evaluate it before the filters that drop invalid vectors.
    return route.asNondeterministic()("vector")


def _compute_required_probes(
    vectors: DataFrame, router: Router, queries: pa.Table, k: int
) -> np.ndarray:
    """Return the number of probes needed to reach each ground-truth neighbor of each query."""

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_knn(queries, pa.table(batch), k).to_batches()

    ground_truth = (
        _rank_top_k(vectors.mapInArrow(search_batches, _NEIGHBOR_SCHEMA), k)
        .select("query_id", "partition")
        .collect()
    )
    partition_ranks = dict(
        zip(
            queries["vec_id"].to_pylist(),
            np.argsort(router.ranking(_to_matrix(queries)), axis=1),
        )
    )
    return np.array(
        [
            partition_ranks[query_id][partition] + 1
            for query_id, partition in ground_truth
        ]
        or [1]
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    agg_exprs = F.min("score").alias("score"), min_by("partition", "score").alias(
        "partition"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        candidates.groupBy("query_id", "vec_id")
        .agg(*agg_exprs)
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
    )


def _exact_knn(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the exact ``k`` nearest ids for each query.

    A matrix product approximates all squared distances within a known rounding error. Element-wise distances are
    computed only for candidates that could be in the top ``k`` given that error bound.
    """
    if not len(queries) or not len(candidates):
        return _NEIGHBOR_ARROW_SCHEMA.empty_table()
    query_vectors = _to_matrix(queries)
    points = _to_matrix(candidates)
    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    sq_norms = (points**2).sum(axis=1)
    rel_tol = 4 * (points.shape[1] + 2) * np.finfo(float).eps
    # Widen the cutoff, since the query's own id and duplicate ids may rank ahead of the kth neighbor.
    cutoff = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
    results = []
    for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
        query_batch = query_vectors[start : start + _QUERY_BATCH_SIZE]
        for query_id, query, approx_scores in zip(
            query_ids[start:], query_batch, sq_norms - 2 * query_batch @ points.T
        ):
            error = rel_tol * (sq_norms + query @ query)
            row_idx = np.flatnonzero(
                ~(
                    approx_scores - error
                    > np.partition(approx_scores + error, cutoff)[cutoff]
                )
                & (ids != query_id)
            )
            scores = np.sqrt(((points[row_idx] - query) ** 2).sum(axis=1))
            order = np.lexsort([ids[row_idx], scores])
            top_k = order[
                np.sort(np.unique(ids[row_idx[order]], return_index=True)[1])[:k]
            ]
            results.append(
                (np.full(len(top_k), query_id), row_idx[top_k], scores[top_k])
            )
    result_query_ids, row_idx, scores = map(np.concatenate, zip(*results))
    return pa.table(
        [result_query_ids, ids[row_idx], scores, candidates["partition"].take(row_idx)],
        _NEIGHBOR_ARROW_SCHEMA,
    )
