"""Exact top-k inner product search that prunes candidates using a table of distances to pivots.

By the triangle inequality, the distance between two vectors is at least the difference of their distances to any
pivot. The largest such difference gives an upper bound on their inner product, (|q|^2 + |x|^2 - distance^2) / 2.
Candidates are scored in descending order of upper bound until no bound reaches the k-th best score (based on Micó,
Oncina and Vidal, 1994). The search stops earlier on clustered vectors, but the result is the same either way.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tallydesk.llm.shuffles import sample_by_hash, materialize_and_release_shuffles
from tallydesk.llm.words import to_list_array

_INT64_INFO = np.iinfo(np.int64)
# Well above the relative rounding error of a float32 distance, so upper bounds are never underestimated.
_TOLERANCE = 1e-6
# Dtypes from fastest to slowest, each paired with half the magnitude up to which it represents every integer exactly.
_EXACT_DTYPE_LIMITS = (
    (np.float32, 2**23),
    (np.float64, 2**52),
    (np.int64, 2**62),
    (object, np.inf),
)


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize `embeddings` (vec_id, embedding) to (vec_id, vector), mapping each component x to floor(scale * x).

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Components are clamped to
    the range of a long.
    """
    all_finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return embeddings.filter(f"vec_id IS NOT NULL AND {all_finite}").selectExpr(
        "vec_id", vector_expr
    )


def find_top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int = 32,
    sample: int = 1024,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top `k` candidates, or all if there are fewer, as query_id, 1-based rank, vec_id and score.

    Both inputs need `vec_id` and an integer `vector`. Other columns are ignored, as are rows with a null id, vector or
    component. Duplicate ids keep the minimum vector. A query never matches its own id, and ties go to the smaller
    vec_id. Shorter vectors are zero-padded, and scores are clamped to the range of a long. If either input is empty,
    so is the result.

    Pivots are selected from `sample` candidates, which only affects performance. Neither side is broadcast: each task
    receives about `block_rows` rows from each side and emits `k` rows per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    sampled = sample_by_hash(
        _filter_valid_vectors(candidates), "vec_id", sample
    ).toArrow()
    pivot_vectors = _select_farthest_first_pivots(
        _to_padded_matrix(sampled["vector"]).astype(float), pivots
    )
    indexed_queries, indexed_candidates = (
        materialize_and_release_shuffles(_build_pivot_table(df, pivot_vectors))
        for df in (queries, candidates)
    )
    num_query_blocks, num_candidate_blocks = (
        max(1, -(-df.count() // block_rows))
        for df in (indexed_queries, indexed_candidates)
    )

    def hash_to_block(num_blocks: int):
        return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int):
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    block_keys = ["query_block", "candidate_block"]
    left = indexed_queries.select(
        "*",
        hash_to_block(num_query_blocks).alias(block_keys[0]),
        explode_blocks(num_candidate_blocks).alias(block_keys[1]),
    )
    right = indexed_candidates.select(
        "*",
        explode_blocks(num_query_blocks).alias(block_keys[0]),
        hash_to_block(num_candidate_blocks).alias(block_keys[1]),
    )
    cogrouped = left.groupBy(*block_keys).cogroup(right.groupBy(*block_keys))
    block_results = cogrouped.applyInArrow(
        lambda query_block, candidate_block: _search_block(
            query_block, candidate_block, k
        ),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return block_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )


def _select_farthest_first_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal. The first is the origin, so a vector's distance to it is its norm."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(num_pivots - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)


def _build_pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def add_pivot_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_padded_matrix(batch["vector"], pivots.shape[1]).astype(float)
            padded = np.pad(pivots, [(0, 0), (0, matrix.shape[1] - pivots.shape[1])])
            distances = np.stack(
                [np.linalg.norm(matrix - pivot, axis=1) for pivot in padded], axis=1
            )
            yield batch.append_column(
                "distances",
                to_list_array(distances.ravel(), [len(pivots)] * len(batch)),
            )

    deduplicated = (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    return deduplicated.mapInArrow(
        add_pivot_distances, "vec_id long, vector array<long>, distances array<double>"
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top `k` matches in a candidate block for each query in a query block."""
    results = [np.zeros((0, 3), np.int64)]
    if len(queries) and len(candidates):
        ids = candidates["vec_id"].to_numpy()
        vectors = _to_padded_matrix(candidates["vector"])
        candidate_distances = np.ascontiguousarray(
            _to_padded_matrix(candidates["distances"]).T, np.float32
        )
        query_vectors = _to_padded_matrix(queries["vector"], vectors.shape[1])[
            :, : vectors.shape[1]
        ]
        max_norm = float(candidate_distances[0].max())
        cast_vectors = cache(vectors.astype)
        for query_id, query, query_distances in zip(
            queries["vec_id"].to_numpy(),
            query_vectors,
            _to_padded_matrix(queries["distances"]),
            strict=True,
        ):
            upper_bounds = _compute_score_upper_bounds(
                candidate_distances, query_distances
            )
            order = np.argsort(-upper_bounds)
            # By Cauchy-Schwarz, no partial sum of an inner product exceeds the product of the two norms.
            exact_dtype = next(
                dtype
                for dtype, limit in _EXACT_DTYPE_LIMITS
                if query_distances[0] * max_norm <= limit
            )
            pending = order[ids[order] != query_id]
            top_ids, scores = _score_with_pruning(
                query.astype(exact_dtype),
                cast_vectors(exact_dtype),
                ids,
                upper_bounds,
                pending,
                k,
            )
            results.append(
                np.stack([np.full(len(top_ids), query_id), top_ids, scores], axis=1)
            )
    return pa.table(list(np.concatenate(results).T), ["query_id", "vec_id", "score"])


def _compute_score_upper_bounds(
    candidate_distances: np.ndarray, query_distances: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each candidate's score from the candidate and query distances to the pivots."""
    diffs = (
        candidate_distances - query_distances.astype(candidate_distances.dtype)[:, None]
    )
    min_distances = np.abs(diffs, out=diffs).max(axis=0).astype(float)
    norms = candidate_distances[0].astype(float)
    min_distances = np.maximum(
        min_distances - _TOLERANCE * (min_distances + 2 * query_distances.max()), 0
    )
    return np.maximum(
        ((query_distances[0] ** 2 + norms**2) * (1 + _TOLERANCE) - min_distances**2)
        / 2,
        _INT64_INFO.min,
    )


def _score_with_pruning(
    query: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    upper_bounds: np.ndarray,
    pending: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score `pending` candidates in growing batches until the next upper bound is below the k-th best score."""
    top_ids = ids[:0]
    scores = ids[:0]
    batch_size = 4 * k
    while len(pending):
        threshold = scores[-1] if len(scores) == k else _INT64_INFO.min
        if upper_bounds[pending[0]] < threshold:
            break
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        batch_size = 4 * batch_size
        products = np.clip(
            vectors.take(batch, axis=0) @ query, _INT64_INFO.min, _INT64_INFO.max
        ).astype(np.int64)
        mask = products >= threshold
        top_ids = np.concatenate([top_ids, ids[batch[mask]]])
        scores = np.concatenate([scores, products[mask]])
        top_indices = np.lexsort((top_ids, ~scores))[:k]
        top_ids = top_ids[top_indices]
        scores = scores[top_indices]
    return top_ids, scores


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert an array column to a zero-padded matrix."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
