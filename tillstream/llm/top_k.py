"""Exact maximum inner product search with norm and partial-sum bounds (Li et al., SIGMOD 2017).

Queries are partitioned into blocks and candidates into shards. Each block-shard pair is searched
within one task. Candidates are scanned by descending norm, so a query terminates early once the
product of the norms falls below its k-th best score. Until then, both vectors are projected onto
the shard's leading singular vectors. The partial inner product, plus the Cauchy-Schwarz bound on
the residual, prunes most candidates. Only the remainder are scored with exact integer arithmetic.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.distributed.ranking import limit_per_group

# The rotation is fitted to this many of a shard's highest-norm vectors and retains this fraction
# of their energy. The choice of rotation affects pruning efficiency, not the results.
_ROTATION_ROWS = 1024
_ENERGY_THRESHOLD = 0.85

# Bounds are relaxed by this fraction of the norm product, which far exceeds any rounding error.
_TOLERANCE = 1e-6

_QUERY_BATCH_SIZE = 512
_CANDIDATE_BATCH_SIZE = 4096
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``; null, NaN and infinity become null."""

    def quantize_component(x: Column) -> Column:
        x = x.cast("double")
        return F.when(F.abs(x) < math.inf, F.floor(scale * x))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_same_id: bool = True,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return up to ``k`` top inner products per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``, and are read twice.
    Ranks start at 1, with ties broken by the smaller id. Rows with a null id, vector or component
    are ignored. For duplicate ids, the lexicographically smallest vector is used. Shorter vectors,
    including empty ones, are zero-padded. Scores are clamped to the int64 range.

    Each task holds about ``block_bytes`` of candidates and ``block_bytes`` of queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_blocks = _compute_num_partitions(queries, block_bytes)
    num_shards = max(
        _compute_num_partitions(candidates, block_bytes),
        math.ceil(parallelism / num_blocks),
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_same_id)

    grouped_queries = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    grouped_candidates = _partition_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    shard_top_k_df = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    ranked_df = limit_per_group(
        shard_top_k_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS id", "CAST(vector AS array<bigint>) AS components"
    )
    return typed_df.dropna().filter(F.forall("components", lambda x: x.isNotNull()))


def _compute_num_partitions(df: DataFrame, partition_bytes: int) -> int:
    total_bytes = df.agg(F.sum(8 * (F.size("components") + 1))).first()[0]
    return math.ceil((total_bytes or 1) / partition_bytes)


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row a hash partition by id and replicate it for every partition of the other side."""
    return df.select(
        F.pmod(F.xxhash64("id"), F.lit(num_partitions))
        .cast("int")
        .alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
        "id",
        "components",
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_same_id: bool
) -> pa.Table:
    results = [np.empty((0, 3), np.int64)]
    if len(block) and len(shard):
        # Components beyond the other side's maximum dimension would only be multiplied by zero.
        max_dims = (
            pc.max(pc.list_value_length(table["components"]))
            for table in (block, shard)
        )
        dim = max(1, min(max_dim.as_py() for max_dim in max_dims))
        index = _Shard(*_build_vector_matrix(shard, dim))
        ids, vectors = _build_vector_matrix(block, dim)
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            results += index.search(ids[batch], vectors[batch], k, exclude_same_id)
    return pa.table(
        list(np.concatenate(results).T.copy()), names=["query_id", "vec_id", "score"]
    )


def _build_vector_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return deduplicated ids and their vectors, truncated or zero-padded to ``dim``."""
    padded = pc.list_slice(table["components"], 0, dim, return_fixed_size_list=True)
    vectors = pc.list_flatten(padded).fill_null(0).to_numpy().reshape(-1, dim)
    ids = table["id"].to_numpy()
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    sort_order = np.lexsort(vectors.T[::-1])
    ids, first_indices = np.unique(ids[sort_order], return_index=True)
    return ids, vectors[sort_order[first_indices]]


class _Shard:
    """Candidates sorted by descending norm, with projections for bounding inner products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-norms)
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.lengths = norms[order]
        _, singular_values, axes = np.linalg.svd(
            self.vectors[:_ROTATION_ROWS], full_matrices=False
        )
        energy = np.cumsum(singular_values**2)
        self.rotation = axes[
            : np.searchsorted(energy, _ENERGY_THRESHOLD * energy[-1]) + 1
        ].T
        self.summaries = self._summarize(self.vectors, self.lengths)

    def search(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, exclude_same_id: bool
    ) -> list[np.ndarray]:
        """Return up to ``k`` rows of ``(query_id, vec_id, score)`` for each query."""
        norms = np.linalg.norm(vectors, axis=1)
        summaries = self._summarize(vectors, norms)
        top_matches = [np.empty((0, 3), np.int64)] * len(ids)
        thresholds = np.full(len(ids), -np.inf)
        start = 0
        while start < len(self.ids):
            norm_bounds = norms * self.lengths[start]
            active = np.flatnonzero(norm_bounds * (1 + _TOLERANCE) >= thresholds)
            if not len(active):
                break
            # Start with small batches to establish a pruning threshold for the larger ones.
            end = start + min(3 * start + 8 * k, _CANDIDATE_BATCH_SIZE)
            upper_bounds = summaries[active] @ self.summaries[start:end].T
            is_candidate = (
                upper_bounds >= (thresholds - _TOLERANCE * norm_bounds)[active, None]
            )
            if exclude_same_id:
                is_candidate &= ids[active, None] != self.ids[start:end]
            for row in np.flatnonzero(is_candidate.any(axis=1)):
                query_idx = active[row]
                candidate_indices = start + np.flatnonzero(is_candidate[row])
                scores = _exact_inner_products(
                    self.vectors[candidate_indices],
                    vectors[query_idx],
                    norm_bounds[query_idx],
                )
                new_matches = np.column_stack(
                    [
                        np.full(len(candidate_indices), ids[query_idx]),
                        self.ids[candidate_indices],
                        scores,
                    ]
                )
                matches = np.concatenate([top_matches[query_idx], new_matches])
                top_matches[query_idx] = matches[
                    np.lexsort((matches[:, 1], ~matches[:, 2]))[:k]
                ]
                if (
                    len(matches) >= k
                    and top_matches[query_idx][-1, 2] > _INT64_INFO.min
                ):
                    thresholds[query_idx] = top_matches[query_idx][-1, 2]
            start = end
        return top_matches

    def _summarize(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Project vectors onto the leading axes and append the residual norm.

        The inner product of two summaries is an upper bound on that of the original vectors.
        """
        projected = vectors @ self.rotation
        residual_norms = np.sqrt(
            np.maximum(0, norms**2 - np.square(projected).sum(axis=1))
        )
        return np.column_stack([projected, residual_norms])


def _exact_inner_products(
    vectors: np.ndarray, query: np.ndarray, norm_bound: float
) -> np.ndarray:
    # Intermediate overflow wraps around, so the result is still exact if it fits in int64.
    scores = vectors @ query
    if norm_bound < _INT64_INFO.max / 2:
        return scores
    exact_scores = vectors.astype(object) @ query.astype(object)
    return np.clip(exact_scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
