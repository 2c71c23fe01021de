"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Similar vectors rank a fixed set of pivots in a similar order. Each vector is represented by its
nearest pivots, in order, and is added to each pivot's posting list with that pivot's rank. A query
reads the posting lists of its own nearest pivots, orders the vectors by Spearman's footrule
distance between the two rankings, and reranks the top candidates by exact cosine similarity (Amato
and Savino, "Approximate similarity search in metric spaces using inverted files", 2008).

The index is sharded by id and each shard has its own posting lists, so a hot pivot or a heavily
duplicated vector does not cause task skew.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.arrays import (
    sizes_to_offsets,
    sizes_to_row_indices,
    pack_arrays,
    concat_ranges,
)
from tallyfit.llm.frames import (
    LARGE_ROW_WRITE_OPTIONS,
    top_k_hits,
    column,
    sample_rows,
    search_shards,
    ship_package,
    stored,
)

VECTORS_PER_BATCH = 1024


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-length ``pivots``, the permutation prefix length, and a table with one row per shard."""

    pivots: np.ndarray
    prefix: int
    shards: DataFrame


def build_index(
    vectors: DataFrame,
    n_pivots: int = 1024,
    prefix_length: int = 128,
    sample_size: int = 4096,
    shard_values: int = 2**19,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> PermutationIndex:
    """Index all valid vectors, using pivots selected from a sample of ``sample_size`` rows.

    Each shard holds about ``shard_values`` components. Rows with a null id are skipped, as are
    vectors that are null, empty or all zeros, or contain a null or non-finite component. Shorter
    vectors are zero-padded, other columns are ignored, and empty input produces an empty index.
    """
    valid_df = _usable(vectors, id_column, vector_column)
    count, dim = _get_count_and_dimension(valid_df)
    sample = _to_scaled_matrix(
        sample_rows(valid_df, sample_size, "id", F.col("vector"), count), dim
    )
    pivots = _select_farthest_pivots(sample / _row_norms(sample)[:, None], n_pivots)
    prefix_length = min(prefix_length, math.ceil(len(pivots) / 2))

    def build_shard(table: pa.Table) -> pa.Table:
        ids, matrix = _deduplicate_by_id(table, dim)
        pivot_ids = nearest_pivots(matrix, pivots, prefix_length).ravel()
        row_indices, ranks = np.divmod(
            np.argsort(pivot_ids, kind="stable"), prefix_length
        )
        shard = pack_arrays(
            ids=ids,
            vectors=matrix,
            files=sizes_to_offsets(np.bincount(pivot_ids, minlength=len(pivots))),
            rows=row_indices.astype(np.min_scalar_type(len(ids))),
            positions=ranks.astype(np.min_scalar_type(prefix_length)),
        )
        return pa.table({"shard": [shard]})

    groups = _group_by_id_bucket(
        valid_df, count * max(dim, prefix_length // 2) / shard_values
    )
    shards = stored(
        groups.applyInArrow(build_shard, "shard binary"),
        "pivot-files",
        **LARGE_ROW_WRITE_OPTIONS
    )
    return PermutationIndex(pivots, prefix_length, shards)


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 5,
    rerank_share: float = 0.04,
    min_reranked: int = 200,
    exclude_own_id: bool = False,
    batch_size: int = 512,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and the cosine similarity ``score``.

    In each shard, the ``rerank_share`` fraction with the lowest footrule distance is reranked, with
    a minimum of ``min_reranked`` vectors and including all ties at the cutoff. A fraction of 1
    gives an exact search. Score ties are broken by ascending id, and a query with fewer than ``k``
    candidates returns them all. Queries are validated as in ``build_index``. For duplicate ids,
    the lexicographically smallest scaled vector is kept.
    """
    pivots, prefix_length = index.pivots, index.prefix
    valid_df = _usable(queries, id_column, vector_column)
    count, dim = _get_count_and_dimension(valid_df)

    def encode_queries(table: pa.Table) -> pa.Table:
        ids, full_matrix = _deduplicate_by_id(table, max(dim, pivots.shape[1]))
        matrix = full_matrix[:, : pivots.shape[1]]
        pivot_ids = nearest_pivots(matrix, pivots, prefix_length)
        batch = pack_arrays(
            ids=ids, vectors=matrix, norms=_row_norms(full_matrix), nearest=pivot_ids
        )
        return pa.table({"batch": [batch]})

    def search_shard(shard: dict, batch: dict) -> list[np.ndarray]:
        ids, vectors = shard["ids"], shard["vectors"]
        norms, hits = _row_norms(vectors), []
        n_rerank = min(
            len(ids), max(math.ceil(rerank_share * len(ids)), min_reranked, k + 1)
        )
        for query_id, query, query_norm, pivot_ids in zip(*batch.values()):
            distances = footrule_distances(shard, pivot_ids)
            candidates = np.flatnonzero(
                distances <= np.partition(distances, n_rerank - 1)[n_rerank - 1]
            )
            candidates = (
                candidates[ids[candidates] != query_id]
                if exclude_own_id
                else candidates
            )
            # A row-wise sum gives equal vectors bit-identical scores; a matrix product may not.
            cosines = (vectors[candidates] * query).sum(axis=1) / (
                norms[candidates] * query_norm
            )
            top_k = np.argsort(-cosines, kind="stable")[:k]
            hits.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], cosines[top_k])
            )
        return [np.concatenate(values) for values in zip(*hits)]

    batches = _group_by_id_bucket(valid_df, count / batch_size).applyInArrow(
        encode_queries, "batch binary"
    )
    hits = search_shards(
        index.shards,
        stored(batches, "queries", **LARGE_ROW_WRITE_OPTIONS),
        search_shard,
    )
    return top_k_hits(hits, k).withColumnRenamed("hit_id", "vec_id")


def measure_recall(index: PermutationIndex, queries: DataFrame, **options) -> float:
    """Return the recall of ``search`` with these options, or 1 if there are no true neighbours."""
    exact_df = search(index, queries, **options | {"rerank_share": 1.0})
    approx_df = search(index, queries, **options).select(
        "query_id", "vec_id", F.lit(1).alias("found")
    )
    joined_df = exact_df.join(approx_df, ["query_id", "vec_id"], "left")
    return joined_df.selectExpr("coalesce(avg(coalesce(found, 0)), 1D)").first()[0]


def nearest_pivots(
    matrix: np.ndarray, pivots: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return the indices of each row's ``prefix_length`` nearest pivots, nearest first."""
    pivot_ids = np.empty((len(matrix), prefix_length), np.min_scalar_type(len(pivots)))
    for start in range(0, len(matrix), VECTORS_PER_BATCH):
        rows = slice(start, start + VECTORS_PER_BATCH)
        pivot_ids[rows] = np.argsort(-matrix[rows] @ pivots.T)[:, :prefix_length]
    return pivot_ids


def footrule_distances(shard: dict, pivot_ids: np.ndarray) -> np.ndarray:
    """Compute the footrule distance from a query to each vector in a shard, using posting lists.

    The distance is the sum of absolute pivot rank differences; a pivot missing from a ranking is
    ranked just past its end. Disjoint rankings have the maximum distance, and each shared pivot
    reduces it.
    """
    prefix_length = len(pivot_ids)
    starts = shard["files"][pivot_ids]
    sizes = shard["files"][1:][pivot_ids] - starts
    postings = concat_ranges(starts, sizes)
    query_ranks = np.repeat(
        np.arange(prefix_length, dtype=shard["positions"].dtype), sizes
    )
    max_ranks = np.maximum(shard["positions"].take(postings), query_ranks)
    overlap_scores = np.bincount(
        shard["rows"].take(postings), prefix_length - max_ranks, len(shard["ids"])
    )
    return prefix_length * (prefix_length + 1) - 2 * overlap_scores


def _usable(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    return df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).cast("array<double>").alias("vector"),
    ).filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) "
        "AND exists(vector, x -> x != 0)"
    )


def _get_count_and_dimension(df: DataFrame) -> tuple[int, int]:
    return df.selectExpr("count(*)", "coalesce(max(size(vector)), 1)").first()


def _group_by_id_bucket(df: DataFrame, min_buckets: float):
    """Hash-partition rows by id into at least ``min_buckets`` groups, one per task."""
    ship_package(df.sparkSession)
    n_buckets = max(math.ceil(min_buckets), 1)
    bucketed_df = df.withColumn("part", F.pmod(F.hash("id"), F.lit(n_buckets)))
    return bucketed_df.repartitionById(n_buckets, "part").groupBy("part")


def _deduplicate_by_id(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    ids = table["id"].to_numpy()
    matrix = _to_scaled_matrix(table["vector"].combine_chunks(), dim)
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort(matrix.T[::-1])
        ids, matrix = ids[order], matrix[order]
    ids, first_indices = np.unique(ids, return_index=True)
    return ids, matrix[first_indices]


def _to_scaled_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack vectors into a zero-padded matrix and scale each row by a power of two.

    Scaling prevents overflow when squaring and preserves cosine similarity.
    """
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dim))
    matrix[sizes_to_row_indices(sizes), concat_ranges(np.zeros_like(sizes), sizes)] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _select_farthest_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select up to ``n_pivots`` distinct unit vectors by farthest-first traversal."""
    selected = []
    max_similarity = np.full(len(sample), -np.inf)
    while len(selected) < n_pivots and max_similarity.min(initial=1) < 1 - 1e-12:
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, sample @ sample[selected[-1]])
    return sample[selected]
