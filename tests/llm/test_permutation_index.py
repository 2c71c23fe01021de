from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyfit.llm import jobs, permutation_index
from tallyfit.llm.arrays import unpack_arrays
from tallyfit.llm.permutation_index import build_index, measure_recall, search
from tallyfit.sources.tables import create_local_df
from tests.llm.odd_rows import with_conflicting_columns
from tests.support import assert_same_rows


def table(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_neighbours(
    ids: np.ndarray, vectors: np.ndarray, k: int = 5
) -> dict[tuple, float]:
    """Return exact top-k cosine similarities keyed by (query, neighbour), querying every 50th ID."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = {}
    for query in np.flatnonzero(ids % 50 == 0):
        similarities = (unit_vectors * unit_vectors[query]).sum(axis=1)
        nearest = [row for row in np.lexsort([ids, -similarities]) if row != query][:k]
        scores |= {(ids[query], ids[row]): similarities[row] for row in nearest}
    return scores


def compute_recall(hits, expected: dict[tuple, float]) -> float:
    actual = {(hit.query_id, hit.vec_id): hit.score for hit in hits}
    assert len(actual) == len(expected)
    assert all(
        abs(actual[pair] - expected[pair]) < 1e-14 for pair in actual.keys() & expected
    )
    return len(actual.keys() & expected) / len(expected)


@pytest.fixture(scope="module")
def vectors():
    """Return random vectors with no clusters to exploit; a third are duplicates of one vector."""
    matrix = np.random.default_rng(0).normal(size=(6000, 48))
    matrix[1::3] = matrix[100]
    return matrix


@pytest.fixture(scope="module")
def indexed(spark, vectors):
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    return build_index(embeddings_df, shard_values=2**17), embeddings_df.filter(
        "vec_id % 50 = 0"
    )


def test_inverted_index_computes_footrule_distance(indexed):
    index, _ = indexed
    shards = [unpack_arrays(row.shard) for row in index.shards.collect()]
    assert len(shards) > 1 and sum(len(shard["ids"]) for shard in shards) == 6000
    nearest = permutation_index.nearest_pivots(
        shards[0]["vectors"], index.pivots, index.prefix
    )
    positions = np.full((len(nearest), len(index.pivots)), index.prefix)
    np.put_along_axis(positions, nearest.astype(int), np.arange(index.prefix), axis=1)
    distances = permutation_index.footrule_distances(shards[0], nearest[0])
    np.testing.assert_array_equal(
        distances, np.abs(positions - positions[0]).sum(axis=1)
    )


def test_recall_against_brute_force(indexed, vectors):
    expected = brute_force_neighbours(np.arange(len(vectors)), vectors)
    recall = compute_recall(
        search(*indexed, exclude_own_id=True, batch_size=50).collect(), expected
    )
    assert recall >= 0.95
    assert measure_recall(*indexed, exclude_own_id=True) == pytest.approx(recall)
    assert measure_recall(*indexed, rerank_share=0, min_reranked=0) < recall


def test_search_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    valid = [(1, [1.0, 0.0]), (3, [3e300, 4e300]), (2, [3e-300, 4e-300]), (4, [-2.0])]
    duplicates = [
        (5, [0.0, 0.0, 1.0]),
        (5, [0.0, 0.0, 1.0]),
        (5, [1.0, 0.0]),
        (6, [0.0, 0.0, 1.0]),
    ]
    embeddings_df = table(
        spark, [*valid, *duplicates, *enumerate(invalid, 10), (None, [1.0, 0.0])]
    )
    queries = embeddings_df.filter("vec_id = 1 OR vec_id >= 10")
    hits = sorted(
        search(build_index(embeddings_df), queries, k=9, exclude_own_id=True).collect()
    )
    assert_same_rows([hit[2:] for hit in hits[:2]], [(2, 0.6), (3, 0.6)])
    assert hits[2:] == [(1, 3, 5, 0.0), (1, 4, 6, 0.0), (1, 5, 4, -1.0)]


def test_empty_tables(spark, indexed):
    index, queries = indexed
    assert search(index, table(spark, [])).collect() == []
    assert search(build_index(table(spark, [])), queries).collect() == []


def test_job_meets_recall_target(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    matrix = np.array(embeddings["embedding"].to_pylist())
    hits = jobs.find_nearest_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert (
        compute_recall(
            hits, brute_force_neighbours(embeddings["vec_id"].to_numpy(), matrix)
        )
        >= 0.95
    )
