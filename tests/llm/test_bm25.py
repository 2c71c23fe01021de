import math
from collections import Counter

import numpy as np
import pytest
import regex

from tallyfit.llm import block_max, bm25, jobs
from tests.llm.odd_rows import EDGE_CASE_TEXTS, documents, prose


def brute_force_bm25(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"[\pL\pM\pN]+", "".join(c.lower()[0] for c in text or ""))

    term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if doc_id is not None
    ]
    doc_freq = Counter(term for _, counts in term_counts for term in counts)
    idf = {
        term: math.log(1 + (len(term_counts) - n + 0.5) / (n + 0.5))
        for term, n in doc_freq.items()
    }
    mean_length = np.mean([counts.total() for _, counts in term_counts])
    length_norms = [
        1.2 * (0.25 + 0.75 * counts.total() / mean_length) for _, counts in term_counts
    ]
    hits = []
    for query_id, text in queries:
        query_terms = set(tokenize(text))
        scores = [
            (
                -math.fsum(
                    idf[t] * 2.2 * tf[t] / (tf[t] + norm)
                    for t in query_terms & tf.keys()
                ),
                doc_id,
            )
            for (doc_id, tf), norm in zip(term_counts, length_norms)
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        hits += [
            (query_id, rank, doc_id, -score) for rank, (score, doc_id) in top_k if score
        ]
    return sorted(hits)


def assert_same_hits(actual, expected: list[tuple]) -> None:
    actual = sorted(actual.collect())
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit.score for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], abs=1e-6
    )


@pytest.mark.parametrize("many_ties", [False, True])
@pytest.mark.parametrize("seed", range(5))
def test_pruning_skips_blocks_without_changing_top_k(seed, many_ties):
    rng = np.random.default_rng(seed)
    doc_term_mask = rng.random((3000, 400)) < 0.9 / np.arange(1, 401)
    idf = np.ceil(np.log(3000 / (1 + doc_term_mask.sum(axis=0))))
    weights = (
        doc_term_mask
        * rng.integers(1, 5 if many_ties else 10**6, doc_term_mask.shape)
        * idf
    )
    doc_idx, term_idx = np.nonzero(doc_term_mask)
    order, layout = block_max.build_posting_lists(doc_idx, term_idx, block_size=32)
    ids = rng.permutation(3000)
    shard = block_max.Shard(layout, weights[doc_idx, term_idx][order], ids, 400)

    query_term_mask = rng.random((60, 400)) < 0.5 / np.arange(1, 401)
    actual = zip(*shard.top_k(*np.nonzero(query_term_mask), floors=np.zeros(60), k=3))
    assert list(actual) == [
        (query, ids[hit], scores[hit])
        for query, scores in enumerate(query_term_mask @ weights.T)
        for hit in np.lexsort([ids, -scores])[:3]
        if scores[hit]
    ]
    # A block whose upper bound equals the threshold cannot be skipped.
    assert shard.work["opened"] < (1 if many_ties else 0.5) * shard.work["blocks"]


def test_sharded_search_matches_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 50_000),
        *(prose(i, 1 + i % 90) for i in range(400)),
    ]
    docs = [*enumerate(texts + [prose(7, 8)] * 30), (3, "x"), (None, "x")]
    queries = [*docs[:20], *docs[20:400:15], (-1, "unheard of"), (-2, "LO lo, Lo!")]
    index = bm25.build_index(documents(spark, docs), shard_bytes=30_000, block_size=16)
    assert index.shards.select("wave").distinct().count() > 1
    hits_df = bm25.search(index, documents(spark, queries), k=7, batch_bytes=150_000)
    assert_same_hits(hits_df, brute_force_bm25(docs, queries, 7))


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "...")]])
def test_index_without_terms_returns_no_hits(spark, docs):
    index = bm25.build_index(documents(spark, docs))
    assert bm25.search(index, documents(spark, [(1, "word")])).collect() == []


def test_empty_or_null_queries_return_no_hits(spark):
    index = bm25.build_index(documents(spark, [(1, "word")]))
    for queries in ([], [(1, None), (None, "word")]):
        assert bm25.search(index, documents(spark, queries)).collect() == []


def test_job_matches_brute_force(spark, small_dir, sample_documents):
    docs = list(sample_documents.items())
    queries = [doc for doc in docs if doc[0] % 20 == 0]
    assert_same_hits(
        jobs.search_documents(spark, small_dir), brute_force_bm25(docs, queries, 10)
    )
