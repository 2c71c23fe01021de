"""Exact top-k text search with BM25.

Documents are indexed into shards within their partitions, so no text is shuffled. Each shard's
document frequencies are aggregated across the corpus and joined back, so every shard scores with
global statistics. ``block_max`` finds the top hits in each shard, and the results are merged.

Shards are searched in waves that grow fourfold. A query's k-th best score so far is its initial
threshold in the next wave, so most shards return no hits for it.

A term is a lowercased run of letters, marks and digits, stored as a 64-bit hash. A document's score
is the sum, over the query's distinct terms, of::

    ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))

Each term's contribution (impact) is rounded up to a multiple of 2**-32. This makes sums exact in
any order, so duplicate documents tie exactly and the result does not depend on the sharding.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.llm import block_max
from tallyfit.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    get_string_buffers,
    iter_chunk_slices,
    hash_strings,
    sizes_to_offsets,
    sizes_to_row_indices,
    pack_arrays,
    concat_ranges,
    run_starts,
)
from tallyfit.llm.frames import (
    HITS_SCHEMA,
    LARGE_ROW_WRITE_OPTIONS,
    top_k_hits,
    select_id_and_text,
    search_shards,
    ship_package,
    stored,
)
from tallyfit.session import get_shuffle_partitions
from tallyfit.sources.tables import create_local_df

LOCAL_SHARDS_SCHEMA = (
    "documents long, words long, terms binary, df binary, shard binary"
)
IMPACT_STEP = 2.0**-32
# Per-row overhead added to the text size when sizing a shard or batch.
ROW_BYTES = 512


@dataclass(frozen=True)
class BM25Index:
    """Index with one row per shard and its ``wave``, plus the document count and mean length."""

    shards: DataFrame
    n_documents: int
    mean_length: float


def build_index(
    docs: DataFrame,
    shard_bytes: int = 20 * 2**20,
    block_size: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> BM25Index:
    """Build an inverted index of all terms, with up to about ``shard_bytes`` of text per shard.

    A null or empty text counts as a document but matches nothing. Each row is a document, even if
    its id is duplicated. Rows with a null id and extra columns are ignored. An empty table produces
    an index that returns no hits.
    """
    spark = docs.sparkSession

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _iter_term_counts(batches, shard_bytes):
            yield pa.record_batch(
                {
                    "documents": [len(counts.ids)],
                    "words": [int(counts.tf.sum())],
                    "terms": [counts.terms.tobytes()],
                    "df": [
                        np.bincount(counts.term, minlength=len(counts.terms)).tobytes()
                    ],
                    "shard": [
                        (
                            _build_inverted_index(counts, block_size)
                            if len(counts.tf)
                            else b""
                        )
                    ],
                }
            )

    ship_package(spark)
    local_shards = stored(
        select_id_and_text(docs, id_column, text_column)
        .mapInArrow(index_shards, LOCAL_SHARDS_SCHEMA)
        .withColumn("shard_id", F.monotonically_increasing_id()),
        "postings",
        **LARGE_ROW_WRITE_OPTIONS,
    )
    totals = local_shards.selectExpr("sum(documents)", "sum(words)", "count(*)").first()
    n_docs, n_words, n_shards = (total or 0 for total in totals)
    nonempty_shards = local_shards.where("words > 0")
    doc_freqs = _compute_global_doc_frequencies(
        nonempty_shards, max(n_shards, get_shuffle_partitions(spark))
    )
    size_rank = F.row_number().over(Window.orderBy(F.desc("words"), "shard_id"))
    wave = F.ceil(F.log2(F.greatest(size_rank, F.lit(4))) / 2)
    waves = nonempty_shards.select("shard_id", wave.alias("wave"))
    shards = nonempty_shards.join(
        doc_freqs.join(waves, "shard_id"), "shard_id"
    ).selectExpr("concat(shard, statistics) AS shard", "wave")
    return BM25Index(
        stored(shards, "text-index", "wave", **LARGE_ROW_WRITE_OPTIONS),
        n_docs,
        n_words / max(n_docs, 1),
    )


def search(
    index: BM25Index,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    batch_bytes: int = 16 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the top ``k`` hits per query: ``query_id``, 1-based ``rank``, ``doc_id``, ``score``.

    The full text is used as the query, and ties are broken by ascending id. A hit must share a term
    with the query, so null or empty queries return no hits. Queries with a null id are ignored, and
    hits for queries with the same id are ranked together.
    """
    scorer = BM25Scorer(index.n_documents, index.mean_length, k1, b)
    top_hits = top_k_hits(create_local_df(queries.sparkSession, [], HITS_SCHEMA), k)
    texts = stored(select_id_and_text(queries, id_column, text_column), "queries")
    for (wave,) in sorted(index.shards.select("wave").distinct().collect()):
        thresholds = top_hits.where(f"rank = {k}").selectExpr(
            "query_id AS doc_id", "score AS floor"
        )
        batches = _build_query_batches(texts, thresholds, batch_bytes)
        shards = index.shards.where(f"wave = {wave}").select("shard")
        hits = search_shards(shards, batches, partial(scorer.search_shard, k=k))
        top_hits = stored(top_k_hits(hits.union(top_hits.drop("rank")), k), "hits")
    return top_hits.withColumnRenamed("hit_id", "doc_id")


@dataclass(frozen=True)
class BM25Scorer:
    """BM25 scorer that uses corpus-wide statistics."""

    n_documents: int
    mean_length: float
    k1: float
    b: float

    def open_shard(self, shard: dict) -> block_max.Shard:
        """Build a searchable shard by converting stored term frequencies to impacts."""
        sizes = shard["list_sizes"]
        doc_freq = shard["global_df"]
        tf = shard["tf"]
        idf = np.log1p((self.n_documents - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = self.k1 * (
            1 - self.b + self.b * shard["lengths"] / self.mean_length
        )
        block_starts = (
            sizes_to_row_indices(np.diff(shard["block_lists"])) * shard["block_size"]
        )
        impacts = tf / (
            tf + length_norm.take(np.repeat(block_starts, sizes) + shard["members"])
        )
        impacts *= np.repeat(
            (idf * (self.k1 + 1) / IMPACT_STEP).take(shard["list_terms"]), sizes
        )
        return block_max.Shard(
            shard, np.ceil(impacts) * IMPACT_STEP, shard["ids"], len(doc_freq)
        )

    def search_shard(self, shard: dict, batch: dict, k: int) -> list[np.ndarray]:
        """Return the top ``k`` hits in one shard for each query in the batch."""
        term = pd.Index(shard["terms"]).get_indexer(batch["terms"])[batch["term"]]
        query_terms = sizes_to_row_indices(batch["sizes"])[term >= 0], term[term >= 0]
        row, *hits = self.open_shard(shard).top_k(*query_terms, batch["floors"], k)
        return [batch["ids"][row], *hits]


@dataclass(frozen=True)
class TermCounts:
    """Sparse document-term matrix in coordinate (COO) format.

    ``terms[term[i]]`` occurs ``tf[i]`` times in text ``row[i]``. Both ``row`` and ``terms`` are
    sorted in ascending order.
    """

    ids: np.ndarray
    terms: np.ndarray
    row: np.ndarray
    term: np.ndarray
    tf: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, texts: pa.Array) -> "TermCounts":
        """Count terms in a chunk of texts. Each distinct word is split and lowercased only once."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        tokens = pc.split_pattern_regex(words.dictionary, r"[^\pL\pM\pN]+")
        is_term = pc.binary_length(tokens.flatten()).to_numpy() > 0
        hashes = hash_strings(pc.utf8_lower(tokens.flatten().filter(is_term)))
        terms, token_to_term = np.unique(hashes, return_inverse=True)

        offsets = sizes_to_offsets(is_term)[tokens.offsets.to_numpy()]
        word = words.indices.to_numpy()
        sizes = np.diff(offsets)[word]
        row = np.repeat(
            sizes_to_row_indices(word_lists.value_lengths().to_numpy()), sizes
        )
        pairs = np.sort(row << 32 | token_to_term[concat_ranges(offsets[word], sizes)])
        starts = run_starts(pairs)
        coo = (
            pairs[starts] >> 32,
            pairs[starts] & 0xFFFFFFFF,
            np.diff(starts, append=len(pairs)),
        )
        return cls(ids, terms, *(values.astype(np.int32) for values in coo))

    @classmethod
    def joined(cls, chunks: list["TermCounts"]) -> "TermCounts":
        """Concatenate chunks, remapping their terms to a shared vocabulary."""
        all_terms = np.concatenate([c.terms for c in chunks])
        terms, term_mapping = np.unique(all_terms, return_inverse=True)
        row_offsets = sizes_to_offsets([len(c.ids) for c in chunks]).tolist()
        term_offsets = sizes_to_offsets([len(c.terms) for c in chunks]).tolist()
        term = np.concatenate(
            [c.term + offset for c, offset in zip(chunks, term_offsets)]
        )
        return cls(
            np.concatenate([c.ids for c in chunks]),
            terms,
            np.concatenate([c.row + offset for c, offset in zip(chunks, row_offsets)]),
            term_mapping.astype(np.int32)[term],
            np.concatenate([c.tf for c in chunks]),
        )


def _iter_term_counts(
    batches: Iterable[pa.RecordBatch], target_bytes: float
) -> Iterator[TermCounts]:
    """Yield term counts for a partition's texts, about ``target_bytes`` of input at a time."""
    chunks, buffered_bytes = [], 0
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], min(target_bytes, CHUNK_BYTES)):
            ids = batch["doc_id"][rows].to_numpy().copy()
            texts = batch["text"][rows]
            chunks.append(TermCounts.of(ids, texts))
            buffered_bytes += texts.nbytes + ROW_BYTES * len(texts)
            if buffered_bytes >= target_bytes:
                yield TermCounts.joined(chunks)
                chunks, buffered_bytes = [], 0
    if chunks:
        yield TermCounts.joined(chunks)


def _build_query_batches(
    texts: DataFrame, thresholds: DataFrame, batch_bytes: int
) -> DataFrame:
    """Serialize query terms and initial score thresholds into one row per batch."""

    def serialize_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record_batches = list(record_batches)
        for counts in _iter_term_counts(record_batches, math.inf):
            payload = pack_arrays(
                ids=counts.ids,
                floors=np.concatenate(
                    [rb["floor"].fill_null(0).to_numpy() for rb in record_batches]
                ),
                sizes=np.bincount(counts.row, minlength=len(counts.ids)),
                terms=counts.terms,
                term=counts.term,
            )
            yield pa.record_batch({"batch": [payload]})

    ship_package(texts.sparkSession)
    total_bytes = texts.selectExpr(
        f"coalesce(sum(octet_length(text) + {ROW_BYTES}), 1)"
    ).first()[0]
    partitioned_df = texts.join(thresholds, "doc_id", "left").repartition(
        math.ceil(total_bytes / batch_bytes)
    )
    return stored(
        partitioned_df.mapInArrow(serialize_partition, "batch binary"),
        "query-batches",
        **LARGE_ROW_WRITE_OPTIONS,
    )


def _build_inverted_index(counts: TermCounts, block_size: int) -> bytes:
    """Build a shard's serialized inverted index, grouping similar documents to tighten bounds."""
    lengths = np.bincount(counts.row, counts.tf, len(counts.ids))
    doc_order = np.lexsort([lengths, _cluster_by_vocabulary(counts)])
    order, layout = block_max.build_posting_lists(
        np.argsort(doc_order)[counts.row], counts.term, block_size
    )
    return pack_arrays(
        ids=counts.ids[doc_order],
        lengths=lengths[doc_order],
        terms=counts.terms,
        tf=counts.tf[order].astype(np.min_scalar_type(counts.tf.max())),
        **layout,
    )


def _cluster_by_vocabulary(counts: TermCounts, n_terms: int = 256) -> np.ndarray:
    """Cluster texts by their counts of the most common terms, which mostly separates languages."""
    top_terms = np.argsort(-np.bincount(counts.term, counts.tf))[:n_terms]
    term_to_column = np.full(len(counts.terms), len(top_terms))
    term_to_column[top_terms] = np.arange(len(top_terms))
    tf = np.zeros((len(counts.ids), len(top_terms) + 1), np.float32)
    tf[counts.row, term_to_column[counts.term]] = counts.tf
    tf = tf[:, :-1] / np.maximum(np.linalg.norm(tf[:, :-1], axis=1, keepdims=True), 1)
    _, eigenvectors = np.linalg.eigh(tf.T @ tf)
    # Spherical k-means, initialized from the signs of the projections onto the top eigenvectors.
    labels = (tf @ eigenvectors[:, -4:-1] > 0) @ 2 ** np.arange(
        eigenvectors[:, -4:-1].shape[1]
    )
    for _ in range(4):
        centroids = np.equal.outer(np.unique(labels), labels).astype(np.float32) @ tf
        labels = (
            tf @ centroids.T / np.maximum(np.linalg.norm(centroids, axis=1), 1)
        ).argmax(axis=1)
    # Merge similar clusters: they represent one language, so their texts should sort together.
    centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1)
    return (centroids @ centroids.T > 0.8).argmax(axis=1)[labels]


def _compute_global_doc_frequencies(shards: DataFrame, n_partitions: int) -> DataFrame:
    """Compute the corpus-wide document frequency of each shard's terms.

    Sorted term hashes are split into ``n_partitions`` equal ranges, each receiving at most one row
    per shard. This avoids skew: a term in every document costs no more than a term that occurs once
    per shard.
    """
    range_width = np.uint64((2**64 - 1) // n_partitions)

    def split_by_hash_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, terms, doc_freq in zip(*batch.columns):
                terms, doc_freq = (
                    np.frombuffer(c.as_buffer(), np.uint64) for c in (terms, doc_freq)
                )
                starts = run_starts(
                    partition_ids := (terms // range_width).astype(np.int64)
                )
                offsets = np.append(starts, len(terms))
                yield pa.record_batch(
                    {
                        "shard_id": pa.repeat(shard_id, len(starts)),
                        "part": partition_ids[starts],
                        "df": to_binary_array(doc_freq, offsets),
                        "terms": to_binary_array(terms, offsets),
                    }
                )

    def sum_doc_frequencies(group: pa.Table) -> pa.Table:
        (terms, offsets), (doc_freq, _) = (
            get_string_buffers(group[c].combine_chunks()) for c in ("terms", "df")
        )
        term, _ = pd.factorize(terms.view(np.uint64))
        totals = np.bincount(term, doc_freq.view(np.int64)).astype(np.int64)[term]
        return group.select(["shard_id", "part"]).append_column(
            "df", to_binary_array(totals, offsets // 8)
        )

    def merge_shard_statistics(group: pa.Table) -> pa.Table:
        doc_freq, _ = get_string_buffers(group.sort_by("part")["df"].combine_chunks())
        statistics = pack_arrays(global_df=doc_freq.view(np.int64))
        return pa.table({"shard_id": group["shard_id"][:1], "statistics": [statistics]})

    return (
        shards.select("shard_id", "terms", "df")
        .mapInArrow(
            split_by_hash_range, "shard_id long, part long, df binary, terms binary"
        )
        .groupBy("part")
        .applyInArrow(sum_doc_frequencies, "shard_id long, part long, df binary")
        .groupBy("shard_id")
        .applyInArrow(merge_shard_statistics, "shard_id long, statistics binary")
    )
