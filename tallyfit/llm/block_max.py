"""Block-max WAND over one shard of an inverted index, vectorized across a batch of queries.

All posting lists are split into blocks at the same document boundaries, and each block stores the
maximum impact per term (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes",
2011). Every query tracks a threshold: its k-th best score so far. Each query first visits the block
with its highest upper bound, then all queries scan the remaining blocks together. In each block:

1. A query skips the block if the sum of its block maxima is below its threshold.
2. The remaining queries read their short posting lists. A document is a pivot if that partial score
   plus the block maxima of the long lists reaches the threshold.
3. The long lists are scored only for pivots, and the thresholds are then updated.

The upper bounds never underestimate a score and ties are kept, so the result is exact.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np

from tallyfit.llm.arrays import (
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    run_starts,
)

# A posting list is long if reading it once per query would touch more than this fraction of a
# block's (query, document) pairs. All long lists are scored together in one matrix product.
LONG_LIST_SHARE = 1 / 400
# Lists beyond this limit are treated as short, which bounds the size of that matrix.
MAX_LONG_LISTS = 8192
QUERIES_PER_BATCH = 192


def build_posting_lists(
    doc: np.ndarray, term: np.ndarray, block_size: int
) -> tuple[np.ndarray, dict]:
    """Return the postings' sort order by (block, term, document) and the per-block list layout."""
    block, doc_offset = np.divmod(doc, block_size)
    list_keys = block * (int(term.max()) + 1) + term
    order = np.argsort(list_keys * block_size + doc_offset)
    starts = run_starts(list_keys[order])
    return order, {
        "block_size": np.array(block_size),
        "block_lists": sizes_to_offsets(np.bincount(block[order[starts]])),
        "list_terms": term[order[starts]].astype(np.int32),
        "list_sizes": np.diff(starts, append=len(order)).astype(
            np.min_scalar_type(block_size)
        ),
        "members": doc_offset[order].astype(np.min_scalar_type(block_size - 1)),
    }


class Shard:
    """Posting lists from ``build_posting_lists`` and their impacts, which must be positive."""

    def __init__(
        self, layout: dict, impacts: np.ndarray, doc_ids: np.ndarray, n_terms: int
    ):
        self._ids = doc_ids
        self._n_terms = n_terms
        self._width = int(layout["block_size"])
        self._blocks, offset = [], 0
        for start, stop in pairwise(layout["block_lists"]):
            sizes = layout["list_sizes"][start:stop].astype(np.int32)
            postings = slice(offset, offset := offset + int(sizes.sum()))
            terms = layout["list_terms"][start:stop]
            self._blocks.append(
                _Block(terms, sizes, layout["members"][postings], impacts[postings])
            )
        # Pruning metrics: total (query, block) pairs, and how many passed each of the two checks.
        self.work = Counter()

    def top_k(
        self, query: np.ndarray, term: np.ndarray, floors: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return query, document id and score arrays for each query's top ``k`` documents.

        ``query`` and ``term`` list each query's distinct terms, grouped by query index. ``floors``
        holds each query's initial score threshold; lower scores are pruned.
        """
        starts = run_starts(query)
        sizes = np.diff(starts, append=len(query))
        # Terms used by any query get slots starting at 1; all other terms share slot 0.
        is_query_term = np.bincount(term, minlength=self._n_terms) > 0
        term_to_slot = np.where(is_query_term, np.cumsum(is_query_term), 0)
        slots = term_to_slot[term]
        n_slots = is_query_term.sum() + 1
        bounds = [
            block.bounds(term_to_slot, n_slots, slots, starts) for block in self._blocks
        ]

        # A threshold just above zero excludes documents that match none of the query's terms.
        top_scores = np.maximum(
            floors[query[starts], None], np.full(k, np.finfo(float).tiny)
        )
        candidates = [(starts[:0], starts[:0], np.zeros(0))]
        best_block = np.argmax(bounds, axis=0)
        for is_first_pass, (block_id, block) in product(
            [True, False], enumerate(self._blocks)
        ):
            is_scheduled = (best_block == block_id) == is_first_pass
            active = np.flatnonzero(
                is_scheduled & (bounds[block_id] >= top_scores[:, 0])
            )
            self.work.update(blocks=int(is_scheduled.sum()), opened=len(active))
            if not len(active):
                continue
            active_slots = slots.take(concat_ranges(starts[active], sizes[active]))
            batches = block.score(
                term_to_slot,
                n_slots,
                active_slots,
                sizes[active],
                top_scores[active, 0],
            )
            for rows, pivots, scores in batches:
                self.work.update(scored=len(rows))
                competitive = np.flatnonzero(
                    scores.max(axis=1, initial=0) >= top_scores[active[rows], 0]
                )
                rows = active[rows[competitive]]
                scores = scores[competitive]
                top_scores[rows] = np.partition(
                    np.hstack([top_scores[rows], scores]), -k, axis=1
                )[:, -k:]
                row, col = np.divmod(
                    np.flatnonzero(scores >= top_scores[rows, :1]), max(len(pivots), 1)
                )
                candidates.append(
                    (rows[row], block_id * self._width + pivots[col], scores[row, col])
                )

        row, doc, score = map(np.concatenate, zip(*candidates))
        hits = np.flatnonzero(score >= top_scores[row, 0])
        hits = hits[np.lexsort([self._ids[doc[hits]], -score[hits], row[hits]])]
        hits = hits[np.arange(len(hits)) - row[hits].searchsorted(row[hits]) < k]
        return [query[starts[row[hits]]], self._ids[doc[hits]], score[hits]]


class _Block:
    """Posting list segments for one document range. ``members`` holds in-block document offsets."""

    def __init__(self, terms, sizes, members, impacts):
        self._terms = terms
        self._sizes = sizes
        self._members = members
        self._impacts = impacts
        self._starts = sizes_to_offsets(sizes)[:-1]
        self._maxima = np.maximum.reduceat(impacts, self._starts)
        self._width = int(members.max(initial=0)) + 1

    def bounds(self, term_to_slot, n_slots: int, slots, starts) -> np.ndarray:
        """Return each query's upper bound: the sum of its terms' maximum impacts in this block."""
        maxima = np.zeros(n_slots)
        maxima[term_to_slot.take(self._terms)] = self._maxima
        return np.add.reduceat(maxima.take(slots), starts)

    def score(
        self, term_to_slot, n_slots: int, slots, sizes, thresholds
    ) -> Iterator[tuple]:
        """Yield (queries with a pivot, pivot documents, full scores) for each batch of queries."""
        list_slots = term_to_slot.take(self._terms)
        read_costs = (
            np.bincount(slots, minlength=n_slots).take(list_slots) * self._sizes
        )
        is_long = (read_costs > LONG_LIST_SHARE * len(sizes) * self._width) & (
            self._sizes > 1
        )
        is_long &= np.cumsum(is_long) <= MAX_LONG_LISTS
        long_lists = np.flatnonzero(is_long)
        long_impacts = self._read(
            long_lists, np.arange(len(long_lists)), len(long_lists)
        )
        # Short lists are encoded as list index + 1, and long lists as -(matrix column + 1).
        slot_to_list = np.zeros(n_slots, np.int32)
        slot_to_list[list_slots] = np.where(
            is_long, -np.cumsum(is_long), np.arange(len(read_costs)) + 1
        )

        offsets = sizes_to_offsets(sizes)
        for start in range(0, len(sizes), QUERIES_PER_BATCH):
            batch = slice(start, min(start + QUERIES_PER_BATCH, len(sizes)))
            row = sizes_to_row_indices(sizes[batch])
            n_queries = batch.stop - start
            list_refs = slot_to_list.take(slots[offsets[start] : offsets[batch.stop]])
            short_idx = np.flatnonzero(list_refs > 0)
            long_idx = np.flatnonzero(list_refs < 0)
            scores = self._read(list_refs[short_idx] - 1, row[short_idx], n_queries)
            long_mask = np.zeros((n_queries, len(long_lists)))
            long_mask[row[long_idx], -1 - list_refs[long_idx]] = 1

            is_pivot = (
                scores
                >= (thresholds[batch] - long_mask @ self._maxima[long_lists])[:, None]
            )
            rows, pivots = (np.flatnonzero(is_pivot.any(axis=axis)) for axis in (1, 0))
            if len(rows) < n_queries:
                scores, long_mask = scores[rows], long_mask[rows]
            if len(pivots) < self._width:
                yield start + rows, pivots, scores[
                    :, pivots
                ] + long_mask @ long_impacts[:, pivots]
            else:
                yield start + rows, pivots, scores + long_mask @ long_impacts

    def _read(self, list_ids: np.ndarray, row: np.ndarray, n_rows: int) -> np.ndarray:
        """Sum each posting list's impacts into its row of a dense (row, document) matrix."""
        sizes = self._sizes.take(list_ids)
        postings = concat_ranges(self._starts.take(list_ids), sizes)
        flat_indices = np.repeat(row * self._width, sizes)
        flat_indices += self._members.take(postings)
        sums = np.bincount(
            flat_indices, self._impacts.take(postings), n_rows * self._width
        )
        return sums.astype(float, copy=False).reshape(n_rows, self._width)
