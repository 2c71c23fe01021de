import zlib
from collections import Counter
from itertools import combinations_with_replacement, groupby

import numpy as np
import pytest

from tallyfit.llm import jobs, packing, packing_plan
from tallyfit.llm.tokenizing import ID, get_tokenizer_path
from tests.llm.odd_rows import EDGE_CASE_TEXTS, documents, prose

WINDOW = 128
ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, prose(0, 20_000), *(prose(i, i % 70) for i in range(300))]
    ),
    *[(900, "repeated row"), (900, "repeated row"), (None, "no id")],
]


def pack(docs):
    return packing.pack(
        docs, get_tokenizer_path(jobs.BYTE_TOKENIZER), end_id=1, window=WINDOW
    )


def checked_sequence_lengths(chunks) -> list[int]:
    """Return each sequence's token count, asserting that sequence IDs and offsets are contiguous."""
    sizes = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sizes[chunk.sequence_id] and chunk.length > 0
        sizes[chunk.sequence_id] += chunk.length
    assert sorted(sizes) == list(range(len(sizes)))
    return [sizes[sequence_id] for sequence_id in range(len(sizes))]


@pytest.fixture(scope="module")
def packed(spark):
    return pack(documents(spark, ROWS))


def test_integer_partitions_match_brute_force():
    candidates = (
        c for n in (1, 2, 3) for c in combinations_with_replacement(range(12, 0, -1), n)
    )
    assert sorted(packing_plan.integer_partitions(12, 3)) == sorted(
        c for c in candidates if sum(c) == 12
    )


@pytest.mark.parametrize("seed", range(10))
def test_nonnegative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (15, 40)).astype(float)
    target = rng.integers(0, 100, 15)
    x = packing_plan.nonnegative_least_squares(matrix, target)
    gradient = matrix.T @ (matrix @ x - target)
    assert (
        x.min() >= 0 and gradient.min() > -1e-6 and np.abs(gradient[x > 0]).max() < 1e-6
    )


@pytest.mark.parametrize(
    "lengths",
    [
        np.random.default_rng(0).lognormal(6.3, 0.8, 100_000).astype(int) % 2048 + 1,
        np.random.default_rng(0).integers(1, 30, 50_000),
        np.full(1000, 1100),
        np.array([2048, 2048, 5]),
    ],
    ids=["mixed", "all short", "just over half", "few"],
)
def test_plan_places_all_chunks_with_no_overlap_and_little_padding(lengths):
    histogram = np.bincount(lengths, minlength=2049)
    slots = packing_plan.plan_slots(histogram)
    for length, group in groupby(sorted(slots), key=lambda slot: slot.length):
        ranks = [slot.first_rank + n for slot in group for n in range(slot.pieces)]
        assert ranks == list(range(histogram[length]))
    spans = sorted(
        (s.position + n * s.stride, s.length) for s in slots for n in range(s.pieces)
    )
    starts, sizes = np.array(spans).T
    assert len(spans) == len(lengths) and (starts[1:] >= (starts + sizes)[:-1]).all()
    assert lengths.sum() >= 0.99 * (starts[-1] + sizes[-1])


def test_least_squares_patterns_cover_most_chunks():
    lengths = np.random.default_rng(0).integers(1, 2048, 200_000)
    remaining = np.bincount(lengths, minlength=2049)
    patterns = packing_plan.take_least_squares_patterns(remaining, 3, 256)
    assert max(
        len(sizes) for sizes, _ in patterns
    ) <= 3 and remaining.sum() < 0.03 * len(lengths)


def test_every_token_is_in_exactly_one_chunk(packed, library_ids):
    chunks = packed.collect()
    actual = Counter(
        (chunk.doc_id, chunk.doc_tokens, position, token)
        for chunk in chunks
        for position, token in enumerate(
            np.frombuffer(chunk.ids, ID).tolist(), chunk.start
        )
    )
    encoded = [
        (doc_id, [*library_ids(jobs.BYTE_TOKENIZER, text), 1]) for doc_id, text in ROWS
    ]
    assert actual == Counter(
        (i, len(ids), *entry) for i, ids in encoded for entry in enumerate(ids)
    )
    assert set(checked_sequence_lengths(chunks)[:-1]) <= {WINDOW - 1, WINDOW}


def test_partitioning_does_not_change_the_result(spark, packed):
    repacked_df = pack(documents(spark, ROWS[::-1]).repartition(3))
    assert sorted(map(repr, repacked_df.collect())) == sorted(
        map(repr, packed.collect())
    )


def test_sequences_contain_chunks_followed_by_padding(packed):
    chunks = sorted(
        packed.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    sequences = sorted(
        packing.assemble_sequences(packed, pad_id=7, window=WINDOW).collect()
    )
    for sequence, (_, group) in zip(
        sequences, groupby(chunks, lambda c: c.sequence_id), strict=True
    ):
        ids = np.frombuffer(b"".join(chunk.ids for chunk in group), ID).tolist()
        padding = 0 if len(ids).bit_count() == 1 else WINDOW - len(ids)
        assert (sequence.ids, sum(sequence.lengths)) == (ids + [7] * padding, len(ids))


def test_empty_input_returns_no_chunks(spark):
    assert pack(documents(spark, [])).collect() == []


def test_job_reports_checksum_per_chunk(
    spark, small_dir, sample_documents, library_ids
):
    ids_by_doc = {
        i: [*library_ids(jobs.BYTE_TOKENIZER, t), 1]
        for i, t in sample_documents.items()
    }
    chunks = jobs.pack_documents(spark, small_dir).collect()
    for chunk in chunks:
        expected_ids = ids_by_doc[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(np.array(expected_ids, ID))
    sizes = checked_sequence_lengths(chunks)
    assert sum(sizes) == sum(map(len, ids_by_doc.values()))
    assert 2020 < min(sizes[:-1]) <= max(sizes) <= 2048
