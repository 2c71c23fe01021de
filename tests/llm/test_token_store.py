import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyfit.llm import jobs
from tallyfit.llm.token_store import StorageLayout, write_tokens
from tallyfit.llm.tokenizing import ID, get_tokenizer_path
from tests.llm.odd_rows import EDGE_CASE_TEXTS, documents, prose
from tests.support import get_executed_plan

ROWS = [
    *zip(range(-3, 99), EDGE_CASE_TEXTS),
    *((1000 + i, prose(i, 300)) for i in range(200)),
    *[(500, "repeated"), (500, "repeated"), (500, "another text"), (None, "no id")],
    *[
        (2**62 + 1, "too close to tell apart"),
        (2**62, "as doubles"),
        (600, prose(0, 50_000)),
    ],
]


@pytest.fixture(scope="module")
def expected(library_ids):
    rows, start = [], 0
    for doc_id, text in sorted((i, text or "") for i, text in ROWS if i is not None):
        ids = [*library_ids(jobs.WORD_TOKENIZER, text), 1]
        rows.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return rows


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    layout = StorageLayout(
        request.param, row_group_bytes=8000, page_bytes=1000, page_rows=2
    )
    path = get_tokenizer_path(jobs.WORD_TOKENIZER)
    return (
        write_tokens(documents(spark, ROWS), str(output_dir), path, 1, layout),
        output_dir,
        layout,
    )


def test_round_trip_preserves_token_order_and_offsets(written, expected):
    store, _, _ = written
    assert sorted(store.documents().collect()) == expected


def test_parquet_files_match_configured_layout(written, expected):
    _, output_dir, layout = written
    files = [
        pq.ParquetFile(path) for path in sorted(output_dir.glob("documents/part-*"))
    ]
    stored_doc_ids = [
        i for file in files for i in file.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert stored_doc_ids == [row[0] for row in expected]
    row_groups = [
        file.metadata.row_group(i) for file in files for i in range(file.num_row_groups)
    ]
    assert len(row_groups) > 2 * len(files) > 2
    for group in row_groups:
        assert all(group.column(i).has_offset_index for i in range(group.num_columns))
        assert group.column(1).has_column_index
        assert "DELTA_BINARY_PACKED" in group.column(1).encodings
    encodings = {
        encoding for group in row_groups for encoding in group.column(4).encodings
    }
    assert ("RLE_DICTIONARY" in encodings) == (layout.encoding == "dictionary")


def test_metadata_query_pushes_down_filter_and_prunes_ids_column(written):
    store, _, _ = written
    plan = get_executed_plan(store.documents().filter("doc_id = 1007").drop("ids"))
    assert "EqualTo(doc_id,1007)" in plan and "ids" not in plan


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 3), (150_001, 230_002), (9, 9), (10**9, 10**10)]
)
def test_token_range_returns_requested_slice(written, expected, start, stop):
    store, _, _ = written
    parts = sorted(store.token_range(start, stop).select("start", "ids").collect())
    stream = [token for row in expected for token in row[3]]
    assert [token for part in parts for token in part.ids] == stream[start:stop]


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = write_tokens(
        documents(spark, []), str(tmp_path), get_tokenizer_path(jobs.WORD_TOKENIZER)
    )
    assert store.documents().collect() == []


def test_job_reports_stored_offsets_lengths_and_checksums(
    spark, small_dir, sample_documents, library_ids
):
    start = 0
    rows = sorted(jobs.store_tokens(spark, small_dir).collect())
    for row, (doc_id, text) in zip(rows, sorted(sample_documents.items()), strict=True):
        ids = np.array([*library_ids(jobs.WORD_TOKENIZER, text), 1], ID)
        assert row == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
