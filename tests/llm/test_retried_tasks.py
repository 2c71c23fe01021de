"""Test that file-writing operators are idempotent when tasks fail midway and are retried.

The texts are synthetic and the failures are injected.
"""

import uuid

import pytest
from pyspark import TaskContext

from tallyfit.llm import bm25, jobs, near_duplicates, token_store, warc
from tallyfit.llm.tokenizing import get_tokenizer_path
from tallyfit.sources.tables import create_local_df
from tests.llm.odd_rows import prose

ROWS = [(doc_id, prose(doc_id % 50, 20 + doc_id % 50)) for doc_id in range(60)]


def fail_first_attempt(docs, marker_dir: str):
    """Pass rows through, but fail each task's first attempt mid-batch and write a marker file."""

    def inject_failure(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                open(f"{marker_dir}/{uuid.uuid4().hex}.died", "x").close()
                raise OSError("The task was lost")
            yield batch[len(batch) // 2 :]

    return docs.mapInArrow(inject_failure, docs.schema)


def archived(docs, folder):
    warc.write_archives(
        docs, folder, id_column="doc_id", url_column="doc_id", html_column="text"
    )
    return warc.read_archives(docs.sparkSession, folder).drop("file", "offset")


def stored_tokens(docs, folder):
    return token_store.write_tokens(
        docs, folder, get_tokenizer_path(jobs.BYTE_TOKENIZER)
    ).documents()


def packed(docs, folder):
    return jobs.pack_with_checksums(docs)


def searched(docs, folder):
    return bm25.search(bm25.build_index(docs), docs)


def grouped(docs, folder):
    return near_duplicates.find_duplicate_groups(docs)


@pytest.mark.parametrize(
    "operator", [archived, stored_tokens, packed, searched, grouped]
)
def test_task_retry_does_not_drop_or_duplicate_rows(spark, tmp_path, operator):
    docs = create_local_df(spark, ROWS, "doc_id long, text string").repartition(2)
    expected = sorted(operator(docs, str(tmp_path / "calm")).collect())
    actual = sorted(
        operator(
            fail_first_attempt(docs, str(tmp_path)), str(tmp_path / "retried")
        ).collect()
    )
    assert any(tmp_path.glob("*.died")) and len(expected) >= len(ROWS)
    assert actual == expected
