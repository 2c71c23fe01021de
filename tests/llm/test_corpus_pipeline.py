"""Corpus pipeline tests. All documents, including the password in one of them, are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tallyfit.llm import jobs
from tallyfit.llm.tokenizing import ID, get_tokenizer_path
from tallyfit.sources.tables import create_local_df
from tests.llm.odd_rows import prose
from tests.support import assert_same_rows

SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "n_chars": "int64"}
    | dict.fromkeys(["score", "row", "kept"], "string")
)


def write_documents(output_dir, docs: list[tuple]) -> str:
    rows = [
        {"doc_id": i, "text": t, "lang": "xx", "n_chars": t and len(t) or 0}
        for i, t in docs
    ]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), output_dir / "documents.parquet")
    return str(output_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    clean = {i: prose(i, 200) for i in range(30)} | {
        30: prose(30, 9000),
        None: prose(31, 50),
    }
    rejected = {40: None, 41: "", 42: "123 456"}
    # These two IDs are held out, so the model is not trained on the Cyrillic or random text.
    rejected |= {44: "Совсем другой язык", 66: "qwtk xbrl jhdsm"}
    duplicates = {50: clean[3], 51: clean[4].upper() + " ka"}
    with_secret = {60: f"{prose(60, 50)} password=made0up0value {prose(61, 50)}"}
    rows = [*(clean | rejected | duplicates | with_secret).items(), (7, clean[7])]
    data_dir = write_documents(tmp_path, rows)
    results = []
    original_stored = corpus_pipeline.stored

    def capture_stage_output(*args):
        results.append(original_stored(*args))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", capture_stage_output)
    chunks = sorted(
        corpus_pipeline.run(spark, data_dir).collect(), key=lambda chunk: chunk.start
    )

    expected = clean | {60: with_secret[60].replace("made0up0value", "[SECRET]")}
    assert [result.columns for result in results[:3]] == [SCHEMA.names] * 3
    assert [result.count() - len(expected) for result in results[:3]] == [3, 0, 0]
    assert all(row.n_chars == len(row.text) for row in results[2].collect())
    ids_by_doc = {chunk.doc_id: [] for chunk in chunks}
    for chunk in chunks:
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, ID).tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.BYTE_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == expected


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []


def test_each_stage_handles_all_null_rows(spark):
    rows = [
        (None,) * 4,
        (None,) * 4,
        (1, "", None, None),
        (2, "unlabelled words", None, None),
    ]
    docs = create_local_df(
        spark, rows, "doc_id long, text string, lang string, n_chars long"
    )
    results = [stage(spark, docs, "").collect() for _, stage in corpus_pipeline.STAGES]
    assert results[0] == rows[3:]
    assert_same_rows(results[1], rows)
    assert_same_rows(results[2], rows)
    assert sorted(chunk.doc_tokens > 1 for chunk in results[3]) == [False] * 3 + [True]
