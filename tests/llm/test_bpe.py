import hashlib
import json
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyfit.llm import bpe, jobs, tokenizing
from tallyfit.llm.tokenizing import (
    ID,
    to_id_lists,
    read_tokenizer_definition,
    get_tokenizer_path,
)
from tallyfit.sources.tables import create_local_df
from tests.llm.odd_rows import EDGE_CASE_TEXTS, documents, prose
from tests.support import column, get_executed_plan

TOKENIZERS = [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER]
FRAGMENTS = [
    *"ab sT'.<|=9 \n\t\u00a0\u2003\u0301\u0338é語",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
FRAGMENTS += ["Ñß", "ÿ×"]


def random_strings(count: int) -> list[str]:
    """Generate random strings that exercise every adjacent pair of character classes."""
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


def random_merge_table(seed: int) -> bpe.MergeTable:
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 25:
        pair = rng.choices(tokens, k=2)
        if "".join(pair) not in tokens and len("".join(pair)) < 6:
            tokens.append("".join(pair))
            merges.append(pair)
    return bpe.MergeTable({token: i for i, token in enumerate(tokens)}, merges)


@pytest.mark.parametrize("seed", range(20))
def test_only_incorrect_candidates_fall_back_to_exact_merge(seed, monkeypatch):
    table = random_merge_table(seed)
    words = [list(word) for size in range(7) for word in product(range(3), repeat=size)]
    expected = [table.merge(word) for word in words]
    tokens, word_idx = table.propose(words)
    mismatched = [
        word
        for i, word in enumerate(words)
        if tokens[word_idx == i].tolist() != expected[i]
    ]

    merge_calls, original_merge = [], table.merge
    monkeypatch.setattr(
        table, "merge", lambda word: merge_calls.append(word) or original_merge(word)
    )
    assert table.tokenize(words) == expected
    assert sorted(merge_calls) == sorted(mismatched)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encode_and_decode_match_tokenizers_library(spark, library_ids, name):
    texts = [*EDGE_CASE_TEXTS, prose(0, 400_000), *random_strings(3000)]
    path = get_tokenizer_path(name)
    round_trip_df = bpe.decode(
        bpe.encode(documents(spark, enumerate(texts)), path), path
    )
    tokenizer = Tokenizer.from_file(path)
    rows = round_trip_df.select("text", "ids", "decoded").toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == library_ids(name, row["text"])
        assert row["decoded"] == tokenizer.decode(row["ids"], skip_special_tokens=False)
        assert name == jobs.WORD_TOKENIZER or row["decoded"] == (row["text"] or "")


@pytest.mark.parametrize("prefix_space", [False, True])
@pytest.mark.parametrize("name", TOKENIZERS)
def test_word_splitting_and_cache_eviction_preserve_ids(
    name, prefix_space, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", 20_000)
    setting = f'"add_prefix_space": {json.dumps(prefix_space)}'
    definition = read_tokenizer_definition(get_tokenizer_path(name)).replace(
        '"add_prefix_space": false', setting
    )
    texts = random_strings(2000)
    expected = [
        Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    ] * 2
    for encodings in expected:
        actual = to_id_lists(*tokenizing.library_encoder(definition)(pa.array(texts)))
        assert actual.to_pylist() == [encoding.ids for encoding in encodings]


def test_decode_skips_unknown_ids_and_replaces_incomplete_utf8(spark, library_ids):
    partial_char_ids = library_ids(jobs.BYTE_TOKENIZER, "😀")[:1]
    id_lists = [None, [], [0, None, -5, 10**6, 1], partial_char_ids]
    encoded_df = create_local_df(spark, zip(id_lists), "ids array<int>").coalesce(1)
    decoded_df = bpe.decode(encoded_df, get_tokenizer_path(jobs.BYTE_TOKENIZER))
    assert column(decoded_df.select("decoded")) == ["", "", '!"', "\ufffd"]


def test_encode_replaces_invalid_utf8(spark, library_ids):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    encoded_df = bpe.encode(invalid_df, get_tokenizer_path(jobs.BYTE_TOKENIZER))
    assert column(encoded_df.select("ids")) == [
        library_ids(jobs.BYTE_TOKENIZER, "a\ufffdb")
    ]


def test_empty_input_returns_no_rows(spark):
    path = get_tokenizer_path(jobs.WORD_TOKENIZER)
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).collect() == []


def test_unsupported_tokenizer_error_names_the_option(spark, tmp_path):
    config = json.loads(
        read_tokenizer_definition(get_tokenizer_path(jobs.BYTE_TOKENIZER))
    )
    config["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode(documents(spark, []), str(tmp_path / "other.json"))


def test_job_reports_checksums_without_a_shuffle(
    spark, small_dir, sample_documents, library_ids
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.WORD_TOKENIZER))
    expected = []
    for doc_id, text in sample_documents.items():
        ids = library_ids(jobs.WORD_TOKENIZER, text)
        contents = (
            np.array(ids, ID),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    result_df = jobs.bpe_round_trip(spark, small_dir)
    assert sorted(result_df.collect()) == sorted(expected)
    assert "Exchange" not in get_executed_plan(result_df)
