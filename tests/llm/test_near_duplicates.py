import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyfit.llm import jobs, near_duplicates
from tallyfit.llm.components import connected_components
from tallyfit.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from tallyfit.llm.shingles import MinMaxHasher, build_shingle_sets
from tallyfit.sources.tables import create_local_df
from tests.llm.odd_rows import EDGE_CASE_TEXTS, documents, prose


def reference_component_roots(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(texts: dict[int, str], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        num_shingles = max(len(words) - shingle_size + 1, 1) if words else 0
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size]) for i in range(num_shingles)
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    roots = reference_component_roots(shingles, edges)
    return sorted((i, len(shingles[i]), root, i == root) for i, root in roots.items())


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    shingles = build_shingle_sets(
        pa.array(
            [make_numbered_words("w", 0, 2400), make_numbered_words("w", 600, 3000)]
        ),
        1,
    )
    signature_a, signature_b = map(
        MinMaxHasher(bands=1000, permutations_per_band=3).signature, shingles
    )
    assert signature_a.shape == (3000, 2)
    np.testing.assert_allclose(
        (signature_a == signature_b).mean(axis=0), 0.6, atol=0.03
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (7, 7),
        (100, 999),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "node long, root long")
    )
    expected = reference_component_roots([*path, *range(100, 200), 999], edges)
    assert sorted(components_df.collect()) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )


def test_finds_all_duplicates_in_oversized_candidate_groups(spark):
    rng = random.Random(2)
    base = make_numbered_words("b", 0, 200)
    passage = make_numbered_words("p", 0, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "",
            "X",
            "SAME\x0bTEXT\x0ctwice",
            "É",
            "é",
            prose(0, 30_000),
            prose(0, 29_000),
        ],
        *[
            make_numbered_words("t", 0, 81),
            make_numbered_words("t", 0, 101),
            make_numbered_words("u", 0, 80),
            make_numbered_words("u", 0, 101),
        ],
        *(make_numbered_words("c", 8 * step, 8 * step + 100) for step in range(6)),
        *(apply_random_edits(base, rng.randrange(14), rng) for _ in range(120)),
        *(
            f"{passage} {make_numbered_words(f'own{i // 2}-', 0, 30 + i % 2)}"
            for i in range(8)
        ),
        *(
            f"{passage} {make_numbered_words(f'only{i}-', 0, 10 + i)}"
            for i in range(40)
        ),
    ]
    rows = dict(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    groups_df = find_duplicate_groups(
        documents(spark, rows.items()), SimilarityConfig(shingle_words=2, trial_size=8)
    )
    assert sorted(groups_df.drop("n_rows").collect()) == reference_duplicate_groups(
        rows, 2
    )


def test_candidate_count_is_linear_for_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    rng = random.Random(3)
    passage = make_numbered_words("p", 0, 150)
    duplicates = [
        apply_random_edits(make_numbered_words("b", 0, 300), 1, rng) for _ in range(400)
    ]
    overlapping = [
        f"{passage} {make_numbered_words(f'only{i}-', 0, 45)}" for i in range(400)
    ]
    candidate_counts = []
    original_verify = near_duplicates._try

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_try", count_and_verify)
    groups_df = find_duplicate_groups(
        documents(spark, enumerate(duplicates + overlapping)),
        SimilarityConfig(trial_size=20),
    )
    assert groups_df.filter("kept").count() == 401
    assert (
        candidate_counts[0] < SimilarityConfig().bands * 800
        and candidate_counts[1] == 0
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = make_numbered_words("w", 0, 100)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (3, "other"),
        (8, "other"),
    ]
    docs = documents(spark, [*rows, (9, None), (10, None), (None, text)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    actual = sorted(
        deduplicated_df.select("doc_id", "text").collect(),
        key=lambda row: row.doc_id or 0,
    )
    assert actual == [(None, text), (3, text + " more"), (9, None), (10, None)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_job_matches_brute_force(spark, small_dir, sample_documents):
    actual = jobs.group_near_duplicates(spark, small_dir).collect()
    assert sorted(actual) == reference_duplicate_groups(sample_documents, 2)
    assert not all(row.kept for row in actual)
