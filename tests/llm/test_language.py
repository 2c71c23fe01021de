import base64
import random
import re
import string
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyfit.llm import jobs, language
from tallyfit.sources.tables import create_local_df
from tests.llm.odd_rows import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

TRAINING_SAMPLES = [
    (
        "en",
        "The weather is fine, and the children are playing in the garden with their friends.",
    ),
    ("en", "She thought that this would be the last time they would meet here."),
    (
        "de",
        "Das Wetter ist schön, und die Kinder spielen mit ihren Freunden im Garten.",
    ),
    ("de", "Sie dachte, dass sie sich hier zum letzten Mal treffen würden."),
    ("de", "Sie dachte, dass sie sich hier zum letzten Mal treffen würden."),
    (None, "Ceci ne compte pas."),
    ("xx", None),
    ("yy", "123"),
]
PROFILE_SIZE = 150


def fit(spark, rows):
    docs = with_conflicting_columns(
        create_local_df(spark, rows, "lang string, text string")
    )
    return language.fit_profiles(docs, PROFILE_SIZE)


def reference_profile(text: str, size: int) -> list[str]:
    """Return the most frequent n-grams as strings, breaking ties by signed hash."""
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        w[i : i + n] for w in words for n in (1, 2, 3, 4) for i in range(len(w) - n + 1)
    )
    counts = Counter(ngram for ngram in ngrams if ngram != " ")

    def hash_ngram(ngram: str) -> int:
        value = sum(
            ord(c) * int(language.HASH_MULTIPLIER) ** i
            for i, c in enumerate(ngram[::-1])
        )
        return (value + 2**63) % 2**64

    return sorted(counts, key=lambda ngram: (-counts[ngram], hash_ngram(ngram)))[:size]


def predict_languages(spark, profiles, texts, **options):
    result_df = language.identify(
        documents(spark, enumerate(texts)), profiles, **options
    )
    return [
        row[1:]
        for row in sorted(result_df.select("doc_id", "lang_pred", "score").collect())
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit(spark, TRAINING_SAMPLES)


def test_scores_match_reference_out_of_place_distance(spark, profiles):
    texts = ["They are in the garden.", "Die Kinder sind hier!", "x", prose(1, 60_000)]
    lang_profiles = {
        name: reference_profile(
            " ".join(text for lang, text in TRAINING_SAMPLES if lang == name),
            PROFILE_SIZE,
        )
        for name in ("de", "en")
    }
    for text, prediction in zip(
        texts, predict_languages(spark, profiles, texts, document_size=40)
    ):
        doc_profile = reference_profile(text, 40)
        distance, name = min(
            (
                sum(
                    abs(ngrams.index(g) - i) if g in ngrams else PROFILE_SIZE
                    for i, g in enumerate(doc_profile)
                ),
                name,
            )
            for name, ngrams in lang_profiles.items()
        )
        assert prediction == (
            name,
            pytest.approx(1 - distance / (len(doc_profile) * PROFILE_SIZE)),
        )


def test_language_is_undetermined_only_for_texts_without_letters(spark, profiles):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3 = 15 ½ \u0301",
        "1 " * 300_000 + "und die Kinder spielen",
    ]
    predictions = predict_languages(spark, profiles, texts)
    for text, (name, score) in zip(texts, predictions, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            name in (("de", "en") if has_letter else ("und",))
            and 0 <= score <= has_letter
        )
    assert predictions[-1][0] == "de"


def test_ties_resolve_to_first_language_alphabetically(spark):
    identical_profiles = fit(spark, [("b", "same words"), ("a", "same words")])
    assert predict_languages(spark, identical_profiles, ["same words", "語"]) == [
        ("a", 1.0),
        ("a", 0.0),
    ]


def test_rejects_noise_but_accepts_large_character_sets(spark):
    rng = random.Random(0)

    # Both languages and the noise are synthetic.
    def generate_ideographs(count: int) -> str:
        return "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(count))

    training_rows = [
        ("syllables", prose(0, 20_000)),
        ("ideographs", generate_ideographs(100_000)),
    ]
    model = language.fit_profiles(
        create_local_df(spark, training_rows, "lang string, text string")
    )
    assert model.coverage == pytest.approx((0.25, 1), abs=0.01)
    letters = "".join(rng.choices(string.ascii_lowercase + "    ", k=900))
    noise = [letters, base64.b64encode(rng.randbytes(900)).decode(), "123", "", None]
    docs = documents(
        spark, enumerate([prose(1, 80), prose(2, 1), generate_ideographs(90), *noise])
    )
    result_df = language.identify(docs, model).select(
        "doc_id", language.is_recognised(model)
    )
    assert [recognised for _, recognised in sorted(result_df.collect())] == [
        True
    ] * 3 + [False] * len(noise)


def test_empty_model_recognises_no_documents(spark):
    model = fit(spark, [])
    result_df = language.identify(documents(spark, [(1, "some words")]), model)
    assert result_df.where(language.is_recognised(model)).collect() == []


def test_empty_tables(spark, profiles):
    assert predict_languages(spark, fit(spark, []), ["some words"]) == [("und", 0.0)]
    assert predict_languages(spark, profiles, []) == []


def test_job_is_accurate_on_held_out_documents(spark, medium_dir, tmp_path):
    docs = (
        pq.read_table(f"{medium_dir}/documents.parquet").to_pandas().set_index("doc_id")
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in docs.index]
    masked_docs = docs.assign(lang=docs.lang.mask(held_out, "must not be learned"))
    masked_docs.reset_index().to_parquet(tmp_path / "documents.parquet")
    predictions = (
        jobs.identify_languages(spark, str(tmp_path)).toPandas().set_index("doc_id")
    )
    assert predictions.held_out[docs.index].tolist() == held_out
    assert set(predictions.lang_pred) <= {*docs.lang, "und"}
    assert (predictions.lang_pred[docs.index] == docs.lang)[held_out].mean() > 0.98
