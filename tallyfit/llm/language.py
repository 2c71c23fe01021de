"""Language identification using rank-order n-gram profiles.

A profile lists the most frequent character n-grams of a language or a document, most frequent
first. A document is assigned the language whose profile has the smallest out-of-place distance to
its own (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994). N-grams are extracted within
words, with a boundary marker at each end, and are stored as 64-bit hashes.
"""

import re
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.arrays import as_list, iter_chunk_slices, run_starts
from tallyfit.llm.frames import (
    chunked_udf,
    column,
    top_k_per_group,
    ship_package,
    stored,
    clean_text_column,
    with_struct_fields,
)

UNDETERMINED = "und"
BOUNDARY = ord(" ")
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Long texts are processed in chunks split at word boundaries.
TEXT_CHUNK_PATTERN = re.compile(r".{1,262144}\S*", re.DOTALL)
# Pre-rank each language's n-grams in this many partitions so that no single task sorts them all.
RANKING_PARTITIONS = 32


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram rank profiles for a set of languages.

    ``ranks[i, j]`` is the zero-based rank of ``grams[i]`` in ``languages[j]``, or -1 if absent.
    ``coverage[j]`` is the fraction of that language's n-gram occurrences covered by its profile.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    coverage: tuple[float, ...]
    size: int
    max_n: int


def fit_profiles(
    docs: DataFrame,
    size: int = 3000,
    max_n: int = 4,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageProfiles:
    """Learn each language's ``size`` most frequent n-grams from the full text of its documents.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by n-gram hash. The model has ``size`` entries per language.
    """

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                chunks = (
                    " ".join(as_list(texts[rows])) for rows in iter_chunk_slices(texts)
                )
                grams, counts = _merge_ngram_counts(
                    [count_ngrams(text, max_n) for text in chunks]
                )
                columns = [pa.repeat(language, len(grams)), grams, counts]
                yield pa.record_batch(columns, names=["lang", "gram", "n"])

    ship_package(docs.sparkSession)
    counts = stored(
        docs.select(
            column(language_column).cast("string").alias("lang"),
            clean_text_column(text_column).alias("text"),
        )
        .where("lang IS NOT NULL")
        .mapInArrow(count_batch_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n")),
        "gram-counts",
    )
    totals = dict(counts.groupBy("lang").agg(F.sum("n")).collect())
    order_by = [F.desc("n"), "gram"]
    salt = F.pmod(F.hash("gram"), F.lit(RANKING_PARTITIONS))
    candidates = top_k_per_group(counts, ["lang", salt], order_by, size)
    top_grams = top_k_per_group(candidates, ["lang"], order_by, size).toArrow()

    languages, language_indices = np.unique(
        top_grams["lang"].to_numpy(), return_inverse=True
    )
    grams, gram_indices = np.unique(top_grams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(grams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[gram_indices, language_indices] = top_grams["rank"].to_numpy() - 1
    covered_counts = np.bincount(language_indices, top_grams["n"].to_numpy()).tolist()
    coverage = tuple(
        n / totals[language] for language, n in zip(languages, covered_counts)
    )
    return LanguageProfiles(tuple(languages), grams, ranks, coverage, size, max_n)


def identify(
    docs: DataFrame,
    profiles: LanguageProfiles,
    document_size: int = 400,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` using the top ``document_size`` n-grams of each full text.

    An n-gram's penalty is the difference between its document and language ranks, or the profile
    size if the language lacks it. The score is 1 minus the mean penalty divided by that size: 1 for
    identical rankings, 0 for no overlap. Ties go to the language that sorts first.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. All rows are kept, and existing columns with the output names are replaced.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict_languages(texts: pa.Array) -> pa.Array:
        model = broadcast_profiles.value
        vocabulary = pd.Index(model.grams)
        predictions = [
            _find_nearest_language(text, model, vocabulary, document_size)
            for text in as_list(texts)
        ]
        return pa.array(
            predictions,
            pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]),
        )

    prediction = chunked_udf(predict_languages, "lang_pred string, score double")(
        clean_text_column(text_column)
    )
    return with_struct_fields(docs, prediction, ["lang_pred", "score"])


def is_recognised(profiles: LanguageProfiles, min_share: float = 0.35) -> Column:
    """Check whether an ``identify`` score is at least ``min_share`` of the language's coverage.

    Texts typically score near their language's coverage, which is far lower for scripts with
    thousands of characters than for alphabets. A relative threshold therefore works across
    languages, while an absolute one would not. An ``und`` row is never recognised.
    """
    min_scores = F.map_from_arrays(
        F.lit([*profiles.languages]).cast("array<string>"),
        F.lit([min_share * coverage for coverage in profiles.coverage]).cast(
            "array<double>"
        ),
    )
    return F.coalesce(
        F.col("score") >= F.try_element_at(min_scores, "lang_pred"), F.lit(False)
    )


def count_ngrams(text: str, max_n: int) -> list[np.ndarray]:
    """Return the sorted hashes of a text's distinct n-grams and their counts."""
    return _merge_ngram_counts(
        [
            _count_chunk_ngrams(chunk, max_n)
            for chunk in TEXT_CHUNK_PATTERN.findall(text or " ")
        ]
    )


def _merge_ngram_counts(partial_counts: list[list[np.ndarray]]) -> list[np.ndarray]:
    if len(partial_counts) == 1:
        return partial_counts[0]
    grams, counts = map(np.concatenate, zip(*partial_counts))
    unique_grams, gram_indices = np.unique(grams, return_inverse=True)
    return [unique_grams, np.bincount(gram_indices, counts).astype(np.int64)]


def _count_chunk_ngrams(text: str, max_n: int) -> list[np.ndarray]:
    normalized = unicodedata.normalize("NFC", f" {text} ")
    codes = _build_case_fold_table()[
        np.frombuffer(normalized.encode("utf-32-le"), "<u4")
    ].astype(np.uint64)
    in_word = codes != BOUNDARY
    hashes = codes
    valid = in_word
    gram_arrays = [codes[in_word]]
    for n in range(2, min(max_n, len(codes)) + 1):
        hashes = hashes[:-1] * HASH_MULTIPLIER + codes[n - 1 :]
        valid = (
            in_word[:-1] | in_word[1:] if n == 2 else valid[:-1] & in_word[n - 2 : -1]
        )
        gram_arrays.append(hashes[valid])
    grams = np.sort(np.concatenate(gram_arrays).view(np.int64))
    starts = run_starts(grams)
    return [grams[starts], np.diff(starts, append=len(grams))]


def _find_nearest_language(
    text: str, model: LanguageProfiles, vocabulary: pd.Index, document_size: int
) -> tuple[str, float]:
    if not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    grams, counts = count_ngrams(text, model.max_n)
    indices = vocabulary.get_indexer(
        grams[np.argsort(-counts, kind="stable")[:document_size]]
    )
    ranks = model.ranks[indices]
    rank_diffs = np.minimum(
        np.abs(ranks - np.arange(len(indices))[:, None]), model.size
    )
    distances = np.where(
        (ranks < 0) | (indices < 0)[:, None], model.size, rank_diffs
    ).sum(axis=0)
    return model.languages[distances.argmin()], 1 - distances.min() / (
        len(indices) * model.size
    )


@cache
def _build_case_fold_table() -> np.ndarray:
    """Map letters and marks to lowercase, and all other code points to ``BOUNDARY``."""
    table = np.full(sys.maxunicode + 1, BOUNDARY, np.uint32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table
