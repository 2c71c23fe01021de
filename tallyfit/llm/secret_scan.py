"""Detect and redact credentials in text.

Three regex patterns match password assignments, cloud access keys and long hexadecimal strings. A
conditional random field (CRF) uses token shape, neighbouring tokens and file type to detect what
they miss, such as vendor tokens, bearer tokens, passwords in URLs and private keys.
"""

import random
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.llm import crf
from tallyfit.llm.frames import chunked_udf, column, sample_rows, clean_text_column
from tallyfit.llm.secret_examples import generate_synthetic_example
from tallyfit.llm.secret_features import N_FEATURES, Tokens

# Each entry is (kind, regex, minimum secret length). The last capture group is the secret.
PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)
CRF_KIND = "crf"
SECRET_KINDS = (*(kind for kind, _, _ in PATTERNS), CRF_KIND)
SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
EXCERPT_CHARACTERS = 80


class Span(NamedTuple):
    """A secret's kind and code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def fit_tagger(
    docs: DataFrame,
    sample_size: int = 3000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> crf.LinearChainCRF:
    """Train the tagger on one short excerpt from each of at most ``sample_size`` documents.

    Each excerpt is taken around the document's first pattern match, or at a hash-based offset if
    there is none. It is labelled by the patterns, and one synthetic secret or hard negative is
    injected. Excerpts are reused for small inputs; empty input trains on synthetic examples only.
    """
    texts_df = docs.select(
        column(id_column).alias("doc_id"), clean_text_column(text_column).alias("text")
    )
    combined_pattern = F.lit("|".join(f"(?:{pattern})" for _, pattern, _ in PATTERNS))
    fallback_pos = F.pmod(F.hash("doc_id"), F.length("text") + 1)
    anchor_pos = F.coalesce(
        F.nullif(F.regexp_instr("text", combined_pattern), F.lit(0)), fallback_pos
    )
    excerpt = F.substring(
        "text", F.greatest(anchor_pos - 20, F.lit(1)), EXCERPT_CHARACTERS
    )
    sample = sample_rows(texts_df, sample_size, "doc_id", excerpt)
    return fit_on_excerpts(sample.to_pylist(), sample_size, seed)


def fit_on_excerpts(
    excerpts: list[str], n_examples: int = 3000, seed: int = 0
) -> crf.LinearChainCRF:
    """Train on ``n_examples`` texts, each an excerpt with a synthetic example injected."""
    rng = random.Random(seed)
    texts, injected_spans = [], []
    for i in range(n_examples):
        words = excerpts[i % len(excerpts)].split(" ")[1:-1] if excerpts else []
        insert_index = rng.randint(0, len(words))
        prefix, secret, suffix = generate_synthetic_example(rng)
        head = " ".join([*words[:insert_index], prefix])
        tail = rng.choice([" ", " ", "\n", ". ", ", "]).join(
            [suffix, " ".join(words[insert_index:])]
        )
        texts.append(head + secret + tail)
        injected_spans.append(
            [Span(CRF_KIND, len(head), len(head + secret))] if secret else []
        )

    texts = pa.array(texts)
    tokens = Tokens(texts)
    _, starts, ends = tokens.code_points(np.arange(len(tokens.starts)))
    tags = np.full(len(starts), crf.OUTSIDE)
    for row, pattern_spans in enumerate(find_pattern_spans(texts)):
        token_slice = slice(*tokens.offsets[row : row + 2])
        for span in pattern_spans + injected_spans[row]:
            overlaps = (starts[token_slice] < span.end) & (
                ends[token_slice] > span.start
            )
            token_indices = token_slice.start + np.flatnonzero(overlaps)
            tags[token_indices], tags[token_indices[0]] = crf.INSIDE, crf.BEGIN
    return crf.fit(list(tokens.features()), tags, tokens.offsets, N_FEATURES)


def scan(
    docs: DataFrame,
    tagger: crf.LinearChainCRF,
    text_column: str = "text",
    output_column: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``output_column`` with each text's (kind, start, end) spans, sorted by start, then kind.

    The full text is scanned. The result includes every pattern match and any CRF span not fully
    covered by matches. Null or empty text has no spans. All rows are kept, no shuffle is needed,
    and an existing column with the same name is replaced.

    An assignment's span covers only its value; with ``whole_matches`` it starts at the keyword.
    """
    find_spans_udf = chunked_udf(
        lambda texts: pa.array(
            find_spans(texts, tagger, whole_matches), pa.list_(SPAN_TYPE)
        ),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.withColumn(
        output_column, find_spans_udf(clean_text_column(text_column))
    )


def redact(
    docs: DataFrame,
    tagger: crf.LinearChainCRF,
    text_column: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret that ``scan`` detects with ``mask``, merging overlapping spans.

    Texts without secrets (including nulls) and all other columns are unchanged.
    """

    def redact_chunk(texts: pa.Array) -> pa.Array:
        text_spans = zip(texts, find_spans(texts, tagger))
        redacted = [
            _mask_spans(text.as_py(), spans, mask) if spans else None
            for text, spans in text_spans
        ]
        return pa.array(redacted, pa.string())

    redacted_text = chunked_udf(redact_chunk, "string")(clean_text_column(text_column))
    return docs.withColumn(text_column, F.coalesce(redacted_text, column(text_column)))


def find_spans(
    texts: pa.Array, tagger: crf.LinearChainCRF, whole_matches: bool = False
) -> list[list[Span]]:
    """Return each text's pattern matches and additional CRF spans, sorted by start, then kind."""
    spans_by_row = find_pattern_spans(texts, whole_matches)
    for row, crf_spans in _find_tagged_spans(texts, tagger).items():
        is_matched = np.zeros(
            max(span.end for span in spans_by_row[row] + crf_spans), bool
        )
        for span in spans_by_row[row]:
            is_matched[span.start : span.end] = True
        spans_by_row[row] += [
            span for span in crf_spans if not is_matched[span.start : span.end].all()
        ]
    return [
        sorted(spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind)))
        for spans in spans_by_row
    ]


def find_pattern_spans(
    texts: pa.Array, whole_matches: bool = False
) -> list[list[Span]]:
    """Find each pattern's leftmost non-overlapping matches per text, filtered by minimum length."""
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, pattern, min_length in PATTERNS:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            spans_by_row[row] += [
                Span(kind, *match.span(0 if whole_matches else match.lastindex))
                for match in re.finditer(pattern, texts[row].as_py(), re.ASCII)
                if len(match[match.lastindex]) >= min_length
            ]
    return spans_by_row


def _find_tagged_spans(
    texts: pa.Array, tagger: crf.LinearChainCRF
) -> dict[int, list[Span]]:
    tokens = Tokens(texts)
    tags = crf.viterbi(
        tagger.emissions(tokens.features()), tagger.transitions, tokens.offsets
    )
    is_span_end = (tags != crf.OUTSIDE) & (
        np.append(tags, crf.OUTSIDE)[1:] != crf.INSIDE
    )
    rows, starts, _ = tokens.code_points(np.flatnonzero(tags == crf.BEGIN))
    _, _, ends = tokens.code_points(np.flatnonzero(is_span_end))
    spans_by_row = {}
    for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
        spans_by_row.setdefault(row, []).append(Span(CRF_KIND, start, end))
    return spans_by_row


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
