"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir) that processes the previous stage's full output.
All but the last preserve the columns of ``documents``, including extra columns with any name.
Texts are never truncated, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.llm import jobs, language, near_duplicates, secret_scan
from tallyfit.llm.frames import stored
from tallyfit.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that have no letters or match none of the corpus's languages.

    This drops null and empty texts, random letters and encoded data. Rows are classified by text
    only, so duplicate rows get the same result. A row tied between two languages is kept. If no
    text has a ``lang`` label, every row that contains a letter is kept.
    """
    profiles = language.fit_profiles(docs.filter(~jobs.is_held_out()))
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    classified_df = language.identify(
        docs.select("text", F.struct("*").alias("row")), profiles
    )
    return classified_df.filter(language.is_recognised(profiles)).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with five-word shingle similarity >= 0.8, keeping each group's first.

    Only one row is kept per id. Rows with no id or no words are not assigned to a group.
    """
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for rows whose text changed.

    No rows are dropped. Rows without secrets, including null or empty texts, are unchanged.
    """
    input_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    redacted_df = secret_scan.redact(input_df, secret_scan.fit_tagger(input_df))
    row, text = F.col("row"), F.col("text")
    n_chars = F.when(text != row.text, F.length(text)).otherwise(row.n_chars)
    updated_row = row.withField("text", text).withField("n_chars", n_chars)
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 2048-token sequences, returning one row per segment with its ``ids``.

    Each row is treated as a separate document, regardless of its id. A null or empty text produces
    only the end-of-text token.
    """
    return jobs.pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
