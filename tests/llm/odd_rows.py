"""Edge-case test data and DataFrame helpers. All texts, including malformed ones, are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "It's 12:30, isn't it?  Two  spaces,\n\n a tab\tand more. 'Tis <b>done</b>!",
    "no\u00a0break \u00a0 wide\u3000space \u2028 line \x85 next \x1c odd \x00 null",
    "Cafe\u0301 café ΟΔΟΣ İstanbul ǅ ẞ a=\u0338 \u0301alone",
    "日本語のテキスト、😀👩\u200d👩\u200d👧 عربى",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "same text twice",
    "same text twice",
    "a" * 3000 + " " + "ab" * 2000 + "!" * 500,
]
SYLLABLES = "ka lo mi nu pe ra si tu ve zo".split()
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "ids decoded score lang_pred secrets start length offset row rank root kept n_shingles digest "
    "shard part key content payload date lot value vector order _key _slice n"
).split()


def prose(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(SYLLABLES[int(digit)] for digit in str(n)) for n in word_ids
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]
    }
    return df.repartition(2).withColumns(extra_columns)
