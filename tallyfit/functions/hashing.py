"""Stable pseudo-random numbers from row keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import identifier


def hash_bucket(key: str, seed: int, buckets: int) -> Column:
    """A number from 0 to ``buckets - 1`` that depends on the key and the seed alone.

    It is the first eight hexadecimal digits of the MD5 of ``"<seed>:<key>"``, modulo ``buckets``,
    which any other tool can reproduce.
    """
    digest = f"md5(concat('{seed:d}:', CAST({identifier(key)} AS STRING)))"
    return F.expr(f"int(bigint(conv(substr({digest}, 1, 8), 16, 10)) % {buckets:d})")
