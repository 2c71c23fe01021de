"""Compute, round and sort ratios of counts without floating-point error.

Arguments are integer SQL expressions, usually plain column names.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: str, denominator: str, digits: int | None = None) -> Column:
    """Return the ratio as a double, or null if the denominator is 0.

    If ``digits`` is set, the exact fraction is rounded half up, e.g. 29/200 to two digits is 0.15.
    """
    if digits is None:
        return F.expr(f"try_divide(double({numerator}), double({denominator}))")
    scale = 10**digits
    scaled = f"({2 * scale} * ({numerator}) + ({denominator})) DIV nullif(2 * ({denominator}), 0)"
    return F.expr(f"({scaled}) / {scale}D")


def fraction_sort_key(numerator: str, denominator: str, max_digits: int = 18) -> Column:
    """Return an exact sort key for fractions between 0 and 1, or null if the denominator is 0.

    Doubles cannot distinguish close fractions once counts exceed about 100 million. Two distinct
    fractions whose denominators have ``max_digits`` digits differ within ``2 * max_digits`` decimal
    places, so the key stores that many places, computed by long division.
    """
    chunk_digits = min(18, 38 - max_digits)
    divisor = f"CAST({denominator} AS DECIMAL(38, 0))"
    remainder = f"CAST({numerator} AS DECIMAL(38, 0))"
    chunks = []
    for _ in range(math.ceil(2 * max_digits / chunk_digits)):
        shifted = f"{remainder} * {10**chunk_digits}BD"
        chunks.append(f"{shifted} DIV {divisor}")
        remainder = f"({shifted} % {divisor})"
    return F.expr(f"IF({denominator} > 0, array({', '.join(chunks)}), NULL)")
