"""Encode a string target column as a binary label."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class LabelMapping(NamedTuple):
    """The target values for labels 0 and 1. A null ``negative`` means any value except ``positive``."""

    target: str
    negative: str | None
    positive: str


@dataclass(frozen=True)
class Target:
    """The target column and how its values map to labels.

    ``classes`` lists the two valid values; anything else gets a null label. If it is omitted, every
    non-null value is valid. ``positive`` gets label 1 and defaults to the minority class.
    """

    column: str
    classes: tuple[str, str] | None = None
    positive: str | None = None

    def __post_init__(self):
        if self.classes is None:
            if self.positive is None:
                raise ValueError(
                    f"Name the two classes of {self.column} or its positive value"
                )
        elif len(set(self.classes)) != 2:
            raise ValueError(
                f"{self.column} needs exactly two classes, not {self.classes}"
            )
        elif self.positive not in (None, *self.classes):
            raise ValueError(f"{self.positive!r} is not a class of {self.column}")

    @classmethod
    def discover(cls, df: DataFrame, column: str) -> "Target":
        """Infer the classes from a column, which must have exactly two distinct non-null values."""
        distinct_rows = df.select(column).dropna().distinct().take(3)
        return cls(column, tuple(sorted(value for (value,) in distinct_rows)))

    @classmethod
    def most_frequent(cls, df: DataFrame, column: str) -> "Target | None":
        """Use the two most frequent values as the classes, with the second as the positive class.

        Ties are broken in code point order. Return None if there are fewer than two distinct values.
        """
        counts_df = (
            df.filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count("*").alias("_n"))
        )
        top_values = tuple(
            value for value, _ in counts_df.orderBy(F.desc("_n"), column).take(2)
        )
        return (
            cls(column, top_values, positive=top_values[1])
            if len(top_values) == 2
            else None
        )

    def named_classes(self, positive: str) -> LabelMapping:
        """Return the label mapping for the given positive class."""
        negative = next(
            (value for value in self.classes or () if value != positive), None
        )
        return LabelMapping(
            self.column, None if negative is None else str(negative), str(positive)
        )

    def is_known(self) -> Column:
        """Whether the row has a valid target value. Never null."""
        is_not_null = F.col(self.column).isNotNull()
        return (
            is_not_null & F.col(self.column).isin(*self.classes)
            if self.classes
            else is_not_null
        )

    def label(self, positive: str) -> Column:
        """Return 1 for the positive class, 0 for any other valid value, and null otherwise."""
        return F.when(self.is_known(), (F.col(self.column) == positive).cast("double"))

    @property
    def counted(self) -> tuple[str, ...]:
        """The one or two target values to count for ``choose_positive``."""
        return self.classes or (self.positive,)

    def choose_positive(self, counts: Mapping[str, int]) -> str:
        """Return ``positive`` if set, else the minority class. Ties go to the value that sorts last."""
        if self.positive is not None:
            return self.positive
        return max(self.classes, key=lambda value: (-counts.get(value, 0), value))


def with_label(df: DataFrame, target: Target) -> DataFrame:
    """Add ``label``, counting the classes over all rows to find the minority class."""
    class_rows_df = df.filter(F.col(target.column).isin(*target.counted))
    class_counts = dict(class_rows_df.groupBy(target.column).count().collect())
    return df.withColumn("label", target.label(target.choose_positive(class_counts)))
