"""Areas under the ROC and precision-recall curves, from rows with a ``label`` and a ``score``.

The ROC area is the chance that a positive outscores a negative, ties counting half. The
precision-recall area is the trapezoid area under the curve's points, starting at recall 0 with the
first point's precision. Both are null without positives, and the ROC area also without negatives.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.functions.fractions import ratio
from tallyfit.functions.sql_text import double_array, named
from tallyfit.operators.curves import count_by_score
from tallyfit.operators.lookup import join_lookup
from tallyfit.operators.ordering import (
    SLICE_COLUMNS,
    repartition_by_slice,
    estimate_slice_boundaries,
    coalesce_for_sketch,
    with_slice_id,
)

_PRECISION = "tp / (tp + fp)"
_PREVIOUS_PRECISION = (
    f"coalesce(try_divide(tp - pos, tp - pos + fp - neg), {_PRECISION})"
)
# Both areas as aggregates over the points of a score curve.
AUC_EXPRESSIONS = {
    "auc_roc": "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg))",
    "auc_pr": f"try_divide(sum(pos * ({_PRECISION} + {_PREVIOUS_PRECISION})), 2 * sum(pos))",
}


def compute_roc_auc(
    scored: DataFrame,
    by: Sequence[str] = (),
    extra: Mapping[str, str] | None = None,
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Each group's ``auc_roc``, which is the exact fraction ``wins / pairs``.

    This needs no whole curve. Pairs within a slice of the scores are counted there, and pairs
    across slices follow from the slices' totals. ``pos``, ``neg`` and the ``extra`` counts of
    ``score_tallies`` are added up on the way. Passing ``cuts`` saves the pass that finds them.
    """
    sums = {count: f"sum({count})" for count in ("pos", "neg", *(extra or {}))}
    tallies = count_by_score(scored, by, extra or {})
    sliced = with_slice_id(
        tallies,
        "score",
        estimate_slice_boundaries(scored, "score") if cuts is None else cuts,
    )

    def with_positives_above(
        df: DataFrame, group: Sequence[str], order: str
    ) -> DataFrame:
        higher = Window.partitionBy(*group).orderBy(F.desc(order))
        above = F.sum("pos").over(
            higher.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("pos")
        return df.withColumn("above", above)

    # Wins and pairs are doubled, so that a tie counts as a whole number.
    slices = (
        with_positives_above(
            repartition_by_slice(sliced, by), [*by, *SLICE_COLUMNS], "score"
        )
        .groupBy(*by, *SLICE_COLUMNS)
        .agg(
            *named(
                {**sums, "wins": f"sum({_decimal_product('neg', '2 * above + pos')})"}
            )
        )
    )
    fraction = {
        "wins": f"sum(wins + {_decimal_product('neg', '2 * above')})",
        "pairs": _decimal_product("sum(neg)", "2 * sum(pos)"),
    }
    return (
        with_positives_above(slices, by, "_slice")
        .groupBy(*by)
        .agg(*named({**sums, **fraction}))
        .withColumn("auc_roc", ratio("wins", "pairs"))
    )


def approximate_auc(
    scored: DataFrame, by: Sequence[str] = (), bins: int = 1000
) -> DataFrame:
    """``n``, ``positives`` and estimates of both areas, from two scans that shuffle no rows.

    The cuts are quantiles of each group's positive scores. Every cut is a bin of its own, which
    keeps heavy ties exact, and about ``1 / bins`` of the positives lie between two cuts. Only
    their order is lost, so whatever the scores' spread and the balance of classes, the ROC area
    is off by less than ``1 / bins`` and the precision-recall area by about ``ln(bins) / bins``
    at worst.
    """
    shares = double_array(i / bins for i in range(bins + 1))
    cuts = (
        coalesce_for_sketch(scored.filter("label = 1"))
        .groupBy(*by)
        .agg(
            F.expr(
                f"array_distinct(percentile_approx(score, {shares}, {5 * bins})) AS _cuts"
            )
        )
    )
    binned = _bin_scores(join_lookup(scored, cuts, by), max_cuts=bins + 1)
    downwards = Window.partitionBy(*by).orderBy(F.desc("score"))
    sizes = {"n": "coalesce(sum(pos + neg), 0)", "positives": "coalesce(sum(pos), 0)"}
    return (
        count_by_score(binned, by, {})
        .withColumns(
            {"tp": F.sum("pos").over(downwards), "fp": F.sum("neg").over(downwards)}
        )
        .groupBy(*by)
        .agg(*named({**sizes, **AUC_EXPRESSIONS}))
    )


def _bin_scores(scored: DataFrame, max_cuts: int) -> DataFrame:
    """Replace the score by its bin: odd if it is one of the row's sorted ``_cuts``, else even.

    The binary search takes one projection per step, which keeps it in generated code.
    """
    scored = scored.withColumn("_passed", F.lit(0))
    for bit in reversed(range(max_cuts.bit_length())):
        step = f"IF(get(_cuts, _passed + {2**bit - 1}) <= score, {2**bit}, 0)"
        scored = scored.withColumn("_passed", F.expr(f"_passed + {step}"))
    on_cut = "IF(get(_cuts, _passed - 1) = score, 1, 0)"
    return scored.withColumn("score", F.expr(f"2 * _passed - {on_cut}"))


def _decimal_product(left: str, right: str) -> str:
    """Multiply two counts as decimals: a few billion rows make more pairs than a bigint holds."""
    return f"CAST({left} AS DECIMAL(19, 0)) * CAST({right} AS DECIMAL(18, 0))"
