"""Validate new records against the data that an encoding was fitted on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import is_finite_sql, identifier, named, text_literal
from tallyfit.operators.encoding import FeatureColumns
from tallyfit.operators.indexing import category_counts
from tallyfit.operators.lookup import join_lookup
from tallyfit.sources.tables import create_local_df
from tallyfit.sources.workspace import checkpoint_df


def check_inputs(
    df: DataFrame, key: str, reference_df: DataFrame, features: FeatureColumns
) -> DataFrame:
    """Count, per feature, the records that a strict encoder fitted on ``reference_df`` would reject.

    ``n_missing`` counts null and non-finite values. For categorical features, ``n_known`` is the
    vocabulary size and ``n_unseen`` counts the records with an unseen category. A feature ``passes``
    if it has no missing or unseen values and, if categorical, at least two known categories.

    Rows with the same ``key`` must be exact duplicates and are counted once. Deduplication shuffles
    only keys and violations, not full records.
    """
    spark = df.sparkSession
    if features.categorical:
        vocabulary_df = checkpoint_df(
            category_counts(reference_df, features.categorical)
        )
    else:
        vocabulary_df = create_local_df(
            spark, [], "column_name string, category string, n bigint"
        )
    violations_df = (
        join_lookup(
            _unpivot_features(df, key, features),
            vocabulary_df,
            ["column_name", "category"],
        )
        .filter("missing OR (category IS NOT NULL AND n IS NULL)")
        .select("record", "column_name", "missing")
        .distinct()
    )
    categorical_flags = [
        (column, column in features.categorical) for column in features.columns
    ]
    agg_exprs = {
        "n_missing": "count_if(missing)",
        "n_known": "IF(max(is_text), count(n), NULL)",
        "n_unseen": "IF(max(is_text), count_if(NOT missing), NULL)",
    }
    return (
        create_local_df(spark, categorical_flags, "column_name string, is_text boolean")
        .unionByName(vocabulary_df, allowMissingColumns=True)
        .unionByName(violations_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*named(agg_exprs))
        .select(
            "column_name",
            df.agg(F.count_distinct(key)).scalar().alias("n_records"),
            *agg_exprs,
            F.expr(
                "n_missing = 0 AND coalesce(n_unseen = 0 AND n_known >= 2, true) AS passes"
            ),
        )
    )


def _unpivot_features(df: DataFrame, key: str, features: FeatureColumns) -> DataFrame:
    """Return one row per ``record`` and feature, with ``category`` (null if numeric) and ``missing``."""

    def build_struct_sql(column: str, category_sql: str, is_present_sql: str) -> str:
        return (
            f"struct({text_literal(column)} AS column_name, string({category_sql}) AS category, "
            f"({is_present_sql}) IS NOT TRUE AS missing)"
        )

    structs = [
        build_struct_sql(c, identifier(c), f"{identifier(c)} IS NOT NULL")
        for c in features.categorical
    ]
    structs += [build_struct_sql(c, "NULL", is_finite_sql(c)) for c in features.numeric]
    return df.selectExpr(
        f"{identifier(key)} AS record", f"inline(array({', '.join(structs)}))"
    )
