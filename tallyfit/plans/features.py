"""Labels, feature vectors and train/test splits for the income models.

A census row is *usable* if no field is null or non-finite and its income is one of the two classes.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.operators.encoding import SPARSE_COLUMNS, fit_encoding, save_encoding
from tallyfit.operators.examples import class_balance, count_exclusion_reasons
from tallyfit.operators.indexing import category_index, with_category_index
from tallyfit.operators.input_checks import check_inputs
from tallyfit.operators.labels import with_label
from tallyfit.operators.scoring import count_unscorable, with_set_aside_count
from tallyfit.operators.splits import with_keyed_split, with_random_split
from tallyfit.plans import census
from tallyfit.plans.census import FEATURES, INCOME_PROBLEM
from tallyfit.sources.tables import read_table
from tallyfit.sources.workspace import new_scratch_folder


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical feature from 0, in descending order of frequency."""
    return category_index(census.records(spark, data_dir), FEATURES.categorical)


def index_many_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each line item's part key by frequency. The key's cardinality grows with the data."""
    lineitem_df = read_table(spark, data_dir, "lineitem")
    keys_df = lineitem_df.select("l_orderkey", "l_linenumber", "l_partkey")
    return with_category_index(keys_df, "l_partkey", "part_index")


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode income as a binary label: 1 for the minority class, null for unrecognized values."""
    return with_label(
        census.records(spark, data_dir).select("row_id", "income"), census.INCOME_TARGET
    )


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, source column and category for each feature vector index."""
    return fit_encoding(_usable(spark, data_dir), FEATURES, drop_last=True).to_table(
        spark
    )


def build_feature_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the training table of usable records with their labels and sparse feature vectors.

    The encoding and label mapping are saved to ``folder`` and can be restored with
    ``load_encoding`` and ``load_classes``.
    """
    dataset = census.load_income_examples(spark, data_dir)
    folder = folder or new_scratch_folder(spark, "encoding")
    save_encoding(spark, dataset.encoding, folder, dataset.classes)
    encoded_df = dataset.encoding.with_sparse_columns(dataset.labelled())
    features_df = encoded_df.select("row_id", "label", *SPARSE_COLUMNS, *census.FIELDS)
    return with_set_aside_count(features_df, "row_id", dataset.balance.set_aside)


def unusable_row_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows excluded from training by each field, to help prioritize data cleaning."""
    return count_exclusion_reasons(census.records(spark, data_dir), INCOME_PROBLEM)


def validate_feature_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming records with a missing value or unseen category, per feature."""
    incoming_df = census.read_arrivals(spark, data_dir)
    return check_inputs(incoming_df, "record_id", _usable(spark, data_dir), FEATURES)


def encode_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode incoming records using an encoding fitted on the training set only.

    Null and unseen categories encode as all zeros. Records missing a numeric feature are excluded.
    """
    train_df = _usable(spark, data_dir).filter(INCOME_PROBLEM.is_training())
    encoding = fit_encoding(train_df, FEATURES, drop_last=False)
    incoming_df = census.read_arrivals(spark, data_dir).select(
        "record_id", *FEATURES.columns
    )
    excluded_count = count_unscorable(incoming_df, "record_id", FEATURES)
    encoded_df = encoding.with_sparse_columns(
        incoming_df.filter(FEATURES.has_numbers()).distinct()
    )
    features_df = encoded_df.select("record_id", *SPARSE_COLUMNS)
    return with_set_aside_count(features_df, "record_id", excluded_count)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to the training set with probability 0.7, using a fixed seed."""
    return with_random_split(census.records(spark, data_dir).select("row_id"))


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 70/30 by ``row_id``, independently of row order, cluster size and new rows."""
    return with_keyed_split(census.records(spark, data_dir).select("row_id"), "row_id")


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and positive rate of the training and test sets."""
    return class_balance(census.records(spark, data_dir), INCOME_PROBLEM).to_table(
        spark
    )


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return census.records(spark, data_dir).filter(INCOME_PROBLEM.is_usable())
