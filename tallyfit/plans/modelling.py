"""Train income classifiers with fixed hyperparameters and evaluate them on the test set.

All jobs share one encoding and the keyed 70/30 split, and fit on the training set only. Logistic
regression runs ten iterations without regularization and uses the training base rate as its
threshold. Gradient boosting uses ten trees of depth 5 and the random forest 100 of depth 2; both
use a threshold of 0.5.
"""

from functools import partial
from itertools import count, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.operators import diagnostics, explain
from tallyfit.operators.curves import f1_curve
from tallyfit.operators.encoding import FeatureColumns
from tallyfit.operators.examples import PreparedDataset, ProblemSpec, prepare_dataset
from tallyfit.operators.labels import Target
from tallyfit.operators.thresholds import best_f1_threshold
from tallyfit.operators.training import Classifier, ModelKind, evaluate, train
from tallyfit.operators.tuning import DEFAULT_GRIDS
from tallyfit.plans import census
from tallyfit.session import run_concurrently
from tallyfit.sources.tables import read_table, create_local_df

KINDS = {"lr": "logistic", "gbt": "boosted", "rf": "forest"}
MAIN_FIGURES = (
    *("threshold", "tn", "fp", "fn", "tp"),
    *("auc_roc", "auc_pr", "hard_auc_roc", "hard_auc_pr", "accuracy"),
)
FURTHER_FIGURES = (
    "micro_f1",
    "micro_precision",
    "micro_recall",
    "fpr_class_0",
    "tpr_class_1",
)
LIGHT_PENALTY = 0.01
FINISHED_ORDERS = ProblemSpec(
    key="o_orderkey",
    features=FeatureColumns(
        categorical=("o_orderpriority",), numeric=("o_totalprice",)
    ),
    target=Target("o_orderstatus", positive="F"),
    train_percent=100,
)


def lr_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression and return its feature weights; ``idx`` -1 is the intercept."""
    _, classifier = _fit(spark, data_dir, "logistic")
    return explain.get_coefficients(spark, classifier).selectExpr(
        "idx", "coef AS weight"
    )


def gbt_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees (GBT) and return one row per node."""
    _, classifier = _fit(spark, data_dir, "boosted")
    return explain.get_tree_nodes(spark, classifier).drop("feature", "category", "gain")


def rf_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return its nodes, with each split's feature, category and gain."""
    _, classifier = _fit(spark, data_dir, "forest")
    return explain.get_tree_nodes(spark, classifier)


def rf_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importances, highest first."""
    _, classifier = _fit(spark, data_dir, "forest")
    return explain.importances(spark, classifier)


def lr_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's log-odds, probability and prediction for each test row."""
    return _predict(spark, data_dir, "logistic", "margin", "probability", "threshold")


def gbt_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GBT model's margin, probability and prediction for each test row."""
    return _predict(spark, data_dir, "boosted", "margin", "probability")


def rf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's probability and prediction for each test row."""
    return _predict(spark, data_dir, "forest", "probability")


def lr_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression and return all test set metrics."""
    return held_out_report(*_fit(spark, data_dir, "logistic"))


def gbt_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a GBT model and return all test set metrics."""
    return held_out_report(*_fit(spark, data_dir, "boosted"))


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression, GBT and random forest models on the same test set."""
    dataset = census.load_income_examples(spark, data_dir)
    with dataset.training() as training:
        classifiers = run_concurrently(
            spark, [partial(train, training, kind) for kind in KINDS.values()]
        )
    return comparison(dataset, dict(zip(KINDS, classifiers)))


def lr_training_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the training set at the threshold that maximizes the logistic model's F1."""
    scored_df = _score_training_rows(spark, data_dir)
    threshold, f1 = (
        F.lit(value).cast("double") for value in best_f1_threshold(scored_df).first()
    )
    return scored_df.select(
        "row_id",
        "label",
        F.col("score").alias("probability"),
        threshold.alias("best_threshold"),
        f1.alias("best_f1"),
        (F.col("score") >= threshold).cast("double").alias("prediction"),
    )


def lr_training_f1_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic model's F1 on the training set at every threshold."""
    return f1_curve(_score_training_rows(spark, data_dir))


def lr_converged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a lightly regularized logistic model trained to its unique optimum.

    Returns an empty DataFrame if the training set lacks a class, since no optimum exists.
    """
    dataset = census.load_income_examples(spark, data_dir)
    if not dataset.balance.train.has_both_classes:
        return create_local_df(
            spark, [], "row_id bigint, label double, probability double"
        )
    with dataset.training() as training:
        classifier = diagnostics.train_to_optimum(training, LIGHT_PENALTY)
    return classifier.score(dataset.test()).select("row_id", "label", "probability")


def lr_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularization path over the tuning grid's nine penalties.

    Reports the fit and sparsity of the converged logistic model for each penalty.
    """
    grid = DEFAULT_GRIDS["logistic"]
    penalties = list(product(grid["regParam"], grid["elasticNetParam"]))
    with census.load_income_examples(spark, data_dir).training() as training:
        return diagnostics.penalty_path(training, penalties)


def gbt_loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and test loss after each of 100 shallow trees, to help tune ``maxIter``."""
    dataset = census.load_income_examples(spark, data_dir)
    with dataset.training() as training:
        classifier = train(training, "boosted", maxIter=100, maxDepth=2)
        splits = (training.plain, dataset.test().drop("features"))
        losses = run_concurrently(
            spark, [partial(diagnostics.loss_by_tree, classifier, df) for df in splits]
        )
    split_sizes = dataset.balance.train.n, dataset.balance.test.n
    return create_local_df(
        spark,
        [
            (n_trees, *split_sizes, *split_losses)
            for n_trees, *split_losses in zip(count(1), *losses)
        ],
        "n_trees int, n_train bigint, n_test bigint, train_loss double, test_loss double",
    )


def classify_other_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "orders",
    problem: ProblemSpec = FINISHED_ORDERS,
) -> DataFrame:
    """Train logistic regression to convergence on any table and score each usable row.

    By default, predicts whether an order is finished from its price and priority.
    """
    dataset = prepare_dataset(read_table(spark, data_dir, table), problem, fit_on="all")
    train_balance = dataset.balance.train
    if train_balance.has_both_classes:
        with dataset.training() as training:
            scored_df = diagnostics.train_to_optimum(training, LIGHT_PENALTY).score(
                dataset.encoded()
            )
    else:
        constant_probability = F.lit(train_balance.positive_rate).cast("double")
        scored_df = dataset.labelled().withColumn("probability", constant_probability)
    return scored_df.select(problem.key, "label", "probability")


def held_out_report(dataset: PreparedDataset, classifier: Classifier) -> DataFrame:
    """Return one row with the split sizes and the classifier's test set metrics."""
    return evaluate({classifier.kind: classifier}, dataset.test()).selectExpr(
        f"{dataset.balance.train.n}L AS n_train",
        *_test_size_exprs(dataset),
        *MAIN_FIGURES,
        *FURTHER_FIGURES,
    )


def comparison(
    dataset: PreparedDataset, classifiers: dict[str, Classifier]
) -> DataFrame:
    """Return one row per named classifier with its main test set metrics."""
    return evaluate(classifiers, dataset.test()).selectExpr(
        "model", *_test_size_exprs(dataset), *MAIN_FIGURES
    )


def _test_size_exprs(dataset: PreparedDataset) -> list[str]:
    test_balance = dataset.balance.test
    return [
        f"{test_balance.n}L AS n_test",
        f"{test_balance.positives}L AS test_positives",
    ]


def _fit(
    spark: SparkSession, data_dir: str, kind: ModelKind
) -> tuple[PreparedDataset, Classifier]:
    dataset = census.load_income_examples(spark, data_dir)
    with dataset.training() as training:
        return dataset, train(training, kind)


def _score_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    with census.load_income_examples(spark, data_dir).training() as training:
        return train(training, "logistic").labelled_scores(training.rows, "row_id")


def _predict(
    spark: SparkSession, data_dir: str, kind: ModelKind, *outputs: str
) -> DataFrame:
    dataset, classifier = _fit(spark, data_dir, kind)
    return classifier.score(dataset.test()).select(
        "row_id", "label", *outputs, "prediction"
    )
