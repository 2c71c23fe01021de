"""End-to-end income study pipeline, from CSV input to published result tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfit.operators import explain
from tallyfit.operators.examples import TrainingSet, prepare_dataset
from tallyfit.operators.profile import describe, profile_columns
from tallyfit.operators.splits import with_row_key
from tallyfit.operators.thresholds import best_f1_threshold
from tallyfit.operators.training import Classifier, evaluate, train
from tallyfit.operators.tuning import tune
from tallyfit.plans import census, rate_reports
from tallyfit.plans.modelling import MAIN_FIGURES
from tallyfit.plans.selection import build_candidate_table
from tallyfit.session import run_concurrently
from tallyfit.sources.csv_files import register_csv_table
from tallyfit.sources.tables import create_local_df
from tallyfit.sources.versions import VersionedFolder
from tallyfit.sources.workspace import new_scratch_folder, temporary_work_folder


def income_study(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the study on the archived extracts and return its comparison of four classifiers.

    The other result tables are written to ``folder``; see ``run_study``.
    """
    csv_path = f"{new_scratch_folder(spark, 'extracts')}/files"
    options = census.restore_extracts(spark, data_dir, csv_path, header=True)
    results = run_study(
        spark, csv_path, folder or new_scratch_folder(spark, "study"), **options
    )
    return results.read("comparison")


def run_study(
    spark: SparkSession,
    csv_path: str,
    folder: str,
    *,
    header: bool,
    max_fields: int | None = None,
) -> VersionedFolder:
    """Load and profile the data, train, tune, compare and explain models, and publish the results.

    The tables are published atomically as a new version in ``folder``, so a rerun needs no cleanup,
    even after an interruption. The output consists of the five rate tables and:

    ``column_profile``, ``age_education_summary``, ``high_income_rate_summary``
        summary statistics
    ``set_aside``, ``class_balance``, ``training_summary``
        excluded rows; class balance per split; row counts, training base rate and best-F1 threshold
    ``lr_candidates``, ``gbt_candidates``
        validation scores, with the best hyperparameters flagged by ``is_best``
    ``lr_coefficients``, ``gbt_importances``, ``rf_importances``
        coefficients or importances of the tuned models and the random forest, by feature name
    ``comparison``
        test metrics for logistic regression and boosted trees, before and after tuning
    """
    source_df = register_csv_table(
        spark,
        census.CATALOG_TABLE,
        csv_path,
        census.SCHEMA,
        header=header,
        max_fields=max_fields,
    )
    results = VersionedFolder(spark, folder)
    with temporary_work_folder(spark, "parsed") as staging_dir:
        with_row_key(source_df, census.INCOME_PROBLEM.key).write.parquet(staging_dir)
        people = spark.read.parquet(staging_dir)
        tasks = [
            partial(_build_exploration_tables, people),
            partial(_build_model_tables, people),
        ]
        exploration_tables, model_tables = run_concurrently(spark, tasks)
        results.publish({**exploration_tables, **model_tables})
    return results


def _build_exploration_tables(people: DataFrame) -> dict[str, DataFrame]:
    aggregated_df = rate_reports.pre_aggregate(people)
    return {
        **{
            name: report.ordered(aggregated_df)
            for name, report in rate_reports.REPORTS.items()
        },
        "column_profile": profile_columns(people.drop("row_id")),
        "age_education_summary": describe(people, ["age", "education_num"]),
        "high_income_rate_summary": rate_reports.summarize_high_income(aggregated_df),
    }


def _build_model_tables(people: DataFrame) -> dict[str, DataFrame]:
    spark = people.sparkSession
    dataset = prepare_dataset(people, census.INCOME_PROBLEM, fit_on="all")
    with dataset.training() as training:
        gbt_tuned, lr_tuned, gbt, forest, (lr, threshold_and_f1) = run_concurrently(
            spark,
            [
                partial(tune, training, "boosted"),
                partial(tune, training, "logistic"),
                partial(train, training, "boosted"),
                partial(train, training, "forest"),
                partial(_fit_logistic_with_best_threshold, training),
            ],
            parallelism=2,
        )
    balance = dataset.balance
    n_train, n_test = balance.train.n, balance.test.n
    classifiers = {
        "lr": lr,
        "gbt": gbt,
        "lr_tuned": lr_tuned.classifier,
        "gbt_tuned": gbt_tuned.classifier,
    }
    return {
        "set_aside": dataset.set_aside(),
        "class_balance": balance.to_table(spark),
        "training_summary": create_local_df(
            spark,
            [
                (
                    n_train + n_test,
                    balance.set_aside,
                    balance.train.positive_rate,
                    *threshold_and_f1,
                )
            ],
            "n_usable bigint, n_set_aside bigint, positive_rate double, "
            "best_threshold double, best_f1 double",
        ),
        "lr_candidates": build_candidate_table(spark, lr_tuned.candidates),
        "gbt_candidates": build_candidate_table(spark, gbt_tuned.candidates),
        "lr_coefficients": explain.get_coefficients(spark, lr_tuned.classifier),
        "gbt_importances": explain.importances(spark, gbt_tuned.classifier),
        "rf_importances": explain.importances(spark, forest),
        "comparison": evaluate(classifiers, dataset.test()).selectExpr(
            "model",
            f"{n_train + n_test}L AS n_usable",
            f"{n_train}L AS n_train",
            f"{n_test}L AS n_test",
            *MAIN_FIGURES,
        ),
    }


def _fit_logistic_with_best_threshold(
    training: TrainingSet,
) -> tuple[Classifier, tuple[float, float]]:
    classifier = train(training, "logistic")
    return (
        classifier,
        best_f1_threshold(classifier.labelled_scores(training.rows)).first(),
    )
