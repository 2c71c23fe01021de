import re
from pathlib import Path


def test_readme_example_learns_synthetic_churn_signal(spark, tmp_path):
    # Synthetic data: customers churn if they have a short tenure and are on the basic plan.
    customers_df = spark.range(600).selectExpr(
        "id AS customer_id",
        "IF(id % 3 = 0, 'basic', 'full') AS plan",
        "string(id % 5) AS region",
        "id % 23 AS months",
        "double(id % 7) AS spend",
        "IF(plan = 'basic' AND months < 15, 'left', 'stayed') AS status",
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    namespace = {
        "spark": spark,
        "customers": customers_df,
        "model_folder": str(tmp_path),
    }
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)

    assert all(row.auc_roc > 0.95 for row in namespace["report"].collect())
    importances = namespace["importances"].collect()
    top_features = {
        row.feature_name for row in importances if row.feature_importance > 0.1
    }
    assert "months" in top_features and not any(
        name.startswith("region") for name in top_features
    )
    assert namespace["scores"].count() == 600
