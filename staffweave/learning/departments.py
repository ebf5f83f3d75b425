"""Suggest a department for employees whose department is missing or unmapped."""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, expr, get, lit

from staffweave.learning.evidence import fact_vectorizer, feature_tokens, holdout_split
from staffweave.operators.skew import salted_lookup
from staffweave.storage import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

_FEATURE_COLUMNS = ("country", "employment_type", "company_origin")


def suggest_departments(roster: DataFrame) -> tuple[DataFrame, dict]:
    """Predict each employee's department with naive Bayes, and return the predictions and holdout accuracy.

    Role tokens and the manager's department are the strongest features. To prevent label leakage, the manager's
    department is used only if the manager is in the training set and is not the employee.
    """
    split = holdout_split(col("department").isNotNull()).alias("split")
    employees = materialize(
        roster.select(
            "employee_id", split, "department", "manager_id", "role", *_FEATURE_COLUMNS
        )
    )
    managers = employees.filter("split = 'train'").selectExpr(
        "employee_id AS manager_id", "department AS manager_department"
    )
    enriched = salted_lookup(employees, managers, "manager_id").withColumn(
        "manager_department",
        expr("if(manager_id = employee_id, NULL, manager_department)"),
    )
    tokens = feature_tokens(["manager_department", *_FEATURE_COLUMNS]).alias("facts")
    # Safe to collect: the taxonomy bounds the number of departments.
    examples, train_stats = materialize_with_metrics(
        enriched.select("employee_id", "split", "department", tokens),
        departments=expr("collect_set(if(split = 'train', department, NULL))"),
    )

    predicted = lit(None).cast("string")
    confidence = lit(None).cast("double")
    if train_stats["departments"]:
        departments = lit(sorted(train_stats["departments"]))
        label = array_position(departments, col("department")) - 1
        train_df = examples.filter("split = 'train'").withColumn("label", label)
        model = Pipeline(
            stages=[fact_vectorizer(train_df), NaiveBayes(smoothing=0.1)]
        ).fit(train_df)
        examples = model.transform(examples)
        predicted = get(departments, col("prediction").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))

    suggestions, metrics = materialize_with_metrics(
        examples.select(
            "employee_id",
            "split",
            "department",
            predicted.alias("predicted_department"),
            confidence.alias("confidence"),
        ),
        test_rows=expr("count_if(split = 'test')"),
        test_accuracy=expr(
            "avg(if(split = 'test', int(predicted_department = department), NULL))"
        ),
    )
    logger.info("Department model: %s", metrics)
    return suggestions, metrics
