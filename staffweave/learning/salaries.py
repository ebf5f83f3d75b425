"""Estimate expected salaries to impute missing values and detect anomalies.

Role, country and employment type have multiplicative effects on pay, so the model is a linear regression on log salary.
"""

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    exp,
    expr,
    floor,
    least,
    lit,
    log,
    percentile_approx,
    when,
    year,
    zeroifnull,
)

from staffweave.learning.evidence import fact_vectorizer, feature_tokens, holdout_split
from staffweave.operators.skew import salted_lookup
from staffweave.plans.pay import build_pay_periods
from staffweave.plans.staging import with_annual_salary
from staffweave.rules import DEFAULT_RULES, Rules
from staffweave.storage import (
    materialize,
    materialize_with_metrics,
    releases_intermediates,
)

logger = logging.getLogger(__name__)

_FEATURE_COLUMNS = ("department", "country", "employment_type", "company_origin")
# Converts a median absolute deviation to a standard deviation.
_MAD_TO_SIGMA = 1.4826
# Keeps a one percent deviation from scoring as an anomaly, even when nearly all deviations are zero.
_MIN_SIGMA = 0.01


def estimate_salaries(
    roster: DataFrame, current_pay: DataFrame, rules: Rules = DEFAULT_RULES
) -> tuple[DataFrame, dict]:
    """Estimate each employee's annual salary from their personnel record, and return the estimates and holdout error.

    Salaries outside the salary band are treated as unknown, and estimates are clamped to the band.
    """
    with_pay = roster.join(
        current_pay.select("employee_id", "salary_usd_annual"), "employee_id", "left"
    )
    features_df = with_pay.withColumn(
        "hire_period", floor(year("hire_date") / 5)
    ).select(
        "employee_id",
        holdout_split(_in_salary_band(rules)).alias("split"),
        "salary_usd_annual",
        feature_tokens([*_FEATURE_COLUMNS, "hire_period"]).alias("facts"),
    )
    predictions = _with_expected_salary(features_df, col("split") == "train")
    expected = col("expected_salary_usd")
    low, high = rules.salary_min, rules.salary_max
    clamped = when(expected < low, low).when(expected > high, high).otherwise(expected)
    test_error = expr(
        "if(split = 'test', abs(estimated_salary_usd - salary_usd_annual), NULL)"
    )
    estimates, metrics = materialize_with_metrics(
        predictions.select(
            "employee_id",
            "split",
            "salary_usd_annual",
            clamped.alias("estimated_salary_usd"),
        ),
        test_rows=expr("count_if(split = 'test')"),
        test_median_error_usd=percentile_approx(test_error, 0.5),
    )
    logger.info("Salary model: %s", metrics)
    return estimates, metrics


@releases_intermediates
def pay_anomalies(
    pay: DataFrame, roster: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the `cast_payroll` rows within the salary band by anomaly score.

    `peer_deviation` compares a salary with that of similar employees in the same year. `history_deviation` compares it
    with the closer of the employee's previous and next salaries, so neither a lasting raise nor the rows adjacent to a
    spike score as anomalies. Both are in robust standard deviations. `anomaly_score` is their geometric mean, because
    an erroneous entry is an outlier on both; rows without history use the peer deviation alone. A row has no history
    if its id or date is null, or if a later row with the same date supersedes it.
    """
    employees = roster.select("employee_id", "role", *_FEATURE_COLUMNS)
    pay = materialize(pay)
    periods = build_pay_periods(
        pay.dropna(subset=["employee_id", "effective_date"]), rules
    )
    records = (
        with_annual_salary(pay, rules)
        .filter(_in_salary_band(rules))
        .withColumnRenamed("effective_date", "valid_from")
    )
    adjacent_salaries = periods.select(
        "row_no", "previous_salary_usd", "next_salary_usd"
    )
    enriched = salted_lookup(records, employees, "employee_id").join(
        adjacent_salaries, "row_no", "left"
    )
    features_df = enriched.withColumn("year", year("valid_from")).withColumn(
        "facts", feature_tokens([*_FEATURE_COLUMNS, "year"])
    )
    cols = [
        "row_no",
        "employee_id",
        "valid_from",
        "role",
        "country",
        "salary_usd_annual",
    ]
    history_error = least(
        _abs_log_error("previous_salary_usd"), _abs_log_error("next_salary_usd")
    ).alias("history")
    predictions = _with_expected_salary(
        features_df.select(*cols, history_error, "facts"), lit(True)
    )
    residuals, medians = materialize_with_metrics(
        predictions.select(
            *cols,
            "expected_salary_usd",
            _abs_log_error("expected_salary_usd").alias("peer"),
            "history",
        ),
        peer=percentile_approx("peer", 0.5),
        history=percentile_approx("history", 0.5),
    )
    deviations = {
        f"{name}_deviation": col(name)
        / max(_MAD_TO_SIGMA * (medians[name] or 0), _MIN_SIGMA)
        for name in ("peer", "history")
    }
    score = expr(
        "round(sqrt(peer_deviation * coalesce(history_deviation, peer_deviation)), 2)"
    )
    scored = (
        residuals.withColumns(deviations)
        .drop("peer", "history")
        .withColumn("anomaly_score", score)
    )

    # Scores have two decimals and a limited range, so their cardinality is low enough to rank globally and broadcast.
    higher_scores = Window.orderBy(desc("anomaly_score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = zeroifnull(F.sum("count").over(higher_scores)) + 1
    ranks = (
        scored.groupBy("anomaly_score")
        .count()
        .select("anomaly_score", rank.alias("rank"))
    )
    return scored.join(broadcast(ranks), "anomaly_score", "left").select(
        *scored.columns, "rank"
    )


def _with_expected_salary(features_df: DataFrame, is_training: Column) -> DataFrame:
    """Fit the model on the training rows and add `expected_salary_usd`, which is null if the training set is empty.

    Least squares needs only the count and mean label of rows with identical features. Pre-aggregating lets each solver
    pass read one row per feature set, so a pooled account with a third of all pay costs no more than any employee.
    """
    examples, train_stats = materialize_with_metrics(
        features_df, rows=count_if(is_training)
    )
    if not train_stats["rows"]:
        return examples.withColumn("expected_salary_usd", lit(None).cast("double"))
    aggregates = avg(log("salary_usd_annual")).alias("label"), count("*").alias("rows")
    train_df = materialize(
        examples.filter(is_training).groupBy("facts").agg(*aggregates)
    )
    vectorizer = fact_vectorizer(train_df)
    penalty = 0.1 / train_stats["rows"]
    regression = LinearRegression(
        solver="l-bfgs", regParam=penalty, standardization=False, weightCol="rows"
    )
    model = regression.fit(vectorizer.transform(train_df))
    return model.transform(vectorizer.transform(examples)).withColumn(
        "expected_salary_usd", exp("prediction")
    )


def _in_salary_band(rules: Rules) -> Column:
    salary = col("salary_usd_annual")
    return (salary > 0) & salary.between(rules.salary_min, rules.salary_max)


def _abs_log_error(other: str) -> Column:
    return F.abs(log("salary_usd_annual") - log(other))
