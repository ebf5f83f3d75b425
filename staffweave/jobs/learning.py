"""Jobs that train and apply models. Learned parameters and evaluation metrics are written to `model_report.json`."""

import dataclasses
import json

from pyspark.sql import DataFrame, SparkSession

from staffweave.jobs.exports import Exports, resolve_output_folder
from staffweave.learning import departments, linkage, salaries
from staffweave.model import AC_HRIS, GT_HRIS, PAYROLL
from staffweave.plans.pay import cast_payroll
from staffweave.storage import releases_intermediates

MODEL_REPORT = "model_report.json"


def learn_match_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a record linkage classifier on HR's review decisions and score both labeled and pending pairs."""
    return _write_model_report(
        *linkage.classify_reviews(*_load_reviews_and_records(spark, data_dir)), out_dir
    )


def learn_matches_without_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate match probabilities from field agreement rates, without labeled pairs."""
    scored_pairs, model = linkage.score_unlabelled(
        *_load_reviews_and_records(spark, data_dir)
    )
    return _write_model_report(scored_pairs, dataclasses.asdict(model), out_dir)


@releases_intermediates
def predict_department(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a department for records that would be rejected for a missing or unmapped department."""
    return _write_model_report(
        *departments.suggest_departments(Exports(spark, data_dir).roster()), out_dir
    )


@releases_intermediates
def estimate_missing_salary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute annual pay for employees without a valid salary, so that the cost plan covers everyone."""
    exports = Exports(spark, data_dir)
    return _write_model_report(
        *salaries.estimate_salaries(
            exports.roster(), exports.current_pay(), exports.rules
        ),
        out_dir
    )


def payroll_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pay records that are within the salary band but anomalous for the role, country and employee's history."""
    exports = Exports(spark, data_dir)
    return salaries.pay_anomalies(
        cast_payroll(exports.aligned(PAYROLL), exports.rules),
        exports.roster(),
        exports.rules,
    )


def _load_reviews_and_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    exports = Exports(spark, data_dir)
    parent, acquired = (
        exports.cleaned(exports.reviewed(source)) for source in (GT_HRIS, AC_HRIS)
    )
    return exports.tables["match_reviews"], parent, acquired


def _write_model_report(
    predictions: DataFrame, report: dict, out_dir: str | None
) -> DataFrame:
    resolve_output_folder(predictions.sparkSession, out_dir, "model").write_text(
        MODEL_REPORT, json.dumps(report, indent=2)
    )
    return predictions
