"""Jobs that profile the raw sources with sketches."""

from pyspark.sql import DataFrame, SparkSession

from staffweave.functions.ids import namespaced_id
from staffweave.functions.text import email_key, empty_to_null
from staffweave.jobs.exports import Exports
from staffweave.model import BENEFITS, GT_HRIS, PARENT, PAYROLL
from staffweave.plans import profiling
from staffweave.plans.staging import with_annual_salary, cast_columns


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quantiles over all payroll rows by currency and pay frequency, to detect unit errors."""
    exports = Exports(spark, data_dir)
    typed_payroll = cast_columns(exports.aligned(PAYROLL), exports.rules)
    return profiling.estimate_salary_quantiles(
        with_annual_salary(typed_payroll, exports.rules)
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ID and email counts per source and across all sources."""
    return profiling.estimate_distinct_keys(Exports(spark, data_dir).all_aligned())


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values too frequent to use as match keys, such as pooled accounts, default managers and shared mailboxes."""
    exports = Exports(spark, data_dir)
    employee_id = namespaced_id("employee_id", PARENT)
    hris_keys = {
        "manager_id": namespaced_id("manager_id", PARENT),
        "email": empty_to_null(email_key()),
    }
    return (
        profiling.find_frequent_values(
            exports.aligned(PAYROLL), {"payroll_id": employee_id}
        )
        .union(
            profiling.find_frequent_values(
                exports.aligned(BENEFITS), {"benefits_id": employee_id}
            )
        )
        .union(profiling.find_frequent_values(exports.aligned(GT_HRIS), hris_keys))
    )
