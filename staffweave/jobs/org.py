"""Jobs that traverse the reporting hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from staffweave.jobs.exports import Exports
from staffweave.plans import org


def reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each reporting chain to its root and flag broken links and cycles."""
    return org.reporting_lines(Exports(spark, data_dir).roster())


def org_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and annual pay across each manager's direct and indirect reports."""
    exports = Exports(spark, data_dir)
    return org.cost_rollup(exports.roster(), exports.current_pay())


def repair_manager_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the nearest surviving ancestor for employees whose manager was rejected, merged or never ingested."""
    exports = Exports(spark, data_dir)
    return org.proposed_managers(exports.workforce(), exports.roster())
