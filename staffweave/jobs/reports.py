"""Jobs that summarize the golden employees."""

from pyspark.sql import DataFrame, SparkSession

from staffweave.jobs.exports import Exports, resolve_output_folder
from staffweave.plans import quality, reports
from staffweave.storage import materialize, releases_intermediates


def headcount_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the golden employees per department."""
    return reports.department_headcounts(Exports(spark, data_dir).workforce())


def headcount_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries by golden employee count."""
    return reports.top_countries(Exports(spark, data_dir).workforce())


def headcount_by_jurisdiction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute compliance headcount by country, company and employment type, with subtotals and a grand total."""
    return reports.jurisdiction_headcounts(Exports(spark, data_dir).workforce())


def salary_box_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of annual salary per employment type."""
    return reports.salary_boxplot_stats(Exports(spark, data_dir).paid_workforce())


def salary_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of golden employees across salary bands per country, for compliance reporting."""
    return reports.salary_bands(Exports(spark, data_dir).paid_workforce())


def tenure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of tenure in years with 30 equal-width bins."""
    exports = Exports(spark, data_dir)
    return reports.tenure_bins(exports.workforce(), exports.rules.as_of)


def enrollment_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 departments by benefits enrollment rate among golden employees."""
    exports = Exports(spark, data_dir)
    return reports.enrollment_rates(exports.workforce(), exports.benefits())


@releases_intermediates
def report_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the datasets for all six workforce charts from one golden table and return the chart series."""
    exports = Exports(spark, data_dir)
    employees = materialize(exports.paid_workforce().select(*quality.CHECKED_FIELDS))
    quality_report = quality.golden_checks(employees, exports.rules).report()
    folder = resolve_output_folder(spark, out_dir, "report") / "charts"
    return reports.chart_series(
        reports.write_chart_data(
            employees, exports.benefits(), quality_report, folder, exports.rules
        )
    )
