"""Aggregations of the golden employee table for workforce charts and compliance tables."""

import functools
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    greatest,
    grouping,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from staffweave.functions.dates import DAYS_PER_YEAR, days_between, moment
from staffweave.functions.ids import first_digits
from staffweave.functions.text import null_to_unknown
from staffweave.operators.quantiles import exact_quantiles, value_counts
from staffweave.operators.rows import union_all
from staffweave.rules import DEFAULT_RULES, Rules
from staffweave.session import run_concurrently
from staffweave.storage import OutputFolder, materialize, materialize_with_metrics

TOP_N = 20
TENURE_BINS = 30
WHISKER_IQR_MULTIPLIER = 1.5

# SQL predicate on annual salary for each compliance band.
SALARY_BANDS = {
    "none": "salary IS NULL",
    "below_range": "salary < 15000",
    "15k_50k": "salary >= 15000 AND salary < 50000",
    "50k_100k": "salary >= 50000 AND salary < 100000",
    "100k_200k": "salary >= 100000 AND salary < 200000",
    "200k_2m": "salary >= 200000 AND salary <= 2000000",
    "above_range": "salary > 2000000",
}

# Maps each plotted series to its source chart, label column and value column.
_SERIES = {
    "department": ("department", "department", "headcount"),
    "country": ("country", "country", "headcount"),
    "salary": ("salary", "employment_type", "median"),
    "tenure": ("tenure", "bin", "employees"),
    "enrollment": ("enrollment", "department", "enrollment_rate"),
    "quality_passed": ("quality", "check", "passed"),
    "quality_failed": ("quality", "check", "failed"),
}


def department_headcounts(employees: DataFrame) -> DataFrame:
    """Count employees per department, ranked by ascending headcount."""
    return _with_row_number(
        _headcounts(employees, "department"), col("headcount"), col("department")
    )


def top_countries(employees: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the top countries, ranked by descending headcount. Country names are not normalized."""
    order = -col("headcount"), col("country")
    return _with_row_number(
        _headcounts(employees, "country").orderBy(*order).limit(top_n), *order
    )


def salary_boxplot_stats(employees: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of annual salary per employment type."""
    salaries = employees.selectExpr("employment_type", "salary_usd_annual AS salary")
    counts = materialize(value_counts(salaries, "employment_type", "salary"))
    quartiles = exact_quantiles(
        counts, "employment_type", "salary", {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    salary = col("salary")
    max_whisker_length = expr("q3 - q1") * WHISKER_IQR_MULTIPLIER
    too_low = salary < col("q1") - max_whisker_length
    too_high = salary > col("q3") + max_whisker_length
    # Safe to broadcast: cleaning leaves three employment types, so there are at most three rows of quartiles.
    return (
        counts.join(broadcast(quartiles), "employment_type")
        .groupBy(
            "employment_type", col("size").alias("employees"), "q1", "median", "q3"
        )
        .agg(
            least(F.min(when(~too_low, salary)), "q1").alias("whisker_low"),
            greatest(F.max(when(~too_high, salary)), "q3").alias("whisker_high"),
            F.sum(when(too_low | too_high, col("rows")).otherwise(0)).alias("outliers"),
        )
    )


def tenure_bins(
    employees: DataFrame, as_of: datetime, bins: int = TENURE_BINS
) -> DataFrame:
    """Build an equal-width histogram of tenure in years, from minimum to maximum and including empty bins."""
    tenures = employees.groupBy(days_between(moment(as_of), "hire_date").alias("days"))
    per_day, bounds = materialize_with_metrics(
        tenures.agg(count("hire_date").alias("employees")),
        first=F.min("days"),
        last=F.max("days"),
    )
    min_days = bounds["first"] or 0
    max_days = bounds["last"] or 0
    if min_days == max_days:
        start = min_days / DAYS_PER_YEAR - 0.5
        range_years = 1.0
        bin_number = lit(bins // 2 + 1)
    else:
        start = min_days / DAYS_PER_YEAR
        range_years = (max_days - min_days) / DAYS_PER_YEAR
        bin_number = expr(
            f"least(1 + {bins}L * (days - ({min_days})) DIV {max_days - min_days}, {bins})"
        )
    all_bins = employees.sparkSession.range(
        1, 1 if bounds["first"] is None else bins + 1, 1, 1
    )
    counts = per_day.filter("days IS NOT NULL").select(
        bin_number.alias("id"), "employees"
    )
    return (
        counts.union(all_bins.selectExpr("id", "0L"))
        .groupBy(col("id").cast("int").alias("bin"))
        .agg(F.sum("employees").alias("employees"))
        .select(
            "bin",
            ((col("bin") - 1) * range_years / bins + start).alias("years_from"),
            (col("bin") * range_years / bins + start).alias("years_to"),
            "employees",
        )
    )


def enrollment_rates(
    employees: DataFrame, benefits: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return the departments with the highest benefits enrollment rates.

    The join key is only the numeric part of the id, so AC-000042 counts as enrolled if GT-000042 is.
    """
    employee_number = first_digits("employee_id").alias("number")
    enrolled = (
        benefits.select(employee_number).distinct().withColumn("enrolled", lit(True))
    )
    return (
        employees.select(
            employee_number, null_to_unknown("department").alias("department")
        )
        .join(enrolled, "number", "left")
        .groupBy("department")
        .agg(count("enrolled").alias("enrolled_count"), count("*").alias("total"))
        .withColumn("enrollment_rate", expr("enrolled_count / total"))
        .orderBy(desc("enrollment_rate"), "department")
        .limit(top_n)
    )


def jurisdiction_headcounts(employees: DataFrame) -> DataFrame:
    """Roll up headcount from country, company and employment type (level 3) to a grand total (level 0)."""
    keys = ["country", "company_origin", "employment_type"]
    level = lit(len(keys)) - sum(grouping(key).cast("int") for key in keys)
    labelled = employees.withColumn(
        "employment_type", null_to_unknown("employment_type")
    )
    counts = labelled.rollup(*keys).agg(
        level.alias("level"), count("*").alias("headcount")
    )
    # A rollup of an empty DataFrame has no grand total row, so add a zero row.
    zero_total = employees.sparkSession.range(0, 1, 1, 1).selectExpr(
        "0 AS level", "0L AS headcount"
    )
    combined = counts.unionByName(zero_total, allowMissingColumns=True)
    return combined.groupBy("level", *keys).agg(F.sum("headcount").alias("headcount"))


def salary_bands(employees: DataFrame) -> DataFrame:
    """Compute the count and share of employees in each of the `SALARY_BANDS` per country."""
    per_country = (
        employees.selectExpr("country", "salary_usd_annual AS salary")
        .groupBy("country")
        .agg(
            count("*").alias("everyone"),
            *(
                count_if(expr(predicate)).alias(band)
                for band, predicate in SALARY_BANDS.items()
            ),
        )
    )
    bands = per_country.unpivot(
        ["country", "everyone"], list(SALARY_BANDS), "band", "employees"
    )
    return bands.filter("employees > 0").selectExpr(
        "country", "band", "employees", "employees / everyone AS share"
    )


def write_chart_data(
    employees: DataFrame,
    benefits: DataFrame,
    report: DataFrame,
    folder: OutputFolder,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Write the six workforce chart datasets from one persisted golden table, and return them as read from storage."""
    charts: dict[str, Callable[[], DataFrame]] = {
        "department": lambda: department_headcounts(employees),
        "country": lambda: top_countries(employees),
        "salary": lambda: salary_boxplot_stats(employees),
        "tenure": lambda: tenure_bins(employees, rules.as_of),
        "enrollment": lambda: enrollment_rates(employees, benefits),
        "quality": lambda: report,
    }

    def write_chart(name: str) -> DataFrame:
        return folder.write_table(name, charts[name]())

    written = run_concurrently(
        folder.spark, *(functools.partial(write_chart, name) for name in charts)
    )
    return dict(zip(charts, written, strict=True))


def chart_series(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the plotted values from `write_chart_data` into one table of `dataset`, `label` and `value`."""
    series = (
        charts[chart].selectExpr(
            f"'{name}' AS dataset",
            f"string(`{label}`) AS label",
            f"double({value}) AS value",
        )
        for name, (chart, label, value) in _SERIES.items()
    )
    return union_all(series)


def _headcounts(employees: DataFrame, group_col: str) -> DataFrame:
    return employees.groupBy(null_to_unknown(group_col).alias(group_col)).agg(
        count("*").alias("headcount")
    )


def _with_row_number(chart: DataFrame, *order: Column) -> DataFrame:
    """Add a 1-based `position` to chart rows. They fit in one array because the taxonomy or a limit bounds them."""
    ordered = sort_array(collect_list(struct(*order, struct("*").alias("bar"))))
    return chart.select(posexplode(ordered["bar"])).selectExpr(
        "col.*", "pos + 1 AS position"
    )
