"""Data quality audits for values that could not be mapped or parsed during cleaning."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from staffweave.functions.codes import (
    employment_type_spelling,
    standard_employment_type,
)
from staffweave.functions.dates import is_implausible, parse_timestamp
from staffweave.functions.money import to_annual_usd, parse_amount
from staffweave.functions.text import squeezed
from staffweave.model import AC_HRIS, BENEFITS, GT_HRIS, PAYROLL
from staffweave.operators.rows import union_all
from staffweave.operators.taxonomy import Taxonomy
from staffweave.rules import DEFAULT_RULES, Rules
from staffweave.storage import materialize

_DATE_FIELDS = {
    GT_HRIS: "hire_date",
    AC_HRIS: "hire_date",
    PAYROLL: "effective_date",
    BENEFITS: "enrollment_date",
}


def find_unmapped_values(personnel_df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Find unmapped department and employment type spellings in schema-aligned records."""
    # Aggregate by raw spelling first, which leaves very few rows to clean and look up.
    spelling_counts_df = (
        personnel_df.unpivot(
            ["source_system", "row_no"],
            ["department", "employment_type"],
            "field",
            "raw",
        )
        .filter("raw IS NOT NULL")
        .groupBy("source_system", "field", "raw")
        .agg(count("*").alias("rows"), F.min("row_no").alias("row_no"))
    )
    is_department = col("field") == "department"
    mapped_value = when(is_department, col("department")).otherwise(
        standard_employment_type("raw")
    )
    normalized_value = when(is_department, squeezed("raw")).otherwise(
        employment_type_spelling("raw")
    )
    return (
        taxonomy.standardize(spelling_counts_df.withColumn("department", col("raw")))
        .filter(mapped_value.isNull())
        .groupBy("source_system", "field", normalized_value.alias("value"))
        .agg(F.sum("rows").alias("row_count"), F.min("row_no").alias("first_row_no"))
    )


def suggest_aliases(personnel_df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return each unmapped department spelling with its affected record count and the closest matching department."""
    unmapped_df = find_unmapped_values(personnel_df, taxonomy).filter(
        "field = 'department'"
    )
    spelling_counts_df = unmapped_df.groupBy(col("value").alias("spelling")).agg(
        F.sum("row_count").alias("row_count")
    )
    return taxonomy.suggest(materialize(spelling_counts_df), "spelling")


def audit_conversions(
    aligned_dfs: Mapping[str, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count missing, converted, unparseable and implausible dates and salaries per source and field.

    Fields are strings. If the file format already provides a typed value, it is read from `typed_<field>` instead.
    """

    def get_typed_column(source: str, field: str, parsed: Column) -> Column:
        return (
            col(f"typed_{field}")
            if f"typed_{field}" in aligned_dfs[source].columns
            else parsed
        )

    def build_metrics(
        source: str, field: str, converted_col: str, implausible: Column
    ) -> Column:
        return struct(
            lit(source).alias("source_system"),
            lit(field).alias("field"),
            expr("count(*) AS total"),
            expr(f"count(*) - count({field}) AS absent"),
            expr(f"count({converted_col}) AS converted"),
            expr(f"count({field}) - count({converted_col}) AS failed"),
            count_if(implausible).alias("implausible"),
        )

    def audit_source(source: str, date_field: str) -> DataFrame:
        date = get_typed_column(
            source, date_field, parse_timestamp(date_field, rules.further_date_formats)
        )
        df = aligned_dfs[source].withColumn("_date", date)
        metrics = [
            build_metrics(
                source, date_field, "_date", is_implausible("_date", rules.as_of)
            )
        ]
        if source == PAYROLL:
            amount = get_typed_column(
                source, "base_salary", parse_amount("base_salary")
            )
            df = df.withColumn("_salary", to_annual_usd(rules.rates_to_usd, amount))
            is_out_of_range = ~col("_salary").between(
                rules.salary_min, rules.salary_max
            )
            metrics.append(
                build_metrics(source, "base_salary", "_salary", is_out_of_range)
            )
        return df.agg(array(*metrics).alias("tallies")).select(inline("tallies"))

    return union_all(
        audit_source(source, field) for source, field in _DATE_FIELDS.items()
    )


def combine_audits(
    unmapped_df: DataFrame, conversion_df: DataFrame, dedup_df: DataFrame
) -> DataFrame:
    """Union a run's three audits into rows of `audit`, `source_system`, `field`, `item` and `row_count`."""
    key_cols = ["source_system", "field"]
    audit_dfs = (
        unmapped_df.select(lit("unmapped"), *key_cols, "value", "row_count"),
        conversion_df.unpivot(key_cols, None, "item", "row_count").select(
            lit("conversion"), "*"
        ),
        dedup_df.selectExpr(
            "'dedup'", "'all' AS source_system", "'all' AS field", "metric", "value"
        ),
    )
    return union_all(audit_dfs).toDF("audit", *key_cols, "item", "row_count")


def parse_source_dates(
    aligned_dfs: Mapping[str, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse the date of every row in the four sources and flag implausible values."""
    raw_date_dfs = (
        aligned_dfs[source].select(
            "source_system", "row_no", col(field).alias("parsed_at")
        )
        for source, field in _DATE_FIELDS.items()
    )
    parsed_df = union_all(raw_date_dfs).withColumn(
        "parsed_at", parse_timestamp("parsed_at", rules.further_date_formats)
    )
    return parsed_df.withColumn("implausible", is_implausible("parsed_at", rules.as_of))
