"""Reconciliation and lineage reports for deduplication."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    lit,
    lower,
    struct,
    when,
)

from staffweave.functions.ids import company_of_source, id_sort_keys, namespaced_id
from staffweave.functions.text import email_key, empty_to_null
from staffweave.model import ACQUIRED, PARENT, PAY_FIELDS, PAYROLL, PERSON_FIELDS
from staffweave.operators.dedup import find_conflicts, dedup_by_id, id_dedup_method
from staffweave.operators.pick import first_per_key
from staffweave.operators.rows import union_all, drop_null_rows
from staffweave.operators.skew import salted_lookup
from staffweave.plans.golden import first_usable_records, count_records_by_id, is_usable
from staffweave.plans.match_counts import count_same_month_matches
from staffweave.plans.rejects import missing_field_reason
from staffweave.plans.staging import StagedSources
from staffweave.rules import DEFAULT_RULES, Rules
from staffweave.storage import materialize


def summarize_payroll_by_id(payroll_df: DataFrame) -> DataFrame:
    """Return the first cleaned payroll row per ID, regardless of date, with the row count for that ID."""
    columns = ("employee_id", "row_no", *PAY_FIELDS)
    selected_df = payroll_df.select(*columns, "source_system", "source_systems")
    return dedup_by_id(selected_df, systems=[PAYROLL]).select(
        *columns, "row_count", "dedup_method"
    )


def reconcile_row_counts(
    staged: StagedSources, rules: Rules = DEFAULT_RULES, pairs: DataFrame | None = None
) -> DataFrame:
    """Return ten counts, as `metric` and `value`, that reconcile the source rows with the golden table.

    Unified rows are computed as records times enrollments per ID, without joining them. If the review `pairs` are
    not provided, they are counted without being generated.
    """
    id_counts_df = count_records_by_id(staged).join(
        staged.first_pay().selectExpr("_id", "true AS is_paid"), "_id", "full"
    )
    id_metrics_df = id_counts_df.unionByName(
        staged.payroll.selectExpr("count(*) AS pay_rows"), allowMissingColumns=True
    ).selectExpr(
        "sum((_no_department + _no_country + _usable) * greatest(_enrollments, 1)) AS unified_rows",
        "sum(_no_department * greatest(_enrollments, 1)) AS missing_department",
        "sum(_no_country * greatest(_enrollments, 1)) AS missing_country",
        "sum(_usable * greatest(_enrollments, 1)) - count_if(_usable > 0) AS removed_by_id",
        "sum(pay_rows) - count(is_paid) AS payroll_removed",
        "count_if(is_paid AND coalesce(_usable, 0) = 0) AS ghosts",
    )

    buckets = staged.buckets
    deduped_df = (
        buckets.records.filter(is_usable())
        if buckets
        else first_usable_records(staged.employees, rules)
    )
    emails_df = deduped_df.select(
        email_key().alias("key"), "employee_id", "first_name", "last_name", "hire_date"
    )
    if pairs is None:
        golden_df = materialize(
            first_per_key(emails_df, "key", id_sort_keys(), holders=count("*"))
        )
        review_pair_count = count_same_month_matches(golden_df, rules)
    else:
        golden_df = emails_df.groupBy("key").agg(count("*").alias("holders"))
        review_pair_count = pairs.count()
    email_metrics_df = golden_df.selectExpr(
        "sum(holders - 1) AS removed_by_email",
        "count(*) AS golden_rows",
        "count_if(holders > 1 AND key IS NOT NULL) AS duplicate_email_keys",
        f"{review_pair_count}L AS review_pairs",
    )
    return union_all(
        df.unpivot([], df.columns, "metric", "value")
        for df in (id_metrics_df, email_metrics_df)
    ).fillna(0)


def build_lineage(employees_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each cleaned personnel record's outcome (`fate`) and the golden record it maps to."""
    id_cols = ("source_system", "row_no", "employee_id")
    employees_df = materialize(
        employees_df.select(*id_cols, "department", "country", email_key().alias("key"))
    )
    record_id = struct(*id_cols)
    id_deduped_df = materialize(
        first_usable_records(employees_df, rules).select(
            "employee_id", "key", record_id.alias("kept")
        )
    )
    email_deduped_df = first_per_key(id_deduped_df, "key", id_sort_keys()).selectExpr(
        "key", "kept AS golden"
    )
    joined_df = salted_lookup(
        employees_df,
        salted_lookup(id_deduped_df, email_deduped_df, "key"),
        "employee_id",
    )
    outcome = missing_field_reason("missing_department", "missing_country")
    outcome = outcome.when(record_id != col("kept"), "merged_by_id").when(
        record_id != col("golden"), "merged_by_email"
    )
    lineage_df = joined_df.withColumns(
        {"fate": outcome.otherwise("kept"), "golden": when(is_usable(), col("golden"))}
    )
    return lineage_df.selectExpr(
        *id_cols, "fate", *(f"golden.{name} AS golden_{name}" for name in id_cols)
    )


def find_field_conflicts(employees_df: DataFrame) -> DataFrame:
    """Find field conflicts between cleaned records with the same ID, showing what keeping the first one discards."""
    fields = [name for name in PERSON_FIELDS if name != "hire_date"]
    normalized_df = materialize(
        employees_df.withColumn("email", email_key()).select(
            "employee_id", "row_no", *fields
        )
    )
    return find_conflicts(normalized_df, "employee_id", fields)


def build_id_registry(
    source_dfs: Mapping[str, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every ID across all sources with its highest-priority row. Inputs need `row_no` and a raw `employee_id`.

    Unlike `dedup_by_id`, this keeps only one row number per ID and source, so Spark can aggregate without sorting.
    """
    priority = (*rules.source_priority, *source_dfs)
    sources = sorted(source_dfs, key=priority.index)
    source_ids_df = union_all(
        df.select("employee_id", lit(source).alias("source_system"), "row_no")
        for source, df in source_dfs.items()
    ).withColumn("employee_id", namespaced_id("employee_id", company_of_source()))

    def get_first_row(source: str) -> Column:
        row_no = F.min(when(col("source_system") == source, col("row_no")))
        return struct(lit(source).alias("source_system"), row_no.alias("row_no"))

    first_rows = F.filter(
        array(*map(get_first_row, sources)), lambda row: row["row_no"].isNotNull()
    )
    grouped_by_id = drop_null_rows(source_ids_df, "employee_id").groupBy("employee_id")
    registry_df = grouped_by_id.agg(
        first_rows.alias("found"), count("*").alias("row_count")
    ).selectExpr(
        "employee_id",
        "found[0].source_system AS source_system",
        "found[0].row_no AS row_no",
        "array_join(found.source_system, ',') AS source_systems",
        "row_count",
    )
    return registry_df.withColumn("dedup_method", id_dedup_method(col("row_count")))


def find_shared_emails(roster_df: DataFrame) -> DataFrame:
    """Find email keys used in both companies, with per-company counts and first IDs, and a distinct name count."""
    emails_df = roster_df.withColumn("email_key", email_key()).filter("email_key != ''")
    parent_id = when(col("company_origin") == PARENT, col("employee_id"))
    acquired_id = when(col("company_origin") == ACQUIRED, col("employee_id"))
    email_stats_df = emails_df.groupBy("email_key").agg(
        count(parent_id).alias("gt_employees"),
        count(acquired_id).alias("ac_employees"),
        F.min(parent_id).alias("first_gt_id"),
        F.min(acquired_id).alias("first_ac_id"),
        count_distinct(empty_to_null(lower("name"))).alias("distinct_names"),
    )
    return email_stats_df.filter("gt_employees > 0 AND ac_employees > 0")
