"""Streaming data quality monitors for the input feeds.

Each monitor is a streaming aggregation whose updated rows are upserted into a table after every micro-batch. None
uses a watermark, because late rows must still be counted. State is a few numbers per key, regardless of row count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, when
from pyspark.sql.streaming import StreamingQuery

from staffweave.functions.ids import namespaced_id
from staffweave.functions.text import EMAIL_PATTERN, email_key, is_full_match
from staffweave.model import PARENT, PAYROLL
from staffweave.operators.checks import FAIL, PASS
from staffweave.operators.taxonomy import Taxonomy
from staffweave.plans.changes import clean_changes, is_leave
from staffweave.plans.golden import filter_usable
from staffweave.plans.staging import clean_payroll, with_annual_salary
from staffweave.rules import DEFAULT_RULES, Rules
from staffweave.sinks.versioned import UpsertTable
from staffweave.sources.align import align_schema
from staffweave.storage import OutputFolder
from staffweave.streaming.changes import deduplicate_changes
from staffweave.streaming.queries import AVAILABLE_NOW_TRIGGER, Trigger, start


class GhostEmployeeMonitor:
    """Maintains one alert per payroll id that has no match among the usable rows of the cleaned `employees`."""

    def __init__(
        self, folder: OutputFolder, employees: DataFrame, rules: Rules = DEFAULT_RULES
    ):
        self.alerts = UpsertTable(folder / "alerts", "payroll_employee_id")
        known_ids_df = (
            filter_usable(employees)
            .selectExpr("employee_id AS payroll_employee_id")
            .distinct()
        )
        self._known = folder.write_table("known_ids", known_ids_df)
        self._folder = folder
        self._rules = rules

    def start(
        self, payroll: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        cleaned_df = with_annual_salary(
            clean_payroll(align_schema(payroll, PAYROLL)), self._rules
        )
        # Aggregate before the join, so a pooled account with many payroll rows is joined as a single row.
        agg_df = cleaned_df.groupBy(
            col("employee_id").alias("payroll_employee_id")
        ).agg(
            count("*").alias("payroll_row_count"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            min_by("salary_usd_annual", "row_no").alias("salary_usd_annual"),
        )
        return start(agg_df, self._raise_alerts, self._folder, trigger)

    def _raise_alerts(self, agg_df: DataFrame, batch_id: int) -> None:
        payees_df = agg_df.filter("payroll_employee_id IS NOT NULL")
        self.alerts.merge(
            payees_df.join(self._known, "payroll_employee_id", "left_anti"), batch_id
        )


class DailyQualityMonitor:
    """Tracks, per day, how many changes fail each of five checks and whether the quality gate would fail."""

    def __init__(
        self, folder: OutputFolder, taxonomy: Taxonomy, rules: Rules = DEFAULT_RULES
    ):
        self.days = UpsertTable(folder / "daily_quality", "day")
        self._folder = folder
        self._taxonomy = taxonomy
        self._rules = rules

    def start(
        self, changes: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        checks = {
            "missing_id": col("employee_id").isNull(),
            "missing_department": col("department").isNull(),
            "missing_country": col("country").isNull(),
            "bad_email": ~is_full_match("email", EMAIL_PATTERN),
            "implausible_hire": col("implausible_hire_date"),
        }
        cleaned_df = clean_changes(
            deduplicate_changes(changes.filter(~is_leave())),
            self._taxonomy,
            self._rules,
        )
        agg_df = cleaned_df.groupBy(col("changed_at").cast("date").alias("day")).agg(
            count("*").alias("total"),
            *(count_if(is_invalid).alias(name) for name, is_invalid in checks.items())
        )
        failed_checks = sum((col(name) > 0).cast("int") for name in checks)
        gate_status = when(
            failed_checks > self._rules.max_failed_checks, FAIL
        ).otherwise(PASS)
        return start(
            agg_df.withColumn("gate", gate_status),
            self.days.merge,
            self._folder,
            trigger,
        )


class EmailCollisionMonitor:
    """Detects change feed emails used by multiple employee ids, across the feed and the raw personnel `export_df`."""

    def __init__(self, folder: OutputFolder, export_df: DataFrame):
        self.collisions = UpsertTable(folder / "collisions", "email_key")
        self._known_uses = folder.write_table(
            "known_uses", _uses(export_df).select(*_EMAIL_USAGE_KEY).distinct()
        )
        ids_per_email_df = self._known_uses.groupBy("email_key").agg(
            count("*").alias("known_ids"), F.min("employee_id").alias("first_known_id")
        )
        self._known_holders = folder.write_table("known_holders", ids_per_email_df)
        self._folder = folder

    def start(
        self, changes: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        usage_df = _uses(changes).select(*_EMAIL_USAGE_KEY, "changed_at")
        # Deduplication state is keyed by (email, id), so a shared mailbox never accumulates its ids under one key.
        new_pairs_df = (
            usage_df.select(*_EMAIL_USAGE_KEY)
            .dropDuplicates()
            .join(self._known_uses, list(_EMAIL_USAGE_KEY), "left_anti")
        )
        agg_df = (
            usage_df.unionByName(
                new_pairs_df.withColumn("is_new", lit(True)), allowMissingColumns=True
            )
            .groupBy("email_key")
            .agg(
                count("is_new").alias("new_ids"),
                F.min("employee_id").alias("first_changed_id"),
                F.min("changed_at").alias("first_changed_at"),
            )
        )
        return start(agg_df, self._record_collisions, self._folder, trigger)

    def _record_collisions(self, agg_df: DataFrame, batch_id: int) -> None:
        emails_df = agg_df.join(self._known_holders, "email_key", "left").selectExpr(
            "email_key",
            "new_ids + coalesce(known_ids, 0) AS employee_ids",
            "least(first_changed_id, first_known_id) AS first_employee_id",
            "first_changed_at",
        )
        self.collisions.merge(emails_df.filter("employee_ids > 1"), batch_id)


_EMAIL_USAGE_KEY = ("email_key", "employee_id")


def _uses(raw_df: DataFrame) -> DataFrame:
    keyed_df = raw_df.withColumns(
        {"email_key": email_key(), "employee_id": namespaced_id("employee_id", PARENT)}
    )
    return keyed_df.filter("email_key != '' AND employee_id IS NOT NULL")
