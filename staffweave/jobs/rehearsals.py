"""Dry runs that exercise exit status, restart and publishing on the real tables, writing to scratch folders."""

import uuid
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from staffweave import runner
from staffweave.jobs.exports import TABLE_BY_SOURCE, Exports, run_on_both_exports
from staffweave.model import AC_HRIS, BENEFITS, GT_HRIS, PAYROLL
from staffweave.operators.checks import failed_checks
from staffweave.operators.rows import union_all
from staffweave.plans.integration import (
    EMPLOYEES,
    RunFolders,
    integrate,
    prepare,
    stage_golden,
    stage_review_pairs,
    stage_survivors,
)
from staffweave.plans.staging import StagedSources
from staffweave.rules import PERMISSIVE_MAX_FAILED_CHECKS, Rules
from staffweave.session import run_concurrently
from staffweave.settings import ZONES
from staffweave.sinks.golden import FLAT, PARTITIONED, GoldenTable, read_golden
from staffweave.sinks.quality import QUALITY_REPORT
from staffweave.sinks.review import (
    DEAD_LETTERS,
    GHOST_PAYROLL_TABLE,
    REJECTS,
    REVIEW_PAIRS,
)
from staffweave.storage import OutputFolder, materialize


def integration_exit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcomes of three dry runs: configured quality gate, permissive gate and missing payroll input."""
    exports = Exports(spark, data_dir)
    root = OutputFolder.scratch(spark, "rehearsal")
    input_paths = {
        source: exports.tables.path(table) for source, table in TABLE_BY_SOURCE.items()
    }

    def run_scenario(
        name: str, max_failed_checks: int, **input_overrides: str
    ) -> DataFrame:
        folders = RunFolders.under(root / name)
        settings = {
            "as_of": exports.rules.as_of,
            "exchange_rates_to_usd": exports.rules.rates_to_usd,
            "dedup": {},
            **exports.rule_settings,
            "quality_gate": {"max_failed_checks": max_failed_checks},
            "inputs": {"format": "parquet", **input_paths, **input_overrides},
            "departments": exports.tables.path("department_aliases"),
            "paths": {zone: getattr(folders, zone).path for zone in ZONES},
        }
        return _summarize_run(name, runner.run(spark, settings), folders)

    configured_threshold = exports.rules.max_failed_checks
    summaries = run_concurrently(
        spark,
        lambda: run_scenario("strict", configured_threshold),
        lambda: run_scenario("lenient", PERMISSIVE_MAX_FAILED_CHECKS),
        lambda: run_scenario(
            "no_payroll", configured_threshold, payroll=(root / "never_delivered").path
        ),
    )
    return union_all(summaries)


def integration_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: stop before publishing, resume in the same folders and return row counts per output."""
    exports = Exports(spark, data_dir)
    folders = RunFolders.under(OutputFolder.scratch(spark, "rehearsal"))
    rules = replace(exports.rules, max_failed_checks=PERMISSIVE_MAX_FAILED_CHECKS)
    run_key = exports.run_key(TABLE_BY_SOURCE.values())
    for attempt in (prepare, integrate):
        attempt(exports.inputs(), exports.taxonomy, folders.resuming(run_key), rules)
    return _row_counts(
        staged_employees=_read_output_rows(folders.processed, GT_HRIS).union(
            _read_output_rows(folders.processed, AC_HRIS)
        ),
        staged_payroll=_read_output_rows(folders.processed, PAYROLL),
        staged_benefits=_read_output_rows(folders.processed, BENEFITS),
        dead_letters=_read_output_rows(folders.rejected, DEAD_LETTERS, csv=True),
        rejects=_read_output_rows(folders.rejected, REJECTS, csv=True),
        ghosts=_read_output_rows(folders.output, GHOST_PAYROLL_TABLE, csv=True),
        review=_read_output_rows(folders.output, REVIEW_PAIRS, csv=True),
        quality=_read_output_rows(folders.output, QUALITY_REPORT, csv=True),
        golden=_read_published_rows(folders.output, PARTITIONED),
        golden_flat=_read_published_rows(folders.output, FLAT),
    )


def serve_golden_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate publishing two runs, the second failing once, and summarize the views after each attempt."""

    def build_golden(
        staged: StagedSources, folders: RunFolders, rules: Rules
    ) -> DataFrame:
        survivors = stage_survivors(staged, folders, rules)
        return stage_golden(
            survivors, stage_review_pairs(survivors, folders, rules), folders
        )

    root = OutputFolder.scratch(spark, "rehearsal")
    view = f"rehearsal_{uuid.uuid4().hex}"
    first_golden, later_golden = run_on_both_exports(data_dir, root, build_golden)
    table = GoldenTable(root / "output", view)
    attempts = (
        (table, first_golden),
        (_PartiallyFailingPublisher(root / "output", view), later_golden),
        (table, later_golden),
    )
    snapshots = []
    try:
        for attempt, (publisher, employees) in enumerate(attempts, 1):
            with suppress(_InjectedFailure):
                publisher.publish(employees)
            snapshots.append(
                materialize(
                    _snapshot_reader_view(
                        spark, attempt, partitioned=view, flat=table.views[FLAT]
                    )
                )
            )
    finally:
        for name in (*table.views.values(), table.pointer_view):
            spark.sql(f"DROP VIEW IF EXISTS {name}")
    return union_all(snapshots)


class _InjectedFailure(OSError):
    """Raised to simulate a write failure during a dry run."""


class _PartiallyFailingPublisher(GoldenTable):
    """A publisher that writes the partitioned layout successfully but fails on the flat layout."""

    def write_layout(self, df: DataFrame, version: OutputFolder, layout: str) -> None:
        if layout == FLAT:
            raise _InjectedFailure
        super().write_layout(df, version, layout)


def _snapshot_reader_view(spark: SparkSession, attempt: int, **views: str) -> DataFrame:
    """Aggregate headcount and salary for each layout, reading by view name as a downstream consumer would."""
    employees = union_all(
        spark.table(view).withColumns({"attempt": lit(attempt), "layout": lit(layout)})
        for layout, view in views.items()
    )
    return employees.groupBy("attempt", "layout", "company_origin", "department").agg(
        count("*").alias("employees"),
        count("salary_usd_annual").alias("with_salary"),
        F.sum("salary_usd_annual").alias("salary_usd_total"),
    )


def _summarize_run(
    name: str, exit_code: runner.ExitCode, folders: RunFolders
) -> DataFrame:
    has_report = (folders.processed / QUALITY_REPORT).exists()
    failed_count = (
        len(failed_checks(folders.processed.read_table(QUALITY_REPORT)))
        if has_report
        else None
    )
    outputs = {
        "staged_rows": _read_output_rows(folders.processed, EMPLOYEES),
        "ghost_rows": _read_output_rows(folders.output, GHOST_PAYROLL_TABLE, csv=True),
        "published_rows": _read_published_rows(folders.output, PARTITIONED),
    }
    return _row_counts(**outputs).agg(
        lit(name).alias("run"),
        lit(exit_code.value).alias("exit_code"),
        lit(failed_count).cast("int").alias("failed_checks"),
        *(
            F.sum(when(col("output") == output, col("row_count"))).alias(output)
            for output in outputs
        ),
    )


def _read_output_rows(folder: OutputFolder, name: str, csv: bool = False) -> DataFrame:
    """Read an output as a zero-column DataFrame for counting. The result is empty if the output does not exist."""
    if not (folder / name).exists():
        return folder.spark.range(0).select()
    return (folder.read_csv if csv else folder.read_table)(
        name, "any_column string"
    ).select()


def _read_published_rows(output: OutputFolder, layout: str) -> DataFrame:
    return (
        output.spark.range(0)
        if GoldenTable(output).is_empty()
        else read_golden(output, layout)
    ).select()


def _row_counts(**outputs: DataFrame) -> DataFrame:
    counts = (
        df.selectExpr(f"'{name}' AS output", "count(*) AS row_count")
        for name, df in outputs.items()
    )
    return union_all(counts)
