"""Jobs that backfill a full table through a streaming query, stopping and restarting it between batches.

An interrupted job resumes where it left off when rerun with the same `out_dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from staffweave.jobs.exports import Exports, resolve_output_folder
from staffweave.model import GT_HRIS
from staffweave.streaming.changes import ChangeCleaner, EmployeeUpdater
from staffweave.streaming.intake import FileIngestor
from staffweave.streaming.monitors import (
    DailyQualityMonitor,
    EmailCollisionMonitor,
    GhostEmployeeMonitor,
)
from staffweave.streaming.queries import backfill

_INBOX = "inbox"


def stream_file_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each delivered file exactly once and return its ingestion status."""
    exports = Exports(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "file-intake")
    ingestor = FileIngestor(folder, exports.rules)
    backfill(exports.tables["source_files"], "file_id", folder / _INBOX, ingestor.start)
    return ingestor.status()


def stream_clean_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the change feed, drop redeliveries and quarantine incomplete changes."""
    exports = Exports(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "clean-changes")
    cleaner = ChangeCleaner(folder, exports.taxonomy, exports.rules)
    backfill(
        exports.tables["hris_changes"], "change_id", folder / _INBOX, cleaner.start
    )
    return cleaner.read()


def stream_upsert_employees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a change stream into the stored employee table, handling late and duplicate events."""
    exports = Exports(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "upsert-stream")
    updater = EmployeeUpdater(folder, exports.taxonomy, exports.rules)
    updater.store.initialize(exports.roster(GT_HRIS))
    backfill(
        exports.tables["hris_changes"], "change_id", folder / _INBOX, updater.start
    )
    return updater.store.read()


def stream_ghost_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor payroll for ids without a valid personnel record, maintaining one alert per id."""
    exports = Exports(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "ghost-alerts")
    monitor = GhostEmployeeMonitor(folder, exports.employees(GT_HRIS), exports.rules)
    backfill(exports.tables["payroll_rows"], "row_no", folder / _INBOX, monitor.start)
    return monitor.alerts.read()


def stream_daily_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the change feed's daily data quality and flag the days that would fail the quality gate."""
    exports = Exports(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "daily-quality")
    monitor = DailyQualityMonitor(folder, exports.taxonomy, exports.rules)
    backfill(
        exports.tables["hris_changes"], "change_id", folder / _INBOX, monitor.start
    )
    return monitor.days.read()


def stream_email_collisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the change feed for email addresses shared by multiple employee ids."""
    exports = Exports(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "email-collisions")
    monitor = EmailCollisionMonitor(folder, exports.tables["hris_rows"])
    backfill(
        exports.tables["hris_changes"], "change_id", folder / _INBOX, monitor.start
    )
    return monitor.collisions.read()
