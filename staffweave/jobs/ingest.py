"""Jobs that ingest the raw files in the `source_files` table."""

from pyspark.sql import DataFrame, SparkSession

from staffweave.jobs.exports import Exports, resolve_output_folder
from staffweave.model import AC_HRIS, BENEFITS, EXTRA_FIELDS, GT_HRIS, PAYROLL, SOURCES
from staffweave.sinks.review import DEAD_LETTERS
from staffweave.sources.deliveries import (
    IngestedFiles,
    find_duplicate_files,
    warn_on_count_mismatch,
)
from staffweave.sources.tables import SourceTables
from staffweave.storage import materialize


def ingest_hris_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the parent company's CSV exports as strings in the standard schema; dead-letter unreadable files."""
    return _ingest(spark, data_dir, GT_HRIS, out_dir)


def ingest_acquired_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the acquired company's JSON dumps; dead-letter malformed files and non-object elements."""
    return _ingest(spark, data_dir, AC_HRIS, out_dir)


def ingest_payroll_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read each payroll workbook's first sheet and cast its columns; dead-letter bad files and rows without an ID."""
    return _ingest(spark, data_dir, PAYROLL, out_dir)


def ingest_benefits_xml(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the XML enrollments and cast premiums to numbers; dead-letter malformed files."""
    return _ingest(spark, data_dir, BENEFITS, out_dir)


def ingest_dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dead-lettered files and records of all sources to one CSV output, with failure reasons."""
    dead_letters = materialize(_parse_deliveries(spark, data_dir).dead_letters())
    resolve_output_folder(spark, out_dir, "dead-letters").write_csv(
        DEAD_LETTERS, dead_letters
    )
    return dead_letters


def reconcile_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the actual and declared record counts of each JSON dump and warn on mismatches."""
    counts = materialize(_parse_deliveries(spark, data_dir, AC_HRIS).record_counts())
    warn_on_count_mismatch(counts)
    return counts


def source_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's availability, file count and record count before a run."""
    return _parse_deliveries(spark, data_dir).preflight()


def source_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the populated fields in the source files to detect schema drift (added or missing fields)."""
    return _parse_deliveries(spark, data_dir).field_usage()


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate source files, since every other job double-counts their records."""
    return find_duplicate_files(SourceTables(spark, data_dir)["source_files"])


def _parse_deliveries(
    spark: SparkSession, data_dir: str, *sources: str
) -> IngestedFiles:
    return IngestedFiles.parse(
        SourceTables(spark, data_dir)["source_files"], sources or SOURCES
    )


def _ingest(
    spark: SparkSession, data_dir: str, source: str, out_dir: str | None
) -> DataFrame:
    ingested_files = _parse_deliveries(spark, data_dir, source).stored()
    (resolve_output_folder(spark, out_dir, "ingest") / source).write_csv(
        DEAD_LETTERS, ingested_files.dead_letters()
    )
    return ingested_files.records(source, Exports(spark, data_dir).rules).drop(
        EXTRA_FIELDS
    )
