"""Jobs that run the integration pipeline end to end."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from staffweave.jobs.exports import Exports, run_on_both_exports, resolve_output_folder
from staffweave.model import COLUMN_TYPES, GOLDEN_COLUMNS
from staffweave.operators.checks import QualityGateError
from staffweave.plans.comparisons import diff_golden
from staffweave.plans.golden import extra_fields
from staffweave.plans.integration import (
    Inputs,
    MissingInputError,
    RunFolders,
    integrate,
    read_audits,
    stage_golden,
    stage_review_pairs,
    stage_survivors,
)
from staffweave.plans.rejects import find_incomplete_rows
from staffweave.plans.staging import StagedSources
from staffweave.rules import PERMISSIVE_MAX_FAILED_CHECKS, Rules
from staffweave.session import run_concurrently
from staffweave.sinks.golden import publish_golden
from staffweave.sinks.review import write_rejects
from staffweave.storage import scoped_intermediates
from staffweave.streaming.intake import FileIngestor
from staffweave.streaming.queries import backfill

logger = logging.getLogger(__name__)


@scoped_intermediates()
def integrate_source_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full integration on the source files and return the published golden table.

    If a source has no readable file or the quality gate fails, nothing is published and the result is empty.
    """
    exports = Exports(spark, data_dir)
    folders = RunFolders.under(resolve_output_folder(spark, out_dir, "integration"))
    try:
        inputs = Inputs.from_files(exports.tables["source_files"], exports.rules)
        published = integrate(inputs, exports.taxonomy, folders, exports.rules)
    except (MissingInputError, QualityGateError) as exc:
        logger.error("Nothing was published: %s", exc)
        return spark.createDataFrame(
            [], ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in GOLDEN_COLUMNS)
        )
    return published.select(*GOLDEN_COLUMNS)


def golden_employees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage one cleaned, deduplicated record per employee with pay, benefits and provenance. Skip the quality gate."""
    exports = Exports(spark, data_dir)
    root = resolve_output_folder(spark, out_dir, "golden")
    return _build_golden(exports.stored(root), RunFolders.under(root), exports.rules)


@scoped_intermediates()
def integration_run_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the integration on the source files and return audits of the data lost in cleaning and deduplication.

    The audits are written even if the quality gate fails. If a source has no readable file, the result is empty.
    """
    exports = Exports(spark, data_dir)
    folders = RunFolders.under(resolve_output_folder(spark, out_dir, "integration"))
    try:
        inputs = Inputs.from_files(exports.tables["source_files"], exports.rules)
        integrate(inputs, exports.taxonomy, folders, exports.rules)
    except MissingInputError as exc:
        logger.error("The run did not start: %s", exc)
        return spark.createDataFrame(
            [],
            "audit string, source_system string, field string, item string, row_count long",
        )
    except QualityGateError as exc:
        logger.error("Nothing was published: %s", exc)
    return read_audits(folders)


def golden_extra_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the source files, publish with a permissive quality gate and list the published non-standard fields."""
    exports = Exports(spark, data_dir)
    root = resolve_output_folder(spark, out_dir, "extra-fields")
    ingestor = FileIngestor(root / "intake", exports.rules)
    backfill(exports.tables["source_files"], "file_id", root / "inbox", ingestor.start)
    rules = replace(exports.rules, max_failed_checks=PERMISSIVE_MAX_FAILED_CHECKS)
    try:
        return extra_fields(
            integrate(
                ingestor.inputs(), exports.taxonomy, RunFolders.under(root), rules
            )
        )
    except MissingInputError as exc:
        logger.error("Nothing was published: %s", exc)
        return spark.createDataFrame(
            [], "employee_id string, source_system string, field string, value string"
        )


def golden_changes_between_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the golden table for both quarterly exports and list additions, removals and field-level changes."""

    def build_and_publish(
        staged: StagedSources, folders: RunFolders, rules: Rules
    ) -> DataFrame:
        return publish_golden(_build_golden(staged, folders, rules), folders.output)[0]

    return diff_golden(
        *run_on_both_exports(
            data_dir,
            resolve_output_folder(spark, out_dir, "two-runs"),
            build_and_publish,
        )
    )


def _build_golden(
    staged: StagedSources, folders: RunFolders, rules: Rules
) -> DataFrame:
    survivors, _ = run_concurrently(
        folders.processed.spark,
        lambda: stage_survivors(staged, folders, rules),
        lambda: write_rejects(find_incomplete_rows(staged.employees), folders.rejected),
    )
    return stage_golden(
        survivors, stage_review_pairs(survivors, folders, rules), folders
    )
