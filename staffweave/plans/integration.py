"""End-to-end integration run: stage, deduplicate, validate, and publish if the quality gate passes.

Each step persists its result for later steps to read and overwrites the output of any previous attempt, so an
interrupted run can safely be restarted on the same folders. With `RunFolders.resuming`, it skips the steps already
completed by an attempt with the same inputs and rules.

Each source is reduced once to one row per id and stored bucketed by id. Survivors, rejects, ghost payroll and audits
all join those tables without shuffling them. Payroll, the largest source, is never shuffled again. Personnel records
and enrollments are reshuffled only for the reject files, which list them. Survivors use the same bucketing, and only
the few that share an email address are shuffled to build the golden table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, struct
from pyspark.sql.types import StructType

from staffweave.functions.columns import named
from staffweave.functions.ids import id_key
from staffweave.manifest import NO_MANIFEST, Manifest
from staffweave.model import (
    AC_HRIS,
    BENEFITS,
    GOLDEN_COLUMNS,
    GT_HRIS,
    PAYROLL,
    SOURCES,
)
from staffweave.operators.checks import enforce_gate
from staffweave.operators.taxonomy import Taxonomy
from staffweave.plans.accounting import reconcile_row_counts
from staffweave.plans.audits import (
    audit_conversions,
    combine_audits,
    find_unmapped_values,
)
from staffweave.plans.golden import (
    address_sharers,
    select_email_survivors,
    select_id_survivors,
    leading_records,
    tag_fuzzy_matches,
)
from staffweave.plans.matching import find_same_month_matches
from staffweave.plans.quality import golden_checks
from staffweave.plans.rejects import ghost_report, build_rejected_rows
from staffweave.plans.reports import write_chart_data
from staffweave.plans.staging import (
    IdBuckets,
    StagedSources,
    clean_benefits,
    clean_payroll,
    clean_personnel,
    payroll_dead_letters,
)
from staffweave.rules import DEFAULT_RULES, Rules
from staffweave.session import run_concurrently
from staffweave.sinks.golden import GoldenTable, publish_golden
from staffweave.sinks.quality import QUALITY_REPORT, write_quality_report
from staffweave.sinks.review import (
    DEAD_LETTERS,
    GHOST_PAYROLL_TABLE,
    REJECTS,
    REVIEW_PAIRS,
    write_rejects,
)
from staffweave.sources.align import align_schema
from staffweave.sources.deliveries import IngestedFiles, warn_on_count_mismatch
from staffweave.storage import SUPERSEDED_DIR, OutputFolder, scoped_intermediates

logger = logging.getLogger(__name__)

LEADING_RECORDS = "leading_records"
FIRST_PAY = "first_pay"
FIRST_ENROLLMENTS = "first_enrollments"
ONE_PER_ID = "one_per_id"
SHARED_EMAIL_RECORDS = "address_sharers"
EMPLOYEES = "employees"
AUDITS = "audits"
CHARTS = "charts"


class MissingInputError(FileNotFoundError):
    """Raised when a source is missing or has no readable files."""


@dataclass(frozen=True)
class Inputs:
    """The four schema-aligned sources, each with a `row_no` ordering column, and the dead letters from ingestion.

    `readings` holds the same records with their raw dates and amounts, for the conversion audit.
    """

    aligned: Mapping[str, DataFrame]
    readings: Mapping[str, DataFrame]
    dead_letters: DataFrame

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> Inputs:
        aligned = {source: align_schema(tables[source], source) for source in SOURCES}
        return cls(aligned, aligned, payroll_dead_letters(aligned[PAYROLL]))

    @classmethod
    def from_files(cls, files: DataFrame, rules: Rules = DEFAULT_RULES) -> Inputs:
        return cls.from_deliveries(IngestedFiles.parse(files).stored(), rules)

    @classmethod
    def from_deliveries(
        cls, ingested: IngestedFiles, rules: Rules = DEFAULT_RULES
    ) -> Inputs:
        """Build inputs from stored `IngestedFiles`. Raise `MissingInputError` if any source has no readable file."""
        source_stats, records, raw_records, _ = run_concurrently(
            ingested.entries.sparkSession,
            ingested.preflight().collect,
            lambda: {source: ingested.records(source, rules) for source in SOURCES},
            lambda: {source: ingested.readings(source, rules) for source in SOURCES},
            lambda: warn_on_count_mismatch(ingested.record_counts()),
        )
        for stats in source_stats:
            logger.info(
                "%s: %d records in %d files",
                stats.source_system,
                stats.records,
                stats.files,
            )
        require_all_sources(
            stats.source_system for stats in source_stats if stats.ready
        )
        return cls.from_records(records, raw_records, ingested.dead_letters())

    @classmethod
    def from_records(
        cls,
        records: Mapping[str, DataFrame],
        raw_records: Mapping[str, DataFrame],
        dead_letters: DataFrame,
    ) -> Inputs:
        """Build inputs from ingested records, ordered by file and position within the file."""
        order_cols = ("file_id", "record_no")
        aligned = {
            source: df.withColumn("row_no", struct(*order_cols)).drop(*order_cols)
            for source, df in records.items()
        }
        return cls(aligned, raw_records, dead_letters)


def require_all_sources(readable_sources: Iterable[str]) -> None:
    if missing := sorted(set(SOURCES) - set(readable_sources)):
        raise MissingInputError(f"No readable file from {', '.join(missing)}")


@dataclass(frozen=True)
class RunFolders:
    """Folders for a run's staged, rejected and published data, with an optional `golden_view` to publish."""

    processed: OutputFolder
    rejected: OutputFolder
    output: OutputFolder
    golden_view: str | None = None
    manifest: Manifest = NO_MANIFEST

    @classmethod
    def under(cls, root: OutputFolder) -> RunFolders:
        return cls(root / "processed", root / "rejected", root / "output")

    def resuming(self, key: str) -> RunFolders:
        """Return a copy whose manifest skips the steps already completed by a run with this `run_key`."""
        return replace(self, manifest=Manifest.open(self.processed, key))

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write a table to the `processed` folder as a resumable step."""
        return self.manifest.table(self.processed, name, build)

    def superseded(self) -> list[str]:
        """Return the paths of all outputs superseded by later runs, for the retention job."""
        parent_dirs = (
            self.processed,
            self.rejected,
            self.output,
            self.output / AUDITS,
            self.output / CHARTS,
        )
        paths = [
            (folder / SUPERSEDED_DIR / name).path
            for folder in parent_dirs
            for name in (folder / SUPERSEDED_DIR).children()
        ]
        return paths + GoldenTable(self.output).superseded()


class Survivors(NamedTuple):
    """The stored output of `select_id_survivors`, bucketed by `_id`, and its `address_sharers` subset."""

    by_id: DataFrame
    sharers: DataFrame


@dataclass(frozen=True)
class PreparedRun:
    """The stored results of a run before the quality gate."""

    staged: StagedSources
    employees: DataFrame
    review_pairs: DataFrame


def integrate(
    inputs: Inputs,
    taxonomy: Taxonomy,
    folders: RunFolders,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run `prepare`, then `publish`."""
    return publish(prepare(inputs, taxonomy, folders, rules), folders, rules)


def prepare(
    inputs: Inputs,
    taxonomy: Taxonomy,
    folders: RunFolders,
    rules: Rules = DEFAULT_RULES,
) -> PreparedRun:
    """Write the outputs that precede the quality gate: dead letters, staged tables, rejects, ghost payroll and audits."""
    spark = folders.processed.spark
    manifest = folders.manifest
    audit_folder = folders.output / AUDITS

    def stage_and_deduplicate() -> PreparedRun:
        logger.info("Staging the sources")
        sources = stage_sources(inputs.aligned, taxonomy, folders, rules)
        logger.info("Deduplicating")
        staged = with_id_buckets(sources, folders, rules)
        output = folders.output
        prepared, _ = run_concurrently(
            spark,
            lambda: merge_records(staged),
            lambda: manifest.once(
                output / GHOST_PAYROLL_TABLE,
                lambda: output.write_csv(
                    GHOST_PAYROLL_TABLE, ghost_report(staged, rules)
                ),
            ),
        )
        return prepared

    def merge_records(staged: StagedSources) -> PreparedRun:
        survivors = stage_survivors(staged, folders, rules)

        def write_rejected_rows() -> None:
            write_rejects(
                build_rejected_rows(staged, survivors.sharers.drop("_id"), rules),
                folders.rejected,
                "gzip",
            )

        prepared, _ = run_concurrently(
            spark,
            lambda: match_names(staged, survivors),
            lambda: manifest.once(folders.rejected / REJECTS, write_rejected_rows),
        )
        return prepared

    def match_names(staged: StagedSources, survivors: Survivors) -> PreparedRun:
        pairs = stage_review_pairs(survivors, folders, rules)
        employees, _ = run_concurrently(
            spark,
            lambda: stage_golden(survivors, pairs, folders),
            lambda: manifest.table(
                audit_folder,
                "dedup",
                lambda: reconcile_row_counts(staged, rules, pairs),
            ),
        )
        return PreparedRun(staged, employees, pairs)

    def audit_cleaning() -> None:
        folders.rejected.write_csv(DEAD_LETTERS, inputs.dead_letters)
        personnel = inputs.aligned[GT_HRIS].unionByName(
            inputs.aligned[AC_HRIS], allowMissingColumns=True
        )
        manifest.table(
            audit_folder, "unmapped", lambda: find_unmapped_values(personnel, taxonomy)
        )
        manifest.table(
            audit_folder,
            "conversion",
            lambda: audit_conversions(inputs.readings, rules),
        )

    prepared, _ = run_concurrently(spark, stage_and_deduplicate, audit_cleaning)
    return prepared


def read_audits(folders: RunFolders) -> DataFrame:
    """Return the combined audits of data lost to cleaning and deduplication in the last run."""
    return combine_audits(
        *map((folders.output / AUDITS).read_table, ("unmapped", "conversion", "dedup"))
    )


@scoped_intermediates()
def publish(
    prepared: PreparedRun, folders: RunFolders, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate the prepared employees, publish them and return the published table.

    If too many checks fail, `QualityGateError` is raised and any previously published table is left unchanged. The
    quality report is always written, since it explains a gate failure. A resumed run never skips the gate.
    """
    employees = prepared.employees
    output = folders.output
    logger.info("Checking quality")
    report = folders.stage(QUALITY_REPORT, golden_checks(employees, rules).report)
    _, failed_checks = run_concurrently(
        output.spark,
        lambda: write_quality_report(report, output),
        lambda: enforce_gate(report, rules.max_failed_checks),
    )
    if failed_checks:
        logger.warning(
            "The gate opens although these checks failed: %s", ", ".join(failed_checks)
        )

    def write_charts() -> None:
        try:
            write_chart_data(
                employees, prepared.staged.benefits, report, output / CHARTS, rules
            )
        except Exception:
            logger.warning(
                "The chart data could not be written; the publication stands",
                exc_info=True,
            )

    logger.info("Publishing")
    (published, _), *_ = run_concurrently(
        output.spark,
        lambda: publish_golden(employees, output, folders.golden_view),
        lambda: output.write_csv(REVIEW_PAIRS, prepared.review_pairs),
        write_charts,
    )
    return published


def stage_sources(
    aligned: Mapping[str, DataFrame],
    taxonomy: Taxonomy,
    folders: RunFolders,
    rules: Rules = DEFAULT_RULES,
) -> StagedSources:
    """Clean the four sources and write each as a Parquet table named after it."""
    return StagedSources(
        *run_concurrently(
            folders.processed.spark,
            lambda: stage_personnel(
                aligned, taxonomy, folders.processed, rules, folders.manifest
            ),
            lambda: folders.stage(
                PAYROLL, lambda: clean_payroll(aligned[PAYROLL], rules)
            ),
            lambda: folders.stage(
                BENEFITS, lambda: clean_benefits(aligned[BENEFITS], rules)
            ),
        )
    )


def with_id_buckets(
    staged: StagedSources, folders: RunFolders, rules: Rules = DEFAULT_RULES
) -> StagedSources:
    """Store each source as a bucketed table with one row per id. Worthwhile when two or more outputs read it."""

    def write_bucketed(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return folders.manifest.bucketed_table(folders.processed, name, build, "_id")

    tables = run_concurrently(
        folders.processed.spark,
        lambda: write_bucketed(
            LEADING_RECORDS, lambda: leading_records(staged.employees, rules)
        ),
        lambda: write_bucketed(FIRST_PAY, staged.first_pay),
        lambda: write_bucketed(FIRST_ENROLLMENTS, staged.first_enrollments),
    )
    return replace(staged, buckets=IdBuckets(*tables))


def stage_personnel(
    aligned: Mapping[str, DataFrame],
    taxonomy: Taxonomy,
    processed: OutputFolder,
    rules: Rules = DEFAULT_RULES,
    manifest: Manifest = NO_MANIFEST,
) -> DataFrame:
    """Write each company's cleaned records, log implausible hire date counts, and return the union of both tables."""

    def clean_and_write(source: str) -> dict:
        observation = Observation()
        cleaned = clean_personnel(aligned[source], taxonomy, rules)
        processed.write_table(
            source,
            cleaned.observe(
                observation, count_if("implausible_hire_date").alias("dates")
            ),
        )
        return {
            "schema": cleaned.schema.jsonValue(),
            "implausible": observation.get["dates"],
        }

    def stage_source(source: str) -> DataFrame:
        metadata = manifest.once(processed / source, lambda: clean_and_write(source))
        level = logging.WARNING if metadata["implausible"] else logging.INFO
        logger.log(
            level,
            "%s has %d hire dates before 1970 or in the future",
            source,
            metadata["implausible"],
        )
        return processed.read_table(source, StructType.fromJson(metadata["schema"]))

    parent, acquired = run_concurrently(
        processed.spark, lambda: stage_source(GT_HRIS), lambda: stage_source(AC_HRIS)
    )
    return parent.unionByName(acquired, allowMissingColumns=True)


def stage_survivors(
    staged: StagedSources, folders: RunFolders, rules: Rules = DEFAULT_RULES
) -> Survivors:
    """Write the surviving record for each id, plus a separate table of the candidates for email deduplication."""
    id_survivors = folders.manifest.bucketed_table(
        folders.processed,
        ONE_PER_ID,
        lambda: select_id_survivors(staged, rules).withColumn("_id", id_key()),
        "_id",
    )
    return Survivors(
        id_survivors,
        folders.stage(SHARED_EMAIL_RECORDS, lambda: address_sharers(id_survivors)),
    )


def stage_review_pairs(
    survivors: Survivors, folders: RunFolders, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the fuzzy name matches among the golden employees, reading only the required personnel columns."""
    columns = (
        "_id",
        "employee_id",
        "first_name",
        "last_name",
        "hire_date",
        "email",
        "source_systems",
        "dedup_method",
    )
    projected = [df.select(*columns) for df in survivors]
    return folders.stage(
        REVIEW_PAIRS,
        lambda: find_same_month_matches(select_email_survivors(*projected), rules),
    )


def stage_golden(
    survivors: Survivors, pairs: DataFrame, folders: RunFolders
) -> DataFrame:
    """Build and write the golden employee table from the survivors and review pairs."""

    def build_golden() -> DataFrame:
        # Tag first, while the records are still bucketed by id. An email match overwrites the tag.
        golden = select_email_survivors(
            *(
                tag_fuzzy_matches(df.drop("row_no", "benefit_row_no"), pairs)
                for df in survivors
            )
        )
        extra_cols = [
            named(name)
            for name in golden.columns
            if name not in (*GOLDEN_COLUMNS, "_id")
        ]
        return golden.select(*GOLDEN_COLUMNS, *extra_cols)

    return folders.stage(EMPLOYEES, build_golden)
