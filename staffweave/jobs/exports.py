"""Source loading and staging steps shared by most jobs."""

from collections.abc import Callable, Iterable
from functools import cached_property
from typing import Any

import yaml
from pyspark.sql import DataFrame, SparkSession

from staffweave.manifest import run_key
from staffweave.model import AC_HRIS, BENEFITS, GT_HRIS, PAYROLL, REVIEW_POINTERS
from staffweave.operators.taxonomy import Taxonomy
from staffweave.plans import golden, pay, staging
from staffweave.plans.changes import clean_changes
from staffweave.plans.comparisons import apply_later_export
from staffweave.plans.integration import Inputs, RunFolders, stage_sources
from staffweave.rules import Rules
from staffweave.session import run_concurrently
from staffweave.settings import parse_rules
from staffweave.sources.align import align_schema
from staffweave.sources.tables import LATER_EXPORT_PREFIX, SourceTables
from staffweave.storage import OutputFolder

RULES_FILE = "rules.yaml"
TABLE_BY_SOURCE = {
    GT_HRIS: "hris_rows",
    AC_HRIS: "acquired_records",
    PAYROLL: "payroll_rows",
    BENEFITS: "benefit_enrollments",
}


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> OutputFolder:
    return (
        OutputFolder(spark, out_dir)
        if out_dir
        else OutputFolder.scratch(spark, job_name)
    )


class Exports:
    """Lazy DataFrames for a folder's source tables at each cleaning stage. `prefix` selects which export to read."""

    def __init__(self, spark: SparkSession, data_dir: str, prefix: str = ""):
        self.tables = SourceTables(spark, data_dir)
        self._table_of = {
            source: prefix + table for source, table in TABLE_BY_SOURCE.items()
        }

    @cached_property
    def rule_settings(self) -> dict:
        """Settings parsed from the folder's `rules.yaml`, or an empty dict if the file is missing."""
        folder = OutputFolder(self.tables.spark, self.tables.data_dir)
        text = folder.read_text(RULES_FILE) if (folder / RULES_FILE).exists() else ""
        return yaml.safe_load(text) or {}

    @cached_property
    def rules(self) -> Rules:
        return parse_rules(self.rule_settings)

    @cached_property
    def taxonomy(self) -> Taxonomy:
        return Taxonomy(self.tables["department_aliases"])

    def aligned(self, source: str) -> DataFrame:
        return align_schema(self.tables[self._table_of[source]], source)

    def all_aligned(self) -> dict[str, DataFrame]:
        return {source: self.aligned(source) for source in TABLE_BY_SOURCE}

    def inputs(self) -> Inputs:
        return Inputs.from_tables(
            {source: self.tables[table] for source, table in self._table_of.items()}
        )

    def personnel(self) -> DataFrame:
        """Return the schema-aligned, uncleaned HRIS records of both companies."""
        return self.aligned(GT_HRIS).unionByName(
            self.aligned(AC_HRIS), allowMissingColumns=True
        )

    def cleaned(self, personnel: DataFrame) -> DataFrame:
        return staging.clean_personnel(personnel, self.taxonomy, self.rules)

    def employees(self, source: str | None = None) -> DataFrame:
        """Return the cleaned records of one HRIS source, or of both if `source` is omitted."""
        return self.cleaned(self.aligned(source) if source else self.personnel())

    def reviewed(self, source: str) -> DataFrame:
        """Filter an HRIS source's aligned records to those in `match_reviews`, so only those need cleaning."""
        reviewed_keys = self.tables["match_reviews"].selectExpr(
            f"{REVIEW_POINTERS[source]} AS row_no"
        )
        return self.aligned(source).join(
            reviewed_keys.distinct(), "row_no", "left_semi"
        )

    def payroll(self) -> DataFrame:
        return staging.clean_payroll(self.aligned(PAYROLL), self.rules)

    def benefits(self) -> DataFrame:
        return staging.clean_benefits(self.aligned(BENEFITS), self.rules)

    def changes(self) -> DataFrame:
        return clean_changes(self.tables["hris_changes"], self.taxonomy, self.rules)

    def staged(self) -> staging.StagedSources:
        return staging.StagedSources(self.employees(), self.payroll(), self.benefits())

    def stored(self, root: OutputFolder) -> staging.StagedSources:
        """Like `staged`, but persisted under `root` for jobs that read the cleaned sources several times."""
        return stage_sources(
            self.all_aligned(), self.taxonomy, RunFolders.under(root), self.rules
        )

    def run_key(self, tables: Iterable[str]) -> str:
        """Compute the run key for the given input tables."""
        return run_key(
            self.tables.spark,
            map(self.tables.path, (*tables, "department_aliases")),
            self.rules,
        )

    def roster(self, source: str | None = None) -> DataFrame:
        return golden.roster(self.employees(source))

    def workforce(self) -> DataFrame:
        return golden.workforce(self.employees(), rules=self.rules)

    def paid_workforce(self) -> DataFrame:
        return golden.workforce(self.employees(), self.payroll(), self.rules)

    def dated_pay(self) -> DataFrame:
        return pay.dated_pay(self.aligned(PAYROLL), self.rules)

    def current_pay(self) -> DataFrame:
        return pay.get_current_pay(self.dated_pay(), self.rules)


def run_on_both_exports(
    data_dir: str,
    root: OutputFolder,
    run_fn: Callable[[staging.StagedSources, RunFolders, Rules], Any],
) -> list[Any]:
    """Stage both exports and call `run_fn` concurrently on the first, with and without the later export applied."""
    first_export = Exports(root.spark, data_dir)
    later_export = Exports(root.spark, data_dir, LATER_EXPORT_PREFIX)
    first_staged, later_staged = run_concurrently(
        root.spark,
        lambda: first_export.stored(root / "first"),
        lambda: later_export.stored(root / "later"),
    )
    return run_concurrently(
        root.spark,
        lambda: run_fn(
            first_staged, RunFolders.under(root / "first"), first_export.rules
        ),
        lambda: run_fn(
            apply_later_export(first_staged, later_staged),
            RunFolders.under(root / "later"),
            first_export.rules,
        ),
    )
