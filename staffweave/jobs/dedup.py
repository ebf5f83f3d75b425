"""Jobs that join and deduplicate the sources and audit the removed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from staffweave.jobs.exports import Exports, resolve_output_folder
from staffweave.model import GOLDEN_COLUMNS, PERSON_FIELDS
from staffweave.operators.dedup import merge_by_email
from staffweave.plans import accounting, golden, rejects
from staffweave.plans.integration import RunFolders, with_id_buckets
from staffweave.sinks.review import GHOST_PAYROLL_TABLE, write_rejects
from staffweave.storage import materialize, releases_intermediates

_UNIFIED_KEY = ("source_system", "row_no", "benefit_row_no")
_SURVIVOR_COLUMNS = (
    "employee_id",
    *_UNIFIED_KEY,
    "email",
    "source_systems",
    "dedup_method",
)


def employee_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first cleaned record per employee ID across both HRIS sources, without rejecting any employee."""
    roster = golden.roster(Exports(spark, data_dir).employees(), row_count=count("*"))
    name_cols = PERSON_FIELDS[:2]
    other_cols = PERSON_FIELDS[2:]
    return roster.select(
        "employee_id",
        "company_origin",
        "row_no",
        *name_cols,
        "name",
        *other_cols,
        "row_count"
    )


def dedup_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first payroll row per ID (the one used in the golden table) with that ID's row count."""
    return accounting.summarize_payroll_by_id(Exports(spark, data_dir).payroll())


def unify_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every HRIS record to its pay and benefits, one row per enrollment, and list the contributing sources."""
    exports = Exports(spark, data_dir)
    non_key_cols = (name for name in GOLDEN_COLUMNS if name not in _UNIFIED_KEY)
    return golden.build_unified(exports.staged(), exports.rules).select(
        *_UNIFIED_KEY, *non_key_cols
    )


def dedup_by_id(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate valid rows by ID and merge provenance (first pass). Write all rows with duplicate IDs to CSV."""
    exports = Exports(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "dedup-by-id")
    staged = with_id_buckets(
        exports.stored(folder), RunFolders.under(folder), exports.rules
    )
    write_rejects(rejects.find_duplicate_id_rows(staged, exports.rules), folder)
    return golden.select_id_survivors(staged, exports.rules).select(*_SURVIVOR_COLUMNS)


def dedup_by_email(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate by email across companies (second pass). Write all rows with duplicate emails to CSV."""
    exports = Exports(spark, data_dir)
    id_survivors = materialize(
        golden.select_id_survivors(exports.staged(), exports.rules)
    )
    write_rejects(
        rejects.find_duplicate_email_rows(id_survivors),
        resolve_output_folder(spark, out_dir, "dedup-by-email"),
    )
    return golden.select_email_survivors(id_survivors.select(*_SURVIVOR_COLUMNS))


def merge_email_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge by email (alternative second pass), keeping rows without one and filling missing values from duplicates."""
    exports = Exports(spark, data_dir)
    fill_cols = [name for name in PERSON_FIELDS if name not in ("email", "manager_id")]
    fill_cols += ["salary_usd_annual", "plan_type"]
    return merge_by_email(
        golden.select_id_survivors(exports.staged(), exports.rules), fill_cols
    )


def dedup_by_source_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a registry of IDs from all sources and the change feed, keeping the highest-priority row per ID."""
    exports = Exports(spark, data_dir)
    changes = exports.tables["hris_changes"].withColumnRenamed("change_id", "row_no")
    return accounting.build_id_registry(
        {**exports.all_aligned(), "changes": changes}, exports.rules
    )


@releases_intermediates
def reject_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every rejected or duplicate row with all its columns, as one CSV output per reason."""
    exports = Exports(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "rejects")
    staged = with_id_buckets(
        exports.stored(folder), RunFolders.under(folder), exports.rules
    )
    id_survivors = materialize(golden.select_id_survivors(staged, exports.rules))
    rejected_rows = materialize(
        rejects.build_rejected_rows(staged, id_survivors, exports.rules)
    )
    write_rejects(rejected_rows, folder)
    return rejected_rows.select(
        "flag_reason", *_UNIFIED_KEY, "employee_id", "email", "department", "country"
    )


def ghost_payroll_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the compliance report of ghost employees, who are on the payroll but have no valid HRIS record."""
    exports = Exports(spark, data_dir)
    ghost_employees = materialize(rejects.ghost_report(exports.staged(), exports.rules))
    resolve_output_folder(spark, out_dir, "ghosts").write_csv(
        GHOST_PAYROLL_TABLE, ghost_employees
    )
    return ghost_employees


def ghost_cost_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down ghost payroll and its annual cost by cause: no HRIS record, or a record dropped during cleaning."""
    exports = Exports(spark, data_dir)
    return rejects.compute_ghost_costs(exports.staged(), exports.rules)


def dedup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten reconciliation counts covering every row the integration rejects, merges or flags."""
    exports = Exports(spark, data_dir)
    return accounting.reconcile_row_counts(exports.staged(), exports.rules)


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each HRIS record to its processing outcome and its golden record."""
    exports = Exports(spark, data_dir)
    return accounting.build_lineage(exports.employees(), exports.rules)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fields with conflicting values across records with the same ID."""
    return accounting.find_field_conflicts(Exports(spark, data_dir).employees())


def cross_company_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """List email addresses present in both companies and whether the employee names match."""
    return accounting.find_shared_emails(Exports(spark, data_dir).roster())
