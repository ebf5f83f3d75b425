"""Jobs that apply the change feed in one batch."""

from pyspark.sql import DataFrame, SparkSession

from staffweave.jobs.exports import Exports, resolve_output_folder
from staffweave.model import GT_HRIS
from staffweave.plans.changes import EmployeeStore, build_history
from staffweave.plans.comparisons import find_feed_drift
from staffweave.sources.tables import LATER_EXPORT_PREFIX


def upsert_hris_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the parent company's roster, then incrementally merge later hires, updates and terminations."""
    return _build_merged_store(spark, data_dir, out_dir).read()


def reconcile_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report drift between the employee table maintained from the change feed and the next full export."""
    store = _build_merged_store(spark, data_dir, out_dir)
    return find_feed_drift(
        store.read(),
        Exports(spark, data_dir, LATER_EXPORT_PREFIX).roster(GT_HRIS),
        store.deciding_changes(),
    )


def employee_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each employee's department, role, country and manager as versions with validity periods."""
    exports = Exports(spark, data_dir)
    history = build_history(exports.roster(GT_HRIS), exports.changes())
    return resolve_output_folder(spark, out_dir, "history").write_table(
        "employee_history", history
    )


def _build_merged_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> EmployeeStore:
    exports = Exports(spark, data_dir)
    store = EmployeeStore(resolve_output_folder(spark, out_dir, "upsert"))
    store.initialize(exports.roster(GT_HRIS))
    store.merge(exports.changes())
    return store
