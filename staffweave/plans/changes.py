"""Apply the parent company's change data capture (CDC) feed to its employee records.

Changes are ordered by event time and then by change ID, never by arrival time. Late-arriving and duplicate
events therefore do not affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from staffweave.functions.dates import hour_number
from staffweave.model import GT_HRIS, PARENT, PERSON_FIELDS
from staffweave.operators.pick import last_per_key
from staffweave.operators.rows import drop_null_rows
from staffweave.operators.sequences import (
    LONG_SEQUENCE_ROWS,
    with_window_measures,
    lead_value,
    lag_value,
    slice_skewed_keys,
    sum_before,
)
from staffweave.operators.taxonomy import Taxonomy
from staffweave.plans.staging import clean_personnel
from staffweave.rules import DEFAULT_RULES, Rules
from staffweave.session import run_concurrently
from staffweave.sinks.versioned import UpsertTable, VersionedTable
from staffweave.sources.align import align_schema
from staffweave.storage import OutputFolder, cached, materialize

TRACKED_FIELDS = ("department", "role", "country", "manager_id")

_CHANGE_ORDER = ("changed_at", "change_id")
_CHANGE_COLUMNS = (*_CHANGE_ORDER, "change_type")
_MIN_HOUR_SENTINEL = -(2**62)


def is_leave() -> Column:
    return expr("change_type <=> 'leave'")


def clean_changes(
    changes_df: DataFrame, taxonomy: Taxonomy, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean the personnel fields in a batch or stream of changes using the same logic as for the export."""
    return clean_personnel(align_schema(changes_df, GT_HRIS), taxonomy, rules)


class EmployeeStore:
    """A merge-on-read employee table that accepts changes without a full rewrite.

    It consists of an initial snapshot and each employee's latest change. Leave events are retained as tombstones,
    so an older, late-arriving update cannot restore the employee.
    """

    def __init__(self, folder: OutputFolder):
        self._start = VersionedTable(folder / "start")
        self._changes = UpsertTable(
            folder / "changes", "employee_id", precedence=_CHANGE_ORDER
        )
        self._set_aside = UpsertTable(folder / "set_aside", "change_id")

    def initialize(self, roster_df: DataFrame) -> None:
        """Write the initial snapshot if it does not exist yet."""
        if self._start.is_empty():
            self._start.publish(roster_df.select("employee_id", *PERSON_FIELDS))

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert cleaned changes and quarantine those without an employee ID. The cost depends only on the changes."""
        batch_id = (
            max(self._changes.next_batch(), self._set_aside.next_batch())
            if batch_id is None
            else batch_id
        )
        valid_df = changes_df.filter("employee_id IS NOT NULL")
        latest_df = last_per_key(
            valid_df.select("employee_id", *PERSON_FIELDS, *_CHANGE_COLUMNS),
            "employee_id",
            _CHANGE_ORDER,
        )
        missing_id_df = changes_df.filter("employee_id IS NULL").dropDuplicates(
            ["change_id"]
        )
        with cached(changes_df):
            run_concurrently(
                changes_df.sparkSession,
                lambda: self._changes.merge(latest_df, batch_id),
                lambda: self._set_aside.merge(missing_id_df, batch_id),
            )

    def read(self) -> DataFrame:
        """Return one row per active employee, with the `last_change_id` applied to it, if any."""
        snapshot_df = self._start.read().withColumn(
            "last_change_id", lit(None).cast("long")
        )
        if self._changes.is_empty():
            return snapshot_df
        latest_df = self._changes.read()
        return snapshot_df.join(latest_df, "employee_id", "left_anti").unionByName(
            _filter_active_employees(latest_df)
        )

    def deciding_changes(self) -> DataFrame:
        """Return the latest merged change for each employee, including leave events."""
        return self._changes.read()

    def set_aside(self) -> DataFrame:
        """Return the quarantined changes, deduplicated by change ID."""
        return self._set_aside.read()


def find_new_hires(changes_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Find employees who are active after the cleaned changes but are not on the roster."""
    latest_df = last_per_key(
        drop_null_rows(changes_df, "employee_id"), "employee_id", _CHANGE_ORDER
    )
    return _filter_active_employees(latest_df).join(
        roster_df, "employee_id", "left_anti"
    )


def build_history(
    roster_df: DataFrame, changes_df: DataFrame, long_history: int = LONG_SEQUENCE_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history of each employee's `TRACKED_FIELDS`, with validity periods.

    Roster rows have an unbounded start (null `valid_from`). Each event sets the employee's state, which is null
    after a leave event. A new version starts whenever a non-null state differs from the previous state.
    """
    state = struct(*TRACKED_FIELDS)
    changes_df = drop_null_rows(changes_df, "employee_id")
    deduped_df = last_per_key(changes_df, ["employee_id", "changed_at"], ["change_id"])
    events_df = deduped_df.select(
        "employee_id",
        col("changed_at").alias("valid_from"),
        when(~is_leave(), state).alias("state"),
    ).unionByName(
        roster_df.select("employee_id", state.alias("state")), allowMissingColumns=True
    )

    hour = coalesce(hour_number("valid_from"), lit(_MIN_HOUR_SENTINEL))
    slice_id = slice_skewed_keys(changes_df, "employee_id", hour, long_history)
    if slice_id is not None:
        events_df = materialize(events_df)
    window_args = ("employee_id", "valid_from", slice_id)
    transitions_df = (
        with_window_measures(events_df, *window_args, before=lag_value("state"))
        .filter("NOT state <=> before")
        .drop("before")
    )
    new_version_flag = col("state").isNotNull().cast("long")
    periods_df = with_window_measures(
        transitions_df,
        *window_args,
        valid_to=lead_value("valid_from"),
        earlier=sum_before(new_version_flag)
    )
    return periods_df.filter("state IS NOT NULL").selectExpr(
        "employee_id",
        "int(earlier + 1) AS version_no",
        "valid_from",
        "valid_to",
        "state.*",
    )


def build_department_spells(roster_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Build each employee's department periods from their hire date. Pass a materialized roster of both companies.

    The acquired company has no change feed, so its employees have one period each. Periods with no start are dropped.
    """
    parent_df = roster_df.filter(col("company_origin") == PARENT)
    history_df = build_history(parent_df, changes_df).join(
        parent_df.select("employee_id", "hire_date"), "employee_id", "left"
    )
    acquired_df = roster_df.filter(col("company_origin") != PARENT)
    combined_df = history_df.withColumn("company_origin", lit(PARENT)).unionByName(
        acquired_df, allowMissingColumns=True
    )
    periods_df = combined_df.withColumn(
        "valid_from", coalesce("valid_from", "hire_date")
    ).filter("valid_from IS NOT NULL")
    return periods_df.select(
        "employee_id", "company_origin", "department", "valid_from", "valid_to"
    )


def _filter_active_employees(latest_df: DataFrame) -> DataFrame:
    return latest_df.filter(~is_leave()).selectExpr(
        "employee_id", *PERSON_FIELDS, "change_id AS last_change_id"
    )
