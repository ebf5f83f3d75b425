"""Clean the personnel change feed and merge it incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from staffweave.model import PERSON_FIELDS
from staffweave.operators.taxonomy import Taxonomy
from staffweave.plans.changes import EmployeeStore, clean_changes, is_leave
from staffweave.plans.rejects import MISSING_ID, missing_field_reason
from staffweave.rules import DEFAULT_RULES, Rules
from staffweave.session import run_concurrently
from staffweave.storage import OutputFolder, cached
from staffweave.streaming.queries import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_batch,
    start,
)

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate by `change_id`. Duplicates can arrive arbitrarily late, so there is no watermark; state holds only ids."""
    return changes.dropDuplicates(["change_id"])


class ChangeCleaner:
    """Deduplicates and cleans changes, then appends each to the accepted table or quarantines it with a `flag_reason`."""

    def __init__(
        self, folder: OutputFolder, taxonomy: Taxonomy, rules: Rules = DEFAULT_RULES
    ):
        self._folder = folder
        self._taxonomy = taxonomy
        self._rules = rules

    def start(
        self, changes: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        flag_reason = when(col("employee_id").isNull(), MISSING_ID).when(
            ~is_leave(), missing_field_reason()
        )
        validated_changes = clean_changes(
            deduplicate_changes(changes), self._taxonomy, self._rules
        ).select(
            "change_id",
            "changed_at",
            "change_type",
            "employee_id",
            *PERSON_FIELDS,
            flag_reason.alias("flag_reason")
        )
        return start(validated_changes, self._sort_out, self._folder, trigger)

    def read(self) -> DataFrame:
        """Return the union of the accepted and quarantined changes."""
        return (
            self._folder.read_table(ACCEPTED)
            .unionByName(self._folder.read_table(QUARANTINE))
            .drop("batch")
        )

    def _sort_out(self, changes: DataFrame, batch_id: int) -> None:
        with cached(changes):
            run_concurrently(
                changes.sparkSession,
                lambda: append_batch(
                    self._folder,
                    ACCEPTED,
                    changes.filter("flag_reason IS NULL"),
                    batch_id,
                ),
                lambda: append_batch(
                    self._folder,
                    QUARANTINE,
                    changes.filter("flag_reason IS NOT NULL"),
                    batch_id,
                ),
            )


class EmployeeUpdater:
    """Merges each micro-batch of changes into `store`. It must be the store's only writer."""

    def __init__(
        self, folder: OutputFolder, taxonomy: Taxonomy, rules: Rules = DEFAULT_RULES
    ):
        self.store = EmployeeStore(folder / "employees")
        self._folder = folder
        self._taxonomy = taxonomy
        self._rules = rules

    def start(
        self, changes: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        return start(
            clean_changes(changes, self._taxonomy, self._rules),
            self.store.merge,
            self._folder,
            trigger,
        )
