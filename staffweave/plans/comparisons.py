"""Compare snapshots of the employee data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    inline_outer,
    lit,
    rpad,
    struct,
    when,
)

from staffweave.functions.ids import id_key
from staffweave.model import COLUMN_TYPES, PERSON_FIELDS
from staffweave.operators.sieve import sieved
from staffweave.operators.skew import hot_keys, salted_lookup
from staffweave.plans.staging import StagedSources


def apply_later_export(earlier: StagedSources, later: StagedSources) -> StagedSources:
    """Apply a later export, which has a full personnel snapshot but only the updated payroll and benefits accounts."""

    def upsert_accounts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        updated_ids_df = updates_df.select("employee_id")
        candidates_df, unchanged_df = sieved(existing_df, updated_ids_df, "employee_id")
        hot_ids = hot_keys(existing_df, "employee_id")
        false_positives_df = salted_lookup(
            candidates_df,
            updated_ids_df.distinct(),
            "employee_id",
            "left_anti",
            hot=hot_ids,
        )
        return unchanged_df.unionByName(false_positives_df).unionByName(updates_df)

    return StagedSources(
        later.employees,
        upsert_accounts(earlier.payroll, later.payroll),
        upsert_accounts(earlier.benefits, later.benefits),
    )


def diff_golden(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per `added` or `removed` employee, and one per `changed` field with its old and new values."""
    fields = {
        name: kind for name, kind in COLUMN_TYPES.items() if name != "employee_id"
    }

    def diff_field(name: str, kind: str) -> Column:
        values = {side: col(side)[name] for side in ("old", "new")}
        text_cols = (
            _as_text(value, kind).alias(f"{side}_text")
            for side, value in values.items()
        )
        numeric_cols = (
            _as_number(value, kind).alias(f"{side}_number")
            for side, value in values.items()
        )
        return when(
            ~values["old"].eqNullSafe(values["new"]),
            struct(lit(name).alias("field"), *text_cols, *numeric_cols),
        )

    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    field_diffs = when(
        change_type == "changed",
        array_compact(array(*(diff_field(*field) for field in fields.items()))),
    )
    changed_df = _find_changed_rows(before, after, list(fields))
    return changed_df.select(
        "employee_id", change_type.alias("change"), inline_outer(field_diffs)
    )


def find_feed_drift(
    stored_df: DataFrame, exported_df: DataFrame, latest_changes_df: DataFrame
) -> DataFrame:
    """Find employees that differ between the CDC-maintained table and a full export, with their last change ID."""
    finding = when(col("new").isNull(), "only_stored").when(
        col("old").isNull(), "only_exported"
    )
    differing_fields = (
        when(~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in PERSON_FIELDS
    )
    change_ids_df = latest_changes_df.selectExpr(
        "employee_id", "change_id AS last_change_id"
    )
    drift_df = _find_changed_rows(stored_df, exported_df, list(PERSON_FIELDS)).join(
        change_ids_df, "employee_id", "left"
    )
    return drift_df.select(
        "employee_id",
        finding.otherwise("differs").alias("finding"),
        when(finding.isNull(), concat_ws(",", *differing_fields)).alias(
            "differing_fields"
        ),
        "last_change_id",
    )


def _find_changed_rows(
    old_df: DataFrame, new_df: DataFrame, fields: list[str]
) -> DataFrame:
    """Return the IDs, including null, whose `fields` differ, with `old` and `new` structs. Input IDs must be unique."""
    old_keyed_df = old_df.select(id_key().alias("_id"), struct(*fields).alias("old"))
    new_keyed_df = new_df.select(id_key().alias("_id"), struct(*fields).alias("new"))
    changed_df = old_keyed_df.join(new_keyed_df, "_id", "full").filter(
        "NOT old <=> new"
    )
    return changed_df.selectExpr("nullif(_id, '') AS employee_id", "old", "new")


def _as_text(value: Column, kind: str) -> Column:
    text = (lit(None) if kind == "double" else value).cast("string")
    if kind != "timestamp_ntz":
        return text
    return rpad(
        when(text.contains("."), text).otherwise(concat(text, lit("."))), 26, "0"
    )


def _as_number(value: Column, kind: str) -> Column:
    return value if kind == "double" else lit(None).cast("double")
