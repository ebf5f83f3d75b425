"""Chainable data quality checks for any DataFrame."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from staffweave.functions.columns import named
from staffweave.functions.dates import moment, parse_timestamp
from staffweave.functions.text import is_full_match
from staffweave.operators.rows import union_all
from staffweave.operators.skew import salted_lookup

PASS = "PASS"
FAIL = "FAIL"


class QualityGateError(RuntimeError):
    """Raised when more checks fail than the quality gate allows."""

    def __init__(self, failed_checks: list[str], max_failures: int):
        super().__init__(
            f"{len(failed_checks)} checks failed where {max_failures} may: {', '.join(failed_checks)}"
        )
        self.failed_checks = failed_checks


@dataclass(frozen=True)
class _Check:
    """A check defined by a row-level predicate (`fails`) or by invalid values and their row counts (`bad_values`)."""

    name: str
    description: str
    column: str
    fails: Column | None = None
    bad_values: DataFrame | None = None


class Checks:
    """Builder that collects data quality checks and evaluates them together.

        Checks(people).not_null("id").unique("id").in_range("age", 16, 99).report()

    All row-level checks share a single scan. `unique` and `foreign_key` pre-aggregate by value before the shuffle,
    so skewed values add no extra cost.
    """

    def __init__(self, df: DataFrame, _checks: tuple[_Check, ...] = ()):
        self._frame = df
        self._checks = _checks

    def not_null(self, column: str) -> Checks:
        return self._and(
            "not_null", column, "is never null", fails=named(column).isNull()
        )

    def unique(self, column: str) -> Checks:
        """Check that values are unique. Every occurrence of a duplicate fails, and nulls compare as equal."""
        value_counts = self._frame.groupBy(named(column).alias("value")).agg(
            count("*").alias("rows")
        )
        return self._and(
            "unique",
            column,
            "never repeats",
            bad_values=value_counts.filter("rows > 1"),
        )

    def in_set(self, column: str, allowed: Iterable) -> Checks:
        """Check that values are in `allowed`. Nulls pass."""
        allowed = sorted(allowed)
        is_invalid = named(column).isNotNull() & ~named(column).isin(allowed)
        return self._and(
            "in_set",
            column,
            f"is one of {', '.join(map(str, allowed))}",
            fails=is_invalid,
        )

    def matches(self, column: str, pattern: str) -> Checks:
        """Check that values fully match the regex `pattern`. Nulls fail."""
        return self._and(
            "regex",
            column,
            f"fits {pattern}",
            fails=~is_full_match(named(column), pattern),
        )

    def in_range(self, column: str, low: float, high: float) -> Checks:
        """Check that values are between `low` and `high`, inclusive. Nulls pass."""
        return self._and(
            "range",
            column,
            f"is from {low} to {high}",
            fails=~named(column).between(low, high),
        )

    def date_in_range(self, column: str, start: datetime, end: datetime) -> Checks:
        """Check that dates are between `start` and `end`, inclusive. Unparseable strings fail and nulls pass."""
        value = named(column)
        is_string = isinstance(self._frame.schema[column].dataType, StringType)
        timestamp = parse_timestamp(value) if is_string else value.cast("timestamp_ntz")
        is_invalid = coalesce(
            ~timestamp.between(moment(start), moment(end)), value.isNotNull()
        )
        return self._and(
            "date_range", column, f"is from {start} to {end}", fails=is_invalid
        )

    def foreign_key(
        self,
        column: str,
        target: str,
        table: DataFrame | None = None,
        label: str | None = None,
    ) -> Checks:
        """Check that non-null values exist in column `target` of `table`, which defaults to the checked DataFrame."""
        foreign_keys = self._frame.select(
            named(column).alias("value"), lit(False).alias("is_target")
        )
        target_keys = (self._frame if table is None else table).select(
            named(target), lit(True)
        )
        orphan_keys = (
            foreign_keys.union(target_keys)
            .groupBy("value")
            .agg(count("value").alias("rows"), F.max("is_target").alias("found"))
            .filter("rows > 0 AND NOT found")
        )
        label = label or target
        return self._and(
            "foreign_key",
            column,
            f"is found in {label}",
            f"->{label}",
            bad_values=orphan_keys,
        )

    def report(self) -> DataFrame:
        """Return one row per check, in the order added: check, description, total, passed, failed, pass_rate, status."""
        checks = self._required_checks()
        failures = [
            lit(0) if check.fails is None else count_if(check.fails) for check in checks
        ]
        row_metrics = self._frame.agg(
            count("*").alias("total"), array(*failures).alias("failures")
        )
        counts = [
            row_metrics.selectExpr(
                "posexplode(failures) AS (position, failed)", "total"
            )
        ]
        counts += [
            check.bad_values.selectExpr(str(position), "rows", "0")
            for position, check in enumerate(checks)
            if check.bad_values is not None
        ]
        totals = (
            union_all(counts)
            .groupBy("position")
            .agg(F.sum("failed").alias("failed"), F.sum("total").alias("total"))
        )
        labelled = totals.withColumns(
            {
                "check": get(lit([check.name for check in checks]), "position"),
                "description": get(
                    lit([check.description for check in checks]), "position"
                ),
            }
        )
        return (
            labelled.coalesce(1)
            .sortWithinPartitions("position")
            .selectExpr(
                "`check`",
                "description",
                "total",
                "total - failed AS passed",
                "failed",
                "coalesce(round(try_divide(100 * (total - failed), total), 2), 100) AS pass_rate",
                f"if(failed = 0, '{PASS}', '{FAIL}') AS status",
            )
        )

    def violations(self, *id_cols: str) -> DataFrame:
        """Return one row per failing row and check: check, the `id_cols`, and offending_value as a string."""
        checks = self._required_checks()

        def build_violation(check: _Check) -> Column:
            return struct(
                lit(check.name).alias("check"),
                named(check.column).cast("string").alias("value"),
            )

        dfs = [
            salted_lookup(
                self._frame.withColumn("_value", named(check.column)),
                check.bad_values.selectExpr("value AS _value"),
                "_value",
                "left_semi",
            ).select(build_violation(check).alias("_finding"), *id_cols)
            for check in checks
            if check.bad_values is not None
        ]
        row_violations = [
            when(check.fails, build_violation(check))
            for check in checks
            if check.fails is not None
        ]
        if row_violations:
            exploded_violations = explode(array_compact(array(*row_violations)))
            dfs.append(
                self._frame.select(exploded_violations.alias("_finding"), *id_cols)
            )
        return union_all(dfs).select(
            "_finding.check", *id_cols, col("_finding.value").alias("offending_value")
        )

    def _and(
        self,
        check_type: str,
        column: str,
        expectation: str,
        suffix: str = "",
        **check_kwargs,
    ) -> Checks:
        check = _Check(
            f"{check_type}:{column}{suffix}",
            f"{column} {expectation}",
            column,
            **check_kwargs,
        )
        return Checks(self._frame, (*self._checks, check))

    def _required_checks(self) -> tuple[_Check, ...]:
        if not self._checks:
            raise ValueError("Add at least one check first")
        return self._checks


def failed_checks(report: DataFrame) -> list[str]:
    """Return the names of the failed checks in `report`."""
    return [
        row["check"]
        for row in report.filter(col("status") == FAIL).select("check").collect()
    ]


def enforce_gate(report: DataFrame, max_failed_checks: int) -> list[str]:
    """Return the names of the failed checks, or raise `QualityGateError` if there are more than `max_failed_checks`."""
    failed = failed_checks(report)
    if len(failed) > max_failed_checks:
        raise QualityGateError(failed, max_failed_checks)
    return failed
