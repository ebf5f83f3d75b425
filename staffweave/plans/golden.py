"""Build one golden record per employee from the cleaned sources.

The rules are defined on the output of `build_unified`, which has one row per personnel record and enrollment.
That table grows quadratically with the duplicates of an id, so it is only built for outputs that list its rows.
All other outputs reduce each source to one row per id before joining.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from staffweave.functions.columns import named, reusable
from staffweave.functions.ids import id_key, id_sort_keys
from staffweave.functions.names import display_name
from staffweave.functions.text import email_key
from staffweave.model import (
    BENEFITS,
    EXTRA_FIELDS,
    FUZZY_NAME,
    PAYROLL,
    PERSON_FIELDS,
    SINGLE_SOURCE,
    SOURCES,
)
from staffweave.operators.dedup import (
    dedup_by_email,
    find_duplicates,
    id_dedup_method,
    source_rank,
)
from staffweave.operators.pick import first_per_key
from staffweave.operators.rows import drop_null_rows
from staffweave.operators.sieve import sieved
from staffweave.operators.skew import (
    TILE_ROWS,
    HotKeys,
    hot_keys,
    lookup_in_place,
    salted_lookup,
    tiled_join,
)
from staffweave.plans.staging import StagedSources, first_pay_rows, with_annual_salary
from staffweave.rules import DEFAULT_RULES, Rules
from staffweave.session import run_concurrently

# Per-id count columns and their predicates. Every personnel record matches exactly one.
_RECORD_COUNTS = {
    "_usable": "department IS NOT NULL AND country IS NOT NULL",
    "_no_department": "department IS NULL",
    "_no_country": "department IS NOT NULL AND country IS NULL",
}

# Joins personnel records to a lookup table with one row per `_id`.
JoinFn = Callable[[DataFrame, DataFrame], DataFrame]


@reusable
def is_usable() -> Column:
    """Return whether a personnel record is eligible to become a golden record."""
    return expr(_RECORD_COUNTS["_usable"])


def filter_usable(employees: DataFrame) -> DataFrame:
    """Return the records that satisfy `is_usable`."""
    return drop_null_rows(employees.filter("country IS NOT NULL"), "department")


def record_order(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Return the sort keys that rank an id's records by source priority, then by row number in the export."""
    return [source_rank(rules.source_priority), col("row_no")]


def roster(employees: DataFrame, **aggregations: Column) -> DataFrame:
    """Return the first cleaned record per non-null id, with its `name`. No employees are rejected or merged."""
    with_id = drop_null_rows(employees, "employee_id").select(
        "employee_id", "company_origin", "row_no", *PERSON_FIELDS
    )
    return first_per_key(with_id, "employee_id", ["row_no"], **aggregations).withColumn(
        "name", display_name()
    )


def leading_records(employees: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the top-ranked record per `_id`, preferring usable ones, with the `_RECORD_COUNTS` columns."""
    counts = {
        name: count_if(expr(predicate)) for name, predicate in _RECORD_COUNTS.items()
    }
    return first_per_key(
        employees.withColumn("_id", id_key()),
        "_id",
        [~is_usable(), *record_order(rules)],
        **counts,
    )


def count_records_by_id(staged: StagedSources) -> DataFrame:
    """Count `_usable`, `_no_department`, `_no_country` and `_enrollments` for each `_id` with personnel records."""
    count_cols = [*_RECORD_COUNTS, "_enrollments"]
    if staged.buckets:
        return (
            staged.buckets.records.join(staged.buckets.enrollments, "_id", "left")
            .select("_id", *count_cols)
            .fillna(0)
        )
    kind = expr(
        "nvl2(department, nvl2(country, '_usable', '_no_country'), '_no_department')"
    )
    return (
        staged.employees.select(id_key().alias("_id"), kind.alias("kind"))
        .union(staged.benefits.select(id_key(), lit("_enrollments")))
        .groupBy("_id")
        .agg(*(count_if(col("kind") == name).alias(name) for name in count_cols))
        .filter(greatest(*_RECORD_COUNTS) > 0)
    )


def lookup_by_id(
    staged: StagedSources, records: DataFrame, per_id: DataFrame, hot: HotKeys
) -> DataFrame:
    """Join `records` on `_id` to a lookup table derived from `staged`. Bucketed tables are not shuffled."""
    return (lookup_in_place if staged.buckets else salted_lookup)(
        records, per_id, "_id", hot=hot
    )


def build_unified(
    staged: StagedSources,
    rules: Rules = DEFAULT_RULES,
    record_filter: Callable[[DataFrame, JoinFn], DataFrame] | None = None,
) -> DataFrame:
    """Join each personnel record to its id's first payroll row and all of its enrollments.

    `record_filter` selects a subset of the records. If the sources are bucketed, non-skewed ids are joined within
    their buckets, and only hot keys (ids with very many records or enrollments) are split into tiles.
    """
    records, benefits = (
        df.withColumn("_id", id_key()) for df in (staged.employees, staged.benefits)
    )
    hot = run_concurrently(
        records.sparkSession,
        lambda: hot_keys(staged.employees, id_key(), TILE_ROWS),
        lambda: hot_keys(staged.benefits, id_key(), TILE_ROWS),
    )

    def join_sources(
        personnel: DataFrame,
        enrollments: DataFrame,
        hot_counts: Sequence[HotKeys],
        join_fn: JoinFn,
    ) -> DataFrame:
        filtered = record_filter(personnel, join_fn) if record_filter else personnel
        with_pay = join_fn(filtered, _pay_columns(staged.first_pay(), filtered, rules))
        return tiled_join(
            with_pay, _enrollments(enrollments, with_pay), "_id", "left", hot=hot_counts
        )

    def bucketed_lookup(df: DataFrame, per_id: DataFrame) -> DataFrame:
        return lookup_by_id(staged, df, per_id, {})

    def broadcast_lookup(df: DataFrame, per_id: DataFrame) -> DataFrame:
        return df.join(broadcast(per_id.filter(is_hot)), "_id", "left")

    is_hot = col("_id").isin([*hot[0], *hot[1]]) if any(hot) else lit(False)
    if staged.buckets:
        non_skewed = _align_to_buckets(
            records.filter(~is_hot), staged.buckets.records.filter(~is_hot)
        )
        unified = join_sources(
            non_skewed, benefits.filter(~is_hot), ({}, {}), bucketed_lookup
        )
        if any(hot):
            unified = unified.unionByName(
                join_sources(
                    records.filter(is_hot),
                    benefits.filter(is_hot),
                    hot,
                    broadcast_lookup,
                )
            )
    else:
        unified = join_sources(
            records,
            benefits,
            hot,
            lambda df, per_id: lookup_by_id(staged, df, per_id, hot[0]),
        )
    return unified.withColumn(
        "source_systems", _provenance(col("plan_type").isNotNull())
    ).drop("_id")


def select_id_survivors(
    staged: StagedSources, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the equivalent of `dedup_by_id` on the usable `build_unified` rows, without building those rows."""
    records = (
        staged.buckets.records
        if staged.buckets
        else leading_records(filter_usable(staged.employees), rules)
    )
    with_pay = records.filter("_usable > 0").join(
        _pay_columns(staged.first_pay(), records, rules), "_id", "left"
    )
    with_benefits = with_pay.join(
        _enrollments(staged.first_enrollments(), with_pay), "_id", "left"
    )
    has_plan = expr("if(employee_id IS NULL, plan_type IS NOT NULL, _plans > 0)")
    lineage_cols = {
        "source_systems": _provenance(has_plan),
        "dedup_method": id_dedup_method(greatest("_usable", "_enrollments")),
    }
    return with_benefits.withColumns(lineage_cols).drop(
        "_id", *_RECORD_COUNTS, "_enrollments", "_plans"
    )


def address_sharers(id_survivors: DataFrame) -> DataFrame:
    """Return the stored id survivors, with their `_id`, that may have a duplicate email key (missing emails included).

    Emails are hashed before the shuffle. Hash collisions can cause false positives, but never false negatives.
    """
    duplicates = find_duplicates(
        id_survivors.select("_id", "email"), xxhash64(email_key())
    )
    return id_survivors.join(
        _as_hash_join_side(duplicates.select("_id")), "_id", "left_semi"
    )


def select_email_survivors(
    id_survivors: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """Deduplicate the id survivors by email, producing the golden records before fuzzy matches are tagged.

    If `candidates` (the stored output of `address_sharers`) is given, only those records are shuffled by email.
    All other records pass through unchanged.
    """
    if candidates is None:
        return dedup_by_email(id_survivors, SOURCES)
    unique_records = id_survivors.join(
        _as_hash_join_side(candidates.select("_id")), "_id", "left_anti"
    )
    return unique_records.unionByName(dedup_by_email(candidates, SOURCES))


def tag_fuzzy_matches(survivors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Tag unmerged records that appear in a review pair. Fuzzy matches are never merged.

    Records that already have an `_id` column keep their bucketing and are not shuffled.
    """
    if "_id" not in survivors.columns:
        return tag_fuzzy_matches(survivors.withColumn("_id", id_key()), pairs).drop(
            "_id"
        )
    members = pairs.select(
        explode(array("record_1_id", "record_2_id")).alias("employee_id")
    )
    paired_ids = (
        members.select(id_key().alias("_id"))
        .distinct()
        .withColumn("_paired", lit(True))
    )
    flagged = survivors.join(_as_hash_join_side(paired_ids), "_id", "left")
    method = when(col("_paired") & (col("dedup_method") == SINGLE_SOURCE), FUZZY_NAME)
    return flagged.withColumn("dedup_method", coalesce(method, "dedup_method")).drop(
        "_paired"
    )


def extra_fields(golden: DataFrame) -> DataFrame:
    """Return one row per golden employee and non-standard field, with the field's `source_system`."""
    stack_args = "".join(
        f", '{source}', {EXTRA_FIELDS}_{source}" for source in (PAYROLL, BENEFITS)
    )
    field_maps = golden.selectExpr(
        "employee_id",
        f"stack(3, source_system, {EXTRA_FIELDS}{stack_args}) AS (source, fields)",
    )
    return field_maps.selectExpr(
        "employee_id", "source AS source_system", "explode(fields) AS (field, value)"
    )


def first_usable_records(
    employees: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the personnel records that `select_id_survivors` keeps, with their `id_key` as `_id`."""
    return first_per_key(
        filter_usable(employees).withColumn("_id", id_key()), "_id", record_order(rules)
    )


def workforce(
    employees: DataFrame, payroll: DataFrame | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the golden employees with their personnel columns, plus pay columns if `payroll` is given.

    Survivorship depends only on the personnel records. Reports that need no benefits or provenance use this
    so that Spark reads and cleans only the columns they select.
    """
    id_survivors = first_usable_records(employees, rules).drop(
        "source_systems", "dedup_method"
    )
    if payroll is not None:
        id_survivors = id_survivors.join(
            _pay_columns(first_pay_rows(payroll), id_survivors, rules), "_id", "left"
        )
    return first_per_key(
        id_survivors.withColumn("_key", email_key()), "_key", id_sort_keys()
    ).drop("_id", "_key")


def _align_to_buckets(records: DataFrame, bucketed: DataFrame) -> DataFrame:
    """Co-partition `records` with the bucketed `leading_records`. Ids with a single record reuse the bucketed row."""
    has_duplicates = expr(" + ".join(_RECORD_COUNTS)) > 1
    record = struct(*(named(name) for name in records.columns if name != "_id"))
    to_shuffle, _ = sieved(records, bucketed.filter(has_duplicates), "_id")
    joined = bucketed.join(
        to_shuffle.select("_id", record.alias("_record")), "_id", "left"
    )
    resolved_record = when(has_duplicates, col("_record")).otherwise(record)
    return joined.select("_id", resolved_record.alias("_record")).select(
        "_record.*", "_id"
    )


def _as_hash_join_side(ids: DataFrame) -> DataFrame:
    """Mark unique ids as the build side of a shuffle hash join, to avoid sorting the full records."""
    return ids.hint("shuffle_hash")


def _pay_columns(first_pay: DataFrame, target: DataFrame, rules: Rules) -> DataFrame:
    return _source_payload(
        with_annual_salary(first_pay, rules).drop("row_no", "source"), target, PAYROLL
    )


def _enrollments(benefits: DataFrame, target: DataFrame) -> DataFrame:
    return _source_payload(
        benefits.withColumnRenamed("row_no", "benefit_row_no"), target, BENEFITS
    )


def _source_payload(source_df: DataFrame, target: DataFrame, source: str) -> DataFrame:
    """Select the columns a source adds to `target`, suffixing conflicting names with the source name."""
    source_df = source_df.drop("employee_id", "source_system", "source_systems")
    conflicting_cols = (set(source_df.columns) & set(target.columns)) - {"_id"}
    return source_df.withColumnsRenamed(
        {name: f"{name}_{source}" for name in conflicting_cols}
    )


def _provenance(has_plan: Column) -> Column:
    has_pay = col("base_salary").isNotNull()
    return concat_ws(
        ",", "source_system", when(has_pay, PAYROLL), when(has_plan, BENEFITS)
    )
