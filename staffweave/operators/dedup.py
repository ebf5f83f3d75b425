"""Exact deduplication that tracks which source systems contributed to each surviving row.

Provenance is stored in `source_systems` as comma-separated system names, in order of first appearance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    find_in_set,
    get,
    lit,
    min_by,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from staffweave.functions.columns import ColumnOrName, as_column, map_lookup, reusable
from staffweave.functions.ids import id_sort_keys
from staffweave.functions.text import email_key, empty_to_null, trimmed
from staffweave.model import EMAIL_MATCH, EXACT_ID, SINGLE_SOURCE, SOURCES
from staffweave.operators.pick import first_per_key
from staffweave.operators.skew import lookup, salted_lookup


@reusable
def source_rank(
    priority: tuple[str, ...] = SOURCES, source_col: str = "source_system"
) -> Column:
    """Return the index of each row's source system in `priority`. Unlisted systems rank last."""
    ranks = {system: priority.index(system) for system in priority}
    return coalesce(map_lookup(source_col, ranks, "int"), lit(len(priority)))


def id_dedup_method(row_count: Column) -> Column:
    """Return the `dedup_method` for an ID that occurs in `row_count` rows."""
    return when(row_count > 1, EXACT_ID).otherwise(SINGLE_SOURCE)


def with_provenance(df: DataFrame, source_col: str = "source_system") -> DataFrame:
    """Normalize or derive `source_systems`, and add `source_col` and `dedup_method` if they are missing."""
    columns = df.columns
    raw_sources = next(
        (col(name) for name in ("source_systems", source_col) if name in columns),
        lit("unknown"),
    )
    sources = array_remove(
        transform(split(raw_sources, ","), lambda source: trimmed(source)), ""
    )
    defaults = {source_col: get(sources, 0), "dedup_method": lit(SINGLE_SOURCE)}
    missing_cols = {
        name: value for name, value in defaults.items() if name not in columns
    }
    return df.withColumns({"source_systems": array_join(sources, ","), **missing_cols})


def dedup_by_id(
    df: DataFrame,
    order: Sequence[ColumnOrName] = ("row_no",),
    priority: Sequence[str] = SOURCES,
    systems: Sequence[str] | None = None,
    source_col: str = "source_system",
) -> DataFrame:
    """Deduplicate by `employee_id`, keeping the row with the highest-priority `source_col`. `order` breaks ties.

    Adds `row_count`, sets `dedup_method` and merges the provenance of each ID's rows. Null IDs form one group but do
    not represent one person, so that group's surviving row keeps its own provenance. Passing `systems` avoids a second
    scan, but assumes that the provenance columns are already normalized and contain no other systems.
    """
    df = df if systems else with_provenance(df, source_col)
    order = [source_rank(tuple(priority), source_col), *order]
    deduped = _first_per_key_with_sources(
        df, "employee_id", order, systems, row_count=count("*")
    )
    provenance = when(col("employee_id").isNotNull(), col("_merged")).otherwise(
        col("source_systems")
    )
    method = id_dedup_method(col("row_count"))
    return deduped.withColumns(
        {"source_systems": provenance, "dedup_method": method}
    ).drop("_merged")


def dedup_by_email(df: DataFrame, systems: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate by email key, keeping the row with the smallest ID. IDs must be unique.

    When rows share an email, the surviving row gets their merged provenance and the method `email_match`.
    Rows without an email also form one group, whose surviving row is unchanged; `merge_by_email` keeps them all.
    A DataFrame without an `email` column is returned unchanged. See `dedup_by_id` for `systems`.
    """
    if "email" not in df.columns:
        return df
    keyed = (df if systems else with_provenance(df)).withColumn("_key", email_key())
    deduped = _first_per_key_with_sources(
        keyed, "_key", id_sort_keys(), systems, _shared=count("email") > 1
    )
    is_shared = col("_shared")
    return deduped.withColumns(
        {
            "source_systems": when(is_shared, col("_merged")).otherwise(
                col("source_systems")
            ),
            "dedup_method": when(is_shared, EMAIL_MATCH).otherwise(col("dedup_method")),
        }
    ).drop("_key", "_shared", "_merged")


def merge_by_email(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Merge rows that share an email, taking each of `fields` from the smallest ID with a non-null value.

    IDs must be unique. Rows with a null or blank email are not merged. `members` is the number of merged rows.
    """
    key = empty_to_null(email_key())
    keyed = df.withColumn("_key", key).withColumn(
        "_alone", when(col("_key").isNull(), col("employee_id"))
    )
    sort_key = struct(*id_sort_keys())
    merged = keyed.groupBy("_key", "_alone").agg(
        F.min("employee_id").alias("employee_id"),
        min_by("email", sort_key).alias("email"),
        *(
            min_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
            for name in fields
        ),
        count("*").alias("members"),
    )
    return merged.drop("_key", "_alone")


def find_duplicates(df: DataFrame, key: ColumnOrName) -> DataFrame:
    """Return all rows with a duplicate key, including the first occurrence.

    Nulls compare as equal. `df` is read more than once, so it should be materialized.
    """
    keyed = df.withColumn("_key", as_column(key))
    duplicate_keys = keyed.groupBy("_key").count().filter("count > 1").select("_key")
    return salted_lookup(keyed, duplicate_keys, "_key", "left_semi").drop("_key")


def find_conflicts(
    df: DataFrame, key: str, fields: Sequence[str], order: str = "row_no"
) -> DataFrame:
    """Return one row per key and string field with conflicting values, showing the kept value and first alternative.

    Null is treated as different from any string. Rows with a null key are excluded.
    """
    duplicates = find_duplicates(
        df.filter(col(key).isNotNull()).select(key, order, *fields), key
    )
    value_counts = (
        duplicates.unpivot([key, order], list(fields), "field", "value")
        .groupBy(key, "field", "value")
        .agg(count("*").alias("rows"), F.min(order).alias("first_seen"))
    )
    stats = value_counts.groupBy(key, "field").agg(
        count("value").alias("distinct_values"),
        F.sum(when(col("value").isNull(), col("rows")).otherwise(0)).alias("null_rows"),
        min_by("value", "first_seen").alias("kept_value"),
    )
    conflicts = lookup(value_counts, stats, [key, "field"], "inner").filter(
        ~col("value").eqNullSafe(col("kept_value"))
    )
    first_non_null = min_by("value", when(col("value").isNotNull(), col("first_seen")))
    return conflicts.groupBy(*stats.columns).agg(first_non_null.alias("other_value"))


def _first_per_key_with_sources(
    df: DataFrame,
    key: str,
    order: Sequence[ColumnOrName],
    systems: Sequence[str] | None,
    **aggregates: Column
) -> DataFrame:
    """Apply `first_per_key` and add each key's merged provenance as `_merged`. Supports any number of systems."""
    if systems:
        return first_per_key(
            df, key, order, **aggregates, _merged=_merge_sources(order, systems)
        )
    exploded_sources = posexplode(split("source_systems", ",")).alias(
        "position", "system"
    )
    sources = df.select(key, struct(*order).alias("row"), exploded_sources).filter(
        "system != ''"
    )
    first_seen = sources.groupBy(key, "system").agg(
        F.min(struct("row", "position", "system")).alias("first")
    )
    ordered_sources = array_join(sort_array(collect_list("first"))["system"], ",")
    provenance = first_seen.groupBy(key).agg(ordered_sources.alias("_merged"))
    return lookup(first_per_key(df, key, order, **aggregates), provenance, key).fillna(
        "", ["_merged"]
    )


def _merge_sources(order: Sequence[ColumnOrName], systems: Sequence[str]) -> Column:
    """Aggregate provenance from each system's first occurrence, using fixed-size state regardless of group size."""

    def get_first_occurrence(system: str) -> Column:
        position = find_in_set(lit(system), "source_systems")
        return F.min(
            when(position > 0, struct(*order, position, lit(system).alias("system")))
        )

    return array_join(
        sort_array(array(*map(get_first_occurrence, systems)))["system"], ","
    )
