"""Select one row per key using an explicit ordering.

Each task first reduces its own rows to one per key, so a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, max_by, min_by, row_number, struct

from staffweave.functions.columns import ColumnOrName, as_column, as_list, quoted


def first_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key, sorted by `order` with nulls first. Null keys form one group.

    `aggregates` are computed over all rows of the key and replace any existing column of the same name.
    """
    return _select_per_key(df, as_list(key), order, aggregates, last=False)


def last_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Like `first_per_key`, but return the last row per key. Nulls still sort first."""
    return _select_per_key(df, as_list(key), order, aggregates, last=True)


def _select_per_key(
    df: DataFrame,
    keys: list[str],
    order: Sequence[ColumnOrName],
    aggregates: dict[str, Column],
    last: bool,
) -> DataFrame:
    if not aggregates:
        # Spark optimizes this into a group limit before the shuffle and prunes unused columns.
        window = Window.partitionBy(*keys).orderBy(
            *(as_column(col).desc() if last else col for col in order)
        )
        return (
            df.withColumn("_rank", row_number().over(window))
            .filter("_rank = 1")
            .drop("_rank")
        )

    value_cols_sql = ", ".join(
        quoted(name)
        for name in df.columns
        if name not in keys and name not in aggregates
    )
    selected_row = (max_by if last else min_by)(
        expr(f"struct({value_cols_sql})"),
        order[0] if len(order) == 1 else struct(*order),
    )
    agg_df = df.groupBy(*keys).agg(
        selected_row.alias("_chosen"),
        *(agg.alias(name) for name, agg in aggregates.items()),
    )
    return agg_df.select(*keys, "_chosen.*", *aggregates)
