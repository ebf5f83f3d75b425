"""Allocate a total across rows, either as integer seats by highest quotients or proportionally with caps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from staffweave.llm.corpus import prefix_input_columns, restore_input_columns


def allocate_sainte_lague(
    df: DataFrame, votes: Column, seats: Column, name: Column, house: Column
) -> DataFrame:
    """Add `quota`, each row's share of the `seats` in its `house` group, by the Sainte-Laguë method.

    `name` must be unique within a group, and ties go to the smaller name. A group with no votes gets no seats.

    Seats go to the highest quotients votes / 1, 3, 5, ... With n rows, the divisor lies between those for `seats` plus
    and minus n / 2. That fixes all but a few seats per row, so only those quotients are ranked, whatever the total.
    """
    group_window = Window.partitionBy("house")
    vote_share = zeroifnull(try_divide("votes", F.sum("votes").over(group_window)))
    margin = count("*").over(group_window) / 2
    bounds = {
        "sure": greatest(floor(vote_share * (col("seats") - margin) - 0.5), lit(0)),
        "at_most": ceil(vote_share * (col("seats") + margin) + 0.5),
    }
    by_quotient = group_window.orderBy(
        (col("votes") / (2 * col("seat") + 1)).desc(), asc_nulls_last("name"), "seat"
    )
    candidate_seats = (
        prefix_input_columns(
            df,
            votes.alias("votes"),
            seats.alias("seats"),
            name.alias("name"),
            house.alias("house"),
        )
        .withColumns(bounds)
        .withColumn("open_seats", col("seats") - F.sum("sure").over(group_window))
        .withColumn("seat", explode(sequence("sure", "at_most")))
        .withColumn(
            "won",
            (row_number().over(by_quotient) <= col("open_seats")) & (col("votes") > 0),
        )
        .withColumn(
            "quota",
            col("sure") + count_if("won").over(Window.partitionBy("house", "name")),
        )
    )
    return restore_input_columns(
        candidate_seats.filter("seat = sure"), quota=col("quota")
    )


def allocate_capped_shares(
    df: DataFrame, weight: Column, cap: Column, total: Column
) -> DataFrame:
    """Add `target`, each row's weighted share of `total`, redistributing any excess over a cap to the other rows.

    Rows reach their caps in order of cap / weight. Treating each prefix of that order as capped gives a candidate
    rate per unit of weight for the remaining rows, and the highest rate is the correct one. Zero-weight rows get 0.
    """
    input_cols = (
        weight.cast("double").alias("weight"),
        when(weight > 0, cap).otherwise(0).alias("cap"),
    )
    sort_key = struct(try_divide("cap", "weight"), "cap")
    global_window = Window.partitionBy()
    suffix_window = Window.orderBy(sort_key.desc())
    capped_total = F.sum("cap").over(global_window) - F.sum("cap").over(suffix_window)
    rate = try_divide(col("total") - capped_total, F.sum("weight").over(suffix_window))
    candidates = prefix_input_columns(df, *input_cols, total.alias("total")).withColumn(
        "per_weight", rate
    )
    return restore_input_columns(
        candidates,
        target=least(
            col("cap"), col("weight") * F.max("per_weight").over(global_window)
        ),
    )
