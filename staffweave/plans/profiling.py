"""Approximate profiling of entire sources. Each profile takes one scan and shuffles only fixed-size sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)

from staffweave.functions.ids import company_of_source, namespaced_id
from staffweave.functions.text import email_key, empty_to_null
from staffweave.operators.rows import union_all

PERCENTILES = (1, 25, 50, 75, 99)
FREQUENT_SHARE = 0.01

# The rank error is at most 1/2000 of the group size.
_RANK_ACCURACY = 2_000
# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_LOG_REGISTERS = 14
# Enough counters to keep the frequency error below 0.1% of the total row count.
_SKETCH_COUNTERS = 5_000


def estimate_salary_quantiles(
    salaries: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of `salary_usd_annual` by currency and pay frequency to help detect unit errors."""
    estimates = percentile_approx(
        "salary_usd_annual", [percent / 100 for percent in percentiles], _RANK_ACCURACY
    )
    groups = salaries.groupBy("currency", "pay_frequency").agg(
        count("salary_usd_annual").alias("row_count"),
        lit(list(percentiles)).alias("percent"),
        estimates.alias("estimate_usd"),
    )
    exploded = groups.select(
        "currency",
        "pay_frequency",
        "row_count",
        inline(arrays_zip("percent", "estimate_usd")),
    )
    return exploded.select(
        "currency", "pay_frequency", "percent", "row_count", "estimate_usd"
    )


def estimate_distinct_keys(aligned: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct id and email counts per source, plus an `all` row from the union of the sketches."""

    def build_sketches(source: str, df: DataFrame) -> DataFrame:
        email = (
            empty_to_null(email_key())
            if "email" in df.columns
            else lit(None).cast("string")
        )
        return df.agg(
            lit([source, "all"]).alias("counts_for"),
            count("*").alias("rows"),
            hll_sketch_agg(
                namespaced_id("employee_id", company_of_source()), _LOG_REGISTERS
            ).alias("ids"),
            hll_sketch_agg(email, _LOG_REGISTERS).alias("emails"),
        )

    sketches = union_all(build_sketches(source, df) for source, df in aligned.items())
    return (
        sketches.withColumn("source_system", explode("counts_for"))
        .groupBy("source_system")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("distinct_ids"),
            hll_sketch_estimate(hll_union_agg("emails")).alias("distinct_emails"),
        )
    )


def find_frequent_values(
    df: DataFrame, fields: Mapping[str, Column], min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """For each named string expression, find the values that account for at least `min_share` of its non-null rows.

    The threshold is 25% below `min_share`, so sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    top_k = int(1 / threshold) + 2
    values = df.select(*(value.alias(name) for name, value in fields.items()))
    sketches = (
        struct(
            lit(name).alias("field"),
            count(name).alias("field_rows"),
            call_function(
                "approx_top_k", name, lit(top_k), lit(_SKETCH_COUNTERS)
            ).alias("top"),
        )
        for name in fields
    )
    return (
        values.agg(array(*sketches).alias("sketches"))
        .select(inline("sketches"))
        .select("field", inline("top"), "field_rows")
        .filter(
            col("item").isNotNull() & (col("count") >= col("field_rows") * threshold)
        )
        .toDF("field", "value", "estimated_rows", "field_rows")
    )
