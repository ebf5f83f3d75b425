"""Two-dimensional dominance counting without enumerating the pairs.

Two distinct integers have exactly one most significant differing bit. Rows are therefore assigned to buckets keyed
by a bit position and the bits above it, so that an upper and a lower row share exactly one bucket if the upper row's
value is larger. The count for each bucket is derived from the rank sum of its upper rows, as in the Mann-Whitney U
test. Ranks come from a single range-partitioned sort, so even a very large bucket is distributed across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, lit, sequence

from staffweave.operators.sequences import numbered


def count_dominated_pairs(df: DataFrame, num_bits: int = 63) -> DataFrame:
    """For each `key`, count the (upper, lower) row `pairs` in which the upper row has both a larger `x` and `y`.

    `is_upper` distinguishes the two groups. `x` must be an integer in [0, 2 ** `num_bits`), and `y` can be any
    orderable type. Each row is replicated at most `num_bits` times. Keys with no such pairs may be omitted.
    """
    bucketed = (
        df.withColumn("bit", explode(sequence(lit(0), lit(num_bits - 1))))
        .filter("getbit(bigint(x), bit) = int(is_upper)")
        .selectExpr(
            "key",
            "bit",
            "shiftright(bigint(x), bit + 1) AS higher_bits",
            "y",
            "is_upper",
        )
    )
    bucket_cols = ["key", "bit", "higher_bits"]
    rank_stats = (
        numbered(bucketed, "place", *bucket_cols, "y", desc("is_upper"))
        .groupBy(*bucket_cols)
        .agg(
            expr("count_if(is_upper) AS uppers"),
            expr("CAST(min(place) AS DECIMAL(19)) AS first_place"),
            expr("sum(CAST(if(is_upper, place, 0) AS DECIMAL(28))) AS upper_places"),
        )
    )
    pairs_per_bucket = expr(
        "bigint(upper_places - uppers * first_place) - uppers * (uppers - 1) DIV 2"
    )
    return rank_stats.groupBy("key").agg(F.sum(pairs_per_bucket).alias("pairs"))
