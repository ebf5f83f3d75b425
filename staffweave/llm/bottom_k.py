"""Bottom-k sketches for document fingerprinting, implemented entirely with column expressions.

A sketch is the sorted array of the `k` smallest distinct shingle hashes. It is a uniform sample of the text's
shingles, and sampling is consistent across texts, so two sketches estimate their texts' overlap (Broder, 1997). A
sketch with fewer than `k` hashes covers every shingle, and estimates between such sketches are exact. All sketches
passed to a function must have been built with the same `k` as that call uses.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    flatten,
    get,
    least,
    lit,
    lower,
    lpad,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from staffweave.llm.corpus import (
    prefix_input_columns,
    restore_input_columns,
    text_or_empty,
)
from staffweave.llm.words import bind, lower_ascii, shingle_hashes, words

K = 64
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def with_sketches(
    docs: DataFrame, k: int = K, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add each text's `sketch` and estimated `distinct_shingles`. Identical texts get identical values."""
    sketched = prefix_input_columns(
        docs, sketch(text_or_empty(), k, shingle_words).alias("sketch")
    )
    return restore_input_columns(
        sketched,
        sketch=col("sketch"),
        distinct_shingles=distinct_count(col("sketch"), k),
    )


def sketch(text: Column, k: int = K, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the sketch of the full text after ASCII lowercasing. It is empty if the text is null or has no words."""
    if k < 2:
        raise ValueError("A sketch holds at least two hashes")
    hashes = bind(
        words(lower_ascii(text)), lambda tokens: shingle_hashes(tokens, shingle_words)
    )
    return _bottom_k(hashes, k)


def merge_sketches(*sketches: Column, k: int = K) -> Column:
    """Return the union sketch. For chunks that overlap by `shingle_words - 1` words, this is the full text's sketch."""
    return _bottom_k(flatten(array_compact(array(*sketches))), k)


def merge_sketches_by_key(df: DataFrame, key: str, k: int = K) -> DataFrame:
    """Merge the `sketch` column by `key`. Null keys form their own group, and null sketches are treated as empty.

    Hashes are spread across all tasks for deduplication, and each task then shuffles at most `k` per key.
    """
    hashes = df.select(
        col(key).alias("key"), explode_outer("sketch").alias("hash")
    ).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    smallest_hashes = hashes.withColumn("place", rank).filter(col("place") <= k)
    return (
        smallest_hashes.groupBy("key")
        .agg(sort_array(collect_list("hash")))
        .toDF(key, "sketch")
    )


def distinct_count(hashes: Column, k: int = K) -> Column:
    """Estimate the number of distinct shingles from the fraction of the hash space below the k-th hash."""
    fraction_below = (get(hashes, k - 1).cast("double") + 2.0**63) / 2.0**64
    return coalesce(try_divide(lit(k - 1), fraction_below), size(hashes))


def jaccard_similarity(left: Column, right: Column, k: int = K) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Return 1 if both are empty."""
    return _overlap_fraction(left, right, k, array_union)


def containment(query: Column, reference: Column, k: int = K) -> Column:
    """Estimate the fraction of the shingles in `query` that are also in `reference`. Return 1 if `query` is empty.

    The result is null if `reference` is so much larger that no hash of `query` falls within its sampled range.
    """
    return _overlap_fraction(query, reference, k, lambda left, _right: left)


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a hex string, with 16 digits per hash."""
    return array_join(
        transform(hashes, lambda value: lower(lpad(F.hex(value), 16, "0"))), ""
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def _overlap_fraction(
    left: Column, right: Column, k: int, base_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return the fraction of `base_fn(left, right)` in both sketches, within the hash range that both fully cover."""
    threshold = least(get(left, k - 1), get(right, k - 1), lit(_MAX_HASH))
    sample_size = bind(
        threshold,
        lambda limit: size(
            F.filter(base_fn(left, right), lambda value: value <= limit)
        ),
    )
    fraction = try_divide(size(array_intersect(left, right)), sample_size)
    return when(size(base_fn(left, right)) == 0, 1.0).otherwise(fraction)
