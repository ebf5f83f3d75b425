"""Bloom-style pre-filter that finds a table's join candidates without shuffling it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

SIEVE_WORDS = 1 << 18


def sieved(
    rows: DataFrame, keys: DataFrame, key: str, words: int = SIEVE_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `keys`, comparing `key` null-safely.

    Broadcasts a bitmap of key hashes, at most `words` longs in size. The false positive rate grows with the number
    of keys, so an exact join must follow. `key` must have the same data type in both DataFrames.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed_df = rows.join(broadcast(bitmap_df), word_index == col("_word"), "left")
    is_candidate = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return probed_df.filter(is_candidate).drop("_word", "_bits"), probed_df.filter(
        ~is_candidate
    ).drop("_word", "_bits")
