"""Column expressions for word tokenization and shingling."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    greatest,
    lit,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"

_SPACES = r"[\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), lambda x: func(x))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, _SPACES), "")


def shingle_hashes(tokens: Column, shingle_size: int) -> Column:
    """Hash every window of `shingle_size` consecutive words, preserving order and duplicates.

    XXH64 is chained across the words, starting from seed 42, to avoid building a string. A shorter input yields one
    shingle, and an empty input yields none. `tokens` must be a materialized column or come from `bind`.
    """
    if shingle_size < 1:
        raise ValueError("A shingle has at least one word")
    starts = sequence(lit(1), greatest(size(tokens) - shingle_size + 1, lit(1)))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(tokens, start, shingle_size))
    )
    return when(size(tokens) > 0, hashes).otherwise(array())
