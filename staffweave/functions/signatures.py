"""Blocking keys for a similarity join: any two sufficiently similar names are guaranteed to share one.

Two names reach a similarity threshold only if they are at most `edits` insertions and deletions apart, where
`edits` depends on their lengths. Partition the alphabet into `edits + num_kept` classes. Each edit affects one
class, so at least `num_kept` classes are unaffected, and the two names are identical when projected onto them.
A signature is the hash of such a projection, and a name has one for every combination of `num_kept` classes. This
is the pigeonhole argument of PartEnum (Arasu, Ganti and Kaushik, 2006), applied to characters.

A projection spans the whole name, so a common first or last name does not produce a common signature. A larger
`num_kept` gives more signatures per name, but makes collisions between unrelated names far less likely.

Signatures do not need to be shuffled. Names that share one also share its leading class, so it is enough to shuffle
a name to one *bucket* per leading class and compute its signatures there. A name has `edits + 1` buckets per edit
budget as long as `num_kept` is at most 3.

An alphabet cannot be split into many classes that are each frequent enough to be selective, so pairs of long names
are blocked on q-grams instead.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from staffweave.functions.columns import ColumnOrName
from staffweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Assigning characters to classes in order of their frequency in names keeps the classes balanced.
_RANK_BY_FREQUENCY = {
    ord(char): rank for rank, char in enumerate("aeroin stlkhdumcgbpyfjvwzxq")
}
_ASCII_RANKS = np.array(
    [_RANK_BY_FREQUENCY.get(code, code) for code in range(128)], np.uint32
)
# Number of a signature's classes that are left out of the bucket key and only compared within the bucket.
_CLASSES_WITHIN_BUCKET = 2
# A name counts as long once its edit budget reaches this value.
_LONG_NAME_EDITS = 9
# This limit keeps a name's projection at about eight characters, regardless of its length.
_SIGNATURES_PER_EDIT = 26
_FNV_PRIME = np.uint64(0x100000001B3)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# 4-bit Johnson counter: counts from 0 to 7 and wraps around, flipping one bit per step.
_JOHNSON_CODE = np.array(
    [0b0000, 0b0001, 0b0011, 0b0111, 0b1111, 0b1110, 0b1100, 0b1000], np.uint8
)
# Prevents floating-point error from flooring an exact integer product to the integer below.
_EPSILON = 1e-9


def max_edit_ratio(threshold: float) -> float:
    """Return the maximum ratio of edits to combined length in code points at which a pair reaches `threshold`."""
    return (100 - threshold) / 100 + _EPSILON


def candidate_lengths(length: int, edit_ratio: float) -> range:
    """Return the range of name lengths that can match a name of this length."""
    length_ratio = (1 + edit_ratio) / (1 - edit_ratio)
    return range(
        math.ceil(length / length_ratio), math.floor(length * length_ratio) + 1
    )


def max_edit_budget(length: int, edit_ratio: float) -> int:
    """Return the maximum number of edits between a name of this length and any match."""
    return math.floor(edit_ratio * (length + candidate_lengths(length, edit_ratio)[-1]))


def min_long_name_length(edit_ratio: float) -> int:
    return math.ceil(_LONG_NAME_EDITS * (1 - edit_ratio) / (2 * edit_ratio))


def to_code_points(names: pa.Array) -> np.ndarray:
    """Return the code points of all names, concatenated into a flat array."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(names)], names.cast(pa.string())), ""
    )
    return np.frombuffer(joined[0].as_py().encode("utf-32-le"), np.uint32)


def name_buckets(
    name: ColumnOrName, num_kept: ColumnOrName, threshold: float
) -> Column:
    """Return the buckets in which a name can match a short name.

    Each bucket has an edit budget (`edits`), the index of its prefix in `class_combinations` (`lead`) and a `key`.
    """
    edit_ratio = max_edit_ratio(threshold)

    def compute_buckets(names: pa.Array, kept_counts: pa.Array) -> pa.Array:
        groups = group_row_indices(pc.utf8_length(names), kept_counts)
        parts = [
            _buckets_for_equal_lengths(names.take(rows), count, edit_ratio)
            for (_, count), rows in groups.items()
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.concatenate(list(groups.values())))
        )

    return arrow_udf(
        compute_buckets, "array<struct<edits: int, lead: int, key: bigint>>"
    )(name, num_kept)


def letter_bitmask(name: ColumnOrName) -> Column:
    """Apply `compute_letter_bitmasks` to a name column, returning a struct of `low` and `high` words."""

    def compute_bitmasks(names: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(compute_letter_bitmasks(names).view(np.int64).T), ["low", "high"]
        )

    return arrow_udf(compute_bitmasks, "low bigint, high bigint")(name)


def compute_letter_bitmasks(names: pa.Array) -> np.ndarray:
    """Encode each name's letter counts as two 64-bit words.

    Each edit flips one bit, so two names cannot match if the Hamming distance of their masks exceeds the edit budget.
    """
    slots = to_code_points(names) % 32 + 32 * np.repeat(
        np.arange(len(names)), pc.utf8_length(names)
    )
    nibbles = _JOHNSON_CODE[np.bincount(slots, minlength=32 * len(names)) % 8]
    return (nibbles[0::2] << 4 | nibbles[1::2]).view(np.uint64).reshape(-1, 2)


def group_row_indices(*columns: pa.Array) -> dict[tuple, np.ndarray]:
    """Group row indices by their combination of values in the given integer columns."""
    values = np.column_stack(columns)
    order = np.lexsort(values.T)
    groups = np.split(
        order, np.flatnonzero(np.diff(values[order], axis=0).any(axis=1)) + 1
    )
    return {tuple(values[rows[0]].tolist()): rows for rows in groups}


def edit_budgets(length: int, edit_ratio: float) -> range:
    """Return the edit budgets a name needs signatures for. A pair joins on the maximum budget of its shorter name."""
    min_length = candidate_lengths(length, edit_ratio)[0]
    max_length = min(length, min_long_name_length(edit_ratio) - 1)
    return range(
        max_edit_budget(min_length, edit_ratio),
        max_edit_budget(max_length, edit_ratio) + 1,
    )


def class_combinations(edits: int, num_kept: int) -> dict[tuple, list[tuple]]:
    """Return the class combinations that form signatures, grouped by the prefix that determines their bucket."""
    num_kept = _cap_class_count(num_kept, edits)
    prefix_length = max(1, num_kept - _CLASSES_WITHIN_BUCKET)
    combos = itertools.combinations(range(edits + num_kept), num_kept)
    return {
        prefix: list(group)
        for prefix, group in itertools.groupby(
            combos, lambda combo: combo[:prefix_length]
        )
    }


def class_hashes(code_points: np.ndarray, edits: int, num_kept: int) -> np.ndarray:
    """Compute the FNV hash of each name's characters in each class.

    The input has one row per name and the result has one row per class. A signature is the sum of its class hashes.
    """
    num_classes = edits + _cap_class_count(num_kept, edits)
    name_indices = np.arange(len(code_points))
    hashes = np.repeat(
        ((edits << 32) + 1 + np.arange(num_classes, dtype=np.uint64)) * _GOLDEN_RATIO,
        len(name_indices),
    )
    for characters in code_points.T:
        cycle_position = np.where(
            characters < 128, _ASCII_RANKS[characters % 128], characters
        ) % (2 * num_classes)
        class_ids = np.minimum(
            cycle_position, 2 * num_classes - 1 - cycle_position
        ).astype(np.int64)
        flat_indices = class_ids * len(name_indices) + name_indices
        hashes[flat_indices] = (hashes[flat_indices] ^ characters) * _FNV_PRIME
    return ((hashes ^ hashes >> 32) * _GOLDEN_RATIO).reshape(num_classes, -1)


def _buckets_for_equal_lengths(
    names: pa.Array, num_kept: int, edit_ratio: float
) -> pa.ListArray:
    """Compute buckets for names of equal length, vectorized over a matrix with one row of code points per name."""
    code_points = to_code_points(names).reshape(len(names), -1)
    labels = []
    keys = []
    for edits in edit_budgets(code_points.shape[1], edit_ratio):
        hashes = class_hashes(code_points, edits, num_kept)
        for prefix_index, prefix in enumerate(class_combinations(edits, num_kept)):
            labels.append((edits, prefix_index))
            keys.append(hashes[list(prefix)].sum(axis=0))
    budgets, prefix_indices = np.tile(
        np.array(labels, np.int32).reshape(-1, 2).T, len(names)
    )
    fields = [
        budgets,
        prefix_indices,
        np.array(keys, np.uint64).T.ravel().view(np.int64),
    ]
    offsets = np.arange(len(names) + 1, dtype=np.int32) * len(labels)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["edits", "lead", "key"])
    )


def _cap_class_count(num_kept: int, edits: int) -> int:
    """Cap `num_kept` so that the number of signatures grows at most linearly with the edit budget."""
    max_signatures = _SIGNATURES_PER_EDIT * (edits + 1)
    return max(
        count
        for count in range(1, num_kept + 1)
        if math.comb(edits + count, count) <= max_signatures
    )
