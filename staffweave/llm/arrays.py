"""Whole-batch operations on Arrow texts and lists, for use inside tasks.

A batch of lists is handled as its flat values and its `offsets`: list `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staffweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

SPANS = "array<struct<start: bigint, end: bigint>>"


def sizes_to_offsets(sizes: np.ndarray | pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.asarray(sizes), dtype=np.int64)])


def list_offsets(lists: pa.Array) -> np.ndarray:
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For every value, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers `start, start + 1, ...` of all ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list; 0 for an empty one."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    filled = np.diff(offsets) > 0
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=totals.dtype)
    return totals


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of each list's values."""
    bounds = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(values.tobytes())]
    )


def batch_slices(sizes: np.ndarray | pa.Array, limit: int) -> Iterator[slice]:
    """Cut a batch into runs of rows that hold less than `limit` apart from their last row."""
    cuts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return itertools.starmap(slice, itertools.pairwise([*cuts.tolist(), len(sizes)]))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts that are not null, without copying them, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def wrap_bytes(texts: pa.Array, before: bytes, after: bytes) -> pa.Array:
    """The bytes of each text between `before` and `after`."""
    return pc.binary_join_element_wise(before, texts.cast(pa.binary()), after, b"")


def split_words(texts: pa.Array) -> pa.ListArray:
    """The runs of characters between ASCII white space."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return to_list_array(lists.flatten(), list_offsets(lists))


def kept(lists: pa.Array, keep: np.ndarray) -> pa.ListArray:
    """The lists with only the values that `keep` marks."""
    return to_list_array(
        lists.flatten().filter(keep),
        sizes_to_offsets(list_sums(keep, list_offsets(lists))),
    )


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Mark the positions below `size` that lie in one of the half-open spans."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def mask_to_spans(marks: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """For each list, the maximal half-open spans of marked positions, counted from the start of the list."""
    positions = np.flatnonzero(marks)
    rows = np.searchsorted(offsets, positions, "right") - 1
    opens = np.diff(positions + rows, prepend=-2) > 1
    closes = np.roll(opens, -1)
    within = positions - offsets[rows]
    spans = pa.StructArray.from_arrays(
        [within[opens], within[closes] + 1], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(rows[opens], np.arange(len(offsets))))
