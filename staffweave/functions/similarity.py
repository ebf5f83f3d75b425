"""String similarity based on indel (insertion/deletion) distance, which Spark's `levenshtein` does not provide."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, length, try_divide, when
from pyspark.sql.types import IntegerType

from staffweave.functions.columns import ColumnOrName, as_column
from staffweave.functions.signatures import to_code_points
from staffweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CODE_POINTS_PER_BATCH = 1 << 20
_PAD_CODE_POINT = 0x110000


def similarity(
    left: ColumnOrName, right: ColumnOrName, *, evaluate_once: bool = False
) -> Column:
    """Return the percentage (0 to 100) of both strings' code points in their longest common subsequence (LCS).

    The comparison is case-sensitive and returns null if either string is null or both are empty. Only unequal
    strings are sent to the Python UDF. `evaluate_once` stops the optimizer from duplicating the UDF call in a
    downstream filter on the score.
    """
    left, right = as_column(left), as_column(right)
    lcs_udf = arrow_udf(common_subsequence_lengths, IntegerType())
    udf_inputs = (when(left != right, text).otherwise("") for text in (left, right))
    udf_result = (lcs_udf.asNondeterministic() if evaluate_once else lcs_udf)(
        *udf_inputs
    )
    lcs_length = when(left == right, length(left)).otherwise(udf_result)
    return try_divide(lcs_length * 200.0, length(left) + length(right))


def common_subsequence_lengths(lefts: pa.Array, rights: pa.Array) -> pa.Array:
    """Return the length of each pair's longest common subsequence, batching pairs of similar length."""
    lengths = np.maximum(pc.utf8_length(lefts), pc.utf8_length(rights))
    widths = 2 ** np.frexp(lengths - 1)[1]
    lcs_lengths = np.zeros(len(lengths), np.int32)
    for width in np.unique(widths[lengths > 0]).tolist():
        indices = np.flatnonzero((widths == width) & (lengths > 0))
        for rows in np.array_split(
            indices,
            min(len(indices), 1 + len(indices) * width // _CODE_POINTS_PER_BATCH),
        ):
            lcs_lengths[rows] = _bit_parallel_lcs(
                _pad_code_points(lefts.take(rows), 0),
                _pad_code_points(rights.take(rows), 1),
            )
    return pa.array(lcs_lengths)


def _pad_code_points(texts: pa.Array, pad_offset: int) -> np.ndarray:
    """Return one row of code points per string, padded to a multiple of eight with a non-Unicode sentinel."""
    lengths = pc.utf8_length(texts).to_numpy()
    code_points = np.full(
        (len(texts), -(-lengths.max() // 8) * 8),
        _PAD_CODE_POINT + pad_offset,
        np.uint32,
    )
    code_points[np.arange(code_points.shape[1]) < lengths[:, None]] = to_code_points(
        texts
    )
    return code_points


def _bit_parallel_lcs(lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
    """Compute LCS lengths with the bit-parallel algorithm (Hyyrö, 2004).

    Uses one bit per left position, across as many 64-bit words as needed, and one iteration per right position.
    """
    num_pairs, width = lefts.shape
    match_masks = np.zeros((num_pairs, -(-width // 64)), np.uint64)
    unmatched = ~match_masks.T.copy()
    for characters in rights.T:
        packed = np.packbits(lefts == characters[:, None], bitorder="little")
        match_masks.view(np.uint8)[:, : width // 8] = packed.reshape(
            num_pairs, width // 8
        )
        carry = np.zeros(num_pairs, bool)
        for word, match_mask in zip(unmatched, match_masks.T, strict=True):
            matches = word & match_mask
            total = word + matches + carry
            carry = (total < word) | (carry & (total == word))
            word[:] = total | (word ^ matches)
    return np.bitwise_count(~unmatched).sum(axis=0)
