"""Compare co-partitioned names locally, so that neither signatures nor candidate pairs are shuffled."""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from staffweave.functions.signatures import (
    class_combinations,
    class_hashes,
    to_code_points,
    edit_budgets,
    max_edit_ratio,
    group_row_indices,
    compute_letter_bitmasks,
    min_long_name_length,
)
from staffweave.functions.similarity import common_subsequence_lengths
from staffweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Sentinel for `edits` and `lead` when a name's block is not split into cells.
ALL_CELLS = -1

_COMPARISONS_PER_BATCH = 1 << 16
_CANDIDATES_PER_BATCH = 1 << 19


def search_cells(
    partitioned_df: DataFrame, threshold: float, is_self_join: bool, best_only: bool
) -> DataFrame:
    """Find similar but non-identical names within each cell, excluding pairs in which both names are long.

    `partitioned_df` has `block`, `name`, `is_left`, `is_right`, `kept`, `edits` and `lead`, and each partition must
    fit in memory. The result may contain duplicate pairs. With `best_only`, each cell returns only the best match
    for each left name.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        bitmasks = np.concatenate(
            [compute_letter_bitmasks(batch["name"]) for batch in batches]
        )
        rows = pa.concat_batches(batches)
        for cell, indices in group_row_indices(
            rows["kept"], rows["edits"], rows["lead"]
        ).items():
            names = rows.take(indices)
            candidates = _generate_candidates(
                names, bitmasks[indices], *cell, max_edit_ratio(threshold), is_self_join
            )
            matches = (
                _score_pairs(names, pairs, threshold)
                for pairs in _deduplicate_batches(candidates)
            )
            if best_only:
                matches = [
                    functools.reduce(
                        lambda acc, batch: _select_best_matches(
                            pa.concat_batches([acc, batch])
                        ),
                        map(_select_best_matches, matches),
                    )
                ]
            yield from (
                pairs.drop_columns("left") for pairs in matches if pairs.num_rows
            )

    schema = partitioned_df.selectExpr(
        "block", "name AS name_1", "name AS name_2", "0D AS score"
    ).schema.toNullable()
    return partitioned_df.withColumn("block_hash", xxhash64("block")).mapInArrow(
        search_partition, schema
    )


def _generate_candidates(
    names: pa.RecordBatch,
    bitmasks: np.ndarray,
    n_kept: int,
    edit_budget: int,
    lead: int,
    edit_ratio: float,
    is_self_join: bool,
) -> Iterator[np.ndarray]:
    """Yield row pairs that share a signature and pass the length and letter filters, as `left * len(names) + right`."""
    lengths, (low, high) = pc.utf8_length(names["name"]).to_numpy(), bitmasks.T.copy()
    is_left, is_right = (
        names[side].to_numpy(zero_copy_only=False) for side in ("is_left", "is_right")
    )
    groups_by_budget: dict[int, list] = {}
    for (length,), rows in group_row_indices(lengths).items():
        code_points = to_code_points(names["name"].take(rows)).reshape(
            len(rows), length
        )
        for edits in edit_budgets(length, edit_ratio):
            if edit_budget in (edits, ALL_CELLS):
                groups_by_budget.setdefault(edits, []).append((rows, code_points))

    for edits, groups in groups_by_budget.items():
        rows = np.concatenate([rows for rows, _ in groups])
        hashes = np.hstack(
            [class_hashes(code_points, edits, n_kept) for _, code_points in groups]
        )
        block_hashes = names["block_hash"].to_numpy()[rows].view(np.uint64)
        masks = [is_left[rows]] if is_self_join else [is_left[rows], is_right[rows]]
        combos_by_lead = enumerate(class_combinations(edits, n_kept).values())
        for combo in (
            combo
            for index, combos in combos_by_lead
            if lead in (index, ALL_CELLS)
            for combo in combos
        ):
            for left, right in _meetings(
                rows, block_hashes + hashes[list(combo)].sum(axis=0), masks
            ):
                min_edits = np.bitwise_count(low[left] ^ low[right]) + np.bitwise_count(
                    high[left] ^ high[right]
                )
                within_budget = np.flatnonzero(min_edits <= edits)
                left = left[within_budget]
                right = right[within_budget]
                within_ratio = np.maximum(
                    min_edits[within_budget], abs(lengths[left] - lengths[right])
                ) <= edit_ratio * (lengths[left] + lengths[right])
                has_short_name = np.minimum(
                    lengths[left], lengths[right]
                ) < min_long_name_length(edit_ratio)
                yield (left * len(lengths) + right)[within_ratio & has_short_name]


def _meetings(
    rows: np.ndarray, keys: np.ndarray, masks: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Equi-join `rows` on `keys`, yielding the matching pairs in batches.

    Two masks select the left and right sides. A single mask means a self-join, with each unordered pair yielded once.
    """
    orders = [np.flatnonzero(mask)[np.argsort(keys[mask])] for mask in masks]
    left_keys = keys[orders[0]]
    right_keys = keys[orders[-1]]
    left_rows = rows[orders[0]]
    right_rows = rows[orders[-1]]
    starts = (
        np.arange(1, len(left_keys) + 1)
        if len(masks) == 1
        else np.searchsorted(right_keys, left_keys)
    )
    counts = np.searchsorted(right_keys, left_keys, "right") - starts
    matched = np.flatnonzero(counts)
    for batch in np.split(
        matched,
        np.flatnonzero(np.diff(np.cumsum(counts[matched]) // _COMPARISONS_PER_BATCH))
        + 1,
    ):
        n_matches = counts[batch]
        right_idx = np.repeat(
            starts[batch] - (np.cumsum(n_matches) - n_matches), n_matches
        ) + np.arange(n_matches.sum())
        yield np.repeat(left_rows[batch], n_matches), right_rows[right_idx]


def _deduplicate_batches(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Coalesce the input into larger batches and deduplicate within each. Always yields at least one batch."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch)
        if count >= _CANDIDATES_PER_BATCH:
            yield np.unique(np.concatenate(buffer))
            buffer, count = [], 0
    yield np.unique(np.concatenate([*buffer, np.arange(0)]))


def _score_pairs(
    names: pa.RecordBatch, pairs: np.ndarray, threshold: float
) -> pa.RecordBatch:
    left_rows, right_rows = np.divmod(pairs, names.num_rows)
    left, right = (
        names.select(["block", "name"]).take(rows) for rows in (left_rows, right_rows)
    )
    total_lengths = pc.add(
        pc.utf8_length(left["name"]), pc.utf8_length(right["name"])
    ).to_numpy()
    scores = (
        common_subsequence_lengths(left["name"], right["name"]).to_numpy()
        * 200.0
        / total_lengths
    )
    # Signature hashes can collide across blocks, so compare the actual block values here.
    is_valid_pair = pc.and_(
        pc.equal(left["block"], right["block"]),
        pc.not_equal(left["name"], right["name"]),
    )
    columns = {
        "left": left_rows,
        "block": left["block"],
        "name_1": left["name"],
        "name_2": right["name"],
        "score": scores,
    }
    return pa.record_batch(columns).filter(pc.and_(is_valid_pair, scores >= threshold))


def _select_best_matches(pairs: pa.RecordBatch) -> pa.RecordBatch:
    ranked = pairs.sort_by([("score", "descending"), ("name_2", "ascending")])
    return ranked.take(np.unique(ranked["left"].to_numpy(), return_index=True)[1])
