"""Pack pieces into sequences by shortest-pack-first histogram packing (Krell et al., 2021).

The plan is computed from the length histogram alone, so its size is bounded by the sequence length rather than the
corpus size. It lists packing patterns and the number of sequences that use each. Pieces of the same length are then
ranked, and each piece's rank determines its sequence and offset.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    floor,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from staffweave.functions.columns import map_lookup
from staffweave.llm.corpus import (
    input_row_hash,
    prefix_input_columns,
    rows_per_task,
    restore_input_columns,
)
from staffweave.llm.tokenizing import ID_BYTES, SEQUENCE_TOKENS
from staffweave.operators.sequences import with_window_measures, sum_before
from staffweave.storage import materialize

# Approximate maximum number of same-length pieces ranked in a single window partition.
SLICE_ROWS = 1_000_000

# Full-length pieces are both the most frequent and the largest, so each task needs several slices to balance the load.
_SLICES_PER_TASK = 32
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


class Pattern(NamedTuple):
    """A layout shared by `sequences` sequences of `tokens` tokens each. `runs` holds (piece length, count) pairs."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def with_piece(self, length: int, n_sequences: int) -> "Pattern":
        *previous_runs, (last_length, repeats) = self.runs
        runs = (
            (*previous_runs, (length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.tokens + length, runs, n_sequences)


def shortest_pack_first(
    histogram: Mapping[int, int], max_tokens: int = SEQUENCE_TOKENS
) -> list[Pattern]:
    """Assign pieces, from longest to shortest, to the shortest sequences with enough remaining capacity.

    Pieces that fit in no existing sequence start new ones, as many per sequence as fit. Each distinct length adds at
    most three patterns.
    """
    patterns: list[Pattern] = []
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        while n_pieces and patterns and patterns[0].tokens + length <= max_tokens:
            shortest = heapq.heappop(patterns)
            n_placed = min(n_pieces, shortest.sequences)
            heapq.heappush(patterns, shortest.with_piece(length, n_placed))
            if n_placed < shortest.sequences:
                heapq.heappush(
                    patterns, shortest._replace(sequences=shortest.sequences - n_placed)
                )
            n_pieces -= n_placed
        n_full_sequences, remainder = divmod(n_pieces, max_tokens // length)
        for repeats, n_sequences in (
            (max_tokens // length, n_full_sequences),
            (remainder, 1),
        ):
            if repeats and n_sequences:
                heapq.heappush(
                    patterns,
                    Pattern(repeats * length, ((length, repeats),), n_sequences),
                )
    return sorted(patterns, reverse=True)


def pack_pieces(
    pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` based on its `length`. Both start at 0 and leave no gaps.

    Pieces of the same length are assigned in content hash order, so results are deterministic. Each duplicate row gets
    its own position. Pieces whose length is null, below 1 or above `max_tokens` are not packed and get nulls in both
    columns.
    """
    is_valid_length = col("length").between(1, max_tokens)
    prefixed = prefix_input_columns(
        pieces,
        when(is_valid_length, col("length")).otherwise(0).cast("long").alias("length"),
    )
    hashed = materialize(prefixed.withColumn("draw", input_row_hash(prefixed)))
    histogram = dict(hashed.groupBy("length").count().collect())
    slice_rows = rows_per_task(
        pieces.sparkSession, sum(histogram.values()) // _SLICES_PER_TASK, slice_rows
    )
    slice_counts = {
        length: -(-count // slice_rows)
        for length, count in histogram.items()
        if count > slice_rows
    }
    slice_id = (
        floor(col("draw") / 2.0**64 * map_lookup("length", slice_counts, "double"))
        if slice_counts
        else None
    )
    ranked = with_window_measures(
        hashed, "length", "draw", slice_id, rank=sum_before(lit(1))
    )

    histogram.pop(0, None)
    rows = [
        dict(zip(_PLACEMENT_COLUMNS, run, strict=True))
        for run in _places(shortest_pack_first(histogram, max_tokens))
    ]
    table = pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
    )
    # Safe to broadcast: at most three patterns per length, each with fewer than sqrt(2 * max_tokens) distinct lengths.
    placements = broadcast(
        pieces.sparkSession.createDataFrame(table).withColumnRenamed(
            "length", "run_length"
        )
    )
    joined = ranked.join(
        placements,
        expr("length = run_length AND rank >= first_rank AND rank < end_rank"),
        "left",
    )
    return restore_input_columns(
        joined,
        sequence_id=expr("first_sequence + (rank - first_rank) div per_sequence"),
        offset=expr("first_offset + (rank - first_rank) % per_sequence * length"),
    )


def assemble_sequences(
    packed: DataFrame, max_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of `sequence_id`, `n_tokens`, per-piece `doc_ids` and `offsets`, and `ids`.

    Each sequence is padded to `max_tokens`, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    assigned = packed.dropna(subset="sequence_id")
    sequences = assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        max_tokens
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        (ID_BYTES * padded_length).cast("int"),
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    layout_columns = (
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
    return sequences.select(
        "sequence_id", "n_tokens", *layout_columns, padded_ids.alias("ids")
    )


def _places(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the `_PLACEMENT_COLUMNS` values for each run of each pattern, assigning it a rank range for its length."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.sequences
            yield length, first_rank, next_rank[length], repeats, first_sequence, offset
            offset += repeats * length
        first_sequence += pattern.sequences
