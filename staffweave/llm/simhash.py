"""Near-duplicate detection with SimHash, using a grid range join on per-segment popcounts.

Each fingerprint is split into segments, and each segment's popcount is one coordinate of a point. Flipping a bit
moves the point by one step, so the Manhattan distance between two points is at most the Hamming distance between
their fingerprints. Points lie in a grid of unit cells. Each is replicated to the cells within half the maximum
distance, so two points share a cell if and only if they are in range. Only these candidate pairs are compared bitwise.

With 2-bit segments and a maximum distance of 2, a point is replicated to about 49 cells, and two unrelated
fingerprints become a candidate pair with probability 2e-11. Exact duplicates share a fingerprint and are indexed once.
"""

import functools
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    make_valid_utf8,
    row_number,
    shiftleft,
    shiftright,
    split,
    struct,
    transform,
)

from staffweave.llm.arrays import (
    flat_bytes,
    wrap_bytes,
    list_offsets,
    sizes_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    split_words,
)
from staffweave.llm.corpus import (
    DOC_KEY,
    input_row_hash,
    prefix_input_columns,
    doc_key,
    restore_input_columns,
    text_or_empty,
)
from staffweave.operators.components import connected_components
from staffweave.operators.skew import (
    TILE_ROWS,
    hot_keys,
    lookup,
    salted_lookup,
    tiled_join,
)
from staffweave.session import register_pickle_by_value
from staffweave.storage import materialize, releases_intermediates

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENT_BITS = 2

_HASH_SEED = 42
_TEXT_BYTES_PER_BATCH = 1 << 18


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash `fingerprint`: the bitwise majority of the text's shingle hashes, after ASCII lowercasing."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_simhashes(texts: pa.Array) -> pa.Array:
        batches = (
            texts[rows]
            for rows in batch_slices(
                pc.binary_length(texts).to_numpy() + 256, _TEXT_BYTES_PER_BATCH
            )
        )
        return pa.array(
            np.concatenate(
                [
                    _majority_bits(*_shingle_hashes(batch, shingle_words))
                    for batch in batches
                ]
            )
        )

    fingerprint = arrow_udf(compute_simhashes, "long").asNondeterministic()(
        make_valid_utf8(text_or_empty())
    )
    return restore_input_columns(
        prefix_input_columns(docs, fingerprint.alias("fingerprint")),
        fingerprint=col("fingerprint"),
    )


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return the pairs `low` < `high` of distinct `fingerprint` values within Hamming distance `max_distance`.

    Every two extra bits of distance multiply the cells per point by about the number of segments. Longer
    segments give fewer cells but more false-positive candidates; the result is the same.
    """
    if max_distance < 0 or segment_bits not in (2, 4, 8, 16, 32):
        raise ValueError(
            "The distance cannot be negative, and a segment has 2, 4, 8, 16 or 32 bits"
        )
    points = fingerprints.select(
        "fingerprint",
        _segment_popcounts(col("fingerprint"), segment_bits).alias("cell"),
    )
    low = _explode_neighbour_cells(points, max_distance // 2, segment_bits).toDF(
        "low", "cell"
    )
    high = _explode_neighbour_cells(
        points, max_distance - max_distance // 2, segment_bits
    ).toDF("high", "cell")
    hot_cells = hot_keys(high, "cell", TILE_ROWS)
    # Force a sort-merge join: Spark's size estimate ignores the explode into cells and could trigger a broadcast.
    candidates = tiled_join(low.hint("merge"), high, "cell", hot=(hot_cells, hot_cells))
    return (
        candidates.filter(f"low < high AND bit_count(low ^ high) <= {max_distance}")
        .select("low", "high")
        .distinct()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its near-duplicate group.

    Groups are the connected components of close fingerprints. Null and blank texts have fingerprint 0 and are matched
    like any other. Every row is grouped by its own text, even if its id is duplicated or null. A group with only null
    ids has a null `component_id`.
    """
    grouped = _with_group_leaders(
        materialize(_compute_fingerprints(docs, shingle_words)), max_distance
    )
    return grouped.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


@releases_intermediates
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    Ties between duplicate or null ids are broken by a hash of the row's content.

    Removing repeated lines can strip exactly the text that made a document a near duplicate. If `uncut` holds the
    documents before line removal, rows are deduplicated first by their original text and then by their current text.
    An original text is used for a row only if it has the same id and contains all of the row's lines.
    """
    if uncut is None:
        fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
    else:
        original_leaders = _with_group_leaders(
            _with_original_fingerprints(docs, uncut, shingle_words), max_distance
        ).filter("member = leader")
        fingerprints = materialize(
            original_leaders.selectExpr("member", "own_fingerprint AS fingerprint")
        )
    leaders = (
        _with_group_leaders(fingerprints, max_distance)
        .filter("member = leader")
        .select("leader.*")
        .drop("doc_id")
    )
    leader_docs = prefix_input_columns(docs, *doc_key()).join(leaders, DOC_KEY, "semi")
    dedup_window = Window.partitionBy(*DOC_KEY).orderBy(input_row_hash(leader_docs))
    return restore_input_columns(
        leader_docs.withColumn("copy", row_number().over(dedup_window)).filter(
            "copy = 1"
        )
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, *extra_columns: Column
) -> DataFrame:
    """Return each row's id, document key (as `member`) and fingerprint, plus any `extra_columns`."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    members = docs.select(
        doc_id, struct(*doc_key(), doc_id).alias("member"), "text", *extra_columns
    )
    return with_fingerprints(members, shingle_words).drop("text")


def _with_original_fingerprints(
    docs: DataFrame, uncut: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each row's `member` key, `own_fingerprint` and original text's `fingerprint`. Only hashes are shuffled."""
    line_hashes = transform(
        array_remove(split(text_or_empty(), "\n"), ""), lambda line: F.hash(line)
    ).alias("lines")
    originals = _compute_fingerprints(
        uncut.filter("doc_id IS NOT NULL"), shingle_words, line_hashes
    )
    originals = originals.groupBy("doc_id").agg(
        F.min(struct("fingerprint", "lines")).alias("uncut")
    )
    return materialize(
        lookup(
            _compute_fingerprints(docs, shingle_words, line_hashes), originals, "doc_id"
        ).selectExpr(
            "member",
            "fingerprint AS own_fingerprint",
            "if(array_size(array_except(lines, uncut.lines)) = 0, uncut.fingerprint, fingerprint) AS fingerprint",
        )
    )


def _with_group_leaders(members: DataFrame, max_distance: int) -> DataFrame:
    """Add `leader`, the smallest key in each row's group, to materialized rows with `member` and `fingerprint`."""
    # Avoid a broadcast: nearly every text has its own fingerprint, and their in-memory size far exceeds Spark's estimate.
    distinct_fingerprints = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("first"))
    ).hint("merge")

    components = connected_components(
        find_close_pairs(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    leaders = (
        components.join(distinct_fingerprints, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    fingerprint_leaders = distinct_fingerprints.join(
        salted_lookup(components, leaders, "component"), "fingerprint", "left"
    )
    return salted_lookup(
        members,
        fingerprint_leaders.select(
            "fingerprint", coalesce("leader", "first").alias("leader")
        ),
        "fingerprint",
    )


def _segment_popcounts(value: Column, segment_bits: int) -> Column:
    """Replace each segment with its popcount, giving the grid coordinates packed into one long."""
    counts = (
        shiftleft(
            bit_count(shiftright(value, shift).bitwiseAND(2**segment_bits - 1)).cast(
                "long"
            ),
            shift,
        )
        for shift in range(0, 64, segment_bits)
    )
    return functools.reduce(lambda acc, count: acc.bitwiseOR(count), counts)


def _explode_neighbour_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each point into one row per grid cell within Manhattan distance `radius`."""
    moves = [
        (0, 0),
        *((shift, step) for shift in range(0, 64, segment_bits) for step in (-1, 1)),
    ]
    moves_expr = f"inline(array({', '.join(f'struct{move}' for move in moves)})) AS (shift, step)"
    popcount = f"(shiftright(cell, shift) & {2**segment_bits - 1})"
    for iteration in range(radius):
        valid_moves = points.selectExpr("*", moves_expr).filter(
            f"{popcount} + step BETWEEN 0 AND {segment_bits}"
        )
        points = valid_moves.selectExpr(
            "fingerprint",
            f"cell ^ shiftleft({popcount} ^ ({popcount} + step), shift) AS cell",
        )
        points = points.distinct() if iteration else points
    return points


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every space-joined word shingle, and each text's offsets into those hashes.

    A non-blank text with fewer than `shingle_words` words yields one shingle. All words are joined into a single
    buffer, and each shingle is a slice of it.
    """
    words = split_words(pc.ascii_lower(texts))
    offsets = list_offsets(words)
    word_bytes, word_starts = flat_bytes(wrap_bytes(words.flatten(), b"", b" "))
    n_shingles = np.maximum(np.diff(offsets) - shingle_words + 1, np.diff(offsets) > 0)
    starts = concat_ranges(offsets[:-1], n_shingles)
    ends = np.minimum(starts + shingle_words, np.repeat(offsets[1:], n_shingles))
    spans = map(slice, word_starts[starts].tolist(), (word_starts[ends] - 1).tolist())
    hashes = map(
        xxhash.xxh64_intdigest,
        map(word_bytes.tobytes().__getitem__, spans),
        itertools.repeat(_HASH_SEED),
    )
    return np.fromiter(hashes, np.uint64, len(starts)), sizes_to_offsets(n_shingles)


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each list's hashes, counted with one histogram per byte position."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    sizes = np.diff(offsets)
    histogram_starts = 256 * parent_indices(offsets)
    majority = np.zeros((len(sizes), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        bit_counts = (
            np.bincount(
                histogram_starts + byte_values, minlength=256 * len(sizes)
            ).reshape(-1, 256)
            @ byte_to_bits
        )
        majority[:, byte_index] = np.packbits(2 * bit_counts > sizes[:, None], axis=1)[
            :, 0
        ]
    return majority.view(np.int64)[:, 0]
