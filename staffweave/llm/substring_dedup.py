"""Remove passages that already appear in an earlier document, using a count-min sketch as a prefilter.

Most word windows are unique, and grouping them all would shuffle many times the corpus size. Instead, documents are
hash-partitioned into blocks of bounded size and processed in three passes:

1. Each block sketches its windows, and the sketches are summed. A count-min sketch never underestimates, so
   the candidates (windows with an estimate of two or more) include every duplicate.
2. Only the candidates are grouped exactly, by a 128-bit digest of their words, to find the first document of each.
3. Each block removes the windows that occur in an earlier document.

A fixed-size sketch would saturate as the corpus grows, and one that scales with it cannot be broadcast. The sketch is
therefore sharded, with about one shard per block. A window's address identifies its shard and its counter in each of
the shard's rows. A block touches only a small fraction of the counters, so its sketch is shuffled in sparse form, as
addresses. Sketches and exact groups are both aggregated through a `MergeTree`. Counts are capped at two on every
level, which prevents hot shards.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from staffweave.llm.arrays import (
    SPANS,
    spans_to_mask,
    flat_bytes,
    wrap_bytes,
    kept,
    list_offsets,
    mask_to_spans,
    concat_ranges,
    split_words,
    list_sums,
)
from staffweave.llm.corpus import DOC_KEY, doc_key, text_or_empty
from staffweave.llm.merge_tree import (
    MergeTree,
    get_receiver_id,
    decode_payload,
    build_messages,
    get_sender_ids,
)
from staffweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_WORDS = 50
BLOCK_BYTES = 4 << 20
# One merge level handles up to 32 GB of text, and two handle up to 256 TB.
MAX_FAN_OUT = 8192

# Odd multipliers: one per row of the sketch, and the base of the rolling hash.
_ROW_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_BASE = 0x9E3779B97F4A7C15
_ROW_OVERHEAD_BYTES = 32

_SKETCH_SCHEMA = "receiver int, sender int, keys binary"
_CLAIMS_SCHEMA = "receiver int, sender int, digests binary, tickets binary, first_docs binary, last_docs binary"
_DECISIONS_SCHEMA = "receiver int, sender int, tickets binary, first_docs binary"
_RESULT_SCHEMA = (
    f"doc_id bigint, n_words bigint, n_removed bigint, removed {SPANS}, text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every run of `window_words` consecutive words that also appears in a document with a smaller id.

    Returns each row's `doc_id`, `n_words`, `n_removed`, `removed` (half-open spans of word indices) and `text`
    (the remaining words joined by single spaces). Words are compared without normalization, and windows are matched
    against the original input. Nothing is removed from a text that is null or shorter than a window. Repeats within a
    document, or between rows whose ids are equal or both null, are ignored. `block_bytes` is the amount of text a task
    holds at once, and `max_fan_out` is the maximum number of rows it writes for that text. Neither affects the result.
    """
    if window_words < 1:
        raise ValueError("A window has at least one word")
    (corpus_bytes,) = docs.agg(
        F.sum(octet_length(text_or_empty()) + _ROW_OVERHEAD_BYTES)
    ).first()
    n_blocks = math.ceil((corpus_bytes or 1) / block_bytes)
    tasks = _DedupTasks(
        window_words,
        MergeTree.over(n_blocks, max_fan_out),
        width_bits=min(32, (block_bytes - 1).bit_length()),
    )

    def group_by_block() -> GroupedData:
        keyed = docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            text_or_empty().alias("text"),
            *doc_key(),
        )
        return keyed.withColumn(
            "block", pmod(xxhash64(*DOC_KEY), lit(n_blocks)).cast("int")
        ).groupBy("block")

    def cogroup_with_blocks(
        messages: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            group_by_block()
            .cogroup(messages.groupBy("receiver"))
            .applyInArrow(lambda left, right: func(left, right), schema)
        )

    sketches = group_by_block().applyInArrow(
        lambda rows: tasks.sketch(rows), _SKETCH_SCHEMA
    )
    candidates = tasks.tree.answers(
        sketches, tasks.merge_sketches, tasks.estimate, _SKETCH_SCHEMA
    )
    verdicts = tasks.tree.answers(
        cogroup_with_blocks(candidates, tasks.claim, _CLAIMS_SCHEMA),
        tasks.merge_claims,
        _resolve_claims,
        _DECISIONS_SCHEMA,
    )
    return cogroup_with_blocks(verdicts, tasks.cut, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side steps that each process one block or the messages of one merge tree node."""

    window: int
    tree: MergeTree
    width_bits: int

    def sketch(self, docs: pa.Table) -> pa.Table:
        block = self._block(docs)
        return self._sparse_sketch(block.addresses, block.number, level=0)

    def merge_sketches(self, sketches: pa.Table, level: int) -> pa.Table:
        return self._sparse_sketch(
            decode_payload(sketches, "keys", np.uint64),
            get_receiver_id(sketches),
            level + 1,
        )

    def estimate(
        self, sketches: pa.Table, candidates: pa.Table | None, level: int
    ) -> pa.Table:
        """Return to each sender its keys with an estimate of two or more, based on the shard's summed counters."""
        keys = decode_payload(sketches, "keys", self._key_type(level))
        if candidates is None:
            buckets_by_row = (
                (keys * np.uint32(multiplier)) >> (32 - self.width_bits)
                for multiplier in _ROW_MULTIPLIERS
            )
            is_candidate = np.all(
                [np.bincount(buckets)[buckets] >= 2 for buckets in buckets_by_row],
                axis=0,
            )
        else:
            is_candidate = _is_in(keys, self._addresses(candidates, level + 1))
        return build_messages(
            get_receiver_id(sketches),
            get_sender_ids(sketches, "keys", keys.dtype)[is_candidate],
            keys=keys[is_candidate],
        )

    def claim(self, docs: pa.Table, candidates: pa.Table) -> pa.Table:
        """Emit a claim with the first and last document of each distinct candidate window.

        The claim's ticket is the index of one occurrence of that window in the block.
        """
        block = self._block(docs)
        windows = block.windows_at(self._addresses(candidates, level=0))
        doc_order = block.doc_order[windows]
        return self._claims(
            block.digests(windows), windows, doc_order, doc_order, block.number, level=0
        )

    def merge_claims(self, claims: pa.Table, level: int) -> pa.Table:
        digests, first_docs, last_docs = _claimed(claims.sort_by("sender"))
        return self._claims(
            digests,
            np.arange(len(digests)),
            first_docs,
            last_docs,
            get_receiver_id(claims),
            level + 1,
        )

    def cut(self, docs: pa.Table, verdicts: pa.Table) -> pa.Table:
        """Remove from the block every occurrence of a window in `verdicts` that is outside its first document."""
        block = self._block(docs)
        resolved_windows = decode_payload(verdicts, "tickets", np.uint32)
        windows = block.windows_at(block.addresses[resolved_windows])
        groups = _group_ids(block.digests(windows))
        resolved_groups = groups[np.searchsorted(windows, resolved_windows)]
        first_docs = _group_minima(
            resolved_groups,
            decode_payload(verdicts, "first_docs", np.int64),
            len(groups),
        )
        starts = block.first_words[
            windows[first_docs[groups] < block.doc_order[windows]]
        ]
        is_removed = spans_to_mask(starts, starts + self.window, block.offsets[-1])
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_words": np.diff(block.offsets),
                "n_removed": list_sums(is_removed, block.offsets),
                "removed": mask_to_spans(is_removed, block.offsets),
                "text": pc.binary_join(kept(block.words, ~is_removed), " "),
            }
        )

    def _block(self, docs: pa.Table) -> "_Block":
        return _Block(docs, self.window, self.tree.n_shards)

    def _sparse_sketch(
        self, addresses: np.ndarray, sender: int, level: int
    ) -> pa.Table:
        addresses = np.sort(addresses)
        addresses = np.concatenate(
            [addresses[:2], addresses[2:][addresses[2:] != addresses[:-2]]]
        )
        keys = addresses.astype(self._key_type(level))
        return build_messages(
            sender, self.tree.towards(addresses >> 32, sender, level), keys=keys
        )

    def _key_type(self, level: int) -> type:
        """Return the key dtype for `level`. Messages between a shard and its senders omit the address's shard id."""
        return np.uint32 if self.tree.is_last(level) else np.uint64

    def _addresses(self, candidates: pa.Table, level: int) -> np.ndarray:
        keys = decode_payload(candidates, "keys", self._key_type(level))
        return (
            get_sender_ids(candidates, "keys", np.uint32).astype(np.uint64) << 32 | keys
            if self.tree.is_last(level)
            else keys
        )

    def _claims(
        self,
        digests: np.ndarray,
        tickets: np.ndarray,
        first_docs: np.ndarray,
        last_docs: np.ndarray,
        sender: int,
        level: int,
    ) -> pa.Table:
        """Build one claim per distinct digest, with the ticket of its first occurrence."""
        groups = _group_ids(digests)
        first_indices = np.unique(groups, return_index=True)[1]
        shards = digests[first_indices].view(np.uint64)[::2] % np.uint64(
            self.tree.n_shards
        )
        return build_messages(
            sender,
            self.tree.towards(shards, sender, level),
            digests=digests[first_indices],
            tickets=tickets[first_indices].astype(np.uint32),
            first_docs=_group_minima(groups, first_docs, len(first_indices)),
            last_docs=~_group_minima(groups, ~last_docs, len(first_indices)),
        )


def _resolve_claims(
    claims: pa.Table, verdicts: pa.Table | None, _level: int
) -> pa.Table:
    """Return each window's first document to the senders that have the window in a later document."""
    claims = claims.sort_by("sender")
    digests, first_docs, last_docs = _claimed(claims)
    groups = resolved_groups = _group_ids(digests)
    if verdicts is not None:
        resolved_groups = groups[decode_payload(verdicts, "tickets", np.uint32)]
        first_docs = decode_payload(verdicts, "first_docs", np.int64)
    first_docs = _group_minima(resolved_groups, first_docs, len(groups))[groups]
    has_earlier_doc = first_docs < last_docs
    tickets = decode_payload(claims, "tickets", np.uint32)
    receivers = get_sender_ids(claims, "tickets", np.uint32)[has_earlier_doc]
    return build_messages(
        get_receiver_id(claims),
        receivers,
        tickets=tickets[has_earlier_doc],
        first_docs=first_docs[has_earlier_doc],
    )


def _claimed(claims: pa.Table) -> tuple[np.ndarray, ...]:
    return decode_payload(claims, "digests", "V16"), *(
        decode_payload(claims, name, np.int64) for name in ("first_docs", "last_docs")
    )


class _Block:
    """The word windows of a block's documents, with indices that are stable across passes regardless of row order."""

    def __init__(self, docs: pa.Table, window_words: int, n_shards: int):
        docs = docs.sort_by([(name, "ascending") for name in DOC_KEY])
        self.window = window_words
        self.number = docs["block"][0].as_py()
        self.doc_ids = docs["doc_id"]
        self.words = split_words(docs["text"].combine_chunks().cast(pa.string()))
        self.offsets = list_offsets(self.words)
        self.spaced, self.word_starts = flat_bytes(
            wrap_bytes(self.words.flatten(), b"", b" ")
        )

        n_windows = np.maximum(np.diff(self.offsets) - window_words + 1, 0)
        self.first_words = concat_ranges(self.offsets[:-1], n_windows)
        self.doc_order = np.repeat(docs["doc_order"].to_numpy(), n_windows)
        word_hashes = _span_hashes(
            self.spaced, self.word_starts[:-1], self.word_starts[1:]
        )
        window_hashes = _span_hashes(
            word_hashes, self.first_words, self.first_words + window_words
        )
        self.addresses = window_hashes % np.uint64(n_shards << 32)

    def windows_at(self, addresses: np.ndarray) -> np.ndarray:
        return np.flatnonzero(_is_in(self.addresses, addresses))

    def digests(self, windows: np.ndarray) -> np.ndarray:
        text = self.spaced.tobytes()
        starts = self.first_words[windows]
        spans = map(
            slice,
            self.word_starts[starts].tolist(),
            self.word_starts[starts + self.window].tolist(),
        )
        return np.fromiter(
            map(xxhash.xxh3_128_digest, map(text.__getitem__, spans)),
            "V16",
            len(windows),
        )


def _span_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial rolling hash of each span. Collisions can only increase a count estimate."""
    powers = np.cumprod(np.broadcast_to(np.uint64(_BASE), len(values)))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(np.multiply(powers, values, out=prefix_sums[1:]), out=prefix_sums[1:])
    hashes = (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[::-1][starts]
        * np.uint64(pow(_BASE, -len(values), 2**64))
    )
    hashes = (hashes ^ hashes >> 32) * np.uint64(_BASE)
    return hashes ^ hashes >> 29


def _group_ids(digests: np.ndarray) -> np.ndarray:
    values = pa.Array.from_buffers(
        pa.binary(16), len(digests), [None, pa.py_buffer(digests.tobytes())]
    )
    return values.dictionary_encode().indices.to_numpy()


def _group_minima(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    minima = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(minima, groups, values)
    return minima


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return np.asarray(pc.is_in(values, pa.array(value_set)))
