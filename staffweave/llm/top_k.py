"""Exact top-k search by inner product, using distributed histogram selection.

Queries are broadcast in bounded blocks, so the candidates are not shuffled. Each pass scores all candidates and
aggregates one histogram per query over the range known to contain its k-th score. The bin containing that score
becomes the next range, 256 times narrower, until a single value remains. A final pass keeps the candidates above
that value and breaks ties by smallest id.
"""

import functools
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    forall,
    lit,
    row_number,
    spark_partition_id,
    transform,
    when,
    zeroifnull,
)

from staffweave.llm.arrays import list_offsets
from staffweave.session import register_pickle_by_value
from staffweave.storage import OutputFolder, materialize

register_pickle_by_value(__name__)

K = 10
SCALE = 1024
QUERIES_PER_BLOCK = 4096

_BIN_BITS = 8
_BINS = 1 << _BIN_BITS
_SCORES_PER_BATCH = 1 << 20
_LONG = np.iinfo(np.int64)
_PARTIAL_TOP_K_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantize(vector: Column, scale: int = SCALE) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or has a null or non-finite component."""
    components = vector.cast("array<double>")
    is_finite = forall(components, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_finite, transform(components, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = K,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the `k` candidates with the highest inner product for each query, or all if there are fewer.

    Both inputs have a `vec_id` and an integer `vector`. The output has `query_id`, a 1-based `rank`, `vec_id` and
    `score`. Ties go to the smaller id, and a query never matches its own id. Rows with a null id, vector or
    component are dropped. Duplicate rows count as separate queries or candidates. The shorter of two vectors is
    zero-padded, and scores are clamped to the range of a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Every pass scans all candidates, so materialize them to avoid recomputing their vectors.
    queries = _filter_valid_vectors(queries)
    candidates = materialize(_filter_valid_vectors(candidates))
    norm = F.max(
        expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    )
    (n_queries, query_norm), (candidate_norm,) = (
        queries.agg(count("*"), norm).first(),
        candidates.agg(norm).first(),
    )
    # The product of the norms bounds every inner product. The margin covers rounding error in the norms.
    score_bound = min(
        math.ceil(1.001 * (query_norm or 0) * (candidate_norm or 0)) + 1, -_LONG.min
    )

    n_blocks = max(1, math.ceil(n_queries / queries_per_block))
    blocks = materialize(
        queries.repartition(n_blocks).withColumn("block", spark_partition_id()),
        ["block"],
    )
    results_folder = OutputFolder.scratch(queries.sparkSession, "top-k")
    for block_id in range(n_blocks):
        with _broadcast_queries(blocks.filter(col("block") == block_id)) as block:
            results_folder.write_table(
                str(block_id), _top_k_for_block(candidates, block, k, score_bound)
            )
    return results_folder.read_table("*", _RESULT_SCHEMA)


@dataclass(frozen=True)
class _Search:
    """Search state for a block of queries between passes.

    Scores are offset by `reach` to make them non-negative. A query's k-th score has the leading bits `prefixes`,
    with `shift` bits still unresolved, and is the `wanted`-th highest among the scores with that prefix.
    """

    block: Broadcast
    reach: int
    shift: int
    prefixes: np.ndarray
    wanted: np.ndarray

    def histograms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's histograms of the next score bits.

        Bins below the partition's top `wanted` scores are pruned, as they cannot contain the k-th score.
        """
        counts = np.zeros((len(self.wanted), _BINS), np.int64)
        for _ids, scores, not_self in self._tiles(batches):
            bins = (self._from_lowest(scores) >> (self.shift - _BIN_BITS)) - (
                self.prefixes[:, None] << _BIN_BITS
            )
            in_range = (bins < _BINS) & not_self
            flat_indices = _BINS * np.nonzero(in_range)[0] + bins[in_range].astype(
                np.int64
            )
            counts += np.bincount(flat_indices, minlength=counts.size).reshape(
                counts.shape
            )
        n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bins = np.nonzero((counts > 0) & (n_above < self.wanted[:, None]))
        yield pa.record_batch(
            {
                "query": query_idx,
                "wanted": self.wanted[query_idx],
                "bin": bins,
                "scores": counts[query_idx, bins],
            }
        )

    def narrowed(self, candidates: DataFrame) -> "_Search":
        partial_df = candidates.mapInArrow(
            self.histograms, "query bigint, wanted bigint, bin bigint, scores bigint"
        )
        higher_bins = (
            Window.partitionBy("query")
            .orderBy(desc("bin"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        kth_bins_df = (
            partial_df.groupBy("query", "wanted", "bin")
            .agg(F.sum("scores").alias("scores"))
            .withColumn("above", zeroifnull(F.sum("scores").over(higher_bins)))
            .filter("above < wanted")
            .groupBy("query")
            .agg(F.min("bin"), F.max("above"))
        )
        query_idx, bins, n_above = (
            column.to_numpy() for column in kth_bins_df.toArrow().columns
        )
        prefixes = self.prefixes << _BIN_BITS
        remaining_k = self.wanted.copy()
        prefixes[query_idx] += bins.astype(np.uint64)
        remaining_k[query_idx] -= n_above
        return replace(
            self, shift=self.shift - _BIN_BITS, prefixes=prefixes, wanted=remaining_k
        )

    def finalists(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the candidates above the k-th score, plus up to `wanted` ties per tile, preferring smaller ids."""
        query_ids, _vectors = self.block.value
        for ids, scores, not_self in self._tiles(batches):
            offset_scores = self._from_lowest(scores)
            kth = self.prefixes[:, None]
            tied = (offset_scores == kth) & not_self
            query_idx, candidate_idx = np.nonzero(
                (offset_scores > kth) & not_self
                | tied & (tied.cumsum(axis=1) <= self.wanted[:, None])
            )
            columns = [
                query_idx,
                query_ids[query_idx],
                ids[candidate_idx],
                scores[query_idx, candidate_idx],
            ]
            yield pa.record_batch(columns, ["query", "query_id", "vec_id", "score"])

    def _tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each tile's sorted candidate ids, their scores for every query, and a mask excluding self-matches."""
        query_ids, vectors = self.block.value
        tile_size = max(1, _SCORES_PER_BATCH // max(*vectors.shape, 1))
        for batch in batches:
            sorted_batch = batch.sort_by("vec_id")
            for start in range(0, len(sorted_batch), tile_size):
                tile = sorted_batch.slice(start, tile_size)
                ids = tile["vec_id"].to_numpy()
                yield ids, _inner_products(
                    vectors, _to_matrix(tile["vector"])
                ), query_ids[:, None] != ids

    def _from_lowest(self, scores: np.ndarray) -> np.ndarray:
        return scores.view(np.uint64) + np.uint64(self.reach)


@contextmanager
def _broadcast_queries(block: DataFrame) -> Iterator[Broadcast]:
    """Broadcast a query block's ids and vectors. Destroy the broadcast on exit so blocks do not accumulate."""
    table = block.toArrow()
    payload = (table["vec_id"].to_numpy(), _to_matrix(table["vector"].combine_chunks()))
    broadcast = block.sparkSession.sparkContext.broadcast(payload)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def _top_k_for_block(
    candidates: DataFrame, block: Broadcast, k: int, score_bound: int
) -> DataFrame:
    n_queries = len(block.value[0])
    n_passes = math.ceil((2 * score_bound - 1).bit_length() / _BIN_BITS)
    initial = _Search(
        block,
        score_bound,
        n_passes * _BIN_BITS,
        np.zeros(n_queries, np.uint64),
        np.full(n_queries, k),
    )
    converged = functools.reduce(_Search.narrowed, [candidates] * n_passes, initial)
    partial_df = candidates.mapInArrow(converged.finalists, _PARTIAL_TOP_K_SCHEMA)
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return partial_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed_df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    sizes = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(vectors), sizes.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using doubles if no partial sum can lose precision and Python ints otherwise."""
    n_dims = min(queries.shape[1], candidates.shape[1])
    left = queries[:, :n_dims]
    right = candidates[:, :n_dims].T
    left_doubles = left.astype(float)
    right_doubles = right.astype(float)
    if (
        n_dims
        * np.abs(left_doubles).max(initial=0)
        * np.abs(right_doubles).max(initial=0)
        < 2**52
    ):
        return (left_doubles @ right_doubles).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object), _LONG.min, _LONG.max
    ).astype(np.int64)
