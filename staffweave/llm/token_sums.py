"""Count the tokens in a corpus and sum per-token values by document, using lookup tables of any size.

The most frequent tokens, up to a byte limit, are broadcast and summed map-side. The rest go through a join, and
none of them is frequent enough to be a hot key. The broadcast limit does not affect the results.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
)

from staffweave.llm.arrays import kept, list_offsets, batch_slices, list_sums
from staffweave.llm.corpus import text_or_empty
from staffweave.session import register_pickle_by_value
from staffweave.storage import materialize

register_pickle_by_value(__name__)

BROADCAST_BYTES = 16 << 20

_TEXT_BYTES_PER_BATCH = 2 << 20
_COUNTS_PER_BATCH = 1 << 20

Tokenize = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class TokenTable:
    """Lookup table with one row per `token` that `tokenize` finds, holding `occurrences` and the `values` to sum."""

    tokenize: Tokenize
    rows: DataFrame
    values: Sequence[str]


def count_tokens(
    docs: DataFrame, is_training: Column, tokenize: Tokenize, token_type: str
) -> DataFrame:
    """Count each distinct `token` in all documents (`occurrences`) and in the training documents (`learned`)."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by("token", use_threads=False)
        totals = groups.aggregate([("occurrences", "sum"), ("learned", "sum")])
        return totals.rename_columns(tables[0].column_names).to_batches(1 << 16)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in _split_batches(batches):
            for training_flag in (0, 1):
                tokens = tokenize(
                    batch["text"].filter(pc.equal(batch["learn"], training_flag))
                ).flatten()
                distinct_tokens, counts = pc.value_counts(tokens).flatten()
                training_counts = pc.multiply(counts, training_flag)
                pending.append(
                    pa.table(
                        {
                            "token": distinct_tokens,
                            "occurrences": counts,
                            "learned": training_counts,
                        }
                    )
                )
            if sum(map(len, pending)) >= _COUNTS_PER_BATCH:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)

    texts = docs.select(
        text_or_empty().alias("text"), when(is_training, 1).otherwise(0).alias("learn")
    )
    partial_df = texts.mapInArrow(
        count_partition, f"token {token_type}, occurrences bigint, learned bigint"
    )
    return partial_df.groupBy("token").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("learned").alias("learned")
    )


def sum_over_tokens(
    docs: DataFrame, *tables: TokenTable, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return each row's `doc_id` and the table values summed over its tokens. `tables` must be built from `docs`."""
    spark = docs.sparkSession
    frequent_tokens = spark.sparkContext.broadcast(
        [_most_frequent_tokens(table, broadcast_bytes) for table in tables]
    )
    tokenizers = [table.tokenize for table in tables]

    def sum_frequent_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            columns = {"doc_id": batch["doc_id"]}
            for index, (tokenize, lookup) in enumerate(
                zip(tokenizers, frequent_tokens.value, strict=True)
            ):
                tokens = tokenize(batch["text"])
                lookup_indices = (
                    pc.index_in(tokens.flatten(), lookup["token"])
                    .fill_null(len(lookup))
                    .to_numpy()
                )
                for name in lookup.column_names[1:]:
                    columns[name] = list_sums(
                        np.append(lookup[name], 0)[lookup_indices], list_offsets(tokens)
                    )
                columns[f"rare_{index}"] = kept(tokens, lookup_indices == len(lookup))
            yield pa.record_batch(columns)

    fields = ["doc_id bigint"]
    for index, table in enumerate(tables):
        types = dict(table.rows.dtypes)
        fields += [
            *(f"{name} {types[name]}" for name in table.values),
            f"rare_{index} array<{types['token']}>",
        ]
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    partial_df = texts.mapInArrow(sum_frequent_tokens, ", ".join(fields))
    partial_df = materialize(
        partial_df.withColumn("row_id", monotonically_increasing_id())
    )

    value_columns = [name for table in tables for name in table.values]
    combined_df = partial_df.select("row_id", "doc_id", *value_columns)
    for index, table in enumerate(tables):
        rare_df = partial_df.select(
            "row_id", explode(f"rare_{index}").alias("token")
        ).join(table.rows, "token")
        combined_df = combined_df.unionByName(
            rare_df.select("row_id", *table.values), allowMissingColumns=True
        )
    totals = (F.sum(name).alias(name) for name in value_columns)
    return (
        combined_df.groupBy("row_id")
        .agg(F.max("doc_id").alias("doc_id"), *totals)
        .drop("row_id")
    )


def _most_frequent_tokens(table: TokenTable, max_bytes: int) -> pa.Table:
    """Collect the tokens in the top frequency buckets that together fit in `max_bytes`. There are under 256 buckets."""
    frequency_bucket = floor(4 * log2("occurrences"))
    row_bytes = octet_length(col("token").cast("string")) + 8 * (len(table.values) + 2)
    bucket_sizes = table.rows.groupBy(frequency_bucket).agg(F.sum(row_bytes)).collect()
    selected, total_bytes = [], 0
    for bucket, size in sorted(bucket_sizes, reverse=True):
        total_bytes += size
        if total_bytes <= max_bytes:
            selected.append(bucket)
    return (
        table.rows.filter(frequency_bucket.isin(selected))
        .select("token", *table.values)
        .toArrow()
        .combine_chunks()
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in batch_slices(
            pc.binary_length(batch["text"]), _TEXT_BYTES_PER_BATCH
        ):
            yield batch[row_slice]
