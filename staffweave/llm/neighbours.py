"""Pair each document with the next one by id and compare their sketches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    get,
    inline,
    lead,
    lit,
    pmod,
    split,
    struct,
    when,
    xxhash64,
)

from staffweave.llm.bottom_k import (
    containment,
    distinct_count,
    jaccard_similarity,
    sketch,
)
from staffweave.llm.corpus import DOC_KEY, doc_key, text_or_empty

RANGES_PER_TASK = 64


def compare_with_revisions(
    docs: DataFrame, revise: Callable[[Column, Column], Column]
) -> DataFrame:
    """Estimate each text's similarity to its revision, with an unrelated text as a baseline for chance overlap.

    `revise` builds the revision from a document's text and the text of the next document by id, which also serves as
    the baseline. Null texts are treated as empty. Returns per row: `doc_id`, `text`, `revision`, their `sketch` and
    `revision_sketch`, the text's `distinct_shingles`, the Jaccard similarities `near_revision` and `near_next`, and the
    containment `within_revision`.
    """
    sketched = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "sketch", sketch(col("text"))
    )
    revised = with_next_row(sketched, "text", "sketch").withColumn(
        "revision", revise(col("text"), col("next_text"))
    )
    text_sketch = col("sketch")
    revision_sketch = col("revision_sketch")
    return revised.withColumn("revision_sketch", sketch(col("revision"))).select(
        *("doc_id", "text", "revision", "sketch", "revision_sketch"),
        distinct_count(text_sketch).alias("distinct_shingles"),
        jaccard_similarity(text_sketch, revision_sketch).alias("near_revision"),
        jaccard_similarity(text_sketch, col("next_sketch")).alias("near_next"),
        containment(text_sketch, revision_sketch).alias("within_revision"),
    )


def with_next_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Add `next_<column>` from the next row by ascending id, wrapping from last to first. Null text becomes empty.

    Ids are range-partitioned using a bounded sample as boundaries. The first document of each range is replicated to
    the end of the previous range, so texts are shuffled once and each task processes only its own ranges.
    """
    keyed = docs.withColumn("text", text_or_empty()).select("*", *doc_key())
    ids = keyed.select("doc_order")
    n_ranges = RANGES_PER_TASK * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_rows, min_id = ids.agg(count("*"), F.min("doc_order")).first()
    sampled_ids = (
        ids.filter(xxhash64("doc_order") % (n_rows // n_ranges + 1) == 0)
        .distinct()
        .collect()
    )
    boundaries = sorted({min_id or 0, *(start for (start,) in sampled_ids)})

    bucketed = keyed.withColumn(
        "own_range", _search_sorted(boundaries, col("doc_order"))
    )
    primary = struct(col("own_range").alias("range"), lit(False).alias("is_guest"))
    replica = struct(
        pmod(col("own_range") - 1, lit(len(boundaries))).alias("range"),
        lit(True).alias("is_guest"),
    )
    is_range_start = _long_array_literal(boundaries)[col("own_range")] == col(
        "doc_order"
    )
    replicated = bucketed.select(
        "*",
        inline(when(is_range_start, array(primary, replica)).otherwise(array(primary))),
    )
    window = Window.partitionBy("range").orderBy("is_guest", *DOC_KEY)
    return replicated.withColumns(
        {f"next_{name}": lead(name).over(window) for name in columns}
    ).filter("NOT is_guest")


def _search_sorted(boundaries: list[int], value: Column) -> Column:
    """Binary search for the index of the last boundary less than or equal to `value`."""
    steps = lit([2**power for power in reversed(range(len(boundaries).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(_long_array_literal(boundaries), index + step) <= value, index + step
        ).otherwise(index),
    )


def _long_array_literal(values: list[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")
