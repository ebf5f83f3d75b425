"""Deduplicate runs of lines across the corpus using a suffix array over line ids, keeping the first occurrence.

A unique line cannot be part of a repeated run. Each document is therefore split into segments of consecutive lines
that occur more than once, and the suffix array is built over those segments only.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    md5,
    posexplode,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    unhex,
)

from staffweave.llm.arrays import (
    SPANS,
    spans_to_mask,
    kept,
    list_offsets,
    mask_to_spans,
    sizes_to_offsets,
    parent_indices,
    list_sums,
)
from staffweave.llm.corpus import (
    DOC_KEY,
    prefix_input_columns,
    doc_key,
    in_box,
    restore_input_columns,
    text_or_empty,
)
from staffweave.llm.suffix_array import SLICE_ROWS, SuffixArray
from staffweave.operators.sequences import with_window_measures, sum_before
from staffweave.operators.skew import salted_lookup
from staffweave.session import register_pickle_by_value
from staffweave.storage import (
    keep_only,
    materialize,
    materialize_with_metrics,
    releases_intermediates,
)

register_pickle_by_value(__name__)

MIN_LINES = 1
MIN_CHARS = 0

_RESULT_FIELDS = {
    "text": "string",
    "n_lines": "bigint",
    "n_removed": "bigint",
    "removed": SPANS,
}


@releases_intermediates
def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Remove each run of at least `min_lines` lines and `min_chars` characters that also starts at an earlier position.

    Positions are ordered by document id, then line number, so at least one copy of every line is retained. By default
    all later copies are removed, however short or rare, even a single bracket. Lines are split on line feeds and
    trimmed before comparison. Blank lines are ignored when matching and are removed only inside a removed run.

    Returns all input rows and columns with `text` replaced, plus `n_lines`, `n_removed` and `removed` (half-open spans
    of line numbers). Null text stays null and, like empty text, has no lines. Rows with the same id and text are treated
    as one document and get the same result. Different texts with the same or a null id are ordered by hash.
    """
    suffix_array = SuffixArray.build(
        _build_line_sequences(_find_repeated_lines(docs, slice_rows)), slice_rows
    )
    keep_only(*suffix_array.levels)
    matches = (
        suffix_array.longest_earlier_matches()
        .groupBy(*(f"sequence.{name}" for name in DOC_KEY))
        .agg(
            sort_array(collect_list(struct("line_no", "chars", "match"))).alias(
                "matches"
            )
        )
    )
    dedup_udf = arrow_udf(
        lambda texts, runs: _remove_repeated_runs(
            texts, runs, max(min_lines, 1), min_chars
        ),
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items()),
    )
    joined = prefix_input_columns(docs, *doc_key()).join(matches, DOC_KEY, "left")
    deduplicated = joined.withColumn(
        "result", dedup_udf(in_box("text").cast("string"), "matches")
    )
    return restore_input_columns(
        deduplicated, **{name: col("result")[name] for name in _RESULT_FIELDS}
    )


def _find_repeated_lines(docs: DataFrame, slice_rows: int) -> DataFrame:
    """Return lines that occur more than once. A line's id is its `rank`: the number of such lines sorting before it."""
    trimmed_lines = transform(
        split(text_or_empty(), "\n"),
        lambda line, index: struct(
            btrim(line, lit(" \t\v\f\r")).alias("line"), index.alias("line_no")
        ),
    )
    hashed_lines = transform(
        F.filter(trimmed_lines, lambda x: x.line != ""),
        lambda x: struct(
            unhex(md5(x.line)).alias("digest"),
            length(x.line).alias("chars"),
            x.line_no.alias("line_no"),
        ),
    )
    unique_docs = docs.select(*doc_key(), hashed_lines.alias("lines")).dropDuplicates(
        DOC_KEY
    )
    exploded = unique_docs.select(
        *DOC_KEY, posexplode("lines").alias("ordinal", "line")
    )
    lines = materialize(exploded.select(*DOC_KEY, "ordinal", "line.*"))

    counts = lines.groupBy("digest").agg(count("*").alias("ties")).filter("ties > 1")
    counts, metrics = materialize_with_metrics(
        counts.withColumn("corpus", lit(0)), size=count("*")
    )
    slice_bits = (metrics["size"] // slice_rows).bit_length()
    digest_prefix = expr(
        f"shiftright(bigint(conv(hex(substr(digest, 1, 4)), 16, 10)), {32 - slice_bits})"
    )
    line_ids = with_window_measures(
        counts, "corpus", "digest", digest_prefix, rank=sum_before("ties")
    ).drop("corpus")
    return salted_lookup(lines, line_ids, "digest", "inner")


def _build_line_sequences(repeated_lines: DataFrame) -> DataFrame:
    """Group each document's consecutive lines into sequences (gaps and islands), with keys that sort in corpus order."""
    island_id = col("ordinal") - row_number().over(
        Window.partitionBy(*DOC_KEY).orderBy("ordinal")
    )
    island_window = Window.partitionBy(*DOC_KEY, "skipped")
    return repeated_lines.withColumn("skipped", island_id).select(
        struct(*DOC_KEY, "skipped").alias("sequence"),
        (col("ordinal") - F.min("ordinal").over(island_window)).alias("offset"),
        count("*").over(island_window).cast("int").alias("length"),
        *("rank", "ties", "line_no", "chars"),
    )


def _remove_repeated_runs(
    texts: pa.Array, matches: pa.Array, min_lines: int, min_chars: int
) -> pa.StructArray:
    """Remove the repeated runs that meet both size thresholds from each text.

    `matches` lists each text's repeated lines in order, with the length of the repeated run that starts at each.
    """
    lines = pc.split_pattern(
        pc.if_else(pc.equal(texts, ""), None, texts).cast(pa.string()), "\n"
    )
    offsets = list_offsets(lines)
    line_numbers, char_counts, run_lengths = (
        field.to_numpy() for field in matches.flatten().flatten()
    )
    positions = offsets[parent_indices(list_offsets(matches))] + line_numbers

    char_offsets = sizes_to_offsets(char_counts)
    starts = np.arange(len(run_lengths))
    starts = starts[
        (run_lengths >= min_lines)
        & (char_offsets[starts + run_lengths] - char_offsets[starts] >= min_chars)
    ]
    is_removed = spans_to_mask(
        positions[starts], positions[starts + run_lengths[starts] - 1] + 1, offsets[-1]
    )
    deduplicated = pc.if_else(
        texts.is_null(), None, pc.binary_join(kept(lines, ~is_removed), "\n")
    )
    fields = [
        deduplicated,
        np.diff(offsets),
        list_sums(is_removed, offsets),
        mask_to_spans(is_removed, offsets),
    ]
    return pa.StructArray.from_arrays(fields, list(_RESULT_FIELDS))
