"""Score document quality with two heuristic rules and boosted trees trained on text statistics.

The model uses only statistics such as symbols per word, never the words themselves, so it generalizes across languages.
Most features have monotonic constraints: regardless of the labels, more repetition or uppercase never raises a score.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, make_valid_utf8, xxhash64

from staffweave.llm.arrays import batch_slices
from staffweave.llm.boosting import FALLING, FREE, RISING, BoostingParams, Forest
from staffweave.llm.corpus import (
    prefix_input_columns,
    restore_input_columns,
    text_or_empty,
)
from staffweave.llm.text_statistics import STATISTICS, compute_text_statistics
from staffweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_QUALITY = 0.5
MAX_EXAMPLES = 20_000

_TEXT_BYTES_PER_BATCH = 1 << 18


class Feature(NamedTuple):
    """A text statistic (`count`) with an optional denominator statistic (`per`) and a monotonic constraint (`trend`)."""

    count: str
    per: str | None
    trend: int


FEATURES = (
    Feature("n_words", None, RISING),
    Feature("word_chars", "n_words", FREE),
    Feature("n_distinct_words", "n_words", FREE),
    Feature("n_top_word", "n_words", FALLING),
    Feature("n_repeat_words", "n_words", FALLING),
    Feature("n_symbols", "n_words", FALLING),
    Feature("n_words", "n_lines", FREE),
    Feature("n_dup_lines", "n_lines", FALLING),
    Feature("n_sentence_lines", "n_lines", RISING),
    Feature("n_capitals", "word_chars", FALLING),
    Feature("n_digits", "word_chars", FALLING),
    Feature("n_punctuation", "word_chars", FREE),
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingParams | None = None,
) -> Forest:
    """Fit boosted trees on the documents that have a `quality` in `labels`: 0 is bad, any positive value is good.

    At most `max_examples` documents are sampled by id hash. This bounds both the broadcast labels and the statistics
    collected to the driver; no text is shuffled. Null ids and labels are dropped, and the lowest label is used when an
    id has several. With no training examples, every text gets a quality of 0.5.
    """
    sample_order = xxhash64("doc_id"), "doc_id"
    binary_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(quality) > 0 AS is_good"
    ).dropna()
    sampled_labels = (
        binary_labels.groupBy("doc_id")
        .agg(F.min("is_good").alias("is_good"))
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    labelled_docs = docs.select(col("doc_id").cast("long"), "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    doc_stats = labelled_docs.select(
        "doc_id", "is_good", _text_statistics().alias("counts")
    )
    examples = (
        doc_stats.orderBy(*sample_order, "counts")
        .limit(max_examples)
        .select("is_good", "counts.*")
        .toArrow()
    )
    feature_matrix = build_feature_matrix(
        {name: examples[name].to_numpy() for name in STATISTICS}
    )
    return (boosting or BoostingParams()).fit(
        feature_matrix,
        examples["is_good"].to_numpy(),
        [feature.trend for feature in FEATURES],
    )


def score_quality(
    docs: DataFrame,
    model: Forest,
    min_quality: float = MIN_QUALITY,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add the text `STATISTICS`, `base_failed`, the predicted `quality` (0 to 1) and `kept` to every row.

    A text fails the base rules if it has fewer than `min_words` words (null and empty texts have none), or if more than
    `max_repeat_percent` percent of its words are in repeated windows. It is kept if it passes both rules and scores at
    least `min_quality`. Rows are scored independently, so no shuffle is needed.
    """

    def predict_quality(counts: pa.Array) -> pa.Array:
        feature_matrix = build_feature_matrix(
            {name: counts.field(name).to_numpy() for name in STATISTICS}
        )
        return pa.array(model.probabilities(feature_matrix))

    counts = col("counts")
    scored = prefix_input_columns(docs, _text_statistics().alias("counts")).withColumn(
        "quality", arrow_udf(predict_quality, "double")(counts)
    )
    is_repetitive = (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )
    base_failed = (counts["n_words"] < min_words) | is_repetitive
    return restore_input_columns(
        scored,
        **{name: counts[name] for name in STATISTICS},
        base_failed=base_failed,
        quality=col("quality"),
        kept=~base_failed & (col("quality") >= min_quality),
    )


def build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return one row of `FEATURES` per text. Denominators are clamped to at least 1, so 0/0 yields 0."""
    return np.column_stack(
        [
            counts[numerator]
            / (np.maximum(counts[denominator], 1) if denominator else 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _text_statistics() -> Column:
    def compute_stats(texts: pa.Array) -> pa.Array:
        batch_stats = (
            compute_text_statistics(texts[batch])
            for batch in batch_slices(pc.binary_length(texts), _TEXT_BYTES_PER_BATCH)
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(list(stats.values()), list(stats))
                for stats in batch_stats
            ]
        )

    stats_udf = arrow_udf(
        compute_stats, ", ".join(f"{name} bigint" for name in STATISTICS)
    ).asNondeterministic()
    return stats_udf(make_valid_utf8(text_or_empty()))
