"""Sample documents that resemble a target corpus, using importance resampling on hashed n-grams (Xie et al., 2023).

The first pass counts the n-grams of both corpora in a fixed number of buckets. The second weights each document by the
mean log ratio of its buckets. Adding Gumbel noise and taking the top scores is weighted sampling without replacement.

Texts are processed as UTF-8 bytes: one table lookup lowercases them and replaces separators with spaces, then
`bytes.split` tokenizes them. An n-gram's CRC-32 is computed incrementally from that of its first n - 1 words, so
n-grams are never materialized.
"""

import itertools
import math
import operator
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    lit,
    log,
    sha2,
    shiftright,
    substring,
    when,
)

from staffweave.llm.corpus import (
    input_row_hash,
    prefix_input_columns,
    restore_input_columns,
    text_or_empty,
)
from staffweave.operators.sequences import numbered
from staffweave.session import run_concurrently, register_pickle_by_value
from staffweave.storage import materialize, releases_intermediates

register_pickle_by_value(__name__)

PERCENT = 25
MIN_WORDS = 20
SEED = 7
# Fixed-point scale: gains, weights and scores are natural logarithms stored as integer thousandths.
SCALE = 1000

# Translation table that lowercases A-Z, keeps digits and non-ASCII bytes, and maps other non-letters to spaces.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_BYTES_AT_ONCE = 1 << 18
# Scores that differ only in these low bits share a histogram band. Logarithms of 64-bit counts span under 8,000 bands.
_BAND_BITS = 4
_WEIGHT_RESULT_TYPE = pa.struct(
    dict.fromkeys(("n_words", "n_features", "weight"), pa.int64())
)


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps each space-joined n-gram of up to `longest` words to its CRC-32 modulo `buckets`."""

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or self.buckets < 1:
            raise ValueError(
                "A feature has at least one word, and there is at least one bucket"
            )

    def of(self, text: bytes) -> Iterator[tuple[int, list[int]]]:
        """Yield (n-gram length, bucket indices) pairs. Long texts are processed in chunks."""
        words = []
        for chunk in _iter_chunks(text.translate(_WORD_BYTES)):
            overlap = words[max(len(words) - self.longest + 1, 0) :]
            words = overlap + chunk.split()
            checksums = list(map(zlib.crc32, words))
            for length in range(1, self.longest + 1):
                if length > 1:
                    prefix_checksums = map(
                        zlib.crc32, itertools.repeat(b" "), checksums
                    )
                    checksums = list(
                        map(zlib.crc32, words[length - 1 :], prefix_checksums)
                    )
                new_checksums = checksums[max(len(overlap) - length + 1, 0) :]
                yield length, list(
                    map(operator.mod, new_checksums, itertools.repeat(self.buckets))
                )


@dataclass(frozen=True)
class ImportanceModel:
    """The target-to-corpus log-likelihood ratio (gain) of each bucket in `features`."""

    features: HashedNgrams
    gains: Sequence[int]


def fit_importance_model(
    docs: DataFrame, target: DataFrame, features: HashedNgrams | None = None
) -> ImportanceModel:
    """Fit the model on the `text` feature counts of both tables. Add-one smoothing allows either to be empty.

    Each task emits at most one row per bucket, and the driver collects at most one row per bucket.
    """
    features = features or HashedNgrams()
    corpus_counts, target_counts = run_concurrently(
        docs.sparkSession,
        lambda: _collect_bucket_counts(docs, features),
        lambda: _collect_bucket_counts(target, features),
    )
    corpus_total, target_total = (
        float(counts.total() + features.buckets)
        for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_counts[bucket] + 1.0)
        * corpus_total
        / ((corpus_counts[bucket] + 1.0) * target_total)
        for bucket in range(features.buckets)
    )
    return ImportanceModel(
        features, [math.floor(SCALE * math.log(ratio)) for ratio in ratios]
    )


def with_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add `n_words`, `n_features` and `weight` (the mean feature gain rounded down, or 0 if there are no features)."""

    def compute_weight(text: bytes) -> tuple[int, int, int]:
        ngram_counts, total_gain = Counter(), 0
        for length, buckets in model.features.of(text):
            ngram_counts[length] += len(buckets)
            total_gain += sum(map(model.gains.__getitem__, buckets))
        return (
            ngram_counts[1],
            ngram_counts.total(),
            total_gain // max(ngram_counts.total(), 1),
        )

    def compute_batch_weights(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_weight(text.as_py()) for text in texts], _WEIGHT_RESULT_TYPE
        )

    weight_udf = arrow_udf(
        compute_batch_weights,
        ", ".join(f"{name} bigint" for name in _WEIGHT_RESULT_TYPE.names),
    ).asNondeterministic()
    weighted = prefix_input_columns(
        docs, weight_udf(text_or_empty().cast("binary")).alias("weighed")
    )
    return restore_input_columns(
        weighted, **{name: col("weighed")[name] for name in _WEIGHT_RESULT_TYPE.names}
    )


@releases_intermediates
def with_draw(
    weighted: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a Gumbel-perturbed `score` to the output of `with_weights`, and a 1-based `rank` for the sampled rows.

    Samples the top `percent` by score of the rows with at least `min_words` words, rounding the sample size down. The
    noise is derived from the seed and the id, with a null id treated as an empty string. Ties are broken by ascending
    id and then by row hash, and duplicate rows are sampled individually. All columns are materialized, so drop `text`
    unless it is needed.
    """
    candidates, excluded = _split_by_score_cutoff(weighted, percent, min_words, seed)
    return candidates.union(excluded)


@releases_intermediates
def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Weight documents by similarity to `target` and return those that `with_draw` samples, with all their columns."""
    candidates, _ = _split_by_score_cutoff(
        with_weights(docs, fit_importance_model(docs, target)), percent, min_words, seed
    )
    return candidates.filter("rank IS NOT NULL")


def _split_by_score_cutoff(
    weighted: DataFrame, percent: int, min_words: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the `with_draw` output as two DataFrames: eligible rows in or above the cutoff score band, and the rest.

    The cutoff comes from a histogram of the score bands, so only the first DataFrame is shuffled and sorted.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be from 0 to 100, not {percent}")
    doc_id = col("doc_id").cast("long")
    score = col("weight") + _gumbel_noise(doc_id, seed)
    is_eligible = col("n_words") >= min_words
    scored = materialize(
        prefix_input_columns(
            weighted,
            is_eligible.alias("takes_part"),
            score.alias("score"),
            doc_id.alias("doc_id"),
        )
    )

    band = when(col("takes_part"), shiftright("score", _BAND_BITS))
    histogram = sorted(
        scored.filter("takes_part").groupBy(band).count().collect(), reverse=True
    )
    sample_size = percent * sum(count for _, count in histogram) // 100
    cumulative_histogram = zip(
        histogram, itertools.accumulate(count for _, count in histogram), strict=True
    )
    is_candidate = (
        band
        >= next(
            (
                value
                for (value, _), running_total in cumulative_histogram
                if running_total >= sample_size
            ),
            0,
        )
    ).eqNullSafe(True)

    sort_keys = desc("score"), asc_nulls_last("doc_id"), input_row_hash(scored)
    ranked = numbered(scored.filter(is_candidate), "place", *sort_keys)
    return (
        restore_input_columns(
            ranked,
            score=col("score"),
            rank=when(col("place") < sample_size, col("place") + 1),
        ),
        restore_input_columns(
            scored.filter(~is_candidate),
            score=col("score"),
            rank=lit(None).cast("long"),
        ),
    )


def _collect_bucket_counts(docs: DataFrame, features: HashedNgrams) -> Counter[int]:
    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                for _length, buckets in features.of(text.as_py()):
                    counts.update(buckets)
        if counts:
            yield pa.record_batch(
                {"bucket": list(counts), "seen": list(counts.values())}
            )

    partial_counts = docs.select(
        text_or_empty().cast("binary").alias("text")
    ).mapInArrow(count_buckets, "bucket bigint, seen bigint")
    return Counter(dict(partial_counts.groupBy("bucket").sum("seen").collect()))


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-SCALE * log(-log(uniform)))


def _iter_chunks(normalized_text: bytes) -> Iterator[bytes]:
    """Yield chunks split at spaces, to avoid holding all the words of a long text in memory at once."""
    start = 0
    while (end := normalized_text.find(b" ", start + _BYTES_AT_ONCE)) >= 0:
        yield normalized_text[start:end]
        start = end
    yield normalized_text[start:]
