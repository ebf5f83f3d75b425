"""Identify a text's language by cross-parsing (Ziv and Merhav, 1993).

Each text is parsed greedily, left to right, into the longest phrases found in a language's sample. A phrase is encoded
as its position in the sample and its length, so phrases * log2(positions * lengths) / bytes estimates the text's
cross-entropy under that language and is comparable across sample sizes. The lowest estimate gives the prediction.

Detecting unknown languages is a separate problem from choosing the best one, since two labels may fit equally well.
Each model is therefore calibrated on its phrase break rate for held-out text in its language and for shuffled letters.

Texts are normalized to lowercase letters and parsed without truncation.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    expr,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from staffweave.functions.columns import map_lookup
from staffweave.llm.arrays import flat_bytes, wrap_bytes, batch_slices, concat_ranges
from staffweave.llm.corpus import (
    prefix_input_columns,
    restore_input_columns,
    text_or_empty,
)
from staffweave.llm.suffix_automaton import LANE_BYTES, Lanes, SuffixAutomaton
from staffweave.session import broadcast_by_value, register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
SAMPLES_PER_LANGUAGE = 256
MAX_SAMPLES = 4096
SAMPLE_BYTES = 512
# Related languages that are not in the training data score up to about 0.65.
MIN_FAMILIARITY = 0.7

_LETTER = r"\p{L}"
_SPACE = ord(" ")
_ASCII_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
_TEXT_BYTES_PER_BATCH = 2 << 20
# Bits used to encode a phrase length, enough for a full excerpt.
_LENGTH_BITS = 9
_HOLDOUT_FRACTION = 0.2
# Stops chance matches from inflating familiarity when a sample is too small to separate real from shuffled text.
_MIN_CONTRAST = 0.1
_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "familiarity": "double",
    "bits_per_byte": "double",
}
_RATE_FIELDS = dict.fromkeys(("own_breaks", "chance_breaks"), pa.float64())
_MODEL_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "sample_bytes": pa.int64(),
        **_RATE_FIELDS,
        "edges": pa.binary(),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Model of one language, with phrase breaks per byte for real (`own_breaks`) and shuffled (`chance_breaks`) text."""

    name: str
    sample_bytes: int
    own_breaks: float
    chance_breaks: float
    automaton: SuffixAutomaton

    @classmethod
    def of(cls, name: str, sample: np.ndarray) -> Self:
        """Fit a model. The end of the sample is held out for calibration but included in the final automaton."""
        train, held_out = np.split(sample, [int(len(sample) * (1 - _HOLDOUT_FRACTION))])
        automaton = SuffixAutomaton.of(sample.tobytes())
        shuffled = np.random.default_rng(0).permutation(sample)
        held_out_break_rate = _break_rate(SuffixAutomaton.of(train.tobytes()), held_out)
        return cls(
            name,
            len(sample),
            held_out_break_rate,
            _break_rate(automaton, shuffled),
            automaton,
        )

    def familiar_bytes(self, breaks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Estimate the number of in-language bytes from the break counts, assuming the rest are shuffled letters."""
        return (self.chance_breaks * sizes - breaks) / max(
            self.chance_breaks - self.own_breaks, _MIN_CONTRAST
        )


def fit_language_models(
    labelled: DataFrame,
    excerpts_per_language: int = SAMPLES_PER_LANGUAGE,
    max_excerpts: int = MAX_SAMPLES,
    excerpt_bytes: int = SAMPLE_BYTES,
) -> list[LanguageModel]:
    """Build one automaton per `lang` from a bounded sample of the labelled rows that contain at least one letter.

    The sample takes `excerpt_bytes` from the middle of each of up to `excerpts_per_language` distinct texts, selected
    by text hash. The total across all languages is capped at `max_excerpts`, which bounds the broadcast size.
    """
    sampling_key = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    eligible = labelled.select(
        col("lang").cast("string"), make_valid_utf8(text_or_empty()).alias("text")
    )
    eligible = eligible.where(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    ).withColumn("draw", sampling_key)
    counts_by_lang = dict(
        eligible.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(max_excerpts + 1)
    )
    if len(counts_by_lang) > max_excerpts:
        raise ValueError("max_excerpts must be at least the number of languages")

    # Each language is ranked in one task, so prefilter to a few texts. The keys we need are well below the threshold.
    quota = min(excerpts_per_language, max_excerpts // max(len(counts_by_lang), 1))
    threshold = map_lookup(
        "lang",
        {lang: (1.5 * quota + 32) / count for lang, count in counts_by_lang.items()},
        "double",
    )
    excerpt = expr(
        f"substr(text, greatest((length(text) - {excerpt_bytes}) div 2, 0) + 1, {excerpt_bytes})"
    )
    candidates = (
        eligible.where(col("draw") < threshold).withColumn("text", excerpt).distinct()
    )
    sample_rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = candidates.withColumn("turn", sample_rank).where(col("turn") <= quota)

    def fit_model(excerpts: pa.Table) -> pa.Table:
        data, offsets = _normalize_letters(
            excerpts.sort_by("turn")["text"].combine_chunks()
        )
        concatenated = data[
            concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), excerpt_bytes))
        ]
        *fields, automaton = vars(
            LanguageModel.of(excerpts["lang"][0].as_py(), concatenated)
        ).values()
        return pa.table(
            [[value] for value in (*fields, automaton.edges.tobytes())],
            _MODEL_SCHEMA.names,
        )

    model_rows = (
        sample.groupBy("lang")
        .applyInArrow(fit_model, from_arrow_schema(_MODEL_SCHEMA))
        .collect()
    )
    return [
        LanguageModel(
            *fields, SuffixAutomaton(np.frombuffer(edges, np.int32).reshape(-1, 3))
        )
        for *fields, edges in sorted(model_rows)
    ]


def identify_languages(docs: DataFrame, models: list[LanguageModel]) -> DataFrame:
    """Predict the language of each text, adding `lang_pred`, `score`, `familiarity` and estimated `bits_per_byte`.

    The score, from 0 to 1, is the best language's relative entropy reduction over the second best; with one model, the
    baseline is encoding the text byte by byte. Familiarity is independent of that margin. It is about 1 for text in a
    known language and 0 or less for shuffled letters, and each span of the text may match a different known language.
    Ties resolve to the first language name. Texts that are null or contain no letters, and all texts if `models` is
    empty, get `und` with zero score and familiarity and null entropy.
    """
    broadcast_models = broadcast_by_value(docs.sparkSession, models)

    def predict(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy() + LANE_BYTES
        return pa.concat_arrays(
            [
                _predict_batch(texts[batch_slice], broadcast_models.value)
                for batch_slice in batch_slices(sizes, _TEXT_BYTES_PER_BATCH)
            ]
        )

    predict_udf = arrow_udf(
        predict,
        ", ".join(
            f"{name} {data_type}" for name, data_type in _PREDICTION_FIELDS.items()
        ),
    ).asNondeterministic()
    predictions = prefix_input_columns(
        docs, predict_udf(make_valid_utf8(text_or_empty())).alias("verdict")
    )
    return restore_input_columns(
        predictions, **{name: col("verdict")[name] for name in _PREDICTION_FIELDS}
    )


def filter_known_languages(
    docs: DataFrame,
    models: list[LanguageModel],
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Filter the output of `identify_languages` to known languages, using one threshold for all text lengths.

    Drops texts with no letters, gibberish and unknown languages. Keeps texts that match several labels or quote another
    known language. If `models` is empty there is nothing to compare against, so only texts with no letters are dropped.
    """
    predictions = identify_languages(docs, models)
    if not models:
        return predictions.where(text_or_empty().rlike(_LETTER))
    return predictions.where(
        col("bits_per_byte").isNotNull() & (col("familiarity") >= min_familiarity)
    )


def _predict_batch(texts: pa.Array, models: list[LanguageModel]) -> pa.StructArray:
    names = np.array([*(model.name for model in models), UNDETERMINED], object)
    best_indices, (scores, familiarities, entropies) = np.full(
        len(texts), -1
    ), np.zeros((3, len(texts)))
    is_scorable = np.asarray(pc.match_substring_regex(texts, _LETTER)) & bool(models)
    if is_scorable.any():
        data, offsets = _normalize_letters(texts.filter(is_scorable))
        lanes = Lanes.of(data, offsets)
        phrase_counts = np.stack(
            [model.automaton.count_phrases(lanes) for model in models]
        )
        phrase_bits = np.array(
            [[math.log2(model.sample_bytes) + _LENGTH_BITS] for model in models]
        )
        estimates = (
            np.add.reduceat(phrase_counts, lanes.first_stretches(), axis=1)
            * phrase_bits
            / np.diff(offsets)
        )
        best_indices[is_scorable], entropies[is_scorable] = estimates.argmin(
            axis=0
        ), estimates.min(axis=0)
        second_best = (
            np.partition(estimates, 1, axis=0)[1] if len(models) > 1 else phrase_bits[0]
        )
        scores[is_scorable] = np.clip(1 - entropies[is_scorable] / second_best, 0, 1)
        familiarities[is_scorable] = _familiarity_scores(lanes, phrase_counts, models)
    columns = [
        pa.array(names[best_indices], pa.string()),
        scores,
        familiarities,
        pa.array(entropies, mask=~is_scorable),
    ]
    return pa.StructArray.from_arrays(columns, list(_PREDICTION_FIELDS))


def _familiarity_scores(
    lanes: Lanes, phrase_counts: np.ndarray, models: list[LanguageModel]
) -> np.ndarray:
    """Compute each text's familiarity, excluding its first byte, which starts a phrase in every language."""
    starts, sizes = lanes.first_stretches(), lanes.stretch_sizes()
    is_first = np.bincount(starts, minlength=len(sizes))
    sizes, breaks = sizes - is_first, phrase_counts - is_first
    familiar_bytes = np.max(
        [
            model.familiar_bytes(model_breaks, sizes)
            for model, model_breaks in zip(models, breaks, strict=True)
        ],
        axis=0,
    )
    return np.add.reduceat(familiar_bytes, starts) / np.add.reduceat(sizes, starts)


def _break_rate(automaton: SuffixAutomaton, text: np.ndarray) -> float:
    phrase_count = automaton.count_phrases(
        Lanes.of(text, np.array([0, len(text)]))
    ).sum()
    return float(phrase_count - 1) / max(len(text) - 1, 1)


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes and offsets of the lowercased, space-padded texts, with ASCII non-letter runs collapsed to a space."""
    data, offsets = flat_bytes(wrap_bytes(pc.utf8_lower(texts), b" ", b" "))
    data = _ASCII_LETTERS_ONLY[data]
    keep_mask = data != _SPACE
    keep_mask[1:] |= data[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    return data[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )
