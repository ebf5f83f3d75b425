"""Smoothed unigram language model, used as a baseline for the scores of stronger models."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, zeroifnull

from staffweave.llm.token_sums import TokenTable, count_tokens
from staffweave.session import register_pickle_by_value
from staffweave.storage import materialize

register_pickle_by_value(__name__)

SMOOTHING = 0.1


def build_unigram_table(
    docs: DataFrame, is_training: Column, smoothing: float = SMOOTHING
) -> tuple[TokenTable, int]:
    """Return a table of `n_tokens`, `n_known` and the log10 probability `base_score`, and the training token count.

    Tokens are ASCII-lowercased words plus one end marker per text. `smoothing` is added to every count, and all
    out-of-vocabulary words share one extra vocabulary entry.
    """
    counts = materialize(
        count_tokens(docs, is_training, _tokenize_with_end_marker, "string")
    )
    in_vocab = col("learned") > 0
    n_training_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum("learned")), count_if(in_vocab)
    ).first()
    value_columns = {
        "n_tokens": lit(1).cast("long"),
        "n_known": in_vocab.cast("long"),
        "base_score": log10(
            (col("learned") + smoothing)
            / (n_training_tokens + smoothing * (vocab_size + 1))
        ),
    }
    return (
        TokenTable(
            _tokenize_with_end_marker,
            counts.withColumns(value_columns),
            tuple(value_columns),
        ),
        n_training_tokens,
    )


def _tokenize_with_end_marker(texts: pa.Array) -> pa.ListArray:
    """Split texts into ASCII-lowercased words. A trailing space yields one empty token, used as the end marker."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), " ", ""
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
