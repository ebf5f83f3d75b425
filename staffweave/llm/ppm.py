"""Score texts using prediction by partial matching (PPM), with escape method C and symbol exclusion.

The model is a trie of byte contexts with next-byte counts from all training documents. Each byte is predicted from its
longest known context. If the byte was never seen in that context, the model applies the escape probability and backs
off to the context one byte shorter. The escape count is the number of distinct bytes seen in the context, and those
bytes are excluded after backing off. The empty context backs off to a uniform distribution over the remaining bytes.

The trie is stored as one table per depth, so it scales to any size. Each row is an edge: a context and its next byte,
packed into a long with the oldest byte least significant. No node has more than 256 edges or children, so no join or
window is skewed.
"""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    log10,
    sequence,
    shiftright,
    try_divide,
    when,
)

from staffweave.llm.arrays import to_list_array, flat_bytes, wrap_bytes
from staffweave.llm.token_sums import TokenTable, count_tokens, sum_over_tokens
from staffweave.session import register_pickle_by_value
from staffweave.storage import materialize

register_pickle_by_value(__name__)

ORDER = 4
# This byte never occurs in UTF-8. It pads the context at the start of a text and serves as the end-of-text symbol.
BOUNDARY = b"\xff"

_ALPHABET_SIZE = 256
_MAX_ORDER = 6


def compute_ppm_scores(
    docs: DataFrame, train_filter: Column, order: int = ORDER
) -> DataFrame:
    """Train on the rows where `train_filter` is true, and score every row.

    Returns `doc_id`, `n_symbols` (the text's bytes plus the end-of-text symbol), `score` (their log10 probability, with
    A-Z lowercased) and `bits_per_symbol`. A null or empty text has only the end-of-text symbol. Duplicate rows count
    once per occurrence. With no training rows, every symbol costs eight bits.
    """
    scored = sum_over_tokens(docs, build_ppm_table(docs, train_filter, order))
    return scored.withColumn("bits_per_symbol", bits_per_symbol())


def bits_per_symbol() -> Column:
    return -col("score") / log10(lit(2)) / col("n_symbols")


def build_ppm_table(
    docs: DataFrame, train_filter: Column, order: int = ORDER
) -> TokenTable:
    """Build a table with the log10 probability (`score`) of each byte in `docs` given the preceding `order` bytes."""
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"A context has 0 to {_MAX_ORDER} bytes")
    tokenize = functools.partial(_byte_ngrams, order=order)
    ngram_counts = count_tokens(docs, train_filter, tokenize, "bigint")
    trie = materialize(
        ngram_counts.withColumn("depth", explode(sequence(lit(0), lit(order))))
        .groupBy(
            "depth", expr(f"shiftright(token, 8 * ({order} - depth))").alias("token")
        )
        .agg(
            F.sum("occurrences").alias("occurrences"), F.sum("learned").alias("learned")
        )
    )

    uniform_backoff = {
        "shorter_count": lit(1),
        "shorter_mass": lit(_ALPHABET_SIZE),
        "shorter_probability": lit(1 / _ALPHABET_SIZE),
    }
    edges = _with_probabilities(
        trie.filter("depth = 0").withColumns(uniform_backoff), depth=0
    )
    for depth in range(1, order + 1):
        backoff_edges = edges.select("token", "learned", "mass", "probability").toDF(
            "shorter", *uniform_backoff
        )
        current_edges = trie.filter(col("depth") == depth).withColumn(
            "shorter", shiftright("token", 8)
        )
        edges = _with_probabilities(current_edges.join(backoff_edges, "shorter"), depth)
    scores = edges.selectExpr(
        "token", "occurrences", "1L AS n_symbols", "log10(probability) AS score"
    )
    return TokenTable(tokenize, materialize(scores), ("n_symbols", "score"))


def _with_probabilities(edges: DataFrame, depth: int) -> DataFrame:
    """Add each edge's `mass` (its context's total count, including escapes) and `probability` given that context."""
    context_window = Window.partitionBy(
        col("token").bitwiseAND(_ALPHABET_SIZE**depth - 1)
    )
    is_seen = col("learned") > 0
    escape_count = count_if(is_seen).over(context_window)
    mass = F.sum("learned").over(context_window) + escape_count
    excluded_count = F.sum(when(is_seen, col("shorter_count"))).over(context_window)
    backoff_probability = col("shorter_probability") * try_divide(
        "shorter_mass", col("shorter_mass") - excluded_count
    )
    probability = (
        when(is_seen, try_divide("learned", mass))
        .when(escape_count > 0, try_divide(escape_count, mass) * backoff_probability)
        .otherwise(col("shorter_probability"))
    )
    return edges.select(
        "token",
        "occurrences",
        "learned",
        mass.alias("mass"),
        probability.alias("probability"),
    )


def _byte_ngrams(texts: pa.Array, order: int) -> pa.ListArray:
    data, offsets = flat_bytes(
        wrap_bytes(pc.ascii_lower(texts), BOUNDARY * order, BOUNDARY)
    )
    int64_windows = np.ndarray(
        len(data), "<i8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    is_valid_start = np.ones(len(data), bool)
    is_valid_start[offsets[1:, None] - np.arange(1, order + 1)] = False
    ngrams = int64_windows[is_valid_start]
    ngrams &= _ALPHABET_SIZE ** (order + 1) - 1
    return to_list_array(ngrams, offsets - order * np.arange(len(offsets)))
