"""Statistics that distinguish prose from menus, spam and repetitive text, vectorized over a batch of whole texts.

Words are split on ASCII whitespace and lines on line feeds. Both are compared without normalization.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staffweave.llm.arrays import (
    spans_to_mask,
    flat_bytes,
    kept,
    list_offsets,
    parent_indices,
    split_words,
    list_sums,
)
from staffweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

REPEAT_WINDOW = 3

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}
_IS_IN_CLASS = {
    name: np.isin(np.arange(256), list(members.encode()))
    for name, members in _CHARACTER_CLASSES.items()
}

STATISTICS = (
    *("n_words", "word_chars", "n_distinct_words", "n_top_word", "n_repeat_words"),
    *("n_lines", "n_dup_lines", "n_sentence_lines"),
    *_CHARACTER_CLASSES,
)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all `STATISTICS` for each text. Texts must not be null."""
    data, offsets = flat_bytes(texts)
    char_counts = {
        name: list_sums(is_member[data], offsets)
        for name, is_member in _IS_IN_CLASS.items()
    }
    return _word_statistics(texts) | _line_statistics(texts) | char_counts


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute word-level statistics for each text.

    `n_top_word` is the count of the most frequent word. `n_repeat_words` is the number of words covered by an n-gram
    of `REPEAT_WINDOW` words that occurs more than once in the text.
    """
    word_lists = split_words(texts)
    offsets = list_offsets(word_lists)
    words = word_lists.flatten()
    text_indices = parent_indices(offsets)
    word_ids = _ids_within_texts(words, text_indices)

    starts = np.flatnonzero(
        np.arange(len(words)) + REPEAT_WINDOW <= offsets[text_indices + 1]
    )
    ngram_ids = word_ids[starts]
    for step in range(1, REPEAT_WINDOW):
        ngram_ids = _dense_ids(ngram_ids * len(words) + word_ids[starts + step])
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]

    top_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_counts, text_indices, np.bincount(word_ids)[word_ids])
    return {
        "n_words": np.diff(offsets),
        "word_chars": list_sums(pc.utf8_length(words).to_numpy(), offsets),
        "n_distinct_words": list_sums(_is_first_occurrence(word_ids), offsets),
        "n_top_word": top_counts,
        "n_repeat_words": list_sums(
            spans_to_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)),
            offsets,
        ),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute line-level statistics for each text, ignoring blank lines.

    `n_dup_lines` counts duplicates of an earlier line, and `n_sentence_lines` counts lines ending in `.`, `!` or `?`.
    """
    line_lists = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_rtrim_whitespace(line_lists.flatten())
    has_word = pc.binary_length(trimmed).to_numpy() > 0
    non_blank_lines = kept(line_lists, has_word)
    offsets = list_offsets(non_blank_lines)
    data, byte_offsets = flat_bytes(trimmed)
    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": list_sums(
            ~_is_first_occurrence(
                _ids_within_texts(non_blank_lines.flatten(), parent_indices(offsets))
            ),
            offsets,
        ),
        "n_sentence_lines": list_sums(
            np.isin(data[byte_offsets[1:][has_word] - 1], list(b".!?")), offsets
        ),
    }


def _ids_within_texts(values: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Assign a dense id to each distinct (text, value) pair."""
    return _dense_ids(text_indices * len(values) + _dense_ids(values))


def _dense_ids(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as consecutive ids, in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _is_first_occurrence(dense_ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(dense_ids), prepend=-1) > 0
