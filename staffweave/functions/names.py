"""Normalization of person names."""

import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
)
from pyspark.sql.types import StringType

from staffweave.functions.columns import ColumnOrName, as_column, reusable
from staffweave.functions.text import SPACE, squeezed
from staffweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Surname particles, which are written in lowercase.
PARTICLES = ("van", "der", "de", "da", "di", "la", "le", "du", "von", "den")

# Fast path: most names are a single ASCII word with no special casing rule.
_PLAIN_WORD = rf"(?i)\A(?!mc|(?:{'|'.join(PARTICLES)})\z)[a-z]+\z"


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC. Spark has no built-in for this, so non-ASCII values go through a Python UDF."""
    text = as_column(text)
    non_ascii_text = when(octet_length(text) > length(text), text)
    return coalesce(arrow_udf(_normalize_nfc_batch, StringType())(non_ascii_text), text)


@reusable
def standard_name(name: ColumnOrName) -> Column:
    """Normalize a name to NFC, collapse whitespace and apply name casing (van der Berg, O'Brien, Smith-McFly).

    A blank name returns null.
    """
    name = as_column(name)
    recased = _transform_parts(squeezed(normalize_nfc(name)), " ", _recase_word)
    return when(name.rlike(_PLAIN_WORD), _capitalize(name)).when(
        name.rlike(f"[^{SPACE}]"), recased
    )


@reusable
def display_name(
    first: ColumnOrName = "first_name", last: ColumnOrName = "last_name"
) -> Column:
    """Concatenate the first and last name, skipping nulls. Return an empty string if both are null."""
    return concat_ws(" ", first, last)


def _normalize_nfc_batch(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    normalized = [
        unicodedata.normalize("NFC", value) for value in encoded.dictionary.to_pylist()
    ]
    return pa.array(normalized, texts.type).take(encoded.indices)


def _transform_parts(
    text: Column, separator: str, recase: Callable[[Column], Column]
) -> Column:
    return array_join(transform(split(text, separator), recase), separator)


def _capitalize(piece: Column) -> Column:
    return concat(upper(substring(piece, 1, 1)), lower(substr(piece, lit(2))))


def _recase_word(word: Column) -> Column:
    apostrophe_cased = _transform_parts(word, "'", _capitalize)
    return when(word.contains("'"), apostrophe_cased).otherwise(
        _transform_parts(word, "-", _recase_part)
    )


def _recase_part(piece: Column) -> Column:
    lowered = lower(piece)
    return (
        when(lowered.isin(*PARTICLES), lowered)
        .when(
            lowered.startswith("mc"),
            concat(lit("Mc"), _capitalize(substr(piece, lit(3)))),
        )
        .otherwise(_capitalize(piece))
    )
