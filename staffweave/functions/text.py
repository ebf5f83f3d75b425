"""String expressions for whitespace, email addresses and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
)

from staffweave.functions.columns import ColumnOrName, as_column, reusable

# Characters with the Unicode White_Space property, as a string and as a regex character class.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
SPACE = r"\p{IsWhite_Space}"

# Matches a well-formed email address.
EMAIL_PATTERN = r"[\w.+-]+@[\w-]+\.[\w.]+"

UNKNOWN = "(Unknown)"


@reusable
def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


@reusable
def squeezed(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return trim(regexp_replace(text, f"{SPACE}+", " "))


@reusable
def email_key(email: ColumnOrName = "email") -> Column:
    """Trim and lowercase an email address for use as a match key."""
    return lower(trimmed(email))


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(as_column(text), lit(""))


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the whole text, including any trailing newline, matches the pattern. Null input returns false."""
    return coalesce(
        as_column(text).cast("string").rlike(rf"\A(?:{pattern})\z"), lit(False)
    )


def null_to_unknown(label: ColumnOrName) -> Column:
    """Replace a null label with `UNKNOWN` so that it is not mistaken for a total row in reports."""
    return coalesce(label, lit(UNKNOWN))
