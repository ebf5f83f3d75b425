"""Small controlled vocabularies: employment types and the null tokens used in source exports."""

from pyspark.sql import Column
from pyspark.sql.functions import lower

from staffweave.functions.columns import ColumnOrName, as_column, map_lookup, reusable
from staffweave.functions.text import squeezed

# Maps each known lowercase alias to its standard employment type.
EMPLOYMENT_TYPE_ALIASES = {
    "ft": "Full-Time",
    "full-time": "Full-Time",
    "full time": "Full-Time",
    "pt": "Part-Time",
    "part-time": "Part-Time",
    "part time": "Part-Time",
    "contractor": "Contractor",
    "contract": "Contractor",
}
EMPLOYMENT_TYPES = tuple(dict.fromkeys(EMPLOYMENT_TYPE_ALIASES.values()))

# Strings that represent a missing value in CSV files and spreadsheets.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


@reusable
def employment_type_spelling(raw: ColumnOrName) -> Column:
    """Normalize a raw employment type to its lookup key."""
    return lower(squeezed(raw))


@reusable
def standard_employment_type(raw: ColumnOrName) -> Column:
    """Map a raw value to Full-Time, Part-Time or Contractor, or to null if it is not a known alias."""
    return map_lookup(employment_type_spelling(raw), EMPLOYMENT_TYPE_ALIASES)


@reusable
def is_filled_cell(cell: ColumnOrName) -> Column:
    """Return whether the cell is neither an empty string nor a null token."""
    return ~as_column(cell).isin(*NULL_TOKENS)
