"""Parsing and conversion of monetary amounts."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, regexp_substr, rint

from staffweave.functions.columns import ColumnOrName, as_column, map_lookup, reusable
from staffweave.functions.text import trimmed

# Pay periods in a year, by pay frequency.
PERIODS_PER_YEAR = {"Annual": 1, "Monthly": 12, "Bi-Weekly": 26}

_DECIMAL = r"(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)"


@reusable
def parse_amount(text: ColumnOrName) -> Column:
    """Parse a free-form amount such as `$85,000.00` or `85,000 USD`. A period is always the decimal separator."""
    numeric_text = regexp_replace(text, "[^0-9.-]+", "")
    return regexp_substr(numeric_text, lit(rf"\A-?{_DECIMAL}\z")).try_cast("double")


@reusable
def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal number with optional sign and exponent. A cast alone would also accept `12d` and `NaN`."""
    return regexp_substr(
        trimmed(text), lit(rf"\A[+-]?{_DECIMAL}(?:[eE][+-]?[0-9]+)?\z")
    ).try_cast("double")


def to_annual_usd(
    rates_to_usd: Mapping[str, float],
    amount: ColumnOrName = "base_salary",
    currency: ColumnOrName = "currency",
    pay_frequency: ColumnOrName = "pay_frequency",
) -> Column:
    """Convert per-period pay to annual USD, rounded half-even to the cent.

    An unknown currency or pay frequency returns null.
    """
    rate = map_lookup(currency, rates_to_usd, "double")
    periods = map_lookup(pay_frequency, PERIODS_PER_YEAR, "double")
    return rint(as_column(amount) * rate * periods * 100) / 100
