"""Employee id expressions. Staff numbers overlap between the two companies, so ids have a company prefix."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    greatest,
    length,
    lit,
    lpad,
    regexp_replace,
    regexp_substr,
    when,
)

from staffweave.functions.columns import ColumnOrName, as_column, reusable
from staffweave.functions.text import SPACE
from staffweave.model import AC_HRIS, ACQUIRED, PARENT

ID_DIGITS = 6
ID_PATTERN = f"({PARENT}|{ACQUIRED})-[0-9]{{{ID_DIGITS}}}"


@reusable
def first_digits(text: ColumnOrName) -> Column:
    """Extract the first sequence of digits, or null if there is none."""
    return regexp_substr(text, lit("[0-9]+"))


@reusable
def staff_number(raw: ColumnOrName) -> Column:
    """Extract the staff number from a raw value (`10 42`, `E1042`, `1042.0`), zero-padded but never truncated."""
    text = as_column(raw).cast("string")
    digits = when(text.rlike(r"\A[0-9]+\z"), text).otherwise(
        first_digits(regexp_replace(text, SPACE, ""))
    )
    return lpad(digits, greatest(length(digits), lit(ID_DIGITS)), "0")


@reusable
def namespaced_id(raw: ColumnOrName, company: Column | str) -> Column:
    """Build a company-prefixed id (`GT-001042` for staff number 1042 at GT), or null if `raw` has no digits."""
    return concat(lit(company), lit("-"), staff_number(raw))


@reusable
def company_of_source(source_system: ColumnOrName = "source_system") -> Column:
    """Return the company whose staff numbers a source uses: the parent, except for the acquired company's HRIS."""
    return when(as_column(source_system) == AC_HRIS, ACQUIRED).otherwise(PARENT)


def company_from_id(employee_id: ColumnOrName = "employee_id") -> Column:
    employee_id = as_column(employee_id)
    return when(employee_id.startswith(f"{PARENT}-"), PARENT).when(
        employee_id.isNotNull(), ACQUIRED
    )


def id_sort_keys(employee_id: ColumnOrName = "employee_id") -> list[Column]:
    """Return sort keys that order ids by code point, nulls last."""
    employee_id = as_column(employee_id)
    return [employee_id.isNull(), employee_id]


@reusable
def id_key() -> Column:
    """Return a null-safe key: `employee_id` with null replaced by an empty string.

    Null ids match each other, and a plain equality key lets multiple steps reuse one shuffle.
    """
    return expr("coalesce(employee_id, '')")
