"""Map each source's columns to the standard schema."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from staffweave.functions.columns import quoted
from staffweave.model import AC_HRIS, BENEFITS, GT_HRIS, PAYROLL, SOURCE_COLUMNS

# Source field name -> standard column name, per source. Lists only the names that differ.
STANDARD_NAMES = {
    GT_HRIS: {"job_title": "role"},
    AC_HRIS: {
        "employee_identifier": "employee_id",
        "name_first": "first_name",
        "name_last": "last_name",
        "name_full": "full_name",
        "contact_email": "email",
        "assignment_department": "department",
        "assignment_role": "role",
        "assignment_location": "country",
        "assignment_hire_timestamp": "hire_date",
        "manager_employee_id": "manager_id",
    },
    PAYROLL: {},
    BENEFITS: {},
}


def get_source_column_names(source: str) -> dict[str, str]:
    """Return a mapping from standard column names to the field names used by `source`."""
    if source not in STANDARD_NAMES:
        raise ValueError(
            f"Unknown source {source!r}; expected one of {', '.join(STANDARD_NAMES)}"
        )
    standard_to_source = {
        standard_name: source_name
        for source_name, standard_name in STANDARD_NAMES[source].items()
    }
    return {
        column: standard_to_source.get(column, column)
        for column in SOURCE_COLUMNS[source]
    }


def align_schema(df: DataFrame, source: str) -> DataFrame:
    """Flatten a source's structs, rename its fields to the standard names and add a `source_system` column.

    Values are unchanged. Missing standard columns are filled with null, and extra fields pass through unless their
    name collides with a standard column. `row_no`, the position in the export, is never flattened.
    """
    standard_to_source = get_source_column_names(source)
    field_exprs: dict[str, str] = {}
    for name, path in iter_leaf_fields(df.schema):
        # A field may be nested in some records and flat in others.
        field_exprs[name] = (
            f"coalesce({field_exprs[name]}, {path})" if name in field_exprs else path
        )
    select_exprs = {
        name: path
        for name, path in field_exprs.items()
        if name not in standard_to_source.values()
    }
    for name, source_name in standard_to_source.items():
        select_exprs[name] = (
            field_exprs.get(source_name)
            or field_exprs.get(name)
            or "CAST(NULL AS STRING)"
        )
    select_exprs["source_system"] = f"'{source}'"
    return df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in select_exprs.items())
    )


def iter_leaf_fields(
    schema: StructType, parent_path: Sequence[str] = ()
) -> Iterator[tuple[str, str]]:
    """Yield the flattened name and quoted path of every non-struct field. Arrays are not flattened."""
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType) and path != ("row_no",):
            yield from iter_leaf_fields(field.dataType, path)
        else:
            yield "_".join(path).replace(".", "_"), ".".join(map(quoted, path))
