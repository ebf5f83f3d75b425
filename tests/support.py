"""Test helpers for building small tables and comparing results regardless of row order."""

import io
import math
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staffweave.jobs.sql import build_query
from staffweave.sources.tables import SCHEMAS


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(directory: Path, **rows: Iterable[Sequence | dict]) -> str:
    """Write every source table to the directory as Parquet. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def evaluate_expression(
    spark: SparkSession, expression: Column, inputs: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression with each input as column `x` and return the results in input order."""
    indexed_df = table(spark, f"n int, x {data_type}", enumerate(inputs)).repartition(1)
    return [value for _, value in sorted(indexed_df.select("n", expression).collect())]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last because they may differ by rounding error."""

    def sort_key(row: Sequence) -> tuple:
        exact_keys = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_keys, [
            value if isinstance(value, float) else -math.inf for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_job_sql(job: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a job's SQL query in DuckDB and return its column names and rows."""
    return run_sql(build_query(job), data_dir)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        # The chunk cache in DuckDB 2.0 intermittently fails an internal assertion on these queries.
        connection.sql("SET enable_caching_operators = false")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result: DataFrame, job: str, data_dir: str) -> None:
    columns, expected = run_job_sql(job, data_dir)
    assert columns == [
        name
        for name in result.columns
        if name not in ("description", "offending_value")
    ]
    assert_same_rows(result.select(*columns).collect(), expected)


def reference_similarity(left: str, right: str) -> float:
    """Compute the similarity score using the standard dynamic program for the longest common subsequence."""
    previous_row = [0] * (len(right) + 1)
    for left_char in left:
        current_row = [0]
        for index, right_char in enumerate(right):
            current_row.append(
                previous_row[index] + 1
                if left_char == right_char
                else max(previous_row[index + 1], current_row[-1])
            )
        previous_row = current_row
    return 200 * previous_row[-1] / (len(left) + len(right))


def list_intermediate_tables(spark: SparkSession) -> set[str]:
    return set(
        map(
            str,
            Path(spark.conf.get("spark.checkpoint.dir")).glob("*/intermediates-*/*"),
        )
    )


def get_intermediate_inputs(df: DataFrame) -> set[str]:
    """Return the paths from `list_intermediate_tables` that contain input files of the DataFrame."""
    matches = (
        re.search(r"(/[^/]+)+/intermediates-\w+/\w+", file) for file in df.inputFiles()
    )
    return {match[0] for match in matches if match}
