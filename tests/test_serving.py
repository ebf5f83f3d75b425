"""Tests that external tools can read the current golden table through stable view names and paths."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from staffweave.sinks.golden import FLAT, PARTITIONED, GoldenTable
from tests.support import get_executed_plan, collect_sorted_rows, table


@pytest.fixture
def view() -> str:
    return f"default.golden_{uuid.uuid4().hex}"


def employees(spark, count: int):
    return spark.range(count).selectExpr(
        "concat(if(id % 2 = 0, 'GT-', 'AC-'), id) AS employee_id"
    )


def get_visible_row_counts(spark, folder, view: str) -> set[int]:
    """Return the distinct row counts that external readers see through the views and paths."""
    reader_session = spark.newSession()
    view_counts = {
        reader_session.table(name).count() for name in (view, f"{view}_flat")
    }
    paths = [f"{folder.path}/{layout}" for layout in (PARTITIONED, FLAT)]
    return (
        view_counts
        | {reader_session.read.parquet(path).count() for path in paths}
        | set(map(len, map(pq.read_table, paths)))
    )


def test_views_and_paths_return_published_rows_and_schema(spark, folder, view):
    schema = "employee_id string, company_origin string, `hired.at` timestamp_ntz, extra map<string, string>"
    df = table(
        spark,
        schema,
        [("GT-1", "GT", datetime(2020, 1, 2), [("a", "b")]), (None, None, None, None)],
    )
    output = folder / "it's a `folder`"
    GoldenTable(output, view).publish(df)
    for name in (view, f"{view}_flat"):
        view_df = spark.newSession().table(name)
        assert (view_df.dtypes, collect_sorted_rows(view_df)) == (
            df.dtypes,
            collect_sorted_rows(df),
        )
    assert duckdb.read_parquet(f"{output.path}/{FLAT}/*.parquet").count(
        "*"
    ).fetchall() == [(2,)]


def test_view_scans_only_its_own_layout_and_prunes_partitions(spark, folder, view):
    GoldenTable(folder, view).publish(employees(spark, 10))
    plan = get_executed_plan(spark.table(view).filter("company_origin = 'AC'"))
    assert (
        plan.count("FileScan") == 1
        and "PartitionFilters: [isnotnull(company_origin" in plan
    )


def test_views_and_paths_reflect_empty_versions_and_schema_changes(spark, folder, view):
    null_id_df = table(spark, "employee_id string", [(None,)])
    for df in (
        employees(spark, 3),
        employees(spark, 0),
        null_id_df,
        employees(spark, 5).withColumn("x", lit(1)),
    ):
        GoldenTable(folder, view).publish(df)
        assert (
            spark.table(view).count()
            == spark.read.parquet(f"{folder.path}/{PARTITIONED}").count()
            == df.count()
        )
    assert (
        spark.table(view).columns
        == spark.table(f"{view}_flat").columns
        == ["employee_id", "x", "company_origin"]
    )


def test_publish_rolls_back_on_failure_after_writing_one_layout(spark, folder, view):
    class FailingGoldenTable(GoldenTable):
        def write_layout(self, df, version, layout):
            super().write_layout(df, version, layout)
            if layout == FLAT:
                raise OSError("a failure made up for the test")

    GoldenTable(folder, view).publish(employees(spark, 3))
    files_before = set(Path(folder.path).rglob("*"))
    with pytest.raises(OSError, match="made up"):
        FailingGoldenTable(folder, view).publish(employees(spark, 5))
    assert (
        get_visible_row_counts(spark, folder, view) == {3}
        and set(Path(folder.path).rglob("*")) == files_before
    )


def test_reads_are_monotonic_across_layouts_during_publish(spark, folder, view):
    def publish_all() -> None:
        for count in range(2, 6):
            GoldenTable(folder, view).publish(employees(spark, count))

    GoldenTable(folder, view).publish(employees(spark, 1))
    reader_session = spark.newSession()
    observed_counts = []
    with ThreadPoolExecutor(1) as pool:
        publish_future = pool.submit(publish_all)
        while not publish_future.done():
            observed_counts += [
                reader_session.table(name).count() for name in (view, f"{view}_flat")
            ]
    assert observed_counts == sorted(observed_counts) and get_visible_row_counts(
        spark, folder, view
    ) == {5}


def test_run_deletes_only_its_own_superseded_versions(spark, folder, view):
    GoldenTable(folder).publish(employees(spark, 1))
    current_run_table = GoldenTable(folder)
    for count in (20, 300):
        current_run_table.publish(employees(spark, count))
    rows_on_disk = sum(
        pq.read_metadata(file).num_rows
        for file in Path(folder.path).glob("*/data/**/*.parquet")
    )
    assert rows_on_disk == 2 * (1 + 300) and len(current_run_table.superseded()) == 1

    GoldenTable(folder, view).serve()
    assert get_visible_row_counts(spark, folder, view) == {300}


def test_served_version_is_never_listed_as_superseded(spark, folder, view, monkeypatch):
    def inject_failure(*_) -> None:
        raise OSError("a failure made up for the test")

    GoldenTable(folder, view).publish(employees(spark, 3))
    served_path = GoldenTable(folder).current().path
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr("staffweave.sinks.golden.point_views", inject_failure)
        GoldenTable(folder, view).publish(employees(spark, 5))
    assert (
        get_visible_row_counts(spark, folder, view) == {3}
        and GoldenTable(folder).superseded() == []
    )

    GoldenTable(folder, view).serve()
    assert get_visible_row_counts(spark, folder, view) == {5} and GoldenTable(
        folder
    ).superseded() == [served_path]


@pytest.mark.parametrize(
    "holder",
    [
        "TABLE {} (other int) USING parquet",
        "VIEW {}_flat AS SELECT 1 n",
        "VIEW {}_publication AS SELECT 1 n",
    ],
)
def test_view_name_conflict_raises_before_writing(spark, folder, view, holder):
    spark.sql(f"CREATE {holder.format(view)}")
    with pytest.raises(ValueError, match="not a view of a publication"):
        GoldenTable(folder, view).publish(employees(spark, 3))
    assert folder.children() == []


def test_missing_catalog_schema_raises_before_writing(spark, folder):
    with pytest.raises(ValueError, match="no schema absent"):
        GoldenTable(folder, "absent.golden").publish(employees(spark, 3))
    assert folder.children() == []
