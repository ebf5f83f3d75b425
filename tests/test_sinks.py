from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from staffweave.operators.checks import Checks
from staffweave.sinks.golden import publish_golden, read_golden
from staffweave.sinks.quality import write_quality_report
from staffweave.sinks.review import write_rejects
from staffweave.sinks.versioned import UpsertTable, VersionedTable
from staffweave.storage import SUPERSEDED_DIR, OutputFolder, get_shared_root
from tests.support import collect_sorted_rows, table


def test_overwriting_output_loses_no_data(spark, folder):
    Path(folder.path, "rows").mkdir()
    Path(folder.path, "rows", "not ours.txt").write_text("precious")
    assert folder.write_table("rows", spark.range(3)).count() == 3
    assert [
        file.read_text() for file in Path(folder.path, SUPERSEDED_DIR).glob("*/rows/*")
    ] == ["precious"]
    # Simulate a write failure.
    with pytest.raises(Exception, match="boom"):
        folder.write_table(
            "rows", spark.range(9).select(raise_error("boom").cast("long"))
        )
    assert folder.read_table("rows").count() == 3


def test_publish_leaves_no_stale_partitions(spark, folder):
    publish_golden(
        table(spark, "employee_id string, company_origin string", [("x", "OLD")]),
        folder,
    )
    layouts = publish_golden(
        table(spark, "employee_id string", [("GT-1",), ("AC-2",), (None,)]), folder
    )
    for layout in layouts:
        assert collect_sorted_rows(layout) == [
            (None, None),
            ("AC-2", "AC"),
            ("GT-1", "GT"),
        ]
    assert {"company_origin=AC", "company_origin=GT"} < {
        Path(file).parent.name for file in layouts[0].inputFiles()
    }


def test_golden_table_stays_readable_during_republish(spark, folder):
    def make_employees(count: int):
        return spark.range(count).selectExpr("concat('GT-', id) AS employee_id")

    publish_golden(make_employees(3), folder)
    snapshot_df = read_golden(folder)
    observed_counts = set()
    with ThreadPoolExecutor(1) as pool:
        publish_future = pool.submit(publish_golden, make_employees(50_000), folder)
        while not publish_future.done():
            observed_counts.add(read_golden(folder).count())
    assert observed_counts <= {3, 50_000} and (
        snapshot_df.count(),
        read_golden(folder).count(),
    ) == (3, 50_000)


def test_scratch_folder_does_not_retain_overwritten_data(spark):
    scratch = OutputFolder.scratch(spark, "output") / "inner"
    for count in (2, 3):
        assert scratch.write_table("rows", spark.range(count)).count() == count
    assert scratch.children() == ["rows"]


def test_failed_write_leaves_previous_version_readable(spark, folder):
    versioned_table = VersionedTable(folder)
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    versioned_table.publish(spark.range(3))
    snapshot_df = versioned_table.read()
    # Simulate a failure partway through the write.
    failing_df = spark.range(0, 100, 1, 4).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("boom"))
    )
    with pytest.raises(Exception, match="boom"):
        versioned_table.publish(failing_df)
    assert versioned_table.read().count() == 3
    versioned_table.publish(spark.range(5))
    assert (
        versioned_table.read().count(),
        snapshot_df.count(),
        len(versioned_table.superseded()),
    ) == (5, 3, 2)


def test_upserts_handle_replays_late_rows_and_compaction(spark, folder):
    upsert_table = UpsertTable(folder, "key", precedence=["version"], max_layers=2)
    batches = [
        (0, [("a", 5), ("b", 1)]),
        (1, [("b", 2)]),
        (1, [("b", 9)]),
        (2, [("a", 4), ("c", 1)]),
        (3, [("a", 3)]),
    ]
    for batch_id, rows in batches:
        upsert_table.merge(table(spark, "key string, version int", rows), batch_id)
    assert collect_sorted_rows(upsert_table.read()) == [("a", 5), ("b", 2), ("c", 1)]
    assert len(upsert_table.superseded()) == 2


def test_rejects_are_partitioned_by_reason_and_preserve_text(spark, folder):
    rows = [
        ("Missing country", ' a, "b"\nc ', [1]),
        ("Duplicate employee_id", "é\\", None),
    ]
    write_rejects(
        table(spark, "flag_reason string, role string, extra array<int>", rows), folder
    )
    assert collect_sorted_rows(
        folder.read_csv("rejects"), "rejected_for", "role", "extra"
    ) == [
        ("duplicate_employee_id", "é\\", None),
        ("missing_country", ' a, "b"\nc ', "[1]"),
    ]


def test_quality_report_is_written_as_csv_and_escaped_html(spark, folder):
    write_quality_report(Checks(spark.range(2)).matches("id", "<b>").report(), folder)
    assert collect_sorted_rows(
        folder.read_csv("quality_report"), "check", "status"
    ) == [("regex:id", "FAIL")]
    assert (
        "<td>id fits &lt;b&gt;</td>"
        in Path(folder.path, "quality_report.html").read_text()
    )


def test_cluster_without_shared_storage_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
