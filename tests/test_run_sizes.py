"""Tests that the files written by a full run are compressed."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq

from staffweave.plans.integration import RunFolders, prepare
from staffweave.sinks.golden import publish_golden
from tests.workforces import make_synthetic_exports


def test_staged_and_published_tables_are_compressed(spark, folder):
    publish_golden(
        folder.write_table(
            "staged", spark.range(9).selectExpr("'GT-' || id AS employee_id")
        ),
        folder,
    )
    for table in ("staged", "golden_versions/data"):
        footers = map(pq.read_metadata, Path(folder.path, table).rglob("*.parquet"))
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}


def test_reject_files_are_compressed(spark, folder, tmp_path):
    exports = make_synthetic_exports(spark, tmp_path)
    prepare(exports.inputs(), exports.taxonomy, RunFolders.under(folder))
    contents = [
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "rejected/rejects").rglob("part-*")
    ]
    assert (
        sum(len(content.splitlines()) - 1 for content in contents)
        == (folder / "rejected").read_csv("rejects").count()
        == 13
    )
