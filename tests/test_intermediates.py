"""Test that cleanup retains intermediate tables still in use and never deletes other data."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from staffweave.operators.components import connected_components
from staffweave.session import run_concurrently
from staffweave.storage import (
    OutputFolder,
    discard_intermediates,
    keep_only,
    materialize,
    releases_intermediates,
    scoped_intermediates,
)
from tests.support import list_intermediate_tables, get_intermediate_inputs


def is_stored(frame: DataFrame) -> bool:
    return all(
        OutputFolder(frame.sparkSession, file).exists() for file in frame.inputFiles()
    )


def test_unscoped_intermediates_persist_in_checkpoint_dir_until_discarded(spark):
    output_df = OutputFolder.scratch(spark, "output").write_table(
        "rows", spark.range(3)
    )
    files = materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)
    discard_intermediates(spark)
    assert not any(OutputFolder(spark, file).exists() for file in files)
    assert output_df.count() == 3


def test_scope_deletes_only_its_own_intermediates_across_threads(spark, folder):
    existing_df = materialize(spark.range(1))
    with pytest.raises(KeyError), scoped_intermediates():
        scoped_dfs = run_concurrently(
            spark, lambda: materialize(existing_df), lambda: materialize(spark.range(2))
        )
        output_df = folder.write_table("rows", scoped_dfs[1])
        raise KeyError
    assert (
        not any(map(is_stored, scoped_dfs))
        and is_stored(existing_df)
        and output_df.count() == 2
    )


def test_step_retains_only_result_inputs_and_transfers_them_to_caller_scope(spark):
    intermediates = {}

    @releases_intermediates
    def run_step() -> DataFrame:
        intermediates["first"] = materialize(spark.range(3))
        intermediates["second"] = materialize(intermediates["first"])
        keep_only(intermediates["second"])
        assert not is_stored(intermediates["first"])
        intermediates["unread"] = materialize(spark.range(1))
        return materialize(
            spark.range(2).selectExpr("id", "id AS part"), ["part"]
        ).join(intermediates["second"], "id")

    with scoped_intermediates():
        result_df = run_step()
        assert result_df.count() == 2 and not is_stored(intermediates["unread"])
    assert not any(Path(table).exists() for table in get_intermediate_inputs(result_df))


def test_graph_contraction_cleans_up_per_pass_intermediates(spark):
    tables_before = list_intermediate_tables(spark)
    components_df = connected_components(
        spark.range(300).selectExpr("id", "id + 1"), edges_per_task=20
    )
    assert list_intermediate_tables(spark) - tables_before == get_intermediate_inputs(
        components_df
    )
    assert components_df.filter("component = 0").count() == 301
