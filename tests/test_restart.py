"""Tests that a restart skips completed steps and that each source is reduced by ID only once per run."""

import re
import shutil
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staffweave import runner
from staffweave.jobs.exports import TABLE_BY_SOURCE, Exports
from staffweave.manifest import Manifest, run_key
from staffweave.model import GOLDEN_COLUMNS
from staffweave.operators.skew import lookup_in_place
from staffweave.plans import golden, integration, rejects
from staffweave.plans.accounting import reconcile_row_counts
from staffweave.plans.golden import select_id_survivors
from staffweave.plans.integration import RunFolders, with_id_buckets
from staffweave.plans.rejects import ghost_report, build_rejected_rows
from staffweave.plans.staging import StagedSources
from staffweave.rules import Rules
from staffweave.runner import ExitCode
from staffweave.session import run_concurrently, session_settings
from staffweave.storage import SUPERSEDED_DIR, OutputFolder, materialize
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    list_intermediate_tables,
    collect_sorted_rows,
    run_job_sql,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_step_reruns_only_if_key_changed_or_output_or_manifest_is_incomplete(
    spark, folder
):
    def run_step(key: str, num_rows: int) -> int:
        return (
            Manifest.open(folder, key)
            .table(folder, "rows", lambda: spark.range(num_rows))
            .count()
        )

    assert [
        run_step("a", 1),
        run_step("a", 2),
        run_step("b", 3),
        run_step("a", 4),
        run_step("a", 5),
    ] == [1, 1, 3, 4, 4]
    max(Path(folder.path).glob("_manifest/*/rows-*")).write_text("")
    assert run_step("a", 6) == 6
    shutil.rmtree(Path(folder.path, "rows"))
    assert [run_step("a", 7), run_step("a", 8)] == [7, 7]
    folder.write_table("rows", spark.range(1000))
    assert run_step("a", 9) == 9


def test_run_key_depends_on_files_and_rules_but_not_quality_gate(spark, tmp_path):
    def compute_key(**rules) -> str:
        return run_key(spark, [str(tmp_path)], Rules(**rules))

    keys = [compute_key()]
    for name, text in (("one", "a"), ("one", "ab"), ("two", "")):
        (tmp_path / name).write_text(text)
        keys.append(compute_key())
    assert (
        len({*keys, compute_key(match_threshold=90)}) == 5
        and compute_key(max_failed_checks=9) == keys[-1]
    )


def test_restart_skips_completed_steps_after_crash_and_quality_gate_failure(
    spark, odd_dir, tmp_path, monkeypatch
):
    def inject_failure(*_):
        raise OSError("a failure made up for the test")

    tables = Exports(spark, odd_dir).tables
    settings = {
        "inputs": {
            "format": "parquet",
            **{source: tables.path(name) for source, name in TABLE_BY_SOURCE.items()},
        },
        "paths": {
            zone: str(tmp_path / zone) for zone in ("processed", "rejected", "output")
        },
        "departments": tables.path("department_aliases"),
        "as_of": "2026-01-01",
        "golden_view": "restarted_golden",
        **{
            section: {}
            for section in ("quality_gate", "dedup", "exchange_rates_to_usd")
        },
    }
    intermediates = list_intermediate_tables(spark)
    with monkeypatch.context() as patch:
        patch.setattr(integration, "ghost_report", inject_failure)
        assert runner.run(spark, settings) is ExitCode.FAILURE
    completed_files = set(tmp_path.rglob("*.parquet"))
    # Restart with a shuffle partition count that differs from the stored bucket count.
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", **NO_BROADCAST_CONF}
    ):
        assert runner.run(spark, settings) is ExitCode.GATE_CLOSED
    assert (
        runner.run(spark, settings | {"quality_gate": {"max_failed_checks": 15}})
        is ExitCode.SUCCESS
    )

    assert {file.parent.name for file in completed_files} >= {
        "gt_hris",
        "payroll",
        "first_pay",
        "one_per_id",
        "review_pairs",
    }
    assert (
        completed_files < set(tmp_path.rglob("*.parquet"))
        and not (tmp_path / "processed" / SUPERSEDED_DIR).exists()
    )
    assert list_intermediate_tables(spark) == intermediates
    output = OutputFolder(spark, settings["paths"]["output"])
    assert_matches_sql(
        spark.table("restarted_golden").select(*GOLDEN_COLUMNS),
        "golden_employees",
        odd_dir,
    )
    assert_matches_sql(output.read_table("audits/dedup"), "dedup_metrics", odd_dir)
    assert output.read_csv("ghost_payroll").count() == len(
        run_job_sql("ghost_payroll_report", odd_dir)[1]
    )


def build_id_dedup_outputs(staged: StagedSources) -> dict[str, DataFrame]:
    return {
        "survivors": select_id_survivors(staged),
        "ghosts": ghost_report(staged),
        "rejects": build_rejected_rows(
            staged, materialize(select_id_survivors(staged))
        ),
        "balance": reconcile_row_counts(
            staged, pairs=staged.payroll.sparkSession.range(0)
        ),
    }


def test_outputs_reuse_id_buckets_without_reaggregating_sources(
    spark, tiny_dir, folder
):
    staged = with_id_buckets(
        Exports(spark, tiny_dir).stored(folder), RunFolders.under(folder)
    )
    with session_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        plans = {
            name: get_executed_plan(df)
            for name, df in build_id_dedup_outputs(staged).items()
        }
    assert [name for name, plan in plans.items() if "processed/payroll" in plan] == [
        "balance"
    ]
    assert [
        name
        for name, plan in plans.items()
        if re.search("processed/(.._hris|benefits)", plan)
    ] == ["rejects"]
    for plan in plans.values():
        steps = get_scan_to_join_steps(plan.splitlines(), "first_pay")
        assert "Bucketed: true" in steps[0] and not any(
            "Exchange" in step for step in steps
        )
    shuffle_counts = {
        name: plan.count("Exchange hashpartitioning(_id")
        for name, plan in plans.items()
    }
    # The reject files list both records and enrollments, so each is shuffled once to match the bucketing.
    assert shuffle_counts == {"survivors": 0, "ghosts": 0, "rejects": 2, "balance": 0}
    assert "Exchange" not in plans["survivors"] + plans["ghosts"]


def test_bucketing_preserves_outputs_even_with_hot_ids(
    spark, odd_dir, folder, monkeypatch
):
    def collect_outputs(staged: StagedSources) -> list:
        outputs = build_id_dedup_outputs(staged).values()
        return run_concurrently(
            spark,
            *(lambda df=df: (df.columns, collect_sorted_rows(df)) for df in outputs),
        )

    stored = Exports(spark, odd_dir).stored(folder)
    skewed_id = expr(
        "CASE row_no % 30 WHEN 0 THEN 'GT-000900' WHEN 1 THEN NULL ELSE employee_id END"
    )
    staged = StagedSources(
        stored.employees.withColumn("employee_id", skewed_id),
        stored.payroll,
        stored.benefits,
    )
    expected = collect_outputs(staged)
    for module in (golden, rejects):
        monkeypatch.setattr(
            module, "hot_keys", lambda *_: {"GT-000900": 3000, "": 3000}
        )
    with session_settings(spark, NO_BROADCAST_CONF):
        assert (
            collect_outputs(with_id_buckets(staged, RunFolders.under(folder)))
            == expected
        )


def get_scan_to_join_steps(plan_lines: list[str], table_name: str) -> list[str]:
    """Return the plan lines from each scan of a table up to, but excluding, the join that consumes it."""
    steps = []
    for scan_index in (i for i, line in enumerate(plan_lines) if table_name in line):
        depth = len(plan_lines[scan_index])
        for line in reversed(plan_lines[: scan_index + 1]):
            if (indent := re.search(r"[^ :+-]", line).start()) < depth:
                depth = indent
                if "Join" in line:
                    break
                steps.append(line)
    return steps


def test_bucketed_lookup_keeps_hot_ids_distributed_across_tasks(spark, folder):
    pay_df = Manifest().bucketed_table(
        folder, "it's pay", lambda: spark.range(50).selectExpr("id", "-id AS pay"), "id"
    )
    df = spark.range(0, 6000, 1, 6).selectExpr("if(id % 2 = 0, 7, id % 100) AS id")
    with session_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = lookup_in_place(df, pay_df, "id", hot={7: 3000, 99: 60})
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.selectExpr("id", "if(id < 50, -id, NULL)")
        )
        partitions = {
            partition
            for key, partition in joined_df.selectExpr(
                "id", "spark_partition_id()"
            ).collect()
            if key == 7
        }
    assert len(partitions) == 6
