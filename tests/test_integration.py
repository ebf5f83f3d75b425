"""End-to-end pipeline tests, from source files or tables to the published outputs."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import yaml

from staffweave import cli, runner
from staffweave.functions.codes import NULL_TOKENS
from staffweave.jobs import integration as jobs
from staffweave.jobs import rehearsals
from staffweave.jobs.exports import TABLE_BY_SOURCE
from staffweave.model import GOLDEN_COLUMNS
from staffweave.plans import integration
from staffweave.runner import ExitCode
from staffweave.session import session_settings
from staffweave.settings import Settings, SettingsError
from staffweave.sinks.golden import publish_golden, read_golden
from staffweave.storage import SUPERSEDED_DIR, OutputFolder
from tests import files
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_job_sql,
    write_tables,
)

EXAMPLE_SETTINGS_PATH = Path(__file__).parents[1] / "examples" / "settings.yaml"
WRITERS = {
    "gt_hris": files.csv_file,
    "ac_hris": files.json_file,
    "payroll": files.workbook_file,
    "benefits": files.xml_file,
}


@pytest.fixture(scope="module")
def sound_rows(tiny_dir) -> dict[str, list[dict]]:
    """Return the tiny tables with values sanitized to round-trip through every file format."""

    def sanitize(value):
        return (
            None
            if value in NULL_TOKENS
            else value.replace("\r", "") if isinstance(value, str) else value
        )

    names = (*TABLE_BY_SOURCE.values(), "department_aliases")
    tables = {
        name: pq.read_table(f"{tiny_dir}/{name}.parquet").to_pylist() for name in names
    }
    return {
        name: [{key: sanitize(value) for key, value in row.items()} for row in rows]
        for name, rows in tables.items()
    }


def make_settings(directory: Path, **sections) -> dict:
    return {
        **yaml.safe_load(EXAMPLE_SETTINGS_PATH.read_text()),
        "inputs": {source: str(directory / source) for source in WRITERS},
        "paths": {
            zone: str(directory / "work" / zone)
            for zone in ("processed", "rejected", "output")
        },
        **sections,
    }


def count_sql_rows(job: str, data_dir: str) -> int:
    return len(run_job_sql(job, data_dir)[1])


@pytest.mark.parametrize("input_format", ["files", "bulk"])
def test_file_and_table_inputs_produce_same_golden_table(
    spark, sound_rows, tmp_path, input_format
):
    suffix = ".jsonl" if input_format == "bulk" else ""
    writers = WRITERS | (
        {"ac_hris": files.json_lines_file} if input_format == "bulk" else {}
    )
    for source, serialize in writers.items():
        sorted_rows = sorted(
            sound_rows[TABLE_BY_SOURCE[source]], key=lambda row: row["row_no"]
        )
        rows = [
            {**{key: row[key] for key in row if key != "row_no"}, "note": source}
            for row in sorted_rows
        ]
        (tmp_path / source).mkdir()
        (tmp_path / source / f"1{suffix}").write_bytes(serialize(rows[:50]))
        (tmp_path / source / f"2{suffix}").write_bytes(
            serialize([dict(reversed(row.items())) for row in rows[50:]])
        )
    settings = make_settings(tmp_path, quality_gate={"max_failed_checks": 15})
    settings["inputs"]["format"] = input_format

    assert runner.run(spark, settings) is ExitCode.SUCCESS
    golden_df = read_golden(OutputFolder(spark, settings["paths"]["output"]))
    tables_dir = write_tables(tmp_path / "tables", **sound_rows)
    assert_matches_sql(
        golden_df.select(*GOLDEN_COLUMNS), "golden_employees", tables_dir
    )
    assert ("gt_hris", "payroll") in collect_sorted_rows(
        golden_df, "extra_fields.note", "extra_fields_payroll.note"
    )
    assert len(list((tmp_path / "work" / "output" / "charts").iterdir())) == 6


@pytest.fixture(scope="module")
def wide_dir(spark, tmp_path_factory) -> str:
    """Write a small dataset of synthetic source files, one of which has 600 extra fields."""
    person = {
        "employee_id": "1",
        "department": "ENG",
        "country": "US",
        "hire_date": "1960-01-01",
        "note": " first ",
    }
    people = [
        person,
        person | {"note": "dropped"},
        person | {"department": " no  such", "hire_date": "soon"},
    ]
    pay = {
        "employee_id": "1",
        "base_salary": 9.0,
        "currency": "USD",
        "pay_frequency": "Annual",
        "note": 7.0,
    }
    payroll_rows = [
        pay | {"effective_date": 43529.0},
        pay | {"base_salary": "TBD", "effective_date": "N/A"},
    ]
    contents = {
        "gt_hris": files.csv_file(people),
        "ac_hris": files.json_file([]),
        "payroll": files.workbook_file(
            [*payroll_rows, payroll_rows[0] | {"employee_id": "NULL"}]
        ),
        "benefits": files.xml_file(
            [
                {"employee_id": "1", **{f"f{n}": str(n) for n in range(600)}},
                {"employee_id": "1"},
            ]
        ),
    }
    source_files = [
        (file_no, source, source, None, content)
        for file_no, (source, content) in enumerate(contents.items())
    ]
    aliases = [("ENG", "Engineering")]
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        source_files=source_files,
        department_aliases=aliases,
    )


def test_wide_records_preserve_all_extra_fields(spark, wide_dir):
    extra_fields = collect_sorted_rows(
        jobs.golden_extra_fields(spark, wide_dir), "source_system", "field", "value"
    )
    benefits_fields = sorted(("benefits", f"f{i}", str(i)) for i in range(600))
    assert extra_fields == [
        *benefits_fields,
        ("gt_hris", "note", " first "),
        ("payroll", "note", "7"),
    ]


def test_audit_reports_data_loss_even_when_quality_gate_fails(spark, wide_dir, folder):
    audits = collect_sorted_rows(
        jobs.integration_run_audit(spark, wide_dir, folder.path)
    )
    assert len(audits) == 36 and not (folder / "output" / "golden_employees").exists()
    assert {" ".join(row[1:4]): row[4] for row in audits if row[4]} == {
        "gt_hris department no such": 1,
        "gt_hris hire_date total": 3,
        "gt_hris hire_date converted": 2,
        "gt_hris hire_date implausible": 2,
        "gt_hris hire_date failed": 1,
        "payroll base_salary total": 2,
        "payroll base_salary converted": 1,
        "payroll base_salary implausible": 1,
        "payroll base_salary failed": 1,
        "payroll effective_date total": 2,
        "payroll effective_date converted": 1,
        "payroll effective_date absent": 1,
        "benefits enrollment_date total": 2,
        "benefits enrollment_date absent": 2,
        "all all unified_rows": 6,
        "all all missing_department": 2,
        "all all removed_by_id": 3,
        "all all golden_rows": 1,
        "all all payroll_removed": 1,
    }


@pytest.mark.parametrize("job", [jobs.integration_run_audit, jobs.golden_extra_fields])
def test_reports_are_empty_without_source_files(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_chart_write_failure_only_logs_warning(
    spark, small_dir, folder, monkeypatch, caplog
):
    def raise_os_error(*_):
        raise OSError("a failure made up for the test")

    monkeypatch.setattr(integration, "write_chart_data", raise_os_error)
    golden_df = jobs.integrate_source_files(spark, small_dir, folder.path)
    assert 0 < golden_df.count() == golden_df.select("employee_id").distinct().count()
    assert "chart data could not be written" in caplog.text
    assert {"dead_letters", "rejects"} <= set((folder / "rejected").children())


def test_run_stops_early_when_source_has_no_readable_files(spark, empty_dir, folder):
    golden_df = jobs.integrate_source_files(spark, empty_dir, folder.path)
    assert (golden_df.columns, golden_df.count(), folder.children()) == (
        list(GOLDEN_COLUMNS),
        0,
        [],
    )


def test_exit_code_and_outputs_for_each_run_outcome(spark, odd_dir):
    staged_count = count_sql_rows("golden_employees", odd_dir)
    ghost_count = count_sql_rows("ghost_payroll_report", odd_dir)
    failed_checks = sum(
        row[-1] == "FAIL" for row in run_job_sql("quality_report", odd_dir)[1]
    )
    assert collect_sorted_rows(rehearsals.integration_exit_status(spark, odd_dir)) == [
        ("lenient", 0, failed_checks, staged_count, ghost_count, staged_count),
        ("no_payroll", 3, None, 0, 0, 0),
        ("strict", 2, failed_checks, staged_count, ghost_count, 0),
    ]


def test_restart_is_idempotent(spark, odd_dir):
    sql_job_by_output = {
        "staged_employees": "stage_employees",
        "staged_payroll": "stage_payroll",
        "staged_benefits": "stage_benefits",
        "ghosts": "ghost_payroll_report",
        "rejects": "reject_files",
        "review": "probable_match_review",
        "quality": "quality_report",
        "golden": "golden_employees",
        "golden_flat": "golden_employees",
    }
    expected = {
        output: count_sql_rows(job, odd_dir)
        for output, job in sql_job_by_output.items()
    }
    expected["dead_letters"] = pq.read_table(f"{odd_dir}/payroll_rows.parquet")[
        "employee_id"
    ].null_count
    assert dict(rehearsals.integration_restart(spark, odd_dir).collect()) == expected
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob(
            f"*/rehearsal-*/*/{SUPERSEDED_DIR}"
        )
    )


def test_missing_input_and_bad_settings_write_nothing(spark, tmp_path):
    assert runner.run(spark, make_settings(tmp_path)) is ExitCode.MISSING_INPUT
    assert runner.run(spark, make_settings(tmp_path, dedup=None)) is ExitCode.FAILURE
    assert runner.run(spark, str(tmp_path / "absent.yaml")) is ExitCode.FAILURE
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("sections", "complaint"),
    [
        ({"quality_gate": None}, "lack quality_gate"),
        ({"paths": {"processed": "p"}}, "lack rejected, output"),
        ({"dedup": {"fuzzy_threshold": 0}}, "match_threshold"),
        ({"exchange_rates_to_usd": {"USD": "one"}}, "unusable value"),
    ],
)
def test_invalid_settings_raise_settings_error(tmp_path, sections, complaint):
    with pytest.raises(SettingsError, match=complaint):
        Settings.from_mapping(make_settings(tmp_path, **sections))


def test_cli_exit_codes_and_outputs(spark, tiny_dir, tmp_path, capsys, caplog):
    caplog.set_level(logging.INFO, "staffweave")
    (tmp_path / "settings.yaml").write_text(yaml.safe_dump(make_settings(tmp_path)))
    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        assert cli.main(["integrate", str(tmp_path / "settings.yaml")]) == 3
        assert (
            cli.main(
                [
                    "run",
                    "stage_benefits",
                    "--tables",
                    tiny_dir,
                    "--out",
                    str(tmp_path / "out"),
                ]
            )
            == 0
        )
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "benefits",
        "result",
    ]
    assert cli.main(["run", "no_such_job"]) == 1
    assert cli.main(["jobs"]) == 0
    assert "golden_employees" in capsys.readouterr().out


def test_cli_lists_superseded_outputs(spark, tmp_path, capsys):
    settings = make_settings(tmp_path)
    (tmp_path / "settings.yaml").write_text(yaml.safe_dump(settings))
    output = OutputFolder(spark, settings["paths"]["output"])
    for _ in range(2):
        publish_golden(spark.range(1).selectExpr("'GT-1' AS employee_id"), output)
        output.write_text("report", "text")
    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        assert cli.main(["superseded", str(tmp_path / "settings.yaml")]) == 0
    paths = capsys.readouterr().out.splitlines()
    # Expect one superseded report and one golden table version containing both layouts.
    assert len(paths) == 2 and not any(
        path in file for path in paths for file in read_golden(output).inputFiles()
    )
