"""Reading delivered files. All contents here, the damaged ones included, are made up for the tests."""

import contextlib
import io
import json
from datetime import datetime

import pandas as pd
import pytest

from staffweave.jobs import backfills, ingest
from staffweave.sources.align import align_schema, get_source_column_names
from staffweave.sources.decoders import (
    decode_csv,
    decode_json,
    decode_xml,
    iter_workbook_rows,
)
from staffweave.sources.deliveries import IngestedFiles
from staffweave.sources.folders import list_files
from staffweave.sources.tables import SourceTables
from tests.files import build_workbook, workbook_file
from tests.support import sort_rows, collect_sorted_rows, table, write_tables

CSV_CONTENT = (
    "\N{BYTE ORDER MARK}hire_date,job_title,employee_id,cost_center,country\r\n"
    '2020-01-01,"a, ""b""\nc", 7 ,X1,"NA"\r\n'
    "\r\n"
    ",#N/A N/A,8\n"
).encode()
JSON_CONTENT = b"""{"total_records": 4, "employees": [
    {"employee": {"identifier": 1042}, "name": {"first": "", "last": "N/A"}, "contact": {"channels": ["mail"]}},
    "withheld",
    {"employee_identifier": 7.50, "manager": null, "assignment": {"location": "Kenya"}}
]}"""
WORKBOOK_CONTENT = build_workbook(
    '<row r="1"><c r="B1" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c>'
    '<c r="AA1" t="s"><v>3</v></c></row>'
    '<row r="2"><c r="B2"><v>1042.0</v></c><c><v>1.5E-7</v></c><c><v>43529.5</v></c><c r="AA2"><v>10</v></c></row>'
    '<row r="4"><c r="B4" t="s"><v>4</v></c><c><v>5</v></c></row>'
    '<row><c r="B5" t="inlineStr"><is><t> 9</t></is></c><c t="str"><v>$1,200</v></c><c t="str"><v>3/5/2019</v></c>'
    '<c r="AA5" t="str"><v>10</v></c></row>',
    "<si><r><rPr><b/></rPr><t>employee</t></r><r><t>_id</t></r><rPh><t>hint</t></rPh></si><si><t>base_salary</t></si>"
    "<si><t>effective_date</t></si><si><t>bonus_target_pct</t></si><si><t>NULL</t></si>",
)
XML_CONTENT = b"""<any><!-- <enrollment/> --><archive><enrollment><employee_id>0</employee_id></enrollment></archive>
<enrollment by="web"><employee_id> 1&amp;<![CDATA[<2>]]></employee_id><plan_type>A</plan_type><plan_type/>
<premium_employee> 1.5e1 </premium_employee><premium_employer>12d</premium_employer><remark>r</remark></enrollment>
<enrollment/></any>"""

FILES = [
    ("gt_hris", CSV_CONTENT),
    ("gt_hris", b"hire_date\n"),
    ("gt_hris", None),
    ("ac_hris", JSON_CONTENT),
    ("ac_hris", b'{"total_records": "2"}'),
    ("payroll", WORKBOOK_CONTENT),
    ("payroll", WORKBOOK_CONTENT[:-30]),
    ("benefits", XML_CONTENT),
    ("benefits", XML_CONTENT[:-3]),
    ("canteen", b"menu"),
]


@pytest.fixture(scope="module")
def files_dir(spark, tmp_path_factory) -> str:
    rows = [
        (file_id, source, f"file{file_id}", None, content)
        for file_id, (source, content) in enumerate(FILES)
    ]
    return write_tables(tmp_path_factory.mktemp("files"), source_files=rows)


def decode_workbook(content: bytes) -> list[tuple]:
    return list(iter_workbook_rows(content))


@pytest.mark.parametrize(
    ("decode", "content"),
    [
        (decode_csv, b""),
        (decode_csv, b"employee_id\n1"),
        (decode_csv, b"hire_date\n1,2"),
        (decode_csv, b'hire_date,b\n1,"open\n2,3\n'),
        (decode_csv, b"hire_date\nRen\xe9"),
        (decode_json, b"[]"),
        (decode_json, b"{} {}"),
        (decode_json, b'{"employees": {}}'),
        (decode_json, b'{"employees": [NaN]}'),
        (decode_xml, b""),
        (decode_xml, b"<a><enrollment/>"),
        (decode_workbook, build_workbook("<row>")),
    ],
)
def test_decoders_reject_malformed_files(decode, content):
    with pytest.raises((ValueError, SyntaxError)):
        decode(content)


def test_decoders_accept_valid_edge_cases():
    long_note = "x" * 200_000
    unescaped_quote_csv = f'hire_date,note\n5" disk,{long_note}'.encode()
    assert decode_csv(unescaped_quote_csv).records == {
        1: {"hire_date": '5" disk', "note": long_note}
    }
    assert decode_json(rb'{"employees": [{"a": "\ud800", "b": true}]}').records == {
        1: {"a": "?", "b": "true"}
    }


def test_streaming_a_large_sheet_yields_the_same_records():
    rows = "".join(
        f'<row><c t="inlineStr"><is><t>text {i}</t></is></c></row>' for i in range(3)
    )
    assert decode_workbook(build_workbook(rows + " " * 9_000_000)) == decode_workbook(
        build_workbook(rows)
    )


def test_csv_maps_columns_by_header_and_parses_null_markers(spark, files_dir, folder):
    records = ingest.ingest_hris_csv(spark, files_dir, folder.path)
    assert collect_sorted_rows(
        records, "record_no", "employee_id", "role", "hire_date", "country", "email"
    ) == [
        (1, " 7 ", 'a, "b"\nc', "2020-01-01", None, None),
        (2, "8", None, None, None, None),
    ]
    dead_letters = (folder / "gt_hris").read_csv("dead_letters")
    assert collect_sorted_rows(dead_letters, "file_id", "dead_letter_reason") == [
        ("2", "missing_file")
    ]


def test_json_is_flattened_and_preserves_raw_values(spark, files_dir):
    records = ingest.ingest_acquired_json(spark, files_dir)
    assert collect_sorted_rows(
        records, "record_no", "employee_id", "first_name", "last_name", "country"
    ) == [
        (1, "1042", "", "N/A", None),
        (3, "7.50", None, None, "Kenya"),
    ]


def test_workbook_values_are_parsed_by_cell_type(spark, files_dir):
    records = ingest.ingest_payroll_workbooks(spark, files_dir)
    assert collect_sorted_rows(
        records,
        "record_no",
        "employee_id",
        "base_salary",
        "effective_date",
        "bonus_target_pct",
    ) == [
        (1, "1042", 1.5e-7, datetime(2019, 3, 5, 12), 10.0),
        (4, " 9", 1200.0, datetime(2019, 3, 5), None),
    ]


def test_xml_reads_only_enrollments_directly_under_root(spark, files_dir):
    records = ingest.ingest_benefits_xml(spark, files_dir)
    assert collect_sorted_rows(
        records,
        "record_no",
        "employee_id",
        "plan_type",
        "premium_employee",
        "premium_employer",
    ) == [
        (1, " 1&<2>", None, 15.0, None),
        (2, None, None, None, None),
    ]


def test_dead_letters_cover_all_sources_and_overwrite_previous_run(
    spark, files_dir, tiny_dir, folder
):
    ingest.ingest_dead_letters(spark, tiny_dir, folder.path)
    dead_letters = ingest.ingest_dead_letters(spark, files_dir, folder.path)
    assert collect_sorted_rows(
        dead_letters, "file_id", "record_no", "dead_letter_reason"
    ) == [
        (2, 0, "missing_file"),
        (3, 2, "malformed_page"),
        (5, 3, "missing_employee_id"),
        (6, 0, "malformed_file"),
        (8, 0, "malformed_file"),
    ]
    assert collect_sorted_rows(
        folder.read_csv("dead_letters"), "detail"
    ) == collect_sorted_rows(dead_letters, "detail")


def test_record_count_reconciliation_warns_on_mismatch(spark, files_dir, caplog):
    assert collect_sorted_rows(ingest.reconcile_record_counts(spark, files_dir)) == [
        (3, "file3", 4, 2, -2, "mismatch"),
        (4, "file4", 0, 0, 0, "ok"),
    ]
    assert "than they announce" in caplog.text


def test_preflight_lists_all_four_sources(spark, files_dir, empty_dir):
    assert collect_sorted_rows(ingest.source_preflight(spark, files_dir)) == [
        ("ac_hris", 2, 0, 0, 2, len(JSON_CONTENT) + 22, True),
        ("benefits", 2, 0, 1, 2, 2 * len(XML_CONTENT) - 3, True),
        ("gt_hris", 3, 1, 0, 2, len(CSV_CONTENT) + 10, True),
        ("payroll", 2, 0, 1, 2, 2 * len(WORKBOOK_CONTENT) - 30, True),
    ]
    assert (
        collect_sorted_rows(
            ingest.source_preflight(spark, empty_dir).drop("source_system")
        )
        == [(0, 0, 0, 0, 0, False)] * 4
    )


def test_schema_drift_reports_populated_and_extra_fields(spark, files_dir):
    usage = {
        (source, field): stats
        for source, field, *stats in ingest.source_schema_drift(
            spark, files_dir
        ).collect()
    }
    extra_fields = {
        ("gt_hris", "cost_center"),
        ("ac_hris", "contact_channels"),
        ("benefits", "remark"),
    }
    assert {
        key for key, (_, _, is_standard) in usage.items() if not is_standard
    } == extra_fields
    assert (
        usage["ac_hris", "employee_id"]
        == usage["payroll", "bonus_target_pct"]
        == [2, 1, True]
    )
    assert (
        usage["gt_hris", "role"]
        == usage["benefits", "premium_employer"]
        == [1, 1, True]
    )
    assert not {("gt_hris", "country"), ("benefits", "plan_type")} & set(usage)


def test_streaming_ingestion_loads_each_file_once(spark, files_dir):
    assert collect_sorted_rows(
        backfills.stream_file_intake(spark, files_dir).drop("source_system")
    ) == [
        (0, "loaded", 2, 0),
        (1, "loaded", 0, 0),
        (2, "missing_file", 0, 1),
        (3, "loaded", 2, 1),
        (4, "loaded", 0, 0),
        (5, "loaded", 2, 1),
        (6, "malformed_file", 0, 1),
        (7, "loaded", 2, 0),
        (8, "malformed_file", 0, 1),
    ]


def test_csv_and_json_parsing_matches_pandas(spark, small_dir):
    readers = {
        "gt_hris": lambda content: pd.read_csv(io.BytesIO(content), dtype=str),
        "ac_hris": lambda content: pd.json_normalize(
            [
                item
                for item in json.loads(content, parse_int=str)["employees"]
                if isinstance(item, dict)
            ],
            sep="_",
        ),
    }
    files = SourceTables(spark, small_dir)["source_files"]
    for source, read in readers.items():
        expected = []
        for file in files.where(
            f"source_system = '{source}' AND content IS NOT NULL"
        ).collect():
            with contextlib.suppress(ValueError):
                cells = (
                    read(file.content)
                    .reindex(columns=get_source_column_names(source).values())
                    .astype(object)
                )
                expected += [
                    (file.file_id, *row)
                    for row in cells.where(cells.notna(), None).to_numpy()
                ]
        records = IngestedFiles.parse(files).cells(source)
        assert collect_sorted_rows(
            records.drop("record_no", "source_system")
        ) == sort_rows(expected)


def test_file_listing_includes_missing_paths_and_empty_files(spark, tmp_path):
    (tmp_path / "an export+é 100%.csv").write_bytes(CSV_CONTENT)
    (tmp_path / "empty.csv").touch()
    ingested = IngestedFiles.parse(
        list_files(
            spark, {"gt_hris": str(tmp_path), "benefits": str(tmp_path / "none.xml")}
        )
    )
    outcomes = collect_sorted_rows(
        ingested.files(), "source_system", "failure", "records"
    )
    assert outcomes == [
        ("benefits", "missing_file", 0),
        ("gt_hris", None, 2),
        ("gt_hris", "malformed_file", 0),
    ]
    assert ingested.records("gt_hris").orderBy("record_no").first().extra_fields == {
        "cost_center": "X1"
    }


def test_align_schema_preserves_extra_fields_and_rejects_unknown_sources(spark):
    schema = "employee struct<identifier: string>, employee_identifier string, pet struct<kind: struct<name: string>>"
    nested = table(
        spark,
        schema,
        [({"identifier": "1"}, None, {"kind": {"name": "cat"}}), (None, "2", None)],
    )
    assert collect_sorted_rows(
        align_schema(nested, "ac_hris"),
        "employee_id",
        "pet_kind_name",
        "email",
        "source_system",
    ) == [
        ("1", "cat", None, "ac_hris"),
        ("2", None, None, "ac_hris"),
    ]
    with pytest.raises(ValueError, match="Unknown source"):
        align_schema(nested, "canteen")


@pytest.mark.parametrize(
    ("spelling", "announced"),
    [
        (2**63 - 1, 2**63 - 1),
        (2**53 + 1, 2**53 + 1),
        ("1.20e2", 120),
        ("0.0", 0),
        (2**63, 1),
        ("2.5", 1),
        ("1e999", 1),
    ],
)
def test_declared_record_count_is_parsed_without_precision_loss(spelling, announced):
    assert (
        decode_json(
            f'{{"total_records": {spelling}, "employees": [{{}}]}}'.encode()
        ).announced
        == announced
    )


def test_json_arrays_and_booleans_are_serialized_as_compact_json():
    payload = '{"employees": [{"tags": ["é", 1.50, {"a": null}], "remote": true}]}'
    assert decode_json(payload.encode()).records == {
        1: {"tags": '["é",1.50,{"a":null}]', "remote": "true"}
    }


def test_canonical_column_name_is_accepted_in_place_of_source_name(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, source_files=[(1, "gt_hris", "a.csv", None, b"hire_date,role\n,Cook")]
    )
    assert collect_sorted_rows(ingest.ingest_hris_csv(spark, data_dir), "role") == [
        ("Cook",)
    ]


def test_extra_date_formats_apply_to_batch_and_streaming_ingestion(spark, tmp_path):
    workbook = workbook_file([{"employee_id": "1", "effective_date": "05.03.2019"}])
    data_dir = write_tables(
        tmp_path / "tables", source_files=[(1, "payroll", "a.xlsx", None, workbook)]
    )
    (tmp_path / "tables" / "rules.yaml").write_text(
        "further_date_formats: [dd.MM.yyyy]"
    )
    backfills.stream_file_intake(spark, data_dir, str(tmp_path / "out"))
    for loaded in (
        ingest.ingest_payroll_workbooks(spark, data_dir),
        spark.read.parquet(f"{tmp_path}/out/payroll"),
    ):
        assert collect_sorted_rows(loaded, "effective_date") == [
            (datetime(2019, 3, 5),)
        ]
