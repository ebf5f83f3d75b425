"""Tests for reading large exports with Spark's native readers and decoding large workbooks. All data is synthetic."""

import json
import random
import re
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest

from staffweave.session import session_settings
from staffweave.sources import bulk
from staffweave.sources.deliveries import IngestedFiles, decode_batches
from staffweave.sources.folders import list_files
from tests.files import build_workbook, workbook_file
from tests.support import get_executed_plan

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}
CSV_CELLS = [
    "plain",
    "",
    "N/A",
    '"a,b"',
    '"say ""hi"""',
    '5" disk',
    '""',
    "é",
    " padded ",
    "\\",
    "#",
]
XML_ELEMENTS = [
    "<enrollment><employee_id> 1 </employee_id><remark>a &amp; b</remark></enrollment>",
    "<enrollment by='a>b'><plan_type><![CDATA[<enrollment>]]></plan_type></enrollment>\n",
    "<enrollment><employee_id>2</employee_id><employee_id kind='later'>3</employee_id><plan_type/></enrollment>",
    "<!-- <enrollment> </feed> <enrollment> -->",
    "<?note <enrollment> ?>",
    "<enrollment><enrollment_date>2020-01-01</enrollment_date><record_no>x</record_no></enrollment>",
    "<enrollment/>",
]


def write_source_files(root: Path, contents: dict[str, str | bytes]) -> dict[str, str]:
    for name, content in contents.items():
        (root / name).parent.mkdir(exist_ok=True)
        (root / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return {folder.name: str(folder) for folder in root.iterdir()}


def collect_in_file_order(ingested: IngestedFiles) -> list[tuple]:
    entries = ingested.stored().entries.selectExpr(
        "file_id",
        "record_no",
        "source_system",
        "failure",
        "content_bytes",
        "announced",
        "fields",
        "extras",
    )
    return [
        (row[0], *row[2:-1], row.extras or {})
        for row in sorted(entries.collect(), key=lambda row: row[:2])
    ]


def read_outcomes_by_file(spark, paths: dict[str, str], **options) -> dict[str, list]:
    """Return each record's employee id or failure reason, grouped by file name."""
    outcomes = {}
    for path, _, failure, size, _, fields, _ in collect_in_file_order(
        bulk.read_exports(spark, paths, **options)
    ):
        if failure or size is None:
            outcomes.setdefault(path.rpartition("/")[2], []).append(
                failure or fields.employee_id
            )
    return outcomes


@pytest.mark.parametrize("quoted_line_breaks", [True, False])
def test_bulk_read_matches_whole_file_decoding_for_valid_files(
    spark, tmp_path, quoted_line_breaks
):
    rng = random.Random(3)
    cells = CSV_CELLS + ['"two\nlines"'] * quoted_line_breaks

    def make_csv(header: str, line_end: str) -> str:
        records = (
            ",".join([*rng.choices(cells, k=2), str(number)]) for number in range(300)
        )
        return header + "".join(
            line_end * rng.choice([1, 1, 2]) + record for record in records
        )

    nested_records = [
        {
            "employee": {"identifier": number},
            "tags": [1.5, "é"],
            "a": {"b": {"c": True}},
        }
        for number in range(99)
    ]
    lines = [
        json.dumps(record, separators=(",", ":"), ensure_ascii=False)
        for record in nested_records
    ]
    flat_line = r'{"note": "\":1.0,", "employee_identifier": 12345678.0, "value": null, "rate":-1.50e0}'
    contents = {
        "gt_hris/first+é 1%.csv": make_csv(
            '\N{BYTE ORDER MARK}hire_date,"cost, center",job_title', "\n"
        ),
        "gt_hris/second.csv": make_csv('hire_date,"cost, center",job_title', "\r\n"),
        "gt_hris/reordered.csv": make_csv("\nrole,role,hire_date", "\n"),
        "gt_hris/no_dates.csv": make_csv("role,email,country", "\n"),
        "gt_hris/empty.csv": "",
        "ac_hris/lines.jsonl": "\n".join([*lines, "", flat_line, "{}", *lines]),
        "ac_hris/whole.json": json.dumps(
            {"total_records": 3, "employees": [{"note": "x" * 900}]}, indent=1
        ),
        "benefits/feed.xml": f'<?xml version="1.0"?><feed a="/">{"".join(rng.choices(XML_ELEMENTS, k=200))}</feed>',
        "payroll/sheet.xlsx": workbook_file(
            [{"employee_id": "1"}, {"employee_id": "NULL"}]
        ),
    }
    paths = write_source_files(tmp_path, contents)
    with session_settings(spark, SMALL_SPLITS_CONF):
        bulk_entries = collect_in_file_order(
            bulk.read_exports(spark, paths, quoted_line_breaks)
        )
    assert bulk_entries == collect_in_file_order(
        IngestedFiles.parse(list_files(spark, paths))
    )


def make_mixed_schema_exports(n_files: int) -> dict[str, str]:
    """Generate CSV files with five or six columns, chosen and ordered randomly for each file."""
    rng, contents = random.Random(n_files), {}
    optional_columns = [
        "employee_id",
        "email",
        "job_title",
        "role",
        "country",
        "desk",
        '"a,b"',
        '"""c"" d"',
        '""',
        "",
        'e"',
    ]
    for file_index in range(n_files):
        header = ["hire_date", *rng.choices(optional_columns, k=4 + file_index % 2)]
        rng.shuffle(header)
        records = [
            rng.choices(CSV_CELLS, k=len(header))
            for _ in range(file_index % 4 if file_index else 400)
        ]
        contents[f"gt_hris/{file_index}.csv"] = "\n".join(
            map(",".join, [header, *records])
        )
    return contents


@pytest.mark.parametrize(
    ("broadcast_bytes", "join"),
    [(bulk.BROADCAST_BYTES, "BroadcastHash"), (0, "SortMerge")],
)
def test_files_share_a_scan_regardless_of_column_order(
    spark, tmp_path, monkeypatch, broadcast_bytes, join
):
    monkeypatch.setattr(bulk, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(bulk, "HOT_ROWS", 100)
    paths = write_source_files(tmp_path, make_mixed_schema_exports(80))
    ingested = bulk.read_exports(spark, paths)
    plan = get_executed_plan(ingested.entries)
    assert (
        plan.count("FileScan csv")
        == len(re.findall(f"{join}Join .*LeftOuter", plan))
        == 2
    )
    assert ("_salt" in plan) == (join == "SortMerge")
    assert collect_in_file_order(ingested) == collect_in_file_order(
        IngestedFiles.parse(list_files(spark, paths))
    )


@pytest.mark.parametrize(
    "others", [{}, {"gt_hris/sound.csv": "employee_id,hire_date\n1,a"}]
)
def test_csv_with_only_blank_lines_or_leading_title_is_malformed(
    spark, tmp_path, others
):
    malformed_files = {
        "gt_hris/blank.csv": "\n\n",
        "gt_hris/titled.csv": "Staff,2025\nemployee_id,hire_date\n1,a",
    }
    outcomes = read_outcomes_by_file(
        spark, write_source_files(tmp_path, malformed_files | others)
    )
    assert outcomes["blank.csv"] == outcomes["titled.csv"] == ["malformed_file"]


def test_malformed_records_are_dead_lettered_without_rejecting_the_file(
    spark, tmp_path
):
    def make_enrollments(*employee_ids) -> str:
        return "".join(
            f"<enrollment><employee_id>{employee_id}</employee_id></enrollment>"
            for employee_id in employee_ids
        )

    invalid_lines = [
        '{"broken": ',
        "7",
        "[]",
        '[{"employee_id": "8"}]',
        "null",
        '{"employee_id": NaN}',
    ]
    invalid_lines += ['{"employee_id": "8"}{"employee_id": "9"}']
    contents = {
        "gt_hris/cells.csv": "employee_id,hire_date\n1,a\n2\n3,a,b\n4,a",
        "gt_hris/unclosed.csv": 'employee_id,hire_date\n1,a\n2,"open\n3,a\n',
        "gt_hris/latin.csv": b"employee_id,hire_date\n1,Ren\xe9\n2,a",
        "ac_hris/strays.jsonl": "\n".join(
            ['{"employee_id": 1}', *invalid_lines, '{"employee_id": 2}']
        ),
        "ac_hris/latin.jsonl": b'{"employee_id": "Ren\xe9"}',
        "benefits/broken.xml": f"<feed>{make_enrollments(1)}<enrollment></plan></enrollment>{make_enrollments(3)}</feed>",
        "benefits/cut_inside.xml": f"<feed>{make_enrollments(1, 2)}"[:-5],
        "benefits/cut_between.xml": f"<feed>{make_enrollments(1, 2)}",
        "benefits/entity.xml": f"<!DOCTYPE feed [<!ENTITY two '2'>]><feed>{make_enrollments(1, '&two;', 3)}</feed>",
        "benefits/deep.xml": f"<feed><archive>{make_enrollments(1)}</archive></feed>",
    }
    failure = "malformed_page"
    assert read_outcomes_by_file(spark, write_source_files(tmp_path, contents)) == {
        "cells.csv": ["1", failure, failure, "4"],
        "unclosed.csv": ["1", failure],
        "latin.csv": [failure, "2"],
        "strays.jsonl": ["1", *[failure] * len(invalid_lines), "2"],
        "latin.jsonl": [failure],
        "broken.xml": ["1", failure],
        "cut_inside.xml": ["1", failure, failure],
        "cut_between.xml": ["1", "2", failure],
        "entity.xml": ["1", failure, "3"],
        "deep.xml": ["1"],
    }


def test_xml_truncation_is_detected_at_any_byte_without_false_positives(
    spark, tmp_path
):
    record = "<enrollment><employee_id>1</employee_id><plan_type/></enrollment>"
    feed = f'<?xml version="1.0"?>\n<feed at="a>b">{record}<!-- </x> --><enrollment/>\n<batch>{record}</batch></feed>'
    prolog = "\N{BYTE ORDER MARK}<!-- by <hr@example.org> -->"
    complete_feeds = {
        "plain": feed,
        "signed": f"{prolog}<h:feed xmlns:h='h'\n>{record}</h:feed >\n<?done?>\n",
        "without_records": "<feed />",
        "split": f"<feed>{record * 99}</feed>",
    }
    truncated_feeds = {f"cut_{size}": feed[:size] for size in range(1, len(feed))} | {
        "cut_split": f"<feed>{record * 99}"
    }
    paths = write_source_files(
        tmp_path,
        {
            f"benefits/{name}": text
            for name, text in (complete_feeds | truncated_feeds).items()
        },
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        dead_letters = bulk.read_exports(spark, paths).dead_letters().collect()
    assert sorted(
        Path(row.file_path).name for row in dead_letters if "never closed" in row.detail
    ) == sorted(truncated_feeds)
    assert not complete_feeds.keys() & {
        Path(row.file_path).name for row in dead_letters
    }


def test_multiline_record_is_malformed_when_quoted_line_breaks_are_disabled(
    spark, tmp_path
):
    paths = write_source_files(
        tmp_path,
        {"gt_hris/a.csv": 'employee_id,role,hire_date\n1,"two\nlines",a\n2,b,c'},
    )
    assert read_outcomes_by_file(spark, paths, quoted_line_breaks=False) == {
        "a.csv": ["malformed_page", "malformed_page", "2"]
    }


def test_scalar_in_place_of_object_preserves_standard_fields_of_other_lines(
    spark, tmp_path
):
    lines = [
        '{"name": {"first": "Ann"}, "desk": {"floor": 2}}',
        '{"name": "Bo"}',
        '{"desk": "none"}',
    ]
    ingested = bulk.read_exports(
        spark, write_source_files(tmp_path, {"ac_hris/a.jsonl": "\n".join(lines)})
    )
    records = (
        ingested.records("ac_hris")
        .orderBy("record_no")
        .select("first_name", "extra_fields")
    )
    assert list(map(tuple, records.collect())) == [
        ("Ann", {"desk": '{"floor":2}'}),
        (None, {"desk": "none"}),
    ]
    assert [row.detail for row in ingested.dead_letters().collect()] == [lines[1]]


def test_line_delimited_files_are_read_in_parallel_without_shuffle_or_python(
    spark, tmp_path
):
    paths = write_source_files(
        tmp_path,
        {
            "ac_hris/a.jsonl": '{"employee_id": 1}\n' * 999,
            "gt_hris/a": "hire_date\n" * 999,
        },
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        *_, json_df = bulk.read_json_lines_entries(spark, paths["ac_hris"])
        *_, csv_df = bulk.read_csv_entries(
            spark, paths["gt_hris"], quoted_line_breaks=False
        )
        for df in (json_df, csv_df):
            assert not re.search("Exchange|Python|Arrow", get_executed_plan(df))
            assert df.selectExpr("spark_partition_id()").distinct().count() > 10


def build_large_workbook(n_rows: int, trailing_xml: str = "") -> bytes:
    """Build a workbook in which each row has a unique id in the shared strings table."""
    header = '<row><c t="s"><v>0</v></c><c t="inlineStr"><is><t>base_salary</t></is></c></row>'
    rows = (
        f'<row><c t="s"><v>{number}</v></c><c><v>{number * 7}</v></c></row>'
        for number in range(1, n_rows + 1)
    )
    shared_strings = (
        f"<si><t>{number or 'employee_id'}</t></si>" for number in range(n_rows + 1)
    )
    return build_workbook(
        header + "".join(rows) + trailing_xml, "".join(shared_strings)
    )


def as_delivered(content: bytes) -> list[pa.RecordBatch]:
    return [
        pa.record_batch(
            {
                "file_id": [1],
                "source_system": ["payroll"],
                "file_path": ["a"],
                "content": [content],
            }
        )
    ]


def test_parse_error_at_end_of_large_sheet_rejects_entire_file():
    valid_batches, malformed_batches = (
        list(decode_batches(as_delivered(build_large_workbook(29_999, suffix))))
        for suffix in ("", "<row>")
    )
    assert pa.Table.from_batches(valid_batches)["record_no"].to_pylist() == list(
        range(30_000)
    )
    assert pa.Table.from_batches(malformed_batches)["failure"].to_pylist() == [
        "malformed_file"
    ]


@pytest.mark.skipif(
    sys.platform != "linux", reason="reads a process's peak memory from /proc"
)
def test_decoding_million_row_sheet_uses_under_100_mb(tmp_path):
    (tmp_path / "sheet").write_bytes(build_large_workbook(1_000_000))
    script = f"""
import re
from pathlib import Path
from tests.test_bulk import as_delivered, decode_batches

def peak(): return int(re.search(r"VmHWM:\\s*(\\d+)", Path("/proc/self/status").read_text())[1]) // 1024
files = as_delivered(Path({str(tmp_path / "sheet")!r}).read_bytes())
before = peak()
print(sum(map(len, decode_batches(files))), peak() - before)
"""
    output = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], text=True
    )
    n_entries, peak_increase_mb = map(int, output.split())
    assert n_entries == 1_000_001 and peak_increase_mb < 100, output
