"""Serialize rows to the four source file formats."""

import csv
import io
import json
import string
import zipfile
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def csv_file(rows: list[dict]) -> bytes:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(rows[0]))
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode()


def json_file(rows: list[dict]) -> bytes:
    return json.dumps(
        {"total_records": len(rows), "employees": rows}, indent=1
    ).encode()


def json_lines_file(rows: list[dict]) -> bytes:
    return "\n".join(map(json.dumps, rows)).encode()


def xml_file(rows: list[dict]) -> bytes:
    rows_without_nulls = (
        {tag: text for tag, text in row.items() if text is not None} for row in rows
    )
    records = (
        "".join(f"<{tag}>{escape(text)}</{tag}>" for tag, text in row.items())
        for row in rows_without_nulls
    )
    return f"<feed>{''.join(f'<enrollment>{record}</enrollment>' for record in records)}</feed>".encode()


def workbook_file(rows: list[dict]) -> bytes:
    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_no: int, values) -> str:
        cells = "".join(
            render_cell(f"{column}{row_no}", value)
            for column, value in zip(string.ascii_uppercase, values)
        )
        return f'<row r="{row_no}">{cells}</row>'

    return build_workbook(
        "".join(
            render_row(n, values)
            for n, values in enumerate([rows[0], *map(dict.values, rows)], 1)
        )
    )


def build_workbook(sheet_rows: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet contains the given row XML but is stored as sheet2.xml."""
    rels = {
        "a": ("worksheet", "worksheets/sheet1.xml"),
        "b": ("worksheet", "/xl/worksheets/sheet2.xml"),
    }
    rels["c"] = ("sharedStrings", "sharedStrings.xml")
    rel_elements = (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
        for rel_id, (kind, target) in rels.items()
    )
    sheets_xml = (
        '<sheets><sheet name="Pay" r:id="b"/><sheet name="Notes" r:id="a"/></sheets>'
    )
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{''.join(rel_elements)}</Relationships>",
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData><row/><row/></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_rows}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()
