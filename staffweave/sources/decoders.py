"""Parse the bytes of a source file into records of named string fields. This code runs on the executors.

Spark's built-in readers do not support xlsx, and they cannot reject a whole file because of one malformed line, use
a different header per file or number the records in a file. This module does only that; null tokens, column renames
and type casts are handled afterwards with column expressions.
"""

import array
import csv
import io
import json
import posixpath
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Any
from xml.etree import ElementTree

from staffweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

_EOF_MARKER = "end of file"
_LARGE_PART_BYTES = 8 << 20


@dataclass
class DecodedFile:
    """The contents of a successfully decoded file. Records are keyed by their 1-based position."""

    records: dict[int, dict[str, str]]
    strays: dict[int, str] = field(default_factory=dict)
    announced: int | None = None


def decode_csv(content: bytes) -> DecodedFile:
    """Decode a UTF-8 CSV personnel export with a header row."""
    csv.field_size_limit(
        max(csv.field_size_limit(), len(content) + 2 * len(_EOF_MARKER))
    )
    # Append a sentinel to detect unclosed quotes: it parses as its own last row only if every quote is closed.
    stream = io.StringIO(f"{content.decode('utf-8-sig')}\n{_EOF_MARKER}", newline="")
    *rows, last_row = (cells for cells in csv.reader(stream) if cells)
    if last_row != [_EOF_MARKER]:
        raise ValueError("a quoted cell is never closed")
    if not rows or "hire_date" not in rows[0]:
        raise ValueError("there is no header with a hire_date column")
    header, *data_rows = rows
    if any(len(cells) > len(header) for cells in data_rows):
        raise ValueError("a record has more cells than the header")
    column_indexes = _get_column_indexes(enumerate(header))
    records = (
        {
            name: cells[index]
            for name, index in column_indexes.items()
            if index < len(cells)
        }
        for cells in data_rows
    )
    return DecodedFile(dict(enumerate(records, 1)))


def _get_column_indexes(header: Iterable[tuple[int, str]]) -> dict[str, int]:
    """Map each column name to its index, keeping the first occurrence of a duplicate name."""
    indexes: dict[str, int] = {}
    for index, name in header:
        indexes.setdefault(name, index)
    return indexes


class _RawJsonNumber(str):
    """A JSON number stored as its original text."""


def decode_json(content: bytes) -> DecodedFile:
    """Decode a JSON object with an `employees` list, flattening nested keys with underscores."""
    payload = _parse_json(content.decode())
    if not isinstance(payload, dict) or not isinstance(
        payload.get("employees"), list | None
    ):
        raise ValueError("the file is not an object with a list of employees")
    elements = payload.get("employees") or []
    total = _parse_bigint(payload.get("total_records"))
    return _decode_employees(elements, len(elements) if total is None else total)


def decode_json_lines(content: bytes) -> DecodedFile:
    """Decode one employee per non-blank line. Invalid JSON becomes a malformed record, like any other non-object."""

    def parse_line(line: str) -> Any:
        try:
            return _parse_json(line)
        except ValueError:
            return line

    return _decode_employees(
        [
            parse_line(line)
            for line in content.decode("utf-8-sig").split("\n")
            if line.strip()
        ],
        None,
    )


def _decode_employees(elements: list, expected_count: int | None) -> DecodedFile:
    numbered = list(enumerate(elements, 1))
    return DecodedFile(
        records={
            record_no: dict(_flatten_fields(element))
            for record_no, element in numbered
            if isinstance(element, dict)
        },
        strays={
            record_no: _sanitize_surrogates(_to_compact_json(element))
            for record_no, element in numbered
            if not isinstance(element, dict)
        },
        announced=expected_count,
    )


def _parse_json(text: str) -> Any:
    return json.loads(
        text,
        parse_int=_RawJsonNumber,
        parse_float=_RawJsonNumber,
        parse_constant=_reject_json_constant,
    )


def _parse_bigint(value: Any) -> int | None:
    """Return the exact value of a JSON number if it is an integer in the bigint range, otherwise None."""
    if not isinstance(value, _RawJsonNumber):
        return None
    number = Decimal(value)
    return (
        int(number)
        if -(2**63) <= number < 2**63 and number == number.to_integral_value()
        else None
    )


def _to_compact_json(value: Any) -> str:
    """Serialize a value as compact JSON, preserving the original formatting of numbers."""
    if isinstance(value, list):
        return f"[{','.join(map(_to_compact_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(key)}:{_to_compact_json(item)}"
                for key, item in value.items()
            )
            + "}"
        )
    return (
        value
        if isinstance(value, _RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _reject_json_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def _flatten_fields(node: dict, prefix: str = "") -> Iterator[tuple[str, str]]:
    for key, value in node.items():
        if isinstance(value, dict):
            yield from _flatten_fields(value, f"{prefix}{key}_")
        elif value is not None:
            yield _sanitize_surrogates(prefix + key), _sanitize_surrogates(
                value if isinstance(value, str) else _to_compact_json(value)
            )


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def decode_xml(content: bytes) -> DecodedFile:
    """Decode the `enrollment` elements directly under the root, keeping the last value of a duplicate child tag."""
    enrollments = (
        element
        for element in ElementTree.fromstring(content)
        if element.tag == "enrollment"
    )
    return DecodedFile(
        {
            record_no: {child.tag: child.text or None for child in element}
            for record_no, element in enumerate(enrollments, 1)
        }
    )


def iter_workbook_rows(
    content: bytes,
) -> Iterator[tuple[int, dict[str, str], dict[str, float]]]:
    """Yield the record number, string values and numeric values of each record in an xlsx workbook's first sheet.

    The first row is the header. A parse error may be raised after some rows have already been yielded.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _find_workbook_parts(archive)
        shared_strings = _SharedStrings(
            map(_extract_rich_text, _iter_elements(archive, strings_part, "si"))
            if strings_part
            else ()
        )
        column_indexes, row_number = None, 0
        for row in _iter_elements(archive, sheet_part, "row"):
            row_number = int(row.get("r", row_number + 1))
            cells = dict(_iter_cells(row, shared_strings))
            if column_indexes is None:
                column_indexes = _get_column_indexes(
                    (index, _format_cell_value(name)) for index, name in cells.items()
                )
                continue
            values = {
                name: cells[index]
                for name, index in column_indexes.items()
                if index in cells
            }
            numbers = {
                name: value for name, value in values.items() if type(value) is float
            }
            yield row_number - 1, {
                name: _format_cell_value(value) for name, value in values.items()
            }, numbers


class _SharedStrings:
    """A workbook's shared strings table, stored in a single buffer that uses a quarter of the memory of a list."""

    def __init__(self, strings: Iterable[str]):
        self._bytes = bytearray()
        self._ends = array.array("Q", [0])
        for text in strings:
            self._bytes += text.encode()
            self._ends.append(len(self._bytes))

    def __getitem__(self, index: int) -> str:
        return self._bytes[self._ends[index] : self._ends[index + 1]].decode()


def _find_workbook_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet and the shared strings table, if there is one."""
    first_sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    if first_sheet is None:
        raise ValueError("the workbook has no sheet")
    (rel_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    parts = {}
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        target = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = target
    return parts[rel_id], parts.get("sharedStrings")


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield elements with the local name `tag`. Large parts are streamed, which is slower but avoids loading the tree."""
    with archive.open(part) as stream:
        if archive.getinfo(part).file_size < _LARGE_PART_BYTES:
            root = ElementTree.parse(stream).getroot()
            yield from root.iter(_get_namespace(root) + tag)
            return
        ancestors = []
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                ancestors.append(element)
                continue
            ancestors.pop()
            if element.tag.rpartition("}")[2] == tag:
                yield element
                ancestors[-1].clear()


def _get_namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _iter_cells(
    row: ElementTree.Element, shared_strings: _SharedStrings
) -> Iterator[tuple[int, str | float]]:
    cell_tag, value_tag, inline_tag = (
        _get_namespace(row) + name for name in ("c", "v", "is")
    )
    column = 0
    for cell in row.findall(cell_tag):
        column = _parse_column_number(cell.get("r", "")) or column + 1
        cell_type = cell.get("t", "n")
        value = cell.findtext(value_tag)
        if cell_type == "inlineStr":
            yield column, "".join(map(_extract_rich_text, cell.findall(inline_tag)))
        elif value:
            yield column, (
                float(value)
                if cell_type == "n"
                else shared_strings[int(value)] if cell_type == "s" else value
            )


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Concatenate the text of a string item and its rich text runs, ignoring phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += _extract_rich_text(child)
    return text


def _format_cell_value(value: str | float) -> str:
    if isinstance(value, str):
        return value
    return str(int(value)) if value.is_integer() else repr(value)
