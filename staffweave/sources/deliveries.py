"""Ingest CSV, JSON, xlsx and XML source files, and dead-letter any files or records that cannot be read."""

from __future__ import annotations

import itertools
import logging
import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    lit,
    make_valid_utf8,
    map_filter,
    map_keys,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from staffweave.functions.codes import is_filled_cell
from staffweave.functions.columns import reusable
from staffweave.functions.dates import from_excel_serial, parse_timestamp
from staffweave.functions.money import parse_amount, parse_number
from staffweave.model import (
    AC_HRIS,
    BENEFITS,
    EXTRA_FIELDS,
    GT_HRIS,
    PAYROLL,
    SOURCE_COLUMNS,
    SOURCES,
)
from staffweave.operators.rows import repartition_if_small
from staffweave.operators.skew import lookup
from staffweave.rules import DEFAULT_RULES, Rules
from staffweave.session import register_pickle_by_value
from staffweave.sources.align import get_source_column_names
from staffweave.sources.decoders import (
    decode_csv,
    decode_json,
    decode_json_lines,
    decode_xml,
    iter_workbook_rows,
)
from staffweave.storage import materialize

register_pickle_by_value(__name__)
logger = logging.getLogger(__name__)

# Values of dead_letter_reason.
MISSING_FILE = "missing_file"
MALFORMED_FILE = "malformed_file"
MALFORMED_PAGE = "malformed_page"
MISSING_EMPLOYEE_ID = "missing_employee_id"

# Matches the acquired company's JSON Lines files (one employee per line): `x.jsonl`, or a part file in such a folder.
JSON_LINES_PATTERN = r"\.jsonl(/[^/]+)?$"

_DECODERS = {GT_HRIS: decode_csv, AC_HRIS: decode_json, BENEFITS: decode_xml}
_SOURCES_WITH_NULL_TOKENS = (GT_HRIS, PAYROLL)
_FILE_COLUMNS = ["file_id", "source_system", "file_path"]
_RECORD_KEY = ("file_id", "record_no", "source_system")
# A standard column is accepted under either its standard name or its source-specific name.
_DECLARED_COLUMNS = {
    source: {
        *get_source_column_names(source),
        *get_source_column_names(source).values(),
    }
    for source in SOURCES
}
_ENTRY_SCHEMA = pa.schema(
    {
        "record_no": pa.int64(),
        "fields": pa.struct(
            dict.fromkeys(sorted(set().union(*_DECLARED_COLUMNS.values())), pa.string())
        ),
        "extras": pa.map_(pa.string(), pa.string()),
        "numbers": pa.struct(
            dict.fromkeys(
                ("base_salary", "bonus_target_pct", "effective_date"), pa.float64()
            )
        ),
        "failure": pa.string(),
        "detail": pa.string(),
        "content_bytes": pa.int64(),
        "announced": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return non-empty files that duplicate an earlier file from the same source, with its id as `first_file_id`.

    File contents are read once, and only their hashes are shuffled.
    """
    digests = materialize(
        files.where("length(content) > 0").select(
            *_FILE_COLUMNS, sha2("content", 256).alias("sha256")
        )
    )
    dedup_key = ["source_system", "sha256"]
    first_seen = digests.groupBy(*dedup_key).agg(
        F.min("file_id").alias("first_file_id"), count("*").alias("copies")
    )
    duplicates = lookup(digests, first_seen.where("copies > 1"), dedup_key, "inner")
    return duplicates.where("file_id != first_file_id").drop("sha256")


class IngestedFiles:
    """Parsed entries for a set of files: one file-level entry (`record_no` 0) per file, plus one entry per record."""

    def __init__(self, entries: DataFrame):
        self.entries = entries

    @classmethod
    def parse(cls, files: DataFrame, sources: Sequence[str] = SOURCES) -> IngestedFiles:
        """Decode the files for `sources` from a DataFrame of file_id, source_system, file_path and content."""
        files = files.where(col("source_system").isin(*sources)).select(
            *_FILE_COLUMNS, "content"
        )
        files = files if files.isStreaming else repartition_if_small(files, "file_id")
        schema = files.select(*_FILE_COLUMNS).schema
        for entry_field in from_arrow_schema(_ENTRY_SCHEMA):
            schema = schema.add(entry_field)
        entries = files.mapInArrow(decode_batches, schema)

        is_payroll_record = (col("source_system") == PAYROLL) & (col("record_no") > 0)
        failure = coalesce(
            "failure",
            when(
                is_payroll_record & _get_cell_value(PAYROLL, "employee_id").isNull(),
                MISSING_EMPLOYEE_ID,
            ),
        )
        return cls(
            entries.withColumns({"extras": _non_null_extras(), "failure": failure})
        )

    def stored(self) -> IngestedFiles:
        """Materialize the entries so that callers reading several outputs decode the files only once."""
        return IngestedFiles(materialize(self.entries, partition_by=["source_system"]))

    def cells(self, source: str, **extra_columns: Column) -> DataFrame:
        """Return a source's valid records: file_id, record_no, source_system and its standard columns as strings."""
        columns = {
            name: _get_cell_value(source, name) for name in SOURCE_COLUMNS[source]
        } | extra_columns
        source_records = self._good.where(col("source_system") == source)
        return source_records.select(
            *_RECORD_KEY, *(value.alias(name) for name, value in columns.items())
        )

    def records(self, source: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Return `cells` with the format's numeric and date columns typed, and non-standard fields in `extra_fields`."""
        extras = map_filter("extras", lambda name, _: ~name.isin(*_RECORD_KEY))
        return self.cells(
            source, **_build_typed_columns(source, rules), **{EXTRA_FIELDS: extras}
        )

    def readings(self, source: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Return `cells` with each typed column from `records` added as `typed_<name>`."""
        return self.cells(
            source,
            **{
                f"typed_{name}": value
                for name, value in _build_typed_columns(source, rules).items()
            },
        )

    def dead_letters(self) -> DataFrame:
        """Return one row per rejected file or record, with the error message or the record in `detail`."""
        return self.entries.where("failure IS NOT NULL").selectExpr(
            "file_id",
            "record_no",
            "source_system",
            "file_path",
            "failure AS dead_letter_reason",
            "coalesce(detail, to_json(struct(fields, extras))) AS detail",
        )

    def files(self) -> DataFrame:
        """Return one row per file with its size, its record counts and, if it could not be read, its `failure`."""
        return self.entries.groupBy(*_FILE_COLUMNS).agg(
            expr("max(if(record_no = 0, failure, NULL)) AS failure"),
            expr("coalesce(max(content_bytes), 0) AS content_bytes"),
            expr("max(announced) AS announced"),
            expr("count_if(record_no > 0 AND failure IS NULL) AS records"),
        )

    def record_counts(self) -> DataFrame:
        """Reconcile expected and received record counts for each readable file that declares a count."""
        return (
            self.files()
            .where("announced IS NOT NULL")
            .selectExpr(
                "file_id",
                "file_path",
                "announced AS expected",
                "records AS received",
                "try_subtract(records, announced) AS difference",
                "if(records = announced, 'ok', 'mismatch') AS status",
            )
        )

    def preflight(self) -> DataFrame:
        """Summarize each source, including those with no files. A source is `ready` if at least one file is readable."""
        sources = self.entries.sparkSession.tvf.explode(lit(list(SOURCES))).toDF(
            "source_system"
        )
        return (
            self.entries.unionByName(sources, allowMissingColumns=True)
            .groupBy("source_system")
            .agg(
                expr("count_if(record_no = 0) AS files"),
                expr(f"count_if(failure = '{MISSING_FILE}') AS missing_files"),
                expr(f"count_if(failure = '{MALFORMED_FILE}') AS malformed_files"),
                expr("count_if(record_no > 0 AND failure IS NULL) AS records"),
                expr("coalesce(sum(content_bytes), 0) AS content_bytes"),
            )
            .withColumn("ready", expr("files > missing_files + malformed_files"))
        )

    def field_usage(self) -> DataFrame:
        """Count the valid records and the files that populate each field, and flag the standard fields."""
        populated_fields = array()
        is_standard = col("field").isin(*_RECORD_KEY)
        for source, names in SOURCE_COLUMNS.items():
            is_source = col("source_system") == source
            source_fields = array(
                *(
                    when(_get_cell_value(source, name).isNotNull(), name)
                    for name in names
                )
            )
            populated_fields = when(is_source, array_compact(source_fields)).otherwise(
                populated_fields
            )
            is_standard |= is_source & col("field").isin(*names)
        # Records in a file usually populate the same fields, so pre-aggregate by field set before exploding.
        field_set = concat(populated_fields, coalesce(map_keys("extras"), array()))
        field_set_counts = self._good.groupBy(
            "source_system", "file_id", field_set.alias("shape")
        ).count()
        per_field = field_set_counts.withColumn("field", explode("shape")).groupBy(
            "source_system", "field"
        )
        usage = per_field.agg(
            F.sum("count").alias("records"), count_distinct("file_id").alias("files")
        )
        return usage.withColumn("standard", is_standard)

    @property
    def _good(self) -> DataFrame:
        return self.entries.where("record_no > 0 AND failure IS NULL")


def build_file_entries(
    listing: DataFrame, source: str, fault: str | None = None
) -> DataFrame:
    """Build file-level entries from a listing's `path` and `length`. If `fault` is set, mark every file as malformed."""
    failure_columns = (
        {"failure": lit(MALFORMED_FILE), "detail": lit(fault)} if fault else {}
    )
    return _to_entry_schema(
        listing,
        source,
        col("path"),
        record_no=lit(0),
        content_bytes=col("length"),
        **failure_columns,
    )


def build_record_entries(
    rows: DataFrame, source: str, fields: Mapping[str, Column], fault: Column
) -> DataFrame:
    """Build entries for records parsed by Spark, which must have `file_path` and `record_no` columns.

    A record is dead-lettered if `fault` is not null or it contains U+FFFD, the replacement for undecodable bytes.
    """
    record_text = concat_ws(",", *fields.values())
    fault = make_valid_utf8(
        coalesce(
            fault, when(record_text.contains("\N{REPLACEMENT CHARACTER}"), record_text)
        )
    )
    standard_fields = {
        name: value
        for name, value in fields.items()
        if name in _DECLARED_COLUMNS[source]
    }
    fields_struct = struct(
        *(
            standard_fields.get(name, lit(None)).alias(name)
            for name in _ENTRY_SCHEMA.field("fields").type.names
        )
    )
    extra_map_args = [
        arg
        for name, value in fields.items()
        if name not in standard_fields
        for arg in (lit(name), value)
    ]
    entries = _to_entry_schema(
        rows,
        source,
        col("file_path"),
        record_no=col("record_no"),
        fields=when(fault.isNull(), fields_struct),
        extras=when(
            fault.isNull(), create_map(*extra_map_args) if extra_map_args else None
        ),
        failure=when(fault.isNotNull(), MALFORMED_PAGE),
        detail=fault,
    )
    return (
        entries.withColumn("extras", _non_null_extras()) if extra_map_args else entries
    )


def warn_on_count_mismatch(record_counts: DataFrame) -> None:
    """Log a warning if files hold more or fewer records than they announce. Their records are kept."""
    if mismatch_count := record_counts.where("difference != 0").count():
        logger.warning(
            "%d files hold another number of records than they announce", mismatch_count
        )


def _to_entry_schema(
    rows: DataFrame, source: str, path: Column, **columns: Column
) -> DataFrame:
    typed_columns = (
        columns.get(field.name, lit(None)).cast(field.dataType)
        for field in from_arrow_schema(_ENTRY_SCHEMA)
    )
    return rows.select(path, lit(source), path, *typed_columns).toDF(
        *_FILE_COLUMNS, *_ENTRY_SCHEMA.names
    )


@reusable
def _non_null_extras() -> Column:
    has_null_tokens = col("source_system").isin(*_SOURCES_WITH_NULL_TOKENS)
    return map_filter(
        "extras",
        lambda _, value: value.isNotNull() & (~has_null_tokens | is_filled_cell(value)),
    )


@reusable
def _get_cell_value(source: str, column: str) -> Column:
    """Return the string value of a standard column. Null tokens in CSV and xlsx sources are converted to null."""
    candidates = (
        col("fields")[name]
        for name in dict.fromkeys((get_source_column_names(source)[column], column))
    )
    return coalesce(
        *(
            (
                when(is_filled_cell(value), value)
                if source in _SOURCES_WITH_NULL_TOKENS
                else value
            )
            for value in candidates
        )
    )


def _build_typed_columns(source: str, rules: Rules) -> dict[str, Column]:
    if source == PAYROLL:
        return {
            "base_salary": coalesce(
                "numbers.base_salary",
                parse_amount(_get_cell_value(source, "base_salary")),
            ),
            "bonus_target_pct": col("numbers.bonus_target_pct"),
            "effective_date": coalesce(
                from_excel_serial("numbers.effective_date"),
                parse_timestamp("fields.effective_date", rules.further_date_formats),
            ),
        }
    if source == BENEFITS:
        return {
            name: parse_number(f"fields.{name}")
            for name in ("premium_employee", "premium_employer")
        }
    return {}


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode batches of files into batches of entries. Small files share a batch, and large files span several."""
    for files in batches:
        file_indexes, entries = [], []
        for index in range(files.num_rows):
            compressed_batches, remainder = _read(
                *(
                    files[name][index].as_py()
                    for name in ("source_system", "file_path", "content")
                )
            )
            for batch in map(_deserialize_batch, compressed_batches):
                yield _with_file_columns(files, [index] * len(batch), batch)
            entries += remainder
            file_indexes += [index] * len(remainder)
            if entries and (
                len(entries) >= _ENTRIES_PER_BATCH or index == files.num_rows - 1
            ):
                yield _with_file_columns(files, file_indexes, _to_record_batch(entries))
                file_indexes, entries = [], []


def _read(
    source: str, path: str, content: bytes | None
) -> tuple[list[pa.Buffer], list[dict]]:
    """Decode a file into full, compressed batches of entries and a list of the remaining entries.

    Any parse error rejects the whole file, so all entries are buffered until it has been fully read. Compression
    keeps a workbook's buffered records at about the size of the workbook itself.
    """
    if content is None:
        return [], [
            {
                "record_no": 0,
                "failure": MISSING_FILE,
                "detail": "the file was announced but never came",
            }
        ]
    file_entry = {"record_no": 0, "content_bytes": len(content)}
    compressed_batches = []
    try:
        entries = _decode_file_entries(source, path, content, file_entry)
        while (
            len(batch := list(itertools.islice(entries, _ENTRIES_PER_BATCH)))
            == _ENTRIES_PER_BATCH
        ):
            compressed_batches.append(_serialize_batch(_to_record_batch(batch)))
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files can raise many exception types, and none of them should stop the other files from being read.
        return [], [
            {
                **file_entry,
                "failure": MALFORMED_FILE,
                "detail": f"{type(error).__name__}: {error}",
            }
        ]
    return compressed_batches, batch


def _decode_file_entries(
    source: str, path: str, content: bytes, file_entry: dict
) -> Iterator[dict]:
    if source == PAYROLL:
        yield file_entry
        for record_no, fields, numbers in iter_workbook_rows(content):
            yield {
                "record_no": record_no,
                "fields": fields,
                "extras": _get_extra_fields(fields, source),
                "numbers": numbers,
            }
        return
    decoded = (
        decode_json_lines
        if source == AC_HRIS and re.search(JSON_LINES_PATTERN, path)
        else _DECODERS[source]
    )(content)
    yield {**file_entry, "announced": decoded.announced}
    for record_no, fields in decoded.records.items():
        yield {
            "record_no": record_no,
            "fields": fields,
            "extras": _get_extra_fields(fields, source),
        }
    for record_no, text in decoded.strays.items():
        yield {"record_no": record_no, "failure": MALFORMED_PAGE, "detail": text}


def _to_record_batch(entries: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(entries, pa.struct(_ENTRY_SCHEMA)))


def _with_file_columns(
    files: pa.RecordBatch, file_indexes: list[int], entries: pa.RecordBatch
) -> pa.RecordBatch:
    columns = files.select(_FILE_COLUMNS).take(file_indexes).columns + entries.columns
    return pa.record_batch(columns, names=_FILE_COLUMNS + _ENTRY_SCHEMA.names)


def _serialize_batch(batch: pa.RecordBatch) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue()


def _deserialize_batch(buffer: pa.Buffer) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        buffer, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _get_extra_fields(fields: dict[str, str], source: str) -> dict[str, str] | None:
    declared = _DECLARED_COLUMNS[source]
    return (
        None
        if fields.keys() <= declared
        else {name: value for name, value in fields.items() if name not in declared}
    )
