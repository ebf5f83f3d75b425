"""Use Spark's native CSV, JSON and XML parsers to read exports that do not fit in a task's memory.

The first pass discovers the fields. The second reads them as strings, using an explicit schema with a corrupt record
column, and converts them to `IngestedFiles` entries without a shuffle or Python UDFs. JSON Lines is splittable, as is
CSV without quoted line breaks. Any other file streams through a single task, so it should be split upstream. Workbooks,
single JSON objects and empty files fall back to the whole-file decoders.

CSV files with the same column count share a scan, regardless of column order. If their headers differ, each record is
joined to its file's header, with a broadcast join up to `BROADCAST_BYTES` and a shuffle join above that.

Well-formed files produce the same records as with whole-file decoding. The differences are:

- A parse error rejects only the record, as a `malformed_page` dead letter, rather than the whole file. So does the
  Unicode replacement character, since the parsers substitute it for incorrectly encoded bytes.
- A CSV record with too few fields is malformed. Line endings must be consistent within a file, and the file's line
  ending is normalized to a line feed inside quoted fields.
- After malformed XML markup, the rest of the file is skipped, as its dead letter notes. DOCTYPE entities are parse
  errors, and `enrollment` elements are matched at any depth.
- A truncated XML file yields its complete records, followed by a dead letter. The parser treats truncation between two
  records as a normal end of file, so a third pass checks that each file's last tag closes its first. A tag in a comment
  outside the root element also fails that check, but no records are lost.
- A scalar in place of a standard JSON object is a parse error. An extra field that is an object in some lines and a
  scalar in others is kept as a JSON string, and floats inside arrays are normalized to their shortest form.
- `record_no` increases monotonically within a file, but is not consecutive.
"""

import functools
import re
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    from_json,
    get,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from staffweave.functions.columns import named
from staffweave.model import AC_HRIS, BENEFITS, GT_HRIS
from staffweave.operators.sequences import ROW_BITS
from staffweave.operators.skew import HOT_ROWS, largest_keys, salted_lookup
from staffweave.sources.align import iter_leaf_fields
from staffweave.sources.deliveries import (
    JSON_LINES_PATTERN,
    IngestedFiles,
    build_file_entries,
    build_record_entries,
)
from staffweave.sources.folders import list_files, uri_to_path
from staffweave.sources.tables import SCHEMAS
from staffweave.storage import materialize

BROADCAST_BYTES = 32 << 20

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_COMMON_OPTIONS = {
    "recursiveFileLookup": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Disable column pruning so that the parser validates each record's field count.
_CSV_OPTIONS = {
    **_COMMON_OPTIONS,
    "header": "true",
    "escape": '"',
    "columnPruning": "false",
}
_JSON_OPTIONS = {
    **_COMMON_OPTIONS,
    "primitivesAsString": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_XML_OPTIONS = {
    **_COMMON_OPTIONS,
    "rowTag": "enrollment",
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
}
# Captures the text before the next JSON float, and the float. Unless quoted, the ID 12345678.0 would be read as 1.2E7.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*-?\d+[.eE]))*+:\s*)([-+.eE\d]++)'
)
# Matches a tag after its `<`. Captures the name (with a leading slash for an end tag) and any self-closing slash.
_XML_TAG_PATTERN = r"^(/?[\p{L}_][\p{L}\p{N}_.:-]*+)(?:\s[^>]*?)?(/?)>"
# Matches the next CSV column name, including any quotes, and its trailing comma.
_NEXT_NAME_PATTERN = r'\G((?:"(?:[^"]++|"")*+")?[^,]*+),'
# Maximum storage overhead per string in an array.
_NAME_OVERHEAD_BYTES = 16
_MAX_RECORD_NO = 2**63 - 1


def read_exports(
    spark: SparkSession, paths: Mapping[str, str], quoted_line_breaks: bool = True
) -> IngestedFiles:
    """Read the files at or under each source's path. Materialize the result before reusing it.

    If `quoted_line_breaks` is False, a multiline CSV record is split into fragments that become dead letters.
    """
    entry_dfs = []
    for source, path in paths.items():
        is_parsed = lit(source in (GT_HRIS, BENEFITS))
        if source == GT_HRIS:
            entry_dfs += read_csv_entries(spark, path, quoted_line_breaks)
        elif source == BENEFITS:
            entry_dfs += read_xml_entries(spark, path)
        elif source == AC_HRIS:
            entry_dfs += read_json_lines_entries(spark, path)
            is_parsed = col("_metadata.file_name").endswith(
                _get_json_lines_suffix(path)
            )
        entry_dfs.append(
            IngestedFiles.parse(
                list_files(spark, {source: path}, skip=is_parsed)
            ).entries
        )
    return IngestedFiles(functools.reduce(DataFrame.unionByName, entry_dfs))


def read_csv_entries(
    spark: SparkSession, path: str, quoted_line_breaks: bool = True
) -> Iterator[DataFrame]:
    """Yield entries for the HRIS CSV exports under `path`, using one schema per distinct column count."""
    headers = materialize(_read_csv_headers(spark, path))
    files = _list_non_empty_files(spark, path)
    valid_files = headers.filter("width > 0").selectExpr("file_path AS path")
    yield build_file_entries(
        files.join(valid_files, "path", "left_anti"),
        GT_HRIS,
        "there is no header with a hire_date column",
    )
    yield build_file_entries(files.join(valid_files, "path", "left_semi"), GT_HRIS)
    for width, file_filter in _build_column_count_filters(headers):
        columns = [f"cell_{index}" for index in range(width)]
        rows = spark.read.load(
            path,
            "csv",
            _build_string_schema(columns),
            multiLine=quoted_line_breaks,
            **_CSV_OPTIONS,
        ).filter(file_filter)
        rows, names = _join_headers(
            _with_record_position(rows), headers.filter(col("width") == width)
        )
        # An unclosed quote in the last field consumes the following records while leaving the field count valid.
        unclosed_field = when(
            col(columns[-1]).rlike(rf"\n([^,\n]*+,){{{width - 1}}}"), col(columns[-1])
        )
        rows = rows.withColumn(
            "cells", array(*(coalesce(column, lit("")) for column in columns))
        )
        fields = {
            name: get("cells", array_position("header", name).cast("int") - 1)
            for name in names
        }
        yield build_record_entries(
            rows,
            GT_HRIS,
            fields,
            fault=coalesce(_CORRUPT_RECORD_COLUMN, unclosed_field),
        )


def read_json_lines_entries(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield entries for the `.jsonl` files under `path`, or for all files if `path` itself has that extension."""
    glob_options = {"pathGlobFilter": f"*{_get_json_lines_suffix(path)}"}
    files = _list_non_empty_files(spark, path, **glob_options)
    yield build_file_entries(files, AC_HRIS)
    if files.isEmpty():
        return
    schema = _build_json_schema(
        spark.read.load(path, "json", **_JSON_OPTIONS, **glob_options).schema
    )
    # Read as text: the JSON reader would explode a top-level array and keep only the first of two objects on a line.
    lines = _with_record_position(
        spark.read.load(path, "text", **_COMMON_OPTIONS, **glob_options).filter(
            col("value").rlike(r"\S")
        )
    )
    json_text = regexp_replace("value", _NEXT_FLOAT_PATTERN, '$1"$2"')
    record = from_json(
        json_text, StructType([*schema, *_build_string_schema([])]), _JSON_OPTIONS
    )
    rows = lines.withColumn("record", explode(array(record)))
    paths_by_name: dict[str, list[str]] = {}
    for name, field_path in iter_leaf_fields(schema):
        paths_by_name.setdefault(name, []).append(f"record.{field_path}")
    is_single_object = col("value").rlike(r"^\s*\{") & expr(
        "json_array_length('[' || value || ']') <=> 1"
    )
    is_valid = is_single_object & col("record")[_CORRUPT_RECORD_COLUMN].isNull()
    fields = {
        name: coalesce(*field_paths) for name, field_paths in paths_by_name.items()
    }
    yield build_record_entries(
        rows, AC_HRIS, fields, fault=when(~is_valid, col("value"))
    )


def read_xml_entries(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield entries for the XML enrollment feeds under `path`."""
    files = _list_non_empty_files(spark, path)
    yield build_file_entries(files, BENEFITS)
    if files.isEmpty():
        return
    tags = [
        field.name
        for field in spark.read.load(
            path, "xml", inferSchema=False, **_XML_OPTIONS
        ).schema
        if _is_data_field(field)
    ]
    rows = _with_record_position(
        spark.read.load(path, "xml", _build_string_schema(tags), **_XML_OPTIONS),
        cells=struct(*map(named, (*tags, _CORRUPT_RECORD_COLUMN))),
    )
    fields = {tag: nullif(col("cells")[tag], lit("")) for tag in tags}
    parse_error = when(
        col("cells")[_CORRUPT_RECORD_COLUMN].isNotNull(),
        "the XML is broken here, and later records may not be read",
    )
    yield build_record_entries(rows, BENEFITS, fields, parse_error)
    truncation_error = lit(
        "the root element is never closed, so the file's end may be missing"
    )
    yield build_record_entries(
        _find_unclosed_xml_files(spark, path), BENEFITS, {}, truncation_error
    )


def _find_unclosed_xml_files(spark: SparkSession, path: str) -> DataFrame:
    """Find XML files whose last tag does not close the first. Each task shuffles one row per file and distinct tag."""
    fragments = spark.read.load(path, "text", lineSep="<", **_COMMON_OPTIONS)
    tag = regexp_replace("value", f"(?s){_XML_TAG_PATTERN}.*|.+", "$1$2")
    tag_positions = fragments.select(
        "_metadata.file_path", tag.alias("tag"), _row_position_in_file().alias("place")
    )
    spans = tag_positions.groupBy("file_path", "tag").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    outer_tags = spans.groupBy("file_path").agg(
        expr("min_by(tag, if(tag = '', NULL, first)) AS opening"),
        expr("max_by(tag, if(tag = '', NULL, last)) AS closing"),
    )
    unclosed_files = outer_tags.filter(
        "(closing = if(endswith(opening, '/'), opening, '/' || opening)) IS NOT TRUE"
    )
    return unclosed_files.select(
        uri_to_path(col("file_path")), lit(_MAX_RECORD_NO)
    ).toDF("file_path", "record_no")


def _read_csv_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's `header`, column count (`width`) and estimated row count (`rows`).

    `width` is 0 if the header has no `hire_date` column.
    """
    lines = spark.read.load(path, "text", **_COMMON_OPTIONS).filter(
        "_metadata.file_block_start = 0 AND value != ''"
    )
    # Aggregating strings would sort every line, so first hash-aggregate non-candidate lines into one row per file.
    candidate = when(col("value").contains("hire_date"), make_valid_utf8("value"))
    indexed = lines.select(
        "_metadata.file_path",
        "_metadata.file_size",
        candidate,
        monotonically_increasing_id(),
    )
    distinct_lines = (
        indexed.toDF("uri", "size", "line", "place")
        .groupBy("uri", "size", "line")
        .agg(F.min("place").alias("at"))
    )
    first_lines = distinct_lines.groupBy("uri", "size").agg(
        min_by("line", "at").alias("line")
    )

    def unquote(name: Column) -> Column:
        return when(
            name.startswith('"'), regexp_replace(name, '^"|"("?)', "$1")
        ).otherwise(name)

    names = transform(
        regexp_extract_all(concat("line", lit(",")), lit(_NEXT_NAME_PATTERN)), unquote
    )
    return first_lines.withColumn("header", names).select(
        *("uri", uri_to_path(col("uri")).alias("file_path"), "header"),
        expr("if(array_contains(header, 'hire_date'), size(header), 0) AS width"),
        expr("size div octet_length(line) AS rows"),
        expr(
            f"octet_length(uri || line) + {_NAME_OVERHEAD_BYTES} * size(header) AS bytes"
        ),
    )


def _build_column_count_filters(headers: DataFrame) -> Iterator[tuple[int, Column]]:
    """Yield each column count found in valid files, with a filter that prunes the scan to the matching files.

    The filters list only files whose column count differs from the most common one.
    """
    widths = [
        width
        for width, _ in headers.groupBy("width")
        .count()
        .orderBy(desc("count"), "width")
        .collect()
    ]
    outliers = (
        dict(headers.filter(col("width") != widths[0]).select("uri", "width").collect())
        if widths[1:]
        else {}
    )
    uri_col = col("_metadata.file_path")
    for width in filter(None, widths):
        matching_uris = [uri for uri in outliers if outliers[uri] == width]
        yield width, (
            uri_col.isin(matching_uris)
            if matching_uris
            else ~uri_col.isin(list(outliers))
        )


def _join_headers(rows: DataFrame, headers: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the rows joined to their file's `header`, and the column names found across all headers."""
    min_header, max_header, total_bytes = headers.agg(
        F.min("header"), F.max("header"), F.sum("bytes")
    ).first()
    if min_header == max_header:
        return rows.withColumn("header", lit(min_header)), min_header
    names = sorted(
        name for (name,) in headers.select(explode("header")).distinct().collect()
    )
    header_lookup = headers.select("file_path", "header")
    if total_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(header_lookup), "file_path", "left"), names
    hot_keys = largest_keys(headers.select("file_path", "rows"), HOT_ROWS)
    return (
        salted_lookup(rows, header_lookup.hint("merge"), "file_path", hot=hot_keys),
        names,
    )


def _with_record_position(rows: DataFrame, **columns: Column) -> DataFrame:
    """Select the given `columns` (all columns by default) plus each row's `file_path` and `record_no`."""
    return rows.select(
        *([column.alias(name) for name, column in columns.items()] or ["*"]),
        uri_to_path(col("_metadata.file_path")).alias("file_path"),
        _row_position_in_file().alias("record_no"),
    )


def _row_position_in_file() -> Column:
    """Return a positive row position that increases monotonically within the file being scanned.

    Each row takes at least one byte, so its split's offset plus its index within the task stays below the offset of
    the next split. Only the last split of a file can share a task with other splits.
    """
    return (
        col("_metadata.file_block_start")
        + monotonically_increasing_id().bitwiseAND(2**ROW_BITS - 1)
        + 1
    )


def _list_non_empty_files(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """List the non-empty files under `path` without reading their contents."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True, **options)


def _get_json_lines_suffix(path: str) -> str:
    return "" if re.search(JSON_LINES_PATTERN, path.rstrip("/")) else ".jsonl"


def _is_data_field(field: StructField) -> bool:
    return field.name != _CORRUPT_RECORD_COLUMN


def _build_string_schema(names: list[str]) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in (*names, _CORRUPT_RECORD_COLUMN)]
    )


def _build_json_schema(inferred_schema: StructType) -> StructType:
    """Build the JSON Lines read schema, with every non-struct field typed as a string.

    Standard struct fields remain structs even if a scalar value caused a different type to be inferred.
    """
    standard_structs = {
        field.name: field
        for field in StructType.fromDDL(SCHEMAS["acquired_records"])
        if _is_struct_field(field)
    }

    def stringify_leaves(field: StructField) -> StructField:
        data_type = (
            StructType(list(map(stringify_leaves, field.dataType)))
            if _is_struct_field(field)
            else StringType()
        )
        return StructField(field.name, data_type)

    fields = (
        field if _is_struct_field(field) else standard_structs.get(field.name, field)
        for field in inferred_schema
        if _is_data_field(field)
    )
    return StructType(list(map(stringify_leaves, fields)))


def _is_struct_field(field: StructField) -> bool:
    return isinstance(field.dataType, StructType)
