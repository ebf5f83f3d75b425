"""Readers for the corpus tables, and helpers that identify documents and preserve input columns within operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from staffweave.functions.columns import named

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Document sort key. The hash distinguishes different texts with the same id or a null id.
DOC_KEY = ["doc_order", "text_hash"]

_MAX_DOC_ORDER = 2**63 - 1
_INPUT_PREFIX = "_input_"
_MIN_ROWS_PER_TASK = 256


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def doc_key() -> list[Column]:
    """Return the `DOC_KEY` column expressions, both of which are non-null."""
    order = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ORDER))
    return [order.alias("doc_order"), xxhash64(text_or_empty()).alias("text_hash")]


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def rows_per_task(spark: SparkSession, total_rows: int, max_rows: int) -> int:
    """Return the average rows per shuffle partition, raised to `_MIN_ROWS_PER_TASK` and then capped at `max_rows`."""
    return min(
        max_rows,
        max(
            total_rows // int(spark.conf.get("spark.sql.shuffle.partitions")),
            _MIN_ROWS_PER_TASK,
        ),
    )


def prefix_input_columns(df: DataFrame, *working_columns: Column | str) -> DataFrame:
    """Prefix the input columns to avoid name collisions, and append `working_columns`."""
    return df.select(
        *(named(name).alias(_INPUT_PREFIX + name) for name in df.columns),
        *working_columns,
    )


def in_box(name: str) -> Column:
    return named(_INPUT_PREFIX + name)


def input_row_hash(df: DataFrame) -> Column:
    """Hash all prefixed input columns, for use as a deterministic sort key."""
    return xxhash64(struct(*map(in_box, _input_column_names(df))).cast("string"))


def restore_input_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Undo `prefix_input_columns`. Each of `results` replaces the input column of the same name or is appended."""
    columns = {
        name.lower(): in_box(name).alias(name) for name in _input_column_names(df)
    }
    return df.select(
        *(
            columns | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )


def _input_column_names(df: DataFrame) -> list[str]:
    return [
        name.removeprefix(_INPUT_PREFIX)
        for name in df.columns
        if name.startswith(_INPUT_PREFIX)
    ]
