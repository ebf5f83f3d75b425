"""Load folders of source files into the DataFrame that `IngestedFiles` decodes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode

from staffweave.operators.rows import union_all
from staffweave.storage import OutputFolder, input_files


def list_files(
    spark: SparkSession, paths: Mapping[str, str], skip: Column | None = None
) -> DataFrame:
    """Return the file_id, source_system, file_path and content of every file at or under each source's path.

    The path is used as the `file_id`, so path order is treated as arrival order. A path that does not exist is
    listed as a file with null content. `skip` is a predicate on `_metadata` that excludes files without reading them.
    """
    source_dfs = (
        _read_file_contents(spark, path, lit(False) if skip is None else skip).select(
            "path", lit(source), "path", "content"
        )
        for source, path in paths.items()
    )
    return union_all(source_dfs).toDF(
        "file_id", "source_system", "file_path", "content"
    )


def uri_to_path(uri: Column) -> Column:
    """Convert a file URI to the path format used by `list_files`."""
    return regexp_replace(
        url_decode(replace(uri, lit("+"), lit("%2B"))), r"^(\w+):///", "$1:/"
    )


def _read_file_contents(spark: SparkSession, path: str, skip: Column) -> DataFrame:
    if not OutputFolder(spark, path).exists():
        return spark.range(0, 1, 1, 1).select(
            lit(path).alias("path"), lit(None).cast("binary").alias("content")
        )
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    # Spark lists empty files but returns no rows for them. Add them back so that they are dead-lettered.
    empty_files = (
        input_files(files)
        .select(uri_to_path(col("uri")).alias("path"))
        .join(files, "path", "left_anti")
    )
    return (
        files.filter(~skip)
        .select("path", "content")
        .union(empty_files.withColumn("content", lit(b"")))
    )
