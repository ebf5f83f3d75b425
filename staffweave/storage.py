"""Output folders on shared storage, and materialized intermediate tables that survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, regexp_extract, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from staffweave.functions.columns import named, quoted

SUPERSEDED_DIR = "_superseded"
# Compression codec for a run's persistent Parquet tables. Intermediate tables use the session's codec.
TABLE_CODEC = "zstd"

_PROCESS_UUID = uuid.uuid4().hex

# RFC 4180 CSV with a header row, preserving whitespace and microsecond precision.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`, or a temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="staffweave-"))
    return sc.getCheckpointDir()


class BucketSpec(NamedTuple):
    """A table layout of `count` buckets hashed on `key`, matching the partitioning of a shuffle on that key."""

    key: str
    count: int

    @classmethod
    def per_task(cls, spark: SparkSession, key: str) -> BucketSpec:
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        return cls(key, min(int(spark.conf.get(conf_key)) for conf_key in conf_keys))


@dataclass(frozen=True)
class OutputFolder:
    """A folder of named outputs on any file system that Spark can write to.

    An existing output is replaced only after the new version is fully written. In a scratch folder, which contains
    only data written by this process, the old version is then deleted. Otherwise it is archived under `_superseded`,
    which Spark's readers ignore, and retention is left to the folder's owner.
    """

    spark: SparkSession
    path: str
    _is_scratch: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> OutputFolder:
        """Return a new, uniquely named scratch folder under the shared root."""
        return cls(
            spark,
            f"{get_shared_root(spark)}/staffweave/{label}-{uuid.uuid4().hex}",
            _is_scratch=True,
        )

    def __truediv__(self, name: str) -> OutputFolder:
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    def write_table(
        self,
        name: str,
        frame: DataFrame,
        partition_by: Sequence[str] | None = None,
        codec: str | None = TABLE_CODEC,
    ) -> DataFrame:
        """Write `frame` as Parquet and read it back, truncating its lineage."""
        with self._replacing(name) as path:
            frame.write.parquet(path, partitionBy=partition_by, compression=codec)
        return self.read_table(name, frame.schema)

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        return self.spark.read.load((self / name).path, "parquet", schema)

    def write_buckets(
        self, name: str, frame: DataFrame, bucket_spec: BucketSpec
    ) -> None:
        """Write `frame` as bucketed Parquet. Load it with `read_buckets` to join on the bucket key without a shuffle."""
        with self._replacing(name) as path, _temporary_catalog_table(
            self.spark
        ) as table:
            writer = frame.write.bucketBy(bucket_spec.count, bucket_spec.key)
            writer.saveAsTable(
                table,
                "parquet",
                path=replace(self, path=path).uri(),
                compression=TABLE_CODEC,
            )

    def read_buckets(
        self, name: str, schema: StructType, bucket_spec: BucketSpec
    ) -> DataFrame:
        columns_ddl = schema.toNullable().toDDL()
        bucket_clause = (
            f"CLUSTERED BY ({quoted(bucket_spec.key)}) INTO {bucket_spec.count} BUCKETS"
        )
        location = (self / name).uri().replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_catalog_table(self.spark) as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({columns_ddl}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return self.spark.table(table)

    def write_csv(
        self,
        name: str,
        frame: DataFrame,
        partition_by: Sequence[str] | None = None,
        codec: str = "none",
    ) -> None:
        """Write `frame` as CSV part files, each with a header. Nested columns are serialized as JSON."""
        nested_columns = [
            field.name
            for field in frame.schema
            if isinstance(field.dataType, ArrayType | MapType | StructType)
        ]
        flat_df = frame.withColumns(
            {column: to_json(named(column)) for column in nested_columns}
        )
        with self._replacing(name) as path:
            flat_df.write.save(
                path, "csv", partitionBy=partition_by, compression=codec, **_CSV_OPTIONS
            )

    def read_csv(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        return self.spark.read.load(
            (self / name).path, "csv", schema, multiLine=True, **_CSV_OPTIONS
        )

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        with self._replacing(name) as location:
            file_system, path = _resolve_hadoop_path(self.spark, location)
            stream = file_system.create(path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        file_system, path = _resolve_hadoop_path(self.spark, (self / name).path)
        stream = file_system.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        file_system, path = _resolve_hadoop_path(self.spark, self.path)
        return file_system.makeQualified(path).toString()

    def mounted_path(self) -> Path | None:
        """Return the folder's local file system path, or None if it is only accessible through Spark."""
        scheme, _, path = self.uri().partition(":")
        return Path(path) if scheme == "file" else None

    def exists(self) -> bool:
        file_system, path = _resolve_hadoop_path(self.spark, self.path)
        return file_system.exists(path)

    def extent(self) -> tuple[int, int]:
        """Return the number of files at or under this path and their total size in bytes."""
        file_system, path = _resolve_hadoop_path(self.spark, self.path)
        summary = file_system.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def children(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if the folder does not exist."""
        file_system, path = _resolve_hadoop_path(self.spark, self.path)
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    @contextmanager
    def _replacing(self, name: str) -> Iterator[str]:
        """Yield an unused path to write to. If `name` already exists, this is a staging path that replaces it on success."""
        if not (self / name).exists():
            yield (self / name).path
            return
        write_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        staging = self / f"_incoming-{write_id}"
        yield staging.path
        if self._is_scratch:
            (self / name)._delete()
        else:
            (self / name)._move_to(self / SUPERSEDED_DIR / write_id / name)
        staging._move_to(self / name)

    def _delete(self) -> None:
        file_system, path = _resolve_hadoop_path(self.spark, self.path)
        file_system.delete(path, True)

    def _move_to(self, target: OutputFolder) -> None:
        (file_system, src), (_, dst) = _resolve_hadoop_path(
            self.spark, self.path
        ), _resolve_hadoop_path(self.spark, target.path)
        if not (file_system.mkdirs(dst.getParent()) and file_system.rename(src, dst)):
            raise OSError(f"{self.path} could not be moved to {target.path}")


class OwnedFolders:
    """Tracks new folders allocated by this process. It deletes only these, never pre-existing folders."""

    def __init__(self) -> None:
        self._claimed: dict[str, OutputFolder] = {}

    def claim(self, parent: OutputFolder, prefix: str = "") -> str:
        """Register and return a unique folder name under `parent`."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._claimed[name] = parent / name
        return name

    def paths(self) -> set[str]:
        return {folder.path for folder in self._claimed.values()}

    def delete_all_but(self, *names: str) -> None:
        for name in self._claimed.keys() - names:
            self._claimed.pop(name)._delete()

    def hand_over_to(self, new_owner: OwnedFolders) -> None:
        new_owner._claimed |= self._claimed
        self._claimed = {}


class IntermediateScope(OwnedFolders):
    """Tracks the intermediate tables written within one `scoped_intermediates` block."""

    def keep_only(self, *frames: DataFrame) -> None:
        """Delete the tables that none of the given DataFrames read."""
        if self._claimed:
            table_name = regexp_extract("uri", f"-{_PROCESS_UUID}/([^/]+)/", 1)
            files = functools.reduce(DataFrame.union, map(input_files, frames))
            self.delete_all_but(
                *files.coalesce(1).agg(collect_set(table_name)).first()[0]
            )


_ACTIVE_SCOPE: ContextVar[IntermediateScope] = ContextVar("open_scope")


@contextmanager
def scoped_intermediates() -> Iterator[IntermediateScope]:
    """Delete the tables that `materialize` writes inside the block when it exits, even on an exception."""
    scope = IntermediateScope()
    token = _ACTIVE_SCOPE.set(scope)
    try:
        yield scope
    finally:
        _ACTIVE_SCOPE.reset(token)
        scope.delete_all_but()


def releases_intermediates(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to delete intermediate tables its result does not read. The rest move to the caller's scope."""

    @functools.wraps(step)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        outer_scope = _ACTIVE_SCOPE.get(IntermediateScope())
        with scoped_intermediates() as scope:
            result = step(*args, **kwargs)
            scope.keep_only(result)
            scope.hand_over_to(outer_scope)
        return result

    return wrapper


def keep_only(*frames: DataFrame) -> None:
    """Delete intermediate tables that none of `frames` read. Call between passes of a `releases_intermediates` function."""
    _ACTIVE_SCOPE.get().keep_only(*frames)


def materialize(
    frame: DataFrame, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Compute `frame` once and write it to shared storage, so the result survives executor loss.

    The table is kept until the active scope exits or, if there is no scope, until `discard_intermediates` is called.
    """
    folder = _get_intermediates_folder(frame.sparkSession)
    return folder.write_table(
        _ACTIVE_SCOPE.get(IntermediateScope()).claim(folder),
        frame,
        partition_by,
        codec=None,
    )


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `frame` and also return aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a batch for multiple writes, leaving no files behind. Lost partitions are recomputed."""
    frame.persist()
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()


def discard_intermediates(spark: SparkSession) -> None:
    """Delete all tables that `materialize` wrote in this process. Call only when no DataFrame still needs them."""
    _get_intermediates_folder(spark)._delete()


def input_files(frame: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of a DataFrame. Spark already holds this list, and it stays in the JVM."""
    spark = frame.sparkSession
    jvm = frame.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        frame._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


def is_input_smaller_than(frame: DataFrame, file_limit: int, byte_limit: int) -> bool:
    """Return whether a DataFrame's input file count and total size are both below the given limits."""
    spark = frame.sparkSession
    uris = frame._jdf.inputFiles()
    if len(uris) >= file_limit:
        return False
    resolved_paths = (
        _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri)) for uri in uris
    )
    return (
        sum(
            file_system.getFileStatus(path).getLen()
            for file_system, path in resolved_paths
        )
        < byte_limit
    )


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. The table is external, so dropping it keeps the files.
    """
    name = f"staffweave_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _get_intermediates_folder(spark: SparkSession) -> OutputFolder:
    return OutputFolder(
        spark, f"{get_shared_root(spark)}/staffweave/intermediates-{_PROCESS_UUID}"
    )


def _resolve_hadoop_path(spark: SparkSession, location: Any) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for a location given as a string or a Java URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
