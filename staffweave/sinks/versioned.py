"""Versioned Parquet tables with atomic commits.

Data is written to a new folder, then committed by creating an empty marker file of the same name. Creating the marker
is atomic on both HDFS and object stores, and readers open only committed folders. Data from earlier runs is never
deleted, so in-flight queries can finish; `superseded` lists the paths that a retention job may remove.
"""

import functools
import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from staffweave.functions.columns import named
from staffweave.operators.pick import last_per_key
from staffweave.session import run_concurrently
from staffweave.storage import TABLE_CODEC, OutputFolder, OwnedFolders

_FULL = "full"
_DELTA = "delta"


class _CommittedLayers:
    """Versioned Parquet folders (layers) and their commit markers. Concurrent writers are not supported."""

    def __init__(self, folder: OutputFolder):
        self._data = folder / "data"
        self._schemas = folder / "schemas"
        self._markers = folder / "commits"

    def is_empty(self) -> bool:
        """Return True if nothing has been committed yet."""
        return not self._layers()

    def _read(self, schema: StructType | None = None) -> DataFrame:
        layers = self._readable_layers()
        paths = [(self._data / name).path for name in layers]
        return self._data.spark.read.load(
            paths, "parquet", schema or self._stated_schema(layers[-1])
        )

    def _readable_layers(self) -> list[str]:
        layers = self._layers()
        if not layers:
            raise FileNotFoundError(
                f"Nothing has been committed to {self._markers.path}"
            )
        return layers

    def _stated_schema(self, layer: str) -> StructType | None:
        has_schema = (self._schemas / layer).exists()
        return (
            StructType.fromJson(json.loads(self._schemas.read_text(layer)))
            if has_schema
            else None
        )

    def superseded(self) -> list[str]:
        """Return paths that new readers do not open: replaced versions and orphaned data from earlier failed writes."""
        active = self._layers()
        latest = self._last_number()
        unused = (
            name
            for name in self._data.children()
            if name not in active and _parse_version(name) <= latest
        )
        return [(self._data / name).path for name in unused]

    def _commit(
        self,
        df: DataFrame,
        version: int,
        layer_type: str,
        partition_by: Sequence[str] | None = None,
    ) -> None:
        name = f"{version:012d}-{layer_type}-{uuid.uuid4().hex}"
        df.write.parquet((self._data / name).path, partitionBy=partition_by)
        if partition_by:
            # Save the schema: partition folder names carry no types, and an empty partitioned table has no data files.
            self._schemas.write_text(name, df.schema.json())
        self._markers.write_text(name, "")

    def _layers(self) -> list[str]:
        """Return the names of the latest full snapshot and all subsequent deltas."""
        names = self._markers.children()
        return names[
            max(
                (index for index, name in enumerate(names) if f"-{_FULL}-" in name),
                default=0,
            ) :
        ]

    def _last_number(self) -> int:
        return max(map(_parse_version, self._markers.children()), default=-1)


class VersionedTable(_CommittedLayers):
    """A table in which every version is a full snapshot."""

    def publish(self, df: DataFrame, partition_by: Sequence[str] | None = None) -> None:
        """Replace the table atomically. If the write fails, readers still see the previous version."""
        self._commit(df, self._last_number() + 1, _FULL, partition_by)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the latest committed version."""
        return self._read(schema)

    def versions(self) -> int:
        """Return the number of published versions."""
        return self._last_number() + 1


class VersionedLayouts(_CommittedLayers):
    """A table stored in multiple `layouts`, each with its own partition columns. One marker commits them all."""

    def __init__(
        self, folder: OutputFolder, layouts: Mapping[str, Sequence[str] | None]
    ):
        super().__init__(folder)
        self.layouts = layouts
        self._own = OwnedFolders()

    def publish(self, df: DataFrame) -> None:
        """Replace all layouts atomically. If a write fails, delete the partial output and keep the previous version."""
        staged_folders = OwnedFolders()
        name = staged_folders.claim(
            self._data, f"{self._last_number() + 1:012d}-{_FULL}-"
        )
        writes = (
            functools.partial(self.write_layout, df, self._data / name, layout)
            for layout in self.layouts
        )
        try:
            run_concurrently(df.sparkSession, *writes)
            staged_folders.hand_over_to(self._own)
        finally:
            staged_folders.delete_all_but()
        self._schemas.write_text(name, df.schema.json())
        self._markers.write_text(name, "")

    def write_layout(self, df: DataFrame, version: OutputFolder, layout: str) -> None:
        df.write.parquet(
            (version / layout).path,
            partitionBy=self.layouts[layout],
            compression=TABLE_CODEC,
        )
        if all(name.startswith(("_", ".")) for name in (version / layout).children()):
            # An empty DataFrame writes no partitions, but readers need at least one file to infer the schema.
            df.limit(0).write.parquet((version / layout).path, mode="append")

    def current(self) -> OutputFolder:
        """Return the folder of the latest committed version, which has one subfolder per layout."""
        return self._data / self._readable_layers()[-1]

    def schema(self) -> StructType:
        return self._stated_schema(self._readable_layers()[-1])

    def read(self, layout: str) -> DataFrame:
        """Read a layout of the latest committed version, preserving the published column order."""
        version = self._readable_layers()[-1]
        schema = self._stated_schema(version)
        return (
            (self._data / version)
            .read_table(layout, schema)
            .select(*map(named, schema.names))
        )

    def retire_own_versions(self) -> None:
        """Delete the data of superseded versions written by this instance."""
        self._own.delete_all_but(*self._layers())


class UpsertTable(_CommittedLayers):
    """A merge-on-read table with one row per key, updated by upserting numbered batches.

    A merge writes only the batch, as a delta. Reads deduplicate by key, keeping the row with the highest `precedence`
    and breaking ties by latest batch. Once there are `max_layers` layers, the next merge compacts them into one.
    """

    def __init__(
        self,
        folder: OutputFolder,
        key: str,
        precedence: Sequence[str] = (),
        max_layers: int = 16,
    ):
        super().__init__(folder)
        self._key = key
        self._order = [*precedence, "_batch"]
        self._max_layers = max_layers

    def next_batch(self) -> int:
        return self._last_number() + 1

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with unique keys. Previously merged batch IDs are ignored, so replays are idempotent."""
        if batch_id < self.next_batch():
            # A streaming query saves state only for rows that are evaluated, so a replayed batch must still run.
            batch_df.write.format("noop").mode("append").save()
            return
        batch_df = batch_df.withColumn("_batch", lit(batch_id).cast("long"))
        if len(self._layers()) < self._max_layers:
            self._commit(batch_df, batch_id, _DELTA)
        else:
            self._commit(
                last_per_key(
                    self._read().unionByName(batch_df), self._key, self._order
                ),
                batch_id,
                _FULL,
            )

    def read(self) -> DataFrame:
        return last_per_key(self._read(), self._key, self._order).drop("_batch")


def _parse_version(name: str) -> int:
    return int(name.partition("-")[0])
