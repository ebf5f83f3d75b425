"""Track the completed steps of a run so that a restart can skip them.

A run key fingerprints everything the results depend on. Consecutive attempts with the same key form a generation, and
each step writes a record to the generation's folder once its output is complete. Only the latest generation is valid:
a run with another key may have overwritten any output, so every key change starts a new generation, including a
change back to an earlier key.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import staffweave
from staffweave.rules import PERMISSIVE_MAX_FAILED_CHECKS, Rules
from staffweave.storage import (
    BucketSpec,
    OutputFolder,
    input_files,
    scoped_intermediates,
)

logger = logging.getLogger(__name__)

MANIFEST = "_manifest"

# Bump whenever a step's storage format changes, so that no run resumes from output it cannot read.
_STEP_LAYOUT = 2


def run_key(
    spark: SparkSession, input_paths: Iterable[str], rules: Rules, *parameters: Any
) -> str:
    """Hash the library version, rules, parameters, and each input file's path, size and modification time.

    The quality gate threshold is excluded because it affects no stored step. A run that failed the gate can therefore
    resume with a higher threshold.
    """
    paths = list(input_paths)
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    # Spark lists empty files but returns no rows for them.
    file_hashes = files.selectExpr(
        "xxhash64(path, length, modificationTime) AS mark"
    ).union(input_files(files).selectExpr("xxhash64(uri)"))
    fingerprint = file_hashes.selectExpr(
        "count(*)", "sum(CAST(mark AS DECIMAL(28)))"
    ).first()
    key_rules = replace(rules, max_failed_checks=PERMISSIVE_MAX_FAILED_CHECKS)
    return _hash_text(
        repr(
            (
                staffweave.__version__,
                _STEP_LAYOUT,
                paths,
                tuple(fingerprint),
                key_rules,
                parameters,
            )
        )
    )


class Manifest:
    """Step completion records for one generation. Without a folder, nothing is recorded and every step runs."""

    def __init__(self, records: OutputFolder | None = None):
        self._records = records

    @classmethod
    def open(cls, folder: OutputFolder, key: str) -> Manifest:
        """Resume the latest generation under `folder` if its key matches, otherwise start a new one."""
        manifest_root = folder / MANIFEST
        generation, _, latest_key = max(
            manifest_root.children(), default="0-"
        ).partition("-")
        records = manifest_root / f"{int(generation) + (key != latest_key):08d}-{key}"
        if not records.exists():
            records.write_text("started", "")
        return cls(records)

    @scoped_intermediates()
    def once(self, output: OutputFolder, write: Callable[[], dict | None]) -> dict:
        """Call `write` unless this generation has already completed `output` and it is unchanged.

        Returns the metadata from `write`. The step's intermediate tables are deleted as soon as its output is written.
        """
        if self._records is None:
            return write() or {}
        record_name = f"{output.path.rpartition('/')[2]}-{_hash_text(output.uri())}"
        if (self._records / record_name).exists() and output.exists():
            # The output's extent is written last, so a truncated record also fails this check.
            metadata, _, extent = self._records.read_text(record_name).partition("\n")
            if extent == str(output.extent()):
                logger.info("Keeping %s from an earlier attempt", output.path)
                return json.loads(metadata)
        metadata = write() or {}
        self._records.write_text(
            record_name, f"{json.dumps(metadata)}\n{output.extent()}"
        )
        return metadata

    def table(
        self,
        folder: OutputFolder,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Run `OutputFolder.write_table` through `once`. `build` is not called if the table is already complete."""
        metadata = self.once(
            folder / name,
            lambda: folder.write_table(name, build(), partition_by).schema.jsonValue(),
        )
        return folder.read_table(name, StructType.fromJson(metadata))

    def bucketed_table(
        self, folder: OutputFolder, name: str, build: Callable[[], DataFrame], key: str
    ) -> DataFrame:
        """Run `OutputFolder.write_buckets` through `once`. A restart reuses the table's original bucket count."""

        def write() -> dict:
            df = build()
            bucket_spec = BucketSpec.per_task(folder.spark, key)
            folder.write_buckets(name, df, bucket_spec)
            return {"schema": df.schema.jsonValue(), "buckets": bucket_spec.count}

        metadata = self.once(folder / name, write)
        return folder.read_buckets(
            name,
            StructType.fromJson(metadata["schema"]),
            BucketSpec(key, metadata["buckets"]),
        )


NO_MANIFEST = Manifest()


def _hash_text(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:32]
