"""Start streaming queries and backfill them from existing tables."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from staffweave.session import session_settings
from staffweave.storage import OutputFolder

Trigger = Mapping[str, Any]

# Process all available data, then stop. Pass e.g. {"processingTime": "1 minute"} to keep the query running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: OutputFolder,
    trigger: Trigger,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch to `write_batch` and checkpoints to `folder`.

    After a failure Spark replays the last batch with the same batch id, so `write_batch` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", (folder / "checkpoint").path
    )
    return writer.foreachBatch(write_batch).trigger(**trigger).start()


def append_batch(folder: OutputFolder, table: str, rows: DataFrame, batch: int) -> None:
    """Write a batch to its own partition of a Parquet table. Replaying the batch overwrites that partition."""
    (folder / table).write_table(f"batch={batch}", rows)


def backfill(
    rows: DataFrame,
    key: str,
    landing_dir: OutputFolder,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
    state_partitions: int | None = None,
) -> None:
    """Replay a full table through a streaming job, split into batches by a hash of `key`.

    Each batch is written to `landing_dir`, then the job resumes from its checkpoint and stops once it has caught up,
    as a scheduled run would. A fully written batch gets a marker file and is never rewritten, so a backfill
    interrupted at any point can be rerun. Files that arrive in `landing_dir` later continue the same stream.

    `state_partitions` cannot be changed after the first run. It defaults to the session's shuffle partitions.
    """
    spark = rows.sparkSession

    def run_query() -> None:
        with session_settings(
            spark,
            {_SHUFFLE_PARTITIONS_CONF: state_partitions} if state_partitions else {},
        ):
            query = start_query(
                spark.readStream.schema(rows.schema).parquet(
                    landing_dir.path, recursiveFileLookup=True
                )
            )
        query.awaitTermination()

    markers = {
        batch_id: f"_received-{batch_id}-of-{num_batches}"
        for batch_id in range(num_batches)
    }
    existing_markers = {
        name for name in landing_dir.children() if name.startswith("_received-")
    }
    if not existing_markers <= set(markers.values()):
        raise ValueError(
            f"{landing_dir.path} was filled in another number of batches than {num_batches}"
        )
    pending_batch_ids = [
        batch_id
        for batch_id, marker in markers.items()
        if marker not in existing_markers
    ]
    for batch_id in pending_batch_ids:
        landing_dir.write_table(
            f"batch-{batch_id}",
            rows.filter(pmod(xxhash64(key), lit(num_batches)) == batch_id),
        )
        landing_dir.write_text(markers[batch_id], "")
        run_query()
    if not pending_batch_ids:
        run_query()
