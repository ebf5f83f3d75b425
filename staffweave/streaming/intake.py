"""Ingest source files as they arrive."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from staffweave.model import PAYROLL, SOURCES
from staffweave.operators.rows import union_all
from staffweave.plans.integration import Inputs, require_all_sources
from staffweave.rules import DEFAULT_RULES, Rules
from staffweave.session import run_concurrently
from staffweave.sinks.review import DEAD_LETTERS
from staffweave.sources.deliveries import IngestedFiles
from staffweave.storage import OutputFolder, cached
from staffweave.streaming.queries import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_batch,
    start,
)

ARRIVALS = "arrivals"
# Payroll values are cast on load, so the raw cells are stored separately for the type conversion audit.
PAYROLL_READINGS = "payroll_readings"


class FileIngestor:
    """Appends each file's records to its source table and its failures to the dead-letter table, exactly once."""

    def __init__(self, folder: OutputFolder, rules: Rules = DEFAULT_RULES):
        self._folder = folder
        self._rules = rules

    def start(
        self, files_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start or resume ingestion from a stream with columns file_id, source_system, file_path and content."""
        return start(
            IngestedFiles.parse(files_df).entries, self._load, self._folder, trigger
        )

    def status(self) -> DataFrame:
        """Return one row per file with its load status and the number of records and dead letters written."""

        def read_status_rows(table: str) -> DataFrame:
            schema = "file_id bigint, source_system string, record_no bigint, dead_letter_reason string"
            return self._folder.read_table(table, schema).withColumn(
                "written_to", lit(table)
            )

        combined_df = union_all(
            map(read_status_rows, (ARRIVALS, DEAD_LETTERS, *SOURCES))
        )
        return combined_df.groupBy("file_id", "source_system").agg(
            expr(
                "coalesce(max(if(record_no = 0, dead_letter_reason, NULL)), 'loaded') AS status"
            ),
            count_if(col("written_to").isin(*SOURCES)).alias("records"),
            count("dead_letter_reason").alias("dead_letters"),
        )

    def inputs(self) -> Inputs:
        """Return all ingested data as pipeline inputs. Raises `MissingInputError` if a source has no readable file."""

        def read_ingested(table: str) -> DataFrame:
            return self._folder.read_table(table).drop("batch")

        readable_sources_df = (
            read_ingested(ARRIVALS)
            .filter("failure IS NULL")
            .select("source_system")
            .distinct()
        )
        require_all_sources(source for (source,) in readable_sources_df.collect())
        records = {source: read_ingested(source) for source in SOURCES}
        return Inputs.from_records(
            records,
            records | {PAYROLL: read_ingested(PAYROLL_READINGS)},
            read_ingested(DEAD_LETTERS),
        )

    def _load(self, entries_df: DataFrame, batch_id: int) -> None:
        with cached(entries_df):
            ingested = IngestedFiles(entries_df)
            tables = {
                source: ingested.records(source, self._rules) for source in SOURCES
            }
            tables[PAYROLL_READINGS] = ingested.readings(PAYROLL, self._rules)
            tables |= {
                DEAD_LETTERS: ingested.dead_letters(),
                ARRIVALS: ingested.files(),
            }
            writes = (
                functools.partial(append_batch, self._folder, name, df, batch_id)
                for name, df in tables.items()
            )
            run_concurrently(entries_df.sparkSession, *writes)
