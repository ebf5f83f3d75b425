"""Run the integration pipeline from settings and report the outcome as an exit code."""

import logging
from collections.abc import Mapping
from enum import IntEnum
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from staffweave.manifest import run_key
from staffweave.operators.checks import QualityGateError
from staffweave.operators.taxonomy import Taxonomy
from staffweave.plans.integration import (
    Inputs,
    MissingInputError,
    RunFolders,
    integrate,
)
from staffweave.settings import ZONES, Settings
from staffweave.sinks.golden import GoldenTable
from staffweave.sources.bulk import read_exports
from staffweave.sources.deliveries import IngestedFiles
from staffweave.sources.folders import list_files
from staffweave.sources.tables import SCHEMAS
from staffweave.storage import OutputFolder, scoped_intermediates

logger = logging.getLogger(__name__)

DELIVERIES = "deliveries"


class ExitCode(IntEnum):
    SUCCESS = 0
    FAILURE = 1
    GATE_CLOSED = 2
    MISSING_INPUT = 3


_EXIT_CODE_BY_ERROR = {
    QualityGateError: ExitCode.GATE_CLOSED,
    MissingInputError: ExitCode.MISSING_INPUT,
}


def run(spark: SparkSession, settings: Mapping[str, Any] | str) -> ExitCode:
    """Run the integration configured by a settings mapping or YAML file. Output is published only on success."""
    try:
        _run_pipeline(
            spark,
            (
                Settings.load(settings)
                if isinstance(settings, str)
                else Settings.from_mapping(settings)
            ),
        )
    except Exception as error:
        code = _EXIT_CODE_BY_ERROR.get(type(error), ExitCode.FAILURE)
        logger.error(
            "The run ended with %s: %s",
            code.name,
            error,
            exc_info=code is ExitCode.FAILURE,
        )
        return code
    return ExitCode.SUCCESS


def build_run_folders(spark: SparkSession, settings: Settings) -> RunFolders:
    return RunFolders(
        *(OutputFolder(spark, getattr(settings, zone)) for zone in ZONES),
        settings.golden_view,
    )


@scoped_intermediates()
def _run_pipeline(spark: SparkSession, settings: Settings) -> None:
    paths = list(settings.inputs.values())
    if missing_paths := [
        path for path in paths if not OutputFolder(spark, path).exists()
    ]:
        raise MissingInputError(f"Nothing was found at {', '.join(missing_paths)}")
    GoldenTable(
        OutputFolder(spark, settings.output), settings.golden_view
    ).check_names()
    if isinstance(settings.departments, str):
        paths.append(settings.departments)
        aliases = spark.read.schema(SCHEMAS["department_aliases"]).parquet(
            settings.departments
        )
    else:
        aliases = spark.createDataFrame(
            list(settings.departments.items()), SCHEMAS["department_aliases"]
        )
    read_options = (
        settings.input_format,
        settings.quoted_line_breaks,
        settings.departments,
    )
    folders = build_run_folders(spark, settings).resuming(
        run_key(spark, paths, settings.rules, *read_options)
    )
    published = integrate(
        _load_inputs(spark, settings, folders),
        Taxonomy(aliases),
        folders,
        settings.rules,
    )
    logger.info("Published %d employees in %s", published.count(), settings.output)


def _load_inputs(
    spark: SparkSession, settings: Settings, folders: RunFolders
) -> Inputs:
    def parse_entries() -> DataFrame:
        if settings.input_format == "bulk":
            return read_exports(
                spark, settings.inputs, settings.quoted_line_breaks
            ).entries
        return IngestedFiles.parse(list_files(spark, settings.inputs)).entries

    if settings.input_format == "parquet":
        return Inputs.from_tables(
            {
                source: spark.read.parquet(path)
                for source, path in settings.inputs.items()
            }
        )
    entries = folders.manifest.table(
        folders.processed, DELIVERIES, parse_entries, partition_by=["source_system"]
    )
    return Inputs.from_deliveries(IngestedFiles(entries), settings.rules)
