"""Stable views and symlinks that let other tools read a versioned table without this library.

All layouts resolve through one shared pointer. Publishing swaps only that pointer, atomically, so the layouts always
switch versions together. Updating the pointer is idempotent.
"""

import logging
import os
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from staffweave.functions.columns import quoted
from staffweave.storage import OutputFolder

logger = logging.getLogger(__name__)

_LAYOUT = "`_layout`"


def validate_view_name(spark: SparkSession, view: str) -> None:
    """Raise `ValueError` if the schema is missing or the name is taken by an object not created by `point_views`."""
    schema = view.rpartition(".")[0]
    if schema and not spark.catalog.databaseExists(_quote_view_name(schema)):
        raise ValueError(f"There is no schema {schema} for the view {view}")
    if spark.catalog.tableExists(_quote_view_name(view)):
        ddl = spark.sql(f"SHOW CREATE TABLE {_quote_view_name(view)}").first()[0]
        if not (ddl.startswith("CREATE VIEW") and _LAYOUT in ddl):
            raise ValueError(f"{view} exists and is not a view of a publication")


def point_views(
    pointer_view: str, views: Mapping[str, OutputFolder], schema: StructType
) -> None:
    """Create or update session catalog views so that each reads its Parquet folder.

    `pointer_view` unions all folders, and each of the `views` filters it to one, so Spark scans only that folder.
    In-flight queries keep reading the version they started with.
    """
    spark = next(iter(views.values())).spark
    # Cast explicitly, because partition column types are otherwise inferred from folder names.
    columns = ", ".join(
        (
            f"CAST({quoted(name)} AS STRING) AS {quoted(name)}"
            if field.dataType.typeName() == "string"
            else quoted(name)
        )
        for name, field in zip(schema.names, schema, strict=True)
    )
    union_sql = " UNION ALL ".join(
        f"SELECT {layout_index} AS {_LAYOUT}, {columns} FROM parquet.{quoted(folder.uri())}"
        for layout_index, folder in enumerate(views.values())
    )
    # CREATE OR REPLACE would drop the view first, so a concurrent reader could find it missing.
    command = (
        "ALTER"
        if spark.catalog.tableExists(_quote_view_name(pointer_view))
        else "CREATE"
    )
    spark.sql(f"{command} VIEW {_quote_view_name(pointer_view)} AS {union_sql}")
    for layout_index, view in enumerate(views):
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {_quote_view_name(view)} WITH SCHEMA EVOLUTION AS "
            f"SELECT * EXCEPT ({_LAYOUT}) FROM {_quote_view_name(pointer_view)} WHERE {_LAYOUT} = {layout_index}"
        )


def update_symlinks(
    pointer: OutputFolder, version: OutputFolder, links: Iterable[OutputFolder]
) -> None:
    """Symlink each of the `links`, via `pointer`, to the folder of the same name in `version`.

    Only mounted file systems support symlinks. Elsewhere this is a no-op, and readers must use the views.
    """
    if (pointer_path := pointer.mounted_path()) is None:
        return
    # Keep the symlink under a unique name too, so swapping the pointer deletes nothing created by an earlier run.
    version_link, temp_link = (
        pointer_path.with_name(f"_{kind}-{uuid.uuid4().hex}")
        for kind in ("link", "incoming")
    )
    try:
        if pointer_path.exists() and not pointer_path.is_symlink():
            raise FileExistsError(f"{pointer_path} is no link")
        version_link.symlink_to(
            os.path.relpath(version.mounted_path(), pointer_path.parent)
        )
        os.link(version_link, temp_link, follow_symlinks=False)
    except (OSError, NotImplementedError) as error:
        logger.warning("%s gets no stable paths: %s", pointer_path.parent, error)
        return
    temp_link.replace(pointer_path)
    for link in map(OutputFolder.mounted_path, links):
        if not os.path.lexists(link):
            link.symlink_to(os.path.relpath(pointer_path / link.name, link.parent))
        elif not link.is_symlink():
            logger.warning(
                "%s is in the way of the link to the current publication, and is left as it is",
                link,
            )


def _quote_view_name(view: str) -> str:
    return ".".join(map(quoted, view.split(".")))
