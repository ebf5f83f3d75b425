"""Publish the golden employee table in two layouts: partitioned by company, and flat (unpartitioned)."""

from posixpath import basename

from pyspark.sql import DataFrame

from staffweave.functions.ids import company_from_id
from staffweave.sinks.serving import update_symlinks, point_views, validate_view_name
from staffweave.sinks.versioned import VersionedLayouts
from staffweave.storage import OutputFolder

PARTITIONED = "golden_employees"
FLAT = "golden_employees_flat"
VERSIONS = "golden_versions"


class GoldenTable(VersionedLayouts):
    """The versioned golden table in an output folder, with its current version exposed under stable names.

    Given a `view` such as `hr.golden`, the layouts are registered in the session catalog as `hr.golden` and
    `hr.golden_flat`. On a mounted file system they are also symlinked as `golden_employees` and
    `golden_employees_flat` under `output`.
    """

    def __init__(self, output: OutputFolder, view: str | None = None):
        super().__init__(
            output / VERSIONS, {PARTITIONED: ["company_origin"], FLAT: None}
        )
        self._output = output
        self._served = output / VERSIONS / "served"
        self.views = {PARTITIONED: view, FLAT: f"{view}_flat"} if view else {}
        self.pointer_view = f"{view}_publication" if view else None

    def check_names(self) -> None:
        """Raise `ValueError` if the target schema is missing or a view name conflicts with an unrelated object."""
        for view in filter(None, (*self.views.values(), self.pointer_view)):
            validate_view_name(self._output.spark, view)

    def publish(self, employees: DataFrame) -> None:
        """Replace both layouts atomically. `employees` is read twice, so materialize it first.

        `company_origin` is derived from the IDs if the column is missing. Versions previously published by this
        instance are deleted afterwards. Versions from earlier runs are retained so that in-flight queries can finish,
        and are listed by `superseded`.
        """
        self.check_names()
        if "company_origin" not in employees.columns:
            employees = employees.withColumn("company_origin", company_from_id())
        super().publish(employees)
        self.serve()
        self.retire_own_versions()

    def serve(self) -> None:
        """Point the views and symlinks at the current version. Also registers an existing version in a new catalog."""
        version = self.current()
        if self.views:
            point_views(
                self.pointer_view,
                {view: version / name for name, view in self.views.items()},
                self.schema(),
            )
        update_symlinks(
            self._output / VERSIONS / "current",
            version,
            (self._output / name for name in self.layouts),
        )
        if not (self._served / basename(version.path)).exists():
            self._served.write_text(basename(version.path), "")

    def superseded(self) -> list[str]:
        """Return the paths of versions older than the last one served.

        If `serve` fails, the views and symlinks still point at the last served version, so it must be retained.
        """
        last_served = max(self._served.children(), default="")
        return [path for path in super().superseded() if basename(path) < last_served]


def publish_golden(
    employees: DataFrame, output: OutputFolder, view: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Publish a `GoldenTable`, then read back and return its partitioned and flat layouts."""
    table = GoldenTable(output, view)
    table.publish(employees)
    return table.read(PARTITIONED), table.read(FLAT)


def read_golden(output: OutputFolder, layout: str = PARTITIONED) -> DataFrame:
    """Read the current version of the golden table. Raises `FileNotFoundError` if none has been published."""
    return GoldenTable(output).read(layout)
