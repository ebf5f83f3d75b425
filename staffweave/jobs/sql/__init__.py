"""Reference implementations of the jobs in plain DuckDB SQL, over views named after the source tables.

The queries follow the rules literally and are not optimized: they build every joined row and compare all pairs. Tests
check the job output against them. `NAME.sql` implements the job of that name, and `steps/` holds shared steps.
A file declares its dependencies in a `-- uses:` line, and `{{name}}` inlines the contents of another file.
"""

import re
from importlib import resources

_FILES = resources.files(__name__)


def list_sql_jobs() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in _FILES.iterdir()
        if file.name.endswith(".sql")
    )


def build_query(name: str) -> str:
    """Build a self-contained query for a job, with all its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{_render_template(step)})"
        for step in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    deps = (
        " ".join(re.findall(r"^-- uses: (.*)$", _render_template(name), re.MULTILINE))
        .replace(",", " ")
        .split()
    )
    return list(
        dict.fromkeys(
            [*(step for dep in deps for step in _resolve_dependencies(dep)), name]
        )
    )


def _render_template(name: str) -> str:
    file = _FILES / f"{name}.sql"
    template = (file if file.is_file() else _FILES / "steps" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(r"\{\{(\w+)\}\}", lambda match: _render_template(match[1]), template)
