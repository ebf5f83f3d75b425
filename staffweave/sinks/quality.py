"""Write the data quality report as machine-readable CSV and human-readable HTML."""

from html import escape

from pyspark.sql import DataFrame

from staffweave.storage import OutputFolder

QUALITY_REPORT = "quality_report"

_HTML_TEMPLATE = """<!doctype html>
<meta charset="utf-8">
<title>Data quality checks</title>
<style>
td, th {{ padding: 0.2em 1em; border-bottom: 1px solid silver; text-align: start }}
.FAIL {{ font-weight: bold }}
</style>
<table>
<caption>Data quality checks</caption>
{rows}
</table>
"""


def write_quality_report(report_df: DataFrame, output: OutputFolder) -> None:
    """Write a materialized `Checks.report`. It has one row per check regardless of the checked table's size."""
    output.write_csv(QUALITY_REPORT, report_df)
    html_rows = [f"<tr>{_render_cells('th', report_df.columns)}</tr>"]
    html_rows += [
        f'<tr class="{escape(row.status)}">{_render_cells("td", row)}</tr>'
        for row in report_df.collect()
    ]
    output.write_text(
        f"{QUALITY_REPORT}.html", _HTML_TEMPLATE.format(rows="\n".join(html_rows))
    )


def _render_cells(tag: str, values) -> str:
    return "".join(f"<{tag}>{escape(str(value))}</{tag}>" for value in values)
