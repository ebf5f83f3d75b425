"""CSV outputs for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, regexp_replace

from staffweave.storage import OutputFolder

DEAD_LETTERS = "dead_letters"
GHOST_PAYROLL_TABLE = "ghost_payroll"
REJECTS = "rejects"
REVIEW_PAIRS = "review_pairs"


def write_rejects(
    rejected_df: DataFrame, folder: OutputFolder, codec: str = "none"
) -> None:
    """Write rejected rows with all their columns, partitioned by normalized `flag_reason`."""
    reason = regexp_replace(lower("flag_reason"), r"\W+", "_")
    folder.write_csv(
        REJECTS,
        rejected_df.withColumn("rejected_for", reason),
        partition_by=["rejected_for"],
        codec=codec,
    )
