"""Surrogate person keys that stay stable across exports as id clusters grow, shrink, merge and split.

A key is generated once, from the export number and the cluster's smallest id. In later exports, each key is matched to
the cluster that contains the most of its ids, and each cluster inherits the matched key with the largest overlap. As a
result, two people never share a key, and an identical export leaves all keys unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from staffweave.operators.pick import first_per_key
from staffweave.operators.skew import salted_lookup
from staffweave.sinks.versioned import VersionedTable
from staffweave.storage import materialize, scoped_intermediates


def propagate_keys(
    existing_keys: DataFrame, clusters: DataFrame, export_number: int
) -> DataFrame:
    """Return `old_key`, `new_key` and `status` (added, removed, kept or moved) for each `employee_id` in either table.

    `existing_keys` holds each id's `old_key`, and `clusters` the smallest id of its `cluster` in the new export. Ties
    are broken by smallest cluster id and by smallest key.
    """
    ids = materialize(existing_keys.join(clusters, "employee_id", "full"))
    overlaps = (
        ids.dropna()
        .groupBy("old_key", "cluster")
        .agg((-count("*")).alias("most_first"))
    )
    candidates = first_per_key(overlaps, "old_key", ["most_first", "cluster"])
    inherited_keys = first_per_key(
        candidates, "cluster", ["most_first", "old_key"]
    ).selectExpr("cluster", "old_key AS inherited")
    new_key = coalesce("inherited", concat(lit(f"{export_number}:"), "cluster"))
    status = when(col("old_key").isNull(), "added").when(new_key.isNull(), "removed")
    status = status.when(col("old_key") == new_key, "kept").otherwise("moved")
    keyed = salted_lookup(ids, inherited_keys, "cluster")
    return keyed.select(
        "employee_id", "old_key", new_key.alias("new_key"), status.alias("status")
    )


class PersonKeys(VersionedTable):
    """The persisted result of `propagate_keys` for the latest export. `new_key` is each id's current key."""

    @scoped_intermediates()
    def update(self, clusters: DataFrame) -> None:
        """Publish updated keys from the `cluster_ids` output of the next export."""
        existing_keys = (
            clusters.limit(0)
            if self.is_empty()
            else self.read().select("employee_id", "new_key").dropna()
        )
        self.publish(
            propagate_keys(
                existing_keys.toDF("employee_id", "old_key"),
                clusters,
                self.versions() + 1,
            )
        )
