"""Identity resolution: cluster records or ids that refer to the same person using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat_ws, count, explode, expr

from staffweave.functions.text import email_key
from staffweave.model import REVIEW_POINTERS
from staffweave.operators.components import connected_components
from staffweave.operators.pick import first_per_key, last_per_key
from staffweave.operators.rows import drop_null_rows
from staffweave.operators.skew import hot_keys, salted_lookup
from staffweave.plans.golden import record_order
from staffweave.storage import materialize, releases_intermediates


@releases_intermediates
def record_clusters(personnel: DataFrame) -> DataFrame:
    """Cluster records by shared namespaced id or email, and label each with its cluster's first record."""
    clustered = materialize(_assign_clusters(personnel))
    clusters = first_per_key(
        clustered.drop("employee_id"),
        "cluster",
        record_order(),
        cluster_size=count("*"),
    )
    representatives = clusters.withColumnsRenamed(
        {"source_system": "cluster_source_system", "row_no": "cluster_row_no"}
    )
    return salted_lookup(clustered, representatives, "cluster").drop("cluster")


def cluster_ids(personnel: DataFrame) -> DataFrame:
    """Map each namespaced `employee_id` to the smallest id in its `cluster`. Records without an id only link others."""
    return (
        _assign_clusters(personnel).select("employee_id", "cluster").dropna().distinct()
    )


def _assign_clusters(personnel: DataFrame) -> DataFrame:
    """Label each record with the smallest node in its `cluster`. Ids are uppercase, so they sort before other nodes.

    Records with the same id share a node, and nodes with the same email are linked to a single hub node.
    The number of edges is therefore linear in the number of nodes that share an email.
    """
    node = coalesce(
        "employee_id", concat_ws(":", "source_system", col("row_no").cast("string"))
    )
    records = materialize(
        personnel.select(
            "source_system",
            "row_no",
            "employee_id",
            node.alias("node"),
            email_key().alias("key"),
        )
    )
    with_email = records.filter("key != ''").select("key", "node", "row_no")
    hubs = (
        with_email.groupBy("key")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .filter("hub != last")
    )
    edges = (
        salted_lookup(with_email, hubs, "key", "inner")
        .filter("node != hub")
        .select("node", "hub")
        .distinct()
    )

    with_component = salted_lookup(records, connected_components(edges), "node")
    return with_component.selectExpr(
        "source_system", "row_no", "employee_id", "coalesce(component, node) AS cluster"
    )


def build_review_cases(pairs: DataFrame) -> DataFrame:
    """Group connected review pairs into cases, with one row per employee. Pairs with a null id are dropped."""
    id_cols = ["record_1_id", "record_2_id"]
    pairs = materialize(pairs.select(*id_cols, "similarity_score")).dropna(
        subset=id_cols
    )
    members = connected_components(pairs.select(*id_cols)).toDF(
        "employee_id", "case_id"
    )
    employee_stats = (
        pairs.select(explode(array(*id_cols)).alias("employee_id"), "similarity_score")
        .groupBy("employee_id")
        .agg(
            count("*").alias("own_pairs"), F.max("similarity_score").alias("best_score")
        )
        .join(members, "employee_id")
    )
    cases = employee_stats.groupBy("case_id").agg(
        count("*").alias("case_size"), expr("sum(own_pairs) DIV 2 AS case_pairs")
    )
    with_case_stats = salted_lookup(
        employee_stats, cases, "case_id", hot=hot_keys(members, "case_id")
    )
    return with_case_stats.select(
        "employee_id", "case_id", "case_size", "case_pairs", "best_score"
    )


def resolve_confirmed_persons(reviews: DataFrame, personnel: DataFrame) -> DataFrame:
    """Map each namespaced id to the smallest id that HR has confirmed, directly or transitively, as the same person.

    The latest decision on a pair applies. A rejection removes only that edge; other confirmations may still link the ids.
    """
    decisions = reviews.filter("same_person IS NOT NULL")
    edges = last_per_key(
        decisions, list(REVIEW_POINTERS.values()), ["reviewed_at", "review_id"]
    ).filter("same_person")
    for source, row_no_col in REVIEW_POINTERS.items():
        ids = (
            personnel.filter(col("source_system") == source)
            .select("row_no", "employee_id")
            .toDF(row_no_col, source)
        )
        edges = salted_lookup(
            edges, ids, row_no_col, "inner", hot=hot_keys(decisions, row_no_col)
        )

    components = connected_components(edges.select(*REVIEW_POINTERS)).toDF(
        "employee_id", "person_id"
    )
    with_counts = salted_lookup(
        components, components.groupBy("person_id").count(), "person_id"
    )
    all_ids = drop_null_rows(personnel.select("employee_id"), "employee_id").distinct()
    return all_ids.join(with_counts, "employee_id", "left").selectExpr(
        "employee_id",
        "coalesce(person_id, employee_id) AS person_id",
        "coalesce(count, 1) AS person_ids",
    )
