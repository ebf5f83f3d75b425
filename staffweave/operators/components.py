"""Connected components of a graph represented as an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from staffweave.operators.skew import salted_lookup
from staffweave.session import register_pickle_by_value
from staffweave.storage import (
    keep_only,
    materialize,
    materialize_with_metrics,
    releases_intermediates,
)

register_pickle_by_value(__name__)

EDGES_PER_TASK = 250_000


@releases_intermediates
def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, identified by the component's smallest node.

    In each iteration, every task contracts a bounded partition of the edges to one root per local component. A node
    with different roots in different partitions connects those roots, and these edges form the much smaller graph
    for the next iteration. Edges are range-partitioned on both endpoints, so a node's edges stay together unless they
    alone fill a partition. Path lengths shrink geometrically. Each iteration is materialized to shared storage and
    released once it is no longer needed.
    """
    contractions = []
    current_edges = edges.toDF("node", "root").dropna()
    while True:
        current_edges, metrics = materialize_with_metrics(
            current_edges, edges=count("*")
        )
        num_tasks = max(1, math.ceil(metrics["edges"] / edges_per_task))
        symmetric = current_edges.union(
            current_edges.select("root", "node")
        ).repartitionByRange(num_tasks, "node", "root")
        local_roots = materialize(
            symmetric.mapInArrow(_find_local_roots, current_edges.schema)
        )
        if num_tasks == 1:
            break
        min_roots = local_roots.groupBy("node").agg(F.min("root").alias("lowest"))
        contractions.append(min_roots)
        keep_only(*contractions)
        conflicting_roots = local_roots.join(min_roots, "node").filter("root != lowest")
        current_edges = conflicting_roots.selectExpr(
            "root AS node", "lowest AS root"
        ).distinct()

    components = local_roots.toDF("node", "component")
    for min_roots in reversed(contractions):
        resolved = salted_lookup(
            min_roots, components.toDF("lowest", "component"), "lowest"
        )
        components = materialize(
            resolved.selectExpr("node", "coalesce(component, lowest) AS component")
        )
    return components


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    ).sort()
    endpoints = np.stack(
        [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
    )
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch([nodes, nodes.take(roots)], names=["node", "root"])
