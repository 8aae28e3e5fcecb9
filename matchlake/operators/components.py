"""Distributed connected components for graphs of any size.

Each iteration contracts the edges within each partition, then removes converged components from the working set.
The rest go through one large-star and one small-star step (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014), so the number of iterations is logarithmic in the graph size. Each step is an aggregation and a join;
a node's adjacency list is never collected in one place.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.scratch import materialize


def connected_components(
    edges: DataFrame, edges_in_memory: int = 2_000_000
) -> DataFrame:
    """Map each `node` to its `component`, identified by the component's minimum node.

    `edges` must have two non-null columns of the same type: a sortable scalar or a struct of sortable scalars. The
    minimum node of a component has no output row, so use a left join and coalesce to the node itself. Convergence is
    fastest when edges are partitioned by neighbourhood.
    """
    active_edges = edges.toDF("node", "component")
    converged = []
    while True:
        stars = materialize(_merge_within_partitions(active_edges, edges_in_memory))
        active_centres = materialize(_find_overlapping_star_centres(stars))
        if active_centres.isEmpty():
            return reduce(DataFrame.unionByName, converged, stars.distinct())
        converged.append(
            stars.join(active_centres, "component", "left_anti").distinct()
        )
        active_edges = _small_star(
            _large_star(stars.join(active_centres, "component", "left_semi"))
        )


def _find_overlapping_star_centres(stars: DataFrame) -> DataFrame:
    """Return the centres of stars that share a node with another star and so have not converged."""
    members = stars.selectExpr(
        "explode(array(node, component)) AS node", "component"
    ).distinct()
    shared_nodes = members.groupBy("node").count().filter("count > 1")
    return (
        members.join(shared_nodes, "node", "left_semi").select("component").distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbour."""
    parents = _min_neighbours(edges).withColumnRenamed("node", "component")
    rewired = edges.join(parents, "component", "left").select(
        "node", F.coalesce("least", "component").alias("component")
    )
    return rewired.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    rewire_exprs = (
        "IF(component = least, node, component) AS node",
        "least AS component",
    )
    return (
        edges.join(_min_neighbours(edges), "node").selectExpr(*rewire_exprs).distinct()
    )


def _merge_within_partitions(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    """Contract each chunk of about `edges_in_memory` edges into stars, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            n_edges += len(batch)
            if n_edges >= edges_in_memory:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer, n_edges = [], 0
        if n_edges:
            yield _contract_to_stars(pa.concat_batches(buffer))

    return edges.mapInArrow(contract_partition, edges.schema.toNullable())


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Link every node directly to the minimum node of its component, using union-find."""
    endpoints = pa.concat_arrays(
        [edges["node"], edges["component"].cast(edges["node"].type)]
    )
    nodes, codes = _factorize(endpoints)
    src, dst = np.split(codes, 2)
    parents = np.arange(len(nodes))
    while (parents[src] != parents[dst]).any():
        np.minimum.at(
            parents,
            np.maximum(parents[src], parents[dst]),
            np.minimum(parents[src], parents[dst]),
        )
        while (parents[parents] != parents).any():
            parents = parents[parents]
    non_roots = np.flatnonzero(parents != np.arange(len(parents)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "component": nodes.take(parents[non_roots])}
    )


def _factorize(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them. Structs compare field by field."""
    codes = np.zeros(len(values), dtype=np.int64)
    for field in values.flatten() if pa.types.is_struct(values.type) else [values]:
        ranks = pc.rank(field, tiebreaker="dense").to_numpy().astype(np.int64)
        _, first_indices, codes = np.unique(
            codes * (len(values) + 1) + ranks, return_index=True, return_inverse=True
        )
    return values.take(first_indices), codes
