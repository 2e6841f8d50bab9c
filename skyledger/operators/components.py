"""Connected components of a graph."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from skyledger.operators.joins import lookup_join
from skyledger.operators.sizes import materialize_with_size, renamed
from skyledger.sources.scratch import materialize
from skyledger.sources.shipping import ship_library

# Number of Arrow batches of edges that a task contracts at a time, which bounds its memory use.
BATCHES_PER_CHUNK = 100


def relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each value of ``column`` that matches a ``node`` in ``mapping`` with its ``component``."""
    mapped = lookup_join(
        df, renamed(mapping, node=column, component="_target"), [column], "left"
    )
    return mapped.withColumn(column, coalesce("_target", column)).drop("_target")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` that an edge (``a``, ``b``) connects to another node.

    Node ids are numbers or strings, and each component is labelled with one of its nodes. Uses randomised contraction
    (Bögeholz, Brand and Todor, 2020): every node merges into the node with the lowest hash that it is known to be
    connected to, which shrinks any graph by a constant factor per iteration. Each task resolves whole paths among its
    local edges, so a graph whose neighbours have similar ids needs only a few iterations.
    """
    ship_library(edges.sparkSession)
    mappings = []
    edges = _simplify_edges(edges)
    while not edges.isEmpty():
        local_components = _find_local_components(
            edges.repartitionByRange("a", "b"), seed=len(mappings)
        )
        min_rank_component = F.min(struct("rank", "component"))["component"].alias(
            "component"
        )
        mappings.append(
            materialize_with_size(
                local_components.groupBy("node").agg(min_rank_component)
            )
        )
        edges = _simplify_edges(
            relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        )

    if not mappings:
        return edges.toDF("node", "component")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = materialize_with_size(relabel(mapping, "component", labels))
    return labels


def find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the lowest reachable node for each node in ``range(num_nodes)``. ``edges`` has one edge per column."""
    roots = np.arange(num_nodes)
    while (edges[0] != edges[1]).any():
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Within each chunk of edges, set the ``component`` of every ``node`` to its connected node of lowest ``rank``."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            endpoints = pa.concat_arrays(
                [batch[endpoint] for endpoint in ("a", "b") for batch in chunk]
            )
            node_indices = (
                endpoints.field("node").dictionary_encode().indices.to_numpy()
            )
            # Index nodes in rank order, so that merging each tree into the smaller root yields the lowest rank.
            _, first_seen, node_indices = np.unique(
                np.rec.fromarrays([endpoints.field("rank"), node_indices]),
                return_index=True,
                return_inverse=True,
            )
            roots = find_component_roots(len(first_seen), node_indices.reshape(2, -1))
            columns = [
                endpoints.field("node").take(first_seen),
                *endpoints.take(first_seen[roots]).flatten(),
            ]
            yield pa.record_batch(columns, names=["node", "component", "rank"])

    ranked_endpoints = [
        struct(
            col(endpoint).alias("node"), xxhash64(endpoint, lit(seed)).alias("rank")
        ).alias(endpoint)
        for endpoint in "ab"
    ]
    node_type = dict(edges.dtypes)["a"]
    return edges.select(*ranked_endpoints).mapInArrow(
        contract_partition, f"node {node_type}, component {node_type}, rank bigint"
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the undirected edges and materialize the result."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return materialize(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )
