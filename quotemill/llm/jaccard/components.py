"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.functions.expressions import aliased_columns, explode_structs, struct
from quotemill.llm.support.blocks import Columns, map_partitions
from quotemill.llm.support.scratch import ScratchDirectory
from quotemill.llm.support.skew import skew_join_totals


def connected_components(
    input_edges: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to the smallest node in its ``component``.

    The smallest node has no row of its own. Each iteration is materialised, and a component of n
    nodes takes O(log^2 n) iterations. Adjacency lists are never collected: neighbours are only
    reduced to a minimum, which is partially aggregated before the shuffle.
    """
    edges = scratch.keep(_contract_batches(input_edges).distinct(), "edges")
    while not _has_converged(edges):
        edges = scratch.keep(_small_star(_large_star(edges)), "edges")
    return edges.selectExpr("high AS node", "low AS component")


def _contract_batches(edges: DataFrame) -> DataFrame:
    """Contract each component within a batch of edges into a star, which saves most iterations."""

    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            nodes, endpoints = np.unique([batch["a"], batch["b"]], return_inverse=True)
            roots = np.arange(len(nodes))
            while (unmerged := roots[endpoints[0]] != roots[endpoints[1]]).any():
                root_pairs = roots[endpoints[:, unmerged]]
                np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
                while ((grandparents := roots[roots]) != roots).any():
                    roots = grandparents
            is_leaf = nodes[roots] < nodes
            yield nodes[is_leaf], nodes[roots][is_leaf]

    return map_partitions(edges.select("a", "b"), contract, "high long, low long")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node is either only a star centre or a leaf of exactly one star."""
    leaf = struct(node="high", leaf="1")
    centre = struct(node="low", leaf="0")
    roles = edges.select(explode_structs([leaf, centre])).groupBy("node")
    return (
        roles.agg(*aliased_columns(roles="sum(leaf) + max(1 - leaf)"))
        .filter("roles > 1")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(*aliased_columns(smallest="min(low)"))
        .toDF("low", "smallest")
    )
    joined = skew_join_totals(edges, min_neighbours, "low", "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(*aliased_columns(smallest="min(low)"))
    joined = skew_join_totals(edges, min_neighbours, "high")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()
