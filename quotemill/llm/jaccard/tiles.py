"""Self-join the sets in each neighbourhood, splitting large ones into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.functions.expressions import column_map, aliased_columns
from quotemill.llm.jaccard.rtree import (
    CountVectorRTree,
    count_vectors,
    meets_jaccard_threshold,
)
from quotemill.llm.support.arrays import flatten_list_array
from quotemill.llm.support.blocks import Columns, iter_sorted_groups, map_partitions
from quotemill.llm.support.skew import skew_join_totals

EDGE_SCHEMA = "a long, b long, similarity double"
# Fixed overhead added to each set's shingle count. It bounds the number of sets in a tile.
SET_WEIGHT = 512
EDGES_PER_BATCH = 65_536


@dataclass(frozen=True)
class Tiling:
    """Assigns ``members`` (anchor, node, size, skipped) to tiles and joins their ``shingles``."""

    members: DataFrame
    shingles: DataFrame
    percent: int
    tile_weight: int

    def _tiles_for(self, multiplier: str = "1") -> str:
        return f"CAST(ceil(sum((size + {SET_WEIGHT}) * {multiplier}) / {self.tile_weight}) AS INT)"

    def crowded(self) -> DataFrame:
        """Return the anchors whose sets do not fit in one tile, with the number of tiles needed."""
        tile_counts = self.members.groupBy("anchor").agg(
            *aliased_columns(tiles=self._tiles_for())
        )
        return tile_counts.filter("tiles > 1")

    def first_links(self) -> DataFrame:
        """Return the edges of a spanning forest for each tile, in time linear in the number of sets.

        This fully resolves single-tile neighbourhoods. In an oversized neighbourhood, each set is
        hashed to two tiles, so tiles overlap and a large near-duplicate cluster forms one component.
        """
        tile_exprs = ", ".join(
            f"pmod(hash(node, anchor, {salt}), 2 * tiles)" for salt in (1, 2)
        )
        assignments = skew_join_totals(
            self.members, self.crowded(), "anchor", "left"
        ).selectExpr(
            "*",
            f"explode(nvl2(tiles, array_distinct(array({tile_exprs})), array(0))) AS tile",
        )
        return self._join(
            assignments.withColumns(column_map(label="node")), spanning=True
        )

    def remaining_links(self, components: DataFrame) -> DataFrame:
        """Return cross-component edges that ``first_links`` missed in oversized neighbourhoods.

        Sets in a neighbourhood's largest component need not be compared with each other again. Every
        other set is flagged ``stray`` and paired with all sets, so no connection is lost.
        """
        labelled = (
            skew_join_totals(self.members, self.crowded(), "anchor", "left_semi")
            .join(components, "node", "left")
            .withColumns(column_map(label="coalesce(component, node)"))
        )
        component_sizes = labelled.groupBy("anchor", "label").count()
        largest = component_sizes.groupBy("anchor").agg(
            *aliased_columns(main="max_by(label, struct(count, label))")
        )
        flagged = skew_join_totals(labelled, largest, "anchor").selectExpr(
            "*", "label <> main AS stray"
        )
        return self._join(self._strays_against_all(flagged), spanning=True)

    def all_links(self) -> DataFrame:
        """Return every similar pair once. A cluster of n near duplicates has about n * n / 2 pairs."""
        flagged = self.members.withColumns(column_map(label="node", stray="true"))
        return self._join(self._strays_against_all(flagged), spanning=False).distinct()

    def _strays_against_all(self, flagged: DataFrame) -> DataFrame:
        """Bucket ``stray`` and other sets into half tiles; pair each stray bucket with every bucket."""
        bucket_counts = flagged.groupBy("anchor").agg(
            *aliased_columns(
                strays=self._tiles_for("if(stray, 2, 0)"),
                others=self._tiles_for("if(stray, 0, 2)"),
            )
        )
        own_bucket = (
            "if(stray, pmod(hash(node), strays), strays + pmod(hash(node), others))"
        )
        partner_bucket = "explode(sequence(0, strays + if(stray, others, 0) - 1))"
        return (
            skew_join_totals(flagged, bucket_counts.filter("strays > 0"), "anchor")
            .selectExpr("*", f"{own_bucket} AS own", f"{partner_bucket} AS partner")
            .withColumns(
                column_map(
                    tile="shiftleft(bigint(least(own, partner)), 32) + own + partner"
                )
            )
        )

    def _join(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        percent, keys = self.percent, ["anchor", "tile"]

        def join_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            tiles = (
                tile for tile in iter_sorted_groups(batches, keys) if len(tile) > 1
            )
            edges = (
                edge
                for tile in tiles
                for edge in find_tile_edges(tile, percent, spanning)
            )
            return (
                [*zip(*chunk, strict=True)] for chunk in batched(edges, EDGES_PER_BATCH)
            )

        tiles = assignments.select(*keys, "node", "label", "skipped").join(
            self.shingles, "node"
        )
        sorted_tiles = tiles.repartition(*keys).sortWithinPartitions(keys)
        return map_partitions(sorted_tiles, join_tiles, EDGE_SCHEMA)


def find_tile_edges(
    tile: pa.RecordBatch, percent: int, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    """Index a tile's sets in an R-tree, self-join it and verify the candidate pairs.

    With ``spanning``, sets that are already connected are not compared, so a tile yields fewer edges
    than it has sets.
    """
    tokens, offsets = flatten_list_array(tile["shingles"])
    sets = np.split(tokens, offsets[1:-1])
    nodes = tile["node"].to_pylist()
    labels = tile["label"].to_numpy().copy()
    tree = CountVectorRTree(
        count_vectors(tokens, offsets), np.diff(offsets) - tile["skipped"].to_numpy()
    )
    for a, b in tree.candidates(percent, labels):
        if labels[a] == labels[b]:
            continue
        size_sum = len(sets[a]) + len(sets[b])
        overlap = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        if meets_jaccard_threshold(overlap, size_sum, percent):
            yield min(nodes[a], nodes[b]), max(nodes[a], nodes[b]), overlap / (
                size_sum - overlap
            )
            if spanning:
                labels[labels == labels[b]] = labels[a]
