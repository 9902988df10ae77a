"""Group, pair and remove near duplicates by the exact Jaccard similarity of their shingles.

Identical sets are deduplicated first. The distinct sets are assigned to neighbourhoods, where
R-trees of count vectors generate candidate pairs that are verified against the full sets. No step
loses pairs to capping or sampling.

A text's set is its distinct shingles after ASCII lowercasing. A text with fewer words than a
shingle forms a single shingle. Null texts and texts without words never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.expressions import column_map, aliased_columns
from quotemill.llm.jaccard.components import connected_components
from quotemill.llm.jaccard.neighbourhoods import (
    SimilarityConfig,
    find_neighbourhoods,
    sketch_sets,
)
from quotemill.llm.jaccard.tiles import Tiling
from quotemill.llm.support.arrays import as_lists
from quotemill.llm.support.blocks import map_blocks
from quotemill.llm.support.documents import row_key, alias_other_columns, select_texts
from quotemill.llm.support.scratch import ScratchDirectory
from quotemill.llm.support.skew import skew_join_totals

DEFAULT_SIMILARITY = SimilarityConfig(shingle_words=5, percent=80)
TILE_WEIGHT = 1 << 20


def _min_row_key(key: str) -> str:
    """Build a SQL aggregate for the row key with the smallest id (nulls last, ties by text hash)."""
    return f"min_by({key}, struct({key}.doc_id IS NULL, {key}))"


class _SelfJoin:
    """Materialised intermediate tables shared by the public operators."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        tile_weight: int,
        scratch: ScratchDirectory,
    ):
        texts = select_texts(docs).select(row_key(), "text")
        self.rows = scratch.keep(sketch_sets(texts, similarity, scratch), "rows")
        sketch_aggs = {
            name: f"any_value({name})" for name in ("size", "front", "quota")
        }
        distinct_sets = (
            self.rows.filter("size > 0")
            .groupBy("digest")
            .agg(
                *aliased_columns(
                    row_key=_min_row_key("row_key"), copies="count(*)", **sketch_aggs
                )
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        self.sets = scratch.keep(distinct_sets, "sets")

        neighbourhoods = find_neighbourhoods(self.sets, scratch)
        members = scratch.keep(
            neighbourhoods.join(self.sets.select("node", "size"), "node"), "members"
        )
        member_keys = self.sets.select("row_key", "node").join(
            members, "node", "left_semi"
        )
        shingles = map_blocks(
            texts.join(member_keys.hint("shuffle_hash"), "row_key").dropDuplicates(
                ["node"]
            ),
            lambda block, batch: (batch["node"], as_lists(*similarity.sets_of(block))),
            "node long, shingles array<long>",
        )
        shingles = scratch.keep(shingles, "shingles")
        self.tiling = Tiling(members, shingles, similarity.percent, tile_weight)


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, tile_weight: int
) -> DataFrame:
    """Return each row's key and set size, with its component's representative key and row count."""
    with ScratchDirectory(docs.sparkSession) as scratch:
        self_join = _SelfJoin(docs, similarity, tile_weight, scratch)
        edges = scratch.keep(self_join.tiling.first_links(), "links")
        components = connected_components(edges, scratch)
        if not self_join.tiling.crowded().isEmpty():
            missed_edges = scratch.keep(
                self_join.tiling.remaining_links(components), "missed-links"
            )
            if not missed_edges.isEmpty():
                edges = missed_edges.select("a", "b").union(components)
                components = connected_components(edges, scratch)

        labelled_sets = self_join.sets.join(components, "node", "left").select(
            "digest",
            "row_key",
            "copies",
            *aliased_columns(component="coalesce(component, node)"),
        )
        representatives = labelled_sets.groupBy("component").agg(
            *aliased_columns(leader=_min_row_key("row_key"), members="sum(copies)")
        )
        by_digest = skew_join_totals(
            labelled_sets, representatives, "component"
        ).select("digest", "leader", "members")
        rows = self_join.rows.join(by_digest, "digest", "left").select(
            "row_key",
            "size",
            *aliased_columns(leader="nvl(leader, row_key)", members="nvl(members, 1)"),
        )
        return ScratchDirectory(docs.sparkSession).keep(rows, "near-duplicates")


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for every row.

    Each connected component of the similarity graph is identified by its smallest non-null
    ``doc_id``. Rows are connected only by their texts, never by a shared id. The cost of a cluster
    of near duplicates scales with its number of rows, not its number of pairs. ``tile_weight``
    bounds the shingles that a task holds in memory and does not affect the result.
    """
    return _assign_components(docs, similarity, tile_weight).select(
        *aliased_columns(
            doc_id="row_key.doc_id",
            n_shingles="size",
            component_id="leader.doc_id",
            component_size="members",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all columns.

    Rows with the same id and text are duplicates even if the text has no words. The one that sorts
    first by its remaining columns is kept.
    """
    duplicates = _assign_components(docs, similarity, tile_weight).filter(
        "row_key <> leader"
    )
    rows = alias_other_columns(docs)
    dedup_window = Window.partitionBy("row_key").orderBy(
        F.to_json(F.struct(*rows.drop("text").columns))
    )
    return (
        rows.select("*", row_key())
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
        .join(duplicates.select("row_key"), "row_key", "left_anti")
        .select(rows.columns)
        .toDF(*docs.columns)
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_weight: int = TILE_WEIGHT,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    A set is identified by its smallest ``doc_id``. The pairs have ``set_a``, ``set_b`` and
    ``similarity``, with ``set_a <= set_b``. The mapping has ``doc_id`` and ``set_id`` for every row
    with at least one word.
    """
    output_dir = ScratchDirectory(docs.sparkSession)
    with ScratchDirectory(docs.sparkSession) as scratch:
        self_join = _SelfJoin(docs, similarity, tile_weight, scratch)
        set_ids = self_join.sets.withColumns(column_map(set_id="row_key.doc_id"))
        edges = self_join.tiling.all_links()
        for side in ("a", "b"):
            edges = edges.join(
                set_ids.selectExpr(f"node AS {side}", f"set_id AS id_{side}"), side
            )
        pair_columns = aliased_columns(
            set_a="least(id_a, id_b)", set_b="greatest(id_a, id_b)"
        )
        membership = self_join.rows.selectExpr("digest", "row_key.doc_id").join(
            set_ids, "digest"
        )
        return (
            output_dir.keep(edges.select(*pair_columns, "similarity"), "links"),
            output_dir.keep(membership.select("doc_id", "set_id"), "membership"),
        )
