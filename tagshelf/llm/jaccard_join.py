"""Exact Jaccard similarity self-join on word shingles, returning clusters and link counts instead of pairs.

1. Deduplicate identical shingle sets and compute prefix-filter signatures for each (``shingles``, ``signatures``).
2. The lowest ``set_id`` with a given signature is that signature's *leader*. All sets whose signatures have the same
   leader form a *candidate group*, so any two sets that share a signature also share a group.
3. A *clique* is a subset of a group that needs no pairwise comparison: either the members that are similar enough to
   the leader, or members that all belong to the same earlier group. The largest clique is the group's *core*.
4. Compare the remaining members with the whole group in tiles of bounded size. Each tile returns one row per linked
   member, with its link count and a representative set from its connected component.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagshelf.functions.values import total
from tagshelf.llm.arrays import find_run_offsets
from tagshelf.llm.corpus import (
    checkpoint_and_clean_shuffle,
    join_group_aggregates,
    select_documents,
)
from tagshelf.llm.shingles import shingle_documents
from tagshelf.llm.signatures import PrefixFilterScheme
from tagshelf.llm.tasks import ColumnBatch, map_groups
from tagshelf.operators.components import connected_components
from tagshelf.operators.joins import join_lookup, repartition_by_hash

_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and partitioning settings. Only ``shingle_words`` and ``threshold`` affect the result.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text produces a single shingle of all its words.
        threshold: Minimum Jaccard similarity for two sets to be linked.
        class_limits: Upper bounds of the shingle frequency classes. Shingles that occur in at most the first number
            of sets are indexed individually, those up to the second in pairs, and so on.
        block_bytes: Approximate amount of text that a task shingles at a time.
        tile_sets, tile_shingles: Approximate maximum number of sets and shingles on each side of a tile.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = (32, 1024)
    block_bytes: int = 8 << 20
    tile_sets: int = 512
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction for integer comparison, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (the number of linked rows) for each row.

    Texts are split on ASCII whitespace, ASCII letters are lowercased, and shingles are compared by 64-bit hash.
    ``component_id`` is the smallest ID in the row's connected component, including its own, with nulls last. Texts
    that are null or have no words are never linked. Identical rows are linked like any other duplicates, and other
    columns are ignored.

    Exact link counts take time quadratic in the size of a candidate group, unless its members are highly similar.
    ``drop_near_duplicates`` needs no counts, so it is linear for groups whose members all link to the leader.
    """
    clustered = _cluster_documents(docs, config, count_links=True).withColumn(
        "repeat", F.expr("explode(sequence(1, rows))")
    )
    return clustered.selectExpr(
        "doc.doc_id", "size AS n_shingles", "first.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each ``jaccard_join`` component, with all its columns.

    Rows with the same ID and text are deduplicated even if they have no words.
    """
    canonical_docs = (
        _cluster_documents(docs, config, count_links=False)
        .filter("doc = first")
        .select("doc")
        .distinct()
    )
    return select_documents(docs, canonical_docs).select("row.*")


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return ``doc``, ``rows``, ``size``, ``first`` (the component's smallest key) and, optionally, ``n_links``."""
    scheme = PrefixFilterScheme(config.ratio, config.class_limits)
    shingled = shingle_documents(docs, config.shingle_words, scheme, config.block_bytes)
    sets = (
        shingled.filter("size > 0")
        .groupBy("set_id")
        .agg(F.sum("rows").alias("copies"), F.min("doc").alias("doc"))
    )

    # Jaccard distance obeys the triangle inequality, so sets within half the maximum distance of a leader are all
    # linked to each other. If only components are needed, a link to the leader is sufficient.
    members = _build_candidate_groups(
        shingled, (1 + config.ratio) / 2 if count_links else config.ratio
    )
    edges = checkpoint_and_clean_shuffle(_find_similarity_edges(members, config))
    components = connected_components(edges.selectExpr("set_id AS vertex", "neighbour"))

    link_counts = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
    sets = sets.join(link_counts, "set_id", "left").join(
        components.toDF("set_id", "component"), "set_id", "left"
    )
    sets = sets.filter("copies > 1 OR component IS NOT NULL").selectExpr(
        "set_id",
        "doc",
        "nvl(component, set_id) AS component",
        "copies - 1 + nvl(links, 0) AS n_links",
    )
    sets = join_group_aggregates(
        checkpoint_and_clean_shuffle(sets), "component", F.min("doc").alias("first")
    )
    sets = checkpoint_and_clean_shuffle(sets.select("set_id", "first", "n_links"))
    clustered = join_lookup(
        shingled.select("doc", "rows", "size", "set_id"), sets, ["set_id"], "left"
    )
    clustered = clustered.selectExpr(
        "doc", "rows", "size", "nvl(first, doc) AS first", "nvl(n_links, 0) AS n_links"
    )
    return clustered if count_links else clustered.drop("n_links")


def _build_candidate_groups(
    shingled: DataFrame, clique_threshold: Fraction
) -> DataFrame:
    """Materialize one row per ``leader`` and set, with the set's ``clique``, if any, and its ``earlier`` groups.

    A pair is counted only in the first group that contains both sets, so a clique is identified by the first leader
    of its members.
    """
    postings = shingled.select("set_id", F.explode("signatures").alias("signature"))
    min_max_ids = F.min("set_id").alias("leader"), F.max("set_id").alias("last")
    shared_postings = join_group_aggregates(
        postings, "signature", *min_max_ids, having="leader < last"
    )
    leaders = shared_postings.select("set_id", "leader").distinct().groupBy("set_id")
    leaders = checkpoint_and_clean_shuffle(
        leaders.agg(F.expr("sort_array(collect_list(leader)) AS leaders"))
    )

    sets = shingled.filter("size > 0").groupBy("set_id")
    sets = sets.agg(
        *map(
            F.expr,
            [
                "sum(rows) AS copies",
                "max(size) AS size",
                "any_value(shared, true) AS shared",
            ],
        )
    )
    sets = checkpoint_and_clean_shuffle(sets.join(leaders, "set_id"))
    members = sets.selectExpr("*", "posexplode(leaders) AS (place, leader)")
    leader_sets = sets.filter("array_contains(leaders, set_id)")
    leader_sets = leader_sets.selectExpr(
        "set_id AS leader", "size AS leader_size", "shared AS leader_shared"
    )
    leader_pairs = join_lookup(members, leader_sets, ["leader"])
    overlap = F.expr("size(array_intersect(shared, leader_shared))")
    size_sum = F.expr("size + leader_size")
    is_near_leader = F.expr("set_id = leader") | _meets_jaccard_threshold(
        overlap.cast("long"), size_sum, clique_threshold
    )
    earlier_groups = F.expr(
        "transform(slice(leaders, 1, place), other -> xxhash64(other)) AS earlier"
    )
    clique = F.when(F.expr("place > 0") | is_near_leader, F.col("leaders")[0]).alias(
        "clique"
    )
    return checkpoint_and_clean_shuffle(
        leader_pairs.select(
            "leader", "set_id", "copies", "size", "shared", earlier_groups, clique
        )
    )


def _find_similarity_edges(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges from ``set_id`` to a ``neighbour`` in the same component.

    ``links`` counts links to documents with a different shingle set.
    """
    tile_fraction = (
        f"least(greatest(size / {config.tile_shingles}, 1 / {config.tile_sets}), 1)"
    )
    cliques = members.groupBy("leader", "clique").agg(
        F.expr(f"sum({tile_fraction}) AS share"), total("copies")
    )
    core = F.expr(
        "max(struct(share, clique, copies)) FILTER (WHERE clique IS NOT NULL) AS core"
    )
    groups = cliques.groupBy("leader").agg(
        core, F.sum("share").alias("share"), F.count("*").alias("parts")
    )
    non_core_sides = (
        "if(parts > 1, greatest(ceil(share - core.share), 1), 0) AS outer_sides"
    )
    groups = checkpoint_and_clean_shuffle(
        groups.selectExpr(
            "leader", "core", "ceil(core.share) AS core_sides", non_core_sides
        )
    )
    members = join_lookup(members, groups, ["leader"]).withColumn(
        "in_core", F.expr("clique <=> core.clique")
    )
    core_edges = members.filter("in_core AND clique = leader")
    core_edges = core_edges.selectExpr(
        "set_id", "leader AS neighbour", "core.copies - copies AS links"
    )

    side = "if(in_core, outer_sides, 0) + pmod(xxhash64(set_id), if(in_core, core_sides, outer_sides)) AS side"
    other_side = (
        "explode(sequence(0, outer_sides + if(in_core, 0, core_sides) - 1)) AS facing"
    )
    tile_key = "struct(leader, least(side, facing) AS low, greatest(side, facing) AS high) AS tile"
    tiles = members.filter("outer_sides > 0").selectExpr("*", side, other_side)
    tiles = repartition_by_hash(
        tiles.selectExpr(
            tile_key, "side", "facing", "set_id", "copies", "size", "shared", "earlier"
        ),
        "tile",
    )
    verify = partial(_verify_tile, threshold=config.ratio)
    return core_edges.unionByName(
        map_groups(tiles, "tile", verify, "set_id binary, neighbour binary, links long")
    )


def _meets_jaccard_threshold(overlap, size_sum, threshold: Fraction):
    """Check whether Jaccard similarity is at least ``threshold``. Accepts Spark columns or NumPy arrays."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _verify_tile(tile: pa.Table, threshold: Fraction) -> ColumnBatch:
    sides, other_sides, sizes, doc_counts = (
        tile[name].to_numpy() for name in ("side", "facing", "size", "copies")
    )
    adjacency = _meets_jaccard_threshold(
        _compute_overlap_matrix(tile["shared"]), sizes[:, None] + sizes, threshold
    )
    adjacency &= (sides[:, None] == other_sides) & (
        _compute_overlap_matrix(tile["earlier"]) == 0
    )
    np.fill_diagonal(adjacency, False)

    linked_rows = np.flatnonzero(adjacency.any(axis=1))
    roots = np.full(len(tile), -1)
    for root in linked_rows:
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    set_ids = tile["set_id"]
    return {
        "set_id": set_ids.take(linked_rows),
        "neighbour": set_ids.take(roots[linked_rows]),
        "links": adjacency[linked_rows] @ doc_counts,
    }


def _compute_overlap_matrix(sets: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose in column blocks.

    Only the off-diagonal entries are meaningful.
    """
    values = pc.list_flatten(sets).to_numpy()
    order = np.argsort(values)
    value_counts = np.diff(find_run_offsets(values[order]))
    rows = np.repeat(np.arange(len(sets)), pc.list_value_length(sets).to_numpy())[order]
    rows = rows[np.repeat(value_counts > 1, value_counts)]
    value_counts = value_counts[value_counts > 1]
    columns = np.repeat(np.arange(len(value_counts)), value_counts)

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    block_width = _MAX_MATRIX_CELLS // len(sets)
    for start in range(0, len(value_counts), block_width):
        block_slice = slice(*np.searchsorted(columns, [start, start + block_width]))
        block = np.zeros(
            (len(sets), min(block_width, len(value_counts) - start)), np.float32
        )
        block[rows[block_slice], columns[block_slice] - start] = 1
        overlaps += (block @ block.T).astype(np.int64)
    return overlaps
