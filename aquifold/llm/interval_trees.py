"""Merkle trees stored as node tables with nested-interval labels, using only built-in Spark functions.

Each node is labelled with its ``level`` and the half-open range ``[lo, hi)`` of leaf ranks it covers, so no pointers
are needed. A node's ancestors are the nodes whose intervals contain its own. Intervals on each level are aligned, so
ancestor lookup is an equi-join on level and rank bucket. A node's siblings cover the rest of its parent's interval.

Trees are built and traversed in bands of a few levels. Within a band, a node has at most ``TILE_NODES`` descendants,
which bounds the number of rows per group and per join key regardless of tree size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.operators.ranking import running_total, running_total_by_range
from aquifold.operators.sets import union_all
from aquifold.workspace import materialize_with_metric, materialize

TILE_NODES = 1_000
EMPTY_PROOF_SQL = (
    "cast(array() AS array<struct<left array<binary>, right array<binary>>>)"
)

_IS_ROOT_SQL = "hi - lo = width"


@dataclass(frozen=True)
class MerkleTrees:
    """A collection of Merkle trees stored in one DataFrame.

    ``nodes`` has the columns ``tree``, ``width`` (the tree's leaf count), ``level``, ``lo``, ``hi`` and ``digest``.
    Leaves are on level 0 and also have a ``key``. ``height`` is the maximum level of any tree.
    """

    nodes: DataFrame
    arity: int
    height: int

    @staticmethod
    def grow(
        leaves_df: DataFrame, arity: int, ranges: int | None = None
    ) -> MerkleTrees:
        """Build each ``tree`` by sorting its leaves by ``key`` and ``digest`` and hashing ``arity`` nodes per parent.

        A parent's digest is the SHA-256 of its children's concatenated hex digests. The last node on a level may have
        fewer children, possibly just one. ``ranges`` is the number of range partitions used to rank the leaves; by
        default it is derived from the leaf count.
        """
        if arity < 2:
            raise ValueError("a node must have room for two children")
        # The serial number is only a tiebreaker for otherwise identical leaves.
        sort_key_sql = (
            "struct(key, digest, monotonically_increasing_id() AS serial) AS place"
        )
        keyed_df = leaves_df.selectExpr("tree", sort_key_sql, "1 AS one")
        if ranges:
            ranked_df = running_total_by_range(
                materialize(keyed_df), ["tree"], "place", "one", ranges
            )
        else:
            ranked_df = running_total(keyed_df, ["tree"], "place", "one")
        label_exprs = (
            "group_total AS width",
            "0 AS level",
            "running_total - 1 AS lo",
            "running_total AS hi",
        )
        leaf_nodes_df = ranked_df.selectExpr(
            "tree", *label_exprs, "place.digest", "place.key"
        )
        leaf_nodes_df, max_width = materialize_with_metric(
            materialize, leaf_nodes_df, "coalesce(max(width), 0)"
        )

        band_dfs = [leaf_nodes_df]
        height = next(level for level in count() if arity**level >= max_width)
        for base_level in range(0, height, _compute_band_height(arity)):
            levels = range(
                base_level + 1,
                min(base_level + _compute_band_height(arity), height) + 1,
            )
            band_dfs.append(
                materialize(
                    _build_band(
                        band_dfs[-1].where(f"level = {base_level}"), levels, arity
                    )
                )
            )
        return MerkleTrees(union_all(*band_dfs), arity, height)

    @property
    def roots(self) -> DataFrame:
        return self.nodes.where(_IS_ROOT_SQL)

    def proofs(self, root_proofs_df: DataFrame | None = None) -> DataFrame:
        """Return an inclusion proof for every leaf: ``tree``, ``key``, ``digest``, ``root`` and the ``steps`` to the root.

        Each step holds the ``left`` and ``right`` sibling digests on one level. If given, ``root_proofs_df`` supplies
        additional ``steps`` per ``tree`` that continue from its root and are appended to its proofs.
        """
        roots_df = self.roots.withColumn("root", F.col("digest"))
        roots_df = (
            roots_df.withColumn("steps", F.expr(EMPTY_PROOF_SQL))
            if root_proofs_df is None
            else roots_df.join(root_proofs_df, "tree")
        )
        # The steps that each node contributes to the proofs of its descendant leaves.
        node_steps_df = union_all(self._with_siblings(), roots_df)
        resolved_dfs = []
        band_height = _compute_band_height(self.arity)
        for base_level in reversed(range(1, self.height + 1, band_height)):
            ancestors_df = union_all(
                node_steps_df.where(
                    F.col("level").between(base_level, base_level + band_height - 1)
                ),
                *resolved_dfs,
            )
            base_nodes_df = self.nodes.where(f"level = {base_level}").select(
                "tree", "level", "lo", "hi"
            )
            joined_df = self._attach(
                base_nodes_df,
                ancestors_df,
                range(base_level, min(base_level + band_height, self.height) + 1),
                "inner",
            )
            paths_df = joined_df.groupBy(*base_nodes_df.columns).agg(
                F.expr("sort_array(collect_list(ancestor)) AS way")
            )
            proof_exprs = (
                "flatten(way.steps) AS steps",
                "element_at(way, -1).root AS root",
            )
            resolved_dfs = [paths_df.selectExpr(*base_nodes_df.columns, *proof_exprs)]
        leaves_df = node_steps_df.where("level = 0")
        for parents_df in resolved_dfs:
            steps_col = F.expr(f"concat(steps, nvl(ancestor.steps, {EMPTY_PROOF_SQL}))")
            root_col = F.coalesce("ancestor.root", "root")
            leaves_df = self._attach(leaves_df, parents_df, [1], "left").withColumns(
                {"steps": steps_col, "root": root_col}
            )
        return leaves_df.select("tree", "key", "digest", "root", "steps")

    def _bucket(self, level: str) -> Column:
        """Return the index of the only node on ``level`` whose interval can contain rank ``lo``."""
        bucket_sizes_sql = ", ".join(
            f"{self.arity**power}L" for power in range(self.height + 2)
        )
        return F.expr(f"lo div array({bucket_sizes_sql})[{level}]")

    def _attach(
        self,
        nodes_df: DataFrame,
        ancestors_df: DataFrame,
        levels: Sequence[int],
        how: str,
    ) -> DataFrame:
        """Join each node to its ``ancestor`` on each of ``levels`` by interval containment, giving one row per pair."""
        exploded_df = nodes_df.withColumn("sought", F.explode(F.lit(list(levels))))
        exploded_df = exploded_df.withColumn("bucket", self._bucket("sought"))
        lookup_df = ancestors_df.select(
            F.struct(
                "tree", "level", self._bucket("level").alias("bucket"), "lo", "hi"
            ).alias("label"),
            F.struct("level", "steps", "root").alias("ancestor"),
        )
        same_bucket_sql = (
            "tree = label.tree AND sought = label.level AND bucket = label.bucket"
        )
        return exploded_df.join(
            lookup_df,
            F.expr(f"{same_bucket_sql} AND label.lo <= lo AND hi <= label.hi"),
            how,
        )

    def _with_siblings(self) -> DataFrame:
        """Return the non-root nodes, each with one proof step holding the digests of its left and right siblings."""
        children_agg = F.expr(
            "sort_array(collect_list(struct(lo, hi, digest, key))) AS children"
        )
        non_roots_df = self.nodes.where(f"NOT ({_IS_ROOT_SQL})")
        parents_df = non_roots_df.groupBy(
            "tree", "level", self._bucket("level + 1")
        ).agg(children_agg)
        left_sql = "filter(children, other -> other.hi <= lo)"
        right_sql = "filter(children, other -> hi <= other.lo)"
        return parents_df.selectExpr(
            "tree", "level", "children", "inline(children)"
        ).selectExpr(
            "* EXCEPT (children)",
            f"array(named_struct('left', {left_sql}.digest, 'right', {right_sql}.digest)) AS steps",
        )


def _compute_band_height(arity: int) -> int:
    return next(
        num_levels for num_levels in count(1) if arity ** (num_levels + 1) > TILE_NODES
    )


def _build_band(floor: DataFrame, levels: range, arity: int) -> DataFrame:
    """Build the nodes on ``levels`` from ``floor``, the level just below. A single shuffle groups the nodes by tile."""
    base_level_agg = F.expr(
        f"sort_array(collect_list(struct(level, lo, hi, digest))) AS level_{levels[0] - 1}"
    )
    tiles_df = floor.groupBy(
        "tree", "width", F.expr(f"lo div {arity ** levels[-1]}")
    ).agg(base_level_agg)
    for level in levels:
        child_column = f"level_{level - 1}"
        child_groups_sql = f"transform(sequence(1, size({child_column}), {arity}), start -> slice({child_column}, start, {arity}))"
        digest_sql = "unhex(sha2(lower(array_join(transform(run, child -> hex(child.digest)), '')), 256))"
        parent_sql = f"struct({level} AS level, run[0].lo AS lo, element_at(run, -1).hi AS hi, {digest_sql} AS digest)"
        level_nodes_sql = f"IF(width > {arity ** (level - 1)}, transform({child_groups_sql}, run -> {parent_sql}), array())"
        tiles_df = tiles_df.withColumn(f"level_{level}", F.expr(level_nodes_sql))
    return tiles_df.selectExpr(
        "tree",
        "width",
        f"inline(concat({', '.join(f'level_{level}' for level in levels)}))",
    )
