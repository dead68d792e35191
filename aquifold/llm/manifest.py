"""Merkle manifests for datasets: a single root hash over all rows, with an inclusion proof for each row.

Every row is a leaf. The rows of each source form a tree whose root is the source's *subroot*, and the subroots form
the top-level tree. Texts are hashed map-side, so only digests are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.llm.batches import column
from aquifold.llm.interval_trees import MerkleTrees
from aquifold.operators.joins import (
    flag_membership,
    join_null_safe,
    anti_join_null_safe,
)
from aquifold.operators.sets import union_all
from aquifold.sinks.store import Store
from aquifold.workspace import materialize, target_partition_count

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TIERS = ("rows", "sources")


@dataclass(frozen=True)
class ManifestLayout:
    """The columns used to sort (``key``), group (``source``) and hash (``fields``) the leaves."""

    key: str
    source: str
    fields: Sequence[str]

    def leaf(self) -> Column:
        """Return the SHA-256 of the fields, each encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
        texts = (column(name).cast("string") for name in self.fields)
        encoded = (
            F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
            for text in texts
        )
        return F.unhex(F.sha2(F.concat(*encoded), 256))


@dataclass(frozen=True)
class Manifest:
    """The per-source Merkle trees (``rows``), the top-level tree (``sources``) and its hex-encoded ``root``."""

    layout: ManifestLayout
    rows: MerkleTrees
    sources: MerkleTrees
    root: str

    def save(self, path: str) -> None:
        """Write the manifest to ``path`` atomically."""
        store = Store(self.rows.nodes.sparkSession, path)
        tiers = dict(zip(_TIERS, (self.rows, self.sources)))
        with store.transaction():
            store.publish(
                *(
                    partial(store.table(name).replace, trees.nodes)
                    for name, trees in tiers.items()
                )
            )
            shapes = {
                name: (trees.arity, trees.height) for name, trees in tiers.items()
            }
            store.record(
                "manifest", root=self.root, layout=asdict(self.layout), **shapes
            )

    @staticmethod
    def load(spark: SparkSession, path: str) -> Manifest:
        store = Store(spark, path)
        tiers = [
            MerkleTrees(store.table(name).read(), *store.entry("manifest")[name])
            for name in _TIERS
        ]
        return Manifest(
            ManifestLayout(**store.entry("manifest")["layout"]),
            *tiers,
            store.entry("manifest")["root"],
        )


def build_manifest(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    source: str = "source",
    fields: Sequence[str] = DEFAULT_FIELDS,
    arity: int = 3,
) -> Manifest:
    """Build a manifest of all rows in ``docs``. The result is independent of row order and partitioning.

    Leaves are sorted by ``key`` and subroots by ``source``, ascending with nulls first and strings in UTF-8 byte order.
    Ties on the key are broken by digest, and each duplicate row gets its own leaf. Null and empty fields hash
    differently, and texts are never truncated. Other columns are not read. For empty input, the root is the digest
    of the empty byte string.
    """
    layout = ManifestLayout(key, source, tuple(fields))
    tree_id = F.struct(column(source).alias("source"))
    leaves_df = docs.select(
        tree_id.alias("tree"), column(key).alias("key"), layout.leaf().alias("digest")
    )
    row_trees = MerkleTrees.grow(
        leaves_df, arity, ranges=target_partition_count(docs.sparkSession)
    )
    source_tree = MerkleTrees.grow(
        row_trees.roots.selectExpr("0 AS tree", "tree AS key", "digest"), arity
    )
    root_row = source_tree.roots.select("digest").first()
    return Manifest(
        layout,
        row_trees,
        source_tree,
        root_row.digest.hex() if root_row else hashlib.sha256().hexdigest(),
    )


def inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return one row per leaf with its key, source, ``leaf``, ``subroot``, ``root`` and inclusion ``proof``.

    A proof lists the ``left`` and ``right`` siblings at each level from leaf to root. All digests are lowercase hex.
    """
    return _restore_column_names(
        _build_proofs(manifest, manifest.rows), manifest.layout
    )


def verify_dataset(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return the :func:`inclusion_proofs` with a ``folded_root`` recomputed from the matching row in ``docs``.

    ``verified`` is true if the recomputed root equals the manifest's root. Rows missing from ``docs`` have a null
    ``folded_root``, and rows whose key is not in the manifest are listed without a proof; both fail verification. Key
    matching is null-safe. For duplicate keys, a leaf is compared with the row that has the same digest, falling back
    to the row with the smallest digest.
    """
    actual_df = materialize(
        docs.select(
            column(manifest.layout.key).alias("key"),
            manifest.layout.leaf().alias("digest"),
        )
    )
    nodes_df = manifest.rows.nodes
    leaves_df = flag_membership(
        nodes_df.where("level = 0"), actual_df, ["key", "digest"], "is_intact"
    )
    leaves_df = join_null_safe(
        leaves_df,
        actual_df.groupBy("key").agg(F.min("digest").alias("other")),
        ["key"],
        "left",
    )
    # Pack the actual digest into the leaf key to avoid shuffling the completed proofs in a later join.
    leaves_df = leaves_df.withColumn(
        "key", F.expr("struct(key, IF(is_intact, digest, other) AS found)")
    )
    nodes_df = union_all(
        materialize(leaves_df.select(*nodes_df.columns)),
        nodes_df.where("level > 0").drop("key"),
    )
    proofs_df = _build_proofs(
        manifest, MerkleTrees(nodes_df, manifest.rows.arity, manifest.rows.height)
    )
    computed_root = fold_proof(F.lower(F.hex("key.found")), F.col("proof"))
    checked_df = proofs_df.withColumns(
        {"folded_root": computed_root, "key": F.col("key.key")}
    )
    unmatched_df = anti_join_null_safe(
        actual_df.select("key"), manifest.rows.nodes.where("level = 0"), ["key"]
    )
    report_df = union_all(checked_df, unmatched_df).withColumn(
        "verified", F.expr("(folded_root = root) IS TRUE")
    )
    return _restore_column_names(report_df, manifest.layout)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its inclusion proof."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(
            F.concat(
                F.array_join(step["left"], ""), node, F.array_join(step["right"], "")
            ),
            256,
        )

    return F.aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, concatenated level by level and left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(F.flatten(siblings), ""), 256)


def _build_proofs(manifest: Manifest, row_trees: MerkleTrees) -> DataFrame:
    source_proofs_df = manifest.sources.proofs().selectExpr("key AS tree", "steps")
    sibling_fields = ", ".join(
        f"'{side}', transform(step.{side}, node -> lower(hex(node)))"
        for side in ("left", "right")
    )
    return row_trees.proofs(materialize(source_proofs_df)).selectExpr(
        "key",
        "tree.source",
        "lower(hex(digest)) AS leaf",
        "lower(hex(root)) AS subroot",
        f"'{manifest.root}' AS root",
        f"transform(steps, step -> named_struct({sibling_fields})) AS proof",
    )


def _restore_column_names(proofs_df: DataFrame, layout: ManifestLayout) -> DataFrame:
    return proofs_df.toDF(layout.key, layout.source, *proofs_df.columns[2:])
