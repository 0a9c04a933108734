"""Build a Merkle manifest of a dataset: a root hash that commits to every row, and an inclusion proof per row.

Each group of rows, such as a source, has its own tree, and a top-level tree over their subroots gives the
root. Each level takes one self-join: the first node in each sibling group computes its siblings' indices,
joins to them and emits the parent. Proofs are propagated down the same way, one level at a time. This
avoids skew: no join key has more rows than the fanout, however large a group is.

All digests are SHA-256 in lowercase hex. A parent is the hash of its children's concatenated hex digests.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
)

from moodatlas.checkpoints import checkpoint, checkpoint_with_metrics
from moodatlas.functions.sql import join_column_names, named, quoted
from moodatlas.operators.ordering import with_row_numbers

_EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Hash a row's fields, encoding each as ``<UTF-8 byte length>:<text>``, or as ``-`` if null."""
    texts = (field.cast("string") for field in fields)
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


@dataclass(frozen=True)
class MerkleManifest:
    """The stored ``leaves``, per-group trees (``groups``) and top-level tree (``crown``) over the numbered subroots."""

    leaves: DataFrame
    groups: "_Forest"
    numbered_subroots: DataFrame
    crown: "_Forest"

    @classmethod
    def build(
        cls,
        df: DataFrame,
        fields: Sequence[str],
        *,
        key: str = "doc_id",
        group: str = "source",
        keep: Sequence[str] = (),
        fanout: int = 16,
    ) -> "MerkleManifest":
        """Build a manifest with one leaf per row, hashed from the full values of its ``fields``.

        Only the digests, the ``key`` and the ``keep`` columns are shuffled. Within a group, leaves are sorted
        by key (nulls first) and then by digest; duplicate rows each get a leaf. While a level has multiple
        nodes, every ``fanout`` consecutive nodes get a parent, as does a single trailing node. A group with
        one leaf uses it as its subroot. Groups are sorted by name in byte order, null first. Other columns
        are ignored regardless of name, and empty input has no leaves and no root.
        """
        if fanout < 2 or not fields:
            raise ValueError(
                "A node needs room for two children, and a leaf at least one field."
            )
        hashed_df = df.select(
            leaf_digest([col(quoted(field)) for field in fields]).alias("digest"),
            *named(
                tree=f"coalesce('=' || string({quoted(group)}), '')", id=quoted(key)
            ),
            # The serial number breaks ties, so heavily duplicated rows can still be split across ranges.
            *named(
                row=f"struct({join_column_names([key, *keep])})",
                serial="monotonically_increasing_id()",
            ),
        )
        leaves = _index_nodes(checkpoint(hashed_df), ["id", "digest", "serial"]).select(
            "tree", "index", "digest", "row"
        )
        group_trees = _Forest.grow(leaves, fanout)
        subroots = _index_nodes(
            group_trees.tops().select("digest", *named(name="tree", tree="''")),
            ["name"],
        )
        return cls(leaves, group_trees, subroots, _Forest.grow(subroots, fanout))

    def root(self) -> str | None:
        """Return the root digest, which commits to the whole dataset."""
        root_row = self.crown.tops().first()
        return root_row and root_row.digest

    def subroots(self) -> DataFrame:
        """Return each ``group`` with its ``subroot``, which changes if and only if the group changes."""
        return self.groups.tops().select(
            *named(group="if(tree = '', NULL, substring(tree, 2))", subroot="digest")
        )

    def proofs(self) -> DataFrame:
        """Return each row's key and ``keep`` columns with its ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof has one step per level, from the leaf through the subroot to the root. Each step holds the
        sibling digests ``before`` and ``after`` the node. ``keep`` columns with conflicting names are overwritten.
        """
        root = self.crown.tops().select(
            "tree", *named(root="digest", proof=_EMPTY_PROOF)
        )
        subroots = self.crown.with_proofs(self.numbered_subroots, root)
        subroot_proofs = checkpoint(
            subroots.select(*named(tree="name", subroot="digest"), "root", "proof")
        )
        leaf_proofs = self.groups.with_proofs(
            self.leaves, subroot_proofs
        ).withColumnRenamed("digest", "leaf")
        proof_cols = ["leaf", "subroot", "root", "proof"]
        passthrough_cols = leaf_proofs.select("row.*").drop(*proof_cols).columns
        return leaf_proofs.select(
            *(f"row.{quoted(name)}" for name in passthrough_cols), *proof_cols
        )

    def write(self, output_dir: str) -> None:
        """Write ``proofs``, ``subroots`` and finally ``root`` as new Parquet directories. Never overwrites."""
        self.proofs().write.parquet(f"{output_dir}/proofs")
        self.subroots().write.parquet(f"{output_dir}/subroots")
        self.crown.tops().select(*named(root="digest")).write.parquet(
            f"{output_dir}/root"
        )


def verify_proofs(proofs: DataFrame, leaf: Column) -> DataFrame:
    """Add ``folded_root``, recomputed from ``leaf`` and ``proof``, and ``verified``, true if it equals ``root``.

    Verification only needs the row itself, so any subset of the dataset can be checked independently. A
    null leaf or proof gives a null ``folded_root`` and fails verification.
    """
    root = aggregate(
        "proof",
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )
    return proofs.withColumn("folded_root", root).withColumn(
        "verified", expr("(folded_root = root) IS TRUE")
    )


def audit_dataset(
    df: DataFrame,
    fields: Sequence[str],
    proofs: DataFrame,
    root: str,
    *,
    key: str = "doc_id",
) -> DataFrame:
    """Reconcile a copy of the dataset against the published ``proofs``, trusting only the ``root``.

    Returns one row per ``key`` on either side (null keys are grouped together), counting the rows that are
    ``intact``, ``missing`` from the copy and ``unlisted`` in the manifest. ``status`` is ``intact`` if all rows
    match, ``altered`` if some are missing and others unlisted, and otherwise ``missing`` or ``unlisted``.

    Duplicate rows are each counted, and other columns are ignored. Proofs that fail verification are dropped.
    A row removed or duplicated together with its proof can only be detected by rebuilding the root.
    Digest counts are pre-aggregated before the shuffle, and no join is needed.
    """
    valid_proofs = verify_proofs(
        proofs.withColumn("root", lit(root)), col("leaf")
    ).where("verified")
    published_leaves = valid_proofs.select(
        *named(key=quoted(key), leaf="leaf", is_copy="false")
    )
    leaf = leaf_digest([col(quoted(field)) for field in fields])
    status_expr = """CASE WHEN missing > 0 AND unlisted > 0 THEN 'altered' WHEN missing > 0 THEN 'missing'
        WHEN unlisted > 0 THEN 'unlisted' ELSE 'intact' END"""
    return (
        published_leaves.union(df.select(quoted(key), leaf, lit(True)))
        .groupBy("key", "leaf")
        .agg(*named(due="count_if(NOT is_copy)", held="count_if(is_copy)"))
        .select("*", *named(matched="least(due, held)"))
        .groupBy("key")
        .agg(
            *named(
                intact="sum(matched)",
                missing="sum(due - matched)",
                unlisted="sum(held - matched)",
            )
        )
        .select("*", *named(status=status_expr))
    )


@dataclass(frozen=True)
class _Forest:
    """Merkle trees as one DataFrame of sibling groups per level: ``tree``, ``run``, ``children`` and ``is_top``."""

    levels: list[DataFrame]
    fanout: int

    @classmethod
    def grow(cls, nodes: DataFrame, fanout: int) -> "_Forest":
        """Build the trees bottom-up from leaves with ``tree``, ``digest`` and a zero-based ``index`` per tree."""
        levels = []
        while True:
            level, metrics = checkpoint_with_metrics(
                _group_siblings(nodes, fanout), parents="count_if(NOT is_top)"
            )
            levels.append(level)
            if not metrics["parents"]:
                return cls(levels, fanout)
            parent_cols = named(
                index="run", digest="sha2(array_join(children, ''), 256)"
            )
            nodes = level.where("NOT is_top").select("tree", *parent_cols)

    def tops(self) -> DataFrame:
        """Return the root ``digest`` of each ``tree``."""
        return (
            reduce(DataFrame.union, self.levels)
            .where("is_top")
            .select("tree", *named(digest="children[0]"))
        )

    def with_proofs(self, leaves: DataFrame, root_proofs: DataFrame) -> DataFrame:
        """Add each tree's ``root_proofs`` columns to its leaves, prepending the leaf-to-root steps to ``proof``."""
        passthrough_cols = root_proofs.drop("tree", "proof").columns
        roots = root_proofs.select("*", *named(run="0L", is_top="true"))
        step_expr = f"""struct(
            array_join(slice(children, 1, slot), '') AS before,
            array_join(slice(children, slot + 2, {self.fanout}), '') AS after)"""
        proof = named(proof=f"if(is_top, proof, array_prepend(proof, {step_expr}))")
        parents = roots
        for level in reversed(self.levels):
            siblings = level.join(parents.hint("merge"), ["tree", "run", "is_top"])
            nodes = siblings.select(
                "*", *named(slot="explode(sequence(0, size(children) - 1))")
            )
            child_join_keys = named(run=f"run * {self.fanout} + slot", is_top="false")
            parents = nodes.select(
                "tree", *passthrough_cols, *proof, *child_join_keys
            ).unionByName(roots)
        # Join leaves to their sibling group, so long proofs are shuffled once per group instead of once per leaf.
        keyed_df = leaves.select(
            "*",
            *named(run=f"index div {self.fanout}", slot=f"int(index % {self.fanout})"),
        )
        return keyed_df.join(siblings.hint("merge"), ["tree", "run"]).select(
            *leaves.columns, *passthrough_cols, *proof
        )


def _index_nodes(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return with_row_numbers(nodes, ["tree"], order_by).select(
        *nodes.columns, *named(index="position - 1")
    )


def _group_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Return one row per sibling group with its ordered digests. A tree's only node is flagged as its root."""
    sibling_expr = (
        "index ^ 1"
        if fanout == 2
        else f"explode(sequence(index + 1, index + {fanout - 1}))"
    )
    first_nodes = nodes.where(f"index % {fanout} = 0").select(
        "tree", "index", "digest", *named(sibling=sibling_expr)
    )
    other_nodes = nodes.where(f"index % {fanout} > 0").select(
        "tree", *named(sibling="index", other="digest")
    )
    return (
        first_nodes.join(other_nodes.hint("merge"), ["tree", "sibling"], "left")
        .groupBy("tree", "index", "digest")
        .agg(
            *named(
                others="array_compact(sort_array(collect_list(struct(sibling, other))).other)"
            )
        )
        .select(
            "tree",
            *named(run=f"index div {fanout}", children="array_prepend(others, digest)"),
            *named(is_top="index = 0 AND size(others) = 0"),
        )
    )
