"""A Merkle manifest of a corpus: one root hash that commits to every row, and a short inclusion proof per row.

Each source has a tree over its rows, and a top-level tree combines the sources' subroots. Until one node remains,
each group of sixteen nodes (the last may be smaller) is hashed into a parent, using SHA-256 over hex digests.

A tree's leaves are partitioned into aligned blocks, each of which hashes its own subtree. The upper levels are built
by a butterfly exchange. In step r, the sixteen blocks whose numbers differ only in their r-th hexadecimal digit
exchange their current roots, and each such group computes the parent hash independently. A block therefore receives
exactly the siblings of its ancestors and has its upper proof after the last step. No top-down pass is needed, and
no task sees more than sixteen blocks, regardless of source size. The top-level tree is built the same way.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    get,
    inline,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from playtally.functions.columns import record
from playtally.llm.corpus import stored
from playtally.operators.joins import lookup_join
from playtally.operators.running import with_preceding_aggregates

FAN_OUT = 16
DEFAULT_LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<left: string, right: string>>)"


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a corpus. To persist them, write `blocks` to a table and load it into a `Manifest` later.

    Attributes:
        blocks: One row per block, with its leaves and the shared part of their proofs. Contains no document text.
        fields: The columns included in each leaf hash.
    """

    blocks: DataFrame
    fields: Sequence[str] = DEFAULT_LEAF_FIELDS

    def root(self) -> str | None:
        """Return the root digest to publish, or None for an empty corpus."""
        return next((row.root for row in self.blocks.select("root").take(1)), None)

    def proofs(self) -> DataFrame:
        """Return `doc_id`, `source`, `leaf`, `subroot`, `root` and `proof` for each row.

        A proof has one step per level, from the leaf to the root, holding the concatenated `left` and `right`
        siblings. Proofs take several kilobytes per row, so they are expanded without a shuffle.
        """
        return _attach_proofs(self.blocks).drop("rank")

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify `docs` against the manifest. Return `proofs` with the recomputed `folded_root` and a `verified` flag.

        A manifest row is verified if `docs` contains it unchanged. Otherwise the root is recomputed from the smallest
        leaf hash with the same id in `docs`; if there is none, or the id is null, `folded_root` is null. Rows that
        appear only in `docs` are not reported.
        """
        actual = stored(
            docs.select(
                col("doc_id").alias("key"), leaf_hash(self.fields).alias("digest")
            ).distinct()
        )
        expected = self.blocks.select("tree", "block", inline("members"))
        mismatched = lookup_join(
            expected, actual.select("digest"), "digest", "left_anti"
        )
        digest_by_id = actual.groupBy("key").agg(F.min("digest").alias("found"))
        mismatches_by_block = lookup_join(
            mismatched, digest_by_id, "key", "left", skewed_like=expected
        ).groupBy("tree", "block")
        changes = mismatches_by_block.agg(
            map_from_entries(collect_list(struct("rank", "found"))).alias("changes")
        )

        rows = _attach_proofs(
            self.blocks.join(changes, ["tree", "block"], "left"), "changes"
        )
        actual_leaf = expr("IF(map_contains_key(changes, rank), changes[rank], leaf)")
        recomputed = rows.withColumn(
            "folded_root", compute_root_from_proof(actual_leaf, col("proof"))
        ).drop("rank", "changes")
        return recomputed.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        )

    def changes_since(self, earlier: "Manifest") -> DataFrame:
        """Count the rows `added` and `removed` for each `doc_id` and `source` that differs between two versions.

        An edited row counts as both, and a new duplicate of a row counts as added. Null ids and sources are treated
        like any other value. No text is read, and blocks that are equal in both versions are not exploded into leaves.
        """
        if tuple(self.fields) != tuple(earlier.fields):
            raise ValueError(
                "Manifests that commit to different fields cannot be compared"
            )
        current, previous = (
            manifest.blocks.select("tree", "block", "members")
            for manifest in (self, earlier)
        )
        signed_blocks = current.withColumn("sign", lit(1)).union(
            previous.withColumn("sign", lit(-1))
        )
        net_count = F.sum("sign").alias("surplus")
        changed_blocks = (
            signed_blocks.groupBy("tree", "block", _parent_hash(col("members.digest")))
            .agg(net_count)
            .filter("surplus <> 0")
        )
        leaves = signed_blocks.join(
            changed_blocks, ["tree", "block"], "left_semi"
        ).select("tree.source", "sign", inline("members"))
        deltas = (
            leaves.groupBy(col("key").alias("doc_id"), "source", "digest")
            .agg(net_count)
            .filter("surplus <> 0")
        )
        count_exprs = (
            "sum(greatest(surplus, 0)) AS added",
            "sum(greatest(-surplus, 0)) AS removed",
        )
        return deltas.groupBy("doc_id", "source").agg(*map(expr, count_exprs))


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = DEFAULT_LEAF_FIELDS, block_levels: int = 2
) -> Manifest:
    """Build the manifest of `docs`, which must contain `doc_id`, `source` and the `fields` to hash.

    Leaves are sorted by id and sources by their UTF-8 bytes, with nulls first. Every row is a leaf, including
    duplicates, and ties on id are broken by leaf hash. Texts are hashed in full before any shuffle, and null differs
    from the empty string. Other columns are ignored, and an empty input returns an empty manifest.

    Args:
        block_levels: The number of tree levels hashed within a block. Does not affect the result.
    """
    if block_levels < 1:
        raise ValueError("block_levels must be positive")
    leaves = docs.select(struct("source"), "doc_id", leaf_hash(fields)).toDF(
        "tree", "key", "digest"
    )
    blocks = _build_trees(leaves, block_levels)
    subroots = blocks.filter("block = 0").selectExpr(
        "0 AS tree", "tree AS key", "root AS digest"
    )
    source_proofs = _members(_build_trees(subroots, block_levels), "root").selectExpr(
        "key AS tree", "root", "proof AS above"
    )
    with_root = lookup_join(
        blocks.withColumnRenamed("root", "subroot"), source_proofs, "tree"
    )
    return Manifest(
        with_root.withColumn("proof", concat("proof", "above")).drop("above"),
        tuple(fields),
    )


def leaf_hash(fields: Sequence[str] = DEFAULT_LEAF_FIELDS) -> Column:
    """Hash the fields, encoding each as `-` if null and as `<UTF-8 length>:<text>` otherwise."""
    values = (col(name).cast("string") for name in fields)
    encoded = (
        coalesce(concat(octet_length(value).cast("string"), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def _build_trees(leaves: DataFrame, block_levels: int) -> DataFrame:
    """Build each `tree` over its `digest`s in `key` order. Return its blocks with the `root` and their `proof`."""
    leaves_per_block = FAN_OUT**block_levels
    # The serial number breaks ties, so even a large group of identical rows can be ranked across many tasks.
    leaves = stored(leaves.withColumn("serial", monotonically_increasing_id()))
    sizes = stored(leaves.groupBy("tree").agg(count("*").alias("size")))
    max_size = sizes.agg(F.max("size")).first()[0] or 0

    ranked = with_preceding_aggregates(
        leaves, ["tree"], ["key", "digest", "serial"], sums={"rank": lit(1)}
    )
    members = sort_array(collect_list(struct("rank", "key", "digest"))).alias("members")
    grouped = ranked.groupBy("tree", expr(f"rank DIV {leaves_per_block} AS block")).agg(
        members
    )
    blocks = stored(
        _hash_blocks(
            lookup_join(grouped, sizes, "tree", skewed_like=leaves), block_levels
        )
    )
    if max_size <= leaves_per_block:
        return blocks

    states = blocks.select("tree", "size", "block", "root", "proof")
    stride = 1
    while max_size > stride * leaves_per_block:
        states = _butterfly_exchange(states, stride, stride * leaves_per_block)
        stride = stride * FAN_OUT
    return stored(blocks.drop("size", "root", "proof").join(states, ["tree", "block"]))


def _hash_blocks(blocks: DataFrame, block_levels: int) -> DataFrame:
    """Add each block's `root`, the root's `height` above the leaves, the `inner` levels and an empty `proof`."""
    nodes = col("nodes")
    group_starts = sequence(lit(1), size(nodes), lit(FAN_OUT))
    parents = transform(
        group_starts, lambda start: _parent_hash(F.slice(nodes, start, FAN_OUT))
    )
    blocks = blocks.withColumns(
        {"nodes": col("members.digest"), "levels": array().cast("array<array<string>>")}
    )
    for level in range(block_levels):
        has_parents = col("size") > FAN_OUT**level
        levels = when(has_parents, array_append("levels", nodes)).otherwise(
            col("levels")
        )
        blocks = blocks.withColumns(
            {"levels": levels, "nodes": when(has_parents, parents).otherwise(nodes)}
        )
    level_columns = {
        "height": size("levels"),
        "inner": F.slice("levels", 2, block_levels),
    }
    return blocks.withColumns(
        {**level_columns, "root": nodes[0], "proof": expr(_EMPTY_PROOF_SQL)}
    ).drop("nodes", "levels")


def _butterfly_exchange(
    states: DataFrame, stride: int, leaves_per_root: int
) -> DataFrame:
    """Run one butterfly step between blocks that are `stride` apart and whose roots cover `leaves_per_root` leaves.

    A tree's last subtree may lack blocks that are needed as peers in the next step. Their slots are filled with
    placeholder rows, which have a root but no proof. Finished trees pass through unchanged.
    """
    first_block = expr(f"block - block DIV {stride}L % {FAN_OUT} * {stride}L AS first")
    peers = sort_array(collect_list(struct("block", "root", "proof"))).alias("peers")
    roots = col("peers.root")
    has_parent = col("size") > leaves_per_root
    num_slots = when(col("size") > leaves_per_root * FAN_OUT, FAN_OUT).otherwise(
        size("peers")
    )

    def build_slot_state(slot: Column) -> Column:
        proof = get("peers.proof", slot)
        extended_proof = when(
            has_parent, array_append(proof, _siblings(roots, slot))
        ).otherwise(proof)
        return record(
            block=col("first") + slot.cast("long") * stride, proof=extended_proof
        )

    parent = when(has_parent, _parent_hash(roots)).otherwise(roots[0]).alias("root")
    groups = states.groupBy("tree", "size", first_block).agg(peers).select("*", parent)
    return groups.select(
        "tree",
        "size",
        "root",
        inline(transform(sequence(lit(0), num_slots - 1), build_slot_state)),
    )


def _members(blocks: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode blocks into leaves with `rank`, `key`, `digest`, `extra_columns` and `proof`.

    Each leaf's proof consists of the steps within its block, followed by the block's own proof.
    """
    levels = F.slice(array_prepend("inner", col("members.digest")), 1, col("height"))

    def with_local_proof(member: Column, place: Column) -> Column:
        def proof_step(nodes: Column, level: Column) -> Column:
            return _siblings(
                nodes, floor(place / F.pow(lit(FAN_OUT), level)).cast("int")
            )

        return member.withField("below", transform("levels", proof_step))

    leaves = blocks.withColumn("levels", levels).select(
        inline(transform("members", with_local_proof)), *extra_columns, "proof"
    )
    return leaves.withColumn("proof", concat("below", "proof")).drop("below")


def _attach_proofs(blocks: DataFrame, *extra_columns: str) -> DataFrame:
    leaves = _members(blocks, "tree", "subroot", "root", *extra_columns)
    output_columns = (
        "key AS doc_id",
        "tree.source",
        "digest AS leaf",
        "subroot",
        "root",
        "proof",
        "rank",
    )
    return leaves.selectExpr(*output_columns, *extra_columns)


def _parent_hash(children: Column) -> Column:
    return sha2(array_join(children, ""), 256)


def _siblings(nodes: Column, place: Column) -> Column:
    """Return the concatenated left and right siblings of the node at index `place`."""
    num_left = place % FAN_OUT
    left = F.slice(nodes, place - num_left + 1, num_left)
    right = F.slice(nodes, place + 2, FAN_OUT - 1 - num_left)
    return record(left=array_join(left, ""), right=array_join(right, ""))
