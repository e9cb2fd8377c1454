"""A Merkle manifest of a table: one digest for all rows, and short proofs for single rows.

Rows are the leaves of trees, one for each value of a column such as the language. Every eight
consecutive nodes are hashed to their parent, up to one root for each tree; these roots are the
leaves of a last tree. Whoever knows the last root can check a single row with the siblings on its
way up.

Trees are cut into blocks: aligned subtrees of up to four levels, each built in one task whatever
the size of its tree. The roots of the blocks are the leaves of the next blocks above, and so on.
Inside a block, nodes lie in van Emde Boas order: the subtree is split at half its height, the upper
part is stored first, then each of the lower parts, all laid out in the same way. So the nodes on a
way up lie near each other at every scale, and a node's address follows from its level and number.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pageflow.session import cut_lineage

ARITY = 8
BLOCK_HEIGHT = 4
BLOCK_LEAVES = ARITY**BLOCK_HEIGHT
DIGEST_BYTES = 32
PROOF = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))


def size(height: int) -> int:
    """The number of nodes of a full subtree."""
    return (ARITY ** (height + 1) - 1) // (ARITY - 1)


def address(height: int, depth: int, number: np.ndarray) -> np.ndarray:
    """Where a subtree of ``height`` keeps the nodes ``number`` of the level ``depth`` below its root."""
    if height == 0:
        return np.zeros_like(number)
    upper = (height - 1) // 2
    if depth <= upper:
        return address(upper, depth, number)
    lower = height - upper - 1
    part, within = np.divmod(number, ARITY ** (depth - upper - 1))
    return size(upper) + part * size(lower) + address(lower, depth - upper - 1, within)


def levels(leaves: int) -> int:
    """How often the nodes of a tree are hashed together until one remains."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // ARITY), height + 1
    return height


def digest(*fields: Column) -> Column:
    """The digest of a row: every field as its length in bytes, a colon and its text; a null as a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _block(table: pa.Table) -> pa.Table:
    """One block from its leaves: all nodes in van Emde Boas order, and its root."""
    table = table.sort_by("slot")
    row = table.slice(0, 1).to_pylist()[0]
    nodes, height = table.column("digest").to_pylist(), min(levels(row["leaves"]), BLOCK_HEIGHT)
    stored = np.zeros((size(height), DIGEST_BYTES), dtype=np.uint8)
    for depth in range(height, -1, -1):
        own = np.frombuffer(bytes.fromhex("".join(nodes)), dtype=np.uint8).reshape(-1, DIGEST_BYTES)
        stored[address(height, depth, np.arange(len(nodes)))] = own
        if depth:
            nodes = [sha256("".join(nodes[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(nodes), ARITY)]
    out = {"tree": row["tree"], "block": row["block"], "leaves": row["leaves"], "members": table.num_rows, "height": height}
    return pa.Table.from_pylist([out | {"nodes": stored.tobytes(), "top": nodes[0]}], BLOCK_SCHEMA)


BLOCK = "tree string, block long, leaves long, members int, height int, nodes binary, top string"
BLOCK_SCHEMA = pa.schema(
    [("tree", pa.string()), ("block", pa.int64()), ("leaves", pa.int64()), ("members", pa.int32()), ("height", pa.int32())]
    + [("nodes", pa.binary()), ("top", pa.string())]
)


class Forest(NamedTuple):
    """``leaves``: the numbered leaves. ``stages``: the blocks over them, the blocks over these, and so on."""

    leaves: DataFrame
    stages: list[DataFrame]


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's place in its tree (``place``, from 0) and the size of the tree (``leaves``).

    Rows are sorted in ranges, so a tree of any size is spread over tasks; only the sizes of the
    ranges are added up tree by tree.
    """
    ranged = cut_lineage(rows.repartitionByRange("tree", *order).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("tree", "_range").agg(F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("tree", "_range", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_n").over(tree).alias("leaves"))
    within = F.row_number().over(Window.partitionBy("tree", "_range").orderBy(*order)) - 1
    numbered = ranged.withColumn("_within", within).join(starts, ["tree", "_range"])
    return numbered.withColumn("place", F.col("_before") + F.col("_within")).drop("_before", "_within", "_range")


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Replace a node's place by its block and its slot there."""
    slot = F.pmod("place", F.lit(BLOCK_LEAVES)).cast("int")
    return rows.withColumn("block", F.floor(F.col("place") / BLOCK_LEAVES)).withColumn("slot", slot).drop("place")


def _next_stage(blocks: DataFrame) -> DataFrame:
    """The roots of blocks as the leaves of the blocks above."""
    leaves = F.ceil(F.col("leaves") / BLOCK_LEAVES).alias("leaves")
    return _in_blocks(blocks.select("tree", F.col("block").alias("place"), F.col("block").alias("own"), leaves, F.col("top").alias("digest")))


def grow(rows: DataFrame, order: Sequence[str]) -> Forest:
    """The trees over ``rows`` (tree, digest, ...), with leaves in the given order."""
    leaves = _in_blocks(_numbered(rows, order))
    columns = ["tree", "block", "leaves", "slot", "digest"]
    stages = [cut_lineage(leaves.select(columns).groupBy("tree", "block").applyInArrow(_block, BLOCK))]
    while stages[-1].filter("block > 0").limit(1).count():
        stages.append(cut_lineage(_next_stage(stages[-1]).select(columns).groupBy("tree", "block").applyInArrow(_block, BLOCK)))
    return Forest(leaves, stages)


def _siblings(block: dict) -> list[list[dict]]:
    """For each level of a block below its root, lowest first: what to hash before and after each node."""
    text, height, nodes = block["nodes"].hex(), block["height"], block["members"]
    out = []
    for depth in range(height, 0, -1):
        places = (address(height, depth, np.arange(nodes)) * 2 * DIGEST_BYTES).tolist()
        digests = [text[at : at + 2 * DIGEST_BYTES] for at in places]
        steps = []
        for first in range(0, nodes, ARITY):
            run = digests[first : first + ARITY]
            steps += [{"before": "".join(run[:i]), "after": "".join(run[i + 1 :])} for i in range(len(run))]
        out.append(steps)
        nodes = -(-nodes // ARITY)
    return out


def _extend(members: pa.Table, blocks: pa.Table) -> pa.Table:
    """Give the members of a block their siblings, inside the block and above it."""
    block = blocks.to_pylist()[0]
    steps, slots = _siblings(block), members.column("slot").to_pylist()
    proofs = [[own[slot // ARITY**level] for level, own in enumerate(steps)] + block["proof"] for slot in slots]
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    members = members.drop_columns(["tree", "block", "slot"])
    subroots = pa.array([block["subroot"]] * len(slots), pa.string())
    return members.append_column("subroot", subroots).append_column("proof", pa.array(proofs, kind))


def _prove(members: DataFrame, blocks: DataFrame, above: DataFrame) -> DataFrame:
    """``members`` (tree, block, slot, ...) with the proofs of their blocks (``above``) carried down to them."""
    blocks = blocks.join(above.withColumnRenamed("own", "block"), ["tree", "block"])
    kept = members.drop("tree", "block", "slot").schema.fields
    schema = StructType([*kept, StructField("subroot", StringType()), StructField("proof", PROOF)])
    return members.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(_extend, schema)


def _prove_all(forest: Forest, above: DataFrame) -> DataFrame:
    """The leaves of a forest with their proofs; ``above``: tree, own (0), subroot, and the proof of each tree's root."""
    for stage, below in zip(forest.stages[:0:-1], forest.stages[-2::-1]):
        members = _next_stage(below).select("tree", "block", "slot", F.col("tree").alias("_tree"), "own")
        above = _prove(members, stage, above).withColumnRenamed("_tree", "tree")
    return _prove(forest.leaves.drop("leaves", "digest", "order", "copy"), forest.stages[0], above)


def manifest(rows: DataFrame, leaf: str, tree: str, order: str) -> DataFrame:
    """``rows`` with three more columns: subroot, root, and proof.

    ``leaf`` holds each row's digest. Rows with the same value of ``tree`` form a tree, by ascending
    ``order``; trees follow each other by ascending ``tree``. ``subroot`` is the root of the row's
    tree, ``root`` that of all. ``proof`` lists, from the leaf up to the root, the digests to hash
    before and after the node reached so far (see ``fold``).

    Null values of ``tree`` form a tree of their own, the first; rows with a null ``order`` come first
    in theirs. Rows with equal ``order`` follow each other by their digest; equal rows each have a
    leaf. An empty table gives an empty result. Columns named subroot, root or proof are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree")  # the null tree comes first
    own = F.struct(*[F.col(c) for c in kept]).alias("row")
    copy = F.monotonically_increasing_id().alias("copy")  # so that equal rows needn't stay together
    leaves = cut_lineage(rows.select(name, F.col(order).alias("order"), F.col(leaf).alias("digest"), copy, own))
    forest = grow(leaves, ["order", "digest", "copy"])
    subroots = forest.stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    last = grow(subroots, ["name"])
    top = last.stages[-1].select("tree", F.lit(0).cast("long").alias("own"), F.col("top").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    found = top.first()
    root = F.lit(found and found["subroot"]).cast("string")
    last_leaves = Forest(last.leaves.withColumn("top", F.col("digest")), last.stages)
    trees = _prove_all(last_leaves, top).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("own"), F.col("top").alias("subroot"), "proof")
    return _prove_all(forest, trees).select("row.*", "subroot", root.alias("root"), "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof: the real one only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_text(proof: Column) -> Column:
    """All digests of a proof in a row."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")
