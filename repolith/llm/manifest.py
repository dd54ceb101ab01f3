"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

The rows of a branch (a language, say) are the leaves of a tree in which every
run of ``fanout`` consecutive nodes becomes one parent; the branches' subroots
are the leaves of one more such tree. To fold a level, conditional aggregates
spread each parent's children into one column per slot. The columns joined and
hashed are the parent; the columns without a node's own slot are its siblings.

Consecutive leaves are folded in blocks of bounded size, so no task holds a
branch, and only one row per block goes on to the next block size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolith.llm.ranking import number_rows
from repolith.llm.staging import stage, unstage

#: Most leaves that are folded together in one place.
BLOCK_LEAVES = 1_024


def digest(*columns: str | Column) -> Column:
    """Lowercase hex SHA-256 of the columns' values: ``-`` for a null, else UTF-8 length, ``:`` and the value as text."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _fold_blocks(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Each node's ancestor ``levels`` up, or its branch's top if that is nearer, and the proof so far.

    A proof has one step per level: the siblings' digests on the left and on
    the right, each joined. A branch with one node left goes no higher.
    """
    rows = nodes.withColumn("block", F.floor(F.col("position") / fanout**levels)).repartition("branch", "block")
    for level in range(levels):
        place = F.floor(F.col("position") / fanout**level)
        rows = rows.withColumns({"parent": F.floor(place / fanout), "slot": place % fanout})
        run = Window.partitionBy("branch", "block", "parent")
        slots = {f"child_{i}": F.max(F.when(F.col("slot") == i, F.col("node"))).over(run) for i in range(fanout)}
        rows = rows.withColumns(slots)
        several = F.col("size") > fanout**level
        left = F.concat_ws("", *(F.when(F.col("slot") > i, F.col(child)) for i, child in enumerate(slots)))
        right = F.concat_ws("", *(F.when(F.col("slot") < i, F.col(child)) for i, child in enumerate(slots)))
        rows = rows.withColumns({
            f"step_{level}": F.when(several, F.struct(left.alias("left"), right.alias("right"))),
            "node": F.when(several, F.sha2(F.concat_ws("", *slots), 256)).otherwise(F.col("node")),
        }).drop("parent", "slot", *slots)
    steps = [f"step_{level}" for level in range(levels)]
    return rows.withColumn("proof", F.array_compact(F.array(*steps))).drop(*steps)


def _prove(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Leaves as (branch, row, top, proof), and a table of the branches' tops (branch, node)."""
    nodes = number_rows(leaves, "branch", "order", "node")
    largest = nodes.agg(F.max("size")).first()[0] or 0
    folds = []
    while largest > 1 or not folds:
        levels, block = 1, fanout
        while block < largest and block * fanout <= BLOCK_LEAVES:
            levels, block = levels + 1, block * fanout
        folded = _fold_blocks(nodes, fanout, levels)
        folds.append(folded)
        heads = folded.where(F.col("position") % block == 0).select(
            "branch",
            F.col("block").alias("position"),
            F.ceil(F.col("size") / block).alias("size"),
            "node",
        )
        nodes = stage(heads, "manifest-blocks")
        largest = -(-largest // block)
    above = folds.pop()
    while folds:
        upper = above.select("branch", F.col("position").alias("block"), F.col("node").alias("top"), F.col("proof").alias("rest"))
        above = (
            folds.pop()
            .join(upper, ["branch", "block"])
            .withColumns({"node": F.col("top"), "proof": F.concat("proof", "rest")})
            .drop("top", "rest")
        )
    return above.select("branch", "row", F.col("node").alias("top"), "proof"), nodes.select("branch", "node")


def with_proofs(leaves: DataFrame, leaf: str = "leaf", branch: str = "lang", order: str = "doc_id", fanout: int = 2) -> DataFrame:
    """``leaves`` with ``subroot`` (its branch's digest), ``root`` and ``proof``, in place of columns of these names.

    ``leaf`` holds a digest of each row. Branches are taken in bytewise order,
    null first, and rows of a branch ascend by ``order``, nulls first; rows
    equal in both go by digest, so repeated rows are separate leaves that may
    trade places. An empty table gives an empty result.
    """
    if fanout < 2:
        raise ValueError("a parent needs room for two children at least")
    name = F.coalesce(F.concat(F.lit("="), F.col(branch).cast("string")), F.lit("-"))
    digests = stage(leaves.select(name.alias("branch"), F.col(order).alias("order"), F.col(leaf).alias("node"), F.struct("*").alias("row")), "manifest-leaves")
    rows, subroots = _prove(digests, fanout)
    crown = subroots.select(F.lit("").alias("branch"), F.col("branch").alias("order"), "node", F.struct("branch", "node").alias("row"))
    crown, _ = _prove(crown, fanout)
    crown = stage(crown.select("row.branch", F.col("row.node").alias("subroot"), F.col("top").alias("root"), F.col("proof").alias("rest")), "manifest-crown")
    unstage(digests)
    made = ("subroot", "root", "proof")
    return rows.join(crown, "branch").select(
        *(F.col("row")[c].alias(c) for c in leaves.columns if c not in made), "subroot", "root", F.concat("proof", "rest").alias("proof")
    )


def fold(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a leaf's digest and a proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def siblings(proof: str | Column = "proof") -> Column:
    """All digests of a proof, joined from the leaf's level up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step.left, step.right)), "")
