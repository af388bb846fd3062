"""A Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows are hashed where they are read; only digests travel. The rows of each group
(such as a language) form a tree of ``FANOUT`` children a node, and the group
roots form one more tree above them.

1. Leaves get dense positions in their group and are cut into aligned blocks of
   ``BLOCK`` leaves. One task reduces a block to its subtree's root.
2. Blocks then exchange roots like a butterfly. In each round every block meets the
   ``FANOUT - 1`` partners whose number differs from its own in one digit, takes their
   subtree roots, and hashes the common ancestor itself. After the last round each
   block holds the group's root and its own upper proof: no pass leads back down.
3. Each block completes the proofs of its leaves from its own subtree.

A proof is a list of levels, each with the digests ``before`` and ``after`` the node
on the way up; ``folded`` recomputes the root from a leaf and its proof.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescan.llm.storage import stored
from rulescan.operators.ordering import exclusive_running_sum

FANOUT = 8
BLOCK = FANOUT**4

PROOF = "array<struct<before:string,after:string>>"


def field(value: Column) -> Column:
    """A value as hashed: ``-`` for null, else its length in UTF-8 bytes, a colon and its text."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*values: Column) -> Column:
    """Digest of a row's values, in the given order."""
    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def folded(node: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, node, lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]), 256))


def _parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]


def _levels(nodes: list[str], alone: bool) -> list[list[str]]:
    """Nodes of a block level by level. A group's only block ends at its root, others at the full height."""
    levels, width = [nodes], BLOCK
    while len(levels[-1]) > 1 or (width > 1 and not alone):
        levels.append(_parents(levels[-1]))
        width //= FANOUT
    return levels


def _block_root(leaves: pa.Table) -> pa.Table:
    nodes = leaves.sort_by("position")["leaf"].to_pylist()
    root = _levels(nodes, leaves["blocks"][0].as_py() == 1)[-1][0]
    return leaves.slice(0, 1).select(["tree", "block", "blocks"]).append_column("node", pa.array([root]))


def _block_proofs(leaves: pa.Table, upper: pa.Table) -> pa.Table:
    """Proof of every leaf: siblings inside the block, then the block's own proof."""
    leaves = leaves.sort_by("position")
    levels = _levels(leaves["leaf"].to_pylist(), leaves["blocks"][0].as_py() == 1)
    above = upper["proof"][0].as_py()
    proofs = []
    for place in range(len(leaves)):
        proof = []
        for nodes in levels[:-1]:
            first = place - place % FANOUT
            proof.append({"before": "".join(nodes[first:place]), "after": "".join(nodes[place + 1 : first + FANOUT])})
            place //= FANOUT
        proofs.append(proof + above)
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    same = lambda name: pa.array([upper[name][0].as_py()] * len(leaves), pa.string())
    return (
        leaves.drop_columns(["tree", "position", "block", "blocks"])
        .append_column("subroot", same("subroot"))
        .append_column("root", same("root"))
        .append_column("proof", pa.array(proofs, kind))
    )


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves with their block and the number of blocks of their ``tree``."""
    placed = exclusive_running_sum(leaves, ["tree"], order)
    counts = placed.groupBy("tree").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("blocks"))
    return stored(placed.join(counts, "tree").withColumn("block", F.floor(F.col("position") / BLOCK)), "placed")


def _exchanged(blocks: DataFrame) -> DataFrame:
    """Block roots after all rounds: ``node`` is the root of the tree and ``proof`` leads there from the block."""
    blocks = stored(blocks.withColumn("proof", F.array().cast(PROOF)), "blocks")
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    span = 1
    while span < most:
        digit = F.floor(F.col("block") / span) % FANOUT
        begin = F.col("block") - F.col("block") % (span * FANOUT)
        asked = (
            blocks.where(F.col("blocks") > span)
            .select("tree", "block", "blocks", "proof", digit.alias("digit"), begin.alias("begin"), F.explode(F.sequence(F.lit(0), F.lit(FANOUT - 1))).alias("child"))
            .where(F.col("begin") + F.col("child") * span < F.col("blocks"))
            # A partner beyond the end stands for a shorter subtree, which the last block belongs to.
            .withColumn("partner", F.least(F.col("block") + (F.col("child") - F.col("digit")) * span, F.col("blocks") - 1))
        )
        met = asked.join(blocks.select("tree", F.col("block").alias("partner"), "node"), ["tree", "partner"])
        nodes = F.array_sort(F.collect_list(F.struct("child", "node")))
        part = lambda keep: F.array_join(F.transform(F.filter("nodes", keep), lambda n: n["node"]), "")
        level = F.struct(part(lambda n: n["child"] < F.col("digit")).alias("before"), part(lambda n: n["child"] > F.col("digit")).alias("after"))
        higher = (
            met.groupBy("tree", "block", "blocks", "digit").agg(nodes.alias("nodes"), F.first("proof").alias("proof"))
            .select("tree", "block", "blocks", F.sha2(part(lambda n: F.lit(True)), 256).alias("node"), F.concat("proof", F.array(level)).alias("proof"))
        )
        blocks = stored(blocks.where(F.col("blocks") <= span).unionByName(higher), "blocks")
        span *= FANOUT
    return blocks


def _block_roots(placed: DataFrame) -> DataFrame:
    narrow = placed.select("tree", "block", "blocks", "position", "leaf")
    return narrow.groupBy("tree", "block").applyInArrow(_block_root, "tree string, block long, blocks long, node string")


def manifest(rows: DataFrame, columns: list[str], group: str, key: str, carried: Column | None = None) -> DataFrame:
    """The digest of every row of ``rows``, with the roots it belongs to and the proof that leads there.

    A row's leaf is the digest of its ``columns``, in that order. Returns ``key``, ``leaf``,
    ``carried`` (any string worked out from the row, such as the digest of a changed version),
    ``subroot`` (root of the row's ``group``), ``root`` and ``proof``; other columns are ignored.

    Leaves ascend by ``key``, then by digest; groups by their UTF-8 bytes. Nulls come first
    in both and are a key or group of their own. A group's only leaf is its root. Equal rows are
    leaves of their own, with equal digests. No rows give no rows.
    """
    of = F.col(group).cast("string")
    leaves = rows.select(
        F.col(key).alias("key"), of.alias("of"), leaf(*map(F.col, columns)).alias("leaf"), (F.lit(None) if carried is None else carried).cast("string").alias("carried")
    )
    placed = _placed(leaves.withColumn("tree", field(F.col("of"))), ["key", "leaf"])
    blocks = _exchanged(_block_roots(placed))
    names = placed.groupBy(F.col("tree").alias("member")).agg(F.first("of").alias("of"))
    groups = blocks.where("block = 0").select(F.col("tree").alias("member"), F.col("node").alias("leaf")).join(names, "member")
    groups = _placed(groups.withColumn("tree", F.lit("groups")), ["of"])
    above = _exchanged(_block_roots(groups)).select("tree", "block", F.col("node").alias("subroot"), F.col("node").alias("root"), "proof")
    top = _proofs(groups, above).select(F.col("member").alias("tree"), "root", F.col("proof").alias("top"))
    upper = blocks.join(top, "tree").select("tree", "block", F.col("node").alias("subroot"), "root", F.concat("proof", "top").alias("proof"))
    return _proofs(placed, upper).select(F.col("key").alias(key), "leaf", "carried", "subroot", "root", "proof")


def _proofs(placed: DataFrame, upper: DataFrame) -> DataFrame:
    """Leaves with the roots and the rest of the proof that ``upper`` has for each block."""
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema if f.name not in ("tree", "position", "block", "blocks")]
    schema = ", ".join([*kept, "subroot string", "root string", f"proof {PROOF}"])
    return placed.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block")).applyInArrow(_block_proofs, schema)
