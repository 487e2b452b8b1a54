"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each row.

A row's leaf is the SHA-256 of its columns. Leaves of one group (a source) in ascending order of their key
are hashed in runs of ``RUN`` until one digest is left, the group's subroot; the subroots are hashed alike
to the root. Whoever holds the root can check one row by its proof, without the other rows.

Trees are built and proofs handed down in superblocks of ``BLOCK`` neighbouring nodes, so no task ever
holds a whole tree: on the way up each superblock becomes one node of the next, 4096 times smaller table, and on
the way down its nodes are cogrouped with what lies outside of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored

RUN, LEVELS = 16, 3
BLOCK = RUN ** LEVELS
NODE = "tree string, place long, size long, digest string"
ABOVE = "tree string, place long, proof array<string>, subroot string, root string"
PROVED = "key string, leaf string, subroot string, root string, proof array<string>, folded_root string"


def leaf(columns: Sequence[Column]) -> Column:
    """SHA-256 of columns in order, each as its length in bytes, a colon and its text, or ``-`` if NULL."""
    texts = [column.cast("string") for column in columns]
    parts = [F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
             for text in texts]
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(digest: str, proof: Sequence[str]) -> str:
    """The root that a leaf leads to. ``proof`` holds per level the digests before the node and those after it."""
    for before, after in zip(proof[::2], proof[1::2]):
        digest = _hash(before + digest + after)
    return digest


def _levels(size: int, most: int) -> int:
    """How often a tree of ``size`` nodes is hashed in runs before one is left, within one superblock."""
    levels = 0
    while size > 1 and levels < most:
        size, levels = -(-size // RUN), levels + 1
    return levels


def _reduced(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of a superblock and what becomes of them, level by level."""
    found = [nodes]
    for _ in range(levels):
        nodes = [_hash("".join(nodes[at:at + RUN])) for at in range(0, len(nodes), RUN)]
        found.append(nodes)
    return found


def _proofs(levels: list[list[str]]) -> list[list[str]]:
    """For each node of a superblock the digests beside it, up to the superblock's top."""
    beside = []
    for nodes in levels[:-1]:
        runs = [nodes[at:at + RUN] for at in range(0, len(nodes), RUN)]
        beside.append([["".join(run[:at]), "".join(run[at + 1:])] for run in runs for at in range(len(run))])
    return [[text for level, pairs in enumerate(beside) for text in pairs[place // RUN ** level]]
            for place in range(len(levels[0]))]


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, from 0, in their ``tree`` by ``order``, and the tree's ``size``.

    Rows are dealt by range, so a tree of any size spreads over many tasks. Its rows in one partition are
    a run; only the runs' lengths are summed up.
    """
    ranged = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("id", F.monotonically_increasing_id()).withColumn("part", F.shiftright("id", 33)))
    runs = ranged.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("*").alias("length"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "part", F.sum("length").over(tree).alias("size"),
                       (F.sum("length").over(tree.orderBy("part")) - F.col("length") - F.col("first")).alias("shift"))
    return ranged.join(runs, ["tree", "part"]).withColumn("place", F.col("id") + F.col("shift")).drop("id", "part", "shift")


def _climbed(nodes: DataFrame, levels: int) -> DataFrame:
    """Each superblock as one node of the next table."""
    block = RUN ** levels

    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place", ignore_index=True)
        size, place = int(rows["size"][0]), int(rows["place"][0])
        digest = _reduced(rows["digest"].tolist(), _levels(size, levels))[-1][0]
        return pd.DataFrame({"tree": rows["tree"][:1], "place": place // block, "size": -(-size // block), "digest": digest})

    blocks = nodes.select("tree", "place", "size", "digest").groupBy("tree", F.floor(F.col("place") / block))
    return stored(blocks.applyInPandas(reduce, NODE))


def _handed_down(nodes: DataFrame, above: DataFrame, levels: int, schema: str) -> DataFrame:
    """Cogroups superblocks with the proofs of their tops: finishes the nodes' proofs and folds leaves found now."""
    def finish(rows: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        rows, top = rows.sort_values("place", ignore_index=True), top.iloc[0]
        inner = _proofs(_reduced(rows["digest"].tolist(), _levels(int(rows["size"][0]), levels)))
        rows["proof"] = [[*proof, *top["proof"]] for proof in inner]
        rows["subroot"], rows["root"] = top["subroot"], top["root"]
        if schema == PROVED:
            rows["folded_root"] = [fold(digest, proof) for digest, proof in zip(rows["found"], rows["proof"])]
            rows["leaf"] = rows["digest"]
        return rows[[field.split()[0] for field in schema.split(", ")]]

    block = F.floor(F.col("place") / RUN ** levels)
    return nodes.groupBy("tree", block).cogroup(above.groupBy("tree", "place")).applyInPandas(finish, schema)


def _proved(nodes: DataFrame, levels: int, over_groups: bool = False) -> DataFrame:
    """For each node its proof, its group's subroot and the root."""
    size = nodes.agg(F.max("size")).first()[0] or 0
    if size > 1:
        return _handed_down(nodes, _proved(_climbed(nodes, levels), levels, over_groups), levels, ABOVE)
    if over_groups:
        return nodes.select("tree", "place", F.array().cast("array<string>").alias("proof"),
                            F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    # Every group has one node left. These are the leaves of the tree over all groups.
    groups = stored(placed(nodes.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "group"))
    proofs = _proved(groups.drop("group"), levels, over_groups=True)
    return groups.select("group", "place", F.col("digest").alias("top")).join(proofs, "place").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("top").alias("subroot"), "root")


def manifest(rows: DataFrame, columns: Sequence[str], group: str = "source", key: str = "doc_id",
             found: dict[str, str] | None = None, levels: int = LEVELS) -> DataFrame:
    """Per row its key, leaf, subroot, root and proof, and whether the row as it is now still leads to the root.

    ``found`` maps a column to the one that holds its present value, for example read from a copy; without it
    rows are checked as they are. ``verified`` is true if the root folded from the present leaf equals the root.

    NULL groups form one group, which comes first. Rows with equal keys are in the order of their leaves, and
    repeated rows are leaves of their own. An empty table gives no rows. Columns not named are ignored, whatever
    their names. Keys are whole numbers or texts. Superblocks have ``levels`` levels, which changes no digest.
    """
    now = dict(zip(columns, columns)) | (found or {})
    # A mark before each name keeps NULL apart from the empty name, and first in order.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    # Dealing by range reads its input twice, so the wide rows are hashed and left behind first.
    leaves = stored(rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf([F.col(name) for name in columns]).alias("digest"),
                                leaf([F.col(now[name]) for name in columns]).alias("found")))
    leaves = stored(placed(leaves, "key", "digest", "found"))
    above = _proved(_climbed(leaves, levels), levels)
    # pandas would turn whole numbers beside NULLs into floating-point ones.
    kind = leaves.schema["key"].dataType
    proved = _handed_down(leaves.withColumn("key", F.col("key").cast("string")), above, levels, PROVED)
    return (proved.withColumn("key", F.col("key").cast(kind))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
