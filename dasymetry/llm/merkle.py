"""Merkle manifest of a dataset: a hash tree over all documents, and each document's proof.

Every group of documents (a language, say) has a binary hash tree over its
documents in order of id, and the groups' roots have a tree of their own whose
root stands for the whole dataset. A document's proof lists the siblings on its
way up; with them, its own fields are enough to compute the root again.

Documents are numbered within their group and cut into blocks of 2 ** BITS.
Inside a block, the binary digits of the number are grouped away one after the
other, each step nesting the children under their parent. The nested block then
holds every sibling that its proofs need, so they come from one `transform` and
`explode`. Blocks are the leaves of the next layer in the same way. Only whole
blocks, never single documents, meet the path above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dasymetry.llm.text import stored

#: Levels of the tree that one block holds.
BITS = 8


def fields_hash(*fields: str | Column) -> Column:
    """Hash of a record: for each field `-` if NULL, else its length in UTF-8 bytes, a colon and its value."""
    def framed(field: str | Column) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """(tree, n, rank, node, item): leaves numbered within their group, groups numbered in order, n leaves in the group.

    Rows are sorted over all tasks; every task then only needs to know how many
    rows of its groups lie in the tasks before it.
    """
    order = [F.asc_nulls_first("group"), F.asc_nulls_first("id"), F.asc("node"), F.asc("salt")]
    placed = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "group", "node", "item", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")),
        "merkle-leaves")
    # One row for each group in each task: about as many as there are tasks and groups.
    runs = placed.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("group")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = stored(runs.select(
        F.col("group").alias("_group"), F.col("part").alias("_part"), F.sum("size").over(tree).alias("n"),
        (F.sum("size").over(before) - F.col("size") - F.col("first")).alias("shift"),
        (F.dense_rank().over(Window.orderBy(F.asc_nulls_first("group"))) - 1).cast("long").alias("tree")), "merkle-offsets")
    return placed.join(offsets, F.col("group").eqNullSafe(F.col("_group")) & (F.col("part") == F.col("_part"))).select(
        "tree", "n", (F.col("at") + F.col("shift")).alias("rank"), "node", "item")


def _blocks(nodes: DataFrame) -> DataFrame:
    """(tree, n, block, node, inside): each block's hash over its nested children."""
    digits = [F.shiftright("rank", level).bitwiseAND(F.lit(1)).cast("int").alias(f"digit{level}") for level in range(BITS)]
    level_up = nodes.select("tree", "n", F.shiftright("rank", BITS).alias("block"), *digits, "node", F.col("item").alias("inside"))
    # Every following group lies within a block, so this is the only shuffle.
    level_up = level_up.repartition("tree", "block")
    for level in range(BITS):
        children = F.array_sort(F.collect_list(F.struct(f"digit{level}", "node", "inside")))
        rest = [f"digit{higher}" for higher in range(level + 1, BITS)]
        grouped = level_up.groupBy("tree", "n", "block", *rest).agg(children.alias("inside"))
        level_up = grouped.withColumn("node", F.when(
            F.col("n") > 1 << level, F.sha2(F.array_join(F.col("inside")["node"], ""), 256)).otherwise(F.col("inside")[0]["node"]))
    return level_up


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, blocks of those blocks and so on, until each tree is one block."""
    largest = nodes.agg(F.max("n")).first()[0] or 0
    layers = [stored(_blocks(nodes), "merkle-blocks")]
    while largest > 1 << BITS:
        largest = (largest - 1 >> BITS) + 1
        nodes = layers[-1].select("tree", (F.shiftright(F.col("n") - 1, BITS) + 1).alias("n"), F.col("block").alias("rank"),
                                  "node", F.struct("block").alias("item"))
        layers.append(stored(_blocks(nodes), "merkle-blocks"))
    return layers


def _no_path() -> Column:
    return F.array().cast("array<struct<left:string,right:string>>")


def _proofs(inside: Column, above: Column, level: int) -> Column:
    """(item, path) of everything below a node; `path` has the siblings left and right of each step, lowest first."""
    def child(node: Column, place: Column) -> Column:
        left, right = F.when(place == 1, F.get(inside, F.lit(0))["node"]), F.when(place == 0, F.get(inside, F.lit(1))["node"])
        step = F.struct(F.coalesce(left, F.lit("")).alias("left"), F.coalesce(right, F.lit("")).alias("right"))
        path = F.concat(F.when(F.col("n") > 1 << level, F.array(step)).otherwise(_no_path()), above)
        return _proofs(node["inside"], path, level - 1) if level else F.struct(node["inside"].alias("item"), path.alias("path"))

    found = F.transform(inside, child)
    return F.flatten(found) if level else found


def _down(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """(item, path, subroot, root) of the lowest layer's items, given (tree, path, subroot, root) of every tree."""
    paths = above.withColumn("block", F.lit(0).cast("long"))
    for depth, blocks in enumerate(reversed(layers), 1):
        proofs = blocks.join(paths, ["tree", "block"]).select(
            "tree", "subroot", "root", F.explode(_proofs(F.col("inside"), F.col("path"), BITS - 1)).alias("proof")).select(
            "tree", "subroot", "root", "proof.*")
        paths = proofs if depth == len(layers) else proofs.select("tree", "subroot", "root", "path", "item.block")
    return paths


def manifest(docs: DataFrame, leaf: Column, group: str = "lang", order: str = "doc_id", **carried: Column) -> DataFrame:
    """(order column, leaf, carried columns, path, subroot, root) of every document.

    `leaf` is the document's hash. Documents are ordered by `order` within
    their `group`, NULL first; rows that share an id follow in order of their
    hash. While more than one node remains, every two consecutive ones become
    the hash of their hex digests, and a last single one the hash of its own.
    `path` holds the siblings (left, right) on the way from the document to
    `root`, empty where there is none. An empty table gives an empty result.
    Only the named columns are read, so others can have any name.
    """
    item = F.struct(F.col(order), leaf.alias("leaf"), *(value.alias(name) for name, value in carried.items()))
    rows = docs.select(F.col(group).alias("group"), item.alias("item"))
    leaves = stored(rows.select("group", F.col("item")[order].alias("id"), F.col("item.leaf").alias("node"), "item",
                                F.monotonically_increasing_id().alias("salt")), "merkle-documents")
    layers = _layers(_numbered(leaves))
    # The roots of all groups, in the groups' order, are the leaves of the last tree.
    top = _layers(layers[-1].select(
        F.lit(0).cast("long").alias("tree"), F.lit(layers[-1].count()).cast("long").alias("n"), F.col("tree").alias("rank"), "node",
        F.struct("tree", F.col("node").alias("subroot")).alias("item")))
    root = top[-1].select("tree", F.lit("").alias("subroot"), F.col("node").alias("root"), _no_path().alias("path"))
    groups = _down(top, root).select("item.tree", "item.subroot", "root", "path")
    return _down(layers, groups).select("item.*", "path", "subroot", "root")


def siblings_hash(path: str | Column) -> Column:
    """One hash for a whole proof: that of all siblings, level by level from the document up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that a document's hash and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
