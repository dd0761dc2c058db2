"""A Merkle manifest of a dataset: one digest for all of it, and for each row a proof that it belongs there.

Rows are the leaves of one tree per group, and the groups' roots are the
leaves of a further tree. In each tree, leaves are ranked, and every node is
labelled with the interval of leaf ranks that it covers. A parent covers WIDTH
consecutive nodes, so its rank interval also names the bucket in which its
children find it. Trees grow from the leaves up with one small grouping a
level. Proofs are handed down from the roots: on each level, nodes join the
parent whose interval contains theirs, and what that interval covers besides
are their siblings. Levels shrink by WIDTH, so all joins together handle about
half as many rows again as there are leaves, and no key holds more than WIDTH.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from riskspark.llm.storage import stored

#: Children of a node.
WIDTH = 3


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, in lowercase hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its size in UTF-8 bytes, a colon and the value; a null as a dash."""
    texts = [c.cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """Leaves with ``size``, the number of leaves in their tree, and their rank there as the interval from ``low`` to ``high``.

    Rows are sorted across tasks; only the number of each tree's rows in each
    task is summed up, so a tree may hold any share of all rows.
    """
    placed = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("place", F.monotonically_increasing_id()), "ranked-leaves")
    part = F.shiftright("place", 33).alias("part")
    runs = placed.groupBy("tree", part).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    rank = F.col("place") + F.col("shift")
    return (placed.withColumn("part", part).join(runs, ["tree", "part"])
            .select("tree", "size", rank.alias("low"), rank.alias("high"), "digest", "row"))


def _grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of nodes from the leaves up, and each tree's top node with its level."""
    levels, tops, width = [stored(leaves, "tree-leaves")], [], 1
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    while True:
        nodes = levels[-1]
        tops.append(nodes.where("low = 0 AND high = size - 1").select("tree", F.lit(len(levels) - 1).alias("level"), "digest"))
        if largest <= width:
            return levels, reduce(DataFrame.unionByName, tops)
        unfinished, width = nodes.where(F.col("size") > width), width * WIDTH
        levels.append(stored(
            unfinished.groupBy("tree", "size", _bucket(width).alias("bucket"))
            .agg(F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias("children"))
            .select("tree", "size", "bucket", F.get("children", F.lit(0))["low"].alias("low"), F.array_max("children")["high"].alias("high"),
                    digest(_joined(F.col("children"))).alias("digest"), "children"), "tree-nodes"))


def _bucket(width: int) -> Column:
    return F.floor(F.col("low") / width).cast("bigint")


def _prove(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Leaves with their proof and the roots above them; ``tops`` holds what is known of each tree's top node."""
    above, width = None, WIDTH ** len(levels)
    for level in reversed(range(len(levels))):
        # A top node has no siblings in its tree, and takes over what is known of it.
        parents = tops.where(F.col("level") == level).select(
            "tree", F.lit(0).cast("bigint").alias("bucket"), F.lit(0).cast("bigint").alias("from"), F.lit((1 << 63) - 1).alias("to"),
            F.lit(None).cast("array<struct<low:bigint,high:bigint,digest:string>>").alias("children"), "proof", "roots")
        parents = parents if above is None else parents.unionByName(above)
        nodes = levels[level].withColumn("parent", _bucket(width))
        inside = ((nodes["tree"] == parents["tree"]) & (nodes["parent"] == parents["bucket"])
                  & (nodes["low"] >= parents["from"]) & (nodes["high"] <= parents["to"]))
        siblings = F.struct(_joined(F.filter(parents["children"], lambda c: c["high"] < nodes["low"])).alias("left"),
                            _joined(F.filter(parents["children"], lambda c: c["low"] > nodes["high"])).alias("right"))
        proof = F.when(parents["children"].isNull(), parents["proof"]).otherwise(F.concat(F.array(siblings), parents["proof"])).alias("proof")
        joined = nodes.join(parents, inside)
        if level == 0:
            return joined.select(nodes["row"], nodes["digest"], nodes["tree"], proof, parents["roots"])
        above = joined.select(nodes["tree"], nodes["bucket"], nodes["low"].alias("from"), nodes["high"].alias("to"), nodes["children"], proof, parents["roots"])
        width //= WIDTH


def prove_rows(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """``rows`` with the columns subroot, root and proof.

    ``leaf`` names the column with each row's digest. Leaves ascend by ``order``
    and then by digest within their ``group``; groups ascend as UTF-8 bytes, null
    first. ``subroot`` is the root of the row's group and ``root`` that of all.
    ``proof`` holds for each level, from the row up, the joined digests of the
    siblings to the left and to the right; see ``fold``. Columns of ``rows`` that
    are named like a result are replaced. Equal rows have a place each.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    leaves = rows.select(tree, F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    levels, tops = _grow(_ranked(leaves, "order", "digest"))
    groups = tops.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest", F.struct("tree", "level").alias("row"))
    upper_levels, upper_tops = _grow(_ranked(groups, "order"))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    known = _prove(upper_levels, upper_tops.select("tree", "level", nothing.alias("proof"), F.array("digest").alias("roots")))
    known = stored(known.select("row.tree", "row.level", "proof", F.concat(F.array("digest"), "roots").alias("roots")), "tree-tops")
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")]
    return _prove(levels, known).select(*kept, F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and a proof; it equals the dataset's root only for the row that was proved."""
    return F.aggregate(proof, leaf, lambda below, level: digest(level["left"], below, level["right"]))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)
