"""A Merkle manifest of a table: one root for all rows, and a proof for each.

Every row is hashed to a leaf. The leaves of a group form a tree, and the roots
of the groups form one more. A row's proof lists the hashes beside its way to
the root, so anyone who has the root can check a row without the other rows.

Trees are built level by level. A node's index gives the indices of its siblings,
so a level joins itself on them, and the first node of each run then emits the
parent. Levels are written to the shared folder, so none is computed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slateflow.llm.storage import stored

#: Levels whose proofs are joined in one plan before they are written.
JOINED_LEVELS = 4
PROOF = "array<struct<before:binary,after:binary>>"


def digest(data: Column) -> Column:
    """SHA-256 of binary hashes, taken over their lower-case hex text."""
    return F.unhex(F.sha2(F.lower(F.hex(data)), 256))


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 of a row, as binary.

    Each value counts as its length in bytes, a colon and its text, and null as
    a dash, so no two different rows are hashed from the same bytes.
    """
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's hash and its proof."""
    return F.aggregate(proof, leaf, lambda at, step: digest(F.concat(step["before"], at, step["after"])))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all hashes in a proof, as hex text."""
    steps = F.transform(proof, lambda step: F.lower(F.hex(F.concat(step["before"], step["after"]))))
    return F.sha2(F.array_join(steps, ""), 256)


def numbered(nodes: DataFrame) -> DataFrame:
    """Adds each node's index ``at`` in its tree by ``key`` and ``hash``, and the tree's ``size``.

    Nodes are first cut into ranges of the whole order, so a large tree is
    numbered by many tasks.
    """
    ranged = stored(nodes.repartitionByRange("tree", "key", "hash").withColumn("part", F.spark_partition_id()),
                    "manifest-order")
    parts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    parts = parts.select(F.col("tree").alias("of"), F.col("part").alias("p"), before.alias("before"),
                         F.sum("n").over(tree).alias("size"))
    inside = F.row_number().over(Window.partitionBy("tree", "part").orderBy("key", "hash"))
    return (ranged.withColumn("inside", inside)
            .join(parts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("p")))
            .withColumn("at", F.col("before") + F.col("inside") - 1)
            .drop("of", "p", "part", "before", "inside"))


def with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Adds the joined hashes of the siblings ``before`` and ``after`` each node of a level."""
    at, slot = F.col("at"), F.col("at") % fanout
    none = F.lit(b"")
    before, after = [none], [none]
    level = nodes
    for shift in range(1, fanout):
        partner = at.bitwiseXOR(F.lit(1)) if fanout == 2 else at - slot + (slot + shift) % fanout
        others = nodes.select(F.col("tree").alias(f"tree{shift}"), F.col("at").alias(f"at{shift}"),
                              F.col("hash").alias(f"hash{shift}"))
        level = level.join(others, F.col("tree").eqNullSafe(F.col(f"tree{shift}"))
                           & (partner == F.col(f"at{shift}")), "left")
        found = F.col(f"at{shift}")
        before.append(F.when(found < at, F.col(f"hash{shift}")).otherwise(none))
        after.append(F.when(found > at, F.col(f"hash{shift}")).otherwise(none))
    return level.select(*nodes.columns, F.concat(*before).alias("before"), F.concat(*after).alias("after"))


def climb(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels of the trees over ``leaves(tree, key, hash, ...)``, with each node's siblings.

    The last level has one node for each tree. Trees that are finished before stay as they are.
    """
    nodes = stored(numbered(leaves), "manifest-leaves")
    most = nodes.agg(F.max("size")).first()[0] or 1
    levels = [stored(with_siblings(nodes, fanout), "manifest-level")]
    while most > 1:
        joined = F.when(F.col("size") > 1, digest(F.concat("hash", "after"))).otherwise(F.col("hash"))
        nodes = levels[-1].where(F.col("at") % fanout == 0).select(
            "tree", F.floor(F.col("at") / fanout).alias("at"), F.ceil(F.col("size") / fanout).alias("size"),
            joined.alias("hash"))
        levels.append(stored(with_siblings(nodes, fanout), "manifest-level"))
        most = -(-most // fanout)
    return levels


def descend(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """The leaves with what ``above(tree, at, proof, top)`` says of their trees, and whole proofs.

    Going down, each node puts its own siblings before its parent's proof.
    """
    nothing = F.array().cast(PROOF)
    for height in reversed(range(len(levels))):
        parents = above.select(F.col("tree").alias("of"), F.col("at").alias("parent"), F.col("proof").alias("rest"), "top")
        own = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(nothing)
        above = (levels[height].join(parents, F.col("tree").eqNullSafe(F.col("of"))
                                     & (F.floor(F.col("at") / fanout) == F.col("parent")))
                 .withColumn("proof", F.concat(own, "rest")).drop("of", "parent", "rest"))
        if height and height % JOINED_LEVELS == 0:
            above = stored(above, "manifest-proofs")
    return above


def manifest(rows: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang",
             carry: list[str] | None = None, fanout: int = 2) -> DataFrame:
    """Leaf, root and proof of every row, hashed over ``columns``.

    Returns ``row`` (a struct of the ``carry`` columns, by default the id),
    ``leaf``, ``subroot`` (of the row's group), ``root``, all as binary, and
    ``proof``. A row is unchanged if ``fold(row_hash(...), proof)`` gives the root.
    Runs of ``fanout`` nodes share a parent; the last run of a level may be shorter.

    Leaves are ordered by id, groups by name, both with null first. Rows with
    equal ids are ordered by hash, and equal rows each get a leaf. An empty table
    gives an empty result. Text is hashed once; only hashes are shuffled.
    """
    leaves = rows.select(F.struct(*[rows[c] for c in carry or [id_col]]).alias("row"),
                         rows[group_col].alias("tree"), rows[id_col].alias("key"),
                         row_hash([rows[c] for c in columns]).alias("hash"))
    levels = climb(stored(leaves, "manifest-rows"), fanout)
    groups = climb(levels[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "hash"), fanout)
    no_steps = F.array().cast(PROOF).alias("proof")
    root = groups[-1].select("tree", "at", no_steps, F.col("hash").alias("top"))
    subroots = descend(groups, root, fanout).select(
        F.col("key").alias("tree"), F.lit(0).alias("at"), "proof",
        F.struct(F.col("hash").alias("subroot"), F.col("top").alias("root")).alias("top"))
    return descend(levels, subroots, fanout).select("row", F.col("hash").alias("leaf"), "top.subroot", "top.root", "proof")
