"""A Merkle manifest of a dataset: one digest for all documents, and a check of each against it.

Documents are the leaves of one tree for each group (by default a language), in the order of their ids.
Every eight consecutive nodes get a parent, until one is left: the group's root. The roots of the groups
are the leaves of a last tree, whose root stands for the whole dataset.

Each node is stored with the digests of its children and a link to its parent. A recursive query climbs
from the documents to the root, a level in each step. It folds the digest of what was found with those
beside it, so a document that was changed ends at another root. Documents of one parent have the same way up
and climb as one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerbook.llm.staging import stage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
_BYTES = 32
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """SHA-256 of all fields in turn: the length in bytes, a colon and the value, or a dash for null."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*(F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v), F.lit(":"), v)) for v in values)), 256))


def _node_digest(digests: str) -> str:
    """SQL for the digest of one or more digests, which are hashed as hexadecimal text."""
    return f"unhex(sha2(lower(hex({digests})), 256))"


def _beside(digests: str, place: str) -> tuple[str, str]:
    """SQL for the digests before and after a place."""
    return f"substring({digests}, 1, {_BYTES} * {place})", f"substring({digests}, {_BYTES} * ({place} + 1) + 1)"


def with_positions(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add each row's ``position`` in its group, from 0, and the group's ``last`` one.

    Rows are sorted by ranges, and the ranges' row counts give each one its offset, so a group may be of any size.
    """
    ordered = stage(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("at", F.monotonically_increasing_id())
                    .withColumn("part", F.spark_partition_id()), "ordered")
    groups = Window.partitionBy("in_group")
    parts = ordered.groupBy(F.col("part").alias("in_part"), F.col(group).alias("in_group")) \
        .agg(F.min("at").alias("first"), F.count("*").alias("n")) \
        .withColumn("offset", F.sum("n").over(groups.orderBy("in_part")) - F.col("n") - F.col("first")) \
        .withColumn("last", F.sum("n").over(groups) - 1)
    parts = stage(parts, "offsets")
    return ordered.join(parts, (F.col("part") == F.col("in_part")) & F.col(group).eqNullSafe(F.col("in_group"))) \
        .withColumn("position", F.col("at") + F.col("offset")).drop("at", "part", "in_part", "in_group", "first", "n", "offset")


def _grow(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes above and including ``nodes`` (tree, level, position, last, children, digest), and the trees' roots."""
    every, level = nodes, nodes
    while not (rest := level.where("last > 0")).isEmpty():
        level = stage(
            rest.groupBy("tree", "level", F.expr(f"position div {FANOUT}").alias("position"), F.expr(f"last div {FANOUT}").alias("last"))
            .agg(F.sort_array(F.collect_list(F.struct("position", "digest"))).alias("members"))
            .selectExpr("tree", "level + 1 AS level", "position", "last",
                        "unhex(array_join(transform(members, m -> hex(m.digest)), '')) AS children")
            .withColumn("digest", F.expr(_node_digest("children"))), "level")
        every = every.union(level)
    return every, every.where("last = 0").select("tree", "digest")


def _linked(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's key, its ``parent`` and its ``place`` among the parent's children; a tree's root has those of ``roots``."""
    up = roots.select(F.col("tree").alias("of"), F.col("parent").alias("above"), F.col("place").alias("beside"))
    return nodes.join(up, (F.col("tree") == F.col("of")) & (F.col("last") == 0), "left").selectExpr(
        "*", "struct(tree, level, position) AS node",
        f"IF(last > 0, struct(tree, level + 1 AS level, position div {FANOUT} AS position), above) AS parent",
        f"IF(last > 0, position % {FANOUT}, beside) AS place").drop("of", "above", "beside")


def _climb(starts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Climb from the parents of the leaves to the root: (node, folded, beside).

    ``folded`` are the root digests that the node's leaves lead to, ``beside`` all digests passed on the way.
    """
    before, after = _beside("n.children", "c.place")
    spark = starts.sparkSession
    limit = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")  # one row for each parent of leaves and level
    try:
        return stage(spark.sql(f"""
            WITH RECURSIVE climb AS (
                SELECT node, parent, place, folded, CAST('' AS BINARY) AS beside FROM {{starts}}
                UNION ALL
                SELECT c.node, n.parent, n.place,
                       transform(c.folded, leaf -> {_node_digest(f"concat({before}, leaf, {after})")}),
                       concat(c.beside, {before}, {after})
                FROM climb c JOIN {{nodes}} n ON c.parent = n.node)
            SELECT node, folded, beside FROM climb WHERE parent IS NULL""", starts=starts, nodes=nodes), "climb")
    finally:
        spark.conf.set(_ROW_LIMIT, limit)


def verify(docs: DataFrame, found_text: str, fields: Sequence[str] = FIELDS, id_col: str = "doc_id",
           text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """Build the manifest of ``docs`` and check against it each document with the text found now.

    ``found_text`` names the column with the text as it was found. Returns for each row the id, leaf, subroot (root of
    its group), root, proof_sha256 (digest of all digests that its check needs), folded_root (what the found text
    leads to) and verified (whether that is the root). Digests are lowercase hex.

    Null differs from an empty text. A null group is a group of its own and the first. Rows without an id come first in
    their group; rows with the same id are ordered by their digests, and repeated rows are leaves of their own. A
    dataset of one document has that document's leaf as its root. No rows give no rows.
    """
    found = [F.col(found_text) if f == text_col else F.col(f) for f in fields]
    leaves = stage(docs.select(F.struct(F.lit(False).alias("top"), F.col(group_col).cast("string").alias("name")).alias("tree"),
                               F.col(id_col).alias("id"), leaf_digest(fields).alias("leaf"), leaf_digest(found).alias("found")), "leaves")
    before, after = _beside("children", "i")
    runs = stage(
        with_positions(leaves, "tree", ["id", "leaf"])
        .groupBy("tree", F.expr(f"position div {FANOUT}").alias("position"), F.expr(f"last div {FANOUT}").alias("last"), F.expr("last = 0").alias("lone"))
        .agg(F.sort_array(F.collect_list(F.struct("position", "id", "leaf", "found"))).alias("leaves"))
        .selectExpr("*", "1 AS level", "unhex(array_join(transform(leaves, x -> hex(x.leaf)), '')) AS children")
        .selectExpr("*", f"IF(lone, children, {_node_digest('children')}) AS digest",
                    f"transform(leaves, (x, i) -> IF(lone, x.found, {_node_digest(f'concat({before}, x.found, {after})')})) AS folded"), "runs")
    shape = ["tree", "level", "position", "last", "children", "digest"]
    nodes, subroots = _grow(runs.select(*shape))

    # The groups' roots are the leaves of the last tree.
    subroots = stage(subroots.withColumn("all", F.struct(F.lit(True).alias("top"), F.lit(None).cast("string").alias("name"))), "subroots")
    placed = stage(with_positions(subroots, "all", ["tree"]), "placed")
    top, root = _grow(placed.selectExpr("all AS tree", "0 AS level", "position", "last", "CAST(NULL AS BINARY) AS children", "digest"))
    nothing = "CAST(NULL AS STRUCT<tree: STRUCT<top: BOOLEAN, name: STRING>, level: INT, position: BIGINT>)"
    links = stage(placed.selectExpr(
        "tree", f"IF(last > 0, struct(all AS tree, 1 AS level, position div {FANOUT} AS position), {nothing}) AS parent",
        f"position % {FANOUT} AS place", "digest AS subroot"), "links")
    ends = root.selectExpr("tree", f"{nothing} AS parent", "CAST(NULL AS BIGINT) AS place")
    linked = stage(_linked(nodes.where("level > 1"), links).union(_linked(top.where("level > 0"), ends)), "nodes")
    climbed = _climb(_linked(runs.select(*shape, "folded"), links), linked)

    whole = root.first()
    rows = runs.withColumn("node", F.struct("tree", "level", "position")).join(climbed.withColumnRenamed("folded", "ends"), "node") \
        .join(links.select("tree", "subroot"), "tree") \
        .select("children", "beside", "ends", "subroot", F.posexplode("leaves").alias("i", "x"))
    text = "lower(hex({}))".format
    return rows.selectExpr(
        f"x.id AS `{id_col}`", f"{text('x.leaf')} AS leaf", f"{text('subroot')} AS subroot",
        f"'{bytes(whole.digest).hex() if whole else ''}' AS root",
        f"sha2({text(f'concat({before}, {after}, beside)')}, 256) AS proof_sha256", f"{text('ends[i]')} AS folded_root") \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
