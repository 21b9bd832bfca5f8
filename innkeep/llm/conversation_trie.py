"""The tree of beginnings that conversations share.

Two conversations share a node for every number of turns that they begin with alike. Packing them
along this tree shows which text a model would otherwise read more than once.

A node is known by a 128-bit hash of its turns, which grows turn by turn. Sums over subtrees are
taken in bands of ``height`` levels. Inside its band, each node adds its values to itself and to its
ancestors, which are ``height`` at most. What the tops of the bands have then gathered is summed in
the same way along the tree of band tops, which is ``height`` times less deep, and the completed
sum of a top goes to its ancestors in the band above. So the rounds grow with the logarithm of the
longest conversation, and the rows with ``height`` at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.session import checkpoint_root

HEIGHT = 16
SUMS = ("n_leaves", "saved_tokens")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the tree of ``turns``: conv_id, turn, role and text.

    Turns are ordered by turn, null first; those of one number come in a fixed order that depends on
    role and text alone. A null role or text counts as empty. ``conversations`` names all conv_ids,
    also those without turns, which end at the root; without it, only those of ``turns`` count. An
    empty table has no nodes. One task orders a conversation, by hashes and lengths without its text.

    nodes: node (its hash), conv_id (the smallest of its conversations), depth (number of turns),
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (nodes without children in
    its subtree, itself included) and saved_tokens (characters that its subtree would repeat: for each node
    those of its last turn, once less than it has conversations). ends: conv_id and the node of its last turn.
    """
    checkpoint_root(turns.sparkSession)
    if conversations is None:
        conversations = turns
    members = _members(turns, conversations.select("conv_id").distinct(), height).checkpoint()
    # All but conv_id is the same for every member of a node.
    same = [F.first(c).alias(c) for c in ("depth", "parent", "chars", "line")]
    nodes = members.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *same)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").select(
        "node", "conv_id", "depth", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "line",
        F.col("n_children").isNull().cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    ).checkpoint()
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = _subtree_sums(nodes.select("node", "depth", "line", *SUMS), members, deepest, height)
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    result = nodes.drop("line", *SUMS).join(sums, "node").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", *SUMS,
    )
    return result, members.where("is_end").select("conv_id", "node")


def _members(turns: DataFrame, ids: DataFrame, height: int) -> DataFrame:
    """For each conversation and each number of turns that it begins with: the node, its parent, the
    characters of its last turn, and in ``line`` the node after its ``height`` nearest ancestors."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.select(
        "conv_id", F.lit(1).alias("kind"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.length(text).cast("bigint").alias("chars"),
    )
    no_turn = (F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), *(F.lit(0).cast("bigint").alias(c) for c in ("a", "b", "chars")))
    in_order = Window.partitionBy("conv_id").orderBy("kind", F.col("turn").asc_nulls_first(), "a", "b")
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    rows = hashed.union(ids.select("conv_id", F.lit(0), *no_turn))
    rows = rows.select("conv_id", "a", "b", "chars", (F.row_number().over(in_order) - 1).alias("depth"))

    def with_place(column: str) -> Column:
        return F.when(F.col("depth") == 0, F.lit(0).cast("bigint")).otherwise(F.xxhash64("depth", column))

    def before(column: str) -> Column:
        return F.col(f"all_{column}").bitwiseXOR(F.col(column)).alias(column)

    rows = rows.withColumns({"a": with_place("a"), "b": with_place("b")})
    rows = rows.withColumns({f"all_{c}": F.bit_xor(c).over(by_depth) for c in ("a", "b")})
    rows = rows.select(
        "conv_id", "depth", "chars", F.struct(F.col("all_a").alias("a"), F.col("all_b").alias("b")).alias("node"),
        F.struct(before("a"), before("b")).alias("parent"),
    )
    return rows.select(
        "conv_id", "depth", "chars", "node", "parent", F.collect_list("node").over(by_depth.rowsBetween(-height, 0)).alias("line"),
        F.lead("depth").over(by_depth).isNull().alias("is_end"),
    )


def _subtree_sums(tree: DataFrame, members: DataFrame, deepest: int, height: int) -> DataFrame:
    """The sums of ``SUMS`` over the subtree of each node. ``tree`` has node, depth, line and the values,
    ``members`` conv_id, depth and node."""
    level = F.col("depth") % height  # inside the band

    def added(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node").agg(*(F.sum(c).alias(c) for c in SUMS))

    gathered = tree.select(F.explode(F.slice("line", -(level + 1), level + 1)).alias("node"), *SUMS)
    if deepest < height:
        return added(gathered)
    by_conversation = Window.partitionBy("conv_id").orderBy("depth")
    tops = members.where(level == 0).select("conv_id", "node", (F.col("depth") / height).cast("int").alias("depth"))
    lines = tops.withColumn("line", F.collect_list("node").over(by_conversation.rowsBetween(-height, 0)))
    lines = lines.groupBy("node").agg(F.first("depth").alias("depth"), F.first("line").alias("line"))
    in_band = added(tree.select(F.element_at("line", -(level + 1)).alias("node"), *SUMS))
    complete = _subtree_sums(lines.join(in_band, "node").checkpoint(), tops, deepest // height, height)
    lower_tops = tree.where((level == 0) & (F.col("depth") > 0)).select("node", "line").join(complete, "node")
    handed_up = lower_tops.select(F.explode(F.slice("line", F.lit(1), F.size("line") - 1)).alias("node"), *SUMS)
    return added(gathered.union(handed_up))


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node of ``ends`` the SHA-256 of the conv_ids that end there, in ascending order and
    joined by commas.

    The ids of a node are joined in parts of at most 65,536. Only the digest runs over the parts of
    one node in turn, and holds one at a time.
    """
    part = F.shiftright("conv_id", 16).alias("part")
    ids = F.array_join(F.transform(F.array_sort(F.collect_set("conv_id")), lambda i: i.cast("string")), ",").alias("ids")
    parts = ends.groupBy("node", part).agg(ids).select("node.a", "node.b", "part", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, sha256()
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
                if last == (a, b):
                    digest.update(b",")
                else:
                    done.append((last, digest.hexdigest()))
                    last, digest = (a, b), sha256()
                digest.update(ids.encode())
            yield table(done)
        yield table([(last, digest.hexdigest())])

    def table(done: list) -> pa.RecordBatch:
        done = [(*node, digest) for node, digest in done if node]
        columns = zip(*done) if done else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["a", "b", "digest"])

    found = parts.repartition("a", "b").sortWithinPartitions("a", "b", "part").mapInArrow(run, "a bigint, b bigint, digest string")
    return found.select(F.struct("a", "b").alias("node"), "digest")
