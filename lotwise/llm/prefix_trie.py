"""A trie of conversations that start alike, with totals for each shared beginning.

A node is a sequence of first turns; all conversations that start with it are its
members.  Within a conversation, nodes are known by the hashes of their turns; elsewhere,
by their smallest member and their depth, which no two nodes share.

Totals of subtrees come from a rollup over bands of ``HEIGHT`` levels.  A node hands its
values only to its ancestors inside its band.  The tops of the bands form a trie of their
own, ``HEIGHT`` times flatter, whose totals are found in the same way; each finished total
is then handed to the band above.  So no node writes more than ``HEIGHT`` rows, and the
number of rounds is the logarithm of the depth.

Conversations are numbered by a range sort of all turns, so a very long one is spread over
many tasks, and a beginning that very many share is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.scratch import Scratch
from lotwise.operators.ranking import global_rank

#: Levels of one band.
HEIGHT = 16


def _paths(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """Each turn with its depth and the hashes (x, y) of its conversation up to it."""
    ranked = scratch.write(global_rank(turns, ["conv", "turn", "a", "b", "cost"]), "ranked")
    start = ranked.groupBy("conv").agg(F.min("rank").alias("start"))
    steps = (ranked.join(start, "conv").withColumn("depth", F.col("rank") - F.col("start") + 1)
             .withColumn("band", F.floor(F.col("depth") / HEIGHT))
             .withColumn("p", F.xxhash64("depth", "a", "b")).withColumn("q", F.xxhash64("b", "depth", "a"))
             .select("conv", "band", "depth", "p", "q", "cost"))
    steps = scratch.write(steps, "steps")
    # One row a band of a conversation is put in order, not one a turn.
    bands = steps.groupBy("conv", "band").agg(F.bit_xor("p").alias("p"), F.bit_xor("q").alias("q"))
    above = Window.partitionBy("conv").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    before = bands.select("conv", "band", *(F.coalesce(F.bit_xor(c).over(above), F.lit(0)).alias(f"{c}0") for c in "pq"))
    within = Window.partitionBy("conv", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return (steps.withColumn("p", F.bit_xor("p").over(within)).withColumn("q", F.bit_xor("q").over(within))
            .join(before, ["conv", "band"])
            .select("conv", "depth", F.col("p").bitwiseXOR(F.col("p0")).alias("x"),
                    F.col("q").bitwiseXOR(F.col("q0")).alias("y"), "cost"))


def _sum(steps: Column, value: str) -> Column:
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step[value]).alias(value)


def _rollup(bands: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over each node's subtree inside its band."""
    sums = [_sum(F.slice("steps", F.col("i"), F.lit(HEIGHT)), v) for v in values]
    at = F.element_at("steps", F.col("i"))
    return (bands.select("steps", F.explode(F.sequence(F.lit(1), F.size("steps"))).alias("i"))
            .select(at["owner"].alias("owner"), at["depth"].alias("depth"), *sums)
            .groupBy("owner", "depth").agg(*(F.sum(v).alias(v) for v in values)))


def subtree_totals(paths: DataFrame, values: list[str], scratch: Scratch, level: int = 0) -> DataFrame:
    """(owner, depth, *values) with each value summed over the node's subtree.

    ``paths`` (conv, depth from 0, owner, *values) holds every conversation's way through
    the trie, and each node's values once, where conv = owner; elsewhere they are 0.
    """
    bands = (paths.groupBy("conv", F.floor(F.col("depth") / HEIGHT).alias("band"))
             .agg(F.sort_array(F.collect_list(F.struct("depth", "owner", *values))).alias("steps")))
    if (paths.agg(F.max("depth")).first()[0] or 0) < HEIGHT:
        return _rollup(bands, values)
    bands = scratch.write(bands, f"bands-{level}")
    top = F.element_at("steps", 1)
    tops = bands.select("conv", F.col("band").alias("depth"), top["owner"].alias("owner"),
                        *(_sum(F.col("steps"), v) for v in values))
    own = tops.groupBy("owner", "depth").agg(*(F.sum(v).alias(v) for v in values)).withColumnRenamed("owner", "conv")
    # A conversation that owns no band's top has nothing to hand up from there.
    ways = tops.select("conv", "depth", "owner").join(own.select("conv").distinct(), "conv", "left_semi")
    flat = ways.join(own, ["conv", "depth"], "left").select(
        "conv", "depth", "owner", *(F.when(F.col("conv") == F.col("owner"), F.coalesce(v, F.lit(0))).otherwise(0).alias(v)
                                    for v in values))
    whole = subtree_totals(scratch.write(flat, f"tops-{level}"), values, scratch, level + 1)
    below = whole.where("depth > 0").select(
        F.col("owner").alias("conv"), (F.col("depth") - 1).alias("band"), *(F.col(v).alias(f"{v}_below") for v in values))
    # What a band's top has gathered joins the values of the turn just above it.
    last = F.element_at("steps", -1)
    more = F.struct(last["depth"].alias("depth"), last["owner"].alias("owner"),
                    *((last[v] + F.coalesce(f"{v}_below", F.lit(0))).alias(v) for v in values))
    carried = bands.join(below, ["conv", "band"], "left").withColumn(
        "steps", F.concat(F.slice("steps", F.lit(1), F.size("steps") - 1), F.array(more)))
    return _rollup(carried, values)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends in it.

    Nodes: conv_id (the smallest member), depth (0 for the root, which has no turn),
    parent_conv_id (the parent's conv_id; null for the root), n_convs (members), n_children,
    n_leaves (nodes without children in the subtree) and saved_chars (summed over the
    subtree: members after the first, times the characters of the node's last text).
    Subtrees include their top.  Ends: conv_id, depth, member; the node of a member's last turn.

    Conversations follow ``turn_col``, nulls first; equal turn numbers get a fixed order by
    content.  Null roles and texts count as empty, rows without a conversation are left out,
    and repeated rows are turns of their own.  ``conversations`` may name further
    conversations (first column), which have no turns and end in the root.  Without any
    conversation there is no node.  Other columns are not read.
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    plain = (turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                          F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"),
                          F.length(text).cast("long").alias("cost")).where("conv is not null"))
    paths = scratch.write(_paths(plain, scratch), "paths")
    found = paths.groupBy("x", "y").agg(F.min("conv").alias("owner"), F.count("*").alias("n_convs"))
    ways = paths.join(found, ["x", "y"]).select("conv", "depth", "owner", "cost", "n_convs")

    convs = paths.select("conv").distinct()
    if conversations is not None:
        convs = convs.union(conversations.select(F.col(f"`{conversations.columns[0]}`").cast("long")).where(
            F.col(f"`{conversations.columns[0]}`").isNotNull())).distinct()
    low, total = convs.agg(F.min("conv"), F.count("*")).first()
    root = convs.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(low).cast("long").alias("owner"),
                        F.lit(0).cast("long").alias("cost"), F.lit(total).alias("n_convs"))
    ways = scratch.write(ways.union(root), "ways")

    nodes = ways.where("conv = owner").drop("owner")
    parents = ways.select("conv", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("parent_conv_id"))
    nodes = scratch.write(nodes.join(parents, ["conv", "depth"], "left"), "nodes")
    children = (nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children")))
    nodes = scratch.write(nodes.join(children, ["conv", "depth"], "left").fillna(0, ["n_children"]), "counted")

    own = nodes.select("conv", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("cost")).alias("saved_chars"))
    # Conversations that are copies of a smaller one own no node, and nothing depends on them.
    owners = nodes.select("conv").distinct()
    values = ["n_leaves", "saved_chars"]
    valued = (ways.select("conv", "depth", "owner").join(owners, "conv", "left_semi")
              .join(own, ["conv", "depth"], "left").fillna(0, values))
    totals = subtree_totals(scratch.write(valued, "valued"), values, scratch)
    nodes = (nodes.join(totals.withColumnRenamed("owner", "conv"), ["conv", "depth"])
             .select(F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", *values))
    ends = (ways.groupBy("conv").agg(F.max_by(F.struct("owner", "depth"), "depth").alias("end"))
            .select(F.col("end.owner").alias("conv_id"), "end.depth", F.col("conv").alias("member")))
    return nodes, ends
