"""The tree of beginnings that conversations share, such as a common system message and first question.

One ``ROLLUP`` over positional columns of message ids counts all beginnings of
up to ``WIDTH`` messages together.  Conversations that go on and still share their
beginning with others continue in the next block of columns, keyed by the node
that they reached.  A conversation that is alone on its node needs no more
grouping: each of its further messages is a node of its own.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.turns import joined_sha256, numbered_turns
from tillroll.session import fresh_dir

WIDTH = 12
SLOTS = [f"m{i}" for i in range(1, WIDTH + 1)]
ROLLUP = f"GROUP BY above, ROLLUP({', '.join(SLOTS)})"
BEGINNING = f"array_compact(array({', '.join(SLOTS)}))"
LEVEL = f"{WIDTH} - ({' + '.join(f'grouping({slot})' for slot in SLOTS)})"

# Every beginning within a block.  A conversation that ends leaves later slots
# null; groups whose last slot is null repeat the beginning before it.
COUNT_BEGINNINGS_SQL = f"""
    SELECT above, {', '.join(SLOTS)}, {LEVEL} AS level,
           count(*) AS n_convs, min(conv_id) AS conv_id, max(length) AS longest
    FROM {{block}} {ROLLUP}
"""

# What lies below every beginning within a block, from what each node adds itself.
# The shallowest node of a group is the one that the group is about.
SUM_SUBTREES_SQL = f"""
    SELECT above, {', '.join(SLOTS)}, {LEVEL} AS level,
           min_by(node, depth) AS node, sum(leaves) AS n_leaves, sum(saved) AS saved_tokens
    FROM {{nodes}} {ROLLUP}
"""


def shared_beginnings(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per different beginning of the given conversations, the empty one included.

    A node is named by its ``depth`` (messages) and the smallest ``conv_id`` that begins so.
    Further columns: ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens`` (characters that need not be read
    again if each shared message is read once; both over the whole subtree), and
    ``ends_sha256``, a digest of the conversations that end there.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``, ordered as by
    ``numbered_turns``.  ``conversations`` (``conv_id``) lists all of them, as some may
    have no messages; without any there are no rows.  Null ids take no part.
    """
    spark = messages.sparkSession
    message_id = F.concat_ws(":", F.md5(F.concat_ws(":", F.length("role"), "role", "text")), F.length("text"))
    turns = _stored(numbered_turns(messages).select("conv_id", "place", message_id.alias("message")))
    lengths = turns.groupBy("conv_id").agg(F.max("place").alias("length"))
    everyone = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    waiting = everyone.join(lengths, "conv_id", "left").select(
        "conv_id", F.coalesce("length", F.lit(0)).alias("length"), F.lit(None).cast("long").alias("above")
    )

    blocks, members, done = [], [], 0
    while done == 0 or not waiting.isEmpty():
        slots = [F.max(F.when(F.col("place") == done + i + 1, F.col("message"))).alias(s) for i, s in enumerate(SLOTS)]
        here = turns.where(F.col("place").between(done + 1, done + WIDTH)).groupBy("conv_id").agg(*slots)
        block = _stored(waiting.join(here, "conv_id", "left").withColumn("beginning", F.expr(BEGINNING)))
        counted = _stored(_beginnings(spark.sql(COUNT_BEGINNINGS_SQL, block=block)))
        blocks.append((done, counted))
        done += WIDTH
        ends = counted.select("above", "beginning", F.col("conv_id").alias("node"), "n_convs")
        found = block.select("conv_id", "length", "above", "beginning").alias("b").join(
            ends.alias("e"), F.expr("b.above <=> e.above and b.beginning = e.beginning")
        )
        found = _stored(found.select("conv_id", "length", "node", "n_convs"))
        members.append(found.where(f"length <= {done} or n_convs = 1").withColumn("grouped", F.lit(done)))
        waiting = found.where(f"length > {done} and n_convs > 1").select("conv_id", "length", F.col("node").alias("above"))

    members = reduce(DataFrame.union, members)
    nodes = _grouped_nodes(blocks).union(_single_nodes(turns, members))
    ends = joined_sha256(members, ["node", "length"], ["conv_id"], "conv_id", ",")
    ends = ends.select(F.col("node").alias("conv_id"), F.col("length").alias("depth"), F.col("sha256").alias("ends_sha256"))
    return nodes.join(ends, ["conv_id", "depth"], "left").fillna({"ends_sha256": hashlib.sha256(b"").hexdigest()})


def _beginnings(groups: DataFrame) -> DataFrame:
    return groups.withColumn("beginning", F.expr(BEGINNING)).where("size(beginning) = level")


def _stored(df: DataFrame) -> DataFrame:
    path = fresh_dir(df.sparkSession, "beginnings")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _grouped_nodes(blocks: list[tuple[int, DataFrame]]) -> DataFrame:
    """The nodes of every block; sums over subtrees pass from the deepest block upwards."""
    found, below = [], None
    for done, counted in reversed(blocks):
        depth = F.col("level") + done
        # In a later block the group of level 0 is the node above, named by its own smallest member.
        named = counted.withColumn("conv_id", F.when(depth > done, F.col("conv_id")).otherwise(F.coalesce("above", "conv_id")))
        parents = named.select("above", "beginning", F.col("conv_id").alias("parent_conv_id")).alias("p")
        nodes = named.where(depth >= (done and done + 1)).alias("n").join(
            parents,
            F.expr("n.above <=> p.above and n.level > 0 and slice(n.beginning, 1, greatest(n.level - 1, 0)) = p.beginning"),
            "left",
        )
        nodes = nodes.select("n.*", "parent_conv_id", depth.cast("long").alias("depth"))
        size = F.coalesce(F.substring_index(F.try_element_at("beginning", F.lit(-1)), ":", -1).cast("long"), F.lit(0))
        goes_on = (F.col("level") == WIDTH) & (F.col("longest") > F.col("depth"))
        leaf = (F.col("longest") == F.col("depth")) | (goes_on & (F.col("n_convs") == 1))
        nodes = nodes.withColumns({"leaves": leaf.cast("long"), "saved": (F.col("n_convs") - 1) * size})
        if below is not None:
            nodes = nodes.join(below, goes_on & (F.col("conv_id") == F.col("_above")), "left").withColumns(
                {c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in ("leaves", "saved")}
            )
        nodes = nodes.withColumn("node", F.struct("conv_id", "depth", "parent_conv_id", "n_convs", "longest"))
        summed = _stored(_beginnings(nodes.sparkSession.sql(SUM_SUBTREES_SQL, nodes=nodes)))
        below = summed.where("level = 0").select(
            F.col("above").alias("_above"), F.col("n_leaves").alias("_leaves"), F.col("saved_tokens").alias("_saved")
        )
        found.append(summed.where("level > 0 or above is null").select("node.*", "n_leaves", "saved_tokens"))
    nodes = reduce(DataFrame.union, found)
    children = nodes.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("_children")
    )
    one = (F.col("longest") > F.col("depth")).cast("long")  # a single conversation's next message
    n_children = F.when(F.col("n_convs") == 1, one).otherwise(F.coalesce("_children", F.lit(0)))
    return nodes.join(children, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", n_children.alias("n_children"), "n_leaves", "saved_tokens"
    )


def _single_nodes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """The further messages of conversations that share no more with others."""
    alone = members.where("n_convs = 1 and length > grouped").select("conv_id", "length", "grouped")
    return turns.join(alone, "conv_id").where("place > grouped").select(
        "conv_id",
        F.col("place").alias("depth"),
        F.col("conv_id").alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"),
        (F.col("place") < F.col("length")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
    )
