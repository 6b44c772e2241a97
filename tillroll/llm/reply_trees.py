"""Reply trees to training conversations: paths by self-joins, the best branch, one text each.

A message names the message it answers.  Self-joins that double the distance
each time find every message's ancestors, so a path of n messages takes about
log2(n) joins.  Branches are ranked by score and the chosen path is written as
one text, with the places a model learns from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import fresh_dir

# A turn is [role]text[/], so "[" and "]" are control characters.  Inside a
# text they and the escape character itself are written as a backslash and a digit.
ESCAPES = (("\\", "\\0"), ("[", "\\1"), ("]", "\\2"))
CLOSE = "[/]"


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of each tree's best root-to-leaf paths: ``branch`` (its rank), ``depth``, ``role``, ``text``.

    ``messages`` has ``tree_id``, ``message_id`` (unique in its tree),
    ``parent_id`` (null: a root), ``score`` (null: 0), ``role`` and ``text``.
    A path's score is the mean of its messages'; ties go to the smaller leaf.
    A message whose parent is missing is a root.  Messages on a cycle belong
    to no root and are left out.  Messages without a tree id form one tree.
    """
    spark = messages.sparkSession
    path = fresh_dir(spark, "messages")
    # Inside a struct a missing tree id equals another one, so the joins below keep it.
    messages.select(F.struct("tree_id").alias("tree_id"), "message_id", "parent_id", "score", "role", "text").write.parquet(path)
    messages = spark.read.parquet(path)
    nodes = messages.select("tree_id", "message_id")
    parents = messages.select("tree_id", F.col("parent_id").alias("message_id")).where("message_id is not null").distinct()
    known = nodes.join(parents, ["tree_id", "message_id"], "left_semi").withColumnRenamed("message_id", "parent_id")
    leaves = nodes.join(parents, ["tree_id", "message_id"], "left_anti").withColumnRenamed("message_id", "leaf_id")
    up = messages.select("tree_id", "message_id", "parent_id").join(known, ["tree_id", "parent_id"])

    # steps: from each message to its ancestor 2 ** i levels up.  paths: what each leaf has reached so far.
    steps = up.select("tree_id", F.col("message_id").alias("below"), F.col("parent_id").alias("above"))
    paths = leaves.select("tree_id", "leaf_id", F.col("leaf_id").alias("message_id"), F.lit(0).cast("long").alias("height"))
    jump = 1
    most = messages.groupBy("tree_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    while jump < most:
        steps, paths = _kept(spark, steps), _kept(spark, paths)
        if steps.isEmpty():
            break
        higher = paths.join(steps.withColumnRenamed("below", "message_id"), ["tree_id", "message_id"])
        paths = paths.union(higher.select("tree_id", "leaf_id", F.col("above").alias("message_id"), F.col("height") + jump))
        again = steps.select("tree_id", F.col("below").alias("above"), F.col("above").alias("top"))
        steps = steps.join(again, ["tree_id", "above"]).select("tree_id", "below", F.col("top").alias("above"))
        jump *= 2

    roots = nodes.join(up, ["tree_id", "message_id"], "left_anti")
    rooted = paths.join(roots, ["tree_id", "message_id"]).select("tree_id", "leaf_id")
    paths = paths.join(rooted, ["tree_id", "leaf_id"], "left_semi")
    scored = paths.join(messages.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
    leaf = scored.groupBy("tree_id", "leaf_id").agg(
        F.avg(F.coalesce("score", F.lit(0.0))).alias("path_score"), F.max("height").alias("top")
    )
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("path_score"), "leaf_id"))
    chosen = leaf.withColumn("branch", rank).where(F.col("branch") <= branches)
    return (
        paths.join(chosen, ["tree_id", "leaf_id"])
        .withColumn("depth", F.col("top") - F.col("height"))
        .select("tree_id", "branch", "path_score", "message_id", "depth")
        .join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
        .withColumn("tree_id", F.col("tree_id.tree_id"))
    )


def _kept(spark, df: DataFrame) -> DataFrame:
    path = fresh_dir(spark, "paths")
    df.write.parquet(path)
    return spark.read.parquet(path)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One text per branch: ``tree_id``, ``branch``, ``formatted`` and ``loss_spans``.

    ``turns`` has ``tree_id``, ``branch``, ``depth``, ``role`` and ``text``; a
    null role or text is an empty one.  ``loss_spans`` lists the start (from 0)
    and length in characters of the texts whose role is ``learn_from``.
    """
    role, text = (escape(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    turn = F.struct("depth", role.alias("role"), text.alias("text"))
    ordered = turns.groupBy("tree_id", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit("["), t.role, F.lit("]"), t.text, F.lit(CLOSE)))
    # One running sum over the turns gives where each text begins.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        begin = state.at + F.length(t.role) + 2
        span = F.array(F.struct(begin.alias("start"), F.length(t.text).alias("length")))
        return F.struct(
            (begin + F.length(t.text) + len(CLOSE)).alias("at"),
            F.when(t.role == learn_from, F.concat(state.spans, span)).otherwise(state.spans).alias("spans"),
        )

    spans = F.aggregate("turns", start, add, lambda state: state.spans)
    return ordered.select("tree_id", "branch", F.array_join(written, "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    parts = F.split(formatted, r"\[/\]")
    parts = F.slice(parts, 1, F.size(parts) - 1)
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substring_index(F.substring(p, 2, 2**31 - 1), "]", 1)).alias("role"),
            unescape(F.substring_index(p, "]", -1)).alias("text"),
        ),
    )


def learned_text(formatted: Column, spans: Column) -> Column:
    """What a model learns from: the texts under the loss mask, unescaped, nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s.start + 1, s.length))), "")
