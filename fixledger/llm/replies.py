"""Reply trees formatted as conversations.

Messages name the message they reply to. Self-joins that double their reach enumerate the path
from the root to each leaf, so a thread of a thousand replies takes ten joins. The paths of a
tree are ranked by the mean score of their messages, and each chosen path becomes one text.

A turn is written as ``<|role|>`` and its text, closed by ``<|end|>``. Inside texts and roles
``\\`` is doubled and ``<|`` becomes ``<\\|``, so no text can open or close a turn; in roles,
``|>`` becomes ``|\\>`` as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fixledger.llm.stored import stored

OPEN, CLOSE, END = "<|", "|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(OPEN), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit(OPEN)), F.lit("\\\\"), F.lit("\\"))


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit(CLOSE), F.lit("|\\>"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("|\\>"), F.lit(CLOSE)))


def _paths(messages: DataFrame, branches: int | None) -> DataFrame:
    """``tree, leaf, node, height`` of the messages on each chosen path; the leaf has height 0."""
    replies = messages.select("tree", F.col("parent").alias("node")).where("node is not null").distinct()
    nodes = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = messages.select("tree", F.col("node").alias("up"), F.lit(True).alias("known"))
    step = stored(nodes.withColumn("up", F.col("parent")).join(known, ["tree", "up"], "left")
                  .select("tree", "node", F.when(F.col("known"), F.col("up")).alias("up"), F.col("score").alias("total"), F.lit(1).alias("length")),
                  "replies")
    steps = [step]
    finished = step.where("up is null")
    largest = messages.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    # Whoever has climbed further than a tree can be high goes round in a circle.
    while 2 ** (len(steps) - 1) <= largest and not (climbing := step.where("up is not null")).isEmpty():
        further = climbing.union(finished).select("tree", F.col("node").alias("up"), F.col("up").alias("next"),
                                              F.col("total").alias("more"), F.col("length").alias("longer"))
        step = stored(climbing.join(further, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("length") + F.col("longer")).alias("length")), "replies")
        steps.append(step)
        finished = finished.union(step.where("up is null"))
    leaves = finished.join(replies, ["tree", "node"], "left_anti")
    if branches is not None:
        best = Window.partitionBy("tree").orderBy((F.col("total") / F.col("length")).desc(), "node")
        leaves = leaves.withColumn("place", F.row_number().over(best)).where(F.col("place") <= branches)
    path = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("height"))
    for k in range(len(steps) - 2, -1, -1):
        jump = steps[k].where("up is not null").select("tree", "node", "up")
        higher = path.join(jump, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"), F.col("height") + 2**k)
        path = stored(path.union(higher), "reply-paths")
    return path


def format_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``tree, leaf, text, learned`` for the best ``branches`` paths of each tree, or for all.

    ``messages`` has ``tree, node, parent, role, text, score``; ``node`` is unique within its
    tree. ``learned`` lists where the assistant's texts stand in ``text``: ``start`` counts
    code points from 0, ``size`` their number. A message whose parent is null or missing is a
    root. Null texts and roles are empty, null scores zero. Messages that reply to each other
    in a circle hang on no root; they and the replies to them are left out.
    """
    path = _paths(messages, branches).join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
    head = F.concat(F.lit(OPEN), escape_role(F.coalesce("role", F.lit(""))), F.lit(CLOSE))
    body = escape(F.coalesce("text", F.lit("")))
    turns = path.select("tree", "leaf", F.struct(-F.col("height"), head.alias("head"), body.alias("body"),
                                                 (F.col("role") == LEARNED_ROLE).alias("learned")).alias("turn"))
    joined = turns.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(END))), "")
    none = F.expr("struct(0 as at, cast(array() as array<struct<start:int,size:int>>) as spans)")
    walked = F.aggregate("turns", none, lambda seen, t: F.struct(
        (seen.at + F.char_length(t.head) + F.char_length(t.body) + len(END)).alias("at"),
        F.when(t.learned, F.concat(seen.spans, F.array(F.struct(
            (seen.at + F.char_length(t.head)).alias("start"), F.char_length(t.body).alias("size"))))).otherwise(seen.spans).alias("spans")))
    return joined.select("tree", "leaf", written.alias("text"), walked.spans.alias("learned"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``."""
    parts = F.filter(F.split(text, r"<\|end\|>"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescape_role(F.substring_index(F.substr(part, F.lit(len(OPEN) + 1)), CLOSE, 1)).alias("role"),
        unescape(F.substr(part, F.locate(CLOSE, part, len(OPEN) + 1) + len(CLOSE))).alias("text")))


def read_learned(text: Column, learned: Column) -> Column:
    """The texts under the loss mask, in order and with nothing between them."""
    return F.array_join(F.transform(learned, lambda span: unescape(F.substr(text, span.start + 1, span.size))), "")


def conversation_report(conversations: DataFrame) -> DataFrame:
    """Format conversations that are stored turn by turn, and digest what their texts say.

    Each turn replies to the one before it. Repeated turns are all kept, in order of role and
    text. The digests are read back from the formatted text.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("node", F.row_number().over(in_order))
    messages = stored(rows.select(F.col("conv_id").alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
                                  "role", "text", F.lit(0.0).alias("score")), "turns")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return (format_trees(messages).withColumn("turns", read_turns(F.col("text")))
            .withColumn("loss", read_learned(F.col("text"), F.col("learned")))
            .select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("text").cast("long").alias("formatted_chars"), F.col("text").alias("formatted")))
