"""Conversations from trees of replies.

Messages point to the one they answer.  Every path from a first message to an unanswered
one is a possible conversation.  Paths are followed from their last message upwards, with
twice as many steps in each join as in the one before, so a path of a thousand turns takes
ten joins.  A tree's paths are ranked by the mean score of their messages, and each chosen
one becomes one marked-up text whose assistant turns count for the loss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pvsignals.session import checkpointed

#: Turns from which on a path is looked through for circles.
CIRCLES_FROM = 64
START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put a backslash into what looks like a mark's opening, ``<|``, however many are there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role stands on one line."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def reply_paths(messages: DataFrame) -> DataFrame:
    """Nodes of every path from an unanswered message up to the first: tree, leaf, node, depth.

    ``messages`` has tree_id, node_id and parent_id (null for a first message); depth counts
    from the leaf.  Trees may have a null id.  Where messages answer each other in a circle,
    a path ends before the first message that it has already; a circle that nobody else
    answers has no unanswered message and so no path.
    """
    links = checkpointed(messages.select("tree_id", "node_id", "parent_id"))
    answered = links.where("parent_id is not null").select(F.col("tree_id").alias("t"), F.col("parent_id").alias("n")).distinct()
    same = F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("node_id") == F.col("n"))
    paths = links.join(answered, same, "left_anti").select("tree_id", F.col("node_id").alias("leaf"), "node_id", F.lit(0).alias("depth"))
    up = links.where("parent_id is not null").select(F.col("tree_id").alias("t"), F.col("node_id").alias("n"), F.col("parent_id").alias("to"))
    done, step = [], 1
    while True:
        further = checkpointed(
            paths.join(up, same).select("tree_id", "leaf", F.col("to").alias("node_id"), (F.col("depth") + step).alias("depth")))
        if further.isEmpty():
            break
        paths = paths.unionByName(further)
        if step >= CIRCLES_FROM:
            # a path that repeats a message has been all around its circle
            paths = checkpointed(paths.groupBy("tree_id", "leaf", "node_id").agg(F.min("depth").alias("depth"), F.count("*").alias("times")))
            if paths.where("times > 1").isEmpty():
                paths = paths.drop("times")
            else:
                ends = paths.where("times > 1").select(F.col("tree_id").alias("t"), F.col("leaf").alias("l")).distinct()
                round_ = F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("leaf") == F.col("l"))
                done.append(paths.drop("times").join(ends, round_, "left_semi"))
                paths = checkpointed(paths.drop("times").join(ends, round_, "left_anti"))
        ahead = up.select(F.col("t").alias("t2"), F.col("n").alias("n2"), F.col("to").alias("to2"))
        up = checkpointed(up.join(ahead, F.col("t").eqNullSafe(F.col("t2")) & (F.col("to") == F.col("n2")))
                          .select("t", "n", F.col("to2").alias("to")))
        step *= 2
    return reduce(DataFrame.unionByName, done, paths)


def best_paths(messages: DataFrame, paths: DataFrame, branches: int | None) -> DataFrame:
    """Paths with their rank in the tree, best mean score first; at most ``branches`` of each tree."""
    scores = messages.select("tree_id", "node_id", "score")
    means = (_with_nodes(paths, scores).groupBy("tree_id", "leaf").agg(F.avg("score").alias("score")))
    order = Window.partitionBy("tree_id").orderBy(F.desc_nulls_last("score"), "leaf")
    ranked = means.withColumn("rank", F.row_number().over(order))
    return ranked if branches is None else ranked.where(F.col("rank") <= branches)


def _with_nodes(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    other = nodes.withColumnsRenamed({"tree_id": "t", "node_id": "n"})
    same = F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("node_id") == F.col("n"))
    return paths.join(other, same).drop("t", "n")


def format_conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One marked-up conversation for each chosen path of each tree.

    ``messages`` has tree_id, node_id (unique in its tree), parent_id, role, text and score;
    other columns are not read.  Returns tree_id, leaf, rank, score and ``segments``: the
    parts of the conversation's text in order, each with ``in_loss``, true for what an
    assistant says.  Joined, they are the text.  Marks inside texts are escaped so that
    ``read_turns`` gives the exact roles and texts back.  Null roles and texts count as
    empty, null scores as missing; an empty table gives an empty result.
    """
    paths = reply_paths(messages)
    chosen = best_paths(messages, paths, branches).withColumnsRenamed({"tree_id": "t", "leaf": "l"})
    said = messages.select("tree_id", "node_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = _with_nodes(paths, said).join(chosen, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("leaf") == F.col("l")))
    turns = (rows.groupBy("tree_id", "leaf", "rank", "score")
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("depth")).alias("place"), "role", "text"))).alias("turns")))
    segments = F.flatten(F.transform("turns", lambda turn: F.array(
        F.struct(F.concat(F.lit(START), _escape_role(turn["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("in_loss")),
        F.struct(escape(turn["text"]).alias("text"), (turn["role"] == "assistant").alias("in_loss")),
        F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("in_loss")))))
    return turns.select("tree_id", "leaf", "rank", "score", segments.alias("segments"))


def read_turns(conversation: Column) -> Column:
    """Roles and texts of a marked-up conversation."""
    parts = F.filter(F.split(conversation, r"<\|im_end\|>\n"), lambda part: part != "")
    bodies = F.transform(parts, lambda part: F.substring(part, F.lit(len(START) + 1), F.length(part)))
    return F.transform(bodies, lambda body: F.struct(
        _unescape_role(F.substring_index(body, "\n", 1)).alias("role"),
        unescape(F.substring(body, F.locate("\n", body) + 1, F.length(body))).alias("text")))


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Trees without branches from rows (conv_id, turn, role, text): each answers the one before.

    Rows of the same turn follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    return conversations.select(
        F.col("conv_id").alias("tree_id"), place.alias("node_id"), F.when(place > 1, place - 1).alias("parent_id"),
        "role", "text", F.lit(None).cast("double").alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format rows (conv_id, turn, role, text) and digest what can be read back from the result."""
    formatted = format_conversations(linear_replies(conversations)).withColumn(
        "conversation", F.array_join(F.transform("segments", lambda part: part["text"]), ""))
    learnt = F.array_join(F.transform(F.filter("segments", lambda part: part["in_loss"]), lambda part: unescape(part["text"])), "")
    read = formatted.select(F.col("tree_id").alias("conv_id"), read_turns(F.col("conversation")).alias("turns"),
                            learnt.alias("learnt"), F.length("conversation").cast("long").alias("formatted_chars"))
    told = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
