"""Conversations as training text: reply trees, ranked branches, and a reversible template.

A turn is written ``<turn ROLE>``, a new line, its text and ``</turn>`` with a new line.
Inside texts, ``<turn`` and ``</turn`` get a backslash after the ``<`` (and one more where
backslashes already stand there), so a text can never open or close a turn and always
reads back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.ranking import top_k
from adpulse.session import materialize

TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def _header(role: Column) -> Column:
    safe = F.replace(F.replace(role, F.lit("&"), F.lit("&amp;")), F.lit(">"), F.lit("&gt;"))
    return F.concat(F.lit("<turn "), safe, F.lit(">\n"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``(role, text)``."""
    chunks = F.split(formatted, TURN_END)

    def turn(chunk: Column) -> Column:
        head = F.substring_index(chunk, ">", 1)
        role = F.replace(F.replace(F.substr(head, F.lit(7)), F.lit("&gt;"), F.lit(">")), F.lit("&amp;"), F.lit("&"))
        return F.struct(role.alias("role"), unescape(F.substr(chunk, F.length(head) + 3)).alias("text"))

    return F.transform(F.slice(chunks, 1, F.size(chunks) - 1), turn)


def trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask of a formatted conversation, as they were written."""
    return F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["stop"] - s["start"])))


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """A flat transcript (``conv_id``, ``turn``, ``role``, ``text``) as a reply tree in which each
    turn answers the one before.  Rows are ordered by turn (null last), then role and text."""
    order = Window.partitionBy("conv_id").orderBy(*[F.col(c).asc_nulls_last() for c in ("turn", "role", "text")])
    return (turns.withColumn("message_id", F.row_number().over(order).cast("long"))
            .select("conv_id", "message_id",
                    F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
                    "role", "text", F.lit(0.0).alias("score")))


def reply_paths(links: DataFrame) -> DataFrame:
    """Every root-to-leaf path of the reply trees: ``(conv_id, leaf_id, message_id, up)``, where
    ``up`` counts the replies from the message down to the leaf.

    ``links`` has ``conv_id``, ``message_id`` and ``parent_id`` (null for a root).  Self-joins
    of the parent links double their reach, so a thread of n replies takes log2(n) rounds;
    each leaf then collects its ancestors from the longest reach down to single steps,
    which makes exactly the rows of the paths.  A message whose parent is missing is a
    root.  Messages that answer each other in a circle have no root and are on no path.
    """
    known = links.select("conv_id", F.col("message_id").alias("parent_id"))
    parents = links.where(F.col("parent_id").isNotNull()).join(known, ["conv_id", "parent_id"], "left_semi")
    reach = [materialize(parents.select("conv_id", "message_id", F.col("parent_id").alias("above")))]
    rows, circles = reach[0].count(), None
    while rows:
        last = reach[-1]
        further = last.select("conv_id", F.col("message_id").alias("above"), F.col("above").alias("next"))
        longer = materialize(last.join(further, ["conv_id", "above"])
                             .select("conv_id", "message_id", F.col("next").alias("above")))
        before, rows = rows, longer.count()
        if rows == before:  # every message left runs in a circle or hangs on one
            circles = longer
            break
        if rows:
            reach.append(longer)
    answered = parents.select("conv_id", F.col("parent_id").alias("message_id"))
    paths = links.select("conv_id", "message_id").join(answered, ["conv_id", "message_id"], "left_anti")
    if circles is not None:
        paths = paths.join(circles, ["conv_id", "message_id"], "left_anti")
    paths = paths.select("conv_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("up"))
    for level in range(len(reach) - 1, -1, -1):
        here = F.struct("message_id", "up")
        above = F.struct(F.col("above").alias("message_id"), (F.col("up") + (1 << level)).alias("up"))
        paths = (paths.join(reach[level], ["conv_id", "message_id"], "left")
                 .select("conv_id", "leaf_id", F.explode(
                     F.when(F.col("above").isNull(), F.array(here)).otherwise(F.array(here, above))).alias("at"))
                 .select("conv_id", "leaf_id", "at.*"))
    return paths


def format_conversations(messages: DataFrame, keep: int = 1, trained_role: str = "assistant") -> DataFrame:
    """The best ``keep`` branches of each reply tree, each formatted as one conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.  A
    branch's score is the mean over its messages (null counts as 0); ties go to the
    smaller leaf.  Returns ``(conv_id, leaf_id, rank, branch_score, n_turns, formatted,
    loss_spans)``; ``loss_spans`` are the code points (start, stop) of the texts to train on,
    those of ``trained_role``, without their markup.

    Null roles and texts are empty.  Of rows that repeat a ``message_id``, one is kept (the
    smallest); rows without ``conv_id`` or ``message_id`` cannot be placed and are left out.
    Other columns are ignored.
    """
    rows = (messages.where(F.col("conv_id").isNotNull() & F.col("message_id").isNotNull())
            .groupBy("conv_id", "message_id")
            .agg(F.min(F.struct("parent_id", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"),
                                F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))).alias("m"))
            .select("conv_id", "message_id", "m.*"))
    paths = materialize(reply_paths(materialize(rows.select("conv_id", "message_id", "parent_id"))))
    branches = (paths.join(rows.select("conv_id", "message_id", "score"), ["conv_id", "message_id"])
                .groupBy("conv_id", "leaf_id").agg(F.avg("score").alias("branch_score")))
    best = top_k(branches, ["conv_id"], [F.desc("branch_score"), "leaf_id"], keep, ["leaf_id"])
    key = ["conv_id", "leaf_id"]
    body = escape(F.col("text"))
    turns = (paths.join(best, key).join(rows.drop("score", "parent_id"), ["conv_id", "message_id"])
             .select(*key, "rank", "branch_score", (-F.col("up")).alias("at"), _header(F.col("role")).alias("head"),
                     body.alias("body"), (F.col("role") == trained_role).alias("trained")))
    written = F.length("head") + F.length("body") + len(TURN_END)
    stop = F.sum(written).over(Window.partitionBy(*key).orderBy("at")) - len(TURN_END)
    turns = turns.withColumn("stop", stop).withColumn("start", F.col("stop") - F.length("body"))
    ordered = F.sort_array(F.collect_list(F.struct("at", "head", "body", "trained", "start", "stop")))
    spans = F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"], t["stop"]))
    return (turns.groupBy(*key, "rank", "branch_score").agg(ordered.alias("turns"))
            .select(*key, "rank", "branch_score", F.size("turns").cast("long").alias("n_turns"),
                    F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), "")
                    .alias("formatted"), spans.alias("loss_spans")))
