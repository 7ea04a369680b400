"""Format conversations and reply trees as training text with a loss mask.

A reply tree has many conversations in it, one per path from the first message to a leaf. Paths
are found by self-joins that double their reach each time, so a thread of 400 messages takes
nine rounds. Branches are ranked by score and each chosen path becomes one text. Everything is
built from DataFrame operations and SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.scratch import Scratch

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Strings that chat templates use as control tokens: "<|...", "<s>", "</s>", "[INST]", "[/INST]".
# Escaping puts one more backslash after the first character, so none is left as it was and
# taking one away restores the text.
_AFTER = r"(?=\||/?s>|/?INST\])"
_PLAIN, _ESCAPED = r"([<\[])(\\*)" + _AFTER, r"([<\[])\\(\\*)" + _AFTER


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best root-to-leaf paths of each reply tree.

    ``messages``: tree_id, node_id (unique in its tree), parent_id (null for a first message),
    score. Returns tree_id, branch (1 for the path with the highest mean score; ties: longer
    path, then smaller leaf id), node_id and depth from 0. A null score counts as 0. A message
    whose parent is missing begins a path; messages in a circle belong to none.
    """
    store = Scratch(messages)
    reach = messages.select("tree_id", "node_id", F.col("parent_id").alias("up"), F.coalesce("score", F.lit(0.0)).cast("double").alias("total"), F.lit(1).alias("length"))
    reach = store.save(reach, "steps")
    largest = reach.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    parents = reach.where("up IS NOT NULL").select("tree_id", F.col("up").alias("node_id")).distinct()
    # ``steps[k]``: messages with more than 2**k - 1 others above them, and the one 2**k above;
    # ``ended``: messages whose way to the top is known, which take no part in later rounds
    steps, ended = [reach.where("up IS NOT NULL")], reach.where("up IS NULL")
    while 2 ** (len(steps) - 1) < largest and not steps[-1].isEmpty():
        above = steps[-1].unionByName(ended).select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"), F.col("length").alias("_length"))
        further = steps[-1].join(above, ["tree_id", "up"], "left").select(
            "tree_id", "node_id", F.col("_up").alias("up"), (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"), (F.col("length") + F.coalesce("_length", F.lit(0))).alias("length")
        )
        further = store.save(further, "steps")
        steps.append(further.where("up IS NOT NULL"))
        ended = ended.unionByName(further.where("up IS NULL"))

    leaves = ended.join(parents, ["tree_id", "node_id"], "left_anti")
    ranked = leaves.withColumn("branch", F.expr("row_number() OVER (PARTITION BY tree_id ORDER BY total / length DESC, length DESC, node_id)"))
    path = ranked.where(F.col("branch") <= branches).select("tree_id", "branch", "node_id", (F.col("length") - 1).alias("depth"))
    # every distance up the path is one sum of powers of two, so each message is reached once
    for k, step in enumerate(steps):
        jump = step.select("tree_id", "node_id", "up")
        path = path.union(path.join(jump, ["tree_id", "node_id"]).select("tree_id", "branch", F.col("up").alias("node_id"), F.col("depth") - 2**k))
        path = store.save(path.where("depth >= 0"), "paths")
    return path


def format_paths(messages: DataFrame, branches: int = 1, trained: Sequence[str] = ("assistant",)) -> DataFrame:
    """One training text per chosen path of ``messages`` (as for ``reply_paths``, with role and
    text; null ones count as empty).

    Returns tree_id, branch, conversation and loss_spans: start (from 0) and length, in
    characters, of each text by a ``trained`` role. Control strings inside roles and texts are
    escaped.
    """
    said = messages.select("tree_id", "node_id", escape(F.coalesce("role", F.lit(""))).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    turns = reply_paths(messages, branches).join(said, ["tree_id", "node_id"])
    whole = turns.groupBy("tree_id", "branch").agg(F.array_sort(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))
    head = lambda t: F.concat(F.lit(START), t["role"], F.lit(SEPARATOR))
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.expr("array(named_struct('start', 0, 'length', 0))").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + F.length(head(t)) + F.length(t["text"]) + len(END)).alias("at"),
            F.when(t["role"].isin(*trained), F.concat(acc["spans"], F.array(F.struct((acc["at"] + F.length(head(t))).alias("start"), F.length(t["text"]).alias("length"))))).otherwise(acc["spans"]).alias("spans"),
        ),
        lambda acc: F.slice(acc["spans"], F.lit(2), F.size(acc["spans"])),
    )
    text = F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["text"], F.lit(END))), "")
    return whole.select("tree_id", "branch", text.alias("conversation"), spans.alias("loss_spans"))


def read_turns(conversation: Column) -> Column:
    """The (role, text) pairs of a formatted text, unescaped."""
    parts = F.split(conversation, r"<\|im_end\|>", -1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, SEPARATOR, 1)
        return F.struct(unescape(F.substring(role, F.lit(len(START) + 1), F.length(role))).alias("role"), unescape(F.substring(part, F.length(role) + len(SEPARATOR) + 1, F.length(part))).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def read_trained_text(conversation: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(conversation, s["start"] + 1, s["length"]))), "")


def linear_threads(conversations: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) as reply trees in which each turn answers the one before.
    Null turns come first; every row is a turn, repeated ones too."""
    place = F.expr("row_number() OVER (PARTITION BY conv_id ORDER BY turn, role, text)")
    return conversations.select(F.col("conv_id").alias("tree_id"), place.alias("node_id"), "role", "text").select(
        "*", F.expr("nullif(node_id - 1, 0)").alias("parent_id"), F.lit(0.0).alias("score")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and read them back: turns, digest of all turns, and size and
    digest of the text that is trained on. Turns with a null ``conv_id`` belong to one conversation."""
    numbered = conversations.withColumn("conv_id", F.struct(F.coalesce("conv_id", F.lit(0)).alias("id"), F.col("conv_id").isNull().alias("absent")))
    texts = format_paths(linear_threads(numbered)).select("*", read_turns(F.col("conversation")).alias("turns"), read_trained_text(F.col("conversation"), F.col("loss_spans")).alias("trained"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return texts.select(
        F.when(~F.col("tree_id.absent"), F.col("tree_id.id")).alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("conversation").cast("long").alias("formatted_chars"),
    )
