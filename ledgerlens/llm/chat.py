"""Conversations out of reply trees, formatted for training.

Messages name the message they reply to. Self-joins follow these links, doubling their reach each
time, so a thread of a thousand replies takes ten rounds. The branches of each tree are ranked by
the mean score of their messages, and each chosen branch becomes one conversation: its turns
between markers, with the parts that count for the loss given as spans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import settle

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"

#: Control strings of common chat templates, after their first character.
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"
_MARKED = r"([<\[])(\\*)" + _CONTROL
_ESCAPED = r"([<\[])\\(\\*)" + _CONTROL


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string; other text stays as it is."""
    return F.regexp_replace(text, _MARKED, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def threads(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Flat conversations as reply trees of one branch: every turn replies to the one before.

    Turns with the same number follow each other by role and text; a null number comes first.
    """
    order = Window.partitionBy(conversation).orderBy(turn, "role", "text")
    placed = turns.withColumn("place", F.row_number().over(order))
    key = F.col(conversation).alias("tree")
    return placed.select(
        F.struct(key, "place").alias("id"),
        F.when(F.col("place") > 1, F.struct(key, (F.col("place") - 1).alias("place"))).alias("parent"),
        "role", "text", F.lit(0.0).alias("score"))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of the best branches of each reply tree.

    ``messages`` has ``id``, ``parent``, ``role``, ``text`` and ``score``. A branch leads from a
    message without a parent, or whose parent is missing, to one without replies. Of each tree the
    ``branches`` with the highest mean score are kept, the smaller last id first among equals; a
    null score counts as 0. Returns ``leaf`` (the branch's last id), ``up`` (steps from it), ``role``
    and ``text``. Repeated ids count once. Messages whose replies run in a circle have no first
    message and are left out.
    """
    messages = settle(messages.where("id is not null").dropDuplicates(["id"]))
    parents = messages.select(F.col("id").alias("up"))
    reach = settle(messages.withColumnRenamed("parent", "up").join(parents.withColumn("there", F.lit(True)), "up", "left")
                   .select("id", F.when(F.col("there"), F.col("up")).alias("up"), F.col("id").alias("root"),
                           F.lit(1).cast("long").alias("n"), F.coalesce("score", F.lit(0.0)).alias("total")))
    leaves = reach.select("id").join(reach.select(F.col("up").alias("id")), "id", "left_anti")

    levels = []
    rounds = math.ceil(math.log2(max(2, messages.count()))) + 1
    while len(levels) < rounds and reach.where("up is not null").limit(1).count():
        levels.append(reach.where("up is not null").select(F.col("id").alias("node"), F.col("up").alias("next")))
        far = reach.select(F.col("id").alias("up"), F.col("up").alias("up_2"), F.col("root").alias("root_2"),
                           F.col("n").alias("n_2"), F.col("total").alias("total_2"))
        # Only messages that have not reached their first one yet go on; one long thread costs the others nothing.
        further = reach.where("up is not null").join(far, "up").select(
            "id", F.col("up_2").alias("up"), F.col("root_2").alias("root"),
            (F.col("n") + F.col("n_2")).alias("n"), (F.col("total") + F.col("total_2")).alias("total"))
        reach = settle(reach.where("up is null").select(*further.columns).unionByName(further))

    rank = F.row_number().over(Window.partitionBy("root").orderBy(F.desc(F.col("total") / F.col("n")), "id"))
    chosen = (reach.where("up is null").join(leaves, "id").withColumn("rank", rank).where(F.col("rank") <= branches)
              .select(F.col("id").alias("leaf"), F.col("id").alias("node"), F.lit(0).cast("long").alias("up")))
    for level in reversed(range(len(levels))):
        higher = chosen.join(levels[level], "node").select("leaf", F.col("next").alias("node"), (F.col("up") + 2**level).alias("up"))
        chosen = settle(chosen.unionByName(higher))
    return chosen.join(messages.select(F.col("id").alias("node"), "role", "text"), "node").select("leaf", "up", "role", "text")


def format_conversations(branches: DataFrame) -> DataFrame:
    """One text for each branch, from its first message to its last.

    Returns ``leaf``, ``formatted`` and ``loss_spans``: start and length, in characters, of what the
    assistant says. Control strings inside texts are escaped; null texts and roles are empty.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(F.lit(OPEN), escape(role), F.lit("\n"))
    turn = F.struct((-F.col("up")).alias("place"), head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"),
                    F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned"))
    turns = branches.groupBy("leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def step(held: Column, turn: Column) -> Column:
        start = held["at"] + F.length(turn["head"])
        size = F.length(turn["body"])
        span = F.array(F.struct((start + 1).alias("start"), size.alias("length")))
        return F.struct((start + size + len(CLOSE)).alias("at"),
                        F.when(turn["learned"], F.concat(held["spans"], span)).otherwise(held["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))
    return turns.select(
        "leaf",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "").alias("formatted"),
        F.aggregate("turns", begin, step, lambda held: held["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    ended = F.split(formatted, CLOSE.replace("|", r"\|"), -1)

    def turn(piece: Column) -> Column:
        line = F.instr(piece, "\n")
        role = unescape(F.substr(piece, F.lit(len(OPEN) + 1), line - len(OPEN) - 1))
        role = F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), unescape(F.substr(piece, line + 1)).alias("text"))

    return F.transform(F.slice(ended, 1, F.size(ended) - 1), turn)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, all spans in a row."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"], s["length"]))), "")


def conversation_report(turns: DataFrame) -> DataFrame:
    """Format whole conversations and describe each by what can be read back from its text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, the number of
    turns and a hash of them, the size and a hash of the text that counts for the loss, and the size of
    the formatted text.
    """
    done = settle(format_conversations(best_branches(threads(turns))))
    read = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = read_learned(F.col("formatted"), F.col("loss_spans"))
    return done.select(
        F.col("leaf.tree").alias("conv_id"),
        F.size(read).cast("long").alias("n_turns"),
        F.sha2(F.array_join(read, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
