"""Turn reply trees into training conversations.

Messages name the message they reply to. Every path from a first message to
one without replies is a branch. Branches of a tree are ranked by the mean
score of their messages, and the chosen ones are written as one text each,
with marks around the turns and spans for the loss.

Paths are found by joining a table of ancestors with itself: each round
doubles the distance it covers, so a thread of a thousand messages takes ten
rounds. Only ids and scores take part; texts are joined at the end.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.llm.checkpoints import saved

TURN, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: First letter of anything that chat templates use as a control string, and what follows it.
CONTROL = r"<(?=\||/?s>|</?SYS>>|/?SYS>>)|\[(?=/?INST\])"


def escaped(text: Column) -> Column:
    """``text`` without control strings: a backslash splits each of them, and backslashes are doubled."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"({CONTROL})", r"$1\\")


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return re.sub(r"\\(\\?)", r"\1", text)


def turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    parts = (turn.removeprefix(TURN).split(BODY) for turn in formatted.split(END)[:-1])
    return [(unescaped(role), unescaped(text)) for role, text in parts]


def _ancestors(messages: DataFrame) -> list[DataFrame]:
    """For k = 0, 1, ...: each node with its 2^k-th ancestor ``up``; the last table has ``steps`` and ``total`` of whole paths."""
    first = messages.select("tree", "node", F.col("parent").alias("up"), F.lit(1).cast("bigint").alias("steps"), F.col("score").alias("total"))
    tables, rounds = [saved(first)], max(1, messages.count()).bit_length() + 1
    while len(tables) <= rounds and not tables[-1].where("up is not null").isEmpty():
        a, b = tables[-1].alias("a"), tables[-1].alias("b")
        tables.append(saved(a.join(b, F.expr("a.tree = b.tree and a.up = b.node"), "left").select(
            "a.tree", "a.node", "b.up", F.expr("a.steps + coalesce(b.steps, 0)").alias("steps"),
            F.expr("a.total + coalesce(b.total, 0)").alias("total"))))
    return tables


def branches(messages: DataFrame, most: int = 1) -> DataFrame:
    """``tree``, ``branch`` (rank by mean score, from 1), ``score``, ``node`` and ``depth`` for the messages of the best ``most`` branches."""
    tables = _ancestors(messages)
    leaves = tables[-1].where("up is null").join(messages.selectExpr("tree", "parent as node").distinct(), ["tree", "node"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("steps"), "node")
    found = (leaves.withColumn("score", F.expr("total / steps")).withColumn("branch", F.row_number().over(best))
             .where(F.col("branch") <= most).select("tree", "branch", "score", "node", F.col("steps").alias("depth")))
    found = saved(found)
    for k in range(len(tables) - 2, -1, -1):
        up = tables[k].where("up is not null").select("tree", "node", "up")
        known = messages.select("tree", F.col("node").alias("up"))
        above = found.join(up.join(known, ["tree", "up"], "left_semi"), ["tree", "node"])
        higher = above.select("tree", "branch", "score", F.col("up").alias("node"), (F.col("depth") - (1 << k)).alias("depth"))
        # Each round reads the last one twice; unsaved, the plan would double every time.
        found = saved(found.unionByName(higher))
    return found


def conversations(messages: DataFrame, most: int = 1) -> DataFrame:
    """``tree``, ``branch``, ``score``, ``text`` and ``loss`` of the best ``most`` branches of each tree.

    ``messages`` has tree, node and parent (bigint), role, text and score. ``loss`` lists the
    (start, end) character spans of the assistant's texts. A parent that isn't in the tree
    makes a first message. Null roles and texts are empty, null scores 0. Of messages that
    repeat a node the first by parent, role, text and score stays. Messages without a tree or
    node, and those that reply to each other in a circle, are in no branch.
    """
    filled = messages.select("tree", "node", "parent", F.coalesce("role", F.lit("")).alias("role"),
                             F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    unique = (filled.where("tree is not null and node is not null").groupBy("tree", "node")
              .agg(F.min(F.struct("parent", "role", "text", "score")).alias("m")).select("tree", "node", "m.*"))
    chosen = branches(saved(unique.select("tree", "node", "parent", "score")), most)
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(BODY))
    said = unique.select("tree", "node", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    turn = F.concat("head", "body", F.lit(END))
    before = Window.partitionBy("tree", "branch").orderBy("depth")
    placed = (chosen.join(said, ["tree", "node"])
              .withColumn("stop", F.sum(F.length(turn)).over(before) - len(END)))
    span = F.when(F.col("role") == "assistant", F.struct((F.col("stop") - F.length("body")).alias("start"), F.col("stop").alias("end")))
    return (placed.groupBy("tree", "branch", "score")
            .agg(F.sort_array(F.collect_list(F.struct("depth", turn.alias("turn")))).alias("turns"),
                 F.sort_array(F.collect_list(span)).alias("loss"))
            .select("tree", "branch", "score", F.array_join("turns.turn", "").alias("text"), "loss"))


def digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from ``conversations``: turns, and the text under the loss spans, per tree.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text and line break
    per turn), ``loss_chars``, ``loss_sha256`` and ``formatted_chars``.
    """

    def read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in batches:
            rows = []
            for tree, text, loss in zip(batch["tree"], batch["text"], batch["loss"]):
                said = turns(text)
                learnt = "".join(unescaped(text[s["start"]:s["end"]]) for s in loss)
                rows.append((tree, len(said), digest("".join(f"{role}\n{body}\n" for role, body in said)), len(learnt), digest(learnt), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("tree", "text", "loss").mapInPandas(
        read_back, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
