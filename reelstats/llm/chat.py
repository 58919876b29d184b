"""Chat formatting: branches of reply trees as training conversations.

A reply tree holds messages that each answer an earlier one. Every path from the first message to
one without answers is a possible conversation. Paths are found by self-joins that double the
distance to the ancestor each time, branches are ranked within their tree, and each chosen branch
becomes one text in which markers set off the turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.groups import cut_lineage

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>\n"
_TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)
_FORMATTED = "formatted string, loss_spans array<struct<start: int, end: int>>"


def escape(text: str) -> str:
    """``text`` in a form that holds no ``<|``, with which every marker starts."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: list[tuple[str, str]], learn_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and the spans in it of the texts that ``learn_role`` wrote."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = ROLE + escape(role) + TEXT, escape(text)
        if role == learn_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts from which ``format_turns`` made ``formatted``."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path of trees given by (message, parent): rows of (leaf, message, up).

    ``up`` counts the steps from the leaf. A message whose parent is null or absent is a root. The
    number of joins grows with the logarithm of the longest path. Paths that run into a circle of
    replies have no root and are left out.
    """
    links = messages.select(F.col("message").alias("node"), F.col("parent").alias("above"))
    known = links.select(F.col("node").alias("above")).distinct()
    jumps = cut_lineage(links.where("above IS NOT NULL").join(known, "above", "left_semi"))
    leaves = links.join(jumps.select(F.col("above").alias("node")).distinct(), "node", "left_anti")
    paths = leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).alias("up")).distinct()
    distance, left = 1, jumps.count()
    while left:
        further = paths.join(jumps, "node").select("leaf", F.col("above").alias("node"), F.col("up") + distance)
        paths = cut_lineage(paths.union(further))
        onward = jumps.select(F.col("node").alias("above"), F.col("above").alias("top"))
        jumps = cut_lineage(jumps.join(onward, "above").select("node", F.col("top").alias("above")))
        distance, before, left = 2 * distance, left, jumps.count()
        if left == before:  # in a tree, fewer messages have an ancestor twice as far away
            circling = jumps.select(F.col("node").alias("leaf")).distinct()
            return paths.join(circling, "leaf", "left_anti").withColumnRenamed("node", "message")
    return paths.withColumnRenamed("node", "message")


def format_branches(messages: DataFrame, branches: int = 1, learn_role: str = "assistant") -> DataFrame:
    """The best branches of each reply tree, formatted: (tree, leaf, n_turns, formatted, loss_spans).

    ``messages`` has the columns tree, message (its id, unique in all trees), parent, role, text and
    score. Branches are ranked by the mean score of their messages, null counting as 0, and by leaf
    where that is equal; the first ``branches`` of each tree are kept. ``loss_spans`` are the
    places, in code points of ``formatted``, of the texts a model is to learn: those of ``learn_role``.

    Null roles and texts count as empty. Without messages the result is empty.
    """
    steps = reply_paths(messages).join(messages, "message")
    turn = F.struct((-F.col("up")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ranked = steps.groupBy("tree", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    chosen = ranked.withColumn("rank", rank).where(F.col("rank") <= branches).select("leaf")
    turns = (
        steps.join(chosen, "leaf", "left_semi")
        .groupBy("tree", "leaf")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("tree", "leaf", F.size("turns").cast("long").alias("n_turns"), "turns.role", "turns.text")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [format_turns(list(zip(*turn)), learn_role) for turn in zip(batch.pop("role"), batch.pop("text"))]
            batch["formatted"] = [text for text, _ in made]
            batch["loss_spans"] = [[{"start": a, "end": b} for a, b in spans] for _, spans in made]
            yield batch

    kept = turns.select("tree", "leaf", "n_turns")
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in kept.schema)
    return turns.mapInPandas(write, f"{schema}, {_FORMATTED}")
