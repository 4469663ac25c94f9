"""The tree of shared beginnings of conversations, as a cache of prompts would hold it."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.frames import saved

#: How many turns are compared at a time.
_WIDTH = 32
_WORD = r"[^\x20\x09-\x0D]+"


def turn_sequences(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """``conv_id``, ``turns`` and ``words``: for each conversation, a hash and the word count of each turn, in order.

    Null turn numbers come first; turns with equal numbers follow each other by
    their hashes, so the order of rows changes nothing.  A null role or text
    counts as empty.  Rows without a conversation id are left out.
    ``conversations`` may list more ids, of conversations without turns.
    """
    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role_col, text_col))
    one = F.struct(
        F.col(f"`{turn_col}`").alias("at"), F.xxhash64(role, text).alias("turn"),
        F.regexp_count(text, F.lit(_WORD)).cast("bigint").alias("words"),
    )
    each = turns.select(F.col(f"`{id_col}`").alias("conv_id"), one.alias("one"))
    if conversations is not None:
        each = each.unionByName(conversations.select(F.col(f"`{id_col}`").alias("conv_id")), allowMissingColumns=True)
    listed = each.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    return listed.select("conv_id", F.col("all.turn").alias("turns"), F.col("all.words").alias("words"))


def _shared_turns(a: str, b: str) -> Column:
    """How many turns two different sequences begin with in common; -1 without a second one."""
    same = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)) - 1
    return F.coalesce(same, F.lit(-1)).cast("int")


def _shards(sequences: DataFrame, shard_turns: int) -> DataFrame:
    """Different sequences in ranges of their order, with what those at the ends share with the next range."""
    ended = F.count("*").alias("n_ended"), F.min("conv_id").alias("ended"), F.min("words").alias("words")
    different = saved(sequences.groupBy("turns").agg(*ended), "turn-sequences")
    turns = different.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranged = different.repartitionByRange(turns // shard_turns + 1, "turns")
    ranged = saved(ranged.withColumn("shard", F.spark_partition_id()), "sequence-ranges")
    ends = ranged.groupBy("shard").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    beside = Window.orderBy("shard")  # one row for each range
    ends = ends.withColumn("earlier", F.lag("high").over(beside)).withColumn("later", F.lead("low").over(beside))
    ends = ends.select(
        "shard", "low", "high", _shared_turns("low", "earlier").alias("before"), _shared_turns("high", "later").alias("after")
    )
    at = lambda end, shared: F.when(F.col("turns") == F.col(end), F.col(shared)).otherwise(-1).alias(shared)
    return ranged.join(ends, "shard").select(
        "shard", "turns", "words", "n_ended", "ended", at("low", "before"), at("high", "after")
    )


_PARTS = (
    "depth int, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_words bigint, n_ended bigint, ended bigint, node string, parent string"
)


def _nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one range of sequences.

    Turns stand in a matrix with a row for each sequence, ``_WIDTH`` columns at a
    time so that one long conversation doesn't widen all rows.  Sorted rows that
    differ from the one above in a column or an earlier one start a node there.
    Nodes that reach into other ranges get a name, to be put together by.
    """
    size = rows["turns"].map(len).to_numpy(np.int64)
    offset = np.cumsum(size) - size
    turns = np.unique(np.concatenate([np.zeros(0, np.int64), *rows["turns"]]), return_inverse=True)[1] + 1
    words = np.concatenate([np.zeros(0, np.int64), *rows["words"]])
    n_ended, ended, before, after = (rows[c].to_numpy(np.int64) for c in ("n_ended", "ended", "before", "after"))
    levels, node = [], np.zeros(len(rows), np.int64)

    def level(depth: int, order: np.ndarray, start: np.ndarray, cost: np.ndarray) -> None:
        """Add the nodes of a depth, whose sequences stand together in ``order`` from each ``start`` on."""
        top = order[start]
        known = np.maximum.reduceat(before[order], start) >= depth
        convs = np.add.reduceat(n_ended[order], start)
        here = size[top] == depth
        base = levels[-1]["base"] + len(levels[-1]["top"]) if levels else 0
        levels.append({
            "base": base, "top": top, "up": node[top].copy(), "convs": convs, "new": ~known,
            "spans": known | (np.maximum.reduceat(after[order], start) >= depth),
            "conv": np.minimum.reduceat(ended[order], start), "saved": (convs - ~known) * cost,
            "n_ended": np.where(here, n_ended[top], 0), "ended": np.where(here, ended[top], -1),
        })
        node[order] = base + np.repeat(np.arange(len(start)), np.diff(np.append(start, len(order))))

    level(0, np.arange(len(rows)), np.zeros(1, np.int64), np.zeros(1, np.int64))
    for begin in range(0, size.max(), _WIDTH):
        alive = np.nonzero(size > begin)[0]
        columns = np.arange(min(_WIDTH, size.max() - begin))
        filled = columns < (size[alive] - begin)[:, None]
        matrix = np.zeros(filled.shape, np.int64)
        matrix[filled] = turns[((offset[alive] + begin)[:, None] + columns)[filled]]
        order = np.lexsort((*matrix.T[::-1], node[alive]))
        matrix, alive = matrix[order], alive[order]
        changed = np.ones(matrix.shape, bool)
        changed[1:] = matrix[1:] != matrix[:-1]
        changed[1:, 0] |= node[alive][1:] != node[alive][:-1]
        changed = np.logical_or.accumulate(changed, axis=1)
        for column in columns:
            reach = matrix[:, column] > 0
            order, start = alive[reach], np.nonzero(changed[reach, column])[0]
            level(begin + column + 1, order, start, words[offset[order[start]] + begin + column])

    depth = np.repeat(np.arange(len(levels)), [len(one["top"]) for one in levels])
    found = {c: np.concatenate([one[c] for one in levels]) for c in levels[0] if c != "base"}
    up, below = found["up"], slice(1, None)
    found["children"] = np.bincount(up[below], found["new"][below], len(up)).astype(np.int64)
    childless = np.bincount(up[below], minlength=len(up)) == 0
    leaves = (childless & ~found["spans"]).astype(np.int64)
    for one in levels[:0:-1]:
        own = slice(one["base"], one["base"] + len(one["top"]))
        np.add.at(leaves, one["up"], leaves[own])
        np.add.at(found["saved"], one["up"], found["saved"][own])

    names = np.full(len(up), None, object)
    for row in np.nonzero(np.maximum(before, after) >= 0)[0]:
        path = [node[row]]
        while path[-1]:
            path.append(up[path[-1]])
        name = xxhash.xxh3_128()
        for at in range(max(before[row], after[row]) + 1):
            names[path[-1 - at]] = name.hexdigest()
            name.update(rows["turns"].iloc[row][at : at + 1].tobytes())
    inner = np.append(False, ~found["spans"][up[1:]])
    maybe = lambda values, known: pd.array(np.where(known, values, 0), "Int64").copy()
    parent, ended_here = maybe(found["conv"][up], inner), maybe(found["ended"], found["n_ended"] > 0)
    parent[~inner], ended_here[found["n_ended"] == 0] = pd.NA, pd.NA
    names_up = np.where(inner, None, names[up])
    names_up[0] = None
    return pd.DataFrame({
        "depth": depth, "conv_id": found["conv"], "parent_conv_id": parent, "n_convs": found["convs"],
        "n_children": found["children"], "n_leaves": leaves, "saved_words": found["saved"],
        "n_ended": found["n_ended"], "ended": ended_here, "node": names, "parent": names_up,
    })


def prefix_tree(sequences: DataFrame, shard_turns: int = 2_000_000) -> DataFrame:
    """Every different beginning of the conversations, from the common root to whole conversations.

    ``sequences`` is what ``turn_sequences`` returns.  A node stands for the first ``depth`` turns
    of all conversations that begin with them.  Returns for each node:

    * ``conv_id``: the smallest such conversation; with ``depth`` it names the node
    * ``depth``, and ``parent_conv_id``, the parent's ``conv_id``; null for the root
    * ``n_convs``, ``n_children``; ``n_leaves``, the nodes without children below it or itself
    * ``saved_words``: words that needn't be read again if each turn below it, its own last
      turn included, is read once for all conversations that share it
    * ``n_ended`` and ``ended``: how many conversations end here, and the smallest of them

    Equal conversations are counted first.  Different ones are dealt by their order into
    ranges of about ``shard_turns`` turns.  Only nodes that reach over the end of a range,
    at most two for each depth and range, are put together afterwards.  A conversation's
    hashes must fit into one task.  No conversations give no rows.  Ids are whole numbers.
    """
    shards = _shards(sequences, shard_turns)
    parts = saved(shards.groupBy("shard").applyInPandas(_nodes, _PARTS), "tree-parts")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_words", "n_ended")]
    least = [F.min(c).alias(c) for c in ("conv_id", "parent_conv_id", "ended", "parent")]
    spanning = parts.where("node IS NOT NULL").groupBy("node", "depth").agg(*sums, *least)
    nodes = parts.where("node IS NULL").unionByName(spanning)
    above = spanning.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    below_spanning = nodes.where("parent IS NOT NULL").join(above, "parent").withColumn("parent_conv_id", F.col("above"))
    columns = [
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "n_ended", "ended"
    ]
    return nodes.where("parent IS NULL").select(columns).unionByName(below_spanning.select(columns))
