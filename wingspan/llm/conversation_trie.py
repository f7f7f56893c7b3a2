"""The trie of all conversations: which beginnings are shared, by how many, and what sharing them saves.

Every conversation is reduced to two 64-bit digests a turn, and its beginnings
to running sums of these, so that equal beginnings have equal digests. Sorted by
their turns, the conversations below a node stand next to each other. Spark
range-sorts them, and a task takes a run of them at a time: it gives each
different beginning a slot by a minimal perfect hash, checks the digests kept in
the slots, adds up counts in flat arrays and passes them on from slot to parent
slot, the deepest first.

Only the beginnings of a run's first and last conversation can go on in other
runs. Their parts are added up by digest and accumulated once more, which are
two paths for each million turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingspan.llm.frames import stored
from wingspan.llm.perfect_hash import PerfectHash, mixed

TURNS_AT_ONCE = 1_000_000
LANES = ("x", "y")
NODE = ("x long, y long, up_x long, up_y long, depth long, conversation long, up_conversation long, n_conversations long, "
        "size long, n_children long, n_leaves long, saved long")


class Trie(NamedTuple):
    """``nodes`` has a row for each different beginning. ``ends`` lists the conversations that end at a node, in order
    of their ids; a node's list can be cut into several rows, ordered by their first ids."""
    nodes: DataFrame
    ends: DataFrame


def slots(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for each pair of digests, equal for equal pairs only, and the number of slots."""
    for seed in range(64):
        key = mixed(x + np.uint64(seed)) ^ y
        hash = PerfectHash(key)
        slot = hash.slots(key)
        kept = np.zeros((2, hash.n), np.uint64)
        kept[0, slot], kept[1, slot] = x, y
        if np.array_equal(kept[0, slot], x) and np.array_equal(kept[1, slot], y):
            return slot, hash.n
    raise ValueError("digests collide under every seed")


def accumulate(depth: np.ndarray, parent: np.ndarray, *values: np.ndarray) -> None:
    """Add each node's ``values`` to its parent's, the deepest nodes first; a parent of -1 takes nothing."""
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        for value in values:
            np.add.at(value, parent[level], value[level])


def run_nodes(run: pd.DataFrame) -> pd.DataFrame:
    """The nodes of consecutive conversations. Those that may go on outside the run are ``open``."""
    ids, lengths = run["id"].to_numpy(np.int64), run["size"].map(len).to_numpy(np.int64)
    start = np.concatenate([[0], np.cumsum(lengths + 1)])  # every conversation starts at the root
    depth = np.arange(start[-1]) - np.repeat(start[:-1], lengths + 1)
    turn, lane = depth > 0, []
    for name in LANES:
        digest = np.zeros(start[-1], np.uint64)
        digest[turn] = mixed(np.concatenate(run[name].to_list()).astype(np.int64).view(np.uint64) + mixed(depth[turn].astype(np.uint64)))
        total = np.cumsum(digest, dtype=np.uint64)
        lane.append(total - np.repeat(total[start[:-1]], lengths + 1))
    slot, n = slots(*lane)
    size, level, parent = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, -1)
    size[slot[turn]] = np.concatenate(run["size"].to_list())
    level[slot] = depth
    parent[slot[turn]] = slot[np.flatnonzero(turn) - 1]
    node = np.zeros((2, n), np.int64)
    node[0, slot], node[1, slot] = lane[0].view(np.int64), lane[1].view(np.int64)
    first = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(first, slot, np.repeat(ids, lengths + 1))
    convs = np.bincount(slot, minlength=n)
    is_open = np.zeros(n, bool)
    is_open[slot[:start[1]]] = is_open[slot[start[-2]:]] = True
    closed = ~is_open
    children = np.bincount(parent[closed & (parent >= 0)], minlength=n)
    leaves, saved = (closed & (children == 0)).astype(np.int64), np.where(closed, (convs - 1) * size, 0)
    accumulate(level[closed], parent_among(parent, closed), below := leaves[closed], spared := saved[closed])
    leaves[closed], saved[closed] = below, spared
    edge = closed & (parent >= 0) & is_open[parent]  # what an open node gets from its closed children
    np.add.at(leaves, parent[edge], leaves[edge])
    np.add.at(saved, parent[edge], saved[edge])
    last = slot[start[1:] - 1]
    order = np.argsort(last, kind="stable")
    ends = np.split(ids[order], np.searchsorted(last[order], np.arange(1, n)))
    up = np.where(parent >= 0, parent, 0)
    return pd.DataFrame({
        "x": node[0], "y": node[1], "up_x": node[0][up], "up_y": node[1][up], "depth": level, "conversation": first,
        "up_conversation": pd.Series(first[up], dtype="Int64").mask(is_open[up]), "n_conversations": convs, "size": size,
        "n_children": children, "n_leaves": leaves, "saved": saved, "open": is_open, "ends": ends})


def parent_among(parent: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The parents of the chosen nodes as places among these; -1 for others."""
    place = np.append(np.where(chosen, np.cumsum(chosen) - 1, -1), -1)
    return place[parent[chosen]]


def top_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Complete the nodes that several runs share."""
    nodes = pd.concat(batches, ignore_index=True)
    if not len(nodes):
        return
    own = pd.MultiIndex.from_frame(nodes[["x", "y"]])
    parent = own.get_indexer(pd.MultiIndex.from_frame(nodes[["up_x", "up_y"]]))
    depth = nodes["depth"].to_numpy(np.int64)
    parent[depth == 0] = -1
    children = nodes["n_children"].to_numpy(np.int64) + np.bincount(parent[parent >= 0], minlength=len(nodes))
    leaves = nodes["n_leaves"].to_numpy(np.int64) + (children == 0)
    saved = (nodes["saved"] + (nodes["n_conversations"] - 1) * nodes["size"]).to_numpy(np.int64).copy()
    accumulate(depth, parent, leaves, saved)
    above = nodes["conversation"].take(np.maximum(parent, 0)).reset_index(drop=True).astype("Int64").mask(parent < 0)
    yield nodes.assign(n_children=children, n_leaves=leaves, saved=saved, up_conversation=above)


def trie(turns: DataFrame, id: str, turn: str, role: str, text: str, conversations: DataFrame | None = None) -> Trie:
    """The trie of the conversations in ``turns``, one row a turn, as nodes and the conversations that end there.

    A node is a beginning of ``depth`` turns, the root being the empty one.
    ``conversation`` is the smallest id of the ``n_conversations`` that begin so,
    and ``up_conversation`` that of the node above, null for the root. ``size`` is the
    number of UTF-8 bytes in the last text, ``n_leaves`` counts the childless nodes
    of the subtree, and ``saved`` sums up there what all conversations but one need not
    repeat: ``(n_conversations - 1) * size``.

    Ids must be whole numbers; rows without one are left out. Turns are ordered by ``turn``, nulls
    first, and of equal ones by role and a digest of the text; repeated rows are
    turns of their own. A null role or text is empty. ``conversations`` may name further
    ids, which have no turns unless ``turns`` has some. Without any conversation there is no node. A
    conversation must fit into a task at 24 bytes a turn.
    """
    said = [F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))]
    rows = turns.select(F.col(id).cast("long").alias("id"), F.struct(
        F.col(turn).alias("turn"), said[0].alias("role"), *[F.xxhash64(F.lit(lane), *said).alias(lane) for lane in LANES],
        F.octet_length(said[1]).cast("long").alias("size")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id).cast("long").alias("id")), allowMissingColumns=True)
    whole = rows.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    whole = stored(whole.select("id", *[F.col(f"said.{name}").alias(name) for name in (*LANES, "size")]), "conversations")

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += int(batch["size"].map(len).sum()) + len(batch)
            if n >= TURNS_AT_ONCE:
                yield run_nodes(pd.concat(held))
                held, n = [], 0
        if n:
            yield run_nodes(pd.concat(held))

    order = [*LANES, "id"]
    parts = stored(whole.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInPandas(follow, NODE + ", open boolean, ends array<long>"), "parts")
    same = ("up_x", "up_y", "depth", "size")
    top = (parts.where("open").groupBy("x", "y").agg(
        *[F.min(c).alias(c) for c in (*same, "conversation")], F.lit(None).cast("long").alias("up_conversation"),
        *[F.sum(c).alias(c) for c in ("n_conversations", "n_children", "n_leaves", "saved")]))
    names = [field.split()[0] for field in NODE.split(", ")]
    top = stored(top.select(names).repartition(1).mapInPandas(top_nodes, NODE), "top")
    above = top.select(F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conversation").alias("above"))
    below = parts.where("not open").select(names)
    below = below.where("up_conversation is not null").unionByName(
        below.where("up_conversation is null").join(above, ["up_x", "up_y"]).withColumn("up_conversation", F.col("above")).select(names))
    return Trie(top.unionByName(below), parts.where(F.size("ends") > 0).select("x", "y", "ends"))


def end_digests(ends: DataFrame) -> DataFrame:
    """``x``, ``y`` and the SHA-256 digest of the node's comma-joined ids. A digest takes its ids in order, list by list."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(batch["x"], batch["y"], batch["ends"]):
                listed = ",".join(map(str, ids.tolist())).encode()
                if (x, y) == node:
                    running.update(b"," + listed)
                    continue
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = (x, y), hashlib.sha256(listed)
            yield pd.DataFrame(done, columns=["x", "y", "digest"])
        if node:
            yield pd.DataFrame([(*node, running.hexdigest())], columns=["x", "y", "digest"])

    return (ends.withColumn("first", F.col("ends")[0]).repartition("x", "y").sortWithinPartitions("x", "y", "first")
            .mapInPandas(digest, "x long, y long, digest string"))
