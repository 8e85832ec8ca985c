"""The tree of conversation beginnings: which turns conversations share, from the first turn on.

Conversations are dealt into shards of bounded size.  Each shard has a bitmap for every turn at every position,
with a bit for each conversation that has it there.  A node's members are a bitmap too, and its children are the
intersections with the next position's bitmaps.  Nodes are named by a digest of all turns up to them, so the shards'
parts of a node are added up by name, and no task ever sees the whole of a popular beginning.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.storage import stored

ROOT = bytes(16)
WORD = r"[^\x20\x09-\x0D]+"
SHARD_CONVERSATIONS = 2048
SHARD_TURNS = 50_000
ROWS_AT_ONCE = 10_000
NODES = "node binary, parent binary, depth long, conv_id long, n_convs long, words long, ends array<long>"


@dataclass
class Path:
    """A conversation, or a stretch of one too long for a shard: its turns' digests and words from ``start`` on."""

    conv_id: int
    start: int = 0
    node: bytes = ROOT
    turns: list[bytes] = field(default_factory=list)
    words: list[int] = field(default_factory=list)
    ends: bool = True


def below(node: bytes, turn: bytes) -> bytes:
    """Name of the node that a turn leads to."""
    return xxhash.xxh3_128_digest(node + turn)


def shard_nodes(paths: list[Path]) -> Iterator[tuple]:
    """Depth-first, every node that the paths of one shard share a beginning with, the one they start from included.

    All paths start from the same node and are in ascending order of their ids.
    """
    start, top = paths[0].start, paths[0].node
    having: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    longer: dict[int, int] = defaultdict(int)
    for number, path in enumerate(paths):
        for depth, turn in enumerate(path.turns):
            having[depth, turn] |= 1 << number
            longer[depth] |= 1 << number
        if path.ends:
            ending[len(path.turns)] |= 1 << number
    todo = [(0, top, None, (1 << len(paths)) - 1)]
    while todo:
        depth, node, parent, members = todo.pop()
        first = (members & -members).bit_length() - 1
        ends, stopping = [], members & ending[depth]
        while stopping:
            lowest = stopping & -stopping
            ends.append(paths[lowest.bit_length() - 1].conv_id)
            stopping ^= lowest
        # A stretch's first node was counted as the last one of the stretch before.
        if depth or not start:
            words = paths[first].words[depth - 1] if depth else 0
            yield node, parent, start + depth, paths[first].conv_id, members.bit_count(), words, ends
        left = members & longer[depth]
        while left:
            turn = paths[(left & -left).bit_length() - 1].turns[depth]
            child = members & having[depth, turn]
            left &= ~child
            todo.append((depth + 1, below(node, turn), node, child))


def _paths(rows: Iterator[tuple]) -> Iterator[Path]:
    """Paths of bounded length from rows of conversation, turn digest and words, in order; a null digest is no turn."""
    path = None
    for conv_id, turn, words in rows:
        if path is None or path.conv_id != conv_id:
            if path is not None:
                yield path
            path = Path(conv_id)
        if turn is None:
            continue
        if len(path.turns) == SHARD_TURNS:
            path.ends = False
            yield path
            path = Path(conv_id, path.start + SHARD_TURNS, reduce(below, path.turns, path.node))
        path.turns.append(turn)
        path.words.append(words)
    if path is not None:
        yield path


def _shards(paths: Iterator[Path]) -> Iterator[list[Path]]:
    """Paths from the first turn on together, up to a shard's bounds; later stretches by themselves."""
    shard, turns = [], 0
    for path in paths:
        turns += len(path.turns)
        if shard and (path.start or shard[0].start or len(shard) == SHARD_CONVERSATIONS or turns > SHARD_TURNS):
            yield shard
            shard, turns = [], len(path.turns)
        shard.append(path)
    if shard:
        yield shard


def _local_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for b in batches for row in zip(b["conv_id"].tolist(), b["said"], b["words"].tolist()))
    names = [c.split()[0] for c in NODES.split(", ")]
    for shard in _shards(_paths(rows)):
        found = shard_nodes(shard)
        while part := list(islice(found, ROWS_AT_ONCE)):
            yield pd.DataFrame(part, columns=names)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of all conversations' beginnings, and which conversation ends at which node.

    ``turns`` has ``conv_id``, ``turn`` (order, null first), ``role`` and ``text``.  ``conversations`` may list more
    ``conv_id``, also of conversations without any turn, which end at the root.  Every distinct sequence of first
    turns, role and text alike, is a node.  The first table has one row per node:

    * ``node``, ``parent``: names; the root, with no turns, has no parent;
    * ``depth``, and ``conv_id`` and ``parent_conv_id``: the smallest member of the node and of its parent;
    * ``n_convs``: members; ``n_children``; ``n_leaves``: nodes without children in the subtree, itself included;
    * ``saved_words``: words that need not be read again if every node of the subtree is read once for all its members.

    The second has ``node`` and ``conv_id``.  A null role or text is empty.  Turns of the same number follow each
    other by what they say, and repeated rows are turns of their own.  Rows without ``conv_id`` belong to no
    conversation and are left out.  Without any conversation both tables are empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.md5(F.concat_ws("\n", F.length(role).cast("string"), role, text)))
    rows = turns.select("conv_id", "turn", said.alias("said"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    if conversations is not None:
        nothing = (F.lit(None).cast(t).alias(c) for c, t in list(rows.dtypes)[1:3])
        rows = rows.unionByName(conversations.select("conv_id", *nothing, F.lit(0).alias("words")))
    ordered = (rows.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("long"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "said"))
    local = stored(ordered.mapInPandas(_local_nodes, NODES), "shard-nodes")
    nodes = stored(local.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.min("words").alias("words")), "nodes")

    alone = F.col("n_convs") == 1
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(alone).alias("n_alone"))
    known = nodes.join(children, "node", "left").fillna(0, ["n_children", "n_alone"])
    # A node of one conversation leads to one leaf and saves nothing, so only shared ones are added up.
    own_leaves = F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_alone"))
    shared = known.where(~alone).select("node", "parent", "depth", own_leaves.cast("long").alias("n_leaves"),
                                        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_words"))
    sums = subtree_sums(shared, ["n_leaves", "saved_words"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = (known.drop("n_alone", "words").join(sums, "node", "left").join(parents, "parent", "left")
            .fillna(1, ["n_leaves"]).fillna(0, ["saved_words"]))
    return tree, local.select("node", F.explode("ends").alias("conv_id"))


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sums of ``values`` over it and all nodes below.

    ``nodes`` also has ``parent`` and ``depth`` (0 at the root).  Sums reach one level down at first and twice as far in
    every round, as each node adds what it has to the node that far above; n levels take about log(n) rounds.
    """
    current = stored(nodes.select("node", F.col("parent").alias("up"), "depth", *values), "subtrees")
    levels, reach = current.agg(F.max("depth")).first()[0] or 0, 1
    while reach <= levels:
        given = current.where("up is not null").groupBy(F.col("up").alias("node")).agg(
            *(F.sum(v).alias(f"_{v}") for v in values))
        above = current.where("up is not null").select(F.col("node").alias("up"), F.col("up").alias("next"))
        moved = (current.where(F.col("depth") >= 2 * reach).join(above, "up")
                 .select("node", F.col("next").alias("up"), "depth", *values))
        settled = current.where(F.col("depth") < 2 * reach).withColumn("up", F.lit(None).cast("binary"))
        added = moved.unionByName(settled).join(given, "node", "left")
        current = stored(added.select("node", "up", "depth", *(
            (F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values)), "subtrees")
        reach *= 2
    return current.select("node", *values)


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of its ending conversations' ids, ascending and joined by commas.

    Ids stream through in order, so a node where any number of conversations end needs little memory.
    """

    def digest(batches):
        rows = (row for b in batches for row in zip(b["node"], b["conv_id"].tolist()))
        for node, own in groupby(rows, key=itemgetter(0)):
            whole, comma = hashlib.sha256(), b""
            for _, conv_id in own:
                whole.update(b"%s%d" % (comma, conv_id))
                comma = b","
            yield pd.DataFrame({"node": [node], "ends_sha256": [whole.hexdigest()]})

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInPandas(
        digest, "node binary, ends_sha256 string")
