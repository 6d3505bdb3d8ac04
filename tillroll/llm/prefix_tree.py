"""The tree of shared conversation beginnings, built as a burst trie.

Conversations that begin with the same turns share a path from the root.  Training on the tree
instead of on each conversation reads shared turns once; every node says how much that saves.

1. A turn is named by a digest of itself and all turns before it.  Equal conversations are merged.
2. Conversations start in one container.  A container with too many is burst: its node joins the
   trie's head, and its members go on into one container for each next turn.
3. The remaining containers are dealt to shards, sorted and swept once, which yields their nodes.
4. The head's few nodes add up what lies below them.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

#: A container with more distinct conversations than this is burst.
CONTAINER = 2000
#: Ids of equal conversations are written out in blocks of 2^12 before they are brought together.
BLOCK_BITS = 12

PATH = "array<struct<node: binary, size: long>>"
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        f"saved_tokens long, ends_sha256 string, above {PATH}")
NOBODY = hashlib.sha256().hexdigest()


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation as its nodes from the root on; the last one stands for all its turns."""
    for batch in batches:
        paths = []
        for turns in batch.column(1).to_pylist():
            digest, path = hashlib.md5(usedforsecurity=False), [{"node": b"", "size": 0}]
            for turn in turns or ():
                digest.update(turn["digest"])
                path.append({"node": digest.digest(), "size": turn["size"]})
            paths.append(path)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([p[-1]["node"] for p in paths], pa.binary()),
             pa.array(paths, pa.list_(pa.struct([("node", pa.binary()), ("size", pa.int64())])))], ["conv_id", "whole", "path"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of equal conversations, sorted, as one row each; ids pass through the hash block by block."""
    def rows() -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    merged = []
    for _, blocks in itertools.groupby(rows(), key=lambda r: r["whole"]):
        first = next(blocks)
        ends, n = hashlib.sha256(first["ids"].encode()), first["n"]
        for block in blocks:
            ends.update(b"," + block["ids"].encode())
            n += block["n"]
        merged.append({"path": first["path"], "conv_id": first["low"], "n": n, "ends": ends.hexdigest()})
        if len(merged) == 10_000:
            yield _batch(merged, _MERGED)
            merged = []
    yield _batch(merged, _MERGED)


_PATH_TYPE = pa.list_(pa.struct([("node", pa.binary()), ("size", pa.int64())]))
_MERGED = pa.schema([("path", _PATH_TYPE), ("conv_id", pa.int64()), ("n", pa.int64()), ("ends", pa.string())])
_NODE = pa.schema([(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
                  + [("ends_sha256", pa.string()), ("above", _PATH_TYPE)])


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def sweep(conversations: list[dict], top: int) -> list[dict]:
    """The nodes at depth ``top`` and below of conversations that share the node there, sorted by path."""
    nodes, open_, before = [], [], []
    for row in conversations:
        path = row["path"][top:]
        shared = next((i for i, (a, b) in enumerate(zip(path, before)) if a["node"] != b["node"]), min(len(path), len(before)))
        del open_[shared:]
        for depth, turn in enumerate(path[shared:], top + shared):
            nodes.append({"conv_id": row["conv_id"], "depth": depth, "parent": open_[-1] if open_ else None, "n_convs": 0,
                          "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "size": turn["size"], "ends_sha256": NOBODY})
            open_.append(len(nodes) - 1)
        last = nodes[open_[-1]]
        last["n_convs"], last["ends_sha256"] = row["n"], row["ends"]
        last["conv_id"] = min(last["conv_id"], row["conv_id"])
        before = path
    for node in reversed(nodes):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if node["parent"] is not None:
            parent = nodes[node["parent"]]
            parent["n_children"] += 1
            parent["conv_id"] = min(parent["conv_id"], node["conv_id"])
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                parent[name] += node[name]
    for node in nodes:
        node["parent_conv_id"] = None if node["parent"] is None else nodes[node["parent"]]["conv_id"]
        node["above"] = conversations[0]["path"][:top] if node["parent"] is None else None
    return nodes


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    nodes = []
    for _, container in itertools.groupby(rows(), key=lambda r: r["top"]):
        members = list(container)
        nodes += sweep(members, members[0]["depth"])
        if len(nodes) > 10_000:
            yield _batch(nodes, _NODE)
            nodes = []
    yield _batch(nodes, _NODE)


def _burst(merged: DataFrame, container: int) -> DataFrame:
    """Adds ``depth``, where each conversation's container hangs, and ``top``, the node there.

    ``top`` is null for conversations that end inside the head of the trie.
    """
    settled, depth = None, 0
    while True:
        merged = merged.withColumn("depth", F.lit(depth)).withColumn("top", F.get("path", F.lit(depth))["node"])
        crowded = merged.where("top is not null").groupBy("top").agg(F.count("*").alias("members")).where(F.col("members") > container).checkpoint()
        if crowded.isEmpty():
            return merged if settled is None else settled.unionByName(merged)
        here = merged.join(crowded.select("top"), "top", "left_anti").select(merged.columns)
        settled = here if settled is None else settled.unionByName(here)
        merged = merged.join(crowded.select("top"), "top", "left_semi").select(merged.columns).checkpoint()
        depth += 1


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text", container: int = CONTAINER) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    A node is named by ``depth``, its number of turns, and ``conv_id``, the least conversation that
    begins so; ``parent_conv_id`` names the node one turn shorter.  ``n_convs`` counts conversations
    that begin so, ``n_children`` the nodes one turn longer, ``n_leaves`` the nodes below without any
    (a childless node counts itself).  ``saved_tokens`` adds up, over the node and all below, the
    length of the last text for every conversation but the first.  ``ends_sha256`` is the SHA-256 of
    the ids, ascending and joined by commas, of conversations that end here.

    Turns are ordered by ``turn_col``, null first, ties by content.  A null role or text is empty.
    Rows without a conversation are left out, repeated rows are turns of their own.
    ``conversations`` may name conversations that have no turns.  Other columns are ignored.
    """
    checkpoint_root(turns.sparkSession)
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (role_col, text_col))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)))
    turn = F.struct(F.col(turn_col).alias("turn"), digest.alias("digest"), F.char_length(text).cast("long").alias("size"))
    conv = F.col(conv_col).cast("long").alias("conv_id")
    spoken = turns.select(conv, turn.alias("turn"))
    if conversations is not None:
        spoken = spoken.unionByName(conversations.select(conv), allowMissingColumns=True)
    # Lists leave out nulls, so a conversation without turns has an empty one.
    gathered = (spoken.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
                .select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size"))).alias("turns")))
    blocks = (gathered.mapInArrow(_paths, f"conv_id long, whole binary, path {PATH}")
              .groupBy("whole", F.shiftright("conv_id", BLOCK_BITS).alias("block"))
              .agg(F.any_value("path").alias("path"), F.min("conv_id").alias("low"), F.count("*").alias("n"),
                   F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    merged = (blocks.repartition("whole").sortWithinPartitions("whole", "block")
              .mapInArrow(_merge, f"path {PATH}, conv_id long, n long, ends string").checkpoint())
    placed = _burst(merged, container).checkpoint()
    swept = (placed.where("top is not null").repartition("top").sortWithinPartitions("top", "path")
             .mapInArrow(_sweep, NODE).checkpoint())

    # The head: each container's top node, and each conversation that ends before one, counts for all nodes above it.
    below = (swept.where("size(above) > 0").select("above", "conv_id", "n_convs", "n_leaves", "saved_tokens", F.lit(1).alias("child"), F.lit(None).cast("string").alias("ends"))
             .unionByName(placed.where("top is null").select(
                 F.col("path").alias("above"), "conv_id", F.col("n").alias("n_convs"), F.lit(0).alias("n_leaves"),
                 F.lit(0).alias("saved_tokens"), F.lit(0).alias("child"), "ends")))
    last = F.col("depth") == F.size("above") - 1
    head = (below.select("*", F.posexplode("above").alias("depth", "turn")).groupBy("depth", "turn")
            .agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"),
                 F.sum("saved_tokens").alias("saved_tokens"), F.sum(F.when(last, F.col("child")).otherwise(0)).alias("tops"),
                 F.max(F.when(last, F.col("ends"))).alias("ends"), F.any_value(F.slice("above", F.lit(1), F.col("depth") + 1)).alias("path"))
            .withColumn("own", (F.col("n_convs") - 1) * F.col("turn.size")).checkpoint())
    inner = (head.select("own", F.col("depth").alias("deepest"), F.posexplode("path").alias("depth", "turn")).groupBy("depth", "turn")
             .agg(F.sum("own").alias("saved"), F.sum((F.col("deepest") == F.col("depth") + 1).cast("long")).alias("heads")))
    parents = head.select((F.col("depth") + 1).alias("p_depth"), F.col("turn.node").alias("p_node"), F.col("conv_id").alias("p_conv"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    heads = (head.join(inner, ["depth", "turn"]).join(parents, F.expr("p_depth = depth and p_node = get(path, depth - 1).node"), "left")
             .select("conv_id", F.col("depth").cast("long").alias("depth"), F.col("p_conv").alias("parent_conv_id"), "n_convs",
                     (F.col("tops") + F.col("heads")).alias("n_children"), "n_leaves", (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"),
                     F.coalesce("ends", F.lit(NOBODY)).alias("ends_sha256")))
    tops = (swept.where("above is not null").join(parents, F.expr("p_depth = depth and p_node = get(above, cast(depth - 1 as int)).node"), "left")
            .withColumn("parent_conv_id", F.col("p_conv")))
    return swept.where("above is null").select(columns).unionByName(tops.select(columns)).unionByName(heads.select(columns))
