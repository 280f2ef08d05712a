"""The prefix trie of a set of conversations: which beginnings they share, and what sharing saves.

Conversations are sorted by their turns and cut into stretches.  A stretch is a
shard of the trie: one task numbers its turns densely, packs them into a double
array and walks it for the shard's nodes.  A node can reach into another shard
only if it lies on the way to the first or last conversation of its own, so only
these nodes are merged over all shards; all others are final as they leave theirs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.double_array import ROOT, DoubleArrayTrie
from cohortlens.llm.work import WorkTables

#: Bytes that name a turn or a node.
WIDTH = 16

#: Turns in one shard, but for the rest of its last conversation.
SHARD_TURNS = 500_000

#: Ids in one piece of the text that names the conversations ending at a node.
PIECE = 1000

NOTHING = hashlib.sha256(b"").hexdigest()

_SHARD_NODES = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("depth", pa.int64()),
        ("parent_conv_id", pa.int64()),
        ("parent", pa.binary()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()),
        ("ends_sha256", pa.string()),
        ("way", pa.int64()),
        ("node", pa.binary()),
        ("chars", pa.int64()),
    ]
)
_SHARD_COLUMNS = (
    "conv_id long, depth long, parent_conv_id long, parent binary, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, way long, node binary, chars long"
)


def turn(role: Column, text: Column) -> Column:
    """A turn as the trie takes it: a name for its role and text, and the text's code points; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    name = F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text).cast("binary"), 256)
    return F.struct(F.left(name, F.lit(2 * WIDTH)).alias("name"), F.length(text).alias("chars"))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sequence from its pieces, which arrive in order; the text is hashed as it passes."""
    current, done = None, []

    def close() -> None:
        if current is not None:
            done.append((current[0], current[1], current[2], current[3].hexdigest()))

    def rows() -> pa.RecordBatch:
        out = pa.RecordBatch.from_pylist([dict(zip(("sequence", "first", "n", "ends"), r, strict=True)) for r in done], _ENDS)
        done.clear()
        return out

    for batch in batches:
        for sequence, first, n, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or current[0] != sequence:
                close()
                current = [sequence, first, 0, hashlib.sha256()]
            current[3].update((("," if current[2] else "") + ids).encode())
            current[2] += n
        yield rows()
    close()
    yield rows()


_ENDS = pa.schema([("sequence", pa.binary()), ("first", pa.int64()), ("n", pa.int64()), ("ends", pa.string())])


def _sequences(tables: WorkTables, paths: DataFrame) -> DataFrame:
    """Each distinct sequence once: its ``path``, ``chars``, number ``n``, smallest id ``first`` and hash of all ids."""
    ids = paths.select("sequence", "conv_id").repartitionByRange("sequence", "conv_id").sortWithinPartitions("sequence", "conv_id")
    ids = tables.store(ids.withColumn("row", F.monotonically_increasing_id()), "ids")
    listed = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ids.groupBy("sequence", F.expr(f"row div {PIECE}")).agg(F.min("conv_id").alias("first"), F.count("*").alias("n"), listed.alias("ids"))
    pieces = pieces.select("sequence", "first", "n", "ids").repartition("sequence").sortWithinPartitions("sequence", "first")
    ends = pieces.mapInArrow(_hash_ends, "sequence binary, first long, n long, ends string").drop("sequence")
    return tables.store(paths.join(ends, F.col("conv_id") == F.col("first")).select("path", "chars", "n", "first", "ends"), "sequences")


def shard_nodes(path: list[bytes], chars: np.ndarray, n: np.ndarray, first: np.ndarray, ends: list[str]) -> pa.RecordBatch:
    """The nodes of one shard's sorted sequences.

    Nodes on the way to the first or last sequence have a ``node`` name, and
    count only what lies below them beside these ways; ``way`` is the first id of
    that sequence.  A node on both ways counts on the first.  Their children beside
    the ways have the ``parent``'s name and a ``way`` that it lies on.
    """
    turns = np.frombuffer(b"".join(path), f"S{WIDTH}")
    lengths = np.fromiter((len(p) // WIDTH for p in path), np.int64, len(path))
    starts = np.cumsum(lengths) - lengths
    _, seen, symbols = np.unique(turns, return_index=True, return_inverse=True)
    # turns are numbered by depth and place, so that those after the same beginning stay together
    depth_of = np.arange(len(turns)) - np.repeat(starts, lengths)
    number = np.empty(len(seen), np.int64)
    number[np.lexsort((seen, depth_of[seen]))] = np.arange(len(seen))
    trie = DoubleArrayTrie(number[symbols.reshape(-1)], lengths)

    size = trie.end
    count, least = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    depth, length, ending = np.zeros(size, np.int64), np.zeros(size, np.int64), np.full(size, -1)
    count[ROOT], least[ROOT] = n.sum(), first.min()
    ending[np.zeros((lengths == 0).sum(), np.int64)] = np.flatnonzero(lengths == 0)
    levels, ways = [np.array([ROOT])], {0: [ROOT], len(path) - 1: [ROOT]}
    for sequences, nodes in trie.walk():
        np.add.at(count, nodes, n[sequences])
        np.minimum.at(least, nodes, first[sequences])
        depth[nodes], length[nodes] = len(levels), chars[starts[sequences] + len(levels) - 1]
        last = lengths[sequences] == len(levels)
        ending[nodes[last]] = sequences[last]
        for i, way in ways.items():
            at = np.searchsorted(sequences, i)
            if at < len(sequences) and sequences[at] == i:
                way.append(int(nodes[at]))
        levels.append(nodes[np.append(True, nodes[1:] != nodes[:-1])])

    open_nodes = np.zeros(size, bool)
    open_nodes[[node for way in ways.values() for node in way]] = True
    children, leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    for nodes in reversed(levels[1:]):
        nodes = nodes[~open_nodes[nodes]]
        leaves[nodes] += children[nodes] == 0
        saved[nodes] += (count[nodes] - 1) * length[nodes]
        parents = trie.check[nodes]
        np.add.at(children, parents, 1)
        np.add.at(leaves, parents, leaves[nodes])
        np.add.at(saved, parents, saved[nodes])

    named: dict[int, bytes] = {ROOT: b""}
    closed = np.concatenate(levels)
    closed = closed[~open_nodes[closed]]
    open_rows: list[tuple[int, int, bool]] = []
    for i, way in ways.items():
        open_rows += [(node, int(first[i]), bool(open_rows) and node in named) for node in way]
        for above, node in zip(way, way[1:], strict=False):
            name = named[above] + path[i][(depth[node] - 1) * WIDTH : depth[node] * WIDTH]
            named[node] = hashlib.sha256(name).digest()[:WIDTH]
    at = np.append(closed, [node for node, *_ in open_rows]).astype(np.int64)
    way_through = {node: way for node, way, _ in open_rows}
    way_of = [way_through.get(p) for p in trie.check[closed].tolist()] + [way for _, way, _ in open_rows]
    again = np.array([False] * len(closed) + [repeated for *_, repeated in open_rows])
    above = trie.check[at]
    under_open = open_nodes[above] & (at != ROOT)

    def amounts(values: np.ndarray) -> pa.Array:
        return pa.array(np.where(again, 0, values[at]), pa.int64())

    return pa.RecordBatch.from_arrays(
        [
            pa.array(least[at]),
            pa.array(depth[at]),
            pa.array(least[above], mask=under_open | (at == ROOT)),
            pa.array([named[p] if u else None for p, u in zip(above.tolist(), under_open.tolist(), strict=True)], pa.binary()),
            amounts(count),
            amounts(children),
            amounts(leaves),
            amounts(saved),
            pa.array([ends[e] if e >= 0 else None for e in ending[at].tolist()], pa.string()),
            pa.array(way_of, pa.int64()),
            pa.array([None] * len(closed) + [named[node] for node, *_ in open_rows], pa.binary()),
            pa.array(length[at]),
        ],
        schema=_SHARD_NODES,
    )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted sequences (path, chars, n, first, ends), shard by shard."""
    waiting: list[pa.RecordBatch] = []
    turns = 0

    def nodes() -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting).combine_chunks()
        path, chars, n, first, ends = (table.column(i) for i in range(5))
        flat = chars.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        return shard_nodes(path.to_pylist(), flat, n.to_numpy(), first.to_numpy(), ends.to_pylist())

    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            turns += len(batch.column(1).flatten())
        if turns >= SHARD_TURNS:
            yield nodes()
            waiting, turns = [], 0
    if waiting:
        yield nodes()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations.

    ``conversations`` has one row per conversation: ``conv_id`` and ``turns``, an
    array of ``turn`` values, empty for a conversation without turns.  A node is
    a sequence of ``depth`` turns with which at least one conversation starts; the
    one of depth 0 stands for all.  Returns ``conv_id`` (the smallest that starts so),
    ``depth``, ``parent_conv_id``, ``n_convs`` (conversations that start so),
    ``n_children``, ``n_leaves`` (childless nodes below, itself included),
    ``saved_tokens`` (code points saved below, itself included, when every turn is kept once
    for all who share it) and ``ends_sha256`` (of the ascending ids, joined by commas, of the
    conversations that end here).

    Rows without a ``conv_id`` are left out, null ``turns`` count as none, and an
    empty table gives no rows.  Ids must not repeat.

    Equal conversations are one sequence before anything is sorted, and a shared
    beginning spreads over as many shards as it needs, so neither is a hot key.
    A conversation is one row and must fit into a task's memory.
    """
    tables = WorkTables(conversations.sparkSession, "trie")
    turns = F.coalesce("turns", F.array().cast("array<struct<name:string,chars:int>>"))
    paths = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(turns["name"], "")).alias("path"), turns["chars"].alias("chars")
    )
    paths = tables.store(paths.withColumn("sequence", F.unhex(F.left(F.sha2("path", 256), F.lit(2 * WIDTH)))), "paths")
    in_order = _sequences(tables, paths).repartitionByRange("path").sortWithinPartitions("path")
    nodes = tables.store(in_order.mapInArrow(_shards, _SHARD_COLUMNS), "nodes")

    # nodes that may lie in several shards: merge their parts, then add up what lies below them on the ways
    ways = nodes.where("node IS NOT NULL")
    merged = ways.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.max("parent").alias("parent"),
        F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"),
        F.max("ends_sha256").alias("ends_sha256"),
        F.max("chars").alias("chars"),
        F.min("way").alias("way"),
    )
    merged = tables.store(merged, "merged")
    open_children = merged.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("open_children"))
    merged = merged.join(open_children, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("open_children", F.lit(0)))
    own_leaves = F.col("n_leaves") + (F.col("n_children") == 0).cast("long")
    own_saved = F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars")
    counted = merged.select("node", "way", own_leaves.alias("own_leaves"), own_saved.alias("own_saved"))
    below = Window.partitionBy("way").orderBy(F.col("depth").desc())
    sums = ways.select("node", "way", "depth").join(counted, ["node", "way"], "left")
    sums = sums.select("node", *(F.coalesce(F.sum(f"own_{c}").over(below), F.lit(0)).alias(c) for c in ("leaves", "saved")))
    sums = sums.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    merged = merged.drop("n_leaves", "saved_tokens").join(sums, "node")

    # a parent's id is looked up by way too, so no task gets the children of all shards
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    closed, named = nodes.where("node IS NULL"), merged.select("node", F.col("conv_id").alias("named"))
    on_ways = ways.select("node", "way").join(named, "node").withColumnRenamed("node", "parent")
    below_ways = closed.where("parent IS NOT NULL").join(on_ways, ["parent", "way"]).withColumn("parent_conv_id", F.col("named"))
    shared = merged.join(named.withColumnRenamed("node", "parent"), "parent", "left").withColumn("parent_conv_id", F.col("named"))
    filled = closed.where("parent IS NULL").select(*columns).unionByName(below_ways.select(*columns)).unionByName(shared.select(*columns))
    filled = filled.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING)))
    return filled.select(*columns)
