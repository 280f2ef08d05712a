"""The prefix trie of conversations against nodes listed one by one, on small made-up chats."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import conversation_trie
from cohortlens.llm.double_array import DoubleArrayTrie

SCHEMA = "conv_id long, said array<struct<role:string,text:string>>, node string, way int"


def expected(chats: dict[int, list[tuple]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    clean = {c: tuple((r or "", t or "") for r, t in turns or []) for c, turns in chats.items()}
    for c, turns in clean.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    children: dict[tuple, list[tuple]] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return {
        (
            min(ids),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(ids),
            len(children[node]),
            leaves[node],
            saved[node],
            sha256(",".join(str(c) for c in sorted(ids) if clean[c] == node).encode()).hexdigest(),
        )
        for node, ids in members.items()
    }


def trie_of(spark, chats: dict[int, list[tuple]]):
    rows = spark.createDataFrame([(c, turns, "x", 1) for c, turns in chats.items()], SCHEMA).repartition(3)
    turns = F.transform("said", lambda t: conversation_trie.turn(t["role"], t["text"]))
    got = conversation_trie.prefix_trie(rows.withColumn("turns", turns)).collect()
    assert len(got) == len(set(got))
    return {tuple(r) for r in got}


def chats(seed: int, count: int, words: int, longest: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    said = [("user" if i % 2 else None, "é🙂" * i if i else None) for i in range(words)]
    return {i * 3 - 50: [rng.choice(said) for _ in range(rng.randint(0, longest))] for i in range(count)}


@pytest.mark.parametrize("shard", [1, 20, 500_000])
def test_nodes(spark, monkeypatch, shard):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard)
    monkeypatch.setattr(conversation_trie, "PIECE", 3)
    table = chats(1, 300, 3, 5) | {2000 + i: [("user", "hello")] * 4 for i in range(40)} | {3000: None, 3001: [("user", f"{i % 7}") for i in range(500)]}
    assert trie_of(spark, table) == expected(table)


def test_no_leaf_is_lost_or_doubled_wherever_shards_are_cut():
    """Leaves count once: below the nodes on a shard's edges, or as such a node themselves."""
    table = {(i,): [i % 2, i // 2 % 2, i] for i in range(8)}
    path = [b"".join(bytes([t]) * 16 for t in turns) for turns in sorted(table.values())]
    for cut in range(1, 8):
        total = 0
        for part in (path[:cut], path[cut:]):
            n = np.ones(len(part), np.int64)
            ids = np.arange(len(part), dtype=np.int64)
            nodes = conversation_trie.shard_nodes(part, np.ones(3 * len(part), np.int64), n, ids, ["x"] * len(part)).to_pylist()
            total += sum(r["n_leaves"] for r in nodes if r["node"] is not None)
            assert all(r["way"] is not None for r in nodes if r["node"] is not None or r["parent"] is not None)
            total += len({r["node"] for r in nodes if r["node"] is not None and r["depth"] == 3})
        assert total == 8


def test_double_array_holds_every_sequence():
    rng = np.random.default_rng(5)
    for symbols in (2, 30, 5000):
        rows = sorted({tuple(rng.integers(0, symbols, rng.integers(0, 6)).tolist()) for _ in range(400)})
        trie = DoubleArrayTrie(np.array([s for r in rows for s in r], np.int64), np.array([len(r) for r in rows]))
        ends = {}
        for depth, (sequences, nodes) in enumerate(trie.walk(), 1):
            for i, node in zip(sequences.tolist(), nodes.tolist(), strict=True):
                assert ends.setdefault(node, rows[i][:depth]) == rows[i][:depth]
        assert len(ends) == len({r[:d] for r in rows for d in range(1, len(r) + 1)})
        assert trie.end < 4 * len(ends) + 2 * symbols


def test_tables_without_turns(spark):
    assert trie_of(spark, {5: [], 4: None}) == expected({5: [], 4: []})
    assert conversation_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turns array<struct<name:string,chars:int>>")).count() == 0
