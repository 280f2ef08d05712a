"""Source mixes against targets shared out step by step, on small made-up documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from cohortlens.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, block int, row int"


def documents(seed: int, sources: list[str | None], count: int) -> list[tuple]:
    rng = random.Random(seed)
    sizes = {s: rng.choice((1, 30, 400)) for s in sources}
    rows = []
    for i in range(count):
        source = rng.choice(sources)
        rows.append((i, " \t".join("w" * rng.randint(1, 3) for _ in range(rng.randint(0, sizes[source]))), source, "x", 1, 2))
    return rows


def shared_out(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Divide by weight, cap, divide the rest again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, [ord(c) for c in s or ""]))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    capped: set = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        open_weight = sum(w for s, w in weights.items() if s not in capped)
        targets = {s: 2.0 * sizes[s] if s in capped else left * weights[s] / open_weight for s in order}
        above = {s for s in order if s not in capped and targets[s] > 2 * sizes[s]}
        if not above:
            return targets
        capped |= above


@pytest.mark.parametrize("sources", [["a"], ["b", "a", "é", None, "B", "🙂", ""], [f"s{i}" for i in range(40)]])
def test_every_source_meets_its_target(spark, sources):
    rows = documents(len(sources), sources, 300)
    rows += [(900, None, sources[0], None, None, None), (901, " \n", sources[0], None, None, None)]
    mix = mixing.SourceMix(spark.createDataFrame(rows, SCHEMA).repartition(3), block=64)
    size = {r[0]: len((r[1] or "").split()) for r in rows}
    source = {r[0]: r[2] for r in rows}
    totals: Counter = Counter()
    for i, n in size.items():
        totals[source[i]] += n
    expected = shared_out(dict(totals))
    taken: Counter = Counter()
    got = mix.taken().collect()
    assert sorted(r["doc_id"] for r in got) == sorted(size)
    for r in got:
        s = source[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], totals[s])
        assert r["target"] == pytest.approx(expected[s])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[s] += r["taken"]
    assert all(abs(taken[s] - expected[s]) <= 0.51 for s in totals)
    assert sorted(map(tuple, mixing.SourceMix(spark.createDataFrame(rows, SCHEMA), block=64).taken().collect())) == sorted(map(tuple, got))


def test_slots_are_full_and_every_stretch_has_the_shares(spark):
    rows = [(i, "w " * (50 + i % 7), "abc"[i % 3], "x", 1, 2) for i in range(600)]
    mix = mixing.SourceMix(spark.createDataFrame(rows, SCHEMA), block=32)
    slots = defaultdict(list)
    for r in mix.pieces.collect():
        slots[r["slot"]].append((r["offset"], r["length"], "abc"[r["doc_id"] % 3]))
    assert sorted(slots) == list(range(len(slots)))
    short = 0
    for pieces in slots.values():
        end = 0
        for offset, length, _ in sorted(pieces):
            assert offset == end
            end += length
        short += end < 32
        assert len({s for *_, s in pieces}) == 1
    assert short <= 3
    order = [slots[i][0][2] for i in range(len(slots))]
    whole = Counter(order)
    for start in range(0, len(order) - 100, 50):
        stretch = Counter(order[start : start + 100])
        assert all(abs(stretch[s] - 100 * whole[s] / len(order)) <= 6 for s in "abc")


def test_repeated_rows_and_tables_without_words(spark):
    same = [(1, "a b c", "s", "x", 1, 2)] * 5 + [(None, "a b", None, "x", 1, 2)] * 2
    got = mixing.SourceMix(spark.createDataFrame(same, SCHEMA)).taken().collect()
    assert len(got) == 7 and sum(r["taken"] for r in got) in (28, 29)
    for rows in ([], [(1, None, None, None, None, None), (2, " ", "s", "x", 1, 2)]):
        empty = mixing.SourceMix(spark.createDataFrame(rows, SCHEMA)).taken().collect()
        assert sorted(tuple(r) for r in empty) == [(r[0], 0, 0, 0.0, 0) for r in rows]


def test_one_very_long_document(spark):
    rows = [(1, "w " * 300_000, "a", "x", 1, 2), (2, "w", "b", "x", 1, 2)]
    got = {r["doc_id"]: r["taken"] for r in mixing.SourceMix(spark.createDataFrame(rows, SCHEMA)).taken().collect()}
    assert got[2] == 2 and abs(got[1] - 450_000) <= 1
