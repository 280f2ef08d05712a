"""The dataset manifest against a tree built by hand, on small made-up documents."""

from __future__ import annotations

from hashlib import sha256

import pytest

from cohortlens.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, row int, size string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for every leaf the (left, right) siblings of each level."""
    ways: list[list[tuple[list[str], list[str]]]] = [[] for _ in leaves]
    level = [(d, [i]) for i, d in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 3):
            run = level[start : start + 3]
            for at, (_, below) in enumerate(run):
                for i in below:
                    ways[i].append(([d for d, _ in run[:at]], [d for d, _ in run[at + 1 :]]))
            above.append((digest(*(d for d, _ in run)), [i for _, below in run for i in below]))
        level = above
    return level[0][0], ways


def expected(rows: list[tuple]) -> dict:
    by_source: dict[str | None, list[tuple]] = {}
    for r in rows:
        by_source.setdefault(r[1], []).append(r)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(*r[:5]) for r in sorted(by_source[s], key=lambda r: r[0])]) for s in sources}
    root, upper = tree([trees[s][0] for s in sources])
    out = {}
    for s, above in zip(sources, upper, strict=True):
        for r, way in zip(sorted(by_source[s], key=lambda r: r[0]), trees[s][1], strict=True):
            folded = leaf(*r[:4], r[5])
            for left, right in way + above:
                folded = digest(*left, folded, *right)
            proof = digest(*(d for left, right in way + above for d in left + right))
            out[r[0]] = (leaf(*r[:5]), trees[s][0], root, proof, folded, folded == root)
    return out


def check(spark, rows: list[tuple]) -> None:
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    got = merkle_manifest.verify_received(table).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == expected(rows)


def test_documents_lead_to_the_root_unless_their_text_changed(spark):
    rows = []
    for i in range(40):
        source = (None, "", "b", "é", "B", "🙂")[(i * i) % 6] if i else "lonely"
        text = (None, "", f"line {i}\nnext", "same")[i % 4]
        rows.append((i * 7 - 30, source, None if i % 5 == 0 else "en", None if i % 3 == 0 else i, text, text and text.replace("\n", "")))
    check(spark, rows)
    assert {v[-1] for v in expected(rows).values()} == {True, False}


@pytest.mark.parametrize("count", [1, 2, 3, 4, 10])
def test_small_trees(spark, count):
    check(spark, [(i, "only", "en", 1, "a" * i, "a" * i) for i in range(count)])


def test_one_source_for_each_document(spark):
    check(spark, [(i, f"s{i}", "en", 1, "a", "a" if i else "b") for i in range(5)])


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    rows = [(1, "s", "en", 1, "a", "a", 1, "x")] * 4 + [(None, "s", "en", 1, "b", "b", 1, "x"), (None, None, None, None, None, None, None, None)]
    got = merkle_manifest.verify_received(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 6 and all(r["verified"] for r in got)
    assert merkle_manifest.verify_received(spark.createDataFrame([], SCHEMA)).count() == 0
