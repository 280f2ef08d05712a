"""The stages from raw documents to packed sequences, on small made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, component string"
WORDS = "north river stone cloud amber field quiet lamp forest paper winter silver garden window bridge copper".split()


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(words))


def table(spark, rows: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(i, t, None, "web", None, "x") for i, t in rows], COLUMNS)


def ids(docs) -> list:
    return sorted((r["doc_id"] for r in docs.collect()), key=lambda i: (i is None, i))


def test_copies_leave_one_row(spark):
    rows = [(1, "Same"), (2, "same"), (3, "other"), (3, "other"), (3, "SAME"), (None, "alone"), (None, "alone"), (4, None), (5, "")]
    docs = table(spark, rows)
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(3, "SAME"), (3, "other"), (None, "alone"), (5, "")], key=str)


def test_near_copies_leave_the_smallest_id(spark):
    docs = table(spark, [(7, prose(1)), (8, prose(1)), (9, prose(2)), (None, prose(3))])
    assert ids(corpus_pipeline.drop_near_copies(spark, docs, "")) == [7, 9, None]


@pytest.fixture()
def folder(spark, work_dir) -> str:
    # made-up insults and a made-up credential
    rows = [(i, prose(i) + (" zworgle you zworgle" if i % 4 == 0 else "")) for i in range(80)]
    rows += [(100, rows[1][1]), (101, None), (102, "Password: hunter2hunter2 " + prose(500))]
    table(spark, rows).write.parquet(f"{work_dir}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{work_dir}/labels.parquet")
    return work_dir


def test_all_stages(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert ids(packed.select("doc_id").distinct()) == [*(i for i in range(80) if i % 4 and i != 1), 100, 101, 102]


def test_no_documents(spark, folder):
    docs = table(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
