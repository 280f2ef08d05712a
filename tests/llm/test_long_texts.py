"""Tokens of very long and odd texts: time and memory grow with their length only."""

from __future__ import annotations

import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import byte_bpe, packing
from cohortlens.llm.units import split_units

LONG = {
    "spaces": " " * 1_000_000,
    "spaces before words": (" " * 400_000 + "a\n") * 3,
    "one word": "ab" * 500_000,
    "line ends": "\r\n" * 400_000 + "x",
}


@pytest.mark.parametrize("name", LONG)
def test_long_texts_have_the_ids_of_the_tokenizer_file(name):
    path = packing.default_tokenizer_path()
    expected = Tokenizer.from_file(path).encode(LONG[name], add_special_tokens=False).ids
    assert list(packing.encode(LONG[name], path)) == expected


def test_packed_and_encoded_whole(spark):
    docs = spark.createDataFrame(list(enumerate([*LONG.values(), None, ""])), "doc_id long, text string")
    encoded = {r["doc_id"]: r for r in byte_bpe.encode_documents(docs, decoded=True).collect()}
    assert [bytes(encoded[i]["decoded"]).decode() for i in range(6)] == [*LONG.values(), "", ""]
    pieces: dict[int, list] = {i: [] for i in range(6)}
    for r in packing.pack_documents(docs).collect():
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4")))
    for i, parts in pieces.items():
        assert np.concatenate([ids for _, ids in sorted(parts, key=lambda p: p[0])]).tolist() == [*encoded[i]["ids"], 1]


def test_cutting_takes_time_by_length():
    start = time.process_time()
    first, rest = split_units(" " * 3_000_000 + "a b")
    assert first + "".join(" " + piece for piece in rest) == " " * 3_000_000 + "a b"
    assert time.process_time() - start < 10
