"""What the corpus queries return for a folder of documents, against plain Python over the same texts."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from cohortlens.llm import byte_bpe, queries

WORDS = "north river stone cloud amber field quiet lamp forest paper winter silver garden window bridge copper".split()
# Extra columns are named like those that the operators and queries make.
COLUMNS = "doc_id long, text string, source string, id string, kept string, spans string, start string, length string, score string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def documents() -> dict[int, str | None]:
    # Credentials in these texts are made up for the test.
    passage = prose(50, 20)
    return {
        1: prose(1, 60),
        2: passage + "\n" + prose(2, 40),
        3: "é漢🙂 " + passage + " password = 'hunter22' and TOKEN:abc",
        4: None,
        5: "",
        6: " \t\n ",
        7: prose(1, 60).upper(),
        8: "key AKIA" + "Q7Z2" * 4 + " sum " + "0f1e2d3c" * 4 + ' api_key":"' + "0f1e2d3c" * 3 + '"',
        9: "AKIAAKIA short deadbeef secret=x secret=abcdef",
        10: prose(10, 2600),
        11: prose(1, 60),
    }


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {i: t or "" for i, t in documents().items()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("columns"))
    rows = [(i, t, "web", *"abcdef") for i, t in documents().items()]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], COLUMNS).write.parquet(f"{path}/documents.parquet")
    return path


def hexdigest(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def by_id(rows) -> dict[int, tuple]:
    """Each row's values after its id; every id has one row."""
    found = {r[0]: tuple(r)[1:] for r in rows.collect()}
    assert len(found) == rows.count()
    return found


def test_documents_without_repeats(spark, folder, texts):
    seen: set[bytes] = set()
    expected = {}
    for i, text in sorted(texts.items()):
        raw = text.encode()
        strings = [raw[p : p + 50] for p in range(len(raw) - 49)]
        gone = {q for p, s in enumerate(strings) if s in seen for q in range(p, p + 50)}
        seen |= set(strings)
        kept = bytes(b for p, b in enumerate(raw) if p not in gone)
        expected[i] = (len(raw), len(gone), sum(p - 1 not in gone for p in gone), hexdigest(kept))
    assert sum(n > 0 for _, n, _, _ in expected.values()) >= 2
    assert by_id(queries.documents_without_repeats(spark, folder)) == expected


def test_document_token_ids(spark, folder, texts):
    ranks = byte_bpe._worker_bpe(byte_bpe.default_ranks_path())[0].ranks
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {i: encoder.encode_ordinary(t) for i, t in texts.items()}
    expected = {i: (len(x), hexdigest(" ".join(map(str, x))), hexdigest(texts[i])) for i, x in ids.items()}
    assert by_id(queries.document_token_ids(spark, folder)) == expected


def test_document_secrets(spark, folder, texts):
    assign = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
    )
    found = by_id(queries.document_secrets(spark, folder))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        counts = tuple(sum(k == kind for _, k, _ in spans) for kind in range(3))
        listed = [f"{('assign', 'access', 'hex')[k]}:{start}:{end}" for start, k, end in sorted(spans)]
        assert found[i][:4] == (*counts, hexdigest(",".join(listed)))
        assert set(listed) <= set(found[i][4].split(","))
    assert found[8][:3] == (1, 1, 2)


def test_duplicate_documents(spark, folder, texts):
    lowered = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t) for i, t in texts.items()}
    groups = defaultdict(list)
    for i, text in lowered.items():
        groups[text].append(i)
    rows = queries.duplicate_documents(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert by_id(rows) == {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), hexdigest(t)) for i, t in lowered.items()}


def test_packed_sequences(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == crc32(np.array(part, "<u4").tobytes())
        assert r["doc_tokens"] == len(ids[r["doc_id"]])
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == ids.keys()
    for parts, size in [(pieces[i], len(ids[i])) for i in ids] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(parts):
            assert (start, length > 0) == (at, True)
            at += length
        assert at == size if size else at <= 2048


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.document_likelihood,
        queries.documents_without_repeats,
        queries.document_token_ids,
        queries.document_secrets,
        queries.duplicate_documents,
        queries.packed_sequences,
    ],
)
def test_no_documents(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
