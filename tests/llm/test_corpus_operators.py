"""Corpus operators against brute force, round trips and held-out labels, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import tiktoken
import xxhash

from cohortlens.llm import (
    byte_bpe,
    embedding_dedup,
    exact_dedup,
    html_text,
    masked_lm,
    packing,
    repeated_passages,
    secrets,
    simhash,
    toxicity,
)
from cohortlens.llm.suffix_array import suffix_array
from cohortlens.llm.units import split_units

WORDS = [a + b for a in ("ba", "co", "di", "fu", "ge") for b in ("lor", "mit", "nas", "pek", "rud", "sol")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Plain texts with copies, near copies, shared passages, and odd rows."""
    passage = prose(99, 30)
    out: dict[int, str | None] = {i: prose(i, 40 + i) for i in range(20)}
    out |= {20: None, 21: "", 22: "   \n", 23: out[3], 24: out[3].upper(), 25: out[4] + " end", 26: "x"}
    out |= {27: passage + prose(27, 20), 28: prose(28, 9) + passage, 29: "ab" * 400, 30: "漢字 é🙂 x " * 9, 31: out[5].replace("ba", "co", 1)}
    return out | {32: prose(32, 3000)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns are named like the operators' own."""
    rows = [(i, t, "a", "b", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, component string, size int").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("doc_id < 0")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def smallest_reachable(ids: list[int], linked) -> dict[int, int]:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_exact_duplicates(docs, no_docs, texts):
    groups: dict[str, list[int]] = {}
    for i, t in texts.items():
        groups.setdefault(ascii_lower(t), []).append(i)
    for r in exact_dedup.exact_duplicates(docs).collect():
        group = groups[ascii_lower(texts[r["doc_id"]])]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(group), len(group), r["doc_id"] == max(group))
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_rows_without_an_id_stay_only_among_themselves(spark):
    rows = spark.createDataFrame([(None, "a"), (1, "A"), (None, "b"), (2, None), (3, "")], "doc_id long, text string")
    found = Counter((r["doc_id"], r["keep_id"], r["kept"]) for r in exact_dedup.exact_duplicates(rows).collect())
    assert found == Counter([(None, 1, False), (1, 1, True), (None, None, True), (2, 3, False), (3, 3, True)])


def test_simhash_groups(docs, no_docs, texts):
    def fingerprint(text: str | None) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    expected = smallest_reachable(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.simhash_groups(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in texts
    }
    assert simhash.simhash_groups(no_docs).count() == 0


def test_close_fingerprints_are_found_once(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for p in prints[:40]:
        prints += [p ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 4, 5)]
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "node long, fp long"), 4).collect()
    expected = {(i, j) for j in range(len(prints)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= 4}
    assert Counter((r["a"], r["b"]) for r in links) == Counter(expected)


def test_the_fingerprint_index_is_never_broadcast(spark):
    distinct = spark.createDataFrame([(i, i) for i in range(9)], "node long, fp long")
    plan = simhash.fingerprint_links(distinct, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_suffix_arrays():
    rng = random.Random(1)
    for _ in range(300):
        text = bytes(rng.choice(rng.choice((b"ab", b"a", b"\0\xff"))) for _ in range(rng.randint(1, 40)))
        assert suffix_array(np.frombuffer(text, np.uint8), 42).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_packed_ids_come_back():
    for ids in ([], [5], [-(1 << 63), -1, 0, 0, (1 << 63) - 1], [7, 7, 300, 70_000], list(range(100, 500, 3))):
        packed = repeated_passages._packed_ids(np.array(ids, np.int64))
        assert repeated_passages._unpacked_ids(packed).tolist() == ids
    assert len(packed) == 9 + 133


def test_repeated_passages(docs, no_docs, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    first: dict[bytes, int] = {}
    for i in sorted(raw):
        for p in range(len(raw[i]) - 49):
            first.setdefault(raw[i][p : p + 50], i)
    removed = 0
    for r in repeated_passages.remove_repeats(docs).collect():
        text = raw[r["doc_id"]]
        gone = {q for p in range(len(text) - 49) if first[text[p : p + 50]] < r["doc_id"] for q in range(p, p + 50)}
        assert bytes(r["kept"]) == bytes(b for p, b in enumerate(text) if p not in gone)
        assert (r["n_removed"], r["n_spans"]) == (len(gone), len([p for p in gone if p - 1 not in gone]))
        removed += len(gone)
    assert removed > 500
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_common_phrases_are_no_anchors(spark):
    """A phrase in every text would bring all texts together, though each goes on differently."""
    rng = random.Random(4)
    phrase = "as was said before, "
    texts = ["".join(rng.choices("abcdefgh ", k=60)) + phrase + "".join(rng.choices("abcdefgh ", k=60)) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    common = repeated_passages.commonness(docs, sum(map(len, texts)))
    raw = [t.encode() for t in texts]
    _, anchors, _, counts = repeated_passages.stretches(raw, 50, common)
    assert counts.sum() == sum(len(t) - 49 for t in raw)
    assert Counter(anchors.tolist()).most_common(1)[0][1] < 10
    _, anchors, _, _ = repeated_passages.stretches(raw, 50, np.zeros_like(common))
    assert Counter(anchors.tolist()).most_common(1)[0][1] > 1000


def test_embedding_links(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    rows = [c + rng.normal(size=16) * s for c in centres for s in (0, 0, 0.05, 0.2, 0.4)]
    values = [r.tolist() for r in rows] + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    got = embedding_dedup.similar_embeddings(spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<double>"))
    got = {r["vec_id"]: r for r in got.collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    expected = near.sum(1) - 1
    links = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (links <= expected).all()
    assert links.sum() >= 0.9 * expected.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(len(rows), len(values)))
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())


def test_byte_pairs_match_the_reference_encoder_and_decode_back(docs, texts):
    bpe, _ = byte_bpe._worker_bpe(byte_bpe.default_ranks_path())
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    for r in byte_bpe.decode_documents(byte_bpe.encode_documents(docs)).collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == encoder.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice("ab c  \n\t\x1c'sé1-<漢") for _ in range(rng.randint(0, 20)))
        first, rest = split_units(text)
        assert first + "".join(" " + piece for piece in rest) == text
        assert [i for piece in (first, *(" " + p for p in rest)) for i in bpe.encode(piece)] == encoder.encode_ordinary(text)


def test_visible_text():
    page = (
        "<title>no</title><p>One<p>Two <b>bold</b>\n text<ul><li>a<li>b<ol><li>x<li>y</ol></ul><div hidden>no</div>"
        "<table><tr><th>Name<th>Qty<tr><td>Apple pie<td>3</table><script>if (a<b) '<p>'</script>end<br>a &amp; b"
    )
    expected = "One\n\nTwo bold text\n\n- a\n- b\n  1. x\n  2. y\n\nName       Qty\nApple pie  3\n\nend\na & b"
    assert html_text.visible_text(page) == expected
    assert html_text.visible_text(None) == html_text.visible_text("") == ""
    assert html_text.visible_text("<div>" * 3000 + "deep") == "deep"


def test_only_attributes_that_hide_an_element_hide_it():
    shown = [
        'style="overflow: hidden !important"',
        'title="a hidden gem"',
        "aria-label='show hidden items'",
        'data-note="display:none"',
        "class=hidden",
        'style="display:none; display:block"',
        'style="/* display:none */ color:red"',
    ]
    hidden = ["hidden", "HIDDEN=''", 'id="a"hidden', 'style="color:red; Display : NONE !important; display:block"', "style=visibility:hidden"]
    assert [html_text.visible_text(f"<div {a}>text</div>") for a in shown] == ["text"] * len(shown)
    assert [html_text.visible_text(f"<div {a}>text</div>") for a in hidden] == [""] * len(hidden)


def test_rows_keep_all_their_text():
    row = "<table><tr><form><td>a</td></form><td>b</td></tr><tr><td>c<td>d</table>"
    assert html_text.visible_text(row) == "a  b\nc  d"
    assert html_text.visible_text("<table><tr>loose<td>a</td><div>more</div><td>b</td></tr></table>") == "loose\nmore\na  b"
    assert html_text.visible_text("<table><tr><td>x<table><td>in</table><td>y</table>") == "x   y\n\nin"


def test_secrets():
    # made-up credentials
    key = "q7Zp2Lx9Vb4Nc8Rt1Wd6Ks3"
    text = f'é api_key = "abc123" password: x AKIA{"Q" * 16} {"0123456789abcdef" * 2} word {key} {"a" * 40} {"z" * 40}'
    found = secrets.find_secrets(text)
    assert [(k, text[i:j]) for k, i, j in found] == [
        ("assign", 'api_key = "abc123'),
        ("access", "AKIA" + "Q" * 16),
        ("hex", "0123456789abcdef" * 2),
        ("entropy", key),
        ("hex", "a" * 40),
    ]
    assert secrets.redact(text) == f'é [assign]" password: x [access] [hex] word [entropy] [hex] {"z" * 40}'
    assert secrets.find_secrets("") == []


def test_random_keys_of_every_alphabet_are_found_whole():
    rng = random.Random(8)  # made-up keys
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    for letters in (lower + digits, upper + "234567", lower + upper + digits, lower + upper + digits + "+/"):
        for size, least in ((20, 0.97), (32, 0.98), (40, 0.98)):
            keys = ["".join(rng.choices(letters, k=size)) for _ in range(500)]
            whole = sum(secrets.redact(f"see {key} there") in ("see [entropy] there", "see [access] there") for key in keys)
            assert whole >= least * len(keys), (letters, size, whole)
    for harmless in ("internationalization2024", "getElementsByClassNameAndTag", "/home/user/reports/2024/summary-of-the-year"):
        assert secrets.find_secrets(harmless) == []


def test_names_before_a_key_do_not_excuse_it():
    key = "q7Zp2Lx9Vb4Nc8Rt1Wd6Ks3"  # made-up credential
    for before in ("example_key=", "/sample/", "/sample/placeholder/", "example-", "placeholder_"):
        assert secrets.redact(f"see {before}{key} there") == f"see {before}[entropy] there"
    assert key not in secrets.redact(f"see /sample/app/{key} there")
    assert secrets.find_secrets(f"see {key}EXAMPLE there") == []


def test_packing_keeps_every_token_once(docs, no_docs):
    rows = packing.pack_documents(docs).collect()
    tokens = {r["doc_id"]: [*r["ids"], 1] for r in byte_bpe.encode_documents(docs).collect()}
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert {i: [t for _, ids in sorted(p) for t in ids] for i, p in pieces.items()} == tokens
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048 and (end == 2048 or end & (end - 1) == 0)
    assert packing.pack_documents(no_docs).count() == 0


def test_packing_respects_every_limit():
    packer = packing.VectorPacker(packing.Limits(tokens=100, segments=3, loss_tokens=40), cut=False, first_id=0)
    rng, out = random.Random(5), []
    examples = {i: (rng.randint(1, 90), rng.randint(0, 1)) for i in range(200)}
    for i, (size, share) in examples.items():
        out += packer.add(i, 0, bytes(4 * size), min(size, 40) * share)
    out += packer.finish()
    assert sorted(key for key, *_ in out) == list(examples)
    used: dict[int, np.ndarray] = {}
    for key, _, _, sequence, _ in out:
        size, share = examples[key]
        used[sequence] = used.get(sequence, 0) + np.array([size, 1, min(size, 40) * share])
    assert all((u <= (100, 3, 40)).all() for u in used.values())


def test_toxicity_of_held_out_documents(spark):
    rng, rows = random.Random(6), []
    for i in range(400):  # made-up insults among made-up words
        words = prose(1000 + i, 60).split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["zworgle", "zworgles", "quimpish"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.drop("toxic"), table.where("doc_id < 300").drop("text"))
    scored = table.select("doc_id", "toxic", toxicity.toxicity_score(table.text, model).alias("score")).collect()
    held_out = [(r["score"] >= 0.5) == bool(r["toxic"]) for r in scored if r["doc_id"] >= 300]
    assert sum(held_out) >= 0.98 * len(held_out)
    assert toxicity.LexiconAutomaton(["zworgle"], frozenset({"zworgle"})).match("zwargle") == ("zworgle", 1)
    disguised = ["zw0rgle", "zw*rgle", "2worgle", "$worgle", "xworgle", "worgle", "zwor.gle", "non-zw0rgle"]  # made-up spellings
    texts = [f"{prose(5000 + i, 30)} {word}, {word} {prose(6000 + i, 30)}" for i, word in enumerate(disguised)]
    spelled = spark.createDataFrame([(t,) for t in texts], "text string")
    assert spelled.where(toxicity.toxicity_score(spelled.text, model) < 0.5).count() == 0
    plain = toxicity.LexiconAutomaton(["zworgle"], frozenset())
    said = toxicity.matches('they wrote "zworgle" there', plain)[0][2]
    assert said < toxicity.matches("they are a zworgle there", plain)[0][2]
    empty = toxicity.learn_toxicity(table, table.where("toxic = 0").select("doc_id", "toxic"))
    assert empty.score([]) < 0.5


def test_language_model_prefers_real_order(spark):
    phrase = "the small cat sat on the warm mat and looked at the old dog".split()
    rows = [(i, " ".join(phrase * 40)) for i in range(40)]
    rng = random.Random(7)
    rows += [(100 + i, " ".join(rng.sample(phrase * 40, 40 * len(phrase)))) for i in range(3)] + [(200, None), (201, "")]
    got = {r["doc_id"]: r for r in masked_lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert min(got[i]["mean_log_likelihood"] for i in range(40)) > max(got[100 + i]["mean_log_likelihood"] for i in range(3))
    assert [(got[i]["n_words"], got[i]["log_likelihood"], got[i]["mean_log_likelihood"]) for i in (200, 201)] == [(0, 0.0, None)] * 2


def test_rare_words_are_scored_by_their_own_counts(spark):
    frequent = " ".join(f"w{i}" for i in range(masked_lm.FREQUENT))
    by_class: dict[int, list[str]] = {}
    for i in range(1000):
        by_class.setdefault(crc32(f"rare{i}".encode()) % masked_lm.CLASSES, []).append(f"rare{i}")
    known, typo = next(words for words in by_class.values() if len(words) > 1)[:2]  # made-up words of one class
    rows = [(i, frequent) for i in range(20)] + [(50, f"w1 w2 {known} w3 w4")] * 9 + [(51, f"w1 w2 {typo} w3 w4")]
    got = masked_lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    scores = {i: [r["log_likelihood"] for r in got if r["doc_id"] == i] for i in (50, 51)}
    assert (len(got), len(scores[50])) == (30, 9)
    assert np.allclose(np.array(scores[50]) - scores[51][0], np.log(9), atol=1e-4)


def test_only_rare_words_are_joined_with_their_shares(spark, monkeypatch):
    frequent = " ".join(f"w{i}" for i in range(masked_lm.FREQUENT))
    rows = [(i, frequent) for i in range(20)] + [(50 + i, f"w1 often{i % 2} often1 w2 once{i} w3") for i in range(9)] + [(90, None)]
    docs, store, joined = spark.createDataFrame(rows, "doc_id long, text string"), masked_lm.WorkTables.store, []

    def kept(self, df, name):
        table = store(self, df, name)
        if name == "scored":
            joined.append({r["word"] for r in table.selectExpr("inline(others)").collect()})
        return table

    monkeypatch.setattr(masked_lm.WorkTables, "store", kept)
    scores = []
    for common in (masked_lm.COMMON, 10, 0):
        monkeypatch.setattr(masked_lm, "COMMON", common)
        scores.append([r["log_likelihood"] for r in masked_lm.score_documents(docs).orderBy("doc_id").collect()])
    once = {f"once{i}" for i in range(9)}
    assert joined == [set(), once, once | {"often0", "often1"}]
    assert np.allclose(scores[0], scores[1]) and np.allclose(scores[0], scores[2])


def test_strings_are_compared_by_several_bytes_at_once():
    data = np.frombuffer(b"abcdefghij", np.uint8)
    for most, width in ((1, 1), (3, 2), (7, 4), (50, 8)):
        got, words = repeated_passages._words(data, most)
        assert (got, words.tolist()) == (width, [int.from_bytes(data[i : i + width].tobytes(), "big") for i in range(11 - width)])
