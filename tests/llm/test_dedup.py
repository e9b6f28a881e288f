"""Removal of repeated text, against plain loops over small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from strata.llm import components, run_length_index, simhash_dedup, substring_dedup, suffix_dedup

SCHEMA = "doc_id long, text string, first string, spans int"  # the last two clash with names used inside


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


def made_up_texts(seed, size, letters="abcd"):
    """Texts with shared passages, copies, nulls, blanks and one long text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(40)) for _ in range(4)]
    texts = [" ".join(rng.choice([word(), word(), "é\t\n", rng.choice(passages)]) for _ in range(rng.randint(0, 30))) for _ in range(size)]
    return [None, "", " \n", *texts, *texts[:3], "same " * 300, " ".join(word() for _ in range(9000))]


def test_words_of_repeated_windows(spark):
    texts = list(enumerate(made_up_texts(1, 40)))
    random.Random(2).shuffle(texts)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in substring_dedup.remove_repeated_windows(frame(spark, texts), 5).collect()}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 4):
            first.setdefault(tuple(words[i][k : k + 5]), i)
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 4) if first[tuple(own[k : k + 5])] < i for j in range(5)}
        assert got[i] == (" ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone))


def test_bytes_of_repeated_strings(spark):
    texts = list(enumerate(made_up_texts(3, 30)))
    got = {r.doc_id: (bytes(r.data), r.n_bytes, r.n_removed, r.n_spans) for r in suffix_dedup.remove_repeated_strings(frame(spark, texts), 70).collect()}
    raw = {i: (t or "").encode() for i, t in texts}
    counts = Counter(t[k : k + 70] for t in raw.values() for k in range(len(t) - 69))
    for i, own in raw.items():
        gone = np.zeros(len(own) + 2, bool)
        for k in range(len(own) - 69):
            gone[k + 1 : k + 71] |= counts[own[k : k + 70]] > 1
        kept = bytes(b for b, g in zip(own, gone[1:-1], strict=True) if not g)
        assert got[i] == (kept, len(own), int(gone.sum()), int((gone[1:] > gone[:-1]).sum()))


@pytest.mark.parametrize("seed", range(40))
def test_index_finds_every_repeated_position(seed):
    rng = random.Random(seed)
    base = bytes(rng.choice(b"abc") for _ in range(50))
    strings = list({bytes(b if rng.random() > 0.04 else rng.choice(b"xyz") for b in base[rng.randint(0, 3) :]) for _ in range(6)})
    text = b"".join(s + b"\xff" for s in strings)
    counts = Counter(text[k : k + 8] for k in range(len(text)))
    far, at = run_length_index.matching_lengths(strings, 8) >= 8, 0
    for s in strings:
        assert [bool(x) for x in far[at : at + len(s) - 7]] == [counts[s[k : k + 8]] > 1 for k in range(len(s) - 7)]
        at += len(s) + 1


def test_stretches_too_many_for_one_index(monkeypatch):
    rng = random.Random(11)
    base = [rng.choice("abcdefgh") for _ in range(300)]
    texts = []
    for _ in range(60):  # near copies that differ close to one anchor, and a few equal ones
        own = list(base)
        for at in rng.sample(range(300), rng.randint(0, 3)):
            own[at] = rng.choice("xyz")
        texts.append("".join(own).encode())
    texts += [b"a" * 900, b"a" * 70]
    monkeypatch.setattr(suffix_dedup, "INDEX_BYTES", 500)
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", 2000)
    batches = [pa.RecordBatch.from_pydict({"doc_id": [i], "text": [t.decode()]}) for i, t in enumerate(texts)]
    found = suffix_dedup._match(70)(pa.Table.from_batches(suffix_dedup._pack(70, 1)(batches))).to_pylist()
    counts = Counter(t[k : k + 70] for t in texts for k in range(len(t) - 69))
    for i, own in enumerate(texts):
        wanted = {k + j for k in range(len(own) - 69) if counts[own[k : k + 70]] > 1 for j in range(70)}
        assert {at for r in found if r["doc_id"] == i for at in range(r["first"], r["past"])} == wanted


def test_empty_tables(spark):
    none = frame(spark, [])
    assert substring_dedup.remove_repeated_windows(none).count() == 0
    assert suffix_dedup.remove_repeated_strings(none).count() == 0
    assert simhash_dedup.near_duplicates(none).count() == 0


def test_documents_without_an_id_stay_whole(spark):
    text = "word by word this is the same text as that of another document here " * 9
    rows = frame(spark, [(None, text), (1, text), (2, text)])
    assert {(r.doc_id, r.n_removed > 0) for r in substring_dedup.remove_repeated_windows(rows).collect()} == {(None, False), (1, False), (2, True)}
    assert {(r.doc_id, r.n_removed > 0) for r in suffix_dedup.remove_repeated_strings(rows).collect()} == {(None, False), (1, True), (2, True)}


def test_near_duplicate_groups(spark):
    rng = random.Random(7)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", "One", "one", "two Words", "two words"]
    for _ in range(12):
        own = [rng.choice(words) for _ in range(600)]
        for _ in range(6):
            own[rng.randrange(600)] = rng.choice(words)
            texts.append(" ".join(own))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicates(frame(spark, enumerate(texts))).collect()}
    prints = []
    for text in texts:
        own = (text or "").lower().split()
        runs = [" ".join(own[k : k + 3]) for k in range(max(1, len(own) - 2))] if own else []
        hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    pairs = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    least = components.least_reachable(len(prints), *np.array(pairs).T)
    assert len(set(least.tolist())) < len(prints) - 20
    assert got == {i: (f"{p:016x}", int(least[i])) for i, p in enumerate(prints)}


def test_close_values_share_an_anchor():
    rng = np.random.default_rng(3)
    left = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    right = left.copy()
    for k in range(200):
        for bit in rng.choice(64, k % 3, replace=False):
            right[k] ^= np.uint64(1 << int(bit))
    near = [[set(a[i == k].tolist()) for k in range(200)] for i, a in (simhash_dedup.anchors(left), simhash_dedup.anchors(right))]
    assert all(a & b for a, b in zip(*near, strict=True))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(300)] + [(900, 901), (5, None)], "left long, right long")
    found = {r.node: r.component_id for r in components.connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(1, 301)}, 901: 900}
