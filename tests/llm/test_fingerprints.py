"""Digests: exact entropy, independence from neighbours, and likeness after edits."""

import collections
import hashlib
import math
import random

import numpy as np

from sectorflow.llm import fingerprints as fp


def prose(rng, n):
    return " ".join("".join(rng.choice("etaoinshrdlucmf") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_entropy_equals_its_definition():
    data = np.frombuffer(prose(random.Random(2), 60).encode() + b"a" * 80, np.uint8)
    got = fp.window_entropy(data)
    for i in range(len(data) - fp.WINDOW + 1):
        counts = collections.Counter(data[i:i + fp.WINDOW].tolist()).values()
        assert abs(got[i] + sum(c / fp.WINDOW * math.log2(c / fp.WINDOW) for c in counts)) < 1e-5
    assert len(got) == len(data) - fp.WINDOW + 1


def test_a_digest_depends_on_its_text_alone(monkeypatch):
    rng = random.Random(4)
    texts = [prose(rng, n).encode() for n in (1, 12, 13, 300, 5000, 40)] + [b"", b"x" * 500, b"x"]
    alone = [fp.digests([t])[0] for t in texts]
    together = fp.digests(texts[::-1])[::-1]
    monkeypatch.setattr(fp, "_BLOCK", 1000)
    in_blocks = fp.digests(texts)
    for a, b, c in zip(alone, together, in_blocks):
        assert a.tobytes() == b.tobytes() == c.tobytes()
    assert fp.likeness(alone[3], alone[3]) == 1 and fp.likeness(alone[3], alone[5]) < 0.2
    assert len(alone[6]) == 0 and fp.likeness(alone[6], alone[6]) == 1 and fp.likeness(alone[6], alone[3]) == 0


def test_monotonous_texts_differ_from_each_other_and_from_empty_ones():
    texts = [b"", b"-" * 64, b"=" * 500, b"ab" * 300, b" " * 1_200_000]
    found = fp.digests(texts)
    assert [len(d) for d in found] == [0, 1, 1, 1, 1]
    for i, a in enumerate(found):
        assert fp.likeness(a, a) == 1 and all(fp.likeness(a, b) < 0.2 for b in found[:i])


def test_every_document_meets_its_next_one(spark):
    rng = random.Random(6)
    texts = {i * 3 - 20: prose(rng, rng.choice([40, 200, 900])) for i in range(300)}
    texts |= {5000: None, 5001: "", 5002: "é", 5003: prose(rng, 30000)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, place int").repartition(5)
    order = sorted(texts, reverse=True)
    for ranges in (1, 7):
        got = {r.doc_id: r for r in fp.compare_with_edits(docs, ranges).collect()}
        assert len(got) == len(texts)
        for here, after in zip(order, order[1:] + order[:1]):
            text, third = texts[here] or "", len(texts[here] or "") // 3
            edited = text[:len(text) - third] + (texts[after] or "")[:third]
            row = got[here]
            assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            if len(text) > 1500 and len(texts[after] or "") > 200:
                assert row.near_edited > 0.45 and row.near_next < 0.25
    column = docs.select("doc_id", fp.fingerprint_column()("text").alias("f"))
    assert {r.doc_id: r.f for r in column.collect()} == {i: r.fingerprint for i, r in got.items()}


def test_repeated_and_missing_ids_and_small_tables(spark):
    rows = [(1, "one text"), (1, "one text"), (1, "other"), (None, "no id"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert fp.compare_with_edits(docs).count() == 5
    assert fp.compare_with_edits(docs.limit(0)).count() == 0
    single = fp.compare_with_edits(spark.createDataFrame([(4, "abcdef")], docs.schema)).collect()
    assert single[0].edited_sha256 == hashlib.sha256(b"abcdab").hexdigest()
