"""Piece ids and decoded texts against the reference tokenizer library."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from sectorflow.llm import piece_bpe


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], piece_bpe.MODEL_FILE), "rb") as file:
        return file.read()


def texts_of(rng):
    """Made-up texts with rows of blanks, repeated signs, special strings and rare characters."""
    texts = ["", " ", "   a", " a  b ", "\ta\r\n", "▁x ▁▁", "a\0b", "ﬁ Ⅷ ½", "<s> </s> <0x0A> <unk>", "日本語 ñandú 🤖🤖", "aab" * 500, "=" * 101]
    texts += [f"{a}{' ' * n}{b}" for n in range(1, 40) for a, b in (("", ""), ("", "b"), ("a", "b"))]
    texts += ["".join(rng.choice(signs) for _ in range(3000)) for signs in ("abcdefgh", "ab ", "=-# ")]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 127), rng.randrange(160, 2000), rng.randrange(0x4E00, 0x9000)]))
                      for _ in range(200)) for _ in range(60)]
    return texts


def test_ids_and_texts_equal_the_library(spark, model, tiny_dir):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [None, *texts_of(random.Random(1)), *(r.text for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").select("text").collect())]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = piece_bpe.piece_digests(spark.createDataFrame(rows + rows[:3], "doc_id long, text string, ids string")).collect()
    assert sorted(r.doc_id for r in got) == sorted([*range(len(texts)), 0, 1, 2])
    for row in got:
        want = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.n_tokens == len(want), texts[row.doc_id]
        assert row.ids_sha256 == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest(), texts[row.doc_id]
        assert row.decoded_sha256 == hashlib.sha256(library.decode(want).encode()).hexdigest(), texts[row.doc_id]


def test_very_long_words(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(2)
    for text in (" " * 50_000, "x" * 300_000, "".join(rng.choice("etaoinshrdlu") for _ in range(50_000))):
        ids = piece_bpe.worker_codec(model).encode([text])[0]
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_forgets_words_beyond_its_memory(model, monkeypatch):
    texts = ["one two three", "four five", "one six"]
    want = piece_bpe.PieceCodec(model).encode(texts)
    monkeypatch.setattr(piece_bpe, "MEMORY_WORDS", 2)
    codec = piece_bpe.PieceCodec(model)
    assert [codec.encode([t])[0] for t in texts] == want


def test_empty_table(spark):
    assert piece_bpe.piece_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
