"""BPE ids against the reference tokenizer library, and the round trip back to text."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from sectorflow.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.Ranks.read(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


def test_ids_equal_the_tokenizer_library(spark, ranks, tiny_dir):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(ranks.tokens)})
    rng = random.Random(1)
    texts = [None, "", " ", "   a", "I'll we've  \n\n x\t", "<|endoftext|>", "日本語 ñandú 🤖🤖 ½", "a" * 3000, " " * 999 + "b",
             "".join(rng.choice("abcdefgh") for _ in range(20000)), "=" * 101, "\0\x01", "Zürich" * 30]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 2000)])) for _ in range(200)) for _ in range(40)]
    texts += [r.text for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in byte_bpe.token_digests(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = library.encode_ordinary(text or "")
        assert got[i].n_tokens == len(want), text
        assert got[i].ids_sha256 == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_heap_and_query_agree(ranks, monkeypatch):
    words = {"unbelievably", " Straßenbahnhaltestelle", "xqzzzzy", "....!!!", "aaaaaaab"}
    query = byte_bpe.Codec(ranks)
    query.learn(words)
    monkeypatch.setattr(byte_bpe, "QUERY_BYTES", 0)
    heap = byte_bpe.Codec(ranks)
    heap.learn(words)
    assert query.known == heap.known


def test_a_merge_costs_one_row_per_word(ranks):
    words = {"unbelievably", " Straßenbahnhaltestelle", "xqzzzzy", "....!!!", "aaaaaaab"}
    codec = byte_bpe.Codec(ranks)
    codec.learn(words)
    steps = byte_bpe.ENCODE[:byte_bpe.ENCODE.rindex("select")]
    merges = [len(w.encode()) - len(codec.known[w]) // 4 for w in words]
    assert codec.db.sql(f"{steps} select count(*) from merging").fetchall() == [(sum(merges) + len(words),)]


def test_empty_table(spark):
    assert byte_bpe.token_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_tasks_hold_only_the_table_that_they_use(ranks):
    encoder, decoder = byte_bpe.Codec(ranks), byte_bpe.Codec(ranks)
    text = "Unfamiliarly worded sentences, " * 3
    assert decoder.decode(encoder.encode([text])) == [text.encode()]
    assert [c.db.execute("select table_name from duckdb_tables()").fetchall() for c in (encoder, decoder)] == [[("merges",)], [("vocabulary",)]]


def test_one_process_per_task_codes_and_decodes(spark):
    """Two Python steps would hold two interpreters, DuckDBs and vocabularies for every running task."""
    texts = [None, ""] + [f"text {i} " * (i % 7) for i in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    coded = byte_bpe.encode_and_decode(docs)
    plan = coded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert {r.doc_id: r.decoded.decode() for r in coded.collect()} == {i: t or "" for i, t in enumerate(texts)}
