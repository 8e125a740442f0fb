"""SimHash groups against a comparison of all pairs, and components against a plain search."""

import random

import numpy as np
import pytest
import xxhash

from sectorflow.llm import simhash
from sectorflow.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    """Smallest node reachable from each node."""
    found = {}
    for start in sorted(nodes):
        todo = [start] if start not in found else []
        while todo:
            x = todo.pop()
            if x not in found:
                found[x] = start
                todo += [y for y in nodes if y not in found and linked(x, y)]
    return found


def test_groups_equal_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "Été x y", 6: "a b " * 20000}
    base = [f"w{rng.randrange(900)}" for _ in range(400)]
    for i in range(7, 140):
        words = list(base) if i % 2 else [f"v{rng.randrange(900)}" for _ in range(40)]
        for _ in range(i % 5):
            words[rng.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    rows = [(i, t, "clash", "x") for i, t in texts.items()] + [(7, texts[7], "clash", "x"), (None, texts[7], "c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string, component_id string")
    got = simhash.find_near_duplicates(docs).collect()
    assert len(got) == len(rows)
    bits = {i: plain_fingerprint(t) for i, t in texts.items()}
    want = plain_components(bits, lambda x, y: (bits[x] ^ bits[y]).bit_count() <= 2)
    for row in got:
        if row.doc_id is not None:
            assert (row.fingerprint, row.component_id) == (f"{bits[row.doc_id]:016x}", want[row.doc_id])
        else:
            assert row.component_id == want[7]
    assert len(set(want.values())) < len(want) - 20
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *want.values()}


@pytest.mark.parametrize("shard_rows", [30, 5000])
def test_tree_finds_every_linked_pair(spark, shard_rows):
    rng = np.random.default_rng(5)
    bits = rng.integers(0, 1 << 63, 600, dtype=np.uint64)
    near = bits[rng.integers(0, 40, 900)]
    for _ in range(2):
        near = near ^ (np.uint64(1) << rng.integers(0, 64, 900, dtype=np.uint64))
    bits = np.unique(np.concatenate([bits, near]))
    groups = spark.createDataFrame(
        [(int(b), i) for i, b in enumerate(bits.view(np.int64))], "bits long, rep long")
    got = {r.node: r.component for r in connected_components(
        simhash.link_fingerprints(groups, 2, shard_rows=shard_rows)).collect()}
    links = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 2
    want = plain_components(range(len(bits)), lambda x, y: links[x, y])
    assert {i: got.get(i, i) for i in range(len(bits))} == want


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, 100 + i) for i in range(50)] + [(7, 7), (5, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 150)}, 1000: 100}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.find_near_duplicates(docs).count() == 0
    assert simhash.keep_one_per_group(docs).count() == 0
