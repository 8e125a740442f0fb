"""SimHash near-duplicates: every pair of fingerprints within a few bits, by vantage-point trees.

A text's fingerprint sums up the hashes of its word shingles.  Equal fingerprints are collapsed
first.  A tree of vantage points, chosen on a bounded sample, then splits the distinct
fingerprints by their Hamming distance to each point.  By the triangle inequality only those
within ``max_bits`` of a boundary can have partners beyond it, so these alone are copied to the
far side; every linked pair meets in at least one shard.  Inside a shard the same split
goes on in memory until small blocks are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.common import read_table, stored
from sectorflow.llm.components import connected_components, roots_within

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints from which the shared tree is built, and the wanted size of a shard.
SAMPLE_ROWS = 20_000
SHARD_ROWS = 4_000
#: Blocks of this size are compared pair by pair.
BLOCK_ROWS = 512


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of one text; zero for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                       for a, b in zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint of every row's text as a signed 64-bit number."""
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(fingerprints, f"doc_id {key}, bits long")


def split(bits: np.ndarray, point: np.uint64, max_bits: int, cut: int | None = None):
    """Near and far side of a vantage point as masks, and the distance that parts them.

    The far side also takes the near rows whose ball of ``max_bits`` crosses the boundary.
    """
    distance = np.bitwise_count(bits ^ point)
    if cut is None:
        cut = int(np.median(distance))
        cut -= bool((distance <= cut).all())
    return distance <= cut, distance > cut - max_bits, cut


def build_tree(sample: np.ndarray, levels: int, max_bits: int) -> dict[int, tuple[int, int]]:
    """Vantage point and cut distance of each inner node; the children of node n are 2n and 2n+1."""
    tree, nodes = {}, {1: sample}
    for _ in range(levels):
        below = {}
        for node, bits in nodes.items():
            if len(bits) < 16:
                continue
            point = bits[len(bits) // 2]
            near, far, cut = split(bits, point, max_bits)
            if near.any() and max(near.sum(), far.sum()) < 0.9 * len(bits):
                tree[node] = (int(point), cut)
                below |= {2 * node: bits[near], 2 * node + 1: bits[far]}
        nodes = below
    return tree


def shards_of(bits: np.ndarray, tree: dict[int, tuple[int, int]], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row positions and the shard of each, with rows near a boundary in several shards."""
    rows, shards, nodes = [], [], [(1, np.arange(len(bits)))]
    while nodes:
        node, at = nodes.pop()
        if node in tree and len(at):
            near, far, _ = split(bits[at], np.uint64(tree[node][0]), max_bits, tree[node][1])
            nodes += [(2 * node, at[near]), (2 * node + 1, at[far])]
        else:
            rows.append(at)
            shards.append(np.full(len(at), node))
    return np.concatenate(rows), np.concatenate(shards)


def linked_pairs(bits: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of positions (a, b) that together hold every pair within ``max_bits``."""
    nodes = [np.arange(len(bits))]
    while nodes:
        at = nodes.pop()
        if len(at) > BLOCK_ROWS:
            # Of a few points, that with the smallest sum of both sides copies the fewest rows.
            sides = [split(bits[at], bits[at[i]], max_bits)[:2] for i in range(0, len(at), len(at) // 3)]
            near, far = min(sides, key=lambda s: s[0].sum() ** 2 + s[1].sum() ** 2)
            if near.any() and max(near.sum(), far.sum()) < 0.9 * len(at):
                nodes += [at[near], at[far]]
                continue
        for i in range(0, len(at), BLOCK_ROWS):
            mine = at[i:i + BLOCK_ROWS]
            for j in range(i, len(at), BLOCK_ROWS):
                other = at[j:j + BLOCK_ROWS]
                a, b = np.nonzero(np.bitwise_count(bits[mine][:, None] ^ bits[other][None, :]) <= max_bits)
                kept = mine[a] != other[b]
                if kept.any():
                    yield mine[a][kept], other[b][kept]


def link_fingerprints(groups: DataFrame, max_bits: int = MAX_BITS, sample_rows: int = SAMPLE_ROWS,
                      shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Edges (a, b) that connect all of ``groups`` (bits, rep) whose bits are linked.

    Each shard gives a spanning forest of its links: at most one edge for each of its rows.
    """
    total = groups.count()
    share = min(1.0, sample_rows / max(1, total))
    chosen = groups.where(F.pmod(F.xxhash64("bits", F.lit("tree")), F.lit(1 << 30)) <= int(share * (1 << 30)))
    sample = np.sort(chosen.select("bits").toPandas()["bits"].to_numpy(np.int64)).view(np.uint64)
    sample = np.random.default_rng(0).permutation(sample)
    levels = int(np.ceil(np.log(max(1.0, total / shard_rows)) / np.log(1.67)))
    tree = build_tree(sample, levels, max_bits)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                rows, shards = shards_of(frame["bits"].to_numpy(np.int64).view(np.uint64), tree, max_bits)
                yield frame.iloc[rows].assign(shard=shards)

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("rep")
        bits, rep = frame["bits"].to_numpy(np.int64).view(np.uint64), frame["rep"].to_numpy(np.int64)
        root = roots_within(len(bits), linked_pairs(bits, max_bits))
        moved = root != np.arange(len(root))
        return pd.DataFrame({"a": rep[moved], "b": rep[root[moved]]})

    placed = groups.mapInPandas(place, "bits long, rep long, shard long")
    return placed.groupBy("shard").applyInPandas(link, "a long, b long")


def find_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; component_id is
    the smallest doc_id that links lead to, the document's own included.  Null and empty texts
    have fingerprint zero and are linked like any other.  Repeated rows stay repeated.  Rows
    without doc_id join the component of their fingerprint but link no others.  Other columns
    are ignored.
    """
    prints = stored(add_fingerprints(documents, shingle_words), "simhash")
    groups = stored(prints.where("doc_id is not null").groupBy("bits")
                    .agg(F.min("doc_id").cast("long").alias("rep")), "simhash-groups")
    labels = connected_components(link_fingerprints(groups, max_bits))
    members = stored(groups.join(labels, groups["rep"] == labels["node"], "left")
                     .select("bits", F.coalesce("component", "rep").alias("component_id")), "simhash-members")
    return prints.join(members, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return find_near_duplicates(read_table(spark, root, "documents"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the smallest doc_id of each near-duplicate group; rows without doc_id stay."""
    found = find_near_duplicates(docs, shingle_words, max_bits)
    later = found.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
