"""Similarity digests of texts from their improbable byte windows.

Every window of 64 bytes is ranked by how far its entropy lies from that of ordinary text.
Windows that are the rarest of their neighbourhood again and again are the features of the text.
They are inserted in text order into a chain of small Bloom filters, and two digests are
compared by the bits that their filters share beyond chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.common import read_table

WINDOW = 64
#: Windows among which the rarest is picked, and how often it must be picked to be a feature.
NEIGHBOURS, LEAST_PICKS = 64, 16
#: Entropy, in bits per byte, of ordinary text in such windows; windows under LOW_ENTROPY say nothing
#: of a text that has others.
TYPICAL_ENTROPY, LOW_ENTROPY = 4.05, 1.5
FILTER_BITS, FILTER_FEATURES, HASHES = 1024, 64, 5

_BLOCK = 1 << 19
_UNUSED = np.int64(1) << 62
_C = np.arange(1, WINDOW + 1)
#: Growth of the sum of c * log2(c) when a byte's count c in the window rises by one, in 2^-20 bits.
_GROWTH = np.diff(np.concatenate([[0], np.round(_C * np.log2(_C) * (1 << 20))])).astype(np.int64)
_MIX = np.random.default_rng(64).integers(1, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def window_entropy(data: np.ndarray) -> np.ndarray:
    """Entropy of each window of ``data``, updated byte by byte without rounding errors."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    first = _GROWTH[before[:WINDOW]].sum()
    steps = _GROWTH[before[WINDOW:]] - _GROWTH[after[:len(data) - WINDOW]]
    return np.log2(WINDOW) - np.cumsum(np.concatenate([[first], steps])) / (WINDOW * (1 << 20))


def feature_positions(data: np.ndarray, usable: np.ndarray, low_entropy: float) -> np.ndarray:
    """Start of each feature window, in order; only windows marked ``usable`` can be one."""
    entropy = window_entropy(data)
    usable = usable[:len(entropy)] & (entropy >= low_entropy)
    commonness = 1_000_000 - np.round(np.abs(entropy - TYPICAL_ENTROPY) * 1000).astype(np.int64)
    low = np.where(usable, (commonness << 32) + np.arange(len(entropy)), _UNUSED)
    reach = 1
    while reach < NEIGHBOURS:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    picked = low[low < _UNUSED] & 0xFFFFFFFF
    return np.flatnonzero(np.bincount(picked, minlength=1) >= LEAST_PICKS)


def digests(texts: list[bytes], low_entropy: float = LOW_ENTROPY) -> list[np.ndarray]:
    """Chain of Bloom filters (rows of bytes) for each text; only an empty text has none.

    The texts are laid out behind each other, with gaps wide enough that none touches another.
    A text whose windows all lie under ``low_entropy`` takes its features from these.
    """
    gap = 2 * WINDOW + NEIGHBOURS
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + gap) - sizes
    data = np.frombuffer(b"".join(b"\0" * gap + t for t in texts) + b"\0" * gap, np.uint8)
    edge = np.zeros(len(data) + 1, np.int8)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + np.maximum(0, sizes - WINDOW + 1), -1)
    usable = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    found = []
    for at in range(0, len(data), _BLOCK):
        low, high = max(0, at - gap), min(len(data), at + _BLOCK + gap)
        if high - low >= gap:
            places = feature_positions(data[low:high], usable[low:high], low_entropy) + low
            found.append(places[(places >= at) & (places < at + _BLOCK)])
    # A text shorter than a window is its own only feature, padded by the gap behind it.
    places = np.sort(np.concatenate([*found, starts[(sizes > 0) & (sizes < WINDOW)]])).astype(np.int64)
    hashes = np.empty(len(places), np.uint64)
    for at in range(0, len(places), 1 << 14):
        part = places[at:at + (1 << 14)]
        words = np.ascontiguousarray(data[part[:, None] + np.arange(WINDOW)]).view("<u8")
        words = (words ^ (words >> np.uint64(31))) * _MIX
        mixed = (words ^ (words >> np.uint64(29))).sum(axis=1, dtype=np.uint64) * _MIX[0]
        hashes[at:at + len(part)] = mixed ^ (mixed >> np.uint64(32))
    bounds = np.searchsorted(places, np.append(starts, len(data)))
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        chain = np.zeros((-(-(b - a) // FILTER_FEATURES), FILTER_BITS), bool)
        link = np.arange(b - a) // FILTER_FEATURES
        for k in range(HASHES):
            chain[link, (hashes[a:b] >> np.uint64(12 * k)).astype(np.int64) % FILTER_BITS] = True
        out.append(np.packbits(chain, axis=1))
    bare = [i for i, text in enumerate(texts) if text and not len(out[i])]
    if bare:
        for i, digest in zip(bare, digests([texts[i] for i in bare], 0)):
            out[i] = digest
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: bits shared by the best matching filters of two digests, beyond what chance gives."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return float(len(b) == 0)
    ones_a, ones_b = np.bitwise_count(a).sum(axis=1, dtype=int), np.bitwise_count(b).sum(axis=1, dtype=int)
    total = 0.0
    for bits, n in zip(a, ones_a):
        share = ones_b / FILTER_BITS
        chance = n * share + 3 * np.sqrt(n * share * (1 - share))  # three deviations above the expected number
        shared = np.bitwise_count(bits & b).sum(axis=1, dtype=int)
        total += n * np.clip((shared - chance) / np.maximum(1e-9, np.minimum(n, ones_b) - chance), 0, 1).max()
    return min(1.0, float(total / ones_a.sum()))


def fingerprint_column():
    """Column function from a text to its digest in hex; null counts as empty."""
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for at in range(0, len(texts), 256):
                out += digests([(t.as_py() or "").encode("utf-8", "replace") for t in texts[at:at + 256]])
            yield pa.array([d.tobytes().hex() for d in out], pa.string())

    return F.arrow_udf(fingerprint, "string")


def beside_next(documents: DataFrame, ranges: int) -> DataFrame:
    """(bucket, guest, doc_id, text) laid out so that each row is followed by its next document.

    The order is descending doc_id; rows without id come last, repeated ids are ordered by a hash
    of the text, and the first document follows the last.  Each range of ids is one sorted bucket
    that ends with a guest: the row that opens the next range.  The text is shuffled once, and only
    the bounds of the ranges pass through the driver.
    """
    lowest = -(1 << 63)
    rows = documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("place"))
    parts = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(rows.approxQuantile("place", parts, 0.2 / ranges))) if parts else []
    bucket = F.lit(len(cuts))
    if cuts:
        bounds = F.array(*(F.lit(int(c)) for c in cuts))
        bucket = F.size(F.filter(bounds, lambda c: c > F.col("place")))
    first = {r.bucket: r.place for r in rows.groupBy(bucket.alias("bucket")).agg(F.max("place").alias("place")).collect()}
    order = sorted(first)
    guests = [v for here, before in zip(order, [order[-1:], *([b] for b in order)]) for v in (first[here], *before)]
    seat = F.create_map(*map(F.lit, guests))[F.col("place")] if guests else F.lit(None).cast("int")
    homes = F.array(F.struct(bucket.alias("bucket"), F.lit(0).alias("guest")),
                    F.struct(seat.alias("bucket"), F.lit(1).alias("guest")))
    return (rows.select("doc_id", "text", "place", F.explode(homes).alias("home")).where("home.bucket is not null")
            .select("home.bucket", "home.guest", "doc_id", "text", "place").repartition("bucket")
            .sortWithinPartitions("bucket", "guest", F.desc("place"), F.xxhash64("text"))
            .select("bucket", "guest", "doc_id", "text"))


def compare_with_edits(documents: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint every text, an edited form of it, and compare both with it and its successor.

    The edit replaces the last third of a text's characters by the opening ones of the next
    document (see ``beside_next``).  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.  A null text counts as empty; empty texts have
    an empty fingerprint and are fully alike.  Other columns are ignored.
    """
    ranges = ranges or 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                held += [(r["bucket"], r["guest"], r["doc_id"], r["text"] or "") for r in batch.slice(at, 256).to_pylist()]
                yield compare_rows(held)
                held = held[-1:]

    def compare_rows(rows: list[tuple]) -> pa.RecordBatch:
        plain = digests([r[3].encode("utf-8", "replace") for r in rows])
        pairs = [i for i in range(len(rows) - 1) if not rows[i][1]]
        edits = []
        for i in pairs:
            text, third = rows[i][3], len(rows[i][3]) // 3
            edits.append((text[:len(text) - third] + rows[i + 1][3][:third]).encode("utf-8", "replace"))
        edited = digests(edits)
        return pa.RecordBatch.from_pylist([
            {"doc_id": rows[i][2], "n_chars": len(rows[i][3]), "edited_sha256": hashlib.sha256(e).hexdigest(),
             "fingerprint": plain[i].tobytes().hex(), "edited_fingerprint": d.tobytes().hex(),
             "near_edited": likeness(plain[i], d), "near_next": likeness(plain[i], plain[i + 1])}
            for i, e, d in zip(pairs, edits, edited)], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return beside_next(documents, ranges).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Digest of every document, with its likeness to an edited form and to the next document."""
    return compare_with_edits(read_table(spark, root, "documents"))
