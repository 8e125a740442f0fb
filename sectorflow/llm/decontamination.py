"""Find benchmark passages in documents with one Aho-Corasick automaton.

Benchmark items and documents are normalised alike: A-Z is lower-cased, and letters, digits and
all non-ASCII characters form words.  Each run of ``WINDOW`` consecutive item words is a pattern
(a shorter item is one pattern as a whole).  The automaton scans every document once; matches
are mapped back to words, and from words to character offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sectorflow.llm.common import read_table, stored

WINDOW = 13
#: Most benchmark text, in bytes, that one automaton holds; a larger benchmark is scanned in parts.
AUTOMATON_BYTES = 8 << 20

#: A word in a text whose capitals are still in place.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Upper-case ASCII letters become lower-case; every other ASCII character outside words a blank.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                for b in range(256))

#: What a scan finds in one text: hit word positions, item ids, and character spans.
SCAN = pa.struct([
    ("n_words", pa.int64()), ("hit", pa.list_(pa.int32())), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
SCAN_FIELDS = [f.name for f in SCAN]
#: Working columns, named so that no table has them already.
FOUND, MORE = "_benchmark_scan", "_benchmark_scan_part"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def build_automaton(items: list[tuple[str | None, str | None]], window: int = WINDOW):
    """Automaton over the items' windows; each pattern carries its word count and item ids."""
    patterns: dict[bytes, tuple[int, set]] = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            patterns.setdefault(b" ".join(part), (len(part), set()))[1].add(item_id)
    if not patterns:
        return None
    automaton = ahocorasick.Automaton()
    for pattern, value in patterns.items():
        # Latin-1 gives one character for each UTF-8 byte, so blanks still mark word edges.
        automaton.add_word(f" {pattern.decode('latin-1')} ", value)
    automaton.make_automaton()
    return automaton


def scan_text(automaton, text: str | None) -> tuple[int, list[int], list[str], list[dict]]:
    """Word count, hit word positions, ids of the items found, and hit spans of one text."""
    words = words_of(text)
    if not words or automaton is None:
        return len(words), [], [], []
    found = list(automaton.iter(f" {b' '.join(words).decode('latin-1')} "))
    if not found:
        return len(words), [], [], []
    ends = np.cumsum([len(w) + 1 for w in words])  # position of the blank behind each word
    edge, items = np.zeros(len(words) + 1, np.int64), set()
    for at, (length, ids) in found:
        last = int(np.searchsorted(ends, at))
        edge[last - length + 1] += 1
        edge[last + 1] -= 1
        items |= ids
    hit = np.flatnonzero(np.cumsum(edge[:-1])).tolist()
    return len(words), hit, sorted(str(i) for i in items if i is not None), spans_of(text, hit)


def spans_of(text: str | None, hit: list[int]) -> list[dict]:
    """Character spans of the runs of hit words, whose positions may come in any order."""
    if not hit:
        return []
    places, hit = [m.span() for m in WORD.finditer(text)], np.sort(hit)
    runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
    return [{"start": places[r[0]][0], "end": places[r[-1]][1]} for r in runs]


@F.arrow_udf(from_arrow_type(SCAN.field("spans").type))
def united_spans(texts: pa.Array, hits: pa.Array) -> pa.Array:
    return pa.array([spans_of(t.as_py(), h.as_py()) for t, h in zip(texts, hits)], SCAN.field("spans").type)


def scanner(spark: SparkSession, items: list[tuple], window: int = WINDOW):
    """Column function from text to what one automaton over ``items`` (id, text) finds in it."""
    shared = spark.sparkContext.broadcast(items)

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_automaton(shared.value, window)
        for texts in batches:
            yield pa.array([dict(zip(SCAN_FIELDS, scan_text(automaton, t.as_py()))) for t in texts], SCAN)

    # Declared non-deterministic so that a filter on the result does not scan the text again.
    return F.arrow_udf(scan, from_arrow_type(SCAN)).asNondeterministic()


def _with_scan(docs: DataFrame, benchmark: DataFrame, window: int, automaton_bytes: int) -> DataFrame:
    """``docs`` and a column FOUND; a large benchmark is read in parts that fit one automaton each.

    Hits of all parts are united before they become spans, so the parts leave no trace in the result.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // automaton_bytes) or 1
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = scanner(docs.sparkSession, [tuple(r) for r in mine], window)(F.col("text"))
        if part:
            docs = docs.withColumn(MORE, found).withColumn(FOUND, F.struct(f"{FOUND}.n_words", *(
                F.array_union(f"{FOUND}.{c}", f"{MORE}.{c}").alias(c) for c in ("hit", "items")))).drop(MORE)
        else:
            docs = docs.withColumn(FOUND, found if parts == 1 else found.dropFields("spans"))
        if parts > 1:
            docs = stored(docs, "benchmark-scan")
    if parts > 1:
        docs = docs.withColumn(FOUND, F.struct(f"{FOUND}.*", united_spans("text", f"{FOUND}.hit").alias("spans")))
    return docs


def n_hit() -> Column:
    return F.size(f"{FOUND}.hit").cast("long")


def contaminated() -> Column:
    """At least a twentieth of the words, and at least one, lie in benchmark windows."""
    return (n_hit() > 0) & (20 * n_hit() >= F.col(f"{FOUND}.n_words"))


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Per document: how much of it is benchmark text, which items, and where.

    Returns doc_id, n_words, n_hit, n_items, items (ids as sorted strings), contaminated and spans
    (character offsets in the original text, end exclusive).  A document is contaminated if at
    least a twentieth of its words lie in benchmark windows.  Null and empty texts have no words
    and no hits, repeated rows are judged one by one, and an empty benchmark matches nothing.
    Items without id count as hits but are not listed.  Other columns are ignored.
    """
    found = _with_scan(documents.select("doc_id", "text"), benchmark, window, automaton_bytes)
    return found.select(
        "doc_id", f"{FOUND}.n_words", n_hit().alias("n_hit"), F.size(f"{FOUND}.items").cast("long").alias("n_items"),
        F.array_sort(f"{FOUND}.items").alias("items"), contaminated().alias("contaminated"),
        F.array_sort(f"{FOUND}.spans").alias("spans"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark contamination of every document, with a digest of the items found in it."""
    found = find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``docs`` with all its columns, without the contaminated documents."""
    found = _with_scan(docs, benchmark, window, automaton_bytes)
    return found.where(~contaminated()).drop(FOUND)
