"""Collocations: phrases whose words stand together far more often than apart.

Texts are parsed into overlapping chunks that begin at content-chosen words, so copied passages
give equal chunks.  Phrases are counted inside the distinct chunks only, each weighted by how often
its chunk occurs, and a phrase belongs to the one chunk that owns its first word.  Counting goes
from single words to longer phrases: a phrase can only be frequent if both its shorter parts are,
which a fixed-size bit table of the frequent parts tells for most of them before the shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.common import read_table, stored

LONGEST = 3
LEAST_COUNT = 10
#: A candidate goes if a longer one around it has at least this percentage of its occurrences.
COVERED_PERCENT = 50
TOP = 2000
#: One word in this many opens a chunk.
CHUNK_WORDS = 16
#: Size of the table of frequent parts in bits; a fuller table only lets more phrases through.
TABLE_BITS = 27
#: Bytes of text that a task works on at a time.
BLOCK_BYTES = 2_000_000

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
WORD, BLANK, BREAK = 0, 1, 2
KINDS = np.full(256, WORD, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
#: An odd number whose powers weigh the bytes of a hashed phrase.
PRIME = 0x9E3779B97F4A7C15


class Words:
    """The words of several texts: their places, texts and pieces, where breaks end a piece."""

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join(texts) + b"\n"
        self.bytes = np.frombuffer(self.data, np.uint8)
        kinds = KINDS[self.bytes]
        self.inside = kinds == WORD
        edges = np.flatnonzero(np.diff(self.inside, prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(kinds == BREAK, dtype=np.int64)[self.starts]
        text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        #: Number of each text's first word, and one more at the end.
        self.first = np.searchsorted(self.starts, text_starts)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def weigh(self) -> None:
        """Prepare ``hashes``: running sums of the bytes, each weighted by a power of its place."""
        self.powers = np.cumprod(np.full(len(self.data), PRIME, np.uint64))
        weights = np.cumprod(np.full(len(self.data), pow(PRIME, -1, 1 << 64), np.uint64))
        weights *= self.bytes
        self.sums = np.append(np.uint64(0), np.cumsum(weights))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch of text, wherever it stands."""
        return (self.sums[end] - self.sums[start]) * self.powers[start]


def blocks(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.Table]:
    """The rows of a task in tables of about ``most`` bytes of text."""
    waiting, size = [], 0
    for batch in batches:
        # Cut by row so that a batch of long texts does not become one block.
        ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = int(ends[at - 1]) if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + most - size, "right")))
            waiting.append(batch.slice(at, stop - at))
            size += int(ends[stop - 1]) - done
            at = stop
            if size >= most:
                yield pa.Table.from_batches(waiting)
                waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def chunk_rows(table: pa.Table) -> pa.RecordBatch:
    """(lang, chunk, own) of the chunks of some texts; ``own`` is the number of words a chunk owns."""
    words = Words([t.translate(LOWER) for t in table.column("text").cast(pa.binary()).to_pylist()])
    count = len(words.starts)
    sums = np.append(np.uint64(0), np.cumsum(words.bytes, dtype=np.uint64))
    opens = (sums[words.ends] - sums[words.starts]) % CHUNK_WORDS == 0
    opens[words.first[words.first < count]] = True
    # Words one blank apart, or one line feed where a piece ends.
    clean = words.bytes.copy()
    clean[words.ends] = np.where(np.diff(words.piece, append=-1) == 0, ord(" "), ord("\n"))
    keep = words.inside
    keep[words.ends] = True
    clean = clean[keep].tobytes()
    at = np.append(0, np.cumsum(words.ends - words.starts + 1))
    begin = np.flatnonzero(opens)
    text = words.text[begin]
    after = np.append(begin[1:], count)
    stop = np.minimum(after + LONGEST - 1, words.first[text + 1])
    chunks = [clean[a:b] for a, b in zip(at[begin].tolist(), (at[stop] - 1).tolist())]
    return pa.RecordBatch.from_arrays([table.column("lang").take(pa.array(text)).combine_chunks().cast(pa.string()), pa.array(chunks, pa.string()),
                                       pa.array(after - begin, pa.int32())], ["lang", "chunk", "own"])


def parse(documents: DataFrame, block_bytes: int) -> DataFrame:
    """The dictionary of distinct chunks: (lang, chunk, own, n), where ``n`` counts its occurrences."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(chunk_rows, blocks(batches, "text", block_bytes))

    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text <> ''")
    chunks = texts.mapInArrow(cut, "lang string, chunk string, own int")
    return chunks.groupBy("lang", "chunk").agg(F.first("own").alias("own"), F.count("*").alias("n"))


def phrase_rows(table: pa.Table, length: int, frequent: np.ndarray | None, table_bits: int) -> pa.Table:
    """(lang, phrase, place, n) of the phrases of ``length`` words that some chunks own.

    ``place`` is a phrase's bit, from 1, in a table of 2 ** ``table_bits`` bits.  With such a table of
    ``frequent`` phrases, those with a part outside it are left out.
    """
    words = Words(table.column("chunk").cast(pa.binary()).to_pylist())
    words.weigh()
    own, n = (table.column(c).to_numpy().astype(np.int64) for c in ("own", "n"))
    langs = table.column("lang").combine_chunks().dictionary_encode()
    salt = np.array([zlib.crc32(name.encode()) for name in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()]

    def places(first: np.ndarray, count: int) -> np.ndarray:
        hashes = words.hashes(words.starts[first], words.ends[first + count - 1]) + salt[words.text[first]]
        return ((hashes ^ (hashes >> np.uint64(31))) * np.uint64(PRIME) >> np.uint64(64 - table_bits)).astype(np.int64)

    at = np.flatnonzero(np.arange(len(words.starts)) - words.first[words.text] < own[words.text])
    at = at[at + length <= len(words.starts)]
    at = at[words.piece[at] == words.piece[at + length - 1]]
    for part in range(2 if frequent is not None else 0):
        place = places(at + part, length - 1)
        at = at[frequent[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1]
    offsets = pa.py_buffer(np.append(0, np.cumsum(words.ends - words.starts)).astype(np.int32))
    singles = pa.Array.from_buffers(pa.string(), len(words.starts), [None, offsets, pa.py_buffer(words.bytes[words.inside])])
    phrases = pc.binary_join_element_wise(*(singles.take(pa.array(at + k)) for k in range(length)), " ")
    text = words.text[at]
    rows = pa.table({"code": langs.indices.take(pa.array(text)), "phrase": phrases, "place": places(at, length) + 1, "n": n[text]})
    rows = rows.group_by(["code", "phrase"], use_threads=False).aggregate([("place", "min"), ("n", "sum")])
    return pa.table({"lang": langs.dictionary.take(rows["code"].combine_chunks()), "phrase": rows["phrase"], "place": rows["place_min"], "n": rows["n_sum"]})


def frequent_phrases(chunks: DataFrame, length: int, least: int, frequent: np.ndarray | None,
                     table_bits: int, block_bytes: int) -> DataFrame:
    """(lang, phrase, f, place) of the phrases of ``length`` words with at least ``least`` occurrences."""
    shared = chunks.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches, "chunk", block_bytes):
            yield from phrase_rows(table, length, shared.value, table_bits).to_batches()

    rows = chunks.select("lang", "chunk", "own", "n").mapInArrow(count, "lang string, phrase string, place long, n long")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("f"), F.first("place").alias("place")).where(F.col("f") >= least)


def bit_table(phrases: DataFrame, table_bits: int) -> np.ndarray:
    """The places of ``phrases`` as a table of 2 ** ``table_bits`` bits."""
    parts = phrases.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    table = np.zeros(1 << table_bits - 3, np.uint8)
    for row in parts.collect():  # 4 KB for each 32,768 bits of the table
        bits = np.frombuffer(row.bits, np.uint8)
        table[(row.part - 1) * 4096:][:len(bits)] = bits
    return table


def scored(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of the phrases of several words, by their weakest cut.

    ``phrases`` holds (lang, phrase, f) of all frequent phrases and words.
    """
    cuts = phrases.withColumnRenamed("f", "a").withColumn("words", F.size(F.split("phrase", " "))).selectExpr(
        "lang", "phrase", "a", "words", "explode(slice(sequence(0, words - 1), 2, words)) as k")
    cuts = cuts.selectExpr("lang", "phrase", "a", "k", "substring_index(phrase, ' ', k) as left", "substring_index(phrase, ' ', k - words) as right")
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    score = F.expr("cast(cast(1000000 * cast(a as decimal(16, 0)) * cast(a as decimal(16, 0)) as decimal(38, 0)) "
                   "div (cast(l as decimal(16, 0)) * cast(r as decimal(16, 0))) as long)")
    return cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(documents: DataFrame, least: int = LEAST_COUNT, top: int = TOP,
                 table_bits: int = TABLE_BITS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each language's ``top`` phrases of two or three words by how much they stick together.

    Columns: lang, rank, phrase, a, l, r, n, score.  ``a`` is the number of occurrences, ``l`` and
    ``r`` those of the two parts at the phrase's weakest cut, ``n`` all words of the language, and
    score is a * a / (l * r) in millionths, rounded down.  Phrases that mostly occur inside a longer
    frequent one are left out.

    A null lang counts as ``und``; null and empty texts have no words; repeated rows count each
    time; other columns are ignored.  A table without frequent phrases gives no rows.
    """
    chunks = stored(parse(documents, block_bytes), "phrase-chunks")
    levels, table = [], None
    for length in range(1, LONGEST + 1):
        levels.append(stored(frequent_phrases(chunks, length, least, table, table_bits, block_bytes), f"phrases-{length}"))
        table = bit_table(levels[-1], table_bits) if length < LONGEST else None
    phrases = reduce(DataFrame.unionByName, levels).select("lang", "phrase", "f")
    longer = [level.select("lang", F.col("f").alias("around"), F.explode(F.array(
        F.substring_index("phrase", " ", length - 1), F.substring_index("phrase", " ", 1 - length))).alias("phrase"))
        for length, level in enumerate(levels, 1) if length > 2]
    around = reduce(DataFrame.unionByName, longer).groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = scored(phrases).join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < COVERED_PERCENT * F.col("a")))
    # Ranked in parts first, so that no task sorts all phrases of a language.
    for part in (F.pmod(F.xxhash64("phrase"), F.lit(64)), F.lit(0)):
        order = "row_number() over (partition by lang, part order by score desc, a desc, phrase)"
        kept = kept.withColumn("part", part).withColumn("rank", F.expr(order)).where(F.col("rank") <= top)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("n"))
    return kept.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Collocations of every language in the documents table."""
    return collocations(read_table(spark, root, "documents"))
