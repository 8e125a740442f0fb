"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

Each task splits its texts into words and encodes every word once.  A recursive query holds one
row per word with the list of its tokens.  Each step contracts the word's leftmost pair of least
rank and joins the two pairs that this makes to the merge table, until no pair is left.  Decoding joins the ids to the vocabulary and
strings the bytes together in order.  Ids are stored as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.common import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the rank files' tokenizers split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words of more bytes are merged with a heap, as the query takes a pass over a word for each merge.
QUERY_BYTES = 100
#: Encoded words that a task remembers, texts that it codes at a time, and tokens that it decodes at a time.
MEMORY_WORDS, CODED_TEXTS, DECODE_TOKENS = 200_000, 500, 100_000

#: Stands for a pair that makes no token, and for the token before a word.
NONE = (1 << 20) - 1

# An item of ``state`` packs the rank of the pair that a token begins, the token's position in bytes and
# the token, so the least item is the leftmost pair of least rank.  Item 1 stands before the word.
ENCODE = f"""
with recursive merging as (
    select word, state, list_min(state) as best from start
    union all
    select word, state, list_min(state) as best from (
        select word, state[:i - 2] || [(coalesce(l.rank, {NONE}) << 40) + (state[i - 1] & {(1 << 40) - 1}),
                                       (coalesce(r.rank, {NONE}) << 40) + (best & {NONE << 20}) + (best >> 40)] || state[i + 2:] as state
        from (select *, list_position(state, best) as i from merging where best < {NONE << 40})
        left join merges l on l.pair = ((state[i - 1] & {NONE}) << 20) + (best >> 40)
        left join merges r on r.pair = ((best >> 40) << 20) + (state[i + 2] & {NONE}))
)
select word, state[2:] as tokens from merging where best >= {NONE << 40}
"""

DECODE = "select v.bytes from ids join vocabulary v using (token) order by pos"


@dataclass
class Ranks:
    """Tokens in rank order, and every pair of tokens that makes another token."""
    tokens: list[bytes]
    merges: np.ndarray

    @classmethod
    def read(cls, path: str) -> Ranks:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        merges = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                  if t[:i] in ranks and t[i:] in ranks]
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        return cls(tokens, np.array(merges, np.int64).reshape(-1, 3))


class Codec:
    """A task's encoder and decoder, with the merge table and the vocabulary in its own DuckDB.

    Each table waits for its first use.
    """

    def __init__(self, ranks: Ranks):
        self.ranks, self.loaded = ranks, set()
        self.split = regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self.pairs: dict[tuple[int, int], int] | None = None

    @cached_property
    def ids(self) -> dict[bytes, int]:
        return {token: i for i, token in enumerate(self.ranks.tokens) if token}

    @cached_property
    def single(self) -> np.ndarray:
        """The token of each byte."""
        return np.array([self.ids[bytes([b])] for b in range(256)], np.int64)

    @cached_property
    def byte_pairs(self) -> np.ndarray:
        """The rank of each pair of bytes."""
        byte = np.full(len(self.ranks.tokens), -1)
        byte[self.single] = np.arange(256)
        a, b, rank = byte[self.ranks.merges[:, 0]], byte[self.ranks.merges[:, 1]], self.ranks.merges[:, 2]
        pairs, known = np.full((256, 256), NONE), (a >= 0) & (b >= 0)
        pairs[a[known], b[known]] = rank[known]
        return pairs

    def load(self, name: str) -> None:
        """Create the table ``name`` on its first use."""
        if name in self.loaded:
            return
        a, b, rank = self.ranks.merges.T
        columns = ({"pair": (a << 20) + b, "rank": rank} if name == "merges" else
                   {"token": np.arange(len(self.ranks.tokens)), "bytes": pa.array(self.ranks.tokens, pa.binary())})
        self.db.register("given", pa.table(columns))
        self.db.execute(f"create table {name} as from given")
        self.db.unregister("given")
        self.loaded.add(name)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        split = [self.split.findall(text) for text in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def learn(self, words: set[str]) -> None:
        """Encode the words not yet known."""
        if len(self.known) + len(words) > MEMORY_WORDS:
            self.known = {w: self.known[w] for w in words if w in self.known}
        todo = []
        for word in words - self.known.keys():
            data = word.encode("utf-8", "replace")
            if data in self.ids:
                self.known[word] = self.ids[data].to_bytes(4, "little")
            elif len(data) > QUERY_BYTES:
                self.known[word] = self.merge_long(data)
            else:
                todo.append((word, data))
        if todo:
            self.load("merges")
            sizes = np.array([len(data) + 1 for _, data in todo])
            heads = np.cumsum(sizes) - sizes
            byte = np.frombuffer(b"".join(b"\0" + data for _, data in todo), np.uint8)
            token, rank = self.single[byte], self.byte_pairs[byte, np.append(byte[1:], byte[:1])]
            token[heads] = rank[heads] = rank[heads - 1] = NONE  # no pair reaches over the ends of a word
            pos = np.arange(len(byte)) - np.repeat(heads, sizes)
            state = pa.ListArray.from_arrays(np.append(heads, len(byte)).astype(np.int32), (rank << 40) + (pos << 20) + token)
            self.db.register("start", pa.table({"word": np.arange(len(todo)), "state": state}))
            found = self.db.sql(ENCODE).to_arrow_table()
            tokens = found["tokens"].combine_chunks()
            ends = np.asarray(tokens.offsets) * 4
            packed = (np.asarray(tokens.values) & NONE).astype("<u4").tobytes()
            for word, a, b in zip(found["word"].to_pylist(), ends[:-1], ends[1:]):
                self.known[todo[word][0]] = packed[a:b]

    def merge_long(self, data: bytes) -> bytes:
        """The same merges for one very long word, with the pairs in a heap."""
        if self.pairs is None:
            self.pairs = {(a, b): r for a, b, r in self.ranks.merges.tolist()}
        tokens = self.single[np.frombuffer(data, np.uint8)].tolist()
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(tokens):
                pair = tokens[i], tokens[after[i]]
                if pair in self.pairs:
                    heapq.heappush(heap, (self.pairs[pair], i, *pair))

        for i in range(len(tokens)):
            offer(i)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if tokens[i] == a and j < len(tokens) and tokens[j] == b:
                tokens[i], tokens[j], after[i] = rank, -1, after[j]
                if after[j] < len(tokens):
                    before[after[j]] = i
                offer(before[i])
                offer(i)
        return np.array([t for t in tokens if t >= 0], "<u4").tobytes()

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """Bytes of each packed id list."""
        self.load("vocabulary")
        ids = np.frombuffer(b"".join(packed), "<u4").astype(np.int64)
        self.db.register("ids", pa.table({"pos": np.arange(len(ids)), "token": ids}))
        found = pa.concat_arrays([pa.array([], pa.binary()), *self.db.sql(DECODE).to_arrow_table()["bytes"].chunks])
        data = bytes(found.buffers()[2] or b"")
        sizes = np.append(0, np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False), dtype=np.int64))
        ends = sizes[np.append(0, np.cumsum([len(p) // 4 for p in packed], dtype=np.int64))].tolist()
        return [data[a:b] for a, b in zip(ends, ends[1:])]


def coder(spark: SparkSession, ranks: Ranks):
    """Column function from text to its packed ``ids`` and the bytes that these stand for, ``decoded``.

    Null counts as empty, special tokens are plain text.  One process per task does both, and passes its
    results on every few texts.
    """
    shared = spark.sparkContext.broadcast(ranks)

    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(shared.value)
        for texts in batches:
            for at in range(0, len(texts), CODED_TEXTS):
                ids = codec.encode([t.as_py() or "" for t in texts[at:at + CODED_TEXTS]])
                decoded = [data for part in decode_parts(ids) for data in codec.decode(part)]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    # Declared non-deterministic so that two uses of the ids do not encode twice.
    return F.arrow_udf(code, "ids binary, decoded binary").asNondeterministic()


def decode_parts(ids: list[bytes]) -> Iterator[list[bytes]]:
    """``ids`` in order, in lists that end once they hold DECODE_TOKENS tokens."""
    part, size = [], 0
    for packed in ids:
        part.append(packed)
        size += len(packed) // 4
        if size >= DECODE_TOKENS:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode_and_decode(documents: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Per row: doc_id, ids (packed) and decoded (bytes) of the whole text.

    ``rank_path`` defaults to the 50k rank file in the folder that TOKENIZER_DIR names.  Null and
    empty texts have no ids.  Repeated rows stay repeated; other columns are ignored.
    """
    ranks = Ranks.read(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return documents.select("doc_id", coder(documents.sparkSession, ranks)("text").alias("coded")).select("doc_id", "coded.ids", "coded.decoded")


def token_digests(documents: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Per row: doc_id, number of tokens, and digests of the ids and of the decoded text."""
    return encode_and_decode(documents, rank_path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document."""
    return token_digests(read_table(spark, root, "documents"))
