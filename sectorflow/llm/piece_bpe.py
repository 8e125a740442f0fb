"""Sentence-piece BPE encoding and decoding by vectorised merge rounds.

Texts are cut into words that no piece crosses, and every word of a task is encoded once.  The
characters of all new words form one flat numpy array of symbols.  Each round finds the best rank
among every word's neighbouring pairs, merges its leftmost pairs of that rank at once, and
compacts the array, until no word has a pair left.  Ids are packed as little-endian unsigned
32-bit integers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.common import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: The sign that stands for a blank inside pieces.
BLANK = "▁"
#: Encoded words that a task remembers.
MEMORY_WORDS = 300_000
#: Rank of neighbours that do not merge.
NEVER = np.int64(1) << 40


def found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and which of them are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class PieceCodec:
    """Encoder and decoder for a BPE model with byte fallback.

    A symbol is a piece's id, a number after the ids for a character that only occurs inside
    pieces, or ``unknown`` plus the code point for any other character.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) for i in range(size)]
        byte = [self.library.is_byte(i) for i in range(size)]
        self.byte_ids = {int(pieces[i][3:5], 16): i for i in range(size) if byte[i]}
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no byte pieces")
        self.ends = self.library.bos_id(), self.library.eos_id()
        self.decoded = [b"" if special[i] else bytes([int(p[3:5], 16)]) if byte[i]
                        else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        symbols = {p: i for i, p in enumerate(pieces) if not special[i] and not byte[i]}
        scores = {p: self.library.get_score(i) for p, i in symbols.items()}
        for char in sorted(set("".join(symbols)) - symbols.keys()):
            symbols[char] = size + len(symbols)
        self.pieces, self.unknown = size, 2 * size + len(symbols)
        self.symbol_of = np.arange(0x110000) + self.unknown
        for piece, symbol in symbols.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = symbol
        rank = {s: i for i, s in enumerate(sorted(set(scores.values()), reverse=True))}
        merges = sorted((symbols[p[:i]] * self.unknown + symbols[p[i:]], rank[s], symbols[p]) for p, s in scores.items()
                        for i in range(1, len(p)) if p[:i] in symbols and p[i:] in symbols)
        self.pairs, self.ranks, self.merged = np.array(merges, np.int64).reshape(-1, 3).T.copy()
        self.inside = np.array(sorted({ord(p[i]) << 21 | ord(p[i + 1]) for p in scores for i in range(len(p) - 1)}), np.int64)
        self.known: dict[str, bytes] = {}
        # Blanks only open a piece, so a word starts with its blanks.  A long row of blanks is cut
        # after each longest piece of blanks if the merges would build just these.
        if any(BLANK in p.lstrip(BLANK) for p in scores):
            raise ValueError("the model has pieces with inner blanks")
        longest = max(len(p) for p in scores if not p.strip(BLANK))
        row = np.frombuffer(self.encode_words([BLANK * (2 * longest + 1)])[0], "<u4")
        cut = f"{BLANK}{{{longest}}}(?={BLANK})|" if list(row[:2]) == [symbols[BLANK * longest]] * 2 else ""
        self.words = re.compile(f"{cut}{BLANK}*[^{BLANK}]+|{BLANK}+")

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        at, there = found(self.pairs, np.where((left < self.unknown) & (right < self.unknown), left * self.unknown + right, -1))
        return np.where(there, self.ranks[at], NEVER)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols within each word; returns final symbols and their first places."""
        out, place = np.full(len(symbols), -1, np.int64), np.arange(len(symbols))
        same = np.append(word[1:] == word[:-1], False)
        rank = np.where(same, self.rank(symbols, np.roll(symbols, -1)), NEVER)
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            done = best == NEVER
            if done.any():
                out[place[done]] = symbols[done]
                symbols, word, place, rank, best = (a[~done] for a in (symbols, word, place, rank, best))
                if not len(symbols):
                    break
            at = self.next_merges(symbols, word, rank, best)
            symbols[at] = self.merged[np.searchsorted(self.pairs, symbols[at] * self.unknown + symbols[at + 1])]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word, place, rank = symbols[keep], word[keep], place[keep], rank[keep]
            at -= np.arange(len(at))
            new = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(new + 1, len(symbols) - 1)
            rank[new] = np.where((after > new) & (word[new] == word[after]), self.rank(symbols[new], symbols[after]), NEVER)
        return out[out >= 0], np.flatnonzero(out >= 0)

    def next_merges(self, symbols: np.ndarray, word: np.ndarray, rank: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Places of the pairs of each word's best rank that merge now, from left to right.

        Of overlapping pairs the left one merges.  A merged symbol may form an equal or better pair
        with a neighbour, which then comes first: later pairs of that word wait for the next round.
        """
        at = np.flatnonzero(rank == best)
        order = np.arange(len(at))
        row = np.maximum.accumulate(np.where(np.append(True, np.diff(at) != 1), order, 0))
        at = at[(order - row) % 2 == 0]
        merged = self.merged[np.searchsorted(self.pairs, symbols[at] * self.unknown + symbols[at + 1])]
        before, behind = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
        left = np.where(np.append(False, np.diff(at) == 2), np.roll(merged, 1), symbols[before])
        urgent = (((self.rank(left, merged) <= best[at]) & (word[before] == word[at]) & (at > 0))
                  | ((self.rank(merged, symbols[behind]) <= best[at]) & (word[behind] == word[at]) & (behind == at + 2)))
        earlier = np.cumsum(urgent) - urgent
        first = np.append(True, word[at[1:]] != word[at[:-1]])
        return at[earlier == earlier[first][np.cumsum(first) - 1]]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        ends = np.cumsum([len(w) for w in words])
        # No merge crosses two characters that never stand together inside a piece.
        cut = ~found(self.inside, codes[:-1] << 21 | codes[1:])[1]
        cut[ends[:-1] - 1] = True
        symbols, place = self.merge(self.symbol_of[codes], np.append(0, np.cumsum(cut)))
        places = np.append(0, np.searchsorted(place, ends)).tolist()
        packed, plain = symbols.astype("<u4").tobytes(), np.append(0, np.cumsum(symbols >= self.pieces)).tolist()
        return [packed[4 * a:4 * b] if plain[a] == plain[b] else self.spell(symbols[a:b])
                for a, b in zip(places, places[1:])]

    def spell(self, symbols: np.ndarray) -> bytes:
        """Packed ids where characters without a piece become bytes."""
        ids: list[int] = []
        for symbol in symbols.tolist():
            if symbol < self.pieces:
                ids.append(symbol)
            else:
                char = chr(symbol - self.unknown if symbol >= self.unknown else int(np.flatnonzero(self.symbol_of == symbol)[0]))
                ids += [self.byte_ids[b] for b in char.encode()]
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text, with the begin and end ids."""
        split = [self.words.findall(self.library.normalize(text)) for text in texts]
        new = set().union(*split) - self.known.keys()
        if len(self.known) + len(new) > MEMORY_WORDS:
            self.known = {}
            new = set().union(*split)
        if new:
            new = list(new)
            self.known.update(zip(new, self.encode_words(new)))
        begin, end = (np.uint32(i).astype("<u4").tobytes() for i in self.ends)
        return [begin + b"".join(map(self.known.__getitem__, words)) + end for words in split]

    def decode(self, packed: bytes) -> str:
        """The text of packed ids, without the blank that encoding puts before it."""
        data = b"".join(map(self.decoded.__getitem__, np.frombuffer(packed, "<u4").tolist()))
        return data.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(1)
def worker_codec(model: bytes) -> PieceCodec:
    """The codec of this Python worker, which later tasks find with the words it has learned."""
    return PieceCodec(model)


def codec_column(spark: SparkSession, model: bytes):
    """Column function from text to a struct of its packed ids and the text they decode to."""
    shared = spark.sparkContext.broadcast(model)

    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = worker_codec(shared.value)
        for texts in batches:
            ids: list[bytes] = []
            for at in range(0, len(texts), 200):
                ids += codec.encode([t.as_py() or "" for t in texts[at:at + 200]])
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())], ["ids", "text"])

    # Declared non-deterministic so that two uses of the result do not encode twice.
    return F.arrow_udf(code, "struct<ids: binary, text: string>").asNondeterministic()


def encode_and_decode(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Per row: doc_id, ids (packed, with begin and end ids) and text (what the ids decode to).

    ``model_path`` defaults to the 32k model in the folder that TOKENIZER_DIR names.  Null and
    empty texts have only the begin and end ids.  Repeated rows stay repeated; other columns are
    ignored.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        coded = codec_column(documents.sparkSession, file.read())
    return documents.select("doc_id", coded("text").alias("coded")).select("doc_id", "coded.ids", "coded.text")


def piece_digests(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Per row: doc_id, number of ids, and digests of the ids and of the decoded text."""
    return encode_and_decode(documents, model_path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece count and digests of every document."""
    return piece_digests(read_table(spark, root, "documents"))
