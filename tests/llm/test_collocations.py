"""Collocations against counts of every phrase in plain Python."""

import random
import re
from collections import Counter

import pytest

from sectorflow.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, least, top):
    counts, words_of = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {}
    for key, a in counts.items():
        lang, *words = key
        if len(words) > 1 and a >= least:
            cuts = [(1_000_000 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found[key] = (a, counts[lang, *words[:k]], counts[lang, *words[k:]], words_of[lang], score)
    covered = {part for key, v in found.items() if len(key) == 4 for part in ((key[0], *key[1:3]), (key[0], *key[2:]))
               if 100 * v[0] >= 50 * counts[part]}
    rows = sorted((key[0], -v[4], -v[0], " ".join(key[1:]).encode(), v) for key, v in found.items() if key not in covered)
    ranks, out = Counter(), []
    for lang, _, _, phrase, v in rows:
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), *v))
    return out


def frame_of(spark, docs):
    return spark.createDataFrame([(i, lang, t, "x") for i, (lang, t) in enumerate(docs)], "doc_id long, lang string, text string, phrase string")


@pytest.mark.parametrize("bits, block", [(27, 8_000_000), (15, 700)])
def test_equals_plain_counts(spark, bits, block):
    """Also with a small bit table and with texts cut into many blocks."""
    rng = random.Random(bits)
    words = [f"{a}{b}" for a in ("New", "york", "É", "x", "the", "of", "ß", "\0", "日") for b in ("", "a", "e")]

    def text():
        return "".join(rng.choice(words[:rng.choice([3, 9, 27])]) + rng.choice([" ", " ", " ", " ", "\t ", ". ", "\n", "!?", " , "]) for _ in range(rng.randrange(60)))

    docs = [(rng.choice(["en", "en", "de", None, "und"]), text()) for _ in range(300)]
    docs += [docs[0]] * 40 + [("en", None), ("en", ""), (None, " .,"), ("de", "a " * 5000), ("fr", "one two three " * 9 + "four one two")]
    got = collocations.collocations(frame_of(spark, docs).repartition(5), top=60, table_bits=bits, block_bytes=block).collect()
    want = plain(docs, 10, 60)
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert len(want) > 100


def test_no_phrases(spark):
    assert collocations.collocations(frame_of(spark, [("en", "one two"), ("en", None)])).count() == 0
    assert collocations.collocations(frame_of(spark, [("en", "one two")]).limit(0)).count() == 0
