"""Benchmark passages against a word-by-word comparison."""

import random

from sectorflow.llm import decontamination as dec


def plain(text, items):
    words = dec.WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    hit, found = set(), set()
    for item_id, item in items:
        parts = dec.WORD.findall((item or "").lower())
        for i in range(max(1, len(parts) - 12) if parts else 0):
            window = parts[i:i + 13]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item_id)
    return len(words), len(hit), sorted(str(x) for x in found if x is not None)


def rows(rng):
    items = [(i, " ".join(f"q{rng.randrange(40)}" for _ in range(n))) for i, n in enumerate([30, 13, 5, 1, 20])]
    items += [(9, items[0][1][:60]), (10, items[0][1]), (11, None), (12, " ,. "), (None, "only text"), (2, "short item")]
    docs = [(0, None), (1, ""), (2, "..."), (3, "Only TEXT here"), (4, "Ünïcode,short; ITEM!\nénd")]
    for i in range(5, 40):
        item = items[i % 5][1].split()
        cut = item[rng.randrange(3):] if i % 3 else item[:8]
        filler = [f"f{rng.randrange(99)}" for _ in range(rng.choice([3, 60, 700]))]
        docs.append((i, " ".join(filler) + "\n" + ", ".join(cut).upper() + ". " + " ".join(filler)))
    return items, docs


def test_equals_word_comparison_in_one_or_many_parts(spark):
    items, docs = rows(random.Random(1))
    bench = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, scan string")
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, row string")
    spans = []
    for size in (dec.AUTOMATON_BYTES, 150):
        got = {r.doc_id: r for r in dec.find_benchmark_passages(frame, bench, automaton_bytes=size).collect()}
        for doc_id, text in docs:
            r, (n_words, n_hit, found) = got[doc_id], plain(text, items)
            assert (r.n_words, r.n_hit, r["items"]) == (n_words, n_hit, found)
            assert r.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)
            words = {w for s in r.spans for w in dec.WORD.findall(text[s.start:s.end].lower())}
            assert bool(words) == bool(n_hit)
        assert any(r.contaminated for r in got.values()) and not all(r.contaminated for r in got.values())
        spans.append({i: r.spans for i, r in got.items()})
        kept = dec.drop_contaminated(frame, bench, automaton_bytes=size)
        assert kept.columns == frame.columns
        assert {tuple(r) for r in kept.collect()} == {(i, t, "x") for i, t in docs if not got[i].contaminated}
    assert spans[0] == spans[1]


def test_span_gives_the_original_passage(spark):
    text = "Ä start.\nWhat, is THE  answer? end"
    _, hit, items, spans = dec.scan_text(dec.build_automaton([("a", "what is the answer")]), text)
    assert (hit, items) == ([2, 3, 4, 5], ["a"])
    assert text[spans[0]["start"]:spans[0]["end"]] == "What, is THE  answer"


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_items for r in dec.find_benchmark_passages(docs, none).collect()] == [0]
    assert dec.find_benchmark_passages(docs.limit(0), none).count() == 0
