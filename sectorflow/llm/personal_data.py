"""Find personal data in texts with built-in SQL functions and weakly supervised labelers.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed rules and are always
reported.  Other numbers, secrets and names are only candidates.  Three labelers vote on each: a
strict pattern, a gazetteer, and the words before it.  Expectation-maximisation over the counts of
all vote combinations estimates how reliable each labeler is, without any labelled text.  The
resulting probabilities train a small classifier, which decides from votes and length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.common import read_table, stored

# A match can only begin where a run of its first characters begins or where the last match ended
# (\G).  Together with possessive repetition this keeps the search linear in very long texts.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"
CANDIDATES = {
    "number": r"(?:\G|(?<![0-9A-Za-z.]))[0-9](?:[\x20().-]{0,2}[0-9]){5,}+",
    "secret": r"(?:\G|(?<![A-Za-z0-9_-]))[A-Za-z0-9_-]{16,}+",
    "person": r"(?:\G|(?<!\p{L}))\p{Lu}\p{Ll}++\x20\p{Lu}\p{Ll}++",
}
KINDS = [*BASE, *CANDIDATES]
LABELERS = ("pattern", "gazetteer", "context")
PATTERN = {
    "number": r"^(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}[\x20).-]{1,2}[0-9]{3}[\x20.-][0-9]{4}|[0-9]{4}(?:[\x20-][0-9]{4}){3})$",
    "secret": r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[A-Za-z0-9_-]{24,})$",
    "person": r"^(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora)\x20",
}
#: Openings of common identity and account numbers, of access keys, and first names.
GAZETTEER = {
    "number": r"^(?:0049|0033|0034|0044|001|3[47][0-9]{2}|4[0-9]{3}|5[1-5][0-9]{2}|6011)",
    "secret": r"^(?:AKIA|ASIA|AIza|eyJ|ghp_|gho_|github_pat_|glpat-|sk-|sk_live_|pk_live_|xox[abp]-)",
    "person": r"^(?:Alice|Anna|Antonio|Carlos|Carmen|Charles|Claire|David|Elena|Emma|Hans|James|Jean|John|José|Juan|Julia|"
              r"Karl|Laura|Linda|Lucía|Maria|María|Marie|Mary|Michael|Paul|Peter|Pierre|Robert|Sarah|Sophie|Thomas|William)\x20",
}
CONTEXT = {
    "number": r"(?i)(?:phone|mobile|tel|fax|call|account|konto|compte|cuenta|card|ssn|passport|iban|born|id)\W{0,4}(?:is\W+|no\W+|number\W+)?$",
    "secret": r"(?i)(?:token|secret|passw(?:or)?d|api[_ -]?key|key|bearer|credential)s?\W{0,5}$",
    "person": r"(?i)(?:name is|named|dear|contact|signed|sincerely|regards|by|attn)\W{1,3}$",
}
CONTEXT_CHARS = 32


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: start, end (code points), value and the characters before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    empty = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def add(done: Column, part: Column) -> Column:
        start = done["end"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"),
                        F.substring(part["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"))
        return F.when(part["value"].isNull(), done).otherwise(
            F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans")))

    return F.when(text.rlike(pattern), F.aggregate(
        parts, F.struct(F.lit(0).alias("end"), empty.alias("spans")), add, lambda done: done["spans"])).otherwise(empty)


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
            "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(8, 15)}[kind]


def base_spans(text: Column, kind: str) -> Column:
    """Spans of a kind with fixed rules."""
    valid = F.filter(spans(text, BASE[kind]), lambda s: is_valid(kind, s["value"]))
    return F.transform(valid, lambda s: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def voted_spans(text: Column, kind: str) -> Column:
    """Spans of a candidate kind with a 0 or 1 from each labeler, and their length class."""
    found = spans(text, CANDIDATES[kind])
    if kind == "secret":
        found = F.filter(found, lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    return F.transform(found, lambda s: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["value"].rlike(PATTERN[kind]).cast("int").alias("pattern"),
        s["value"].rlike(GAZETTEER[kind]).cast("int").alias("gazetteer"),
        s["before"].rlike(CONTEXT[kind]).cast("int").alias("context"),
        F.least(F.lit(4), F.floor((s["end"] - s["start"]) / 8)).cast("int").alias("length")))


def find_candidates(documents: DataFrame) -> DataFrame:
    """(doc_id, base, candidates): fixed spans, and possible ones that do not overlap them."""
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", F.concat(*(base_spans(text, k) for k in BASE)).alias("base"),
                             F.concat(*(voted_spans(text, k) for k in CANDIDATES)).alias("possible"))
    return found.select("doc_id", "base", F.filter("possible", lambda c: ~F.exists(
        "base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))).alias("candidates"))


def estimate_truth(cells: list[Row], rounds: int = 60) -> list[float]:
    """Probability that the candidates of each cell (kind, votes, n) are personal data.

    Each kind has a share of true candidates, and each labeler a rate of votes on true and on
    false ones; both are estimated in turn with the probabilities.  Beta(1, 1) counts keep rates
    off 0 and 1, and the true side starts as the one with more votes.
    """
    truth = [min(0.9, 0.05 + 0.45 * sum(c[v] for v in LABELERS)) for c in cells]
    for _ in range(rounds):
        for kind in {c.kind for c in cells}:
            mine = [i for i, c in enumerate(cells) if c.kind == kind]
            weight = {y: sum(cells[i].n * (truth[i] if y else 1 - truth[i]) for i in mine) for y in (0, 1)}
            rate = {(v, y): (1 + sum(cells[i].n * cells[i][v] * (truth[i] if y else 1 - truth[i]) for i in mine))
                    / (2 + weight[y]) for v in LABELERS for y in (0, 1)}
            for i in mine:
                odds = math.log((weight[1] + 1) / (weight[0] + 1)) + sum(
                    math.log(rate[v, 1] / rate[v, 0]) if cells[i][v] else math.log((1 - rate[v, 1]) / (1 - rate[v, 0]))
                    for v in LABELERS)
                # Without any vote there is no evidence, whatever the rates say.
                truth[i] = 1 / (1 + math.exp(-max(-30, min(30, odds)))) if any(cells[i][v] for v in LABELERS) else 0.0
    return truth


def train_classifier(cells: list[Row], truth: list[float], steps: int = 400, rate: float = 2.0) -> dict[tuple, float]:
    """Weights of a logistic regression on (kind, feature, value), fitted to the estimated truth."""
    weights = {name: 0.0 for c in cells for name in feature_names(c)}
    seen = {f: sum(c.n for c in cells if f in feature_names(c)) for f in weights}
    for _ in range(steps):
        slope = dict.fromkeys(weights, 0.0)
        for c, y in zip(cells, truth):
            error = 1 / (1 + math.exp(-sum(weights[f] for f in feature_names(c)))) - y
            for f in feature_names(c):
                slope[f] += error * c.n
        for f in weights:
            weights[f] -= rate * slope[f] / seen[f]
    return weights


def feature_names(cell: Row) -> list[tuple]:
    return [(cell.kind, name, cell[name]) for name in (*LABELERS, "length")]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, base and added, both arrays of (kind number, start, end) in code points.

    ``base`` holds the spans of fixed form and ``added`` those that the classifier accepts; kind
    numbers index KINDS.  Null and empty texts have no spans, repeated rows stay repeated, and
    other columns are ignored.
    """
    found = stored(find_candidates(documents), "personal-data")
    cell = ["kind", *LABELERS, "length"]
    cells = (found.select(F.explode("candidates").alias("c")).select("c.*").groupBy(*cell)
             .agg(F.count("*").alias("n")).orderBy(*cell).collect())  # at most 120 rows
    weights = train_classifier(cells, estimate_truth(cells))
    accepted = [c for c in cells if sum(weights[f] for f in feature_names(c)) > 0]
    keys = F.array(*(F.lit("/".join(str(c[x]) for x in cell)) for c in accepted)).cast("array<string>")
    added = F.filter("candidates", lambda c: F.array_contains(keys, F.concat_ws("/", *(c[x].cast("string") for x in cell))))
    return found.select("doc_id", "base", F.transform(added, lambda c: F.struct(
        c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))).alias("added"))


def listed(spans: Column) -> Column:
    """kind:start:end of each span, by kind and start, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the fixed spans, and all spans."""
    found = find_personal_data(read_table(spark, root, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
              for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"))
