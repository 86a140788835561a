"""Secret scan with a trigram inverted index, in built-in functions only.

From each rule's pattern a Boolean query follows: the trigrams that every match must hold. The
index lists, per trigram of any query, the documents that contain it. Intersecting its postings
gives each rule its candidates, and only these are searched with the pattern. A rule without
mandatory trigrams, such as long runs of hexadecimal digits, searches every document.
"""

from __future__ import annotations

import re._constants as op
from itertools import product
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortqc.runtime import settle


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more are secrets of this kind."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The kinds of secrets, in the order in which spans of equal start are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
BASE = RULES[:3]


def _literals(parsed) -> list[list[str]]:
    """The pattern as alternatives, each a list of strings that any match holds in this order."""
    found = [[""]]

    def add(options: list[list[str]]) -> None:
        nonlocal found
        found = [[*a[:-1], a[-1] + b[0], *b[1:]] for a, b in product(found, options)]

    for kind, value in parsed:
        if kind is op.LITERAL:
            add([[chr(value)]])
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) <= 8:
            add([[chr(c)] for _, c in value])
        elif kind is op.SUBPATTERN:
            add(_literals(value[3]))
        elif kind is op.BRANCH:
            add([x for branch in value[1] for x in _literals(branch)])
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1) and len(value[2]) == 1 and value[2][0][0] is op.LITERAL:
            add([[""], [chr(value[2][0][1])]])
        else:
            add([["", ""]])  # anything may stand here
    return found


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of lower-case trigrams: a match holds all trigrams of one of them.

    Empty if some match needs none, so that the rule has to search everything.
    """
    query = {tuple(sorted({s.lower()[i:i + 3] for s in strings for i in range(len(s) - 2)}))
             for strings in _literals(_parser.parse(pattern))}
    return [] if () in query else [list(q) for q in sorted(query)]


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """``(trigram, doc_id)``: the postings of these trigrams, whatever their case in the text."""
    low = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select("doc_id", F.explode(held).alias("trigram")).select("trigram", "doc_id")


def _candidates(docs: DataFrame, rules: dict[str, list[list[str]]]) -> DataFrame:
    """``(_id, rules)``: the documents where the postings meet a rule's query, and those rules."""
    trigrams = sorted({t for query in rules.values() for part in query for t in part})
    bit = {t: 1 << i for i, t in enumerate(trigrams)}
    weight = F.element_at(F.create_map(*[F.lit(x) for pair in bit.items() for x in pair]), F.col("trigram")).cast("long")
    held = trigram_index(docs, trigrams).groupBy("doc_id").agg(F.bit_or(weight).alias("held"))
    meets = [F.when(_any(F.col("held").bitwiseAND(F.lit(m)) == m for m in (sum(bit[t] for t in part) for part in query)), F.lit(kind))
             for kind, query in rules.items()]
    return held.select(F.col("doc_id").alias("_id"), F.array_compact(F.array(*meets)).alias("_rules")).where(F.size("_rules") > 0)


def _any(conditions) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | c
    return out


def matches(text: Column, rule: Rule) -> Column:
    """Array of ``(at, until)``: leftmost non-overlapping matches in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    pairs = F.zip_with(between, F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"), F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value")),
        lambda before, hit: F.struct(F.length(before).alias("skip"), F.length(hit["all"]).alias("size"), F.length(hit["value"]).alias("value")))
    spans = "array<struct<at:int,until:int>>"
    return F.when(F.rlike(text, pattern), F.aggregate(
        F.filter(pairs, lambda p: p["size"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans")),
        lambda s, p: F.struct(
            (s["at"] + p["skip"] + p["size"]).alias("at"),
            F.when(p["value"] >= rule.least, F.concat(s["spans"], F.array(F.struct(
                (s["at"] + p["skip"]).alias("at"), (s["at"] + p["skip"] + p["size"]).alias("until"))))).otherwise(s["spans"]).alias("spans")),
        lambda s: s["spans"])).otherwise(F.array().cast(spans))


def _named(rank: int, kind: str):
    return lambda s: F.struct(s["at"].alias("at"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["until"].alias("until"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, spans`` for every document; spans are ``(at, rank, kind, until)`` in order of start, then rule.

    Positions count code points of the whole text. A null or empty text has no spans. Rows that
    share a doc_id are each searched.
    """
    docs = docs.select("doc_id", "text")
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    if indexed:
        found = settle(_candidates(docs, indexed))
        docs = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    else:
        docs = docs.withColumn("_rules", F.array().cast("array<string>"))
    kinds = []
    for rank, rule in enumerate(rules):
        spans = F.transform(matches(F.col("text"), rule), _named(rank, rule.kind))
        if rule.kind in indexed:
            spans = F.when(F.array_contains("_rules", rule.kind), spans)
        kinds.append(F.coalesce(spans, F.array().cast("array<struct<at:int,rank:int,kind:string,until:int>>")))
    return docs.select("doc_id", F.array_sort(F.concat(*kinds)).alias("spans"))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document: matches of the three base kinds, a digest of their spans, and all spans as text."""
    def said(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["at"], s["until"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["rank"] < len(BASE))
    return find_secrets(docs).select(
        "doc_id", *(of(r.kind) for r in BASE), F.sha2(said(base), 256).alias("base_sha256"), said(F.col("spans")).alias("spans"))
