"""Personal data in texts: labelers vote, their reliability is estimated, and a classifier decides.

Four kinds are told by their form alone: addresses of mail and of machines, card numbers and
international phone numbers. Others look like much else: a name, a street, a local phone number.
For these, patterns only propose candidates. Labelers then vote for or against each candidate or
abstain: by its form, by lists of known words, and by the words around it. Nobody has labelled the
truth, so expectation-maximisation estimates from how the votes agree how far each labeler can be
trusted, and how likely each candidate is personal. A span classifier is trained on these
probabilities and has the last word.

Texts are read once, in built-in functions only. What leaves the tasks is one row for each
combination of votes, and one for each of ``BUCKETS`` hashed features.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortqc.runtime import settle


class Kind(NamedTuple):
    """Spans that match ``pattern``. A sure kind is personal data if it passes its check."""

    name: str
    pattern: str
    sure: bool = False


# Top-level domains and given names that count as known.
DOMAINS = "com|org|net|edu|gov|info|io|de|fr|es|it|uk|us|eu|ch|at|nl"
NAMES = ("James|John|Robert|Michael|David|William|Mary|Patricia|Jennifer|Linda|Elizabeth|Susan|Anna|Maria|Thomas|Peter|Paul|Julia|"
         "Hans|Klaus|Sabine|Jean|Pierre|Marie|Claire|Carlos|Juan|Carmen|Lucia|Sofia|Ahmed|Fatima|Wei|Yuki|Priya|Ivan|Olga")
TITLES = r"Mr\.?|Mrs\.?|Ms\.?|Dr\.?|Prof\.?|Herr|Frau|Monsieur|Madame|Señora?"
STREETS = "Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Boulevard|Blvd|Court|Square"

# Possessive quantifiers and tests of the character before keep long runs linear. For mail, a
# match may also begin right where the last one ended (\G).
_LOCAL = "[A-Za-z0-9._%+-]"
#: All kinds, in the order in which spans of equal start are listed.
KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", True),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", True),
    Kind("card", r"[0-9](?:[ -]?+[0-9])++", True),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", True),
    Kind("spelled_email", rf"(?<!{_LOCAL}){_LOCAL}{{1,64}}+ ?[ (\[]at[ )\]] ?[A-Za-z0-9-]{{1,63}}+(?:(?:\.| ?[ (\[]dot[ )\]] ?)[A-Za-z0-9-]{{2,63}}+)++"),
    Kind("local_phone", r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])"),
    Kind("national_id", r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])"),
    Kind("account", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
    Kind("person", rf"(?<!\p{{L}})(?:(?:{TITLES}) (?:\p{{Lu}}\p{{Ll}}++ )?|(?:{NAMES}) )\p{{Lu}}\p{{Ll}}++"),
    Kind("street", rf"(?<![0-9A-Za-z])[0-9]{{1,5}} (?:\p{{Lu}}[\p{{L}}'-]*+ ){{1,3}}(?:{STREETS})(?!\p{{L}})"),
)
SURE = tuple(k.name for k in KINDS if k.sure)

#: Words near a candidate that speak for and against personal data.
FOR = r"(?i)\b(e-?mail|mail|phone|tel|telephone|mobile|call|contact|reach|name|lives?|address|born|ssn|social security|iban|account|write to|signed)\b"
AGAINST = r"(?i)\b(order|invoice|version|page|isbn|item|part|model|figure|chapter|section|total|serial|ticket|look|arrived|available|university)\b"

#: Features of the span classifier are hashed to this many weights.
BUCKETS = 4_096
#: Candidates of at least this probability are reported.
LEAST = 0.5

_FOUND = "array<struct<at:int,until:int,said:string,before:string,after:string>>"


def _digits(said: Column) -> Column:
    return F.regexp_replace(said, "[^0-9]", "")


def _passes(kind: Kind, said: Column) -> Column:
    """The check beyond the pattern; a match that fails is no span."""
    if kind.name == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})?"
        return said.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    n = F.length(_digits(said))
    if kind.name == "card":
        return F.when(n.between(14, 19), F.call_function("luhn_check", _digits(said))).otherwise(F.lit(False))
    return n.between(10, 15) if kind.name == "phone" else said.isNotNull()


def _spans(text: Column, kind: Kind) -> Column:
    """Leftmost non-overlapping matches that pass, in code points, with the text around them."""
    between = F.split(text, kind.pattern, -1)
    pairs = F.transform(
        F.arrays_zip(between.alias("b"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("said"), F.slice(between, F.lit(2), F.size(between)).alias("next")),
        lambda p: F.struct(
            F.length(p["b"]).alias("skip"), F.length(p["said"]).alias("size"), p["said"].alias("said"), F.coalesce(_passes(kind, p["said"]), F.lit(False)).alias("ok"),
            F.right(p["b"], F.lit(40)).alias("before"), F.left(p["next"], F.lit(20)).alias("after")))

    def step(s: Column, p: Column) -> Column:
        at, until = s["at"] + p["skip"], s["at"] + p["skip"] + p["size"]
        span = F.struct(at.alias("at"), until.alias("until"), p["said"].alias("said"), p["before"].alias("before"), p["after"].alias("after"))
        return F.struct(until.alias("at"), F.when(p["ok"], F.concat(s["found"], F.array(span))).otherwise(s["found"]).alias("found"))

    none = F.array().cast(_FOUND)
    return F.when(text.rlike(kind.pattern), F.aggregate(
        pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"])).otherwise(none)


def _vote(yes: Column, no: Column | None = None) -> Column:
    """2 for, 0 against, 1 abstains."""
    vote = F.when(yes, 2)
    return (vote if no is None else vote.when(no, 0)).otherwise(1)


def _form(kind: Kind, said: Column) -> Column:
    """The labeler of forms."""
    if kind.name == "spelled_email":
        return _vote(said.rlike(r"[(\[]at|[ (\[]dot"), said.rlike(r" at "))
    if kind.name == "local_phone":
        return _vote(said.rlike(r"^(\(|[0-9]{3}-[0-9]{3}-)"))
    if kind.name == "national_id":
        return _vote(~said.rlike("^(000|666|9)|-00-|-0000$"), said.rlike("^(000|666|9)|-00-|-0000$"))
    if kind.name == "account":
        # Right if the number is 1 modulo 97; country and check digits go last, letters count from 10.
        plain = F.replace(said, F.lit(" "), F.lit(""))
        parts = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
        value = F.aggregate(F.filter(parts, lambda c: c != ""), F.lit(0), lambda s, c: F.when(
            c >= "A", (s * 100 + F.ascii(c) - 55) % 97).otherwise((s * 10 + F.ascii(c) - 48) % 97))
        return _vote(value == 1, value != 1)
    return _vote(said.rlike(rf"^({TITLES}) ")) if kind.name == "person" else F.lit(2 if kind.sure else 1)


def _known(kind: Kind, said: Column) -> Column:
    """The labeler of known words."""
    if kind.name in ("email", "spelled_email"):
        return _vote(said.rlike(rf"(?i)[. \])]({DOMAINS})$"))
    if kind.name == "person":
        return _vote(said.rlike(rf"\b({NAMES})\b"))
    return _vote(said.rlike(rf" ({STREETS})$")) if kind.name == "street" else F.lit(1)


def _judged(rank: int, kind: Kind):
    """A found span with the votes on it, as a number in base 3, and its hashed features."""
    def judged(s: Column) -> Column:
        around = F.concat_ws(" ", s["before"], s["after"])
        votes = _form(kind, s["said"]) + 3 * _known(kind, s["said"]) + 9 * _vote(around.rlike(FOR)) + 27 * _vote(F.lit(False), around.rlike(AGAINST))
        shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(s["said"], "[0-9]", "9"), r"\p{Lu}+", "A"), r"\p{Ll}+", "a")
        told = [F.concat(F.lit(kind.name), votes.cast("string")), F.concat(F.lit(kind.name), shape),
                F.lower(F.regexp_extract(s["before"], r"(\p{L}+)\P{L}*$", 1)), F.lower(F.regexp_extract(s["after"], r"^\P{L}*(\p{L}+)", 1))]
        features = [F.pmod(F.xxhash64(F.lit(i), t), F.lit(BUCKETS)).cast("int") for i, t in enumerate(told)]
        return F.struct(s["at"].alias("at"), F.lit(rank).alias("rank"), s["until"].alias("until"), votes.alias("votes"), F.array(*features).alias("features"))
    return judged


def _candidates(text: Column) -> Column:
    """All matches of all kinds in one array."""
    return F.concat(*[F.transform(_spans(text, kind), _judged(rank, kind)) for rank, kind in enumerate(KINDS)])


def _without_overlaps(found: Column) -> Column:
    """Sure spans, and candidates that touch none of them."""
    sure = F.filter(found, lambda s: s["rank"] < len(SURE))
    return F.when(F.size(sure) == F.size(found), found).otherwise(
        F.filter(found, lambda s: (s["rank"] < len(SURE)) | ~F.exists(sure, lambda t: (t["at"] < s["until"]) & (s["at"] < t["until"]))))


def estimate(patterns: dict[int, int], labelers: int, rounds: int = 50) -> dict[int, float]:
    """How likely a candidate with each combination of votes is personal, by expectation-maximisation.

    ``patterns`` counts candidates by their votes, one digit in base 3 for each labeler. Each
    labeler has a rate of its three votes on personal data and on other candidates. A few
    made-up observations hold that labelers are rather right than wrong, which also settles which
    of the two groups is the personal one.
    """
    digits = {p: [p // 3 ** i % 3 for i in range(labelers)] for p in patterns}
    likely = {p: 1 / (1 + math.exp(-sum(v - 1 for v in votes))) for p, votes in digits.items()}
    for _ in range(rounds):
        rates = []
        for i in range(labelers):
            for_, against = [1.0, 5.0, 4.0], [4.0, 5.0, 1.0]
            for p, n in patterns.items():
                for_[digits[p][i]] += n * likely[p]
                against[digits[p][i]] += n * (1 - likely[p])
            rates.append([math.log(a / sum(for_)) - math.log(b / sum(against)) for a, b in zip(for_, against)])
        share = (1 + sum(n * likely[p] for p, n in patterns.items())) / (2 + sum(patterns.values()))
        odds = {p: math.log(share / (1 - share)) + sum(r[v] for r, v in zip(rates, votes)) for p, votes in digits.items()}
        likely = {p: 1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for p, o in odds.items()}
    return likely


def _train(found: DataFrame) -> tuple[list[float], float]:
    """Weights of the hashed features and the prior log-odds, from candidates that are not sure."""
    spans = found.select(F.explode("found").alias("s")).select("s.*")
    counted = spans.groupBy((F.col("rank") < len(SURE)).alias("sure"), "votes").count().collect()
    patterns: dict[int, int] = {}
    for r in counted:
        patterns[r.votes] = patterns.get(r.votes, 0) + r["count"]
    if all(r.sure for r in counted):
        return [], 0.0
    likely = estimate(patterns, 4)
    chance = F.element_at(F.create_map(*[F.lit(x) for pair in likely.items() for x in pair]), F.col("votes"))
    sums = spans.where(F.col("rank") >= len(SURE)).select(chance.alias("p"), F.explode("features").alias("bucket")).groupBy("bucket").agg(
        F.sum("p").alias("p"), F.count("*").alias("n")).collect()
    yes = sum(r.p for r in sums) + 1
    no = sum(r.n - r.p for r in sums) + 1
    weights = [0.0] * BUCKETS
    for r in sums:  # shrunk towards no say for rare features
        weights[r.bucket] = math.log((r.p + 2 * yes / (yes + no)) / (r.n - r.p + 2 * no / (yes + no))) - math.log(yes / no)
    return weights, math.log(yes / no)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every document; spans are ``(at, rank, until)`` in order of start, then kind.

    ``rank`` is the kind's place in ``KINDS``. Positions count code points of the whole text, the
    end is exclusive. A null or empty text has no spans. Rows that share a doc_id are each searched.
    """
    text = F.coalesce("text", F.lit(""))
    found = settle(docs.select("doc_id", _candidates(text).alias("found")).select("doc_id", _without_overlaps(F.col("found")).alias("found")))
    weights, prior = _train(found)
    kept = F.col("found")
    if weights:
        table = F.array(*map(F.lit, weights))
        chance = lambda s: reduce(lambda a, i: a + F.get("weights", F.get(s["features"], F.lit(i))), range(4), F.lit(prior))
        found = found.withColumn("weights", F.when(F.exists("found", lambda s: s["rank"] >= len(SURE)), table))
        kept = F.filter("found", lambda s: (s["rank"] < len(SURE)) | (chance(s) >= math.log(LEAST / (1 - LEAST))))
    return found.select("doc_id", F.array_sort(F.transform(kept, lambda s: F.struct(s["at"].alias("at"), s["rank"].alias("rank"), s["until"].alias("until")))).alias("spans"))


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each sure kind, a digest of these spans, and all spans as text."""
    names = F.array(*[F.lit(k.name) for k in KINDS])

    def said(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["at"], s["until"])), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{KINDS[rank].name}")

    sure = F.filter("spans", lambda s: s["rank"] < len(SURE))
    return find_personal_data(docs).select(
        "doc_id", *map(count, range(len(SURE))), F.sha2(said(sure), 256).alias("base_sha256"), said(F.col("spans")).alias("spans"))
