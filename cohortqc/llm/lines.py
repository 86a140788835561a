"""Removal of passages that repeat across a corpus, by winnowing over line hashes, in built-in functions only.

A "line" ends at a line break, after a sentence, or before a word with a capital, so a passage
pasted into the middle of a line is found too. In every window of four lines the smallest hash
is a fingerprint, so any repeated run of four lines shares one; a line long enough to matter in
a shorter run is always one. A fingerprint that several documents hold puts each of them beside
the first, and all lines are then compared at that distance: the match grows both ways. Runs of
``least`` characters or more go, except where they occur first (by doc_id, then position).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortqc.llm.idfilter import perhaps_listed
from cohortqc.runtime import settle

LINE = r"\s*+\S++[ \t]*+(?:(?<![.!?][ \t])[^\p{Lu}\s]\S*+[ \t]*+)*+|\s++"
WINDOW = 4
#: Characters in a run that is removed: about 45 words.
LEAST = 250


def hashed_lines(docs: DataFrame) -> DataFrame:
    """``id, hashes, sizes``: each document's lines as hashes and lengths. Blank and null texts have no row."""
    lines = F.regexp_extract_all("text", F.lit(LINE), F.lit(0))
    parts = F.transform(lines, lambda s: F.struct(F.xxhash64(F.lower(F.btrim(s, F.lit(" \t\r\n")))).alias("h"), F.length(s).alias("n")))
    return docs.where("doc_id is not null and trim(text) <> ''").select(F.col("doc_id").alias("id"), F.explode(F.array(parts)).alias("p")).select(
        "id", F.col("p.h").alias("hashes"), F.col("p.n").alias("sizes"))


def _fingerprints(lines: DataFrame, least: int) -> DataFrame:
    """``id, mark, place``: each distinct fingerprint of a document, with the first line that has it."""
    last = F.greatest(F.size("hashes") - WINDOW + 1, F.lit(1))
    minima = F.transform(F.sequence(F.lit(1), last), lambda i: F.array_min(F.slice("hashes", i, WINDOW)))
    long = F.filter("hashes", lambda h, i: F.get("sizes", i) >= least // (WINDOW - 1))
    return lines.select("id", "hashes", F.explode(F.array_union(minima, long)).alias("mark")).select(
        "id", "mark", (F.array_position("hashes", F.col("mark")) - 1).cast("int").alias("place"))


def _shifts_within(lines: DataFrame, least: int) -> DataFrame:
    """Distances at which a document repeats itself, if the lines repeated so add up to half of ``least``."""
    doubled = lines.where(F.size(F.array_distinct("hashes")) < F.size("hashes"))
    each = doubled.select("id", F.posexplode(F.arrays_zip("hashes", "sizes")).alias("place", "line"))
    before = F.lag("place").over(Window.partitionBy("id", "line.hashes").orderBy("place"))
    return (
        each.select("id", (F.col("place") - before).alias("shift"), F.col("line.sizes").alias("n")).where("shift is not null")
        .groupBy("id", "shift").agg(F.sum("n").alias("n")).where(F.col("n") >= least / 2)
        .select("id", F.col("id").alias("first"), "shift")
    )


def _runs(least: int) -> Column:
    """Array of ``(at, n)``, in characters: runs of lines equal to those ``shift`` lines back in the first document."""
    kind = "array<struct<at:int,n:int>>"

    def closed(s: Column) -> Column:
        return F.when(s["run"] >= least, F.concat(s["found"], F.array(F.struct((s["at"] - s["run"]).alias("at"), s["run"].alias("n"))))).otherwise(s["found"])

    def step(s: Column, i: Column) -> Column:
        same = F.coalesce((i >= F.col("shift")) & (F.get("hashes", i) == F.get("others", i - F.col("shift"))), F.lit(False))
        n = F.get("sizes", i)
        return F.struct(
            (s["at"] + n).alias("at"), F.when(same, s["run"] + n).otherwise(0).alias("run"),
            F.when(same, s["found"]).otherwise(closed(s)).alias("found"))

    return F.aggregate(
        F.sequence(F.lit(0), F.size("hashes") - 1),
        F.struct(F.lit(0).alias("at"), F.lit(0).alias("run"), F.array().cast(kind).alias("found")), step, closed)


def repeated_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``id, runs``: where documents repeat ``least`` characters or more of an earlier place, as ``(at, n)``."""
    lines = settle(hashed_lines(docs))
    marks = _fingerprints(lines, least)
    first = marks.groupBy("mark").agg(F.min(F.struct("id", "place")).alias("first"), F.count("*").alias("n")).where("n > 1").select("mark", "first")
    beside = marks.join(first, "mark").where("id > first.id").select("id", F.col("first.id").alias("first"), (F.col("place") - F.col("first.place")).alias("shift"))
    beside = settle(beside.union(_shifts_within(lines, least)).distinct())
    ids = settle(beside.select("id").union(beside.select("first")).distinct())
    near = settle(perhaps_listed(lines, "id", ids, "_listed").where("_listed").drop("_listed").dropDuplicates(["id"]))
    others = near.select(F.col("id").alias("first"), F.col("hashes").alias("others"))
    found = beside.join(others, "first").join(near, "id").select("id", F.explode(_runs(least)).alias("run"))
    return found.groupBy("id").agg(F.array_sort(F.collect_set("run")).alias("runs"))


def _without(text: Column, runs: Column) -> Column:
    """The text less the given runs, which are in order and may overlap."""
    return F.aggregate(
        runs, F.struct(F.lit(0).alias("at"), F.lit("").alias("kept")),
        lambda s, r: F.struct(
            F.greatest(s["at"], r["at"] + r["n"]).alias("at"),
            F.concat(s["kept"], F.substring(text, s["at"] + 1, F.greatest(r["at"] - s["at"], F.lit(0)))).alias("kept")),
        lambda s: F.concat(s["kept"], F.substring(text, s["at"] + 1, F.length(text))))


def remove_repeated_lines(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``docs`` with later copies of repeated runs cut out of ``text``, and a last column ``removed``: characters cut.

    An exact copy of an earlier document is left with an empty text. Texts without a long
    repetition stay as they are, null and empty ones too, and so do rows without a doc_id.
    """
    runs = settle(repeated_runs(docs, least))
    columns = [c for c in docs.columns if c != "removed"]
    # Each row travels as one value, so its columns can have any names.
    rows = docs.select(F.struct(*columns).alias("row"), F.col("doc_id").alias("key"))
    marked = perhaps_listed(rows, "key", runs.select("id"), "listed")
    hit = marked.where("listed").join(runs, F.col("key") == F.col("id"), "left")
    whole = F.col("row.text")
    text = F.when(F.col("runs").isNotNull(), _without(whole, F.col("runs"))).otherwise(whole)
    removed = F.coalesce(F.length(whole) - F.length(text), F.lit(0)).cast("long")
    same = marked.where("not listed").select("row", F.lit(0).cast("long").alias("removed"))
    return same.union(hit.select(F.col("row").withField("text", text), removed)).select("row.*", "removed")
