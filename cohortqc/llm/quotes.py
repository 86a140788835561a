"""Conversations rebuilt from the quotations in their messages, in built-in functions only.

Mail-like messages quote what they answer: ``>`` before each line, ``>>`` for what was quoted
there already. Messages are cut into passages, which are the paragraphs of one quote level. Their
letters and digits are hashed, and each quoted passage is joined to the latest earlier message
that has it among its own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortqc.functions.running import running
from cohortqc.runtime import settle

MARKS = r"^((?:>[ \t]?)*)"
#: Lines of one quote level without an empty one between them, once marks and words are a space apart.
PASSAGE = r"(?dm)^(>*) \S[^\n]*+(?:\n\1 \S[^\n]*+)*+"


def _own_words(text: Column) -> Column:
    """A text without its quoted lines."""
    return F.btrim(F.array_join(F.filter(F.split(text, r"\r?\n"), lambda s: ~s.startswith(">")), "\n"), F.lit(" \t\r\n"))


def passages(text: Column) -> Column:
    """Array of ``depth, plain``: each passage's quote level, 0 for own words, and its letters and digits in lower case."""
    lines = F.transform(F.split(text, r"\r?\n"), lambda s: F.concat(
        F.regexp_replace(F.regexp_extract(s, MARKS, 1), "[^>]", ""), F.lit(" "), F.btrim(F.regexp_replace(s, MARKS, ""), F.lit(" \t\r"))))
    found = F.regexp_extract_all(F.array_join(lines, "\n"), F.lit(PASSAGE), F.lit(0))
    each = F.transform(found, lambda p: F.struct(
        F.length(F.regexp_extract(p, "^>*", 0)).alias("depth"), F.lower(F.regexp_replace(p, r"[^\p{L}\p{N}]+", "")).alias("plain")))
    return F.filter(each, lambda p: p["plain"] != "")


def _level(depth: int) -> Column:
    """All passages of a level as one."""
    return F.array_join(F.transform(F.filter("passages", lambda p: p["depth"] == depth), lambda p: p["plain"]), "")


def _key(rank: Column, plain: Column, beside: Column | None = None) -> Column:
    words = [plain] if beside is None else [plain, beside]
    return F.struct(rank.cast("int").alias("rank"), F.xxhash64(*words).alias("key"), F.length(plain).cast("long").alias("size"))


def reply_links(messages: DataFrame) -> DataFrame:
    """``id, parent, said``: the message that each one answers, if any, and its text without quotations.

    An answer always has a larger message_id than what it quotes. It belongs to the message whose
    words it quotes in full, first to one that quotes the same text itself. Otherwise the message
    with most of the quoted letters counts, and where none is known, that of the next deeper level.
    Of several messages with the same words, the latest before the answer is taken, so threads
    that open alike stay apart. Repeated message_ids count once.
    """
    text = F.coalesce("text", F.lit(""))
    each = messages.where("message_id is not null").groupBy(F.col("message_id").alias("id")).agg(F.min(text).alias("text"))
    each = settle(each.select("id", _own_words(F.col("text")).alias("said"), passages(F.col("text")).alias("passages"))
                  .select("id", "said", "passages", *(_level(k).alias(f"level{k}") for k in range(3))))

    def keys(level: int, spoken: bool) -> DataFrame:
        """Rows for a whole level, with and without the next one, and for each of its passages."""
        whole, beside = F.col(f"level{level}"), F.col(f"level{level + 1}")
        parts = F.filter("passages", lambda p: (p["depth"] == 0 if spoken else p["depth"] > 0) & ~((p["depth"] == level) & (p["plain"] == whole)))
        known = F.when(whole != "", F.array(_key(F.lit(3), whole, beside), _key(F.lit(2), whole))).otherwise(F.expr("array()").cast("array<struct<rank:int,key:bigint,size:bigint>>"))
        rows = F.concat(known, F.transform(parts, lambda p: _key(2 - p["depth"], p["plain"])))
        return each.select("id", F.explode(F.array_distinct(rows)).alias("k")).select("id", F.col("id").alias("at"), F.lit(spoken).alias("spoken"), "k.*")

    # At the same id quotations come first, so no message answers itself.
    both = settle(keys(0, True).union(keys(1, False)))
    earlier = running(both, ["key"], [F.col("at"), F.col("spoken")], F.when(F.col("spoken"), F.col("id")), F.max, "last")
    found = earlier.where(~F.col("spoken")).select("id", "rank", "size", F.coalesce("last", "last_before").alias("parent")).where("parent is not null")
    best = found.groupBy("id", "rank", "parent").agg(F.sum("size").alias("size")).groupBy("id").agg(
        F.max(F.struct("rank", "size", "parent"))["parent"].alias("parent"))
    return each.select("id", "said").join(best, "id", "left")


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """``conversation_id, position, message_id, parent_id, role, text`` for every message of ``messages(message_id, role, text)``.

    ``conversation_id`` is the message at the root of the replies, ``position`` the number of
    answers between them; ``text`` has no quotations. Messages that quote nothing known start a
    conversation. Chains are followed by doubling, so a thread of n messages takes log n joins,
    and a message takes part until its root is found.
    """
    links = settle(reply_links(messages))
    start = F.col("parent").isNull()
    up = settle(links.select("id", F.coalesce("parent", "id").alias("top"), (~start).cast("long").alias("steps"), start.alias("ended")))
    ended, open_ = up.where("ended"), up.where("not ended")
    while not open_.isEmpty():
        above = ended.union(open_).select(F.col("id").alias("top"), F.col("top").alias("higher"), F.col("steps").alias("more"), "ended")
        new = settle(open_.drop("ended").join(above, "top").select("id", F.col("higher").alias("top"), (F.col("steps") + F.col("more")).alias("steps"), "ended"))
        ended, open_ = ended.union(new.where("ended")), new.where("not ended")
    up = ended.drop("ended")
    roles = messages.groupBy(F.col("message_id").alias("id")).agg(F.min("role").alias("role"))
    return links.join(up, "id").join(roles, "id").select(
        F.col("top").alias("conversation_id"), F.col("steps").alias("position"), F.col("id").alias("message_id"),
        F.col("parent").alias("parent_id"), "role", F.col("said").alias("text"))
