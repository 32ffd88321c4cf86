"""Conversations from messages that quote each other.

Replies repeat what they answer behind ``>`` signs, one per level. What they quote is
hashed in a normal form and joined to the message that first wrote it: a whole message
with what that one quotes itself, a whole message, a passage, or a single line. The
more of these agree, the surer a message is the one that is answered, so that short
texts which many messages share do not mislead. Following parents up gives the
conversation. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywise.llm import frames

MARKS = r"^((?:[ \t]{0,3}>)+) ?"
#: How surely a common hash tells which message is quoted.
LINE, PASSAGE, MESSAGE, EXCHANGE = 1, 2, 3, 4


def lines(text: Column) -> Column:
    """Each line as (level, words): how many signs stand before it, and the rest."""
    one = lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), "[^>]", "")).alias("level"), F.regexp_replace(line, MARKS, "").alias("words")
    )
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), one)


def _at(found: Column, i: Column) -> Column:
    return F.get(found, i)


def spoken(found: Column) -> Column:
    """The lines without those that announce a quotation: they end in a colon right before a deeper level."""
    return F.filter(found, lambda line, i: ~(F.rtrim(line["words"]).endswith(":") & (F.coalesce(_at(found, i + 1)["level"], F.lit(0)) > line["level"])))


def own_words(found: Column) -> Column:
    """The message without quotations; ``found`` are its ``spoken`` lines."""
    own = F.filter(found, lambda line: line["level"] == 0)
    return F.btrim(F.array_join(F.transform(own, lambda line: line["words"]), "\n"), F.lit(" \t\r\n"))


def _normal(words: Column) -> Column:
    """Words as they are compared, without regard to case and spacing."""
    return F.btrim(F.regexp_replace(F.lower(words), r"\s+", " "))


def blocks(found: Column) -> Column:
    """All words of each level that has any, as (level, words)."""
    of = lambda level: _normal(F.array_join(F.transform(F.filter(found, lambda line: line["level"] == level), lambda line: line["words"]), " "))
    levels = F.array_sort(F.array_distinct(F.transform(found, lambda line: line["level"])))
    return F.filter(F.transform(levels, lambda level: F.struct(level.alias("level"), of(level).alias("words"))), lambda b: b["words"] != "")


def marks(found: Column, said: Column, parts: Column) -> Column:
    """What a message says and quotes, as (level, kind, hash, size), from its lines, blocks and passages."""
    mark = lambda level, kind, words, size: F.struct(level.alias("level"), F.lit(kind).alias("kind"), F.md5(words).alias("hash"), size.alias("size"))
    deeper = lambda i: _at(said, i + 1)
    exchange = F.filter(F.transform(said, lambda b, i: F.when(deeper(i)["level"] == b["level"] + 1, mark(b["level"], EXCHANGE, F.concat_ws("\n", b["words"], deeper(i)["words"]), F.length(b["words"])))), lambda m: m.isNotNull())
    whole = F.transform(said, lambda b: mark(b["level"], MESSAGE, b["words"], F.length(b["words"])))
    runs = F.transform(parts, lambda p: F.struct(p["level"].alias("level"), F.lit(PASSAGE).alias("kind"), p["hash"].alias("hash"), p["size"].alias("size")))
    written = F.filter(F.transform(found, lambda line: F.struct(line["level"].alias("level"), _normal(line["words"]).alias("words"))), lambda line: line["words"] != "")
    return F.concat(exchange, whole, runs, F.transform(written, lambda line: mark(line["level"], LINE, line["words"], F.length(line["words"]))))


def passages(found: Column) -> Column:
    """Runs of lines of one level, cut at empty lines, as (level, hash, size); hashes take no notice of case and spacing."""
    blank = lambda line: F.trim(line["words"]) == ""
    begins = F.filter(
        F.sequence(F.lit(0), F.size(found) - 1),
        lambda i: ~blank(_at(found, i)) & ((i == 0) | (_at(found, i - 1)["level"] != _at(found, i)["level"]) | blank(_at(found, i - 1))),
    )
    ends = F.filter(
        F.sequence(F.lit(0), F.size(found) - 1),
        lambda i: ~blank(_at(found, i)) & ((i == F.size(found) - 1) | (_at(found, i + 1)["level"] != _at(found, i)["level"]) | blank(_at(found, i + 1))),
    )

    def run(ends_at: Column) -> Column:
        part = F.slice(found, ends_at["a"] + 1, ends_at["b"] - ends_at["a"] + 1)
        words = _normal(F.array_join(F.transform(part, lambda line: line["words"]), " "))
        return F.struct(_at(found, ends_at["a"])["level"].alias("level"), F.md5(words).alias("hash"), F.length(words).alias("size"))

    return F.transform(F.arrays_zip(begins.alias("a"), ends.alias("b")), run)


def linked(messages: DataFrame, key: str, sent: str, text: str = "text", within: tuple[str, ...] = ()) -> DataFrame:
    """Give every message its place: parent, conversation, depth and body.

    ``key`` names a message and ``sent`` orders messages; parents are always earlier. Quotations are only looked for among
    messages with equal values of the columns ``within`` (a mailing list, say). Added columns: ``parent`` (null for the
    first message of a conversation), ``conversation`` (the key of that first message), ``depth`` (replies between the
    two) and ``body``. Of rows that repeat a key the earliest one, of these the one with the smallest text, is linked, and
    all get its place; a null time is earlier than any other, and equal times go by key. A null key or text gives a message
    that nothing links to; very long texts are read whole; an empty table stays empty; columns that already have these names
    are replaced. Sorted by conversation, depth and time.
    """
    col = lambda name: F.col(frames.quoted(name))
    scope = F.md5(F.to_json(F.struct(F.lit(1).alias("_"), *[col(c).alias(f"w{i}") for i, c in enumerate(within)])))
    keyed = messages.where(col(key).isNotNull()).groupBy(col(key).alias("id")).agg(F.min(F.struct(col(sent).alias("at"), col(text).alias("text"), scope.alias("scope"))).alias("m"))
    said = keyed.select("id", "m.at", "m.scope", spoken(lines(F.col("m.text"))).alias("_lines"))
    said = said.select("id", "at", "scope", "_lines", blocks(F.col("_lines")).alias("_blocks"), passages(F.col("_lines")).alias("_parts"))
    said = said.select("id", "at", "scope", F.explode(marks(F.col("_lines"), F.col("_blocks"), F.col("_parts"))).alias("m")).select("id", "at", "scope", "m.*")
    said = frames.saved(said, "passages")
    first = said.where("level = 0").groupBy("scope", "kind", "hash").agg(F.min(F.struct("at", "id")).alias("first"))
    quotes = said.where("level > 0").join(first, ["scope", "kind", "hash"]).where(F.struct("at", "id") > F.col("first"))
    # More than a common line must agree, if anything does; then the nearest level counts, what agrees there, and how much.
    votes = quotes.groupBy("id", "level", "first").agg(F.max("kind").alias("kind"), F.sum("size").alias("size"))
    best = F.max(F.struct((F.col("kind") > LINE).alias("sure"), (-F.col("level")).alias("near"), "kind", "size", "first")).alias("best")
    parents = frames.saved(votes.groupBy("id").agg(best).select("id", F.col("best.first.id").alias("parent")), "parents")
    # Each round doubles how far up every message looks.
    up = frames.saved(parents.select("id", F.col("parent").alias("top"), F.lit(1).alias("depth")), "ancestors")
    while not up.join(up.select(F.col("id").alias("top")), "top", "left_semi").isEmpty():
        higher = up.select(F.col("id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        up = frames.saved(up.join(higher, "top", "left").select("id", F.coalesce("higher", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "ancestors")
    rows = messages.select(frames.packed(messages).alias("_doc"), col(key).alias("id"), col(sent).alias("_at"), own_words(spoken(lines(col(text)))).alias("body"))
    placed = rows.join(parents, "id", "left").join(up, "id", "left")
    names = [(i, c) for i, c in enumerate(messages.columns) if c.lower() not in ("parent", "conversation", "depth", "body")]
    placed = placed.select(*[F.col("_doc")[f"c{i}"].alias(c) for i, c in names], "parent", F.coalesce("top", "id").alias("conversation"), F.coalesce("depth", F.lit(0)).alias("depth"), "body", "_at")
    return placed.orderBy("conversation", "depth", "_at").drop("_at")
