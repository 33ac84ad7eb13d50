"""Removing repeated passages of two or more lines, found by content-defined chunks.

A passage is made of links: a line with words, the next one, and any blank lines
between.  A link that stands earlier in the corpus is a repeat, and its lines are
removed, so a shared passage goes in whole however short it is and whatever
surrounds it.  Looking up every link of every copy would be wasteful, so the
search has two levels:

1. Each text is cut into chunks where the hash of a link says so.  Boundaries
   follow the content: lines inserted above a shared passage shift it without
   changing how it is cut.  Neighbouring chunks share their boundary line, so
   every link lies in exactly one.  Of equal chunks all but the first (smallest
   doc_id, then earliest line) repeat in whole.
2. The links of first chunks are compared with each other.  That extends a match
   line by line past chunk boundaries, and finds passages shorter than a chunk.
   The first occurrence of a link always lies in a first chunk, so none is missed.

Hashes only nominate repeats: each is fetched and compared byte for byte with its
first occurrence before anything is removed.  Only hashes and positions are
shuffled to find them; texts move once, by doc_id, and nominated lines once more
for the comparison.  A chunk shared by a third of all documents is one row on the
other side of its joins, so adaptive execution can split it.

Defined cases: a null text has no lines and stays null; a text without a repeat
stays as it is; a single repeated line between unlike lines stays, as do blank
lines around a removed passage; rows with a null doc_id are kept unchanged and
never count as an occurrence; rows that repeat a doc_id and its text are treated
alike; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.columns import bind
from starwright.sources.workspace import materialize

#: One boundary in so many lines, on average.
LINES_PER_CHUNK = 4


def _links(lines: Column) -> Column:
    """Array of (hash, start, length), one for each two successive lines with words; lines count from 1."""
    worded = F.filter(F.transform(lines, lambda line, k: F.when(line.rlike(r"\S"), k + 1)), lambda i: i.isNotNull())

    def link(hashes: Column, start: Column, end: Column) -> Column:
        length = end - start + 1
        return F.struct(F.xxhash64(F.slice(hashes, start, length)).alias("hash"), start.alias("start"), length.alias("length"))

    hashed = F.transform(lines, lambda line: F.xxhash64(line))
    return bind(hashed, lambda h: bind(worded, lambda w: F.transform(F.slice(w, 2, F.size(w)), lambda end, k: link(h, F.get(w, k), end))))


def _chunks(links: Column, lines_per_chunk: int) -> Column:
    """Array of (hash, start, length, links) of the chunks the links are cut into."""

    def chunk(part: Column) -> Column:
        start, last = part[0]["start"], F.element_at(part, -1)
        return F.struct(F.xxhash64(part["hash"]).alias("hash"), start.alias("start"), (last["start"] + last["length"] - start).alias("length"), part.alias("links"))

    is_end = lambda x, k: (k == F.size(links) - 1) | (F.pmod(x["hash"], F.lit(lines_per_chunk)) == 0)
    ends = F.filter(F.transform(links, lambda x, k: F.when(is_end(x, k), k + 1)), lambda k: k.isNotNull())
    before = lambda e, k: F.when(k > 0, F.get(e, k - 1)).otherwise(0)
    return bind(ends, lambda e: F.transform(e, lambda end, k: bind(F.slice(links, before(e, k) + 1, end - before(e, k)), chunk)))


def _without(lines: Column, removed: Column) -> Column:
    """The lines whose numbers are not among the removed ones."""
    return F.transform(F.array_except(F.sequence(F.lit(1), F.size(lines)), removed), lambda i: F.element_at(lines, i))


def _with_is_first(spans: DataFrame) -> DataFrame:
    """Adds ``is_first``: whether a span is the first with its hash; null if it is the only one."""
    place = F.struct("doc_id", "start")
    repeated = spans.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")
    return spans.join(repeated, "hash", "left").withColumn("is_first", place == F.col("first")).drop("first")


def drop_repeated_chunks(docs: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """One row per document: doc_id, text (what is kept), n_lines, n_removed."""
    known = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    cut = bind(F.split("text", "\n"), lambda lines: bind(_links(lines), lambda links: _chunks(links, lines_per_chunk)))
    chunks = materialize(known.select("doc_id", F.explode(cut).alias("c")).select("doc_id", "c.*"), "chunks")
    chunks = materialize(_with_is_first(chunks), "marked-chunks")
    links = chunks.where("is_first is null or is_first").select("doc_id", F.explode("links").alias("c")).select("doc_id", "c.*")
    links = _with_is_first(materialize(links, "links"))
    seen = materialize(chunks.drop("links").unionByName(links).where("is_first is not null"), "repeats")

    wanted = seen.groupBy("doc_id").agg(F.collect_set(F.struct("hash", "start", "length", "is_first")).alias("wanted"))
    body = lambda lines: F.transform("wanted", lambda c: F.struct(c["hash"], c["start"], c["length"], c["is_first"], F.array_join(F.slice(lines, c["start"], c["length"]), "\n").alias("body")))
    bodies = known.join(wanted, "doc_id").select("doc_id", F.explode(bind(F.split("text", "\n"), body)).alias("c")).select("doc_id", "c.*")
    # Not stored: in one query both joins with the texts read the same shuffled copy of them.
    first = bodies.where("is_first").select("hash", "body").distinct()
    same = bodies.where("not is_first").join(first, ["hash", "body"])
    numbers = F.transform(F.collect_set(F.struct("start", "length")), lambda c: F.sequence(c["start"], c["start"] + c["length"] - 1))
    removed = same.groupBy("doc_id").agg(F.array_distinct(F.flatten(numbers)).alias("removed"))

    lines = F.split("text", "\n")
    out = known.join(removed, "doc_id", "left").select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(bind(lines, lambda x: _without(x, F.col("removed"))), "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("bigint").alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("bigint").alias("n_removed"),
    )
    unknown = docs.where(F.col("doc_id").isNull()).select("doc_id", "text", F.coalesce(F.size(lines), F.lit(0)).cast("bigint").alias("n_lines"), F.lit(0).cast("bigint").alias("n_removed"))
    return out.unionByName(unknown)
