"""Removing passages of many words that already occur earlier, by level-wise doubling.

A passage repeats only if the shorter windows inside it repeat, so the search
starts with windows of a quarter of the length and extends only those that
occur again to twice their length, twice over:

1. A quarter-length window is chosen in every full window (the one with the
   smallest hash), so equal full windows choose equal ones and about one
   position in eight is looked at.  Those that occur once are dropped.
2. Full windows around the survivors come in stretches that share the chosen
   window.  Equal stretches are settled at once: all but the first repeat in
   whole.  Only where one chosen window stands in different surroundings are
   the first copies extended to half the length, and those that repeat
3. to the full length, where every window after its first occurrence is marked.

Words covered by a marked window are removed.  Hashes decide equality: 64 bits
for shorter windows, two independent 64-bit hashes for full ones.  Counting is
a grouped minimum with map-side combining and marking is a join with one row
per repeated text, so a passage in a third of all documents is not gathered
anywhere.

Defined cases: a null text has no words and becomes an empty one, as do texts
without words; texts shorter than a window lose nothing; rows with a null
doc_id keep all words and never count as an occurrence; rows repeating a doc_id
and its text are treated alike; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.words import span_hashes, windows, word_hashes, word_spans
from starwright.sources.workspace import materialize

SECOND_BASE = 0x2545F4914F6CDD1D


def stretches(hashes: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of full windows that choose the same quarter-length window.

    Returns the chosen position, the first full window and the number of
    windows of each run, and the hashes of the chosen window and of all words
    the run covers.
    """
    quarter = width // 4
    small = windows(hashes, quarter)
    n = len(hashes) - width + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    # The upper half of a hash decides, the position below it breaks ties to the left.
    ranked = (small & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(small), dtype=np.uint64)
    least, reach, need = ranked, 1, width - quarter + 1
    while reach < need:
        step = min(reach, need - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    count = np.diff(first, append=n)
    at = chosen[first]
    return at, first, count, small[at].view(np.int64), span_hashes(hashes, first, first + count + width - 1).view(np.int64)


def _hashes(text: bytes) -> np.ndarray:
    return word_hashes(text, *word_spans(text))


def _per_text(docs: DataFrame, rows: Callable[..., dict[str, np.ndarray]], schema: str, *more: str) -> DataFrame:
    """``rows(text, ...)`` of every document, with its doc_id."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), 500):
                some = part.iloc[at : at + 500]
                found = [rows(*values) for values in some[["text", *more]].itertuples(index=False)]
                lengths = [len(next(iter(f.values()))) for f in found]
                yield pd.DataFrame({"doc_id": np.repeat(some["doc_id"].to_numpy(), lengths)} | {k: np.concatenate([f[k] for f in found]) for k in found[0]})

    return docs.mapInPandas(batches, f"doc_id {kind}, {schema}")


def repeated_spans(texts: DataFrame, width: int = 20) -> DataFrame:
    """Spans of words whose every window of ``width`` words also starts earlier: doc_id, start, length.

    ``texts`` has doc_id and a binary ``text``, both never null.
    """
    place = F.struct("doc_id", "start")

    def chosen(text: bytes) -> dict[str, np.ndarray]:
        return {"chosen": stretches(_hashes(text), width)[3]}

    def runs(text: bytes) -> dict[str, np.ndarray]:
        _, start, count, small, whole = stretches(_hashes(text), width)
        return {"chosen": small, "stretch": whole, "start": start.astype(np.int32), "count": count.astype(np.int32)}

    again = _per_text(texts, chosen, "chosen long").groupBy("chosen").count().where("count > 1").select("chosen")
    found = materialize(_per_text(texts, runs, "chosen long, stretch long, start int, count int").join(again, "chosen", "left_semi"), "repeated-stretches")

    groups = found.groupBy("chosen", "stretch").agg(F.min(F.struct("doc_id", "start", "count")).alias("first"), F.max(place).alias("last"))
    groups = materialize(groups, "stretches")
    several = groups.where((F.col("last.doc_id") != F.col("first.doc_id")) | (F.col("last.start") != F.col("first.start")))
    later = found.join(several.select("chosen", "stretch", "first"), ["chosen", "stretch"])
    later = later.where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start")))
    settled = later.select("doc_id", "start", (F.col("count") + width - 1).alias("length"))

    unlike = groups.groupBy("chosen").count().where("count > 1").select("chosen")
    open_runs = groups.join(unlike, "chosen", "left_semi").select("first.*")
    open_runs = open_runs.groupBy("doc_id").agg(F.collect_set(F.col("start").cast("long") * 256 + F.col("count")).alias("runs"))

    def extended(text: bytes, codes: np.ndarray) -> dict[str, np.ndarray]:
        """Full windows of the open runs, each with a half-length window around the chosen one."""
        hashes = _hashes(text)
        codes = np.sort(np.asarray(codes, np.int64))
        start, count = codes >> 8, codes & 255
        at = np.repeat(start - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        all_at, all_first, _, _, _ = stretches(hashes, width)
        middle = np.repeat(all_at[np.searchsorted(all_first, start)], count)
        quarter = width // 4
        half = np.where(middle - at >= quarter, middle - quarter, middle)
        return {
            "start": at.astype(np.int32),
            "half": windows(hashes, 2 * quarter)[half].view(np.int64),
            "one": windows(hashes, width)[at].view(np.int64),
            "two": windows(hashes, width, SECOND_BASE)[at].view(np.int64),
        }

    joined = texts.join(open_runs, "doc_id")
    full = materialize(_per_text(joined, extended, "start int, half long, one long, two long", "runs"), "windows")
    halves = full.groupBy("half").count().where("count > 1").select("half")
    surviving = full.join(halves, "half", "left_semi")
    firsts = surviving.groupBy("one", "two").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    marked = surviving.join(firsts, ["one", "two"]).where(place != F.col("first"))
    return settled.unionByName(marked.select("doc_id", "start", F.lit(width).alias("length")))


def _kept(text: bytes | None, spans: np.ndarray | None) -> tuple[bytes, int, int]:
    """The words left, their former number and the number removed."""
    words = (text or b"").split()
    if spans is None:
        return b" ".join(words), len(words), 0
    spans = np.asarray(spans, np.int64)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, spans >> 8, 1)
    np.add.at(change, np.minimum((spans >> 8) + (spans & 255), len(words)), -1)
    keep = np.cumsum(change[:-1]) == 0
    return b" ".join([w for w, k in zip(words, keep.tolist()) if k]), len(words), len(words) - int(keep.sum())


def drop_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """One row per document: doc_id, text (kept words joined by one space), n_words, n_removed.

    ``width`` is a multiple of four, up to 128 words.
    """
    if width % 4 or not 4 <= width <= 128:
        raise ValueError("the window width must be a multiple of four, up to 128")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    spans = repeated_spans(texts.where("doc_id is not null and text is not null"), width)
    spans = materialize(spans.groupBy("doc_id").agg(F.collect_set(F.col("start").cast("long") * 256 + F.col("length")).alias("spans")), "repeated-spans")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), 500):
                some = part.iloc[at : at + 500]
                kept, words, removed = zip(*map(_kept, some["text"], some["spans"]))
                yield pd.DataFrame({"doc_id": some["doc_id"], "text": kept, "n_words": words, "n_removed": removed})

    out = texts.join(spans, "doc_id", "left").mapInPandas(batches, f"doc_id {kind}, text binary, n_words long, n_removed long")
    return out.withColumn("text", F.col("text").cast("string"))
