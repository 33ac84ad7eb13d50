"""Finding benchmark items inside training documents.

Test items are the indexed side: an inverted index with BM25 weights, each
item's weights scaled to add up to 1, so a score is the share of the item's
information that a passage holds.  Every training document is cut into
overlapping passages long enough to hold any item whole, and every passage is a
query.  Block-max WAND retrieves all items at or above the threshold and skips
those that cannot reach it.  Retrieved pairs are then verified on the words
themselves: the item's last sentence is its answer, what stands before is the
question, and enough word shingles of each must occur in the passage.

The index is bounded: items beyond ``items_per_pass`` are searched in further
passes over the documents, with term statistics taken over all items.

Defined cases: null or empty texts and items match nothing; an item of one
sentence has no answer to verify; an item found in several passages of a
document is one row with its best passage; repeated rows give repeated results;
empty tables give an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.words import PUNCTUATION, windows, word_hashes, word_spans
from starwright.sources.workspace import materialize

K1, B = 1.2, 0.75
SHINGLE_WORDS = 5
BLOCK = 64


def prose_hashes(text: str) -> np.ndarray:
    """Word hashes without regard to case or punctuation."""
    data = text.lower().encode()
    return word_hashes(data, *word_spans(data, PUNCTUATION))


def split_answer(text: str) -> tuple[str, str]:
    """The item's last sentence and what stands before it; no answer if there is one sentence."""
    sentences = [s for s in re.split(r"(?<=[.?!])\s+|\n+", text) if re.search(r"\w", s)]
    return (" ".join(sentences[:-1]), sentences[-1]) if len(sentences) > 1 else (text, "")


def overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of the part's shingles that the passage has; 1 if the part is empty."""
    if not len(part):
        return 1.0
    width = min(SHINGLE_WORDS, len(part))
    return float(np.isin(windows(part, width), windows(passage, width)).mean())


@dataclass
class Postings:
    items: list[int]
    weights: list[float]
    best: float
    block_best: list[float]


class ItemIndex:
    """Inverted index of one pass's items, with the highest weight of every block of postings."""

    def __init__(self, items: list[tuple[int, np.ndarray, np.ndarray, dict[int, float]]]):
        self.items = items
        self.longest = max(len(q) + len(a) for _, q, a, _ in items)
        lists: dict[int, list[tuple[int, float]]] = {}
        for n, (_, _, _, weights) in enumerate(items):
            total = sum(weights.values())
            for term, weight in weights.items():
                lists.setdefault(term, []).append((n, weight / total))
        self.terms = np.array(sorted(lists), np.uint64)
        self.postings = []
        for term in self.terms.tolist():
            at, weights = zip(*lists[term])
            blocks = [max(weights[i : i + BLOCK]) for i in range(0, len(at), BLOCK)]
            self.postings.append(Postings(list(at), list(weights), max(weights), blocks))
        self._set_rare_terms()

    def _set_rare_terms(self, common_share: float = 0.35) -> None:
        """Sets the most frequent terms apart, as many as hold at most ``common_share`` of any item.

        An item reaches a threshold only if its rare terms reach what its common
        ones leave open, and rare terms have short posting lists.
        """
        self.common = np.zeros(len(self.items))
        self.rare = np.ones(len(self.terms), bool)
        for term in sorted(range(len(self.terms)), key=lambda t: -len(self.postings[t].items)):
            more = self.common.copy()
            more[self.postings[term].items] += self.postings[term].weights
            if more.max() > common_share:
                break
            self.common, self.rare[term] = more, False
        kept = [p if r else Postings([], [], 0.0, []) for p, r in zip(self.postings, self.rare)]
        self.counts = np.array([len(p.items) for p in kept])
        self.starts = np.cumsum(self.counts) - self.counts
        self.flat_items = np.array([i for p in kept for i in p.items], np.int64)
        self.flat_weights = np.array([w for p in kept for w in p.weights])

    def _promising(self, passages: np.ndarray, terms: np.ndarray, threshold: float) -> np.ndarray:
        """Passages in which the rare terms of some item are enough; one entry per passage and rare term."""
        n = self.counts[terms]
        at = np.repeat(self.starts[terms] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        items = self.flat_items[at]
        key = np.repeat(passages, n) * len(self.items) + items
        order = np.argsort(key, kind="stable")
        key, first = np.unique(key[order], return_index=True)
        if not len(key):
            return key
        scores = np.add.reduceat(self.flat_weights[at][order], first)
        return np.unique(key[scores + self.common[key % len(self.items)] >= threshold - 1e-9] // len(self.items))

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items whose score over the distinct query terms reaches the threshold."""
        end = len(self.items)
        cursors = [[0, self.postings[t]] for t in terms]
        at = lambda c: c[1].items[c[0]] if c[0] < len(c[1].items) else end
        found = []
        while True:
            cursors = sorted((c for c in cursors if c[0] < len(c[1].items)), key=at)
            reach = pivot = 0
            while pivot < len(cursors) and reach < threshold:
                reach += cursors[pivot][1].best
                pivot += 1
            if reach < threshold:
                return found
            item = at(cursors[pivot - 1])
            while pivot < len(cursors) and at(cursors[pivot]) == item:
                pivot += 1
            bound, block_end = 0.0, at(cursors[pivot]) if pivot < len(cursors) else end
            for _, p in cursors[:pivot]:
                k = bisect_left(p.items, item) // BLOCK
                if k < len(p.block_best):
                    bound += p.block_best[k]
                    block_end = min(block_end, p.items[min((k + 1) * BLOCK, len(p.items)) - 1] + 1)
            if bound < threshold:
                goal = max(block_end, item + 1)
            else:
                goal = item + 1
                score = 0.0
                for c in cursors[:pivot]:
                    k = bisect_left(c[1].items, item, c[0])
                    if k < len(c[1].items) and c[1].items[k] == item:
                        score += c[1].weights[k]
                if score >= threshold:
                    found.append((item, score))
            for c in cursors[:pivot]:
                c[0] = bisect_left(c[1].items, goal, c[0])

    def leaks(self, text: str, threshold: float, least_question: float, least_answer: float) -> dict[int, tuple[float, float, float]]:
        """Verified items of one document: item number to (score, question overlap, answer overlap)."""
        words = prose_hashes(text)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == words)
        if not len(known):
            return {}
        at, step = at[known], self.longest
        # Any item lies whole in one passage of two steps: a word at position p is in passages p // step and the one before.
        rare = self.rare[at]
        home = known[rare] // step
        entries = np.unique(np.concatenate((home * len(self.terms) + at[rare], np.maximum(home - 1, 0) * len(self.terms) + at[rare])))
        out: dict[int, tuple[float, float, float]] = {}
        for k in self._promising(entries // len(self.terms), entries % len(self.terms), threshold).tolist():
            low, high = np.searchsorted(known, [k * step, (k + 2) * step])
            terms = np.unique(at[low:high])
            passage = words[k * step : (k + 2) * step]
            for item, score in self.search(terms.tolist(), threshold):
                _, question, answer, _ = self.items[item]
                asked, answered = overlap(question, passage), overlap(answer, passage)
                if asked >= least_question and answered >= least_answer:
                    out[item] = max(out.get(item, (0.0, 0.0, 0.0)), (score, asked, answered))
        return out


def _weighted_items(items: DataFrame) -> DataFrame:
    """item_id, text and its terms with BM25 weights from all items."""

    def terms(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for item, text in part.itertuples(index=False):
                hashes, counts = np.unique(prose_hashes(text), return_counts=True)
                yield pd.DataFrame({"item_id": item, "text": text, "term": hashes.view(np.int64), "n": counts, "words": counts.sum()})

    kind = items.schema["item_id"].dataType.simpleString()
    known = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    found = materialize(known.mapInPandas(terms, f"item_id {kind}, text string, term long, n long, words long"), "item-terms")
    n, mean = found.select("item_id", "text", "words").distinct().agg(F.count(F.lit(1)), F.avg("words")).first()
    frequency = found.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5)) * F.col("n") * (K1 + 1) / (F.col("n") + K1 * (1 - B + B * F.col("words") / (mean or 1.0)))
    weighted = found.join(frequency, "term").groupBy("item_id", "text").agg(F.map_from_entries(F.collect_list(F.struct("term", weight))).alias("weights"))
    return materialize(weighted, "items")


def find_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.6, least_question: float = 0.8, least_answer: float = 0.5, items_per_pass: int = 50_000
) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, score, question_overlap, answer_overlap."""
    spark = docs.sparkSession
    weighted = _weighted_items(items)
    passes = -(-weighted.count() // items_per_pass)
    doc_kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id")))
    schema = f"doc_id {doc_kind}, item_id {item_kind}, score double, question_overlap double, answer_overlap double"
    results = []
    for k in range(passes):
        rows = weighted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        if not rows:
            continue
        entries = [(r["item_id"], *map(prose_hashes, split_answer(r["text"])), {t % (1 << 64): w for t, w in r["weights"].items()}) for r in rows]
        shared = spark.sparkContext.broadcast(ItemIndex(entries))

        def search(parts: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = shared.value
            for part in parts:
                found = [(d, index.items[i][0], *scores) for d, text in part.itertuples(index=False) for i, scores in index.leaks(text, threshold, least_question, least_answer).items()]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        results.append(docs.select("doc_id", "text").where("text is not null").mapInPandas(search, schema))
    return reduce(DataFrame.unionByName, results) if results else spark.createDataFrame([], schema)


def drop_leaking(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no item is found, all columns unchanged; rows with a null doc_id stay."""
    leaking = materialize(find_leaks(docs, items).select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaking, "doc_id", "left_anti")
