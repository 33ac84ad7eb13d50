"""Toxicity scores from a small convolutional network over words.

A word is looked up by its hash in a table of short vectors, together with its
first letters, so that unseen endings of a known word still count; words that
training has not met are zero.  Filters of
several widths slide over the words of the whole text, the strongest response of
each filter is kept, and a weighted sum of these says how toxic the text is.

How strong a response must be differs between languages.  The same hashed words
tell the language of a text, and each language's threshold is set on documents that
the network scoring them has not seen.  A score is 0.5 at the threshold.

Training runs in numpy on a bounded number of labelled documents (``TRAIN_DOCS`` of
each class, up to ``TRAIN_BYTES`` each), chosen by a hash of their id.

Defined cases: null and empty texts score like a text without a known word; without
labels of both classes all scores are 0; repeated rows get equal results; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.columns import unit_hash
from starwright.llm.words import PUNCTUATION, word_hashes, word_spans

#: Labelled documents per class that a model learns from, at most, and the longest text among them.
TRAIN_DOCS, TRAIN_BYTES = 3000, 10_000
UNITS, FILTERS, WIDTHS = 8, 6, (1, 2, 3)
STEM = 6
#: Share of words hidden in training, so that a text's other words are learned as well.
HIDDEN = 0.5
FOLDS = 3
#: Toxic documents a language needs for a threshold of its own.
CALIBRATED_BY = 20
SEGMENT = 50_000


@dataclass
class Model:
    """Weights of the network, and how texts are calibrated.

    ``known`` holds the sorted hashes of the words that the network knows.  Row 0 of
    ``words``, (1 + known, units), and of ``language_of_word``, log frequencies (1 + known,
    languages), stands for all others.  ``filters`` has a (width, units, filters) per width; ``thresholds``
    are those of the languages and, last, of texts without a known word.
    """

    known: np.ndarray
    words: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    base: np.ndarray
    language_of_word: np.ndarray
    thresholds: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.bias, self.output, self.base]


def new_model(known: np.ndarray, seed: int = 1) -> Model:
    random = np.random.default_rng(seed)
    draw = lambda *shape: (random.standard_normal(shape) * 0.3).astype(np.float32)
    count = FILTERS * len(WIDTHS)
    words = np.zeros((1 + len(known), UNITS), np.float32)
    filters = [draw(w, UNITS, FILTERS) for w in WIDTHS]
    return Model(known, words, filters, np.full(count, 0.1, np.float32), draw(count), np.zeros(1, np.float32), np.zeros((len(words), 0)), np.zeros(1))


def text_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of a text and of their first letters: (2, words)."""
    data = (text or "").lower().encode()
    starts, ends = word_spans(data, PUNCTUATION)
    return np.stack([word_hashes(data, starts, ends), word_hashes(data, starts, np.minimum(ends, starts + STEM))])


def numbered(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Row of each hash in the tables of a model, 0 if it is not known."""
    at = np.searchsorted(known, hashes)
    found = np.append(known, np.uint64(0))[at] == hashes
    return np.where(found & (at < len(known)), at + 1, 0).astype(np.int32)


def _padded(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words in one row with gaps between documents, and where filters start in each: from the first word to one behind the last."""
    gap = np.zeros((2, max(WIDTHS)), np.int32)
    sizes = np.array([d.shape[1] for d in docs])
    starts = np.cumsum(sizes + gap.shape[1]) - sizes - gap.shape[1]
    return np.concatenate([x for d in docs for x in (d, gap)], axis=1), starts, starts + sizes + 1


def _responses(model: Model, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Every filter at every word, (filters of all widths, words); 0 outside the given ranges."""
    vectors = model.words[words[0]]
    vectors += model.words[words[1]]
    parts = np.concatenate([part for filters in model.filters for part in filters], axis=1).T @ vectors.T
    out = np.repeat(model.bias[:, None], len(vectors), axis=1)
    row = 0
    for n, width in enumerate(WIDTHS):
        for k in range(width):
            out[n * FILTERS : (n + 1) * FILTERS, : len(vectors) - k] += parts[row : row + FILTERS, k:]
            row += FILTERS
    np.maximum(out, 0, out=out)
    behind = np.append(starts[1:], len(vectors)) - ends
    out[:, np.repeat(ends, behind) + np.arange(behind.sum()) - np.repeat(np.cumsum(behind) - behind, behind)] = 0
    return out


def raw_scores(model: Model, docs: list[np.ndarray]) -> np.ndarray:
    """The network's output before calibration.  Long texts are read in overlapping segments."""
    if not docs:
        return np.zeros(0, np.float32)
    lap = max(WIDTHS) - 1
    segments = [(n, d[:, at : at + SEGMENT + lap]) for n, d in enumerate(docs) for at in range(0, max(d.shape[1], 1), SEGMENT)]
    sizes = np.cumsum([s.shape[1] for _, s in segments]) // SEGMENT
    strongest = np.zeros((len(docs), len(model.output)), model.output.dtype)
    for part in np.split(np.arange(len(segments)), np.flatnonzero(np.diff(sizes)) + 1):
        some = [segments[n] for n in part]
        words, starts, ends = _padded([s for _, s in some])
        ends = np.minimum(ends, starts + SEGMENT + (ends - starts <= SEGMENT + 1))  # words shared with the next segment are judged there
        found = np.maximum.reduceat(_responses(model, words, starts, ends), starts, axis=1)
        np.maximum.at(strongest, [n for n, _ in some], found.T)
    return strongest @ model.output + model.base


def gradients(model: Model, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, truth: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Gradients of the mean loss: of the parameters, and of the words whose rows come with them.

    Only the word at which a filter responds most passes a gradient on.
    """
    responses = _responses(model, words, starts, ends)
    strongest = np.maximum.reduceat(responses, starts, axis=1)
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, words.shape[1])))
    row, column = np.nonzero(responses == np.take(strongest, owner, axis=1))
    _, first = np.unique(row * len(starts) + owner[column], return_index=True)
    at, strongest = column[first].reshape(strongest.shape).T, strongest.T
    error = (1 / (1 + np.exp(-(strongest @ model.output + model.base))) - truth) / len(truth)
    back = error[:, None] * model.output * (strongest > 0)
    d_filters = [np.zeros_like(f) for f in model.filters]
    rows, d_words = [], []
    for n, filters in enumerate(model.filters):
        mine = slice(n * FILTERS, (n + 1) * FILTERS)
        for k in range(len(filters)):
            seen = words[:, np.minimum(at[:, mine] + k, words.shape[1] - 1)]
            d_filters[n][k] = np.einsum("df,dfu->uf", back[:, mine], model.words[seen].sum(axis=0))
            d_word = back[:, mine, None] * filters[k].T
            rows += [seen[0].ravel(), seen[1].ravel()]
            d_words += [d_word.reshape(-1, UNITS)] * 2
    changed, where = np.unique(np.concatenate(rows), return_inverse=True)
    total = np.stack([np.bincount(where, column, len(changed)) for column in np.concatenate(d_words).T], axis=1)
    total[changed == 0] = 0  # unknown words stay at zero
    return [*d_filters, back.sum(axis=0), strongest.T @ error, error.sum(keepdims=True)], changed, total


def fit_network(known: np.ndarray, docs: list[np.ndarray], toxic: np.ndarray, steps: int = 200, batch: int = 128, rate: float = 0.02, seed: int = 1) -> Model:
    """A network without calibration from the numbered words of texts and their labels."""
    model = new_model(known, seed)
    random = np.random.default_rng(seed)
    classes = [np.flatnonzero(toxic == k) for k in (0, 1)]
    weights = [*model.parameters(), model.words]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        picked = np.concatenate([random.choice(rows, batch // 2) for rows in classes])  # both classes in equal parts
        words, starts, ends = _padded([docs[i] for i in picked])
        words = words * (random.random(words.shape[1]) >= HIDDEN)
        of_weights, changed, of_words = gradients(model, words, starts, ends, toxic[picked])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        rows = [slice(None)] * len(of_weights) + [changed]
        for w, g, m, s, r, least in zip(weights, [*of_weights, of_words], mean, square, rows, [1e-8] * len(of_weights) + [1e-4]):
            m[r] += 0.1 * (g - m[r])
            s[r] += 0.01 * (g * g - s[r])
            w[r] -= pace * (m[r] / (1 - 0.9**step)) / (np.sqrt(s[r] / (1 - 0.99**step)) + least)
    return model


def _threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """Where the share of toxic texts missed and twice the share of clean texts caught add up to the least."""
    order = np.argsort(scores)
    missed = np.concatenate([[0], np.cumsum(toxic[order] == 1)]) / max((toxic == 1).sum(), 1)
    caught = 1 - np.concatenate([[0], np.cumsum(toxic[order] == 0)]) / max((toxic == 0).sum(), 1)
    limits = np.concatenate([scores[order[:1]] - 1, (scores[order[1:]] + scores[order[:-1]]) / 2, scores[order[-1:]] + 1])
    return float(limits[(missed + 2 * caught).argmin()])


def _languages(model: Model, docs: list[np.ndarray]) -> np.ndarray:
    """Number of each text's likeliest language; the one after the last for texts without a known word."""
    sums = [model.language_of_word[d[0]].sum(axis=0) for d in docs]
    return np.array([s.argmax() if d[0].any() and len(s) else len(s) for s, d in zip(sums, docs)], np.int64)


def fit(texts: list[str], toxic: np.ndarray, languages: list[str | None], seed: int = 1) -> Model:
    """A calibrated model, which knows the words of two texts or more.  ``languages`` are only used to set thresholds."""
    hashes = [text_hashes(t) for t in texts]
    known, count = np.unique(np.concatenate([np.unique(h) for h in hashes]), return_counts=True)
    known = known[count > 1]
    docs = [numbered(known, h) for h in hashes]
    model = fit_network(known, docs, toxic, seed=seed)
    names = sorted({x for x in languages if x})
    counts = np.full((1 + len(known), len(names)), 0.1, np.float32)
    for d, language in zip(docs, languages):
        if language:
            np.add.at(counts[:, names.index(language)], d[0], 1)
    model.language_of_word = np.log(counts / counts.sum(axis=0))
    model.language_of_word[0] = 0
    # Every document is scored by a network that has learned from other folds.
    fold = np.random.default_rng(seed).permutation(len(docs)) % FOLDS
    scores = np.zeros(len(docs))
    for k in range(FOLDS):
        seen, unseen = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
        if len(unseen) and len(set(toxic[seen])) == 2:
            scores[unseen] = raw_scores(fit_network(known, [docs[i] for i in seen], toxic[seen], seed=seed), [docs[i] for i in unseen])
    common = _threshold(scores, toxic)
    model.thresholds = np.full(len(names) + 1, common)
    spoken = _languages(model, docs)
    for k in range(len(names)):
        if (toxic[spoken == k] == 1).sum() >= CALIBRATED_BY and (toxic[spoken == k] == 0).any():
            model.thresholds[k] = _threshold(scores[spoken == k], toxic[spoken == k])
    return model


def score(model: Model, texts: list[str | None]) -> np.ndarray:
    """Toxicity of each text between 0 and 1; 0.5 is the threshold of its language."""
    docs = [numbered(model.known, text_hashes(t)) for t in texts]
    return 1 / (1 + np.exp(np.clip(model.thresholds[_languages(model, docs)] - raw_scores(model, docs), -50, 50)))


def train(docs: DataFrame, labels: DataFrame, docs_per_class: int = TRAIN_DOCS) -> Model | None:
    """Learns from ``text`` and ``lang`` of documents and ``toxic`` (1 or 0) of labels with the same ``doc_id``.

    None unless both classes occur.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    # A limit on a hash of the id leaves about a quarter more than needed, as long texts are passed over.
    limit = F.when(F.col("toxic") == 1, 1.25 * docs_per_class / counts[1]).otherwise(1.25 * docs_per_class / counts[0])
    few = known.where(unit_hash("doc_id") < limit).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    # The labels broadcast here are bounded by docs_per_class.  One row is taken of a repeated id.
    texts = docs.where(F.octet_length("text") <= TRAIN_BYTES).select("doc_id", "lang", "text").join(F.broadcast(few), "doc_id")
    rows = texts.groupBy("doc_id").agg(F.min(F.struct("text", "lang", "toxic")).alias("row")).select(unit_hash("doc_id").alias("turn"), "row.*").collect()
    rows.sort(key=lambda r: r["turn"])
    rows = [r for toxic in (0, 1) for r in [r for r in rows if r["toxic"] == toxic][:docs_per_class]]
    if len({r["toxic"] for r in rows}) < 2:
        return None
    return fit([r["text"] for r in rows], np.array([r["toxic"] for r in rows]), [r["lang"] for r in rows])


def score_documents(docs: DataFrame, model: Model | None) -> DataFrame:
    """One row per document: doc_id and score, the higher the more toxic."""
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    def scored(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part["text"].where(part["text"].notna(), None).tolist()
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": score(model, texts)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scored, f"doc_id {kind}, score double")
