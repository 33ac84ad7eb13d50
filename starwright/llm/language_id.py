"""Language identification with a small bidirectional recurrent network over bytes.

A text is read as UTF-8 bytes in windows.  Two gated recurrent layers, one from
each end, carry a few numbers along; at every byte their states together give a
probability for each language.  A document's probabilities are the mean over
all its bytes.  Gates are clipped lines rather than logistic curves, which keeps
the work per byte low, and whole texts are labelled, however long.

Training runs in numpy by backpropagation through time, on windows drawn from a
bounded number of labelled documents per language (``TRAIN_DOCS``), chosen by a
hash of their id.  Everything else about a model is a few kilobytes.

Defined cases: a text that is null or has no letter is ``und`` with score 0;
without any labelled document every text is ``und``; repeated rows get equal
results; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Labelled documents per language that a model learns from, at most.
TRAIN_DOCS = 400
WINDOW = 48
UNITS = 8


@dataclass
class Model:
    """Languages and weights.

    ``inputs`` holds what each byte adds, per direction and for update gate,
    reset gate and new state: (2, 3, 256, units).  ``recurrent`` does so for the
    state before: (2, 3, units, units).
    """

    languages: list[str]
    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]


def new_model(languages: list[str], seed: int = 1) -> Model:
    random = np.random.default_rng(seed)
    draw = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
    inputs = draw(2, 3, 256, UNITS, scale=0.3)
    inputs[:, :2] += 0.5  # gates start half open
    return Model(languages, inputs, draw(2, 3, UNITS, UNITS, scale=0.2), draw(len(languages), 2 * UNITS, scale=0.3), np.zeros((len(languages), 1), np.float32))


def _steps(length: int, direction: int) -> range:
    return range(length) if direction == 0 else range(length - 1, -1, -1)


def _states(model: Model, direction: int, windows: np.ndarray) -> np.ndarray:
    """State after each byte, (length, windows, units), read from the left (0) or the right (1)."""
    (update_in, reset_in, new_in), (update_by, reset_by, new_by) = model.inputs[direction], model.recurrent[direction]
    length, n = windows.shape
    out = np.empty((length, n, UNITS), np.float32)
    state = np.zeros((n, UNITS), np.float32)
    update, reset, new, carried = np.empty((4, n, UNITS), np.float32)
    # Whole arrays as limits: numpy compares them several times faster than single numbers.
    zero, one, minus = np.zeros_like(state), np.ones_like(state), -np.ones_like(state)
    for t in _steps(length, direction):
        for table, matrix, gate in ((update_in, update_by, update), (reset_in, reset_by, reset)):
            np.take(table, windows[t], axis=0, out=gate, mode="clip")
            gate += np.matmul(state, matrix, out=carried)
            np.minimum(np.maximum(gate, zero, out=gate), one, out=gate)
        np.take(new_in, windows[t], axis=0, out=new, mode="clip")
        np.matmul(state, new_by, out=carried)
        carried *= reset
        new += carried
        np.minimum(np.maximum(new, minus, out=new), one, out=new)
        new -= state
        new *= update
        state = np.add(state, new, out=out[t])
    return out


def _probabilities(model: Model, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Language probabilities at every byte: (languages, length, windows)."""
    length, n, _ = left.shape
    scores = model.output[:, :UNITS] @ left.reshape(-1, UNITS).T
    scores += model.output[:, UNITS:] @ right.reshape(-1, UNITS).T
    scores += model.bias
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores.reshape(-1, length, n)


def _gradients(model: Model, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean loss over all positions, by backpropagation through time."""
    length, n = windows.shape
    both = [_states(model, d, windows) for d in (0, 1)]
    p = _probabilities(model, *both)
    p[truth, :, np.arange(n)] -= 1
    p = p.reshape(len(p), -1) / (length * n)
    d_output = np.concatenate([p @ s.reshape(-1, UNITS) for s in both], axis=1)
    d_inputs, d_recurrent = np.zeros_like(model.inputs), np.zeros_like(model.recurrent)
    for direction, states in enumerate(both):
        tables, matrices = model.inputs[direction], model.recurrent[direction]
        d_states = (p.T @ model.output[:, direction * UNITS : (direction + 1) * UNITS]).reshape(length, n, UNITS)
        d_given = np.empty((length, 3, n, UNITS), np.float32)
        back = np.zeros((n, UNITS), np.float32)
        for t in reversed(_steps(length, direction)):
            before = t - 1 if direction == 0 else t + 1
            state = states[before] if 0 <= before < length else np.zeros_like(back)
            given, carried = tables[:, windows[t]], state @ matrices
            raw = given[:2] + carried[:2]
            update, reset = np.clip(raw, 0, 1)
            candidate = given[2] + reset * carried[2]
            d_state = d_states[t] + back
            d_new = d_state * update * (np.abs(candidate) < 1)
            d_given[t, 0] = d_state * (np.clip(candidate, -1, 1) - state)
            d_given[t, 1] = d_new * carried[2]
            d_given[t, :2] *= (raw > 0) & (raw < 1)
            d_given[t, 2] = d_new
            d_carried = d_given[t].copy()
            d_carried[2] *= reset
            d_recurrent[direction] += state.T @ d_carried
            back = d_state * (1 - update) + (d_carried @ matrices.transpose(0, 2, 1)).sum(axis=0)
        for gate in range(3):
            for unit in range(UNITS):
                d_inputs[direction, gate, :, unit] = np.bincount(windows.ravel(), d_given[:, gate, :, unit].ravel(), 256)
    return [d_inputs, d_recurrent, d_output, p.sum(axis=1, keepdims=True)]


def fit(texts: list[bytes], languages: list[str], steps: int = 200, batch: int = 192, rate: float = 0.02, seed: int = 1) -> Model:
    """A model from equally long windows of text and their languages."""
    model = new_model(sorted(set(languages)), seed)
    windows = np.frombuffer(b"".join(texts), np.uint8).reshape(len(texts), -1)
    truth = np.searchsorted(model.languages, languages)
    random = np.random.default_rng(seed)
    rows = [np.flatnonzero(truth == k) for k in range(len(model.languages))]
    mean = [np.zeros_like(x) for x in model.parameters()]
    square = [np.zeros_like(x) for x in model.parameters()]
    for step in range(1, steps + 1):
        picked = np.concatenate([random.choice(r, -(-batch // len(rows))) for r in rows])  # languages in equal parts
        gradients = _gradients(model, np.ascontiguousarray(windows[picked].T), truth[picked])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for x, g, m, s in zip(model.parameters(), gradients, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            x -= pace * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def _cut(text: bytes, window: int) -> tuple[list[bytes], list[int]]:
    """Windows over the whole text and how many bytes of each are not in the one before."""
    n = len(text)
    if n <= window:
        return [text.ljust(window)], [n]
    starts = [*range(0, n - window, window), n - window]
    return [text[s : s + window] for s in starts], [window] * (len(starts) - 1) + [n - window - starts[-2]]


def document_probabilities(model: Model, texts: list[bytes], window: int = WINDOW, at_once: int = 2048) -> np.ndarray:
    """Mean language probabilities over all bytes of each text: (texts, languages)."""
    total, sizes = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    pieces: list[bytes] = []
    owners: list[int] = []
    fresh: list[int] = []

    def settle() -> None:
        read = np.ascontiguousarray(np.frombuffer(b"".join(pieces), np.uint8).reshape(len(pieces), window).T)
        p = _probabilities(model, _states(model, 0, read), _states(model, 1, read))
        sums = p.sum(axis=1)
        for k in np.flatnonzero(np.array(fresh) < window):  # a short text counts from its start, a last window from its end
            sums[:, k] = p[:, : fresh[k], k].sum(axis=1) if len(texts[owners[k]]) <= window else p[:, window - fresh[k] :, k].sum(axis=1)
        np.add.at(total, owners, sums.T)
        np.add.at(sizes, owners, fresh)

    for n, text in enumerate(texts):
        cut, new = _cut(text, window)
        for at in range(0, len(cut), at_once):
            pieces += cut[at : at + at_once]
            fresh += new[at : at + at_once]
            owners += [n] * len(cut[at : at + at_once])
            if len(pieces) >= at_once:
                settle()
                pieces, owners, fresh = [], [], []
    if pieces:
        settle()
    return total / np.maximum(sizes, 1)[:, None]


def train(labelled: DataFrame, docs_per_language: int = TRAIN_DOCS, windows_per_doc: int = 4) -> Model | None:
    """Learns from columns ``text`` and ``lang``; None if no row has both."""
    known = labelled.where("lang is not null and octet_length(text) > 0").select("doc_id", "lang", "text")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    few = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= docs_per_language).select("doc_id").distinct()

    def drawn(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for lang, text in part[["lang", "text"]].itertuples(index=False):
                spare = max(len(text) - WINDOW, 0)
                rows += [(lang, text[at : at + WINDOW].ljust(WINDOW)) for at in {spare * k // max(windows_per_doc - 1, 1) for k in range(windows_per_doc)}]
            yield pd.DataFrame(rows, columns=["lang", "text"])

    sample = known.withColumn("text", F.col("text").cast("binary")).join(F.broadcast(few), "doc_id")
    rows = sorted((r["lang"], bytes(r["text"])) for r in sample.mapInPandas(drawn, "lang string, text binary").collect())
    return fit([t for _, t in rows], [lang for lang, _ in rows]) if rows else None


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """One row per document: doc_id, lang_pred and score, the pooled probability of that language."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    names = np.array(model.languages, object)

    def labelled(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": UNKNOWN, "score": 0.0})
            read = np.flatnonzero(part["text"].notna())
            if len(read):
                p = document_probabilities(model, part["text"].iloc[read].tolist())
                out.iloc[read, 1] = names[p.argmax(axis=1)]
                out.iloc[read, 2] = np.clip(p.max(axis=1), 0, 1)
            yield out

    text = F.when(has_letter(F.col("text")), F.col("text")).cast("binary")
    return docs.select("doc_id", text.alias("text")).mapInPandas(labelled, f"doc_id {kind}, lang_pred string, score double")
