"""Document quality learnt from preference pairs (a Bradley-Terry model on text measures)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.labelled import labelled_sample
from tidewater.llm.line_rules import SYMBOLS, measure_texts
from tidewater.llm.text_arrays import Texts, running, slices

THRESHOLD = 0.7
_UPPER, _DIGIT, _LETTER, _MARK = (np.zeros(256, bool) for _ in range(4))
_UPPER[65:91] = _DIGIT[48:58] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_MARK[list(b"!?;:=/\\@^~_{}[]()\"'+")] = True


def text_features(texts: Texts) -> np.ndarray:
    """One row of measures per text, none of which depends on its language or source."""
    m, (starts, ends, first) = measure_texts(texts), texts.spans()
    words, size = np.maximum(m["n_words"], 1), np.maximum(texts.ends - texts.starts, 1)

    def share(flags: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = running(flags)
        return (total[texts.ends] - total[texts.starts]) / of

    def word_share(flags: np.ndarray) -> np.ndarray:
        total = running(flags)
        return (total[first[1:]] - total[first[:-1]]) / words

    data = texts.data
    letters = np.maximum(share(_LETTER[data], np.ones(len(texts))), 1)
    last = data[ends - 1] if len(ends) else data[:0]
    columns = [
        m["word_chars"] / words / 10,
        share(_UPPER[data], letters),
        share(_DIGIT[data], size),
        share(SYMBOLS[data], size),
        share(_MARK[data], size),
        np.log1p(100 * share(SYMBOLS[data], size)),
        np.log1p(100 * share(_MARK[data], size)),
        word_share(_UPPER[data[starts]] if len(starts) else data[:0]),
        word_share(~_LETTER[last]),
        word_share(last == ord(".")),
        word_share(ends - starts == 1),
        m["n_dup_lines"] / words,
        m["n_repeat_words"] / words,
        share(data == 10, words),
        np.log1p(m["n_words"]) / 5,
        np.log1p(m["n_words"]) ** 2 / 25,
    ]
    return np.nan_to_num(np.stack(columns, 1).astype(np.float64))


@dataclass
class QualityModel:
    """A document's strength is ``weights`` times its standardised measures."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """0 to 1; a strength at the cut gives exactly the threshold."""
        strength = np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(strength + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def fit_pairs(features: np.ndarray, labels: np.ndarray, pairs: int = 200_000, seed: int = 7) -> QualityModel | None:
    """Fit on seeded pairs of a preferred (label 1) and another (label 0) document.

    The chance that a document is preferred is the logistic function of the difference in
    strength. The cut is the quantile of all strengths at the share of documents labelled 0.
    ``None`` without both labels, as there is then no pair to learn from.
    """
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(bad):
        return None
    mean, scale = features.mean(0), features.std(0) + 1e-6
    x = np.clip((features - mean) / scale, -8, 8)
    rng = np.random.default_rng(seed)
    difference = x[rng.choice(good, pairs)] - x[rng.choice(bad, pairs)]
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps on the convex loss
        p = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        gradient = difference.T @ (p - 1) / pairs + 1e-3 * weights
        curve = (difference * (p * (1 - p))[:, None]).T @ difference / pairs + 1e-3 * np.eye(len(weights))
        step = np.linalg.solve(curve, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    strength = x @ weights
    return QualityModel(mean, scale, weights, float(np.quantile(strength, len(bad) / len(labels))))


def fit_quality(documents: DataFrame, labels: DataFrame, learn_from: Column, sample_rows: int = 12_000) -> QualityModel | None:
    """A model of at most ``sample_rows`` labelled ``documents`` (``doc_id``, ``text``).

    ``learn_from`` selects the rows of ``labels`` (``doc_id``, ``quality``) that may be seen.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = pa.array(text_features(Texts(batch.column("text"))).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), rows], ["doc_id", "label", "x"])

    sample = labelled_sample(documents, labels, "quality", learn_from, sample_rows)
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = sample.mapInArrow(describe, f"doc_id {kind}, label int, x array<double>").toPandas().sort_values("doc_id")
    return fit_pairs(np.array(rows["x"].tolist()), rows["label"].to_numpy()) if len(rows) else None


def score_texts(model: QualityModel | None, column: pa.Array) -> np.ndarray:
    """Scores of a text column; 0.5 without a model."""
    return model.scores(text_features(Texts(column))) if model else np.full(len(column), 0.5)


def score_quality(
    documents: DataFrame, labels: DataFrame, learn_from: Column, doc_id: str = "doc_id", text: str = "text", sample_rows: int = 12_000
) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``documents``.

    The model sees the text alone; see ``fit_quality``. Null texts are scored as empty ones. Without labels, or with
    one label only, every document gets 0.5.
    """
    named = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    model = fit_quality(named, labels, learn_from, sample_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score_texts(model, batch.column("text")))], ["doc_id", "score"])

    scored = named.mapInArrow(score, f"doc_id {named.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good_documents(documents: DataFrame, labels: DataFrame, learn_from: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``documents`` whose score reaches the threshold, columns unchanged; all of them if no model can be fitted."""
    model = fit_quality(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), labels, learn_from)
    if model is None:
        return documents

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield batch.filter(pa.array(score_texts(model, batch.column(text)) >= THRESHOLD))

    return documents.mapInArrow(keep, documents.schema)
