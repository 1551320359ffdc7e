"""Toxicity scores from a factorisation machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.labelled import labelled_sample
from tidewater.llm.text_arrays import NOT_LETTER, U64, Texts, owned, slices

THRESHOLD = 0.7
STEM_BYTES = 5
MIN_Z = 4
#: Terms that are also tried in pairs, and how much more than its terms alone a pair must tell.
PAIRED_TERMS, PAIR_Z = 2048, 8
_FILTER_BITS = 20


def text_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of all texts, and the text of each.

    Terms are the runs of letters, in lower case for A-Z, and the first bytes of longer ones:
    a stem stands for its endings, most of which a sample of labelled texts never shows.
    """
    starts, ends, first = texts.spans(NOT_LETTER)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    long = ends - starts > STEM_BYTES
    both = np.concatenate((starts, starts[long])), np.concatenate((ends, starts[long] + STEM_BYTES))
    return texts.hashes(*both, lower=True), np.concatenate((owner, owner[long]))


@dataclass
class FactorisationMachine:
    """``bias + sum w_i + sum over pairs <v_i, v_j>`` over the known terms that a text has."""

    terms: np.ndarray  # sorted hashes
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def __post_init__(self) -> None:
        self.likely = np.zeros(1 << _FILTER_BITS, bool)
        self.likely[self.terms >> U64(64 - _FILTER_BITS)] = True

    def known(self, terms: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``self.terms`` and their texts, each pair once."""
        maybe = np.flatnonzero(self.likely[terms >> U64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.terms, terms[maybe]), len(self.terms) - 1)
        exact = self.terms[at] == terms[maybe]
        pairs = np.unique(owner[maybe[exact]] * len(self.terms) + at[exact])
        return pairs % len(self.terms), pairs // len(self.terms)

    def scores(self, terms: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        at, text = self.known(terms, owner)
        total = self.bias + np.bincount(text, self.weights[at], minlength=n)
        for v in self.factors.T:
            total += (np.bincount(text, v[at], minlength=n) ** 2 - np.bincount(text, v[at] ** 2, minlength=n)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def z_scores(ones: np.ndarray, zeros: np.ndarray, n1: int, n0: int) -> np.ndarray:
    """How surely something is more, or less, frequent among ``n1`` toxic texts than among ``n0`` clean ones."""
    both = (ones + zeros + 1) / (n1 + n0 + 2)
    return (ones / n1 - zeros / n0) / np.sqrt(both * (1 - both) * (1 / n1 + 1 / n0))


def paired_terms(at: np.ndarray, owner: np.ndarray, labels: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Terms that tell the labels apart together with another one, though hardly alone.

    The most frequent ``PAIRED_TERMS`` that not nearly every text has are counted in pairs, by matrix products.
    """
    counts = np.bincount(at, minlength=len(z))
    frequent = np.argsort(-np.where(counts < 0.9 * len(labels), counts, 0), kind="stable")[:PAIRED_TERMS]
    place = np.full(len(z), -1)
    place[frequent] = np.arange(len(frequent))
    known = place[at] >= 0
    x = np.zeros((len(labels), len(frequent)), np.float32)
    x[owner[known], place[at[known]]] = 1
    toxic, clean = x[labels == 1], x[labels == 0]
    pairs = np.abs(z_scores(toxic.T @ toxic, clean.T @ clean, len(toxic), len(clean)))
    own = np.abs(z[frequent])
    return frequent[(pairs - np.maximum(own[:, None], own[None, :])).max(1) >= PAIR_Z]


def fit_machine(
    terms: list[np.ndarray], labels: np.ndarray, n_terms: int = 512, rank: int = 4, steps: int = 300, seed: int = 7
) -> FactorisationMachine | None:
    """Fit by Adam on the logistic loss, both labels weighing the same.

    ``terms`` has each text's distinct term hashes. The terms whose presence tells the labels
    apart best (by the z score of their frequencies, ``MIN_Z`` at least) take part, and so do those of ``paired_terms``. ``None``
    without both labels or such terms.
    """
    if not 0 < labels.sum() < len(labels):
        return None
    owner = np.repeat(np.arange(len(terms)), [len(x) for x in terms])
    names, at = np.unique(np.concatenate(terms), return_inverse=True)
    ones = labels[owner] == 1
    n1, n0 = labels.sum(), len(labels) - labels.sum()
    z = z_scores(np.bincount(at[ones], minlength=len(names)), np.bincount(at[~ones], minlength=len(names)), n1, n0)
    best = np.argsort(-np.abs(z), kind="stable")[:n_terms]
    best = np.union1d(best[np.abs(z[best]) >= MIN_Z], paired_terms(at, owner, labels, z)).astype(np.int64)
    if not len(best):
        return None
    place = np.full(len(names), -1)
    place[best] = np.arange(len(best))
    x = np.zeros((len(terms), len(best)), np.float32)
    x[owner[place[at] >= 0], place[at][place[at] >= 0]] = 1
    rng = np.random.default_rng(seed)
    w = np.zeros(len(best) + 1, np.float32)
    v = rng.normal(0, 0.01, (len(best), rank)).astype(np.float32)
    share = np.where(labels == 1, 0.5 / n1, 0.5 / n0).astype(np.float32)
    moments = [np.zeros_like(a) for a in (w, w, v, v)]
    for step in range(1, steps + 1):
        sums = x @ v
        total = w[0] + x @ w[1:] + (sums**2 - x @ v**2).sum(1) / 2
        error = share * (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels)
        pull = x.T @ error
        gradients = (
            np.concatenate(([error.sum()], pull + 1e-4 * w[1:])).astype(np.float32),
            x.T @ (error[:, None] * sums) - pull[:, None] * v + 1e-4 * v,
        )
        for k, (value, g) in enumerate(zip((w, v), gradients, strict=True)):
            moments[2 * k] = 0.9 * moments[2 * k] + 0.1 * g
            moments[2 * k + 1] = 0.99 * moments[2 * k + 1] + 0.01 * g**2
            value -= 0.05 * (moments[2 * k] / (1 - 0.9**step)) / (np.sqrt(moments[2 * k + 1] / (1 - 0.99**step)) + 1e-6)
    # The threshold lies midway between the highest clean and the lowest toxic texts of the sample.
    sums = x @ v
    total = x @ w[1:] + (sums**2 - x @ v**2).sum(1) / 2
    cut = (np.quantile(total[labels == 0], 0.999) + np.quantile(total[labels == 1], 0.01)) / 2
    return FactorisationMachine(names[best], float(np.log(THRESHOLD / (1 - THRESHOLD)) - cut), w[1:].astype(float), v.astype(float))


def score_toxicity(
    documents: DataFrame, labels: DataFrame, learn_from: Column, doc_id: str = "doc_id", text: str = "text", sample_rows: int = 8_000
) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``documents``.

    The model sees the text alone. It is fitted on at most ``sample_rows`` labelled documents, of the
    rows of ``labels`` (``doc_id``, ``toxic``) that ``learn_from`` selects. Null texts are scored as empty
    ones; unlabelled or one-sided labels give every document 0.
    """
    named = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = named.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            terms, owner = text_terms(Texts(batch.column("text")))
            _, once = np.unique(owned(terms, owner), return_index=True)
            once = once[np.argsort(owner[once], kind="stable")]
            parts = np.split(terms[once], np.searchsorted(owner[once], np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array([x.tobytes() for x in parts], pa.binary())], ["doc_id", "label", "terms"])

    sample = labelled_sample(named, labels, "toxic", learn_from, sample_rows)
    rows = sample.mapInArrow(describe, f"doc_id {kind}, label int, terms binary").toPandas().sort_values("doc_id")
    model = fit_machine([np.frombuffer(x, U64) for x in rows["terms"]], rows["label"].to_numpy()) if len(rows) else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n = batch.num_rows
            scores = model.scores(*text_terms(Texts(batch.column("text"))), n) if model else np.zeros(n)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = named.mapInArrow(score, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
