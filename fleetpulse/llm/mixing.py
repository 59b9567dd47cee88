"""Mix a corpus to target weights when documents belong to domains only by degree.

A classifier learnt from a labelled table gives each document a probability for every
domain. Each document then gets a nonnegative rate, the expected number of times it is
used. Rates minimise the squared distance between the expected tokens of each domain and
its target, by projected gradient steps that begin at the same rate for all. The distance
is measured so that a full step is always safe: by the inverse of the domains' covariance
over all tokens. A step is one number for each domain, so only those pass through the
driver, and documents with equal probabilities keep equal rates.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import stored
from fleetpulse.llm.words import mix, slices, split_words, text_bytes

PAIR_SLOTS = 1024  # hashed byte pairs, next to the 256 bytes themselves
FEATURES = 256 + PAIR_SLOTS
FIT_STEPS = 300
RIDGE = 1e-3


def features(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of bytes and of hashed byte pairs in each text."""
    data, offsets = text_bytes(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets)) * FEATURES
    found = np.bincount(row + data, minlength=len(texts) * FEATURES)
    if len(data) > 1:
        table = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(PAIR_SLOTS)).astype(np.int64) + 256
        pair = table[data[:-1].astype(np.int64) << 8 | data[1:]]
        inside = row[:-1] == row[1:]
        found += np.bincount((row[:-1] + pair)[inside], minlength=len(found))
    found = found.reshape(len(texts), FEATURES)
    return np.sqrt(found / np.maximum(np.diff(offsets), 1)[:, None]).astype(np.float32)


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            yield pa.RecordBatch.from_arrays([
                part.column("domain"), pa.array([x.tobytes() for x in features(part.column("text"))], pa.binary()),
            ], names=["domain", "features"])


@dataclass
class Classifier:
    """Softmax regression over standardised features; the last row of weights is the intercept."""

    domains: list[str]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        if not self.domains:
            return np.zeros((len(x), 0))
        z = ((x - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1]
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)


def fit(labelled: DataFrame, sample_documents: int = 4_000) -> Classifier:
    """Learn from the columns text and domain, on about ``sample_documents`` rows.

    The rows are chosen by a hash of the text. Rows with a null are left out. Without any
    other, the classifier knows no domains.
    """
    labelled = labelled.select("text", F.col("domain").cast("string")).dropna()
    share = min(1.0, sample_documents / max(labelled.count(), 1))
    sample = (labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * share)
              .mapInArrow(_sampled, "domain string, features binary").orderBy("domain", "features").toArrow())
    if not sample.num_rows:
        return Classifier([], np.zeros(FEATURES), np.ones(FEATURES), np.zeros((FEATURES + 1, 0)))
    domains, label = np.unique(sample.column("domain").to_pylist(), return_inverse=True)
    x = np.frombuffer(b"".join(sample.column("features").to_pylist()), np.float32).reshape(-1, FEATURES)
    mean, scale = x.mean(0), x.std(0) + 1e-2
    design = np.hstack([(x - mean) / scale, np.ones((len(x), 1), np.float32)])
    truth = np.eye(len(domains), dtype=np.float32)[label]
    # Nesterov's method; the step is the inverse of the loss's largest curvature.
    v = np.ones(design.shape[1], np.float32)
    for _ in range(20):
        v = design.T @ (design @ v)
        top = np.linalg.norm(v)
        v /= top
    step = 1 / (top / 2 / len(x) + RIDGE)
    weights = ahead = np.zeros((design.shape[1], len(domains)), np.float32)
    for i in range(FIT_STEPS):
        z = design @ ahead
        p = np.exp(z - z.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        new = ahead - step * (design.T @ (p - truth) / len(x) + RIDGE * ahead)
        ahead, weights = new + i / (i + 3) * (new - weights), new
    return Classifier(domains.tolist(), mean, scale, weights)


def _classify(model: Classifier, keep_text: bool):
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                p = model.probabilities(features(part.column("text"))).astype(float)
                columns = {c: part.column(c) for c in part.schema.names if keep_text or c != "text"}
                offsets = pa.array(np.arange(len(p) + 1, dtype=np.int32) * p.shape[1])
                columns["domain_probability"] = pa.ListArray.from_arrays(offsets, pa.array(p.ravel()))
                columns["n_tokens"] = pa.array(split_words(part.column("text")).counts)
                yield pa.RecordBatch.from_pydict(columns)
    return classify


def _matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    p = batch.column("domain_probability")
    return p.flatten().to_numpy().reshape(len(p), -1), batch.column("n_tokens").to_numpy().astype(float)


def rates(p: np.ndarray, start: float, steps: list[np.ndarray]) -> np.ndarray:
    """Each document's rate after the steps taken so far."""
    rate = np.full(len(p), start)
    for step in steps:
        rate = np.maximum(0, rate - p @ step)
    return rate


def _totals(start: float, steps: list[np.ndarray]):
    """Expected tokens of each domain, and the domains' covariance over the tokens in use."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                p, n = _matrix(batch)
                sums = np.concatenate([p.T @ (rates(p, start, steps) * n), (p.T @ (p * n[:, None])).ravel()])
                yield pa.RecordBatch.from_pydict({"i": pa.array(np.arange(len(sums))), "x": pa.array(sums)})
    return totals


def _rated(start: float, steps: list[np.ndarray]):
    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = {c: batch.column(c) for c in batch.schema.names}
                p, n = _matrix(batch)
                columns["rate"] = pa.array(np.where(n > 0, rates(p, start, steps), 0.0))
                yield pa.RecordBatch.from_pydict(columns)
    return rated


def mix_to_targets(docs: DataFrame, model: Classifier, targets: dict[str, float], token_budget: int | None = None,
                   tolerance: float = 1e-3, most_steps: int = 200, keep_text: bool = False) -> DataFrame:
    """The documents with domain_probability, n_tokens and rate added; text only with ``keep_text``.

    ``targets`` gives each domain's weight; domains it does not name get 0, and weights are
    scaled to sum to 1. ``token_budget`` is the number of tokens of the mix, by default
    that of the documents. Steps end when all domains are within ``tolerance`` of the
    budget, when they no longer change anything, or after ``most_steps``. If no rates reach
    the targets, the nearest mix is returned. Texts that are null or have no words get
    rate 0. Repeated rows get equal rates. If the model knows no domains, all texts are used
    alike. ``domain_probability`` follows the order of
    ``model.domains``. Columns of the input named like an added one are replaced.
    """
    docs = docs.drop("domain_probability", "n_tokens", "rate")
    kept = (docs if keep_text else docs.drop("text")).withColumns({"domain_probability": F.lit(None).cast("array<double>"),
                                          "n_tokens": F.lit(0).cast("long")}).schema
    table = stored(docs.mapInArrow(_classify(model, keep_text), kept), "domain-probabilities")
    tokens = table.agg(F.sum("n_tokens")).first()[0] or 0
    weight = np.array([max(targets.get(d, 0.0), 0.0) for d in model.domains])
    if model.domains and not weight.sum():
        raise ValueError(f"targets name none of the domains {model.domains}")
    budget = token_budget or tokens
    target, start, steps, last = weight / max(weight.sum(), 1e-300) * budget, budget / max(tokens, 1), [], np.inf
    while tokens and model.domains and len(steps) < most_steps:
        sums = table.select("domain_probability", "n_tokens").mapInArrow(_totals(start, steps), "i long, x double")
        sums = np.array([r.x for r in sums.groupBy("i").agg(F.sum("x").alias("x")).orderBy("i").collect()])
        k = len(target)
        away = sums[:k] - target
        error = np.abs(away).max() / budget
        if error <= tolerance or abs(last - error) < tolerance * error / 100:
            break
        last = error
        steps.append(np.linalg.pinv(sums[k:].reshape(k, k), rcond=1e-9) @ away)
    schema = table.withColumn("rate", F.lit(0.0)).schema
    return table.mapInArrow(_rated(start, steps), schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
