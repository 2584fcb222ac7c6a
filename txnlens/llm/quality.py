"""Quality classifier: learned vectors of hashed words and character n-grams, averaged per text, under a softmax.

The model is trained with stochastic gradient descent in numpy on a bounded sample of labelled texts. To score a
text, the two softmax rows are folded into one number per vector, so that scoring only looks up and averages numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.llm.batches import map_batches, ragged, slices, texts
from txnlens.llm.samples import fold, labelled_texts

BITS = 16  # hash space of the vectors
REPEAT = 0  # the vector shared by all word triples that the text has said before
POWERS = np.cumprod(np.full(64, 0x5851F42D4C957F2D, np.uint64))
SLICE_CHARS = 1 << 19
VECTOR_RATE = 20.0  # each vector sees a small share of the gradient, as a text averages thousands of them


@dataclass(frozen=True)
class QualityModel:
    """Log-odds of label 1 that each vector adds, and those of an empty text."""

    weights: np.ndarray
    bias: float


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the hash space, sparing the repeat vector."""
    return (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int32) | 1


def features(batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Vector numbers of all texts, one text after the other, and how many each has: one per character triple, per
    word, and per word triple (all repeated triples of a text share one vector)."""
    raw = [t.encode() for t in batch]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    flat = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint64)
    doc = np.repeat(np.arange(len(raw), dtype=np.int32), sizes)
    if not len(flat):
        return np.zeros(0, np.int32), sizes
    inside = doc[2:] == doc[:-2]
    chars = _mix(flat[:-2] | flat[1:-1] << np.uint64(8) | flat[2:] << np.uint64(16))[inside]
    blank = flat <= 32
    begins = ~blank
    begins[1:] &= blank[:-1] | (doc[1:] != doc[:-1])
    start = np.flatnonzero(begins)
    word_doc = doc[start]
    # A word's hash is a sum over its bytes, weighted by their place.
    word_of = np.maximum(np.cumsum(begins) - 1, 0)
    place = np.arange(len(flat)) - (start[word_of] if len(start) else 0)
    value = np.where(blank, np.uint64(0), (flat + np.uint64(977)) * POWERS[place % len(POWERS)])
    word = np.add.reduceat(value, start) if len(start) else np.zeros(0, np.uint64)
    triple = word[:-2] * np.uint64(0xD6E8FEB86659FD93) + word[1:-1] * np.uint64(0xA0761D6478BD642F) + word[2:]
    triple = triple[word_doc[2:] == word_doc[:-2]]
    triple_doc = word_doc[2:][word_doc[2:] == word_doc[:-2]]
    _, first = np.unique(triple ^ triple_doc.astype(np.uint64) * np.uint64(0xE7037ED1A0B428DB), return_index=True)
    said = np.full(len(triple), REPEAT, np.int32)
    said[first] = _mix(triple[first])
    owner = np.concatenate([doc[2:][inside], word_doc, triple_doc])
    order = np.argsort(owner.astype(np.uint16) if len(raw) < 1 << 16 else owner, kind="stable")
    return np.concatenate([chars, _mix(word), said])[order], np.bincount(owner, minlength=len(raw))


def features_in_slices(sample: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``features`` of many texts. Work arrays take many times the text, so they are made for a few texts at a time."""
    found, start, size = [features([])], 0, 0
    for k, text in enumerate(sample, 1):
        size += len(text)
        if size >= SLICE_CHARS or k == len(sample):
            found.append(features(sample[start:k]))
            start, size = k, 0
    ids, counts = zip(*found, strict=True)
    return np.concatenate(ids), np.concatenate(counts)


def train(sample: list[str], labels: list[int], dimensions: int = 8, epochs: int = 3, rate: float = 4.0,
          batch_rows: int = 32, seed: int = 0) -> QualityModel:
    """Fit vectors and softmax by stochastic gradient descent on the cross-entropy. Without texts of both classes
    every text gets the share of label 1 in the sample (0.5 for an empty one)."""
    target = np.asarray(labels, np.int64)
    if len(np.unique(target)) < 2:
        share = np.clip(target.mean() if len(target) else 0.5, 0.01, 0.99)
        return QualityModel(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    ids, counts = features_in_slices(sample)
    starts = np.cumsum(counts) - counts
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BITS, dimensions)).astype(np.float32) / dimensions
    softmax, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * -(-len(sample) // batch_rows), 0
    for _ in range(epochs):
        order = rng.permutation(len(sample))
        for a in range(0, len(order), batch_rows):
            rows = order[a:a + batch_rows]
            n = counts[rows]
            taken = ids[ragged(starts[rows], n)]
            owner = np.repeat(np.arange(len(rows)), n)
            scale = (1 / np.maximum(n, 1)).astype(np.float32)
            mean = np.stack([np.bincount(owner, vectors[taken, k], len(rows)) for k in range(dimensions)], 1).astype(np.float32) * scale[:, None]
            logits = mean @ softmax + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            error = p
            error[np.arange(len(rows)), target[rows]] -= 1
            step = rate * (1 - done / steps) / len(rows)
            back = error @ softmax.T * scale[:, None]
            softmax -= step * mean.T @ error
            bias -= step * error.sum(0)
            seen, where = np.unique(taken, return_inverse=True)
            for k in range(dimensions):
                vectors[seen, k] -= step * VECTOR_RATE * np.bincount(where, back[owner, k], len(seen)).astype(np.float32)
            done += 1
    return QualityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def score_texts(batch: list[str], model: QualityModel) -> np.ndarray:
    """Probability of label 1 for each text; an empty text has that of the bias alone."""
    ids, counts = features(batch)
    total = np.bincount(np.repeat(np.arange(len(batch)), counts), model.weights[ids], len(batch))
    return 1 / (1 + np.exp(-(total / np.maximum(counts, 1) + model.bias)))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on) of every whole text. Null counts as empty; repeated rows
    are scored each; other columns are ignored."""
    def run(batches):
        for batch in slices(batches):
            score = score_texts(texts(batch), model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, score double, predicted int")


def fit_quality(documents: DataFrame, labels: DataFrame, usable: Column, per_class: int = 1500) -> QualityModel:
    """Train on up to ``per_class`` texts of each class among the labelled rows that ``usable`` admits."""
    return train(*labelled_texts(documents, labels, "quality", usable, per_class))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality of every document. One fold of three is held out from training, to measure accuracy on it."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = fold(3) == 1
    model = fit_quality(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out)
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
