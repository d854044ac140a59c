"""Shared parts of the trained classifiers: held-out folds, bounded samples, batches of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitwatch.llm.hashing import SLICE_BYTES


def in_fold(folds: int, fold: int) -> Column:
    """True for documents whose ``crc32`` of the id as text falls into ``fold`` of ``folds``; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, per_class: int) -> DataFrame:
    """``doc_id, label, text`` of at most ``per_class`` training documents for each of the labels 0 and 1.

    Rows are picked by a hash of their id, so the sample is the same on every run.
    It is bounded by ``per_class``, which makes its ids safe to broadcast.
    """
    pool = labels.where(~held_out).select(F.col("doc_id").alias("doc_id"), F.col(label).cast("int").alias("label"))
    picked = [pool.where(F.col("label") == value).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for value in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").select(
        "doc_id", "label", "text")


def joined_slices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of about a megabyte: the texts' bytes, each text between newlines, and where each text begins.

    The offsets have one more value than the slice has texts; text ``i`` is
    ``raw[offsets[i]:offsets[i + 1] - 1]``.  A null is an empty text.
    """
    texts, size = [], 0
    for text in column.cast(pa.large_binary()):
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size >= SLICE_BYTES:
            yield _joined(texts)
            texts, size = [], 0
    if texts:
        yield _joined(texts)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    return raw, np.cumsum([1, *(len(t) + 1 for t in texts)])


def passages(begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text's words into passages of ``length`` words.

    ``begins`` has the first word of each text and the number of words at its end.
    Returns the first word of each passage and the first passage of each text; a
    text without words has no passage.
    """
    counts = -(-np.diff(begins) // length)
    firsts = np.r_[0, np.cumsum(counts)]
    text = np.repeat(np.arange(len(counts)), counts)
    return begins[text] + (np.arange(firsts[-1]) - firsts[text]) * length, firsts


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` from each start to the next one, the last to the end."""
    return np.add.reduceat(values, starts, axis=0) if len(starts) else values[:0]


class Adam:
    """The Adam optimiser over a list of arrays, which it updates in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for w, g, m, v in zip(self.weights, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= self.rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(v / (1 - 0.999 ** self.steps)) + 1e-8)


def score_columns(batch: pa.RecordBatch, scores: list[np.ndarray]) -> pa.RecordBatch:
    """``doc_id, held_out, score, predicted`` of a batch that has the first two."""
    score = np.concatenate([np.zeros(0), *scores])
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"].cast(pa.int64()), batch["held_out"], pa.array(score, pa.float64()),
         pa.array((score >= 0.5).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])


SCORES = "doc_id LONG, held_out BOOLEAN, score DOUBLE, predicted INT"
