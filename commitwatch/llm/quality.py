"""Quality scores by attention over passages.

A document is a bag of passages with one label.  Each passage is described by a few
measures of its characters and words (shouting, symbols, repetition, word length and
so on) and encoded by a small network.  Gated attention, learnt from the document
labels alone, says how much each passage counts, and the weighted mean of the
encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from commitwatch.llm.hashing import word_hashes
from commitwatch.llm.tables import read_table
from commitwatch.llm.training import (Adam, SCORES, in_fold, joined_slices, labelled_sample, passages, score_columns,
                                      sums)

WORDS = 64
HIDDEN = 12
GATES = 8
# Bytes whose shares describe a passage: upper case, lower case, digits, other letters, and marks by kind.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", bytes(range(128, 256)),
           b".", b",", b"!?", b"#$%&*@^~+=", b"|<>{}[]()/\\_-", b"\n", b"'\":;")


def passage_features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of measures for each passage of ``WORDS`` words, and the first passage of each text."""
    words, begins = word_hashes(raw, np.r_[offsets[:-1], len(raw)])
    first, owner = passages(begins, WORDS)
    if not len(first):
        return np.zeros((0, len(CLASSES) + 6)), owner
    space = np.isin(raw, np.frombuffer(b" \t\n\v\f\r", np.uint8))
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    count = np.diff(np.r_[first, len(words)]).astype(float)
    begin = starts[first]
    size = np.diff(np.r_[begin, len(raw)]).astype(float)
    shares = []
    for members in CLASSES:
        table = np.zeros(256, np.int32)
        table[list(members)] = 1
        shares.append(sums(table[raw], np.r_[begin])[:len(first)] / size)
    passage = np.repeat(np.arange(len(first)), count.astype(int))
    order = np.lexsort((words, passage))
    fresh = np.ones(len(words), bool)
    fresh[1:] = (words[order][1:] != words[order][:-1]) | (passage[order][1:] != passage[order][:-1])
    again = np.zeros(len(words))
    again[1:] = (words[1:] == words[:-1]) & (passage[1:] == passage[:-1])
    length = np.diff(np.r_[starts, len(raw)]).astype(float)
    mean = sums(length, first) / count
    spread = np.sqrt(np.maximum(sums(length ** 2, first) / count - mean ** 2, 0))
    extra = [np.bincount(passage[order], fresh) / count, sums(again, first) / count, np.log(mean), np.log1p(spread),
             np.log(count), np.minimum(sums((length > 25).astype(float), first) / count, 1)]
    return np.stack([*shares, *extra], axis=1), owner


def text_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and owners of slices of texts; a text without words gets one passage of zeros."""
    for raw, offsets in joined_slices(column):
        rows, owner = passage_features(raw, offsets)
        counts = np.diff(owner)
        at = owner[:-1][counts == 0]
        yield np.insert(rows, at, 0, axis=0), np.r_[0, np.cumsum(np.maximum(counts, 1))]


def forward(weights: list[np.ndarray], rows: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
    """Log-odds per document, and what the backward pass needs.  ``owner`` has each document's first passage."""
    encode, shift, signal, gate, attend, out, bias = weights
    hidden = np.tanh(rows @ encode + shift)
    tanh, open_ = np.tanh(hidden @ signal), 1 / (1 + np.exp(-np.clip(hidden @ gate, -30, 30)))
    energy = np.clip((tanh * open_) @ attend, -30, 30)
    bag = np.repeat(np.arange(len(owner) - 1), np.diff(owner))
    share = np.exp(energy)
    share /= sums(share, owner[:-1])[bag]
    pooled = sums(hidden * share[:, None], owner[:-1])
    return pooled @ out + bias[0], pooled, share, hidden, tanh, open_, bag


def fit(rows: np.ndarray, owner: np.ndarray, labels: np.ndarray, steps: int = 250) -> list[np.ndarray]:
    """Train encoder, gated attention and output together; classes weigh the same."""
    rng = np.random.default_rng(11)
    n = rows.shape[1]
    weights = [rng.normal(0, n ** -0.5, (n, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, (HIDDEN, GATES)),
               rng.normal(0, 0.3, (HIDDEN, GATES)), rng.normal(0, 0.3, GATES), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
    adam = Adam(weights, 0.02)
    weight = 0.5 / np.maximum(np.bincount(labels, minlength=2), 1)[labels]
    for _ in range(steps):
        logit, pooled, share, hidden, tanh, open_, bag = forward(weights, rows, owner)
        _, _, signal, gate, attend, out, _ = weights
        error = (1 / (1 + np.exp(-logit)) - labels) * weight
        to_pool = (error[:, None] * out)[bag]
        to_share = (to_pool * hidden).sum(axis=1)
        to_energy = share * (to_share - sums(share * to_share, owner[:-1])[bag])
        to_tanh = to_energy[:, None] * attend * open_ * (1 - tanh ** 2)
        to_gate = to_energy[:, None] * attend * tanh * open_ * (1 - open_)
        to_hidden = (to_pool * share[:, None] + to_tanh @ signal.T + to_gate @ gate.T) * (1 - hidden ** 2)
        adam.step([rows.T @ to_hidden + 1e-4 * weights[0], to_hidden.sum(axis=0), hidden.T @ to_tanh, hidden.T @ to_gate,
                   (tanh * open_).T @ to_energy, pooled.T @ error + 1e-4 * out, error.sum(keepdims=True)])
    return weights


def sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: ``doc_id, label, features`` of the training texts, all passages in one list."""
    for batch in batches:
        lists = [rows[a:b].ravel() for rows, owner in text_features(batch["text"])
                 for a, b in zip(owner[:-1], owner[1:])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), batch["label"],
                                          pa.array(lists, pa.list_(pa.float64()))], names=["doc_id", "label", "features"])


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1,
                   per_class: int = 1500) -> DataFrame:
    """Score each text from 0 to 1; returns ``doc_id, held_out, score, predicted`` per row.

    Trains on at most ``per_class`` documents of each label, none of them from the
    held-out ``fold``.  Every whole text is scored; a null, empty or wordless text is
    one blank passage.  With labels of one kind only, all texts get that label.
    """
    sample = labelled_sample(docs, labels, "quality", in_fold(folds, fold), per_class)
    table = sample.mapInArrow(sample_features, "doc_id LONG, label INT, features ARRAY<DOUBLE>").toArrow()
    table = table.sort_by("doc_id")
    width = len(CLASSES) + 6
    kinds = table["label"].to_numpy().astype(np.int64)
    if len(np.unique(kinds)) < 2:
        centre, scale, weights = np.zeros(width), np.ones(width), None
        fixed = 1.0 if kinds.sum() else 0.0
    else:
        lists = table["features"].combine_chunks()
        rows = lists.flatten().to_numpy().reshape(-1, width)
        owner = np.r_[0, np.cumsum(lists.value_lengths().to_numpy() // width)]
        centre, scale, fixed = rows.mean(axis=0), rows.std(axis=0) + 1e-3, None
        weights = fit((rows - centre) / scale, owner, kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for rows, owner in text_features(batch["text"]):
                logit = (forward(weights, np.clip((rows - centre) / scale, -20, 20), owner)[0] if fixed is None
                         else np.full(len(owner) - 1, 40.0 * fixed - 20))
                scores.append(1 / (1 + np.exp(-logit)))
            yield score_columns(batch, scores)

    return docs.select("doc_id", in_fold(folds, fold).alias("held_out"), "text").mapInArrow(run, SCORES)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones."""
    return quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
