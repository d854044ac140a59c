"""Toxicity scores on held-out labels, against the odds of the worst single word."""

import os
import re
import zlib
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from commitwatch.llm.toxicity import fit, text_logits


def ranking(labels, scores):
    """Share of pairs of a toxic and a clean document in which the toxic one scores higher (AUC)."""
    toxic, clean = scores[labels == 1], scores[labels == 0]
    return float(np.mean((toxic[:, None] > clean) + 0.5 * (toxic[:, None] == clean)))


def word_odds(texts, labels, others):
    words = [set(re.findall(r"\w+", text.decode().lower())) for text in texts]
    counts = [Counter(w for own, label in zip(words, labels) if label == value for w in own) for value in (0, 1)]
    sizes = np.bincount(labels, minlength=2)
    odds = {w: log((counts[1][w] + 0.5) / (sizes[1] + 1)) - log((counts[0][w] + 0.5) / (sizes[0] + 1)) for w in {*counts[0], *counts[1]}}
    return np.array([max((odds.get(w, 0) for w in re.findall(r"\w+", text.decode().lower())), default=0) for text in others])


def test_held_out_labels_are_found_better_than_by_single_words(sf01):
    texts = dict(zip(*(pq.read_table(os.path.join(sf01, "documents.parquet"))[c].to_pylist() for c in ("doc_id", "text"))))
    rows = sorted(zip(*(pq.read_table(os.path.join(sf01, "labels.parquet"))[c].to_pylist() for c in ("doc_id", "toxic"))))
    labels = np.array([toxic for _, toxic in rows])
    given = [(texts.get(doc) or "").encode() for doc, _ in rows]
    folds = np.array([zlib.crc32(str(doc).encode()) % 5 for doc, _ in rows])
    found, plain = np.zeros(len(rows)), np.zeros(len(rows))
    for fold in range(5):
        held = folds == fold
        train, rest = [[t for t, h in zip(given, held) if h == value] for value in (False, True)]
        found[held] = np.concatenate([*text_logits(pa.array(rest, pa.binary()), *fit(train, labels[~held]))])
        plain[held] = word_odds(train, labels[~held], rest)
    assert ranking(labels, found) > max(0.88, ranking(labels, plain))
    assert (found[labels == 1] > 0).mean() > 0.6 and (found[labels == 0] > 0).mean() < 0.03
