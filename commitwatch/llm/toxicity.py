"""Toxicity scores from subword embeddings.

A word is the bag of its character n-grams, word ends included, and its vector is
the mean of their vectors.  So a misspelt insult that was never seen shares most of
its vector with the known spelling.  A passage is the mean of its words, and a
linear softmax over it gives the probability that the passage is toxic.  Vectors
and softmax are trained together in numpy.

A document is as toxic as its worst passage, and passages are short: a single insult
would vanish in an average over many words.  Labels are per document, so training has
to find the passages that matter.  In each of several rounds it looks at every passage of
every training document, and learns from the worst one of each toxic document and the
worst few of each clean one.  What looked bad in a clean document loses weight, and the next
round finds what is left.  A first model, trained without a quarter of the sample, tells
from that quarter how log-odds become document scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitwatch.llm.hashing import _BYTE_FOLDED, mix, powers
from commitwatch.llm.tables import read_table
from commitwatch.llm.training import (Adam, SCORES, in_fold, joined_slices, labelled_sample, passages, score_columns,
                                      sums)

BUCKETS = 1 << 17
GRAMS = (3, 4, 5)
WORDS = 1  # in a passage; on held-out labels, longer passages found fewer toxic documents
DIMENSIONS = 8
COMMON = 3  # an n-gram gets a vector if its words occur in at least this many documents of the sample
ROUNDS, STEPS = 8, 15  # choices of passages, and training steps after each of them
CLEAN_WEIGHT = 2.0  # of a clean document against a toxic one, when scores are set
WORST_CLEAN = 4  # passages of a clean document that a round learns from
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_GRAM_BYTE = np.where(_LETTER, _BYTE_FOLDED, _BYTE_FOLDED[32])  # everything outside words looks alike


def words_of(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of letters and digits, and the first word of each text.

    A word that repeats the one before it is left out, so that stuttering text does
    not turn one odd word into a whole passage.
    """
    edge = np.diff(_LETTER[raw].astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    up, down = powers(len(raw))
    prefix = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_GRAM_BYTE[raw] * up, out=prefix[1:])
    word = (prefix[ends] - prefix[starts]) * down[starts]
    fresh = np.ones(len(starts), bool)
    fresh[1:] = word[1:] != word[:-1]
    firsts = np.searchsorted(starts, offsets[:-1])
    fresh[firsts[firsts < len(starts)]] = True
    starts, ends = starts[fresh], ends[fresh]
    return starts, ends, np.searchsorted(starts, offsets)


def gram_buckets(raw: np.ndarray, n: int) -> np.ndarray:
    """Bucket of the ``n``-gram at each position."""
    up, down = powers(len(raw))
    prefix = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_GRAM_BYTE[raw] * up, out=prefix[1:])
    return ((mix((prefix[n:] - prefix[:-n]) * down[:len(raw) - n + 1] + np.uint64(n)) >> np.uint64(20))
            & np.uint64(BUCKETS - 1)).astype(np.int32)


def word_scores(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each word's n-grams, the characters beside the word included."""
    total, count = np.zeros(len(starts)), np.zeros(len(starts))
    for n in GRAMS:
        if len(raw) < n:
            continue
        prefix = np.r_[0.0, np.cumsum(weights[gram_buckets(raw, n)], dtype=np.float64)]
        last = np.maximum(ends + 2 - n, starts - 1)
        total += prefix[last] - prefix[starts - 1]
        count += last - starts + 1
    return total / np.maximum(count, 1)


def text_logits(column: pa.Array, weights: np.ndarray, bias: float) -> Iterator[np.ndarray]:
    """Log-odds of the worst passage of each text; a text without words has the bias alone."""
    for raw, offsets in joined_slices(column):
        starts, ends, begins = words_of(raw, offsets)
        first, owner = passages(begins, WORDS)
        scores = sums(word_scores(raw, starts, ends, weights), first)
        scores = scores / WORDS
        out = np.zeros(len(offsets) - 1)
        full = np.flatnonzero(np.diff(owner))
        if len(full):
            out[full] = np.maximum.reduceat(scores, owner[full])
        yield out + bias


def _bags(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, the word numbers of all texts, and each text's first position in them."""
    vocabulary: dict[bytes, int] = {}
    letters = bytes(b if _LETTER[b] else 32 for b in range(256))
    bags = [[vocabulary.setdefault(w, len(vocabulary)) for w, _ in groupby(text.lower().translate(letters).split())]
            for text in texts]
    return list(vocabulary), np.array([w for bag in bags for w in bag], np.int64), np.cumsum([0, *map(len, bags)])


def _grams(vocabulary: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and word number of every n-gram of the words, in word order."""
    raw = np.frombuffer(b"\n" + b"\n".join(vocabulary) + b"\n", np.uint8)
    starts, ends, _ = words_of(raw, np.array([0, len(raw)]))
    grams, owners = [], []
    for n in GRAMS:
        count = np.maximum(ends - starts + 3 - n, 0)
        owner = np.repeat(np.arange(len(starts)), count)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        grams.append(gram_buckets(raw, n)[starts[owner] - 1 + within])
        owners.append(owner)
    order = np.argsort(np.concatenate(owners), kind="stable")
    return np.concatenate(grams)[order], np.concatenate(owners)[order]


def _total(owners: np.ndarray, n: int):
    """A function that sums the rows of an array by their owners, of which there are ``n``."""
    order = np.argsort(owners, kind="stable")
    there, starts = np.unique(owners[order], return_index=True)

    def run(values: np.ndarray) -> np.ndarray:
        out = np.zeros((n, values.shape[1]), np.float32)
        if len(there):
            out[there] = np.add.reduceat(values[order], starts)
        return out
    return run


class Passages:
    """The passages of labelled documents, and the n-grams of their words."""

    def __init__(self, texts: list[bytes], labels: np.ndarray):
        self.labels = labels
        vocabulary, self.words, begins = _bags(texts)
        self.first, owner = passages(begins, WORDS)
        self.doc = np.repeat(np.arange(len(texts)), np.diff(owner))
        self.rank_base = owner[self.doc]
        self.length = np.diff(np.r_[self.first, len(self.words)])
        grams, owners = _grams(vocabulary)
        self.share = (1 / np.maximum(np.bincount(owners, minlength=len(vocabulary)), 1)).astype(np.float32)
        pairs = np.unique(np.repeat(np.arange(len(texts)), np.diff(begins)) * len(vocabulary) + self.words)
        counts = [np.bincount(pairs[labels[pairs // len(vocabulary)] == value] % len(vocabulary), minlength=len(vocabulary))
                  for value in (0, 1)]
        clean, toxic = (np.bincount(grams, c[owners], BUCKETS) for c in counts)
        docs = np.bincount(labels, minlength=2)
        odds = np.log((toxic + 0.5) / (docs[1] + 1)) - np.log((clean + 0.5 * docs[0] / docs[1]) / (docs[0] + 1))
        common = (clean + toxic >= COMMON)[grams]
        self.owners = owners[common]
        self.buckets, self.grams = np.unique(grams[common], return_inverse=True)
        self.typical = odds[self.buckets]  # log-odds of each n-gram, where the first dimension starts

    def worst(self, weights: np.ndarray) -> np.ndarray:
        """The worst passage of each toxic document and the worst few of each clean one."""
        word = np.bincount(self.owners, weights[self.grams], len(self.share)) * self.share
        score = sums(word[self.words], self.first)
        rank = np.empty(len(score), np.int64)
        order = np.lexsort((-score, self.doc))
        rank[order] = np.arange(len(score)) - self.rank_base[order]
        return np.flatnonzero(rank < np.where(self.labels[self.doc] == 1, 1, WORST_CLEAN))


def _train(sample: Passages) -> tuple[np.ndarray, float]:
    """Joint training of n-gram vectors and softmax; returns one weight per n-gram bucket and the bias.

    The model is linear from vectors to log-odds, so its two parts multiply out to one number per n-gram.
    """
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.1, (len(sample.buckets), DIMENSIONS)).astype(np.float32)
    vectors[:, 0] = sample.typical
    softmax = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    softmax[0] = -0.1, 0.1
    bias = np.zeros(2, np.float32)
    adam = Adam([vectors, softmax, bias], 0.05)
    for _ in range(ROUNDS):
        chosen = sample.worst(vectors @ (softmax[:, 1] - softmax[:, 0]))
        passage = np.repeat(np.arange(len(chosen)), sample.length[chosen])
        within = np.arange(len(passage)) - np.searchsorted(passage, passage)
        vocabulary, words = np.unique(sample.words[sample.first[chosen][passage] + within], return_inverse=True)
        held = np.isin(sample.owners, vocabulary)
        owners = np.searchsorted(vocabulary, sample.owners[held])
        used, grams = np.unique(sample.grams[held], return_inverse=True)
        by_word, by_passage, by_token, by_gram = (
            _total(owners, len(vocabulary)), _total(passage, len(chosen)), _total(words, len(vocabulary)), _total(grams, len(used)))
        share = sample.share[vocabulary][:, None]
        labels = sample.labels[sample.doc[chosen]]
        weight = (0.5 / np.maximum(np.bincount(labels, minlength=2), 1)[labels]).astype(np.float32)
        for _ in range(STEPS):
            word = by_word(vectors[used][grams]) * share
            mean = by_passage(word[words]) * np.float32(10 / WORDS)
            logits = mean @ softmax + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True) * weight[:, None]
            error[np.arange(len(labels)), labels] -= weight
            to_word = by_token((error @ softmax.T)[passage] * np.float32(10 / WORDS)) * share
            gradient = 1e-6 * vectors
            gradient[used] += by_gram(to_word[owners])
            adam.step([gradient, mean.T @ error + 1e-4 * softmax, error.sum(axis=0)])
    weights = np.zeros(BUCKETS, np.float32)
    weights[sample.buckets] = 10 * vectors @ (softmax[:, 1] - softmax[:, 0])
    return weights, float(bias[1] - bias[0])


def fit(texts: list[bytes], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weight of each n-gram bucket and the bias, from labelled texts."""
    if len(np.unique(labels)) < 2:
        return np.zeros(BUCKETS, np.float32), 5.0 if labels.sum() else -5.0
    weights, bias = _train(Passages(texts, labels))
    aside = np.arange(len(texts)) % 4 == 0
    if len(np.unique(labels[aside])) < 2 or len(np.unique(labels[~aside])) < 2:
        return weights, bias
    trial = _train(Passages([t for t, a in zip(texts, aside) if not a], labels[~aside]))
    odds = np.concatenate([*text_logits(pa.array([t for t, a in zip(texts, aside) if a], pa.binary()), *trial)])
    scale, shift = _line(odds, labels[aside])
    return (weights * scale).astype(np.float32), bias * scale + shift


def _line(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn log-odds into those of the labels, a clean document counting ``CLEAN_WEIGHT`` times."""
    middle, spread = odds.mean(), odds.std() + 1e-6
    line = [np.array([1.0]), np.array([0.0])]
    adam = Adam(line, 0.05)
    weight = np.where(labels == 1, 1.0, CLEAN_WEIGHT)
    for _ in range(600):
        z = (odds - middle) / spread
        error = (1 / (1 + np.exp(-(line[0] * z + line[1]))) - labels) * weight / weight.sum()
        adam.step([(error @ z)[None] + 1e-4 * line[0], error.sum(keepdims=True)])
    scale = float(line[0][0] / spread)
    return scale, float(line[1][0] - scale * middle)


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0,
                    per_class: int = 2000, longest: int = 1 << 16) -> DataFrame:
    """Score each text from 0 to 1; returns ``doc_id, held_out, score, predicted`` per row.

    Trains on at most ``per_class`` documents of each label, none of them from the
    held-out ``fold`` or longer than ``longest`` bytes, so that the sample is bounded.  Every whole
    text is scored, however long.  A null, empty or wordless text
    gets the score of a passage without insults, and so does every text if no label
    says toxic.  Only ``doc_id`` and ``text`` of the documents are read.
    """
    sample = labelled_sample(docs, labels, "toxic", in_fold(folds, fold), per_class)
    rows = sample.where(F.octet_length("text") <= longest).orderBy("doc_id", "text").collect()
    weights, bias = fit([row.text.encode() for row in rows], np.array([row.label for row in rows], np.int64))
    model = docs.sparkSession.sparkContext.broadcast((weights, bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield score_columns(batch, [1 / (1 + np.exp(-x)) for x in text_logits(batch["text"], *model.value)])

    return docs.select("doc_id", in_fold(folds, fold).alias("held_out"), "text").mapInArrow(run, SCORES)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    return toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
