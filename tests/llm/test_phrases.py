"""Phrases against counting every phrase of every piece.  All texts are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest

from commitwatch.llm import phrases


def plain_collocations(rows, least, share, top):
    f, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            f.update((lang, *words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    around = Counter()
    for (lang, *longer), a in found.items():
        for n in range(2, len(longer)):
            for i in range(len(longer) - n + 1):
                inner = (lang, *longer[i:i + n])
                around[inner] = max(around[inner], a)
    out = []
    for lang in totals:
        scored = []
        for p, a in found.items():
            if p[0] == lang and not (p in around and 100 * around[p] >= share * a):
                cuts = [(2_000_000 * a // (f[p[:k + 1]] + f[(lang, *p[k + 1:])]), k, f[p[:k + 1]], f[(lang, *p[k + 1:])])
                        for k in range(1, len(p) - 1)]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p[1:]).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up_rows():
    rng = np.random.default_rng(4)
    words = ["the", "The", "of", "new", "york", "city", "é", "Über", "zebra x", "a", "b"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", "\n", ", ", "!?"]
    rows = []
    for i in range(60):
        text = "".join(w + m for w, m in zip(rng.choice(words, 150), rng.choice(marks, 150)))
        rows.append((["en", "fr", None, "und"][i % 4], text + " New York City" * (i % 5)))
    return [*rows, *rows[:3], ("en", None), ("en", ""), (None, " \t"), ("de", "one"), ("en", "the of " * 2000)]


@pytest.mark.parametrize("bits, share_of_common", [(phrases.BITMAP_BITS, phrases.COMMON_SHARE), (1 << 15, 3)])
def test_phrases_match_counting_everything(spark, monkeypatch, bits, share_of_common):
    monkeypatch.setattr(phrases, "BITMAP_BITS", bits)
    monkeypatch.setattr(phrases, "COMMON_SHARE", share_of_common)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang STRING, text STRING, f INT, words STRING").repartition(5)
    for least, top in ((30, 2000), (5, 25)):
        found = sorted(tuple(r) for r in phrases.collocations(docs, least, 80, top).collect())
        assert found == plain_collocations(rows, least, 80, top)
        assert found


def test_no_phrases_in_empty_tables(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang STRING, text STRING")).collect() == []
