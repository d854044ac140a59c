"""SimHash groups against comparing all fingerprints.  All texts are made up for the tests."""

import re

import numpy as np
import pytest
import xxhash

from commitwatch.llm import simhash


def plain_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, budget):
    owner = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= budget and owner[i] != owner[j]:
                    owner[i] = owner[j] = min(owner[i], owner[j])
                    changed = True
    return owner


def made_up_texts():
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcdeéñÄ"), rng.integers(1, 9))) for _ in range(300)]
    texts = [" ".join(rng.choice(words, n)) for n in (2, 3, 4, 50, 200, 900, 1500)]
    near = []
    for _ in range(12):
        changed = texts[6].split()
        changed[rng.integers(1500)] = "changed"
        near.append(" ".join(changed))
    return [*texts, *near, texts[3].upper(), texts[4].replace(" ", " \n\t"), None, "", " \x0b\f\r", "One", "oNE", "one two",
            "word " * 300_000]


@pytest.mark.parametrize("largest", [simhash.GROUP_PRINTS, 3])
def test_fingerprints_and_groups_match_comparing_all_pairs(spark, largest):
    texts = made_up_texts()
    rows = [(i * 7 % 101, text, 1.5, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING, print DOUBLE, component STRING").repartition(3)
    prints = {doc: plain_fingerprint(text, 3) for doc, text, *_ in rows}
    ids = sorted(prints)
    owners = plain_components([prints[i] for i in ids], 3)
    expected = {(i, f"{prints[i]:016x}", ids[o]) for i, o in zip(ids, owners)}
    found = simhash.simhash_components(docs, words=3, budget=3, largest=largest).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(rows)
    assert len(set(owners)) < len(set(prints.values()))  # some links join different fingerprints


@pytest.mark.parametrize("budget", [0, 1, 3])
def test_trie_join_finds_the_components_of_each_group(budget, monkeypatch):
    monkeypatch.setattr(simhash, "VISITED_TOGETHER", 50)
    rng = np.random.default_rng(budget)
    centre = rng.integers(0, 1 << 63, 6, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (300, 3)).astype(np.uint64)
    prints = centre[rng.integers(0, 6, 300)] ^ np.bitwise_xor.reduce(flips, axis=1)
    groups = [np.unique(prints[:200]), np.unique(prints[200:]), prints[:1]]
    starts = np.cumsum([0, *map(len, groups[:-1])])
    labels = simhash.trie_components(np.concatenate(groups), starts, budget)
    for start, group in zip(starts, groups):
        expected = plain_components(group.tolist(), budget)
        assert (labels[start:start + len(group)] - start).tolist() == expected


def test_repeated_ids_missing_ids_and_empty_tables(spark):
    schema = "doc_id LONG, text STRING"
    docs = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (5, "other words here"), (None, "a b c"), (9, "a b c")], schema)
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.simhash_components(docs).collect())
    assert found == [(0, 0), (5, 5), (5, 5), (5, 5), (9, 5)]
    assert simhash.simhash_components(spark.createDataFrame([], schema)).collect() == []
