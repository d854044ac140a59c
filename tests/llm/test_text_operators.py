"""Operators on whole texts against plain versions of their rules.  All texts are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from commitwatch.llm import repeated_text
from commitwatch.llm.components import connected_components
from commitwatch.llm.decontamination import benchmark_overlaps
from commitwatch.llm.jaccard_join import near_duplicates
from commitwatch.llm.line_dedup import drop_shared_lines, line_digests
from commitwatch.llm.repeated_text import remove_repeats, repeated_spans
from commitwatch.llm.suffixes import _ranks, common_prefixes, suffix_array

SCHEMA = "doc_id LONG, text STRING, Lines STRING, score DOUBLE, bitmap STRING"


def made_up_texts():
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdeéñ"), rng.integers(1, 9))) for _ in range(400)]
    texts = [" ".join(rng.choice(words, n)) for n in (3, 30, 60, 90, 120, 200, 400, 700)]
    near = texts[6].split()
    near[5] = "changed"
    further = list(near)
    further[200] = "again"
    shared = "a line that several documents have in common"
    return [*texts, texts[3], texts[3].upper(), " ".join(near), " ".join(further), texts[7][:900] + "\n" + texts[5],
            *[f"{t}\n  {shared.upper()} \n{shared}\nshort" for t in texts[:4]], "ab" * 300, "x" * 150, None, "", " \n\t",
            "one", "one", "ONE two", shared]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 101, text, "x", 1.0, "y") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_suffix_arrays_match_sorting():
    rng = np.random.default_rng(0)
    for _ in range(100):
        text = np.r_[rng.integers(1, rng.integers(2, 6), rng.integers(1, 50)), 0]
        order = suffix_array(text)
        suffixes = [text[i:].tolist() for i in range(len(text))]
        assert order.tolist() == sorted(range(len(text)), key=suffixes.__getitem__)
        shared = common_prefixes(text, order, 5)
        for a, b in zip(order[:-1], order[1:]):
            same = next(i for i, (x, y) in enumerate(zip(suffixes[a], suffixes[b])) if x != y)
            assert shared[b] == min(same, 5)


def test_only_tied_suffixes_are_sorted_again(monkeypatch):
    names = np.r_[np.arange(1, 1000), 500, 501, 0]
    sizes, argsort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda a, *args, **kwargs: sizes.append(len(a)) or argsort(a, *args, **kwargs))
    order = sorted(range(len(names)), key=lambda i: names[i:].tolist())
    assert argsort(_ranks(names)).tolist() == order
    assert sizes and max(sizes) == 4


def test_long_common_prefixes_of_wide_characters():
    rng = np.random.default_rng(1)
    passage = rng.integers(1, 258, 60)
    text = np.r_[passage, 3, passage[5:], 257, passage[:44], 0]
    order = suffix_array(text)
    shared = common_prefixes(text, order, 50)
    for a, b in zip(order[:-1], order[1:]):
        assert text[a:].tolist() < text[b:].tolist()
        assert shared[b] == min(50, next(i for i, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y))


def test_repeated_text_matches_a_scan_of_all_windows(docs):
    seen, expected = set(), {}
    for doc, text in sorted((r.doc_id, r.text or "") for r in docs.collect()):
        raw = text.encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(raw[i:i + 100])
        expected[doc] = (len(raw), bytes(c for c, g in zip(raw, gone) if not g), len(re.findall(b"\1+", gone)))
    found = {r.doc_id: (r.n_bytes, bytes(r.kept), r.n_spans) for r in remove_repeats(docs).collect()}
    assert found == expected


def test_text_around_a_common_anchor_is_not_sorted_in_one_shard(spark, docs, monkeypatch, tmp_path):
    rng = np.random.default_rng(5)
    letters = list("abcdefghijklmnopqrstuvwxyz ")
    passage = "".join(rng.choice(letters, 300))
    rows = [(1000 + i, "".join(rng.choice(letters, 150)) + passage + "".join(rng.choice(letters, 150))) for i in range(60)]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id LONG, text STRING")).repartition(4)

    def removed(spans):
        covered = {}
        for r in spans.collect():
            covered.setdefault((r.doc_id, r.text_hash), set()).update(range(r.begin, r.end))
        return covered

    expected = removed(repeated_spans(texts))
    sort, log = repeated_text.shard_repeats, str(tmp_path / "sizes")

    def logged(rows, length):
        with open(log, "a") as out:
            out.write(f"{sum(len(row[3]) for row in rows)}\n")
        return sort(rows, length)

    monkeypatch.setattr(repeated_text, "shard_repeats", logged)
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", 2000)
    assert removed(repeated_spans(texts)) == expected
    with open(log) as sizes:
        assert max(map(int, sizes)) <= 4000


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for doc, text in ((r.doc_id, r.text or "") for r in docs.collect()):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    component = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words=4, percent=85).collect()}
    assert found == {doc: (len(sets[doc]), component[doc]) for doc in sets}
    assert len(set(component.values())) < len(sets)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (None, 5), (201, 200)], "a LONG, b LONG")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 200: 200, 201: 200}


def test_shared_lines_match_the_rule(docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    rows = [(r.doc_id, r.text) for r in docs.collect()]
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(doc)
    expected, texts = {}, {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 3 or doc == max(holders[key(x)])]
        texts[doc] = None if text is None else "\n".join(kept)
        expected[doc] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in line_digests(docs).collect()} == expected
    dropped = drop_shared_lines(docs)
    assert dropped.columns == docs.columns and {r.doc_id: r.text for r in dropped.collect()} == texts


def test_benchmark_overlaps_tolerate_substitutions(spark):
    item = "the quick brown fox jumps over one lazy dog near the old river bank today".split()
    swapped = list(item)
    swapped[4] = swapped[11] = "other"
    half = item[:7] + ["w%d" % i for i in range(8)]
    rows = [(1, "before it " + " ".join(item).upper() + "!"), (2, "x " + ", ".join(swapped)), (3, " ".join(half)),
            (4, None), (5, ""), (None, " ".join(item)), (6, " ".join(item[2:]) + " tail of the text"), (1, "nothing")]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, "too short"), (7, None), (None, " ".join(item))],
                                      "item_id LONG, text STRING")
    found = benchmark_overlaps(spark.createDataFrame(rows, "doc_id LONG, text STRING"), benchmark).collect()
    assert {tuple(r) for r in found} == {(1, 9, 3, 15, 15), (2, 9, 2, 13, 15), (6, 9, -1, 13, 15)}


def test_benchmark_overlaps_find_passages_and_shifted_words(spark):
    long, short = [f"a{i}" for i in range(59)], [f"b{i}" for i in range(15)]
    texts = [long[20:34], long[:29] + ["added"] + long[29:], short[:7] + ["added"] + short[7:], short[:7] + short[8:],
             ["x"] * 5 + long[30:40] + ["y"] * 9, long[3:9] + ["added"] + long[9:16]]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id LONG, text STRING")
    benchmark = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short))], "item_id LONG, text STRING")
    found = {(r.doc_id, r.item_id, r.matched) for r in benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(0, 1, 14), (1, 1, 59), (2, 2, 15), (3, 2, 14), (5, 1, 13)}


def test_short_benchmark_items_are_matched_word_for_word(spark):
    texts = ["so: Red green, blue yellow pink", "red green blue yellow", "red green blue other pink", "x one two three four", "just yes", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    items = [(1, "red green blue yellow pink"), (2, "One two three four."), (3, "yes"), (4, "")]
    found = benchmark_overlaps(docs, spark.createDataFrame(items, "item_id LONG, text STRING")).collect()
    assert {tuple(r) for r in found} == {(0, 1, 2, 5, 5), (3, 2, 2, 4, 4)}
    assert benchmark_overlaps(docs, spark.createDataFrame([], "item_id LONG, text STRING")).count() == 0


@pytest.mark.parametrize("operator", [near_duplicates, line_digests, drop_shared_lines, remove_repeats])
def test_empty_tables(docs, operator):
    assert operator(docs.where(F.lit(False))).count() == 0


def test_texts_under_one_id_are_one_document(spark):
    rows = [(5, "one two three four five six"), (5, "red green blue"), (9, "red green blue"),
            (3, "One two three four five six"), (4, "something else")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id LONG, text STRING")).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got)) == [(3, 3), (4, 4), (5, 3), (5, 3), (9, 3)]
