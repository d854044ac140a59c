"""Frequent phrases of each language, ranked by how firmly their words belong together.

Phrases are counted in stripes: a phrase without its last word is the prefix, and its
stripe counts the words that follow it.  Each task sends the stripes of about a megabyte
of text at a time, and they are merged element by element.  The merged stripes are one
table of ``prefix, next, f``.  It holds the extensions of each phrase, the total of each
prefix, and the most frequent longer phrase around each phrase.

- Single words come first, then pairs, then phrases of three and four words.  A phrase can
  only be frequent if all its shorter parts are, so each pass leaves out the rest before
  anything is shuffled.  The frequent parts travel as a bitmap of fixed size.  With very many
  of them it lets more phrases through, which costs shuffling but changes no count.
- The stripes of very common words are dealt over many parts, so no task has to
  merge all that follows "the".
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitwatch.llm.hashing import mix, word_hashes
from commitwatch.llm.tables import read_table, written
from commitwatch.llm.training import joined_slices

LONGEST = 4
BREAK = ord("\n")
# Bytes as phrases see them: A-Z folded, and every byte that ends a piece turned into a newline.
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[65:91] += 32
_BYTES[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK
# Bits of the bitmap of frequent phrases (16 MB).
BITMAP_BITS = 1 << 27
# A word with at least this share of all words has its stripes dealt over STRIPE_PARTS parts.
COMMON_SHARE = 1000
STRIPE_PARTS = 64
WORD_PARTS = 4096
STRIPES = "lang STRING, prefix STRING, part INT, nexts ARRAY<STRING>, counts ARRAY<LONG>"
_FACTORS = mix(np.arange(1, LONGEST + 2, dtype=np.uint64)) | np.uint64(1)


def phrase_keys(langs: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size``-word phrase that begins at each word; ``langs`` has a hash of each word's language."""
    count = max(len(words) - size + 1, 0)
    keys = langs[:count] * _FACTORS[LONGEST]
    for i in range(size):
        keys = keys + words[i:i + count] * _FACTORS[i]
    return mix(keys)


def lang_hashes(langs: list[str]) -> np.ndarray:
    """A hash of each language name."""
    known = {lang: xxhash.xxh64_intdigest(lang.encode()) for lang in set(langs)}
    return np.array([known[lang] for lang in langs], np.uint64)


def stripes(sizes: list[int], frequent, known: int, common):
    """Arrow task: the stripes of all phrases of the given ``sizes``.

    ``frequent`` is a broadcast bitmap of the frequent phrases of ``known`` words, or None to
    count everything.  ``common`` has the hashes of very common words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, first = batch["lang"].to_pylist(), 0
            for raw, offsets in joined_slices(batch["text"]):
                own = langs[first:first + len(offsets) - 1]
                first += len(own)
                yield from _slice_stripes(_BYTES[raw], offsets, own, sizes, frequent and frequent.value, known, common)
    return run


def _slice_stripes(raw: np.ndarray, offsets: np.ndarray, langs: list[str], sizes: list[int], frequent: np.ndarray | None,
                   known: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    words, _ = word_hashes(raw, np.array([0, len(raw)]))
    if not len(words):
        return
    inside = (raw != BREAK) & (raw != 0x20) & (raw != 0x09)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    bounds = np.r_[0, np.cumsum(ends - starts)].astype(np.int32)
    spelled = pa.StringArray.from_buffers(len(words), pa.py_buffer(bounds), pa.py_buffer(raw[inside]))
    piece = np.cumsum(raw == BREAK)[starts]
    text = np.searchsorted(offsets, starts, side="right") - 1
    lang = lang_hashes(langs)[text]
    if frequent is not None:
        at = phrase_keys(lang, words, known) % np.uint64(8 * len(frequent))
        often = frequent[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0
    for size in sizes:
        count = max(len(words) - size + 1, 0)
        wanted = piece[:count] == piece[size - 1:size - 1 + count]
        if frequent is not None:
            for i in range(size - known + 1):
                wanted &= often[i:i + count]
        at = np.flatnonzero(wanted)
        if not len(at):
            continue
        _, pick, counts = np.unique(phrase_keys(lang, words, size)[at], return_index=True, return_counts=True)
        at = at[pick]
        parts = WORD_PARTS if size == 1 else np.where(np.isin(words[at], common), STRIPE_PARTS, 1)
        part = words[at + size - 1] % np.asarray(parts, np.uint64)
        prefix = phrase_keys(lang, words, size - 1)[at]
        order = np.lexsort([part, prefix])
        at, counts, part, prefix = at[order], counts[order], part[order], prefix[order]
        new = np.r_[0, np.flatnonzero((prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])) + 1]
        lists = pa.array(np.r_[new, len(at)].astype(np.int32))
        prefixes = [spelled.take(pa.array(at[new] + i)) for i in range(size - 1)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([langs[i] for i in text[at[new]].tolist()], pa.string()),
             pc.binary_join_element_wise(*prefixes, " ") if prefixes else pa.array([""] * len(new)),
             pa.array(part[new].astype(np.int32)), pa.ListArray.from_arrays(lists, spelled.take(pa.array(at + size - 1))),
             pa.ListArray.from_arrays(lists, pa.array(counts.astype(np.int64)))],
            names=["lang", "prefix", "part", "nexts", "counts"])


def merged(found: DataFrame) -> DataFrame:
    """Merge stripes element by element: ``lang, prefix, next, f``.

    The stripes are dealt by prefix and part, and the sums need no further shuffle.
    """
    pairs = found.repartition("lang", "prefix", "part").select(
        "lang", "prefix", "part", F.inline(F.arrays_zip(F.col("nexts").alias("next"), F.col("counts").alias("n"))))
    return pairs.groupBy("lang", "prefix", "part", "next").agg(F.sum("n").alias("f")).drop("part")


def with_phrase(counted: DataFrame) -> DataFrame:
    """``counted`` with the whole phrase, its prefix and its last word joined."""
    return counted.withColumn("phrase", F.when(F.col("prefix") == "", F.col("next"))
                              .otherwise(F.concat_ws(" ", "prefix", "next")))


def frequent_bitmap(counted: DataFrame, size: int) -> np.ndarray:
    """Bitmap with a bit for each phrase of ``size`` words in ``counted``, of the same size however many there are."""
    bits_in_all = BITMAP_BITS

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, first = batch["lang"].to_pylist(), 0
            for raw, offsets in joined_slices(batch["phrase"]):
                lang = np.repeat(lang_hashes(langs[first:first + len(offsets) - 1]), size)
                first += len(offsets) - 1
                words, _ = word_hashes(raw, np.array([0, len(raw)]))
                keys = phrase_keys(lang, words, size)[::size] % np.uint64(bits_in_all)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64) + 1)], names=["place"])

    bitmap = np.zeros(bits_in_all // 8, np.uint8)
    rows = (with_phrase(counted).select("lang", "phrase").mapInArrow(places, "place LONG")
            .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    for bucket, bits in rows.collect():  # buckets count from 1
        bitmap[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def frequent_phrases(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to four words with ``least`` occurrences, and the number of all words of each language.

    ``texts`` has ``lang, text``.  The phrases are ``lang, prefix, next, f, phrase, words``.
    """
    spark = texts.sparkSession
    words = written(merged(texts.mapInArrow(stripes([1], None, 0, None), STRIPES)), "word-counts")
    total = words.agg(F.sum("f")).first()[0] or 0
    # at most COMMON_SHARE words can have that share of all words
    often = [word for word, in words.where(F.col("f") * COMMON_SHARE >= total).select("next").collect()]
    raw = np.frombuffer("\n".join(["", *often, ""]).encode(), np.uint8)
    common, _ = word_hashes(raw, np.array([0, len(raw)]))
    found = [words.where(F.col("f") >= least)]
    for known, sizes in ((1, [2]), (2, [3, LONGEST])):
        frequent = spark.sparkContext.broadcast(frequent_bitmap(found[-1], known))
        counted = merged(texts.mapInArrow(stripes(sizes, frequent, known, common), STRIPES))
        found.append(written(counted.where(F.col("f") >= least), "phrase-counts"))
    phrases = with_phrase(found[0].union(found[1]).union(found[2]))
    phrases = phrases.withColumn("words", F.split("phrase", " "))
    return written(phrases, "phrases"), words.groupBy("lang").agg(F.sum("f").alias("n"))


def collocations(docs: DataFrame, least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by the strength of their weakest cut.

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and tabs,
    with A-Z in lower case.  A phrase counts if it occurs ``least`` times or more within pieces
    (``a``).  It is cut in two so that ``2000000 * a / (l + r)``, rounded down, is lowest, where ``l`` and ``r`` are
    the occurrences of both parts; the first such cut counts.  A phrase is left out if a longer counted phrase
    around it has ``share`` percent of its occurrences or more.

    Returns ``lang, rank, phrase, a, l, r, n, score``, with ``n`` the number of all words of the language.  Equal
    scores are ordered by ``a``, largest first, and then by phrase.  A null ``lang`` is ``und``; null and empty
    texts have no words.  Other columns, and ids, do not matter: repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    phrases, totals = frequent_phrases(texts, least)
    longer = phrases.where(F.size("words") > 2)
    around = (longer.select("lang", F.col("prefix").alias("phrase"), "f")
              .union(longer.select("lang", F.expr("substring(phrase, locate(' ', phrase) + 1)"), "f"))
              .groupBy("lang", "phrase").agg(F.max("f").alias("around")))
    kept = (phrases.where(F.size("words") > 1).join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("around") < share * F.col("f"), F.lit(True)))
            .select("lang", "phrase", F.col("f").alias("a"), "words",
                    F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"),
                    F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("right")))
    counts = phrases.select("lang", "phrase", "f")
    cut = (kept.join(counts.toDF("lang", "left", "l"), ["lang", "left"])
           .join(counts.toDF("lang", "right", "r"), ["lang", "right"])
           .withColumn("score", F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (l + r)"))
           .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (cut.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= top))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The first 2000 phrases of each language among all documents."""
    return collocations(read_table(spark, root, "documents"), least=30, share=80, top=2000)
