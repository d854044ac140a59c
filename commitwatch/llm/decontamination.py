"""Finding benchmark passages in training documents, substitutions tolerated.

A spaced seed hashes the words at fixed positions of a window and ignores the
others, so a leak still matches where a substituted word falls into a gap.  Several
masks with gaps in different places leave few ways to miss one.  Hashes of all
windows of the documents are joined with those of the benchmark.  Around each hit
the two texts are laid side by side, and the document holds the item if enough words
of the whole item, or of one passage of it, stand at the same places.  Behind an added
or missing word the places are a little off, so words are also looked for close by.

Everything is built from Spark's own functions.  The benchmark's seeds are counted
first and broadcast in blocks of bounded size, so the documents are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitwatch.llm.tables import read_table, written
from commitwatch.operators.project import project_once

# Word positions that each mask reads (x: read, -: ignored), from x-xx-x--x, xx---x-xx and xxxxx.
MASKS = ((0, 2, 3, 5, 8), (0, 1, 5, 7, 8), (0, 1, 2, 3, 4))
SPAN = 9
PASSAGE = 13
DRIFT = 2
BLOCK_SEEDS = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-case words of a text: runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def with_seeds(df: DataFrame, words: str, position: str) -> DataFrame:
    """One row per window and mask of ``df``: adds ``position`` (from 1) and ``seed``."""
    windows = df.where(F.size(words) >= SPAN).withColumn(
        position, F.explode(F.sequence(F.lit(1), F.size(words) - (SPAN - 1))))
    hashes = [F.xxhash64(F.lit(number), *[F.get(F.col(words), F.col(position) + (at - 1)) for at in mask])
              for number, mask in enumerate(MASKS)]
    return windows.withColumn("seed", F.explode(F.array(*hashes)))


def with_whole_hash(df: DataFrame, words: str, position: str, length: int) -> DataFrame:
    """Like :func:`with_seeds`, but each run of ``length`` words has one seed that reads all of them."""
    runs = df.where(F.size(words) >= length).withColumn(
        position, F.explode(F.sequence(F.lit(1), F.size(words) - (length - 1))))
    return runs.withColumn("seed", F.xxhash64(F.lit(-length), F.slice(words, F.col(position), length)))


def found_words(item: str, beside: str) -> Column:
    """For each word of ``item``, whether it stands in ``beside``, which starts ``DRIFT`` words earlier.

    It does at its own place, or up to ``DRIFT`` places off together with a neighbour.
    """
    def same(at: Column, off: int, drift: int) -> Column:
        inside = at + off >= 0
        return F.coalesce(inside & (F.get(F.col(item), at + off) == F.get(F.col(beside), at + (off + DRIFT + drift))),
                          F.lit(False))

    def stands(_: Column, at: Column) -> Column:
        moved = [same(at, 0, drift) & (same(at, -1, drift) | same(at, 1, drift))
                 for drift in range(-DRIFT, DRIFT + 1) if drift]
        return reduce(Column.__or__, moved, same(at, 0, 0))

    return F.transform(item, stands)


def holds_passage(found: str, percent: int) -> Column:
    """Whether ``percent`` of some ``PASSAGE`` neighbouring words are found."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(found) - (PASSAGE - 1), F.lit(1)))
    return F.exists(starts, lambda at: F.size(F.filter(F.slice(found, at, PASSAGE), lambda x: x)) * 100
                    >= F.least(F.size(found), F.lit(PASSAGE)) * percent)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, percent: int = 80,
                       block_seeds: int = BLOCK_SEEDS, least_words: int = 4) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id, item_id, position, matched, n_words``.

    An item counts as contained where at least ``percent`` of its words, or of any 13
    neighbouring ones among them, stand in the document in the same places relative to
    each other, give or take two places where words were added or left out.  There is one
    row per document and item, for the best place (``position``: word number from 1) with
    the number of item words found there (``matched``).  Case and punctuation are ignored.
    Items with fewer than nine words must stand there word for word.  Those with fewer than
    ``least_words`` occur in any text by chance and are left out, as are null texts and rows
    without an id.  Other columns are not read.
    """
    items = written(benchmark.where("item_id IS NOT NULL").select(
        "item_id", words_of(F.col("text")).alias("item_words")).distinct(), "benchmark-words")
    length = F.size("item_words")
    short = [r[0] for r in items.where((length >= least_words) & (length < SPAN)).select(length).distinct().collect()]
    hashed = [with_seeds(items, "item_words", "item_position"),
              *[with_whole_hash(items.where(length == n), "item_words", "item_position", n) for n in short]]
    seeds = written(reduce(DataFrame.unionByName, hashed).select(
        "seed", "item_id", "item_position", length.alias("n_words")).distinct(), "benchmark-seeds")
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", words_of(F.col("text")).alias("words"))
    windows = reduce(DataFrame.unionByName, [with_seeds(texts, "words", "at"),
                                             *[with_whole_hash(texts, "words", "at", n) for n in short]])
    blocks = -(-seeds.count() // block_seeds) or 1
    start = F.col("at") - F.col("item_position") + 1
    # Only the words beside the item leave this step: a row per window must not carry its whole text.
    first = start - DRIFT
    beside = F.slice("words", F.greatest(first, F.lit(1)), F.col("n_words") + 2 * DRIFT + F.least(first - 1, F.lit(0)))
    found = [windows.join(F.broadcast(seeds.where(F.pmod(F.xxhash64("seed", "item_id"), F.lit(blocks)) == block)), "seed")
             .select("doc_id", "item_id", start.alias("position"), beside.alias("beside")) for block in range(blocks)]
    hits = written(reduce(DataFrame.unionByName, found).distinct(), "benchmark-hits")
    before = F.array_repeat(F.lit(""), F.greatest(1 + DRIFT - F.col("position"), F.lit(0)))
    laid = hits.join(items, "item_id").withColumn("beside", F.concat(before, "beside"))
    in_place = F.zip_with("item_words", F.slice("beside", DRIFT + 1, F.size("item_words")), lambda a, b: a.eqNullSafe(b))
    # A filter on plain columns would be moved below them and look for the words anew at each place of the item.
    judged = project_once(laid.withColumn("in_place", F.size(F.filter(in_place, lambda x: x))),
                          ["doc_id", "item_id", "position", "item_words", "in_place"],
                          found=found_words("item_words", "beside"))
    counted = judged.select(
        "doc_id", "item_id", "position", "found", F.size(F.filter("found", lambda x: x)).alias("matched"),
        "in_place", F.size("item_words").alias("n_words"))
    enough = (F.col("matched") * 100 >= F.col("n_words") * percent) | holds_passage("found", percent)
    best = F.max(F.struct("matched", "in_place", (-F.col("position")).alias("minus"), "n_words")).alias("best")
    return counted.where(enough).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.minus")).alias("position"), "best.matched", "best.n_words")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item or a passage of one, with the item and the place."""
    return benchmark_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
