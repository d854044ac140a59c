"""Removal of long byte strings that occur earlier in the corpus, by suffix arrays.

Every byte covered by a string of ``length`` bytes that also starts earlier (in a
smaller ``doc_id``, or earlier in the same document) goes.

A suffix array of the whole corpus would not fit anywhere, so the text is cut into
shards that can be sorted alone.  Each window of ``length`` bytes is named by its
smallest hashed substring, its anchor; equal windows have equal anchors.  Anchors
that occur once in the corpus cannot repeat anything, and only the text around the
others is shuffled, by anchor.  A task builds the suffix array of its shard by induced
sorting, and suffixes that share a prefix of ``length`` bytes with their neighbour are
the repeats.  Copies within one batch of documents are settled before the shuffle, so a
passage that very many documents share arrives at its shard once per batch.

At the edges of such a passage every document has other text around the same anchor.
Where that makes the text around one anchor larger than a shard, its windows are dealt
one by one instead, and each is compared with the earliest equal one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitwatch.llm.hashing import _BYTE, mix, powers, text_slices
from commitwatch.llm.suffixes import common_prefixes, suffix_array
from commitwatch.llm.tables import read_table, written

ANCHOR = 24
SHARD_BYTES = 1 << 20
SPANS = "doc_id LONG, text_hash LONG, begin INT, end INT"
PIECES = f"{SPANS}, anchor LONG, piece BINARY"


def anchored_runs(raw: np.ndarray, offsets: np.ndarray, length: int,
                  count_places: bool = False) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same anchor.

    Returns per run its first window, number of windows, anchor and text number and,
    with ``count_places``, at how many places of the run the anchor stands.
    """
    empty = np.zeros(0, np.int64)
    if len(raw) < length:
        return empty, empty, empty, empty, empty
    size = min(ANCHOR, length)
    up, down = powers(len(raw))
    prefix = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * up, out=prefix[1:])
    hashes = least = mix((prefix[size:] - prefix[:-size]) * down[:len(raw) - size + 1])
    reach, step = length - size + 1, 1
    while 2 * step <= reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if reach > step:
        least = np.minimum(least[:step - reach], least[reach - step:])
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes)), sizes)[:len(least)]
    inside = np.arange(len(least)) + length <= np.repeat(offsets[1:], sizes)[:len(least)]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.r_[first, len(least)])
    first, count = first[inside[first]], count[inside[first]]
    places = np.ones(len(first), np.int64)
    if count_places and len(first):
        spread = count + reach - 1
        begin = np.cumsum(spread) - spread
        at = np.arange(spread.sum()) + np.repeat(first - begin, spread)
        places = np.add.reduceat((hashes[at] == np.repeat(least[first], spread)).astype(np.int64), begin)
    return first, count, least[first].view(np.int64), text[first], places


def _anchors(length: int):
    """Arrow task: ``doc_id, anchor`` for the anchors of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for row, raw, offsets in text_slices(batch["text"]):
                _, _, anchor, text, places = anchored_runs(raw, offsets, length, count_places=True)
                times = np.minimum(places, 2)  # periodic text has its anchor several times in one run
                anchor, text = np.repeat(anchor, times), np.repeat(text, times)
                yield pa.RecordBatch.from_arrays([pa.array(ids[row + text]), pa.array(anchor)],
                                                 names=["doc_id", "anchor"])
    return run


def _pieces(length: int):
    """Arrow task: the text around repeated anchors.

    A piece with an equal one earlier in the same batch is a repeat from end to end;
    it leaves without text, as a finished span.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, bytes], list[tuple[int, int, int, int]]] = {}
            repeated, bounds = batch["anchors"].values.to_numpy(), batch["anchors"].offsets.to_pylist()
            for row, raw, offsets in text_slices(batch["text"]):
                first, count, anchor, text, _ = anchored_runs(raw, offsets, length)
                starts = np.searchsorted(text, np.arange(len(offsets)))
                for i in range(len(offsets) - 1):
                    a, b = starts[i], starts[i + 1]
                    wanted = repeated[bounds[row + i]:bounds[row + i + 1]]
                    doc = batch["doc_id"][row + i].as_py()
                    text_hash = xxhash.xxh3_64_intdigest(raw[offsets[i]:offsets[i + 1]]) >> 1
                    for j in a + np.flatnonzero(np.isin(anchor[a:b], wanted)):
                        piece = raw[first[j]:first[j] + count[j] + length - 1].tobytes()
                        begin = int(first[j] - offsets[i])
                        found.setdefault((int(anchor[j]), piece), []).append(
                            (doc, begin, text_hash, begin + len(piece)))
            rows = []
            for (anchor, piece), places in found.items():
                earliest = min(places)
                for place in set(places):
                    if place[:2] == earliest[:2]:
                        rows.append((place[0], place[2], place[1], place[3], anchor, piece))
                    else:
                        rows.append((place[0], place[2], place[1], place[3], None, None))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "text_hash", "begin", "end", "anchor", "piece"])
    return run


def shard_repeats(rows: list[tuple[int, int, int, bytes]], length: int) -> list[tuple[int, int, int, int]]:
    """Repeated spans of a shard of ``(doc_id, begin, text_hash, piece)``, found with its suffix array.

    The array holds the earliest copy of each piece; a later copy repeats it from end to end.
    """
    first: dict[bytes, tuple[int, int]] = {}
    once, copies = [], []
    for row in sorted(rows):
        if first.setdefault(row[3], row[:2]) == row[:2]:
            once.append(row)
        else:
            copies.append((row[0], row[2], row[1], row[1] + len(row[3])))
    return copies + _distinct_repeats(once, length)


def _distinct_repeats(rows: list[tuple[int, int, int, bytes]], length: int) -> list[tuple[int, int, int, int]]:
    """Repeated spans among pieces in document order."""
    sizes = np.array([len(piece) for *_, piece in rows])
    joined = np.frombuffer(b"\0".join(piece for *_, piece in rows) + b"\0\0", np.uint8).astype(np.int64) + 2
    starts = np.cumsum(sizes + 1) - sizes - 1
    joined[starts + sizes] = 1
    joined[-1] = 0
    order = suffix_array(joined)
    linked = common_prefixes(joined, order, length)[order] >= length
    ends = np.repeat(starts + sizes, sizes + 1)
    whole = np.r_[np.arange(len(ends)) + length <= ends, False][order]
    groups = np.cumsum(~linked) - 1
    order, groups = order[whole], groups[whole]
    if not len(order):
        return []
    # pieces lie in document order, so the earliest window of a group has the smallest position;
    # rows that repeat a document and place are the same window
    twin = np.arange(len(rows))
    for i in range(1, len(rows)):
        if rows[i][:2] == rows[i - 1][:2]:
            twin[i] = twin[i - 1]
    place = order + np.repeat(starts[twin] - starts, sizes + 1)[order]
    cuts = np.r_[0, np.flatnonzero(groups[1:] != groups[:-1]) + 1]
    earliest = np.minimum.reduceat(place, cuts)[np.repeat(np.arange(len(cuts)), np.diff(np.r_[cuts, len(order)]))]
    again = np.sort(order[place > earliest])
    if not len(again):
        return []
    piece = np.searchsorted(starts, again, side="right") - 1
    new = np.r_[True, (again[1:] != again[:-1] + 1) | (piece[1:] != piece[:-1])]
    firsts = np.flatnonzero(new)
    lasts = np.r_[firsts[1:], len(again)] - 1
    return [(rows[p][0], rows[p][2], int(rows[p][1] + a - starts[p]), int(rows[p][1] + b - starts[p] + length))
            for p, a, b in zip(piece[firsts].tolist(), again[firsts].tolist(), again[lasts].tolist())]


def _shards(length: int):
    """Arrow task over rows sorted by anchor: sort about ``SHARD_BYTES`` of whole anchor groups at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, current = [], 0, None

        def spans() -> pa.RecordBatch:
            columns = list(zip(*shard_repeats(rows, length))) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              names=["doc_id", "text_hash", "begin", "end"])

        for batch in batches:
            for doc, text_hash, begin, anchor, piece in zip(*(
                    batch[n].to_pylist() for n in ("doc_id", "text_hash", "begin", "anchor", "piece"))):
                if anchor != current and size >= SHARD_BYTES:
                    yield spans()
                    rows, size = [], 0
                current = anchor
                rows.append((doc, begin, text_hash, piece))
                size += len(piece)
        if rows:
            yield spans()
    return run


def window_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated spans of ``pieces``, whose windows of ``length`` bytes are spread by their content."""
    skip = F.explode(F.sequence(F.lit(0), F.octet_length("piece") - length)).alias("skip")
    window = F.substring("piece", F.col("skip") + 1, F.lit(length))
    windows = written(pieces.select("doc_id", "text_hash", "begin", "piece", skip).select(
        "doc_id", "text_hash", (F.col("begin") + F.col("skip")).alias("begin"),
        F.unhex(F.md5(window)).alias("window")), "windows")
    place = F.struct("doc_id", "begin")
    earliest = written(windows.groupBy("window").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
                       .where("earliest < latest").select("window", "earliest"), "earliest-windows")
    again = windows.join(earliest, "window").where(place > F.col("earliest"))
    number = F.dense_rank().over(Window.partitionBy("doc_id", "text_hash").orderBy("begin"))
    return again.withColumn("run", F.col("begin") - number).groupBy("doc_id", "text_hash", "run").agg(
        F.min("begin").alias("begin"), (F.max("begin") + length).alias("end")).drop("run")


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Byte spans to remove: ``doc_id, text_hash, begin, end``; spans may overlap.

    ``text_hash`` tells apart the texts of a repeated ``doc_id``; equal rows count as one
    document.  Null and short texts and rows without a ``doc_id`` have no spans.
    """
    texts = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length)).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchors = written(texts.mapInArrow(_anchors(length), "doc_id LONG, anchor LONG"), "anchors")
    repeated = written(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    wanted = written(anchors.join(repeated, "anchor", "left_semi").groupBy("doc_id").agg(
        F.collect_set("anchor").alias("anchors")), "wanted-anchors")
    pieces = written(texts.join(wanted, "doc_id").mapInArrow(_pieces(length), PIECES), "pieces")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = pieces.where("anchor IS NOT NULL").select("doc_id", "text_hash", "begin", "anchor", "piece")
    settled = pieces.where("anchor IS NULL").select("doc_id", "text_hash", "begin", "end")
    large = written(shards.groupBy("anchor").agg(F.sum(F.octet_length("piece")).alias("size"))
                    .where(F.col("size") > SHARD_BYTES).select("anchor"), "large-anchors")
    if not large.isEmpty():
        settled = settled.union(window_repeats(shards.join(large, "anchor", "left_semi"), length))
        shards = shards.join(large, "anchor", "left_anti")
    found = shards.repartition(partitions, "anchor").sortWithinPartitions("anchor").mapInArrow(_shards(length), SPANS)
    return settled.union(found)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans, touching and overlapping ones joined."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove repeated strings of ``length`` bytes: ``doc_id, n_bytes, n_spans, n_removed, kept`` per row.

    ``kept`` holds the remaining bytes joined together; cuts may fall inside a UTF-8
    character, so it is binary.  A null text counts as empty.  Columns of ``docs`` other
    than ``doc_id`` and ``text`` are not read.
    """
    spans = written(repeated_spans(docs, length).groupBy(F.col("doc_id").alias("span_doc")).agg(
        F.collect_list(F.struct("text_hash", "begin", "end")).alias("spans")), "repeated-spans")
    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        spans, F.col("doc_id") == F.col("span_doc"), "left").select("doc_id", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(),
                                        batch["spans"].to_pylist()):
                text = text or b""
                own = xxhash.xxh3_64_intdigest(text) >> 1 if found else 0
                cut = merged([(s["begin"], s["end"]) for s in found or [] if s["text_hash"] == own])
                edges = [0, *(x for span in cut for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc, len(text), len(cut), len(text) - len(kept), kept))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "n_bytes", "n_spans", "n_removed", "kept"])

    return joined.mapInArrow(run, "doc_id LONG, n_bytes LONG, n_spans LONG, n_removed LONG, kept BINARY")


def repeated_text_removal(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated 100-byte strings does to each document, as counts and a checksum."""
    return remove_repeats(read_table(spark, root, "documents"), length=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
