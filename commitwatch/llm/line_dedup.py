"""Removal of lines that many documents share.

Boilerplate such as menus and licence lines repeats over a corpus.  A line's key is
the line without surrounding white space and with A-Z in lower case.  A long
enough key that occurs in enough documents keeps its lines only in the largest
``doc_id`` that holds it.

Only key hashes travel.  They are range-partitioned by key and document, so the
occurrences of a very common line spread over many tasks, and each task streams
its sorted rows and decides at the first occurrence of each document.  Runs of one
key that cross a task boundary are settled with a table of the boundary runs (two
per task).  What comes back per document is a compressed bitmap of the lines to
keep, never text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitwatch.llm.tables import free_names, read_table, written
from commitwatch.session import scratch_root

SPACE = b" \t\n\v\f\r"
LINES = "key LONG, check LONG, doc_id LONG, text_hash LONG, line INT"
NAMES = ("key", "check", "doc_id", "text_hash", "line")


def line_keys(min_chars: int):
    """Arrow task: one row for each line whose key has at least ``min_chars`` code points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, checks, docs, texts, lines = [], [], [], [], []
            for doc, text_hash, text in zip(batch[0].to_pylist(), batch[1].to_pylist(),
                                            batch[2].cast(pa.binary()).to_pylist()):
                for number, line in enumerate(text.lower().split(b"\n")):
                    line = line.strip(SPACE)
                    if len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars):
                        digest = xxhash.xxh3_128_intdigest(line)
                        keys.append(digest >> 64)
                        checks.append(digest & (1 << 64) - 1)
                        docs.append(doc)
                        texts.append(text_hash)
                        lines.append(number)
            signed = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (keys, checks)]
            yield pa.RecordBatch.from_arrays(
                [*signed, pa.array(docs, pa.int64()), pa.array(texts, pa.int64()), pa.array(lines, pa.int32())],
                names=["key", "check", "doc_id", "text_hash", "line"])
    return run


def _runs(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Columns of a sorted batch, and the rows at which a new key and a new document begin."""
    key, check, doc = (batch[name].to_numpy() for name in ("key", "check", "doc_id"))
    new_key = np.ones(len(key), bool)
    new_key[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
    new_doc = new_key.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    return key, check, doc, new_key, new_doc


def boundary_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: document counts of the first and the last key of a sorted partition."""
    found: list[list[int]] = []  # [key, check, documents, largest document]
    last_doc = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, check, doc, new_key, new_doc = _runs(batch)
        for start in np.flatnonzero(new_key)[[0, -1]] if new_key.sum() > 1 else [0]:
            later = np.flatnonzero(new_key[start + 1:])
            end = start + 1 + later[0] if len(later) else len(key)
            count = int(new_doc[start:end].sum())
            if found and found[-1][:2] == [int(key[start]), int(check[start])]:
                found[-1][2] += count - (last_doc == doc[start])
            else:
                found = found[:1] + [[int(key[start]), int(check[start]), count, int(doc[start])]]
            last_doc = doc[end - 1]
    yield pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in found], pa.int64()) for i in range(4)], names=["key", "check", "docs", "top"])


def shared_lines(min_docs: int, edges: dict[tuple[int, int], tuple[int, int]]):
    """Arrow task: stream sorted rows and emit each line to drop as ``doc_id, text_hash, line``.

    Documents come largest first, so the first one of a key is the keeper.  Rows are
    held back only until ``min_docs`` documents of their key have been seen.
    ``edges`` has the document count and the largest document of the keys that
    several partitions share.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen, top, last, held, whole = None, 0, None, None, [], True
        for batch in batches:
            out: list[tuple[int, int, int]] = []
            for key, check, doc, text_hash, line in zip(*(batch[name].to_pylist() for name in NAMES)):
                if (key, check) != current:
                    current, last, held = (key, check), None, []
                    whole = current not in edges
                    seen, top = (0, doc) if whole else edges[current]
                if doc != last:
                    last = doc
                    seen += whole
                if doc == top:
                    continue
                held.append((doc, text_hash, line))
                if seen >= min_docs:
                    out += held
                    held = []
            columns = list(zip(*out)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32())],
                names=["doc_id", "text_hash", "line"])
    return run


def keep_bitmap(lines: list[int]) -> bytes:
    """Compressed bitmap with a 0 bit for each given line number; lines beyond its end are kept."""
    bits = np.ones(max(lines) // 8 * 8 + 8, np.uint8)
    bits[lines] = 0
    return zlib.compress(np.packbits(bits, bitorder="little").tobytes())


def kept_lines(text: bytes, bitmap: bytes | None) -> tuple[list[bytes], int]:
    """The lines of ``text`` that ``bitmap`` keeps, and how many lines it has."""
    lines = text.split(b"\n")
    if bitmap is None:
        return lines, len(lines)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little")[:len(lines)]
    return [line for line, bit in zip(lines, bits.tolist()) if bit] + lines[len(bits):], len(lines)


def keep_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: turn each document's list of dropped lines into its bitmap."""
    for batch in batches:
        maps = [keep_bitmap(lines) for lines in batch["lines"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(maps, pa.binary())],
                                         names=["doc_id", "text_hash", "keep"])


def line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Keep bitmaps of the documents that lose lines: ``doc_id, text_hash, keep``.

    ``text_hash`` is Spark's ``xxhash64`` of the text.  Rows that repeat a ``doc_id``
    count as one document.  Null and empty texts, and rows without a ``doc_id``,
    lose nothing.  Only ``doc_id`` and ``text`` are read.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    lines = written(texts.mapInArrow(line_keys(min_chars), LINES), "line-keys")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("key"), F.col("check"), F.col("doc_id").desc()]
    scratch_root(docs.sparkSession)
    ordered = lines.repartitionByRange(partitions, *order).sortWithinPartitions(*order, "line").checkpoint()
    counts: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for key, check, n, top in ordered.mapInArrow(boundary_runs, "key LONG, check LONG, docs LONG, top LONG").collect():
        counts.setdefault((key, check), []).append((n, top))
    edges = {k: (sum(n for n, _ in runs), max(top for _, top in runs)) for k, runs in counts.items() if len(runs) > 1}
    dropped = ordered.mapInArrow(shared_lines(min_docs, edges), "doc_id LONG, text_hash LONG, line INT")
    return (dropped.groupBy("doc_id", "text_hash").agg(F.collect_list("line").alias("lines"))
            .mapInArrow(keep_bitmaps, "doc_id LONG, text_hash LONG, keep BINARY"))


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with each row's bitmap (null: keep all) in a new column, and that column's name."""
    doc, text_hash, keep = free_names(docs, "bitmap_doc", "bitmap_text", "bitmap")
    maps = written(bitmaps, "line-bitmaps").toDF(doc, text_hash, keep)
    match = (docs["doc_id"] == maps[doc]) & (F.xxhash64(docs["text"]) == maps[text_hash])
    return docs.join(maps, match, "left").drop(doc, text_hash), keep


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` without the lines that many documents share; every row and column stays.

    The remaining lines are joined by newlines.  A text that loses all its lines
    becomes empty; a null text stays null.
    """
    joined, keep = with_bitmaps(docs, line_bitmaps(docs, min_chars, min_docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [text if text is None or keep_map is None
                     else b"\n".join(kept_lines(text, keep_map)[0])
                     for text, keep_map in zip(batch["text"].cast(pa.binary()).to_pylist(), batch[keep].to_pylist())]
            texts = pa.array(texts, pa.binary()).cast(batch.schema.field(at).type)
            names = [name for name in batch.schema.names if name != keep]
            yield pa.RecordBatch.from_arrays([texts if n == "text" else batch[n] for n in names], names=names)

    return joined.mapInArrow(run, docs.schema)


def line_digests(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """What :func:`drop_shared_lines` does to each document, as counts and a checksum.

    Returns ``doc_id, n_lines`` (before dropping; a null or empty text is one empty
    line), ``n_dropped`` and ``kept_sha256`` (lowercase hex of the UTF-8 result).
    """
    narrow = docs.select("doc_id", "text")
    joined, keep = with_bitmaps(narrow, line_bitmaps(narrow, min_chars, min_docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, dropped, digests = [], [], []
            for text, keep_map in zip(batch["text"].cast(pa.binary()).to_pylist(), batch[keep].to_pylist()):
                kept, n = kept_lines(text or b"", keep_map)
                total.append(n)
                dropped.append(n - len(kept))
                digests.append(hashlib.sha256(b"\n".join(kept)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64()),
                 pa.array(digests, pa.string())], names=["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    return joined.mapInArrow(run, "doc_id LONG, n_lines LONG, n_dropped LONG, kept_sha256 STRING")


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and checksums of all documents after dropping lines that three or more share."""
    return line_digests(read_table(spark, root, "documents"), min_chars=20, min_docs=3)
