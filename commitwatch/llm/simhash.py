"""Near-duplicate documents by SimHash: fingerprints joined with themselves in binary tries.

Each text has a 64-bit fingerprint, and two texts link when their fingerprints differ
in few bits.  Equal fingerprints are folded first, so a group of exact copies is one
fingerprint, however large it is.

- With ``budget`` differing bits allowed, two linked fingerprints agree in at least one
  of ``budget + 1`` parts of their bits.  The fingerprints that agree in a part form
  a group.  A crowded group is cut again by the parts of its other bits, until every
  group fits a task, so no group grows with the corpus.
- The sorted fingerprints of a group are a binary trie whose nodes are ranges.  The join
  starts at the pair (root, root) and goes down both sides together.  It counts the
  bits in which a pair differs and leaves the pair once they exceed the budget.
- Pairs within a budget of one bit are merged first.  A pair of nodes that lies within
  one merged group needs no further visit, so dense clusters never list all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitwatch.llm.components import connected_components
from commitwatch.llm.tables import read_table, written

BITS = 64
SEED = 42
# Fingerprints that one group may hold before it is cut by further bits.
GROUP_PRINTS = 1 << 17
# Pairs of trie nodes that are visited at once, and shingles whose bits are counted at once.
VISITED_TOGETHER = 1 << 18
COUNTED_TOGETHER = 1 << 14


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text: each bit that is set in over half of the hashes of its ``words``-word shingles.

    Words are runs of non-space bytes with A-Z in lower case, joined by one space.  Repeated
    shingles count each time.  A shorter text is one shingle; a text without words gives 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    ends = ends[min(words, len(tokens)) - 1:]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), COUNTED_TOGETHER):
        spans = zip(starts[at:at + COUNTED_TOGETHER].tolist(), ends[at:at + COUNTED_TOGETHER].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(words: int):
    """Arrow task: ``doc_id, print`` of each text; a null is an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", words) for text in batch["text"].cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())], names=["doc_id", "print"])
    return run


def finer_masks(mask: int, budget: int) -> list[int]:
    """``mask`` extended by each of ``budget + 1`` parts of the bits it leaves out, as signed numbers."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    parts = [sum(1 << int(bit) for bit in part) for part in np.array_split(free, budget + 1)]
    return [(mask | part) - (1 << BITS if (mask | part) >> (BITS - 1) & 1 else 0) for part in parts]


def agreeing_groups(prints: DataFrame, budget: int, largest: int) -> DataFrame:
    """``mask, key, print``: groups of fingerprints that agree in the bits of a mask.

    Every two fingerprints that differ in ``budget`` bits or fewer share a group.  Groups of
    more than ``largest`` fingerprints are replaced by finer ones.
    """
    masks = finer_masks(0, budget)
    rows = prints.select(F.explode(F.array(*map(F.lit, masks))).alias("mask"), "print")
    done = []
    while True:
        rows = rows.select("mask", F.col("mask").bitwiseAND(F.col("print")).alias("key"), "print")
        crowded = written(rows.groupBy("mask", "key").count().where(F.col("count") > largest).select("mask", "key"),
                          "crowded-groups")
        if crowded.isEmpty():
            break
        done.append(rows.join(crowded, ["mask", "key"], "left_anti"))
        finer = {mask: finer_masks(mask % (1 << BITS), budget) for mask in masks}
        masks = sorted({mask for parts in finer.values() for mask in parts})
        parts = F.create_map(*[x for mask, own in finer.items() for x in (F.lit(mask), F.array(*map(F.lit, own)))])
        rows = written(rows.join(crowded, ["mask", "key"], "left_semi")
                       .select(F.explode(parts[F.col("mask")]).alias("mask"), "print").distinct(), "finer-groups")
    for settled in done:
        rows = rows.union(settled)
    return rows


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked positions one label, the smallest position of their component."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return labels
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def trie_components(prints: np.ndarray, starts: np.ndarray, budget: int) -> np.ndarray:
    """Component label of each fingerprint, linked within its group at ``budget`` differing bits or fewer.

    ``prints`` are unsigned, distinct and sorted within each group; ``starts`` has the first
    position of each group.  A node is a range of positions, and a pair of nodes
    is the five values first and end of either range and the differing bits so far.
    """
    labels = np.arange(len(prints))
    ones = {}
    ends = np.r_[starts[1:], len(prints)]
    for allowed in sorted({min(1, budget), budget}):
        waiting = [(BITS - 1, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
        while waiting:
            bit, pairs = waiting.pop()
            changes = np.r_[0, np.cumsum(labels[1:] != labels[:-1])]
            a, a_end, b, b_end, _ = pairs
            merged = ((changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (labels[a] == labels[b]))
            pairs = pairs[:, ~merged]
            single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
            left, right = pairs[0, single], pairs[2, single]
            near = np.bitwise_count(prints[left] ^ prints[right]) <= allowed
            labels = merge_labels(labels, left[near], right[near])
            pairs = pairs[:, ~single]
            if pairs.shape[1] > VISITED_TOGETHER:
                half = pairs.shape[1] // 2
                waiting += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            elif pairs.shape[1]:
                if bit not in ones:
                    ones[bit] = np.r_[0, np.cumsum(prints >> np.uint64(bit) & np.uint64(1), dtype=np.int64)]
                waiting.append((bit - 1, _children(pairs, ones[bit], allowed)))
    return labels


def _children(pairs: np.ndarray, ones: np.ndarray, allowed: int) -> np.ndarray:
    """The pairs one bit further down that hold fingerprints and stay within the budget."""
    a, a_end, b, b_end, apart = pairs
    a_one, b_one = a_end - ones[a_end] + ones[a], b_end - ones[b_end] + ones[b]
    down = np.concatenate([np.stack([a, a_one, b, b_one, apart]), np.stack([a_one, a_end, b_one, b_end, apart]),
                           np.stack([a, a_one, b_one, b_end, apart + 1]),
                           np.stack([a_one, a_end, b, b_one, apart + 1])[:, a != b]], axis=1)
    return down[:, (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= allowed)]


def group_links(budget: int):
    """Arrow task: link each fingerprint of a sorted partition to the first one of its component in its group."""
    def links(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        signed = table["print"].to_numpy()
        labels = trie_components(signed.view(np.uint64) ^ np.uint64(1 << (BITS - 1)), starts, budget)
        linked = labels != np.arange(len(labels))
        return pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[labels[linked]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last group may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            mask, key = table["mask"].to_numpy(), table["key"].to_numpy()
            starts = np.r_[0, np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1]
            rest = table.slice(starts[-1])
            if len(starts) > 1:
                yield links(table.slice(0, starts[-1]), starts[:-1])
        if rest is not None:
            yield links(rest, np.array([0]))
    return run


def simhash_components(docs: DataFrame, words: int = 5, budget: int = 3, largest: int = GROUP_PRINTS) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in ``budget`` bits or fewer.

    Returns one row per input row: ``doc_id, fingerprint`` (16 lowercase hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links.  Null, empty and blank texts
    have the fingerprint zero, which links like any other.  Rows that repeat a ``doc_id`` are
    judged one by one.  A row without a ``doc_id`` links with nothing, and its ``component_id`` is null.
    Other columns are ignored.  ``largest`` bounds the fingerprints that one task holds at a time.
    """
    rows = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(fingerprints(words), "doc_id LONG, print LONG"),
                   "fingerprints")
    nodes = written(rows.where("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("first_doc")), "prints")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = agreeing_groups(nodes.select("print"), budget, largest).repartition(partitions, "mask", "key")
    links = written(groups.sortWithinPartitions("mask", "key", "print").mapInArrow(group_links(budget), "a LONG, b LONG"),
                    "print-links")
    components = connected_components(links)
    labels = nodes.join(components, nodes["print"] == components["id"]).select("print", "first_doc", "component")
    smallest = labels.groupBy("component").agg(F.min("first_doc").alias("component_doc"))
    owners = nodes.join(labels.join(smallest, "component").select("print", "component_doc"), "print", "left").select(
        "print", F.coalesce("component_doc", "first_doc").alias("component_doc"))
    return rows.join(written(owners, "print-owners"), "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_doc")).alias("component_id"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints over 3-word shingles of all documents, and groups at 3 differing bits or fewer."""
    return simhash_components(read_table(spark, root, "documents"), words=3, budget=3)
