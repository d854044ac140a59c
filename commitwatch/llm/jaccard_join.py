"""Near-duplicate documents: a similarity join over word shingles by parity sketches.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  At that similarity the two sets differ in few shingles, and the bound
is known from their sizes.  So shingles are hashed into blocks, more blocks than
differences, and each block keeps the XOR of its shingles' hashes (a parity
sketch, whose differing bits can only come from differing shingles).  By the
pigeonhole principle a linked pair agrees in whole blocks, and an equality join on
block sketches finds it.  Sizes are cut into bands, each with its own block count;
linked documents are in the same band or in neighbouring ones.

- Documents with equal sets are folded to one node before any join.
- In a group of nodes with equal sketches each node is first paired with one
  leader only.  Parity bits of the whole sets rule out most false pairs, exact
  intersection counts verify the others, and connected components merge them.
- Groups that still span several components are then compared in blocks of bounded
  size.  At first each node proposes only its nearest partner, which merges most
  components; all pairs between those that remain apart follow last.  So no link is
  lost, and a large group of copies never expands into all its pairs.
- Joins run between written tables, where Spark splits hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitwatch.llm.components import connected_components
from commitwatch.llm.hashing import mix, shingle_sets
from commitwatch.llm.tables import read_table, written

# Block sketches sent per document and band.  Sets that need no more blocks than this
# are joined without any loss.  Larger sets send this many of their blocks; a pair right
# at the threshold then goes unseen with a probability of about (1 - 0.95/e) ** 52, or 2e-10.
MAX_BLOCKS = 52
SPARE_BLOCKS = 2
GROUP_BLOCK = 512
# Shingles, over several texts, whose blocks are sketched in one go.
SKETCHED_TOGETHER = 1 << 16


def band_of(size: int, percent: int) -> int:
    """Number of the size band of a set; sizes whose ratio allows a link are at most one band apart."""
    return int(math.log(size) / math.log(100 / percent) + 1e-9)


def block_count(band: int, percent: int) -> int:
    """Blocks of a band: more than the differences of any linked pair compared in it."""
    largest = (100 / percent) ** (band + 1)
    return int(2 * largest * (100 - percent) / (100 + percent)) + 1 + SPARE_BLOCKS


def node_of(shingles: np.ndarray) -> int:
    """Order-free 64-bit hash of a whole shingle set."""
    total = mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def _pair_sums(values: np.ndarray) -> np.ndarray:
    """Sum of every two of a few values."""
    i, j = np.triu_indices(len(values), 1)
    return values[i] + values[j]


def block_sketches(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Join keys of each set: a hash of (band, block, XOR of the block's shingles) per block.

    A linked pair agrees in three blocks or more.  A block with one shingle would match
    every text that holds some common phrase, and an empty one says even less, so those
    count only together: as two single shingles, one with two empty blocks, or three
    empty blocks.  Three agreeing blocks always include such a set or a fuller block.
    """
    keys = [[np.zeros(0, np.uint64)] for _ in sets]
    filled = [i for i, shingles in enumerate(sets) if len(shingles)]
    if not filled:
        return [k[0].view(np.int64) for k in keys]
    sizes = np.array([len(sets[i]) for i in filled])
    shingles = np.concatenate([sets[i] for i in filled])
    own = np.array([band_of(n, percent) for n in sizes.tolist()])
    for band in (own, own + 1):
        blocks = np.array([block_count(b, percent) for b in band.tolist()])
        begins = np.cumsum(blocks) - blocks
        # the blocks of all sets lie one after the other
        at = ((shingles >> np.uint64(32)) % np.repeat(blocks, sizes).astype(np.uint64)).astype(np.int64)
        at += np.repeat(begins, sizes)
        order = np.argsort(at, kind="stable")
        at = at[order]
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        parity = np.zeros(blocks.sum(), np.uint64)
        parity[at[first]] = np.bitwise_xor.reduceat(mix(shingles[order]), first)
        held = np.bincount(at, minlength=len(parity))
        number = np.arange(1, len(parity) + 1) - np.repeat(begins, blocks)
        sketch = mix(parity ^ mix((number + np.repeat(band << 40, blocks)).astype(np.uint64)))
        for i, begin, count in zip(filled, begins.tolist(), blocks.tolist()):
            sent, within = sketch[begin:begin + min(count, MAX_BLOCKS)], held[begin:begin + min(count, MAX_BLOCKS)]
            keys[i].append(sent[within > 1])
            if count <= MAX_BLOCKS and np.count_nonzero(within < 2) > 1:
                keys[i] += _joint_keys(sent[within == 1], sent[within == 0])
    return [np.concatenate(k).view(np.int64) for k in keys]


def _joint_keys(single: np.ndarray, empty: np.ndarray) -> list[np.ndarray]:
    """Keys of sparse blocks: two single shingles, one with two empty blocks, or three empty blocks."""
    keys = [mix(_pair_sums(single))]
    if len(empty) > 1:
        keys.append(mix(np.add.outer(single, _pair_sums(empty)).ravel()))
        keys += [mix(empty[i] + _pair_sums(empty[i + 1:])) for i in range(len(empty) - 2)]
    return keys


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """One bit per hash value, flipped by each shingle; at least twice as many bits as shingles.

    The number of bits is a power of two, so XOR-ing the halves of a sketch gives the
    sketch of half the width.
    """
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").view(np.uint64)


def _sketch(words: int, percent: int):
    """Arrow task: ``doc_id, n_shingles, node, keys, parity`` of each text; an empty set has no node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys, parity = [], [], [], []
            waiting, held = [], 0
            for shingles in shingle_sets(batch["text"], words):
                sizes.append(len(shingles))
                nodes.append(node_of(shingles) if len(shingles) else None)
                parity.append(parity_bits(shingles).tobytes() if len(shingles) else None)
                waiting.append(shingles)
                held += len(shingles)
                if held > SKETCHED_TOGETHER:
                    keys += block_sketches(waiting, percent)
                    waiting, held = [], 0
            keys += block_sketches(waiting, percent)
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *keys]))),
                 pa.array(parity, pa.binary())], names=["doc_id", "n_shingles", "node", "keys", "parity"])
    return run


def _node_sets(words: int):
    """Arrow task: the sorted shingle hashes of each text as bytes, with the text's node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], words))
            yield pa.RecordBatch.from_arrays(
                [pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "shingles"])
    return run


def _verify(percent: int):
    """Arrow task: keep the pairs whose sets reach the similarity, compared in whole numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def verified(pairs: DataFrame, holders: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of nodes ``a, b`` that really link; ``holders`` names one document (``first_doc``) of each ``node``."""
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    needed = written(holders.join(nodes, "node", "left_semi").select(F.col("first_doc").alias("doc_id")).distinct(),
                     "set-holders")
    texts = docs.select("doc_id", "text").join(needed, "doc_id", "left_semi")
    sets = written(texts.mapInArrow(_node_sets(words), "node LONG, shingles BINARY"), "shingle-sets")
    left = sets.toDF("a", "left")
    right = sets.toDF("b", "right")
    return written(pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right")
                   .mapInArrow(_verify(percent), "a LONG, b LONG").distinct(), "verified-links")


def may_link(sizes: tuple[int, int], parities: tuple[bytes, bytes], percent: int) -> bool:
    """Whether the sizes and parity bits of two sets leave a link possible."""
    if 100 * min(sizes) < percent * max(sizes):
        return False
    narrow, wide = sorted(parities, key=len)
    a, b = int.from_bytes(narrow, "little"), int.from_bytes(wide, "little")
    if len(wide) > len(narrow):
        b = (b >> 8 * len(narrow)) ^ (b & ((1 << 8 * len(narrow)) - 1))
    return (a ^ b).bit_count() * (100 + percent) <= sum(sizes) * (100 - percent)


def possible_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of ``nodes`` (``node, n, parity``) that may link, told without their sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b, parity_a, parity_b = (batch[x].to_pylist() for x in ("n_a", "n_b", "parity_a", "parity_b"))
            keep = [may_link(n, p, percent) for n, p in zip(zip(n_a, n_b), zip(parity_a, parity_b))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(nodes.toDF("b", "n_b", "parity_b"), "b").join(nodes.toDF("a", "n_a", "parity_a"), "a")
            .mapInArrow(run, "a LONG, b LONG"))


def close_pairs(node: np.ndarray, component: np.ndarray, side: np.ndarray, size: np.ndarray,
                parity: list[bytes], percent: int, nearest: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a member block that sizes and parity sketches leave possible; with ``nearest``, one per member.

    The Hamming distance of two sketches is at most the number of shingles in which
    the sets differ, so a pair above the bound cannot link.
    """
    widths = np.array([len(x) // 8 for x in parity])
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        twice = np.flatnonzero(widths == 2 * width)
        sketch = np.frombuffer(b"".join(parity[i] for i in own), np.uint64).reshape(len(own), width)
        wide = np.frombuffer(b"".join(parity[i] for i in twice), np.uint64).reshape(len(twice), 2 * width)
        every = np.concatenate([own, twice])
        sketches = np.concatenate([sketch, wide[:, :width] ^ wide[:, width:]])
        for at, i in enumerate(own):
            near = np.arange(at + 1, len(every))
            j = every[near]
            near = near[(component[j] != component[i]) & ((side[j] != side[i]) | (side[i] == 1))
                        & (100 * np.minimum(size[j], size[i]) >= percent * np.maximum(size[j], size[i]))]
            if len(near):
                apart = np.bitwise_count(sketches[near] ^ sketch[at]).sum(axis=1, dtype=np.int64)
                j = every[near]
                near = apart * (100 + percent) <= (size[j] + size[i]) * (100 - percent)
                j = j[near]
                if nearest and len(j):
                    j = j[[np.argmin(apart[near] / size[j])]]
                yield np.minimum(node[j], node[i]), np.maximum(node[j], node[i])


def _cross_pairs(percent: int, nearest: bool):
    """Arrow task: possible pairs of every member block of a partition sorted by block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            table = pa.Table.from_batches([batch]) if batch is not None else rest.slice(0, 0) if rest else None
            if table is None:
                return
            table = pa.concat_tables([rest, table]) if rest is not None else table
            block = [table[n].to_numpy() for n in ("key", "u", "v")]
            new = np.ones(table.num_rows, bool)
            new[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in block])
            starts = np.r_[np.flatnonzero(new), table.num_rows]
            if batch is not None:  # the last block may go on in the next batch
                starts = starts[:-1]
                rest = table.slice(starts[-1]) if len(starts) else table
            node, component, side, size = (table[n].to_numpy() for n in ("node", "component", "side", "n"))
            parity = table["parity"].to_pylist()
            found = [pair for a, b in zip(starts[:-1], starts[1:]) if b > a + 1
                     for pair in close_pairs(node[a:b], component[a:b], side[a:b], size[a:b], parity[a:b], percent,
                                             nearest)]
            pairs = np.concatenate([np.zeros((2, 0), np.int64), *map(np.stack, found)], axis=1)
            pairs = np.unique(pairs, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])
    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches that have rows, then None."""
    yield from (batch for batch in batches if batch.num_rows)
    yield None


def remaining_pairs(members: DataFrame, components: DataFrame, nodes: DataFrame, percent: int,
                    nearest: bool) -> DataFrame:
    """Candidate pairs of the sketch groups of three or more nodes that still span several components.

    A group's members are dealt into parts of about ``GROUP_BLOCK`` nodes, and each
    pair of parts is a block that is compared on its own, so a large group spreads
    over many tasks.
    """
    found = written(members.join(components, members["node"] == components["id"], "left").select(
        "key", "node", F.coalesce("component", "node").alias("component")), "group-members")
    open_groups = written(found.groupBy("key").agg(
        F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("members > 2 AND low <> high").select("key", F.ceil(F.col("members") / GROUP_BLOCK).cast("int").alias("parts")),
        "open-groups")
    dealt = found.join(open_groups, "key").join(nodes, "node").withColumn(
        "own", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    blocks = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        "key", F.least("own", "other").alias("u"), F.greatest("own", "other").alias("v"), "node", "component", "n",
        "parity", F.when(F.col("own") == F.col("other"), 1).when(F.col("own") < F.col("other"), 0)
        .otherwise(2).alias("side"))
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (blocks.repartition(partitions, "key", "u", "v").sortWithinPartitions("key", "u", "v")
            .mapInArrow(_cross_pairs(percent, nearest), "a LONG, b LONG").distinct())


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose ``words``-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are runs of non-space bytes with A-Z in lower case.  A shorter text is one
    shingle; a text without words, or a null, has none and links with nothing.
    Returns one row per input row: ``doc_id, n_shingles, component_id``, where
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Rows that
    repeat a ``doc_id`` with other text are one document.  A null ``doc_id`` cannot
    be linked to and stays null.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = written(docs.mapInArrow(_sketch(words, percent),
                                       "doc_id LONG, n_shingles LONG, node LONG, keys ARRAY<LONG>, parity BINARY"),
                       "sketches")
    named = sketches.where("doc_id IS NOT NULL AND node IS NOT NULL")
    nodes = written(named.groupBy("node").agg(F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n"),
                                                 F.first("parity").alias("parity")), "nodes")
    rows = named.select("node", F.explode("keys").alias("key"))
    groups = written(rows.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
                     .where("leader <> last").select("key", "leader"), "sketch-groups")
    members = written(rows.join(groups, "key").distinct(), "sketch-members")
    grouped = written(nodes.select("node", "n", "parity").join(members.select("node").distinct(), "node", "left_semi"),
                      "grouped-nodes")
    pairs = written(possible_pairs(members.where("node <> leader").select(
        F.col("leader").alias("a"), F.col("node").alias("b")).distinct(), grouped, percent), "leader-pairs")
    repeated = written(named.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("last"))
                       .where("a <> last").select("doc_id", "a"), "repeated-ids")
    links = verified(pairs, nodes, docs, words, percent).union(
        named.join(repeated, "doc_id").select("a", F.col("node").alias("b")))
    components = connected_components(links)
    for nearest in (True, True, False):
        more = written(remaining_pairs(members.select("key", "node"), components, grouped, percent, nearest),
                       "remaining-pairs")
        if more.isEmpty():
            break
        found = verified(more, nodes, docs, words, percent)
        if not found.isEmpty():
            links = links.union(found)
            components = connected_components(links)
    labels = nodes.join(components, nodes["node"] == components["id"], "left").select(
        "node", "first_doc", F.coalesce("component", "node").alias("label"))
    smallest = labels.groupBy("label").agg(F.min("first_doc").alias("component"))
    owner = written(labels.join(smallest, "label").select("node", "component"), "components")
    return sketches.select("doc_id", "n_shingles", "node").join(owner, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
        .alias("component_id"))


def shingle_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 4-word shingle sets are at least 85 % alike."""
    return near_duplicates(read_table(spark, root, "documents"), words=4, percent=85)
