"""Approximate nearest neighbours by cross-polytope hashing.

Unit vectors are rotated by sign flips and fast Hadamard transforms and assigned to
the nearest signed axis.  A cell joins the axes of two or more rotations, and there are
more cells the larger the table is, so the share of vectors that a query looks at falls
as the table grows.  Near vectors often share a cell, and a query also probes the next
nearest cells in each of several tables.  Candidates from the probed cells are ranked by
their exact distance.

Equal vectors are searched as one, so a very common vector costs no more than a rare one.
Cells are packed into crates of bounded average size, which are the units of the shuffle.
A query goes to a crate once, with the list of cells to look up there.  Crates that are
still large are dealt into parts, and each pair of a vector part and a query part is
searched in a group of its own that returns only its best few per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitwatch.llm.hashing import mix
from commitwatch.llm.tables import read_table, written

TABLES = 10
PROBES = 96
PART_VECTORS = 4096
PART_QUERIES = 512
# Queries whose probes are ranked in one go.
RANKED_TOGETHER = 256


def rotated(vectors: np.ndarray, *seed: int) -> np.ndarray:
    """Pseudo-random rotation: three rounds of sign flips and a fast Hadamard transform."""
    size = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([*seed, size]).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        out = out * flips
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            out = out.reshape(len(vectors), size)
            step *= 2
    return out


def fineness(vectors: int) -> int:
    """Dimensions that cells tell apart beyond the first rotation; doubles whenever the table grows eightfold."""
    return 1 << max((max(vectors, 1).bit_length() - 1) // 3 - 1, 0)


def cells(vectors: np.ndarray, table: int, fine: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest cells of each unit vector in a table, nearest first; fewer if there are fewer cells.

    The first rotation offers all its axes, and later ones those of ``fine`` dimensions, or as many
    as make equally many cells.  A cell is the nearer, the less its axes fall short of the best ones.
    """
    size = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    widths = [size]
    while fine:
        widths.append(min(fine, size))
        fine //= 2 * widths[-1]
    short, names = np.zeros((len(vectors), 1)), np.zeros((len(vectors), 1), np.uint64)
    for rotation, width in enumerate(widths):
        turned = rotated(vectors, table, rotation)
        turned = (turned / np.linalg.norm(turned, axis=1, keepdims=True))[:, :width]
        signed = np.concatenate([turned, -turned], axis=1)
        missing = (signed.max(axis=1, keepdims=True) - signed) ** 2
        total = (short[:, :, None] + missing[:, None, :]).reshape(len(vectors), -1)
        order = total.argmin(axis=1)[:, None] if probes == 1 else np.argsort(total, axis=1, kind="stable")[:, :probes]
        short = np.take_along_axis(total, order, axis=1)
        before = np.take_along_axis(names, order // (2 * width), axis=1)
        names = mix(before + (order % (2 * width) + 1).astype(np.uint64))
    return names


def _placed(fine: int, crates: int, tables: int, probes: int):
    """Arrow task: one row per vector and crate, with the vector's cells in that crate."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            values = batch["vector"].flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                every = np.flatnonzero(sizes == size)
                for at in np.split(every, range(RANKED_TOGETHER, len(every), RANKED_TOGETHER)):
                    vectors = values[starts[at][:, None] + np.arange(size)].astype(np.float64)
                    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                    found = np.concatenate([mix(cells(unit, table, fine, probes) + np.uint64(table * 65536 + size))
                                            for table in range(tables)], axis=1)
                    row = np.repeat(np.arange(len(at)), found.shape[1])
                    cell = found.ravel()
                    crate = (cell % np.uint64(crates)).astype(np.int64) * 65536 + size
                    order = np.lexsort((crate, row))
                    row, cell, crate = row[order], cell[order].view(np.int64), crate[order]
                    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (crate[1:] != crate[:-1])])
                    lists = pa.ListArray.from_arrays(pa.array(np.r_[first, len(row)].astype(np.int32)), pa.array(cell))
                    rows = batch.take(pa.array(at[row[first]]))
                    yield pa.RecordBatch.from_arrays([rows["id"], rows["vector"], pa.array(crate[first]), lists],
                                                     names=["id", "vector", "crate", "cells"])
    return run


def _search(k: int):
    """Arrow task for one group: the ``k`` vectors nearest to each query among those in its cells."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table["ask"].to_numpy().astype(bool)
        ids = table["id"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        lists = table["cells"].combine_chunks()
        ends = np.cumsum(lists.value_lengths().to_numpy())
        named = lists.flatten().to_numpy()
        holder = np.repeat(np.arange(len(ids)), np.diff(ends, prepend=0))
        offered = np.flatnonzero(~asks[holder])
        offered = offered[np.argsort(named[offered], kind="stable")]
        cell, points = named[offered], holder[offered]
        found: list[tuple[np.ndarray, ...]] = []
        for query in np.flatnonzero(asks):
            wanted = named[ends[query - 1] if query else 0:ends[query]]
            spans = zip(np.searchsorted(cell, wanted), np.searchsorted(cell, wanted, side="right"))
            near = np.unique(np.concatenate([points[a:b] for a, b in spans]))
            apart = np.sqrt(((vectors[near].astype(np.float64) - vectors[query]) ** 2).sum(axis=1))
            if len(near) > k:
                close = apart <= np.partition(apart, k - 1)[k - 1]
                near, apart = near[close], apart[close]
            best = np.lexsort((ids[near], apart))[:k]
            found.append((np.full(len(best), ids[query]), ids[near[best]], apart[best]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]})
    return run


def _dealt(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search each crate in groups of bounded size."""
    def parts(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("crate").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    sizes = written(parts(vectors, PART_VECTORS, "v_parts").join(parts(queries, PART_QUERIES, "q_parts"), "crate"),
                    "crate-sizes")

    def deal(rows: DataFrame, own: str, other: str, ask: bool) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        placed = rows.join(sizes, "crate").withColumn("mine", part).withColumn("theirs", every)
        v, q = ("theirs", "mine") if ask else ("mine", "theirs")
        return placed.select("crate", F.col(v).alias("v"), F.col(q).alias("q"), "id", "vector", "cells",
                             F.lit(ask).alias("ask"))

    return deal(vectors, "v_parts", "q_parts", False).union(deal(queries, "q_parts", "v_parts", True)).groupBy(
        "crate", "v", "q").applyInArrow(_search(k), "query_id LONG, vec_id LONG, score DOUBLE")


def usable(vector: Column) -> Column:
    """True for a vector with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _first(rows: DataFrame, k: int, key: str, *order: str) -> DataFrame:
    """The first ``k`` rows of each ``key``, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, tables: int = TABLES,
                       probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries among
    them.  ``score`` is the Euclidean distance in double precision, ties go to the
    smaller ``vec_id``.  A query never finds its own id.  Vectors that are null, zero
    or not finite take no part, nor do rows without an id; vectors of another length
    are not compared.  Rows that repeat an id and vector count once.  A query whose
    cells hold fewer than ``k`` others is searched against all vectors.
    """
    rows = written(vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("member"), F.col("embedding").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("ask")).distinct(), "vectors")
    # An id with several vectors takes several places until it is counted once, and the query's own id takes some too.
    places = (k + 1) * (rows.groupBy("member").count().agg(F.max("count")).first()[0] or 1)
    # Equal vectors go by their smallest id.
    classes = written(rows.groupBy("vector").agg(F.min("member").alias("id"), F.max("ask").alias("ask"),
                                                 F.count("*").alias("members")), "vector-classes")
    asking = written(rows.where("ask").join(classes.select("vector", "id"), "vector").select("member", "id").distinct(),
                     "asking")
    repeated = rows.join(classes.where("members > 1").select("vector", "id"), "vector").select("id", "member").distinct()
    members = written(_first(repeated, places, "id", "member").select("id", "member")
                      .union(classes.where("members = 1").select("id", F.col("id").alias("member"))), "class-members")

    plain, queries = classes.select("id", "vector"), classes.where("ask").select("id", "vector")
    count = classes.count()
    fine, crates = fineness(count), 1 + count * tables // PART_VECTORS
    schema = f"id LONG, vector {rows.schema['vector'].dataType.simpleString()}, crate LONG, cells ARRAY<LONG>"
    found = written(_dealt(plain.mapInArrow(_placed(fine, crates, tables, 1), schema),
                           queries.mapInArrow(_placed(fine, crates, tables, probes), schema), places)
                    .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")), "candidates")
    few = queries.join(found.groupBy("query_id").count().where(F.col("count") >= places),
                       F.col("id") == F.col("query_id"), "left_anti")
    whole = [F.size("vector").cast("long").alias("crate"), F.array(F.lit(0).cast("long")).alias("cells")]
    rest = _dealt(plain.select("id", "vector", *whole), few.select("id", "vector", *whole), places)
    merged = found.union(rest).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    best = _first(merged, places, "query_id", "score", "vec_id").select("query_id", F.col("vec_id").alias("id"), "score")
    listed = best.join(members, "id").select(F.col("query_id").alias("id"), F.col("member").alias("vec_id"), "score")
    listed = _first(listed, places, "id", "score", "vec_id").drop("rank")
    pairs = (asking.withColumnRenamed("member", "query_id").join(listed, "id").where("query_id <> vec_id")
             .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    return _first(pairs, k, "query_id", "score", "vec_id").select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest embeddings of every hundredth one, searched among all."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
