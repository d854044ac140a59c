"""Cheapest repair of damaged conversations.

A sound conversation is empty, or it has an optional system turn and then user and assistant
turns in pairs.  Blank and repeated turns must go; other turns may be kept, deleted or
given another role, and missing turns may be inserted.

What matters about a turn is its symbol: its role and whether it is truncated or must go.  Each
symbol has a min-plus matrix that holds the least cost of getting from one state of the role pattern to
another across one such turn.  A run of equal symbols is one power of its matrix, put
together from cached binary powers.  Costs are worked out from the end, and then the edits are read
off from the start, taking the first letter wherever several edits are equally cheap.

Turns are range-partitioned in order, so a very long conversation spreads over many tasks.
Each of its segments is first summed up as one matrix; from those follow the state in which the
segment begins and the costs that follow it.  No task holds more than its own partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitwatch.llm.tables import written
from commitwatch.session import scratch_root

SPACE = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
# States: before any turn, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60
GONE = ""
EMITTED_TOGETHER = 1 << 14
EDITS = ("conv_id LONG, step LONG, edit STRING, turn LONG, role STRING, text STRING, fault STRING, illegal BOOLEAN")
REPORT = ("conv_id LONG, gaps LONG, blank LONG, duplicate LONG, truncated LONG, illegal LONG, cost LONG, audit STRING, "
          "repaired_sha256 STRING")

Vector = tuple[int, ...]
Matrix = tuple[Vector, ...]


def next_turn(state: int) -> int:
    """State after the user or assistant turn that may follow ``state``."""
    return ASSISTANT if state == USER else USER


def edits_of(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """What may be done with a turn: ``(edit, cost, next state)``, by the edits' letters.

    A symbol is ``GONE``, or the initial of the role and a mark if the turn is truncated.
    """
    found = [("D", DELETE, state)]
    if symbol != GONE:
        extra = TRUNCATED * (len(symbol) > 1)
        kept = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(symbol[0])
        if kept == next_turn(state) or (kept == SYSTEM and state == START):
            found.append(("K", extra, kept))
        found.append(("R", REROLE + extra, next_turn(state)))
    return found


def times(a: Matrix, b: Matrix) -> Matrix:
    """Min-plus product: the least cost of ``a`` and then ``b``."""
    return tuple(tuple(min(a[i][k] + b[k][j] for k in STATES) for j in STATES) for i in STATES)


@cache
def binary_power(symbol: str, exponent: int) -> Matrix:
    """Cost matrix of ``2 ** exponent`` equal turns, with insertions before each of them."""
    if exponent:
        half = binary_power(symbol, exponent - 1)
        return times(half, half)
    rows = []
    for state in STATES:
        row, inserted = [NEVER] * 4, 0
        for _ in range(4):
            for _, cost, after in edits_of(symbol, state):
                row[after] = min(row[after], inserted + cost)
            state, inserted = next_turn(state), inserted + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def run_powers(symbol: str, length: int) -> Iterator[Matrix]:
    """The binary powers that make up a run."""
    return (binary_power(symbol, k) for k in range(length.bit_length()) if length >> k & 1)


def cost_before(symbol: str, length: int, after: Vector) -> Vector:
    """Least cost from each state to the end, given the cost after a run."""
    for power in run_powers(symbol, length):
        after = tuple(min(power[i][j] + after[j] for j in STATES) for i in STATES)
    return after


# Cost of completing the pattern after the last turn.
AT_END: Vector = (0, 2 * INSERT, INSERT, 0)


def choose_edits(runs: list[tuple[str, int]], state: int, after: Vector, last: bool) -> Iterator[tuple[str, int]]:
    """The cheapest edits as ``(edit, next state)``, the first in ASCII order of equally cheap ones.

    ``after`` has the costs that follow the runs; ``last`` says that no turn follows.
    """
    follow = [after]
    for symbol, length in reversed(runs):
        follow.append(cost_before(symbol, length, follow[-1]))
    for (symbol, length), end in zip(runs, follow[-2::-1]):
        before = cost_before(symbol, length, end)
        for left in range(length - 1, -1, -1):
            behind = cost_before(symbol, left, end)
            while True:
                options = [(edit, new, cost + behind[new]) for edit, cost, new in edits_of(symbol, state)]
                options.append(("I", next_turn(state), INSERT + before[next_turn(state)]))
                edit, state = min((edit, new) for edit, new, cost in options if cost == before[state])
                yield edit, state
                if edit != "I":
                    break
            before = behind
    while last and AT_END[state]:
        state = next_turn(state)
        yield "I", state


def marked_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with their ``copies``, whether an earlier turn ``repeats`` them, and their last character."""
    folded = written(turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text")).groupBy("conv_id", "turn", "role", "text")
        .agg(F.count("*").alias("copies")).withColumn("said", F.xxhash64("role", "text")), "distinct-turns")
    # a null turn comes first, also inside a struct
    repeated = (folded.groupBy("conv_id", "said").agg(F.count("*").alias("n"), F.min(F.struct("turn")).alias("first"))
                .where("n > 1").select("conv_id", "said", "first"))
    return folded.join(repeated, ["conv_id", "said"], "left").select(
        "conv_id", "turn", "role", "text", "copies", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("repeats"),
        F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).alias("end"))


def faults(end: str, repeats: bool, copies: int) -> list[tuple[str | None, int]]:
    """First fault of a turn and of its copies, as ``(fault, number)``."""
    if not end:
        return [("blank", copies)]
    if repeats:
        return [("duplicate", copies)]
    first = None if end in ".!?" else "truncated"
    return [(first, 1), ("duplicate", copies - 1)] if copies > 1 else [(first, 1)]


def symbol_of(role: str, fault: str | None) -> str:
    """The symbol of a turn."""
    return GONE if fault in ("blank", "duplicate") else (role[:1] or " ") + "~" * (fault == "truncated")


def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """The rows of each conversation of a sorted partition."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv, own in groupby(rows, key=lambda row: row["conv_id"]):
        yield conv, list(own)


def runs_of(rows: list[dict]) -> list[tuple[str, int]]:
    """Turns of a segment with equal consecutive symbols collapsed."""
    symbols = ((symbol_of(row["role"], fault), n) for row in rows
               for fault, n in faults(row["end"], row["repeats"], row["copies"]))
    return [(symbol, sum(n for _, n in same)) for symbol, same in groupby(symbols, key=lambda s: s[0])]


def outer_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: the cost matrix of the first and the last conversation of a partition."""
    def summed(conv: int, rows: list[dict]) -> dict:
        total = tuple(tuple(NEVER * (i != j) for j in STATES) for i in STATES)
        for symbol, length in runs_of(rows):
            for power in run_powers(symbol, length):
                total = times(total, power)
        return {"part": rows[0]["part"], "conv_id": conv, "initial": rows[-1]["role"][:1], "costs": [c for row in total for c in row]}

    first, last = None, None
    for conv, rows in segments(batches):
        last = (conv, rows)
        first = first or last
    found = [summed(*x) for x in ([first, last] if last is not first else [first]) if x]
    yield pa.RecordBatch.from_pylist(found, schema=pa.schema(
        [("part", pa.int32()), ("conv_id", pa.int64()), ("initial", pa.string()), ("costs", pa.list_(pa.int64()))]))


def end_states(after: dict[tuple[int, int], Vector]):
    """Arrow task: for each segment in ``after``, the state it ends in for each state it may begin in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv, rows in segments(batches):
            if costs := after.get((rows[0]["part"], conv)):
                ends = []
                for state in STATES:
                    end = state
                    for _, end in choose_edits(runs_of(rows), state, costs, False):
                        pass
                    ends.append(end)
                found.append({"part": rows[0]["part"], "conv_id": conv, "ends": ends})
        yield pa.RecordBatch.from_pylist(found, schema=pa.schema(
            [("part", pa.int32()), ("conv_id", pa.int64()), ("ends", pa.list_(pa.int32()))]))
    return run


# What a segment has to know of its neighbours: state it begins in, costs that follow, last initial before it, whether it is the last.
Context = tuple[int, Vector, str | None, bool]


def split_conversations(ordered: DataFrame) -> dict[tuple[int, int], Context]:
    """Context of each segment of the conversations that span partitions, by partition and conversation.

    A partition shares at most its first and its last conversation, so what reaches the driver is
    bounded by the number of partitions.
    """
    narrow = ordered.drop("text")
    found: dict[int, list] = {}
    for row in narrow.mapInArrow(outer_segments, "part INT, conv_id LONG, initial STRING, costs ARRAY<LONG>").collect():
        found.setdefault(row.conv_id, []).append(row)
    after, initials = {}, {}
    for conv, own in found.items():
        own.sort(key=lambda row: row.part)
        costs, before = AT_END, [None] + [row.initial for row in own[:-1]]
        for row, initial in zip(own[::-1], before[::-1] if len(own) > 1 else ()):
            after[row.part, conv], initials[row.part, conv] = costs, initial
            costs = tuple(min(row.costs[4 * i + j] + costs[j] for j in STATES) for i in STATES)
    if not after:
        return {}
    ends = {(row.part, row.conv_id): row.ends
            for row in narrow.mapInArrow(end_states(after), "part INT, conv_id LONG, ends ARRAY<INT>").collect()}
    contexts, states = {}, {}
    for part, conv in sorted(ends):
        state = states.get(conv, START)
        contexts[part, conv] = (state, after[part, conv], initials[part, conv], part == found[conv][-1].part)
        states[conv] = ends[part, conv][state]
    return contexts


def repairs(contexts: dict[tuple[int, int], Context]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow task: one row for each edit of each conversation of a sorted partition."""
    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                        ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()), ("illegal", pa.bool_())])

    def edited(conv: int, rows: list[dict]) -> Iterator[dict]:
        state, after, before, last = contexts.get((rows[0]["part"], conv), (START, AT_END, None, True))
        chosen = choose_edits(runs_of(rows), state, after, last)
        for row in rows:
            for fault, n in faults(row["end"], row["repeats"], row["copies"]):
                for _ in range(n):
                    for edit, state in chosen:
                        if edit != "I":
                            break
                        yield {"conv_id": conv, "edit": edit, "role": NAMES[state], "text": ""}
                    illegal = before is not None and before + row["role"][:1] not in ("su", "ua", "au")
                    before = row["role"][:1]
                    kept = {} if edit == "D" else {"role": row["role"] if edit == "K" else NAMES[state], "text": row["text"]}
                    yield {"conv_id": conv, "edit": edit, "turn": row["turn"], "fault": fault,
                           "illegal": illegal, **kept}
        for edit, state in chosen:
            yield {"conv_id": conv, "edit": edit, "role": NAMES[state], "text": ""}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, step = [], 0
        for conv, rows in segments(batches):
            step = max(step, rows[0]["part"] << 40)
            for row in edited(conv, rows):
                held.append(row | {"step": step})
                step += 1
                if len(held) >= EMITTED_TOGETHER:
                    yield pa.RecordBatch.from_pylist(held, schema=schema)
                    held = []
        yield pa.RecordBatch.from_pylist(held, schema=schema)
    return run


def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: stream the edits of conversations, in order, into one row for each."""
    names = [column.split()[0] for column in REPORT.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()] * 2
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv, edits in groupby(rows, key=lambda row: row["conv_id"]):
        counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        turns, first, last, illegal, cost, audit, digest, joint = 0, None, None, 0, 0, bytearray(), hashlib.sha256(), b""
        for row in edits:
            edit, fault, turn = row["edit"], row["fault"], row["turn"]
            audit += edit.encode()
            illegal += bool(row["illegal"])
            cost += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[edit]
            if fault:
                counts[fault] += 1
                cost += TRUNCATED * (fault == "truncated" and edit != "D")
            if turn is not None and turn != last:
                turns, first, last = turns + 1, turn if first is None else first, turn
            if edit != "D":
                digest.update(joint + f"{row['role']}:{row['text']}".encode())
                joint = b"\n"
        gaps = last - first + 1 - turns if turns else 0
        values = [conv, gaps, *counts.values(), illegal, cost, audit.decode(), digest.hexdigest()]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Marked turns in order of conversation and turn, with the number of their partition."""
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scratch_root(turns.sparkSession)
    marked = written(marked_turns(turns), "marked-turns")
    return (marked.repartitionByRange(partitions, "conv_id", "turn", "role", F.left("text", F.lit(64)))
            .sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("part", F.spark_partition_id()).checkpoint())


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation sound, one row per edit.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns are taken by
    ``turn``, nulls first, and equal ones by role and text.  A null role or text is one space.
    Rows without a ``conv_id`` belong to no conversation and are left out.

    Returns ``conv_id``, ``step`` (ascending within a conversation), ``edit`` (Keep, Delete, Insert or Rerole by its
    initial), the ``turn`` it applies to, the repaired ``role`` and ``text`` (null if deleted), the ``fault`` found
    (blank, duplicate or truncated) and whether the turn and the one before it are an ``illegal`` pair.
    """
    ordered = ordered_turns(turns)
    return ordered.mapInArrow(repairs(split_conversations(ordered)), EDITS)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What :func:`repaired_turns` finds and does, one row per conversation.

    Returns ``conv_id``; ``gaps`` in the turn numbers; the numbers of ``blank``, ``duplicate`` and ``truncated`` turns and of
    ``illegal`` neighbours; the ``cost`` of the repair; the ``audit``, which is the initials of its edits; and
    ``repaired_sha256`` of the repaired ``role:text`` lines.  ``conversations`` may name more ``conv_id`` values: those
    without turns have zeros, an empty audit and the hash of an empty text.

    A SHA-256 has to read its text in order, so one task streams the repaired turns of a
    conversation that spans partitions.
    """
    spark = turns.sparkSession
    ordered = ordered_turns(turns)
    contexts = split_conversations(ordered)
    edit = repairs(contexts)
    if contexts:
        spread = F.broadcast(spark.createDataFrame(sorted({(conv,) for _, conv in contexts}), "conv_id LONG"))
        found = ordered.join(spread, "conv_id", "left_anti").mapInArrow(lambda rows: summaries(edit(rows)), REPORT).union(
            ordered.join(spread, "conv_id", "left_semi").mapInArrow(edit, EDITS).repartition("conv_id")
            .sortWithinPartitions("conv_id", "step").mapInArrow(summaries, REPORT))
    else:
        found = ordered.mapInArrow(lambda rows: summaries(edit(rows)), REPORT)
    if conversations is None:
        return found
    ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    nothing = {name: 0 for name in found.columns[1:7]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(found, "conv_id", "left").fillna(nothing)
