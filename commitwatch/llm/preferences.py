"""Preference pairs as training text.

A preference pair holds two conversations that begin alike: one that was chosen and
one that was rejected.  Their longest common run of first turns becomes the prompt,
rendered once.  What follows in each becomes a completion, cut into segments that
say whether the training loss counts there: it does for what the assistant writes,
and not for other turns or for turn headers.

Marks begin with ``<|``.  Where a turn itself holds these characters, a backslash is put
between them, so no text can pass for the start or end of a turn.  Taking one backslash
out of each ``<\\...|`` gives the text back.

Everything is built from Spark's own functions, row by row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "ARRAY<STRUCT<role: STRING, text: STRING>>"
SEGMENTS = "ARRAY<STRUCT<text: STRING, loss: BOOLEAN>>"


def escaped(text: Column) -> Column:
    """``text`` without anything that looks like a mark: ``<|`` becomes ``<\\|``, and ``<\\|`` gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def header(turn: Column) -> Column:
    """Opening mark of a turn."""
    return F.concat(F.lit("<|"), escaped(F.coalesce(turn["role"], F.lit("unknown"))), F.lit("|>\n"))


def body(turn: Column) -> Column:
    """Text of a turn and its end mark."""
    return F.concat(escaped(F.coalesce(turn["text"], F.lit(""))), F.lit("<|end|>\n"))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of first turns in which two conversations agree in role and text."""
    alike = F.zip_with(chosen, rejected, lambda a, b: a.isNotNull() & b.isNotNull()
                       & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differs = F.array_position(alike, F.lit(False))
    return F.when(differs == 0, F.size(alike)).otherwise(differs - 1).cast("int")


def segments(turns: Column) -> Column:
    """Each turn as a header segment without loss and a body segment, with loss if the assistant speaks."""
    return F.flatten(F.transform(turns, lambda turn: F.array(
        F.struct(header(turn).alias("text"), F.lit(False).alias("loss")),
        F.struct(body(turn).alias("text"), (F.coalesce(turn["role"], F.lit("")) == "assistant").alias("loss")))))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render pairs with columns ``pair_id, chosen, rejected`` (arrays of turns with ``role`` and ``text``).

    Returns ``pair_id, n_prompt_turns, prompt, chosen, rejected``, the last two as arrays
    of segments with ``text`` and ``loss``.  Joining the prompt and a completion's
    segments gives that whole conversation back, marks in its texts escaped.  A null conversation has no turns.  If
    one conversation is the beginning of the other, or both are equal, its completion
    is empty.  Other columns are left out.
    """
    turns = pairs.select("pair_id", *[F.coalesce(F.col(side).cast(TURNS), F.array().cast(TURNS)).alias(side)
                                      for side in ("chosen", "rejected")])
    counted = turns.withColumn("n_prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))
    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("n_prompt_turns")),
                                      lambda turn: F.concat(header(turn), body(turn))), "")
    after = {side: segments(F.slice(side, F.col("n_prompt_turns") + 1, F.size(side))).cast(SEGMENTS).alias(side)
             for side in ("chosen", "rejected")}
    return counted.select("pair_id", "n_prompt_turns", prompt.alias("prompt"), after["chosen"], after["rejected"])
