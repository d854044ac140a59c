"""Projection that evaluates costly expressions exactly once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """``df.select(*keep, *exprs)``, with ``exprs`` shielded behind a generator.

    When a projected column feeds an inner join, Catalyst infers ``IS NOT NULL``
    on it and pushes that filter below the projection, where it re-evaluates the
    column's whole expression; a costly parse would then run twice per row.
    Filters on a generator's output stay above it, so producing the columns
    through ``inline`` (one struct per row) evaluates each expression once.
    """
    fields = F.struct(*[expr.alias(name) for name, expr in exprs.items()])
    return df.select(*keep, F.inline(F.array(fields)))
