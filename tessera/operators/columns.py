"""Columns computed once per row.

Catalyst pushes a filter below the projection that defines the columns it
tests, by copying the defining expressions into the filter. For cheap
expressions that is right; for parsing (JSON, split and regex work) it
means the same text is parsed again for every reference. Columns added by
``add_once`` come out of a generator over a one-element array, which the
optimizer does not see through, so each is evaluated exactly once per row
and later filters run on the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_once(df: DataFrame, columns: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """``keep`` (default: all columns of ``df``) plus ``columns``, each
    evaluated once per row."""
    kept = df.columns if keep is None else keep
    fields = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*kept, F.inline(F.array(fields)))
