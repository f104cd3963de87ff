"""Keep an expensive per-row computation from being evaluated more than once.

Catalyst's predicate pushdown moves a filter below a projection by substituting
each column alias with its defining expression. A filter on a column derived
from a JSON parse, a set of regular expressions or a Python UDF therefore
re-runs that work inside the filter, once per reference (for a UDF, a second
Arrow round trip). ``evaluated_once`` passes the chosen columns through a
one-element generator: filters on them stay above it, while filters on the
other columns still move below it, and the projection underneath computes each
expression once (with code generation's common-subexpression elimination).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluated_once(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The same rows and columns, with ``columns`` (default: all) behind a pushdown barrier."""
    guarded = list(df.columns) if columns is None else list(columns)
    passed = [c for c in df.columns if c not in guarded]
    out = df.select(*passed, F.inline(F.array(F.struct(*[F.col(c) for c in guarded]))))
    return out if columns is None else out.select(*df.columns)
