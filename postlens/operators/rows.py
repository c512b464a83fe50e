"""Row selection that stays where it is written.

Catalyst moves filters down through projections and repartitions, which is
right for cheap predicates: they reach the scan.  For a predicate that parses
JSON, moving it below the ``spread`` repartition of a one-split scan would run
the parse in a single task and again after the shuffle.  ``keep`` expresses
the selection as a generator (each row yields itself or nothing); a generator
is not moved, so the test runs once, after the spread, on columns already
computed.

The generated rows carry new column identities, so Spark no longer knows
how they are partitioned: use ``keep`` before a shuffle, and a plain filter
on columns that an aggregate has already materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true, evaluated in place."""
    cols = df.columns
    row = F.array(F.struct(*[F.col(c) for c in cols]))
    return df.select(F.inline(F.when(F.coalesce(condition, F.lit(False)), row))).toDF(*cols)
