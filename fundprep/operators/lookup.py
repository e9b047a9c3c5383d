"""Small lookup tables: size-checked before they are compiled into a plan.

A lookup is only turned into a literal after its row count is proven to be
under a bound. Beyond the bound callers join it, and Spark chooses how from the
sizes it measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows a lookup may have to be compiled into a literal expression.
LITERAL_LIMIT = 5_000


def bounded_rows(df: DataFrame, limit: int) -> list | None:
    """All rows of ``df`` if it has at most ``limit`` rows, else None.

    Reads at most ``limit + 1`` rows, so an unexpectedly large table is never
    pulled whole to the driver.
    """
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None
