"""Broadcasting only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest dimension (categories, manifests, per-day verdicts) broadcast to every task.
DIMENSION_ROWS = 100_000


def broadcast_if_within(df: DataFrame, max_rows: int = DIMENSION_ROWS, beyond: str | None = None) -> DataFrame:
    """`df` hinted for broadcast when a bounded count proves it holds at most `max_rows` rows.

    The count stops after `max_rows + 1` rows.  A larger side is returned
    unhinted, so the optimizer plans a shuffle join for it instead, or with the join
    hint `beyond`: "shuffle_hash" spares the other side a sort if its rows are wide.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df.hint(beyond) if beyond else df
