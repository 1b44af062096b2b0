"""Dealing rows out so that each task groups a bounded number of them."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task groups, about.
ROWS_PER_TASK = 500_000


def dealt(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df``, of at most ``rows`` rows, with rows of equal ``keys`` in one partition.

    Grouping by the keys then needs no other shuffle. It is meant for keys that are mostly different: the number of partitions grows
    with the table, so the memory of a task does not.
    """
    return df.repartition(rows // ROWS_PER_TASK + 1, *keys)
