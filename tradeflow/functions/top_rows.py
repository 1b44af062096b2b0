"""Short lists from the top of a large table, with names looked up from another one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.session import shared_folder


def first_joined(rows: DataFrame, order: list[Column], k: int, others: DataFrame, key: str) -> DataFrame:
    """The first ``k`` rows in ``order`` of ``rows`` joined with ``others`` on ``key``, without joining the whole table.

    A few more rows than needed are taken from the top and looked up. Should too many of them have no partner, four
    times as many are taken.
    """
    shared_folder(rows.sparkSession)
    taken = 2 * k
    while True:
        top = rows.orderBy(*order).limit(taken).checkpoint()
        found = others.join(F.broadcast(top), key).checkpoint()
        if found.count() >= k or top.count() < taken:
            return found.orderBy(*order).limit(k)
        taken *= 4
