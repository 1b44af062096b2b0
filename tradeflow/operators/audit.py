"""Audit rows from snapshot differences.

Any change set, expressed as an old and a new version of a table, becomes
audit entries: INSERT for keys only in the new version, DELETE for keys
only in the old one, UPDATE for keys whose watched fields differ.  The
values are JSON objects of the watched fields.  One full outer join on the
key, no per-row Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.columns import ntz
from tradeflow.operators.changes import DEFAULT_AS_OF, DEFAULT_USER


def audit_from_diff(old: DataFrame, new: DataFrame, key: str, table_name: str, fields: list[str],
                    changed_by: str = DEFAULT_USER, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Audit entries (log_id still null) for the differences between two versions of a table."""
    a = old.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in fields]).alias("_old"))
    b = new.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in fields]).alias("_new"))
    j = a.join(b, "_k", "full_outer")
    op = (F.when(F.col("_old").isNull(), F.lit("INSERT")).when(F.col("_new").isNull(), F.lit("DELETE"))
          .otherwise(F.lit("UPDATE")))
    changed = F.col("_old").isNull() | F.col("_new").isNull() | ~F.col("_old").eqNullSafe(F.col("_new"))
    return (j.filter(changed)
            .select(F.lit(None).cast("bigint").alias("log_id"), F.lit(table_name).alias("table_name"),
                    op.alias("operation"), F.col("_k").cast("bigint").alias("record_id"),
                    F.lit(changed_by).alias("changed_by"),
                    F.to_json("_old").alias("old_values"), F.to_json("_new").alias("new_values"),
                    ntz(at).alias("changed_at")))
