"""The stock admission rule, applied to products' movements in arrival order.

A withdrawal (OUT) is admitted only if the remaining stock covers it; a
refused withdrawal takes nothing.  Receipts (IN) add to the stock.  Other
movement types are skipped.  For an unknown product (no opening stock)
every withdrawal is admitted and no level is kept.

The rule is order dependent and not a running sum, so it is applied to rows
sorted by (product, arrival id).  This module is the per-task helper; Spark
groups and distributes the products: rows are grouped by a hash bucket of
the product (``applyInPandas`` in batch, ``applyInPandasWithState`` in
streaming, where each bucket's product levels are the state), so one
Python call folds many products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

# A product's running entry: [known, opening, level, admitted, refused].
KNOWN, OPENING, LEVEL, ADMITTED, REFUSED = range(5)


def insufficient_message(product_id: int, available: int, requested: int) -> str:
    """Text of a refused withdrawal."""
    return f"Insufficient stock for product_id {product_id}. Available: {available}, Requested: {requested}"


def new_entry(opening) -> list:
    known = opening is not None and not pd.isna(opening)
    start = int(opening) if known else None
    return [known, start, start, 0, 0]


def fold(book: dict, pdf: pd.DataFrame) -> tuple[pd.DataFrame, list]:
    """Apply the rule to the rows of ``pdf`` (several products) in (product, arrival) order.

    ``pdf`` has product_id, stock_txn_id, transaction_type, quantity and
    opening_stock (used for a product not yet in ``book``).  ``book`` maps
    product id to its running entry and is updated in place.  Returns the
    rows sorted, with ``admitted`` (OUT rows taken) and ``available`` (level
    before the row), and the product ids touched, in order.
    """
    order = np.lexsort((pdf["stock_txn_id"].to_numpy(np.int64), pdf["product_id"].to_numpy(np.int64)))
    rows = pdf.iloc[order].reset_index(drop=True)
    pids = rows["product_id"].tolist()
    kinds = rows["transaction_type"].tolist()
    qtys = rows["quantity"].tolist()
    openings = rows["opening_stock"].tolist()
    admitted = [False] * len(pids)
    available = [0] * len(pids)
    touched: list = []
    current, entry = None, None
    for i, pid in enumerate(pids):
        if pid != current:
            current = pid
            entry = book.get(pid)
            if entry is None:
                entry = book[pid] = new_entry(openings[i])
            touched.append(pid)
        level = entry[LEVEL]
        available[i] = level if level is not None else 0
        kind, q = kinds[i], qtys[i]
        if kind == "IN":
            if entry[KNOWN]:
                entry[LEVEL] = level + q
        elif kind == "OUT":
            if not entry[KNOWN] or level >= q:
                admitted[i] = True
                entry[ADMITTED] += 1
                if entry[KNOWN]:
                    entry[LEVEL] = level - q
            else:
                entry[REFUSED] += 1
    return rows.assign(admitted=admitted, available=available), touched


def admit_frame(pdf: pd.DataFrame, level: int | None) -> tuple[pd.DataFrame, int | None]:
    """The rule for one product's rows (stock_txn_id, transaction_type, quantity) from ``level``."""
    rows = pdf.assign(product_id=0, opening_stock=level)
    book: dict = {}
    out, _ = fold(book, rows)
    return out.drop(columns=["opening_stock"]), book[0][LEVEL] if book else level
