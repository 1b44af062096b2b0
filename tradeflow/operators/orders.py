"""Order placement, goods receipt and foreign-key actions as set transforms.

* ``place_orders``: order bundles (header, lines, payment) are accepted or
  rejected whole; accepted ones lower stock and write OUT ledger rows.
* ``place_orders_partial``: lines are admitted one by one in arrival order
  against the remaining stock; failing lines are dropped and totals are
  recomputed from the kept lines.
* ``supplier_receipts``: deliveries become supply rows, IN ledger rows and
  stock increases.
* ``post_day``: a day's deliveries and then its order bundles, as one change.
* ``fk_actions``: restrict / cascade / set-null on delete and cascade on
  key change, for every declared reference, over any delete or rename set.

All per-product stock arithmetic is aggregated per product before it is
joined to the product table.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.columns import ntz
from tradeflow.operators.allocation import fitting_requests
from tradeflow.operators.changes import (DEFAULT_AS_OF, Change, _add_stock, _ledger_rows, with_new_ids)
from tradeflow.sources.tables import FOREIGN_KEYS, MONEY, PAYMENT_METHODS, SCHEMAS, TABLE_NAMES, Tables

#: The largest total that the order table can hold, in hundredths.
TOTAL_ROOM = 10**MONEY.precision - 1


def requested_orders(t: Tables, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Headers, lines and payments of order requests given as one row per line.

    New order ids follow the last one in the order in which the requests arrived. What belongs to a whole request is
    taken from its first line; an unknown employee is left out.
    """
    last = t.sales_order.agg(F.coalesce(F.max("order_id"), F.lit(0)).alias("_last"))
    rows = requests.crossJoin(F.broadcast(last)).withColumn("order_id", F.col("_last") + F.col("request_id"))
    whole = F.struct("line_id", "customer_id", "employee_id", "requested_at", "amount", "payment_method")
    first = rows.groupBy("order_id").agg(F.min(whole).alias("r")).select("order_id", "r.*")
    known = t.employee.select("employee_id", F.col("employee_id").alias("_known")).distinct()
    headers = (first.join(known, "employee_id", "left")
               .select("order_id", "customer_id", F.col("_known").alias("employee_id"),
                       F.col("requested_at").cast("timestamp_ntz").alias("order_date")))
    return (headers, rows.select("order_id", "product_id", "quantity", "price"),
            first.select("order_id", "amount", "payment_method"))


def _stock(t: Tables) -> DataFrame:
    """The stock of each product; of rows that share an id, the smallest."""
    return t.product.groupBy("product_id").agg(F.min("stock_quantity").alias("stock"))


def _totals(lines: DataFrame) -> DataFrame:
    """The total of each order, and whether it is too large for the order table (``_large``)."""
    totals = lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("price")).alias("_total"))
    return totals.withColumn("_large", F.col("_total").isNotNull() & F.col("_total").try_cast(MONEY).isNull())


def place_orders(t: Tables, headers: DataFrame, lines: DataFrame, payments: DataFrame,
                 at: dt.datetime = DEFAULT_AS_OF) -> Change:
    """Place whole order bundles; a bundle with any failing part is rejected whole.

    Checks: known customer; at least one line; every line with a known
    product, quantity and price above 0; a total that the order table can hold (in
    the report, one that it cannot is null); a payment, when given, above 0 with
    a valid method; and stock.  Bundles that pass all other checks are judged one by one in the order of their
    ids: a refused bundle takes nothing, so what it asked for is left to those after it.
    """
    prod = _stock(t)
    demand = lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("_q"),
                                                         F.min("quantity").alias("_minq"),
                                                         F.min("price").alias("_minp"))
    line_fail = (demand.join(prod, "product_id", "left")
                 .withColumn("_reason",
                             F.when(F.col("stock").isNull(), F.lit("Unknown product"))
                             .when((F.col("_minq") <= 0) | (F.col("_minp") <= 0), F.lit("Invalid line")))
                 .filter(F.col("_reason").isNotNull()).select("order_id", "_reason"))
    pay_fail = (payments.filter(F.coalesce(F.col("amount") <= 0, F.lit(True))
                                | F.coalesce(~F.col("payment_method").isin(*PAYMENT_METHODS), F.lit(True)))
                .select("order_id", F.lit("Invalid payment").alias("_reason")))
    customers = t.customer_account.select("customer_id").distinct().withColumn("_cust", F.lit(True))
    totals = _totals(lines)
    refused = line_fail.unionByName(pay_fail).unionByName(totals.filter("_large").select("order_id", F.lit("Total too large").alias("_reason")))
    competing = (headers.join(customers, "customer_id", "left_semi").select("order_id").distinct()
                 .join(refused, "order_id", "left_anti"))
    wanted = (demand.join(competing, "order_id", "left_semi")
              .select(F.col("order_id").alias("request"), "product_id", F.col("_q").alias("quantity")))
    placed = fitting_requests(wanted, prod).withColumnRenamed("request", "order_id")
    short = competing.join(placed, "order_id", "left_anti").select("order_id", F.lit("Insufficient stock").alias("_reason"))
    fails = (refused.unionByName(short).groupBy("order_id").agg(F.min("_reason").alias("_reason")))
    has_lines = lines.select("order_id").distinct().withColumn("_has", F.lit(True))
    rep = (headers.join(customers, "customer_id", "left").join(has_lines, "order_id", "left")
           .join(fails, "order_id", "left").join(totals, "order_id", "left")
           .withColumn("reason", F.when(F.col("_cust").isNull(), F.lit("Unknown customer"))
                       .when(F.col("_has").isNull(), F.lit("No lines")).otherwise(F.col("_reason")))
           .withColumn("accepted", F.col("reason").isNull())
           .select("order_id", "accepted", "reason",
                   F.coalesce("_total", F.lit(0)).try_cast(MONEY).alias("total_amount")).checkpoint())
    ok = rep.filter("accepted").select("order_id", "total_amount")
    new_orders = (headers.join(ok, "order_id")
                  .select("order_id", "customer_id", "employee_id", "order_date", "total_amount",
                          F.lit("Pending").alias("order_status")))
    new_lines = lines.join(ok.select("order_id"), "order_id", "left_semi")
    new_pay = with_new_ids(payments.join(ok.select("order_id"), "order_id", "left_semi")
                           .select(F.lit(None).cast("bigint").alias("transaction_id"), "order_id", "amount",
                                   "payment_method", F.lit("Paid").alias("payment_status"),
                                   ntz(at).alias("transaction_date")),
                           "transaction_id", t.payment, ["order_id"]).select(
        *[f.name for f in SCHEMAS["payment"].fields])
    out_rows = new_lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("quantity"))
    ledger = _ledger_rows(t, out_rows, "OUT", at, ["order_id", "product_id"])
    new_products = _add_stock(t.product, out_rows.select("product_id", (-F.col("quantity")).alias("_delta")))
    return Change(rep, {"product": new_products},
                  {"sales_order": new_orders, "order_detail": new_lines, "payment": new_pay,
                   "stock_movement": ledger})


def place_orders_partial(t: Tables, headers: DataFrame, lines: DataFrame,
                         at: dt.datetime = DEFAULT_AS_OF) -> Change:
    """Place orders line by line: lines failing the stock check are dropped, totals recomputed.

    Lines without a quantity and price above 0 are dropped too, and all lines of orders from unknown customers;
    orders from unknown customers are not written. The other lines are judged one by one, by order and then by quantity
    and price, against the stock that the lines before them leave. A line that would make its order's total too large for
    the order table is dropped as well: the room in a total is shared out among the order's lines like stock.
    """
    placeable = headers.join(t.customer_account.select("customer_id").distinct(), "customer_id", "left_semi")
    valid = (lines.filter((F.col("quantity") > 0) & (F.col("price") > 0))
             .join(placeable.select("order_id"), "order_id", "left_semi")
             .orderBy("order_id", "product_id", "quantity", "price").withColumn("request", F.monotonically_increasing_id()).checkpoint())
    large = _totals(valid).filter("_large").select("order_id")
    total = F.concat(F.lit("total of "), F.col("order_id").cast("string")).alias("product_id")
    value = F.least(F.col("quantity") * F.col("price") * 100, F.lit(TOTAL_ROOM + 1)).cast("long")
    wanted = (valid.select("request", F.col("product_id").cast("string"), F.col("quantity").cast("long"))
              .unionByName(valid.join(large, "order_id", "left_semi").select("request", total, value.alias("quantity"))))
    limits = (_stock(t).select(F.col("product_id").cast("string"), F.col("stock").cast("long"))
              .unionByName(large.select(total, F.lit(TOTAL_ROOM).alias("stock"))))
    kept = valid.join(fitting_requests(wanted, limits), "request", "left_semi").drop("request")
    per_order = (lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines_requested"))
                 .join(kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines_kept"),
                                                    F.sum(F.col("quantity") * F.col("price")).alias("_t")),
                       "order_id", "left"))
    rep = (headers.select("order_id").join(per_order, "order_id", "left")
           .select("order_id", F.coalesce("lines_requested", F.lit(0)).alias("lines_requested"),
                   F.coalesce("lines_kept", F.lit(0)).alias("lines_kept"),
                   F.coalesce("_t", F.lit(0)).cast("decimal(10,2)").alias("total_amount")))
    new_orders = (placeable.join(rep.select("order_id", "total_amount"), "order_id")
                  .select("order_id", "customer_id", "employee_id", "order_date", "total_amount",
                          F.lit("Pending").alias("order_status")))
    out_rows = kept.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("quantity"))
    ledger = _ledger_rows(t, out_rows, "OUT", at, ["order_id", "product_id"])
    new_products = _add_stock(t.product, out_rows.select("product_id", (-F.col("quantity")).alias("_delta")))
    return Change(rep, {"product": new_products},
                  {"sales_order": new_orders, "order_detail": kept.select("order_id", "product_id", "quantity", "price"),
                   "stock_movement": ledger})


def supplier_receipts(t: Tables, receipts: DataFrame, at: dt.datetime = DEFAULT_AS_OF) -> Change:
    """Record deliveries (supplier_id, product_id, quantity, supply_price): supply rows, IN ledger, stock up.

    Deliveries of unknown products or from unknown suppliers, and those without a quantity and price above 0, are
    returned as ``refused_receipts`` with the reason.
    """
    products = t.product.select("product_id", F.lit(True).alias("_product")).distinct()
    suppliers = t.supplier_firm.select("supplier_id", F.lit(True).alias("_supplier")).distinct()
    reason = (F.when(F.col("_product").isNull(), F.lit("Unknown product")).when(F.col("_supplier").isNull(), F.lit("Unknown supplier"))
              .when(~F.coalesce((F.col("quantity") > 0) & (F.col("supply_price") > 0), F.lit(False)), F.lit("Invalid delivery")))
    judged = (receipts.join(products, "product_id", "left").join(suppliers, "supplier_id", "left").withColumn("reason", reason)
              .select(*receipts.columns, "reason"))
    rows, refused = judged.filter("reason is null"), judged.filter("reason is not null")
    per_product = rows.groupBy("product_id").agg(F.sum("quantity").alias("received_units"))
    rep = (t.product.select("product_id", F.col("stock_quantity").alias("stock_before")).join(per_product, "product_id")
           .select("product_id", F.col("received_units").cast("bigint"), "stock_before",
                   (F.col("stock_before") + F.col("received_units")).cast("bigint").alias("stock_after")))
    new_products = _add_stock(t.product, per_product.select("product_id", F.col("received_units").alias("_delta")))
    ledger = _ledger_rows(t, rows, "IN", at, ["supplier_id", "product_id"])
    supply = rows.select("supplier_id", "product_id", F.col("quantity").cast("int"),
                         F.col("supply_price").cast("decimal(10,2)"))
    return Change(rep, {"product": new_products}, {"supplier_product": supply, "stock_movement": ledger,
                                                    "refused_receipts": refused})


def post_day(t: Tables, deliveries: DataFrame, requests: DataFrame, at: dt.datetime = DEFAULT_AS_OF) -> Change:
    """Book a day's deliveries and then place its orders with the stock that they leave, as one change.

    The report has one row per table with its rows before and after, the rows added and the given rows that end with another
    value. Refused deliveries and orders are returned as ``refused_receipts`` and ``refused_orders`` with the reason.
    """
    received = supplier_receipts(t, deliveries, at)
    arrived = received.appended["stock_movement"].checkpoint()
    stocked = t.replace(product=received.tables["product"].checkpoint(), stock_movement=t.stock_movement.unionByName(arrived))
    placed = place_orders(stocked, *requested_orders(stocked, requests), at)
    added = {**placed.appended, "supplier_product": received.appended["supplier_product"],
             "stock_movement": arrived.unionByName(placed.appended["stock_movement"])}
    # The report counts these rows and the tables get them: worked out once, they keep both plans small.
    added = {name: rows.checkpoint() for name, rows in added.items()}
    moved = added["stock_movement"]
    signed = F.when(F.col("transaction_type") == "IN", F.col("quantity")).otherwise(-F.col("quantity"))
    other = moved.groupBy("product_id").agg(F.sum(signed).alias("_moved")).filter("_moved != 0")

    def counts(name: str) -> DataFrame:
        changed = t.product.join(other, "product_id", "left_semi") if name == "product" else None
        parts = {"rows_before": t.get(name), "rows_added": added.get(name), "rows_changed": changed}
        rows = [df.select(*[F.lit(int(k == part)).cast("bigint").alias(k) for k in parts]) for part, df in parts.items() if df is not None]
        total = functools.reduce(DataFrame.unionByName, rows).agg(*[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in parts])
        return total.select(F.lit(name).alias("table_name"), "*", (F.col("rows_before") + F.col("rows_added")).alias("rows_after"))
    names = ("product", "sales_order", "order_detail", "supplier_product", "payment", "stock_movement")
    return Change(functools.reduce(DataFrame.unionByName, map(counts, names)), {"product": placed.tables["product"]},
                  {**added, "refused_receipts": received.appended["refused_receipts"],
                   "refused_orders": placed.report.filter("not accepted").select("order_id", "reason")})


def key_change_sets(t: Tables, key_changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Deletes, key changes and refused requests from (change_id, table_name, row_id, new_id); no new id means delete.

    The first request for a row counts. A new id is refused if a row has it already or an earlier request asks for it.
    """
    parents = sorted({fk.parent for fk in FOREIGN_KEYS})
    ids = functools.reduce(DataFrame.unionByName, [t.get(name).select(F.lit(name).alias("table_name"), F.col(SCHEMAS[name].names[0]).alias("new_id"))
                                                   for name in parents]).distinct().withColumn("_taken", F.lit(True))
    firsts = {f"_first_{c}": key_changes.groupBy("table_name", c).agg(F.min("change_id").alias(f"_first_{c}")) for c in ("row_id", "new_id")}
    judged = (key_changes.join(firsts["_first_row_id"], ["table_name", "row_id"]).join(firsts["_first_new_id"], ["table_name", "new_id"], "left")
              .join(ids, ["table_name", "new_id"], "left")
              .withColumn("reason", F.when(F.col("change_id") != F.col("_first_row_id"), F.lit("Row named before"))
                          .when(F.col("_taken"), F.lit("Id is taken"))
                          .when(F.col("change_id") != F.col("_first_new_id"), F.lit("Id asked for before"))).checkpoint())
    good = judged.filter("reason is null")
    return (good.filter("new_id is null").select("table_name", F.col("row_id").alias("key")),
            good.filter("new_id is not null").select("table_name", F.col("row_id").alias("old_key"), F.col("new_id").alias("new_key")),
            judged.filter("reason is not null").select(*key_changes.columns, "reason"))


def fk_actions(t: Tables, deletes: DataFrame, renames: DataFrame) -> Change:
    """Apply the declared reference actions to a delete set and a key-change set.

    ``deletes``: (table_name, key) of parent rows to delete.  A delete is
    refused when a RESTRICT child still references the key; otherwise the
    row goes, CASCADE children go with it and SET NULL children lose the
    reference.  ``renames``: (table_name, old_key, new_key); the parent key
    changes and every child reference follows (ON UPDATE CASCADE).
    The report has one row per (table_name, action) with the rows affected.

    Every row carries what was done to it, so one pass over the key columns of a table counts all of its actions.
    """
    marked: dict[str, DataFrame] = {}
    actions: dict[str, set[str]] = {}
    refused: list[DataFrame] = []

    def mark(name: str, column: str, hits: DataFrame, action: str, value: Column | None = None) -> None:
        """Note ``action`` at rows whose ``column`` is in ``hits`` and put ``value`` there; without a value they go."""
        rows = marked.get(name, t.get(name).withColumns({"_gone": F.lit(False), "_done": F.expr("cast(array() as array<string>)")}))
        hit = F.col("_hit").isNotNull() & ~F.col("_gone")
        changed = {"_done": F.when(hit, F.array_append("_done", F.lit(action))).otherwise(F.col("_done"))}
        changed |= {"_gone": F.col("_gone") | hit} if value is None else {column: F.when(hit, value).otherwise(F.col(column))}
        marked[name] = rows.join(hits.withColumn("_hit", F.lit(True)), column, "left").withColumns(changed).select(*rows.columns)
        actions.setdefault(name, set()).add(action)

    key_of = {name: SCHEMAS[name].fields[0].name for name in TABLE_NAMES}
    parents = sorted({fk.parent for fk in FOREIGN_KEYS})
    for parent in parents:
        pk = key_of[parent]
        asked = deletes.filter(F.col("table_name") == parent).select(F.col("key").alias(pk)).distinct()
        allowed = asked
        for fk in FOREIGN_KEYS:
            if fk.parent == parent and fk.on_delete == "restrict":
                allowed = allowed.join(t.get(fk.child).select(F.col(fk.column).alias(pk)), pk, "left_anti")
        allowed = allowed.checkpoint()
        refused.append(asked.join(allowed, pk, "left_anti").agg(F.count("*").alias("rows"))
                       .select(F.lit(parent).alias("table_name"), F.lit("delete_refused").alias("action"), "rows"))
        mark(parent, pk, allowed, "deleted")
        for fk in FOREIGN_KEYS:
            if fk.parent == parent and fk.on_delete != "restrict":
                cascade = fk.on_delete == "cascade"
                mark(fk.child, fk.column, allowed.withColumnRenamed(pk, fk.column), "cascade_deleted" if cascade else "set_null",
                     None if cascade else F.lit(None).cast("bigint"))
    for parent in parents:
        remap = renames.filter(F.col("table_name") == parent).select(F.col("old_key").alias("_old"), F.col("new_key").alias("_new"))
        mark(parent, key_of[parent], remap.withColumnRenamed("_old", key_of[parent]), "key_updated", F.col("_new"))
        for fk in FOREIGN_KEYS:
            if fk.parent == parent:
                mark(fk.child, fk.column, remap.withColumnRenamed("_old", fk.column), "reference_updated", F.col("_new"))

    def counted(name: str) -> DataFrame:
        times = [F.struct(F.lit(action).alias("action"), F.coalesce(F.sum(F.size("_done") - F.size(F.array_remove("_done", action))), F.lit(0))
                          .cast("bigint").alias("rows")) for action in sorted(actions[name])]
        return marked[name].agg(F.array(*times).alias("all")).select(F.lit(name).alias("table_name"), F.inline("all"))
    report = functools.reduce(DataFrame.unionByName, [*refused, *map(counted, marked)])
    return Change(report, {name: rows.filter("not _gone").drop("_gone", "_done") for name, rows in marked.items()})
