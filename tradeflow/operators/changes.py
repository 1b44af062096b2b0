"""Table changes as set transforms: current snapshot + change set -> new snapshot.

File tables do not support UPDATE, DELETE or MERGE, so every change is a
pure DataFrame transform.  Each function returns a ``Change``:

* ``report``: one row per request (accepted or rejected, and why) or per
  affected row, as the caller sees it;
* ``tables``: the new versions of the tables it rewrites;
* ``kept``: files of such a table that stay as they are, if only the others are rewritten;
* ``appended``: rows to append to append-only tables (audit log, stock
  ledger, new purchase orders), with new ids already assigned.

``tradeflow.plans.snapshots.commit`` writes a Change as a new snapshot
version.  Requests are joined to the tables by key; counts needed for a
guard are aggregated per key before the join, so a hot key never fans out.
New ids continue after the current maximum, in request order.
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.columns import ntz, round_money
from tradeflow.functions.rules import strip_or_null, strip_text
from tradeflow.operators import quality
from tradeflow.session import shared_folder
from tradeflow.sources.tables import ORDER_STATUSES, SCHEMAS, Tables

DEFAULT_AS_OF = dt.datetime(2026, 7, 1)
DEFAULT_USER = "system"
STILL_REFERENCED = "Cannot delete — still referenced."


@dataclass
class Change:
    report: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)
    kept: dict[str, tuple[str, ...]] = field(default_factory=dict)


def with_new_ids(rows: DataFrame, id_col: str, existing: DataFrame, order: list[str]) -> DataFrame:
    """Give ``rows`` fresh ids in ``id_col``: max existing id + 1, + 2, ... in ``order``.

    The sorted rows are written once to the shared checkpoint folder, so that numbering and counting
    see the same partitions. A row's position comes from ``monotonically_increasing_id`` (partition index in
    the high bits, row position in the low bits), and each partition's offset is the running count of the
    partitions before it. Only these counts -- one row per partition -- are gathered into one task.
    """
    shared_folder(rows.sparkSession)
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_base"))
    body = rows.drop(id_col) if id_col in rows.columns else rows
    tagged = (body.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
              .withColumn("_part", F.shiftright("_mid", 33))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_part", "_off"))
    return (tagged.join(F.broadcast(offsets), "_part").crossJoin(F.broadcast(base))
            .withColumn(id_col, F.col("_base") + F.col("_off") + F.col("_pos") + 1)
            .drop("_mid", "_part", "_pos", "_off", "_base"))


def audit_rows(df: DataFrame, table_name: str, operation: str, record_id: Column,
               old_values: Column | None, new_values: Column | None,
               changed_by: str = DEFAULT_USER, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Audit entries (without log_id) for the rows of ``df``; JSON of the changed fields."""
    null_text = F.lit(None).cast("string")
    return df.select(
        F.lit(table_name).alias("table_name"), F.lit(operation).alias("operation"),
        record_id.cast("bigint").alias("record_id"), F.lit(changed_by).alias("changed_by"),
        (old_values if old_values is not None else null_text).alias("old_values"),
        (new_values if new_values is not None else null_text).alias("new_values"),
        ntz(at).alias("changed_at"))


def append_audit(t: Tables, rows: DataFrame) -> DataFrame:
    """Assign log ids after the current audit log and return rows in the audit schema."""
    names = [f.name for f in SCHEMAS["audit_log"].fields]
    return with_new_ids(rows, "log_id", t.audit_log, ["table_name", "record_id"]).select(*names)


def row_json(df: DataFrame, cols: list[str] | None = None) -> Column:
    """The row (or some of its columns) as a JSON object."""
    return F.to_json(F.struct(*[F.col(c) for c in (cols or df.columns)]))


# Status changes

def order_status_update(t: Tables, requests: DataFrame, changed_by: str = DEFAULT_USER,
                        at: dt.datetime = DEFAULT_AS_OF) -> Change:
    """Apply (order_id, requested_status) requests; any move between the three valid statuses is allowed."""
    o = t.sales_order
    req = requests.select("order_id", F.col("requested_status"))
    rep = (req.join(o.select("order_id", F.col("order_status").alias("old_status")), "order_id", "left")
           .withColumn("accepted", F.coalesce(F.col("requested_status").isin(*ORDER_STATUSES), F.lit(False)))
           .withColumn("error", F.when(~F.col("accepted"), F.lit("Invalid status")))
           .withColumn("new_status", F.when(F.col("accepted"), F.col("requested_status"))
                       .otherwise(F.col("old_status")))
           .select("order_id", "old_status", "requested_status", "accepted", "error", "new_status"))
    ok = rep.filter("accepted").select("order_id", "old_status", F.col("new_status").alias("_new"))
    new_orders = (o.join(ok.select("order_id", "_new"), "order_id", "left")
                  .withColumn("order_status", F.coalesce("_new", "order_status")).select(*o.columns))
    audit = audit_rows(ok, "Orders", "UPDATE", F.col("order_id"),
                       F.to_json(F.struct(F.col("old_status").alias("order_status"))),
                       F.to_json(F.struct(F.col("_new").alias("order_status"))), changed_by, at)
    return Change(rep, {"sales_order": new_orders}, {"audit_log": append_audit(t, audit)})


def order_status_changes(old_orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Orders present in both snapshots whose status text differs."""
    a = old_orders.select("order_id", F.col("order_status").alias("old_status"))
    b = new_orders.select("order_id", F.col("order_status").alias("new_status"))
    return a.join(b, "order_id").filter(F.col("old_status") != F.col("new_status"))


def cancel_purchase_orders(t: Tables, requests: DataFrame, changed_by: str = DEFAULT_USER,
                           at: dt.datetime = DEFAULT_AS_OF) -> Change:
    """Cancel requested purchase orders; only exactly 'Pending' ones may be cancelled."""
    po = t.purchase_order
    rep = (requests.select("po_id").join(po.select("po_id", F.col("po_status").alias("old_status")), "po_id", "left")
           .withColumn("accepted", F.coalesce(F.col("old_status") == "Pending", F.lit(False)))
           .withColumn("error", F.when(~F.col("accepted"), F.lit("Only Pending orders can be cancelled")))
           .withColumn("new_status", F.when(F.col("accepted"), F.lit("Cancelled")).otherwise(F.col("old_status"))))
    ok = rep.filter("accepted").select("po_id")
    new_po = (po.join(ok.withColumn("_hit", F.lit(True)), "po_id", "left")
              .withColumn("po_status", F.when(F.col("_hit"), F.lit("Cancelled")).otherwise(F.col("po_status")))
              .select(*po.columns))
    audit = audit_rows(ok, "Purchase_Order", "UPDATE", F.col("po_id"),
                       F.to_json(F.struct(F.lit("Pending").alias("po_status"))),
                       F.to_json(F.struct(F.lit("Cancelled").alias("po_status"))), changed_by, at)
    return Change(rep.select("po_id", "old_status", "accepted", "error", "new_status"),
                  {"purchase_order": new_po}, {"audit_log": append_audit(t, audit)})


def _ledger_rows(t: Tables, rows: DataFrame, kind: str, at: dt.datetime, order: list[str]) -> DataFrame:
    """New stock ledger rows (product_id, quantity) of one type, dated ``at``, with new ids."""
    extra = [c for c in order if c not in ("product_id", "quantity")]
    body = rows.select("product_id", F.lit(kind).alias("transaction_type"), F.col("quantity").cast("int"),
                       ntz(at).alias("transaction_date"), *extra)
    names = [f.name for f in SCHEMAS["stock_movement"].fields]
    return with_new_ids(body, "stock_txn_id", t.stock_movement, order).select(*names)


def _add_stock(products: DataFrame, delta: DataFrame) -> DataFrame:
    """Raise each product's stock by ``delta`` (product_id, _delta summed per product)."""
    per = delta.groupBy("product_id").agg(F.sum("_delta").alias("_delta"))
    return (products.join(per, "product_id", "left")
            .withColumn("stock_quantity",
                        (F.col("stock_quantity") + F.coalesce(F.col("_delta"), F.lit(0))).cast("int"))
            .select(*products.columns))


def receive_purchase_orders(t: Tables, requests: DataFrame, changed_by: str = DEFAULT_USER,
                            at: dt.datetime = DEFAULT_AS_OF, strict: bool = False) -> Change:
    """Receive requested purchase orders: status Received, stock up, IN ledger and audit rows.

    As on the receiving page, only an order already 'Received' is refused
    ('Already received'); ``strict=True`` accepts only 'Pending' orders.
    Orders whose quantity is not above 0 are refused ('Invalid quantity').
    """
    po = t.purchase_order.select("po_id", "product_id", "quantity", "po_status")
    status = F.col("po_status")
    refused = (status == "Received") if not strict else (status != "Pending")
    rep = (requests.select("po_id").join(po, "po_id", "left")
           .withColumn("error", F.when(status.isNull(), F.lit("Purchase order not found"))
                       .when(refused, F.lit("Already received" if not strict else "Only Pending orders can be received"))
                       .when(F.coalesce(F.col("quantity") <= 0, F.lit(True)), F.lit("Invalid quantity")))
           .withColumn("accepted", F.col("error").isNull())
           .withColumn("quantity_added", F.when(F.col("accepted"), F.col("quantity")).otherwise(F.lit(0)).cast("int")))
    ok = rep.filter("accepted").select("po_id", "product_id", "quantity")
    new_po = (t.purchase_order.join(ok.select("po_id", F.lit(True).alias("_hit")), "po_id", "left")
              .withColumn("po_status", F.when(F.col("_hit"), F.lit("Received")).otherwise(F.col("po_status")))
              .select(*t.purchase_order.columns))
    new_products = _add_stock(t.product, ok.select("product_id", F.col("quantity").alias("_delta")))
    ledger = _ledger_rows(t, ok, "IN", at, ["po_id"]).drop("po_id")
    audit = audit_rows(ok, "Purchase_Order", "UPDATE", F.col("po_id"),
                       F.to_json(F.struct(F.lit("Pending").alias("po_status"))),
                       F.to_json(F.struct(F.lit("Received").alias("po_status"))), changed_by, at)
    return Change(rep.select("po_id", "product_id", "accepted", "error", "quantity_added"),
                  {"purchase_order": new_po, "product": new_products},
                  {"stock_movement": ledger, "audit_log": append_audit(t, audit)})


def create_purchase_orders(t: Tables, requests: DataFrame, changed_by: str = DEFAULT_USER,
                           at: dt.datetime = DEFAULT_AS_OF) -> Change:
    """Validate (product_id, supplier_id, quantity, unit_cost) requests; accepted ones become Pending orders."""
    req = requests.select(F.col("product_id").cast("bigint"), F.col("supplier_id").cast("bigint"),
                          F.col("quantity").cast("int"), F.col("unit_cost").cast("decimal(10,2)"))
    rep = (req.withColumn("errors", quality.purchase_order_errors(req))
           .withColumn("accepted", F.col("errors").isNull())
           .select("product_id", "supplier_id", "quantity", "unit_cost", "accepted", "errors"))
    ok = rep.filter("accepted")
    rows = ok.select(F.lit(None).cast("bigint").alias("po_id"), "supplier_id", "product_id", "quantity", "unit_cost",
                     F.lit("Pending").alias("po_status"), ntz(at).alias("created_at"))
    names = [f.name for f in SCHEMAS["purchase_order"].fields]
    new_po = with_new_ids(rows, "po_id", t.purchase_order, ["product_id", "supplier_id"]).select(*names)
    audit = audit_rows(new_po, "Purchase_Order", "INSERT", F.col("po_id"), None,
                       row_json(new_po, ["supplier_id", "product_id", "quantity", "unit_cost"]), changed_by, at)
    return Change(rep, {}, {"purchase_order": new_po, "audit_log": append_audit(t, audit)})


# Upserts with form validation

def _upsert(t: Tables, table: str, key: str, audit_name: str, changes: DataFrame, errors: Column,
            cleaned: list[Column], changed_by: str, at: dt.datetime) -> Change:
    current = t.get(table)
    cols = current.columns
    checked = changes.withColumn("errors", errors)
    rejected = checked.filter(F.col("errors").isNotNull())
    accepted = checked.filter(F.col("errors").isNull()).select(*cleaned)
    old_json = (current.groupBy(key)
                .agg(F.first(F.to_json(F.struct(*[F.col(c) for c in cols]))).alias("_old")))
    marked = accepted.join(old_json, key, "left")
    new_table = current.join(accepted.select(key), key, "left_anti").select(*cols).unionByName(accepted)
    audit = audit_rows(marked, audit_name, "UPDATE", F.col(key), F.col("_old"),
                       F.to_json(F.struct(*[F.col(c) for c in cols])), changed_by, at)
    audit = audit.withColumn("operation", F.when(F.col("old_values").isNull(), F.lit("INSERT"))
                             .otherwise(F.lit("UPDATE")))
    return Change(new_table, {table: new_table},
                  {"audit_log": append_audit(t, audit), f"{table}_rejected": rejected})


def upsert_customers(t: Tables, changes: DataFrame, changed_by: str = DEFAULT_USER,
                     at: dt.datetime = DEFAULT_AS_OF) -> Change:
    """Merge validated customer rows: update existing keys, insert new ones; text stored trimmed."""
    cleaned = [F.col("customer_id"), strip_text(F.col("name")).alias("name"),
               strip_or_null(F.col("phone")).alias("phone"), strip_or_null(F.col("email")).alias("email"),
               strip_or_null(F.col("address")).alias("address"), F.col("customer_status"), F.col("join_date")]
    return _upsert(t, "customer_account", "customer_id", "Customer", changes,
                   quality.customer_errors(changes), cleaned, changed_by, at)


def upsert_products(t: Tables, changes: DataFrame, changed_by: str = DEFAULT_USER,
                    at: dt.datetime = DEFAULT_AS_OF) -> Change:
    """Merge validated product rows: update existing keys, insert new ones."""
    cleaned = [F.col("product_id"), strip_text(F.col("name")).alias("name"), F.col("price"),
               F.col("stock_quantity"), F.col("category_id")]
    return _upsert(t, "product", "product_id", "Product", changes,
                   quality.product_errors(changes), cleaned, changed_by, at)


def upsert_suppliers(t: Tables, changes: DataFrame, changed_by: str = DEFAULT_USER,
                     at: dt.datetime = DEFAULT_AS_OF) -> Change:
    """Merge validated supplier rows: update existing keys, insert new ones."""
    cleaned = [F.col("supplier_id"), strip_text(F.col("name")).alias("name"),
               strip_or_null(F.col("contact")).alias("contact"), strip_or_null(F.col("city")).alias("city"),
               F.col("supplier_status"), F.col("join_date")]
    return _upsert(t, "supplier_firm", "supplier_id", "Supplier", changes,
                   quality.supplier_errors(changes), cleaned, changed_by, at)


# Guarded deletes

def _guarded_delete(t: Tables, table: str, key: str, child: str, child_key: str, audit_name: str,
                    message: str, requests: DataFrame, changed_by: str, at: dt.datetime,
                    others: tuple[str, ...] = ()) -> Change:
    """Delete requested keys that no other table references.

    Keys that rows of ``child`` reference are refused with ``message`` and their count, keys that only
    tables in ``others`` reference with a general message.
    """
    counts = t.get(child).groupBy(F.col(child_key).alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    rep = (requests.select(F.col(key).alias("id")).distinct().join(counts, "id", "left")
           .withColumn("error", F.when(F.col("_n") > 0, F.format_string(message, F.col("_n")))))
    if others:
        held = functools.reduce(DataFrame.unionByName, [t.get(o).select(F.col(key).alias("id")).distinct() for o in others])
        rep = (rep.join(held.distinct().withColumn("_held", F.lit(True)), "id", "left")
               .withColumn("error", F.coalesce("error", F.when(F.col("_held"), F.lit(STILL_REFERENCED)))))
    rep = rep.select("id", F.col("error").isNull().alias("deleted"), "error")
    gone = rep.filter("deleted").select(F.col("id").alias(key))
    current = t.get(table)
    new_table = current.join(gone, key, "left_anti")
    old_rows = current.join(gone, key, "left_semi")
    audit = audit_rows(old_rows, audit_name, "DELETE", F.col(key), row_json(old_rows), None, changed_by, at)
    return Change(rep, {table: new_table}, {"audit_log": append_audit(t, audit)})


def delete_customers_guarded(t: Tables, requests: DataFrame, changed_by: str = DEFAULT_USER,
                             at: dt.datetime = DEFAULT_AS_OF) -> Change:
    """Delete requested customers (column customer_id) unless they have orders."""
    return _guarded_delete(t, "customer_account", "customer_id", "sales_order", "customer_id", "Customer",
                           "Cannot delete — client has %d order(s).", requests, changed_by, at)


def delete_products_guarded(t: Tables, requests: DataFrame, changed_by: str = DEFAULT_USER,
                            at: dt.datetime = DEFAULT_AS_OF) -> Change:
    """Delete requested products (column product_id) unless an order line or another table refers to them."""
    return _guarded_delete(t, "product", "product_id", "order_detail", "product_id", "Product",
                           "Cannot delete — in %d order(s).", requests, changed_by, at,
                           ("supplier_product", "stock_movement", "purchase_order"))


def delete_suppliers_guarded(t: Tables, requests: DataFrame, changed_by: str = DEFAULT_USER,
                             at: dt.datetime = DEFAULT_AS_OF) -> Change:
    """Delete requested suppliers (column supplier_id) unless they have supply records or purchase orders."""
    return _guarded_delete(t, "supplier_firm", "supplier_id", "supplier_product", "supplier_id", "Supplier",
                           "Cannot delete — has %d supply record(s).", requests, changed_by, at, ("purchase_order",))


# Maintenance jobs driven by parameters

def cancel_stale_orders(t: Tables, as_of: dt.date = DEFAULT_AS_OF.date(), days: int = 60) -> Change:
    """Cancel Pending orders older than ``days`` before ``as_of``; return their goods to stock.

    Restored units are summed per (order, product) for the ledger and per
    product for the stock update; both are map-side aggregates.
    """
    at = dt.datetime.combine(as_of, dt.time())
    cutoff = at - dt.timedelta(days=days)
    o = t.sales_order
    stale = o.filter((F.col("order_status") == "Pending") & (F.col("order_date") < ntz(cutoff))).select("order_id")
    back = (t.order_detail.filter(F.col("quantity") > 0).join(stale, "order_id", "left_semi")
            .groupBy("order_id", "product_id").agg(F.sum("quantity").alias("quantity")))
    existing = t.product.select("product_id")
    back = back.join(existing, "product_id", "left_semi")
    per_product = back.groupBy("product_id").agg(F.sum("quantity").alias("restored_units"))
    rep = (t.product.select("product_id", F.col("stock_quantity").alias("stock_before"))
           .join(per_product, "product_id")
           .filter(F.col("restored_units") > 0)
           .select("product_id", "stock_before", F.col("restored_units").cast("bigint"),
                   (F.col("stock_before") + F.col("restored_units")).cast("bigint").alias("stock_after")))
    new_orders = (o.join(stale.withColumn("_hit", F.lit(True)), "order_id", "left")
                  .withColumn("order_status", F.when(F.col("_hit"), F.lit("Cancelled")).otherwise(F.col("order_status")))
                  .select(*o.columns))
    new_products = _add_stock(t.product, per_product.select("product_id", F.col("restored_units").alias("_delta")))
    ledger = _ledger_rows(t, back, "IN", at, ["order_id", "product_id"])
    return Change(rep, {"sales_order": new_orders, "product": new_products}, {"stock_movement": ledger})


def cancel_stale_orders_sql(as_of: dt.date = DEFAULT_AS_OF.date(), days: int = 60) -> str:
    cutoff = dt.datetime.combine(as_of, dt.time()) - dt.timedelta(days=days)
    return f"""
WITH stale AS (SELECT order_id FROM sales_order WHERE order_status = 'Pending'
               AND order_date < TIMESTAMP '{cutoff:%Y-%m-%d %H:%M:%S}'),
r AS (SELECT product_id, sum(quantity) AS restored FROM order_detail
      WHERE quantity > 0 AND order_id IN (SELECT order_id FROM stale) GROUP BY product_id)
SELECT p.product_id, p.stock_quantity AS stock_before, CAST(r.restored AS BIGINT) AS restored_units,
       CAST(p.stock_quantity + r.restored AS BIGINT) AS stock_after
FROM product p JOIN r ON r.product_id = p.product_id WHERE r.restored > 0
"""


CANCEL_STALE_ORDERS_SQL = cancel_stale_orders_sql()


def purge_inactive_suppliers(t: Tables) -> Change:
    """Delete suppliers with status exactly 'Inactive' and neither supply records nor purchase orders."""
    s = t.supplier_firm
    gone = (s.filter(F.col("supplier_status") == "Inactive")
            .join(t.supplier_product.select("supplier_id"), "supplier_id", "left_anti")
            .join(t.purchase_order.select("supplier_id"), "supplier_id", "left_anti"))
    return Change(gone.select("supplier_id", "name"), {"supplier_firm": s.join(gone.select("supplier_id"),
                                                                               "supplier_id", "left_anti")})


PURGE_INACTIVE_SUPPLIERS_SQL = """
SELECT supplier_id, name FROM supplier_firm s WHERE supplier_status = 'Inactive'
AND NOT EXISTS (SELECT 1 FROM supplier_product sp WHERE sp.supplier_id = s.supplier_id)
AND NOT EXISTS (SELECT 1 FROM purchase_order po WHERE po.supplier_id = s.supplier_id)
"""


def purge_blocked_customers(t: Tables) -> Change:
    """Delete customers with status exactly 'Blocked' that never placed an order."""
    c = t.customer_account
    gone = (c.filter(F.col("customer_status") == "Blocked")
            .join(t.sales_order.select("customer_id"), "customer_id", "left_anti"))
    return Change(gone.select("customer_id", "name"),
                  {"customer_account": c.join(gone.select("customer_id"), "customer_id", "left_anti")})


PURGE_BLOCKED_CUSTOMERS_SQL = """
SELECT customer_id, name FROM customer_account c WHERE customer_status = 'Blocked'
AND NOT EXISTS (SELECT 1 FROM sales_order o WHERE o.customer_id = c.customer_id)
"""


def purge_cancelled_orders(t: Tables) -> Change:
    """Delete Cancelled orders and, by cascade, their lines and payments."""
    o = t.sales_order
    gone = o.filter(F.col("order_status") == "Cancelled").select("order_id").distinct()
    new = {"sales_order": o.filter(~F.coalesce(F.col("order_status") == "Cancelled", F.lit(False))),
           "order_detail": t.order_detail.join(gone, "order_id", "left_anti"),
           "payment": t.payment.join(gone, "order_id", "left_anti")}
    counts = None
    for name in ("sales_order", "order_detail", "payment"):
        before = t.get(name).agg(F.count(F.lit(1)).alias("_b"))
        after = new[name].agg(F.count(F.lit(1)).alias("rows_kept"))
        part = before.crossJoin(after).select(F.lit(name).alias("table_name"),
                                              (F.col("_b") - F.col("rows_kept")).alias("rows_deleted"), "rows_kept")
        counts = part if counts is None else counts.unionByName(part)
    return Change(counts, new)


PURGE_CANCELLED_ORDERS_SQL = """
WITH gone AS (SELECT DISTINCT order_id FROM sales_order WHERE order_status = 'Cancelled')
SELECT 'sales_order' AS table_name, count(*) FILTER (WHERE order_status = 'Cancelled') AS rows_deleted,
       count(*) FILTER (WHERE order_status IS DISTINCT FROM 'Cancelled') AS rows_kept FROM sales_order
UNION ALL
SELECT 'order_detail', count(*) FILTER (WHERE order_id IN (SELECT order_id FROM gone)),
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM gone)) FROM order_detail
UNION ALL
SELECT 'payment', count(*) FILTER (WHERE order_id IN (SELECT order_id FROM gone)),
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM gone)) FROM payment
"""


def archive_closed_orders(t: Tables, as_of: dt.date = DEFAULT_AS_OF.date(), days: int = 365) -> Change:
    """Move orders that are closed and older than ``days`` to the archive, with their lines and payments.

    Closed are Cancelled orders, and Completed ones that are paid in full. The archived rows are appended to the
    ``archived_*`` tables of the new version, which publishes them together with the live tables.
    """
    amounts = {"sales_order": F.col("total_amount"), "order_detail": F.col("quantity") * F.col("price"), "payment": F.col("amount")}
    paid = t.payment.groupBy("order_id").agg(F.sum("amount").alias("_paid"))
    settled = (F.col("order_status") == "Completed") & (F.col("total_amount") <= F.coalesce("_paid", F.lit(0)))
    old = F.col("order_date") < ntz(as_of - dt.timedelta(days=days))
    closed = (t.sales_order.filter(old).join(paid, "order_id", "left").filter((F.col("order_status") == "Cancelled") | settled)
              .select("order_id").distinct().checkpoint())
    live = {name: t.get(name).join(closed, "order_id", "left_anti").select(*SCHEMAS[name].names) for name in amounts}
    archived = {name: t.get(name).join(closed, "order_id", "left_semi").select(*SCHEMAS[name].names) for name in amounts}

    def counts(name: str) -> DataFrame:
        moved, amount = F.col("_gone").isNotNull(), F.coalesce(amounts[name], F.lit(0))
        rows = t.get(name).join(closed.withColumn("_gone", F.lit(True)), "order_id", "left")
        return rows.agg(F.count_if(moved).alias("rows_archived"), F.count_if(~moved).alias("rows_kept"),
                        *[F.coalesce(F.sum(F.when(which, amount)), F.lit(0)).cast("decimal(38,2)").alias(f"amount_{k}")
                          for k, which in (("archived", moved), ("kept", ~moved))]).select(F.lit(name).alias("table_name"), "*")
    return Change(functools.reduce(DataFrame.unionByName, map(counts, amounts)), live, {f"archived_{name}": df for name, df in archived.items()})


ARCHIVE_CLOSED_ORDERS_SQL = """
WITH c AS (SELECT order_id FROM sales_order o WHERE order_date < TIMESTAMP '2026-07-01' - INTERVAL 365 DAY AND (order_status = 'Cancelled'
  OR order_status = 'Completed' AND total_amount <= coalesce((SELECT sum(amount) FROM payment p WHERE p.order_id = o.order_id), 0))),
r AS (SELECT 'sales_order' AS table_name, order_id, total_amount AS v FROM sales_order
      UNION ALL SELECT 'order_detail', order_id, quantity * price FROM order_detail UNION ALL SELECT 'payment', order_id, amount FROM payment),
m AS (SELECT *, order_id IS NOT NULL AND order_id IN (SELECT order_id FROM c) AS gone FROM r)
SELECT table_name, count(*) FILTER (WHERE gone) AS rows_archived, count(*) FILTER (WHERE NOT gone) AS rows_kept,
       CAST(coalesce(sum(v) FILTER (WHERE gone), 0) AS DECIMAL(38,2)) AS amount_archived,
       CAST(coalesce(sum(v) FILTER (WHERE NOT gone), 0) AS DECIMAL(38,2)) AS amount_kept
FROM m GROUP BY table_name
"""


def delete_last_movement(t: Tables, product_id: int = 1, movement_type: str = "OUT") -> Change:
    """Delete the ledger row with the highest id of one product and exact movement type.

    Only the file that holds the row is rewritten; the new version shares all others with the present one.
    """
    m = t.stock_movement
    last = m.filter((F.col("product_id") == product_id) & (F.col("transaction_type") == movement_type)).agg(F.max("stock_txn_id")).first()[0]
    if last is None:
        return Change(m.limit(0))
    gone, rest = F.col("stock_txn_id") == last, F.coalesce(F.col("stock_txn_id") != last, F.lit(True))
    if not t.files("stock_movement"):
        return Change(m.filter(gone), {"stock_movement": m.filter(rest)})
    touched = {unquote(r[0]) for r in m.filter(gone).select("_metadata.file_path").distinct().collect()}
    # The same file may be written file:/a and file:///a.
    kept = tuple(f for f in map(unquote, m.inputFiles()) if urlsplit(f) not in set(map(urlsplit, touched)))
    return Change(m.filter(gone), {"stock_movement": t.spark.read.schema(m.schema).parquet(*touched).filter(rest)}, kept={"stock_movement": kept})


DELETE_LAST_MOVEMENT_SQL = """
SELECT * FROM stock_movement WHERE stock_txn_id = (
  SELECT max(stock_txn_id) FROM stock_movement WHERE product_id = 1 AND transaction_type = 'OUT')
"""


def bulk_price_update(t: Tables, category_name: str = "Laptops", factor: float = 1.05) -> Change:
    """Multiply the prices of one named category's products by ``factor``, rounded to cents."""
    p = t.product
    cats = t.product_category.filter(F.col("category_name") == category_name).select("category_id").distinct()
    hit = p.join(cats, "category_id", "left_semi")
    f = F.lit(str(factor)).cast("decimal(20,10)")
    rep = hit.select("product_id", F.col("price").alias("old_price"), round_money(F.col("price") * f).alias("new_price"))
    new_products = (p.join(rep.select("product_id", "new_price"), "product_id", "left")
                    .withColumn("price", F.coalesce("new_price", "price")).select(*p.columns))
    return Change(rep, {"product": new_products})


BULK_PRICE_UPDATE_SQL = """
SELECT product_id, price AS old_price, CAST(round(price * CAST('1.05' AS DECIMAL(10,4)), 2) AS DECIMAL(10,2)) AS new_price
FROM product WHERE category_id IN (SELECT category_id FROM product_category WHERE category_name = 'Laptops')
"""


def recompute_order_totals(t: Tables) -> Change:
    """Set each order's total to the sum of its lines (orders without lines keep theirs)."""
    o = t.sales_order
    lines = (t.order_detail.groupBy("order_id")
             .agg(F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,2)").alias("new_total")))
    rep = (o.select("order_id", F.col("total_amount").alias("old_total")).join(lines, "order_id")
           .withColumn("changed", F.coalesce(F.col("old_total") != F.col("new_total"), F.lit(True))))
    new_orders = (o.join(lines, "order_id", "left")
                  .withColumn("total_amount", F.coalesce(F.col("new_total").cast("decimal(10,2)"),
                                                         F.col("total_amount")))
                  .select(*o.columns))
    return Change(rep, {"sales_order": new_orders})


RECOMPUTE_ORDER_TOTALS_SQL = """
WITH l AS (SELECT order_id, CAST(sum(quantity * price) AS DECIMAL(38,2)) AS new_total FROM order_detail GROUP BY order_id)
SELECT o.order_id, o.total_amount AS old_total, l.new_total,
       coalesce(o.total_amount <> l.new_total, true) AS changed
FROM sales_order o JOIN l ON l.order_id = o.order_id
"""


def supply_seed(t: Tables, rules: DataFrame) -> Change:
    """Insert supply rows from (supplier_id, product_id, quantity, factor) rules.

    Price is the product price times the factor, rounded to cents; pairs that
    already exist, or that would price at 0 or less, are skipped.
    """
    priced = (rules.join(t.product.select("product_id", "price"), "product_id")
              .select("supplier_id", "product_id", F.col("quantity").cast("int"),
                      round_money(F.col("price") * F.col("factor").cast("decimal(20,10)")).alias("supply_price")))
    new_rows = (priced.filter(F.col("supply_price") > 0)
                .join(t.supplier_product.select("supplier_id", "product_id"), ["supplier_id", "product_id"],
                      "left_anti"))
    return Change(new_rows, {}, {"supplier_product": new_rows})


def po_bootstrap(t: Tables, quantity: int = 20, cost_factor: str = "0.72", at: dt.datetime = DEFAULT_AS_OF) -> Change:
    """One starter purchase order (smallest supplier, smallest product) when there are none.

    Every input is a one-row aggregate, so the cross joins pair single rows.
    """
    n = t.purchase_order.agg(F.count(F.lit(1)).alias("_n"))
    s = t.supplier_firm.agg(F.min("supplier_id").alias("supplier_id"))
    p = t.product.agg(F.min("product_id").alias("product_id"),
                      F.min_by("price", "product_id").alias("_price"))
    row = (n.crossJoin(s).crossJoin(p)
           .filter((F.col("_n") == 0) & F.col("supplier_id").isNotNull() & F.col("product_id").isNotNull())
           .select("supplier_id", "product_id", F.lit(quantity).cast("int").alias("quantity"),
                   round_money(F.col("_price") * F.lit(cost_factor).cast("decimal(20,10)")).alias("unit_cost"),
                   F.lit("Pending").alias("po_status")))
    new = row.withColumn("created_at", ntz(at))
    return Change(row, {}, {"purchase_order": with_new_ids(new, "po_id", t.purchase_order, ["product_id"])})


PO_BOOTSTRAP_SQL = """
SELECT (SELECT min(supplier_id) FROM supplier_firm) AS supplier_id, p.product_id, CAST(20 AS INTEGER) AS quantity,
       CAST(round(p.price * CAST('0.72' AS DECIMAL(10,4)), 2) AS DECIMAL(10,2)) AS unit_cost, 'Pending' AS po_status
FROM product p
WHERE p.product_id = (SELECT min(product_id) FROM product)
  AND (SELECT count(*) FROM purchase_order) = 0 AND (SELECT count(*) FROM supplier_firm) > 0
"""
