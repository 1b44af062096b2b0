"""Data quality over whole tables: form rules, declared constraints, reconciliation.

Rule checks are one pass per table: every rule becomes a nullable struct,
the broken ones are kept with ``filter`` and ``explode``, and the result is
aggregated per key.  Reference checks aggregate the child column first (one
row per distinct value), so a hot value (a best-selling product) never
skews the anti join.  Duplicate detection aggregates the group key and
joins the counts back instead of using a window, so a large group of copies
is combined map-side rather than sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import rules as R
from tradeflow.functions.dealing import dealt
from tradeflow.functions.rules import (bad_email, bad_phone, error_text, is_blank, negative_or_null,
                                       not_in, not_positive)
from tradeflow.sources.tables import (ALLOWED_VALUES, CUSTOMER_STATUSES, FOREIGN_KEYS, MAX_LENGTH,
                                      NOT_NULL, NUMERIC_CHECKS, RECORD_KEY, SUPPLIER_STATUSES,
                                      TABLE_NAMES, UNIQUE_KEYS, Tables)

# Messages of the data-entry forms, in the order the forms check them.
CUSTOMER_MESSAGES = ("Client name is required.", "Invalid email format.",
                     "Phone: only digits/dashes/spaces.", "Invalid status.")
PRODUCT_MESSAGES = ("Product name required.", "Price must be positive.", "Stock must be 0 or more.",
                    "Category required.")
SUPPLIER_MESSAGES = ("Supplier name required.", "Contact: only digits/dashes/spaces.", "Invalid status.")
PURCHASE_ORDER_MESSAGES = ("Supplier required.", "Product required.", "Quantity must be positive.",
                           "Unit cost must be positive.")


def customer_errors(df: DataFrame, status_col: str = "customer_status") -> Column:
    m = CUSTOMER_MESSAGES
    return error_text((is_blank(F.col("name")), m[0]), (bad_email(F.col("email")), m[1]),
                      (bad_phone(F.col("phone")), m[2]),
                      (not_in(F.col(status_col), CUSTOMER_STATUSES), m[3]))


def product_errors(df: DataFrame) -> Column:
    m = PRODUCT_MESSAGES
    return error_text((is_blank(F.col("name")), m[0]), (not_positive(F.col("price")), m[1]),
                      (negative_or_null(F.col("stock_quantity")), m[2]),
                      (F.col("category_id").isNull(), m[3]))


def supplier_errors(df: DataFrame) -> Column:
    m = SUPPLIER_MESSAGES
    return error_text((is_blank(F.col("name")), m[0]), (bad_phone(F.col("contact")), m[1]),
                      (not_in(F.col("supplier_status"), SUPPLIER_STATUSES), m[2]))


def purchase_order_errors(df: DataFrame) -> Column:
    m = PURCHASE_ORDER_MESSAGES
    return error_text((F.col("supplier_id").isNull(), m[0]), (F.col("product_id").isNull(), m[1]),
                      (not_positive(F.col("quantity")), m[2]), (not_positive(F.col("unit_cost")), m[3]))


def _failures(df: DataFrame, key: str, errors: Column) -> DataFrame:
    return df.select(key, errors.alias("errors")).filter(F.col("errors").isNotNull())


def validate_customers(t: Tables) -> DataFrame:
    """Customer rows that break a rule of the customer form, with the messages."""
    df = t.customer_account
    return _failures(df, "customer_id", customer_errors(df))


def validate_products(t: Tables) -> DataFrame:
    """Product rows that break a rule of the product form."""
    df = t.product
    return _failures(df, "product_id", product_errors(df))


def validate_suppliers(t: Tables) -> DataFrame:
    """Supplier rows that break a rule of the supplier form."""
    df = t.supplier_firm
    return _failures(df, "supplier_id", supplier_errors(df))


def validate_purchase_orders(t: Tables) -> DataFrame:
    """Purchase orders that break a rule of the purchase-order form."""
    df = t.purchase_order
    return _failures(df, "po_id", purchase_order_errors(df))


_WS = R.WHITE
BLANK_NAME_SQL = rf"(name IS NULL OR regexp_matches(name, '\A[{_WS}]*\z'))"


def nonempty_bad_sql(col: str, pattern: str) -> str:
    return f"({col} IS NOT NULL AND {col} <> '' AND NOT regexp_matches({col}, '{pattern}'))"


def _errors_sql(key: str, table: str, rules_sql: list[tuple[str, str]]) -> str:
    parts = ", ".join(f"CASE WHEN {cond} THEN '{msg}' END" for cond, msg in rules_sql)
    return f"""
SELECT {key}, errors FROM (
  SELECT {key}, nullif(concat_ws(' | ', {parts}), '') AS errors FROM {table}) WHERE errors IS NOT NULL
"""


VALIDATE_CUSTOMERS_SQL = _errors_sql("customer_id", "customer_account", [
    (BLANK_NAME_SQL, CUSTOMER_MESSAGES[0]),
    (nonempty_bad_sql("email", R.EMAIL_PATTERN), CUSTOMER_MESSAGES[1]),
    (nonempty_bad_sql("phone", R.PHONE_PATTERN), CUSTOMER_MESSAGES[2]),
    ("coalesce(customer_status NOT IN ('Active', 'Inactive', 'Blocked'), true)", CUSTOMER_MESSAGES[3])])

VALIDATE_PRODUCTS_SQL = _errors_sql("product_id", "product", [
    (BLANK_NAME_SQL, PRODUCT_MESSAGES[0]), ("coalesce(price <= 0, true)", PRODUCT_MESSAGES[1]),
    ("coalesce(stock_quantity < 0, true)", PRODUCT_MESSAGES[2]),
    ("category_id IS NULL", PRODUCT_MESSAGES[3])])

VALIDATE_SUPPLIERS_SQL = _errors_sql("supplier_id", "supplier_firm", [
    (BLANK_NAME_SQL, SUPPLIER_MESSAGES[0]),
    (nonempty_bad_sql("contact", R.PHONE_PATTERN), SUPPLIER_MESSAGES[1]),
    ("coalesce(supplier_status NOT IN ('Active', 'Inactive'), true)", SUPPLIER_MESSAGES[2])])

VALIDATE_PURCHASE_ORDERS_SQL = _errors_sql("po_id", "purchase_order", [
    ("supplier_id IS NULL", PURCHASE_ORDER_MESSAGES[0]), ("product_id IS NULL", PURCHASE_ORDER_MESSAGES[1]),
    ("coalesce(quantity <= 0, true)", PURCHASE_ORDER_MESSAGES[2]),
    ("coalesce(unit_cost <= 0, true)", PURCHASE_ORDER_MESSAGES[3])])


# Declared-rule checks.

def table_rules(table: str) -> list[tuple[str, str, Column]]:
    """(column, rule, broken) for every declared rule of ``table``; null passes length and checks."""
    out: list[tuple[str, str, Column]] = []
    for col in NOT_NULL.get(table, ()):
        out.append((col, "not_null", F.col(col).isNull()))
    for (tbl, col), limit in MAX_LENGTH.items():
        if tbl == table:
            out.append((col, "length", F.coalesce(F.length(col) > limit, F.lit(False))))
    for (tbl, col), op in NUMERIC_CHECKS.items():
        if tbl == table:
            broken = F.col(col) <= 0 if op == "> 0" else F.col(col) < 0
            out.append((col, "check", F.coalesce(broken, F.lit(False))))
    for (tbl, col), values in ALLOWED_VALUES.items():
        if tbl == table:
            out.append((col, "check", F.coalesce(~F.col(col).isin(*values), F.lit(False))))
    return out


def record_key(table: str) -> Column:
    """The row's key as text: the first column, or 'a|b' for the two pair tables (null if any part is)."""
    cols = RECORD_KEY[table]
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat(F.col(cols[0]).cast("string"), F.lit("|"), F.col(cols[1]).cast("string"))


def breaks_any(table: str) -> Column:
    """True when the row breaks at least one declared rule (a plain OR, cheap to evaluate)."""
    out = F.lit(False)
    for _, _, cond in table_rules(table):
        out = out | cond
    return out


def broken_rules(df: DataFrame, table: str) -> Column:
    """Array of (column_name, rule) structs of the rules this row breaks."""
    items = [F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
             for col, rule, cond in table_rules(table)]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def check_violations(t: Tables) -> DataFrame:
    """Rows that break a declared not-null, length or value rule, counted per key.

    One scan per table; rows that break nothing are dropped by a plain
    filter before the per-row list of broken rules is built, and each
    table's items are combined map-side before the small results are unioned.
    """
    parts = []
    for name in TABLE_NAMES:
        df = t.get(name)
        parts.append(df.filter(breaks_any(name))
                     .select(record_key(name).alias("record_key"), F.explode(broken_rules(df, name)).alias("r"))
                     .groupBy(F.lit(name).alias("table_name"), F.col("r.column_name").alias("column_name"),
                              F.col("r.rule").alias("rule"), "record_key")
                     .agg(F.count(F.lit(1)).alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _record_key_sql(table: str) -> str:
    cols = RECORD_KEY[table]
    if len(cols) == 1:
        return f"CAST({cols[0]} AS VARCHAR)"
    return f"CAST({cols[0]} AS VARCHAR) || '|' || CAST({cols[1]} AS VARCHAR)"


def _check_violations_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        for col in NOT_NULL.get(name, ()):
            parts.append((name, col, "not_null", f"{col} IS NULL"))
        for (tbl, col), limit in MAX_LENGTH.items():
            if tbl == name:
                parts.append((name, col, "length", f"coalesce(length({col}) > {limit}, false)"))
        for (tbl, col), op in NUMERIC_CHECKS.items():
            if tbl == name:
                cond = f"{col} <= 0" if op == "> 0" else f"{col} < 0"
                parts.append((name, col, "check", f"coalesce({cond}, false)"))
        for (tbl, col), values in ALLOWED_VALUES.items():
            if tbl == name:
                vals = ", ".join(f"'{v}'" for v in values)
                parts.append((name, col, "check", f"coalesce({col} NOT IN ({vals}), false)"))
    return " UNION ALL ".join(
        f"SELECT '{tbl}' AS table_name, '{col}' AS column_name, '{rule}' AS rule, "
        f"{_record_key_sql(tbl)} AS record_key, count(*) AS rows FROM {tbl} WHERE {cond} GROUP BY 4"
        for tbl, col, rule, cond in parts)


CHECK_VIOLATIONS_SQL = _check_violations_sql()


def unique_violations(t: Tables) -> DataFrame:
    """Key values held by two or more rows where a primary key or unique rule forbids it.

    Almost every key value is held by one row, so keys are dealt out before they are counted, a bounded number to
    each task, and turned into text only if they repeat.
    """
    parts = []
    for name in TABLE_NAMES:
        df = t.get(name)
        size = df.count()
        for cols in UNIQUE_KEYS[name]:
            parts.append(dealt(df.select(*cols).dropna(), list(cols), size).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
                         .filter(F.col("rows") > 1)
                         .select(F.lit(name).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                                 F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unique_sql(name: str, cols: tuple[str, ...]) -> str:
    value = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (f"SELECT '{name}' AS table_name, '{','.join(cols)}' AS key_columns, {value} AS key_value, "
            f"count(*) AS rows FROM {name} WHERE {present} GROUP BY 3 HAVING count(*) > 1")


UNIQUE_VIOLATIONS_SQL = " UNION ALL ".join(
    _unique_sql(name, cols) for name in TABLE_NAMES for cols in UNIQUE_KEYS[name])


def fk_violations(t: Tables) -> DataFrame:
    """Child rows whose non-null reference matches no parent row, counted per missing value."""
    parts = []
    for fk in FOREIGN_KEYS:
        counts = (t.get(fk.child).filter(F.col(fk.column).isNotNull())
                  .groupBy(F.col(fk.column).alias("missing_id")).agg(F.count(F.lit(1)).alias("rows")))
        parents = t.get(fk.parent).select(F.col(fk.parent_column).alias("missing_id"))
        parts.append(counts.join(parents, "missing_id", "left_anti")
                     .select(F.lit(fk.child).alias("child_table"), F.lit(fk.column).alias("child_column"),
                             "missing_id", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FK_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{fk.child}' AS child_table, '{fk.column}' AS child_column, c.{fk.column} AS missing_id, "
    f"count(*) AS rows FROM {fk.child} c WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column}) GROUP BY c.{fk.column}"
    for fk in FOREIGN_KEYS)


def order_total_mismatch(t: Tables) -> DataFrame:
    """Orders whose non-null stored total differs from the sum of their lines (0 without lines)."""
    lines = (t.order_detail.groupBy("order_id")
             .agg(F.sum(F.col("quantity") * F.col("price")).alias("_lines")))
    lines_total = F.coalesce(F.col("_lines"), F.lit(0)).cast("decimal(38,2)")
    return (t.sales_order.filter(F.col("total_amount").isNotNull()).join(lines, "order_id", "left")
            .select("order_id", F.col("total_amount").alias("stored_total"), lines_total.alias("lines_total"))
            .filter(F.col("stored_total") != F.col("lines_total"))
            .withColumn("difference", (F.col("stored_total") - F.col("lines_total")).cast("decimal(38,2)")))


ORDER_TOTAL_MISMATCH_SQL = """
WITH l AS (SELECT order_id, sum(quantity * price) AS s FROM order_detail GROUP BY order_id)
SELECT o.order_id, o.total_amount AS stored_total, CAST(coalesce(l.s, 0) AS DECIMAL(38,2)) AS lines_total,
       CAST(o.total_amount - coalesce(l.s, 0) AS DECIMAL(38,2)) AS difference
FROM sales_order o LEFT JOIN l ON l.order_id = o.order_id
WHERE o.total_amount IS NOT NULL AND o.total_amount <> coalesce(l.s, 0)
"""


def stock_reconciliation(t: Tables) -> DataFrame:
    """Each product's stock against its ledger: in, out, implied opening stock, possible or not."""
    ledger = (t.stock_movement.groupBy("product_id")
              .agg(F.sum(F.when(F.col("transaction_type") == "IN", F.col("quantity"))).alias("_in"),
                   F.sum(F.when(F.col("transaction_type") == "OUT", F.col("quantity"))).alias("_out")))
    in_u = F.coalesce("_in", F.lit(0)).cast("bigint")
    out_u = F.coalesce("_out", F.lit(0)).cast("bigint")
    return (t.product.join(ledger, "product_id", "left")
            .select("product_id", "stock_quantity", in_u.alias("in_units"), out_u.alias("out_units"))
            .withColumn("implied_opening",
                        F.col("stock_quantity").cast("bigint") - F.col("in_units") + F.col("out_units"))
            .withColumn("consistent", F.col("implied_opening") >= 0))


STOCK_RECONCILIATION_SQL = """
WITH l AS (SELECT product_id,
                  sum(CASE WHEN transaction_type = 'IN' THEN quantity END) AS i,
                  sum(CASE WHEN transaction_type = 'OUT' THEN quantity END) AS o
           FROM stock_movement GROUP BY product_id)
SELECT p.product_id, p.stock_quantity, CAST(coalesce(l.i, 0) AS BIGINT) AS in_units,
       CAST(coalesce(l.o, 0) AS BIGINT) AS out_units,
       CAST(p.stock_quantity - coalesce(l.i, 0) + coalesce(l.o, 0) AS BIGINT) AS implied_opening,
       p.stock_quantity - coalesce(l.i, 0) + coalesce(l.o, 0) >= 0 AS consistent
FROM product p LEFT JOIN l ON l.product_id = p.product_id
"""

_DUP_KEY = ["product_id", "transaction_type", "quantity", "transaction_date"]


def duplicate_movements(t: Tables) -> DataFrame:
    """Ledger rows that repeat product, type, quantity and time of another row; the latest is flagged.

    Groups are counted with a map-side aggregate and joined back (null-safe
    on every key column), so even a very large group of copies is never
    gathered into one task.
    """
    rows = t.stock_movement.filter(F.col("transaction_date").isNotNull())
    groups = (rows.groupBy(*[F.col(c).alias(f"_g_{c}") for c in _DUP_KEY])
              .agg(F.count(F.lit(1)).alias("group_size"), F.max("stock_txn_id").alias("_latest"))
              .filter(F.col("group_size") > 1))
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in _DUP_KEY]
    return (rows.join(groups, cond)
            .select("stock_txn_id", "product_id", "group_size",
                    (F.col("stock_txn_id") == F.col("_latest")).alias("is_latest")))


DUPLICATE_MOVEMENTS_SQL = """
WITH g AS (SELECT product_id, transaction_type, quantity, transaction_date, count(*) AS n,
                  max(stock_txn_id) AS latest
           FROM stock_movement WHERE transaction_date IS NOT NULL
           GROUP BY product_id, transaction_type, quantity, transaction_date HAVING count(*) > 1)
SELECT m.stock_txn_id, m.product_id, g.n AS group_size, m.stock_txn_id = g.latest AS is_latest
FROM stock_movement m JOIN g ON m.product_id IS NOT DISTINCT FROM g.product_id
 AND m.transaction_type IS NOT DISTINCT FROM g.transaction_type
 AND m.quantity IS NOT DISTINCT FROM g.quantity AND m.transaction_date = g.transaction_date
"""
