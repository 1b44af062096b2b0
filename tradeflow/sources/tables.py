"""The twelve operational tables: declared schemas, declared rules, loading.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  ``Tables``
reads them lazily with the declared schema, so Catalyst prunes columns and
pushes filters into every scan; nothing is read before an action.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
ID = T.LongType()
TS = T.TimestampNTZType()
STR = T.StringType()
INT = T.IntegerType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "product_category": _schema(("category_id", ID), ("category_name", STR)),
    "employee": _schema(("employee_id", ID), ("name", STR), ("role", STR), ("phone", STR),
                        ("email", STR), ("hire_date", TS)),
    "product": _schema(("product_id", ID), ("name", STR), ("price", MONEY),
                       ("stock_quantity", INT), ("category_id", ID)),
    "customer_account": _schema(("customer_id", ID), ("name", STR), ("phone", STR), ("email", STR),
                                ("address", STR), ("customer_status", STR), ("join_date", TS)),
    "supplier_firm": _schema(("supplier_id", ID), ("name", STR), ("contact", STR), ("city", STR),
                             ("supplier_status", STR), ("join_date", TS)),
    "sales_order": _schema(("order_id", ID), ("customer_id", ID), ("employee_id", ID),
                           ("order_date", TS), ("total_amount", MONEY), ("order_status", STR)),
    "order_detail": _schema(("order_id", ID), ("product_id", ID), ("quantity", INT), ("price", MONEY)),
    "supplier_product": _schema(("supplier_id", ID), ("product_id", ID), ("quantity", INT),
                                ("supply_price", MONEY)),
    "payment": _schema(("transaction_id", ID), ("order_id", ID), ("amount", MONEY),
                       ("payment_method", STR), ("payment_status", STR), ("transaction_date", TS)),
    "stock_movement": _schema(("stock_txn_id", ID), ("product_id", ID), ("transaction_type", STR),
                              ("quantity", INT), ("transaction_date", TS)),
    "purchase_order": _schema(("po_id", ID), ("supplier_id", ID), ("product_id", ID), ("quantity", INT),
                              ("unit_cost", MONEY), ("po_status", STR), ("created_at", TS)),
    "audit_log": _schema(("log_id", ID), ("table_name", STR), ("operation", STR), ("record_id", ID),
                         ("changed_by", STR), ("old_values", STR), ("new_values", STR), ("changed_at", TS)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

#: Begins the name under which a version keeps the archived rows of a table.
ARCHIVED = "archived_"

# Declared rules of the operational schema.

# Columns declared NOT NULL, per table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "product_category": ("category_id", "category_name"),
    "employee": ("employee_id", "name"),
    "product": ("category_id", "name", "price", "product_id", "stock_quantity"),
    "customer_account": ("customer_id", "customer_status", "name"),
    "supplier_firm": ("name", "supplier_id", "supplier_status"),
    "sales_order": ("customer_id", "order_id", "order_status"),
    "order_detail": ("order_id", "price", "product_id", "quantity"),
    "supplier_product": ("product_id", "quantity", "supplier_id", "supply_price"),
    "payment": ("amount", "order_id", "payment_method", "transaction_id"),
    "stock_movement": ("product_id", "quantity", "stock_txn_id", "transaction_type"),
    "purchase_order": ("po_id", "po_status", "product_id", "quantity", "supplier_id", "unit_cost"),
    "audit_log": ("log_id", "operation", "table_name"),
}

# Maximum length in characters of text columns: (table, column) -> limit.
MAX_LENGTH: dict[tuple[str, str], int] = {
    ("product_category", "category_name"): 100,
    ("employee", "name"): 100,
    ("employee", "role"): 50,
    ("employee", "phone"): 20,
    ("employee", "email"): 100,
    ("product", "name"): 100,
    ("customer_account", "name"): 100,
    ("customer_account", "phone"): 20,
    ("customer_account", "email"): 100,
    ("customer_account", "customer_status"): 20,
    ("supplier_firm", "name"): 100,
    ("supplier_firm", "contact"): 20,
    ("supplier_firm", "city"): 50,
    ("supplier_firm", "supplier_status"): 20,
    ("sales_order", "order_status"): 20,
    ("payment", "payment_method"): 20,
    ("payment", "payment_status"): 20,
    ("stock_movement", "transaction_type"): 10,
    ("purchase_order", "po_status"): 20,
    ("audit_log", "table_name"): 50,
    ("audit_log", "operation"): 10,
    ("audit_log", "changed_by"): 100,
}

# Allowed values of enumerated columns (exact text).
CUSTOMER_STATUSES = ("Active", "Inactive", "Blocked")
SUPPLIER_STATUSES = ("Active", "Inactive")
ORDER_STATUSES = ("Pending", "Completed", "Cancelled")
PAYMENT_METHODS = ("Bank Transfer", "Card", "Cash")
PAYMENT_STATUSES = ("Paid", "Partial", "Refunded", "Pending")
MOVEMENT_TYPES = ("IN", "OUT")
PO_STATUSES = ("Pending", "Received", "Cancelled")
AUDIT_OPERATIONS = ("INSERT", "UPDATE", "DELETE", "LOGIN", "LOGOUT")

ALLOWED_VALUES: dict[tuple[str, str], tuple[str, ...]] = {
    ("customer_account", "customer_status"): CUSTOMER_STATUSES,
    ("supplier_firm", "supplier_status"): SUPPLIER_STATUSES,
    ("sales_order", "order_status"): ORDER_STATUSES,
    ("payment", "payment_method"): PAYMENT_METHODS,
    ("payment", "payment_status"): PAYMENT_STATUSES,
    ("stock_movement", "transaction_type"): MOVEMENT_TYPES,
    ("purchase_order", "po_status"): PO_STATUSES,
    ("audit_log", "operation"): AUDIT_OPERATIONS,
}

# Numeric checks: (table, column) -> ("> 0" | ">= 0").
NUMERIC_CHECKS: dict[tuple[str, str], str] = {
    ("product", "price"): "> 0",
    ("product", "stock_quantity"): ">= 0",
    ("order_detail", "quantity"): "> 0",
    ("order_detail", "price"): "> 0",
    ("supplier_product", "quantity"): ">= 0",
    ("supplier_product", "supply_price"): "> 0",
    ("stock_movement", "quantity"): "> 0",
    ("purchase_order", "quantity"): "> 0",
    ("purchase_order", "unit_cost"): "> 0",
}

# Primary keys and unique rules: table -> list of column tuples.
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "product_category": (("category_id",), ("category_name",)),
    "employee": (("employee_id",), ("email",)),
    "product": (("product_id",),),
    "customer_account": (("customer_id",), ("phone",), ("email",)),
    "supplier_firm": (("supplier_id",),),
    "sales_order": (("order_id",),),
    "order_detail": (("order_id", "product_id"),),
    "supplier_product": (("supplier_id", "product_id"),),
    "payment": (("transaction_id",), ("order_id",)),
    "stock_movement": (("stock_txn_id",),),
    "purchase_order": (("po_id",),),
    "audit_log": (("log_id",),),
}


@dataclass(frozen=True)
class ForeignKey:
    """A declared reference ``child.column -> parent.parent_column``.

    ``on_delete`` is the action the schema declares for deleting the parent:
    ``restrict``, ``cascade`` or ``set_null``.
    """

    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: str = "restrict"


FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("product", "category_id", "product_category", "category_id"),
    ForeignKey("sales_order", "customer_id", "customer_account", "customer_id"),
    ForeignKey("sales_order", "employee_id", "employee", "employee_id", "set_null"),
    ForeignKey("order_detail", "order_id", "sales_order", "order_id", "cascade"),
    ForeignKey("payment", "order_id", "sales_order", "order_id", "cascade"),
    ForeignKey("order_detail", "product_id", "product", "product_id"),
    ForeignKey("supplier_product", "product_id", "product", "product_id"),
    ForeignKey("stock_movement", "product_id", "product", "product_id"),
    ForeignKey("purchase_order", "product_id", "product", "product_id"),
    ForeignKey("supplier_product", "supplier_id", "supplier_firm", "supplier_id"),
    ForeignKey("purchase_order", "supplier_id", "supplier_firm", "supplier_id"),
)

# Key column(s) that identify a row in reports: the first column, or the pair for the two pair tables.
RECORD_KEY: dict[str, tuple[str, ...]] = {name: (s.fields[0].name,) for name, s in SCHEMAS.items()}
RECORD_KEY["order_detail"] = ("order_id", "product_id")
RECORD_KEY["supplier_product"] = ("supplier_id", "product_id")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (missing columns read as null)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass
class Tables:
    """The operational tables of one snapshot, read lazily.

    ``Tables.load(spark, folder)`` reads Parquet; ``Tables.of(spark, **frames)``
    wraps DataFrames built elsewhere (a previous job's output, a test);
    ``Tables.with_loader`` reads from another source (``sources.jdbc``).
    """

    spark: SparkSession
    folder: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    loader: Callable[[str], DataFrame] | None = None
    #: Files of the tables that do not lie in ``folder``.
    sources: dict[str, tuple[str, ...]] = field(default_factory=dict)
    _read: set[str] = field(default_factory=set)
    _rows: dict[str, int] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Tables":
        return cls(spark, folder)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, dict(frames))

    @classmethod
    def with_loader(cls, spark: SparkSession, loader: Callable[[str], DataFrame]) -> "Tables":
        """Tables produced on first use by ``loader(name)`` (another source than Parquet files)."""
        return cls(spark, None, {}, loader)

    def get(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.loader is not None:
                self.frames[name] = self.loader(name)
            elif paths := self.files(name):
                self.frames[name] = self.spark.read.schema(SCHEMAS[name.removeprefix(ARCHIVED)]).parquet(*paths)
                self._read.add(name)
            else:
                raise KeyError(f"table {name} was not given")
        return self.frames[name]

    def rows(self, name: str) -> int:
        """The number of rows of a table, which is counted once."""
        if name not in self._rows:
            self._rows[name] = self.get(name).count()
        return self._rows[name]

    def files(self, name: str) -> tuple[str, ...] | None:
        """The Parquet files or folders a table is read from; None if it comes from elsewhere."""
        if self.loader is not None or name in self.frames and name not in self._read:
            return None
        return self.sources.get(name) or (self.folder and (table_path(self.folder, name),)) or None

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new snapshot with some tables replaced (the others shared)."""
        merged = dict(self.frames)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged, self.loader, self.sources, self._read - frames.keys())

    # Attribute access by table name, e.g. ``t.sales_order``.
    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.get(name)
        raise AttributeError(name)
