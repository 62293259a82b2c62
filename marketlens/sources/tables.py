"""Marketplace tables: declared schemas, defaults and the lazy table bundle."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import apply_session_settings

# Declared column types of the twelve marketplace tables, in stored column order.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "accounts": [
        ("id", "bigint"), ("name", "string"), ("email", "string"), ("role", "string"),
        ("phone", "string"), ("created_at", "timestamp"), ("updated_at", "timestamp"),
    ],
    "sellers": [
        ("id", "bigint"), ("user_id", "bigint"), ("business_name", "string"),
        ("business_description", "string"), ("categories", "array<string>"),
        ("contact_email", "string"), ("contact_phone", "string"), ("business_address", "string"),
        ("logo_url", "string"), ("commission_rate", "decimal(5,2)"), ("status", "string"),
        ("compliance_notes", "string"), ("applied_at", "timestamp"), ("approved_at", "timestamp"),
        ("created_at", "timestamp"), ("updated_at", "timestamp"),
    ],
    "products": [
        ("id", "bigint"), ("vendor_id", "bigint"), ("name", "string"), ("description", "string"),
        ("category", "string"), ("price", "decimal(10,2)"), ("stock_quantity", "int"),
        ("image_url", "string"), ("status", "string"), ("created_at", "timestamp"),
        ("updated_at", "timestamp"),
    ],
    "cart_items": [
        ("id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"), ("quantity", "int"),
        ("created_at", "timestamp"), ("updated_at", "timestamp"),
    ],
    "wishlist_items": [
        ("id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"),
        ("created_at", "timestamp"),
    ],
    "vendor_orders": [
        ("id", "bigint"), ("customer_id", "bigint"), ("vendor_id", "bigint"),
        ("total_amount", "decimal(10,2)"), ("commission_amount", "decimal(10,2)"),
        ("vendor_earning", "decimal(10,2)"), ("status", "string"), ("shipping_name", "string"),
        ("shipping_address", "string"), ("shipping_phone", "string"), ("placed_at", "timestamp"),
        ("confirmed_at", "timestamp"), ("shipped_at", "timestamp"), ("delivered_at", "timestamp"),
        ("cancelled_at", "timestamp"), ("created_at", "timestamp"), ("updated_at", "timestamp"),
    ],
    "order_lines": [
        ("id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"),
        ("product_name", "string"), ("category", "string"), ("quantity", "int"),
        ("unit_price", "decimal(10,2)"), ("subtotal", "decimal(10,2)"),
    ],
    "customer_events": [
        ("id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"),
        ("event_type", "string"), ("created_at", "timestamp"),
    ],
    "order_status_requests": [
        ("request_id", "bigint"), ("order_id", "bigint"), ("actor_account_id", "bigint"),
        ("new_status", "string"), ("requested_at", "timestamp"),
    ],
    "shopper_requests": [
        ("request_id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"),
        ("action", "string"), ("quantity", "int"), ("shipping_name", "string"),
        ("shipping_address", "string"), ("shipping_phone", "string"), ("requested_at", "timestamp"),
    ],
    "model_runs": [
        ("id", "bigint"), ("model_type", "string"), ("version", "int"), ("status", "string"),
        ("metrics", "string"), ("triggered_by", "string"), ("duration_ms", "int"),
        ("error", "string"), ("trained_at", "timestamp"),
    ],
    "marketplace_settings": [
        ("key", "string"), ("value", "string"), ("updated_at", "timestamp"),
    ],
}

# Columns that may hold null, per table; every other column is NOT NULL.
NULLABLE: dict[str, set[str]] = {
    "accounts": {"phone"},
    "sellers": {"business_description", "categories", "contact_email", "contact_phone",
                "business_address", "logo_url", "compliance_notes", "approved_at"},
    "products": {"description", "category", "image_url"},
    "cart_items": set(),
    "wishlist_items": set(),
    "vendor_orders": {"customer_id", "shipping_name", "shipping_address", "shipping_phone",
                      "confirmed_at", "shipped_at", "delivered_at", "cancelled_at"},
    "order_lines": {"product_id", "category"},
    "customer_events": {"customer_id", "product_id"},
    "order_status_requests": set(),
    "shopper_requests": {"product_id", "quantity", "shipping_name", "shipping_address",
                         "shipping_phone"},
    "model_runs": {"metrics", "duration_ms", "error"},
    "marketplace_settings": set(),
}

# Declared column defaults, applied where a stored value is null (SQL expressions).
DEFAULTS: dict[str, dict[str, str]] = {
    "sellers": {
        "categories": "CAST(array() AS array<string>)",
        "commission_rate": "CAST(10.00 AS decimal(5,2))",
        "status": "'pending'",
    },
    "products": {"stock_quantity": "0", "status": "'active'"},
    "cart_items": {"quantity": "1"},
    "vendor_orders": {"status": "'pending'"},
    "model_runs": {"status": "'active'", "triggered_by": "'manual'"},
}

# Allowed values of the enumerated columns.
DOMAINS: dict[str, dict[str, tuple[str, ...]]] = {
    "accounts": {"role": ("customer", "vendor", "admin")},
    "sellers": {"status": ("pending", "approved", "rejected", "suspended")},
    "products": {"status": ("active", "inactive", "out_of_stock")},
    "vendor_orders": {"status": ("pending", "confirmed", "shipped", "delivered", "cancelled")},
    "customer_events": {"event_type": ("view", "add_to_cart", "wishlist", "purchase")},
    "order_status_requests": {
        "new_status": ("pending", "confirmed", "shipped", "delivered", "cancelled")},
    "shopper_requests": {"action": ("cart_add", "cart_set", "cart_remove", "wishlist_add",
                                    "wishlist_remove", "checkout")},
    "model_runs": {"status": ("active", "archived", "failed"),
                   "triggered_by": ("manual", "scheduled")},
}

TABLES = tuple(SCHEMAS)


def ddl(table: str) -> str:
    """Spark DDL string of a table's declared schema."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in SCHEMAS[table])


def typed(df: DataFrame, table: str) -> DataFrame:
    """Select a table's declared columns with their declared types.

    A missing column raises at analysis time; with ANSI mode on, a value that cannot
    take its type raises at run time instead of turning into null.
    """
    return df.select([F.col(f"`{name}`").cast(dtype).alias(name) for name, dtype in SCHEMAS[table]])


def with_defaults(df: DataFrame, table: str) -> DataFrame:
    """Replace nulls by the table's declared column defaults."""
    defaults = DEFAULTS.get(table, {})
    if not defaults:
        return df
    return df.withColumns({c: F.coalesce(F.col(c), F.expr(value)) for c, value in defaults.items()})


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one table stored at ``{path}/{table}.{fmt}`` with its declared types."""
    return typed(spark.read.format(fmt).load(f"{path.rstrip('/')}/{table}.{fmt}"), table)


@dataclass
class Marketplace:
    """The bundle of marketplace tables. Tables are read lazily on first use.

    Operators take a bundle so that a job reads only the tables it touches, and
    Catalyst prunes the columns and pushes filters into each Parquet scan.
    """

    spark: SparkSession
    path: str | None = None
    fmt: str = "parquet"
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            if self.path is None:
                raise KeyError(f"table {name} is not in the bundle")
            self.tables[name] = read_table(self.spark, self.path, name, self.fmt)
        return self.tables[name]

    def replace(self, **tables: DataFrame) -> "Marketplace":
        """A bundle with some tables swapped, e.g. the result of a batch of changes."""
        merged = dict(self.tables)
        merged.update(tables)
        return Marketplace(self.spark, self.path, self.fmt, merged)

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def cart_items(self) -> DataFrame:
        return self.table("cart_items")

    @property
    def wishlist_items(self) -> DataFrame:
        return self.table("wishlist_items")

    @property
    def orders(self) -> DataFrame:
        return self.table("vendor_orders")

    @property
    def lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def events(self) -> DataFrame:
        return self.table("customer_events")

    @property
    def status_requests(self) -> DataFrame:
        return self.table("order_status_requests")

    @property
    def shopper_requests(self) -> DataFrame:
        return self.table("shopper_requests")

    @property
    def model_runs(self) -> DataFrame:
        return self.table("model_runs")

    @property
    def settings(self) -> DataFrame:
        return self.table("marketplace_settings")


def load_marketplace(spark: SparkSession, path: str, fmt: str = "parquet") -> Marketplace:
    """A lazy bundle over the tables stored below ``path``; pins the session to UTC."""
    apply_session_settings(spark)
    return Marketplace(spark, path, fmt)


def from_frames(spark: SparkSession, **tables: DataFrame) -> Marketplace:
    """A bundle over in-memory DataFrames, typed like the stored tables."""
    apply_session_settings(spark)
    names = {"orders": "vendor_orders", "lines": "order_lines", "events": "customer_events"}
    return Marketplace(spark, None, "parquet",
                       {names.get(k, k): typed(v, names.get(k, k)) for k, v in tables.items()})
