"""Data-quality audit: rows that break NOT NULL, domain, range, uniqueness or
reference rules, named ``kind:column`` and keyed by the row's first column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import DOMAINS, NULLABLE, SCHEMAS, Marketplace

AUDITED = ("accounts", "sellers", "products", "cart_items", "wishlist_items", "vendor_orders", "order_lines",
           "customer_events", "order_status_requests", "shopper_requests", "model_runs")

RANGES = {
    "products": {"price": "price < 0", "stock_quantity": "stock_quantity < 0"},
    "sellers": {"commission_rate": "commission_rate < 0 OR commission_rate > 100"},
    "order_lines": {"quantity": "quantity <= 0"},
    "cart_items": {"quantity": "quantity <= 0"},
}

UNIQUE = {
    "accounts": [["id"], ["email"]],
    "sellers": [["id"]],
    "products": [["id"]],
    "cart_items": [["id"], ["customer_id", "product_id"]],
    "wishlist_items": [["id"], ["customer_id", "product_id"]],
    "vendor_orders": [["id"]],
    "order_lines": [["id"]],
    "model_runs": [["id"], ["model_type", "version"]],
}

# (table, column) -> referenced table; the reference is that table's id.
REFERENCES = {
    ("sellers", "user_id"): "accounts",
    ("products", "vendor_id"): "sellers",
    ("cart_items", "customer_id"): "accounts",
    ("cart_items", "product_id"): "products",
    ("wishlist_items", "customer_id"): "accounts",
    ("wishlist_items", "product_id"): "products",
    ("vendor_orders", "customer_id"): "accounts",
    ("vendor_orders", "vendor_id"): "sellers",
    ("order_lines", "order_id"): "vendor_orders",
    ("order_lines", "product_id"): "products",
    ("customer_events", "customer_id"): "accounts",
    ("customer_events", "product_id"): "products",
    ("order_status_requests", "order_id"): "vendor_orders",
    ("order_status_requests", "actor_account_id"): "accounts",
    ("shopper_requests", "customer_id"): "accounts",
    ("shopper_requests", "product_id"): "products",
}


def _key(df: DataFrame, table: str):
    return F.col(SCHEMAS[table][0][0]).cast("decimal(38,0)").cast("string")


def row_rules(df: DataFrame, table: str) -> DataFrame:
    """Per row, the names of the row-level rules it breaks (not null, domain, range,
    reference rules come separately): ``(*columns, _rules array<string>)``."""
    checks = []
    for name, _ in SCHEMAS[table]:
        if name not in NULLABLE[table]:
            checks.append(F.when(F.col(name).isNull(), F.lit(f"not_null:{name}")))
    for name, allowed in DOMAINS.get(table, {}).items():
        checks.append(F.when(F.col(name).isNotNull() & ~F.col(name).isin(*allowed), F.lit(f"domain:{name}")))
    for name, cond in RANGES.get(table, {}).items():
        checks.append(F.when(F.coalesce(F.expr(cond), F.lit(False)), F.lit(f"range:{name}")))
    rules = F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else F.array().cast("array<string>")
    return df.withColumn("_rules", rules)


def violations(m: Marketplace, tables=AUDITED) -> DataFrame:
    """Distinct ``(table_name, rule, row_key)`` for every breach."""
    parts = []
    for table in tables:
        df = m.table(table)
        flagged = row_rules(df, table)
        parts.append(flagged.select(F.lit(table).alias("table_name"), F.explode("_rules").alias("rule"),
                                    _key(df, table).alias("row_key")))
        for cols in UNIQUE.get(table, []):
            value = (F.col(cols[0]).cast("decimal(38,0)").cast("string") if len(cols) == 1 and cols[0] != "email"
                     else F.concat_ws(",", *[F.col(c).cast("string") for c in cols]))
            dup = (df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
                   .groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1))
            parts.append(dup.select(F.lit(table).alias("table_name"),
                                    F.lit("unique:" + ",".join(cols)).alias("rule"), value.alias("row_key")))
        for (owner, col), target in REFERENCES.items():
            if owner != table:
                continue
            ids = m.table(target).select(F.col("id").alias("_ref")).distinct()
            orphans = df.filter(F.col(col).isNotNull()).join(ids, F.col(col) == F.col("_ref"), "left_anti")
            parts.append(orphans.select(F.lit(table).alias("table_name"), F.lit(f"fk:{col}").alias("rule"),
                                        _key(df, table).alias("row_key")))
    return reduce(DataFrame.unionByName, parts).distinct()


def flag_rows(m: Marketplace, table: str) -> DataFrame:
    """A table with the names of all rules that each of its rows breaks, in ``_rules``.

    Of rows that repeat a unique value all are flagged. Rows are judged one by one, so a
    row with a null key, or one that shares its key with a faulty row, gets its own rules.
    """
    def add(flagged: DataFrame, broken, rule: str) -> DataFrame:
        return flagged.withColumn("_rules", F.when(broken, F.concat("_rules", F.array(F.lit(rule))))
                                  .otherwise(F.col("_rules")))

    flagged = row_rules(m.table(table), table)
    for cols in UNIQUE.get(table, []):
        again = (m.table(table).select(*[F.col(c).alias(f"_again_{c}") for c in cols]).dropna()
                 .groupBy(*[f"_again_{c}" for c in cols]).count().filter("count > 1").drop("count"))
        same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_again_{c}") for c in cols])
        flagged = add(flagged.join(again, same, "left"), F.col(f"_again_{cols[0]}").isNotNull(),
                      "unique:" + ",".join(cols)).drop(*again.columns)
    for (owner, col), target in REFERENCES.items():
        if owner == table:
            ids = m.table(target).select(F.col("id").alias("_ref")).dropna().distinct()
            flagged = add(flagged.join(ids, F.col(col) == F.col("_ref"), "left"),
                          F.col(col).isNotNull() & F.col("_ref").isNull(), f"fk:{col}").drop("_ref")
    return flagged


def split_table(m: Marketplace, table: str) -> tuple[DataFrame, DataFrame]:
    """A table without its breaching rows, and the breaching rows with their rule names."""
    flagged = flag_rows(m, table)
    return (flagged.filter(F.size("_rules") == 0).drop("_rules"),
            flagged.filter(F.size("_rules") > 0).withColumn("rules", F.sort_array("_rules")).drop("_rules"))


def _audit_sql() -> str:
    """The audit as plain SQL, one SELECT per rule, from the same rule tables."""
    def key(table: str) -> str:
        return f"CAST(CAST({SCHEMAS[table][0][0]} AS DECIMAL(38,0)) AS VARCHAR)"

    parts = []
    for table in AUDITED:
        for name, _ in SCHEMAS[table]:
            if name not in NULLABLE[table]:
                parts.append(f"SELECT '{table}', 'not_null:{name}', {key(table)} FROM {table} WHERE {name} IS NULL")
        for name, allowed in DOMAINS.get(table, {}).items():
            values = ", ".join(f"'{v}'" for v in allowed)
            parts.append(f"SELECT '{table}', 'domain:{name}', {key(table)} FROM {table} "
                         f"WHERE {name} IS NOT NULL AND {name} NOT IN ({values})")
        for name, cond in RANGES.get(table, {}).items():
            parts.append(f"SELECT '{table}', 'range:{name}', {key(table)} FROM {table} WHERE {cond}")
        for cols in UNIQUE.get(table, []):
            if len(cols) == 1 and cols[0] != "email":
                value = f"CAST(CAST({cols[0]} AS DECIMAL(38,0)) AS VARCHAR)"
            else:
                value = "concat_ws(',', " + ", ".join(f"CAST({c} AS VARCHAR)" for c in cols) + ")"
            present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            parts.append(f"SELECT '{table}', 'unique:{','.join(cols)}', {value} FROM {table} WHERE {present} "
                         f"GROUP BY {', '.join(cols)} HAVING COUNT(*) > 1")
        for (owner, col), target in REFERENCES.items():
            if owner == table:
                parts.append(f"SELECT '{table}', 'fk:{col}', {key(table)} FROM {table} t WHERE t.{col} IS NOT NULL "
                             f"AND NOT EXISTS (SELECT 1 FROM {target} r WHERE r.id = t.{col})")
    body = "\nUNION\n".join(parts)
    return f"SELECT * FROM (\n{body}\n) AS v(table_name, rule, row_key)"


DATA_QUALITY_AUDIT_SQL = _audit_sql()
