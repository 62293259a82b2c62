"""Loading the marketplace tables with declared types, and the quality audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import quality
from marketlens.plans.output import read_back, run_folder, write_tables
from marketlens.sources.tables import TABLES, Marketplace, typed, with_defaults


class TableLoadError(RuntimeError):
    """A table could not be read with its declared schema."""


def load_marketplace_tables(m: Marketplace, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read every table with its declared columns and types, fill declared defaults
    and write it typed. A missing column or an uncastable value fails that table
    (the others are still written) and the job reports every failed table.
    Returns ``(table_name, rows)``, the rows written per table."""
    folder = run_folder(m.spark, "typed-tables", out)
    counts, failed = [], {}
    for table in TABLES:
        try:
            raw = m.spark.read.format(fmt).load(f"{m.path.rstrip('/')}/{table}.{fmt}")
            clean = with_defaults(typed(raw, table), table)
            path = write_tables(folder, {table: clean})[table]
            counts.append(read_back(m.spark, path).agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit(table).alias("table_name"), "rows"))
        except Exception as exc:
            failed[table] = f"{type(exc).__name__}: {str(exc).splitlines()[0][:300]}"
    if failed:
        raise TableLoadError(f"tables failed to load: {failed}")
    return reduce(DataFrame.unionByName, counts)


def data_quality_audit(m: Marketplace, out: str | None = None) -> DataFrame:
    """Write the violations, each table without its breaching rows, and the
    breaching rows with their rule names; return the violations."""
    folder = run_folder(m.spark, "audit", out)
    found_path = write_tables(folder, {"violations": quality.violations(m)})["violations"]
    found = read_back(m.spark, found_path)
    for table in quality.AUDITED:
        clean, quarantined = quality.split_table(m, table)
        write_tables(folder, {f"clean/{table}": clean, f"quarantine/{table}": quarantined})
    return found
