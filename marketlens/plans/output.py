"""Writing result tables: every run writes below its own new folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import new_work_dir


def run_folder(spark: SparkSession, label: str, out: str | None = None) -> str:
    """``out`` if given, else a fresh folder below the shared checkpoint folder."""
    return out.rstrip("/") if out else new_work_dir(spark, label)


def write_tables(out: str, tables: dict[str, DataFrame], fmt: str = "parquet",
                 partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write each frame to ``{out}/{name}`` and return the paths."""
    paths = {}
    for name, df in tables.items():
        path = f"{out}/{name}"
        writer = df.write.mode("overwrite").format(fmt)
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.save(path)
        paths[name] = path
    return paths


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A written table, read back: later steps start from it, not from its lineage."""
    return spark.read.format(fmt).load(path)
