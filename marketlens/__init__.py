"""marketlens: marketplace analytics as Spark DataFrame jobs.

Operators take a :class:`~marketlens.sources.tables.Marketplace` bundle (or
other DataFrames) and return lazy DataFrames. Job functions in
:mod:`marketlens.jobs` take ``(spark, path)`` and run one operator over the
Parquet tables found under ``path``.
"""

from marketlens.sources.tables import Marketplace, load_marketplace

__all__ = ["Marketplace", "load_marketplace"]
