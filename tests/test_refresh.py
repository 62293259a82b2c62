"""Page refreshes: what is written for each page."""

from __future__ import annotations

import glob
import os

from marketlens.plans.refresh import vendor_analytics_refresh
from marketlens.sources.tables import load_marketplace


def test_each_vendor_page_has_one_file_for_each_panel(spark, root, tmp_path):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # as with tables too large for one task
    try:
        vendor_analytics_refresh(load_marketplace(spark, os.path.join(root, "sf0.001")), out=str(tmp_path))
    finally:
        spark.conf.set(key, before)
    pages = glob.glob(f"{tmp_path}/*/vendor_id=*")
    assert {os.path.basename(os.path.dirname(p)) for p in pages} >= {"vendor_totals", "vendor_daily_revenue", "vendor_top_products"}
    assert all(len(glob.glob(f"{p}/*.parquet")) == 1 for p in pages)
