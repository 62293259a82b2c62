"""Every category's page against the dashboard panels for that category."""

from __future__ import annotations

import os

import pytest

from marketlens.operators import dashboard
from marketlens.sources.tables import load_marketplace


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pages_equal_the_panels(spark, root, folder):
    m = load_marketplace(spark, os.path.join(root, folder))
    pages = {row.category: row for row in dashboard.category_pages(m).collect()}
    assert sorted(pages) == sorted(row.category for row in dashboard.category_options(m).collect())
    by_sales = sorted(pages, key=lambda c: (pages[c].total_orders, c))
    for category in {by_sales[0], by_sales[len(by_sales) // 2], by_sales[-1]}:
        page = pages[category]
        figures = dashboard.kpi_summary(m, category=category).first()
        assert {name: page[name] for name in figures.asDict()} == figures.asDict()
        share = dashboard.category_share(m, category=category).first()
        assert (page.revenue, page.units_sold) == ((share.revenue, share.units_sold) if share else (0, 0))
        assert page.daily_trend == sorted(dashboard.daily_trend(m, category=category).collect())
        best = dashboard.top_products(m, category=category).drop("category").collect()
        assert page.top_products == sorted(best)
        newest = {row.order_id: row for row in dashboard.transaction_explorer(m, category=category).collect()}
        assert {row.order_id: row for row in page.transactions} == newest and len(page.transactions) == len(newest)
        times = [(-row.order_time.timestamp(), row.order_id) for row in page.transactions]
        assert [t for t, _ in times] == sorted(t for t, _ in times)


def test_a_category_without_sales_keeps_its_page(spark, root):
    m = load_marketplace(spark, os.path.join(root, "sf0.001"))
    for page in dashboard.category_pages(m, start="1999-01-01 00:00:00", end="1999-02-01 00:00:00").collect():
        assert (page.total_gmv, page.total_orders, page.avg_order_value, page.units_sold) == (0, 0, 0, 0)
        assert page.daily_trend == page.top_products == page.transactions == []
