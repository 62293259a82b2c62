"""Batch change jobs: apply a batch of requests and write the next tables.

Each job writes every next table and the rejected requests to its own run folder
and returns the main result, read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import changes, patches
from marketlens.plans.output import read_back, run_folder, write_tables
from marketlens.sources.tables import Marketplace


def run_checkout_batch(m: Marketplace, out: str | None = None) -> dict[str, str]:
    """Cart, wishlist and checkout requests: new orders and lines, next carts,
    wishlists and stock, purchase events and rejected requests."""
    folder = run_folder(m.spark, "checkout-batch", out)
    return write_tables(folder, _checkout_tables(changes.checkout_batch(m)))


def _checkout_tables(result: dict[str, DataFrame]) -> dict[str, DataFrame]:
    orders = result["orders"]
    return {
        "new_orders": orders.drop("request_id", "line_count"),
        "new_order_lines": result["order_lines"].drop("request_id"),
        "created_orders": orders.select("request_id", "customer_id", "vendor_id", "total_amount",
                                        "commission_amount", "vendor_earning", "line_count"),
        "cart_items": result["cart_items"],
        "wishlist_items": result["wishlist_items"],
        "products": result["products"],
        "new_customer_events": result["customer_events"],
        "rejected": result["rejected"],
    }


def checkout_batch_retryable(m: Marketplace, out: str | None = None) -> DataFrame:
    """The checkout batch with every checkout's outcome.

    Requests that lost their stock to earlier checkouts are written as
    ``retryable_requests``, in the form in which a later batch takes them up.
    """
    folder = run_folder(m.spark, "checkout-outcomes", out)
    result = changes.checkout_batch(m)
    paths = write_tables(folder, {**_checkout_tables(result), "checkouts": result["checkouts"],
                                  "retryable_requests": result["retryable_requests"]})
    return read_back(m.spark, paths["checkouts"])


def checkout_batch(m: Marketplace, out: str | None = None) -> DataFrame:
    return read_back(m.spark, run_checkout_batch(m, out)["created_orders"])


def build_event_log(m: Marketplace, out: str | None = None) -> DataFrame:
    return read_back(m.spark, run_checkout_batch(m, out)["new_customer_events"])


def carts_to_orders(m: Marketplace, out: str | None = None) -> DataFrame:
    """Accepted snapshot checkouts become orders; their carts are emptied."""
    folder = run_folder(m.spark, "carts-to-orders", out)
    result = changes.carts_to_orders_detail(m)
    orders = result["orders"]
    paths = write_tables(folder, {
        "created_orders": orders.select("request_id", "vendor_id", "customer_id", "total_amount",
                                        "commission_amount", "vendor_earning", "line_count"),
        "new_orders": orders.drop("request_id", "line_count"),
        "new_order_lines": result["order_lines"].drop("request_id"),
        "cart_items": result["cart_items"],
    })
    return read_back(m.spark, paths["created_orders"])


def deplete_stock(m: Marketplace, out: str | None = None) -> DataFrame:
    """Stock after the snapshot checkouts' new lines."""
    folder = run_folder(m.spark, "deplete-stock", out)
    lines = changes.carts_to_orders_detail(m)["order_lines"]
    products = changes.deplete_stock(m.products, lines)
    paths = write_tables(folder, {"products": products})
    return read_back(m.spark, paths["products"]).select("id", "stock_quantity", "status")


def basket_merge_batch(m: Marketplace, out: str | None = None) -> DataFrame:
    folder = run_folder(m.spark, "basket-merge", out)
    paths = write_tables(folder, changes.basket_merge_batch(m))
    return read_back(m.spark, paths["cart_items"])


def order_status_batch(m: Marketplace, out: str | None = None) -> DataFrame:
    folder = run_folder(m.spark, "order-status", out)
    result = changes.order_status_batch(m)
    paths = write_tables(folder, {"vendor_orders": result["orders"], "products": result["products"],
                                  "rejected": result["rejected"]})
    return read_back(m.spark, paths["vendor_orders"]).select(
        "id", "status", "confirmed_at", "shipped_at", "delivered_at", "cancelled_at", "updated_at")


def apply_cancellations(m: Marketplace, out: str | None = None) -> DataFrame:
    folder = run_folder(m.spark, "cancellations", out)
    result = changes.apply_cancellations(m)
    paths = write_tables(folder, {"vendor_orders": result["orders"], "products": result["products"],
                                  "cancellations": result["cancellations"], "rejected": result["rejected"]})
    return read_back(m.spark, paths["cancellations"])


def apply_order_status(m: Marketplace, out: str | None = None) -> DataFrame:
    folder = run_folder(m.spark, "order-status-updates", out)
    result = changes.apply_order_status(m)
    paths = write_tables(folder, {"vendor_orders": result["orders"], "rejected": result["rejected"]})
    return read_back(m.spark, paths["vendor_orders"]).select(
        "id", "status", "confirmed_at", "shipped_at", "delivered_at", "updated_at")


def merge_products(m: Marketplace, product_changes: DataFrame, out: str | None = None) -> DataFrame:
    folder = run_folder(m.spark, "merge-products", out)
    paths = write_tables(folder, {"products": changes.merge_products(m, product_changes)})
    return read_back(m.spark, paths["products"])


def merge_vendors(m: Marketplace, seller_changes: DataFrame, out: str | None = None) -> DataFrame:
    folder = run_folder(m.spark, "merge-vendors", out)
    paths = write_tables(folder, {"sellers": changes.merge_vendors(m, seller_changes)})
    return read_back(m.spark, paths["sellers"])


def onboard_accounts(m: Marketplace, signups: DataFrame, out: str | None = None) -> DataFrame:
    folder = run_folder(m.spark, "onboard", out)
    result = changes.onboard_accounts(m, signups)
    paths = write_tables(folder, {"signups": result["result"], "new_accounts": result["accounts"],
                                  "new_sellers": result["sellers"]})
    return read_back(m.spark, paths["signups"])


def delete_products(m: Marketplace, requests: DataFrame, out: str | None = None) -> DataFrame:
    folder = run_folder(m.spark, "delete-products", out)
    paths = write_tables(folder, changes.delete_products(m, requests))
    written = {name: read_back(m.spark, path) for name, path in paths.items()}
    return changes.table_counts(written)


def change_listings(m: Marketplace, requests: DataFrame, out: str | None = None) -> DataFrame:
    """Listing inserts, updates and deletes: the next product table, beside every table they touch."""
    paths = write_tables(run_folder(m.spark, "listing-changes", out), patches.apply_listing_changes(m, requests))
    return read_back(m.spark, paths["products"])


def change_sellers(m: Marketplace, requests: DataFrame, out: str | None = None) -> DataFrame:
    """Profile edits, status decisions and commission changes: the next seller table."""
    paths = write_tables(run_folder(m.spark, "seller-changes", out), patches.apply_seller_changes(m, requests))
    return read_back(m.spark, paths["sellers"])


def validate_carts(m: Marketplace) -> DataFrame:
    return changes.validate_carts(m)


def merge_carts(m: Marketplace) -> DataFrame:
    return changes.merge_carts(m)


def merge_wishlists(m: Marketplace) -> DataFrame:
    return changes.merge_wishlists(m).select("customer_id", "product_id", "created_at")


def rejected_summary(rejected: DataFrame) -> DataFrame:
    """Rejections per reason."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("requests"))
