"""Page refreshes: the executive dashboard for every horizon and category choice,
the admin platform page, and every vendor's analytics page, each in one job
from one reading of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.common import SNAPSHOT, is_valid, money_sum, round_half_up, top_n, ts, utc_date
from marketlens.operators import platform, vendor
from marketlens.plans.output import read_back, run_folder, write_tables
from marketlens.sources.export import export_csv
from marketlens.sources.tables import Marketplace

# Preset dashboard horizons in days; "all" has no lower bound.
HORIZONS = (("30d", 30), ("90d", 90), ("180d", 180), ("all", None))


def _horizons(as_of) -> F.Column:
    """The horizons an order's created_at falls in, as an array (at most four)."""
    end = ts(as_of)
    picks = [F.when((F.col("created_at") <= end) & ((F.col("created_at") >= end - F.make_interval(days=F.lit(d)))
                                                    if d is not None else F.lit(True)), F.lit(name))
             for name, d in HORIZONS]
    return F.filter(F.array(*picks), lambda x: x.isNotNull())


def dashboard_panels(m: Marketplace, as_of=SNAPSHOT) -> dict[str, DataFrame]:
    """Every panel for every (horizon, category choice) in one grouped pass.

    The choice ``null`` means no category filter; other choices are the product
    categories offered as filters, matched exactly against sale-time line
    categories (an order counts once per matching line, as on the dashboard).
    """
    choices = (m.products.select(F.col("category").alias("choice")).filter(F.col("choice").isNotNull())
               .distinct())
    orders = m.orders.withColumn("horizon", F.explode(_horizons(as_of)))
    valid = orders.filter(is_valid())
    lines = m.lines.join(choices, F.col("category") == F.col("choice"), "left")
    hit = lines.filter(F.col("choice").isNotNull()).select("order_id", "choice")
    unfiltered = valid.withColumn("choice", F.lit(None).cast("string"))
    by_choice = valid.join(hit, valid.id == hit.order_id).drop("order_id")
    sel = unfiltered.unionByName(by_choice)
    keys = ["horizon", "choice"]
    # Four horizons: a fixed-size table.
    horizons = m.spark.createDataFrame([(h,) for h, _ in HORIZONS], "horizon string").coalesce(1)
    grid = (choices.unionByName(m.spark.createDataFrame([(None,)], "choice string"))
            .crossJoin(F.broadcast(horizons)))
    kpi = sel.groupBy(*keys).agg(
        money_sum("total_amount").alias("total_gmv"), money_sum("commission_amount").alias("total_commission"),
        F.count_distinct("id").alias("total_orders"), F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("vendor_id").alias("total_vendors"),
        F.coalesce(round_half_up(F.avg("total_amount"), 2), F.lit(0.0)).alias("avg_order_value"))
    zero = F.lit(0).cast("decimal(20,2)")
    kpi = kpi.withColumnRenamed("horizon", "_h").withColumnRenamed("choice", "_c")
    kpi = (grid.join(kpi, F.col("horizon").eqNullSafe(F.col("_h")) & F.col("choice").eqNullSafe(F.col("_c")), "left")
           .select("horizon", F.col("choice").alias("category"),
                   F.coalesce("total_gmv", zero).alias("total_gmv"),
                   F.coalesce("total_commission", zero).alias("total_commission"),
                   *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
                     for c in ("total_orders", "unique_customers", "total_vendors")],
                   F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value")))
    daily = sel.groupBy(*keys, utc_date("created_at").alias("day")).agg(
        money_sum("total_amount").alias("gmv"), money_sum("commission_amount").alias("commission"),
        F.count_distinct("id").alias("orders"))
    valid_ids = valid.select(F.col("id").alias("order_id"), "horizon")
    sold = m.lines.join(valid_ids, "order_id")
    sold = (sold.withColumn("choice", F.lit(None).cast("string"))
            .unionByName(sold.join(choices, F.col("category") == F.col("choice"))))
    share_g = sold.groupBy(*keys, F.coalesce("category", F.lit("Uncategorized")).alias("category")).agg(
        money_sum("subtotal").alias("revenue"), F.sum("quantity").cast("bigint").alias("units_sold"),
        F.count_distinct("order_id").alias("order_count"))
    totals = (share_g.groupBy(*keys).agg(F.sum("revenue").alias("_total"))
              .withColumnRenamed("horizon", "_h").withColumnRenamed("choice", "_c"))
    share = (share_g.join(totals, F.col("horizon").eqNullSafe(F.col("_h")) & F.col("choice").eqNullSafe(F.col("_c")))
             .select("horizon", "choice", "category", "revenue", "units_sold", "order_count",
                     F.when(F.col("_total") > 0, F.col("revenue").cast("double") * 100
                            / F.col("_total").cast("double")).otherwise(0.0).alias("share_pct")))
    products = sold.groupBy(*keys, "product_name", F.coalesce("category", F.lit("General")).alias("category")).agg(
        money_sum("subtotal").alias("revenue"), F.sum("quantity").cast("bigint").alias("units_sold"),
        F.count_distinct("order_id").alias("order_count"))
    products = top_n(products, keys, [F.desc("revenue"), F.asc("product_name"), F.asc("category")], 10)
    any_status = orders.withColumn("choice", F.lit(None).cast("string")).unionByName(
        orders.join(hit.distinct(), orders.id == hit.order_id, "inner").drop("order_id"))
    names = m.accounts.select(F.col("id").alias("customer_id"), F.col("name").alias("_cname"))
    sellers = m.sellers.select(F.col("id").alias("vendor_id"), F.col("business_name").alias("_vname"))
    explorer = (top_n(any_status, keys, [F.desc("created_at"), F.asc("id")], 50)
                .join(names, "customer_id", "left").join(sellers, "vendor_id", "left")
                .select(*keys, "rank", F.col("id").alias("order_id"),
                        F.date_trunc("second", F.col("created_at") + F.expr("INTERVAL 500 MILLISECONDS"))
                        .alias("order_time"),
                        F.coalesce("_cname", F.lit("Customer")).alias("customer"),
                        F.coalesce("_vname", F.lit("Vendor")).alias("vendor"), "status",
                        F.col("total_amount").alias("amount"), F.col("commission_amount").alias("commission")))
    vendors = (valid.join(m.sellers.select(F.col("id").alias("vendor_id"), "business_name"), "vendor_id")
               .groupBy("horizon", "business_name")
               .agg(F.count_distinct("id").alias("orders"), money_sum("total_amount").alias("total_gmv"),
                    money_sum("commission_amount").alias("commission_paid")))
    vendors = top_n(vendors, ["horizon"], [F.desc("total_gmv"), F.asc("business_name")], 8)
    return {"kpi_summary": kpi, "daily_trend": daily, "category_share": share, "top_products": products,
            "transaction_explorer": explorer, "top_vendors": vendors}


def executive_dashboard_refresh(m: Marketplace, as_of=SNAPSHOT, out: str | None = None) -> DataFrame:
    """Write every dashboard panel (partitioned by horizon) and the transaction
    list as CSV; return the KPI rows."""
    folder = run_folder(m.spark, "dashboard", out)
    panels = dashboard_panels(m, as_of)
    paths = write_tables(folder, panels, partition_by={k: ["horizon"] for k in panels})
    export_csv(read_back(m.spark, paths["transaction_explorer"]), f"{folder}/transaction_explorer_csv")
    return read_back(m.spark, paths["kpi_summary"]).select(
        "horizon", "category", "total_gmv", "total_commission", "total_orders", "unique_customers",
        "total_vendors", "avg_order_value")


def _snapshot(m: Marketplace, names: list[str]) -> Marketplace:
    """Pin the tables a page reads, so every panel sees the same rows."""
    return m.replace(**{n: m.table(n).persist() for n in names})


def platform_analytics_refresh(m: Marketplace, now=SNAPSHOT, out: str | None = None) -> DataFrame:
    """Write every panel of the platform page; return the totals row."""
    folder = run_folder(m.spark, "platform", out)
    s = _snapshot(m, ["vendor_orders", "order_lines", "sellers"])
    paths = write_tables(folder, {
        "platform_totals": platform.platform_totals(s),
        "vendor_status_counts": platform.vendor_status_counts(s),
        "platform_daily_revenue": platform.platform_daily_revenue(s, now),
        "platform_top_vendors": platform.platform_top_vendors(s),
        "platform_category_revenue": platform.platform_category_revenue(s),
        "order_status_counts": platform.order_status_counts(s),
        "platform_recent_orders": platform.platform_recent_orders(s),
    })
    return read_back(m.spark, paths["platform_totals"])


def vendor_analytics_refresh(m: Marketplace, now=SNAPSHOT, out: str | None = None) -> DataFrame:
    """Write every vendor page panel partitioned by vendor; return vendor totals."""
    folder = run_folder(m.spark, "vendor-pages", out)
    s = _snapshot(m, ["vendor_orders", "order_lines", "sellers", "products"])
    recent = vendor.vendor_recent_orders(s)
    panels = {
        "vendor_totals": vendor.vendor_totals(s),
        "vendor_daily_revenue": vendor.vendor_daily_revenue(s, now),
        "vendor_top_products": vendor.vendor_top_products(s),
        "vendor_inventory_counts": vendor.vendor_inventory_counts(s),
        "vendor_order_status_counts": vendor.vendor_order_status_counts(s),
        "vendor_recent_orders": recent,
        "vendor_recent_status_mix": vendor.vendor_recent_status_mix(recent),
    }
    # A vendor's rows of a panel meet in one task, so each page has one file for each panel.
    panels = {k: panel.repartition("vendor_id") for k, panel in panels.items()}
    paths = write_tables(folder, panels, partition_by={k: ["vendor_id"] for k in panels})
    totals = read_back(m.spark, paths["vendor_totals"])
    return totals.select("vendor_id", *[c for c in totals.columns if c != "vendor_id"])
