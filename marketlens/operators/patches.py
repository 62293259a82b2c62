"""Sellers' change requests for their listings and profiles, settled as one merge.

Requests count as applied one by one in the order of ``(ts, request_id)``, redelivered copies
once. A patch field that is null or empty text was not supplied and leaves the stored value alone;
0 and an empty list are supplied. Whether a request is accepted never depends on what other
requests wrote, only on whether a listing was deleted before, so one aggregation by key replaces
the serial run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.numbering import number_rows
from marketlens.operators.changes import SELLER_STATUSES, once
from marketlens.sources.tables import Marketplace

LISTING_FIELDS = ("name", "description", "category", "price", "stock_quantity", "image_url", "status")
PROFILE_FIELDS = ("business_name", "business_description", "categories", "contact_email", "contact_phone",
                  "business_address", "logo_url")
LISTING_REQUEST = ("request_id bigint, ts timestamp, actor_vendor_id bigint, action string, product_id bigint, name string, "
                   "description string, category string, price decimal(10,2), stock_quantity int, image_url string, "
                   "status string")
SELLER_REQUEST = ("request_id bigint, ts timestamp, seller_id bigint, change string, business_name string, "
                  "business_description string, categories array<string>, contact_email string, contact_phone string, "
                  "business_address string, logo_url string, status string, compliance_notes string, "
                  "commission_rate decimal(12,4)")


def _order() -> Column:
    return F.struct("ts", "request_id")


def _last_supplied(requests: DataFrame, field: str) -> Column:
    """The value of ``field`` in the last request that supplies it; null if none does."""
    supplied = F.col(field).isNotNull()
    if isinstance(requests.schema[field].dataType, T.StringType):
        supplied = supplied & (F.col(field) != "")
    return F.max_by(field, F.when(supplied, _order())).alias(f"_new_{field}")


def _patched(table: DataFrame, patches: DataFrame) -> DataFrame:
    """The table with the values of ``_new_`` columns where they aren't null; other columns as stored."""
    joined = table.join(patches, "id", "left")
    return joined.select(*[
        F.coalesce(F.col(f"_new_{f.name}").cast(f.dataType), F.col(f.name)).alias(f.name)
        if f"_new_{f.name}" in patches.columns else F.col(f.name) for f in table.schema])


def apply_listing_changes(m: Marketplace, requests: DataFrame) -> dict[str, DataFrame]:
    """Listing inserts, updates and deletes (``LISTING_REQUEST``) with the next tables they lead to.

    Only a listing's own seller may change or delete it, and nothing follows its deletion. An insert
    needs an approved seller and a name; new ids count up by 1 from the highest id before the batch,
    in the order of requests. A deleted listing's cart, wishlist and event rows go, and its order
    lines stay without a product. ``rejected`` has the other requests with a reason.
    """
    requests = once(requests)
    edits = requests.filter(F.col("action").isin("update", "delete"))
    inserts = requests.filter(F.col("action") == "insert")
    unclear = requests.filter(~F.coalesce(F.col("action").isin("update", "delete", "insert"), F.lit(False)))

    owners = m.products.select(F.col("id").alias("product_id"), F.col("vendor_id").alias("_owner"))
    edits = edits.join(owners.dropDuplicates(["product_id"]), "product_id", "left")
    own = F.coalesce(F.col("actor_vendor_id") == F.col("_owner"), F.lit(False))
    deleted = edits.filter((F.col("action") == "delete") & own).groupBy("product_id").agg(F.min(_order()).alias("_deleted"))
    edits = edits.join(deleted, "product_id", "left").withColumn("reason", F.when(
        F.col("_owner").isNull() | (_order() > F.col("_deleted")), "unknown_product").when(~own, "not_owner"))
    updates = edits.filter((F.col("action") == "update") & F.col("reason").isNull())
    patches = updates.groupBy(F.col("product_id").alias("id")).agg(
        F.max("ts").alias("_new_updated_at"), *[_last_supplied(updates, f) for f in LISTING_FIELDS])

    approved = (m.sellers.filter(F.col("status") == "approved").select(F.col("id").alias("actor_vendor_id"))
                .distinct().withColumn("_approved", F.lit(True)))
    inserts = inserts.join(approved, "actor_vendor_id", "left").withColumn(
        "reason", F.when(F.col("_approved").isNull(), "seller_not_approved")
        .when(F.coalesce("name", F.lit("")) == "", "missing_name"))
    highest = m.products.agg(F.max("id")).first()[0] or 0
    new = number_rows(inserts.filter(F.col("reason").isNull()), ["ts", "request_id"], "_number")
    values = {"id": F.col("_number") + highest + 1, "vendor_id": F.col("actor_vendor_id"), "created_at": F.col("ts"),
              "updated_at": F.col("ts"), "stock_quantity": F.coalesce("stock_quantity", F.lit(0)),
              "status": F.coalesce(F.nullif(F.col("status"), F.lit("")), F.lit("active")), "price": F.col("price"),
              **{c: F.nullif(F.col(c), F.lit("")) for c in ("name", "description", "category", "image_url")}}
    new = new.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in m.products.schema])

    gone = deleted.select("product_id")
    lines = m.lines.join(gone.withColumn("_gone", F.lit(True)), "product_id", "left").withColumn(
        "product_id", F.when(F.col("_gone").isNull(), F.col("product_id")))
    rejected = [df.filter(F.col("reason").isNotNull()).select("request_id", "reason") for df in (
        edits, inserts, unclear.withColumn("reason", F.lit("unknown_action")))]
    return {"products": _patched(m.products.join(gone.withColumnRenamed("product_id", "id"), "id", "left_anti"), patches)
            .select(*m.products.columns).unionByName(new),
            "cart_items": m.cart_items.join(gone, "product_id", "left_anti").select(*m.cart_items.columns),
            "wishlist_items": m.wishlist_items.join(gone, "product_id", "left_anti").select(*m.wishlist_items.columns),
            "customer_events": m.events.join(gone, "product_id", "left_anti").select(*m.events.columns),
            "order_lines": lines.select(*m.lines.columns),
            "rejected": rejected[0].unionByName(rejected[1]).unionByName(rejected[2])}


def apply_seller_changes(m: Marketplace, requests: DataFrame) -> dict[str, DataFrame]:
    """Seller profile edits, status decisions and commission changes (``SELLER_REQUEST``).

    ``change`` is ``profile``, ``status`` (with notes) or ``commission``. A status must be spelt
    exactly, and an approval stamps ``approved_at`` each time; a rate lies in 0 to 100. Every
    accepted request stamps ``updated_at``. Returns the next ``sellers`` table and the ``rejected``
    requests with a reason.
    """
    kind, rate = F.col("change"), F.col("commission_rate")
    known = m.sellers.select(F.col("id").alias("seller_id")).distinct().withColumn("_known", F.lit(True))
    judged = once(requests).join(known, "seller_id", "left").withColumn("reason", F.when(
        F.col("_known").isNull(), "unknown_seller")
        .when((kind == "status") & ~F.coalesce(F.col("status").isin(*SELLER_STATUSES), F.lit(False)), "bad_status")
        .when((kind == "commission") & ~F.coalesce(rate.between(0, 100), F.lit(False)), "bad_rate")
        .when(~F.coalesce(kind.isin("profile", "status", "commission"), F.lit(False)), "unknown_change"))
    fields = {**dict.fromkeys(PROFILE_FIELDS, "profile"), "status": "status", "compliance_notes": "status",
              "commission_rate": "commission"}
    accepted = judged.filter(F.col("reason").isNull()).withColumns({f: F.when(kind == k, F.col(f)) for f, k in fields.items()})
    patches = accepted.groupBy(F.col("seller_id").alias("id")).agg(
        F.max("ts").alias("_new_updated_at"), F.max(F.when(F.col("status") == "approved", F.col("ts"))).alias("_new_approved_at"),
        *[_last_supplied(accepted, f) for f in fields])
    return {"sellers": _patched(m.sellers, patches).select(*m.sellers.columns),
            "rejected": judged.filter(F.col("reason").isNotNull()).select("request_id", "reason")}
