"""Model run log: publishing runs as versions, reading the active and latest runs,
run history, and promoting or archiving versions.

The log is an ordinary table (``model_runs``); every change returns the next
log as a new DataFrame to be written to a new path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.common import top_n

LOG_COLUMNS = ["model_type", "version", "id", "status", "metrics", "triggered_by", "duration_ms", "error",
               "trained_at"]


def active_results(log: DataFrame) -> DataFrame:
    """Each model's highest active version; models without one are absent."""
    active = log.filter(F.col("status") == "active")
    best = top_n(active, ["model_type"], [F.desc("version")], 1)
    return best.select("model_type", "version", "id", "metrics", "trained_at")


ACTIVE_RESULTS_SQL = """
SELECT model_type, version, id, metrics, timezone('UTC', trained_at) AS trained_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY model_type ORDER BY version DESC) AS r
      FROM model_runs WHERE status = 'active') WHERE r = 1
"""


def run_history(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest (highest version) runs of each model, without payloads."""
    return top_n(log, ["model_type"], [F.desc("version")], n).select(*LOG_COLUMNS)


RUN_HISTORY_SQL = """
SELECT model_type, version, id, status, metrics, triggered_by, duration_ms, error,
       timezone('UTC', trained_at) AS trained_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY model_type ORDER BY version DESC) AS r FROM model_runs)
WHERE r <= 20
"""


def latest_runs(log: DataFrame) -> DataFrame:
    """One run per model: the active one if any, else the highest version."""
    best = top_n(log, ["model_type"],
                 [F.desc(F.col("status") == "active"), F.desc("version")], 1)
    return best.select(*LOG_COLUMNS)


LATEST_RUNS_SQL = """
SELECT model_type, version, id, status, metrics, triggered_by, duration_ms, error,
       timezone('UTC', trained_at) AS trained_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY model_type ORDER BY (status = 'active') DESC, version DESC) AS r
      FROM model_runs) WHERE r = 1
"""


def publish_results(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Append run outcomes as new versions, in ``finished_at`` order per model.

    ``outcomes`` has ``(model_type, succeeded, metrics, duration_ms, error,
    finished_at)``. Each outcome takes the next version. A success becomes active
    and archives the model's active version; a failure is stored as failed with its
    error and no metrics, and changes nothing else. Returns the whole next log.
    """
    top = log.groupBy("model_type").agg(F.max("version").alias("_top"), F.max("id").alias("_maxid"))
    ids = log.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    order = Window.partitionBy("model_type").orderBy("finished_at", "succeeded")
    numbered = (outcomes.join(top, "model_type", "left")
                .withColumn("_seq", F.row_number().over(order))
                .withColumn("version", (F.coalesce("_top", F.lit(0)) + F.col("_seq")).cast("int")))
    last_ok = (numbered.filter("succeeded").groupBy("model_type")
               .agg(F.max("version").alias("_winner")))
    new_rows = (numbered.join(last_ok, "model_type", "left").crossJoin(F.broadcast(ids))
                .select("model_type", "version",
                        (F.col("_base") + F.row_number().over(Window.orderBy("model_type", "version"))).cast("bigint")
                        .alias("id"),
                        F.when(~F.col("succeeded"), "failed")
                        .when(F.col("version") == F.col("_winner"), "active").otherwise("archived").alias("status"),
                        F.when(F.col("succeeded"), F.col("metrics")).alias("metrics"),
                        F.lit("scheduled").alias("triggered_by"),
                        F.col("duration_ms").cast("int"),
                        F.when(~F.col("succeeded"), F.col("error")).alias("error"),
                        F.col("finished_at").alias("trained_at")))
    superseded = log.join(last_ok, "model_type", "left").withColumn(
        "status", F.when(F.col("_winner").isNotNull() & (F.col("status") == "active"), F.lit("archived"))
        .otherwise(F.col("status")))
    return superseded.select(*LOG_COLUMNS).unionByName(new_rows.select(*LOG_COLUMNS))


def apply_version_changes(log: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``(seq, model_type, version, action)`` promote/archive changes in seq order.

    A promotion needs an existing, non-failed version: it archives the model's
    active versions and activates that one. An archive needs an existing version
    (a failed one stays failed). Rejected changes alter nothing. Acceptance does
    not depend on earlier changes, so the final state follows from the last
    accepted promotion of each model and the archives after it. Returns the next
    log and the rejected changes with a reason.
    """
    known = log.select("model_type", "version", F.col("status").alias("_was"))
    checked = (changes.join(known, ["model_type", "version"], "left")
               .withColumn("reason", F.when(F.col("_was").isNull(), "unknown_version")
                           .when((F.col("action") == "promote") & (F.col("_was") == "failed"), "failed_version")
                           .when(~F.col("action").isin("promote", "archive"), "unknown_action")))
    accepted = checked.filter(F.col("reason").isNull())
    rejected = checked.filter(F.col("reason").isNotNull()).select("seq", "model_type", "version", "action", "reason")
    promo = (accepted.filter(F.col("action") == "promote").groupBy("model_type")
             .agg(F.max_by("version", "seq").alias("_w"), F.max("seq").alias("_wseq")))
    archived_after = (accepted.filter(F.col("action") == "archive")
                      .join(promo, "model_type", "left")
                      .filter(F.col("_wseq").isNull() | (F.col("seq") > F.col("_wseq")))
                      .select("model_type", "version").distinct().withColumn("_arch", F.lit(True)))
    state = log.join(promo, "model_type", "left").join(archived_after, ["model_type", "version"], "left")
    arch = F.coalesce("_arch", F.lit(False))
    status = (F.when(F.col("status") == "failed", "failed")
              .when(F.col("_w").isNotNull(),
                    F.when((F.col("version") == F.col("_w")) & ~arch, "active").otherwise("archived"))
              .when(arch, "archived").otherwise(F.col("status")))
    return state.withColumn("status", status).select(*log.columns), rejected
