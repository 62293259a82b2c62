"""Removing a site's boilerplate lines from its pages.

A line that stands on a large share of one site's pages is navigation or a notice, not
content. Shares are taken within each site, so a line that is common on one site stays on
all others. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import keeps_columns, stored

MAX_SHARE = 0.05
MIN_PAGES = 5


def _lines(text: str) -> Column:
    return F.split(F.col(text), "\n")


def _line_key(line: Column) -> Column:
    """What makes two lines equal: their text without outer blanks. Blank lines have no key."""
    bare = F.trim(line)
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate(pages: DataFrame, host: str = "source", text: str = "text", max_share: float = MAX_SHARE,
                min_pages: int = MIN_PAGES) -> DataFrame:
    """Each host's boilerplate as ``_host, _boilerplate``, an array of line keys.

    A line is boilerplate when it is on more than ``max_share`` of the host's pages and on
    at least ``min_pages``. Pages with equal text count once, so a page that was copied many
    times doesn't turn its own content into boilerplate. A host has at most ``1 / max_share``
    times as many boilerplate lines as lines on an average page.
    """
    page = pages.select(F.col(host).alias("_host"), F.xxhash64(text).alias("_page"), _lines(text).alias("_lines"))
    totals = page.groupBy("_host").agg(F.count_distinct("_page").alias("_total"))
    lines = page.select("_host", "_page", F.explode(F.array_distinct(F.transform("_lines", _line_key))).alias("_line"))
    shared = (lines.filter(F.col("_line").isNotNull()).groupBy("_host", "_line")
              .agg(F.count_distinct("_page").alias("_pages")).filter(F.col("_pages") >= min_pages))
    return (shared.join(totals, shared["_host"].eqNullSafe(totals["_host"])).drop(totals["_host"])
            .filter(F.col("_pages") > max_share * F.col("_total"))
            .groupBy("_host").agg(F.sort_array(F.collect_list("_line")).alias("_boilerplate")))


@keeps_columns
def drop_boilerplate(pages: DataFrame, host: str = "source", text: str = "text", max_share: float = MAX_SHARE,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """The pages without their host's boilerplate lines, and ``lines_dropped`` for each.

    All rows and columns stay. Pages with a null host form a host of their own. Null and
    empty texts stay as they are, and so does a page that has boilerplate lines only: it
    would be left empty, and whether it is a copy is for a search for near duplicates to say.
    """
    found = stored(boilerplate(pages, host, text, max_share, min_pages), "boilerplate")
    joined = pages.join(found, pages[host].eqNullSafe(found["_host"]), "left")
    kept = F.filter(_lines(text), lambda line: ~F.coalesce(F.array_contains("_boilerplate", _line_key(line)),
                                                           F.lit(False)))
    joined = joined.withColumn("_kept", F.when(F.col("_boilerplate").isNotNull(), kept))
    changed = F.exists("_kept", lambda line: F.trim(line) != "") & (F.size("_kept") < F.size(_lines(text)))
    changed = F.coalesce(changed, F.lit(False))
    cleaned = {text: F.when(changed, F.array_join("_kept", "\n")).otherwise(F.col(text)),
               "lines_dropped": F.when(changed, F.size(_lines(text)) - F.size("_kept")).otherwise(F.lit(0))}
    return joined.withColumns(cleaned).select(*pages.columns, *{"lines_dropped"} - {*pages.columns})
